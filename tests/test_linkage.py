"""Test account linkage against a brute-force pairwise comparison. All accounts are synthetic."""

import random
from itertools import combinations, pairwise

import pytest

from tests import shops
from tests.support import assert_same_rows, query_reference_star
from tillstar.operators.components import connected_components
from tillstar.queries.quality import link_customer_accounts


def expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = list(pairwise(rng.sample(range(200), 200)))
    edges += [(999, leaf) for leaf in range(500, 700)]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(70)]
    components = expected_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        [
            (node, min(members))
            for node, members in components.items()
            if node != min(members)
        ],
    )


@pytest.mark.parametrize("shop_name", ["sample_shop", "odd_shop", "empty_shop"])
def test_account_linkage_matches_pairwise_comparison(spark, request, shop_name):
    shop = request.getfixturevalue(shop_name)
    customers = query_reference_star(
        shop,
        "SELECT customer_id, email, first_name, last_name, birth_year, city FROM kept_customers",
    )
    match_keys = {
        account: [
            "" if value is None else str(value).strip().lower() for value in values
        ]
        for account, *values in customers
    }

    def is_match(left: list[str], right: list[str]) -> bool:
        return all(left) and left == right

    edges = [
        (a, b)
        for a, b in combinations(match_keys, 2)
        if is_match(match_keys[a][:1], match_keys[b][:1])
        or is_match(match_keys[a][1:], match_keys[b][1:])
    ]
    assert_same_rows(
        link_customer_accounts(spark, shop),
        [
            (account, min(members), len(members))
            for account, members in expected_components(match_keys, edges).items()
        ],
    )


def test_first_and_last_names_are_matched_separately(spark, tmp_path):
    shared_fields = (None, None, 1990, "Alder", None, None, None)
    accounts = [
        ("C1", "ann a", "lee", *shared_fields),
        ("C2", "ann", "a lee", *shared_fields),
    ]
    shop = shops.write_raw_tables(
        tmp_path, {"customers_raw": shops.make_raw_rows("customers", accounts)}
    )
    assert_same_rows(
        link_customer_accounts(spark, shop), [("C1", "C1", 1), ("C2", "C2", 1)]
    )
