"""Record linkage: identify customer accounts that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import comparable
from tillstar.operators.components import connected_components
from tillstar.operators.dedupe import dedupe_by_key
from tillstar.operators.joins import lookup_join
from tillstar.scratch import materialize


def _build_match_key(*columns: Column) -> Column:
    """Build a composite key for matching accounts, or null if any of the columns is null."""
    return F.when(F.concat(*columns).isNotNull(), F.to_json(F.array(*columns)))


def link_customer_accounts(customers: DataFrame) -> DataFrame:
    """Return each raw account's `person_id` (the lowest id in its cluster) and `n_accounts`.

    Accounts match on email, or on name, birth year and city, ignoring case and surrounding
    whitespace. Matches are transitive. Each account is linked only to the lowest id sharing a match
    key, so the number of edges is linear rather than quadratic in the accounts per key.
    """
    accounts = dedupe_by_key(customers, "customer_id")
    identity_cols = map(comparable, ["first_name", "last_name", "city"])
    key_array = F.array(
        _build_match_key(comparable("email")),
        _build_match_key(*identity_cols, F.col("birth_year").cast("string")),
    )
    match_keys = materialize(
        accounts.select("customer_id", F.explode(key_array).alias("clue")).dropna(),
        "clues",
    )
    min_ids = (
        match_keys.groupBy("clue")
        .agg(F.min("customer_id").alias("anchor"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    linked = connected_components(
        lookup_join(match_keys, min_ids, "clue"), "customer_id", "anchor"
    )
    linked = linked.toDF("customer_id", "person_id")

    cluster_sizes = linked.groupBy("person_id").agg(
        (F.count("*") + 1).alias("n_accounts")
    )
    cluster_members = lookup_join(linked, cluster_sizes, "person_id").unionByName(
        cluster_sizes.withColumn("customer_id", F.col("person_id"))
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(cluster_members, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            F.coalesce("n_accounts", F.lit(1)).alias("n_accounts"),
        )
    )
