"""The sales fact at its two grains: one row per order line, and one row per order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dedupe import Dedupe, dedupe_by_key
from tillstar.operators.joins import lookup_join, skewed_lookup_join
from tillstar.operators.numbering import lookup_and_number, number_by_position
from tillstar.schemas import EXPORT_SCHEMAS, MONEY, ORDER_LINE, WIDE_MONEY
from tillstar.scratch import Store, materialize
from tillstar.warehouse.cleaning import clean_headers, repair_items

HEADER_COLUMNS = tuple(EXPORT_SCHEMAS["orders"].names)

# In SQL 0.01 is a decimal, so no step of this is a binary fraction.
_SALES_AMOUNT_EXPR = "quantity * unit_price_at_sale * ((100 - discount_pct) * 0.01)"


def clean_orders(orders: DataFrame, dedupe: Dedupe = dedupe_by_key) -> DataFrame:
    """One cleaned header per order, from the first exported row with that id."""
    headers = clean_headers(dedupe(orders, "order_id"))
    return headers.select(*HEADER_COLUMNS, "known_channel")


def clean_items(items: DataFrame, dedupe: Dedupe = dedupe_by_key) -> DataFrame:
    """One repaired row per order item, from the first exported row with that id."""
    return repair_items(dedupe(items, "order_item_id"))


def filter_valid_date_headers(orders: DataFrame, *extra: str) -> DataFrame:
    """Keep the cleaned headers that can enter the fact: those with a valid date."""
    return orders.filter(F.col("order_date").isNotNull()).select(
        *HEADER_COLUMNS, *extra
    )


def drop_orphan_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep the items that have a validly dated order and a product. Customers are not checked."""
    listed = lookup_join(
        items, products.select("product_id"), "product_id", "left_semi"
    )
    return lookup_join(
        listed,
        filter_valid_date_headers(orders).select("order_id"),
        "order_id",
        "left_semi",
    )


def join_order_headers(
    items: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Copy the header of a validly dated order onto each of its items.

    `shipping_cost` belongs to the whole order, so it must never be summed over lines.
    """
    return lookup_join(items, filter_valid_date_headers(orders), "order_id", how)


def lookup_cost(items: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Add the product's current `cost_price`. The catalogue keeps no price history."""
    return lookup_join(
        items, products.select("product_id", "cost_price"), "product_id", how
    )


def add_line_sales(items: DataFrame) -> DataFrame:
    """Add `unit_price` and `sales_amount`, exact and then rounded to cents on each line."""
    sales = F.expr(_SALES_AMOUNT_EXPR).cast(WIDE_MONEY)
    return items.withColumns(
        {"unit_price": F.col("unit_price_at_sale"), "sales_amount": sales}
    )


def add_line_profit(items: DataFrame) -> DataFrame:
    """Add `cost_amount` and `profit_amount` to items that have sales and a `cost_price`."""
    costed = items.withColumn(
        "cost_amount", F.expr("quantity * cost_price").cast(WIDE_MONEY)
    )
    return costed.withColumn(
        "profit_amount", F.expr("sales_amount - cost_amount").cast(WIDE_MONEY)
    )


def cast_amounts(lines: DataFrame) -> DataFrame:
    """Give amounts their type in the fact. Do this last: an orphan item may be of any size."""
    amounts = [name for name in lines.columns if name.endswith("_amount")]
    return lines.withColumns({name: F.col(name).cast(MONEY) for name in amounts})


def line_amounts(items: DataFrame) -> DataFrame:
    """Add sales, cost and profit to cleaned items that have a `cost_price`."""
    return add_line_profit(add_line_sales(items))


def price_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Keep the cleaned items whose product exists, with their amounts."""
    return line_amounts(lookup_cost(items, products))


def build_order_lines(priced_items: DataFrame, orders: DataFrame) -> DataFrame:
    """The rows of the fact, of any status, with the item's `row_no` in place of a key."""
    lines = join_order_headers(priced_items, orders)
    return cast_amounts(lines.select(*ORDER_LINE.names, "row_no"))


def build_lines_with_surrogate_key(costed_lines: DataFrame, *extra: str) -> DataFrame:
    """Turn items with a header and a `cost_price` into lines, numbered 1 to n in file order.

    Amounts are worked out after the rows have been shuffled. The `extra` columns are kept.
    """
    given = [
        x for x in ORDER_LINE.names if x != "unit_price" and not x.endswith("_amount")
    ]
    narrow = costed_lines.select(
        *given, "unit_price_at_sale", "cost_price", "row_no", *extra
    )
    lines = line_amounts(number_by_position(narrow, "row_no", "fact_id"))
    return cast_amounts(lines.select("fact_id", *ORDER_LINE.names, *extra))


def build_fact_sales(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """The finished fact of cleaned items, headers and products."""
    return build_lines_with_surrogate_key(
        join_order_headers(lookup_cost(items, products), orders)
    )


def load_fact_sales(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    exported_items: DataFrame,
    *extra: str,
    store: Store = materialize,
) -> DataFrame:
    """The rows of `build_fact_sales`, for a job that stores them all.

    The exports are read more often, and in return an item is shuffled once, without its header.
    Only the items of a large catalogue's less popular products are also shuffled for their cost.
    The `extra` columns of the headers are kept.
    """
    narrow = items.select(*EXPORT_SCHEMAS["order_items"].names, "row_no")
    costs = products.select("product_id", "cost_price")
    costed = skewed_lookup_join(narrow, costs, "product_id", store=store)
    headers = filter_valid_date_headers(orders, *extra)
    lines = lookup_and_number(
        costed, headers, "order_id", "row_no", "fact_id", exported_items
    )
    return cast_amounts(
        line_amounts(lines).select("fact_id", *ORDER_LINE.names, *extra)
    )


def roll_up_orders(
    lines: DataFrame, header: Sequence[str] = HEADER_COLUMNS
) -> DataFrame:
    """Add lines up to orders, keeping the `header` columns. Null amounts count as 0."""

    def total(amount: str) -> Column:
        if lines.schema[amount].dataType != MONEY:
            return F.zeroifnull(F.sum(amount)).alias(amount)
        # There are nearly as many orders as lines, and whole cents add up faster than decimals.
        cents = f"coalesce(sum(bigint({amount} * 100)), 0)"
        return F.expr(f"CAST({cents} * 0.01 AS DECIMAL(18, 2)) AS {amount}")

    return lines.groupBy(*dict.fromkeys(["order_id", *header])).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count(DISTINCT product_id) AS n_products"),
        F.expr("coalesce(sum(quantity), 0) AS quantity"),
        total("sales_amount"),
        total("profit_amount"),
    )


def build_order_grain(priced_items: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order that has lines, with its header and the sums of `roll_up_orders`.

    The items are summed before they meet their header. The join is then one to one, however
    large an order is, and reuses the shuffle that deduplicated the headers.
    """
    return filter_valid_date_headers(orders).join(
        roll_up_orders(priced_items, ()), "order_id"
    )
