"""The star schema interface used by reports, independent of the data source."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.dedupe import Dedupe, dedupe_by_key, dedupe_rare
from tillstar.rules import AS_OF, FESTIVE_MONTHS
from tillstar.schemas import FACT_PARTITION, STAR_SCHEMAS
from tillstar.scratch import materialize
from tillstar.sources.exports import Exports
from tillstar.sources.parquet_tables import COMPRESSION
from tillstar.warehouse import dimensions, fact

# Order columns required by the revenue, KPI, RFM and cohort reports.
CORE_ORDER_COLUMNS = (
    "customer_id",
    "order_date",
    "channel",
    "order_status",
    "n_lines",
    "sales_amount",
    "profit_amount",
)

Transform = Callable[[DataFrame], DataFrame]


class Star(ABC):
    """A sales fact table and four dimensions. Each table's plan is built lazily on first use.

    Reports read whichever view of the fact table is cheapest for them: `lines`, `orders`, `sales`
    or `sold_items`. Each includes the header columns and `sales_amount`, for all order statuses.
    """

    def __init__(self, spark: SparkSession, as_of: date, festive_months: Sequence[int]):
        self.spark = spark
        self.as_of = as_of
        self.festive_months = tuple(festive_months)

    @property
    @abstractmethod
    def lines(self) -> DataFrame:
        """One row per order line."""

    @property
    @abstractmethod
    def fact_sales(self) -> DataFrame:
        """Order lines with their surrogate key, matching the stored table's schema."""

    @property
    @abstractmethod
    def dim_customers(self) -> DataFrame:
        """One row per registered customer. The fact table may also reference unregistered ones."""

    @property
    @abstractmethod
    def dim_products(self) -> DataFrame:
        """One row per product, including every product in the fact table."""

    @property
    def orders(self) -> DataFrame:
        """One row per order that has lines, so counting orders needs no distinct count."""
        return self.orders_with(*fact.HEADER_COLUMNS)

    def orders_with(self, *columns: str) -> DataFrame:
        """Return orders for a report that needs only `columns` plus date, status and totals."""
        required_columns = {"order_date", FACT_PARTITION, "order_status", *columns}
        return fact.roll_up_orders(
            self.lines,
            [name for name in self.lines.columns if name in required_columns],
        )

    @property
    def sales(self) -> DataFrame:
        """Lines or orders, whichever grain is available, for reports that do not count rows."""
        return self.lines

    @property
    def sold_items(self) -> DataFrame:
        """Order lines for reports that join products themselves, avoiding a redundant join.

        They may lack cost and profit, and may include products that are not in the catalogue.
        """
        return self.lines

    @property
    def customer_ids(self) -> DataFrame:
        """The distinct `customer_id` values of all registered customers."""
        return self.dim_customers.select("customer_id")

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per day in the fact table's date range."""
        return dimensions.build_dim_date(self.lines, self.festive_months)

    @cached_property
    def dim_channel(self) -> DataFrame:
        """One row per standard sales channel."""
        return dimensions.build_dim_channel(self.spark)

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables by name."""
        return {name: getattr(self, name) for name in STAR_SCHEMAS}

    def register_views(self) -> None:
        """Register the five tables as temporary views for `spark.sql`."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def transform(self, func: Transform, *required_columns: str) -> "Star":
        """Return a `Star` with `func` applied to its fact table.

        `func` may read the order date and status, and the header columns in `required_columns`.
        """
        return _TransformedStar(self, func, required_columns)

    def transform_lines(self, func: Transform) -> "Star":
        """Return a `Star` whose orders are aggregated from only the lines that `func` returns."""
        return _LineSliceStar(self, func)

    def with_stored_orders(self, columns: Sequence[str] = CORE_ORDER_COLUMNS) -> "Star":
        """Materialize the order-level aggregate once, for jobs that run many reports on `columns`."""
        orders = self.orders_with(
            *(name for name in columns if name in fact.HEADER_COLUMNS)
        )
        return _RolledUpStar(
            self, materialize(orders.select(*columns), "orders", COMPRESSION)
        )


class ExportStar(Star):
    """A star schema computed directly from raw exports. Spark prunes what a report does not need."""

    def __init__(
        self,
        exports: Exports,
        as_of: date = AS_OF,
        festive_months: Sequence[int] = FESTIVE_MONTHS,
        dedupe: Dedupe = dedupe_by_key,
    ):
        super().__init__(exports.spark, as_of, festive_months)
        self.exports = exports
        self.dedupe = dedupe

    @cached_property
    def headers(self) -> DataFrame:
        """One cleaned header per exported order, including those with no lines or an invalid date."""
        return fact.clean_orders(self.exports.orders, self.dedupe)

    @cached_property
    def items(self) -> DataFrame:
        """One cleaned row per exported item, with its sales amount."""
        return fact.add_line_sales(
            fact.clean_items(self.exports.order_items, self.dedupe)
        )

    @cached_property
    def sold_items(self) -> DataFrame:
        return fact.join_order_headers(self.items, self.headers)

    @cached_property
    def priced_items(self) -> DataFrame:
        """Cleaned items for known products, with their amounts, before the header join."""
        return fact.add_line_profit(fact.lookup_cost(self.items, self.dim_products))

    @cached_property
    def lines(self) -> DataFrame:
        return fact.build_order_lines(self.priced_items, self.headers)

    @cached_property
    def orders(self) -> DataFrame:
        return fact.build_order_grain(self.priced_items, self.headers)

    def orders_with(self, *columns: str) -> DataFrame:
        return self.orders

    @cached_property
    def fact_sales(self) -> DataFrame:
        return fact.build_fact_sales(self.items, self.headers, self.dim_products)

    @property
    def customer_ids(self) -> DataFrame:
        return self.exports.customers.select("customer_id").distinct()

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.build_dim_customers(self.exports.customers, self.as_of)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.build_dim_products(self.exports.products)


class LoadStar(ExportStar):
    """An `ExportStar` optimized for a full load. Accessing a table may eagerly scan the exports."""

    @cached_property
    def fact_sales(self) -> DataFrame:
        exported_items = self.exports.order_items
        return fact.load_fact_sales(
            self.items, self.headers, self.dim_products, exported_items
        )

    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.build_dim_customers(
            self.exports.customers, self.as_of, dedupe_rare
        )


class _TransformedStar(Star):
    """Wraps a `Star`, transforming its fact table and leaving its dimensions unchanged."""

    def __init__(
        self, source: Star, func: Transform, required_columns: Sequence[str] = ()
    ):
        super().__init__(source.spark, source.as_of, source.festive_months)
        self._source = source
        self._step = func
        self._uses = required_columns

    @cached_property
    def lines(self) -> DataFrame:
        return self._step(self._source.lines)

    @cached_property
    def sold_items(self) -> DataFrame:
        return self._step(self._source.sold_items)

    def orders_with(self, *columns: str) -> DataFrame:
        return self._step(self._source.orders_with(*columns, *self._uses))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self._step(self._source.fact_sales)

    @property
    def dim_customers(self) -> DataFrame:
        return self._source.dim_customers

    @property
    def dim_products(self) -> DataFrame:
        return self._source.dim_products

    @property
    def dim_date(self) -> DataFrame:
        return self._source.dim_date

    @property
    def dim_channel(self) -> DataFrame:
        return self._source.dim_channel


class _LineSliceStar(_TransformedStar):
    """Wraps a `Star`, filtering its lines and re-aggregating orders from the result."""

    def orders_with(self, *columns: str) -> DataFrame:
        return Star.orders_with(self, *columns)


class _RolledUpStar(_TransformedStar):
    """Wraps a `Star`, reading its orders from a materialized table."""

    def __init__(self, source: Star, orders: DataFrame):
        super().__init__(source, lambda df: df)
        self._orders = orders

    def orders_with(self, *columns: str) -> DataFrame:
        return self._orders

    @property
    def sales(self) -> DataFrame:
        return self._orders
