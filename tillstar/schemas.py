"""Explicit schemas for the raw exports and star schema tables. Readers never infer a schema."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PERCENT = DecimalType(5, 2)
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
# Wide enough for any line item amount that the export schemas allow.
WIDE_MONEY = DecimalType(24, 2)


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Return a schema of the given fields followed by the given nullable columns."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


# Columns exported by the order system, in file order. The first column of each export is its ID.
EXPORT_SCHEMAS = {
    "customers": schema_of(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        gender=TEXT,
        birth_year=INT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        signup_date=TEXT,
    ),
    "products": schema_of(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        brand=TEXT,
        unit_price=MONEY,
        cost_price=MONEY,
        launch_date=TEXT,
    ),
    "orders": schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=TEXT,
        channel=TEXT,
        payment_method=TEXT,
        order_status=TEXT,
        shipping_cost=MONEY,
    ),
    "order_items": schema_of(
        order_item_id=TEXT,
        order_id=TEXT,
        product_id=TEXT,
        quantity=INT,
        discount_pct=PERCENT,
        unit_price_at_sale=MONEY,
    ),
}

# Every ingested row also has its source row number and ingestion timestamp (UTC).
INGESTION_METADATA = schema_of(row_no=LONG, loaded_at=TIMESTAMP_NTZ)

EXPORT_TABLES = tuple(f"{name}_raw" for name in EXPORT_SCHEMAS)

RAW_SCHEMAS = {
    **{
        f"{name}_raw": schema_of(*fields, *INGESTION_METADATA)
        for name, fields in EXPORT_SCHEMAS.items()
    },
    "order_updates": schema_of(
        *EXPORT_SCHEMAS["orders"], *INGESTION_METADATA, changed_at=TIMESTAMP_NTZ
    ),
    "export_records": schema_of(
        *INGESTION_METADATA, file_name=TEXT, export_name=TEXT, csv_text=TEXT
    ),
    "export_files": schema_of(
        *INGESTION_METADATA, file_name=TEXT, export_name=TEXT, file_text=TEXT
    ),
}

ORDER_LINE = schema_of(
    order_item_id=TEXT,
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    order_date=DATE,
    channel=TEXT,
    payment_method=TEXT,
    order_status=TEXT,
    quantity=INT,
    unit_price=MONEY,
    discount_pct=PERCENT,
    sales_amount=MONEY,
    cost_amount=MONEY,
    profit_amount=MONEY,
    shipping_cost=MONEY,
)

# Partition column of the fact table. Holds the first day of the order month.
FACT_PARTITION = "order_month"

# The five star schema tables. The first column of each is its primary key.
STAR_SCHEMAS = {
    "dim_customers": schema_of(
        customer_id=TEXT,
        full_name=TEXT,
        email=TEXT,
        gender=TEXT,
        age=INT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
        signup_date=DATE,
        tenure_days=INT,
    ),
    "dim_products": schema_of(
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        brand=TEXT,
        unit_price=MONEY,
        cost_price=MONEY,
        launch_date=DATE,
    ),
    "dim_date": schema_of(
        date_id=DATE,
        day=INT,
        day_name=TEXT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        is_weekend=BOOLEAN,
        is_festive_season=BOOLEAN,
    ),
    "dim_channel": schema_of(channel_id=INT, channel_name=TEXT),
    "fact_sales": schema_of(StructField("fact_id", LONG), *ORDER_LINE),
}

# Join keys for each dimension: (fact table foreign key, referenced dimension column).
RELATIONSHIPS = {
    "dim_customers": ("customer_id", "customer_id"),
    "dim_products": ("product_id", "product_id"),
    "dim_date": ("order_date", "date_id"),
    "dim_channel": ("channel", "channel_name"),
}
