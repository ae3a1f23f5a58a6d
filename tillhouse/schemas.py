"""Explicit schemas for the tables shared between jobs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by one nullable field per keyword."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Keys for a product in a store, and for the daily grain of inventory counts and KPIs.
SKU_STORE_KEYS = ["sku", "store_id"]
GRAIN_KEYS = ["dt", "sku", "store_id"]

# Keys for one pull of a product API feed, and for one page of that pull.
PULL_KEYS = ["feed_id", "dt", "attempt"]
PAGE_KEYS = [*PULL_KEYS, "page"]

PAGE_REQUESTS_SCHEMA = schema(
    feed_id=BIGINT, dt=DATE, attempt=INT, page=INT, page_size=INT
)

CATALOG_RESPONSES_SCHEMA = schema(
    PAGE_REQUESTS_SCHEMA, http_status=INT, fetched_at=TIMESTAMP, body=STRING
)

CATALOG_LINES_SCHEMA = schema(file_path=STRING, line_no=BIGINT, raw_line=STRING)

PRODUCTS_SCHEMA = schema(
    sku=BIGINT,
    name=STRING,
    brand=STRING,
    regular_price=DOUBLE,
    sale_price=DOUBLE,
    on_sale=BOOLEAN,
    category=STRING,
    review_average=DOUBLE,
    online_availability=BOOLEAN,
    discount_pct=DOUBLE,
    ingested_at=TIMESTAMP,
    dt=DATE,
)

INVENTORY_SCHEMA = schema(
    sku=BIGINT,
    store_id=INT,
    stock_on_hand=INT,
    stock_reserved=INT,
    ingested_at=TIMESTAMP,
    dt=DATE,
)

TRANSACTIONS_SCHEMA = schema(
    transaction_id=STRING,
    sku=BIGINT,
    store_id=INT,
    quantity=INT,
    unit_price=DOUBLE,
    total_price=DOUBLE,
    ts=TIMESTAMP,
    ingested_at=TIMESTAMP,
    dt=DATE,
)

# Files that store units_sold as a 32-bit integer are upcast on read.
KPIS_SCHEMA = schema(
    dt=DATE,
    sku=BIGINT,
    product_name=STRING,
    category=STRING,
    store_id=INT,
    units_sold=BIGINT,
    revenue=DOUBLE,
    avg_unit_price=DOUBLE,
    regular_price=DOUBLE,
    sale_price=DOUBLE,
    discount_pct=DOUBLE,
    margin_pct=DOUBLE,
    stock_on_hand=INT,
    stock_reserved=INT,
    stock_out_rate=DOUBLE,
    ingested_at=TIMESTAMP,
)

STAGED_KPIS_SCHEMA = schema(schema(file_name=STRING, row_no=BIGINT), KPIS_SCHEMA)

WAREHOUSE_KPIS_SCHEMA = schema(KPIS_SCHEMA, source_file=STRING)

QUALITY_RULES_SCHEMA = schema(
    rule_id=BIGINT,
    table_name=STRING,
    column_name=STRING,
    kind=STRING,
    min_value=DOUBLE,
    max_value=DOUBLE,
    allowed_values=ArrayType(STRING),
    other_column=STRING,
)
