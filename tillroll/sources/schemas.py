"""Explicit schemas for all inputs, so opening a table never triggers a schema inference scan."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
WHOLE_CENTS = DecimalType(38, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


RAW_CUSTOMERS = columns(
    customer_id=TEXT, customer_name=TEXT, city=TEXT, state=TEXT, registration_date=TEXT
)
RAW_PRODUCTS = columns(product_id=TEXT, product_name=TEXT, category=TEXT, price=DOUBLE)
RAW_ORDERS = columns(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    discount=DOUBLE,
    order_date=TEXT,
)
RAW_FEEDS = {"customers": RAW_CUSTOMERS, "products": RAW_PRODUCTS, "orders": RAW_ORDERS}

CHANGE_HEADER = columns(change_id=BIGINT, changed_at=TIMESTAMP, change_type=TEXT)

INPUT_TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "customer_changes": concat_schemas(CHANGE_HEADER, RAW_CUSTOMERS),
    "product_changes": concat_schemas(CHANGE_HEADER, RAW_PRODUCTS),
    "order_changes": concat_schemas(CHANGE_HEADER, RAW_ORDERS),
    "live_orders": concat_schemas(RAW_ORDERS, columns(sent_at=TIMESTAMP)),
    "feed_lines": columns(
        line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
    "saved_slicers": columns(
        slicer_id=BIGINT,
        slicer_name=TEXT,
        year_list=ArrayType(INT),
        month_list=ArrayType(INT),
        state_list=ArrayType(TEXT),
        category_list=ArrayType(TEXT),
    ),
}
