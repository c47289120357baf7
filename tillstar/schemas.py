"""Schemas of the warehouse tables and of the delivery lines.

All columns are nullable: the warehouse declares no key, NOT NULL or
uniqueness constraint, dimension keys may repeat and fact keys may match no
dimension row.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"
SALES = "fact_sales"
INBOUND = "inbound_lines"

WAREHOUSE_TABLES = (CUSTOMERS, PRODUCTS, SALES)

# Longest text a warehouse column holds (VARCHAR(50) in the source design).
TEXT_LIMIT = 50

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_number", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("marital_status", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("birthdate", T.DateType()),
    T.StructField("create_date", T.DateType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_key", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_number", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("maintenance", T.StringType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("start_date", T.DateType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("order_number", T.StringType()),
    T.StructField("product_key", T.LongType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("shipping_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("sales_amount", T.IntegerType()),
    T.StructField("quantity", T.ShortType()),
    T.StructField("price", T.IntegerType()),
])

INBOUND_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    CUSTOMERS: CUSTOMERS_SCHEMA,
    PRODUCTS: PRODUCTS_SCHEMA,
    SALES: SALES_SCHEMA,
    INBOUND: INBOUND_SCHEMA,
}

# Delivered files are told apart by the start of their path; each kind binds
# its comma-separated fields by position to one warehouse table.
DELIVERY_KINDS = {
    "customers": ("inbound/customers_", CUSTOMERS),
    "products": ("inbound/products_", PRODUCTS),
    "sales": ("inbound/sales/", SALES),
}


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a column type as the profiles report it."""
    return {
        T.LongType(): "bigint",
        T.IntegerType(): "int",
        T.ShortType(): "smallint",
        T.StringType(): "string",
        T.DateType(): "date",
        T.DoubleType(): "double",
        T.TimestampType(): "timestamp",
    }.get(data_type, data_type.simpleString())
