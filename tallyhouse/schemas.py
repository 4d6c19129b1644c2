"""Explicit schemas of the source tables and of the warehouse marts.

Every source read passes one of these schemas, so a drifted extract fails at
the scan instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)
MONEY_SUM = T.DecimalType(18, 2)
COMMISSION = T.DecimalType(26, 2)

ORDER_DETAIL = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.TimestampNTZType()),
        T.StructField("order_customer_id", T.LongType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_item_order_id", T.LongType()),
        T.StructField("order_item_product_id", T.LongType()),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("order_item_subtotal", T.DoubleType()),
        T.StructField("order_item_product_price", T.DoubleType()),
        T.StructField("trans_date", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_email", T.StringType()),
        T.StructField("customer_password", T.StringType()),
        T.StructField("customer_street", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_zipcode", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_category_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_description", T.StringType()),
        T.StructField("product_price", T.DoubleType()),
        T.StructField("product_image", T.StringType()),
    ]
)

CATEGORIES = T.StructType(
    [
        T.StructField("category_id", T.LongType()),
        T.StructField("category_department_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]
)

EMPLOYEE = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("commission_rate", T.DoubleType()),
    ]
)

US_REGIONS = T.StructType(
    [
        T.StructField("us_region_id", T.LongType()),
        T.StructField("us_region_name", T.StringType()),
    ]
)

US_STATE_CODES = T.StructType(
    [
        T.StructField("us_state_code_id", T.LongType()),
        T.StructField("us_state_code_name", T.StringType()),
        T.StructField("us_state_code_abbr", T.StringType()),
    ]
)

BRIDGE = T.StructType(
    [
        T.StructField("us_bridge_id", T.LongType()),
        T.StructField("us_region_id", T.LongType()),
        T.StructField("us_state_code_abbr", T.StringType()),
        T.StructField("employee_id", T.LongType()),
        T.StructField("comm_start_eff_date", T.DateType()),
        T.StructField("comm_end_eff_date", T.DateType()),
    ]
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_detail": ORDER_DETAIL,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "employee": EMPLOYEE,
    "us_regions": US_REGIONS,
    "us_state_codes": US_STATE_CODES,
    "us_state_reg_emp_br": BRIDGE,
}

# The nine tables of the source database, in load order.
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

# The seven small reference tables (everything but order_detail and customers).
REFERENCE_TABLES = (
    "products",
    "categories",
    "departments",
    "employee",
    "us_regions",
    "us_state_codes",
    "us_state_reg_emp_br",
)

# Money columns per table: cast to decimal(8,2) when a table lands in the warehouse.
MONEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_detail": ("order_item_subtotal", "order_item_product_price"),
    "products": ("product_price",),
    "employee": ("commission_rate",),
}

COMMISSION_MART = T.StructType(
    [
        T.StructField("us_state_code_name", T.StringType()),
        T.StructField("employee_name", T.StringType()),
        T.StructField("commission_earned", COMMISSION),
        T.StructField("order_status", T.StringType()),
        T.StructField("sales_amount", MONEY_SUM),
        T.StructField("order_id", T.LongType()),
        T.StructField("number_of_orders", T.LongType()),
        T.StructField("trans_date", T.DateType()),
    ]
)

STATS_MART = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_total", MONEY_SUM),
        T.StructField("order_count", T.LongType()),
        T.StructField("trans_date", T.DateType()),
    ]
)
