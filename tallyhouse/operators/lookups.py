"""Dimension lookups: the product hierarchy and the territory assignments.

The small dimension tables are joined to each other first, so each big fact
table meets a single pre-joined lookup in one join instead of three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.functions.money import to_money


def product_departments(products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """product_id -> category and department; products without a resolvable department drop."""
    p = products.select("product_id", "product_name", "product_category_id")
    c = categories.select("category_id", "category_department_id", "category_name")
    d = departments.select("department_id", "department_name")
    return (
        p.join(c, p["product_category_id"] == c["category_id"])
        .join(d, c["category_department_id"] == d["department_id"])
        .select("product_id", "product_name", "category_id", "category_name", "department_id", "department_name")
    )


def resolve_departments(lines: DataFrame, products: DataFrame, categories: DataFrame, departments: DataFrame) -> DataFrame:
    """Order lines with their category and department (inner: unresolved lines drop)."""
    lookup = product_departments(products, categories, departments)
    return lines.join(lookup, lines["order_item_product_id"] == lookup["product_id"])


def distinct_assignments(employee: DataFrame, bridge: DataFrame) -> DataFrame:
    """Distinct (employee_name, commission_rate, territory, start, end) over the bridge.

    Bridge rows meet ``employee`` on ``employee_id`` (rows with an unknown
    employee drop). Ids are not part of the key, so one assignment repeated
    under another id or in another snapshot appears once.
    """
    e = employee.select("employee_id", "employee_name", to_money("commission_rate").alias("commission_rate"))
    b = bridge.select("employee_id", "us_state_code_abbr", "comm_start_eff_date", "comm_end_eff_date")
    return (
        b.join(e, "employee_id")
        .select("employee_name", "commission_rate", "us_state_code_abbr", "comm_start_eff_date", "comm_end_eff_date")
        .distinct()
    )


def named_assignments(employee: DataFrame, bridge: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Distinct assignments with the territory's full name; exact-text abbreviation match."""
    s = state_codes.select("us_state_code_abbr", "us_state_code_name")
    return distinct_assignments(employee, bridge).join(s, "us_state_code_abbr").select(
        "us_state_code_name",
        "employee_name",
        "commission_rate",
        "us_state_code_abbr",
        "comm_start_eff_date",
        "comm_end_eff_date",
    )




def union_snapshots(*snapshots: DataFrame) -> DataFrame:
    """Stack snapshots of a table by column name, keeping every row (duplicates included)."""
    if not snapshots:
        raise ValueError("at least one snapshot is needed")
    out = snapshots[0]
    for snap in snapshots[1:]:
        out = out.unionByName(snap)
    return out
