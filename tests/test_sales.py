import pytest

from tallyhouse.plans import sales
from tests.conftest import assert_same_rows

NAMES = [
    "daily_department_sales",
    "department_category_rollup",
    "top_products_by_department",
    "running_daily_sales",
    "department_sales_7day_average",
    "order_status_mix_by_month",
    "distinct_customers_by_day",
    "product_sales_summary",
    "territory_monthly_sales",
    "order_line_departments",
    "order_line_territory_pairs",
    "count_lines_in_range",
    "max_loaded_date",
    "load_windows",
]


@pytest.mark.parametrize("name", NAMES)
def test_sales_report_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(sales, f"{name}_job")(spark, odd)
    assert_same_rows(df, odd, getattr(sales, f"{name.upper()}_SQL"))


def test_rollup_subtotals_equal_sums_below(spark, sf001):
    rows = sales.department_category_rollup_job(spark, sf001).collect()
    cats = {}
    for r in rows:
        if r.level == "category":
            cats.setdefault((r.year, r.department_name), 0)
            cats[(r.year, r.department_name)] += r.sales or 0
    for r in rows:
        if r.level == "department":
            assert cats[(r.year, r.department_name)] == r.sales


def test_count_lines_open_bounds(spark, odd):
    import datetime as dt

    from tallyhouse.sources.tables import SourceTables

    od = SourceTables(spark, odd).order_detail
    both_open = sales.count_lines_in_range(od, None, None).first()
    assert both_open.rows_in_range == both_open.total_rows
    empty = sales.count_lines_in_range(od, dt.date(2030, 1, 1), dt.date(2031, 1, 1)).first()
    assert empty.rows_in_range == 0
