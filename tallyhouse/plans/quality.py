"""Data-quality jobs: duplicates, status spellings, rule checks, orphans and territory assignments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conform import conform_types
from tallyhouse.functions.dates import as_date
from tallyhouse.functions.money import to_money
from tallyhouse.functions.status import CANONICAL_STATUSES, canonical_status, clean_status
from tallyhouse.operators.dedupe import distinct_with_copies
from tallyhouse.session import new_run_dir
from tallyhouse.sinks.warehouse import table_exists
from tallyhouse.sources.tables import SourceTables, source_path

AS_OF_DAY = dt.date(2017, 7, 1)
LATE_GRACE_DAYS = 1

# Validation rules for order lines, in the order they are checked.
QUARANTINE_RULES = (
    "null_trans_date",
    "null_order_link",
    "bad_status",
    "bad_quantity",
    "null_amount",
    "amount_mismatch",
    "unknown_product",
    "unknown_customer",
)


def dedupe_order_lines(order_detail: DataFrame) -> DataFrame:
    """One row per distinct row with its number of copies; re-sent versions stay separate."""
    return distinct_with_copies(order_detail)


def normalize_order_status(order_detail: DataFrame) -> DataFrame:
    """Line count per raw status spelling and the canonical status it maps to."""
    return order_detail.groupBy(F.col("order_status").alias("raw_status")).agg(
        F.count(F.lit(1)).alias("line_count")
    ).select("raw_status", canonical_status("raw_status").alias("status"), "line_count")


def classify_order_lines(order_detail: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every row with ``reason`` = the first rule it breaks, NULL for a good row.

    Product and customer existence are looked up with left joins against the
    distinct key sets, so each line keeps its place whatever it references.
    """
    p = products.select(F.col("product_id").alias("_pid")).distinct()
    c = customers.select(F.col("customer_id").alias("_cid")).distinct()
    lines = order_detail.join(p, order_detail["order_item_product_id"] == p["_pid"], "left").join(
        c, order_detail["order_customer_id"] == c["_cid"], "left"
    )
    qty = F.col("order_item_quantity")
    sub = F.col("order_item_subtotal")
    price = F.col("order_item_product_price")
    diff = F.abs(sub.cast("decimal(18,4)") - qty.cast("decimal(18,4)") * price.cast("decimal(18,4)"))
    reason = (
        F.when(F.col("trans_date").isNull(), "null_trans_date")
        .when(
            F.col("order_item_order_id").isNull() | (F.col("order_item_order_id") != F.col("order_id")),
            "null_order_link",
        )
        .when(~F.coalesce(clean_status("order_status").isin(*CANONICAL_STATUSES), F.lit(False)), "bad_status")
        .when(qty.isNull() | (qty < 1), "bad_quantity")
        .when(sub.isNull() | price.isNull(), "null_amount")
        .when(diff > F.lit(0.005), "amount_mismatch")
        .when(F.col("_pid").isNull(), "unknown_product")
        .when(F.col("_cid").isNull(), "unknown_customer")
    )
    return lines.withColumn("reason", reason).drop("_pid", "_cid")


def quarantine_order_lines(order_detail: DataFrame, products: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Write good rows to ``<root>/outcome=clean`` and bad rows with their reason to ``<root>/outcome=quarantine``.

    One pass: the classified rows are written once, partitioned by outcome,
    so each table is a folder of that single write and the joins run once.
    Returns (order_item_id, updated_at, reason) for every input row, read
    back from both tables.
    """
    spark = order_detail.sparkSession
    classified = classify_order_lines(order_detail, products, customers)
    outcome = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    classified.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    schema = classified.schema
    parts = []
    for name in ("clean", "quarantine"):
        path = f"{root}/outcome={name}"
        if table_exists(spark, path):
            parts.append(spark.read.schema(schema).parquet(path).select("order_item_id", "updated_at", "reason"))
    if not parts:
        return classified.select("order_item_id", "updated_at", "reason").where(F.lit(False))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, label: str, parent_label: str) -> DataFrame:
    """Orphan counts for one reference.

    Child values are counted per distinct value first, so the join sees one
    row per value (a product on a tenth of all lines is one row here).
    """
    values = child.groupBy(F.col(child_col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(parent_col).alias("k")).distinct()
    flagged = values.join(keys, values["v"] == keys["k"], "left")
    orphan = F.col("v").isNotNull() & F.col("k").isNull()
    return flagged.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.col("v"))).alias("orphan_values"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(F.lit(label).alias("child"), F.lit(parent_label).alias("parent"), "orphan_rows", "orphan_values", "null_rows")


def orphan_references_report(t: SourceTables) -> DataFrame:
    """Rows whose non-NULL reference points at no row of the referenced table, per reference."""
    refs = [
        (t.order_detail, "order_customer_id", t.customers, "customer_id", "order_detail.order_customer_id", "customers.customer_id"),
        (t.order_detail, "order_item_product_id", t.products, "product_id", "order_detail.order_item_product_id", "products.product_id"),
        (t.products, "product_category_id", t.categories, "category_id", "products.product_category_id", "categories.category_id"),
        (t.categories, "category_department_id", t.departments, "department_id", "categories.category_department_id", "departments.department_id"),
        (t.us_state_reg_emp_br, "employee_id", t.employee, "employee_id", "us_state_reg_emp_br.employee_id", "employee.employee_id"),
        (t.us_state_reg_emp_br, "us_state_code_abbr", t.us_state_codes, "us_state_code_abbr", "us_state_reg_emp_br.us_state_code_abbr", "us_state_codes.us_state_code_abbr"),
        (t.us_state_reg_emp_br, "us_region_id", t.us_regions, "us_region_id", "us_state_reg_emp_br.us_region_id", "us_regions.us_region_id"),
    ]
    parts = [_orphans(*r) for r in refs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _assignments(bridge: DataFrame) -> DataFrame:
    return (
        bridge.select("us_state_code_abbr", "employee_id", "comm_start_eff_date", "comm_end_eff_date")
        .where(
            F.col("comm_start_eff_date").isNotNull()
            & F.col("comm_end_eff_date").isNotNull()
            & (F.col("comm_start_eff_date") <= F.col("comm_end_eff_date"))
        )
        .distinct()
    )


def bridge_overlap_report(bridge: DataFrame) -> DataFrame:
    """Pairs of distinct assignments on one territory whose closed intervals share days.

    Each assignment is expanded to the months it touches and the expansions
    meet on (territory, month). A pair is kept only in the month where its
    overlap begins, so every overlapping pair appears exactly once without a
    de-duplicating shuffle, and candidates are limited to assignments active
    in the same month instead of every pair on the territory.
    """
    a = _assignments(bridge)
    months = a.withColumn(
        "month",
        F.explode(
            F.sequence(
                F.trunc("comm_start_eff_date", "month"), F.trunc("comm_end_eff_date", "month"), F.expr("INTERVAL 1 MONTH")
            )
        ),
    )
    x = months.select(
        "us_state_code_abbr", "month",
        F.col("employee_id").alias("employee_a"), F.col("comm_start_eff_date").alias("start_a"), F.col("comm_end_eff_date").alias("end_a"),
    )
    y = months.select(
        "us_state_code_abbr", "month",
        F.col("employee_id").alias("employee_b"), F.col("comm_start_eff_date").alias("start_b"), F.col("comm_end_eff_date").alias("end_b"),
    )
    first_shared = F.greatest("start_a", "start_b")
    last_shared = F.least("end_a", "end_b")
    before = F.struct("start_a", "employee_a", "end_a") < F.struct("start_b", "employee_b", "end_b")
    pairs = x.join(y, ["us_state_code_abbr", "month"]).where(
        before & (first_shared <= last_shared) & (F.trunc(first_shared, "month") == F.col("month"))
    )
    return pairs.select(
        "us_state_code_abbr",
        "employee_a",
        "start_a",
        "end_a",
        "employee_b",
        "start_b",
        "end_b",
        (F.datediff(last_shared, first_shared) + 1).cast("int").alias("overlap_days"),
    )


def territory_assignment_history(bridge: DataFrame) -> DataFrame:
    """Stacked snapshots compacted into maximal runs of consecutive days per territory and employee.

    A gaps-and-islands pass: rows sorted by start within (territory,
    employee); a run starts where a row begins more than one day after every
    earlier row has ended. A NULL end is open and outlasts every date.
    """
    far = F.lit(dt.date(9999, 12, 31))
    rows = bridge.where(
        F.col("comm_end_eff_date").isNull() | (F.col("comm_start_eff_date") <= F.col("comm_end_eff_date"))
    ).select(
        "us_state_code_abbr",
        "employee_id",
        F.col("comm_start_eff_date").alias("s"),
        F.coalesce("comm_end_eff_date", far).alias("e"),
    )
    key = ["us_state_code_abbr", "employee_id"]
    w_prev = Window.partitionBy(*key).orderBy("s", "e").rowsBetween(Window.unboundedPreceding, -1)
    w_run = Window.partitionBy(*key).orderBy("s", "e").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = rows.withColumn("prev_end", F.max("e").over(w_prev)).withColumn(
        "new_run", F.when(F.col("prev_end").isNull() | (F.col("s") > F.date_add("prev_end", 1)), 1).otherwise(0)
    )
    runs = flagged.withColumn("run", F.sum("new_run").over(w_run))
    return runs.groupBy(*key, "run").agg(
        F.min("s").alias("valid_from"),
        F.max("e").alias("valid_to"),
        F.count(F.lit(1)).alias("source_rows"),
    ).select(
        *key,
        "valid_from",
        F.when(F.col("valid_to") == far, F.lit(None).cast("date")).otherwise(F.col("valid_to")).alias("valid_to"),
        "source_rows",
    )


def territory_assignments_as_of(bridge: DataFrame, employee: DataFrame, state_codes: DataFrame, day: dt.date) -> DataFrame:
    """Who holds each territory on ``day``, with territory name and rate (NULL when unknown)."""
    active = bridge.where(
        (F.col("comm_start_eff_date") <= F.lit(day))
        & (F.col("comm_end_eff_date").isNull() | (F.lit(day) <= F.col("comm_end_eff_date")))
    )
    held = active.groupBy("us_state_code_abbr", "employee_id").agg(F.count(F.lit(1)).alias("assignment_rows"))
    s = state_codes.select("us_state_code_abbr", "us_state_code_name")
    e = employee.select("employee_id", "employee_name", to_money("commission_rate").alias("commission_rate"))
    return held.join(s, "us_state_code_abbr", "left").join(e, "employee_id", "left").select(
        "us_state_code_abbr", "us_state_code_name", "employee_id", "employee_name", "commission_rate", "assignment_rows"
    )


def price_mismatch_report(order_detail: DataFrame, products: DataFrame) -> DataFrame:
    """Lines charged at a unit price more than half a cent away from the catalogue price."""
    p = products.select("product_id", F.col("product_price").alias("catalogue_price")).where(
        F.col("catalogue_price").isNotNull()
    )
    lines = order_detail.select(
        "order_item_id", "order_item_product_id", F.col("order_item_product_price").alias("charged_price")
    ).where(F.col("charged_price").isNotNull())
    return (
        lines.join(p, lines["order_item_product_id"] == p["product_id"])
        .where(F.abs(F.col("charged_price") - F.col("catalogue_price")) > F.lit(0.005))
        .select(
            "order_item_id",
            "product_id",
            "charged_price",
            "catalogue_price",
            (F.col("charged_price") - F.col("catalogue_price")).alias("difference"),
        )
        .distinct()
    )


def conform_order_detail_types(order_detail: DataFrame) -> DataFrame:
    """order_detail in the warehouse's compatible types: money decimal(8,2), timestamps as text.

    Under ANSI mode an amount that does not fit decimal(8,2) fails the job
    instead of turning NULL.
    """
    return conform_types(order_detail, "compat")


def late_arrivals_by_day(order_detail: DataFrame, grace_days: int = LATE_GRACE_DAYS) -> DataFrame:
    """Per business day: lines that reached the source after the day's load would have run."""
    rows = order_detail.where(F.col("trans_date").isNotNull())
    cutoff = F.to_timestamp_ntz(F.date_add("trans_date", 1 + grace_days))
    late = F.col("updated_at") >= cutoff
    return rows.groupBy("trans_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, F.datediff(F.to_date("updated_at"), F.col("trans_date")))).cast("int").alias("max_delay_days"),
    ).select(
        "trans_date",
        "total_rows",
        "late_rows",
        (F.col("late_rows") / F.col("total_rows")).cast("double").alias("late_share"),
        "max_delay_days",
    )


def booking_lag_by_month(order_detail: DataFrame) -> DataFrame:
    """How many days after the order each line is booked, per month of order_date.

    A line's business day (trans_date) is normally its order's day and
    sometimes a few days later; a growing lag means partitions keep receiving
    rows after the order day, which decides how far back a reload must reach.
    Lines without a trans_date are counted apart.
    """
    lag = F.datediff("trans_date", F.to_date("order_date"))
    return order_detail.groupBy(F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(lag == 0).alias("same_day"),
        F.count_if(lag == 1).alias("lag_1"),
        F.count_if(lag == 2).alias("lag_2"),
        F.count_if(lag == 3).alias("lag_3"),
        F.count_if((lag < 0) | (lag > 3)).alias("lag_other"),
        F.count_if(F.col("trans_date").isNull()).alias("no_trans_date"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def duplicate_rates_by_day(order_detail: DataFrame) -> DataFrame:
    """Per business day: rows, verbatim repeats and re-sent line versions.

    ``repeated_rows`` are rows beyond the first of an identical group;
    ``resent_lines`` are order lines present in more than one version. Both
    are counted per distinct row or line first, so a hot line is one row per
    task before the shuffle.
    """
    copies = distinct_with_copies(order_detail)
    per_row = copies.groupBy("trans_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
    )
    versions = (
        copies.groupBy("trans_date", "order_item_id")
        .agg(F.countDistinct("updated_at").alias("n_versions"))
        .groupBy("trans_date")
        .agg(F.count_if(F.col("n_versions") > 1).alias("resent_lines"))
    )
    joined = per_row.join(versions.withColumnRenamed("trans_date", "v_day"), F.col("trans_date").eqNullSafe(F.col("v_day")))
    return joined.select(
        "trans_date",
        "rows",
        "distinct_rows",
        "repeated_rows",
        "resent_lines",
        (F.col("repeated_rows") / F.col("rows")).cast("double").alias("repeat_share"),
    )


def customer_state_quality(customers: DataFrame, state_codes: DataFrame, bridge: DataFrame) -> DataFrame:
    """Per raw customer state spelling: accounts, the normalised code, and whether it is a known and an assigned territory.

    Explains which buyers fall outside territory commission and territory
    sales. The two lookups are distinct code lists, one row per code.
    """
    per_raw = customers.groupBy(F.col("customer_state").alias("raw_state")).agg(F.count(F.lit(1)).alias("accounts"))
    norm = F.upper(F.trim("raw_state"))
    known = state_codes.select(F.upper(F.trim("us_state_code_abbr")).alias("code")).distinct().withColumn("known", F.lit(True))
    assigned = bridge.select(F.upper(F.trim("us_state_code_abbr")).alias("code")).distinct().withColumn("assigned", F.lit(True))
    with_code = per_raw.withColumn("state", F.when((norm.isNull()) | (norm == ""), F.lit(None)).otherwise(norm))
    return (
        with_code.join(known, with_code["state"] == known["code"], "left")
        .drop("code")
        .join(assigned, with_code["state"] == assigned["code"], "left")
        .select(
            "raw_state",
            "state",
            "accounts",
            F.coalesce("known", F.lit(False)).alias("known_territory"),
            F.coalesce("assigned", F.lit(False)).alias("assigned_territory"),
        )
    )


def commission_coverage_by_day(order_detail: DataFrame, employee: DataFrame, bridge: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per business day: order totals, and how many of them meet at least one named assignment in force.

    Days whose totals meet no assignment earn no commission at all, for
    instance where the bridge has a gap; they show as uncovered.
    """
    from tallyhouse.operators.interval_join import expand_intervals, date_bounds
    from tallyhouse.operators.lookups import named_assignments
    from tallyhouse.plans.marts import order_totals

    totals = order_totals(order_detail).where(F.col("trans_date").isNotNull())
    lo, hi = date_bounds(order_detail, "trans_date")
    assignments = named_assignments(employee, bridge, state_codes)
    if lo is None:
        active = assignments.select(F.lit(None).cast("date").alias("trans_date"), F.lit(0).alias("assignments")).where(F.lit(False))
    else:
        active = (
            expand_intervals(assignments, "comm_start_eff_date", "comm_end_eff_date", lo, hi, "trans_date")
            .groupBy("trans_date")
            .agg(F.count(F.lit(1)).alias("assignments"))
        )
    per_day = totals.groupBy("trans_date").agg(F.count(F.lit(1)).alias("order_totals"))
    # one row per calendar day on each side
    return per_day.join(active, "trans_date", "left").select(
        "trans_date",
        "order_totals",
        F.coalesce("assignments", F.lit(0)).cast("bigint").alias("assignments_in_force"),
        F.when(F.coalesce("assignments", F.lit(0)) > 0, F.col("order_totals")).otherwise(F.lit(0)).cast("bigint").alias("covered_totals"),
        F.when(F.coalesce("assignments", F.lit(0)) == 0, F.col("order_totals")).otherwise(F.lit(0)).cast("bigint").alias("uncovered_totals"),
    )


# ---------------------------------------------------------------- jobs


def customer_state_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return customer_state_quality(t.customers, t.us_state_codes, t.us_state_reg_emp_br)


def commission_coverage_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return commission_coverage_by_day(t.order_detail, t.employee, t.us_state_reg_emp_br, t.us_state_codes)


def booking_lag_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return booking_lag_by_month(SourceTables(spark, source_dir).order_detail)


def duplicate_rates_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rates_by_day(SourceTables(spark, source_dir).order_detail)


def dedupe_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedupe_order_lines(SourceTables(spark, source_dir).order_detail)


def normalize_order_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalize_order_status(SourceTables(spark, source_dir).order_detail)


def quarantine_order_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return quarantine_order_lines(t.order_detail, t.products, t.customers, new_run_dir(spark, "quarantine"))


def orphan_references_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_references_report(SourceTables(spark, source_dir))


def bridge_overlap_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bridge_overlap_report(SourceTables(spark, source_dir).us_state_reg_emp_br)


def territory_assignment_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return territory_assignment_history(SourceTables(spark, source_dir).us_state_reg_emp_br)


def bridge_snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Assignments added, removed or given another end from one snapshot to the next.

    Repeated rows, ids and regions make no difference: within a snapshot, an
    assignment is a territory, an employee and a first day, and its end is the
    latest of its rows, an open one being the latest of all.
    """
    key = ["us_state_code_abbr", "employee_id", "comm_start_eff_date"]
    open_end = F.count_if(F.col("comm_end_eff_date").isNull()) > 0
    ends = snapshots.groupBy("snapshot_date", *key).agg(F.when(~open_end, F.max("comm_end_eff_date")).alias("end"))
    days = snapshots.select("snapshot_date").distinct()  # one row per snapshot taken
    following = days.withColumn("next_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))).where("next_date is not null")
    old = ends.join(following, "snapshot_date").select(F.col("next_date").alias("snapshot_date"), *key, F.col("end").alias("old_end"), F.lit(1).alias("was"))
    new = ends.join(following.select(F.col("next_date").alias("snapshot_date")), "snapshot_date").withColumnRenamed("end", "new_end").withColumn("is", F.lit(1))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(~F.col("old_end").eqNullSafe(F.col("new_end")), "end_changed")
    both = new.join(old, ["snapshot_date", *key], "full").withColumn("change", change)
    return both.where("change is not null").select("snapshot_date", *key, "change", "old_end", "new_end")


def bridge_snapshot_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bridge_snapshot_diff(spark.read.parquet(source_path(source_dir, "us_state_reg_emp_br_snapshots")))


def territory_assignments_as_of_job(spark: SparkSession, source_dir: str, day=AS_OF_DAY) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return territory_assignments_as_of(t.us_state_reg_emp_br, t.employee, t.us_state_codes, as_date(day))


def price_mismatch_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return price_mismatch_report(t.order_detail, t.products)


def conform_order_detail_types_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_order_detail_types(SourceTables(spark, source_dir).order_detail)


def late_arrivals_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrivals_by_day(SourceTables(spark, source_dir).order_detail)


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

DEDUPE_ORDER_LINES_SQL = """
SELECT *, COUNT(*) AS copies FROM order_detail GROUP BY ALL
"""

NORMALIZE_ORDER_STATUS_SQL = """
SELECT order_status AS raw_status,
       CASE WHEN upper(trim(order_status)) IN ('COMPLETE','PENDING_PAYMENT','PROCESSING','PENDING','CLOSED','ON_HOLD',
                  'SUSPECTED_FRAUD','CANCELED','PAYMENT_REVIEW') THEN upper(trim(order_status)) ELSE 'UNKNOWN' END AS status,
       COUNT(*) AS line_count
FROM order_detail GROUP BY order_status
"""

QUARANTINE_ORDER_LINES_SQL = """
SELECT l.order_item_id, l.updated_at,
  CASE WHEN l.trans_date IS NULL THEN 'null_trans_date'
       WHEN l.order_item_order_id IS NULL OR l.order_item_order_id <> l.order_id THEN 'null_order_link'
       WHEN l.order_status IS NULL OR upper(trim(l.order_status)) NOT IN ('COMPLETE','PENDING_PAYMENT','PROCESSING',
            'PENDING','CLOSED','ON_HOLD','SUSPECTED_FRAUD','CANCELED','PAYMENT_REVIEW') THEN 'bad_status'
       WHEN l.order_item_quantity IS NULL OR l.order_item_quantity < 1 THEN 'bad_quantity'
       WHEN l.order_item_subtotal IS NULL OR l.order_item_product_price IS NULL THEN 'null_amount'
       WHEN abs(CAST(l.order_item_subtotal AS DECIMAL(18,4))
                - CAST(l.order_item_quantity AS DECIMAL(18,4)) * CAST(l.order_item_product_price AS DECIMAL(18,4))) > 0.005
            THEN 'amount_mismatch'
       WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.order_item_product_id) THEN 'unknown_product'
       WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.order_customer_id) THEN 'unknown_customer'
  END AS reason
FROM order_detail l
"""

ORPHAN_REFERENCES_REPORT_SQL = """
WITH r(child, parent, v, ok) AS (
  SELECT 'order_detail.order_customer_id', 'customers.customer_id', o.order_customer_id,
         o.order_customer_id IN (SELECT customer_id FROM customers) FROM order_detail o
  UNION ALL SELECT 'order_detail.order_item_product_id', 'products.product_id', o.order_item_product_id,
         o.order_item_product_id IN (SELECT product_id FROM products) FROM order_detail o
  UNION ALL SELECT 'products.product_category_id', 'categories.category_id', p.product_category_id,
         p.product_category_id IN (SELECT category_id FROM categories) FROM products p
  UNION ALL SELECT 'categories.category_department_id', 'departments.department_id', c.category_department_id,
         c.category_department_id IN (SELECT department_id FROM departments) FROM categories c
  UNION ALL SELECT 'us_state_reg_emp_br.employee_id', 'employee.employee_id', b.employee_id,
         b.employee_id IN (SELECT employee_id FROM employee) FROM us_state_reg_emp_br b
  UNION ALL SELECT 'us_state_reg_emp_br.us_state_code_abbr', 'us_state_codes.us_state_code_abbr', b.us_state_code_abbr,
         b.us_state_code_abbr IN (SELECT us_state_code_abbr FROM us_state_codes) FROM us_state_reg_emp_br b
  UNION ALL SELECT 'us_state_reg_emp_br.us_region_id', 'us_regions.us_region_id', b.us_region_id,
         b.us_region_id IN (SELECT us_region_id FROM us_regions) FROM us_state_reg_emp_br b)
SELECT child, parent,
       COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT ok) AS orphan_rows,
       COUNT(DISTINCT v) FILTER (WHERE v IS NOT NULL AND NOT ok) AS orphan_values,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_rows
FROM r GROUP BY child, parent
"""

BRIDGE_OVERLAP_REPORT_SQL = """
WITH a AS (SELECT DISTINCT us_state_code_abbr, employee_id, comm_start_eff_date AS s, comm_end_eff_date AS e
           FROM us_state_reg_emp_br
           WHERE comm_start_eff_date IS NOT NULL AND comm_end_eff_date IS NOT NULL AND comm_start_eff_date <= comm_end_eff_date)
SELECT x.us_state_code_abbr, x.employee_id AS employee_a, x.s AS start_a, x.e AS end_a,
       y.employee_id AS employee_b, y.s AS start_b, y.e AS end_b,
       CAST(LEAST(x.e, y.e) - GREATEST(x.s, y.s) + 1 AS INTEGER) AS overlap_days
FROM a x JOIN a y ON x.us_state_code_abbr = y.us_state_code_abbr AND x.s <= y.e AND y.s <= x.e
 AND (x.s, x.employee_id, x.e) < (y.s, y.employee_id, y.e)
"""

TERRITORY_ASSIGNMENTS_AS_OF_SQL = """
SELECT b.us_state_code_abbr, s.us_state_code_name, b.employee_id, e.employee_name,
       CAST(e.commission_rate AS DECIMAL(8,2)) AS commission_rate, b.assignment_rows
FROM (SELECT us_state_code_abbr, employee_id, COUNT(*) AS assignment_rows FROM us_state_reg_emp_br
      WHERE comm_start_eff_date <= DATE '2017-07-01'
        AND (comm_end_eff_date IS NULL OR DATE '2017-07-01' <= comm_end_eff_date)
      GROUP BY 1, 2) b
LEFT JOIN us_state_codes s ON s.us_state_code_abbr = b.us_state_code_abbr
LEFT JOIN employee e ON e.employee_id = b.employee_id
"""

PRICE_MISMATCH_REPORT_SQL = """
SELECT DISTINCT l.order_item_id, p.product_id, l.order_item_product_price AS charged_price,
       p.product_price AS catalogue_price, l.order_item_product_price - p.product_price AS difference
FROM order_detail l JOIN products p ON l.order_item_product_id = p.product_id
WHERE l.order_item_product_price IS NOT NULL AND p.product_price IS NOT NULL
  AND abs(l.order_item_product_price - p.product_price) > 0.005
"""

CONFORM_ORDER_DETAIL_TYPES_SQL = """
SELECT order_id, strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date, order_customer_id, order_status,
       order_item_id, order_item_order_id, order_item_product_id, order_item_quantity,
       CAST(order_item_subtotal AS DECIMAL(8,2)) AS order_item_subtotal,
       CAST(order_item_product_price AS DECIMAL(8,2)) AS order_item_product_price, trans_date,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at
FROM order_detail
"""

LATE_ARRIVALS_BY_DAY_SQL = """
SELECT trans_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE updated_at >= CAST(trans_date + INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows,
       COUNT(*) FILTER (WHERE updated_at >= CAST(trans_date + INTERVAL 2 DAY AS TIMESTAMP)) / COUNT(*) AS late_share,
       CAST(MAX(CASE WHEN updated_at >= CAST(trans_date + INTERVAL 2 DAY AS TIMESTAMP)
                     THEN CAST(updated_at AS DATE) - trans_date END) AS INTEGER) AS max_delay_days
FROM order_detail WHERE trans_date IS NOT NULL GROUP BY trans_date
"""

TERRITORY_ASSIGNMENT_HISTORY_SQL = """
WITH r AS (
  SELECT us_state_code_abbr, employee_id, comm_start_eff_date AS s, COALESCE(comm_end_eff_date, DATE '9999-12-31') AS e
  FROM us_state_reg_emp_br WHERE comm_end_eff_date IS NULL OR comm_start_eff_date <= comm_end_eff_date),
f AS (
  SELECT *, MAX(e) OVER (PARTITION BY us_state_code_abbr, employee_id ORDER BY s, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM r),
g AS (
  SELECT *, SUM(CASE WHEN prev_end IS NULL OR s > prev_end + INTERVAL 1 DAY THEN 1 ELSE 0 END)
            OVER (PARTITION BY us_state_code_abbr, employee_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT us_state_code_abbr, employee_id, MIN(s) AS valid_from,
       CASE WHEN MAX(e) = DATE '9999-12-31' THEN NULL ELSE MAX(e) END AS valid_to, COUNT(*) AS source_rows
FROM g GROUP BY us_state_code_abbr, employee_id, run
"""

BOOKING_LAG_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE trans_date - CAST(order_date AS DATE) = 0) AS same_day,
       COUNT(*) FILTER (WHERE trans_date - CAST(order_date AS DATE) = 1) AS lag_1,
       COUNT(*) FILTER (WHERE trans_date - CAST(order_date AS DATE) = 2) AS lag_2,
       COUNT(*) FILTER (WHERE trans_date - CAST(order_date AS DATE) = 3) AS lag_3,
       COUNT(*) FILTER (WHERE trans_date - CAST(order_date AS DATE) < 0 OR trans_date - CAST(order_date AS DATE) > 3) AS lag_other,
       COUNT(*) FILTER (WHERE trans_date IS NULL) AS no_trans_date,
       CAST(MAX(trans_date - CAST(order_date AS DATE)) AS INTEGER) AS max_lag_days
FROM order_detail GROUP BY 1
"""

DUPLICATE_RATES_BY_DAY_SQL = """
WITH c AS (SELECT *, COUNT(*) AS copies FROM order_detail GROUP BY ALL),
r AS (SELECT trans_date, SUM(copies) AS rows, COUNT(*) AS distinct_rows, SUM(copies - 1) AS repeated_rows FROM c GROUP BY trans_date),
v AS (SELECT trans_date, COUNT(*) FILTER (WHERE n > 1) AS resent_lines
      FROM (SELECT trans_date, order_item_id, COUNT(DISTINCT updated_at) AS n FROM c GROUP BY 1, 2) GROUP BY trans_date)
SELECT r.trans_date, CAST(r.rows AS BIGINT), r.distinct_rows, CAST(r.repeated_rows AS BIGINT), v.resent_lines,
       r.repeated_rows / r.rows AS repeat_share
FROM r JOIN v ON r.trans_date IS NOT DISTINCT FROM v.trans_date
"""

CUSTOMER_STATE_QUALITY_SQL = """
WITH r AS (SELECT customer_state AS raw_state, COUNT(*) AS accounts FROM customers GROUP BY customer_state),
n AS (SELECT raw_state, CASE WHEN raw_state IS NULL OR trim(raw_state) = '' THEN NULL ELSE upper(trim(raw_state)) END AS state, accounts FROM r)
SELECT raw_state, state, accounts,
       state IN (SELECT upper(trim(us_state_code_abbr)) FROM us_state_codes) IS TRUE AS known_territory,
       state IN (SELECT upper(trim(us_state_code_abbr)) FROM us_state_reg_emp_br) IS TRUE AS assigned_territory
FROM n
"""

COMMISSION_COVERAGE_BY_DAY_SQL = """
WITH totals AS (SELECT DISTINCT order_id, order_status, trans_date FROM order_detail WHERE trans_date IS NOT NULL),
named AS (
  SELECT DISTINCT e.employee_name, CAST(e.commission_rate AS DECIMAL(8,2)) AS commission_rate,
         b.us_state_code_abbr, b.comm_start_eff_date, b.comm_end_eff_date
  FROM us_state_reg_emp_br b JOIN employee e ON e.employee_id = b.employee_id
  JOIN us_state_codes s ON s.us_state_code_abbr = b.us_state_code_abbr),
days AS (SELECT trans_date, COUNT(*) AS order_totals FROM totals GROUP BY trans_date),
act AS (SELECT d.trans_date, COUNT(n.employee_name) AS a FROM days d
        LEFT JOIN named n ON d.trans_date BETWEEN n.comm_start_eff_date AND n.comm_end_eff_date GROUP BY d.trans_date)
SELECT d.trans_date, d.order_totals, act.a AS assignments_in_force,
       CASE WHEN act.a > 0 THEN d.order_totals ELSE 0 END AS covered_totals,
       CASE WHEN act.a = 0 THEN d.order_totals ELSE 0 END AS uncovered_totals
FROM days d JOIN act USING (trans_date)
"""

BRIDGE_SNAPSHOT_DIFF_SQL = """
WITH ends AS (
  SELECT snapshot_date, us_state_code_abbr, employee_id, comm_start_eff_date,
         MAX(COALESCE(comm_end_eff_date, DATE '9999-12-31')) AS e
  FROM us_state_reg_emp_br_snapshots GROUP BY ALL),
steps AS (
  SELECT snapshot_date AS was, LEAD(snapshot_date) OVER (ORDER BY snapshot_date) AS now
  FROM (SELECT DISTINCT snapshot_date FROM ends)),
o AS (SELECT s.now AS snapshot_date, us_state_code_abbr, employee_id, comm_start_eff_date, e FROM ends JOIN steps s ON snapshot_date = s.was AND s.now IS NOT NULL),
n AS (SELECT ends.* FROM ends JOIN steps s ON snapshot_date = s.now)
SELECT snapshot_date, us_state_code_abbr, employee_id, comm_start_eff_date,
       CASE WHEN o.e IS NULL THEN 'added' WHEN n.e IS NULL THEN 'removed' ELSE 'end_changed' END AS change,
       NULLIF(o.e, DATE '9999-12-31') AS old_end, NULLIF(n.e, DATE '9999-12-31') AS new_end
FROM o FULL JOIN n USING (snapshot_date, us_state_code_abbr, employee_id, comm_start_eff_date)
WHERE o.e IS DISTINCT FROM n.e
"""
