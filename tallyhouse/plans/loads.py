"""Loading the warehouse: full, partitioned, ranged, incremental and keyed loads, with reconciliation.

A load never trusts itself: after every write the target is read back and
its row count compared with the source's, and the results are appended to
an audit table. The source is any DataFrame (a Parquet extract, a JDBC
table, a staged text copy), read with an explicit schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.dates import as_date, in_closed_range, wall_clock
from tallyhouse.functions.money import to_money
from tallyhouse.operators.reconcile import reconcile_tables, reconcile_windows
from tallyhouse.operators.windows import window_count
from tallyhouse.plans.defaults import MART_HI, MART_LO, WINDOW_DAYS
from tallyhouse.schemas import MONEY_COLUMNS, ORDER_DETAIL, REFERENCE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES
from tallyhouse.session import new_run_dir
from tallyhouse.sinks.keyed import merge_latest, read_keyed_table
from tallyhouse.sinks.warehouse import (
    table_exists,
    audit_append,
    load_append,
    load_overwrite,
    load_partitioned,
    load_static_partition,
    partition_last,
    replace_partition_range,
)
from tallyhouse.sources.delimited import read_delimited, stage_delimited
from tallyhouse.sources.tables import SourceTables

ORDER_DETAIL_COLUMNS = [f.name for f in ORDER_DETAIL.fields]
INCREMENTAL_AS_OF = dt.date(2018, 12, 31)


class LoadValidationError(RuntimeError):
    """A load or copy whose target count differs from its source count."""


@dataclass(frozen=True)
class TableSpec:
    """One manifest entry: which source table lands where, and how."""

    source: str
    target: str
    partition_col: str | None = None
    split_col: str | None = None
    money_to_decimal: bool = False
    staged: bool = False

    @property
    def mode(self) -> str:
        return "partitioned" if self.partition_col else "full"


#: Columns by whose ranges tables are extracted; tables without one are extracted whole.
SPLIT_COLUMNS = {
    "order_detail": "trans_date",
    "employee": "employee_id",
    "us_regions": "us_region_id",
    "us_state_codes": "us_state_code_id",
    "us_state_reg_emp_br": "us_bridge_id",
}

# The warehouse manifest: order_detail in daily partitions, the rest replaced whole.
DEFAULT_MANIFEST: tuple[TableSpec, ...] = tuple(
    TableSpec(name, name, partition_col="trans_date" if name == "order_detail" else None, split_col=SPLIT_COLUMNS.get(name)) for name in SOURCE_TABLES
)


class Warehouse:
    """Folder layout of the warehouse: one Parquet folder per table plus the audit history."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/_audit"

    @property
    def staging_root(self) -> str:
        return f"{self.root}/_staging"

    def read(self, spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(table))


def conform_money(df: DataFrame, table: str) -> DataFrame:
    """Money columns of a table as decimal(8,2), other columns unchanged."""
    money = set(MONEY_COLUMNS.get(table, ()))
    return df.select(*[to_money(c).alias(c) if c in money else F.col(c) for c in df.columns])


def _counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> dict[str, tuple[int, int]]:
    """Source and target counts of several tables, computed in one Spark job."""
    res = reconcile_tables({k: v[0] for k, v in pairs.items()}, {k: v[1] for k, v in pairs.items()})
    return {r["table_name"]: (r["source_rows"], r["target_rows"]) for r in res.collect()}


def ingest_tables(
    spark: SparkSession,
    read_source: Callable[[str], DataFrame],
    warehouse: Warehouse,
    specs: Iterable[TableSpec] = DEFAULT_MANIFEST,
    lo: dt.date | None = None,
    hi: dt.date | None = None,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Load every manifest table in its mode, validate counts, append and return the audit rows.

    Partitioned tables replace the partitions of [lo, hi] (NULL bounds:
    unbounded; with both NULL the whole table, NULL days included); the
    others are replaced whole. Reruns replace, never append. With both
    bounds given, partitioned tables are also reconciled per load window of
    ``window_days`` days, into the window audit.
    """
    if window_days < 1:
        raise ValueError("window size must be at least 1 day")
    specs = list(specs)

    def load(spec: TableSpec) -> tuple[str, tuple[DataFrame, DataFrame]]:
        src = read_source(spec.source)
        if spec.money_to_decimal:
            src = conform_money(src, spec.source)
        path = warehouse.path(spec.target)
        written = src
        if spec.staged:
            stage_path = f"{warehouse.staging_root}/{spec.target}"
            stage_delimited(src, stage_path)
            written = read_delimited(spark, stage_path, src.schema)
        if spec.partition_col:
            replace_partition_range(written, path, spec.partition_col, lo, hi)
            in_range = in_closed_range(spec.partition_col, lo, hi)
            back = spark.read.schema(src.schema).parquet(path)
            return spec.source, (src.where(in_range), back.where(in_range))
        load_overwrite(written, path)
        return spec.source, (src, spark.read.schema(src.schema).parquet(path))

    # tables load concurrently: Spark runs the jobs of several threads side by side
    with ThreadPoolExecutor(max_workers=min(4, max(1, len(specs)))) as pool:
        checks = dict(pool.map(load, specs))
    counts = _counts(checks)
    if lo is not None and hi is not None:
        for spec in specs:
            if spec.partition_col:
                src, back = checks[spec.source]
                per_window = reconcile_windows(src, back, spec.partition_col, lo, hi, window_days)
                audit_append(
                    per_window.select(F.lit(spec.source).alias("table_name"), "window_start", "window_end", "source_rows", "target_rows", "matches"),
                    f"{warehouse.audit_path}_windows",
                )
    rows = [
        (s.source, s.mode, counts[s.source][0], counts[s.source][1], counts[s.source][0] == counts[s.source][1])
        for s in specs
    ]
    audit = spark.createDataFrame(
        rows, "table_name string, load_mode string, source_rows long, target_rows long, matches boolean"
    )
    audit_append(audit, warehouse.audit_path)
    return audit


def full_load_with_staging(
    spark: SparkSession, source: DataFrame, table: str, warehouse: Warehouse, schema: T.StructType
) -> DataFrame:
    """Source -> \\x01 staging text -> warehouse Parquet, replacing both; fails on a count mismatch."""
    stage_path = f"{warehouse.staging_root}/{table}"
    stage_delimited(source, stage_path)
    staged = read_delimited(spark, stage_path, schema)
    path = warehouse.path(table)
    load_overwrite(staged, path)
    back = spark.read.schema(schema).parquet(path)
    src_n, tgt_n = _counts({table: (source, back)})[table]
    audit = spark.createDataFrame(
        [(table, "full", src_n, tgt_n, src_n == tgt_n)],
        "table_name string, load_mode string, source_rows long, target_rows long, matches boolean",
    )
    audit_append(audit, warehouse.audit_path)
    if src_n != tgt_n:
        raise LoadValidationError(f"{table}: source has {src_n} rows, warehouse {tgt_n}")
    return back


def full_load_reference_tables(
    spark: SparkSession, read_source: Callable[[str], DataFrame], warehouse: Warehouse, tables=REFERENCE_TABLES
) -> DataFrame:
    """Replace each small reference table whole (money as decimal(8,2)) and validate counts."""
    specs = [TableSpec(t, t, money_to_decimal=True) for t in tables]
    audit = ingest_tables(spark, read_source, warehouse, specs)
    return audit.select("table_name", "source_rows", "target_rows", "matches")


def backfill(
    source: DataFrame, warehouse: Warehouse, table: str, col: str, lo: dt.date, hi: dt.date, n: int = WINDOW_DAYS
) -> DataFrame:
    """Load an explicit range into daily partitions and reconcile it window by window."""
    window_count(lo, hi, n)  # rejects n < 1
    spark = source.sparkSession
    path = warehouse.path(table)
    replace_partition_range(source, path, col, lo, hi)
    if table_exists(spark, path):
        target = spark.read.schema(source.schema).parquet(path)
    else:
        target = source.where(F.lit(False))
    result = reconcile_windows(source, target, col, lo, hi, n)
    audit = result.select(
        F.lit(table).alias("table_name"), "window_start", "window_end", "source_rows", "target_rows", "matches"
    )
    audit_append(audit, f"{warehouse.audit_path}_windows")
    return result.select("window_start", "window_end", "source_rows", "target_rows", "matches")


def high_water_mark(spark: SparkSession, path: str, col: str, schema: T.StructType) -> dt.date | None:
    """Latest loaded day of a partitioned table; None when the table is missing or empty."""
    if not table_exists(spark, path):
        return None
    return spark.read.schema(schema).parquet(path).agg(F.max(col)).first()[0]


JOURNAL_SCHEMA = "run_id string, first_day date, last_day date, state string, at timestamp"


def _unfinished_start(spark: SparkSession, journal: str) -> tuple[bool, dt.date | None]:
    """Whether runs started after the last finished run and never finished, and the earliest first day among them.

    The day is None when one of them was a first load, which begins with the
    source's first day. A finished run covers everything an earlier unfinished run had started
    (it began at or before that run's first day), so only later ones count.
    """
    if not table_exists(spark, journal):
        return False, None
    rows = spark.read.schema(JOURNAL_SCHEMA).parquet(journal)
    done = rows.where(F.col("state") == "done")
    last_done = done.agg(F.max("at")).first()[0]
    open_runs = rows.where(F.col("state") == "started").join(done.select("run_id"), "run_id", "left_anti")
    if last_done is not None:
        open_runs = open_runs.where(F.col("at") > F.lit(last_done))
    runs, dated, first = open_runs.agg(F.count(F.lit(1)), F.count("first_day"), F.min("first_day")).first()
    return runs > 0, first if runs == dated else None


def _journal(spark: SparkSession, journal: str, run_id: str, first: dt.date | None, last: dt.date, state: str) -> None:
    row = spark.createDataFrame([(run_id, first, last, state)], "run_id string, first_day date, last_day date, state string")
    row.withColumn("at", F.current_timestamp()).write.mode("append").parquet(journal)


def incremental_load(
    source: DataFrame,
    path: str,
    col: str,
    as_of: dt.date,
    schema: T.StructType,
    journal: str | None = None,
    then: Callable[[dt.date | None, dt.date], None] | None = None,
) -> tuple[dt.date | None, dt.date | None, int, int]:
    """Load source days after the target's high-water mark up to ``as_of``.

    Returns (first day, last day, source rows, target rows) of the loaded
    range, or (None, None, 0, 0) when the source has nothing new, in which
    case nothing is written. The
    days are written by dynamic partition overwrite, so loading a day twice
    replaces it instead of doubling it. Each run notes its range in a small
    append-only journal (``<path>_journal`` by default) before writing and
    again when reconciled; a run that starts after one that never finished
    reloads from that run's first day, so a stop part-way through a commit
    cannot leave a gap below the high-water mark. ``then`` is called with the
    loaded range once it is reconciled; only after it the run counts as
    finished, so work that depends on the load is made up for after a stop.
    NULL days are never loaded; late rows for loaded days need a reload.
    """
    import uuid

    spark = source.sparkSession
    journal = journal or f"{path.rstrip('/')}_journal"
    hwm = high_water_mark(spark, path, col, schema)
    first = None if hwm is None else hwm + dt.timedelta(days=1)
    unfinished, from_day = _unfinished_start(spark, journal)
    if unfinished:
        first = None if first is None or from_day is None else min(first, from_day)
    if first is not None and first > as_of:
        return None, None, 0, 0
    rows = source.where(F.col(col).isNotNull() & (F.col(col) <= F.lit(as_of)))
    if first is not None:
        rows = rows.where(F.col(col) >= F.lit(first))
    if rows.isEmpty():
        return None, None, 0, 0
    run_id = uuid.uuid4().hex
    _journal(spark, journal, run_id, first, as_of, "started")
    (
        partition_last(rows, col)
        .hint("rebalance", col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(col)
        .parquet(path)
    )
    in_range = F.col(col).isNotNull() & (F.col(col) <= F.lit(as_of))
    if first is not None:
        in_range = in_range & (F.col(col) >= F.lit(first))
    back = spark.read.schema(schema).parquet(path).where(in_range)
    src_n, tgt_n = _counts({"range": (rows, back)})["range"]
    if src_n != tgt_n:
        raise LoadValidationError(f"incremental range: source {src_n} rows, target {tgt_n}")
    if then is not None:
        then(first, as_of)
    _journal(spark, journal, run_id, first, as_of, "done")
    return first, as_of, src_n, tgt_n


def reload_late_partitions(
    source: DataFrame, path: str, col: str, loaded_through: dt.date, loaded_at: dt.datetime, schema: T.StructType
) -> DataFrame:
    """Replace every loaded day that received source rows after the load; report rows before and after.

    Affected days are found from the source's ``updated_at`` (one row per
    day, so the list is bounded by the calendar). Only those partitions are
    rewritten.
    """
    spark = source.sparkSession
    late_days = (
        source.where(
            F.col(col).isNotNull() & (F.col(col) <= F.lit(loaded_through)) & (F.col("updated_at") >= wall_clock(loaded_at))
        )
        .select(col)
        .distinct()
    )
    days = sorted(r[0] for r in late_days.collect())
    if not days:
        return spark.createDataFrame([], f"{col} date, rows_before long, rows_after long")
    target = spark.read.schema(schema).parquet(path)
    before = target.where(F.col(col).isin(days)).groupBy(col).agg(F.count(F.lit(1)).alias("rows_before")).collect()
    before_map = {r[0]: r[1] for r in before}
    rows = source.where(F.col(col).isin(days))
    (
        partition_last(rows, col)
        .hint("rebalance", col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(col)
        .parquet(path)
    )
    after = spark.read.schema(schema).parquet(path).where(F.col(col).isin(days))
    src_counts = rows.select(F.col(col), F.lit(1).alias("side")).unionByName(after.select(F.col(col), F.lit(2).alias("side")))
    per_day = src_counts.groupBy(col).agg(
        F.count_if(F.col("side") == 1).alias("source_rows"), F.count_if(F.col("side") == 2).alias("rows_after")
    ).collect()
    bad = [r[col] for r in per_day if r["source_rows"] != r["rows_after"]]
    if bad:
        raise LoadValidationError(f"reloaded days do not match the source: {bad[:5]}")
    out = [(r[col], int(before_map.get(r[col], 0)), int(r["rows_after"])) for r in per_day]
    return spark.createDataFrame(out, f"{col} date, rows_before long, rows_after long")


def provision_table(
    df: DataFrame, name: str, path: str, partition_col: str | None, table: str = "order_detail", fmt: str = "parquet"
) -> DataFrame:
    """Drop and recreate a catalog table shaped like ``df`` (money as decimal(8,2)), partition column last.

    ``fmt`` is ``parquet`` (Snappy) or ``delimited`` (the \x01 text layout of
    the staging area). The table is filled by the same write. Returns the
    created table's columns: position, column_name, data_type, is_partition.
    """
    from tallyhouse.sources.delimited import STAGING_SEP

    if fmt not in ("parquet", "delimited"):
        raise ValueError("fmt must be 'parquet' or 'delimited'")
    spark = df.sparkSession
    shaped = conform_money(df, table)
    if partition_col:
        shaped = partition_last(shaped, partition_col)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    writer = shaped.write.mode("overwrite").option("path", path)
    if partition_col:
        writer = writer.partitionBy(partition_col)
    if fmt == "parquet":
        writer.format("parquet").option("compression", "snappy").saveAsTable(name)
    else:
        writer.format("csv").option("sep", STAGING_SEP).option("nullValue", "\\N").saveAsTable(name)
    schema = spark.table(name).schema
    parts = {c.name for c in spark.catalog.listColumns(name) if c.isPartition}
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.name in parts) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, is_partition boolean")


def validate_transfer(
    spark: SparkSession,
    copies: dict[str, tuple[DataFrame, str]],
    output_path: str,
    landed_counts: dict[str, int] | None = None,
) -> DataFrame:
    """Compare each source with the copy landed at its path; write the result, then fail if any differs.

    ``copies`` maps a table name to (source, landed copy path).
    ``landed_counts`` are the rows each copy's write reported (see
    ``copy_table``); a table without one is counted from its landed files.
    The result is written to ``output_path`` before the failure is raised,
    so the failed transfer stays on record.
    """
    landed_counts = landed_counts or {}
    sources = {name: src for name, (src, _) in copies.items()}
    unread = {name: spark.read.parquet(p) for name, (_, p) in copies.items() if name not in landed_counts}
    src_counts = {}
    pairs = {name: (sources[name], unread.get(name, sources[name].limit(0))) for name in copies}
    for name, (s_n, t_n) in _counts(pairs).items():
        src_counts[name] = s_n
        if name not in landed_counts:
            landed_counts[name] = t_n
    rows = [(n, src_counts[n], landed_counts[n], src_counts[n] == landed_counts[n]) for n in copies]
    result = spark.createDataFrame(rows, "table_name string, source_rows long, landed_rows long, valid boolean")
    result.write.mode("overwrite").parquet(output_path)
    failed = [r[0] for r in rows if not r[3]]
    if failed:
        raise LoadValidationError(f"transfer failed for {', '.join(failed)}; results at {output_path}")
    return spark.read.parquet(output_path)


def copy_table(df: DataFrame, path: str) -> int:
    """Land a copy of a table; returns the rows the write itself saw go out.

    The count is taken by an ``Observation`` on the written DataFrame, so it
    costs no second pass over the source.
    """
    from pyspark.sql import Observation

    seen = Observation("landed")
    load_overwrite(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])


# ---------------------------------------------------------------- jobs


def _warehouse(spark: SparkSession, warehouse_root: str | None, label: str) -> Warehouse:
    return Warehouse(warehouse_root or new_run_dir(spark, label))


def ingest_manifest_tables_job(
    spark: SparkSession, source_dir: str, lo=None, hi=None, window_days: int = WINDOW_DAYS, warehouse_root: str | None = None
) -> DataFrame:
    t = SourceTables(spark, source_dir)
    wh = _warehouse(spark, warehouse_root, "warehouse")
    return ingest_tables(spark, t.table, wh, DEFAULT_MANIFEST, as_date(lo), as_date(hi), window_days)


def full_load_customers_job(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    wh = _warehouse(spark, warehouse_root, "warehouse")
    return full_load_with_staging(spark, t.customers, "customers", wh, SOURCE_SCHEMAS["customers"])


def full_load_reference_tables_job(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return full_load_reference_tables(spark, t.table, _warehouse(spark, warehouse_root, "warehouse"))


def backfill_order_detail_job(
    spark: SparkSession, source_dir: str, lo=MART_LO, hi=MART_HI, n: int = WINDOW_DAYS, warehouse_root: str | None = None
) -> DataFrame:
    t = SourceTables(spark, source_dir)
    wh = _warehouse(spark, warehouse_root, "warehouse")
    return backfill(t.order_detail, wh, "order_detail", "trans_date", as_date(lo), as_date(hi), n)


def stage_text_job(spark: SparkSession, source: DataFrame, schema: T.StructType, label: str) -> DataFrame:
    path = new_run_dir(spark, f"staging-{label}")
    stage_delimited(source, path)
    return read_delimited(spark, path, schema)


def stage_customers_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return stage_text_job(spark, t.customers, SOURCE_SCHEMAS["customers"], "customers")


def stage_order_detail_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return stage_text_job(spark, t.order_detail, ORDER_DETAIL, "order_detail")


def load_partitioned_order_detail_job(spark: SparkSession, source_dir: str, mode: str = "replace") -> DataFrame:
    t = SourceTables(spark, source_dir)
    path = new_run_dir(spark, "order_detail_partitioned")
    load_partitioned(t.order_detail, path, "trans_date", mode)
    return spark.read.schema(ORDER_DETAIL).parquet(path).select(*[c for c in ORDER_DETAIL_COLUMNS if c != "trans_date"], "trans_date")


def materialize_order_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tallyhouse.plans.marts import order_totals
    from tallyhouse.sinks.warehouse import materialize

    t = SourceTables(spark, source_dir)
    path = new_run_dir(spark, "order_totals")
    table = materialize(order_totals(t.order_detail), "order_totals_intermediate", path)
    return table.select("order_id", "order_status", "trans_date", "sales_amount", "number_of_orders")


def provision_order_detail_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = SourceTables(spark, source_dir)
    return provision_table(t.order_detail, "order_detail_warehouse", new_run_dir(spark, "order_detail_table"), "trans_date")


def split_scan_order_detail_job(spark: SparkSession, source_dir: str, n: int = 16) -> DataFrame:
    from tallyhouse.sources.jdbc import range_split_scan

    return range_split_scan(SourceTables(spark, source_dir).order_detail, "order_id", n)


__all__ = [
    "DEFAULT_MANIFEST",
    "LoadValidationError",
    "TableSpec",
    "Warehouse",
    "backfill",
    "copy_table",
    "full_load_reference_tables",
    "full_load_with_staging",
    "incremental_load",
    "ingest_tables",
    "load_append",
    "load_static_partition",
    "merge_latest",
    "provision_table",
    "read_keyed_table",
    "reload_late_partitions",
    "validate_transfer",
]


# ---------------------------------------------------------------- expected results as SQL (DuckDB dialect), checked by the tests

INGEST_MANIFEST_TABLES_SQL = """
SELECT 'order_detail' AS table_name, 'partitioned' AS load_mode, (SELECT COUNT(*) FROM order_detail) AS source_rows, (SELECT COUNT(*) FROM order_detail) AS target_rows, true AS matches
UNION ALL SELECT 'customers' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM customers) AS source_rows, (SELECT COUNT(*) FROM customers) AS target_rows, true AS matches
UNION ALL SELECT 'products' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM products) AS source_rows, (SELECT COUNT(*) FROM products) AS target_rows, true AS matches
UNION ALL SELECT 'categories' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM categories) AS source_rows, (SELECT COUNT(*) FROM categories) AS target_rows, true AS matches
UNION ALL SELECT 'departments' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM departments) AS source_rows, (SELECT COUNT(*) FROM departments) AS target_rows, true AS matches
UNION ALL SELECT 'employee' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM employee) AS source_rows, (SELECT COUNT(*) FROM employee) AS target_rows, true AS matches
UNION ALL SELECT 'us_regions' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM us_regions) AS source_rows, (SELECT COUNT(*) FROM us_regions) AS target_rows, true AS matches
UNION ALL SELECT 'us_state_codes' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM us_state_codes) AS source_rows, (SELECT COUNT(*) FROM us_state_codes) AS target_rows, true AS matches
UNION ALL SELECT 'us_state_reg_emp_br' AS table_name, 'full' AS load_mode, (SELECT COUNT(*) FROM us_state_reg_emp_br) AS source_rows, (SELECT COUNT(*) FROM us_state_reg_emp_br) AS target_rows, true AS matches
"""

FULL_LOAD_REFERENCE_TABLES_SQL = """
SELECT 'products' AS table_name, (SELECT COUNT(*) FROM products) AS source_rows, (SELECT COUNT(*) FROM products) AS target_rows, true AS matches
UNION ALL SELECT 'categories' AS table_name, (SELECT COUNT(*) FROM categories) AS source_rows, (SELECT COUNT(*) FROM categories) AS target_rows, true AS matches
UNION ALL SELECT 'departments' AS table_name, (SELECT COUNT(*) FROM departments) AS source_rows, (SELECT COUNT(*) FROM departments) AS target_rows, true AS matches
UNION ALL SELECT 'employee' AS table_name, (SELECT COUNT(*) FROM employee) AS source_rows, (SELECT COUNT(*) FROM employee) AS target_rows, true AS matches
UNION ALL SELECT 'us_regions' AS table_name, (SELECT COUNT(*) FROM us_regions) AS source_rows, (SELECT COUNT(*) FROM us_regions) AS target_rows, true AS matches
UNION ALL SELECT 'us_state_codes' AS table_name, (SELECT COUNT(*) FROM us_state_codes) AS source_rows, (SELECT COUNT(*) FROM us_state_codes) AS target_rows, true AS matches
UNION ALL SELECT 'us_state_reg_emp_br' AS table_name, (SELECT COUNT(*) FROM us_state_reg_emp_br) AS source_rows, (SELECT COUNT(*) FROM us_state_reg_emp_br) AS target_rows, true AS matches
"""

BACKFILL_ORDER_DETAIL_SQL = """
WITH w AS (
  SELECT CASE WHEN k = 0 THEN DATE '2017-06-24' ELSE CAST(DATE '2017-06-24' + INTERVAL (k * 7 + 1) DAY AS DATE) END AS window_start,
         LEAST(CAST(DATE '2017-06-24' + INTERVAL ((k + 1) * 7) DAY AS DATE), DATE '2017-08-29') AS window_end
  FROM range(0, 10) t(k))
SELECT window_start, window_end,
       (SELECT COUNT(*) FROM order_detail o WHERE o.trans_date BETWEEN w.window_start AND w.window_end) AS source_rows,
       (SELECT COUNT(*) FROM order_detail o WHERE o.trans_date BETWEEN w.window_start AND w.window_end) AS target_rows,
       true AS matches
FROM w WHERE window_start <= DATE '2017-08-29'
"""

PROVISION_ORDER_DETAIL_TABLE_SQL = """
SELECT * FROM (VALUES
  (1, 'order_id', 'bigint', false), (2, 'order_date', 'timestamp_ntz', false),
  (3, 'order_customer_id', 'bigint', false), (4, 'order_status', 'string', false),
  (5, 'order_item_id', 'bigint', false), (6, 'order_item_order_id', 'bigint', false),
  (7, 'order_item_product_id', 'bigint', false), (8, 'order_item_quantity', 'int', false),
  (9, 'order_item_subtotal', 'decimal(8,2)', false), (10, 'order_item_product_price', 'decimal(8,2)', false),
  (11, 'updated_at', 'timestamp_ntz', false), (12, 'trans_date', 'date', true))
"""
