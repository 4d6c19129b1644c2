import datetime as dt

import pytest

from tallyhouse.plans import quality
from tallyhouse.sources.tables import SourceTables
from tests.conftest import assert_same_rows

NAMES = [
    "dedupe_order_lines",
    "normalize_order_status",
    "quarantine_order_lines",
    "orphan_references_report",
    "bridge_overlap_report",
    "territory_assignments_as_of",
    "price_mismatch_report",
    "conform_order_detail_types",
    "late_arrivals_by_day",
    "territory_assignment_history",
    "booking_lag_by_month",
    "duplicate_rates_by_day",
    "customer_state_quality",
    "commission_coverage_by_day",
]


@pytest.mark.parametrize("name", NAMES)
def test_quality_report_matches_sql(spark, odd, name):
    df = getattr(quality, f"{name}_job")(spark, odd)
    assert_same_rows(df, odd, getattr(quality, f"{name.upper()}_SQL"))


def _brute_history(rows):
    far = dt.date(9999, 12, 31)
    out = []
    groups = {}
    for abbr, emp, s, e in rows:
        if e is not None and s > e:
            continue
        groups.setdefault((abbr, emp), []).append((s, e if e is not None else far))
    for (abbr, emp), ivs in groups.items():
        ivs.sort()
        runs = []
        for s, e in ivs:
            if runs and (runs[-1][1] == far or s <= runs[-1][1] + dt.timedelta(days=1)):
                runs[-1][1] = max(runs[-1][1], e)
                runs[-1][2] += 1
            else:
                runs.append([s, e, 1])
        for s, e, n in runs:
            out.append((abbr, emp, s, None if e == far else e, n))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


def test_assignment_history_matches_sweep(spark, odd):
    b = SourceTables(spark, odd).us_state_reg_emp_br
    rows = [tuple(r) for r in b.select("us_state_code_abbr", "employee_id", "comm_start_eff_date", "comm_end_eff_date").collect()]
    got = sorted((tuple(r) for r in quality.territory_assignment_history(b).collect()), key=lambda r: (r[0], r[1], r[2]))
    assert got == _brute_history(rows)


def test_assignment_history_touching_and_open(spark):
    d = dt.date
    rows = [
        ("AA", 1, d(2020, 1, 1), d(2020, 1, 10)),
        ("AA", 1, d(2020, 1, 11), d(2020, 1, 20)),  # touches: merges
        ("AA", 1, d(2020, 1, 22), None),  # gap, then open
        ("AA", 1, d(2020, 2, 1), d(2020, 2, 5)),  # inside the open run
        ("AA", 2, d(2020, 3, 2), d(2020, 3, 1)),  # start after end: dropped
    ]
    df = spark.createDataFrame(rows, "us_state_code_abbr string, employee_id long, comm_start_eff_date date, comm_end_eff_date date")
    got = sorted(tuple(r) for r in quality.territory_assignment_history(df).collect())
    assert got == [("AA", 1, d(2020, 1, 1), d(2020, 1, 20), 2), ("AA", 1, d(2020, 1, 22), None, 2)]


def test_quarantine_splits_into_clean_and_bad_tables(spark, odd, tmp_path):
    t = SourceTables(spark, odd)
    out = quality.quarantine_order_lines(t.order_detail, t.products, t.customers, str(tmp_path / "lines"))
    total = t.order_detail.count()
    assert out.count() == total
    good = spark.read.parquet(str(tmp_path / "lines" / "outcome=clean"))
    assert good.where("reason IS NOT NULL").count() == 0
    good = good.count()
    bad = spark.read.parquet(str(tmp_path / "lines" / "outcome=quarantine"))
    assert good + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= set(quality.QUARANTINE_RULES)


def test_bridge_overlaps_match_brute_force(spark):
    d = dt.date
    rows = [
        ("AA", 1, d(2016, 1, 1), d(2018, 12, 31)),
        ("AA", 2, d(2018, 12, 31), d(2019, 3, 1)),  # shares exactly one day
        ("AA", 3, d(2019, 3, 2), d(2019, 4, 1)),  # starts the day after 2 ends: no overlap with 2
        ("AA", 1, d(2016, 1, 1), d(2018, 12, 31)),  # repeated row counts once
        ("AA", 4, d(2016, 1, 1), d(2018, 12, 31)),  # same interval, other employee
        ("BB", 1, d(2017, 5, 5), d(2017, 5, 4)),  # start after end: left out
        ("BB", 2, d(2017, 1, 1), None),  # open: left out
        ("aa ", 5, d(2016, 1, 1), d(2020, 1, 1)),  # other territory text
    ]
    df = spark.createDataFrame(rows, "us_state_code_abbr string, employee_id long, comm_start_eff_date date, comm_end_eff_date date")
    got = sorted(tuple(r) for r in quality.bridge_overlap_report(df).collect())
    a = sorted({r for r in rows if r[2] is not None and r[3] is not None and r[2] <= r[3]})
    want = []
    for i, x in enumerate(a):
        for y in a[i + 1 :]:
            if x[0] != y[0]:
                continue
            lo, hi = max(x[2], y[2]), min(x[3], y[3])
            if lo <= hi:
                p, q = sorted([x, y], key=lambda r: (r[2], r[1], r[3]))
                want.append((x[0], p[1], p[2], p[3], q[1], q[2], q[3], (hi - lo).days + 1))
    assert got == sorted(want)
    assert len(got) == 3


def test_snapshot_diff_matches_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(quality.bridge_snapshot_diff_job(spark, folder), folder, quality.BRIDGE_SNAPSHOT_DIFF_SQL)
