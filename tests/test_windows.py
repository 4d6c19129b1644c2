import datetime as dt

import pytest

from tallyhouse.operators.windows import window_bounds, window_count, windows_frame


def d(s):
    return dt.date.fromisoformat(s)


def test_golden_windows():
    ends = [e for _, _, e in window_bounds(d("2016-12-25"), d("2017-02-27"), 10)]
    assert [e.isoformat()[5:] for e in ends] == ["01-04", "01-14", "01-24", "02-03", "02-13", "02-23", "02-27"]


def test_window_edge_cases(spark):
    assert window_bounds(d("2020-01-01"), d("2020-01-01"), 7) == [(0, d("2020-01-01"), d("2020-01-01"))]
    assert window_bounds(d("2020-01-02"), d("2020-01-01"), 7) == []
    with pytest.raises(ValueError):
        window_count(d("2020-01-01"), d("2020-02-01"), 0)
    lo, hi = d("2017-06-24"), d("2017-08-29")
    frame = [tuple(r) for r in windows_frame(spark, lo, hi, 7).orderBy("window_index").collect()]
    assert frame == window_bounds(lo, hi, 7)
    covered = []
    for _, s, e in frame:
        covered += [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]
    assert covered == [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
