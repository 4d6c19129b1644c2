import datetime as dt
from decimal import Decimal

import pytest

from tallyhouse.functions.money import commission, to_money


def test_money_rounds_half_away_from_zero_and_overflow_fails(spark):
    df = spark.createDataFrame([(0.125,), (-0.125,), (0.091,), (None,)], "x double")
    got = [r[0] for r in df.select(to_money("x")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.09"), None]
    with pytest.raises(Exception):
        spark.createDataFrame([(1_000_000.0,)], "x double").select(to_money("x")).collect()
    r = spark.createDataFrame([(Decimal("0.13"), Decimal("10.50"))], "r decimal(8,2), a decimal(18,2)")
    assert r.select(commission("r", "a")).first()[0] == Decimal("1.37")
