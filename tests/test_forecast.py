import datetime as dt

from pyspark.sql import functions as F

from tallyhouse.plans.forecast import department_sales_forecast, weekday_index_forecast


def test_forecast_reproduces_an_exact_weekly_pattern(spark):
    start = dt.date(2020, 1, 6)
    pattern = [10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0]
    rows = [("d", start + dt.timedelta(days=i), pattern[i % 7]) for i in range(52 * 7)]
    daily = spark.createDataFrame(rows, "department_name string, trans_date date, day_sales double")
    out = weekday_index_forecast(daily, horizon=14).orderBy("forecast_date").collect()
    assert [r.horizon for r in out] == list(range(1, 15))
    last = start + dt.timedelta(days=52 * 7 - 1)
    for r in out:
        assert r.forecast_date == last + dt.timedelta(days=r.horizon)
        assert abs(r.forecast_sales - pattern[(r.forecast_date - start).days % 7]) < 1e-9


def test_backtests_beat_a_flat_recent_mean(spark, data_root):
    from tallyhouse.plans.sales import daily_department_calendar, department_lines
    from tallyhouse.sources.tables import SourceTables

    daily = daily_department_calendar(department_lines(SourceTables(spark, f"{data_root}/sf0.1"))).cache()
    last = daily.agg(F.max("trans_date")).first()[0]
    model_err, flat_err = [], []
    for back in (28, 56, 84, 112):
        cut = last - dt.timedelta(days=back)
        train = daily.where(F.col("trans_date") <= F.lit(cut))
        held = {
            (r.department_name, r.trans_date): float(r.day_sales)
            for r in daily.where((F.col("trans_date") > F.lit(cut)) & (F.col("trans_date") <= F.lit(cut + dt.timedelta(days=28)))).collect()
        }
        fc = weekday_index_forecast(train, horizon=28).collect()
        assert len(fc) == len(held)
        model_err.append(sum(abs(r.forecast_sales - held[(r.department_name, r.forecast_date)]) for r in fc) / len(fc))
        flat = {
            r[0]: float(r[1])
            for r in train.where(F.col("trans_date") > F.lit(cut - dt.timedelta(days=56))).groupBy("department_name").agg(F.avg("day_sales")).collect()
        }
        flat_err.append(sum(abs(flat[k[0]] - v) for k, v in held.items()) / len(held))
    daily.unpersist()
    assert sum(model_err) < sum(flat_err)


def test_forecast_job_shape(spark, sf001):
    from tallyhouse.plans.sales import department_lines
    from tallyhouse.sources.tables import SourceTables

    out = department_sales_forecast(department_lines(SourceTables(spark, sf001)))
    rows = out.collect()
    assert len(rows) == 28 * len({r.department_name for r in rows})
    assert all(r.forecast_sales >= 0 for r in rows)
