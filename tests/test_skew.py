"""Results stay whole and exact when one key holds a third of all rows."""

import datetime as dt

from tallyhouse.plans import sales
from tallyhouse.schemas import ORDER_DETAIL, PRODUCTS


def _skewed_lines(spark, n=3000):
    # made-up order lines for the test: product 7 and customer 1 each carry a third of them
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append(
            (
                i // 2,
                dt.datetime(2020, 1, 1 + i % 28),
                1 if hot else 2 + i % 50,
                "COMPLETE",
                i,
                i // 2,
                7 if hot else 100 + i % 40,
                1 + i % 5,
                float(1 + i % 5) * 2.5,
                2.5,
                dt.date(2020, 1, 1 + i % 28),
                dt.datetime(2020, 2, 1),
            )
        )
    # a re-sent later version of a hot line and a verbatim repeat
    rows.append(rows[0][:3] + ("CLOSED",) + rows[0][4:11] + (dt.datetime(2020, 3, 1),))
    rows.append(rows[3])
    return spark.createDataFrame(rows, ORDER_DETAIL)


def test_product_summary_under_skew(spark):
    od = _skewed_lines(spark)
    products = spark.createDataFrame([(7, 1, "hot", None, 2.5, "img")], PRODUCTS)
    got = {r.product_id: (r.lines, r.units, float(r.revenue)) for r in sales.product_sales_summary(od, products).collect()}
    pdf = od.toPandas().drop_duplicates()
    pdf = pdf.sort_values("updated_at").groupby("order_item_id").tail(1)
    want = {
        int(k): (len(g), int(g.order_item_quantity.sum()), round(float(g.order_item_subtotal.sum()), 2))
        for k, g in pdf.groupby("order_item_product_id")
    }
    assert got == want
    assert got[7][0] == 1000
