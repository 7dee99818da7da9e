"""The spend forecast against a least-squares fit on the driver; lines are made up for the test."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tillroll.plans import forecast

FIT, NOW = datetime(2011, 1, 1), datetime(2011, 7, 1)
SCHEMA = "CustomerID long, InvoiceNo string, InvoiceDate timestamp_ntz, Total_Price double"


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(4)
    day = datetime(2010, 6, 1)
    made = [(pick.randrange(40), f"{pick.randrange(150)}", day + timedelta(minutes=pick.randrange(800_000)), pick.randrange(1, 9000) / 100) for _ in range(700)]
    return [*made, (1, "x", FIT, 5.0), (1, "y", NOW, 7.0), (2, "z", datetime(2012, 1, 1), 11.0), (99, "late", NOW, 3.0)]


def standing(rows, cut, until):
    customers = {}
    for customer, invoice, date, total in rows:
        if date < until:
            customers.setdefault(customer, []).append((date, invoice, total))
    anchor = max(date for _, _, date, _ in rows if date < cut).date()
    out = {}
    for customer, own in customers.items():
        past = [line for line in own if line[0] < cut]
        if past:
            out[customer] = (
                (anchor - max(past)[0].date()).days, len({i for _, i, _ in past}), round(sum(t for *_, t in past), 4),
                round(sum(t for d, _, t in own if d >= cut), 4),
            )
    return out


def test_equals_least_squares(spark, rows):
    past, now = standing(rows, FIT, NOW), standing(rows, NOW, datetime(2012, 1, 1))
    table = np.array(list(past.values()))
    weights, *_ = np.linalg.lstsq(np.c_[np.ones(len(table)), table[:, :3]], table[:, 3], rcond=None)
    got = {r.CustomerID: tuple(r)[1:] for r in forecast.backtest(spark.createDataFrame(rows, SCHEMA), FIT, NOW).collect()}
    assert set(got) == set(now)
    for customer, (recency, frequency, monetary, spent) in now.items():
        expected = weights @ [1, recency, frequency, monetary]
        assert got[customer] == pytest.approx((recency, frequency, monetary, expected, spent))


def test_later_lines_never_change_a_forecast(spark, rows):
    def predicted(some):
        frame = forecast.backtest(spark.createDataFrame(some, SCHEMA), FIT, NOW)
        return {r.CustomerID: r.predicted_spend for r in frame.collect()}

    assert predicted(rows) == pytest.approx(predicted([r for r in rows if r[2] < NOW]))


def test_no_forecast_without_a_past(spark):
    frame = spark.createDataFrame([(1, "a", datetime(2011, 3, 1), 4.0)], SCHEMA)
    assert [tuple(r) for r in forecast.backtest(frame, FIT, NOW).collect()] == [(1, 0, 1, 4.0, None, 0.0)]
    assert forecast.backtest(frame.limit(0), FIT, NOW).count() == 0
