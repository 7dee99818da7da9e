"""The latest sufficient offer, against a search through all offers."""

import random

import pytest
from conftest import invoice_frame

from tillroll.operators.matching import latest_sufficient
from tillroll.plans import batch, retention

OFFERS = "who string, at long, amount long, name string"


def brute_force(requests, offers):
    return {
        (who, at, amount): max(((t, n) for w, t, a, n in offers if w == who and t <= at and a >= amount), default=None)
        for who, at, amount, _ in requests
    }


@pytest.mark.parametrize("largest", [1, 7, 8, 5000])
def test_equals_a_search_through_all_offers(spark, largest):
    pick = random.Random(largest)
    # One key has most rows, and many rows share a moment.
    made = [
        [(pick.choice("aaaaabcd"), pick.randrange(60), pick.randrange(largest + 1), f"n{pick.randrange(30)}") for _ in range(n)]
        for n in (300, 900)
    ]
    requests, offers = (spark.createDataFrame(rows, OFFERS) for rows in made)
    found = latest_sufficient(requests, offers, ["who"], "at", "amount", ["name"]).collect()
    assert {(r.who, r["at"], r.amount): r.match and tuple(r.match) for r in found} == brute_force(*made)


def test_nothing_to_match(spark):
    some = spark.createDataFrame([("a", 1, 1, "x")], OFFERS)
    assert latest_sufficient(some.limit(0), some, ["who"], "at", "amount", ["name"]).count() == 0
    assert [r.match for r in latest_sufficient(some, some.limit(0), ["who"], "at", "amount", ["name"]).collect()] == [None]


def test_cancellations_find_their_sales(spark):
    def line(invoice, quantity, date, price=2.0, customer=1.0, code="A"):
        return (invoice, code, "MUG", quantity, date, price, customer, "France")

    raw = invoice_frame(spark, [
        line("10", 12, "2011-01-01 10:00:00"), line("11", 5, "2011-02-01 10:00:00"), line("12", 5, "2011-02-01 10:00:00", 3.0),
        line("13", 5, "2011-03-05 00:30:00"), line("14", 90, "2011-02-02 10:00:00", customer=2.0), line("15", 90, "2011-02-02 10:00:00", code="a"),
        line("C20", -5, "2011-03-04 23:50:00"), line("C21", -6, "2011-03-04 23:50:00"), line("C22", -13, "2011-03-04 23:50:00"),
        line("C23", -1, "2011-03-05 00:30:00"), line("16", -1, "2011-03-05 00:30:00"), line("C24", -2, "2010-12-31 10:00:00"),
    ])
    lines = batch.clean_batch(raw, sales_only=False).lines
    found = {r.InvoiceNo: (r.quantity, r.sale_InvoiceNo, r.sale_UnitPrice, r.days_to_cancel) for r in retention.match_cancellations(lines).collect()}
    assert found == {
        "C20": (5, "12", 3.0, 31), "C21": (6, "10", 2.0, 62), "C22": (13, None, None, None), "C23": (1, "13", 2.0, 0), "C24": (2, None, None, None),
    }
