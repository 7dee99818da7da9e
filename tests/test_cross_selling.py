"""Products that share invoices, against counting all pairs; baskets are made up for the test."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tillroll.operators.baskets import shared_baskets
from tillroll.plans import cross_selling


@pytest.fixture(scope="module")
def baskets():
    pick = random.Random(8)
    codes = [f"{k}{pick.choice(['', 'a', 'é'])}" for k in range(60)]
    # One basket holds every product, and some hold a single one.
    return {"all": set(codes), **{f"b{k}": set(pick.sample(codes, pick.randrange(1, 9))) for k in range(80)}}


def frame(spark, baskets):
    return spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "InvoiceNo string, StockCode string")


@pytest.mark.parametrize("part_items", [4, 7, 256])
def test_pairs_of_split_baskets_count_once(spark, baskets, part_items):
    expected = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    got = shared_baskets(frame(spark, baskets), "InvoiceNo", "StockCode", part_items).collect()
    assert len(got) == len(expected) and {(r.a, r.b): r.shared for r in got} == expected


def test_companions_are_ranked_with_ties_by_code(spark, baskets):
    lines = frame(spark, baskets)
    got = {}
    for r in sorted(cross_selling.companions_of(lines.unionByName(lines), k=3).collect()):
        got.setdefault(r.StockCode, []).append((r.companion, r.shared_baskets, r.confidence, r.lift))
    holding = Counter(i for items in baskets.values() for i in items)
    for code in holding:
        shared = Counter(i for items in baskets.values() if code in items for i in items - {code})
        best = sorted(shared, key=lambda i: (-shared[i], i.encode()))[:3]
        assert [x[0] for x in got[code]] == best
        for companion, n, confidence, lift in got[code]:
            assert n == shared[companion] and confidence == pytest.approx(n / holding[code])
            assert lift == pytest.approx(n * len(baskets) / holding[code] / holding[companion])


def test_products_sold_alone_have_no_companions(spark):
    assert cross_selling.companions_of(frame(spark, {"1": {"x"}, "2": {"y"}})).count() == 0
    assert cross_selling.companions_of(frame(spark, {"1": {"x"}}).limit(0)).count() == 0
