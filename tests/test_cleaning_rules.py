"""Boundary cases of each cleaning rule, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import invoice_frame
from tillroll.functions import calendar, products, text
from tillroll.operators import cleaning, stats


def line(no="1", code="A", desc="MUG", qty=1, date="1/2/2026 10:00", price=1.0, cust=1.0, country="UK"):
    """One invoice line; the values are made up for the test."""
    return (no, code, desc, qty, date, price, cust, country)


def test_dedup_keeps_rows_differing_in_punctuation(spark):
    df = invoice_frame(spark, [line(desc="MUG"), line(desc="MUG!"), line(desc="MUG"), line(price=float("nan")), line(price=float("nan"))])
    assert cleaning.dedup_rows(df).count() == 3


def test_dedup_of_few_columns_tells_whole_rows_apart(spark):
    rows = [line(country="UK"), line(country="FR"), line(country="FR"), line(country=None), line(cust=0.0), line(cust=-0.0)]
    df = cleaning.dedup_rows(invoice_frame(spark, rows), ["InvoiceNo", "Quantity"])
    assert df.columns == ["InvoiceNo", "Quantity"]
    assert df.count() == 4


def test_dedup_shuffles_lines_before_it_combines_them(spark):
    plan = cleaning.dedup_rows(invoice_frame(spark, [line()]))._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")


def test_drop_incomplete_counts_nan_and_null_anywhere(spark):
    df = invoice_frame(spark, [line(), line(country=None), line(price=float("nan")), line(cust=None), line(desc="")])
    assert cleaning.drop_incomplete(df).count() == 2


def test_customer_id_truncates(spark):
    df = invoice_frame(spark, [line(cust=101.0), line(cust=101.9), line(cust=float("nan")), line(cust=None)])
    got = [r.CustomerID for r in cleaning.cast_customer_id(df).collect()]
    assert got == [101, 101, None, None]


@pytest.mark.parametrize(
    "text_value,expected",
    [
        ("3/7/2026 8:05", dt.datetime(2026, 3, 7, 8, 5)),
        ("2026-01-04 10:00:00", dt.datetime(2026, 1, 4, 10, 0)),
        ("12/31/2025 23:59", dt.datetime(2025, 12, 31, 23, 59)),
        ("25/3/2026 10:00", None),
        ("2/30/2026 10:00", None),
        ("3/7/2026 8:5", None),
        ("2026-01-04T10:00:00", None),
    ],
)
def test_invoice_date_forms(spark, text_value, expected):
    got = spark.createDataFrame([(text_value,)], "s string").select(
        calendar.parse_invoice_date(F.col("s")).alias("t")
    ).first().t
    assert got == expected


def test_sale_filter_drops_zero_and_negative(spark):
    df = invoice_frame(spark, [line(qty=0), line(qty=-1), line(price=0.0), line()])
    assert cleaning.filter_valid_sales(df).count() == 1


@pytest.mark.parametrize("values,q1,q3,kept", [([1, 2, 3, 10], 1.75, 4.75, 3), ([1, 2, 3, 4, 7], 2.0, 4.0, 5)])
def test_iqr_fences(spark, values, q1, q3, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "Total_Price double")
    n, a, b, lo, hi = cleaning.iqr_fences(df)
    assert (n, a, b) == (len(values), q1, q3)
    assert cleaning.filter_iqr_outliers(df).count() == kept


def test_non_product_keywords_match_substrings(spark):
    df = invoice_frame(spark, [line(desc=d) for d in ["POSTAGE", "CHECKED BAG", "FOUNDATION", "MUG", None]])
    got = sorted(r.Description or "" for r in cleaning.filter_non_products(df).collect())
    assert got == ["", "MUG"]


def test_price_repair_against_median(spark):
    prices = [0.01, 0.02, 2, 2, 2, 200, 250]
    df = cleaning.add_line_total(invoice_frame(spark, [line(price=float(p)) for p in prices]))
    out = cleaning.repair_decimal_prices(df).orderBy("Total_Price").collect()
    assert [r.UnitPrice for r in out] == [1.0, 0.02, 2.0, 2.0, 2.0, 200.0, 2.5]
    assert [r.Total_Price for r in out] == [float(p) for p in prices]


def test_day_of_week_conventions(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 7),)], "d timestamp_ntz")
    r = df.select(calendar.day_of_week(F.col("d"), "dashboard").alias("a"), calendar.day_of_week(F.col("d"), "batch").alias("b")).first()
    assert (r.a, r.b) == (6, 1)


def test_season_of_month(spark):
    df = spark.createDataFrame([(m,) for m in [12, 3, 8, 9, None]], "m int")
    assert [r.s for r in df.select(calendar.season(F.col("m")).alias("s")).collect()] == [
        "Winter", "Spring", "Summer", "Autumn", "Autumn"
    ]


def test_text_cleaning_profiles(spark):
    df = spark.createDataFrame([(" CAFÉ_1 &",), ("½ off　",), (None,)], "s string")
    dash = [r.s for r in text.clean_text(df, "dashboard").collect()]
    batch = [r.s for r in text.clean_text(df, "batch").collect()]
    assert dash == ["CAFÉ_1 ", "½ off", None]
    assert batch == ["CAFÉ_1", "½ off", None]


def test_text_cleaning_matches_python_rules(spark):
    import re

    samples = ["a b!", "\x1ctab\tx\x1f", "naïve—café", "x y", "①②", "Ǆ ǅ", "́e", "(x)"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.s for r in text.clean_text(df, "batch").collect()]
    assert got == [re.sub(r"[^\w\s]", "", s).strip() for s in samples]


def test_padding_is_all_white_space_of_python_at_both_ends(spark):
    space = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    texts = ["".join(space) + "a\u00a0b" + "".join(reversed(space)), "".join(space), "", "é\n", *[f"{c}x{c}" for c in space]]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(text.strip_padding(F.col("s"))).collect()] == [t.strip() for t in texts]
    plan = df.select(text.strip_padding(F.col("s")))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan.lower()


def test_product_category(spark):
    df = spark.createDataFrame([("gift set",), ("ROSETTE",), ("MUG",), (None,)], "d string")
    got = [r.c for r in df.select(products.product_category(F.col("d")).alias("c")).collect()]
    assert got == ["Gift", "Set", "Regular", None]


def test_money_sum_is_exact_at_four_places(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (0.3,)], "x double")
    assert df.agg(stats.money_sum(F.col("x")).alias("s")).first().s == 0.6
