"""All reports of the dashboard, against their statements and on lines made up for the test."""

import os
from datetime import datetime

from tillroll.plans import report_pack

SCHEMA = "InvoiceDate timestamp_ntz, DayOfWeek int, CustomerSegment string, Description string, Total_Price double"


def test_days_and_tiers_follow_their_own_order(spark):
    lines = [
        (datetime(2011, 3, 6), 6, "Low", "b", 1.0), (datetime(2011, 2, 28), 0, "High", "a", 4.0), (datetime(2011, 3, 4), 4, "Medium", "c", 4.0),
    ]
    got = report_pack.pack_reports(report_pack.line_reports(spark.createDataFrame(lines, SCHEMA), top=2)).collect()
    labels = {}
    for r in sorted(got):
        labels.setdefault(r.report, []).append(r.label)
    assert labels == {
        "monthly_sales": ["2011-02", "2011-03"], "monthly_growth": ["2011-02", "2011-03"], "weekday_revenue": ["Monday", "Friday", "Sunday"],
        "spend_tier_summary": ["Low", "Medium", "High"], "top_products": ["a", "c"],
    }
