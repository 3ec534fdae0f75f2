"""Results that promise an order keep it, and landed statuses come back as they were."""

from __future__ import annotations

from mercata.plans import sales


def test_sorted_results_come_in_their_order(spark, sf001):
    months = [r.order_month for r in sales.monthly_sales_stats(spark, sf001).collect()]
    assert len(months) > 1 and months == sorted(months, reverse=True)
    caps = [r.marketcapamount for r in sales.client_sales(spark, sf001).collect()]
    known = [c for c in caps if c is not None]
    assert len(known) > 1 and caps == sorted(known, reverse=True) + [None] * (len(caps) - len(known))
    dates = [(r.y or 0, r.m or 0) for r in sales.avg_project_duration(spark, sf001).collect()]
    assert len(dates) > 1 and dates == sorted(dates)
