"""Customer grouping against a brute-force union-find, and physical-plan checks."""

from __future__ import annotations

import re

from mercata.operators import customers as cust_ops
from mercata.plans import sales

from .oracle import formatted_plan


def _brute_force_groups(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(name):
        return " ".join(name.lower().split()) if name is not None else None

    keys = {}
    for cid, name, ship in rows:
        if norm(name) is not None:
            keys.setdefault(("n", norm(name)), []).append(cid)
        if ship and all(v is not None for v in ship):
            keys.setdefault(("a",) + tuple(ship), []).append(cid)
    for members in keys.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    return {cid: min(c for c in parent if find(c) == find(cid)) for cid in parent}


def test_duplicate_groups_follow_links_transitively(spark):
    # Made-up customers: 1-2 share a name, 2-3 a shipping address, 3-4 a name with odd spacing;
    # 5 has a NULL name and a partial address, 6 and 7 share nothing.
    rows = [(1, "Ann Lee", ("Oslo", "OS", "0150")), (2, "  ann   LEE ", ("Rome", "RM", "00100")),
            (3, "Bo Ek", ("Rome", "RM", "00100")), (4, "bo ek", None), (5, None, ("Rome", "RM", None)),
            (6, "Cy", ("Rome", "RM", "00101")), (7, "Di", None), (8, "Ann\tLee", None)]
    df = spark.createDataFrame(
        [(i, n, {"shipping": {"city": s[0], "state": s[1], "zip_code": s[2]}} if s else {})
         for i, n, s in rows],
        "id long, name string, addresses map<string, struct<city: string, state: string, "
        "zip_code: string>>")
    got = {r.id: r.group_id for r in cust_ops.duplicate_groups(df).collect()}
    assert got == _brute_force_groups(rows)
    assert got[4] == 1 and got[8] == 1 and got[6] == 6 and got[5] == 5


def _plan(df) -> str:
    return formatted_plan(df)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(sales.product_sales(spark, sf001))
    assert "PushedFilters: [IsNotNull(yr), EqualTo(yr,2021)" in plan
    assert "ReadSchema: struct<rowid:bigint,orderdate:date,saleamount:double,productkey:string," \
           "productcategory:string,productsubcategory:string,yr:int>" in plan


def test_json_is_parsed_once_per_value(spark, sf001):
    from mercata.plans import audit, visits
    for df in (visits.visit_hourly_action_totals(spark, sf001),
               audit.audit_daily_summary(spark, sf001)):
        plan = formatted_plan(df)
        assert "from_json" not in plan
        assert "json_tuple(" in plan
        conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
        assert not any("json_tuple" in line for line in conditions)
