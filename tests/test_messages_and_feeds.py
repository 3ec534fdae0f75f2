"""Message encodings, the audit feed and visit decoding, checked by parsing them back."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from mercata.operators import audit as audit_ops
from mercata.operators import visits as visit_ops
from mercata.plans import audit, visits


def test_insert_envelopes_carry_the_document_verbatim(spark, sf001):
    got = audit.audit_insert_envelopes(spark, sf001).collect()
    changes = (spark.read.parquet(f"{sf001}/audit_changes.parquet")
               .where("operation_type = 'insert'").collect())
    assert len(got) == len(changes)
    want = sorted((c.document_id, c.full_document) for c in changes)
    seen = []
    for r in got:
        env = json.loads(r.value)
        assert env["schema"] == {"type": "string", "optional": False}
        seen.append((r.document_id, env["payload"]))
    assert sorted(seen) == want


def test_summary_messages_are_keyed_by_screen(spark, sf001):
    summary = {(r.product_id, r.name, r.action): r["count"]
               for r in audit.audit_daily_summary(spark, sf001).collect()}
    msgs = audit.audit_summary_messages(spark, sf001).collect()
    assert len(msgs) == len(summary)
    for m in msgs:
        v = json.loads(m.value)
        assert m.key == v.get("name")
        assert summary[(v.get("productId"), v.get("name"), v.get("action"))] == v["count"]


def test_visit_decode_of_odd_values(spark):
    # Made-up topic values: truncated, non-JSON, text and missing durations, extra fields.
    values = [b'{"visitDate":"1714542076696","country":"INDIA","lastAc', b"ping",
              b'{"visitDate":"1","country":"qatar","lastAction":"SHOPPING_CART","duration":null}',
              b'{"duration":484008,"lastAction":"FAQ","visitDate":"2","ref":"ad-9","country":"X"}',
              b'{"visitDate":"3","lastAction":"SHOPPING_CART","duration":"12"}']
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [tuple(r) for r in visit_ops.decode(df).collect()]
    assert got == [(None,) * 4, (None,) * 4, ("1", "qatar", "SHOPPING_CART", None),
                   ("2", "X", "FAQ", "484008"), ("3", None, "SHOPPING_CART", "12")]
    lines = [r.value for r in visit_ops.cart_lines(visit_ops.decode(df)).collect()]
    assert lines == ["1,qatar,SHOPPING_CART,null", "3,null,SHOPPING_CART,12"]


def test_duration_quantiles_fall_within_one_percent_of_rank(spark, sf001):
    decoded = visit_ops.decode(spark.read.parquet(f"{sf001}/visit_messages.parquet"))
    values = {}
    for r in decoded.select("last_action", visit_ops.duration_number().alias("d")).collect():
        if r.d is not None:
            values.setdefault(r.last_action, []).append(r.d)
    got = visits.visit_duration_quantiles(spark, sf001).collect()
    assert {r.last_action for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.last_action])
        n = len(xs)
        assert r.visits == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_distinct_users_estimate_within_five_percent(spark, sf001):
    events = audit.audit_envelope_decode(spark, sf001)
    exact = {r.day: (r.events, r.users) for r in events.select(
        F.to_date(F.substring("created_at", 1, 10)).alias("day"), "user_id")
        .where("day IS NOT NULL").groupBy("day")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
        .collect()}
    got = {r.day: (r.events, r.approx_users)
           for r in audit.audit_distinct_users_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, (n, users) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - users) <= 0.05 * users


def test_merge_is_idempotent_and_deletes_stay_deleted(spark):
    # Made-up change feed: an insert, an update, a delete and a late re-insert that lost the race.
    rows = [("c1", "insert", "2024-01-10 00:00:00", 1, '{"type": "A"}'),
            ("c2", "update", "2024-01-10 01:00:00", 1, '{"type": "B"}'),
            ("c3", "insert", "2024-01-10 00:00:00", 2, '{"type": "C"}'),
            ("c4", "delete", "2024-01-10 02:00:00", 2, None),
            ("c5", "insert", "2024-01-10 01:00:00", 2, '{"type": "D"}')]
    changes = spark.createDataFrame(rows, "change_id string, operation_type string, "
                                          "cluster_time string, document_id long, "
                                          "full_document string") \
        .withColumn("cluster_time", F.col("cluster_time").cast("timestamp"))
    once = audit_ops.merge_changes(None, changes)
    twice = audit_ops.merge_changes(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    current = {r.document_id: r.full_document
               for r in audit_ops.current_documents(twice).collect()}
    assert current == {1: '{"type": "B"}'}


def test_documents_decode_like_their_envelopes(spark, sf001, odd):
    from .oracle import compare
    for d in (sf001, odd):
        changes = spark.read.parquet(f"{d}/audit_changes.parquet")
        direct = audit_ops.decode_inserted_documents(changes).collect()
        wrapped = audit_ops.decode_envelopes(audit_ops.insert_envelopes(changes)).collect()
        assert compare(direct, wrapped) is None


def test_incremental_merges_equal_one_merge_and_replace_no_file(spark, sf001, tmp_path):
    from .oracle import compare
    changes = spark.read.parquet(f"{sf001}/audit_changes.parquet")
    cut = changes.agg(F.expr("percentile_approx(unix_micros(cluster_time), 0.5)")).first()[0]
    early = changes.where(F.unix_micros("cluster_time") <= cut)
    late = changes.where(F.unix_micros("cluster_time") > cut)
    table = str(tmp_path / "docs")
    audit.merge_into(spark, table, late)
    before = {f: f.read_bytes() for f in (tmp_path / "docs").glob("*.parquet")}
    after = audit.merge_into(spark, table, early)
    assert before and all(f.read_bytes() == data for f, data in before.items())
    whole = audit_ops.merge_changes(None, changes)
    cols = ["document_id", "cluster_time", "change_id", "deleted", "full_document"]
    assert compare(after.select(*cols).collect(), whole.select(*cols).collect()) is None
    compact = audit.compact_documents(spark, table, str(tmp_path / "compact"))
    assert compare(compact.select(*cols).collect(), whole.select(*cols).collect()) is None


def test_merges_keep_documents_of_a_table_in_folders_and_of_a_merge_that_broke_off(
        spark, sf001, tmp_path):
    changes = spark.read.parquet(f"{sf001}/audit_changes.parquet")
    whole = audit_ops.merge_changes(None, changes).checkpoint()
    table = str(tmp_path / "docs")
    whole.withColumn("bucket", F.col("document_id") % 3).write.partitionBy("bucket").parquet(table)
    # As after a merge that stopped halfway: only some of its documents arrived.
    whole.where("document_id % 2 = 0").write.mode("append").parquet(table)
    after = audit.merge_into(spark, table, changes.limit(1))
    assert after.count() == after.select("document_id").distinct().count() == whole.count()
