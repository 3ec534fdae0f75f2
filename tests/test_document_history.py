"""Versions of documents against a replay of the changes, on made-up rows in several batches."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from mercata.plans import audit

SCHEMA = ("document_id long, cluster_time timestamp, change_id string, operation_type string, "
          "full_document string")


def _replay(changes: list[tuple]) -> set[tuple]:
    """All versions, found by applying one change after another."""
    last = {}
    for change in sorted(changes, key=lambda c: (c[0], c[1], c[2])):
        last[change[:2]] = change
    out, current = set(), {}
    for (document, time), (*_, kind, text) in last.items():
        before = current.get(document)
        if kind == "delete":
            if before:
                out.add((document, *before, time))
                del current[document]
        elif before is None or before[0] != text:
            if before:
                out.add((document, *before, time))
            current[document] = (text, time)
    return out | {(document, *version, None) for document, version in current.items()}


@pytest.mark.parametrize("batches", [1, 3])
def test_versions_equal_a_replay_in_any_order(spark, tmp_path, batches):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1)
    changes = [(rng.randrange(8), start + dt.timedelta(hours=11 * rng.randrange(12)), f"c{i:03}",
                rng.choice(["insert", "update", "replace", "delete"]), rng.choice(["a", "b", None]))
               for i in range(120)]
    rng.shuffle(changes)
    table = str(tmp_path / "history")
    for i in range(batches):
        rows = spark.createDataFrame(changes[i::batches], SCHEMA)
        audit.extend_history(spark, table, rows)
        before = spark.read.parquet(table).count()
        got = audit.extend_history(spark, table, rows)
        assert spark.read.parquet(table).count() == before
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == _replay(changes)


def test_no_changes_leave_no_versions(spark, tmp_path):
    nothing = spark.createDataFrame([], SCHEMA)
    for _ in range(2):
        assert audit.extend_history(spark, str(tmp_path / "history"), nothing).count() == 0
