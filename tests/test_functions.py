"""Column expressions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mercata.functions import dates, text


def _after_second_slash(path: str, length: int = 4) -> str:
    first = path.find("/")
    second = path.find("/", first + 1) if first >= 0 else -1
    start = second + 1 if second >= 0 else 0
    return path[start:start + length]


def _collapsed(name: str) -> str:
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", name.lower().strip(" \t\n\x0b\f\r"))


paths = st.text(alphabet="/ab9_-.", max_size=14)
names = st.text(alphabet="aB9 \t-&é", max_size=12)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(paths, names), min_size=40, max_size=40))
def test_path_and_name_rules(spark, rows):
    df = spark.createDataFrame(rows, "path string, name string")
    got = df.select(text.symbol_after_second_slash(F.col("path")).alias("s"),
                    text.fixed_position_symbol(F.col("path")).alias("f"),
                    text.stripped_name(F.col("name")).alias("n"),
                    text.collapsed_name(F.col("name")).alias("c")).collect()
    for (path, name), r in zip(rows, got):
        assert r.s == _after_second_slash(path)
        assert r.f == path[8:12]
        assert r.n == re.sub("[^a-z0-9]", "", name.lower())
        assert r.c == _collapsed(name)


def test_url_paths_need_scheme_and_host(spark):
    # Made-up quote URLs, some malformed on purpose.
    urls = ["https://quotes.example.net/symbol/qqkga", "https://quotes.example.net/symbol/x?q=1",
            "n/a", None, "/symbol/abc", "https://quotes.example.net", "mailto:someone"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r.p for r in df.select(text.absolute_url_path(F.col("u")).alias("p")).collect()]
    assert got == ["/symbol/qqkga", "/symbol/x", None, None, None, "", None]


def test_utc_days_and_hours_do_not_depend_on_the_session_zone(spark):
    rows = [(dt.datetime(2024, 3, 10, 23, 30, tzinfo=dt.timezone.utc), "2024-03-10T07:45:12.5"),
            (dt.datetime(2024, 3, 11, 0, 0, tzinfo=dt.timezone.utc), "2024-03-10T02:30:00"),
            (dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc), "not a time")]
    df = spark.createDataFrame(rows, "ts timestamp, t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = [tuple(r) for r in df.select(dates.utc_day_text(F.col("ts")),
                                            dates.iso_local_to_utc_hour(F.col("t"))).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [tuple(r) for r in df.select(dates.utc_day_text(F.col("ts")),
                                           dates.iso_local_to_utc_hour(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [w[0] for w in want] == ["2024-03-10", "2024-03-11", "2024-01-01"]
    assert want[2][1] is None
    assert got == want
