"""Property tests: column helpers and reports against plain Python models."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleet_analytics.functions.dates import iso_date
from fleet_analytics.functions.text import same_text
from fleet_analytics.operators import reports as R
from fleet_analytics.operators.versions import current_rentals
from tests.seed import build

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def python_iso(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


date_like = st.one_of(
    st.builds(
        lambda y, m, d, sep: f"{y:04d}{sep}{m:02d}{sep}{d:02d}",
        st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["-", "/", "--"]),
    ),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(1, 2100), st.integers(1, 12), st.integers(1, 31)),
    st.builds(lambda s: f" {s}", st.dates().map(str)),
    st.dates().map(str),
    st.text(alphabet="0123456789-/ ", max_size=12),
    st.none(),
)


@SETTINGS
@given(st.lists(date_like, min_size=1, max_size=60))
def test_iso_date_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", iso_date("t").alias("d")).collect()}
    assert got == {i: python_iso(t) for i, t in enumerate(texts)}


def folded(text):
    """Case- and accent-insensitive form for Latin letters and spaces."""
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


words = st.text(alphabet="abcSEDANéÉèüÜ ", min_size=0, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(words, words), min_size=1, max_size=40))
def test_same_text_is_case_and_accent_blind_but_not_space_blind(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    got = {
        r.i: r.eq
        for r in df.select("i", (F.collate("a", "UNICODE_CI_AI") == F.collate("b", "UNICODE_CI_AI")).alias("eq")).collect()
    }
    assert got == {i: folded(a) == folded(b) for i, (a, b) in enumerate(pairs)}
    first = pairs[0][1]
    got_literal = {r.i: r.eq for r in df.select("i", same_text("a", first).alias("eq")).collect()}
    assert got_literal == {i: folded(a) == folded(first) for i, (a, _) in enumerate(pairs)}


T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

feed_rows = st.lists(
    st.tuples(
        st.integers(1, 12),
        st.integers(0, 3),
        st.sampled_from(["2024-01-01", "2024-01-02", "2024-02-30", None]),
        st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c).scaleb(-2))),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(feed_rows)
def test_current_versions_and_revenue_totals(spark, rows):
    feed = [
        (rid, None, None, None, start, None, cost, None, None, T0 + dt.timedelta(hours=v))
        for rid, v, start, cost in rows
    ]
    # A re-send of a version is an identical row: keep the first row seen per (id, version).
    seen = {}
    for r in feed:
        seen.setdefault((r[0], r[9]), r)
    feed = list(seen.values()) + list(seen.values())[:3]
    db = build(spark, rental_transaction=feed)
    newest = {}
    for r in feed:
        if r[0] not in newest or r[9] > newest[r[0]][9]:
            newest[r[0]] = r
    got = {r.rental_id: r.recorded_at for r in current_rentals(db.raw("rental_transaction")).collect()}
    assert got == {k: v[9].replace(tzinfo=None) for k, v in newest.items()}

    per_day = defaultdict(list)
    for r in newest.values():
        per_day[python_iso(r[4])].append(r[6])
    expected = {d: (sum(c for c in cs if c is not None) if any(c is not None for c in cs) else None) for d, cs in per_day.items()}
    summary = {r.rental_date: r.total_revenue for r in R.revenue_summary(db).collect()}
    assert summary == expected
    total = R.total_revenue(db).first().total_revenue
    known = [v for v in expected.values() if v is not None]
    assert total == (sum(known) if known else None)
    over = {r.rental_date for r in R.revenue_over_threshold(db, 20).collect()}
    assert over == {d for d, v in expected.items() if v is not None and v > 20}
