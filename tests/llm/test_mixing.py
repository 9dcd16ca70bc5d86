"""Raked weights against their targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleet_analytics.llm.mixing import draw_mix, mix, rake
from tests.llm.helpers import documents

CELLS = [("a", "en", 700), ("a", "de", 100), ("b", "en", 50), ("b", "de", 100), (None, "en", 40), (None, "de", 10)]


def sums(cells, column, value="weight"):
    rows = cells.groupBy(column).agg(F.sum(value).alias("s")).collect()
    total = sum(r.s for r in rows)
    return {r[0]: r.s / total for r in rows}


def test_margins_meet_their_targets(spark):
    cells = spark.createDataFrame(CELLS, "source string, lang string, tokens long")
    raked = rake(cells, {"source": {"a": 0.5, "b": 0.3}, "lang": 0.0})
    assert sums(raked, "lang") == pytest.approx({"en": 0.5, "de": 0.5}, abs=0.002)
    assert sums(raked, "source") == pytest.approx({"a": 0.5, "b": 0.3, None: 0.2}, abs=0.002)


def test_no_cell_gives_more_than_it_has(spark):
    """A scarce source in a scarce language: the whole sample shrinks until both targets hold."""
    rows = [("a", "en", 9000), ("a", "de", 500), ("b", "en", 400), ("b", "de", 100)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    raked = rake(cells, {"source": 0.5, "lang": {"de": 0.1}}, 0.9)
    assert raked.where("weight > tokens").count() == 0
    shares = {"a": 0.95**0.5, "b": 0.05**0.5}
    assert sums(raked, "source") == pytest.approx({k: v / sum(shares.values()) for k, v in shares.items()}, abs=0.002)
    assert sums(raked, "lang") == pytest.approx({"en": 0.9, "de": 0.1}, abs=0.002)
    assert 2200 < raked.agg(F.sum("weight")).first()[0] < 2720
    plenty = rake(cells, {"source": 1.0, "lang": 1.0}, 0.6)
    assert plenty.agg(F.sum("weight")).first()[0] == pytest.approx(6000, rel=0.001)


def test_expected_shares_equal_the_targets(spark):
    """Checked for each margin on the chances themselves, not on one draw."""
    rows = [(i, "one two three " * (1 + i % 5), ["en", "en", "en", "de"][i % 4], ["big", "mid", "big", "big", "rare"][i * 7 % 5]) for i in range(2000)]
    found = mix(documents(spark, rows), {"source": 0.4, "lang": 0.6}).withColumn("expected", F.col("tokens") * F.col("probability"))
    for column, power in (("source", 0.4), ("lang", 0.6)):
        wanted = {k: v**power for k, v in sums(found, column, "tokens").items()}
        assert sums(found, column, "expected") == pytest.approx({k: v / sum(wanted.values()) for k, v in wanted.items()}, abs=0.002)


def test_sample_follows_the_probabilities(spark):
    rows = [(i, "one two three " * (1 + i % 3), "en" if i % 10 else "de", "big" if i % 4 else "small") for i in range(4000)]
    found = mix(documents(spark, rows), {"source": 0.0, "lang": 1.0}, keep_share=0.5)
    kept = found.agg(F.sum(F.expr("if(sampled, tokens, 0)")) / F.sum("tokens")).first()[0]
    assert kept == pytest.approx(0.5, abs=0.03)
    assert sums(found.where("sampled"), "source", "tokens")["small"] == pytest.approx(0.5, abs=0.04)


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, "", "en", "s"), (None, "a b", None, "s"), (2, "word " * 5000, "en", None), (2, "x", "en", "s"), (2, "x", "en", "s")]
    docs = documents(spark, rows).withColumns({"tokens": F.lit("mine"), "Weight": F.lit(1), "cell_lang": F.lit(2)})
    found = mix(docs)
    assert found.count() == len(rows)
    assert found.where("text is null or text = ''").where("sampled").count() == 2
    drawn = draw_mix(docs)
    assert drawn.columns == docs.columns and drawn.where("tokens <> 'mine'").count() == 0
    assert mix(documents(spark, [])).count() == 0
