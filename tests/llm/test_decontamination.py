"""Planted copies of test items, whole and edited."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleet_analytics.llm.decontamination import GAP, MATCH, MISMATCH, contaminated, drop_contaminated, local_alignment
from tests.llm.helpers import documents, edited, prose

ITEMS = [(i, " ".join(prose(100 + i, 25))) for i in range(8)] + [(90, None), (91, "too short"), (92, " ".join(prose(100, 25)))]


def around(words, seed):
    return " ".join(prose(seed, 80) + list(words) + prose(seed + 1, 80))


def test_copies_are_found_and_short_quotes_are_not(spark):
    item = lambda i: ITEMS[i][1].split()
    rows = [
        (1, around(item(1), 1)), (2, around(edited(item(2), 8), 3)), (3, around(item(3)[:8], 5)), (4, around([], 7)),
        (5, around(item(4)[:12] + ["extra", "words"] + item(4)[12:], 9)), (6, around(item(0) + prose(77, 200) + item(5), 11)),
        (7, None), (8, ""), (1, around(item(1), 1)), (None, around(item(6), 13)), (9, ITEMS[7][1].upper()),
    ] + [(100 + i, around(item(1), 1000 + i)) for i in range(60)]
    docs = documents(spark, rows).withColumns({"item_id": F.lit("x"), "similarity": F.lit(0), "Grams": F.lit(1)})
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contaminated(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 2), (5, 4), (6, 0), (6, 92), (6, 5), (None, 6), (9, 7)} | {(100 + i, 1) for i in range(60)}
    assert found[1, 1] == 1.0 and 0.5 < found[2, 2] < 1
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 7, 8]


def test_edited_copy_beside_exact_copies(spark):
    item = prose(300, 30)
    rows = [(1, around(item, 21)), (2, around(edited(item, 6), 23)), (3, around(item, 25)), (4, around([], 27))]
    found = contaminated(documents(spark, rows), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    scores = {r.doc_id: r.similarity for r in found.collect()}
    assert set(scores) == {1, 2, 3} and 0.7 < scores[2] < 0.8


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert contaminated(documents(spark, []), items).count() == 0
    assert drop_contaminated(documents(spark, [(1, "a b c d e f")]), items.limit(0)).count() == 1


def test_alignment_against_the_plain_recurrence():
    rng = np.random.default_rng(3)
    for _ in range(30):
        a, b = rng.integers(0, 5, 9), rng.integers(0, 5, 14)
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                step = MATCH if a[i] == b[j] else MISMATCH
                table[i + 1, j + 1] = max(0, table[i, j] + step, table[i, j + 1] + GAP, table[i + 1, j] + GAP)
        assert local_alignment(a, b)[0] == table.max()
