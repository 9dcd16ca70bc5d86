"""Planted passages that repeat across documents."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from fleet_analytics.llm.repeated_passages import GAP_COST, SEED_WORDS, WINDOW, chain, lowest_of_windows, repeated_passages
from tests.llm.helpers import documents, edited, prose


def test_passages_are_found_with_their_place(spark):
    passage, other = prose(500, 60), prose(501, 90)
    rows = [
        (1, prose(1, 100) + passage + prose(2, 50)), (2, prose(3, 30) + passage + prose(4, 70)), (3, prose(5, 200)),
        (4, other + prose(6, 40)), (5, prose(7, 40) + edited(other, 15)), (6, prose(8, 50) + passage[:30] + prose(9, 50)),
        (7, prose(10, 40) + passage + prose(11, 33) + other), (8, prose(12, 9)),
    ]
    docs = documents(spark, [(i, " ".join(w)) for i, w in rows] + [(9, None), (10, "")]).coalesce(1)
    found = repeated_passages(docs.withColumns({"row": F.lit(1), "place": F.lit(2), "seed": F.lit(3)})).collect()
    by_pair = {(r.doc_id, r.source_id): r for r in found}
    assert set(by_pair) == {(2, 1), (5, 4), (7, 1), (7, 4)} and len(found) == 4
    exact = by_pair[2, 1]
    assert (exact.start_word, exact.end_word, exact.source_start, exact.source_end) == (30, 90, 100, 160)
    assert exact.agreement == 1.0 and by_pair[5, 4].agreement < 1
    assert by_pair[5, 4].end_word - by_pair[5, 4].start_word >= 75


def test_passages_whose_parts_are_quoted_earlier(spark):
    rows, expected = [], set()
    for i in range(0, 400, 10):
        passage = prose(6000 + i, 70)
        around = lambda k, words: " ".join(prose(7000 + i + k, 40) + words + prose(8000 + i + k, 40))
        parts = [passage[:24], passage[24:47], passage[47:], passage, passage]
        rows += [(i + k, around(k, words)) for k, words in enumerate(parts)]
        expected.add((i + 4, i + 3))
    found = repeated_passages(documents(spark, rows).coalesce(1)).collect()
    assert {(r.doc_id, r.source_id) for r in found} == expected and len(found) == len(expected)
    assert all((r.start_word, r.end_word, r.source_start) == (40, 110, 40) for r in found)


def test_copies_and_repeated_rows_match_the_first(spark):
    text = " ".join(prose(20, 300))
    docs = documents(spark, [(i, text) for i in (3, 1, 2, 2, None)]).coalesce(1)
    found = repeated_passages(docs).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "2", "2", "None"]
    assert {r.source_id for r in found} == {3} and {r.end_word - r.start_word for r in found} == {300}
    assert repeated_passages(documents(spark, [])).count() == 0


def test_kept_runs_against_every_window():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 3, 3, 60, 200])
    grams = rng.integers(0, 1 << 60, 200).astype(np.uint64)
    expected = set()
    for a, b in zip(bounds, bounds[1:]):
        for start in range(a - WINDOW + 1, b):
            window = range(max(a, start), min(b, start + WINDOW))
            if window:
                expected.add(min(window, key=lambda i: grams[i]))
    assert lowest_of_windows(grams, bounds).tolist() == sorted(expected)


def test_best_chain_against_trying_all_predecessors():
    rng = random.Random(4)
    for _ in range(40):
        x = sorted(rng.sample(range(300), 12))
        y = [rng.randrange(300) for _ in x]
        score = []
        for i in range(12):
            before = [score[j] - GAP_COST * (x[i] - x[j] + y[i] - y[j]) for j in range(i) if y[j] < y[i]]
            score.append(SEED_WORDS + max([0.0, *before]))
        chains = chain(x, y)
        if max(score) > SEED_WORDS:
            assert abs(score[x.index(chains[0][1])] - max(score)) < 1e-9
