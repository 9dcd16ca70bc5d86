"""Near duplicates on made-up texts with planted copies."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleet_analytics.llm import near_duplicates as search
from fleet_analytics.llm.near_duplicates import (
    SIMILARITY, SKETCHES, aligned_similarity, components, count_words, drop_near_duplicates, near_duplicates, order_minhash,
    possible_pairs, shingles, similarity,
)
from fleet_analytics.llm.words import hash_words
from tests.llm.helpers import documents, edited, prose


def classes(found):
    groups = {}
    for r in found:
        groups.setdefault(r.class_id, set()).add(r.doc_id)
    return {frozenset(g) for g in groups.values()}


def test_planted_copies_form_the_classes(spark):
    rows, expected = [], set()
    for i in range(20):
        base = prose(i, 150)
        ids = [i * 10 + k for k in range(4)]
        texts = [base, edited(base, 25, i), edited(base, 30, i + 1), base[3:]]
        rows += [(d, " ".join(t)) for d, t in zip(ids, texts)]
        rows.append((i * 10 + 5, " ".join(base[:60] + prose(1000 + i, 90))))  # shares a passage only
        expected |= {frozenset(ids), frozenset([i * 10 + 5])}
    found = near_duplicates(documents(spark, rows)).collect()
    assert classes(found) == expected
    assert all(r.class_size == (4 if r.doc_id % 10 < 4 else 1) for r in found)
    assert sorted(r.doc_id for r in found if r.kept) == sorted(min(g) for g in expected)


def test_large_group_of_different_near_copies(spark):
    base = prose(5, 120)
    rows = [(i, " ".join(edited(base, 40, i))) for i in range(150)] + [(1000 + i, " ".join(prose(50 + i, 120))) for i in range(30)]
    found = near_duplicates(documents(spark, rows)).collect()
    assert frozenset(range(150)) in classes(found) and len(classes(found)) == 31


def test_copies_among_many_texts_with_the_same_boilerplate(spark):
    shared, rows = prose(70, 150), [(1000 + i, " ".join(prose(70, 150) + prose(2000 + i, 50))) for i in range(60)]
    for i in range(0, 60, 2):
        own = prose(3000 + i, 50)
        rows += [(i, " ".join(shared + own)), (i + 1, " ".join(shared + own[:18] + prose(4000 + i, 32)))]
    found = classes(near_duplicates(documents(spark, rows)).collect())
    assert found == {frozenset([i, i + 1]) for i in range(0, 60, 2)} | {frozenset([1000 + i]) for i in range(60)}


def test_copies_that_are_less_like_the_common_leader(spark):
    """Each text of a chain is like the next ones only, and all share a long passage with many others."""
    shared, rows = prose(80, 100), []
    for group in range(12):
        words = prose(500 + group, 100)
        for step in range(5):
            rows.append((100 * group + step, " ".join(shared + words)))
            words = words[:20 * step] + prose(9000 + 10 * group + step, 20) + words[20 * step + 20:]
    found = classes(near_duplicates(documents(spark, rows)).collect())
    assert found == {frozenset(100 * group + step for step in range(5)) for group in range(12)}


def test_link_between_copies_of_different_leaders(spark):
    """Two crowded groups that only a few texts between them connect."""
    base = prose(90, 200)
    far = base[:140] + prose(91, 60)
    between = [base[:140] + far[140:160] + base[160:], base[:140] + far[140:180] + base[180:]]
    rows = [(i, " ".join(edited(base, 60, i))) for i in range(40)] + [(100 + i, " ".join(edited(far, 60, 200 + i))) for i in range(40)]
    rows += [(200 + i, " ".join(words)) for i, words in enumerate(between)]
    assert len(classes(near_duplicates(documents(spark, rows)).collect())) == 1


def test_every_link_of_a_crowd_that_shares_a_passage_counts(spark):
    """The classes are those of comparing all texts that share a sketch, one by one."""
    rng, shared = random.Random(4), prose(95, 100)
    texts = [" ".join(shared + [w for place in range(5) for w in prose(1000 * place + rng.randrange(30), 10)]) for _ in range(200)]
    words, at = hash_words(pa.array(texts))
    words = [(words[i:j] >> np.uint64(32)).astype(np.uint32) for i, j in zip(at, at[1:])]
    sketches = order_minhash(*shingles(pa.array(texts)))
    expected = [{i} for i in range(200)]
    for a, b in combinations(range(200), 2):
        if expected[a] is not expected[b] and (sketches[a] == sketches[b]).any() and similarity(words[a], words[b]) >= SIMILARITY:
            expected[a] |= expected[b]
            for i in expected[b]:
                expected[i] = expected[a]
    found = classes(near_duplicates(documents(spark, list(enumerate(texts)))).collect())
    assert found == {frozenset(group) for group in expected} and 10 < len(found) < 190


def test_unlike_texts_with_the_same_words_make_no_rows_of_pairs(spark, monkeypatch):
    shared, rest, rows = prose(96, 100), prose(97, 60), []
    for i in range(200):
        random.Random(i).shuffle(rest)
        rows.append((i, " ".join(shared + rest)))
    steps, write = [], search.stored
    monkeypatch.setattr(search, "stored", lambda df, name: steps.append(write(df, name)) or steps[-1])
    assert len(classes(near_duplicates(documents(spark, rows)).collect())) == 200
    assert max(step.count() for step in steps) <= SKETCHES * len(rows)


def test_word_counts_rule_out_no_similar_pair():
    texts = [np.array(t, np.uint32) for t in ([7] * 700, [7] * 600 + [8] * 90, [8] * 700, list(range(5000)), list(range(900, 5500)))]
    counts = next(count_words([pa.record_batch({"node": range(5), "words": pa.array([t.tobytes() for t in texts], pa.binary())})])).column("counts")
    block = pa.table({"bucket": [1] * 5, "node": range(5), "root": range(5), "size": [len(t) for t in texts], "part": [0] * 5, "counts": counts})
    found = {(r["a"], r["b"]) for r in possible_pairs(block).to_pylist()}
    assert found >= {(0, 1), (3, 4)} and not found & {(0, 3), (2, 3), (0, 4)}


def test_odd_rows_keep_one_of_each_class(spark):
    long = " ".join(prose(9, 30000))
    rows = [(1, None), (2, ""), (3, " .. "), (4, "two words"), (5, "Two words!"), (6, "two other"), (7, long), (8, long + " end"),
            (None, "two words"), (7, long), (9, "a a a a a a a a"), (10, "a a a a a a a a"), (None, None), (11, "a a a a a a a b c d")]
    docs = documents(spark, rows).withColumns({"kept": F.lit("x"), "Text_Key": F.lit(1), "row": F.lit(2)})
    found = near_duplicates(docs).collect()
    assert classes(found) == {frozenset([1, 2, 3, None]), frozenset([4, 5, None]), frozenset([6]), frozenset([7, 8]), frozenset([9, 10]), frozenset([11])}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 6, 7, 9, 11]
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40) if i != 20] + [(100, k) for k in range(101, 130)]
    stars = components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r.node: r.root for r in stars}
    assert all(roots[i] == 0 for i in range(1, 21)) and all(roots[i] == 21 for i in range(22, 41))
    assert all(roots[i] == 100 for i in range(101, 130)) and len(roots) == 20 + 19 + 29


def test_copies_at_the_least_similarity_share_a_sketch():
    rng = np.random.default_rng(8)
    texts = []
    for i in range(400):
        words = prose(i, 200)
        changed = words.copy()
        for k in rng.choice(200, 39, replace=False):
            changed[k] = f"edit{i}x{k}"
        texts += [" ".join(words), " ".join(changed)]
    texts = pa.array(texts)
    words, rows = hash_words(texts)
    each = [words[a:b] for a, b in zip(rows, rows[1:])]
    similar = np.array([aligned_similarity(a, b) >= SIMILARITY for a, b in zip(each[::2], each[1::2])])
    sketches = order_minhash(*shingles(texts))
    together = (sketches[::2] == sketches[1::2]).any(axis=1)
    assert similar.mean() > 0.95 and together[similar].mean() > 0.95


@pytest.mark.parametrize("every", [50, 12, 7])
def test_alignment_counts_the_words_that_agree(every):
    a = np.arange(504, dtype=np.uint64)
    b = a.copy()
    b[::every] += np.uint64(10_000)
    moved = np.insert(b, 100, np.arange(20_000, 20_010, dtype=np.uint64))
    assert aligned_similarity(a, a) == 1.0
    assert aligned_similarity(a, b) == pytest.approx(1 - 1 / every, abs=0.003)
    assert aligned_similarity(a, moved) == pytest.approx((504 * (1 - 1 / every)) / 514, abs=0.01)
    assert aligned_similarity(a, a[::-1].copy()) < 0.1
