"""Spelling variants against comparing all words."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from fleet_analytics.llm import spelling_variants as V


def one_edit(a: str, b: str) -> bool:
    """Whether one code point put in, left out or replaced turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    i = 0
    while i < len(a) and a[i] == b[i]:
        i += 1
    return a != b and (a[i + 1 :] == b[i + 1 :] if len(a) == len(b) else len(a) + 1 == len(b) and a[i:] == b[i + 1 :])


def plain(occurrences, min_length=5, min_count=3):
    counts = {w: n for w, n in Counter(w for w in occurrences if w is not None).items() if n >= min_count and len(w) >= min_length}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None)
    return rows


def found(df):
    return {r.word: tuple(r)[1:] for r in df.collect()}


def table(spark, words):
    return spark.createDataFrame([(i, w, "own") for i, w in enumerate(words)], "doc_id long, word string, n string")


def made_up_words(seed, count):
    """Words made up for the test from few syllables, many of them an edit apart."""
    draw = random.Random(seed)
    words = []
    for _ in range(count):
        word = "".join(draw.choice(["an", "en", "ti", "ou", "é", "s", "ça"]) for _ in range(draw.randrange(2, 6)))
        words += [word] * draw.choice([1, 2, 3, 3, 4, 7, 16, 40])
    return words


def test_variants_match_comparing_all(spark):
    words = made_up_words(1, 900) + [None, "", "aaaaaa"] + ["aaaaaa", "aaaaaaa", "aaaaa"] * 3
    want = plain(words)
    assert len(want) > 200 and any(v[1] != v[0] for v in want.values() if v[0])
    assert found(V.spelling_variants(table(spark, words))) == want


def test_short_words_lose_no_pair_either(spark):
    words = [a + b + c for a in "abc" for b in "ab " for c in ("", "a", "bb")]
    assert found(V.spelling_variants(table(spark, words), 1, 1)) == plain(words, 1, 1)


def test_long_chains_of_forms_reach_their_root(spark):
    words = [w for i in range(9) for w in ["x" * i + "y" * (9 - i)] * 2**i if i]
    got = found(V.spelling_variants(table(spark, words), 5, 1))
    assert got == plain(words, 5, 1)
    assert {v[1] for v in got.values()} == {"xxxxxxxxy"}


@settings(max_examples=400, deadline=None)
@given(st.text("abcé", min_size=1, max_size=9), st.integers(0, 9), st.sampled_from("abcdé"), st.sampled_from("xir"), st.sets(st.text("abcé\x02\x03", min_size=2, max_size=3)))
def test_words_one_edit_apart_share_a_key(word, at, letter, edit, grams):
    at = min(at, len(word) - (edit != "i"))
    other = word[:at] + ("" if edit == "x" else letter) + word[at + (edit != "i") :]
    frequent = {g: len(g) for g in grams}
    assert set(V.merge_keys(word, frequent)) & set(V.merge_keys(other, frequent))


def test_words_of_documents(spark):
    rows = [(1, "L'ÉTÉ à Œuvre: naÏve x2y Été"), (2, None), (3, ""), (None, "Ab")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.doc_id, r.word) for r in V.document_words(docs).collect()]
    assert got == [(1, w) for w in ("l", "ÉtÉ", "à", "uvre", "naÏve", "x", "y", "Été")] + [(None, "ab")]


def test_no_words(spark):
    assert V.spelling_variants(table(spark, [])).collect() == []
    assert V.spelling_variants(table(spark, ["alone"] * 3)).collect() == [("alone", None, "alone", 3, 0, None)]
