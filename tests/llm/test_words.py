"""Hashed words against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from fleet_analytics.llm import words
from tests.llm.helpers import prose

TEXTS = ["Two words", None, "", "Élan, élan! ... x", "a" * 40, " ".join(prose(1, 500)), "end-of line\nnew", "two WORDS"]


def plain(text):
    return re.findall(r"[a-z0-9\u0080-\uffff]+", (text or "").lower())


def test_words_match_a_plain_split():
    hashes, rows = words.hash_words(pa.array(TEXTS))
    expected = [plain(t) for t in TEXTS]
    assert np.diff(rows).tolist() == [len(w) for w in expected]
    flat = [w for ws in expected for w in ws]
    assert len(set(flat)) == len(set(hashes.tolist()))
    assert len({(w, h) for w, h in zip(flat, hashes.tolist())}) == len(set(flat))


def test_small_segments_and_long_words_give_the_same_words(monkeypatch):
    texts = pa.array(["short words here and short again", "x" * 50 + " short " + "x" * 50])
    whole, rows = words.hash_words(texts)
    monkeypatch.setattr(words, "SEGMENT", 16)
    cut, cut_rows = words.hash_words(texts)
    assert rows.tolist() == cut_rows.tolist()
    assert whole[0] == cut[0] and cut[0] == cut[4] == cut[7]  # "short"
    assert cut[6] == cut[8]  # the long word, hashed on its own


def test_slices_and_ngrams_stay_within_their_text():
    texts = pa.array(["a b c d", "b c d", "c", "a b c d"])
    grams, bounds = words.ngrams(*words.hash_words(texts), 3)
    assert np.diff(bounds).tolist() == [2, 1, 0, 2]
    assert grams[1] == grams[2] == grams[4] and grams[0] == grams[3]
    assert words.hash_words(texts.slice(1, 2))[1].tolist() == [0, 3, 4]
    assert words.hash_words(pa.array([], pa.string()))[1].tolist() == [0]
