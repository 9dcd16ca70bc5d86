"""Exact duplicates against grouping the texts in Python."""

from __future__ import annotations

import hashlib

import pytest

from fleet_analytics.llm.exact_duplicates import exact_duplicates
from tests.llm.helpers import documents

LONG = "0123456789" * 30
ROWS = [
    (1, "same"), (2, "same"), (3, "Same"), (4, None), (5, ""), (6, LONG), (7, LONG), (8, LONG + "x"), (9, "x" + LONG),
    (10, LONG[:150] + "é" + LONG[150:]), (11, " same"), (2, "same"), (None, "same"), (None, "alone"), (12, LONG[:8]), (13, LONG[8:16]),
]


@pytest.mark.parametrize("block", [8, 64, 8192])
def test_groups_are_the_equal_texts(spark, block):
    found = exact_duplicates(documents(spark, ROWS), block).collect()
    assert len(found) == len(ROWS)
    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(hashlib.sha256((text or "").encode()).hexdigest(), []).append(doc_id)
    for digest, ids in groups.items():
        rows = [r for r in found if r.text_sha256 == digest]
        known = [i for i in ids if i is not None]
        assert sorted(map(str, ids)) == sorted(str(r.doc_id) for r in rows)
        assert {r.group_size for r in rows} == {len(ids)}
        assert {r.keep_id for r in rows} == {max(known) if known else None}
        assert [r.kept for r in rows].count(True) == 1
        assert next(r for r in rows if r.kept).doc_id == (max(known) if known else None)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).count() == 0
