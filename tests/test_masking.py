"""Masked personal tables: one pseudonym per value, nothing else changed."""

from __future__ import annotations

import pytest

from fleet_analytics import schema as S
from fleet_analytics.operators import masking as M
from fleet_analytics.plans.customers import mask_personal_data
from fleet_analytics.sources.database import open_database


def column(tables, name):
    """All values of a column in the order of their rows' other columns."""
    found = []
    for table, columns in M.PERSONAL_COLUMNS.items():
        if name in columns:
            found += [r[0] for r in tables[table].select(name).collect()]
    return found


def test_pseudonyms_match_values_one_to_one(spark, small_dir):
    db = open_database(spark, small_dir)
    before = {t: db.raw(t) for t in M.PERSONAL_COLUMNS}
    after = M.mask_personal(db, "first")
    for table, columns in M.PERSONAL_COLUMNS.items():
        for name in columns:
            old, new = column(before, name), column(after, name)
            pairs = {(a, b) for a, b in zip(old, new) if a is not None}
            assert len(old) == len(new) and [a is None for a in old] == [b is None for b in new]
            assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})
            assert not {b for _, b in pairs} & set(old)
            assert max(len(b) for _, b in pairs) <= S.column(table, name).width
        others = [c for c in before[table].columns if c not in columns and c != "customer_date_of_birth"]
        assert before[table].select(others).collect() == after[table].select(others).collect()
    assert column(M.mask_personal(db, "first"), "card_number") == column(after, "card_number")
    assert not set(column(M.mask_personal(db, "second"), "card_number")) & set(column(after, "card_number")) - {None}


def test_a_clash_moves_only_its_column_to_the_next_series(spark, small_dir, monkeypatch):
    db = open_database(spark, small_dir)
    plain, answers = M.mask_personal(db, "secret"), [["street_name"], []]
    monkeypatch.setattr(M, "clashing_columns", lambda tables, masks: answers.pop(0))
    moved = M.mask_personal(db, "secret")
    assert column(moved, "card_number") == column(plain, "card_number")
    assert not set(column(moved, "street_name")) & set(column(plain, "street_name")) - {None}


def test_too_few_pseudonyms_are_an_error(spark, small_dir, monkeypatch):
    monkeypatch.setattr(M, "LONGEST", 1)
    monkeypatch.setattr(M, "ATTEMPTS", 2)
    with pytest.raises(ValueError, match="card_number"):
        M.mask_personal(open_database(spark, small_dir), "secret")
