"""Bulk deletes that honour the declared references.

A delete request is a DataFrame of parent keys.  References declared
``set_null`` are cleared in the child rows, which stay; references declared
``restrict`` block the delete of every parent that child rows still name.
Both are joins between the request and each child table: no key list is
collected to the driver, so a request may be as large as the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.operators.integrity import union_all
from fleet_analytics.sources.database import HireDatabase

CHANGE_COLUMNS = ("table_name", "key_value", "column_name", "old_value")


def _child_rows(db: HireDatabase, table: str) -> DataFrame:
    return db.current_rentals() if table == "rental_transaction" else db.raw(table)


def _existing(db: HireDatabase, table: str, key: str, requested: DataFrame) -> DataFrame:
    """The requested keys that name an existing parent row, once each."""
    return db.raw(table).select(key).join(requested.select(key), key, "left_semi").distinct()


def _references_to(table: str, on_delete: str) -> list[S.Reference]:
    return [r for r in S.REFERENCES if r.parent == table and r.on_delete == on_delete]


def clear_references(child: DataFrame, column: str, deleted: DataFrame, key: str) -> DataFrame:
    """``child`` with ``column`` set to NULL wherever it names a deleted key."""
    hits = deleted.select(F.col(key).alias(column), F.lit(True).alias("_deleted"))
    cleared = child.join(hits, column, "left")
    value = F.when(F.col("_deleted").isNull(), F.col(column))
    return cleared.withColumn(column, value).select(*child.columns)


def delete_set_null(db: HireDatabase, table: str, requested: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the requested parents and clear every reference to them.

    Returns the new tables (the parent without the deleted rows and each
    child with cleared references) and the change report: one row per child
    row key and column whose reference becomes NULL, with the old value.
    Raises if a ``restrict`` reference still names a requested parent.
    """
    key = S.PRIMARY_KEYS[table][0]
    blocked = blocking_rows(db, table, requested)
    if blocked.limit(1).count() > 0:
        raise ValueError(f"delete from {table} is blocked by restricting references")
    deleted = _existing(db, table, key, requested)
    tables = {table: db.raw(table).join(deleted, key, "left_anti")}
    changes = []
    for ref in _references_to(table, "set_null"):
        child = tables.get(ref.child, _child_rows(db, ref.child))
        child_key = S.TABLES[ref.child][0].name
        named = child.join(deleted.select(F.col(key).alias(ref.column)), ref.column, "left_semi")
        changes.append(
            named.select(
                F.lit(ref.child).alias("table_name"),
                F.col(child_key).cast("string").alias("key_value"),
                F.lit(ref.column).alias("column_name"),
                F.col(ref.column).cast("bigint").alias("old_value"),
            ).distinct()
        )
        tables[ref.child] = clear_references(child, ref.column, deleted, key)
    return tables, union_all(changes)


def blocking_rows(db: HireDatabase, table: str, requested: DataFrame) -> DataFrame:
    """Requested parents that ``restrict`` references block.

    One row per (parent key, blocking table) with the number of distinct
    child rows that name the parent.
    """
    key = S.PRIMARY_KEYS[table][0]
    wanted = _existing(db, table, key, requested)
    out = []
    for ref in _references_to(table, "restrict"):
        naming = (
            _child_rows(db, ref.child)
            .join(wanted.select(F.col(key).alias(ref.column)), ref.column, "left_semi")
            .distinct()
            .groupBy(ref.column)
            .agg(F.count(F.lit(1)).alias("blocking_rows"))
        )
        out.append(
            naming.select(
                F.col(ref.column).alias(key), F.lit(ref.child).alias("blocking_table"), "blocking_rows"
            )
        )
    if not out:
        none = wanted.where(F.lit(False))
        return none.select(key, F.lit(None).cast("string").alias("blocking_table"), F.lit(0).alias("blocking_rows"))
    return union_all(out)


def delete_restrict(db: HireDatabase, table: str, requested: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the requested parents that nothing blocks; report the others.

    Blocked parents and their dependants stay unchanged.  References
    declared ``set_null`` to the deleted parents are cleared.  Returns the
    new tables and the blocking report.
    """
    key = S.PRIMARY_KEYS[table][0]
    blocked = blocking_rows(db, table, requested)
    deletable = _existing(db, table, key, requested).join(blocked.select(key), key, "left_anti")
    tables = {table: db.raw(table).join(deletable, key, "left_anti")}
    for ref in _references_to(table, "set_null"):
        child = tables.get(ref.child, _child_rows(db, ref.child))
        tables[ref.child] = clear_references(child, ref.column, deletable, key)
    return tables, blocked
