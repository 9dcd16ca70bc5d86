"""Jobs that write cleaned tables of an open database."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleet_analytics.operators import quality as Q
from fleet_analytics.sources.database import HireDatabase
from fleet_analytics.sources.store import TableStore


def clean_categories(db: HireDatabase, store: TableStore) -> DataFrame:
    """Write the five tables with one spelling per category value and publish them.

    Returns the changes made, read back.  The cleaned tables need none.
    """
    version = store.new_version()
    store.write(version, "spelling_changes", Q.spelling_changes(db))
    changes = store.read_version(version, "spelling_changes")
    tables = Q.respelled_tables(db, changes)
    store.write_all(version, tables)
    store.publish(version, ["spelling_changes", *tables])
    return changes
