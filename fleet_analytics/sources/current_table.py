"""The stored current-rental table, kept in blocks of rental ids.

The table holds the newest version of every rental, split into blocks by
``rental_block = floor(rental_id / block_size)``.  Rental ids are unique in
the table, so no block grows beyond ``block_size`` rows, and because new
bookings get new ids and later versions follow soon after, a day's feed
touches few blocks: the newest ones, plus old ones for the occasional late
row.

The table is a ``TableStore``: every merge publishes a new version holding
the rewritten blocks and a manifest with one row per block naming the
version that holds its current copy.  A merge therefore reads and writes
only the blocks its feed touches:

1. the ids of the touched blocks are gathered (one number per block, at
   most the table's block count) and their current copies are read from the
   folders the manifest names;
2. their union with the feed is reduced to the newest version per rental
   and written, partitioned by block, to a new version, together with the
   updated manifest;
3. the version is published only after both writes have succeeded.

Nothing is overwritten or deleted, so a failed merge leaves the previous
version in place, and merging is idempotent and order-free (the newest
``recorded_at`` wins, identical re-sends change nothing).  Superseded block
copies stay in their old versions until an operator removes them.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics import schema as S
from fleet_analytics.operators.versions import current_rentals
from fleet_analytics.sources.store import TableStore

# Rental ids per stored block.
RENTAL_BLOCK_SIZE = 10_000_000

BLOCK = "rental_block"
BLOCKS = "blocks"
MANIFEST = "manifest"


def _schema():
    return S.raw_schema("rental_transaction")


def _block_paths(store: TableStore, entries) -> list[str]:
    return [f"{store.table_path(version, BLOCKS)}/{BLOCK}={block}" for block, version in entries]


def _read_blocks(store: TableStore, entries) -> DataFrame | None:
    paths = _block_paths(store, entries)
    if not paths:
        return None
    return store.spark.read.schema(_schema()).parquet(*paths)


def _manifest_entries(store: TableStore) -> list[tuple[int, str]]:
    """(block, version) pairs of the published manifest; one row per block."""
    manifest = store.read(MANIFEST)
    if manifest is None:
        return []
    return [(r[BLOCK], r["version"]) for r in manifest.collect()]


def read_current_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored current rentals, raw columns, one row per rental."""
    store = TableStore(spark, table)
    rows = _read_blocks(store, _manifest_entries(store))
    if rows is None:
        return spark.createDataFrame([], _schema())
    return rows


def merge_into_current_table(
    spark: SparkSession, table: str, feed: DataFrame, block_size: int = RENTAL_BLOCK_SIZE
) -> DataFrame:
    """Merge a rental change feed into the stored current-rental table at ``table``.

    Returns the whole table read back.
    """
    store = TableStore(spark, table)
    incoming = feed.select(*_schema().fieldNames())
    block_of = F.floor(F.col("rental_id") / F.lit(block_size)).cast("long")
    previous = _manifest_entries(store)
    version = store.new_version()
    manifest_schema = f"{BLOCK} long, version string"
    if previous:
        touched = {r[0] for r in incoming.select(block_of.alias(BLOCK)).distinct().collect()}
        stored = _read_blocks(store, [(b, v) for b, v in previous if b in touched])
        rows = incoming if stored is None else stored.unionByName(incoming)
        entries = [(b, v) for b, v in previous if b not in touched] + [(b, version) for b in sorted(touched)]
        manifest = spark.createDataFrame(entries, manifest_schema)
    else:
        rows = incoming
    # Dealt by id, each task holds few blocks, so a block is few files.
    newest = current_rentals(rows).withColumn(BLOCK, block_of).repartitionByRange("rental_id")
    path = store.write(version, BLOCKS, newest, partition_by=[BLOCK])
    if not previous:
        # A first merge writes every block it holds; the manifest lists them.
        written = spark.read.parquet(path).select(BLOCK).distinct()
        manifest = written.select(BLOCK, F.lit(version).alias("version"))
    manifest_path = store.write(version, MANIFEST, manifest)
    store.publish(version, [BLOCKS, MANIFEST])
    entries = [(r[BLOCK], r["version"]) for r in spark.read.parquet(manifest_path).collect()]
    return _read_blocks(store, entries) or spark.createDataFrame([], _schema())


def superseded_block_paths(spark: SparkSession, table: str) -> list[str]:
    """Block folders that no longer hold a block's current copy.

    Every version's manifest names the blocks that version wrote; those not
    named by the newest manifest have been replaced by later merges.  Older
    manifests are superseded too.  Nothing is removed here.
    """
    store = TableStore(spark, table)
    current = set(_manifest_entries(store))
    stale = []
    for version, _ in store.published_versions():
        manifest = store.read_version(version, MANIFEST).where(F.col("version") == version)
        for row in manifest.collect():
            if (row[BLOCK], version) not in current:
                stale.extend(_block_paths(store, [(row[BLOCK], version)]))
    return stale + [p for p in store.superseded_paths() if p.endswith(f"/{MANIFEST}")]


def block_versions(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """Which published version holds the current copy of each block."""
    out: dict[str, list[int]] = defaultdict(list)
    for block, version in _manifest_entries(TableStore(spark, table)):
        out[version].append(block)
    return dict(out)
