"""Exact duplicates by naming blocks.

Each text is cut into blocks of a fixed size.  The distinct blocks are sorted and
numbered, so a block's number is its name.  Adjacent names form pairs, the pairs
are sorted and numbered again, and so on until one name is left per document.
Two texts get the same last name exactly when they are equal, byte by byte.

Blocks travel once, to be told apart by content; afterwards a pair of 64-bit
fingerprints stands for a block.  That no two blocks share their fingerprints is
checked on all blocks, and other seeds are taken if they do, so the names are
free of collisions rather than just unlikely to collide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored
from fleet_analytics.operators.versions import own_shuffle

BLOCK_BYTES = 8192


def text_blocks(text: Column, size: int) -> Column:
    """The UTF-8 bytes of ``text`` in blocks of ``size``; an empty text has one empty block."""
    data = text.cast("binary")
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(data) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda i: F.substring(data, i + 1, F.lit(size)))


def fingerprint(block: Column, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def sorted_names(keys: DataFrame) -> DataFrame:
    """Distinct rows of ``keys``, sorted over the whole table, with their ``name``."""
    ordered = keys.distinct().orderBy(*keys.columns)
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "exact_duplicates")


def named_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each row's number, ``doc_id``, ``text_sha256`` and identity (``level``, ``name``)."""
    text = F.coalesce("text", F.lit(""))
    for seed in range(100):
        blocks = docs.select(F.explode(text_blocks(text, block_bytes)).alias("block"))
        seen = blocks.select(fingerprint(F.col("block"), seed).alias("print"), "block").distinct()
        names = stored(
            seen.groupBy("print").agg(F.count(F.lit(1)).alias("blocks")).orderBy("print")
            .withColumn("name", F.monotonically_increasing_id()),
            "exact_duplicates",
        )
        if names.where("blocks > 1").isEmpty():
            break
    else:
        raise RuntimeError("no seed tells all blocks apart")

    prints = F.transform(text_blocks(text, block_bytes), lambda b: fingerprint(b, seed))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(text, 256).alias("text_sha256"), prints.alias("prints"))
    rows = stored(rows, "exact_duplicates")
    units = rows.select("row", F.size("prints").alias("left"), F.posexplode("prints").alias("pos", "print"))
    units = stored(units.join(names.select("print", "name"), "print").select("row", "pos", "name", "left"), "exact_duplicates")

    done, level = units.where("left = 1").select("row", F.lit(0).alias("level"), "name"), 0
    units = units.where("left > 1")
    while not units.isEmpty():
        level += 1
        name_at = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = units.groupBy("row", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
            name_at(0).alias("first"), F.coalesce(name_at(1), F.lit(-1)).alias("second"),
            F.ceil(F.max("left") / 2).cast("int").alias("left"),
        )
        names = sorted_names(pairs.select("first", "second"))
        units = stored(pairs.join(names, ["first", "second"]).select("row", "pos", "name", "left"), "exact_duplicates")
        done = done.union(units.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
        units = units.where("left > 1")
    return rows.select("row", "doc_id", "text_sha256").join(done, "row")


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document, dropped ones too, with the document that stays for it.

    Texts are equal when identical without any change; null counts as empty.  Of
    equal texts the largest ``doc_id`` stays, and of repeated rows of that id
    just one.  Null ids come last.  Only ``doc_id`` and ``text`` are read.
    """
    named = named_texts(docs, block_bytes)
    groups = named.groupBy("level", "name", own_shuffle("name")).agg(
        F.max(F.struct("doc_id", "row")).alias("best"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))
