"""Benchmark decontamination: shared n-grams, then local alignment.

One pass over the corpus finds every place that has a run of four words in common
with a test item, and keeps the words around it.  Each passage is joined to every
item that it shares a run with.  A Smith-Waterman alignment scores how much of the
item the passage holds, through edits, insertions and omissions.  It is left out
where the passage has too few of the item's words to reach the least score.

What is sent to every task is a bit array of bounded size that sieves the
corpus's n-grams; its few false positives end in the exact join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, spare_name, stored
from fleet_analytics.llm.near_duplicates import text_key
from fleet_analytics.llm.words import hash_words, ngrams, text_batches

SEED_WORDS = 4
SIMILARITY = 0.5  # alignment score over that of a perfect copy
SIEVE_BITS = 1 << 26
MATCH, MISMATCH, GAP = 2, -1, -1


def item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        words, rows = hash_words(batch.column("text"))
        grams, bounds = ngrams(words, rows, SEED_WORDS)
        lists = lambda values, at: pa.ListArray.from_arrays(at.astype(np.int32), values.view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), lists(words, rows), lists(grams, bounds)], ["item_id", "words", "grams"])


def passage_finder(sieve, reach: int) -> Callable:
    """Cuts out the words around every run that the sieve lets through.

    Finds less than two ``reach`` apart share one passage, so no word is cut out twice.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(sieve.value, np.uint8)
        for batch in text_batches(batches):
            words, rows = hash_words(batch.column("text"))
            grams, bounds = ngrams(words, rows, SEED_WORDS)
            slot = (grams % np.uint64(SIEVE_BITS)).astype(np.int64)
            hits = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
            if not len(hits):
                continue
            text = np.searchsorted(bounds, hits, "right") - 1
            place = hits - bounds[text]
            new = np.append(True, (np.diff(text) != 0) | (np.diff(place) > 2 * reach))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(hits)) - 1
            start = np.maximum(place[first] - reach, 0)
            end = np.minimum(place[last] + SEED_WORDS + reach, np.diff(rows)[text[first]])
            cut = [words[rows[t] + a : rows[t] + b].view(np.int64) for t, a, b in zip(text[first], start, end)]
            own = batch.take(pa.array(text[first]))
            yield pa.RecordBatch.from_arrays(
                [
                    own.column("doc_id"), own.column("text_key"), pa.array(start, pa.int32()),
                    pa.array(cut, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(np.append(first, len(hits)).astype(np.int32), grams[hits].view(np.int64)),
                ],
                ["doc_id", "text_key", "start", "passage", "grams"],
            )

    return find


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of the two word sequences, and where it ends in ``passage``."""
    steps = np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        across = np.zeros_like(row)
        across[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(across, 0, out=across)
        row = np.maximum.accumulate(across - GAP * steps) + GAP * steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def may_reach(item: np.ndarray, passage: np.ndarray) -> bool:
    """Whether ``passage`` has enough of the item's words for an alignment to score ``SIMILARITY``."""
    return np.isin(item, passage).sum() >= SIMILARITY * len(item)


def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [(batch.column("words")[i].values.to_numpy(), batch.column("passage")[i].values.to_numpy()) for i in range(batch.num_rows)]
        found = [local_alignment(*side) if may_reach(*side) else (0, 0) for side in sides]
        sizes = [len(batch.column("words")[i].values) for i in range(batch.num_rows)]
        scores = [s / (MATCH * n) for (s, _), n in zip(found, sizes)]
        ends = [e + batch.column("start")[i].as_py() for i, (_, e) in enumerate(found)]
        kept = [batch.column(c) for c in ("doc_id", "text_key", "item_id")]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(scores, pa.float64()), pa.array(ends, pa.int32())],
            ["doc_id", "text_key", "item_id", "similarity", "end_word"],
        )


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a copy of a test item, edited or not.

    Returns ``doc_id``, ``text_key`` (digest of the text), ``item_id``,
    ``similarity`` (1 for a perfect copy) and ``end_word`` (where the best copy
    ends), one row per document text and item.  Items of fewer than four words
    can't be told from chance and find nothing, nor do null texts; equal items
    are each reported.  Only ``doc_id``, ``text``, ``item_id`` are read.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    items = items.mapInArrow(item_grams, "item_id long, words array<long>, grams array<long>").where(F.size("grams") > 0)
    items = stored(items.distinct(), "decontamination")
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    # At most SIEVE_BITS / 8 bytes reach the driver, however many items there are.
    place = F.expr(f"cast((gram % {SIEVE_BITS} + {SIEVE_BITS}) % {SIEVE_BITS} as int)")
    slots = items.select(F.explode("grams").alias("gram")).select(place.alias("slot"))
    one = F.call_function("shiftleft", F.lit(1), F.col("slot") % 8)
    filled = slots.groupBy(F.floor(F.col("slot") / 8).cast("int").alias("byte")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(SIEVE_BITS // 8, np.uint8)
    bits[filled["byte"].to_numpy()] = filled["bits"].to_numpy()
    sieve = spark.sparkContext.broadcast(bits.tobytes())

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    schema = "doc_id long, text_key binary, start int, passage array<long>, grams array<long>"
    finds = stored(texts.mapInArrow(passage_finder(sieve, reach), schema), "decontamination")
    finds = finds.withColumn("find", F.monotonically_increasing_id())
    finds = stored(finds, "decontamination")
    runs = items.select("item_id", F.explode("grams").alias("gram")).distinct()
    pairs = finds.select("find", F.explode("grams").alias("gram")).join(runs, "gram").select("find", "item_id").distinct()
    both = pairs.join(finds.drop("grams"), "find").join(items.select("item_id", "words"), "item_id")
    aligned = both.select("doc_id", "text_key", "item_id", "start", "words", "passage").mapInArrow(
        align_batches, "doc_id long, text_key binary, item_id long, similarity double, end_word int"
    )
    best = F.max(F.struct("similarity", "end_word")).alias("best")
    found = aligned.where(F.col("similarity") >= SIMILARITY).groupBy("doc_id", "text_key", "item_id").agg(best)
    return found.select("doc_id", "text_key", "item_id", "best.similarity", "best.end_word")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a copy of a test item, all columns unchanged."""
    key = spare_name(docs, "text_key")
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias(f"{key}_id"), F.col("text_key").alias(f"{key}_text"))
    found = stored(found.distinct(), "decontamination")
    keyed = docs.withColumn(key, text_key())
    same = keyed[key].eqNullSafe(F.col(f"{key}_text")) & keyed["doc_id"].eqNullSafe(F.col(f"{key}_id"))
    return keyed.join(found, same, "left_anti").select(*docs.columns)


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, with the item."""
    found = contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "similarity", "end_word")
