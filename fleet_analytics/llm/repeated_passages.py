"""Passages that repeat across documents, found by chaining shared seeds.

Of every 16 runs of six words a text keeps the one with the lowest hash, so any
two copies of a passage keep the same ones.  A kept run that several documents
have matches each of them with the first that has it, one match per occurrence,
however many share it.  Where earlier documents quote different parts of a passage,
its runs have different first documents.  There all kept runs of a stretch of 50
words also count as one unit, which has a first document of its own.  An earlier
document that has a unit's runs but not 50 words of the passage can still stand
before one that has them all.  The matches of two documents are chained: in order in both,
with a cost for gaps, by dynamic programming over a Fenwick tree.  The words of each
chain are then aligned to find where the passage starts and ends and how much of
it agrees, so edited copies are found as well.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored
from fleet_analytics.llm.near_duplicates import rising, text_key
from fleet_analytics.llm.words import BASE, hash_words, mix, ngrams, text_batches

SEED_WORDS = 6
WINDOW = 16  # a power of two
GAP_COST = 0.05  # per word skipped in either document; a seed earns its words
MIN_WORDS = 50
MIN_AGREEMENT = 0.7
FLANK = 40  # words aligned beyond the outermost seeds
ALIGN_WORDS = 3
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)


def lowest_of_windows(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Places of the grams that are the lowest of some window of their text."""
    sizes = np.diff(bounds)
    gap = np.arange(1, len(bounds)) * (WINDOW - 1)
    spread = np.full(bounds[-1] + (len(sizes) + 1) * (WINDOW - 1), NOTHING)
    at = np.arange(bounds[-1]) + np.repeat(gap, sizes)
    spread[at] = grams
    low, width = spread, 1
    while width < WINDOW:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    high, width = low, 1  # the highest minimum of the windows that hold a place
    while width < WINDOW:
        high = np.maximum(high[:-width], high[width:])
        width *= 2
    return np.flatnonzero(high[at - (WINDOW - 1)] == grams)


def seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        grams, bounds = ngrams(*hash_words(batch.column("text")), SEED_WORDS)
        kept = lowest_of_windows(grams, bounds)
        ends = np.searchsorted(kept, bounds).astype(np.int32)
        places = (kept - np.repeat(bounds[:-1], np.diff(ends))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), batch.column("text_key"),
                pa.ListArray.from_arrays(ends, grams[kept].view(np.int64)), pa.ListArray.from_arrays(ends, places),
            ],
            ["doc_id", "text_key", "seeds", "places"],
        )


def with_first(seeds: DataFrame) -> DataFrame:
    """The ``seeds`` that several documents have, with the first of them as ``first_row``."""
    owners = seeds.groupBy("seed").agg(F.min("row").alias("first_row"), F.max("row").alias("last_row"))
    owners = owners.where("first_row < last_row").drop("last_row")
    return stored(seeds.join(owners, "seed"), "repeated_passages")


def with_first_place(repeats: DataFrame) -> DataFrame:
    """Later occurrences of each seed with its ``first_place`` in the first document."""
    first = repeats.where("row = first_row").groupBy("seed").agg(F.min("place").alias("first_place"))
    return repeats.where("row > first_row").join(first, "seed")


def stretch_units(row: np.ndarray, place: np.ndarray, seed: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Units of the stretches of ``MIN_WORDS`` words whose seeds have different first documents.

    Returns where each unit begins and ends among the seeds, and its hash.  The seeds
    come sorted by row and place.  A unit holds the lowest seed of every window within
    its stretch, so it depends on nothing outside and any copy has the same.
    """
    reach = MIN_WORDS - SEED_WORDS + 1 - WINDOW  # from a stretch's first window to its last
    text = np.cumsum(np.append(False, np.diff(row) != 0))
    at = place.astype(np.int64) + text * (int(place.max()) + 4 * MIN_WORDS)
    # Each seed is the lowest of the windows that start from low to high.
    low, high = at - WINDOW + 1, at.copy()
    for d in range(1, min(WINDOW, len(at))):
        near = at[d:] - at[:-d] < WINDOW
        left = near & (seed[:-d] < seed[d:])
        low[d:][left] = np.maximum(low[d:][left], at[:-d][left] + 1)
        right = near & (seed[d:] <= seed[:-d])
        high[:-d][right] = np.minimum(high[:-d][right], at[d:][right] - WINDOW)
    low = np.maximum(low, at - place)
    kept = np.flatnonzero(low <= high)
    low, high = low[kept], high[kept]
    start = np.unique(np.concatenate([low, low - reach, high - reach]))
    i, j = np.searchsorted(high, start), np.searchsorted(low, start + reach, "right") - 1
    fits = (i < len(kept)) & (j > i)
    start, i, j = start[fits], i[fits], j[fits]
    gaps = np.append(0, np.cumsum(low[1:] != high[:-1] + 1))
    mixed = np.append(0, np.cumsum(np.diff(first[kept]) != 0))
    whole = (low[i] <= start) & (high[j] >= start + reach) & (gaps[i] == gaps[j]) & (mixed[i] != mixed[j])
    i, j = np.unique(np.array([i[whole], j[whole]]), axis=1)
    total = np.zeros(len(i), np.uint64)
    for k in range(int((j - i).max()) + 1 if len(i) else 0):
        inside = i + k <= j
        total[inside] = mix(total[inside] * BASE + seed[kept[i[inside] + k]])
    return kept[i], kept[j], total


def unit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Units of each document; the rows come sorted by document and place."""
    names = ["row", "place", "seed", "first_row"]
    rest = [np.zeros(0, np.int64)] * 4

    def units(table: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        row, place, seed, first = table
        if len(row):
            i, j, found = stretch_units(row, place, seed.view(np.uint64), first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[i]), pa.array(found.view(np.int64)), pa.array(place[i], pa.int32()), pa.array(place[j] - place[i], pa.int32())],
                ["row", "seed", "place", "span"],
            )

    for batch in batches:
        table = [np.append(r, batch.column(n).to_numpy().astype(np.int64)) for r, n in zip(rest, names)]
        cut = int(np.searchsorted(table[0], table[0][-1])) if len(table[0]) else 0
        rest = [c[cut:] for c in table]
        yield from units([c[:cut] for c in table])
    yield from units(rest)


def shared_seeds(rows: DataFrame) -> DataFrame:
    """``row``, ``place``, and ``first_row``, ``first_place`` of the first document with the seed or unit."""
    seeds = rows.select("row", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("row", "s.seeds", "s.places")
    repeats = with_first(seeds.toDF("row", "seed", "place"))
    columns = ["row", "first_row", "place", "first_place"]
    by_place = repeats.select("row", "place", "seed", "first_row").repartition("row").sortWithinPartitions("row", "place")
    units = stored(by_place.mapInArrow(unit_batches, "row long, seed long, place int, span int"), "repeated_passages")
    # A unit matches at both of its ends, so that it makes a chain by itself.
    ends = F.explode(F.array(F.lit(0), F.col("span"))).alias("end")
    matched = with_first_place(with_first(units)).select(*columns, ends)
    matched = matched.select("row", "first_row", F.col("place") + F.col("end"), F.col("first_place") + F.col("end"))
    return with_first_place(repeats).select(*columns).union(matched)


def chain(x: list[int], y: list[int]) -> list[tuple[int, int, int, int]]:
    """Best chains of matches, each as the outermost places in both texts.

    ``x`` rises.  A Fenwick tree over the ranks of ``y`` keeps the best score so
    far of the chains that end below, with the gap cost turned into a term of
    each match's own place.
    """
    ranks = sorted(set(y))
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(ranks) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i, (a, b) in enumerate(zip(x, y)):
        rank = bisect_right(ranks, b)
        best, at = (float("-inf"), -1), rank - 1
        while at > 0:
            best = max(best, tree[at])
            at &= at - 1
        joined = best[0] - GAP_COST * (a + b)
        score[i], before[i] = (SEED_WORDS + joined, best[1]) if joined > 0 else (SEED_WORDS, -1)
        entry, at = (score[i] + GAP_COST * (a + b), i), rank
        while at <= len(ranks):
            tree[at] = max(tree[at], entry)
            at += at & -at
    used, found = [False] * len(x), []
    for end in sorted(range(len(x)), key=score.__getitem__, reverse=True):
        i, links = end, 0
        start = end
        while i >= 0 and not used[i]:
            used[i], start, i, links = True, i, before[i], links + 1
        if links > 1:
            found.append((x[start], x[end], y[start], y[end]))
    return found


def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of each pair of documents; the rows come sorted by pair and place."""
    names = ["row", "first_row", "place", "first_place"]
    rest = [np.zeros(0, np.int64)] * 4

    def chains(table: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if len(table[0]):  # a seed and a unit can give the same match
            new = np.append(True, np.any([np.diff(c) != 0 for c in table], axis=0))
            table = [c[new] for c in table]
        row, first, x, y = table
        cuts = np.append(np.flatnonzero(np.append(True, (np.diff(row) != 0) | (np.diff(first) != 0))), len(row)) if len(row) else [0]
        out = [
            (row[a], first[a], *found)
            for a, b in zip(cuts, cuts[1:]) if b - a > 1
            for found in chain(x[a:b].tolist(), y[a:b].tolist())
        ]
        if out:
            columns = np.array(out, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "first_row", "x0", "x1", "y0", "y1"])

    for batch in batches:
        table = [np.append(r, batch.column(n).to_numpy().astype(np.int64)) for r, n in zip(rest, names)]
        if not len(table[0]):
            continue
        open_pair = (table[0] == table[0][-1]) & (table[1] == table[1][-1])
        cut = int(np.flatnonzero(~open_pair)[-1]) + 1 if not open_pair.all() else 0
        rest = [c[cut:] for c in table]
        yield from chains([c[:cut] for c in table])
    yield from chains(rest)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each side of a chain, with its flanks."""
    for batch in text_batches(batches):
        words, rows = hash_words(batch.column("text"))
        low = np.maximum(batch.column("low").to_numpy() - FLANK, 0)
        high = np.minimum(batch.column("high").to_numpy() + SEED_WORDS + FLANK, np.diff(rows))
        short = (words >> np.uint64(33)).astype(np.int32)
        cut = pa.array([short[r + a : r + b] for r, a, b in zip(rows, low, high)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch.column("chain"), batch.column("doc_id"), pa.array(low), cut], ["chain", "doc_id", "start", "words"])


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int, int, float] | None:
    """The stretch where ``a`` and ``b`` agree best: its ends in both, and the share that agrees.

    Runs of three words in common, in order, mark words as agreeing.  A word that
    agrees counts 1 and one that doesn't -1; the stretch has the highest sum.
    """
    ga, gb = (ngrams(v.astype(np.uint64), np.array([0, len(v)]), ALIGN_WORDS)[0] for v in (a, b))
    order = np.argsort(gb, kind="stable")
    at = np.searchsorted(gb[order], ga)
    at[at == len(gb)] = 0
    i = np.flatnonzero(gb[order][at] == ga) if len(gb) else np.zeros(0, int)
    if not len(i):
        return None
    j = order[at[i]]
    if np.any(np.diff(j) <= 0):
        steps = rising(j)
        i, j = i[steps], j[steps]
    agree = np.zeros(len(a), bool)
    for k in range(ALIGN_WORDS):
        agree[i + k] = True
    total = np.append(0, np.cumsum(np.where(agree, 1, -1)))
    end = int(np.argmax(total - np.minimum.accumulate(total)))
    start = int(np.argmin(total[: end + 1]))
    inside = (i >= start) & (i + ALIGN_WORDS <= end)
    if not inside.any():
        return None
    other = j[inside]
    return start, end, int(other[0]), int(other[-1]) + ALIGN_WORDS, float(agree[start:end].mean())


PASSAGE_SCHEMA = (
    "doc_id long, start_word int, end_word int, source_id long, source_start int, source_end int, agreement double"
)


def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [batch.column(c) for c in ("words", "other_words")]
        starts = [batch.column(c).to_numpy() for c in ("start", "other_start")]
        found, out = [], []
        for k in range(batch.num_rows):
            best = align(*(s[k].values.to_numpy() for s in sides))
            if best and best[1] - best[0] >= MIN_WORDS and best[4] >= MIN_AGREEMENT:
                found.append(k)
                out.append((best[0] + starts[0][k], best[1] + starts[0][k], best[2] + starts[1][k], best[3] + starts[1][k], best[4]))
        if out:
            own = batch.take(pa.array(found))
            a0, a1, b0, b1, share = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [own.column("doc_id"), pa.array(a0, pa.int32()), pa.array(a1, pa.int32()), own.column("other_id"),
                 pa.array(b0, pa.int32()), pa.array(b1, pa.int32()), pa.array(share, pa.float64())],
                ["doc_id", "start_word", "end_word", "source_id", "source_start", "source_end", "agreement"],
            )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` or more words that an earlier document has too.

    One row per passage of a document: its words (``start_word`` up to
    ``end_word``), the first document that shares it (``source_id``) with its place
    there, and the share of words that agree.  "Earlier" is by the order of the
    input files.  Every document of a group of copies is listed with the group's
    first one.  Null and short texts have no passage.  Rows that repeat an id
    count as documents of their own.  Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    seeded = texts.mapInArrow(seed_batches, "doc_id long, text_key binary, seeds array<long>, places array<int>")
    rows = stored(seeded.withColumn("row", F.monotonically_increasing_id()), "repeated_passages")
    matches = shared_seeds(rows).repartition("row", "first_row").sortWithinPartitions("row", "first_row", "place", "first_place")
    chains = matches.mapInArrow(chain_batches, "row long, first_row long, x0 long, x1 long, y0 long, y1 long")
    # Chains whose passage can't reach the least length even with full windows beyond its ends.
    chains = chains.where(F.col("x1") - F.col("x0") + SEED_WORDS + 2 * (WINDOW + SEED_WORDS) >= MIN_WORDS)
    chains = stored(chains.withColumn("chain", F.monotonically_increasing_id()), "repeated_passages")

    own = chains.select("chain", F.lit(0).alias("side"), "row", F.col("x0").alias("low"), F.col("x1").alias("high"))
    first = chains.select("chain", F.lit(1), "first_row", "y0", "y1")
    sides = own.union(first).join(rows.select("row", "doc_id", "text_key"), "row")
    sides = sides.withColumnRenamed("doc_id", "id").withColumnRenamed("text_key", "key")
    once = texts.dropDuplicates(["doc_id", "text_key"]) if has_repeated_rows(rows) else texts
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    bodies = once.join(sides, same).select((F.col("chain") * 2 + F.col("side")).alias("chain"), "doc_id", "low", "high", "text")
    cut = bodies.mapInArrow(cut_batches, "chain long, doc_id long, start long, words array<int>")
    cut = stored(cut, "repeated_passages")
    left = cut.where("chain % 2 = 0").withColumn("chain", F.expr("chain div 2"))
    right = cut.where("chain % 2 = 1").select(
        F.expr("chain div 2").alias("chain"), F.col("doc_id").alias("other_id"),
        F.col("start").alias("other_start"), F.col("words").alias("other_words"),
    )
    return left.join(right, "chain").mapInArrow(align_batches, PASSAGE_SCHEMA)


def has_repeated_rows(rows: DataFrame) -> bool:
    return not rows.groupBy("doc_id", "text_key").count().where("count > 1").isEmpty()


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages over all documents."""
    return repeated_passages(read_table(spark, folder, "documents"))
