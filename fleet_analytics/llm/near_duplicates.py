"""Near-duplicate documents by Order MinHash.

A text's shingles (runs of three words) are labelled with their occurrence number,
so that repeats count.  Each sketch hashes the labelled shingles, takes the few
lowest and joins them in the order the text has them.  Texts share a sketch the
more likely the more shingles they share in the same order.  Shingles are short and
sketches many enough that copies with a fifth of their words replaced here and there
nearly always share one.

Texts that share a sketch, and whose lengths allow it, are compared word by word along a
banded alignment of their shingles.  The classes are the connected parts of what the
comparison confirms.  Equal texts are one node throughout, so a group of copies costs no
more than one text.

If up to ``SMALL_BUCKET`` texts share a sketch, all are compared with each other.  If more
do, all are first compared with one of them, the leader, which settles most groups of near
copies.  A pair of texts with a sketch in common then goes uncompared only if both are in one
class already or their word counts show that they can't be similar.  Whole blocks of texts are
compared at a time, each pair in one block only, and a block returns no more links than it
needs to join its classes.  So texts with nothing but a passage in common never become rows of pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored
from fleet_analytics.llm.words import BASE, hash_words, mix, ngrams, text_batches

SHINGLE_WORDS = 3
SIMILARITY = 0.8
SKETCHES = 32
LOWEST = 2
SMALL_BUCKET = 8  # texts that are all compared with each other
COUNTERS = 1024  # of a text's hashed words
BLOCK = 1000  # texts that are checked against each other at a time
BLOCK_WORDS = 4_000_000  # the same for long texts: words that they have together
MASK_BITS = 18  # of a key's hash: number of 64-bit masks that tell which texts to fetch
PAIRS_PER_TASK = 2000
COMPARED_BYTES = 32 << 20  # of words sent to a comparing task at a time
BAND = 0.25  # how far an aligned shingle may lie off the diagonal, as a share of the text
MIN_BAND = 16


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and where each text's start; a text of fewer words is one shingle."""
    words, rows = hash_words(texts)
    grams, bounds = ngrams(words, rows, SHINGLE_WORDS)
    short = np.flatnonzero(np.diff(bounds) == 0)
    if not len(short):
        return grams, bounds
    whole = np.array([_whole(words[rows[i] : rows[i + 1]]) for i in short], np.uint64)
    counts = np.diff(bounds)
    return np.insert(grams, bounds[short], whole), np.append(0, np.cumsum(np.maximum(counts, 1)))


def _whole(words: np.ndarray) -> int:
    total = len(words)
    for word in words.tolist():
        total = (total * 1_000_003 + word) % (1 << 64)
    return total


def order_minhash(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """``SKETCHES`` numbers per text, as rows."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((grams, text))
    same = np.append(False, (grams[order][1:] == grams[order][:-1]) & (text[order][1:] == text[order][:-1]))
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = run
    labelled = mix(grams + occurrence * np.uint64(0xA24BAED4963EE407))
    out = np.empty((len(sizes), SKETCHES), np.uint64)
    starts = bounds[:-1]
    for k in range(SKETCHES):
        values = (labelled ^ np.uint64(0x9E3779B97F4A7C15 * (k + 1) % (1 << 64))) * np.uint64(0xFF51AFD7ED558CCD)
        values ^= values >> np.uint64(29)
        values *= np.uint64(0xC4CEB9FE1A85EC53)
        places = []
        for _ in range(LOWEST):
            low = np.minimum.reduceat(values, starts)
            at = np.flatnonzero(values == np.repeat(low, sizes))
            at = at[np.append(True, text[at][1:] != text[at][:-1])]
            places.append(at)
            values[at] = np.uint64(0xFFFFFFFFFFFFFFFF)
        total = np.full(len(sizes), k, np.uint64)
        for at in np.sort(np.array(places), axis=0):
            total = mix(total * np.uint64(0x9E3779B97F4A7C15) + labelled[at])
        out[:, k] = total
    return out


SKETCH_SCHEMA = "doc_id long, text_key binary, size long, sketches array<long>"


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        sizes = np.diff(hash_words(batch.column("text"))[1])
        found = order_minhash(*shingles(batch.column("text"))).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, SKETCHES, dtype=np.int32), found.ravel())
        columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), lists]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "size", "sketches"])


def text_key(column: str = "text") -> Column:
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def size_allows(a: str | Column, b: str | Column) -> Column:
    """Whether texts of these numbers of words can be similar at all."""
    return F.least(a, b) >= F.greatest(a, b) * F.lit(SIMILARITY)


def sharing(texts: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``size`` of texts that share a sketch, with their number and ``leader``.

    The leader is the text that shares most sketches.  It is thus a typical one of a group of
    near copies, and mostly the same in all their buckets.
    """
    bucket = Window.partitionBy("bucket")
    members = texts.select(F.explode("sketches").alias("bucket"), "node", "size")
    members = stored(members.withColumn("texts", F.count(F.lit(1)).over(bucket)).where("texts > 1"), "near_duplicates")
    ranked = members.withColumn("rank", F.count(F.lit(1)).over(Window.partitionBy("node")))
    return ranked.withColumn("leader", F.max(F.struct("rank", "node", "size")).over(bucket)).drop("rank")


def small_bucket_pairs(members: DataFrame) -> DataFrame:
    """All pairs within each small bucket that their sizes allow."""
    small = members.where(F.col("texts") <= SMALL_BUCKET)
    small = small.groupBy("bucket").agg(F.array_sort(F.collect_set(F.struct("node", "size"))).alias("all"))
    first = small.select(F.posexplode("all").alias("i", "one"), "all")
    pairs = first.select("one", F.explode(F.expr("slice(all, i + 2, size(all))")).alias("two"))
    return pairs.where(size_allows("one.size", "two.size")).select(F.col("one.node").alias("a"), F.col("two.node").alias("b"))


def sketch_links(docs: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between texts that share a sketch, and the ``components`` that they make.

    Of the pairs that share a sketch, only those within a component may lack a link.
    """
    members = stored(sharing(texts), "near_duplicates")
    bodies = word_lists(docs, texts, members.select("node").distinct())
    others = members.where((F.col("texts") > SMALL_BUCKET) & (F.col("node") != F.col("leader.node")))
    led = others.where(size_allows("size", "leader.size")).select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
    links = confirmed_links(bodies, small_bucket_pairs(members).union(led))
    stars = components(links)
    joining = stored(joining_links(bodies.join(texts.select("node", "sketches"), "node"), others, stars), "near_duplicates")
    return links.union(joining), components(stars.select(F.col("root").alias("a"), F.col("node").alias("b")).union(joining.select("a", "b")))


def masked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: false only if their ``text_key`` isn't among ``keys``.

    A few others are true as well.  The masks have a bounded size, so they can be sent to all
    tasks, and long texts that aren't needed stay where they are.
    """
    place, bit = F.shiftrightunsigned(F.xxhash64("text_key"), 64 - MASK_BITS), F.expr("shiftleft(1L, CAST(xxhash64(text_key) & 63 AS INT))")
    masks = keys.select(place.alias("place"), bit.alias("bit")).groupBy("place").agg(F.bit_or("bit").alias("mask"))
    found = rows.withColumn("place", place).join(F.broadcast(masks), "place", "left")
    return found.withColumn("listed", F.coalesce(F.col("mask").bitwiseAND(bit) != 0, F.lit(False))).drop("place", "mask")


def word_lists(docs: DataFrame, texts: DataFrame, needed: DataFrame) -> DataFrame:
    """``node``, ``size`` and hashed ``words`` (four bytes each) of the needed texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            words, at = hash_words(batch.column("text"))
            short = (words >> np.uint64(32)).astype(np.uint32)
            lists = [short[i:j].tobytes() for i, j in zip(at, at[1:])]
            columns = [batch.column("node"), pa.array(np.diff(at), pa.int64()), pa.array(lists, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "size", "words"])

    first = stored(needed.join(texts.select("node", "text_key", "first_id"), "node"), "near_duplicates")
    own = masked(docs.select("doc_id", "text", text_key().alias("text_key")), first).where("listed")
    one = (own["text_key"] == first["text_key"]) & own["doc_id"].eqNullSafe(first["first_id"])
    lists = own.join(first, one).select("node", "text").mapInArrow(run, "node long, size long, words binary")
    return stored(lists.dropDuplicates(["node"]), "near_duplicates")


def labelled(values: np.ndarray) -> np.ndarray:
    """Hashed words or shingles of a text mixed with their occurrence number, so that none repeats."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    first = np.append(True, ranked[1:] != ranked[:-1])[: len(order)]
    place = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return mix(values.astype(np.uint64) * BASE + occurrence)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts with their number of words per hash value modulo ``COUNTERS``, 255 at most."""
    for batch in batches:
        lists = (np.frombuffer(words, np.uint32) % COUNTERS for words in batch.column("words").to_pylist())
        counts = [np.minimum(np.bincount(words, minlength=COUNTERS), 255).astype(np.uint8).tobytes() for words in lists]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.binary())], [*batch.schema.names, "counts"])


def most_common_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the lesser counts for each row of ``a`` with each row of ``b``."""
    total = np.zeros((len(a), len(b)), np.float32)
    most = np.minimum(a.max(axis=0), b.max(axis=0)).astype(np.int64)
    # The lesser of two counts is the number of levels that both reach.
    column = np.repeat(np.arange(COUNTERS), most)
    level = 1 + np.arange(len(column)) - np.repeat(np.cumsum(most) - most, most)
    for at in range(0, len(column), 4 * COUNTERS):
        used = column[at : at + 4 * COUNTERS]
        one, two = ((side[:, used] >= level[at : at + len(used)].astype(np.uint8)).astype(np.float32) for side in (a, b))
        total += one @ two.T
    return total


def possible_pairs(block: pa.Table) -> pa.Table:
    """All pairs of a block's texts that aren't in one component and may have enough words in common.

    Returns the nodes ``a < b``, their rows ``i`` and ``j`` in the block, and the greatest
    ``share`` of words that they can have in common.
    """
    node, root, size, part = (block.column(c).to_numpy() for c in ("node", "root", "size", "part"))
    counts = np.frombuffer(b"".join(block.column("counts").to_pylist()), np.uint8).reshape(-1, COUNTERS)
    uncounted = size - counts.sum(axis=1, dtype=np.int64)
    one, two = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    common = most_common_words(counts[one], counts[two]) + np.minimum.outer(uncounted[one], uncounted[two])
    share = common / np.maximum(np.maximum.outer(size[one], size[two]), 1)
    once = (part[one][:, None] != part[two]) | (node[one][:, None] < node[two])
    i, j = np.nonzero((share >= SIMILARITY - 1e-6) & (root[one][:, None] != root[two]) & once)
    share, i, j = share[i, j], one[i], two[j]
    i, j = np.where(node[i] < node[j], i, j), np.where(node[i] < node[j], j, i)
    return pa.table({"a": node[i], "b": node[j], "i": i, "j": j, "share": share.astype(np.float64)})


def join_block(block: pa.Table) -> pa.Table:
    """Links that join the components of a block wherever two of its texts are similar.

    The likeliest pairs are compared first; those that earlier links have brought into one
    component needn't be.  Texts that share several sketches are compared for the first one.
    """
    pairs = possible_pairs(block)
    i, j, share = (pairs.column(c).to_numpy() for c in ("i", "j", "share"))
    sketches = np.array(block.column("sketches").to_pylist(), np.int64)
    place = int(np.argmax(sketches[0] == block.column("bucket")[0].as_py()))
    for earlier in sketches.T[:place]:
        apart = earlier[i] != earlier[j]
        i, j, share = i[apart], j[apart], share[apart]
    order = np.argsort(-share, kind="stable")
    node, words = block.column("node").to_pylist(), [np.frombuffer(w, np.uint32) for w in block.column("words").to_pylist()]
    root = block.column("root").to_pylist()
    above = {r: r for r in root}

    def top(r: int) -> int:
        while above[r] != r:
            above[r] = r = above[above[r]]
        return r

    found = []
    for a, b in zip(i[order].tolist(), j[order].tolist()):
        one, two = top(root[a]), top(root[b])
        if one != two and (alike := similarity(words[a], words[b])) >= SIMILARITY:
            above[one] = two
            found.append({"a": node[a], "b": node[b], "similarity": alike})
    return pa.Table.from_pylist(found, pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}))


def joining_links(bodies: DataFrame, members: DataFrame, stars: DataFrame) -> DataFrame:
    """Links between the components that meet in a bucket.

    A large bucket is dealt into parts of about ``BLOCK`` texts, or fewer long ones, and each two parts are a block.
    """
    bucket = Window.partitionBy("bucket")
    members = members.select("bucket", "node", "size").join(stars, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)).over(bucket) / BLOCK, F.sum("size").over(bucket) / BLOCK_WORDS))
    members = members.withColumns({"mixed": F.min("root").over(bucket) < F.max("root").over(bucket), "parts": parts})
    members = stored(members.where("mixed").drop("mixed"), "near_duplicates")
    needed = bodies.join(members.select("node").distinct(), "node", "left_semi").select("node", "sketches", "words")
    counted = needed.mapInArrow(count_words, "node long, sketches array<long>, words binary, counts binary")
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = members.join(counted, "node").groupBy("bucket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    return blocks.applyInArrow(join_block, "a long, b long, similarity double")


def aligned_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the longer text's words that the alignment pairs with an equal word.

    Anchors are the shingles that both have, each occurrence with the same one of the
    other text, as a longest common subsequence within a band around the diagonal.  Words between two anchors are compared at the
    distance that the one before or the one after sets.  Texts shorter than a
    shingle are similar only if equal.
    """
    long, short = max(len(a), len(b)), min(len(a), len(b))
    if short < SHINGLE_WORDS:
        return float(np.array_equal(a, b))
    if short < SIMILARITY * long:
        return 0.0
    runs_a, runs_b = (ngrams(words, np.array([0, len(words)]), SHINGLE_WORDS)[0] for words in (a, b))
    _, i, j = np.intersect1d(labelled(runs_a), labelled(runs_b), assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    near = np.abs(i - j) <= max(MIN_BAND, int(BAND * long))
    i, j = i[near], j[near]
    if np.any(np.diff(j) <= 0):
        kept = rising(j)
        i, j = i[kept], j[kept]
    if not len(i):
        return 0.0
    place = np.arange(len(a))
    after = np.searchsorted(i, place, "right")
    equal = np.zeros(len(a), bool)
    for anchor in (np.maximum(after - 1, 0), np.minimum(after, len(i) - 1)):
        other = place + j[anchor] - i[anchor]
        inside = (other >= 0) & (other < len(b))
        equal |= inside & (b[np.where(inside, other, 0)] == a)
    return float(equal.sum() / long)


def rising(values: np.ndarray) -> list[int]:
    """Indices of a longest strictly rising subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before = []
    for i, v in enumerate(values.tolist()):
        at = bisect_left(tails, v)
        before.append(ends[at - 1] if at else -1)
        tails[at : at + 1] = [v]
        ends[at : at + 1] = [i]
    steps, i = [], ends[-1] if ends else -1
    while i >= 0:
        steps.append(i)
        i = before[i]
    return steps[::-1]


def matched_from_ends(a: np.ndarray, b: np.ndarray) -> int:
    """Words that agree if the texts are laid side by side from the start, then from the end on.

    The best place to change over is taken, so one passage put in or left out is allowed for.
    """
    short = min(len(a), len(b))
    front = np.append(0, np.cumsum(a[:short] == b[:short]))
    back = np.append(0, np.cumsum(a[::-1][:short] == b[::-1][:short]))
    return int((front + back[::-1]).max())


def enough_common_words(a: np.ndarray, b: np.ndarray) -> bool:
    """False only if the texts have too few words in common, in whatever order."""
    counts = (np.bincount(words & np.uint32(1023), minlength=1024) for words in (a, b))
    return np.minimum(*counts).sum() >= SIMILARITY * max(len(a), len(b))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """``aligned_similarity``, or less where a simpler comparison already decides."""
    if not enough_common_words(a, b):
        return 0.0
    longer = max(len(a), len(b))
    agreeing = matched_from_ends(a, b) / longer if longer >= SHINGLE_WORDS else 0.0
    return agreeing if agreeing >= SIMILARITY else aligned_similarity(a.astype(np.uint64), b.astype(np.uint64))


def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column("words_a"), batch.column("words_b")):
            one, two = (np.frombuffer(side.as_buffer(), np.uint32) for side in (a, b))
            found.append(similarity(one, two))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(found, pa.float64())], ["a", "b", "similarity"])


@contextmanager
def small_batches(spark: SparkSession):
    """Bound the bytes that Spark sends to Python at a time: long texts can be in many pairs."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(COMPARED_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def confirmed_links(bodies: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs ``a < b`` whose texts are similar enough, with their ``similarity``."""
    side = lambda n: bodies.select(F.col("node").alias(n), F.col("words").alias(f"words_{n}"))
    pairs = stored(pairs.distinct(), "near_duplicates")
    # Few bytes, but much work: the pairs are spread by their number.
    pairs = pairs.repartition(pairs.count() // PAIRS_PER_TASK + 1, "a", "b")
    compared = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "words_a", "words_b")
    compared = compared.mapInArrow(compare_batches, "a long, b long, similarity double")
    with small_batches(bodies.sparkSession):
        return stored(compared.where(F.col("similarity") >= SIMILARITY), "near_duplicates")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every linked node: the least node it is connected with.

    Alternates the two star operations: every node hands its larger neighbours,
    then its smaller ones, to the least of them, until only stars are left.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node <> root").distinct(), "components")
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("low"))
        moved = larger.join(least, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        edges = stored(moved.where("node <> root").distinct(), "components")
        # Only stars are left when no node has two roots and no root has one itself.
        ends = edges.select("node", F.lit(1).alias("below"), F.lit(0).alias("above"))
        ends = ends.union(edges.select("root", F.lit(0), F.lit(1))).groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if ends.where("below > 1 OR below + above > 1").isEmpty():
            return edges


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document with the class it belongs to.

    Returns ``doc_id``, ``text_key`` (digest of the text), ``class_id`` (least
    ``doc_id`` of the class), ``class_size`` (documents in it), ``links``
    (similar texts found by comparing; in large groups not all of one class are compared)
    and ``kept``, true for one document of each class.  Documents are similar when an
    alignment pairs at least ``SIMILARITY`` of the longer one's words with equal ones.
    Null counts as empty, and texts without a word are equal to each other.  A null
    ``doc_id`` is the last choice for keeping.  Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(sketch_batches, SKETCH_SCHEMA)
    rows = stored(sketched.withColumn("row", F.monotonically_increasing_id()), "near_duplicates")
    first = F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.first("size").alias("size"), F.first("sketches").alias("sketches")
    texts = stored(rows.groupBy("text_key").agg(*first), "near_duplicates")
    links, stars = sketch_links(docs, texts)
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    found = texts.select("text_key", "node").join(stars, "node", "left").join(counts, "node", "left")
    found = found.select("text_key", F.coalesce("root", "node").alias("root"), "links")
    members = stored(rows.select("row", "doc_id", "text_key").join(found, "text_key"), "near_duplicates")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row"))
    classes = members.groupBy("root").agg(best.alias("best"), F.count(F.lit(1)).alias("class_size"))
    return members.join(classes, "root").select(
        "doc_id", "text_key", F.col("best.doc_id").alias("class_id"), "class_size",
        F.coalesce("links", F.lit(0)).alias("links"), (F.col("row") == F.col("best.row")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class, all columns unchanged."""
    found = near_duplicates(docs).withColumnRenamed("doc_id", "id")
    special = found.groupBy("id", "text_key").agg(F.max("kept").alias("kept"), (F.count(F.lit(1)) > 1).alias("twin"))
    special = stored(special.where("twin OR NOT kept"), "near_duplicates")
    packed = masked(docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("own_id"), text_key().alias("text_key")), special)
    same = (packed["text_key"] == special["text_key"]) & packed["own_id"].eqNullSafe(special["id"])
    rest = packed.where("listed").join(special.where("NOT kept"), same, "left_anti")
    repeated = special.where("kept")
    if not repeated.isEmpty():
        once = rest.join(repeated, same, "left_semi").dropDuplicates(["own_id", "text_key"])
        rest = rest.join(repeated, same, "left_anti").union(once)
    return packed.where("NOT listed").union(rest).select("doc.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes over all documents."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "class_id", "class_size", "links", "kept")
