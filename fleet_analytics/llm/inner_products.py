"""Exact search for the highest inner products.

Vectors are taken by descending length.  The longest ones give every query a first bound:
its k-th best score so far.  A later block of vectors is skipped once its longest vector
times the query's length stays below that bound.  In the other blocks vectors are rotated
to their principal axes, where few leading components hold most of a product; what the
rest can add is at most the product of the remaining lengths (Cauchy-Schwarz).  Only pairs
that can still reach the bound are multiplied in full.

Queries are a stated part of the table.  They meet the vectors in blocks, so that a task
holds one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored

TOP = 5
HEAD = 4096  # longest vectors, which set the first bounds
BLOCK_BYTES = 4 << 20  # vectors sent around together
QUERY_BLOCK = 8192
QUERIES_AT_ONCE = 512
LEADING = 0.25  # share of the rotated components in the partial sums
SLACK = 1e-9  # rounding error of sums, relative to the product of the lengths

BLOCK_SCHEMA = "width long, longest double, ids binary, vectors binary"
HIT_SCHEMA = "query_id long, vec_id long, score double"


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def record(names: str, *values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names.split())


def vector_blocks(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` (``vec_id``, ``vector``, ``length``) packed into blocks, in their order."""
    size = max(1, BLOCK_BYTES // (8 * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, size) for i in range(0, whole.num_rows, size)):
                longest = float(batch.column("length").to_numpy().max())
                ids, vectors = batch.column("vec_id").to_numpy().tobytes(), matrix(batch.column("vector"), width).tobytes()
                yield record("width longest ids vectors", width, longest, ids, vectors)

    return rows.select("vec_id", "vector", "length").mapInArrow(run, BLOCK_SCHEMA)


def query_blocks(asked: DataFrame, width: int, count: int) -> DataFrame:
    """Queries (``vec_id``, ``vector``, ``length``, ``bound``) in ``count`` blocks of about equal size.

    ``easiest`` is the least length at which a vector can be of use to one of them.
    """

    def run(group: pa.Table) -> pa.Table:
        lengths, bounds = (np.array(group.column(c), float) for c in ("length", "bound"))
        easiest = float(np.min(bounds / np.where(lengths > 0, lengths, np.inf), initial=np.inf, where=lengths > 0))
        easiest = -np.inf if np.any((lengths == 0) & (bounds <= 0)) else easiest
        ids, vectors = np.array(group.column("vec_id"), np.int64), matrix(group.column("vector").combine_chunks(), width)
        names = "query_block easiest query_ids queries bounds"
        return pa.Table.from_batches([record(names, group.column("query_block")[0].as_py(), easiest, ids.tobytes(), vectors.tobytes(), bounds.tobytes())])

    block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("query_block")
    schema = "query_block long, easiest double, query_ids binary, queries binary, bounds binary"
    return asked.select(block, "vec_id", "vector", "length", "bound").groupBy("query_block").applyInArrow(run, schema)


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Singular vectors of the table, strongest first, from the sum of its vectors' outer products."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = matrix(batch.column("vector"), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("vector").mapInArrow(run, "place long, total double").groupBy("place").agg(F.sum("total").alias("total"))
    products = np.zeros(width * width)
    for r in sums.collect():  # the square of the vectors' width, whatever the number of rows
        products[r.place] = r.total
    return np.linalg.svd(products.reshape(width, width))[0]


def best_of(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's ``top`` highest scores, ties to the smaller id, and their ranks from 0."""
    order = np.lexsort((ids, -scores, rows))
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])[: len(rows)])
    rank = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    return order[rank < top], rank[rank < top]


class Block:
    """Vectors beside their rotated leading components and the length of the rest."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray):
        lead = max(1, int(LEADING * len(axes)))
        turned = vectors @ axes
        self.ids, self.vectors, self.leading = ids, vectors, turned[:, :lead]
        self.rest, self.lengths = np.linalg.norm(turned[:, lead:], axis=1), np.linalg.norm(vectors, axis=1)


def pair_scores(asked: Block, bounds: np.ndarray, block: Block, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and scores of the pairs that may be among the best."""
    slack = SLACK * asked.lengths * block.lengths.max(initial=0)
    least = (bounds - slack)[:, None]
    if np.isfinite(bounds).all():
        reach = asked.leading @ block.leading.T
        reach += np.outer(asked.rest, block.rest) + slack[:, None]
        row, column = np.nonzero(reach >= least)
        if len(row) * 8 < reach.size:
            scores = np.einsum("ij,ij->i", asked.vectors[row], block.vectors[column])
            keep = (scores >= least[row, 0]) & (asked.ids[row] != block.ids[column])
            return row[keep], column[keep], scores[keep]
    scores = asked.vectors @ block.vectors.T
    scores[asked.ids[:, None] == block.ids[None, :]] = -np.inf
    if len(block.ids) > top:
        least = np.maximum(least, np.partition(scores, -top, axis=1)[:, -top, None])
    row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    return row, column, scores[row, column]


def hits(pairs: DataFrame, axes: np.ndarray, top: int) -> DataFrame:
    """The best pairs of each block of vectors and block of queries, which stand in one row.

    A task raises its queries' bounds from block to block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, all_bounds = None, np.zeros(0)
        for r in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            numbers = lambda name, kind=np.float64: np.frombuffer(r[name], kind)
            block = Block(numbers("ids", np.int64), numbers("vectors").reshape(-1, r["width"]), axes)
            ids, queries = numbers("query_ids", np.int64), numbers("queries").reshape(-1, r["width"])
            if seen != r["query_block"]:
                seen, all_bounds = r["query_block"], numbers("bounds").copy()
            near = np.flatnonzero(np.linalg.norm(queries, axis=1) * r["longest"] * (1 + SLACK) >= all_bounds)
            for some in (near[i : i + QUERIES_AT_ONCE] for i in range(0, len(near), QUERIES_AT_ONCE)):
                row, column, scores = pair_scores(Block(ids[some], queries[some], axes), all_bounds[some], block, top)
                kept, rank = best_of(row, block.ids[column], scores, top)
                last = kept[rank == top - 1]
                all_bounds[some[row[last]]] = np.maximum(all_bounds[some[row[last]]], scores[last])
                found = [pa.array(v) for v in (ids[some[row[kept]]], block.ids[column[kept]], scores[kept])]
                yield pa.RecordBatch.from_arrays(found, ["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, HIT_SCHEMA)


def ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_products(vectors: DataFrame, queries: Column, top: int = TOP) -> DataFrame:
    """The ``top`` rows with the highest inner product for every row that ``queries`` selects.

    Reads ``vec_id`` and ``vector``.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; equal scores go to the smaller id.  A query isn't compared with rows of
    its own id.  Of queries that repeat an id the least vector counts; as candidates
    repeated rows count each.  Null vectors, vectors with null or non-finite components and
    rows without an id take no part; shorter vectors end in zeros.  Sums of whole-numbered
    components are exact below 2**53.
    """
    fit = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & fit)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    rows = stored(rows.withColumn("length", length), "inner_products")
    asked = rows.where(queries).groupBy("vec_id").agg(F.min(F.struct("vector", "length")).alias("v")).select("vec_id", "v.*")
    asked = stored(asked, "inner_products")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    count = asked.count() // QUERY_BLOCK + 1
    axes = principal_axes(rows, width)

    def search(blocks: DataFrame, bounded: DataFrame) -> DataFrame:
        asking = stored(query_blocks(bounded, width, count), "inner_products")
        # Every block of vectors for every block of queries that may find something in it.
        numbered = blocks.withColumn("query_block", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, count - 1)))))
        useful = F.col("longest") * (1 + SLACK) >= F.col("easiest")
        return ranked(hits(numbered.join(asking, "query_block").where(useful), axes, top), top)

    longest = vector_blocks(rows.orderBy(F.desc("length"), "vec_id").limit(HEAD), width)
    first = search(longest, asked.withColumn("bound", F.lit(float("-inf"))))
    reached = first.where(F.col("rank") == top).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    bounded = asked.join(reached, "vec_id", "left").withColumn("bound", F.coalesce("reached", F.lit(float("-inf"))))
    by_length = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"))
    return search(vector_blocks(by_length, width), bounded).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five closest embeddings of every fiftieth one, in whole steps of 1/256."""
    step = lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 256)).cast("double")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", F.transform("embedding", step).alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0).withColumn("score", F.col("score").cast("long"))
