"""Aligning the tokens that two tokenizers make of one text.

A is a byte-level BPE (``tokenizers`` JSON file), B a piece model with byte fallback
(``sentencepiece`` file).  Both tile the bytes of a space and the text.  Sorted by start,
with the running maximum of their ends, a new group begins wherever a token starts at or
after that maximum: there tokens of both end.  Every A token of a group is linked with
every B token of it.

A batch of texts is aligned at once, as numpy arrays.  Memory grows with the longest
text, of which a task holds the tokens.  Both model files must be readable on every
executor under the given paths.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored
from fleet_analytics.llm.words import text_batches

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How byte-level BPE splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_BLANK = re.compile(r"\s{10000}")  # the fast encoder runs out of stack on longer ones

LINKS_AT_ONCE = 1 << 22
LARGE_GROUP = 1 << 12  # links; a larger group's equal tokens are counted before they are paired


class Vocabulary:
    """The bytes of every token, by id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a row of tokens."""
        sizes = self.sizes[ids]
        shift = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


Encoder = Callable[[list[str]], list[np.ndarray]]


def byte_encoder(path: str) -> tuple[Encoder, Vocabulary]:
    """Token ids of texts under a byte-level BPE, special tokens' names read as plain text."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    # Printable characters stand for their own byte, the others follow from U+0100 on.
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(other)}
    decoded = {i: bytes(byte[c] for c in token) for token, i in model["vocab"].items()}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of a byte-level BPE must follow the order of its merges")
    ranks = {decoded[i]: i for i in [model["vocab"][c] for c in byte] + merged}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(path)
    slow.encode_special_tokens = True

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(slow.encode(t, add_special_tokens=False).ids if LONG_BLANK.search(t) else fast.encode_ordinary(t), np.int64)
            for t in texts
        ]

    return encode, Vocabulary([decoded.get(i, b"") for i in range(max(decoded) + 1)])


def piece_encoder(path: str) -> tuple[Encoder, Vocabulary]:
    """Token ids of texts under a piece model, which puts a space before each text itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    pieces = model.id_to_piece(list(range(size)))
    tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)], Vocabulary(tokens)


class Alignment(NamedTuple):
    """Tokens of a batch of texts: ids, byte ends and groups of both sides, and each text's parts of them."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    ends: np.ndarray  # byte end of each group, counted from the start of its text's leading space
    texts_a: np.ndarray  # where each text's A tokens start, and their number in all
    texts_b: np.ndarray
    texts: np.ndarray  # the same for groups


def bounds(sizes: list[int] | np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(np.array(sizes, np.int64)))


def coalesce(start: np.ndarray, end: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Group number of each interval: overlapping ones share a group."""
    order = np.lexsort((side, start))
    reach = np.maximum.accumulate(end[order])
    fresh = np.append(True, start[order][1:] >= reach[:-1])[: len(order)]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(fresh) - 1
    return group


def align(texts: list[str | None], a: tuple[Encoder, Vocabulary], b: tuple[Encoder, Vocabulary]) -> Alignment:
    """Align a batch.  Null and empty texts have no tokens, nor do those that a tokenizer changes."""
    full = [" " + t if t else "" for t in texts]
    tokens = []
    for (encode, vocabulary), given in ((a, full), (b, [t or "" for t in texts])):
        found = [ids if t else ids[:0] for ids, t in zip(encode(given), given)]
        tokens.append((found, vocabulary))
    raw = [t.encode() for t in full]
    right = np.ones(len(texts), bool)
    for found, vocabulary in tokens:
        at = bounds([len(ids) for ids in found])
        sizes = np.diff(bounds(vocabulary.sizes[np.concatenate(found)] if found else [])[at])
        right &= sizes == np.array([len(r) for r in raw])
    for found, vocabulary in tokens:
        kept = np.flatnonzero(right)
        if len(kept):
            given = np.frombuffer(b"".join([raw[i] for i in kept]), np.uint8)
            wrong = np.flatnonzero(vocabulary.spell(np.concatenate([found[i] for i in kept])) != given)
            right[kept[np.searchsorted(bounds([len(raw[i]) for i in kept]), wrong, "right") - 1]] = False
    parts, ids, ends = [], [], []
    for found, vocabulary in tokens:
        kept = [t if ok else t[:0] for t, ok in zip(found, right)]
        parts.append(bounds([len(t) for t in kept]))
        ids.append(np.concatenate([np.zeros(0, np.int64), *kept]))
        ends.append(np.cumsum(vocabulary.sizes[ids[-1]]))
    starts = [e - v.sizes[i] for e, i, (_, v) in zip(ends, ids, tokens)]
    side = np.repeat([0, 1], [len(i) for i in ids])
    end = np.concatenate(ends)
    group = coalesce(np.concatenate(starts), end, side)
    group_a, group_b = group[: len(ids[0])], group[len(ids[0]) :]
    last = np.append(group_a[1:] != group_a[:-1], True)[: len(group_a)]
    size = np.where(right, [len(r) for r in raw], 0)
    texts_at = np.append(group_a, group_a[-1:] + 1 if len(group_a) else [0])[parts[0]]
    first_byte = np.repeat(bounds(size)[:-1], np.diff(texts_at))
    return Alignment(ids[0], ids[1], group_a, group_b, ends[0][last] - first_byte, parts[0], parts[1], texts_at)


def links_of(found: Alignment) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair (A id in the upper half, B id in the lower) and number of its links, once per text and pair."""
    groups = int(found.texts[-1])
    count_a, count_b = (np.bincount(g, minlength=groups) for g in (found.group_a, found.group_b))
    large = count_a * count_b > LARGE_GROUP
    text = np.repeat(np.arange(len(found.texts) - 1), np.diff(found.texts))
    b_at = bounds(count_b)
    partners = np.where(large, 0, count_b)[found.group_a]
    so_far = bounds(partners)
    seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    lo = 0
    while lo < len(found.a):
        hi = max(lo + 1, int(np.searchsorted(so_far, so_far[lo] + LINKS_AT_ONCE, "right")) - 1)
        n, group = partners[lo:hi], found.group_a[lo:hi]
        place = np.arange(n.sum()) + np.repeat(b_at[group] - (np.cumsum(n) - n), n)
        pairs = np.repeat(found.a[lo:hi] << 32, n) | found.b[place]
        seen.append((np.repeat(text[group], n), pairs, np.ones(len(pairs), np.int64)))
        seen[-1] = once(*seen[-1])
        lo = hi
    a_at = bounds(count_a)
    for g in np.flatnonzero(large).tolist():
        ids_a, times_a = np.unique(found.a[a_at[g] : a_at[g + 1]], return_counts=True)
        ids_b, times_b = np.unique(found.b[b_at[g] : b_at[g + 1]], return_counts=True)
        pairs = (ids_a[:, None] << 32 | ids_b[None, :]).ravel()
        seen.append((np.full(len(pairs), text[g]), pairs, np.outer(times_a, times_b).ravel()))
    if len(seen) == 1:
        return seen[0]
    empty = np.zeros(0, np.int64)
    return once(*(np.concatenate([empty, *(s[i] for s in seen)]) for i in range(3)))


def once(text: np.ndarray, pair: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's pairs once, their numbers summed."""
    order = np.lexsort((pair, text))
    text, pair, times = text[order], pair[order], times[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1]))[: len(text)])
    return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def written_groups(found: Alignment) -> list[str]:
    """Hex digest of each text's groups written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    groups = int(found.texts[-1])
    total = len(found.a) + len(found.b)
    top = int(max(found.a.max(initial=0), found.b.max(initial=0)))
    width = len(str(top))
    digits = np.arange(top + 1).astype(f"S{width}").view(np.uint8).reshape(top + 1, width)
    count_a, count_b = (np.bincount(g, minlength=groups) for g in (found.group_a, found.group_b))
    place_a = np.arange(len(found.a)) + bounds(count_b)[found.group_a]
    place_b = np.arange(len(found.b)) + bounds(count_a)[found.group_b + 1]
    out = np.zeros((total, width + 1), np.uint8)
    out[place_a, :width], out[place_b, :width] = digits[found.a], digits[found.b]
    out[:, width] = ord(",")
    ends = bounds(count_a + count_b)[1:]
    out[ends - count_b - 1, width] = ord("|")
    out[ends - 1, width] = ord(";")
    tokens = found.texts_a + found.texts_b
    out[tokens[1:][np.diff(tokens) > 0] - 1, width] = 0
    used = out != 0
    at = bounds(used.sum(axis=1))[tokens]
    text = memoryview(out[used].tobytes())
    return [hashlib.sha256(text[i:j]).hexdigest() if j > i else "" for i, j in zip(at[:-1].tolist(), at[1:].tolist())]


def _aligned(batches: Iterator[pa.RecordBatch], byte_model: str, piece_model: str) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    a, b = byte_encoder(byte_model), piece_encoder(piece_model)
    for batch in text_batches(batches):
        yield batch, align(batch.column("text").to_pylist(), a, b)


def _lists(at: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)


GROUP_SCHEMA = "doc_id long, a_ids array<long>, b_ids array<long>, a_sizes array<long>, b_sizes array<long>, byte_ends array<long>"


def token_groups(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """The aligned tokens of each document.

    ``a_ids`` and ``b_ids`` hold the tokens in order.  The n-th group takes the next
    ``a_sizes[n]`` and ``b_sizes[n]`` of them and ends at byte ``byte_ends[n]`` of a space
    and the text.  A text that is null or empty, or that a tokenizer doesn't keep byte for
    byte, has none.  Only ``doc_id`` and ``text`` are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _aligned(batches, byte_model, piece_model):
            groups = int(found.texts[-1])
            sizes = [pa.array(np.bincount(g, minlength=groups)) for g in (found.group_a, found.group_b)]
            columns = [
                _lists(found.texts_a, pa.array(found.a)), _lists(found.texts_b, pa.array(found.b)),
                *(_lists(found.texts, s) for s in sizes), _lists(found.texts, pa.array(found.ends)),
            ]
            names = ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes", "byte_ends"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, GROUP_SCHEMA)


COUNT_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "links array<struct<pair:long,times:long>>"
)


def alignment_report(docs: DataFrame, byte_model: str, piece_model: str) -> DataFrame:
    """Per document, how its tokens align and how usual its links are in all documents.

    A link is an A and a B token in one group; the count of a pair of ids is the number of
    documents that have it linked.  Returns ``doc_id``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose count is the highest of their A id, ties included),
    ``count_sum`` (counts summed over links) and ``groups_sha256``.  Texts without tokens
    (see ``token_groups``) have zeros and an empty digest.  Repeated rows count each.

    Each document brings every pair once, with its number of links, so a task holds no
    more than one document's pairs, and pairs that all documents have are counted in the
    map tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in _aligned(batches, byte_model, piece_model):
            text, pair, times = links_of(found)
            at = np.searchsorted(text, np.arange(batch.num_rows + 1))
            links = np.diff(bounds(times)[at])
            columns = [pa.array(n) for n in (np.diff(found.texts_a), np.diff(found.texts_b), np.diff(found.texts), links)]
            pairs = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], ["pair", "times"])
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, pa.array(written_groups(found), pa.string()), _lists(at, pairs)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, COUNT_SCHEMA)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "token_alignment")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    highest = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = stored(counts.withColumn("best", F.col("documents") == highest), "token_alignment")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
    )
    return rows.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of all documents under the tokenizers in the folder that ``TOKENIZER_DIR`` names."""
    models = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_MODEL, PIECE_MODEL))
    return alignment_report(read_table(spark, folder, "documents"), *models)
