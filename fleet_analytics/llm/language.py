"""Language identification by a convolutional network over bytes.

A text is cut into windows of fixed length.  Filters of several widths slide over
each window's bytes, each keeps its strongest response, and a softmax over those
gives the window's language.  The text's language is the one that its windows
agree on best.  The network is trained in numpy on labelled text, with gradients
written out, and is small enough to travel with each task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table
from fleet_analytics.llm.words import text_batches

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 16
DEPTH = 8  # numbers that stand for a byte
TRAINING_WINDOWS = 6_000  # the network is fitted on so many windows at most
EPOCHS = 5
STEP = 64
UNKNOWN = "und"


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of all texts as rows of bytes, zero-padded, and each row's text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    counts = -(-np.diff(at) // WINDOW)
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    place = (at[:-1][text] + nth * WINDOW)[:, None] + np.arange(WINDOW)
    inside = place < at[1:][text][:, None]
    return np.where(inside, raw[np.minimum(place, max(len(raw) - 1, 0))] if len(raw) else 0, 0).astype(np.uint8), text


@dataclass
class ByteNetwork:
    languages: list[str]
    bytes: np.ndarray  # 256 x DEPTH
    filters: list[np.ndarray]  # per width: (width * DEPTH) x FILTERS
    offsets: np.ndarray  # per filter
    out: np.ndarray  # filters x languages
    bias: np.ndarray

    def responses(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in every window, and where it is."""
        depth = self.bytes[rows].reshape(len(rows), -1)
        best, where = [], []
        for width, kernel in zip(WIDTHS, self.filters):
            seen = np.lib.stride_tricks.sliding_window_view(depth, width * DEPTH, axis=1)[:, ::DEPTH]
            value = np.ascontiguousarray(seen).reshape(-1, width * DEPTH) @ kernel
            value = value.reshape(len(rows), -1, FILTERS)
            at = value.argmax(axis=1)
            best.append(np.take_along_axis(value, at[:, None], axis=1)[:, 0])
            where.append(at)
        return np.hstack(best) + self.offsets, np.hstack(where)

    def tables(self) -> list[list[tuple[int, int, np.ndarray]]]:
        """Each width's filters as tables: what one byte, or two in a row, add to a response.

        Looking two bytes up at once is several times faster than multiplying.
        """
        found = []
        for width, kernel in zip(WIDTHS, self.filters):
            single = [self.bytes @ kernel[i * DEPTH : (i + 1) * DEPTH] for i in range(width)]
            pairs = [(i, 2, (single[i][:, None] + single[i + 1]).reshape(-1, FILTERS)) for i in range(0, width - 1, 2)]
            found.append(pairs + [(width - 1, 1, single[-1])] * (width % 2))
        return found

    def log_probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Of every language for every window."""
        tables, found = self.tables(), [np.zeros((0, len(self.bias)), np.float32)]
        for at in range(0, len(rows), 64):
            part = rows[at : at + 64].astype(np.intp)
            lookup = {1: part, 2: part[:, :-1] * 256 + part[:, 1:]}
            best = []
            for width, steps in zip(WIDTHS, tables):
                count = WINDOW - width + 1
                added = [table.take(lookup[span][:, i : i + count], axis=0) for i, span, table in steps]
                total = added[0]
                for more in added[1:]:
                    total += more
                best.append(total.max(axis=1))
            found.append(self._log_softmax(np.maximum(np.hstack(best) + self.offsets, 0)))
        return np.vstack(found)

    def _log_softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def learn(self, rows: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray | list[np.ndarray]]:
        """Gradients of the mean loss; only the bytes under a strongest response get any."""
        response, where = self.responses(rows)
        pooled = np.maximum(response, 0)
        slope = np.exp(self._log_softmax(pooled))
        slope[np.arange(len(rows)), target] -= 1
        slope /= len(rows)
        back = (slope @ self.out.T) * (response > 0)
        grads = {"out": pooled.T @ slope, "bias": slope.sum(axis=0), "offsets": back.sum(axis=0), "bytes": np.zeros_like(self.bytes), "filters": []}
        for k, (width, kernel) in enumerate(zip(WIDTHS, self.filters)):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            seen = rows[np.arange(len(rows))[:, None, None], where[:, own, None] + np.arange(width)]
            inputs = self.bytes[seen].reshape(len(rows), FILTERS, -1)
            grads["filters"].append(np.einsum("nfd,nf->df", inputs, back[:, own]))
            deep = (back[:, own, None] * kernel.T).reshape(-1, DEPTH)
            np.add.at(grads["bytes"], seen.ravel(), deep)
        return grads


def fit(texts: Sequence[str], languages: Sequence[str], seed: int = 0) -> ByteNetwork:
    """Train on labelled texts, each up to a window long, with Adam steps."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        names, rng.normal(0, 1, (256, DEPTH)).astype(np.float32), [normal(w * DEPTH, FILTERS) for w in WIDTHS],
        np.zeros(total, np.float32), normal(total, max(len(names), 1)), np.zeros(max(len(names), 1), np.float32),
    )
    if len(names) < 2:
        return net
    rows, text = windows_of(pa.array(texts, pa.string()))
    target = np.array([names.index(x) for x in languages])[text]
    parts = [net.bytes, *net.filters, net.offsets, net.out, net.bias]
    mean, square = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    t = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for i in range(0, len(order), STEP):
            pick = order[i : i + STEP]
            g = net.learn(rows[pick], target[pick])
            t += 1
            rate = 0.004 * (1 - epoch / EPOCHS) * (1 - 0.999**t) ** 0.5 / (1 - 0.9**t)
            for p, m, s, d in zip(parts, mean, square, [g["bytes"], *g["filters"], g["offsets"], g["out"], g["bias"]]):
                m += 0.1 * (d - m)
                s += 0.001 * (d * d - s)
                p -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def predictor(net: ByteNetwork):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            column = batch.column("text")
            rows, text = windows_of(column)
            sums = np.zeros((batch.num_rows, len(net.bias)))
            np.add.at(sums, text, net.log_probabilities(rows))
            means = sums / np.maximum(np.bincount(text, minlength=batch.num_rows), 1)[:, None]
            best = sums.argmax(axis=1)
            share = np.exp(means - means.max(axis=1, keepdims=True))
            score = 1 / share.sum(axis=1)
            letters = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            known = letters & (len(net.languages) > 0)
            names = [net.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return predict


def is_held_out(doc_id: Column) -> Column:
    """A quarter of the documents never trains the network."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame) -> ByteNetwork:
    """Fit on a fixed sample of windows of labelled documents outside the held-out quarter.

    Each document gives one window, from a place set by a hash of its text, so long
    documents don't outweigh short ones.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~is_held_out(F.col("doc_id")))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    draw = F.xxhash64(F.lit(1), "text")
    windows = usable.select(F.substring("text", start, F.lit(WINDOW)).alias("text"), "lang", draw.alias("draw"))
    sample = windows.orderBy("draw", "lang").limit(TRAINING_WINDOWS).toArrow()
    return fit(sample["text"].to_pylist(), sample["lang"].to_pylist())


def identify(docs: DataFrame) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``held_out``, ``lang_pred``, ``score``.

    ``score`` is the chosen language's share, from 0 to 1.  A null text or one
    without a letter is ``und`` with score 0.  ``docs`` has ``doc_id``, ``text`` and
    ``lang``, which is read for training only.
    """
    net = train(docs)
    rows = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(predictor(net), "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return identify(read_table(spark, folder, "documents"))
