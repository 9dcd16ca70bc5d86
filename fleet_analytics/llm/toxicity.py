"""Toxicity by a support vector machine over a subsequence string kernel.

Two words are similar when they have many subsequences of three letters in common;
letters that lie apart count less the wider the gap.  So ``id-iot`` and ``idixot``
stay close to the insult that they hide.  The kernel is approximated by Nyström: a
word is described by its similarities to a few landmark words, whitened, and a
linear machine separates those descriptions.

Only documents are labelled, not words.  A word counts as toxic by how much more often
toxic documents have it than clean ones.  A text is as toxic as its worst passage of
``PASSAGE`` words, so long texts aren't diluted: one plain insult is enough, but words
that clean texts have now and then must stand close together.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fleet_analytics.llm.common import read_table, spare_name

TRAINING_DOCUMENTS = 5000  # the classifier is fitted on so many labelled texts at most
TRAINING_CHARS = 100_000  # labelled texts beyond this length aren't used for fitting
LANDMARKS = 64
SUBSEQUENCE = 3
DECAY = 0.6
FLOOR = 0.4  # similarities below this count as none
SHARED_LETTERS, SHARED_PAIRS = 0.6, 0.5  # what a word must have of a landmark to be compared with it
SPAN = 24  # letters of a word compared at a time; longer ones are cut with overlap
CACHE = 400_000
ROWS = 8192  # spans whose letters are looked at together
CODES = 0x250  # letters up to here are told apart, others only fill gaps
EDGES = ".,;:!?\"'()[]|"
SURE = 1.0  # logarithm of how much rarer than one false landmark word by chance
CANDIDATES = 1000  # words that landmarks are chosen from
LEAST_EVIDENCE = 0.4
CLEAN_WEIGHT = 2.0  # of a word in a clean text against one in a toxic text
ALONE = 0.59  # of a full margin: the highest threshold, which disguised insults reach too
PASSAGE = 60  # words that are judged together
PRIME = np.uint64((1 << 31) - 1)
ORDERS = np.array([1, 16807, 39373, 40503, 48271, 69621], np.uint64)
LOWEST = 8
SPACED = re.compile(r" \S(?: \S){3,}(?!\S)")  # letters written one by one

LETTER = np.array([i if chr(i).isalpha() else 0 for i in range(CODES)], np.int16)


def words_of(text: str) -> set[str]:
    """Distinct lower-case words, and spaced-out letters joined."""
    low = text.lower()
    found = set(low.split())
    for run in SPACED.findall(f" {low}"):
        found.add(run.replace(" ", ""))
    return found


def worst_passage(text: str, weight: dict[str, float]) -> float:
    """The greatest sum of ``weight`` that the distinct words of ``PASSAGE`` words in a row have."""
    low = text.lower()
    most = max((weight.get(run.replace(" ", ""), 0.0) for run in SPACED.findall(f" {low}")), default=0.0)
    inside: deque[tuple[int, str]] = deque()
    times: Counter[str] = Counter()
    total = 0.0
    for at, word in enumerate(low.split()):
        if word not in weight:
            continue
        while inside and inside[0][0] <= at - PASSAGE:
            gone = inside.popleft()[1]
            times[gone] -= 1
            total -= weight[gone] * (not times[gone])
        inside.append((at, word))
        times[word] += 1
        total += weight[word] * (times[word] == 1)
        most = max(most, total)
    return most


def spans(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of the words' spans as rows, and the word that each row is of."""
    parts, owner = [], []
    for i, word in enumerate(words):
        for at in range(0, max(1, len(word) - SPAN // 2), SPAN // 2) if len(word) > SPAN else (0,):
            parts.append(word[at : at + SPAN])
            owner.append(i)
    found = np.zeros((len(parts), SPAN), np.int16)
    for at in range(0, len(parts), ROWS):
        codes = np.array(parts[at : at + ROWS], f"<U{SPAN}").view(np.uint32).reshape(-1, SPAN)
        found[at : at + ROWS] = np.where(codes < CODES, LETTER[np.minimum(codes, CODES - 1)], 0)
    return found, np.array(owner, np.int64)


def _decays(n: int) -> np.ndarray:
    gap = np.subtract.outer(np.arange(n), np.arange(n))
    return np.where(gap > 0, DECAY ** np.maximum(gap, 0), 0).astype(np.float32)


def subsequence_kernel(a: np.ndarray, b: np.ndarray, paired: bool = False) -> np.ndarray:
    """Weighted common subsequences of every row of ``a`` with every row of ``b``.

    With ``paired``, of each row of ``a`` with the same row of ``b`` only.
    """
    left = a.T[:, :, None, None]
    right = b[None, :, None, :] if paired else b[None, None, :, :]
    same = ((left == right) & (left > 0)).astype(np.float32)
    above, before = _decays(a.shape[1]), _decays(b.shape[1]).T
    total = same
    for _ in range(SUBSEQUENCE - 1):
        shifted = (above @ total.reshape(a.shape[1], -1)).reshape(-1, b.shape[1]) @ before
        total = same * shifted.reshape(same.shape)
    summed = total.sum(axis=(0, 3))
    return summed[:, 0] if paired else summed


def trimmed(codes: np.ndarray) -> np.ndarray:
    """Without the columns that no row uses."""
    used = np.flatnonzero(codes.any(axis=0))
    return codes[:, : used[-1] + 1] if len(used) else codes[:, :1]


def pair_bits(codes: np.ndarray) -> np.ndarray:
    """A 64-bit set of the letter pairs that are adjacent or have one letter between."""
    bits = np.zeros(len(codes), np.uint64)
    wide = codes.astype(np.uint64)
    for gap in (1, 2):
        for i in range(codes.shape[1] - gap):
            a, b = wide[:, i], wide[:, i + gap]
            place = (a * np.uint64(31) + b * np.uint64(17)) % np.uint64(61)
            bits |= np.where((a > 0) & (b > 0), np.uint64(1) << place, np.uint64(0))
    return bits


@dataclass
class ToxicityModel:
    """Landmarks with their weights; ``score`` gives a word's margin."""

    landmarks: np.ndarray
    norms: np.ndarray
    weights: np.ndarray
    bias: float
    threshold: float = 1.0
    slope: float = 4.0

    def __post_init__(self) -> None:
        letters = np.unique(self.landmarks[self.landmarks > 0])
        self.column = np.zeros(CODES, np.int16)  # the landmarks' letters; 0 stands for all others
        self.column[letters] = np.arange(1, len(letters) + 1)
        self.has = self.letters_of(self.landmarks)
        self.least = np.maximum(2, np.ceil(SHARED_LETTERS * self.has.sum(axis=1)))
        self.near_pairs = pair_bits(self.landmarks)
        self.least_pairs = np.maximum(2, np.ceil(SHARED_PAIRS * np.bitwise_count(self.near_pairs)))

    def letters_of(self, codes: np.ndarray) -> np.ndarray:
        present = np.zeros((len(codes), int(self.column.max(initial=0)) + 1), np.float32)
        present[np.arange(len(codes))[:, None], self.column[codes]] = 1
        present[:, 0] = 0
        return present

    def alike(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and landmarks that have enough letters and letter pairs in common to be compared."""
        rows, marks = np.nonzero(self.letters_of(codes) @ self.has.T >= self.least)
        near = np.bitwise_count(pair_bits(codes)[rows] & self.near_pairs[marks]) >= self.least_pairs[marks]
        return rows[near], marks[near]

    def similarities(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, landmarks and normalised kernel of the pairs that reach ``FLOOR``."""
        starts = range(0, max(len(codes), 1), ROWS)
        found = [self.alike(codes[at : at + ROWS]) for at in starts]
        rows = np.concatenate([at + part for at, (part, _) in zip(starts, found)])
        marks = np.concatenate([part for _, part in found])
        order = np.argsort((codes[rows] > 0).sum(axis=1), kind="stable")
        rows, marks = rows[order], marks[order]
        value = np.zeros(len(rows), np.float32)
        for at in range(0, len(rows), 2048):
            own, mark = trimmed(codes[rows[at : at + 2048]]), marks[at : at + 2048]
            norm = np.sqrt(np.maximum(subsequence_kernel(own, own, paired=True), 1e-12))
            value[at : at + 2048] = subsequence_kernel(own, self.landmarks[mark], paired=True) / norm / self.norms[mark]
        kept = value >= FLOOR
        return rows[kept], marks[kept], value[kept]

    def margins(self, words: Sequence[str]) -> np.ndarray:
        """The machine's output for each word; one like no landmark gets the bias."""
        if not len(words) or not len(self.landmarks):
            return np.full(len(words), self.bias)
        codes, owner = spans(words)
        rows, marks, value = self.similarities(codes)
        margin = self.bias + np.bincount(rows, value * self.weights[marks], len(codes))
        found = np.full(len(words), -np.inf)
        np.maximum.at(found, owner, margin)
        return found

    def evidence(self, words: Sequence[str]) -> np.ndarray:
        """How far each word's margin lies above that of an ordinary word; small distances count as none."""
        above = self.margins(words) - self.bias
        return np.where(above >= LEAST_EVIDENCE, above, 0.0)

    def probability(self, total: np.ndarray | float) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (total - self.threshold), -30, 30)))


def hinge_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Linear machine with squared hinge loss, by Newton steps on the margin's wrong side."""
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(50):
        active = y * (x1 @ w) < 1
        xa = x1[active] * weight[active, None]
        new = np.linalg.solve(xa.T @ x1[active] + ridge, xa.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = (w + new) / 2 if _ > 10 else new
    return w[:-1], float(w[-1])


def without_copies(texts: Sequence[str], toxic: Sequence[int]) -> tuple[list[str], list[tuple[str, ...]], np.ndarray]:
    """Texts, their words and labels, near copies of an earlier text with that label left out.

    Texts are copies when their ``LOWEST`` least word hashes agree, under one of a few orders.
    A word is held in memory once, however many texts have it.
    """
    kept, bags, labels, seen = [], [], [], set()
    vocabulary: dict[str, str] = {}
    for text, label in zip(texts, toxic):
        bag = words_of(text)
        hashes = np.array([crc32(w.encode("utf-8", "replace")) for w in bag], np.uint64)
        keys = {(int(label), k, *np.sort(hashes * m % PRIME)[:LOWEST].tolist()) for k, m in enumerate(ORDERS) if bag}
        if not keys & seen:
            kept.append(text)
            bags.append(tuple(vocabulary.setdefault(word, word) for word in bag))
            labels.append(label > 0)
        seen |= keys
    return kept, bags, np.array(labels, bool)


def telling_words(dirty: Counter, clean: Counter, share: float) -> list[str]:
    """Words that toxic texts have more often than chance explains, the most telling first.

    ``share`` is that of toxic texts among all.  The measure is the likelihood ratio of a
    word's own share to it.  Among more words, chance reaches higher ratios, so more is
    asked for.  A few clean texts may have the word too: an insult that one of them quotes
    still counts.
    """
    least = np.log(len(dirty | clean)) + SURE
    found = {}
    for word, bad in dirty.items():
        good = clean[word]
        own = bad / (bad + good)
        if len(word) > 3 and own > share:
            ratio = bad * np.log(own / share) + (good * np.log((1 - own) / (1 - share)) if good else 0.0)
            if ratio > least:
                found[word] = ratio
    return sorted(found, key=lambda w: (-found[w], w))


def chosen_landmarks(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes and norms of up to ``LANDMARKS`` of the words, none close to one before it."""
    codes = spans([w.strip(EDGES)[:SPAN] for w in words])[0] if len(words) else np.zeros((0, 1), np.int16)
    own = np.sqrt(np.maximum(subsequence_kernel(codes, codes, paired=True), 1e-12))
    codes, own = codes[own > 1e-5], own[own > 1e-5]
    chosen: list[int] = []
    for i in range(len(codes)):
        near = subsequence_kernel(codes[i : i + 1], codes[chosen])[0] / own[i] / own[chosen] if chosen else [0]
        if len(chosen) < LANDMARKS and max(near) < 0.8:
            chosen.append(i)
    return trimmed(codes[chosen]), own[chosen]


def fit(texts: Sequence[str], toxic: Sequence[int], seed: int = 0) -> ToxicityModel:
    """Fit the machine; without an example of either kind every text is clean.

    Each word is an example once for every text that has it, with that text's label.  A
    word that only toxic texts have gets the full margin, one that clean texts have now
    and then a smaller one, so that it takes several of them to make a text toxic.
    """
    texts, bags, label = without_copies(texts, toxic)
    dirty, clean = Counter(), Counter()
    for bag, bad in zip(bags, label):
        (dirty if bad else clean).update(bag)
    telling = telling_words(dirty, clean, label.mean()) if dirty and clean else []
    marks, norms = chosen_landmarks(telling[:CANDIDATES])
    if not len(marks):
        return ToxicityModel(np.zeros((0, 1), np.int16), np.zeros(0), np.zeros(0), -1.0)
    model = ToxicityModel(marks, norms, np.ones(len(marks)), 0.0)

    # Words like no landmark are all described by zeros; a thousand of them set the bias.
    every = sorted(dirty | clean)
    near = np.flatnonzero(model.margins(every) > 0)
    rest = np.random.default_rng(seed).choice(len(every), min(len(every), 1000), replace=False)
    pool = [every[i] for i in np.union1d(near, rest)]
    rows, owner = spans(pool)
    inner = subsequence_kernel(marks, marks) / np.outer(norms, norms)
    values, vectors = np.linalg.eigh(inner.astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    row, mark, value = model.similarities(rows)
    similar = np.zeros((len(rows), len(marks)))
    similar[row, mark] = value
    described = similar @ whiten
    times = np.array([[dirty[pool[i]], clean[pool[i]]] for i in owner], float)
    sides = np.repeat([1.0, -1.0], len(rows))
    w, bias = hinge_machine(np.vstack([described, described]), sides, (times * [1.0, CLEAN_WEIGHT]).T.ravel())
    model = ToxicityModel(marks, norms, whiten @ w, bias)

    # The threshold separates the worst passages of clean texts from those of toxic ones.
    # A word that only toxic texts have must reach it alone, disguised or not.
    weight = model.evidence(every)
    heavy = {every[i]: weight[i] for i in np.flatnonzero(weight)}
    total = np.array([0.0 if heavy.keys().isdisjoint(bag) else worst_passage(text, heavy) for text, bag in zip(texts, bags)])
    cuts = np.unique(total)
    middles = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts + 1
    middles = np.append(middles[middles < ALONE * (1 - bias)], ALONE * (1 - bias))
    wrong = [(total[label] <= c).sum() + (total[~label] > c).sum() for c in middles]
    best = np.flatnonzero(np.array(wrong) == min(wrong))
    gaps = [np.abs(cuts - middles[i]).min() for i in best]
    model.threshold = float(middles[best[int(np.argmax(gaps))]])
    return model


def scorer(model: ToxicityModel):
    """A column function: text to toxicity between 0 and 1; null texts score as empty ones."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: set[str] = set()
        bad: dict[str, float] = {}
        for texts in batches:
            out = np.zeros(len(texts))
            bags: list[tuple[int, set[str]]] = []
            fresh: set[str] = set()

            def settle() -> None:
                words = list(fresh)
                for at in range(0, len(words), 4096):
                    part = words[at : at + 4096]
                    weight = model.evidence(part)
                    for i in np.flatnonzero(weight):
                        bad[part[i]] = float(weight[i])
                for i, bag in bags:
                    if bag & bad.keys():
                        out[i] = worst_passage(texts.iloc[i], bad)
                if len(known) > CACHE:
                    known.clear()
                    bad.clear()
                else:
                    known.update(fresh)
                bags.clear()
                fresh.clear()

            for i, text in enumerate(texts):
                if text:
                    bag = words_of(text)
                    bags.append((i, bag))
                    fresh |= bag - known
                    if len(fresh) > 50_000:
                        settle()
            settle()
            yield pd.Series(model.probability(out))

    return F.pandas_udf(score, DoubleType())


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents never trains the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on a fixed sample of labelled documents outside the held-out fifth.

    The sample's ids are drawn first.  They are ``TRAINING_DOCUMENTS`` at most, so
    they can be sent to every task, and no text is moved but those of the sample.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = known.where(~is_held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS)
    sample = texts.join(F.broadcast(drawn), "doc_id").orderBy("doc_id", "text").limit(TRAINING_DOCUMENTS).toArrow()
    return fit(sample["text"].to_pylist(), sample["toxic"].to_pylist())


def with_toxicity(docs: DataFrame, labels: DataFrame, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1, in column ``name``.

    Null and empty texts get the least score.  ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1); nulls and ids without a document are passed over.
    """
    return docs.withColumn(name, scorer(train(docs, labels))(F.col("text")))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score 0.5 or more, all columns unchanged."""
    score = spare_name(docs, "score")
    return with_toxicity(docs, labels, score).where(F.col(score) < 0.5).drop(score)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it was kept from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_toxicity(docs, read_table(spark, folder, "labels"))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
