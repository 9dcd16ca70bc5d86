"""Spelling variants of words, found with an index of grams of variable length.

A dictionary holds the grams that many words contain.  A word is cut into grams that grow
until the dictionary no longer has them, so that common beginnings of grams don't make
long lists.  One edit can only affect the grams that end within ``LONGEST`` characters
after it.  The most that any place in the word can affect bounds how many grams two words
one edit apart must share.  With ``k`` grams that may be affected, the first ``k + 2``
grams of both words, rarest first, then share two, so the lists are merged on pairs of
these grams.  Every pair of words that meets there is verified.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleet_analytics.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

SHORTEST, LONGEST = 2, 4  # characters of a gram
DICTIONARY = 20_000  # grams at most, as none is kept that makes up less than this part of all
BEFORE, AFTER = "\x02" * (LONGEST - 1), "\x03" * (LONGEST - 1)


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in the texts.

    Only A to Z are lower-cased.  Null texts have no words.
    """
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"({LETTERS})"))).alias("word"))
    plain = F.col("word") == F.lower("word")
    return words.withColumn("word", F.when(plain, F.col("word")).otherwise(F.translate("word", UPPER, LOWER)))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """How many places hold each gram that makes up more than ``1 / DICTIONARY`` of all grams."""
    padded = F.concat(F.lit(BEFORE), "word", F.lit(AFTER))
    grams = F.flatten(F.transform(
        F.sequence(F.lit(SHORTEST), F.lit(LONGEST - 1)),
        lambda size: F.transform(F.sequence(F.lit(1), F.length("padded") - size + 1), lambda at: F.substring("padded", at, size)),
    ))
    counts = words.select(padded.alias("padded")).select(F.explode(grams).alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("places"))
    counts = stored(counts, "spelling_variants")
    total = counts.agg(F.sum("places")).first()[0] or 0
    return {r.gram: r.places for r in counts.where(F.col("places") > total / DICTIONARY).collect()}


def variable_grams(text: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """Start and end of the grams of a padded word that no other gram covers."""
    found, reached = [], 0
    for start in range(len(text) - SHORTEST + 1):
        end = start + SHORTEST
        while end - start < LONGEST and end < len(text) and text[start:end] in frequent:
            end += 1
        if end > reached:
            found.append((start, end))
            reached = end
    return found


def most_affected(ends: list[int], length: int) -> int:
    """The most grams, given their ends, that one edit of a padded word of ``length`` can affect."""
    inner = range(len(BEFORE), length - len(AFTER))
    within = lambda at, reach: bisect_right(ends, at + reach) - bisect_right(ends, at)
    return max([within(at, LONGEST) for at in inner] + [within(inner.stop, LONGEST - 1)])


def merge_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """Keys of which any two words one edit apart share one."""
    text = BEFORE + word + AFTER
    spans = variable_grams(text, frequent)
    affected = most_affected([end for _, end in spans], len(text))
    seen: Counter[str] = Counter()
    grams = []
    for start, end in spans:
        gram = text[start:end]
        # Words agree on this order, as it follows from the gram alone.
        common = min(frequent.get(gram[:-1], 0), frequent.get(gram[1:], 0)) if len(gram) == LONGEST else frequent.get(gram, 0)
        grams.append((common, f"{gram}{seen[gram]}"))
        seen[gram] += 1
    shared = len(grams) - affected
    rarest = sorted(grams)[: affected + 2]
    sizes = [2] + [size for size in (1, 0) if shared <= size]
    return ["|".join(gram for _, gram in some) for size in sizes for some in combinations(rarest, size)]


def near_pairs(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) that differ by one code point put in, left out or replaced.

    Each pair is returned once, as ``word``, ``n``, ``other`` and ``other_n``.
    """
    frequent = frequent_grams(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [merge_keys(w, frequent) for w in batch.column("word").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(keys, pa.list_(pa.string()))], ["word", "n", "keys"])

    keyed = words.select("word", "n").mapInArrow(run, "word string, n long, keys array<string>")
    keyed = stored(keyed.select("word", "n", F.length("word").alias("size"), F.explode("keys").alias("key")), "spelling_variants")
    # A word meets those of its own length and those one longer.
    other = keyed.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("size").alias("other_size"))
    other = other.withColumn("size", F.explode(F.array(F.col("other_size"), F.col("other_size") + 1)))
    once = (F.col("other_size") < F.col("size")) | (F.col("other") < F.col("word"))
    met = keyed.join(other, ["key", "size"]).where(once & (F.levenshtein("word", "other", 1) == 1))
    return met.select("word", "n", "other", "other_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of ``form`` that starts at each word ends.

    Every round doubles the steps that a row has followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling_variants")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling_variants")
        roots = moved.drop("further")
        if moved.where(F.col("further").isNotNull()).isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words beside the more usual spelling that each may be a variant of.

    ``words`` has a ``word`` per occurrence; other columns are left out.  Words shorter
    than ``min_length`` code points or seen fewer than ``min_count`` times don't count, nor
    do nulls.  Two words are near if one code point put in, left out or replaced turns one
    into the other.  A word's ``form`` is its most frequent near word, ties to the smaller
    in code-point order, if that occurs at least twice as often; else null.  ``root``
    follows the forms to the last one, and is the word itself if it has none.  Also returns
    ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts.where((F.length("word") >= min_length) & (F.col("n") >= min_count)), "spelling_variants")
    pairs = stored(near_pairs(counts), "spelling_variants")
    both = pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= 2 * F.col("n")
    found = counts.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n"),
    )
    found = stored(found, "spelling_variants")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
