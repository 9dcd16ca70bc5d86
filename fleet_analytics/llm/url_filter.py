"""URL filters as cascades of Bloom filters.

A Bloom filter of the listed keys lets some unlisted keys through.  As the
corpus's complete set of keys is known, those are known too: a second filter
holds them, a third the listed keys that the second catches wrongly, and so on
until nothing is caught wrongly.  Every key of the corpus then gets its exact
answer from a few bit tests in the row itself, without a join.

A filter travels as a constant in the plan.  Its size follows the number of
listed keys (``BITS_PER_KEY`` each) and may not exceed ``MAX_BITS``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, stored

BITS_PER_KEY = 12
HASHES = 6
MAX_BITS = 1 << 28
WORD = 64

# (host, path, verdict); a rule fits its host and all subdomains, and every path
# that starts with its own.
RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


@dataclass(frozen=True)
class Bloom:
    """A filter of ``bits`` bits; ``words`` has them as comma-separated 64-bit numbers."""

    level: int
    bits: int
    words: str

    def may_hold(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded into one constant
        found = F.lit(True)
        for p in positions(key, self.level, self.bits):
            word = F.get(words, F.floor(p / WORD).cast("int"))
            bit = F.call_function("shiftrightunsigned", word, (p % WORD).cast("int")).bitwiseAND(F.lit(1).cast("long"))
            found = found & (bit == 1)
        return found


def positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * HASHES + i), key), F.lit(bits)) for i in range(HASHES)]


def bloom(keys: DataFrame, count: int, level: int) -> Bloom:
    """The filter of the ``key`` column; the bits are set and combined in Spark."""
    bits = WORD * -(-max(count, 1) * BITS_PER_KEY // WORD)
    if bits > MAX_BITS:
        raise ValueError(f"{count} keys need {bits} bits; a filter may have {MAX_BITS}")
    at = keys.select(F.explode(F.array(*positions(F.col("key"), level, bits))).alias("p"))
    # 1 << 63 is the sign bit, so the shift is right for all 64 places.
    one = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % WORD).cast("int"))
    set_words = at.select(F.floor(F.col("p") / WORD).alias("word"), one.alias("mask"))
    all_words = keys.sparkSession.range(bits // WORD).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("mask"))
    words = set_words.union(all_words).groupBy("word").agg(F.bit_or("mask").alias("mask"))
    listed = F.array_sort(F.collect_list(F.struct("word", "mask")))
    row = words.agg(F.array_join(F.transform(listed, lambda w: w["mask"].cast("string")), ",").alias("words")).first()
    return Bloom(level, bits, row.words)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that tell exactly which keys of ``universe`` are ``listed``.

    Both have distinct ``key`` values.  Each level holds what the one before let
    through wrongly, about one key in 300, so the levels shrink fast.
    """
    include, exclude = stored(listed, "urls"), universe.join(listed, "key", "left_anti")
    levels: list[Bloom] = []
    while True:
        levels.append(bloom(include, include.count(), len(levels)))
        wrong = stored(exclude.where(levels[-1].may_hold(F.col("key"))), "urls")
        if wrong.isEmpty():
            return levels
        include, exclude = wrong, include


def holds(cascade: Sequence[Bloom], key: Column) -> Column:
    """Whether ``key`` is listed: the first filter without it decides."""
    answer = F.lit(len(cascade) % 2 == 1)
    for i in reversed(range(len(cascade))):
        answer = F.when(~cascade[i].may_hold(key), F.lit(i % 2 == 1)).otherwise(answer)
    return answer


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty where it has no ``://``."""
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(host: Column, path: Column, path_lengths: Sequence[int]) -> Column:
    """Every key a rule could have for this url: host suffixes by path starts.

    ``path_lengths`` are the lengths that rules' paths have.
    """
    labels = F.split(host, r"\.")
    count = F.size(labels)
    hosts = F.transform(F.sequence(F.lit(1), count), lambda i: F.array_join(F.slice(labels, i, count), "."))
    starts = F.array_compact(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths))
    )
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda p: F.concat(h, p)))))


def fitting_rules(keys: Column, cascade: Sequence[Bloom], verdict: str) -> Column:
    """The listed ones among ``keys``, with their length and verdict."""
    listed = F.filter(keys, lambda k: holds(cascade, k))
    return F.transform(
        listed, lambda k: F.struct(F.length(k).alias("n"), k.alias("rule"), F.lit(verdict).alias("verdict"))
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, default: str = "allow", url: str = "url"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    The longest fitting rule decides, and ``default`` where none fits.  Null
    urls and those without a host get the default.  Columns of these names are
    replaced.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    lengths = sorted({len(p) for _, p, _ in rules})
    if not rules:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = url_keys(F.col("host"), F.col("path"), lengths)
    universe = stored(parts.select("host", "path").distinct().select(F.explode(keys).alias("key")).distinct(), "urls")
    hits = []
    for verdict in sorted({v for _, _, v in rules}):
        listed = spark.createDataFrame([(h.lower() + p,) for h, p, v in rules if v == verdict], "key string").distinct()
        cascade = build_cascade(listed, universe)
        hits.append(fitting_rules(keys, cascade, verdict))
    best = F.array_max(F.concat(*hits))
    return parts.withColumns({"rule": best["rule"], "verdict": F.coalesce(best["verdict"], F.lit(default))})


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standing rules on every crawled page's url."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
