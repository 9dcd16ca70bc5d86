"""Mixing sources to target weights by iterative proportional fitting.

Tokens are first summed per cell (source, language, topic).  Raking then scales
the cells' weights to each dimension's target in turn until all hold together.
No cell may give more tokens than it has.  So the sample can't hold more than the
share at which the scarcest value is used up, and its expected shares equal the
targets.  Only the small table of cells is iterated on; documents are read once to
count their tokens and once more to draw the sample.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleet_analytics.llm.common import read_table, spare_name, stored

# A dimension's target: an exponent on its token shares (1 keeps them, 0 makes
# all values equal) or the wanted share by value.
Target = float | Mapping[str, float]

TARGETS: dict[str, Target] = {"source": 0.7, "lang": 0.8, "topic": 0.9}
KEEP_SHARE = 0.9  # of all tokens, at most
EASING = 0.99  # of the tokens are still asked for after each block that misses a target
ROUNDS = 5
TOLERANCE = 0.001
CELLS_PER_TASK = 100_000


def token_count(text: Column) -> Column:
    """Words of a text, counted by the blanks between them; null and empty texts have none."""
    blanks = sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(b), F.lit(""))) for b in " \n\t")
    return F.when(F.octet_length(text) > 0, blanks + 1).otherwise(0).cast("long")


def topic_of(text: Column) -> Column:
    """The kind of a text, standing in for a topic where the corpus names none."""
    return (
        F.when(text.isNull() | (text == ""), "empty")
        .when(F.contains(text, F.lit(" | ")), "table")
        .when(F.contains(text, F.lit("icense")), "legal")
        .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("://")), "contact")
        .otherwise("prose")
    )


def wanted(dimension: str, target: Target) -> Column:
    """A cell's target for its value of ``dimension``, up to a common factor.

    Values that a mapping leaves out share what it leaves of 1 by their tokens.
    """
    tokens = F.sum("tokens").over(Window.partitionBy(dimension)).cast("double")
    if not isinstance(target, Mapping):
        return F.pow(tokens, F.lit(float(target)))
    named = F.lit(None).cast("double")
    for value, share in target.items():
        named = F.when(F.col(dimension).eqNullSafe(F.lit(value)), F.lit(float(share))).otherwise(named)
    return named


def cell_targets(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Add ``want_<dimension>`` columns to the cells."""
    for dimension, target in targets.items():
        column = f"want_{dimension}"
        if isinstance(target, Mapping):
            named = wanted(dimension, target)
            others = cells.where(named.isNull()).agg(F.sum("tokens")).first()[0] or 1
            rest = max(0.0, 1.0 - sum(target.values()))
            own = F.sum("tokens").over(Window.partitionBy(dimension))
            cells = cells.withColumn(column, F.coalesce(named, own * F.lit(rest / others)))
        else:
            cells = cells.withColumn(column, wanted(dimension, target))
    return cells


def spread(cells: DataFrame, count: int) -> DataFrame:
    """Few cells stay in one partition, so that raking them needs no shuffle."""
    return cells.coalesce(1) if count <= CELLS_PER_TASK else cells


def attainable(cells: DataFrame, targets: Mapping[str, Target], keep_share: float) -> dict[str, float]:
    """Each dimension's factor from its targets to the tokens that the sample can hold.

    At most ``keep_share`` of all tokens are taken, and no value gives more than it has.
    """
    sums = [F.sum("tokens").alias("tokens")]
    for dimension in targets:
        asked = F.col(f"want_{dimension}") / F.col(f"own_{dimension}")
        sums += [F.sum(asked * F.col("tokens")).alias(f"sum_{dimension}"), F.max(asked).alias(f"peak_{dimension}")]
    owned = cells.withColumns({f"own_{d}": F.sum("tokens").over(Window.partitionBy(d)) for d in targets})
    found = owned.agg(*sums).first()
    sizes = [found[f"sum_{d}"] / found[f"peak_{d}"] for d in targets if found[f"peak_{d}"]]
    size = min([keep_share * (found["tokens"] or 0), *sizes])
    return {d: size / found[f"sum_{d}"] if found[f"sum_{d}"] else 0.0 for d in targets}


def rake(cells: DataFrame, targets: Mapping[str, Target], keep_share: float = 1.0, max_blocks: int = 6) -> DataFrame:
    """The tokens to take of each cell, as ``weight``, whose sums follow every target.

    ``cells`` has the dimensions and ``tokens``, and no weight is above its tokens.
    Stops when every margin is within ``TOLERANCE`` of its target, or after
    ``max_blocks`` blocks of ``ROUNDS`` rounds where absent or small cells make the
    targets contradict each other.
    """
    cells = stored(cells, "mixing")
    count = cells.count()
    cells = stored(cell_targets(spread(cells, count), targets).withColumn("weight", F.col("tokens").cast("double")), "mixing")
    cells = spread(cells, count)
    factors = attainable(cells, targets, keep_share)
    for block in range(max_blocks):
        for _ in range(ROUNDS):
            for dimension in targets:
                margin = F.sum("weight").over(Window.partitionBy(dimension))
                asked = F.col(f"want_{dimension}") * F.lit(factors[dimension] * EASING**block)
                scaled = F.least(F.col("tokens"), F.col("weight") * asked / margin)
                cells = cells.withColumn("weight", F.when(margin > 0, scaled).otherwise(0.0))
        cells = spread(stored(cells, "mixing"), count)
        ratios = cells
        for dimension in targets:
            margin = F.sum("weight").over(Window.partitionBy(dimension))
            ratios = ratios.withColumn(f"ratio_{dimension}", margin / F.col(f"want_{dimension}"))
        off = [(F.max(f"ratio_{d}") / F.min(f"ratio_{d}") - 1).alias(d) for d in targets]
        if all((x or 0.0) <= TOLERANCE for x in ratios.where("weight > 0").agg(*off).first()):
            break
    return cells


def mix(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    keep_share: float = KEEP_SHARE,
    seed: int = 7,
) -> DataFrame:
    """``docs`` with ``tokens``, ``topic``, ``weight``, ``probability`` and ``sampled``.

    ``probability`` is the calibrated chance that the document is drawn,
    ``weight`` the same in proportion to the corpus's average, and ``sampled``
    the draw itself, a hash of id and text, so it repeats.  At most
    ``keep_share`` of all tokens are kept, fewer where the targets ask for more
    of a value than there is.  Null sources or languages form a
    value of their own.  Documents without a word have no tokens to weigh and
    stay.  Repeated rows share one draw.  Columns of these names are replaced.
    """
    topic = F.col("topic") if "topic" in docs.columns else topic_of(F.col("text"))
    docs = docs.withColumns({"tokens": token_count(F.col("text")), "topic": topic})
    cells = docs.groupBy(*targets).agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    cells = rake(cells, targets, keep_share)
    taken = cells.agg((F.sum("weight") / F.sum("tokens")).alias("share")).first().share or 1.0
    names = {d: spare_name(docs, f"cell_{d}") for d in targets}
    rates = cells.select(
        *(F.col(d).alias(n) for d, n in names.items()),
        (F.col("weight") / F.col("tokens")).alias("probability"),
    )
    same = [F.col(d).eqNullSafe(F.col(n)) for d, n in names.items()]
    joined = docs.drop("weight", "probability", "sampled").join(rates, same, "left").drop(*names.values())
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    probability = F.when(F.col("tokens") == 0, 1.0).otherwise(F.coalesce("probability", F.lit(0.0)))
    joined = joined.withColumn("weight", F.col("probability") / F.lit(taken)).withColumn("probability", probability)
    return joined.withColumn("sampled", draw < F.col("probability"))


def draw_mix(docs: DataFrame) -> DataFrame:
    """The sampled documents with their own columns, whatever those are called."""
    own = docs.select("doc_id", "text", "source", "lang", F.struct(*docs.columns).alias("document"))
    return mix(own).where("sampled").select("document.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its calibrated weight, probability and draw."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    columns = ["doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "sampled"]
    return mix(docs).select(*columns)
