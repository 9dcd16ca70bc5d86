"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string"


def prose(seed: int, words: int, vocabulary: int = 4000) -> list[str]:
    """Invented words, the same for the same seed."""
    rng = random.Random(seed)
    return ["w" + "".join(rng.choice("abcdefgh") for _ in range(3)) + str(rng.randrange(vocabulary)) for _ in range(words)]


def edited(words: list[str], every: int, seed: int = 0) -> list[str]:
    """``words`` with one of ``every`` replaced."""
    rng = random.Random(seed)
    return [f"edit{rng.randrange(10**6)}" if i % every == every // 2 else w for i, w in enumerate(words)]


def documents(spark, rows):
    """Rows of (doc_id, text) or longer as a documents table."""
    return spark.createDataFrame([(*r, "en", "src")[:4] if len(r) == 2 else r for r in rows], DOC_SCHEMA)
