"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame

from millrace.sources.datasets import from_records

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze é ü ñ".split()


def prose(seed: object, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    """Generate a text of ``n_words`` random pseudo-words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text with new tokens."""
    words = text.split()
    for index in random.Random(str(seed)).sample(range(len(words)), n_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def make_documents(
    spark, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return from_records(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).repartition(n_partitions, "doc_id")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns ordered by ``doc_id``, returning values for one column or tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
