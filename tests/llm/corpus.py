"""Small test corpora. All text is synthetic and includes deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelscope.operators.small import create_small_frame

WORDS = """
    the a of and to in river garden window morning letter market mountain teacher station kitchen
    quiet bright narrow gentle ancient walks carries watches follows opens remembers builds paints
    under beside across through slowly often never together account balance customer number request
    service manager response handler default settings connection timeout message value records
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "the same row twice",
    "the same row twice",
    "İstanbul'da ÇAY ß \u00a0中文 😂\u200d cre\u0300me \x00\x1c \ufeff",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text from a small vocabulary."""
    return " ".join(random.Random(seed).choices(WORDS, k=num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of the texts with ids starting at 0, coalesced to two partitions."""
    return create_small_frame(
        spark, enumerate(texts), "doc_id long, text string"
    ).coalesce(2)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns({name: lit("mine") for name in names})


def column(df: DataFrame, name: str) -> list:
    """Collect one column's values, ordered by ``doc_id``."""
    return df.select("doc_id", name).toArrow().sort_by("doc_id")[name].to_pylist()


def compute_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by propagating the minimum label until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
