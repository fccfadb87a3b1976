"""The scoring dictionary: a token lookup table built from the lexicon and the modifier list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from reelscope.operators.lineage import materialize
from reelscope.operators.words import WordTable
from reelscope.sources.tables import read_table


def build_dictionary(lexicon: DataFrame, modifiers: DataFrame) -> WordTable:
    """Merge both word lists into one entry per token or idiom, so only one lookup is needed.

    An entry has the lexicon's ``valence``, a booster's ``boost``, an idiom's ``idiom_valence``,
    and the flag ``negates``; each is null where it does not apply.
    """
    kind, weight = col("kind"), col("weight")
    modifier_attributes = modifiers.select(
        "token",
        when(kind == "booster", weight).alias("boost"),
        when(kind == "idiom", weight).alias("idiom_valence"),
        when(kind == "negator", True).alias("negates"),
    )
    combined = lexicon.select("token", "valence").unionByName(
        modifier_attributes, allowMissingColumns=True
    )
    entries = combined.groupBy("token").agg(
        *[F.max(name).alias(name) for name in combined.columns[1:]]
    )
    return WordTable(materialize(entries), "token")


def read_dictionary(spark: SparkSession, words_dir: str) -> WordTable:
    """Build the dictionary from a directory's ``sentiment_lexicon`` and ``sentiment_modifiers``."""
    return build_dictionary(
        read_table(spark, words_dir, "sentiment_lexicon"),
        read_table(spark, words_dir, "sentiment_modifiers"),
    )
