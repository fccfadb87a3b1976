"""Build the lexicon, modifier and stop-word tables from input files and English defaults."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    split,
    struct,
    trim,
)

from reelscope.operators.small import create_small_frame
from reelscope.sentiment.scoring import BOOSTER_INCREMENT
from reelscope.sources.formats import publish
from reelscope.sources.schemas import TABLES
from reelscope.sources.tables import table_path
from reelscope.sources.versions import exists

# English intensifiers, dampeners, negators and idiom valences from the published scoring method.
# Contractions with "n't" are handled by a separate negation rule.
INTENSIFIERS = """
    absolutely amazingly awfully completely considerably decidedly deeply effing enormously entirely
    especially exceptionally extremely fabulously flippin flipping frickin fricking friggin frigging
    fucking fully greatly hella highly hugely incredibly intensely majorly more most particularly
    purely quite really remarkably so substantially thoroughly totally tremendously uber
    unbelievably unusually utterly very
""".split()
DAMPENERS = """
    almost barely hardly kind-of kinda kindof less little marginally occasionally partly scarcely
    slightly somewhat sort-of sorta sortof
""".split()
NEGATORS = """
    aint arent cannot cant couldnt darent despite didnt doesnt dont hadnt hasnt havent isnt mightnt
    mustnt neednt neither never none nope nor not nothing nowhere oughtnt rarely seldom shant
    shouldnt uh-uh uhuh wasnt werent without wont wouldnt
""".split()
IDIOMS = {
    "bad ass": 1.5,
    "cut the mustard": 2.0,
    "hand to mouth": -2.0,
    "kiss of death": -1.5,
    "the bomb": 3.0,
    "the shit": 3.0,
    "yeah right": -2.0,
}


def _read_token_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated lines with the trimmed first field as ``token``; skip empty tokens."""
    fields = split("value", "\t")
    line_position = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ]
    lines = spark.read.text(path).select(
        trim(fields[0]).alias("token"),
        get(fields, 1).alias("rest"),
        struct(*line_position).alias("line"),
    )
    return lines.filter(col("token") != "")


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-separated tokens and valences, keeping the last entry for duplicate tokens."""
    valence = max_by(coalesce("rest", lit("missing")).cast("double"), "line")
    return _read_token_lines(spark, path).groupBy("token").agg(valence.alias("valence"))


def read_stop_word_file(spark: SparkSession, path: str) -> DataFrame:
    """Read one word per line, with no special handling of quotes, comments or null markers."""
    return _read_token_lines(spark, path).select(col("token").alias("word")).distinct()


def load_word_lists(
    spark: SparkSession,
    lexicon_path: str,
    words_dir: str,
    stop_words_path: str | None = None,
) -> None:
    """Overwrite the lexicon table in ``words_dir``, and the stop-word table if a file is given.

    Tables that are still missing are created with English defaults: the modifiers above and
    Spark's stop words.
    """
    publish(
        read_lexicon_file(spark, lexicon_path),
        table_path(words_dir, "sentiment_lexicon"),
    )
    if stop_words_path:
        publish(
            read_stop_word_file(spark, stop_words_path),
            table_path(words_dir, "stop_words"),
        )
    modifiers = [
        *[(word, "booster", BOOSTER_INCREMENT) for word in INTENSIFIERS],
        *[(word, "booster", -BOOSTER_INCREMENT) for word in DAMPENERS],
        *[(word, "negator", 0.0) for word in NEGATORS],
        *[(phrase, "idiom", valence) for phrase, valence in IDIOMS.items()],
    ]
    stop_words = zip(sorted(set(StopWordsRemover.loadDefaultStopWords("english"))))
    for name, rows in {
        "sentiment_modifiers": modifiers,
        "stop_words": stop_words,
    }.items():
        if not exists(spark, table_path(words_dir, name)):
            publish(
                create_small_frame(spark, rows, TABLES[name]),
                table_path(words_dir, name),
            )
