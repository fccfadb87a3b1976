"""Pipeline stages that turn raw documents into training sequences, with production settings.

Each stage takes the Spark session, the previous stage's output and the data directory containing
the ``labels`` table, and fits its model on its input documents. All stages except packing preserve
the input columns, regardless of their names, and return empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, zeroifnull

from reelscope.llm import quality, toxicity
from reelscope.llm.frames import unique_column_name
from reelscope.llm.near_duplicates import NearDuplicateDetector
from reelscope.llm.packing import pack_mixture
from reelscope.llm.secret_scan import SecretScanner, generate_labelled_samples
from reelscope.llm.tables import read_corpus_table, tokenizer_path
from reelscope.llm.tokenizer_file import TokenizerFile
from reelscope.llm.training import training_labels

PACKING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
EOS_TOKEN_ID = 1


def fit_quality(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Fit the quality model using positive labels only; other labels are ignored."""
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "quality")
    return quality.QualityModel.fit(docs, labels.filter("label = 1"))


def fit_toxicity(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the ``toxic`` training labels."""
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    return toxicity.ToxicityModel.fit(docs, labels)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows with a quality score of at least 0.5. Null text is scored as empty text."""
    score_col = unique_column_name(docs, "_score")
    scored_df = fit_quality(spark, docs, data_dir).score(docs, name=score_col)
    return scored_df.filter(col(score_col) >= quality.THRESHOLD).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.7. Null text is scored as empty text."""
    score_col = unique_column_name(docs, "_score")
    scored_df = fit_toxicity(spark, docs, data_dir).score(docs, name=score_col)
    return scored_df.filter(col(score_col) < toxicity.TOXICITY_THRESHOLD).drop(
        score_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity over 5-word shingles. Documents with no words are kept."""
    return NearDuplicateDetector().drop_from(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars``, if present, by the change in text length."""
    scanner = SecretScanner.fit(generate_labelled_samples(docs))
    if "n_chars" not in docs.columns:
        return scanner.redact(docs)
    text_length = zeroifnull(length("text"))
    redacted_df = scanner.redact(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack_sequences(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the segments of packed 2048-token sequences, each matching the corpus's source mix."""
    tokenizer = TokenizerFile(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_mixture(
        tokenizer.encode(docs.select("doc_id", "source", "text")),
        CONTEXT_LENGTH,
        EOS_TOKEN_ID,
    )
