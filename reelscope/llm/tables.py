"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelscope.sources.tables import table_path

TOKENIZER_ENV_VAR = "TOKENIZER_DIR"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` using its stored schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
