"""From raw documents to packed training sequences.

Low-quality and toxic documents are filtered out before deduplication, so none of them is kept as
the representative of a near-duplicate cluster. The remaining documents have their secrets
redacted, and are then tokenised and packed.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from reelscope.llm import stages
from reelscope.llm.tables import read_corpus_table
from reelscope.session import build_session, resolve_run_dir

STAGES = [
    ("quality", stages.drop_low_quality),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed output.

    Each stage writes Parquet to a subdirectory named after it, which the next stage reads.
    ``output_dir`` must be a new directory; it defaults to one under the shared directory.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{run_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
