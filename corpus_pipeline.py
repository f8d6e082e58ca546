"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Every stage except the last
preserves its input columns, regardless of their names. Null text is treated as empty and dropped in the first stage,
rows with a null id or source are retained, repeated rows count as duplicates, and empty input produces no
sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tarnhouse import build_session
from tarnhouse.llm.exact_duplicates import drop_exact_duplicates
from tarnhouse.llm.mixing import mix_documents
from tarnhouse.llm.near_duplicates import drop_near_duplicates
from tarnhouse.llm.quality import drop_low_quality
from tarnhouse.llm.queries import TRAINING_MIX, training_sequences
from tarnhouse.sources.dataset import load
from tarnhouse.storage.scratch import WorkingFolder, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the input."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, keeping the one with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the target source weights. Upsampled rows keep their original id."""
    return mix_documents(docs, TRAINING_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk a position in a training sequence."""
    return training_sequences(docs)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`, materializing results as Parquet between stages."""
    docs = load(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with WorkingFolder(spark, "pipeline") as scratch_dir:
        for name, stage in preprocessing_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir / name)
        # Packing materializes its own output, so the result remains valid after the scratch directory is deleted.
        return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the pieces of the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
