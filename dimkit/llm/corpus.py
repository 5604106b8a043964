"""Reading a corpus folder, which holds ``documents.parquet`` and ``labels.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimkit.sources.storage import size_in_bytes

# Spark reads anything smaller than this in a single task, which would leave most cores idle on a small corpus.
_MIN_SPLIT_BYTES = 4 << 20


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``source`` and any additional columns."""
    path = f"{corpus_dir}/documents.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    return (
        docs.repartition(parallelism, "doc_id")
        if size_in_bytes(spark, path) < parallelism * _MIN_SPLIT_BYTES
        else docs
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``doc_id`` and ``toxic`` (0 or 1) for the labelled subset of documents."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet")
