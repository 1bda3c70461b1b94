"""Turn raw documents into token ids for training, in stages.

Each stage takes the documents that the one before it kept.  Stages are written to the shared folder named by
``spark.checkpoint.dir``, so a failure costs one stage and every stage can be inspected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aistrail.config import scratch_path
from aistrail.llm import contamination, language, lines, near_duplicates, pieces
from aistrail.llm.text import documents, small_batches, tokenizer_file


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    small_batches(spark)
    return language.keep_identified(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that another document keeps; null and empty texts stay as they are."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of all that have no words left."""
    return near_duplicates.keep_one_of_each(near_duplicates.keep_one_without_words(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table; null and empty texts hold none."""
    return contamination.remove_contaminated(docs, contamination.benchmark(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, the bytes each piece came from, and the text they decode to.

    A null or empty text has the begin and end marks alone.
    """
    return pieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, "pipeline-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
