"""Prepare a training corpus from stored documents, stage by stage.

Each stage reads all documents its predecessor kept: quality rules drop poor texts, SimHash
leaves one document of each near-duplicate group, decontamination drops documents that hold
benchmark questions, mixing puts the rest in an order that follows the sources' target weights,
and the last stage writes that order as token files.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import decontaminate, mixing, quality_rules, simhash, token_files
from trendlake.sources.lake import new_workspace, read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality_rules.keep_good(docs, language="lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each SimHash group."""
    return simhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no question of the stored benchmark."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in an order that follows the sources' target weights."""
    return mixing.in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, written as ORC in the order of the stored ``docs``.

    Parquet part files carry the number of the part they were written from, and rows keep their
    place within a file, so part number, file name and row index give the mixed order.
    """
    path = new_workspace(spark, "corpus-tokens")
    file = F.col("_metadata.file_name")
    place = [F.regexp_extract(file, r"part-(\d+)", 1).cast("int"), file, F.col("_metadata.row_index")]
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer, order=place)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the stored documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_workspace(spark, "corpus-" + re.sub(r"\W+", "-", name))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
