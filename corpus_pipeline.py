"""Prepares a corpus for language-model training, one stage after the other.

Each stage takes the documents that the one before it kept and returns those that it keeps,
with the same columns; the last adds the tokens of each text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_pair, decontamination, line_dedup, quality_rules, simhash
from kestrel.llm.common import free_shuffles, staged, vocabulary_file
from kestrel.session import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the labelled ones among them."""
    return quality_rules.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that nearly repeat an earlier one."""
    return line_dedup.drop_matching_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints are linked by two differing bits or fewer."""
    return simhash.keep_first(docs, size=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return decontamination.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def add_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and the text decoded from them."""
    return byte_pair.encoded(docs, vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", add_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
        free_shuffles(spark)
    return docs
