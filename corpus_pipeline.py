"""From raw documents to packed training sequences: the stages in order, each on what the last one kept.

A stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  All but
the last return the columns of ``docs``; ``run`` writes each result as
Parquet and hands the next stage the stored table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diffract.llm.decontamination import benchmark_hits
from diffract.llm.jaccard_join import near_duplicates
from diffract.llm.packing import pack, tokenized_pieces
from diffract.llm.pii import redact
from diffract.llm.quality_rules import judge
from diffract.sources.sinks import fresh_folder, write_and_read


def keep_usual_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return docs.join(judge(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest id."""
    return docs.join(near_duplicates(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the benchmark."""
    found = benchmark_hits(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, tokenizer, end_id=1))


STAGES = [
    ("quality rules", keep_usual_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces with their token ids."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, tables_dir), f"{folder}/{number}")
    return docs
