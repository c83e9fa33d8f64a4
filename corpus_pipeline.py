"""The corpus pipeline: from raw documents to token-id shards.

Each stage takes (spark, docs, folder of tables) and returns the documents that
the next one gets; the last lists the tokens it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amaka.llm import decontamination, mixing, simhash, tokens, toxicity
from amaka.llm.common import lookup_side, labelled_sample, table
from amaka.session import materialize, run_folder


#: Documents that are toxic with at least this probability are rejected.
TOXIC = 0.3


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are probably toxic, judged by the labels table."""
    model = toxicity.fit(labelled_sample(docs, table(spark, folder, "labels"), "toxic", toxicity.SAMPLE))
    return without(docs, toxicity.score_texts(docs, model).filter(F.col("score") >= TOXIC))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``rejected``.

    Rows that share an id stay or go together; rows without an id stay.
    """
    return docs.join(lookup_side(materialize(rejected.select("doc_id").distinct())), "doc_id", "left_anti")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each near-duplicate group."""
    return without(docs, simhash.near_duplicates(docs, width=3, radius=2).filter("doc_id <> component_id"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold items of the benchmark table."""
    return without(docs, decontamination.leaks(docs, table(spark, folder, "benchmark")))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and sample documents so that sources reach their target weights."""
    mixed = mixing.mix(docs).filter("repeats > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), "repeats"))).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token-id shards and list each record's place and checksum."""
    return tokens.token_table(docs, run_folder(spark, "token-shards"), tokens.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to the written result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
