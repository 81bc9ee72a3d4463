"""Prepares a document corpus for language-model training.

Stages, in order: drop toxic documents, take out passages that repeat across
documents, keep one document of each group of near-duplicates, order the rest so
that sources come in their target mix, and encode it.  Each stage's result is
written as Parquet and read again by the next, so a lost executor or a restarted
job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, line_chunks, mixing, queries, simhash, toxicity
from starforge.llm.corpus import read_table
from starforge.session import scratch_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from the folder's labels."""
    score = toxicity.toxicity(F.col("text"), queries.toxicity_model(docs, folder))
    return docs.select(*COLUMNS).where(score < queries.TOXIC_FROM)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the chunks of lines that an earlier one has; ``n_chars`` follows the text."""
    cleaned = line_chunks.remove_repeated_chunks(docs.select(*COLUMNS))
    return cleaned.withColumn("n_chars", F.when(F.col("removed_chunks") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest id; rows without an id only stay if none has one."""
    keyed = docs.select(*COLUMNS, F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", F.xxhash64(*COLUMNS).alias("row")).alias("key"))
    first = simhash.near_duplicates(keyed, id_col="key").where("key = component_id").select("key").distinct()
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select(*COLUMNS)  # rows with one key are identical


def order_by_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with their ``slot`` in the mix; files may be read in any order, so the column holds it."""
    return mixing.mix(docs.select(*COLUMNS)).select(*COLUMNS, "slot")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document in the order of the mix, and whether decoding them gives the text back."""
    shared = bpe.load(spark, queries.tokenizer_path("byte_bpe_50k.json"))
    ordered = docs.select("slot", "doc_id", "source", "text").orderBy("slot", F.xxhash64("doc_id"))
    made = ordered.select("slot", "doc_id", "source", "text", bpe.round_trip(shared)(F.col("text")).alias("made")).select("*", "made.*")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return made.select("slot", "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("decodes_to_text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", order_by_target_mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
