"""The corpus operators applied to the tables of a folder.

Each function reads whole tables and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, exact_dedup, language, line_chunks, mixing, personal_data, scoring, simhash, sketches, token_counts, toxicity, vector_codes
from starforge.llm.corpus import is_held_out, read_table, text_or_empty
from starforge.llm.neighbours import with_next_text
from starforge.operators.joins import bounded_broadcast

#: Scores from which a document counts as toxic.
TOXIC_FROM = 0.3
#: Tokens that fit a training sequence.
TOKEN_LIMIT = 4096


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def score_against_target(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles those labelled good rather than the corpus as a whole."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1").select("doc_id").distinct().withColumn("in_target", F.lit(True))
    marked = docs.join(bounded_broadcast(good), "doc_id", "left")  # spares a shuffle of all texts while the labels are few
    return scoring.score(marked)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learnt from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = spark.sparkContext.broadcast(language.fit(docs.where(~is_held_out())))
    found = docs.select("doc_id", is_held_out().alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.is_typical")


def toxicity_model(docs: DataFrame, folder: str):
    """Toxicity model of ``docs``, learnt from the labels that aren't held out, shared with the workers."""
    labels = read_table(docs.sparkSession, folder, "labels").where(~is_held_out())
    return docs.sparkSession.sparkContext.broadcast(toxicity.fit(docs, labels))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", is_held_out().alias("held_out"), toxicity.toxicity(F.col("text"), toxicity_model(docs, folder)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in a mix of sources weighted by the square root of their sizes."""
    return mixing.mix(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("text")


def sketch_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch of each document, compared with the next document's and with that of an edited copy.

    The edited copy ends in the beginning of the next document instead of its own last third.
    """
    pairs = with_next_text(read_table(spark, folder, "documents"))
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.select("doc_id", "text", "next_text", n.cast("long").alias("n_chars"), edited.alias("edited"))
    sketched = pairs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketches.sketch(F.col("text")).alias("fingerprint"),
        sketches.sketch(F.col("edited")).alias("edited_fingerprint"),
        sketches.sketch(F.col("next_text")).alias("next_fingerprint"),
    )
    return sketched.select(
        *sketched.columns[:-1],
        sketches.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        sketches.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without the passages of lines that an earlier document has too."""
    return line_chunks.remove_repeated_chunks(read_table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and how many of its characters fit a training sequence."""
    counter = token_counts.load(spark, tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", text_or_empty().alias("text"))
    measured = token_counts.token_budget(F.col("text"), counter, TOKEN_LIMIT)
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), measured.alias("m"))
    return counted.select("doc_id", "n_bytes", "m.n_tokens", (F.col("m.n_tokens") > TOKEN_LIMIT).alias("over_limit"), "m.fitting_chars")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the component of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the text they decode to, as digests."""
    return encoded_digests(read_table(spark, folder, "documents"))


def encoded_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode ``docs``; digests of the ids (joined by commas) and of the decoded text."""
    shared = bpe.load(docs.sparkSession, tokenizer_path("byte_bpe_50k.json"))
    made = docs.select("doc_id", bpe.round_trip(shared)(F.col("text")).alias("made")).select("doc_id", "made.*")
    return made.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which one of each stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: how many certain spans of each kind, their digest, and all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Code of each embedding, and how much of it the code loses."""
    found = vector_codes.encode_vectors(read_table(spark, folder, "embeddings"))
    return found.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
