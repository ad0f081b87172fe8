"""From raw documents to piece ids for training: clean, deduplicate, decontaminate, redact, encode.

Run with ``run(spark, tables_dir)``. Each stage reads what the one before wrote, so a lost executor
or a stopped job repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm import jobs
from viewpulse.llm.decontamination import benchmark_leaks
from viewpulse.llm.piece_codec import decode_pieces, encode_pieces
from viewpulse.llm.secret_layers import redact_secrets
from viewpulse.llm.simhash import near_duplicates
from viewpulse.llm.storage import drop_keys, stored

ROW = "_number_of_row"  # not a column of documents


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, as null and empty texts do. Copies share a verdict; rows
    without an id stay."""
    return drop_keys(docs, jobs.judged_documents(spark, docs, sf_dir).where("not kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, or any of several
    with that id. A row without an id stays only where its whole group has none."""
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("n"))
    # Stored, so that every later step sees the same number for a row.
    numbered = stored(docs.withColumn(ROW, order), "numbered")
    others = near_duplicates(numbered, key=ROW, words=4, distance=4).where(F.col(ROW) != F.col("component_id"))
    return drop_keys(numbered, others, ROW).drop(ROW)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows without an id stay."""
    return drop_keys(docs, benchmark_leaks(docs, jobs.table(spark, sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count characters anew. Null texts stay null."""
    hidden = redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each text, and whether they decode to it exactly. A null text is empty."""
    model = jobs.tokenizer_file("piece_bpe_32k.model")
    encoded = docs.select("doc_id", "lang", "source", "text", encode_pieces(F.col("text"), model).alias("ids"))
    exact = decode_pieces(F.col("ids"), model) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("decodes_exactly"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
