"""Corpus jobs over stored tables: each takes (spark, tables_dir) and returns one row per document
or finding. Texts are always read whole, and all documents take part."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.functions.broadcast import broadcast_if_small
from viewpulse.llm.decontamination import benchmark_leaks
from viewpulse.llm.fill_in_middle import fill_in_middle, restored_text
from viewpulse.llm.language_id import fit_language_model, predict_language
from viewpulse.llm.license_digests import find_licenses, known_licenses
from viewpulse.llm.piece_codec import decode_pieces, encode_pieces
from viewpulse.llm.quality_rules import fit_ratio, quality_rules
from viewpulse.llm.ranked_search import ranked_search
from viewpulse.llm.repeated_spans import without_repeats
from viewpulse.llm.secret_layers import find_secrets
from viewpulse.llm.simhash import near_duplicates
from viewpulse.llm.site_quality import classify_quality, fit_evidence
from viewpulse.llm.token_counts import token_count
from viewpulse.llm.token_files import file_index, read_ids, text_encoder, write_token_files
from viewpulse.session import shared_dir, work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash groups of the documents: 4-word shingles, links at 4 differing bits or fewer."""
    groups = near_duplicates(table(spark, tables_dir, "documents"), words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the fifth of them held out."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length and digests of each document's piece ids, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = table(spark, tables_dir, "documents").select("doc_id", encode_pieces(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_pieces(F.col("ids"), model).alias("decoded"))
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether it exceeds a context of 2048 tokens."""
    text = F.col("text")
    counted = table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), token_count(text, tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def listed(spans: Column) -> Column:
    """Spans written as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of those written openly, and all spans, with
    those that appear only after decoding."""
    found = table(spark, tables_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    plain = F.col("found.plain")
    place = lambda s: F.struct(s.start.alias("start"), F.array_position(F.lit(["assign", "access", "hex", "oversize"]), s.kind).alias("order"), s.end.alias("end"), s.kind.alias("kind"))
    return found.select(
        "doc_id",
        *[count_of(plain, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(plain), 256).alias("base_sha256"),
        listed(F.array_sort(F.transform(F.concat(plain, F.col("found.decoded")), place))).alias("spans"))


def with_trust(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``trusted``: whether they are labelled as good. The labelled keys are broadcast
    only when few; otherwise texts are shuffled to them."""
    good = table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    return documents.select("doc_id", "text").join(broadcast_if_small(good), "doc_id", "left")


def judged_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Counts and verdict of each of ``documents``, compared with those among them that are labelled as
    good. Null and empty texts fail; repeated rows are judged each."""
    return quality_rules(documents, fit_ratio(with_trust(spark, documents, tables_dir), F.col("trusted")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged_documents(spark, table(spark, tables_dir, "documents"), tables_dir)


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, as it stands or asked again with other values."""
    return benchmark_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents consist of or state in a line of their own."""
    documents = table(spark, tables_dir, "documents")
    return find_licenses(documents, known_licenses(documents))


def site_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by its words and its site: the source is the host, and its pages in
    one language are a path, as in the addresses of crawled pages. Learns from all labelled documents;
    those of low quality and toxic ones are bad."""
    shared_dir(spark)
    documents = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    model = fit_evidence(documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id"))
    return classify_quality(documents, model, host="source", path="lang")


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur more than once."""
    left = without_repeats(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, each with an end token, to files, and read them back: the
    place, length and checksum of every document's ids."""
    folder = work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, text_encoder(tokenizer_file("word_bpe_49k.json"), end=2))
    return read_ids(file_index(spark, folder)).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def fill_in_middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, and digests of the example and of the
    text restored from it."""
    made = table(spark, tables_dir, "documents").select("doc_id", fill_in_middle(F.col("text"), F.col("doc_id")).alias("example")).select("doc_id", "example.*")
    restored = restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
