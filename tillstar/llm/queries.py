"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.decontaminate import contamination
from tillstar.llm.fill_in_middle import fill_in_middle, restored
from tillstar.llm.near_duplicates import near_duplicates
from tillstar.llm.page_text import page_texts
from tillstar.llm.perspectives import perspectives
from tillstar.llm.pieces import encode_and_decode, read_model
from tillstar.llm.quality import score_quality
from tillstar.llm.repeats import repeated_windows
from tillstar.llm.secret_scan import BASE_RULES, find_secrets
from tillstar.llm.toxicity import learn_grammar, score_toxicity
from tillstar.llm.warc import read_archives, write_archives
from tillstar.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text they decode to, as digests."""
    encoded = table(spark, folder, "documents").select(
        "doc_id", encode_and_decode("text", read_model()).alias("pieces")).select("doc_id", "pieces.*")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of earlier documents."""
    found = repeated_windows(table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.encode("text", "utf-8").alias("content"),
        F.lit(0).cast("long").alias("salt"), F.lit(0).alias("carried")))
    return found.select(F.col("id").alias("doc_id"), "n_bytes",
                        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    path = fresh_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much."""
    found = contamination(table(spark, folder, "documents").select("doc_id", "text"),
                          table(spark, folder, "benchmark"))
    return found.select("carried.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document and the one to keep."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether
    it lies within its language's usual range."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def is_held_out(doc_id: str) -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels that aren't held out."""
    documents = table(spark, folder, "documents")
    grammar = learn_grammar(documents, table(spark, folder, "labels").where(~is_held_out("doc_id")))
    return documents.select("doc_id", is_held_out("doc_id").alias("held_out"),
                            score_toxicity("text", grammar).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def speaker_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as each of its speakers would have led it."""
    return perspectives(table(spark, folder, "conversations"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens: the numbers of the
    base kinds, a digest of their spans, and the spans of all kinds."""
    found = table(spark, folder, "documents").select("doc_id", find_secrets("text").alias("found"))
    base = [r.kind for r in BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("found", lambda s: s["kind"].isin(*kinds))

    def listed(spans: str | Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
                        listed("found").alias("spans"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is reordered to learn filling in its middle, with
    digests of the reordered text and of the text rebuilt from it."""
    found = table(spark, folder, "documents").select("doc_id", fill_in_middle("text", "doc_id").alias("cut")).select("doc_id", "cut.*")
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
