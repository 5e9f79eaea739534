"""Reports over whole tables: each applies one operator with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specguard.llm.decontaminate import find_benchmark_items
from specguard.llm.exact_dedup import exact_duplicates
from specguard.llm.language import identify_languages, learn_languages
from specguard.llm.lexical_search import search
from specguard.llm.licences import scan_licences
from specguard.llm.mixing import mix_sources
from specguard.llm.near_duplicates import near_duplicates
from specguard.llm.pages import extract_main_text, train_trees
from specguard.llm.phrases import collocations
from specguard.llm.repeats import repeated_units
from specguard.llm.signature_join import signature_duplicates
from specguard.llm.substrings import remove_repeats
from specguard.llm.tokens import count_tokens


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of its group of identical texts, dropped documents included."""
    found = exact_duplicates(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the standard mix of sources takes of each document, repeats counted."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their ids, never serves to learn languages."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from those that aren't held out."""
    docs = read(spark, data_dir, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out())))
    return found.select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of each document: where phrases that name one stand, and all labels found."""
    found = scan_licences(read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def token_report(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of each document, and whether they exceed a model's context."""
    counted = count_tokens(read(spark, data_dir, "documents"))
    return counted.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark, also with other numbers, names or units."""
    found = find_benchmark_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sentences to remove because an earlier document, or an earlier place, already has them."""
    found = repeated_units(read(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "first_id": "first_doc_id"})


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page and its length in characters."""
    texts = extract_main_text(read(spark, data_dir, "pages"), train_trees(spark), kept=("url",))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate documents that each document belongs to."""
    found = near_duplicates(read(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-byte strings that an earlier document already has."""
    found = remove_repeats(read(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest fixed phrases of each language."""
    return collocations(read(spark, data_dir, "documents"))


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    found = search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})


def signature_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies that each document belongs to, and whether it is the one that stays."""
    found = signature_duplicates(read(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "component": "component_id"})
