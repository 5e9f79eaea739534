"""Prepare documents for training a language model, stage by stage.

Documents without any letter go, then all but one of each group of identical and of near-duplicate
documents, then documents that hold benchmark items. Last, the mix says how many words of each
remaining document to take. Every stage is written and read again before the next begins.

The first stage gives every row a key of its own, ``row_key``, and later ones decide and drop by that key. So rows
may share a ``doc_id`` or have none. A column of that name in the documents is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from specguard.llm.decontaminate import find_benchmark_items
from specguard.llm.exact_dedup import exact_duplicates
from specguard.llm.language import identify_languages, learn_languages
from specguard.llm.mixing import mix_sources
from specguard.llm.near_duplicates import near_duplicates
from specguard.llm.prefilter import maybe_in
from specguard.llm.storage import stored


ROW = "row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key per row; written once if they have none, so that it stays the same."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose row key isn't among the dropped ``id`` values, with all their columns.

    Only documents that a small map of the dropped keys can't rule out are shuffled to be compared.
    """
    keys = stored(dropped.select(F.col("id").alias(ROW)).distinct(), "dropped-rows")
    kept = maybe_in(docs, ROW, keys, present=False)
    return kept.union(maybe_in(docs, ROW, keys).join(keys, ROW, "left_anti").select(*docs.columns))


def all_but_one(docs: DataFrame, groups: DataFrame, stays: Callable[[Column], Column]) -> DataFrame:
    """Rows of each ``group`` except the one whose ``doc_id`` is what ``stays`` picks, the minimum or maximum."""
    members = stored(groups.join(docs.select(F.col(ROW).alias("id"), "doc_id"), "id"), "group-members")
    stay = members.groupBy("group").agg(stays(F.struct("doc_id", "id")).alias("best")).select("best.id")
    return members.join(stay, "id", "left_anti")


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a letter in their text, each with its ``language``; ``und`` where none could be learned."""
    whole = F.struct(*(c for c in docs.columns if c != "language")).alias("doc")
    found = identify_languages(docs.select(whole, "text"), learn_languages(docs), id_col="doc")
    readable = found.where("readable").select("id.*", "language")
    return readable.withColumn(ROW, F.monotonically_increasing_id())


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts, the one with the largest id."""
    docs = keyed(docs)
    groups = exact_duplicates(docs, id_col=ROW).where("group_size > 1").select("id", F.col("keep_id").alias("group"))
    return without(docs, all_but_one(docs, groups, F.max))


def keep_one_version(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    docs = keyed(docs)
    groups = near_duplicates(docs, id_col=ROW).select("id", F.col("component").alias("group"))
    return without(docs, all_but_one(docs, groups, F.min))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs, benchmark = keyed(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return without(docs, find_benchmark_items(docs, benchmark, id_col=ROW))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Words to take of each document so that the sources come to their target weights."""
    return mix_sources(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_languages),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_version),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
