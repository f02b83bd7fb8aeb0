"""The corpus operators applied to a folder of Parquet tables (``documents``, ``pages``,
``labels``), each over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxetl.llm import (
    exact_dedup,
    host_trust,
    language,
    mixing,
    near_dedup,
    packing,
    quality_model,
    quality_rules,
    suffix_dedup,
    warc,
    word_dedup,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents with nearly the same word pairs that each one belongs to."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), width=2)


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return suffix_dedup.remove_repeated_bytes(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    tested = language.held_out(3, 1)
    model = language.train_language_model(docs.filter(~tested))
    return language.identify(docs, model).select("doc_id", tested.alias("held_out"), "lang_pred", "score")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text, and how many share it."""
    return exact_dedup.mark_copies(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.judge(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes each document."""
    return mixing.mix(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack(_table(spark, folder, "documents"))


def earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 13-word passages of earlier documents."""
    return word_dedup.remove_earlier_passages(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The learnt quality of each document; a fifth of the labels is held out."""
    docs, cut = _table(spark, folder, "documents"), 0.3
    tested = language.held_out(5, 0)
    known = docs.filter(~tested)
    trusted = _table(spark, folder, "labels").filter((F.col("quality") == 1) & ~tested).select("doc_id")
    model = quality_model.train_quality_model(known, trusted)
    scores = quality_model.score_quality(docs, model)
    return scores.select(
        "doc_id", tested.alias("held_out"), "score", F.when(F.col("score") >= cut, 1).otherwise(0).alias("predicted")
    )


def archive_derivatives(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    return warc.derivatives(warc.page_responses(_table(spark, folder, "pages")))


# Rules of thumb for a general corpus: commercial sites count, but English pages below
# example.com come in from its main host only, and some languages of .net are left out.
URL_RULES = [
    host_trust.Rule("allow", "com/"),
    host_trust.Rule("block", "example.com/en/"),
    host_trust.Rule("allow", "www.example.com/en/"),
    host_trust.Rule("block", "net/es/"),
    host_trust.Rule("block", "net/fr/"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules or by the standing of its host."""
    return host_trust.judge_urls(_table(spark, folder, "pages"), URL_RULES)
