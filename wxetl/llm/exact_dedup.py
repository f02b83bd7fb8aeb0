"""Exact deduplication that survives very large groups of copies.

Two texts are equal when they are identical after deleting ASCII white space. Copies are
combined in three steps, each comparing the full text and not only its digest:

1. every task merges the equal texts it has read before anything is shuffled,
2. the partial groups meet by digest and a salt, so one text that makes up a third of the
   corpus is spread over ``salts`` tasks,
3. the few winners of the salts are combined into the final group.

Results for odd rows: a null text counts as the empty text, and all empty texts form one
group. Rows that share a doc_id and a text are one document written twice and share its
fate. A null doc_id loses every tie. An empty table gives an empty result. Columns other
than the id and the text are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxetl.llm.selection import rows_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"

_MAX_ID = (1 << 63) - 1
# One number orders the rows of a group: longer texts first, then smaller ids. Being a
# number, and not a struct, it lets Spark aggregate by hash and not by sorting the texts.
_ID_SPAN = str(10**20)


def _seniority(text: Column, doc_id: Column) -> Column:
    length = F.char_length(text).cast("decimal(10,0)")
    tie = F.coalesce(F.lit(_MAX_ID).cast("decimal(20,0)") - doc_id.cast("decimal(20,0)") + 1, F.lit(0))
    return (length * F.lit(_ID_SPAN).cast("decimal(21,0)") + tie).cast("decimal(34,0)")


def _senior_id(seniority: Column) -> Column:
    tie = (seniority % F.lit(_ID_SPAN).cast("decimal(21,0)")).cast("decimal(20,0)")
    return F.when(tie > 0, (F.lit(_MAX_ID).cast("decimal(20,0)") + 1 - tie).cast("bigint"))


def copy_groups(docs: DataFrame, salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: text_sha256, text_chars, keep_id, group_size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.regexp_replace(text, WHITE_SPACE, "").alias("body"),
        _seniority(text, F.col("doc_id")).alias("seniority"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).withColumn("digest", F.xxhash64("body"))
    salted = rows.groupBy("digest", "salt", "body").agg(
        F.max("seniority").alias("seniority"), F.count(F.lit(1)).alias("members")
    )
    groups = salted.groupBy("digest", "body").agg(
        F.max("seniority").alias("seniority"), F.sum("members").alias("group_size")
    )
    return groups.select(
        F.sha2("body", 256).alias("text_sha256"),
        F.char_length("body").alias("text_chars"),
        _senior_id(F.col("seniority")).alias("keep_id"),
        "group_size",
    )


def mark_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Every document with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    body = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), WHITE_SPACE, "")
    keys = docs.select("doc_id", F.sha2(body, 256).alias("text_sha256"), F.char_length(body).alias("text_chars"))
    return keys.join(copy_groups(docs, salts), ["text_sha256", "text_chars"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents that stay, with all their columns."""
    return rows_of(docs, mark_copies(docs, salts).filter("kept"))
