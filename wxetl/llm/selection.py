"""Taking rows of a table by their doc_id, whatever other columns the table has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids``; a null id matches a null id."""
    chosen = ids.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["chosen_id"]), "left_semi")


def repeat_rows(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Every row of ``docs`` as often as ``copies`` (doc_id, copies) says for its doc_id."""
    often = copies.groupBy(F.col("doc_id").alias("copied_id")).agg(F.max("copies").alias("times")).filter("times > 0")
    joined = docs.join(often, docs["doc_id"].eqNullSafe(often["copied_id"]))
    rows = joined.select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), often["times"])).alias("copy number"))
    return rows.drop("copy number")
