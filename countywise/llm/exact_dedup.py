"""Exact de-duplication of documents that stays even when one text fills much of the corpus.

Copies are combined three times, each time by comparing whole texts: inside every map task,
then per digest and salt, then over the salts' winners. A text with a billion copies thus
reaches its last group as at most ``salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countywise.llm.common import join_salted, lower_ascii, plain_names, stored


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal
    texts the one with the largest ``doc_id`` stays. Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``. Rows repeating a
    ``doc_id`` and its text all point to that id; ``drop_exact_duplicates`` keeps one of
    them. Two different texts with one SHA-256 would stop the job rather than be merged.
    """
    content = lower_ascii(F.col("text"))
    rows = docs.select("doc_id", content.alias("_content")).withColumn("text_sha256", F.sha2("_content", 256))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("_salt")
    by_salt = rows.groupBy("text_sha256", salt, "_content").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = by_salt.groupBy("text_sha256", "_content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    # a text that occurs once needs no lookup; the others meet their rows salt by salt
    repeated = (
        groups.where("group_size > 1")
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size"), F.count(F.lit(1)).alias("_texts"))
        .withColumn(
            "keep_id",
            F.when(F.col("_texts") == 1, F.col("keep_id")).otherwise(
                F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("text_sha256"))).cast("long")
            ),
        )
        .select("text_sha256", "keep_id", "group_size")
    )
    return join_salted(rows.select("doc_id", "text_sha256"), repeated, "text_sha256", "doc_id", salts).select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("keep_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """The rows of ``docs`` whose text stays, one per text, with all their columns.

    Of rows repeating both ``doc_id`` and text any one stays. Beside ``doc_id`` and ``text``, columns
    may have any name; they come through unchanged.
    """
    docs, own_columns = plain_names(docs)
    found = stored(exact_duplicates(docs, salts), "exact-duplicates").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_text"), "kept"
    )
    again = found.where("kept").groupBy("_id", "_text").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    rows = docs.withColumn("_sha256", F.sha2(lower_ascii(docs["text"]), 256))

    def rows_with(table: DataFrame, how: str) -> DataFrame:
        return rows.join(table, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_sha256") == F.col("_text")), how)

    gone = found.where("not kept").select("_id", "_text")
    if again.isEmpty():
        return rows_with(gone, "left_anti").select(*own_columns)
    once = rows_with(gone.union(again), "left_anti")
    return once.union(rows_with(again, "left_semi").dropDuplicates(["doc_id", "_sha256"])).select(*own_columns)
