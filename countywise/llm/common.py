"""Helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countywise.sources.checkpoints import stored

__all__ = ["LOWER_BYTES", "join_salted", "lower_ascii", "plain_names", "stored", "unused_name"]

#: Maps A-Z to a-z and leaves every other byte, so UTF-8 text keeps its length.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def join_salted(rows: DataFrame, table: DataFrame, key: str, spread_by: str, salts: int = 32) -> DataFrame:
    """Left-join ``rows`` to a small ``table`` with one row per ``key``, safe for hot keys.

    The rows of a key are dealt over ``salts`` parts by a hash of ``spread_by``, and every
    row of ``table`` goes to each part.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int")
    copies = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return rows.withColumn("_salt", part).join(copies, [key, "_salt"], "left").drop("_salt")


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted`` with as many underscores before it as it takes to differ from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted


def plain_names(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns beside ``doc_id`` and ``text`` under numbers, and the columns that undo it.

    Whatever a caller's columns are called, they then clash with none that an operator adds.
    """
    names = {c: c if c in ("doc_id", "text") else f"_{i}" for i, c in enumerate(docs.columns)}
    numbered = docs.select(*[docs[f"`{c}`"].alias(n) for c, n in names.items()])
    return numbered, [F.col(n).alias(c) for c, n in names.items()]
