"""Intermediate results that later steps reread instead of recomputing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from countywise.settings import fresh_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    Cuts the lineage: later jobs reread the files, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
