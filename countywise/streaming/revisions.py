"""Streaming upsert of report revisions into the corrected daily totals table.

Every micro-batch is merged into the stored table. A revision that arrives after a later
one can't displace it, whatever the arrival order, and the stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from countywise.plans.revisions import merge_revisions, read_corrected_totals, start_corrected_totals
from countywise.streaming.changelog import COMPACT_EVERY


def revision_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def stream_revision_upsert(
    spark: SparkSession,
    source_dir: str,
    work_dir: str,
    schema: StructType,
    base: DataFrame,
    compact_every: int = COMPACT_EVERY,
    files_per_batch: int = 1,
) -> DataFrame:
    """Merge the revisions available now into the corrected totals table; restartable.

    The first call creates the table from the ``base`` daily totals; it is returned read back.
    """
    table_dir = f"{work_dir}/corrected"
    start_corrected_totals(table_dir, base)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_revisions(table_dir, batch, batch_id + 1, compact_every)  # batch 0 holds the base

    (
        revision_stream(spark, source_dir, schema, files_per_batch)
        .writeStream.option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return read_corrected_totals(spark, table_dir)
