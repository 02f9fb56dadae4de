"""From raw documents to packed training sequences, in stages that each keep their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from countywise.llm.common import plain_names, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents not predicted toxic. NULL and empty texts count as one empty sentence."""
    labels = queries.training_labels(queries.read(spark, sf_dir, "labels"))
    plain, own_columns = plain_names(docs)
    return toxicity.score_toxicity(plain, labels, keep=plain.columns).where("predicted = 0").select(*own_columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per text, ignoring the case of A-Z: the one with the largest id.

    NULL counts as an empty text. Of repeated rows one stays.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near-duplicates.

    Texts without words are near-duplicates of each other. Documents without an id stay.
    """
    groups = simhash.near_duplicates(docs, words=4, max_bits=4)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def mix_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that nine tenths of the expected tokens are of good quality.

    No document goes; NULL and empty texts have no tokens and stay once.
    """
    plain, own_columns = plain_names(docs)
    rates = queries.quality_rates(docs, queries.read(spark, sf_dir, "labels"))
    more = rates.where("copies > 1").groupBy(F.col("doc_id").alias("more_of")).agg(F.max("copies").alias("copies"))
    repeated = plain.join(more, plain["doc_id"] == more["more_of"], "left")
    times = F.explode(F.array_repeat(F.lit(0), F.coalesce("copies", F.lit(1)))).alias("time")
    return repeated.select(*plain.columns, times).select(*own_columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in sequences of 2048 tokens.

    A NULL or empty text is one token, the end of a document. Other columns are left behind.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_quality),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
