"""The text operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countywise.llm import class_lm, exact_dedup, line_dedup, mixing, packing, pii, sharding, simhash, topk, toxicity, warc
from countywise.settings import fresh_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(key: Column, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its id written as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of documents: 4-word shingles, links of at most 4 differing bits."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), words=4, max_bits=4)
    return found.select("doc_id", "fingerprint", "component_id")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays, ignoring the case of A-Z."""
    return exact_dedup.exact_duplicates(read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"
    )


def training_labels(labels: DataFrame) -> DataFrame:
    """Toxicity labels outside the held-out fold."""
    return labels.where(fold(F.col("doc_id"), 4) != 2).select("doc_id", "toxic")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside one fold."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, training_labels(read(spark, data_dir, "labels")))
    return scored.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), "score", "predicted", "offending")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of at least 20 characters found in 3 or more documents, dropped from all but one."""
    kept = line_dedup.drop_repeated_lines(read(spark, data_dir, "documents"), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    basic = ["email", "ip", "card", "phone"]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[of(kind) for kind in basic],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(basic))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all vectors for every fiftieth one."""
    return topk.top_k(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model learned outside one fold."""
    held = (fold(F.col("doc_id"), 7) == 2).alias("held_out")
    return class_lm.score_texts(read(spark, data_dir, "documents").select("doc_id", "text", held))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to compressed archives and read back."""
    archives = warc.write_pages(read(spark, data_dir, "pages"))
    return warc.read_pages(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_rates(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that make nine tenths of the expected tokens come from good documents."""
    domain = F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain")
    return mixing.mix_to_targets(docs, labels.select("doc_id", domain), {"good": 0.9, "poor": 0.1})


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to see each document so that good and poor ones reach their weights."""
    return quality_rates(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sixteen shards of near-equal size, with a new slot map."""
    found = sharding.assign_shards(read(spark, data_dir, "documents"), fresh_dir(spark, "slot-map"), shards=16)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return found.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "virtual_slot", "map_version")
