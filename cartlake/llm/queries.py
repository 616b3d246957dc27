"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm import mixing, neighbours, toxicity
from cartlake.llm.corpus import load
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.line_dedup import line_dedup_report
from cartlake.llm.simhash import find_near_duplicate_groups
from cartlake.llm.spans import covered_length
from cartlake.llm.substring_dedup import remove_repeated_windows
from cartlake.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (5, 2, 1)
LABEL_FOLDS = 5
DEFAULT_TOXIC_SHARE = 0.05
VECTORS_PER_QUERY = 100


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result per document."""
    return remove_repeated_bytes(
        load(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        covered_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 4-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(
        load(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the labels of the 20% holdout set."""
    docs = load(spark, data_dir, "documents")
    scores = toxicity.score_documents(
        docs, train_toxicity_model(docs, load(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on the toxic labels outside the holdout set. Conflicting labels resolve to toxic; nulls are ignored.

    Non-toxic labels are used only to estimate the class prior, which falls back to DEFAULT_TOXIC_SHARE
    unless both classes are present.
    """
    train_labels = labels.filter(~_is_held_out() & F.col("toxic").isin(0, 1))
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = doc_labels.agg(F.avg("toxic")).first()[0]
    return toxicity.train(
        docs,
        doc_labels.filter("toxic = 1"),
        DEFAULT_TOXIC_SHARE if prior in (None, 0, 1) else prior,
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % LABEL_FOLDS == 0


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest embeddings for every 100th id, with the Euclidean distance as `score`."""
    embeddings = load(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % VECTORS_PER_QUERY == 0)
    results = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), queries, k=10
    )
    return results.withColumnRenamed("distance", "score")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and summarize the result per document."""
    return remove_repeated_windows(
        load(spark, data_dir, "documents"), window=35
    ).select(
        "doc_id",
        "n_words",
        covered_length("spans").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with the benchmark, counting matched words and benchmark items."""
    report = find_contamination(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=10,
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, and report the number removed per document."""
    return line_dedup_report(load(spark, data_dir, "documents"), min_similarity=0.8)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix, capped at three epochs."""
    plan = source_mix(load(spark, data_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def source_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    return mixing.plan_mix(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=3,
    )
