"""Build a training mix from raw documents in five stages, each consuming the previous stage's output.

The stages handle edge-case rows as documented in `cartlake.llm` and pass extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.corpus import documents, load
from cartlake.llm.decontamination import find_contamination
from cartlake.llm.line_dedup import dedup_lines
from cartlake.llm.mixing import apply_mix
from cartlake.llm.queries import source_mix, train_toxicity_model
from cartlake.llm.simhash import find_near_duplicate_groups
from cartlake.workspace import materialize_in_turn, release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on the `sf_dir` labels. Keep all if none is confirmed toxic."""
    model = train_toxicity_model(docs, load(spark, sf_dir, "labels"))
    return documents(docs).filter(model.column(F.col("text")) < 0.5)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of near-duplicate lines and recompute `n_chars`. Emptied documents are kept."""
    deduped_df = dedup_lines(docs, min_similarity=0.8)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per SimHash group (Hamming distance <= 4). Null and empty texts form one group."""
    groups_df = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return documents(docs).join(
        groups_df.filter("doc_id != component_id"), "doc_id", "left_anti"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the `sf_dir` benchmark. Documents with no words are kept."""
    report_df = find_contamination(docs, load(spark, sf_dir, "benchmark"), window=10)
    return documents(docs).join(report_df.filter("contaminated"), "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights, returning one row per copy, numbered by `epoch`."""
    return apply_mix(docs, source_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    scratch_tables = []
    for _, stage in STAGES:
        docs = materialize_in_turn(stage(spark, docs, sf_dir))
        release(*scratch_tables)
        scratch_tables = [docs]
    return docs
