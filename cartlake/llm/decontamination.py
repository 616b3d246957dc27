"""Detect benchmark contamination in training documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.phrase_index import build_index, document_lengths, search
from cartlake.llm.spans import covered_length, empty_spans
from cartlake.workspace import materialize, release


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index the documents and run `compute_contamination`. To check several benchmarks, persist the index instead."""
    index = materialize(build_index(docs))
    report = materialize(compute_contamination(index, benchmark, window, slop))
    release(index)
    return report


def compute_contamination(
    index: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Compute each indexed document's overlap with the benchmark items (`item_id`, `text`).

    A word counts as a hit if it falls within a match of `window` consecutive words of an item (or all
    words of a shorter item), allowing at most `slop` intervening words. Returns `doc_id`, `n_words`,
    the matched `spans`, `n_hit`, `item_ids` as a sorted string array, and `contaminated`.

    Null or wordless documents and items count as zero words. Item ids are deduplicated. An item with
    a null id still produces hits but is omitted from `item_ids`. An empty benchmark produces no hits.
    """
    matches_by_doc = search(index, benchmark, window, slop).groupBy("doc_id")
    hits = matches_by_doc.agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    report = (
        document_lengths(index)
        .join(hits, "doc_id", "left")
        .withColumn("spans", F.coalesce("spans", empty_spans()))
    )
    return report.select(
        "doc_id",
        "n_words",
        "spans",
        covered_length("spans").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (F.size("spans") > 0).alias("contaminated"),
    )
