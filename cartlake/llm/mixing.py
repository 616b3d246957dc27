"""Weighted source mixing with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.llm.corpus import documents, prepare_documents
from cartlake.operators.skew import running_totals
from cartlake.workspace import materialize, release

WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with nulls last."""
    sources = prepare_documents(docs, "source").select("source").distinct()
    numbered = running_totals(
        sources, [], [F.col("source").asc_nulls_last()], number=F.lit(1)
    )
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        ((F.col("number") - 1) % len(cycle)).cast("int"),
    )
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that `share` of the total word count is split across sources by weight.

    Returns `doc_id`, `source`, `size` in words, `source_size`, the source's `target` in words, and `copies`.
    Every document gets one copy per full epoch of its source. The fractional epoch is filled with documents in
    seeded random order, so each source is within half a document of its target and the result is
    deterministic regardless of partitioning.

    A null source is treated like any other. Null text has no words, and documents without words get no copies.
    Sources without a positive weight get no copies, and multiple weights for a source are summed. See the
    package docstring for how irregular rows are handled.
    """
    n_words = F.regexp_count("text", F.lit(WORD)).cast("long")
    doc_sizes = materialize(
        prepare_documents(docs, "source").select(
            "doc_id", "source", n_words.alias("size")
        )
    )
    targets = water_fill(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        share,
        max_epochs,
    )

    with_sort_key = doc_sizes.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    cumulative_sizes = running_totals(
        with_sort_key, ["source"], ["draw", "doc_id"], queued=F.col("size")
    )
    release(doc_sizes)
    full_epochs = F.floor(F.try_divide("target", "source_size"))
    in_partial_epoch = F.col("queued") - F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = F.when(
        F.col("size") > 0, full_epochs + in_partial_epoch.cast("int")
    ).otherwise(0)
    return _join_on_source(cumulative_sizes, targets).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.cast("int").alias("copies"),
    )


def water_fill(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return each `source` and `source_size` with its `target`: its weight times a common level, limited by its cap.

    Each iteration clamps the sources that would exceed `max_epochs` and redistributes the excess to the others
    by weight. This is Newton's method on a piecewise linear function and converges in a few iterations.
    If the caps sum to less than the word budget, every weighted source is set to its cap.
    """
    if share < 0 or max_epochs < 1 or max_epochs != int(max_epochs):
        raise ValueError(
            "share must not be negative, and max_epochs must be a positive whole number."
        )
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_epochs)
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy("source")
        .agg(F.sum(weight).alias("weight"))
    )
    sources = materialize(
        _join_on_source(sources, valid_weights).fillna({"weight": 0.0})
    )

    level, n_clamped = 0.0, -1
    while True:
        is_clamped = weight * level >= cap
        state = sources.agg(
            F.count_if(is_clamped).alias("clamped"),
            (
                F.sum("source_size") * share
                - F.sum(F.when(is_clamped, cap).otherwise(0))
            ).alias("words"),
            F.sum(F.when(~is_clamped, weight)).alias("weight"),
        ).first()
        if state.clamped <= n_clamped or not state.weight:
            return sources.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = max(level, state.words / state.weight)
        n_clamped = state.clamped


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document according to `plan`, numbering copies from 1 in `epoch` (replacing any such column)."""
    copy_counts = plan.filter("copies > 0").select(
        "doc_id", F.col("copies").alias("epoch")
    )
    selected_docs = documents(docs).drop("epoch").join(copy_counts, "doc_id")
    return selected_docs.withColumn("epoch", F.explode(F.sequence(F.lit(1), "epoch")))


def _join_on_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    right = per_source.withColumnRenamed("source", "same_source")
    return rows.join(
        right, F.col("source").eqNullSafe(F.col("same_source")), "left"
    ).drop("same_source")
