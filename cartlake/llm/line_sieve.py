"""N-gram count filter that excludes lines with no possible near-duplicate before any pairwise comparison.

A line has a word n-gram at every offset, including partial n-grams at both ends. An edit changes only the n-grams
that cover it, and a similar line contains all the others. A line with too many unique n-grams therefore has no
similar line. Hash collisions make an n-gram look shared, which can cause false positives but never false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.session import session_settings
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize_in_turn, release

MAX_NGRAM_WORDS = 8
RUNS_PER_BUCKET = 50_000
# N-grams take twice the disk space of the stored lines, so large corpora are shuffled in two passes.
RUNS_PER_PASS, MAX_PASSES = 7_000_000, 2
# Sample one in SAMPLE_STEP n-grams. Those sampled more than HOT_SAMPLES times would overload their bucket.
SAMPLE_STEP, HOT_SAMPLES = 512, 16
_GROUPS_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def prefilter_lines(lines: DataFrame, similarity: float) -> DataFrame:
    """Materialize the ids of the lines (`id`, `n_words`, `symbols`) that may meet `similarity` with another line.

    A substitution or deletion changes `width` n-grams of a line. An insertion changes one fewer, which outweighs
    the extra edits allowed by the longer line. The bound therefore depends only on the line's own length.
    """
    spark = lines.sparkSession
    width = _ngram_width(similarity)
    ngrams_per_line = F.col("n_words") + (width - 1)
    n_lines, n_ngrams = lines.agg(
        F.count("*"), F.coalesce(F.sum(ngrams_per_line), F.lit(0))
    ).first()
    buckets = n_ngrams // RUNS_PER_BUCKET + 1
    tag_bits = n_lines.bit_length() + 8
    passes = min(n_ngrams // RUNS_PER_PASS + 1, MAX_PASSES)
    tagged = lines.withColumn("tag", F.col("id").bitwiseAND((1 << tag_bits) - 1))
    hot_ngrams = materialize_in_turn(_find_hot_ngrams(tagged, width))
    bucketed = _bucket_ngrams(tagged, hot_ngrams, width, buckets, tag_bits)
    batches = (
        bucketed.filter(F.col("bucket") % passes == pass_index)
        for pass_index in range(passes)
    )
    with limit_task_size(spark, n_ngrams / passes / 2), session_settings(
        spark, {_GROUPS_IN_MEMORY: str(buckets + 1)}
    ):
        partial_counts = materialize_in_turn(
            *(_count_shared_ngrams(batch, tag_bits) for batch in batches)
        )
    shared_counts = (
        partial_counts.repartition("tag")
        .groupBy("tag")
        .agg(F.sum("shared").alias("shared"))
    )
    max_unique = F.floor(F.col("n_words") * (width * (1 - similarity)) + 1e-6)
    candidates = tagged.join(shared_counts.hint("shuffle_hash"), "tag").filter(
        ngrams_per_line - F.col("shared") <= max_unique
    )
    result = materialize_in_turn(candidates.select("id"))
    release(hot_ngrams, partial_counts)
    return result


def _ngram_width(similarity: float) -> int:
    """Return the largest n-gram width at which the allowed edits still leave some of a line's n-grams unchanged."""
    return max(
        width
        for width in range(1, MAX_NGRAM_WORDS + 1)
        if width == 1 or width <= (width + 1) * similarity + 1e-9
    )


def _extract_ngrams(lines: DataFrame, width: int, end_offsets: Column) -> DataFrame:
    words = (F.get("symbols", F.col("end") - lag) for lag in range(width))
    return lines.select(
        "tag", "symbols", F.explode_outer(end_offsets).alias("end")
    ).withColumn("key", F.xxhash64(*words))


def _find_hot_ngrams(lines: DataFrame, width: int) -> DataFrame:
    last = F.size("symbols") + (width - 2)
    start = F.pmod("id", F.lit(SAMPLE_STEP)).cast("int")
    sample = _extract_ngrams(
        lines.filter(start <= last), width, F.sequence(start, last, F.lit(SAMPLE_STEP))
    )
    return (
        sample.groupBy("key")
        .count()
        .filter(F.col("count") > HOT_SAMPLES)
        .select("key", F.lit(True).alias("is_hot"))
    )


def _bucket_ngrams(
    lines: DataFrame, hot: DataFrame, width: int, buckets: int, tag_bits: int
) -> DataFrame:
    """Return each n-gram's `bucket` and `entry`, a long with its hash in the high bits and its line's tag in the low bits.

    Hot n-grams are known to be shared, so they get a hash of zero and are spread across all buckets to avoid skew.
    """
    end_offsets = F.sequence(F.lit(0), F.size("symbols") + (width - 2))
    ngrams = _extract_ngrams(lines, width, end_offsets).join(
        F.broadcast(hot), "key", "left"
    )
    bucket_key = F.when(F.col("is_hot"), F.xxhash64("tag", "end")).otherwise(
        F.col("key")
    )
    entry = F.expr(f"coalesce(if(is_hot, 0L, key << {tag_bits}) | tag, 0L)")
    return ngrams.select(
        F.pmod(bucket_key, F.lit(buckets)).alias("bucket"), entry.alias("entry")
    )


def _count_shared_ngrams(bucketed: DataFrame, tag_bits: int) -> DataFrame:
    """Count, per line `tag`, the n-grams that occur more than once overall (`shared`).

    One row per n-gram would multiply the shuffle size, so entries are collected into one array per bucket and
    sorted to make equal n-grams adjacent.
    """
    bucket_arrays = bucketed.groupBy("bucket").agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )
    entries = bucket_arrays.select(
        "entries", F.posexplode_outer("entries").alias("at", "entry")
    )
    is_shared = " OR ".join(
        f"(entry ^ {other}) >> {tag_bits} = 0"
        for other in ("0L", "get(entries, at - 1)", "get(entries, at + 1)")
    )
    tag = F.col("entry").bitwiseAND((1 << tag_bits) - 1).alias("tag")
    return entries.filter(is_shared).groupBy(tag).agg(F.count("*").alias("shared"))
