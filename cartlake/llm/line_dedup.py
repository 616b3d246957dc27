"""Near-duplicate line removal across a corpus, using only built-in Spark functions.

Each line is tokenised into lower-cased words, including numbers and symbols; punctuation and whitespace are separators.
Two lines share an edge if their word-level edit similarity meets the threshold, and the first occurrence in each
connected component is retained. `line_sieve` prefilters lines that cannot have an edge. Edges among the remaining
lines are found in two stages, which together have no false negatives.

Stage 1 uses locality-sensitive hashing (LSH). Each distinct line gets a 128-bit SimHash of its word set, split into
two halves of four blocks. Lines are compared if they share a *bucket*, i.e. they match on two blocks of one half.
This clusters close variants without an all-pairs comparison, but is only guaranteed within a Hamming distance of five.
Lines containing a common passage are also compared with a few *representatives* of it, which finds looser clusters.

Stage 2 splits each line into more *segments* than its maximum edit distance. An edit changes at most one segment, so
a similar line of equal or shorter length contains one unchanged (a *hit*). These candidates are compared unless
stage 1 already grouped them, or their word bitmasks prove that one has more unmatched words than allowed edits.
Lines that share several consecutive segments are paired only on the first.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.masks import bitmask_aggregates, missing_count_lower_bound
from cartlake.llm.corpus import documents, prepare_documents
from cartlake.llm.line_sieve import prefilter_lines
from cartlake.operators.graph import connected_components
from cartlake.session import run_concurrently
from cartlake.sizing import limit_task_size
from cartlake.workspace import materialize, materialize_in_turn, release

WORD = "|".join(
    [
        r"\p{IsAlphabetic}+",
        r"-?\p{N}+(?:[.,]\p{N}+)?%?",
        r"[\p{S}&&[^|©®™]]+",  # treat table separators and copyright/trademark signs as punctuation
    ]
)
FINGERPRINT_HALVES = ("high", "low")
BLOCK_BITS = 16
# SimHash bit counts are summed in 4-bit and then 16-bit lanes of signed longs. These limits prevent overflow.
WORDS_PER_STEP, MAX_FEATURES = 7, 32_767
SMALL_BUCKET = 16
MAX_LEADERS = 8
LINES_PER_TILE = 256
CHUNK_WORDS = 500
# The segment search shuffles one row per word, so large corpora are processed in several passes to limit disk usage.
WORDS_PER_PASS, MAX_PASSES = 7_000_000, 10
# Approximate shuffle size ratios: a full pass to its segments alone, and a hit with its bitmasks to one n-gram.
PASSES_PER_SIFTING, RUNS_PER_HIT = 4, 10
# Number of most frequent n-grams to broadcast. This affects search performance, never the results.
MAX_COMMON_NGRAMS = 100_000
HITS_PER_TILE = 1024
MAX_BROADCAST_KEYS = 500_000
MASKS = [f"mask{index}" for index in range(8)]
MAX_RECURRING = 32
_LANES = 0x0001000100010001


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return every document with near-duplicate lines removed from `text`. Other columns are unchanged.

    Lines are split on line feeds, and the first occurrence by `doc_id`, then line number, is retained. Punctuation-only
    lines are compared by their trimmed text, and blank lines are always retained. A document that loses every line gets
    empty text, and null text stays null. See the package docstring for how irregular rows are handled.
    """
    return _remove_duplicate_lines(documents(docs), min_similarity).select("row.*")


def line_dedup_report(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Report the effect of `dedup_lines` per `doc_id`: the original `n_lines`, `n_removed` and the remaining `text`."""
    return _remove_duplicate_lines(prepare_documents(docs), min_similarity).select(
        "row.doc_id", "n_lines", "n_removed", "row.text"
    )


def _remove_duplicate_lines(rows: DataFrame, min_similarity: float) -> DataFrame:
    retained = find_retained_lines(rows, min_similarity).hint("shuffle_hash")
    joined = rows.select("doc_id", F.struct("*").alias("row")).join(
        retained, "doc_id", "left"
    )
    split = joined.select(
        "row",
        F.coalesce("kept", F.array()).alias("kept"),
        _split_lines(F.col("row.text")).alias("lines"),
    )
    n_lines = F.size("lines").cast("long")
    deduped_text = F.array_join(
        F.transform("kept", lambda line_number: F.get("lines", line_number)), "\n"
    )
    row = F.col("row").withField(
        "text",
        F.when(F.size("kept") < n_lines, deduped_text).otherwise(F.col("row.text")),
    )
    return split.select(
        row.alias("row"),
        n_lines.alias("n_lines"),
        (n_lines - F.size("kept")).alias("n_removed"),
    )


def find_retained_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Return each `doc_id` that retains at least one line, with the sorted line numbers in `kept`.

    Edit similarity is one minus the word-level edit distance divided by the longer line's word count.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    with limit_task_size(docs.sparkSession):
        distinct_lines = materialize_in_turn(
            _drop_exact_duplicates(prepare_documents(docs))
        )
    first_occurrences = materialize(distinct_lines.select("line"))

    # Skip lines that are too short to allow any edit.
    eligible = distinct_lines.filter(
        (F.col("n_words") > 0)
        & (_max_edit_distance(F.col("n_words") + 1, min_similarity) > 0)
    )
    eligible = eligible.withColumn("id", F.xxhash64("line"))
    prefiltered_ids = prefilter_lines(eligible, min_similarity)
    prefiltered = eligible.join(
        _broadcast_if_small(prefiltered_ids), "id", "left_semi"
    ).withColumn("widths", _ngram_widths(min_similarity))
    prefiltered = materialize_in_turn(prefiltered)
    n_words, n_eligible_words = (
        df.agg(F.sum("n_words")).first()[0] or 0 for df in (prefiltered, eligible)
    )
    release(distinct_lines, prefiltered_ids)
    passes = min(n_words // WORDS_PER_PASS + 1, MAX_PASSES)
    # The search can reuse the disk space freed by prefiltering, so it needs fewer passes.
    search_passes = min(passes * n_words // max(n_eligible_words, 1) + 1, passes)
    lines = prefiltered.drop("n_words")

    def build_lsh_buckets() -> tuple[DataFrame, DataFrame]:
        fingerprints = materialize_in_turn(_compute_fingerprints(prefiltered, ["line"]))
        return fingerprints, _find_bucket_members(fingerprints)

    def find_common_passages() -> tuple[DataFrame, DataFrame]:
        common = materialize_in_turn(_find_common_ngrams(lines, passes))
        return common, materialize_in_turn(
            _find_common_segments(lines, common, min_similarity, search_passes)
        )

    (fingerprints, lsh_members), (common, common_segments) = run_concurrently(
        docs.sparkSession, build_lsh_buckets, find_common_passages
    )
    passage_members = materialize_in_turn(
        _build_representative_buckets(
            common_segments, common, fingerprints, min_similarity
        )
    )
    all_members = lsh_members.unionByName(passage_members)
    encoded_lines = _encode_for_levenshtein(
        lines, all_members.select(F.xxhash64("line").alias("id")), passes
    )
    encoded_members = materialize_in_turn(
        all_members.join(encoded_lines.select("line", "spelling"), "line")
    )
    bucket_edges = _build_bucket_edges(encoded_members, min_similarity)
    roots = materialize(connected_components(bucket_edges).toDF("line", "root"))
    release(lsh_members, passage_members, encoded_lines, encoded_members, bucket_edges)

    segments = _select_required_segments(
        lines, common, common_segments, min_similarity, search_passes
    )
    candidates = _search_segments(
        lines, segments, common, roots, min_similarity, search_passes, n_words
    )
    cross_group_edges = _build_cross_group_edges(
        lines, candidates, roots, min_similarity, passes
    )
    release(prefiltered, fingerprints, common, common_segments, candidates)
    retained = first_occurrences.join(
        roots.union(connected_components(cross_group_edges)), "line", "left_anti"
    ).select("line.*")
    return retained.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("number")).alias("kept")
    )


def _materialize_in_passes(rows: DataFrame, key: str, passes: int) -> DataFrame:
    """Materialize a join that shuffles full texts, splitting large corpora into batches by a hash of the join `key`."""
    n_batches = passes // PASSES_PER_SIFTING + 1
    return materialize_in_turn(
        *(
            rows.filter(F.pmod(F.xxhash64(key), n_batches) == batch)
            for batch in range(n_batches)
        )
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast a small materialized key table to avoid shuffling the other side; otherwise hint a shuffle hash join."""
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS
        else keys.hint("shuffle_hash")
    )


def _tokenize_lines(corpus: DataFrame) -> DataFrame:
    """Return the word hashes (`symbols`), `n_words` and content hash (`wording`) per `doc_id` and line `number`."""
    lines = corpus.select(
        "doc_id",
        F.posexplode_outer(_split_lines(F.col("text"))).alias("number", "line"),
    )
    lines = lines.withColumn("symbols", _word_hashes(F.col("line")))
    trimmed = F.regexp_extract("line", r"(?Us)\S(?:.*\S)?", 0)
    content_hash = (
        F.when(F.size("symbols") > 0, F.xxhash64("symbols"))
        .when(trimmed != "", F.xxhash64(trimmed))
        .otherwise(F.xxhash64("doc_id", "number"))
    )
    return lines.withColumns(
        {"wording": content_hash, "n_words": F.size("symbols")}
    ).drop("line")


def _drop_exact_duplicates(corpus: DataFrame) -> DataFrame:
    """Keep the first `line` per content hash. Spark drops duplicates map-side, so frequent lines cause no shuffle skew."""
    occurrence = F.row_number().over(
        Window.partitionBy("wording", "n_words").orderBy("doc_id", "number")
    )
    first_occurrences = (
        _tokenize_lines(corpus).withColumn("copy", occurrence).filter("copy = 1")
    )
    return first_occurrences.select(
        F.struct("doc_id", "number").alias("line"), "n_words", "symbols"
    )


def compute_line_fingerprints(corpus: DataFrame) -> DataFrame:
    """Return `n_words`, the content hash (`wording`) and the SimHash (`high`, `low`) per `doc_id` and line `number`.

    Lines with more than MAX_FEATURES distinct words use only the words with the lowest hashes.
    """
    return _compute_fingerprints(
        _tokenize_lines(corpus), ["doc_id", "number", "wording", "n_words"]
    )


def _compute_fingerprints(lines: DataFrame, line: list[str]) -> DataFrame:
    """Compute the SimHash of each line's `symbols`, keyed by the columns listed in `line`."""
    lines = lines.withColumn("words", F.array_distinct("symbols"))
    lowest_hashes = F.slice(F.sort_array("words"), 1, MAX_FEATURES)
    lines = lines.withColumn(
        "words",
        F.when(F.size("words") > MAX_FEATURES, lowest_hashes).otherwise(F.col("words")),
    )

    # Aggregation costs far more than addition, so pre-sum the bits of several words in each row.
    batch_starts = F.sequence(
        F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(WORDS_PER_STEP)
    )
    batched = lines.select(
        *line,
        "words",
        F.size("words").alias("voters"),
        F.explode_outer(batch_starts).alias("step"),
    )
    words = [f"get(words, step + {offset})" for offset in range(WORDS_PER_STEP)]
    hash_exprs = {
        "high": [f"coalesce({word}, 0L)" for word in words],
        "low": [
            f"if(step + {offset} < voters, xxhash64({word}), 0L)"
            for offset, word in enumerate(words)
        ],
    }
    aliased_hashes = [
        f"{expr} AS {half}{offset}"
        for half, exprs in hash_exprs.items()
        for offset, expr in enumerate(exprs)
    ]
    nibbles = [
        " + ".join(
            f"({half}{offset} >> {shift} & {0x1111111111111111})"
            for offset in range(WORDS_PER_STEP)
        )
        + f" AS {half}_{shift}"
        for half in FINGERPRINT_HALVES
        for shift in range(4)
    ]
    bit_sums = [
        F.expr(
            f"sum({half}_{bit % 4} >> {bit - bit % 4} & {0xF * _LANES}) AS {half}_{bit}"
        )
        for half in FINGERPRINT_HALVES
        for bit in range(16)
    ]
    partial_counts = batched.selectExpr(*line, "voters", *aliased_hashes).selectExpr(
        *line, "voters", *nibbles
    )
    bit_counts = partial_counts.groupBy(*line, "voters").agg(*bit_sums)
    with_threshold = bit_counts.withColumn("bar", F.expr(f"(voters div 2) * {_LANES}"))
    return with_threshold.selectExpr(
        *line, *(f"{_majority_vote_sql(half)} AS {half}" for half in FINGERPRINT_HALVES)
    )


def _majority_vote_sql(half: str) -> str:
    """Build SQL that subtracts each lane's count from the threshold (`bar`). A borrow from the top bit marks a majority."""
    # The highest lane borrows from the sign, so its top bit is set rather than cleared by borrowing.
    guard_bits = 0x0000800080008000
    return " | ".join(
        f"((bar + {guard_bits} - {half}_{bit} ^ {guard_bits}) >> 15 & {_LANES}) << {bit}"
        for bit in range(16)
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _word_hashes(line: Column) -> Column:
    words = F.regexp_extract_all(F.lower(line), F.lit(WORD), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _lsh_buckets() -> Column:
    """Return a line's LSH bucket keys. Each packs two blocks of one half, prefixed by the index of that block pair."""
    blocks = [
        f"({{half}} >> {shift} & {(1 << BLOCK_BITS) - 1})"
        for shift in range(0, 64, BLOCK_BITS)
    ]
    pairs = [
        f"{left} << {BLOCK_BITS} | {right}" for left, right in combinations(blocks, 2)
    ]
    keys = [pair.format(half=half) for half in FINGERPRINT_HALVES for pair in pairs]
    return F.array(
        *(
            F.expr(f"{key} | {index << 2 * BLOCK_BITS}")
            for index, key in enumerate(keys)
        )
    )


def _find_bucket_members(fingerprints: DataFrame) -> DataFrame:
    """Materialize (`bucket`, `line`, `size`) rows for buckets with more than one line.

    Buckets with identical members are deduplicated.
    """
    entries = fingerprints.select(
        F.explode_outer(_lsh_buckets()).alias("bucket"), "line"
    )
    shared_buckets = materialize_in_turn(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = materialize_in_turn(
        entries.join(_broadcast_if_small(shared_buckets), "bucket")
    )

    signature = F.struct(F.min("line"), F.bit_xor(F.xxhash64("line"))).alias("content")
    distinct_buckets = (
        members.groupBy("bucket")
        .agg(signature)
        .groupBy("content")
        .agg(F.min("bucket").alias("bucket"))
    )
    result = materialize_in_turn(
        members.join(distinct_buckets.hint("shuffle_hash"), "bucket", "left_semi")
    )
    release(shared_buckets, members)
    return result


def _encode_for_levenshtein(
    lines: DataFrame, selected_ids: DataFrame, passes: int
) -> DataFrame:
    """Materialize the selected lines with a `spelling` column that encodes each word as one character for `levenshtein`."""
    code_points = F.transform(
        "symbols",
        lambda word_hash: F.lpad(
            F.hex(word_hash.bitwiseAND(0xFFFFF) + 0x10000), 8, "0"
        ),
    )
    encoded_text = F.decode(F.unhex(F.array_join(code_points, "")), "UTF-32")
    ids = materialize_in_turn(selected_ids.select("id").distinct())
    selected = (
        lines.join(_broadcast_if_small(ids), "id", "left_semi")
        .withColumn("spelling", encoded_text)
        .drop("widths")
    )
    encoded_lines = _materialize_in_passes(
        selected, "id", passes if ids.count() > MAX_BROADCAST_KEYS else 1
    )
    release(ids)
    return encoded_lines


def _build_bucket_edges(members: DataFrame, min_similarity: float) -> DataFrame:
    """Materialize edges (`line`, `other`) that give the same components as an all-pairs comparison within each bucket.

    A large bucket mostly contains variants of one line. Lines similar to a representative get an edge to it and
    are not compared with each other. By the triangle inequality, only borderline lines (role `fringe`) can be
    similar to any of them. Lines that match no representative are compared pairwise, in tiles.
    A bucket is rescanned with a new representative only while it remains large.
    """
    borderline_similarity = 1 - 2 * (1 - min_similarity) / min_similarity
    representative_edges = []
    borderline = []
    matched = []
    intermediates = []
    unmatched = [members.filter(F.col("size") <= SMALL_BUCKET)]
    remaining = members.filter(F.col("size") > SMALL_BUCKET)
    for iteration in range(1, MAX_LEADERS + 1):
        representative = F.min(
            F.struct(F.xxhash64("line", F.lit(iteration)), "line", "spelling")
        ).alias("leader")
        bucket_stats = remaining.groupBy("bucket").agg(
            representative, F.count("*").alias("left")
        )
        representatives = materialize_in_turn(
            bucket_stats.filter(F.col("left") > SMALL_BUCKET).drop("left")
        )
        intermediates.append(representatives)
        if representatives.isEmpty():
            break
        encoded_pair = F.col("spelling"), F.col("leader.spelling")
        role = (
            F.when(F.col("leader").isNull(), "unled")
            .when(_is_similar(*encoded_pair, min_similarity), "follower")
            .when(_is_similar(*encoded_pair, borderline_similarity), "fringe")
            .otherwise("apart")
        )
        classified = remaining.join(representatives, "bucket", "left").withColumns(
            {"role": role, "other": F.col("leader.line")}
        )
        intermediates.append(materialize_in_turn(classified.drop("leader")))
        classified = intermediates[-1].withColumn("pool", F.lit(iteration))
        representative_edges.append(
            classified.filter("role = 'follower'").select("line", "other")
        )
        matched.append(
            classified.filter("role = 'follower'").select(*members.columns, "pool")
        )
        borderline.append(
            classified.filter("role = 'fringe'").select(*members.columns, "pool")
        )
        unmatched.append(classified.filter("role = 'unled'").select(members.columns))
        remaining = classified.filter("role IN ('fringe', 'apart')").select(
            members.columns
        )

    all_unmatched = _union(remaining, *unmatched).withColumn("pool", F.lit(0))
    n_tiles = F.ceil(F.col("size") / LINES_PER_TILE)
    left = _union(all_unmatched, *borderline).withColumn(
        "tile", F.explode(F.sequence(F.lit(0).cast("long"), n_tiles - 1))
    )
    right = (
        _union(all_unmatched, *matched)
        .withColumn("tile", F.pmod(F.xxhash64("line"), n_tiles))
        .drop("size")
    )
    right = right.withColumnsRenamed({"line": "other", "spelling": "other_spelling"})
    pairs = left.join(right, ["bucket", "pool", "tile"]).filter(
        "pool > 0 OR line < other"
    )
    similar = pairs.filter(
        _is_similar(F.col("spelling"), F.col("other_spelling"), min_similarity)
    )
    edges = materialize_in_turn(
        _union(similar.select("line", "other"), *representative_edges).distinct()
    )
    release(*intermediates)
    return edges


def _search_segments(
    lines: DataFrame,
    segments: DataFrame,
    common: DataFrame,
    roots: DataFrame,
    similarity: float,
    passes: int,
    words: int,
) -> DataFrame:
    """Materialize the candidates: segments and hits that pair potentially similar lines from different groups.

    Small batches of hits are buffered across passes. Only the candidates are kept once the buffer is filtered.
    """
    profiles = materialize_in_turn(_build_line_profiles(lines, roots))
    ngrams = _extract_all_ngrams(lines, passes)
    pending_hits, candidate_batches = {}, []
    for pass_index in range(passes):
        pass_ngrams, pass_segments = (
            df.filter(F.col("turn") == pass_index).drop("turn")
            for df in (ngrams, segments)
        )
        pending_hits[pass_index] = materialize_in_turn(
            _segment_hits(pass_ngrams, pass_segments, common, similarity)
        )
        hits = _union(*pending_hits.values())
        if (
            pass_index == passes - 1
            or len(pending_hits) == PASSES_PER_SIFTING
            or hits.count() * RUNS_PER_HIT > words / passes
        ):
            pending_segments = segments.filter(F.col("turn").isin(*pending_hits)).drop(
                "turn", "is_common"
            )
            candidate_batches += _filter_candidates(
                pending_segments, hits, profiles, similarity
            )
            release(*pending_hits.values())
            pending_hits = {}
    candidates = materialize_in_turn(_union(*candidate_batches))
    release(profiles, *candidate_batches)
    return candidates


def _filter_candidates(
    segments: DataFrame, hits: DataFrame, profiles: DataFrame, similarity: float
) -> list[DataFrame]:
    """Materialize, as two tables, the segments and the hits with at least one match that passes the profile filters."""
    hit_keys = materialize_in_turn(hits.select("key").distinct())
    hit_segments = materialize_in_turn(
        _aggregate_by_line_and_key(
            segments.join(_broadcast_if_small(hit_keys), "key", "left_semi")
        )
    )
    combined = hit_segments.withColumn("is_segment", F.lit(True)).unionByName(
        hits.withColumn("is_segment", F.lit(False))
    )
    combined = materialize_in_turn(combined.join(profiles.hint("shuffle_hash"), "id"))
    candidate_segments = _join_across_groups(
        *_split_segments_and_hits(combined),
        _may_be_similar("", "other_", similarity),
        combined.columns,
    )
    candidate_keys = materialize_in_turn(candidate_segments.select("key").distinct())
    matching_hits = combined.filter("NOT is_segment").join(
        _broadcast_if_small(candidate_keys), "key", "left_semi"
    )
    candidate_hits = _join_across_groups(
        matching_hits,
        candidate_segments,
        _may_be_similar("other_", "", similarity),
        combined.columns,
    )
    release(hit_keys, hit_segments, combined, candidate_keys)
    return [candidate_segments, candidate_hits]


def _build_cross_group_edges(
    lines: DataFrame,
    candidates: DataFrame,
    roots: DataFrame,
    similarity: float,
    passes: int,
) -> DataFrame:
    """Materialize edges (`line`, `other`) between group roots, connecting all groups that contain similar lines.

    Short lines on hot keys are compared inside the join. Other pairs are deduplicated first, so each is compared once.
    """
    encoded_lines = _encode_for_levenshtein(lines, candidates, passes)
    hit_counts = candidates.filter("NOT is_segment").groupBy("key").count()
    hot_keys = materialize_in_turn(
        hit_counts.filter(F.col("count") > SMALL_BUCKET).select(
            "key", F.lit(True).alias("is_busy")
        )
    )
    flagged = candidates.join(_broadcast_if_small(hot_keys), "key", "left").fillna(
        {"is_busy": False}
    )
    compare_in_join = F.col("is_busy") & (F.col("n_words") <= CHUNK_WORDS)

    pairs = _segment_pairs(
        flagged.filter("is_segment").filter(~compare_in_join),
        candidates.filter("NOT is_segment"),
        similarity,
    )
    encoded_pairs = pairs.join(encoded_lines.hint("shuffle_hash"), "id").join(
        _add_other_prefix(encoded_lines).hint("shuffle_hash"), "other_id"
    )
    # Long lines saturate their bitmasks, so compare the word sets directly.
    has_enough_overlap = F.size(
        F.array_except("symbols", "other_symbols")
    ) <= _max_edit_distance(F.size("symbols"), similarity)
    similar = encoded_pairs.filter(
        has_enough_overlap
        & _is_similar(F.col("spelling"), F.col("other_spelling"), similarity)
    )
    pair_edges = similar.select("group", "other_group")

    hot_key_edges = _build_hot_key_edges(
        flagged.filter(compare_in_join),
        encoded_lines.select("id", "spelling"),
        similarity,
    )
    distinct_roots = (
        encoded_lines.join(roots, "line", "left")
        .select(F.coalesce("root", "line").alias("root"))
        .distinct()
    )
    group_roots = distinct_roots.withColumn("group", F.xxhash64("root"))
    root_edges = (
        _union(pair_edges, *hot_key_edges)
        .distinct()
        .join(group_roots, "group")
        .join(_add_other_prefix(group_roots), "other_group")
    )
    edges = materialize_in_turn(
        root_edges.select("root", "other_root").toDF("line", "other")
    )
    release(hot_keys, pairs, encoded_lines, *hot_key_edges)
    return edges


def _build_hot_key_edges(
    candidates: DataFrame, encoded_lines: DataFrame, similarity: float
) -> list[DataFrame]:
    """Materialize edges between groups that give the same components as comparing all candidate pairs per key.

    Each line is semi-joined to its key's largest group, stopping at the first similar member. Lines that match
    that group do not need to be compared with each other.
    """
    group_sizes = candidates.groupBy("key", "group").count()
    largest = group_sizes.groupBy("key").agg(
        F.max_by("group", F.struct("count", "group")).alias("largest")
    )
    rows = materialize_in_turn(
        candidates.join(largest, "key").join(encoded_lines.hint("shuffle_hash"), "id")
    )
    in_largest = rows.filter("group = largest")
    outside_largest = rows.filter("group != largest")
    is_longer = _may_be_similar("", "other_", similarity)
    is_shorter = _may_be_similar("other_", "", similarity)
    is_similar = _is_similar(F.col("spelling"), F.col("other_spelling"), similarity)

    edges_to_largest = _join_across_groups(
        outside_largest,
        in_largest,
        (is_longer | is_shorter) & is_similar,
        ["group", "largest"],
    )
    regrouped = outside_largest.join(
        edges_to_largest.withColumn("new_group", F.col("largest")),
        edges_to_largest.columns,
        "left",
    )
    regrouped = regrouped.withColumn("group", F.coalesce("new_group", "group"))
    remaining_edges = _join_across_groups(
        *_split_segments_and_hits(regrouped),
        is_longer & is_similar,
        ["group", "other_group"],
    )
    release(rows)
    return [edges_to_largest, remaining_edges]


def _build_line_profiles(lines: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each line's `id` with its word bitmasks and current `group`.

    Highly repetitive lines also get a bitmask of their frequent words (`recurring`) and their minimum count (`repeats`).
    """
    word_hash = F.explode_outer("symbols").alias("symbol")
    n_words = F.size("symbols").alias("n_words")
    masks = (
        lines.select("id", word_hash)
        .groupBy("id")
        .agg(*bitmask_aggregates(F.col("symbol"), MASKS))
    )
    words = lines.filter(
        2 * F.size(F.array_distinct("symbols")) <= F.size("symbols")
    ).select("id", n_words, word_hash)
    frequent = (
        words.groupBy(words.columns)
        .count()
        .filter(f"count > 1 AND count * {MAX_RECURRING} >= n_words")
    )
    recurring = frequent.groupBy("id").agg(
        *bitmask_aggregates(F.col("symbol"), ["recurring"]),
        F.min("count").alias("repeats"),
    )
    groups = roots.select(
        F.xxhash64("line").alias("id"), F.xxhash64("root").alias("group")
    )
    joined = masks.join(recurring.hint("shuffle_hash"), "id", "left").join(
        groups.hint("shuffle_hash"), "id", "left"
    )
    return joined.fillna(0, ["recurring", "repeats"]).withColumn(
        "group", F.coalesce("group", "id")
    )


def _passes_word_overlap_filter(
    line_prefix: str, other_prefix: str, max_missing: Column
) -> Column:
    """Return false if the prefixed profile columns prove the other line lacks more than `max_missing` of a line's words."""
    masks, other_masks = (
        [prefix + name for name in MASKS] for prefix in (line_prefix, other_prefix)
    )
    missing_repeats = F.expr(
        f"{line_prefix}repeats * bit_count({line_prefix}recurring & ~({' | '.join(other_masks)}))"
    )
    return (missing_count_lower_bound(masks, other_masks) <= max_missing) & (
        missing_repeats <= max_missing
    )


def _segment_width(words: Column, similarity: float) -> Column:
    """Return the largest segment width, in words, that gives a line more segments than allowed edits."""
    return F.greatest(
        (words / (_max_edit_distance(words, similarity) + 1)).cast("int"), F.lit(1)
    )


def _extract_ngrams(lines: DataFrame, step: Column, passes: int) -> DataFrame:
    """Extract n-grams of `width` words at stride `step`, with their hash (`key`), offset (`place`) and pass (`turn`).

    `before` holds the upper 32 bits of the key of the n-gram that ends where this one starts, if there is one.
    """
    offset, width = F.col("place"), F.col("width")
    offsets = F.sequence(F.lit(0), F.size("symbols") - width, step)
    ngrams = lines.filter(width <= F.size("symbols")).withColumn(
        "place", F.explode_outer(offsets)
    )
    pass_index = F.pmod(
        F.hash(F.get("symbols", offset), F.get("symbols", offset + width - 1)),
        F.lit(passes),
    )
    key = F.xxhash64(F.slice("symbols", offset + 1, width))
    previous_key = F.when(
        offset >= width,
        _upper_half(F.xxhash64(F.slice("symbols", offset + 1 - width, width))),
    )
    keyed = ngrams.withColumns(
        {
            "key": key,
            "before": previous_key,
            "n_words": F.size("symbols"),
            "turn": pass_index,
        }
    )
    return keyed.select("key", "before", "id", "n_words", "place", "turn")


def _upper_half(key: Column) -> Column:
    return F.shiftright(key, 32).cast("int")


def _extract_segments(lines: DataFrame, similarity: float, passes: int) -> DataFrame:
    eligible = lines.filter(_max_edit_distance(F.size("symbols"), similarity) > 0)
    return _extract_ngrams(
        eligible.withColumn("width", _segment_width(F.size("symbols"), similarity)),
        F.col("width"),
        passes,
    )


def _segment_count(words: Column, similarity: float) -> Column:
    return F.floor(words / _segment_width(words, similarity))


def _ngram_widths(similarity: float) -> Column:
    """Return the possible segment widths of a similar line of equal or greater length."""
    candidate_lengths = F.sequence(
        F.size("symbols"), (F.size("symbols") / similarity + 1e-6).cast("int")
    )
    return F.array_distinct(
        F.transform(candidate_lengths, lambda words: _segment_width(words, similarity))
    )


def _extract_all_ngrams(lines: DataFrame, passes: int) -> DataFrame:
    return _extract_ngrams(
        lines.withColumn("width", F.explode_outer("widths")), F.lit(1), passes
    )


def _find_common_ngrams(lines: DataFrame, passes: int) -> DataFrame:
    """Return the most frequent n-grams in a sample: `key`, count (`uses`) and up to two representative lines (`leaders`).

    One representative is chosen at random. The other is the shortest, so it has the least text outside the common passage.
    """
    ngrams = _extract_all_ngrams(
        lines.filter(F.pmod("id", F.lit(2 * passes)) == 0), passes
    )
    shortest_id = F.min_by("id", F.expr(f"bigint(n_words) << 32 | id & {0xFFFFFFFF}"))
    representatives = F.array_distinct(F.array(F.min("id"), shortest_id)).alias(
        "leaders"
    )
    counts = ngrams.groupBy("key").agg(F.count("*"), representatives)
    return (
        counts.toDF("key", "uses", "leaders")
        .filter("uses > 2")
        .orderBy(F.desc("uses"), "key")
        .limit(MAX_COMMON_NGRAMS)
    )


def _find_common_segments(
    lines: DataFrame, common: DataFrame, similarity: float, passes: int
) -> DataFrame:
    """Return segments that are common n-grams, flagging those required (`needed`) or just after a pruned one (`opens`).

    Any subset of a line's segments suffices if it outnumbers the allowed edits, so the most frequent are pruned.
    """
    n_words = F.col("n_words")
    n_prunable = (
        _segment_count(n_words, similarity)
        - _max_edit_distance(n_words, similarity)
        - 1
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("uses"), "place")
    )
    segments = _extract_segments(lines, similarity, passes).join(
        F.broadcast(common.drop("leaders")), "key"
    )
    pruned_end = F.when(
        ~F.col("needed"), F.col("place") + _segment_width(n_words, similarity)
    )
    follows_pruned = F.lag(pruned_end).over(
        Window.partitionBy("id").orderBy("place")
    ) == F.col("place")
    return (
        segments.withColumn("needed", frequency_rank > n_prunable)
        .withColumn("opens", follows_pruned)
        .drop("uses")
    )


def _select_required_segments(
    lines: DataFrame,
    common: DataFrame,
    common_segments: DataFrame,
    similarity: float,
    passes: int,
) -> DataFrame:
    """Return all unpruned segments with an `is_common` flag.

    `before` is zero unless the preceding segment is guaranteed to be included.
    """
    rare = _extract_segments(lines, similarity, passes).join(
        F.broadcast(common), "key", "left_anti"
    )
    possibly_pruned = common.select(
        _upper_half(F.col("key")).alias("before"), F.lit(True).alias("opens")
    ).distinct()
    rare = rare.join(F.broadcast(possibly_pruned), "before", "left").withColumn(
        "is_common", F.lit(False)
    )
    segments = rare.unionByName(
        common_segments.filter("needed")
        .drop("needed")
        .withColumn("is_common", F.lit(True))
    )
    previous_key = F.when(F.col("opens") | F.isnull("before"), 0).otherwise(
        F.col("before")
    )
    return segments.withColumn("before", previous_key).drop("opens")


def _build_representative_buckets(
    common_segments: DataFrame,
    common: DataFrame,
    fingerprints: DataFrame,
    similarity: float,
) -> DataFrame:
    """Build a two-line bucket for each line and each representative of at least two, and at least 25%, of its segments."""
    with_representatives = common_segments.join(F.broadcast(common), "key").select(
        "id", "n_words", F.explode("leaders").alias("leader")
    )
    shared_counts = (
        with_representatives.filter("id != leader")
        .groupBy(with_representatives.columns)
        .count()
    )
    pairs = shared_counts.filter(
        (F.col("count") > 1)
        & (4 * F.col("count") >= _segment_count(F.col("n_words"), similarity))
    )
    # Use negative keys to avoid collisions with the LSH buckets.
    bucket = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("id", "leader"), 1))
    members = pairs.select(
        bucket.alias("bucket"), F.explode(F.array("id", "leader")).alias("id")
    )
    line_ids = fingerprints.select("line", F.xxhash64("line").alias("id"))
    return members.join(line_ids.hint("shuffle_hash"), "id").select(
        "bucket", "line", F.lit(2).alias("size")
    )


def _segment_hits(
    runs: DataFrame, segments: DataFrame, common: DataFrame, similarity: float
) -> DataFrame:
    """Return the n-grams in `runs` that match another line's segment, within that key's length and offset bounds.

    An n-gram is skipped if all matching segments follow the same words as it does, since the lines already match earlier.
    Common n-grams use a broadcast join, because a shuffle would send every occurrence of a hot key to a single task.
    """

    def match_within_bounds(ngrams: DataFrame, bounds: DataFrame) -> DataFrame:
        hits = ngrams.join(bounds, "key").filter("id != lowest OR id != highest")
        in_bounds = hits.filter(
            "n_words BETWEEN shortest AND longest AND place BETWEEN start AND stop"
        )
        return _aggregate_by_line_and_key(
            in_bounds.filter("(before = always_before) IS NOT TRUE").select(
                runs.columns
            )
        )

    common_bounds = F.broadcast(
        _aggregate_segment_bounds(segments.filter("is_common"), similarity)
    )
    rare_bounds = _aggregate_segment_bounds(
        segments.filter("NOT is_common").repartition("key"), similarity
    ).hint("shuffle_hash")
    rare_ngrams = runs.join(F.broadcast(common), "key", "left_anti")
    return match_within_bounds(rare_ngrams, rare_bounds).union(
        match_within_bounds(runs, common_bounds)
    )


def _aggregate_segment_bounds(segments: DataFrame, similarity: float) -> DataFrame:
    """Return each segment key's range of line ids, and the ranges of line lengths and offsets it can match."""
    n_words, offset = F.col("n_words"), F.col("place")
    max_edits = _max_edit_distance(n_words, similarity)
    return segments.groupBy("key").agg(
        F.min("id").alias("lowest"),
        F.max("id").alias("highest"),
        F.when(
            F.min("before") == F.max("before"), F.nullif(F.min("before"), F.lit(0))
        ).alias("always_before"),
        F.min(n_words - max_edits).alias("shortest"),
        F.max(n_words).alias("longest"),
        F.min(offset - max_edits).alias("start"),
        F.max(offset + max_edits).alias("stop"),
    )


def _aggregate_by_line_and_key(runs: DataFrame) -> DataFrame:
    """Return one row per line and key with its `earliest` and `latest` offset, so repeats cause no join fan-out."""
    by_line = runs.groupBy(runs.drop("place").columns)
    return by_line.agg(F.min("place").alias("earliest"), F.max("place").alias("latest"))


def _plan_skew_tiles(rows: DataFrame) -> DataFrame:
    """Return each skewed key's dominant group (`crowd`), if any, and the tile counts for that group and for the rest."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    has_dominant_group = F.max("count") > SMALL_BUCKET
    dominant_size = F.when(has_dominant_group, F.max("count")).otherwise(0)

    def count_tiles(size: Column) -> Column:
        return F.least(F.ceil(size / HITS_PER_TILE), F.lit(parallelism)).cast("int")

    tile_plan = (
        rows.groupBy("key", "group")
        .count()
        .groupBy("key")
        .agg(
            F.when(has_dominant_group, F.max_by("group", "count")).alias("crowd"),
            count_tiles(dominant_size).alias("crowd_tiles"),
            count_tiles(F.sum("count") - dominant_size).alias("tiles"),
        )
    )
    return tile_plan.filter("crowd_tiles > 0 OR tiles > 1")


def _join_across_groups(
    left: DataFrame, right: DataFrame, condition: Column, columns: list[str]
) -> DataFrame:
    """Join rows from different groups on `key` and `condition`, and materialize the distinct values of `columns`.

    Right-side columns are prefixed with `other_`. If none are selected, a left semi join stops at the first match.
    Skewed keys are salted into tiles. Negative tiles hold the dominant group, which is never joined to itself.
    """
    tile_plan = materialize_in_turn(_plan_skew_tiles(right))
    hinted_plan = _broadcast_if_small(tile_plan)
    left, right = (
        df.join(hinted_plan, "key", "left").fillna({"crowd_tiles": 0, "tiles": 1})
        for df in (left, right)
    )
    in_dominant_group = F.col("group") == F.col("crowd")
    right_tile = (
        F.when(in_dominant_group, -1 - F.pmod("id", "crowd_tiles"))
        .otherwise(F.pmod("id", "tiles"))
        .cast("int")
    )
    first_tile = F.when(in_dominant_group, 0).otherwise(-F.col("crowd_tiles"))
    left_tile = F.explode_outer(F.sequence(first_tile, F.col("tiles") - 1))
    left, right = left.filter(first_tile < F.col("tiles")).withColumn(
        "tile", left_tile
    ), right.withColumn("tile", right_tile)

    base_condition = F.expr(
        "key = other_key AND tile = other_tile AND group != other_group"
    )
    how = "left_semi" if set(columns) <= set(left.columns) else "inner"
    joined = left.join(
        _add_other_prefix(right).hint("shuffle_hash"), base_condition & condition, how
    )
    result = materialize_in_turn(joined.select(columns).distinct())
    release(tile_plan)
    return result


def _may_be_similar(segment: str, hit: str, similarity: float) -> Column:
    """Check whether the prefixed columns pair a segment with a hit in a potentially similar line of equal or shorter length.

    A segment can shift only as far as the edits before and after it allow, and each word missing from either line
    costs one edit. Lines that also share the preceding segment are paired on that segment instead.
    """

    def column_diff(segment_col: str, hit_col: str) -> Column:
        return F.col(segment + segment_col) - F.col(hit + hit_col)

    max_edits = _max_edit_distance(F.col(f"{segment}n_words"), similarity)
    length_diff = column_diff("n_words", "n_words")
    return (
        F.expr(f"{segment}is_segment AND NOT {hit}is_segment")
        & length_diff.between(0, max_edits)
        & ((length_diff > 0) | F.expr(f"{segment}id < {hit}id"))
        & F.expr(f"{segment}before = 0 OR NOT {segment}before <=> {hit}before")
        & (-2 * column_diff("latest", "earliest") <= max_edits - length_diff)
        & (2 * column_diff("earliest", "latest") <= max_edits + length_diff)
        & _passes_word_overlap_filter(segment, hit, max_edits)
        & _passes_word_overlap_filter(hit, segment, max_edits - length_diff)
    )


def _segment_pairs(
    segments: DataFrame, hits: DataFrame, similarity: float
) -> DataFrame:
    """Materialize candidate pairs (`id`, `other_id`) of potentially similar lines from different groups."""
    return _join_across_groups(
        segments,
        hits,
        _may_be_similar("", "other_", similarity),
        ["id", "group", "other_id", "other_group"],
    )


def _split_segments_and_hits(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.filter("is_segment"), rows.filter("NOT is_segment")


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _union(rows: DataFrame, *others: DataFrame) -> DataFrame:
    return rows.union(_union(*others)) if others else rows


def _max_edit_distance(words: Column, similarity: float) -> Column:
    return F.floor(words * (1 - similarity) + 1e-9).cast("int")


def _is_similar(one: Column, other: Column, similarity: float) -> Column:
    """Check whether two encoded lines meet the edit similarity threshold.

    Exact Levenshtein distance takes quadratic time, so two cheaper checks run first: an upper bound from summing
    per-chunk distances, and a search with a low edit threshold, whose cost is proportional to that threshold.
    """

    def add_chunk_distance(acc: Column, start: Column) -> Column:
        return acc + F.levenshtein(
            F.substring(one, start, CHUNK_WORDS), F.substring(other, start, CHUNK_WORDS)
        )

    max_length = F.greatest(F.length(one), F.length(other))
    max_edits = _max_edit_distance(max_length, similarity)
    upper_bound = F.aggregate(
        F.sequence(F.lit(1), max_length, F.lit(CHUNK_WORDS)),
        F.lit(0),
        add_chunk_distance,
    )
    is_clearly_similar = (max_length > 4 * CHUNK_WORDS) & (upper_bound <= max_edits)
    fast_distance, full_distance = (
        F.call_function("levenshtein", one, other, limit)
        for limit in (F.shiftright(max_edits, 2), max_edits)
    )
    return is_clearly_similar | (fast_distance >= 0) | (full_distance >= 0)
