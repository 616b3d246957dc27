"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle search for similar pairs.

Two fingerprints within Hamming distance `d` are both within `ceil(d / 2)` of some third value. Each fingerprint
therefore emits all variants within that radius, and a shuffle groups equal variants. Fingerprints are deduplicated
first, which caps the records per key at the number of variants per fingerprint and avoids hot keys.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlake.llm.arrays import (
    GOLDEN_RATIO,
    duplicate_run_mask,
    records,
    run_start_indices,
    run_start_mask,
    sort_order,
)
from cartlake.llm.corpus import encode_text, iter_text_batches, prepare_documents
from cartlake.llm.exchange import (
    block_schema,
    bucket_count,
    repartition_by_bucket,
    pack,
    unpack,
)
from cartlake.operators.graph import connected_components
from cartlake.workspace import materialize, materialize_in_turn, release

SHINGLE_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
VARIANTS_PER_BATCH = 1 << 21
# `key` is the variant times an odd constant, an invertible hash that distributes keys evenly.
# `flip` is the index of the bit-flip mask that produced the variant.
VARIANT_DTYPE = np.dtype([("key", np.uint64), ("flip", np.uint16)])
_KEY_MULTIPLIER_INVERSE = pow(GOLDEN_RATIO, -1, 1 << 64)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, passes: int = 4
) -> DataFrame:
    """Return each `doc_id` with its `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. Texts that are null or
    have no words get fingerprint zero, and so form one group. Malformed rows are handled as described in the
    package docstring.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = link_similar_fingerprints(unique_fingerprints, max_distance, passes)
    roots = connected_components(edges.distinct()).toDF("fingerprint", "root")

    nodes = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nodes = materialize(nodes)
    release(unique_fingerprints, edges)
    min_ids = (
        nodes.groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
        .hint("rebalance")
    )
    return fingerprints.join(nodes.join(min_ids, "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each `doc_id` with its SimHash `fingerprint` as a signed 64-bit integer.

    Text is split on ASCII whitespace after lowercasing A-Z. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text shorter than `shingle_words` forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive.")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_text_batches(batches):
            fingerprints = np.array(
                [_compute_fingerprint(text, shingle_words) for text in texts], np.int64
            )
            yield pa.record_batch({"doc_id": doc_ids, "fingerprint": fingerprints})

    return encode_text(prepare_documents(docs)).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, passes: int = 4
) -> DataFrame:
    """Return a scratch table of edges (`one`, `other`) connecting fingerprints within `max_distance` bits.

    `fingerprints` must be unique on `fingerprint`. Fingerprints that share a variant are linked to the one
    closest to it rather than pairwise, which gives the same connected components. A fingerprint has 2,081
    variants at a distance of 3 or 4, so the shuffle is split into `passes` passes to limit disk usage.
    """
    if not 0 <= max_distance <= 6 or passes < 1:
        raise ValueError("max_distance must be 0 to 6, and passes positive.")
    flips = _bit_flip_masks(math.ceil(max_distance / 2))
    buckets = bucket_count(
        fingerprints.sparkSession,
        2 * fingerprints.count() * len(flips) / passes,
        VARIANT_DTYPE,
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        -(-buckets // passes), "fingerprint"
    )

    def find_edges(part: int) -> DataFrame:
        emit = partial(
            _emit_variants, flips=flips, part=part, passes=passes, buckets=buckets
        )
        variants = repartition_by_bucket(
            repartitioned.mapInArrow(emit, block_schema(VARIANT_DTYPE)), buckets
        )
        collisions = variants.mapInArrow(
            partial(_find_collisions, flips=flips), "one long, other long"
        )
        return collisions.filter(
            F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
        )

    return materialize_in_turn(*map(find_edges, range(passes)))


def _bit_flip_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set, in order of increasing Hamming weight."""
    bit_sets = (
        bits for count in range(radius + 1) for bits in combinations(range(64), count)
    )
    return np.array([sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64)


def _emit_variants(
    batches: Iterable[pa.RecordBatch],
    flips: np.ndarray,
    part: int,
    passes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    step = VARIANTS_PER_BATCH // len(flips)
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        for start in range(0, len(fingerprints), step):
            keys = (
                fingerprints[start : start + step, None] ^ flips
            ).ravel() * GOLDEN_RATIO
            selected = np.flatnonzero((keys >> 48) * passes >> 16 == part)
            keys = keys[selected]
            yield pack(
                records(VARIANT_DTYPE, keys, selected % len(flips)), keys >> 24, buckets
            )


def _find_collisions(
    batches: Iterable[pa.RecordBatch], flips: np.ndarray
) -> Iterator[pa.RecordBatch]:
    variants = unpack(batches, VARIANT_DTYPE)
    order = sort_order(variants["key"])
    collisions = variants.take(
        order[duplicate_run_mask(run_start_mask(variants["key"][order]))]
    )
    fingerprints = (
        collisions["key"] * _KEY_MULTIPLIER_INVERSE ^ flips[collisions["flip"]]
    )
    order = sort_order(
        collisions["key"], np.bitwise_count(flips[collisions["flip"]]), fingerprints
    )
    fingerprints = fingerprints[order].view(np.int64)
    is_hub = run_start_mask(collisions["key"][order])
    pairs = pa.table(
        {
            "one": fingerprints[run_start_indices(is_hub)][~is_hub],
            "other": fingerprints[~is_hub],
        }
    )
    yield from pairs.group_by(pairs.column_names, use_threads=False).aggregate(
        []
    ).to_batches()
