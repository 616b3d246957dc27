"""Approximate nearest neighbour search with 1-bit quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred, randomly rotated and quantized to its sign bits. Together with two scalars, the bits give
an unbiased estimate of its inner product with a query, plus an error bound. Exact distances are computed only
for vectors that the bound cannot prune, so there is no rerank count to tune.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.llm.arrays import run_start_indices, run_start_mask
from cartlake.llm.corpus import deduplicate_by_id
from cartlake.llm.query_blocks import run_queries_in_blocks
from cartlake.workspace import materialize

CODES_SCHEMA = (
    "vec_id long, bits binary, radius double, alignment double, embedding array<double>"
)
NEIGHBOURS_SCHEMA = "query_id long, vec_id long, distance double"
QUERY_BLOCK_BYTES = 32 << 20
ELEMENTS_PER_BATCH = 1 << 20
ROWS_PER_BATCH = 4096
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Quantizer:
    """A centroid and a random `rotation` that pads the vector dimension to a multiple of 64."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def random(cls, centre: np.ndarray, seed: int) -> "Quantizer":
        """Create a quantizer with a uniformly sampled rotation."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (-(-len(centre) // 64) * 64, len(centre))
        )
        q, r = np.linalg.qr(gaussian)
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centred, normalized and rotated vectors, and their distances from the centroid."""
        radii = np.linalg.norm(vectors - self.centre, axis=1)
        return (vectors - self.centre) / np.where(radii > 0, radii, 1)[
            :, None
        ] @ self.rotation, radii

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed sign bits, radii and alignments (cosines between the exact and quantized directions)."""
        directions, radii = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.where(alignments > 0, alignments, 1),
        )


@dataclass(frozen=True)
class BitIndex:
    """A quantizer and its materialized `codes`, stored with the original vectors for reranking."""

    quantizer: Quantizer
    codes: DataFrame


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop embeddings that are null, empty, all zero or have null or non-finite values, and deduplicate by `vec_id`."""
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    return deduplicate_by_id(valid_vectors, "vec_id", F.col("embedding"))


def build_index(df: DataFrame, seed: int = 0) -> BitIndex:
    """Quantize all valid vectors, centred on their mean. Only vectors of the most common dimension are indexed."""
    vectors = filter_valid_vectors(df)
    mode_row = (
        vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .first()
    )
    vectors = vectors.filter(
        F.size("embedding") == (mode_row.length if mode_row else 1)
    )
    means = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.avg("col"))
        .collect()
    )
    # Round to float32 to remove differences caused by summation order, so reruns produce the same codes.
    centre = np.nan_to_num(
        np.array([mean for _, mean in sorted(means)] or [0.0]).astype(np.float32)
    )
    quantizer = Quantizer.random(centre.astype(np.float64), seed)

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, radii, alignments = quantizer.encode(
                _to_matrix(batch["embedding"], len(centre))
            )
            columns = [
                batch["vec_id"],
                pa.array(map(bytes, bits), pa.binary()),
                radii,
                alignments,
                batch["embedding"],
            ]
            yield pa.record_batch(
                columns, ["vec_id", "bits", "radius", "alignment", "embedding"]
            )

    return BitIndex(
        quantizer, materialize(vectors.mapInArrow(encode_batches, CODES_SCHEMA))
    )


def find_nearest_neighbours(
    index: BitIndex,
    queries: DataFrame,
    k: int = 10,
    deviations: float = 2.5,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the approximate top `k` for each valid query: `query_id`, `rank`, `vec_id` and the exact `distance`.

    Distances are Euclidean, ties are broken by the smaller id, and the vector with the query's own id is
    excluded. If there are fewer than `k` candidates, all are returned. A true neighbour is missed only if its
    estimation error exceeds `deviations` standard deviations, which has a probability below 1% at 2.5.

    Queries are broadcast in blocks of `block_bytes`, and the codes are scanned once per block.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    sc = queries.sparkSession.sparkContext
    dim = len(index.quantizer.centre)

    def search_block(block: list) -> DataFrame:
        broadcast_queries = sc.broadcast(tuple(map(np.array, zip(*block))))
        scan = partial(
            _scan,
            shared=broadcast_queries,
            quantizer=index.quantizer,
            k=k,
            deviations=deviations,
        )
        rank_window = Window.partitionBy("query_id").orderBy("distance", "vec_id")
        ranked = index.codes.mapInArrow(scan, NEIGHBOURS_SCHEMA).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        return ranked.filter(F.col("rank") <= k)

    valid_queries = filter_valid_vectors(queries).filter(F.size("embedding") == dim)
    schema = "query_id long, rank int, vec_id long, distance double"
    return run_queries_in_blocks(
        valid_queries, lambda _: 8 * dim, block_bytes, search_block, schema
    )


def distance_bounds(
    codes: tuple[np.ndarray, np.ndarray, np.ndarray],
    directions: np.ndarray,
    query_radii: np.ndarray,
    deviations: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the squared distances between queries (rows) and encoded vectors (columns)."""
    bits, radii, alignments = codes
    dim = directions.shape[1]
    signs = np.unpackbits(bits, axis=1).astype(np.float32) * 2 - 1
    cosines = directions.astype(np.float32) @ signs.T / (alignments * np.sqrt(dim))
    errors = (
        deviations * np.sqrt(np.maximum(1 - alignments**2, 0) / (dim - 1)) / alignments
    )
    squares = np.add.outer(query_radii**2, radii**2)
    products = np.outer(2 * query_radii, radii)
    estimates = squares - products * cosines
    margins = products * errors + ROUNDING_TOLERANCE * squares
    return estimates - margins, estimates + margins


def _to_matrix(vectors: pa.ListArray, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, length)


def _scan(
    batches: Iterable[pa.RecordBatch],
    shared: Broadcast,
    quantizer: Quantizer,
    k: int,
    deviations: float,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's nearest vectors within one partition, capped at `k` even when distances tie."""
    query_ids, queries = shared.value
    chunks = np.array_split(
        np.arange(len(queries)), -(-len(queries) * ROWS_PER_BATCH // ELEMENTS_PER_BATCH)
    )
    searches = [
        _TopKSearch(query_ids[chunk], queries[chunk], quantizer, k, deviations)
        for chunk in chunks
    ]
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            rows = batch[start : start + ROWS_PER_BATCH]
            bits = np.frombuffer(b"".join(rows["bits"].to_pylist()), np.uint8).reshape(
                len(rows), -1
            )
            codes = bits, rows["radius"].to_numpy(), rows["alignment"].to_numpy()
            for search in searches:
                search.consider(
                    rows["vec_id"].to_numpy(),
                    codes,
                    _to_matrix(rows["embedding"], queries.shape[1]),
                )
    yield from (search.result() for search in searches)


class _TopKSearch:
    """The running top-k nearest neighbours for a batch of queries."""

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        quantizer: Quantizer,
        k: int,
        deviations: float,
    ):
        self._ids = ids
        self._queries = queries
        self._k = k
        self._deviations = deviations
        self._directions = quantizer.directions(queries)
        self._best = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self._to_beat = np.full(len(ids), np.inf)

    def consider(self, ids: np.ndarray, codes: tuple, vectors: np.ndarray) -> None:
        """Prune vectors whose lower bound exceeds the k-th best exact distance or upper bound, and rerank the rest."""
        lower, upper = distance_bounds(codes, *self._directions, self._deviations)
        is_self = self._ids[:, None] == ids
        cutoffs = self._to_beat**2
        if len(ids) >= self._k:
            cutoffs = np.fmin(
                cutoffs,
                np.partition(np.where(is_self, np.inf, upper), self._k - 1)[
                    :, self._k - 1
                ],
            )
        query_indices, row_indices = np.nonzero(~is_self & ~(lower > cutoffs[:, None]))
        step = max(1, ELEMENTS_PER_BATCH // vectors.shape[1])
        for start in range(0, len(row_indices), step):
            query = query_indices[start : start + step]
            row = row_indices[start : start + step]
            self._keep_nearest(
                query,
                np.linalg.norm(self._queries[query] - vectors[row], axis=1),
                ids[row],
            )

    def _keep_nearest(self, *candidates: np.ndarray) -> None:
        query, distance, vec_id = map(np.concatenate, zip(self._best, candidates))
        order = np.lexsort([vec_id, distance, query])
        ranks = np.arange(len(order)) - run_start_indices(run_start_mask(query[order]))
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self._best = query[top_k], distance[top_k], vec_id[top_k]
        self._to_beat[query[kth]] = distance[kth]

    def result(self) -> pa.RecordBatch:
        query, distance, vec_id = self._best
        return pa.record_batch(
            {"query_id": self._ids[query], "vec_id": vec_id, "distance": distance}
        )
