"""Customer segmentation using k-means on order count, cart size and reorder rate.

MLlib's k-means initializes from a random sample, so its result depends on partitioning and can be poor.
This version initializes from the best equal-frequency split along one feature and refines it iteratively.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlake.operators.metrics import measures
from cartlake.operators.skew import running_totals
from cartlake.workspace import materialize

MAX_ITERATIONS = 200

_FEATURE_COLUMNS = ("frequency", "size", "loyalty")

Centroid = Sequence[float]


def customer_segments(
    silver: DataFrame, num_segments: int = 4, tolerance: float = 0.005
) -> DataFrame:
    """Return each customer's metrics and `segment`. At most a `tolerance` fraction are closer to another segment's mean."""
    customers = materialize(
        silver.groupBy("user_id")
        .agg(
            *measures("total_orders", "total_products"),
            F.avg("reordered").alias("reorder_rate"),
        )
        .withColumn("avg_cart_size", F.col("total_products") / F.col("total_orders"))
        .select("user_id", "total_orders", "avg_cart_size", "reorder_rate")
    )
    customer_count = customers.count()
    if not customer_count:
        return customers.withColumn("segment", F.lit(0))
    points = _standardize(
        customers,
        [F.log("total_orders"), F.log("avg_cart_size"), F.col("reorder_rate")],
    )
    centroids = _refine_centroids(
        points,
        _initialize_centroids(points, customer_count, num_segments),
        num_segments,
        tolerance * customer_count,
    )
    return points.select(
        *customers.columns, _nearest_centroid(centroids)["segment"].alias("segment")
    )


def _standardize(customers: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the features scaled to zero mean and unit variance. A constant feature becomes 0."""
    stats = [F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features]
    scaled_features = [
        (feature - mean) / stddev if varies else F.lit(0.0)
        for feature, (mean, stddev, varies) in zip(
            features, customers.agg(*stats).first()
        )
    ]
    return customers.withColumns(dict(zip(_FEATURE_COLUMNS, scaled_features)))


def _initialize_centroids(
    points: DataFrame, num_points: int, num_segments: int
) -> list[Centroid]:
    """Return the group means of the single-feature split with the lowest within-group variance."""
    exploded = points.select(
        "user_id",
        *_FEATURE_COLUMNS,
        F.posexplode(F.array(*_FEATURE_COLUMNS)).alias("axis", "value"),
    )
    ranked = running_totals(exploded, ["axis"], ["value", "user_id"], place=F.lit(1))
    groups = ranked.groupBy(
        "axis", F.expr(f"(place - 1) * {num_segments:d} DIV {num_points:d}")
    )
    splits: dict[int, list[tuple[int, Centroid]]] = {}
    for axis, _, size, *mean in sorted(
        groups.agg(F.count("*"), *map(F.avg, _FEATURE_COLUMNS)).collect()
    ):
        splits.setdefault(axis, []).append((size, mean))
    best_split = max(
        splits.values(),
        key=lambda split: sum(size * x * x for size, mean in split for x in mean),
    )
    return [mean for _, mean in best_split]


def _refine_centroids(
    points: DataFrame,
    centroids: list[Centroid],
    num_segments: int,
    max_reassignments: float,
) -> list[Centroid]:
    """Run Lloyd's algorithm. Each iteration is a single aggregation that returns one row per segment."""
    previous_centroids = None
    for _ in range(MAX_ITERATIONS):
        segment = _nearest_centroid(centroids)["segment"]
        is_reassigned = (
            F.lit(True)
            if previous_centroids is None
            else _nearest_centroid(previous_centroids)["segment"] != F.col("segment")
        )
        assigned = points.withColumn("segment", segment).groupBy("segment")
        clusters = sorted(
            assigned.agg(
                F.count_if(is_reassigned).alias("moved"), *map(F.avg, _FEATURE_COLUMNS)
            ).collect()
        )
        if sum(cluster.moved for cluster in clusters) <= max_reassignments:
            return previous_centroids
        means = [cluster[2:] for cluster in clusters]
        new_seeds = (
            _find_farthest_point(points, means) if len(means) < num_segments else []
        )
        previous_centroids = (
            centroids if len(means) == len(centroids) and not new_seeds else None
        )
        centroids = means + new_seeds
    raise RuntimeError(f"The segments did not settle in {MAX_ITERATIONS} passes")


def _find_farthest_point(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Find the farthest point to reseed an empty cluster. Return an empty list if every point lies on a centroid."""
    distance = _nearest_centroid(centroids)["distance"]
    return (
        points.filter(distance > 1e-20)
        .orderBy(distance.desc(), "user_id")
        .select(*_FEATURE_COLUMNS)
        .take(1)
    )


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    """Return a struct of the squared `distance` to the nearest centroid and its `segment` number."""

    def build_distance_sql(segment: int, centroid: Centroid) -> str:
        distance = " + ".join(
            f"pow({axis} - {x!r}D, 2)" for axis, x in zip(_FEATURE_COLUMNS, centroid)
        )
        return f"struct({distance} AS distance, {segment} AS segment)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_sql(*entry) for entry in enumerate(centroids))}))"
    )
