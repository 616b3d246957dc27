"""Audits of the source exports and drop folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.functions.numbers import sum_or_zero
from cartlake.functions.rules import satisfies_rules
from cartlake.operators.events import compute_join_cardinality
from cartlake.operators.skew import join_aggregate
from cartlake.schema import EVENT_KEY, ORDER, ORDER_LINE
from cartlake.sources.folders import union_by_name
from cartlake.sources.inbox import (
    ORDER_LINES_FOLDER,
    ORDERS_FOLDER,
    split_header_and_lines,
)
from cartlake.workspace import materialize

_ORDER_VERSION = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
)


def find_join_mismatches(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Find order ids whose rows are dropped or duplicated when the two exports are joined."""
    issue = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("order_rows") == 0, "lines_without_order")
        .when(F.col("line_rows") == 0, "order_without_lines")
        .when(F.col("order_rows") > 1, "repeated_order")
    )
    return (
        compute_join_cardinality(lines, orders)
        .select(
            "order_id", issue.alias("issue"), "order_rows", "line_rows", "joined_events"
        )
        .filter(F.col("issue").isNotNull())
    )


def reconcile_with_silver(
    lines: DataFrame, orders: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Find event keys that are `missing`, `unexpected` or `changed` in silver relative to the source exports.

    An event's source versions are the cross product of its valid line versions and valid order versions.
    The cross product is never computed: a silver row matches if it matches one version from each side.
    """
    order_versions = (
        orders.filter(satisfies_rules(*_ORDER_VERSION))
        .select(*_ORDER_VERSION)
        .distinct()
    )
    # Versions of a line differ only in the reorder flag, so they fit in a two-bit mask.
    flag_bit = F.col("reordered") + 1
    order_lookup = order_versions.withColumn("order_agrees", F.lit(True))
    layer_dfs = [
        lines.filter(satisfies_rules(*ORDER_LINE.names)).select(
            *EVENT_KEY, flag_bit.alias("source_flags")
        ),
        bronze.filter(satisfies_rules(*EVENT_KEY)).select(
            *EVENT_KEY, F.lit(1).alias("copies")
        ),
        join_aggregate(silver, order_lookup, _ORDER_VERSION, "left").select(
            *EVENT_KEY, flag_bit.alias("silver_flag"), "order_agrees"
        ),
    ]
    matches_source = F.col("order_agrees") & (
        F.col("source_flags").bitwiseAND(F.col("silver_flag")) > 0
    )
    mismatch_candidates = (
        union_by_name(layer_dfs)
        .groupBy(*EVENT_KEY)
        .agg(
            F.bit_or("source_flags").alias("source_flags"),
            F.max("silver_flag").alias("silver_flag"),
            F.max("order_agrees").alias("order_agrees"),
            sum_or_zero("copies").alias("bronze_copies"),
        )
        .filter(~matches_source.eqNullSafe(True))
    )
    version_count = F.coalesce(F.bit_count("source_flags") * F.col("count"), F.lit(0))
    in_source = version_count > 0
    in_silver = F.col("silver_flag").isNotNull()
    status = (
        F.when(~in_silver, "missing")
        .when(~in_source, "unexpected")
        .otherwise("changed")
    )
    return (
        join_aggregate(
            mismatch_candidates,
            order_versions.groupBy("order_id").count(),
            ["order_id"],
            "left",
        )
        .filter(in_source | in_silver)
        .select(
            *EVENT_KEY,
            status.alias("status"),
            version_count.alias("source_versions"),
            "bronze_copies"
        )
    )


def audit_inbox(inbox: DataFrame) -> DataFrame:
    """Report each drop-folder file's load status and how its header differs from the expected schema.

    A `resent` file has the same content as an earlier file, so its rows are loaded twice.
    """
    folder = F.when(F.col("file_path").endswith(".csv"), F.col("folder"))
    expected_cols = F.when(folder == ORDERS_FOLDER, F.lit(ORDER.names)).when(
        folder == ORDER_LINES_FOLDER, F.lit(ORDER_LINE.names)
    )
    files = materialize(
        split_header_and_lines(inbox).select(
            "file_path",
            "modified_at",
            F.sha2(F.concat_ws("/", "folder", "file_text"), 256).alias("digest"),
            F.when(expected_cols.isNotNull(), F.size("lines")).alias("data_lines"),
            F.array_join(F.array_except(expected_cols, "header"), ",").alias(
                "missing_columns"
            ),
            F.array_join(
                F.sort_array(F.array_except("header", expected_cols)), ","
            ).alias("extra_columns"),
        )
    )
    originals = files.groupBy("digest").agg(
        F.expr("min_by(file_path, (modified_at, file_path)) AS original")
    )
    status = (
        F.when(F.isnull("data_lines"), "ignored")
        .when(F.col("data_lines") == 0, "empty")
        .when(F.col("file_path") != F.col("original"), "resent")
        .otherwise("loaded")
    )
    return join_aggregate(files, originals, ["digest"]).select(
        "file_path",
        status.alias("status"),
        "data_lines",
        "missing_columns",
        "extra_columns",
        F.when(status == "resent", F.col("original")).alias("copy_of"),
    )
