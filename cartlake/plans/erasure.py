"""Erase customer data from the bronze, silver and gold tables, including their earlier versions."""

import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import avg_cart_size, reorder_rate
from cartlake.operators.cleaning import INGESTION_ORDER, clean_silver
from cartlake.plans.lake import GOLD_TABLES, Lake
from cartlake.schema import EVENT_KEY
from cartlake.session import run_concurrently
from cartlake.sizing import limit_task_size
from cartlake.sources.folders import union_by_name
from cartlake.sources.location import Location
from cartlake.sources.tables import (
    DEFAULT_FORMAT,
    VERSIONS_DIR,
    validate_no_path_overlap,
    finish_swap,
    read_table,
    get_versions_folder,
)
from cartlake.workspace import materialize, release

log = logging.getLogger(__name__)

_DISTINCT_COUNTS = {"total_orders": "order_id", "unique_users": "user_id"}
_SINK_LOG_DIR = "_spark_metadata"


def erase_customers(
    spark: SparkSession,
    lake: Lake,
    requests: DataFrame,
    arrival: Sequence[str] = INGESTION_ORDER,
) -> int:
    """Delete all rows for each requested `user_id`, so the tables match a rebuild from the remaining bronze rows.

    Returns the number of bronze rows deleted. `arrival` must match the ordering used to build silver.
    Updated tables are fully staged before the originals are overwritten, so the next run can complete an
    interrupted one. Requires exclusive access to the lake. The topic is not modified, and exports must
    be regenerated.
    """
    if lake.table_format != DEFAULT_FORMAT:
        raise ValueError(
            f"Erase from {lake.table_format} tables with that format's own DELETE and VACUUM."
        )
    paths = [lake.bronze, lake.silver, *map(lake.report_path, GOLD_TABLES)]
    validate_no_path_overlap(spark, *paths)
    tables = [Location(spark, path) for path in paths]
    journal = Location(spark, f"{lake.root}/_erasures")
    for staged_marker in journal.names("*/stored"):
        _commit_staged_tables(spark, tables, (journal / staged_marker).parent)
    for table in tables:
        finish_swap(table)

    layers = [read_table(spark, path) for path in paths]
    with limit_task_size(spark, layers[0].count()):
        deleted_count = _erase(layers, tables, journal, requests, arrival)
    log.info("Erased %d bronze rows", deleted_count)
    return deleted_count


def _erase(
    layers: list[DataFrame],
    tables: list[Location],
    journal: Location,
    requests: DataFrame,
    arrival: Sequence[str],
) -> int:
    bronze, silver, *gold = layers
    spark = bronze.sparkSession
    users = materialize(requests.select("user_id").dropna().distinct())
    bronze_deletes, silver_deletes = (
        materialize(layer.join(users, "user_id", "left_semi"))
        for layer in (bronze, silver)
    )
    deleted_count = bronze_deletes.count()
    if deleted_count or not silver_deletes.isEmpty():
        retained_bronze = _exclude_users(bronze, users)
        retained_silver = _exclude_users(silver, users)
        # Only a row from the same order can replace a deleted row. Few orders are affected, so look them up once per layer.
        affected_orders = materialize(
            bronze_deletes.select("order_id")
            .union(silver_deletes.select("order_id"))
            .distinct()
        )
        retained_keys = retained_silver.select(
            *EVENT_KEY, "user_id", "order_hour_of_day"
        )
        affected_bronze, affected_silver = (
            materialize(rows.join(affected_orders, "order_id", "left_semi"))
            for rows in (retained_bronze, retained_keys)
        )
        candidates = affected_bronze.join(bronze_deletes, list(EVENT_KEY), "left_semi")
        replacements = clean_silver(candidates, arrival).join(
            affected_silver, list(EVENT_KEY), "left_anti"
        )
        replacements = materialize(replacements.select(silver.columns))
        changes = union_by_name(
            [
                replacements.withColumn("change", F.lit(1)),
                silver_deletes.withColumn("change", F.lit(-1)),
            ]
        )
        # Updating distinct counts requires only the rows that share an order or customer with a changed row.
        related = materialize(
            affected_silver.unionByName(
                retained_keys.join(replacements, "user_id", "left_semi")
            )
        )
        updated_tables = [
            retained_bronze,
            retained_silver.union(replacements),
            *(_corrected(table, changes, related) for table in gold),
        ]

        erasure = journal / f"erasure-{uuid.uuid4().hex}"
        staging_dirs = [get_versions_folder(table) / erasure.name for table in tables]
        run_concurrently(
            spark,
            *(
                partial(_stage_table, *args)
                for args in zip(updated_tables, tables, staging_dirs)
            ),
        )
        (erasure / "stored").touch()
        _commit_staged_tables(spark, tables, erasure)
        for staging_dir in staging_dirs:
            staging_dir.remove()
        release(
            affected_orders, affected_bronze, affected_silver, replacements, related
        )
    for table in tables:
        _erase_from_earlier_versions(spark, table, users)
    release(users, bronze_deletes, silver_deletes)
    return deleted_count


def _exclude_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    return rows.join(users, "user_id", "left_anti").select(rows.columns)


def _corrected(gold: DataFrame, changes: DataFrame, unchanged: DataFrame) -> DataFrame:
    """Incrementally update a gold table from silver inserts (+1) and deletes (-1).

    A value changes a distinct count only if no unchanged row in the same group contains it.
    """
    group_col = gold.columns[0]
    line_count_col = (
        "total_product_events" if group_col == "product_id" else "total_products"
    )
    deltas = [
        changes.selectExpr(
            group_col,
            f"change AS {line_count_col}",
            "change * reordered AS total_reorders",
        )
    ]
    distinct_metrics = {
        metric: id_col
        for metric, id_col in _DISTINCT_COUNTS.items()
        if metric in gold.columns
    }
    for metric, id_col in distinct_metrics.items():
        id_deltas = changes.groupBy(group_col, id_col).agg(
            F.expr(f"(min(change) + max(change)) DIV 2 AS {metric}")
        )
        deltas.append(
            id_deltas.join(
                unchanged.join(id_deltas, [group_col, id_col], "left_semi"),
                [group_col, id_col],
                "left_anti",
            )
        )

    changed_keys = changes.select(group_col).distinct()
    affected_groups = union_by_name(
        [gold.join(changed_keys, group_col, "left_semi"), *deltas]
    ).groupBy(group_col)
    totals = affected_groups.agg(
        *(
            F.sum(metric).alias(metric)
            for metric in (line_count_col, "total_reorders", *distinct_metrics)
        )
    )
    ratios = (
        [reorder_rate(line_count_col), avg_cart_size()]
        if "avg_cart_size" in gold.columns
        else [reorder_rate(line_count_col)]
    )
    updated = (
        totals.filter(F.col(line_count_col) > 0)
        .select("*", *ratios)
        .select(gold.columns)
    )
    return gold.join(changed_keys, group_col, "left_anti").union(updated)


def _write(rows: DataFrame, folder: Location, mode: str) -> None:
    partition_cols = [name for name in rows.columns if name == "ingestion_date"]
    rows.write.mode(mode).partitionBy(*partition_cols).parquet(folder.path)


def _stage_table(rows: DataFrame, table: Location, copy: Location) -> None:
    """Stage an updated table. For a streaming sink, also record the batch names needed to restore its metadata log."""
    _write(rows, copy, "error")
    for name in sorted(
        (table / _SINK_LOG_DIR).names("[0-9]*"), key=_parse_batch_id, reverse=True
    ):
        (copy / f"_batches/{name}").touch()
        if name.endswith(".compact"):
            break


def _commit_staged_tables(
    spark: SparkSession, tables: list[Location], erasure: Location
) -> None:
    def overwrite_table(table: Location) -> None:
        staging_dir = get_versions_folder(table) / erasure.name
        _write(spark.read.parquet(staging_dir.path), table, "overwrite")
        if batches := sorted((staging_dir / "_batches").names(), key=_parse_batch_id):
            _restore_sink_log(spark, table, batches)

    if not (erasure / "done").exists():
        run_concurrently(spark, *(partial(overwrite_table, table) for table in tables))
        (erasure / "done").touch()


def _restore_sink_log(spark: SparkSession, table: Location, batches: list[str]) -> None:
    """Register the new files under the sink log's last batch, so readers see them and the stream can resume."""
    entry_expr = """to_json(named_struct(
        'path', file_path, 'size', file_size, 'isDir', false, 'modificationTime', unix_millis(file_modification_time),
        'blockReplication', 1, 'blockSize', file_size, 'action', 'add'
    ))"""
    files = (
        spark.read.parquet(table.path)
        .select("_metadata.*")
        .dropDuplicates(["file_path"])
    )
    entries = [row[0] for row in files.selectExpr(entry_expr).collect()]
    for name in batches:
        lines = ["v1", *entries] if name == batches[-1] else ["v1"]
        (table / f"{_SINK_LOG_DIR}/{name}").write_bytes("\n".join(lines).encode())


def _parse_batch_id(name: str) -> int:
    return int(name.partition(".")[0])


def _erase_from_earlier_versions(
    spark: SparkSession, table: Location, users: DataFrame
) -> None:
    """Delete the customers' rows from earlier table and partition versions, rewriting only affected versions."""
    for folder, pattern in (
        (get_versions_folder(table), "*"),
        (table / VERSIONS_DIR, "*/*"),
    ):
        for version in (folder / name for name in folder.names(pattern)):
            if version.count("{part-,ingestion_date=}*"):
                rows = spark.read.parquet(version.path)
                if (
                    "user_id" in rows.columns
                    and not rows.join(users, "user_id", "left_semi").isEmpty()
                ):
                    retained_rows = materialize(_exclude_users(rows, users))
                    _write(retained_rows, version, "overwrite")
                    release(retained_rows)
