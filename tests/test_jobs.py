"""Tests for batch jobs on persisted tables: idempotency, failure recovery and the CLI."""

import csv
import re
from datetime import date
from pathlib import Path

import pytest

from cartlake.audits.topic import audit_offsets
from cartlake.cli import main
from cartlake.dataset import load, load_silver, table_path
from cartlake.operators.cleaning import clean_silver
from cartlake.operators.metrics import customer_metrics
from cartlake.plans import compaction, export, medallion, rebuild
from cartlake.plans.export import ExportMismatchError, export_tables, verify_same_rows
from cartlake.plans.history import CustomerHistory
from cartlake.plans.incremental import (
    ProcessedMonthLog,
    IncrementalProductMetrics,
    IncrementalSilver,
)
from cartlake.plans.inspection import dashboard_panels, validate_layers
from cartlake.plans.lake import GOLD_TABLES, Lake
from cartlake.plans.publish import PublishReport, publish_exports
from cartlake.plans.star import ReferentialIntegrityError, SalesStarSchema
from cartlake.schema import BRONZE, MESSAGE
from cartlake.sources.location import Location
from cartlake.sources.tables import MissingInputError, table_overwrite, read_table
from cartlake.sources.topic import FolderTopic
from cartlake.statements import load_statement
from tests.builders import (
    at,
    make_cart,
    make_event,
    make_df,
    make_message,
    tuples,
    write_dataset,
    write_rows,
)
from tests.compare import assert_same_rows, run_sql

ORDERS_CSV = """order_id,user_id,channel,order_number,order_dow,order_hour_of_day,days_since_prior_order
1,10,web,1,0,8,
5000000000,10,app,2,6,23,7.0
3,11,web,1,9,8,NaN
4,12,web,1,1,9,
"""
LINES_CSV = """order_id,product_id,add_to_cart_order,reordered
1,100,1,0
1,101,2,0
1,101,2,0
5000000000,100,1,1
3,100,1,0
9,100,1,0
"""


class SimulatedFailure(Exception):
    """Raised by tests to simulate a job failure."""


def interrupt(*arguments, **options):
    raise SimulatedFailure


@pytest.fixture
def exports(tmp_path):
    (tmp_path / "orders.csv").write_text(ORDERS_CSV)
    (tmp_path / "lines.csv").write_text(LINES_CSV)
    return str(tmp_path / "orders.csv"), str(tmp_path / "lines.csv")


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


def read_exported_rows(export_dir):
    (file,) = export_dir.glob("*.csv")
    return list(csv.reader(file.read_text().splitlines()))


def test_publish_reports_counts_and_respects_limit(spark, exports, tmp_path):
    assert publish_exports(
        spark, *exports, FolderTopic(str(tmp_path / "all"))
    ) == PublishReport(4, 6, 5)
    assert publish_exports(
        spark, *exports, FolderTopic(str(tmp_path / "two")), limit=2
    ) == PublishReport(4, 6, 2)


def test_exports_are_republished_only_when_contents_change(spark, exports, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    message_counts = []
    for lines_csv in (LINES_CSV, LINES_CSV, LINES_CSV + "4,100,1,0\n"):
        (tmp_path / "lines.csv").write_text(lines_csv)
        message_counts.append(publish_exports(spark, *exports, topic).messages)
    assert message_counts == [5, 0, 6]


def test_pipeline_recovers_from_failure_and_is_idempotent(
    spark, exports, lake, tmp_path, monkeypatch
):
    for step in ("bronze_ingest", "rebuild_layers"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(medallion, step, interrupt)
            medallion.run_medallion(spark, *exports, lake)
    for _ in range(2):
        medallion.run_medallion(spark, *exports, lake)
        assert (
            FolderTopic(lake.topic).read(spark).count()
            == read_table(spark, lake.bronze).count()
            == 5
        )
        header, *rows = read_exported_rows(
            tmp_path / "lake" / "exports" / "product_metrics"
        )
        assert header == lake.report_table(spark, "product_metrics").columns
        assert sorted(rows) == [
            ["100", "2", "1", "1", "2", "0.5"],
            ["101", "1", "1", "0", "1", "0.0"],
        ]


def test_cli_runs_pipeline_step_by_step(spark, exports, lake, tmp_path, capsys):
    commands = [
        ["publish", *exports, lake.topic],
        ["peek", lake.topic],
        [
            "bronze",
            lake.topic,
            lake.bronze,
            lake.bronze_checkpoint,
            "--once",
            "--positions",
        ],
        [
            "silver",
            lake.bronze,
            lake.silver,
            "--quarantine",
            str(tmp_path / "quarantine"),
        ],
        ["gold", lake.silver, lake.gold],
        ["quality", lake.bronze, lake.silver, lake.quality],
        ["export", lake.root, str(tmp_path / "reports")],
        ["validate", lake.root],
        ["dashboard", lake.root],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            '"order_id":5000000000',
            "SUCCESS",
            "GOLD - HOURLY",
            "$75",
            "hour is 8:00",
        )
    )
    assert [
        row[0]
        for row in read_exported_rows(tmp_path / "reports" / "hourly_metrics")[1:]
    ] == ["8", "23"]
    assert tuples(read_table(spark, tmp_path / "quarantine"), "reason") == [
        ("duplicate",),
        ("invalid",),
    ]


def test_cli_runs_incremental_jobs(spark, exports, lake, tmp_path, small_dir):
    assert main(["run", *exports, lake.root]) == 0
    catalog_paths = [
        table_path(small_dir, name) for name in ("products", "departments")
    ]
    commands = {
        "history": [lake.bronze, ...],
        "compact": [lake.bronze, ...],
        "merge-silver": [..., "--from-bronze", lake.bronze, "--from-topic", lake.topic],
        "refresh-products": [lake.bronze, ...],
        "customer-history": [
            ...,
            "--from-bronze",
            lake.bronze,
            "--as-of",
            "2025-03-02",
        ],
        "star": [lake.silver, small_dir, ...],
        "live": [
            lake.topic,
            ...,
            "--once",
            "--tables",
            "velocity",
            "--catalog",
            *catalog_paths,
        ],
        "watch": ["quality", lake.topic, ..., "--once"],
        "query": ["peak_hour", small_dir, "--output", ...],
    }
    for name, arguments in commands.items():
        assert (
            main(
                [
                    name,
                    *(
                        str(tmp_path / name) if value is ... else value
                        for value in arguments
                    ),
                ]
            )
            == 0
        )
        assert list((tmp_path / name).rglob("*.parquet"))
    assert main(["check-live", *[str(tmp_path / "live")] * 2]) == 0


def test_missing_input_table_raises_clear_error(spark, lake, capsys):
    for job in (validate_layers, dashboard_panels):
        with pytest.raises(MissingInputError, match="no parquet table"):
            job(spark, lake)
    assert main(["gold", lake.silver, lake.gold]) == 1
    assert lake.silver in capsys.readouterr().err


def test_rebuild_rejects_overlapping_input_and_output_paths(spark, lake):
    write_rows(f"{lake.bronze}/part-0.parquet", [make_event()], BRONZE)
    for silver_path in (f"file:{lake.bronze}/", lake.root, f"{lake.bronze}/silver"):
        with pytest.raises(FileExistsError, match="overlap"):
            rebuild.rebuild_silver(spark, lake.bronze, silver_path)
    assert rebuild.rebuild_silver(spark, lake.bronze, f"{lake.bronze}_clean") == 1


def test_rebuild_overwrites_every_layer(spark, lake):
    for product_ids in (range(20), range(7)):
        write_rows(f"{lake.bronze}/events.parquet", make_cart(1, product_ids), BRONZE)
        rebuild.rebuild_layers(spark, lake)
    assert dashboard_panels(spark, lake)["tiles"].first().total_products == "7"
    assert (
        len(
            set(tuples(read_table(spark, lake.silver), "silver_processed_timestamp"))
            - {(None,)}
        )
        == 1
    )
    assert re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
        read_table(spark, lake.quality).first().created_at,
    )

    layers = {row.layer: row for row in validate_layers(spark, lake).collect()}
    assert (layers["SILVER"].row_count, len(layers["SILVER"].sample_rows)) == (7, 5)
    assert "avg_cart_size double" in layers["GOLD - CUSTOMER"].schema_text
    assert layers["GOLD - HOURLY"].sample_rows[0].startswith('{"order_hour_of_day":8,')


def test_quality_metrics_use_same_bronze_snapshot_as_silver(spark, lake, monkeypatch):
    write_rows(f"{lake.bronze}/early.parquet", [make_event(1)], BRONZE)
    original_quality_metrics = rebuild.quality_metrics

    def compute_metrics_after_bronze_append(bronze_df, silver_df):
        write_rows(f"{lake.bronze}/late.parquet", [make_event(None)], BRONZE)
        return original_quality_metrics(bronze_df, silver_df)

    monkeypatch.setattr(rebuild, "quality_metrics", compute_metrics_after_bronze_append)
    rebuild.rebuild_layers(spark, lake)
    assert (
        dict(tuples(read_table(spark, lake.quality), "metric_name", "metric_value"))[
            "bronze_record_count"
        ]
        == 1
    )


def test_quality_history_keeps_one_row_per_day(spark, lake):
    for days in ([0, 1], [1, 1, 2]):
        rows = [
            make_event(order_id, ingestion_timestamp=at(days=day))
            for order_id, day in enumerate(days)
        ]
        write_rows(f"{lake.bronze}/events.parquet", rows, BRONZE)
        history_df = rebuild.update_quality_history(
            spark, lake.bronze, f"{lake.root}/history"
        )
    assert [
        (ingestion_date.day, row_count)
        for ingestion_date, row_count in tuples(
            history_df, "ingestion_date", "bronze_record_count"
        )
    ] == [
        (2, 1),
        (3, 2),
        (4, 1),
    ]


def test_silver_merge_is_idempotent_after_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    silver = IncrementalSilver(spark, str(tmp_path))
    messages_df = load(spark, messy_dir, "order_messages")
    silver.merge_bronze(load(spark, messy_dir, "bronze_orders"))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr("cartlake.sources.location.Location.touch", interrupt)
        silver.merge_messages(messages_df)
    for _ in range(2):
        silver.merge_messages(messages_df)
    assert_same_rows(
        silver.read(), run_sql(messy_dir, load_statement("silver_incremental_merge"))
    )


def test_product_refresh_resumes_after_failure_and_partial_month(
    spark, messy_dir, tmp_path, monkeypatch
):
    bronze_df = load(spark, messy_dir, "bronze_orders")
    interrupted_job = IncrementalProductMetrics(spark, str(tmp_path))
    assert (
        interrupted_job.refresh(
            bronze_df.filter(bronze_df.ingestion_timestamp < at(days=10))
        )
        == 2
    )
    monkeypatch.setattr(interrupted_job.products, "upsert", interrupt)
    with pytest.raises(SimulatedFailure):
        interrupted_job.refresh(bronze_df)

    resumed_job = IncrementalProductMetrics(spark, str(tmp_path))
    assert resumed_job.refresh(bronze_df) > 0
    assert resumed_job.refresh(bronze_df) == 0
    assert_same_rows(
        resumed_job.read(),
        run_sql(messy_dir, load_statement("gold_incremental_refresh")),
    )


def test_refresh_with_tied_and_backdated_timestamps_matches_rebuild(spark, tmp_path):
    batches = [
        [
            make_event(1),
            make_event(5, 101, ingestion_timestamp=at(days=40)),
            make_event(6, 102, ingestion_timestamp=at(days=40)),
        ],
        [make_event(2), make_event(1, user_id=3)],
        [
            make_event(5, 101, reordered=9, ingestion_timestamp=at(days=-9)),
            make_event(7, 102, ingestion_timestamp=at(days=-9)),
        ],
    ]
    rows = []
    for batch, expected_months in zip(batches, (2, 2, 3)):
        rows += batch
        data_dir = write_dataset(tmp_path / f"data-{len(rows)}", bronze_orders=rows)
        product_metrics = IncrementalProductMetrics(spark, tmp_path / "a")
        history = CustomerHistory(spark, tmp_path / "b")
        assert (
            product_metrics.refresh(make_df(spark, rows))
            == history.load(make_df(spark, rows))
            == expected_months
        )
        assert_same_rows(
            product_metrics.read(),
            run_sql(data_dir, load_statement("gold_incremental_refresh")),
        )
        assert_same_rows(
            history.read(),
            run_sql(data_dir, load_statement("customer_metrics_history")),
        )
    assert (
        product_metrics.refresh(make_df(spark, rows[1:3]))
        == history.load(make_df(spark, rows))
        == 0
    )


def test_customer_history_resumes_and_supports_point_in_time_queries(
    spark, messy_dir, tmp_path, monkeypatch
):
    bronze_df = load(spark, messy_dir, "bronze_orders")
    history = CustomerHistory(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ProcessedMonthLog, "record", interrupt)
        history.load(bronze_df)
    assert history.load(bronze_df) > 1
    for day in (-30, 0, 29, 500):
        silver_as_of_df = clean_silver(
            bronze_df.filter(bronze_df.ingestion_timestamp < at(days=day + 1))
        )
        assert_same_rows(
            history.as_of(at(days=day).date()), customer_metrics(silver_as_of_df)
        )


class TestCompaction:
    OLD = [
        [make_event(order_id, ingestion_timestamp=at(days=day)) for day in (0, 1)]
        for order_id in range(5)
    ]
    LATE = [make_event(9, ingestion_timestamp=at(days=day)) for day in (1, 2, 2)]

    @pytest.fixture
    def table(self, spark, tmp_path):
        for file_index, rows in enumerate(self.OLD):
            write_rows(tmp_path / "old" / f"{file_index}.parquet", rows, BRONZE)
        write_rows(tmp_path / "pruned" / "late.parquet", self.LATE, BRONZE)
        table = compaction.CompactedBronze(spark, str(tmp_path / "days"))
        assert len(table.compact(rebuild.read_bronze(spark, tmp_path / "old"))) == 2
        return table

    def test_merges_late_rows_into_partitions_after_source_is_pruned(
        self, spark, table, tmp_path
    ):
        pruned_df = rebuild.read_bronze(spark, tmp_path / "pruned")
        assert table.compact(pruned_df) == [date(2025, 3, 3), date(2025, 3, 4)]
        assert (
            table.compact(pruned_df)
            == table.compact(rebuild.read_bronze(spark, tmp_path / "old"))
            == []
        )
        assert len(list(tmp_path.glob("days/ingestion_date=*/*.parquet"))) == 3
        assert_same_rows(
            rebuild.read_bronze(spark, tmp_path / "days"),
            make_df(spark, sum(self.OLD, self.LATE)),
        )
        assert (
            rebuild.rebuild_silver(spark, tmp_path / "days", tmp_path / "silver") == 6
        )

    def test_no_data_loss_on_row_count_mismatch_or_interrupted_swap(
        self, spark, table, tmp_path, monkeypatch
    ):
        pruned_df = rebuild.read_bronze(spark, tmp_path / "pruned")
        original_scan = table._scan
        original_move = Location.move_to
        with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
            patch.setattr(
                table, "_scan", lambda location: original_scan(location).distinct()
            )
            table.compact(pruned_df)
        assert_same_rows(
            table.read().drop("ingestion_date"), make_df(spark, sum(self.OLD, []))
        )

        def fail_on_staging_move(source, target):
            return (
                interrupt()
                if "_writing" in source.path
                else original_move(source, target)
            )

        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(Location, "move_to", fail_on_staging_move)
            table.compact(pruned_df)
        table.compact(pruned_df)
        assert_same_rows(
            table.read().drop("ingestion_date"),
            make_df(spark, sum(self.OLD, self.LATE)),
        )


def test_failed_write_preserves_existing_tables_and_exports(spark, lake, monkeypatch):
    def snapshot_outputs():
        table_paths = [lake.silver, *map(lake.report_path, GOLD_TABLES)]
        export_dfs = [spark.read.text(f"{lake.exports}/{name}") for name in GOLD_TABLES]
        return list(
            map(
                tuples,
                [*(spark.read.parquet(path) for path in table_paths), *export_dfs],
            )
        )

    def inject_task_failure(write_fn):
        failing_df = (
            spark.range(1).filter("assert_true(id < 0, 'made up') IS NULL").drop("id")
        )
        return lambda df, *arguments: write_fn(
            df.unionByName(failing_df, allowMissingColumns=True), *arguments
        )

    write_rows(f"{lake.bronze}/old.parquet", make_cart(1, range(3)), BRONZE)
    rebuild.rebuild_layers(spark, lake)
    export_tables(spark, lake, lake.exports)
    initial_snapshot = snapshot_outputs()
    write_rows(f"{lake.bronze}/new.parquet", make_cart(2, range(9)), BRONZE)
    with monkeypatch.context() as patch:
        for module, name in ((rebuild, "table_overwrite"), (export, "csv_export")):
            patch.setattr(module, name, inject_task_failure(getattr(module, name)))
        jobs = [
            (rebuild.rebuild_layers, lake),
            (rebuild.rebuild_gold, lake.silver, lake.gold),
        ]
        for job, *arguments in [*jobs, (export_tables, lake, lake.exports)]:
            with pytest.raises(Exception, match="made up"):
                job(spark, *arguments)
    assert snapshot_outputs() == initial_snapshot and not list(
        Path(lake.root).rglob("_writing*/**/part-*")
    )
    rebuild.rebuild_layers(spark, lake)
    assert read_table(spark, lake.silver).count() == 12


def test_pipeline_continues_offsets_on_shared_topic(spark, exports, lake, tmp_path):
    topic_path = str(tmp_path / "shared")
    existing_messages = [
        make_message(
            40 + partition, make_event(77) if partition else b"{", partition=partition
        )
        for partition in range(12)
    ]
    write_rows(f"{topic_path}/others.parquet", existing_messages, MESSAGE)
    for _ in range(2):
        assert (
            main(["run", *exports, lake.root, "--topic", topic_path, "--many-files"])
            == 0
        )
    assert set(
        tuples(audit_offsets(FolderTopic(topic_path).read(spark)), "missing_offsets")
    ) == {(0,)}
    assert (
        read_table(spark, lake.bronze).count() == 17
        and read_table(spark, lake.silver).count() == 4
    )
    assert read_table(spark, lake.quality).first().quality_status == "FAILED"


def test_cli_builds_session_with_table_format_settings(lake, monkeypatch):
    def build_session(name, settings):
        raise SimulatedFailure(settings)

    monkeypatch.setattr("cartlake.cli.SparkSession.getActiveSession", lambda: None)
    monkeypatch.setattr("cartlake.cli.build_session", build_session)
    with pytest.raises(
        SimulatedFailure, match="DeltaSparkSessionExtension.*DeltaCatalog"
    ):
        main(["validate", lake.root, "--format", "delta"])


def test_star_schema_reload_preserves_surrogate_keys_without_duplicating_facts(
    spark, messy_dir, tmp_path
):
    silver_df = load_silver(spark, messy_dir)
    star = SalesStarSchema(spark, str(tmp_path))
    catalog_dfs = [
        load(spark, messy_dir, name) for name in ("products", "aisles", "departments")
    ]

    def collect_dimension_keys():
        return [
            {row[:2] for row in star.table(name).collect()}
            for name in ("dim_product", "dim_customer")
        ]

    star.load(silver_df.filter("user_id > 5 AND product_id > 3"), *catalog_dfs)
    initial_keys = collect_dimension_keys()
    star.load(silver_df, *catalog_dfs)
    assert all(
        old < new and len(dict(new)) == len(new)
        for old, new in zip(initial_keys, collect_dimension_keys())
    )
    expected = run_sql(messy_dir, load_statement("sales_star_schema"))
    assert_same_rows(star.read().select(expected.column_names), expected)
    days = [day.toordinal() for day, in tuples(star.table("dim_date"), "sales_date")]
    assert days == list(range(days[0], days[-1] + 1))

    table_overwrite(
        star.table("dim_customer").filter("user_id != 7"), tmp_path / "dim_customer"
    )
    with pytest.raises(ReferentialIntegrityError, match="dim_customer has 0 rows"):
        star.check()


def test_export_verification_detects_row_mismatch(spark):
    verify_same_rows(spark.range(5), spark.range(4, -1, -1), "reordered")
    for export_df in (
        spark.range(4),
        spark.range(1, 6),
        spark.range(5).union(spark.range(1)),
    ):
        with pytest.raises(ExportMismatchError):
            verify_same_rows(spark.range(5), export_df, "damaged")
