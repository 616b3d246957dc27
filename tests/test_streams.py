"""Tests that streaming jobs match their reference SQL across micro-batches, restarts and failures."""

import os
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cartlake.dataset import TABLE_SCHEMAS, load, load_stream, table_path
from cartlake.sources.inbox import read_inbox
from cartlake.sources.location import Location
from cartlake.sources.topic import FolderTopic
from cartlake.statements import load_statement
from cartlake.streaming import gold
from cartlake.streaming.consistency import LIVE_GOLD, check_live_gold
from cartlake.streaming.monitors import LateMessageLog, QualityMonitor, VolumeAlerts
from cartlake.streaming.orders import InboxJoin, OrderSessionizer
from cartlake.streaming.runtime import AVAILABLE_NOW_TRIGGER, ROCKSDB_STATE_SETTINGS
from cartlake.streaming.silver import LiveSilver
from cartlake.streaming.sketches import DailyReach, HeavyHitters
from tests.builders import at, make_event, make_message, tuples, write_rows
from tests.compare import assert_same_rows, run_sql, select
from tests.messy import make_messy_files, make_messy_messages, make_messy_tables


class TopicSimulator:
    """Simulate a topic by writing message batches to a folder. Each run starts a new job from the same checkpoint."""

    def __init__(self, spark, tmp_path):
        self.spark = spark
        self.folder = str(tmp_path / "data")
        self.root = str(tmp_path / "job")
        self._deliveries = 0
        tables = make_messy_tables()
        for name in ("products", "departments"):
            write_rows(table_path(self.folder, name), tables[name], TABLE_SCHEMAS[name])

    def deliver(self, messages):
        self._deliveries += 1
        path = f"{table_path(self.folder, 'order_messages')}/{self._deliveries}.parquet"
        write_rows(path, messages, TABLE_SCHEMAS["order_messages"])

    def stream(self):
        return load_stream(self.spark, self.folder, "order_messages")

    def run(self, job_type, *args, **kwargs):
        job = job_type(self.spark, self.root, *args, **kwargs)
        job.start(self.stream(), AVAILABLE_NOW_TRIGGER).awaitTermination()
        return job

    def run_live_tables(self):
        dimension_dfs = (
            load(self.spark, self.folder, name) for name in ("products", "departments")
        )
        downstream_tables = {
            "stream_hourly_metrics": gold.LiveHourlyMetrics(self.spark, self.root),
            "stream_customer_metrics": gold.LiveCustomerMetrics(self.spark, self.root),
            "stream_department_sales": gold.LiveDepartmentSales(
                self.spark, self.root, *dimension_dfs
            ),
            "stream_product_velocity": gold.LiveProductVelocity(self.spark, self.root),
            "stream_trending_products": gold.LiveTrendingProducts(
                self.spark, self.root
            ),
        }
        return downstream_tables | {
            "stream_silver_upsert": self.run(
                LiveSilver, list(downstream_tables.values())
            )
        }

    def check(self, **jobs):
        for name, job in jobs.items():
            assert_same_rows(job.read(), run_sql(self.folder, load_statement(name)))


@pytest.fixture
def topic(spark, tmp_path):
    return TopicSimulator(spark, tmp_path)


@pytest.fixture
def deliveries():
    messages = make_messy_messages(Random(3))
    return [messages[:120], messages[120:260], messages[260:]]


def run_with_commit_failure(monkeypatch, run_stream, table_name):
    """Run a stream and inject a failure after the table's files are written but before they are committed."""
    original_touch = Location.touch

    def fail_table_commit(marker):
        if f"/{table_name}/" in marker.path:
            raise OSError("a failure that the test makes up")
        original_touch(marker)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test makes up"
    ):
        patch.setattr(Location, "touch", fail_table_commit)
        run_stream()


def test_downstream_table_can_start_late_but_cannot_skip_batches(
    spark, topic, deliveries
):
    velocity = gold.LiveProductVelocity(spark, topic.root)
    for messages, downstream_tables in zip(deliveries, ([], [velocity])):
        topic.deliver(messages)
        topic.run(LiveSilver, downstream_tables)
    topic.check(stream_product_velocity=velocity)
    topic.deliver(deliveries[2][:1])
    topic.run(LiveSilver)
    topic.deliver(deliveries[2][1:])
    with pytest.raises(StreamingQueryException, match="stopped at batch 1"):
        topic.run(LiveSilver, [velocity])


@pytest.mark.parametrize(
    ("name", "job_type", "last_table"),
    [
        ("stream_silver_upsert", LiveSilver, "silver"),
        ("stream_quality_monitor", QualityMonitor, "hourly_quality"),
        ("stream_volume_alerts", VolumeAlerts, "alerts"),
        ("stream_late_messages", LateMessageLog, "clocks"),
        ("stream_order_assembly", OrderSessionizer, "bursts"),
    ],
)
def test_stream_recovers_from_restarts_and_commit_failure(
    topic, deliveries, monkeypatch, name, job_type, last_table
):
    for batch_index, messages in enumerate(deliveries):
        topic.deliver(messages)
        if batch_index == 1:
            run_with_commit_failure(
                monkeypatch, lambda: topic.run(job_type), last_table
            )
        topic.check(**{name: topic.run(job_type)})


def test_late_messages_retract_volume_alert(topic):
    baseline_times = [at(days=day) for day in range(7) for _ in range(20)]
    topic.deliver(
        [
            make_message(offset, None, ts)
            for offset, ts in enumerate([*baseline_times, at(days=7, hours=1)])
        ]
    )
    assert tuples(topic.run(VolumeAlerts).read(), "messages", "baseline", "alert") == [
        (0, 20.0, "drop")
    ]
    topic.deliver([make_message(500 + offset, None, at(days=7)) for offset in range(7)])
    assert topic.run(VolumeAlerts).read().isEmpty()


def test_late_message_merges_two_sessions(topic):
    topic.deliver(
        [
            make_message(0, make_event(1, 5, 1), at(minutes=0)),
            make_message(1, make_event(1, 3, 3), at(minutes=60)),
        ]
    )
    assert tuples(topic.run(OrderSessionizer).read(), "product_ids") == [([3],), ([5],)]
    topic.deliver(
        [
            make_message(2, make_event(1, 9, 2), at(minutes=30)),
            make_message(3, make_event(1, 5, 1), at(minutes=-30)),
        ]
    )
    assert tuples(topic.run(OrderSessionizer).read(), "messages", "product_ids") == [
        (4, [5, 9, 3])
    ]


def test_large_session_deduplicates_replayed_lines(topic):
    lines = [make_event(1, position % 97, position) for position in range(1, 60_001)]
    for batch_index in range(2):
        topic.deliver(
            [
                make_message(batch_index * len(lines) + index, line)
                for index, line in enumerate(lines)
            ]
        )
        sessionizer = topic.run(OrderSessionizer)
    assert tuples(sessionizer.read(), "messages", "line_count") == [(120_000, 60_000)]


def test_lateness_threshold_is_exclusive(topic):
    topic.deliver([make_message(0, None, at(seconds=600))])
    topic.run(LateMessageLog)
    topic.deliver(
        [
            make_message(1, None, at()),
            make_message(2, None, at(microseconds=-1)),
            make_message(0, None, partition=1),
        ]
    )
    assert tuples(topic.run(LateMessageLog).read(), "msg_offset", "late_seconds") == [
        (2, 600)
    ]


def test_lateness_is_independent_of_file_arrival_order(topic):
    hour_by_offset = {4: 3, 3: 5, 0: 0, 2: 1, 1: 9}
    for offset, hour in hour_by_offset.items():
        topic.deliver([make_message(offset, None, at(hours=hour))])
    log = LateMessageLog(topic.spark, topic.root)
    rate_limited_stream = FolderTopic(
        table_path(topic.folder, "order_messages"), max_per_batch=1
    ).stream(topic.spark)
    log.start(rate_limited_stream, AVAILABLE_NOW_TRIGGER).awaitTermination()
    assert tuples(log.read(), "msg_offset", "late_seconds") == [
        (2, 8 * 3600),
        (3, 4 * 3600),
        (4, 6 * 3600),
    ]


def test_batch_with_only_new_keys_skips_existing_data_files(spark, topic, tmp_path):
    def ingest_order(order_id: int) -> list:
        topic.deliver([make_message(order_id, make_event(order_id, user_id=order_id))])
        for folder in ("orders", "order_lines"):
            (tmp_path / "inbox" / folder).mkdir(parents=True, exist_ok=True)
            (tmp_path / "inbox" / folder / f"{order_id}.csv").write_text(
                f"order_id\n{order_id}\n"
            )
        gold_tables = [
            gold.LiveHourlyMetrics(spark, topic.root),
            gold.LiveCustomerMetrics(spark, topic.root),
        ]
        sessionizer = OrderSessionizer(spark, f"{topic.root}/a")
        inbox_join = InboxJoin(spark, f"{topic.root}/b")
        inbox_df = read_inbox(spark, str(tmp_path / "inbox"), streaming=True)
        queries = [
            sessionizer.start(topic.stream(), AVAILABLE_NOW_TRIGGER),
            inbox_join.start(inbox_df, AVAILABLE_NOW_TRIGGER),
        ]
        topic.run(LiveSilver, gold_tables)
        for query in queries:
            query.awaitTermination()
        return [*gold_tables, sessionizer, inbox_join]

    ingest_order(1)
    # Corrupt all data files except the 24-row hourly metrics table so that reading any of them fails.
    for file in (tmp_path / "job").rglob("*.parquet"):
        if "hourly_metrics" not in file.parts:
            file.write_bytes(b"unreadable")
    hourly, *other_jobs = ingest_order(2)
    assert tuples(hourly.read(), "total_orders", "unique_users") == [(2, 2)]
    assert [job.table.read_batch(1).count() for job in other_jobs] == [1, 1, 1]


def test_consistency_check_detects_lag_and_injected_mismatches(spark, topic):
    gold_tables = products, customers, hourly = [
        table_type(spark, topic.root) for table_type, _ in LIVE_GOLD.values()
    ]

    def get_mismatches() -> list[tuple]:
        return tuples(check_live_gold(spark, topic.root, topic.root))

    topic.deliver([make_message(0, make_event(1))])
    query = LiveSilver(spark, topic.root, gold_tables).start(
        topic.stream(), {"processingTime": "200 milliseconds"}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    topic.deliver([make_message(1, make_event(1, 101, 2))])
    topic.run(LiveSilver)
    assert get_mismatches() == [
        ("customer_metrics", 10, "changed", "total_products,avg_cart_size", 1, 2),
        ("hourly_metrics", 8, "changed", "total_products", 1, 2),
        ("product_metrics", 101, "missing", "", None, 1),
    ]
    topic.run(LiveSilver, gold_tables)
    assert get_mismatches() == []

    hourly.table.upsert(
        hourly.read().withColumn("unique_users", F.lit(None).cast("long")), 9
    )
    customers.table.upsert(
        customers.read().withColumn("user_id", F.col("user_id") + 1), 9
    )
    products.table.upsert(products.table.read(), 9, deleted=F.col("product_id") == 100)
    assert get_mismatches() == [
        ("customer_metrics", 11, "unexpected", "", 2, None),
        ("hourly_metrics", 8, "changed", "unique_users", 2, 2),
        ("product_metrics", 100, "missing", "", None, 1),
    ]


def test_heavy_hitters_stay_within_error_bounds_with_limited_counters(
    topic, monkeypatch
):
    options = {"share": 0.1, "error": 0.02}
    batches = [
        [1] * 60 + [*range(100, 400)],
        [2] * 60 + [*range(400, 700)],
        [1] * 45 + [3] * 120 + [*range(700, 815)],
    ]
    for batch_index, products in enumerate(batches):
        topic.deliver(
            [
                make_message(batch_index * 1000 + i, make_event(product_id=product))
                for i, product in enumerate(products)
            ]
        )
        if batch_index == 1:
            run_with_commit_failure(
                monkeypatch, lambda: topic.run(HeavyHitters, **options), "summary"
            )
        job = topic.run(HeavyHitters, **options)
        assert job.summary.read().count() <= 51
    heavy_hitters = {
        product: (event_count, total)
        for product, event_count, total in tuples(job.read())
    }
    assert heavy_hitters == {
        1: (pytest.approx(105, abs=20), 1000),
        3: (pytest.approx(120, abs=20), 1000),
    }


def test_daily_reach_approximates_distinct_counts_and_ignores_duplicates(topic):
    events = [
        make_event(order_id, order_id % 50, user_id=order_id % 4000)
        for order_id in range(9000)
    ]
    topic.deliver([make_message(offset, row) for offset, row in enumerate(events)])
    before_replay = topic.run(DailyReach, precision=11).read().first()
    topic.deliver(
        [
            make_message(9000 + offset, row, at(hours=23))
            for offset, row in enumerate(events[::-2])
        ]
    )
    (after_replay,) = topic.run(DailyReach, precision=11).read().collect()
    assert before_replay[2:] == pytest.approx((9000, 4000, 50), rel=0.05)
    assert (after_replay.valid_events, after_replay[2:]) == (13500, before_replay[2:])


def test_running_stream_processes_new_messages_without_leaking_session_config(
    spark, topic, deliveries
):
    topic.deliver(deliveries[0])
    silver = LiveSilver(spark, topic.root)
    query = silver.start(topic.stream(), {"processingTime": "200 milliseconds"})
    try:
        assert all(
            spark.conf.get(conf_key, None) is None
            for conf_key in ROCKSDB_STATE_SETTINGS
        )
        query.processAllAvailable()
        topic.deliver(deliveries[1])
        query.processAllAvailable()
    finally:
        query.stop()
    topic.check(stream_silver_upsert=silver)


def test_inbox_join_matches_records_across_restarts_and_commit_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    def run_inbox_join():
        job = InboxJoin(spark, str(tmp_path / "job"))
        job.start(
            read_inbox(spark, str(tmp_path / "inbox"), streaming=True),
            AVAILABLE_NOW_TRIGGER,
        ).awaitTermination()
        return job.read()

    files = make_messy_files()
    for batch_index, batch_files in enumerate((files[:1], files[1:3], files[3:])):
        for file in batch_files:
            path = tmp_path / "inbox" / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_text"].encode())
            if batch_index == 2:
                # Copy tools may preserve a file's original modification time.
                os.utime(path, (0, at().timestamp()))
        if batch_index == 1:
            run_with_commit_failure(monkeypatch, run_inbox_join, "events")
        events_df = run_inbox_join()
    assert events_df.count() == 7
    assert_same_rows(events_df, run_sql(messy_dir, load_statement("stream_inbox_join")))
