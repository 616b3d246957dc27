"""Test that shuffle volume scales linearly with input size and that task sizes stay bounded."""

import pytest
from pyspark.sql import functions as F

from cartlake import sizing
from cartlake.analytics.customers import build_order_timeline
from cartlake.dataset import load
from cartlake.mining import pairs
from cartlake.mining.families import find_product_families
from cartlake.mining.itemsets import mine_frequent_itemsets
from cartlake.mining.similarity import find_similar_customers
from cartlake.models.next_order import predict_reorders
from cartlake.operators import cleaning
from cartlake.plans import erasure, rebuild
from cartlake.plans.export import export_tables
from cartlake.plans.inspection import validate_layers
from cartlake.plans.lake import Lake
from cartlake.plans.publish import publish_exports
from cartlake.schema import ORDER, ORDER_LINE
from cartlake.session import session_settings
from cartlake.sources.topic import FolderTopic
from tests.builders import tuples
from tests.compare import assert_same_rows
from tests.costs import measure_shuffle, shop


def test_pair_counting_does_not_shuffle_one_row_per_pair(spark):
    baskets = pairs.Baskets(
        shop(spark, orders=60, size=100, products=1000, customers=60),
        ["user_id", "order_id"],
    )
    assert (
        measure_shuffle(
            spark, lambda: pairs.find_pairs_by_customer_support(baskets, 2).count()
        ).shuffled_rows
        < 10 * 6000
    )


def test_hot_product_threshold_does_not_change_pair_counts(spark, monkeypatch):
    baskets = pairs.Baskets(
        shop(spark, orders=100, size=6, products=30, customers=20),
        ["user_id", "order_id"],
    )
    expected = tuples(pairs.find_pairs_by_customer_support(baskets, 3))
    monkeypatch.setattr(pairs, "HOT_PRODUCT", 18)
    assert tuples(pairs.find_pairs_by_customer_support(baskets, 3)) == expected
    assert {min(row[2:4]) > 18 for row in expected} == {False, True}


@pytest.mark.parametrize("crowded", [3, 200_000])
def test_silver_clustered_by_order_matches_unclustered_silver(
    spark, messy_dir, monkeypatch, crowded
):
    monkeypatch.setattr(cleaning, "CROWDED_ORDER", crowded)
    bronze = load(spark, messy_dir, "bronze_orders")
    clustered = cleaning.clean_silver_clustered_by_order(bronze)
    unclustered = cleaning.clean_silver(bronze)
    assert_same_rows(
        clustered.select(bronze.columns), unclustered.select(bronze.columns)
    )


def test_overlapping_config_contexts_keep_smaller_size_and_restore_session(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original = spark.conf.get(conf_key)
    first_context = session_settings(spark, {conf_key: "1k"})
    first_context.__enter__()
    with sizing.limit_task_size(spark):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "1024"
    assert spark.conf.get(conf_key) == original


@pytest.fixture
def large_for_its_tasks(spark, monkeypatch, configure):
    """Return 20,000 bronze rows, with the session set to one shuffle partition but a target of 1,000 rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(sizing, "TASK_BYTES", 16 << 10)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    return shop(spark, orders=2000, size=10, products=1000, customers=200)


def test_product_families_have_bounded_task_size(spark, large_for_its_tasks):
    silver = cleaning.clean_silver_clustered_by_order(large_for_its_tasks)
    assert (
        measure_shuffle(
            spark, lambda: find_product_families(silver).collect()
        ).most_rows_per_task
        < 5000
    )


def test_stored_silver_keeps_each_order_in_one_file(
    spark, tmp_path, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 250)
    shop(spark, orders=100, size=10, products=50, customers=10).write.parquet(
        f"{tmp_path}/bronze"
    )
    assert (
        rebuild.rebuild_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")
        == 1000
    )
    silver = spark.read.parquet(f"{tmp_path}/silver")
    assert len(silver.inputFiles()) > 1
    assert silver.select("order_id", F.input_file_name()).distinct().count() == 100


def test_similarity_does_not_shuffle_customer_pairs_sharing_only_best_sellers(spark):
    position = F.col("add_to_cart_order")
    lines = shop(spark, orders=2000, size=10, products=10**9, customers=2000)
    silver = lines.withColumn(
        "product_id", F.when(position <= 4, position).otherwise(F.col("product_id"))
    )
    similar_pairs = []
    assert (
        measure_shuffle(
            spark,
            lambda: similar_pairs.extend(find_similar_customers(silver).collect()),
        ).shuffled_rows
        < 300 * 2000
    )
    assert similar_pairs == []


def test_publish_exports_has_bounded_task_size(spark, tmp_path, large_for_its_tasks):
    for name, schema in (("orders", ORDER), ("lines", ORDER_LINE)):
        large_for_its_tasks.select(schema.names).distinct().write.csv(
            f"{tmp_path}/{name}", header=True
        )
    topic = FolderTopic(f"{tmp_path}/topic")
    assert (
        publish_exports(
            spark, f"{tmp_path}/orders", f"{tmp_path}/lines", topic
        ).messages
        == 20_000
    )
    assert (
        topic.read(spark)
        .groupBy("_metadata.file_path")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 5000
    )
    offsets = (
        topic.read(spark)
        .groupBy("msg_partition")
        .agg(F.count_distinct("msg_offset"), F.max("msg_offset") + 1)
    )
    assert all(count == end_offset for _, count, end_offset in tuples(offsets))


def test_order_timeline_has_bounded_task_size(spark, large_for_its_tasks):
    assert (
        measure_shuffle(
            spark, lambda: build_order_timeline(large_for_its_tasks).collect()
        ).most_rows_per_task
        < 5000
    )


def test_erasure_updates_gold_from_related_rows_only(spark, tmp_path, monkeypatch):
    lake = Lake(str(tmp_path))
    unchanged_counts = []
    original_corrected = erasure._corrected
    bronze = shop(spark, orders=100, size=5, products=50, customers=20)
    is_shared_order_line = (F.col("order_id") == 3) & (F.col("add_to_cart_order") == 1)
    bronze.withColumn(
        "user_id", F.when(is_shared_order_line, 4).otherwise(F.col("user_id"))
    ).write.parquet(lake.bronze)
    rebuild.rebuild_layers(spark, lake)

    def spy_corrected(gold, changes, unchanged):
        unchanged_counts.append(unchanged.count())
        return original_corrected(gold, changes, unchanged)

    monkeypatch.setattr(erasure, "_corrected", spy_corrected)
    assert erasure.erase_customers(spark, lake, spark.range(3, 4).toDF("user_id")) == 24
    assert unchanged_counts == [1, 1, 1]
    assert (
        lake.report_table(spark, "hourly_metrics").agg(F.sum("total_orders")).first()[0]
        == 96
    )


def test_itemset_mining_does_not_shuffle_products_absent_from_basket(
    spark, like_a_cluster
):
    baskets = pairs.Baskets(
        shop(spark, orders=40_000, size=3, products=60, customers=10)
    )
    sizes = []
    shuffle_stats = measure_shuffle(
        spark,
        lambda: sizes.extend(
            tuples(mine_frequent_itemsets(baskets, 25, 10**6), "item_count")
        ),
    )
    assert sizes == [(1,)] * 60 + [(2,)] * 1770
    assert shuffle_stats.shuffled_rows < 15 * 120_000


def test_quarantine_does_not_shuffle_lines_of_clean_orders(spark):
    silver = shop(spark, orders=1000, size=20, products=500, customers=10)
    bronze = silver.union(silver.filter("order_id = 5"))
    reasons = []
    shuffle_stats = measure_shuffle(
        spark,
        lambda: reasons.extend(
            tuples(cleaning.get_quarantined_events(bronze, silver), "reason")
        ),
    )
    assert reasons == [("duplicate",)] * 20
    assert shuffle_stats.shuffled_rows < 5000


def test_reorder_prediction_has_bounded_task_size(spark, large_for_its_tasks):
    assert (
        measure_shuffle(
            spark, lambda: predict_reorders(large_for_its_tasks).collect()
        ).most_rows_per_task
        < 5000
    )


def test_gold_rebuild_has_bounded_task_size(spark, tmp_path, large_for_its_tasks):
    large_for_its_tasks.write.parquet(f"{tmp_path}/silver")
    shuffle_stats = measure_shuffle(
        spark,
        lambda: rebuild.rebuild_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold"),
    )
    assert 100 < shuffle_stats.most_rows_per_task < 5000


@pytest.fixture
def many_orders(spark, large_for_its_tasks):
    """Return 20,000 single-line orders, using the same settings as `large_for_its_tasks`."""
    return shop(spark, orders=20_000, size=1, products=1000, customers=200)


def test_order_line_counting_has_bounded_task_size(spark, many_orders):
    assert (
        100
        < measure_shuffle(
            spark, lambda: cleaning.clean_silver_clustered_by_order(many_orders)
        ).most_rows_per_task
        < 5000
    )


def test_rebuild_and_csv_export_have_bounded_task_size(spark, tmp_path, many_orders):
    lake, control_totals = Lake(str(tmp_path)), {}
    many_orders.write.parquet(lake.bronze)

    def rebuild_and_export():
        rebuild.rebuild_layers(spark, lake)
        control_totals.update(
            tuples(
                export_tables(spark, lake, lake.exports, True),
                "table_name",
                "control_total",
            )
        )

    assert measure_shuffle(spark, rebuild_and_export).most_rows_per_task < 5000
    assert control_totals["customer_metrics"] == 20_000


def test_rebuild_and_validation_have_bounded_task_size(spark, tmp_path, many_orders):
    lake, row_counts = Lake(str(tmp_path)), {}
    many_orders.write.parquet(lake.bronze)

    def rebuild_and_validate():
        rebuild.rebuild_silver(spark, lake.bronze, lake.silver)
        rebuild.rebuild_gold(spark, lake.silver, lake.gold)
        row_counts.update(tuples(validate_layers(spark, lake), "layer", "row_count"))

    assert measure_shuffle(spark, rebuild_and_validate).most_rows_per_task < 5000
    assert (row_counts["SILVER"], row_counts["GOLD - CUSTOMER"]) == (20_000, 200)
