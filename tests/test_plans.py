"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from millrace.operators.ordering import number_within_key
from millrace.plans.patients import queries as patients
from millrace.plans.search.analysis import simple_terms
from millrace.plans.sensors import queries as sensors
from millrace.plans.shop import queries as shop
from millrace.plans.shop.reports import customers_with_order_pages, open_orders
from millrace.session import settings
from tests.support import get_data_dir, get_final_plan


def get_query_plan(query, spark) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        return get_final_plan(query(spark, get_data_dir("sf0.001")))


@pytest.mark.parametrize(
    "query",
    [
        sensors.active_count_estimate,
        shop.duplicate_keys,
        shop.reorder_list,
        shop.cart_live_value,
        shop.customer_orders_nested,
        patients.stats_by_sex_and_smoking,
    ],
)
def test_plan_avoids_python_udfs_cross_joins_and_single_partitions(spark, query):
    assert not re.search(
        "Python|Pandas|Cartesian|NestedLoop|SinglePartition",
        get_query_plan(query, spark),
    )


def test_scan_uses_predicate_pushdown_and_nested_column_pruning(spark):
    plan = get_query_plan(shop.premium_customers, spark)
    assert "EqualTo(address.city,Berlin)" in plan
    assert "address:struct<city:string>" in plan
    assert "GreaterThanOrEqual(row_id,100)" in get_query_plan(
        patients.label_slice, spark
    )


def test_top_products_prunes_item_fields_and_limits_before_shuffle(spark):
    plan = get_query_plan(shop.top_products_per_category, spark)
    assert (
        "items:array<struct<sku:string,category:string,quantity:int,unit_price_eur:int>>"
        in plan
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_cleaning_shuffles_once_after_map_side_deduplication(spark):
    plan = get_query_plan(sensors.clean_readings, spark)
    assert plan.count("Exchange") == 1
    assert "partial_max_by" in plan


def test_indexing_does_not_shuffle(spark):
    assert "Exchange" not in get_final_plan(
        simple_terms(spark.range(9).withColumn("text", F.hex("id")), "id")
    )


def test_category_revenue_prunes_item_fields(spark):
    expected_read_schema = "ReadSchema: struct<items:array<struct<category:string,quantity:int,unit_price_eur:int>>>"
    assert expected_read_schema in get_query_plan(shop.category_revenue, spark)


@pytest.fixture
def skewed_shop(spark):
    """Yield customers and skewed orders (a third from one customer), with Spark's size thresholds scaled down to match."""
    orders_df = spark.range(180_000).selectExpr(
        "id AS order_id",
        "if(id % 3 = 0, 0, id) AS customer_id",
        "timestamp_seconds(id) AS ordered_at",
        "'paid' AS status",
        "struct(id AS grand_total_eur) AS totals",
    )
    skew_config = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10000",
    }
    with settings(spark, skew_config):
        yield spark.range(3_000).selectExpr(
            "id AS customer_id", "'' AS email"
        ), orders_df


def test_open_orders_uses_skew_join_for_hot_key(skewed_shop):
    customers_df, orders_df = skewed_shop
    assert "skew=true" in get_final_plan(open_orders(orders_df, customers_df))


def test_order_pages_for_hot_key_span_multiple_partitions(skewed_shop):
    pages_df = customers_with_order_pages(*skewed_shop, 50).withColumn(
        "task", spark_partition_id()
    )
    assert len({page.task for page in pages_df.collect() if page.customer_id == 0}) > 3


def test_row_numbering_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_within_key(
            skewed_df, "key", ["id"], "place", block_rows=200
        ).where("place > 0")
        assert (
            max(
                row_count
                for _, row_count in numbered_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 5_000
        )
