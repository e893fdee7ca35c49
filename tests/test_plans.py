"""Test skew-safe plans for correct results, balanced partitions and scan pruning."""

import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlane.jobs.monthly_store import month_fact
from starlane.operators.changes import monthly_deltas
from starlane.operators.ingest import ORDER_FILES, parse_records
from starlane.operators.star import build_sales_fact
from starlane.plans import joins, narrowing, ordered, scratch
from starlane.plans.joins import key_join, lookup_join
from starlane.plans.parallel import run_concurrently
from starlane.queries import catalogue, customers, sales, star
from starlane.queries.shop import Shop
from starlane.session import using_settings
from starlane.sources import files
from tests.support import (
    NO_BROADCAST_CONFIG,
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(3000, numPartitions=24).selectExpr(
        "id", key_expr, "id * 37 % 11 AS value"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr("nullif(id, 0) AS key", "id * 2 AS found")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_plain_join(skewed, lookup, as_at_scale, how, nulls_match):
    joined = lookup_join(skewed, lookup, "key", how, nulls_match)
    assert "BroadcastHashJoin" in get_executed_plan(
        joined
    ) and "SortMergeJoin" in get_executed_plan(joined)
    assert_same_rows(joined, key_join(skewed, lookup, "key", how, nulls_match))


def test_hot_keys_beyond_limit_are_still_joined(
    skewed, lookup, as_at_scale, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 1)
    assert_same_rows(
        lookup_join(skewed, lookup, "key"), key_join(skewed, lookup, "key", "left")
    )


def test_duplicate_hot_key_rows_are_spread_across_partitions(
    spark, lookup, as_at_scale
):
    duplicates = spark.range(4000, numPartitions=40).selectExpr(
        "least(id + 7, 7) AS key"
    )
    joined = lookup_join(duplicates, lookup, "key").withColumn(
        "task", F.spark_partition_id()
    )
    assert joined.toPandas().task.value_counts().max() < 2000


def test_hot_order_key_avoids_shuffle_and_preserves_filter_pushdown(
    spark, tiny_shop, tmp_path
):
    shop = Shop(spark, tiny_shop)
    copies = F.explode(
        F.sequence(F.lit(1), F.when(F.col("order_id") == "o2", 50_000).otherwise(1))
    )
    shop["order_items"].withColumn("copy", copies).coalesce(1).write.parquet(
        f"{tmp_path}/lines"
    )
    order_items = spark.read.parquet(f"{tmp_path}/lines")
    with using_settings(spark, NO_BROADCAST_CONFIG):
        fact = build_sales_fact(
            order_items, shop["shop_orders"], shop["order_payments"]
        ).where("freight > 0")
        shuffle_branch = get_executed_plan(fact).partition("BroadcastHashJoin")[0]
        assert shuffle_branch.count("Exchange") == 3
        assert get_executed_plan(fact).count("GreaterThan(freight_value,0.00)") == 2
        assert count_shuffled_rows(fact) < 20
        assert fact.count() == 50_003


def test_month_fact_filters_to_month_before_shuffle(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    with using_settings(spark, NO_BROADCAST_CONFIG):
        sources = shop["order_items"], shop["shop_orders"], shop["order_payments"]
        fact = month_fact("2024-02", *sources)
        assert (
            "GreaterThanOrEqual(order_purchase_timestamp,2024-02-01"
            in get_executed_plan(fact)
        )
        assert "LessThan(order_purchase_timestamp,2024-03-01" in get_executed_plan(fact)
        assert count_shuffled_rows(fact) < 0.1 * shop["order_items"].count()


def test_monthly_deltas_shuffle_only_changed_orders(spark, sample_shop):
    shop = Shop(spark, sample_shop)
    changed_orders = scratch.materialize(shop["shop_orders"].limit(3))
    with using_settings(spark, NO_BROADCAST_CONFIG):
        deltas = monthly_deltas(
            shop["shop_orders"], changed_orders, shop["order_items"]
        )
        assert count_shuffled_rows(deltas) < 40


def test_parsing_large_input_does_not_shuffle_raw_records(spark, sample_shop):
    records = Shop(spark, sample_shop)["csv_records"]
    with using_settings(
        spark, NO_BROADCAST_CONFIG | {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    ):
        assert not joins.can_broadcast(records)
        assert count_shuffled_rows(parse_records(records, ORDER_FILES)) == 0


def test_broadcast_requires_known_small_size(spark, lookup):
    assert joins.can_broadcast(lookup.join(lookup.select("key"), "key"))
    assert not joins.can_broadcast(spark.range(10**9))
    assert not joins.can_broadcast(spark.createDataFrame(lookup.rdd, lookup.schema))


@pytest.mark.parametrize(("words", "most"), [(2**22, 1100), (1, 3000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, skewed, as_at_scale, monkeypatch, words, most
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", words)
    lookup_keys = spark.range(10, 50).selectExpr("int(nullif(id, 10)) AS key")
    candidates, rejected = narrowing.split_by_bloom_filter(skewed, lookup_keys)
    assert key_join(rejected, lookup_keys, "key", "semi", nulls_match=True).isEmpty()
    assert_same_rows(candidates.union(rejected), skewed)
    assert candidates.count() <= most


@pytest.mark.parametrize(
    ("key", "words", "any_hot"),
    [
        ("7", 2**22, True),
        ("NULL", 2**22, True),
        ("8", 2**22, False),
        ("id + 8", 1, True),
    ],
    ids=["hot", "hot null", "cold", "hot by a full filter"],
)
def test_prefiltered_sample_keeps_hot_keys_out_of_shuffle(
    spark, skewed, as_at_scale, monkeypatch, key, words, any_hot
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", words)
    lookup_keys = scratch.materialize(
        spark.range(300).selectExpr(f"bigint({key}) AS key").distinct()
    )
    sample = narrowing.prefilter_key_sample(
        joins.KeySample.of(skewed, "key"), lookup_keys
    )
    with using_settings(spark, NO_BROADCAST_CONFIG):
        candidates = narrowing.prefilter_by_keys(skewed, lookup_keys)
        joined = lookup_join(
            candidates, lookup_keys, "key", "semi", nulls_match=True, sample=sample
        )
        assert ("Union" in get_executed_plan(joined)) == any_hot
        assert count_shuffled_rows(joined) < (1400 if words == 1 else 20)
        assert_same_rows(
            joined, key_join(skewed, lookup_keys, "key", "semi", nulls_match=True)
        )


def test_skew_join_supports_mismatched_key_types(skewed, lookup, as_at_scale):
    int_lookup = lookup.withColumn("key", F.col("key").cast("int"))
    assert_same_rows(
        lookup_join(skewed, int_lookup, "key"),
        key_join(skewed, int_lookup, "key", "left"),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, skewed, as_at_scale, keys):
    value = F.col("value")
    sparse_id = F.when(F.col("id") % 601 == 0, F.col("id"))
    with using_settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        groups = ordered.OrderedGroups.of(skewed, keys, [value.desc(), "id"])
    assert groups.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0] < 500
    actual = groups.where(F.col("id") % 7 > 0).with_columns(
        before=ordered.exclusive_running_sum(value),
        whole=ordered.group_sum(value),
        last=ordered.lag_value(F.col("id")),
        next=ordered.lead_value(F.col("id")),
        seen=ordered.last_non_null(sparse_id),
    )
    window = Window.partitionBy(*keys).orderBy(value.desc(), "id")
    expected = skewed.where(F.col("id") % 7 > 0).withColumns(
        {
            "before": F.sum(value).over(window) - value,
            "whole": F.sum(value).over(Window.partitionBy(*keys)),
            "last": F.lag("id").over(window),
            "next": F.lead("id").over(window),
            "seen": F.last(sparse_id, ignorenulls=True).over(window),
        }
    )
    assert_same_rows(actual.rows, expected)


def test_flagged_median_rows_give_exact_median(skewed, as_at_scale):
    counts = skewed.groupBy("key", "value").count()
    median_rows = ordered.flag_median_rows(
        counts, ["key"], ["value"], F.col("count")
    ).where("is_middle")
    assert collect_sorted_rows(
        median_rows.groupBy("key").avg("value")
    ) == collect_sorted_rows(skewed.groupBy("key").agg(F.median("value")))


def test_scans_use_filter_pushdown_and_column_pruning(spark, odd_shop, as_at_scale):
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(sales.top_categories(spark, odd_shop))
    assert "EqualTo(order_status,delivered)" in plan
    assert "struct<order_id:string,product_id:string,price:decimal(18,2)>" in plan
    assert "struct<order_id:string,order_status:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, odd_shop, as_at_scale):
    plan = get_executed_plan(catalogue.top_products_per_category(spark, odd_shop))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("query", [star.fact_sales, customers.customer_profiles])
def test_partitioning_by_order_is_reused(spark, sample_shop, query):
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_executed_plan(query(spark, sample_shop)).count("Exchange") == 3


def test_materialize_writes_to_shared_directory(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    materialized = scratch.materialize(spark.range(5))
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or original_checkpoint_dir
        or tempfile.gettempdir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path for path in materialized.inputFiles()
    )
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_session_temp_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_folder_is_deleted_on_exit(spark):
    with scratch.temporary_folder(spark) as temp_dir:
        files.write_text(spark, f"{temp_dir}/note", "ç")
        assert files.read_text(spark, f"{temp_dir}/note") == "ç"
    assert not files.exists(spark, temp_dir)


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]
