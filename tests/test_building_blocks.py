"""Tests for shared utilities: skew-safe joins, connected components, block sums, stores and the workspace."""

import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from starsieve.operators.components import connected_components
from starsieve.operators.matching import near_any
from starsieve.operators.ordering import with_ranks, with_running_totals
from starsieve.operators.skew import join_summary
from starsieve.settings import MODEL_BYTES
from starsieve.sources.filesystem import list_names_descending
from starsieve.sources.models import read_network, read_networks
from starsieve.sources.store import Store, Table
from starsieve.workspace import (
    SHUFFLE_CLEANUP_SETTING,
    setting,
    shared_folder,
    temporary_tables,
)
from tests.support import assert_same_rows, fetch, physical_plan


@pytest.fixture
def skewed(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id % 1000) AS key")
    return df, df.filter("key != 5").groupBy("key").agg(
        F.count("*").alias("n"), F.max("id").alias("top")
    )


@pytest.fixture
def store(spark, tmp_path):
    tables = {
        "state": Table("key long, value string", keys=["key"]),
        "log": Table("key long"),
    }
    return Store(spark, str(tmp_path), tables)


def entries(store: Store, *rows: tuple[int, str]) -> dict:
    return dict.fromkeys(
        store.tables,
        store.spark.createDataFrame(rows, "key long, value string").coalesce(1),
    )


def test_join_summary_broadcasts_small_summary(skewed):
    plan = physical_plan(join_summary(*skewed, ["key"], "n"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_join_summary_distributes_hot_key_for_large_summary(
    spark, skewed, tight_limits
):
    df, summary_df = skewed
    joined_df = join_summary(df, summary_df, ["key"], "n", "left")
    assert_same_rows(joined_df, df.join(summary_df, "key", "left"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows_per_partition = fetch(joined_df.select(F.spark_partition_id())).value_counts()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert rows_per_partition.max() < 1.3 * 30_000 / 8


def test_near_any_distributes_skewed_source_across_partitions(
    spark, skewed, tight_limits
):
    history_df = skewed[0].selectExpr("id", "key * 100D AS x")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        nearby_df = near_any(history_df, history_df.select("x").distinct(), {"x": 0.2})
        rows_per_partition = fetch(
            nearby_df.select(F.spark_partition_id())
        ).value_counts()
    assert (
        rows_per_partition.sum() == 30_000
        and rows_per_partition.max() < 1.3 * 30_000 / 8
    )


def test_ranks_and_running_totals_match_window_functions(skewed, tight_limits):
    df = skewed[0].filter("id < 3000")
    over_clause = "OVER (PARTITION BY key ORDER BY id)"
    ranked_df = with_ranks(df, ["key"], ["id"], "place", "size")
    actual_df = with_running_totals(
        ranked_df, "key", "place", {"total": ("sum", "id"), "mix": ("bit_xor", "id")}
    )
    window_exprs = [
        f"{function} {over_clause}"
        for function in ("row_number()", "sum(id)", "bit_xor(id)")
    ]
    window_exprs.insert(1, "count(*) OVER (PARTITION BY key)")
    assert_same_rows(
        actual_df, df.selectExpr("*", *window_exprs).toDF(*actual_df.columns)
    )


def test_temporary_tables_deletes_files_and_restores_config_on_exit(spark):
    with temporary_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(5))
        file = Path(urlparse(temp_df.inputFiles()[0]).path)
        assert temp_df.count() == 5 and file.exists()
    assert not file.exists() and spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None


def test_model_size_limit_rejects_only_oversized_models(spark, tables):
    spark.conf.set(MODEL_BYTES.key, 10_000)
    with pytest.raises(ValueError, match="too large"):
        read_networks(spark, tables)
    assert read_network(spark, tables, "small").sizes == (3, 16, 16, 4)
    spark.conf.unset(MODEL_BYTES.key)


def test_connected_components_handles_long_chain_hub_and_pairs(spark, either_route):
    chain = np.random.default_rng(0).permutation(600).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((1000, i) for i in range(1001, 1200)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame(edges, "a long, b long").selectExpr(
        "struct(a AS id) AS a", "struct(b AS id) AS b"
    )
    labels = fetch(
        connected_components(edges_df).selectExpr(
            "node.id AS node", "component.id AS component"
        )
    )
    members = labels.groupby("component").node.agg(sorted)
    assert sorted(members) == [
        list(range(600)),
        list(range(1000, 1200)),
        [2000, 2001],
        [3000],
    ]
    assert all(component in nodes for component, nodes in members.items())


def test_store_upserts_appends_and_skips_duplicate_versions(store):
    assert (store.version, store.read("state").count()) == (-1, 0)
    store.commit(entries(store, (1, "a"), (2, "b")))
    store.commit(entries(store, (2, "c"), (3, "d")))
    store.commit(entries(store, (2, "again")), version=1)
    for _ in ("as committed", "after compaction"):
        assert sorted(store.read("state").collect()) == [
            (1, "a", 0),
            (2, "c", 1),
            (3, "d", 1),
        ]
        assert sorted(store.read("log").collect()) == [(1, 0), (2, 0), (2, 1), (3, 1)]
        store.compact()
    assert all("-merged-" in file for file in store.read("state").inputFiles())
    assert all("-delta-" in file for file in store.read("log").inputFiles())
    store.replace(entries(store, (9, "z")))
    assert store.read("state").collect() == [(9, "z", 2)]


def test_failed_commit_leaves_store_unchanged(store):
    changes = entries(store, (1, "lost"))
    with pytest.raises(SparkRuntimeException):
        store.commit(
            changes
            | {
                "log": changes["log"].selectExpr(
                    "bigint(raise_error('disk full')) AS key"
                )
            }
        )
    assert store.read("state").isEmpty()
    store.commit(entries(store, (2, "kept")))
    assert store.read("state").collect() == [(2, "kept", 0)]


def test_directory_listing_is_sorted_and_skips_hidden_files(spark, tmp_path):
    names = [f"{i:03d}" for i in np.random.default_rng(0).permutation(40)]
    for name in (*names, "_draft", ".hidden"):
        (tmp_path / name).touch()
    assert list(list_names_descending(spark, str(tmp_path))) == sorted(
        names, reverse=True
    )
    assert not list(list_names_descending(spark, str(tmp_path / "absent")))


def test_shared_folder_uses_session_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_folder(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
