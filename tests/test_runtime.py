"""Tests for staging, and for joins and rankings on skewed data where one key holds a third of the rows."""

import os
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from sitecorpus.operators.redirects import follow_chains
from sitecorpus.runtime import files, memory, skew, staging
from sitecorpus.runtime.ranking import top_per_group
from sitecorpus.runtime.session import session_settings
from sitecorpus.runtime.skew import is_broadcastable, lookup_join
from tests.support import assert_same_rows, collect_rows

NUM_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 3 = 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_distributes_hot_and_null_keys_without_losing_rows(
    spark, nothing_is_small, skewed, how
):
    lookup_df = spark.range(0, NUM_ROWS, 2).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_join(skewed, lookup_df, ["key"], how, split_by="id")
        partition_sizes = [
            count
            for _, count in collect_rows(
                joined_df.selectExpr("spark_partition_id() task")
                .groupBy("task")
                .count()
            )
        ]
        assert max(partition_sizes) < sum(partition_sizes) / 4
        assert_same_rows(joined_df, collect_rows(skewed.join(lookup_df, "key", how)))


def test_all_hot_keys_are_salted_with_many_shuffle_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        salt_bucket_counts = skew._count_hot_key_salt_buckets(
            spark.range(150_000).selectExpr("id % 1500 AS key"), "key"
        )
    assert salt_bucket_counts == dict.fromkeys(range(1500), 20)


def test_redirect_chains_through_hot_target_are_not_skewed(spark, nothing_is_small):
    answer_expr = "IF(id = 1, struct('reached' state, -1L fetch_id), struct('redirect' state, 0L fetch_id)) AS answer"
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        chains_df = follow_chains(
            spark.range(NUM_ROWS).selectExpr("id AS fetch_id", answer_expr)
        )
    rows_per_file = [
        count
        for _, count in collect_rows(chains_df.groupBy("_metadata.file_name").count())
    ]
    assert sum(rows_per_file) == NUM_ROWS and max(rows_per_file) < NUM_ROWS / 4
    assert_same_rows(chains_df.groupBy("hops").count(), [(1, 1), (20, NUM_ROWS - 1)])


@pytest.mark.parametrize(
    "value", ["repeat('x', 20000)", "map(1, array(struct(repeat('x', 20000))))"]
)
def test_table_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path, value):
    df = spark.range(2000).selectExpr("id", f"{value} AS value")
    for stored_df in (staging.stage(df), staging.store(df, str(tmp_path / "table"))):
        assert (
            skew.estimate_input_bytes(stored_df) < 1 << 20
            and not is_broadcastable(stored_df)
            and is_broadcastable(stored_df.select("id"))
        )


def test_native_memory_trimming_is_throttled(spark, monkeypatch, caplog):
    monkeypatch.setattr(memory, "_next_trim", 0)
    with caplog.at_level("DEBUG", memory.__name__):
        memory.trim_native_memory(spark)
        memory.trim_native_memory(spark)
    assert sum(record.name == memory.__name__ for record in caplog.records) == 1


def test_only_paths_owned_by_this_process_are_removed(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    owned_path = files.register_owned_path(spark, str(tmp_path / "own"))
    files.write_text(spark, f"{owned_path}/note", "first")
    files.write_text(spark, f"{owned_path}/note", "second")
    assert (
        files.list_folder(spark, owned_path) == ["note"]
        and files.read_text(spark, f"{owned_path}/note") == "second"
    )
    assert files.remove_if_owned(spark, owned_path) and not files.remove_if_owned(
        spark, str(tmp_path / "theirs")
    )
    assert os.listdir(tmp_path) == ["theirs"]
    with pytest.raises(FileExistsError):
        files.register_owned_path(spark, str(tmp_path / "theirs"))


@pytest.mark.parametrize("limit", [0, 3, 2500])
@pytest.mark.parametrize("keys", [[], ["team"]])
def test_top_per_group_handles_ties_and_nulls(spark, keys, limit):
    rows = [(i % 2, None if i > 1500 else i % 700) for i in range(6000)]
    expected = []
    for team in (0, 1) if keys else (None,):
        group_rows = sorted(
            (row for row in rows if team in (None, row[0])),
            key=lambda r: (r[1] is None, -(r[1] or 0), r[0]),
        )
        expected += [(*row, rank) for rank, row in enumerate(group_rows[:limit], 1)]
    df = spark.createDataFrame(rows, "team int, points int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            top_per_group(df, keys, ["points DESC", "team"], limit), expected
        )


def test_staged_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_df = staging.stage(spark.range(3))
    with staging.scratch_scope(spark):
        scoped_df, totals = staging.stage_with_totals(spark.range(4), total="sum(id)")
        path = urlsplit(scoped_df.inputFiles()[0]).path
        assert totals == {"total": 6} and os.path.exists(path)
    assert path.startswith(urlsplit(spark.conf.get("spark.checkpoint.dir", "/")).path)
    assert not os.path.exists(path) and unscoped_df.count() == 3


def test_staging_on_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        staging.new_scratch_path(cluster_session, "stage")
