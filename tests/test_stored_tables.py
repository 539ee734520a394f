"""Tests that stored tables apply each change exactly once, even when it is replayed, batched or interrupted."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, pmod

from prefspark.jobs.merges import CurrentRatings, MovieProfiles
from prefspark.plans import rating_graph, upkeep, upkeep_sql
from prefspark.schema import RATING_FEED
from prefspark.sources.scratch import materialize, get_scratch_root
from prefspark.sources.stored import EventLog, KeyedTable, AdditiveTable
from prefspark.sources.tables import read_tables, create_local_df
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    to_pandas,
)

COLUMNS = "key long, total long"


def overlapping_batches(feed_df):
    bucket = pmod("event_id", lit(3))
    return [
        feed_df.where(bucket != 0),
        feed_df.where(bucket != 2),
        feed_df.where(bucket != 0),
    ]


def test_additive_upsert_applies_each_version_once_across_snapshots(spark, tmp_path):
    table = AdditiveTable(spark, str(tmp_path), ["key"], COLUMNS, max_changes=2)
    assert (table.version(), collect_sorted_rows(table.read())) == (-1, [])
    for version in (1, 2, 2, 3, 4, 1, 5):
        table.upsert(create_local_df(spark, [(0, 1), (version, 10)], COLUMNS), version)
    assert collect_sorted_rows(table.read()) == [
        (0, 5),
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 10),
        (5, 10),
    ]
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "version=1",
        "version=4",
    ]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], COLUMNS)
    table.initialize(create_local_df(spark, [(1, 1)], COLUMNS))
    uncommitted_dir = tmp_path / "changes" / "after-0" / "version=1" / "attempt=0"
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"key": [1, 7], "total": [99, 99]}), uncommitted_dir / "part-0.parquet"
    )
    before_df = table.read()
    table.upsert(create_local_df(spark, [(1, 2)], COLUMNS))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )


@pytest.mark.parametrize(
    "merge",
    [
        upkeep.users_upsert,
        upkeep.movies_upsert,
        upkeep.latest_ratings_merge,
        upkeep.movie_profiles_refresh,
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, tmp_path, merge):
    first_result = merge(spark, awkward_dir, str(tmp_path))
    files = sorted(tmp_path.rglob("*"))
    second_result = merge(spark, awkward_dir, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == files
    assert_same_rows(second_result, first_result)


@pytest.mark.parametrize("kind", [CurrentRatings, MovieProfiles])
def test_batch_merge_does_not_read_snapshot(spark, awkward_dir, tmp_path, kind):
    history_df, feed_df = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    target = kind(spark, str(tmp_path))
    target.initialize(history_df)
    snapshot_files = list(tmp_path.glob("*/snapshots/*/*/*.parquet"))
    for part_file in snapshot_files:
        part_file.write_bytes(b"corrupted on purpose, so that any read fails")
    target.merge(feed_df)
    assert snapshot_files and target.table.version() == 1


def test_event_log_compaction_preserves_all_events(spark, awkward_dir, tmp_path):
    (feed_df,) = read_tables(spark, awkward_dir, "rating_feed")
    log = EventLog(spark, str(tmp_path), RATING_FEED, fan_in=2)
    batch_id = pmod("event_id", lit(9)) + 1
    for version in range(1, 10):
        log.record(feed_df.where(batch_id <= version), version)
    assert len({path.split("/attempt=")[0] for path in log.read().inputFiles()}) == 2
    assert_same_rows(log.read(), feed_df.distinct())
    assert_same_rows(log.record(feed_df, 3), feed_df.where(batch_id == 3).distinct())


def test_current_ratings_are_independent_of_batching(spark, awkward_dir, tmp_path):
    history_df, feed_df = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    current_ratings = CurrentRatings(spark, str(tmp_path))
    for batch_df in overlapping_batches(feed_df):
        current_ratings.initialize(history_df)
        current_ratings.merge(batch_df)
    assert_same_rows(
        current_ratings.read(), run_sql(upkeep_sql.LATEST_RATINGS_MERGE, awkward_dir)
    )


def test_profiles_recover_from_failure_between_log_write_and_upsert(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def fail_upsert(*_):
        raise InterruptedError

    history_df, feed_df = read_tables(spark, awkward_dir, "ratings", "rating_feed")
    first_batch_df, *remaining_batches = overlapping_batches(feed_df)
    interrupted_profiles = MovieProfiles(spark, str(tmp_path))
    interrupted_profiles.initialize(history_df)
    monkeypatch.setattr(interrupted_profiles.table, "upsert", fail_upsert)
    with pytest.raises(InterruptedError):
        interrupted_profiles.merge(first_batch_df)

    resumed_profiles = MovieProfiles(spark, str(tmp_path))
    for batch_df in remaining_batches:
        resumed_profiles.merge(batch_df)
        assert_same_rows(
            resumed_profiles.read(),
            run_sql(upkeep_sql.MOVIE_PROFILES_REFRESH, awkward_dir),
        )


def test_cleaned_release_has_contiguous_ids_and_correct_row_counts(spark, tmp_path):
    upkeep.cleaned_release(spark, sample_dir(), str(tmp_path))
    tables = {
        name: to_pandas(spark.read.parquet(str(tmp_path / name)))
        for name in ("ratings", "users", "movies")
    }
    for name, key in [("users", "user_id"), ("movies", "item_id")]:
        assert (
            sorted(tables[name][key])
            == sorted(set(tables["ratings"][key]))
            == list(range(1, len(tables[name]) + 1))
        )
    row_counts = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "row_counts")), "table_name", "n_rows"
    )
    assert dict(row_counts) == {name: len(table) for name, table in tables.items()}


def test_written_dense_core_ratings_match_user_degrees(spark, tmp_path):
    core_users_df = rating_graph.dense_core(spark, sample_dir(), str(tmp_path)).where(
        col("subject") == "user"
    )
    ratings_pdf = to_pandas(spark.read.parquet(str(tmp_path / "ratings")))
    user_degrees = ratings_pdf.groupby("user_id")["item_id"].nunique()
    assert user_degrees.to_dict() == dict(
        collect_sorted_rows(core_users_df, "subject_id", "n_partners")
    )


def test_intermediate_tables_are_written_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )
