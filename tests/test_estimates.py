"""Tests that sketch estimates stay within their error bounds of the exact values."""

from __future__ import annotations

import pytest

from prefspark.plans import estimates
from prefspark.plans.exploration_sql import HISTOGRAM_VALUES
from prefspark.plans.features_sql import FEATURE_TABLE
from prefspark.plans.shared_sql import MOVIE_GENRES, floor_divide_sql
from prefspark.schema import SUBJECT_KEYS
from tests.support import run_sql, sample_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return (
        sample_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )


def assert_near_rank(values, estimate, quantile, rank_error):
    tolerance = 1e-9 * max(1, abs(estimate))
    assert (values < estimate - tolerance).sum() <= (quantile + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - rank_error) * len(
        values
    ) - 1


def test_distinct_counts(spark, data_dir):
    [exact] = run_sql(
        """SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_movies,
        count(DISTINCT (user_id, item_id)) FILTER (user_id IS NOT NULL AND item_id IS NOT NULL) AS n_pairs
        FROM ratings""",
        data_dir,
    ).to_pylist()
    [estimate] = estimates.approx_sparsity(spark, data_dir).collect()
    assert estimate.n_rows == exact["n_rows"]
    assert {name: estimate[name] for name in exact} == pytest.approx(
        exact, rel=0.05, abs=2
    )
    n_cells = estimate.n_users * estimate.n_movies
    assert estimate.sparsity == (
        pytest.approx(1 - estimate.n_rows / n_cells) if n_cells else None
    )


def test_iqr_fences_and_outlier_counts(spark, data_dir):
    subjects = dict(
        list(
            run_sql(HISTOGRAM_VALUES, data_dir).to_pandas().groupby("subject")["value"]
        )
    )
    rows = estimates.approx_outlier_fences(spark, data_dir).collect()
    assert {row.subject: row.n_values for row in rows} == {
        name: len(values) for name, values in subjects.items()
    }
    for row in rows:
        for estimate, quantile in [(row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)]:
            assert_near_rank(subjects[row.subject], estimate, quantile, 0.01)
        margin = 1.5 * (row.q3 - row.q1)
        assert (row.lower_fence, row.upper_fence) == pytest.approx(
            (row.q1 - margin, row.q3 + margin)
        )
        assert (
            row.n_outliers
            == (~subjects[row.subject].between(row.lower_fence, row.upper_fence)).sum()
        )


def test_feature_quantiles(spark, data_dir):
    table = run_sql(FEATURE_TABLE, data_dir).to_pandas()
    rows = estimates.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == (30 if len(table) else 0)
    for row in rows:
        assert row.n_rows == len(table)
        assert_near_rank(
            table[row.feature], row.estimate, row.quantile_pct / 100, 0.002
        )


def test_genre_audiences(spark, data_dir):
    exact = run_sql(
        f"""SELECT genre, week_no, count(*) AS weekly_users,
               sum(count(*) FILTER (is_first)) OVER (PARTITION BY genre ORDER BY week_no)::BIGINT AS users_so_far
        FROM (SELECT DISTINCT genre, user_id, {floor_divide_sql("rated_ts", 604800)} AS week_no,
                     week_no = min(week_no) OVER (PARTITION BY genre, user_id) AS is_first
              FROM ratings JOIN {MOVIE_GENRES} USING (item_id) WHERE user_id IS NOT NULL AND rated_ts IS NOT NULL)
        GROUP BY genre, week_no ORDER BY genre, week_no""",
        data_dir,
    ).to_pylist()
    rows = sorted(estimates.approx_genre_audience(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (row["genre"], row["week_no"]) for row in exact
    ]
    for name in ("weekly_users", "users_so_far"):
        assert [row[name] for row in rows] == pytest.approx(
            [row[name] for row in exact], rel=0.05, abs=3
        )


def test_heavy_hitters(spark, data_dir):
    heavy_hitters = estimates.approx_heavy_keys(spark, data_dir).collect()
    for subject, key in SUBJECT_KEYS.items():
        counts = run_sql(
            f"SELECT {key}, count(*) AS n FROM ratings GROUP BY 1", data_dir
        )
        exact = {row[key]: row["n"] for row in counts.to_pylist()}
        n_rows = sum(exact.values())
        exact.pop(None, None)
        estimated_counts = {
            row.subject_id: row.estimated_rows
            for row in heavy_hitters
            if row.subject == subject
        }
        assert {
            key for key, count in exact.items() if count >= 0.005 * n_rows
        } <= estimated_counts.keys()
        for subject_id, estimate in estimated_counts.items():
            assert exact[subject_id] >= 0.003 * n_rows
            assert abs(estimate - exact[subject_id]) <= 0.002 * n_rows
