"""Shared fixtures: the Spark session and small test datasets."""

from __future__ import annotations

import pytest

from prefspark.schema import GENRE_FLAGS, MOVIES, USERS
from prefspark.session import local_session
from prefspark.sources.tables import create_local_df
from tests import awkward_tables

pytest.register_assert_rewrite("tests.support")

RATING_COLUMNS = "line_no long, user_id long, item_id long, rating int, rated_ts long"


@pytest.fixture(scope="session")
def spark():
    session = local_session()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of tables with skewed keys, duplicates, nulls and boundary values of every type."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory with an empty version of every table."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), max_rows=0)


@pytest.fixture(scope="session")
def ratings(spark):
    """Ten ratings whose statistics can be checked by hand."""
    rows = [
        (1, 10, 5),
        (2, 10, 4),
        (1, 20, 3),
        (3, 30, 2),
        (1, 30, 4),
        (2, 20, 1),
        (4, 10, 3),
        (1, 40, 2),
        (3, 10, 5),
        (2, 30, 4),
    ]
    return create_local_df(
        spark,
        [(line_no, *row, 1000 + line_no) for line_no, row in enumerate(rows, 1)],
        RATING_COLUMNS,
    )


@pytest.fixture(scope="session")
def movies(spark):
    catalogue = {
        (10, "Café Nord"): {"is_action", "is_comedy"},
        (20, "Quiet Field"): {"is_drama"},
        (30, "Orbit Nine"): {"is_action", "is_sci_fi"},
        (40, "Lost Reel"): {"is_unknown"},
        (50, "Unseen"): {"is_comedy"},
    }
    flags = ("is_unknown", *GENRE_FLAGS)
    rows = [
        (*movie, None, None, None, *(int(flag in genres) for flag in flags))
        for movie, genres in catalogue.items()
    ]
    return create_local_df(spark, rows, MOVIES)


@pytest.fixture(scope="session")
def users(spark):
    # These user records are synthetic.
    rows = [
        (1, 30, "M", "analyst", "01234"),
        (2, 22, "F", "student", "A1B2C"),
        (3, 45, "F", "none", "99999"),
        (4, 61, "X", "retired", "55555"),
        (5, 19, "M", "student", None),
    ]
    return create_local_df(spark, rows, USERS)
