"""Assembly of feature columns into MLlib vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array

from prefspark.schema import FEATURES


def feature_vector(features: Sequence[Column | str] = FEATURES) -> Column:
    """Assemble the features, in order, into a dense vector. All features must be non-null."""
    return array_to_vector(array(*features).cast("array<double>"))
