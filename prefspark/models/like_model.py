"""A like classifier that bundles the feature order, scaling and a tree ensemble, saved and loaded together."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from prefspark.models.binning import value_cells
from prefspark.models.boosting import BoostedTrees, BoostingSettings, BoostingTrainer
from prefspark.models.forest import Forest, ForestSettings, ForestTrainer
from prefspark.operators.ordering import with_rank
from prefspark.operators.scaling import Scaler
from prefspark.session import parallel_map, run_concurrently
from prefspark.sources import filesystem
from prefspark.sources.tables import create_local_df, write_table

Settings = ForestSettings | BoostingSettings

# The study's two models. Ties in model comparison go to the first.
MODELS: Mapping[str, Settings] = {
    "random_forest": ForestSettings(),
    "boosted_trees": BoostingSettings(),
}
TOP_FEATURES = 15

_DESCRIPTION = (
    "ensemble string, features array<string>, means array<double>, scales array<double>"
)


@dataclass(frozen=True)
class LikeModel:
    """Predicts ``liked`` from unscaled feature columns. A model fitted on empty input has no ensemble."""

    scaler: Scaler
    ensemble: Forest | BoostedTrees | None

    @classmethod
    def fit(cls, train_df: DataFrame, settings: Settings, n_fits: int = 1) -> LikeModel:
        """Fit the scaler and the ensemble on feature table rows, as one of ``n_fits`` concurrent fits."""
        return fit_models(train_df, {"model": settings}, n_fits)["model"]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``like_probability`` and ``prediction``, which is 1 when the probability exceeds 0.5."""
        if self.ensemble is None:
            scored_df = df.withColumn("like_probability", lit(0.5))
        else:
            scored_df = self.ensemble.with_probability(
                df, self.scaler.z_scores(), "like_probability"
            )
        return scored_df.withColumn(
            "prediction", (col("like_probability") > 0.5).cast("int")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, or all zeros if the model has no splits."""
        gains = self.ensemble.feature_gains() if self.ensemble else {}
        total = sum(gains.values()) or 1.0
        return {
            name: gains.get(i, 0.0) / total
            for i, name in enumerate(self.scaler.features)
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model. The description is written last, so an interrupted save is not treated as complete."""
        if self.ensemble:
            self.ensemble.save(path)
        ensemble_type = type(self.ensemble).__name__ if self.ensemble else None
        description = [
            (ensemble_type, self.scaler.features, self.scaler.means, self.scaler.scales)
        ]
        write_table(
            create_local_df(spark, description, _DESCRIPTION), f"{path}/description"
        )

    @staticmethod
    def saved_at(spark: SparkSession, pattern: str) -> list[str]:
        """List the paths that match a glob pattern and contain a complete model."""
        description_paths = filesystem.list_completed_folders(
            spark, f"{pattern}/description"
        )
        return [path.removesuffix("/description") for path in description_paths]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LikeModel:
        """Load a model written by :meth:`save`. Its scores are identical to the original's."""
        ensemble_type, *scaler_params = (
            spark.read.schema(_DESCRIPTION).parquet(f"{path}/description").first()
        )
        ensemble_classes = {
            ensemble_cls.__name__: ensemble_cls
            for ensemble_cls in (Forest, BoostedTrees)
        }
        return cls(
            Scaler(*map(tuple, scaler_params)),
            (
                ensemble_classes[ensemble_type].load(spark, path)
                if ensemble_type
                else None
            ),
        )


class TrainingSet(AbstractContextManager):
    """Feature table rows with a ``fold`` column, counted, scaled, binned and cached once for any number of fits.

    ``n_fits`` is the number of concurrent fits per model. It affects task sizing only, not the results.
    """

    def __init__(self, df: DataFrame, models: Mapping[str, Settings], n_fits: int = 1):
        spark, self._exits = df.sparkSession, ExitStack()
        scaler, fold_sizes = run_concurrently(
            spark, lambda: Scaler.fit(df), df.groupBy("fold").count().collect
        )
        self.scaler = scaler.rounded()
        self._fold_sizes = dict(fold_sizes)
        self.n_rows, features = sum(self._fold_sizes.values()), self.scaler.z_scores()
        histograms = value_cells(df, features)

        def create_trainer(settings: Settings) -> ForestTrainer | BoostingTrainer:
            args = (
                df,
                features,
                "liked",
                "line_no",
                settings,
                self.n_rows,
                col("fold"),
                histograms,
            )
            is_forest = isinstance(settings, ForestSettings)
            return self._exits.enter_context(
                ForestTrainer(*args) if is_forest else BoostingTrainer(*args, n_fits)
            )

        base_settings = {
            name: replace(settings, max_depth=0) for name, settings in models.items()
        }
        distinct_settings = list(dict.fromkeys(base_settings.values()))
        trainers = dict(
            zip(
                distinct_settings,
                parallel_map(spark, create_trainer, distinct_settings),
            )
        )
        self._trainers = {
            name: trainers[base].to_depth(models[name].max_depth)
            for name, base in base_settings.items()
        }

    def fit(self, model: str, without_fold: int = -1) -> LikeModel:
        """Fit the named model on all rows except those in the held-out fold."""
        has_rows = self.n_rows > self._fold_sizes.get(without_fold, 0)
        return LikeModel(
            self.scaler, self._trainers[model].fit(without_fold) if has_rows else None
        )

    def __exit__(self, *_) -> None:
        self._exits.close()


def fit_models(
    train_df: DataFrame, models: Mapping[str, Settings] = MODELS, n_fits: int = 1
) -> dict[str, LikeModel]:
    """Fit several models concurrently with the same training data and scaler."""
    with TrainingSet(
        train_df.withColumn("fold", lit(0)), models, n_fits
    ) as training_set:
        return dict(
            zip(models, parallel_map(train_df.sparkSession, training_set.fit, models))
        )


def feature_importances(
    spark: SparkSession, models: Mapping[str, LikeModel], top: int = TOP_FEATURES
) -> DataFrame:
    """Rank each model's features by importance, breaking ties by name, and flag the first ``top``."""
    rows = [
        (name, *importance)
        for name, model in models.items()
        for importance in model.importances().items()
    ]
    importances_df = create_local_df(
        spark, rows, "model string, feature string, importance double"
    )
    ranked_df = with_rank(
        importances_df,
        [desc("importance"), "feature"],
        "importance_rank",
        within=["model"],
    )
    return ranked_df.withColumn("is_top", col("importance_rank") <= top)
