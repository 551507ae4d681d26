"""Retrain the model used by a scoring stream.

Scoring and training share only a model path and a predictions table, so they can run in the same
application or separately. Models are replaced atomically, so the stream never blocks on training
or loads a partially written model. Each row is scored before its inspection result is used for
training, so the stored predictions of every model version are free of label leakage.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from wattsleuth.models import experiments, store
from wattsleuth.models.training import BALANCED_FOREST, Learner, fit
from wattsleuth.schema import BASIC_FEATURES
from wattsleuth.sources import versions
from wattsleuth.streaming.scoring import LabelledScoring

MAX_F1_DROP = 0.02
HOLDOUT_MODULUS = 5


class LatestModelScorer:
    """Scores rows with the latest model saved at a path and adds a `model_version` column."""

    def __init__(self, spark: SparkSession, model_path: str):
        self._spark, self._path = spark, model_path
        self._version = self._model = None

    def score(self, df: DataFrame) -> DataFrame:
        version = versions.get_current_version(self._spark, self._path, "model")
        if version != self._version:
            self._model, self._version = (
                store.load_model(self._spark, version.folder),
                version,
            )
        return self._model.score(df).withColumn("model_version", lit(version.number))


@dataclass(frozen=True)
class ModelRetrainer:
    """Trains on a base feature `matrix` plus the streamed results and replaces the saved model.

    Training is skipped until `min_new_results` rows have arrived since the saved model was
    trained, so it is safe to run on any schedule or after a restart. A fifth of the new rows is
    held out, and the saved model is kept if the challenger's holdout F1 is lower by more than
    `max_f1_drop` plus a noise margin. Holdout rows are included in the next training run.
    """

    matrix: DataFrame
    model_path: str
    learner: Learner = BALANCED_FOREST
    min_new_results: int = 1
    max_f1_drop: float = MAX_F1_DROP

    def run(self, scored_df: DataFrame | None) -> dict:
        """Retrain, including `scored_df` if given, and return the `replaced` flag and metrics."""
        spark = self.matrix.sparkSession
        path = self.model_path
        base_df = self.matrix.select("row_no", *BASIC_FEATURES, "inspected")
        streamed_df = (
            base_df.limit(0)
            if scored_df is None
            else scored_df.select(*base_df.columns)
        )
        high_water_mark = store.load_model_card(spark, path).get("last_row_no")
        is_new = (
            lit(True) if high_water_mark is None else col("row_no") > high_water_mark
        )
        new_row_count, last_row_no = streamed_df.agg(
            count_if(is_new), F.max("row_no")
        ).first()
        metrics = {"new_results": new_row_count, "last_row_no": last_row_no}

        has_model = versions.latest(spark, path) is not None
        if has_model and new_row_count < self.min_new_results:
            return {"replaced": False, **metrics}
        row_hash = xxhash64(lit(self.learner.seed), "row_no")
        is_holdout = is_new & (pmod(row_hash, lit(HOLDOUT_MODULUS)) == 0)
        challenger = fit(
            base_df.unionByName(streamed_df.filter(~is_holdout)),
            BASIC_FEATURES,
            self.learner,
        )
        if has_model:
            models = {"saved_f1": store.load_model(spark, path), "new_f1": challenger}
            scores = experiments.compare_models(
                streamed_df.filter(is_holdout), models
            ).collect()
            metrics.update({row.model_name: row.f1 for row in scores})
            # About two standard errors, so a small holdout doesn't reject a model by chance.
            noise_margin = max(1, scores[0].tp + scores[0].fn) ** -0.5
            if (
                metrics["saved_f1"] - metrics["new_f1"]
                > self.max_f1_drop + noise_margin
            ):
                return {"replaced": False, **metrics}
        store.save_model(spark, challenger, path, learner=self.learner, **metrics)
        return {"replaced": True, **metrics}


class ScoringWithRetraining(LabelledScoring):
    """A scoring stream that retrains its model in a background thread, one run at a time."""

    def __init__(self, spark: SparkSession, folder: str, retrainer: ModelRetrainer):
        super().__init__(spark, folder, self._score_and_retrain)
        self._retraining = retrainer
        self._latest = LatestModelScorer(spark, retrainer.model_path)
        self._trainer = ThreadPoolExecutor(max_workers=1)
        self._fit = None
        if versions.latest(spark, retrainer.model_path) is None:
            retrainer.run(None)

    def await_retraining(self) -> None:
        """Wait for any training run in progress and re-raise its exception if it failed."""
        if self._fit is not None:
            self._fit.result()

    def _score_and_retrain(self, df: DataFrame) -> DataFrame:
        """Score a batch with the latest model before starting to retrain on earlier batches."""
        scored_df = self._latest.score(df)
        if self.predictions.exists() and (self._fit is None or self._fit.done()):
            self.await_retraining()
            self._fit = self._trainer.submit(
                self._retraining.run, self.predictions.read()
            )
        return scored_df
