"""Retraining of the load model: monthly refits from running moments, and drift-triggered training."""

import logging
from collections import Counter
from contextlib import suppress
from dataclasses import astuple, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kilowatch.errors import NoModelError
from kilowatch.fields import FEATURES, LABEL, MEASURES
from kilowatch.functions.numbers import all_finite
from kilowatch.functions.statistics import rmse
from kilowatch.models.linear import LinearModel
from kilowatch.models.registry import read_registry, save_model
from kilowatch.models.solvers import MIN_TRAINING_ROWS, PENALTY, ridge
from kilowatch.operators.moments import Moments
from kilowatch.operators.split import is_held_out
from kilowatch.plans.drift import BIN_COUNTS_SCHEMA, Baseline
from kilowatch.plans.model_studies import monthly_moments, cumulative_moments
from kilowatch.plans.training import fit_archive
from kilowatch.session import create_small_df
from kilowatch.sources.messages import decode_well_formed
from kilowatch.storage.filesystem import is_complete
from kilowatch.storage.tables import read_table, replace_partitions
from kilowatch.streaming.runner import (
    BatchStateTable,
    start_foreach_batch,
    write_batch_once,
)

log = logging.getLogger(__name__)

_VERSIONS_SCHEMA = (
    "month_start date, term string, coefficient double, train_rows bigint"
)
_OUTCOME_SCHEMA = (
    "action string, serving_model_id bigint, serving_rmse_kw double, candidate_rmse_kw double, "
    "promoted_model_id bigint"
)
_DECISIONS_SCHEMA = (
    "batch_no bigint, live_values bigint, drifted_columns string, max_psi double, "
    + _OUTCOME_SCHEMA
)
_TRAININGS_SCHEMA = (
    f"batch_no bigint, archive_rows bigint, candidate_id bigint, {_OUTCOME_SCHEMA}"
)


def start_monthly_refits(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    penalty: float = PENALTY,
) -> StreamingQuery:
    """Publish a ridge model per `loaded_at` month, fitted on all complete rows through that month.

    The state holds one set of moments per month, so each reading is processed once and every
    version matches a batch fit. Each batch republishes its earliest month and all later months.
    """
    state = BatchStateTable(checkpoint, "month_start date, packed array<double>")

    def refit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous_state = state.before(spark, batch_id).collect()
        moments_by_month = {
            month: Moments.unpack(packed) for month, packed in previous_state
        }
        batch_moments = monthly_moments(batch, "loaded_at")
        for month, moments in batch_moments.items():
            moments_by_month[month] = (
                moments_by_month[month] + moments
                if month in moments_by_month
                else moments
            )
        versions = [
            (month, *term, moments.rows)
            for month, moments in cumulative_moments(moments_by_month)
            if batch_moments
            and month >= min(batch_moments)
            and moments.rows >= MIN_TRAINING_ROWS
            for term in ridge(moments, penalty).terms(FEATURES)
        ]
        replace_partitions(
            create_small_df(spark, versions, _VERSIONS_SCHEMA), output, "month_start"
        )
        state_rows = (
            (month, moments.pack()) for month, moments in moments_by_month.items()
        )
        state.save(
            create_small_df(spark, state_rows, state.schema).coalesce(1), batch_id
        )

    return start_foreach_batch(readings, refit, checkpoint, interval)


def read_monthly_versions(spark: SparkSession, output: str) -> DataFrame:
    """Read the model versions published by `start_monthly_refits`, one row per month and term."""
    return read_table(spark, output, _VERSIONS_SCHEMA)


@dataclass(frozen=True)
class DriftPolicy:
    """Thresholds for retraining and model promotion.

    Drift is checked once any measure has accumulated `min_values` live values. A population
    stability index (PSI) indicates drift if it is significant for the sample size and exceeds
    `max_psi`; 0.1 is the conventional threshold for a moderate shift. Retraining requires the
    archive's row count to have changed by more than the fraction `min_growth`. A candidate is
    promoted if it reduces the serving model's validation error by at least the fraction `min_gain`.
    """

    min_values: int = 200
    max_psi: float = 0.1
    min_growth: float = 0.01
    min_gain: float = 0.01


@dataclass(frozen=True)
class DriftOutcome:
    """The result of a drift check: `no_drift`, `awaiting_readings`, `kept` or `promoted`."""

    action: str
    serving_model_id: int | None = None
    serving_rmse_kw: float | None = None
    candidate_rmse_kw: float | None = None
    promoted_model_id: int | None = None


def _compute_validation_rmse(
    validation_df: DataFrame, *models: LinearModel | None
) -> list[float | None]:
    """Compute each model's RMSE in kW on the labelled rows in one pass; None for a missing model."""
    names = [f"error_{i}" for i in range(len(models))]
    residuals = (
        F.col(LABEL) - (model.prediction() if model else F.lit(None))
        for model in models
    )
    labelled = validation_df.filter(all_finite([LABEL]))
    return list(labelled.select(*residuals).toDF(*names).agg(*map(rmse, names)).first())


class DriftMonitor:
    """The `foreachBatch` handler for `start_drift_monitor`.

    Each training run and its model are recorded in the checkpoint before promotion, so a restart
    does not repeat the training and a replayed batch completes any interrupted promotion.
    """

    def __init__(
        self,
        archive_path: str,
        models: str,
        promoted: str,
        output: str,
        checkpoint: str,
        policy: DriftPolicy,
    ) -> None:
        self._archive = archive_path
        self._models = models
        self._promoted = promoted
        self._output, self._policy = output, policy
        self._trainings = f"{checkpoint}/trainings"
        self._candidates = f"{checkpoint}/candidates"
        self._gathered = BatchStateTable(checkpoint, BIN_COUNTS_SCHEMA)
        self._baseline: Baseline | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._baseline = self._baseline or Baseline(spark.read.parquet(self._archive))
        bin_counts = (
            self._baseline.bin_counts(decode_well_formed(batch, MEASURES))
            .union(self._gathered.before(spark, batch_id))
            .groupBy("position", "bin")
            .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
            .collect()
        )
        measure_counts = Counter()
        for row in bin_counts:
            measure_counts[row.position] += row["count"]
        if (
            live_values := max(measure_counts.values(), default=0)
        ) >= self._policy.min_values:
            self._decide(
                spark,
                batch_id,
                live_values,
                self._baseline.significant_shifts(bin_counts),
            )
            bin_counts = []
        self._gathered.save(
            create_small_df(spark, bin_counts, BIN_COUNTS_SCHEMA).coalesce(1), batch_id
        )

    def _decide(
        self,
        spark: SparkSession,
        batch_id: int,
        live_values: int,
        shifts: dict[str, float],
    ) -> None:
        drifted = [name for name, psi in shifts.items() if psi > self._policy.max_psi]
        has_trained = is_complete(spark, f"{self._trainings}/batch_id={batch_id}")
        outcome = (
            self._retrain(spark, batch_id)
            if drifted or has_trained
            else DriftOutcome("no_drift")
        )
        log.info("batch %d, drift in %s: %s", batch_id, drifted or "nothing", outcome)
        drift_summary = (
            batch_id,
            live_values,
            ",".join(drifted),
            max(shifts.values(), default=0.0),
        )
        decision = create_small_df(
            spark, [(*drift_summary, *astuple(outcome))], _DECISIONS_SCHEMA
        )
        write_batch_once(decision, self._output, batch_id, "parquet")

    def _retrain(self, spark: SparkSession, batch_id: int) -> DriftOutcome:
        """Retrain if the archive has changed enough since the last run; promote a better candidate."""
        training_runs = read_table(spark, self._trainings, _TRAININGS_SCHEMA)
        last_run = training_runs.orderBy(F.desc("batch_no")).first()
        if last_run is None or last_run.batch_no != batch_id:
            archive = spark.read.parquet(self._archive)
            row_count = archive.count()
            previous_count = last_run.archive_rows if last_run else 0
            if (
                row_count < MIN_TRAINING_ROWS
                or abs(row_count - previous_count)
                <= previous_count * self._policy.min_growth
            ):
                return DriftOutcome("awaiting_readings")
            candidate_id, outcome = self._train(archive)
            last_run, self._baseline = (
                batch_id,
                row_count,
                candidate_id,
                *astuple(outcome),
            ), None
            record = create_small_df(spark, [last_run], _TRAININGS_SCHEMA)
            write_batch_once(record, self._trainings, batch_id, "parquet")

        candidate_id = last_run[2]
        outcome = DriftOutcome(*last_run[3:])
        if outcome.action == "promoted":
            self._promote(spark, candidate_id, outcome.promoted_model_id)
        return outcome

    def _train(self, archive: DataFrame) -> tuple[int, DriftOutcome]:
        """Train and save a candidate; return its id and its evaluation against the serving model."""
        spark = archive.sparkSession
        is_validation = is_held_out("reading_id")
        registry = read_registry(spark, self._models, self._promoted)
        serving_model = None
        with suppress(NoModelError):
            serving_model = registry.current()
        candidate = save_model(
            spark, fit_archive(archive.filter(~is_validation))[0], self._candidates
        )
        serving_rmse, candidate_rmse = _compute_validation_rmse(
            archive.filter(is_validation), serving_model, candidate
        )
        outcome = DriftOutcome(
            "kept",
            serving_model and serving_model.model_id,
            serving_rmse,
            candidate_rmse,
        )
        if candidate_rmse is not None and (
            serving_rmse is None
            or candidate_rmse <= serving_rmse * (1 - self._policy.min_gain)
        ):
            outcome = replace(
                outcome, action="promoted", promoted_model_id=registry.next_id()
            )
        return candidate.model_id, outcome

    def _promote(self, spark: SparkSession, candidate_id: int, model_id: int) -> None:
        promoted_versions = read_registry(spark, self._promoted).versions
        if promoted_versions.filter(F.col("model_id") == model_id).isEmpty():
            candidate = read_registry(spark, self._candidates).version(candidate_id)
            save_model(
                spark,
                replace(candidate, model_id=model_id, saved_at=None),
                self._promoted,
            )


def start_drift_monitor(
    messages: DataFrame,
    archive_path: str,
    models: str,
    output: str,
    checkpoint: str,
    interval: timedelta | None = None,
    policy: DriftPolicy = DriftPolicy(),
    promoted: str | None = None,
) -> StreamingQuery:
    """Monitor a stream for drift from the archive, retrain on drift, and log each decision.

    Live messages are unlabelled, so a candidate is trained on 80% of the current archive and
    compared with the latest valid model on the rest. A better candidate is saved to the model
    table `promoted` (default: `models`), from which `start_rolling_scoring` serves it.
    """
    monitor = DriftMonitor(
        archive_path, models, promoted or models, output, checkpoint, policy
    )
    return start_foreach_batch(messages, monitor, checkpoint, interval)


def read_drift_decisions(spark: SparkSession, output: str) -> DataFrame:
    """Read the `start_drift_monitor` log: the drift detected and `action` taken at each check."""
    return read_table(spark, output, _DECISIONS_SCHEMA)
