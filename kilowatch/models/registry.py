"""Table-backed model registry for validating, loading and saving model versions."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from itertools import count

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kilowatch.errors import NoModelError
from kilowatch.fields import FEATURES, LABEL, WIRE_NAMES
from kilowatch.functions.expressions import sql_string
from kilowatch.functions.numbers import finite_or_else_sql
from kilowatch.functions.times import time_literal, utc_now
from kilowatch.models.linear import LinearModel
from kilowatch.operators.cleaning import CleaningParams
from kilowatch.session import create_small_df
from kilowatch.storage.filesystem import exists
from kilowatch.storage.tables import append_table

log = logging.getLogger(__name__)

MODELS_SCHEMA = (
    "model_id bigint, saved_at timestamp_ntz, feature_names array<string>, "
    "coefficients array<double>, intercept double, cleaning "
    "array<struct<fill: double, low: double, high: double, center: double, spread: double>>"
)

_INITIAL_PAGE_SIZE = 32


@dataclass(frozen=True)
class Registry:
    """Saved model `versions`, each with a `kind` and, if `unusable`, a validation error in `defect`.

    Validation and filtering run in Spark; only the requested versions are loaded on the driver.
    """

    versions: DataFrame
    features: tuple[str, ...]
    label: str

    def current(self, kind: str = "any") -> LinearModel:
        """Return the latest valid version of the given kind: `plain`, `bundle` or `any`.

        Logs a warning for each newer version that is skipped as invalid.
        """
        allowed_kinds = ("plain", "bundle") if kind == "any" else (kind,)
        for row in _iter_latest_versions(
            self.versions.filter(F.col("kind").isin(*allowed_kinds, "unusable"))
        ):
            if not row.defect:
                return self._model(row)
            log_rejected_model(row.model_id, row.defect)
        raise NoModelError(f"no usable model has been saved (kind: {kind})")

    def version(self, model_id: int) -> LinearModel:
        """Return the version with the given id, raising `NoModelError` if missing or invalid."""
        row = self.versions.filter(F.col("model_id") == model_id).first()
        if row is None or row.defect:
            raise NoModelError(
                f"model {model_id}: {row.defect if row else 'never saved'}"
            )
        return self._model(row)

    def usable_pages(self, page_size: int) -> Iterator[list[LinearModel]]:
        """Yield all valid versions in id order, `page_size` at a time. The last page may be empty."""
        remaining_df = valid_df = self.versions.filter("defect IS NULL")
        while True:
            page = remaining_df.orderBy("model_id").take(page_size)
            yield [*map(self._model, page)]
            if len(page) < page_size:
                return
            remaining_df = valid_df.filter(F.col("model_id") > page[-1].model_id)

    def in_service(self, start: datetime, end: datetime) -> list[LinearModel]:
        """Return each version that was the latest valid one during the period, oldest first."""
        candidates_df = self.versions.filter(
            F.isnull("defect") & (F.col("saved_at") <= time_literal(end))
        )
        models = []
        for row in _iter_latest_versions(candidates_df):
            if not models or row.saved_at < models[-1].saved_at:
                models.append(self._model(row))
            if row.saved_at <= start:
                break
        return models[::-1]

    def rejected(self) -> dict[int, str]:
        """Return the validation error for each invalid version, keyed by model id."""
        return dict(self.versions.select("model_id", "defect").dropna().collect())

    def next_id(self) -> int:
        """Return a model id greater than all existing ids."""
        return max(self.versions.agg(F.max("model_id")).first()[0] or 0, 0) + 1

    def _model(self, row: Row) -> LinearModel:
        entries = zip([*self.features, self.label], row.cleaning or ())
        return LinearModel(
            coefficients=tuple(row.coefficients),
            intercept=row.intercept,
            cleaning={name: CleaningParams(*entry) for name, entry in entries} or None,
            features=self.features,
            label=self.label,
            model_id=row.model_id,
            saved_at=row.saved_at,
        )


def log_rejected_model(model_id: int, reason: str) -> None:
    """Log a warning that a model version was rejected."""
    log.warning("model %d is rejected: %s", model_id, reason)


def _iter_latest_versions(versions_df: DataFrame) -> Iterator[Row]:
    """Yield versions newest first, growing the fetch limit so an early exit collects few rows."""
    sorted_df = versions_df.orderBy(F.desc("saved_at"), F.desc("model_id"))
    offset = 0
    for limit in (_INITIAL_PAGE_SIZE**power for power in count(1)):
        page = sorted_df.take(limit)
        yield from page[offset:]
        if (offset := len(page)) < limit:
            return


def _validation_error_sql(features: Sequence[str]) -> str:
    """Build SQL that returns a saved version's validation error, or null if it is valid."""

    def all_finite_sql(array_sql: str) -> str:
        return (
            f"forall({array_sql}, number -> {finite_or_else_sql('number')} IS NOT NULL)"
        )

    expected_names = ", ".join(
        sql_string(WIRE_NAMES.get(name, name)) for name in features
    )
    is_complete = all_finite_sql("array(e.fill, e.low, e.high, e.center, e.spread)")
    return f"""CASE
        WHEN NOT feature_names <=> array({expected_names})
            THEN 'its features are not the expected {len(features)}, in order'
        WHEN NOT array_size(coefficients) <=> {len(features)}
            THEN 'it does not have one coefficient per feature'
        WHEN NOT {all_finite_sql("array_append(coefficients, intercept)")}
            THEN 'a coefficient or the intercept is missing'
        WHEN cleaning IS NULL THEN NULL
        WHEN size(cleaning) != {len(features) + 1} OR NOT forall(cleaning, e -> {is_complete})
            THEN 'its cleaning figures are incomplete'
        WHEN NOT forall(cleaning, e -> e.low <= e.high AND e.spread > 0)
            THEN 'a cleaning entry has crossed limits or a spread that is not positive'
        END"""


def read_registry(
    spark: SparkSession,
    *paths: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> Registry:
    """Read the versions currently in one or more model tables, treating missing tables as empty."""
    if existing_paths := [path for path in dict.fromkeys(paths) if exists(spark, path)]:
        models_df = spark.read.schema(MODELS_SCHEMA).parquet(*existing_paths)
    else:
        models_df = create_small_df(spark, [], MODELS_SCHEMA)
    kind = F.expr(
        "IF(defect IS NOT NULL, 'unusable', IF(cleaning IS NULL, 'plain', 'bundle'))"
    )
    versions_df = models_df.withColumn(
        "defect", F.expr(_validation_error_sql(features))
    ).withColumn("kind", kind)
    return Registry(versions_df, tuple(features), label)


def save_model(spark: SparkSession, model: LinearModel, path: str) -> LinearModel:
    """Append a version with its feature order and cleaning parameters, then reload and return it.

    If unset, `model_id` defaults to the table's next id and `saved_at` to the current time.
    """
    if model.model_id is None:
        model = replace(model, model_id=read_registry(spark, path).next_id())
    columns = (*model.features, model.label)
    row = (
        model.model_id,
        model.saved_at or utc_now(),
        [WIRE_NAMES.get(name, name) for name in model.features],
        model.coefficients,
        model.intercept,
        model.cleaning and [astuple(model.cleaning[name]) for name in columns],
    )
    append_table(create_small_df(spark, [row], MODELS_SCHEMA), path)
    registry = read_registry(spark, path, features=model.features, label=model.label)
    return registry.version(model.model_id)


def from_spark_ml(path: str) -> LinearModel:
    """Load a Spark ML `LinearRegressionModel` that uses the standard features as a plain model."""
    spark_model = LinearRegressionModel.load(path)
    model = LinearModel(
        tuple(spark_model.coefficients.toArray().tolist()), spark_model.intercept
    )
    model.check_features()
    return model
