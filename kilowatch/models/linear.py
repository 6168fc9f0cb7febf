"""A linear model evaluated as a native column expression, for batch and streaming inference."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.errors import ModelError
from kilowatch.fields import FEATURES, LABEL
from kilowatch.functions.expressions import sql_double
from kilowatch.operators.cleaning import CleaningParams

_TERM_FIELDS = ("fill", "low", "high", "center", "weight")


def weighted_sum_sql(
    intercept: float, coefficients: Sequence[float], terms: Sequence[str]
) -> str:
    """Build SQL for the intercept plus the weighted sum of the given SQL terms."""
    products = (
        f"{sql_double(c)} * {term}" for c, term in zip(coefficients, terms, strict=True)
    )
    return "(" + " + ".join([sql_double(intercept), *products]) + ")"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with optional preprocessing.

    A *plain* model uses raw features and fills missing values with 0. A *bundle* also stores the
    `cleaning` parameters from training, with one entry per feature and one for the label. It
    applies the same cleaning at inference and rescales predictions to the label's original units.
    """

    coefficients: tuple[float, ...]
    intercept: float
    cleaning: Mapping[str, CleaningParams] | None = None
    features: tuple[str, ...] = FEATURES
    label: str = LABEL
    model_id: int | None = None
    saved_at: datetime | None = None

    @property
    def kind(self) -> str:
        """The model kind: `plain` or `bundle`."""
        return "plain" if self.cleaning is None else "bundle"

    def figures(self, name: str) -> CleaningParams:
        """Return the cleaning parameters for a feature or the label."""
        return CleaningParams() if self.cleaning is None else self.cleaning[name]

    def check_features(self, expected: Sequence[str] = FEATURES) -> None:
        """Raise `ModelError` unless the model has exactly the expected features, in order."""
        if self.features != tuple(expected) or len(self.coefficients) != len(expected):
            raise ModelError(
                f"the model has {len(self.coefficients)} coefficients for {list(self.features)}, "
                f"but the input provides {list(expected)}"
            )

    def prediction(self) -> Column:
        """Return the prediction expression over the feature columns. The result is never null."""
        if self.cleaning is None:
            terms = [CleaningParams().filled_sql(name) for name in self.features]
            return F.expr(weighted_sum_sql(self.intercept, self.coefficients, terms))
        terms = [self.cleaning[name].cleaned_sql(name) for name in self.features]
        label_params = self.cleaning[self.label]
        scaled_sql = weighted_sum_sql(self.intercept, self.coefficients, terms)
        return F.expr(
            f"{scaled_sql} * {sql_double(label_params.spread)} + {sql_double(label_params.center)}"
        )

    def capped_features(self) -> Column:
        """Count the features per row strictly outside their clipping bounds after imputation."""
        if self.cleaning is None:
            return F.lit(0)
        out_of_bounds = (
            self.cleaning[name].is_outside_sql(name) for name in self.features
        )
        return F.expr(" + ".join(f"int({condition})" for condition in out_of_bounds))

    def id_column(self) -> Column:
        """Return the model version as a literal `model_id` column."""
        return F.lit(self.model_id).cast("bigint").alias("model_id")


def _flatten_params(model: LinearModel) -> dict[str, float]:
    """Flatten a model's parameters to a dict, folding feature and label scaling into the weights."""
    label_params = model.figures(LABEL)
    flat_params = {
        "intercept": model.intercept * label_params.spread + label_params.center
    }
    for name, coefficient in zip(FEATURES, model.coefficients, strict=True):
        params = model.figures(name)
        values = (
            params.fill,
            params.low,
            params.high,
            params.center,
            coefficient / params.spread * label_params.spread,
        )
        flat_params |= {
            f"{name}_{field}": value for field, value in zip(_TERM_FIELDS, values)
        }
    return flat_params


def models_to_array(models: Sequence[LinearModel]) -> Column:
    """Encode models that use the standard features as a constant array for per-row lookup."""
    records = [
        {"model_id": model.model_id} | _flatten_params(model) for model in models
    ]
    fields_ddl = ", ".join(
        f"{name}_{field}: double" for name in FEATURES for field in _TERM_FIELDS
    )
    schema = f"array<struct<model_id: bigint, intercept: double, {fields_ddl}>>"
    return F.from_json(F.lit(json.dumps(records)), schema)


def predict_from_model_column(model_col: str) -> Column:
    """Predict using the `models_to_array` element in `model_col`, or return null if it is null.

    Missing features must be null. The expression's size does not depend on the number of models.
    """

    def term_sql(name: str) -> str:
        fill, low, high, center, weight = (
            f"{model_col}.{name}_{field}" for field in _TERM_FIELDS
        )
        return f"{weight} * (least(greatest(coalesce({name}, {fill}), {low}), {high}) - {center})"

    return F.expr(" + ".join([f"{model_col}.intercept", *map(term_sql, FEATURES)]))
