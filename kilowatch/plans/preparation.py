"""Jobs that clean data and prepare readings for training."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.fields import FEATURES, LABEL, NUMERIC_COLUMNS
from kilowatch.functions.numbers import count_missing, nullify_non_finite
from kilowatch.models.linear import LinearModel
from kilowatch.operators import cleaning
from kilowatch.operators.cleaning import ColumnFit, CleaningParams
from kilowatch.operators.split import SEED, TEST_FRACTION, is_held_out
from kilowatch.session import create_small_df
from kilowatch.sources.archive import without_repeats
from kilowatch.sources.csv_files import CsvInput
from kilowatch.storage.scratch import cached
from kilowatch.storage.tables import replace_table

CLEANING_PARAMS_SCHEMA = (
    "column_name string, missing_values bigint, fill double, low double, high double, "
    "capped_values bigint, center double, spread double"
)

_ID_COLUMNS = ("reading_id", "meter_id", "read_at")


def clean_csv(csv_input: CsvInput, output: str) -> DataFrame:
    """Clean raw records and overwrite the table at `output`. Constant columns become null.

    Files rejected because of their header are listed in `_set_aside` under the table directory.
    """
    with cached(csv_input.records) as records_df:
        stored_df = replace_table(
            cleaning.clean(records_df, constant_as_null=True), output
        )
    csv_input.report_set_aside(output)
    return stored_df


def clean_readings(readings: DataFrame) -> tuple[DataFrame, dict[str, ColumnFit]]:
    """Clean the archive for modelling and return the null-free result with the per-column fits."""
    column_fits = cleaning.fit_cleaning(readings, NUMERIC_COLUMNS)
    return (
        cleaning.apply_cleaning_params(
            readings, cleaning.get_cleaning_params(column_fits)
        ),
        column_fits,
    )


def impute_readings(readings: DataFrame) -> DataFrame:
    """Impute missing values with column means, in original units, and count them in `missing_cells`."""
    missing_count = count_missing(NUMERIC_COLUMNS).alias("missing_cells")
    return cleaning.impute(
        readings.select(*_ID_COLUMNS, *NUMERIC_COLUMNS, missing_count), NUMERIC_COLUMNS
    )


def cap_readings(readings: DataFrame, output: str) -> DataFrame:
    """Write the imputed and capped archive in original units, and return one row per capped value."""
    column_fits = cleaning.fit_limits(readings, NUMERIC_COLUMNS)
    replace_table(cleaning.cap(readings, column_fits), output)

    cleaning_params = cleaning.get_cleaning_params(column_fits)
    has_outlier_sql = " OR ".join(
        params.is_outside_sql(name) for name, params in cleaning_params.items()
    )
    stack_args = ", ".join(
        f"'{name}', {params.filled_sql(name)}, {params.capped_sql(name)}"
        for name, params in cleaning_params.items()
    )
    return (
        without_repeats(readings.filter(has_outlier_sql))
        .selectExpr(
            "*",
            f"stack({len(cleaning_params)}, {stack_args}) AS (column_name, original, capped)",
        )
        .filter("original != capped")
        .selectExpr(
            "reading_id",
            "column_name",
            "meter_id",
            "original AS original_value",
            "capped AS capped_value",
            "IF(original < capped, 'low', 'high') AS side",
        )
    )


def save_cleaning_params(
    df: DataFrame, columns: Sequence[str], output: str
) -> DataFrame:
    """Fit and save the cleaning parameters for `columns`, one row per column."""
    rows = []
    for name, fit in cleaning.fit_cleaning(df, columns).items():
        fill, low, high, center, spread = (
            astuple(fit.figures) if fit.figures else (None,) * 5
        )
        rows.append(
            (
                name,
                fit.missing_values,
                fill,
                low,
                high,
                fit.capped_values,
                center,
                spread,
            )
        )
    return replace_table(
        create_small_df(df.sparkSession, rows, CLEANING_PARAMS_SCHEMA).coalesce(1),
        output,
    )


def load_cleaning_params(
    spark: SparkSession, path: str
) -> Mapping[str, CleaningParams]:
    """Load the output of `save_cleaning_params` for `apply_cleaning_params` on a table or stream."""
    rows = (
        spark.read.schema(CLEANING_PARAMS_SCHEMA)
        .parquet(path)
        .filter("fill IS NOT NULL")
        .collect()
    )
    return {
        r.column_name: CleaningParams(r.fill, r.low, r.high, r.center, r.spread)
        for r in rows
    }


def clean_with_bundle_params(
    readings: DataFrame, bundle: LinearModel, output: str
) -> DataFrame:
    """Deduplicate, clean and write readings using a bundle's cleaning parameters, without refitting."""
    cleaning.validate_columns(readings, bundle.cleaning)
    deduped_df = without_repeats(readings).select(
        *_ID_COLUMNS, bundle.id_column(), *bundle.cleaning
    )
    return replace_table(
        cleaning.apply_cleaning_params(deduped_df, bundle.cleaning), output
    )


def clean_readings_per_meter(readings: DataFrame) -> DataFrame:
    """Clean readings using per-meter statistics, so that large and small sites are comparable."""
    selected_df = readings.select(*_ID_COLUMNS, *NUMERIC_COLUMNS)
    return cleaning.clean_per_key(selected_df, NUMERIC_COLUMNS, "meter_id")


def feature_vectors(readings: DataFrame) -> DataFrame:
    """Return each distinct reading's ordered `features` and `label`, or the reason it was skipped.

    The `outcome` is `kept`, `no_label` or `bad_feature`. Missing values are not imputed.
    """
    first_missing_sql = (
        "CASE "
        + " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in FEATURES)
        + " END"
    )
    outcome_sql = f"""CASE WHEN {LABEL} IS NULL THEN 'no_label'
                       WHEN first_missing IS NOT NULL THEN 'bad_feature' ELSE 'kept' END"""
    return (
        nullify_non_finite(without_repeats(readings), NUMERIC_COLUMNS)
        .withColumn("first_missing", F.expr(first_missing_sql))
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            "reading_id",
            "outcome",
            "first_missing",
            f"IF(outcome = 'kept', array({', '.join(FEATURES)}), NULL) AS features",
            f"IF(outcome = 'kept', {LABEL}, NULL) AS label",
        )
    )


def store_feature_vectors(readings: DataFrame, output: str) -> DataFrame:
    """Store `feature_vectors` as the two tables `rows=kept` and `rows=skipped`, and return both."""
    partition_value = F.expr("IF(outcome = 'kept', 'kept', 'skipped')")
    vectors_df = feature_vectors(readings).withColumn("rows", partition_value)
    return replace_table(vectors_df, output, ["rows"], cluster=False).drop("rows")


def split_readings(
    readings: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each distinct reading to the `train` or `test` split, based only on its ID and the seed."""
    split = F.when(
        is_held_out("reading_id", share=test_fraction, seed=seed), "test"
    ).otherwise("train")
    return without_repeats(readings).select(
        "reading_id", "meter_id", split.alias("side")
    )
