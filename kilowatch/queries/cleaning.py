"""Queries that clean tables and prepare readings for training."""

from pyspark.sql import DataFrame, SparkSession

from kilowatch.fields import NUMERIC_COLUMNS
from kilowatch.operators.cleaning import clean
from kilowatch.plans import preparation
from kilowatch.queries import folder
from kilowatch.sources.csv_files import parse_standard_exports
from kilowatch.storage.scratch import new_folder


def clean_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, cap, standardize and write the records from the standard CSV files."""
    csv_input = parse_standard_exports(folder.load_exports(spark, data_dir))
    return preparation.clean_csv(csv_input, new_folder(spark, "cleaned")).drop(
        "line_no"
    )


def clean_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a non-telemetry table, `lineitem`, selecting columns by data type."""
    lineitem_df = spark.read.parquet(folder.path(data_dir, "lineitem"))
    return clean(lineitem_df)


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the archive with column means, in original units."""
    return preparation.impute_readings(folder.readings(spark, data_dir))


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap the archive at three standard deviations and return the values that changed."""
    return preparation.cap_readings(
        folder.readings(spark, data_dir), new_folder(spark, "capped")
    )


def fit_cleaning_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each column's fill value, limits and scaling for reuse on new data."""
    output_dir = new_folder(spark, "cleaning-figures")
    return preparation.save_cleaning_params(
        folder.readings(spark, data_dir), NUMERIC_COLUMNS, output_dir
    )


@folder.empty_without_model(
    "reading_id bigint, meter_id bigint, read_at timestamp_ntz, model_id bigint, "
    + ", ".join(f"{name} double" for name in NUMERIC_COLUMNS)
)
def apply_saved_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive using the current model bundle's cleaning parameters."""
    bundle = folder.load_model_registry(spark, data_dir).current("bundle")
    readings = folder.readings(spark, data_dir)
    return preparation.clean_with_bundle_params(
        readings, bundle, new_folder(spark, "cleaned")
    )


def clean_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive using per-meter statistics."""
    return preparation.clean_readings_per_meter(folder.readings(spark, data_dir))


def build_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered feature vectors with labels, recording the reason for each skipped reading."""
    output_dir = new_folder(spark, "feature-vectors")
    return preparation.store_feature_vectors(
        folder.readings(spark, data_dir), output_dir
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an 80/20 train/test split of the readings that is reproducible on any cluster."""
    return preparation.split_readings(folder.readings(spark, data_dir))
