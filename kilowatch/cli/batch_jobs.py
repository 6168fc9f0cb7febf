"""Batch job entry points."""

from typing import Annotated, Literal

from pyspark.sql import DataFrame, SparkSession

from kilowatch.cli import options as opt
from kilowatch.errors import SettingsError
from kilowatch.fields import ALERT_THRESHOLD_KW
from kilowatch.models.registry import from_spark_ml, read_registry, save_model
from kilowatch.models.solvers import PENALTY
from kilowatch.operators.cleaning import apply_cleaning_params, cleanable_columns
from kilowatch.operators.split import SEED
from kilowatch.operators.summaries import describe_table
from kilowatch.plans import (
    archive_upkeep,
    csv_intake,
    dashboard,
    evaluation,
    exploration,
    message_log,
    prediction_history,
    preparation,
    training,
)
from kilowatch.queries.catalog import all_queries
from kilowatch.sources.csv_files import read_csv, read_exports
from kilowatch.sources.folders import list_folders
from kilowatch.storage.tables import replace_table
from kilowatch.streaming import activity, alerts, labelling, live_tables
from kilowatch.streaming.recovery import rebuild_dashboard

_MAX_DISPLAY_ROWS = 200
_LIVE_TABLES = {
    "count-meters": activity.read_reporting_counts,
    "keep-view": live_tables.read_dashboard_view,
    "keep-readings": live_tables.read_live_readings,
    "keep-windows": live_tables.read_window_load,
    "label-readings": labelling.read_labelled_readings,
    "score-and-alert": alerts.read_alert_states,
    "track-sessions": activity.read_sessions,
}


def _read_file_listing(spark: SparkSession, path: str, layout: str) -> DataFrame:
    return (
        list_folders(spark, path) if layout == "folders" else spark.read.parquet(path)
    )


def clean(
    spark: SparkSession,
    raw: opt.RawCsvPath,
    cleaned: opt.CleanedPath,
    layout: opt.CsvLayout = "files",
) -> None:
    """Impute, clip and standardise the numeric columns of raw CSV, and write the cleaned table."""
    preparation.clean_csv(read_csv(spark, raw, layout), cleaned)


def fit_cleaning(
    spark: SparkSession, table: opt.TablePath, figures: opt.CleaningStatsPath
) -> None:
    """Fit and save cleaning parameters for a table's int and double columns."""
    df = spark.read.parquet(table)
    preparation.save_cleaning_params(df, cleanable_columns(df), figures).show(
        _MAX_DISPLAY_ROWS
    )


def apply_cleaning(
    spark: SparkSession,
    table: opt.TablePath,
    figures: opt.CleaningStatsPath,
    cleaned: opt.CleanedPath,
) -> None:
    """Apply saved cleaning parameters to a table without refitting."""
    params = preparation.load_cleaning_params(spark, figures)
    replace_table(apply_cleaning_params(spark.read.parquet(table), params), cleaned)


def describe(spark: SparkSession, table: opt.TablePath) -> None:
    """Show summary statistics for a table's numeric and string columns."""
    describe_table(spark.read.parquet(table)).show(_MAX_DISPLAY_ROWS)


def explore(
    spark: SparkSession,
    cleaned: opt.CleanedPath,
    raw: opt.RawCsvPath,
    output: opt.OutputPath,
    layout: opt.CsvLayout = "files",
) -> None:
    """Report statistics, load profiles and correlations on cleaned data, or raw CSV as fallback."""
    result = exploration.explore_with_fallback(
        spark, cleaned, lambda: read_csv(spark, raw, layout).records, output
    )
    print(f"source: {result.source}")
    result.report.show(_MAX_DISPLAY_ROWS, truncate=False)


def clean_and_explore(
    spark: SparkSession,
    readings: opt.ReadingsPath,
    cleaned: opt.CleanedPath,
    output: opt.OutputPath,
) -> None:
    """Clean the archive, then run exploratory analysis on the cleaned table."""
    result = exploration.clean_and_explore(
        spark.read.parquet(readings), cleaned, output
    )
    print(f"source: {result.source}")
    result.report.show(_MAX_DISPLAY_ROWS, truncate=False)


def train(
    spark: SparkSession,
    raw: opt.RawCsvPath,
    cleaned: opt.CleanedPath,
    models: opt.ModelsPath,
    layout: opt.CsvLayout = "files",
    penalty: opt.RidgePenalty = PENALTY,
    seed: Annotated[int, "seed of the split into training and test records"] = SEED,
) -> None:
    """Clean raw CSV, fit and evaluate the ridge load model, and save it as a new version."""
    result = training.train_on_csv(
        read_csv(spark, raw, layout), cleaned, models, penalty, seed
    )
    print(f"saved model {result.model.model_id}")
    result.to_table(spark).show(_MAX_DISPLAY_ROWS, truncate=False)


def train_on_archive(
    spark: SparkSession,
    readings: opt.ReadingsPath,
    models: opt.ModelsPath,
    penalty: opt.RidgePenalty = PENALTY,
) -> None:
    """Fit the ridge load model on the whole archive and save it as a new version."""
    bundle, rmse = training.fit_archive(spark.read.parquet(readings), penalty)
    print(
        f"saved model {save_model(spark, bundle, models).model_id}, RMSE {rmse:.4f} z-units"
    )


def import_model(
    spark: SparkSession,
    folder: Annotated[str, "a saved Spark ML LinearRegressionModel"],
    models: opt.ModelsPath,
) -> None:
    """Register a Spark ML linear regression trained on the 14 features as a `plain` model."""
    print(f"saved model {save_model(spark, from_spark_ml(folder), models).model_id}")


def backfill(
    spark: SparkSession,
    readings: opt.ReadingsPath,
    models: opt.ModelsPath,
    output: opt.OutputPath,
    kind: opt.ModelKind = "bundle",
) -> None:
    """Backfill predictions for archived readings into a table partitioned by month."""
    model = read_registry(spark, models).current(kind)
    evaluation.backfill_predictions(spark.read.parquet(readings), model, output)


def import_csv(
    spark: SparkSession,
    exports: Annotated[str, "Parquet table of CSV files"],
    output: opt.OutputPath,
) -> None:
    """Ingest CSV files with different headers into a single typed table."""
    files = read_exports(spark, exports)
    csv_intake.import_exports(files, f"{output}/records", f"{output}/quarantine")


def merge(
    spark: SparkSession,
    readings: opt.ReadingsPath,
    output: opt.OutputPath,
    period: opt.PartitionPeriod = "day",
) -> None:
    """Upsert a batch of readings into a table, keeping the latest correction of each reading."""
    archive_upkeep.upsert_readings(spark.read.parquet(readings), output, period)


def decode(
    spark: SparkSession, messages: opt.MessagesPath, output: opt.OutputPath
) -> None:
    """Decode the message log into a typed table partitioned by date received."""
    message_log.decode_to_table(spark.read.parquet(messages), output)


def encode(
    spark: SparkSession, readings: opt.ReadingsPath, output: opt.OutputPath
) -> None:
    """Write archived readings as JSON messages, so that history can be replayed."""
    message_log.export_for_replay(spark.read.parquet(readings), output)


def compact(
    spark: SparkSession,
    predictions: opt.PredictionsPath,
    output: opt.OutputPath,
    layout: opt.PredictionLayout = "folders",
) -> None:
    """Compact new prediction files into a single typed history table."""
    prediction_history.compact(_read_file_listing(spark, predictions, layout), output)


def refresh(
    spark: SparkSession,
    predictions: opt.PredictionsPath,
    output: opt.OutputPath,
    layout: opt.PredictionLayout = "folders",
    file_limit: Annotated[int, "newest files read per meter"] = dashboard.FILE_LIMIT,
    row_limit: opt.RowLimit = dashboard.VIEW_ROWS,
    threshold: opt.AlertThreshold = ALERT_THRESHOLD_KW,
    refreshed_at: opt.RefreshTime = None,
) -> None:
    """Rebuild each meter's dashboard view and alert state from its latest prediction files."""
    listing_df = _read_file_listing(spark, predictions, layout)
    dashboard.refresh(
        listing_df, output, file_limit, row_limit, threshold, refreshed_at
    )


def rebuild(
    spark: SparkSession,
    landing: Annotated[str, "folder that the landing job wrote"],
    models: opt.ModelsPath,
    output: opt.OutputPath,
    kind: opt.ModelKind = "any",
    row_limit: opt.RowLimit = dashboard.VIEW_ROWS,
    threshold: opt.AlertThreshold = ALERT_THRESHOLD_KW,
    refreshed_at: opt.RefreshTime = None,
) -> None:
    """Rebuild predictions, the dashboard view and alerts from the landing zone files only."""
    model = read_registry(spark, models).current(kind)
    rebuild_dashboard(spark, landing, model, output, refreshed_at, row_limit, threshold)


def snapshot(
    spark: SparkSession,
    of: Annotated[
        Literal[tuple(_LIVE_TABLES)], "the streaming job whose table is wanted"
    ],
    folder: Annotated[str, "that job's output folder"],
    output: opt.OutputPath,
) -> None:
    """Export the current snapshot of a streaming job's table as plain Parquet."""
    replace_table(_LIVE_TABLES[of](spark, folder), output)


def query(
    spark: SparkSession,
    name: Annotated[str, "a function of kilowatch.queries, such as load_by_hour"],
    data_dir: Annotated[str, "folder that holds the tables as <table>.parquet"],
    output: Annotated[
        str | None, "write the result here as Parquet instead of showing it"
    ] = None,
) -> None:
    """Run a built-in query against a data directory."""
    queries = all_queries()
    if name not in queries:
        raise SettingsError(
            f"there is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data_dir)
    if output is None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
    else:
        replace_table(result_df, output)


JOBS = (
    clean,
    fit_cleaning,
    apply_cleaning,
    describe,
    explore,
    clean_and_explore,
    train,
    train_on_archive,
    import_model,
    backfill,
    import_csv,
    merge,
    decode,
    encode,
    compact,
    refresh,
    rebuild,
    snapshot,
    query,
)
