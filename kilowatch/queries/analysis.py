"""Exploratory queries on readings: statistics, load profiles, energy, faults and data quality."""

from pyspark.sql import DataFrame, SparkSession

from kilowatch.fields import NUMERIC_COLUMNS
from kilowatch.operators.profiles import load_profile
from kilowatch.operators.summaries import describe, describe_table
from kilowatch.plans import archive_upkeep, demand, exploration, statistics
from kilowatch.queries import folder
from kilowatch.sources.csv_files import RECORD_COLUMNS, parse_standard_exports
from kilowatch.sources.tables import repartition_if_small
from kilowatch.storage.scratch import new_folder
from kilowatch.streaming import activity, live_tables, outliers
from kilowatch.streaming.runner import finish


def _readings_with_meter_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return folder.readings(spark, data_dir).filter("meter_id IS NOT NULL")


def explore_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exploration report from the raw CSV files, since no cleaned table exists yet."""
    base_dir = new_folder(spark, "exploration")

    def read_raw() -> DataFrame:
        return parse_standard_exports(
            folder.load_exports(spark, data_dir)
        ).records.select(*RECORD_COLUMNS)

    result = exploration.explore_with_fallback(
        spark, f"{base_dir}/cleaned", read_raw, f"{base_dir}/results"
    )
    return result.report.drop("row_count", "text")


def clean_then_explore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive, then compute load profiles and correlations in standardized units."""
    base_dir = new_folder(spark, "exploration")
    readings = folder.readings(spark, data_dir)
    output_dirs = f"{base_dir}/cleaned", f"{base_dir}/results"
    report_df = exploration.clean_and_explore(
        readings, *output_dirs, with_statistics=False
    ).report
    return report_df.filter("section != 'records'").drop("text")


def load_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide mean power in kW by hour of day."""
    return load_profile(folder.readings(spark, data_dir), "hour")


def load_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide mean power in kW by weekday (1 = Sunday, 7 = Saturday)."""
    return load_profile(folder.readings(spark, data_dir), "weekday")


def load_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide mean power in kW by month, across all years."""
    return load_profile(folder.readings(spark, data_dir), "month")


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every numeric column of the archive, in original units."""
    return describe(folder.readings(spark, data_dir), NUMERIC_COLUMNS)


def describe_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the numeric and string columns of `lineitem` and `events`."""
    lineitem_stats_df, event_stats_df = (
        describe_table(spark.read.parquet(folder.path(data_dir, table))).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table in ("lineitem", "events")
    )
    return lineitem_stats_df.union(event_stats_df)


def describe_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per meter and column to identify dead or faulty sensors."""
    return describe(
        _readings_with_meter_id(spark, data_dir), NUMERIC_COLUMNS, ["meter_id"]
    )


def load_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide correlations of power with weather, generation and price."""
    return statistics.load_correlations(folder.readings(spark, data_dir))


def load_correlations_by_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-meter correlations of power with weather, generation and price."""
    correlations_df = statistics.load_correlations(
        _readings_with_meter_id(spark, data_dir), ["meter_id"]
    )
    return correlations_df.drop("row_count")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations of all numeric columns to find redundant features."""
    return statistics.correlation_matrix(
        repartition_if_small(folder.readings(spark, data_dir))
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for every numeric column."""
    return statistics.column_quantiles(
        repartition_if_small(folder.readings(spark, data_dir))
    )


def iterated_sigma_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier limits by repeating three-sigma clipping until no outliers remain."""
    return statistics.fit_iterative_limits(folder.readings(spark, data_dir))


def meter_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's mean and peak power by weekday and hour."""
    return demand.weekly_profile(folder.readings(spark, data_dir))


def daily_energy_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily energy use, renewable generation, grid purchases and cost."""
    return demand.daily_energy(folder.readings(spark, data_dir))


def monthly_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hours of each month by fleet-wide demand."""
    return demand.monthly_peaks(folder.readings(spark, data_dir))


def fault_rates_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overload and transformer fault rates by power, temperature and voltage fluctuation."""
    return demand.fault_rates(folder.readings(spark, data_dir))


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into four site types by daily load shape."""
    return demand.cluster_daily_shapes(folder.readings(spark, data_dir))


def derive_power_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive power and grid supply from other measures and check them against the reported values."""
    return archive_upkeep.power_balance(folder.readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a meter sent no readings."""
    return archive_upkeep.reading_gaps(folder.readings(spark, data_dir))


def trailing_load_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings over three standard deviations from their meter's mean power in the preceding day."""
    return archive_upkeep.trailing_anomalies(folder.readings(spark, data_dir))


def stream_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the three load profiles, in kW, as readings are archived."""
    output_dir, checkpoint_dir = folder.new_stream_folders(spark, "load-profiles")
    readings = folder.stream(spark, data_dir, "meter_readings")
    finish(activity.start_load_profiles(readings, output_dir, checkpoint_dir))
    return activity.read_load_profiles(spark, output_dir)


def stream_window_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's streaming load over 15-minute windows that slide every 5 minutes."""
    output_dir, checkpoint_dir = folder.new_stream_folders(spark, "window-load")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(live_tables.start_window_load(messages, output_dir, checkpoint_dir))
    return live_tables.read_window_load(spark, output_dir)


def stream_outlier_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect streaming values more than three standard deviations from their meter's historical mean."""
    output_dir, checkpoint_dir = folder.new_stream_folders(spark, "outliers")
    messages = folder.stream(spark, data_dir, "meter_messages")
    limits = outliers.HistoryLimits(folder.readings(spark, data_dir))
    finish(
        outliers.start_outlier_detection(messages, limits, output_dir, checkpoint_dir)
    )
    return outliers.read_outliers(spark, output_dir)
