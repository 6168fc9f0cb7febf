"""The exploration job: summary statistics, load profiles and correlations in one report."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from kilowatch.errors import InputError
from kilowatch.fields import LOAD_FACTORS, TIME_FIELD
from kilowatch.operators.profiles import load_profiles
from kilowatch.operators.summaries import columns_of_type, describe_table
from kilowatch.plans.preparation import clean_readings
from kilowatch.plans.statistics import load_correlations
from kilowatch.session import create_small_df
from kilowatch.storage.scratch import cached, checkpointed
from kilowatch.storage.tables import replace_ordered_csv, replace_table

log = logging.getLogger(__name__)

PROFILE_FOLDERS = {
    "hour": "hourly_load",
    "weekday": "weekday_load",
    "month": "monthly_load",
}

_REPORT_SCHEMA = (
    "section string, item string, row_count bigint, value double, text string"
)
_STATISTICS = {
    "count": "double(present_values), NULL",
    "mean": "mean, NULL",
    "stddev": "stddev, NULL",
    "min": "minimum, min_text",
    "max": "maximum, max_text",
}
_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


@dataclass(frozen=True)
class ExplorationResult:
    """A `report` and its `source`: the `cleaned` table (z-scores) or the `raw` input (kW)."""

    source: str
    report: DataFrame


def _build_report_sections(
    readings: DataFrame, with_statistics: bool
) -> list[DataFrame]:
    """Build the report sections supported by the input schema."""
    # Counting first also materializes any cache, which the other sections would all block on.
    count = readings.count()
    total_row = "records", "all", count, float(count), None
    sections = [create_small_df(readings.sparkSession, [total_row], _REPORT_SCHEMA)]
    if with_statistics:
        rows = (
            f"'{name}', column_name, present_values, {v}"
            for name, v in _STATISTICS.items()
        )
        stack_expr = f"stack({len(_STATISTICS)}, {', '.join(rows)})"
        sections.append(describe_table(readings).selectExpr(stack_expr))
    numeric_columns = columns_of_type(readings, NumericType)
    if "power_kw" not in numeric_columns:
        log.warning(
            "no numeric power_kw column: skipping the load profiles and correlations"
        )
        return sections

    item_expr = "coalesce(string(bucket), 'unknown')"
    profiles = load_profiles(readings)
    sections.append(
        profiles.selectExpr("profile", item_expr, "row_count", "avg_load_kw", "NULL")
    )
    for name in LOAD_FACTORS:
        if name not in numeric_columns:
            log.warning("no numeric %s column: skipping its correlation", name)
    if factors := [name for name in LOAD_FACTORS if name in numeric_columns]:
        correlations = load_correlations(readings, factors=factors)
        columns = "'correlation'", "factor", "row_count", "r_zero_filled", "NULL"
        sections.append(correlations.selectExpr(*columns))
    return sections


def explore(
    readings: DataFrame, output_dir: str, with_statistics: bool = True
) -> DataFrame:
    """Build the report and write the three load profiles as sorted CSVs under `output_dir`.

    The report has a `value` and its underlying `row_count` for each `section` and `item`: the
    number of `records`; each column's `count`, `mean`, `stddev`, `min` and `max`; mean power by
    `hour`, `weekday` and `month`; and the `correlation` of power with each load factor, treating
    missing values as 0. The `min` and `max` of a string column are stored in `text`.
    """
    if "read_at" not in readings.columns:
        raise InputError(
            f"the input has no time column ({TIME_FIELD}); it has {readings.columns}"
        )
    report = checkpointed(
        reduce(DataFrame.union, _build_report_sections(readings, with_statistics))
    )
    for section, folder in PROFILE_FOLDERS.items():
        profile = report.filter(report.section == section)
        csv_rows = profile.selectExpr("try_cast(item AS int) AS bucket", "value")
        replace_ordered_csv(csv_rows, f"{output_dir}/{folder}", "bucket")
    return report


def explore_with_fallback(
    spark: SparkSession,
    cleaned_path: str,
    read_raw: Callable[[], DataFrame],
    output_dir: str,
    with_statistics: bool = True,
) -> ExplorationResult:
    """Explore the cleaned table, or the raw input if it is missing. Other read errors propagate."""
    try:
        readings = spark.read.parquet(cleaned_path)
    except AnalysisException as error:
        if error.getCondition() not in _MISSING_TABLE_ERRORS:
            raise
        log.warning("no cleaned table at %s: exploring the raw input", cleaned_path)
        with cached(read_raw()) as raw_readings:
            return ExplorationResult(
                "raw", explore(raw_readings, output_dir, with_statistics)
            )
    log.info("exploring the cleaned table at %s", cleaned_path)
    return ExplorationResult("cleaned", explore(readings, output_dir, with_statistics))


def clean_and_explore(
    readings: DataFrame,
    cleaned_path: str,
    output_dir: str,
    with_statistics: bool = True,
) -> ExplorationResult:
    """Clean the archive, overwrite the table at `cleaned_path`, then explore that table."""
    replace_table(clean_readings(readings)[0], cleaned_path)
    spark = readings.sparkSession
    return explore_with_fallback(
        spark, cleaned_path, lambda: readings, output_dir, with_statistics
    )
