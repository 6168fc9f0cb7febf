"""Views of the readings archive, which contains duplicate rows and corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kilowatch.fields import NUMERIC_COLUMNS
from kilowatch.functions.numbers import all_finite
from kilowatch.operators.latest import keep_first, keep_last

READING_KEY = ("meter_id", "read_at")
LOAD_ORDER = ("loaded_at", "reading_id")


def without_repeats(readings: DataFrame) -> DataFrame:
    """Deduplicate by `reading_id`. Rows with the same ID are identical, so any one can be kept."""
    # `dropDuplicates` would shuffle an aggregation buffer for every column, about 50% more data.
    return keep_first(readings, ["reading_id"], ["reading_id"])


def drop_incomplete_rows(readings: DataFrame) -> DataFrame:
    """Drop rows with a null or non-finite value in any numeric column."""
    return readings.filter(all_finite(NUMERIC_COLUMNS))


def get_latest_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the most recently loaded row per meter and timestamp, with its IDs and `columns`."""
    valid_readings = readings.filter("meter_id IS NOT NULL AND read_at IS NOT NULL")
    return keep_last(
        valid_readings.select(*READING_KEY, *LOAD_ORDER, *columns),
        READING_KEY,
        LOAD_ORDER,
    )
