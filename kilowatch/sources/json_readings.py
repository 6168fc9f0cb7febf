"""Shared parsing for messages and prediction records, which are both timestamped JSON objects."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import TIME_FIELD
from kilowatch.functions import json_text
from kilowatch.functions.expressions import with_columns_evaluated_once
from kilowatch.functions.times import parse_time


def with_reading_fields(
    df: DataFrame,
    json_expr: str,
    numeric_fields: Mapping[str, str],
    text_fields: Mapping[str, str],
    is_object_col: str,
) -> DataFrame:
    """Apply `json_text.with_json_values` and add the raw `timestamp_text` and parsed `read_at`."""
    all_text_fields = {"timestamp_text": TIME_FIELD, **text_fields}
    extracted = json_text.with_json_values(
        df, json_expr, numeric_fields, all_text_fields, is_object_col
    )
    parsed = with_columns_evaluated_once(
        extracted, {"read_at": parse_time(F.col("timestamp_text"))}
    )
    raw_timestamp = json_text.restore_number_format(
        "timestamp_text", json_expr, TIME_FIELD
    )
    return parsed.withColumn("timestamp_text", raw_timestamp)
