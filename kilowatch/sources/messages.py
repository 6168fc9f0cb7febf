"""Meter message decoding, shared by batch and streaming jobs.

A message is *well-formed* if its payload is valid UTF-8 and contains exactly one JSON object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import FEATURES, FLAGS, TRUE_FLAG_VALUES, WIRE_NAMES
from kilowatch.functions import json_text
from kilowatch.functions.expressions import sql_name
from kilowatch.sources.json_readings import with_reading_fields

ARRIVAL_ORDER = ("received_at", "message_id")
QUARANTINED = "quarantined"

# SQL expression that decodes the payload to a string, or null if it is not valid UTF-8.
PAYLOAD_TEXT = "try_validate_utf8(string(payload))"


def malformed_reason() -> Column:
    """Return the reason a decoded message is malformed, or null if it is well-formed."""
    return F.expr(f"""CASE WHEN well_formed THEN NULL
                 WHEN coalesce(length(payload), 0) = 0 THEN 'empty_payload'
                 WHEN {PAYLOAD_TEXT} IS NULL THEN 'not_utf8'
                 ELSE 'not_a_json_object' END""")


def missing_key_reason() -> Column:
    """Return the reason a decoded message lacks a (meter, timestamp) key, or null if it has one."""
    key_reason = F.when(F.isnull("meter_id"), "no_meter").when(
        F.isnull("read_at"), "invalid_time"
    )
    return F.coalesce(malformed_reason(), key_reason)


def with_well_formed_flag(messages: DataFrame) -> DataFrame:
    """Add the `well_formed` column without extracting any payload fields."""
    return json_text.with_json_values(messages, PAYLOAD_TEXT, {}, {}, "well_formed")


def decode(messages: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add `well_formed`, `timestamp_text`, `read_at` and the given features to every message.

    `read_at` is null for an invalid timestamp. Measurements are null unless they are finite JSON
    numbers. Flags are 1.0 for values in `TRUE_FLAG_VALUES` and 0.0 otherwise.
    """
    measures = {name: WIRE_NAMES[name] for name in features if name not in FLAGS}
    flags = {name: WIRE_NAMES[name] for name in features if name in FLAGS}
    parsed = with_reading_fields(messages, PAYLOAD_TEXT, measures, flags, "well_formed")
    return parsed.withColumns(
        {
            name: F.when(F.col(name).isin(*TRUE_FLAG_VALUES), 1.0).otherwise(0.0)
            for name in flags
        }
    )


def decode_well_formed(
    messages: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Decode messages and drop the malformed ones."""
    return decode(messages, features).filter("well_formed")


def with_outcome(
    decoded: DataFrame, valid_outcome: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Prepare messages for a sink partitioned by `outcome`, so one pass also writes the quarantine.

    Well-formed messages get `valid_outcome` and the given columns. Malformed messages are marked
    `quarantined` with a `reason` and their original `payload`. All rows keep their IDs and
    `received_at`.
    """
    id_columns = ["message_id", "meter_id", "received_at"]
    base_columns = [
        *id_columns,
        "well_formed",
        "payload",
        malformed_reason().alias("reason"),
    ]
    projected = decoded.select(*base_columns, *columns)
    value_columns = map(sql_name, projected.columns[len(base_columns) :])
    return projected.selectExpr(
        *id_columns,
        *(f"IF(well_formed, {name}, NULL) AS {name}" for name in value_columns),
        "reason",
        "IF(well_formed, NULL, payload) AS payload",
        f"IF(well_formed, '{valid_outcome}', '{QUARANTINED}') AS outcome",
    )
