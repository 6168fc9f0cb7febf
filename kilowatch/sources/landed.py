"""Serialization and parsing of JSON lines in landed files.

Each line keeps the reading's fields at the top level, so any JSON reader can access them. A
`_message` envelope with the sender and arrival time is inserted as the first field. Removing it
restores the original payload, except for line breaks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kilowatch.functions.expressions import with_columns_evaluated_once
from kilowatch.functions.times import JSON_OPTIONS
from kilowatch.sources.messages import PAYLOAD_TEXT
from kilowatch.sources.tables import ENVELOPE_SCHEMA

_ENVELOPE_KEY = '"_message":'
_LANDED_LINE = rf"^(\s*\{{){_ENVELOPE_KEY}(\{{[^}}]*\}}),?"


def format_landed_line() -> Column:
    """Serialize a well-formed message and its envelope as a single JSON line."""
    text = F.replace(F.replace(F.expr(PAYLOAD_TEXT), F.lit("\r")), F.lit("\n"))
    envelope = F.to_json(
        F.struct(*StructType.fromDDL(ENVELOPE_SCHEMA).names), JSON_OPTIONS
    )
    comma = F.when(text.contains('"'), ",").otherwise("")
    return F.overlay(
        text, F.concat(F.lit(_ENVELOPE_KEY), envelope, comma), F.instr(text, "{") + 1, 0
    )


def unwrap_landed_lines(lines: DataFrame) -> DataFrame:
    """Extract `envelope` and `payload` from each `line`.

    If a line has no envelope, the entire line is used as the payload.
    """
    envelope_prefix = F.regexp_extract("line", _LANDED_LINE, 0)
    payload_head = F.concat(F.substring_index("member", "{", 1), F.lit("{"))
    payload_tail = F.substr("line", F.length("member") + 1)
    envelope_json = F.nullif(F.regexp_extract("member", _LANDED_LINE, 2), F.lit(""))
    payload = F.when(F.col("member") == "", F.col("line")).otherwise(
        F.concat(payload_head, payload_tail)
    )
    columns = {
        "envelope": F.from_json(envelope_json, ENVELOPE_SCHEMA, JSON_OPTIONS),
        "payload": payload.cast("binary"),
    }
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, {"member": envelope_prefix}), columns
    ).drop("member")
