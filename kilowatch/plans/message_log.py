"""Batch jobs on the stored message log: decoding, audits, and replay of the archive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.fields import (
    FEATURES,
    FLAGS,
    MEASURES,
    TRUE_FLAG_VALUES,
    TIME_FIELD,
    WIRE_NAMES,
)
from kilowatch.functions import json_text
from kilowatch.functions.expressions import with_columns_evaluated_once
from kilowatch.functions.numbers import count_missing, finite_or_null
from kilowatch.functions.times import (
    SECOND,
    format_iso_time,
    format_period,
    time_bucket_index,
)
from kilowatch.operators.reshape import unpivot_values
from kilowatch.operators.sequences import SEGMENT, SegmentedWindow
from kilowatch.sources.archive import without_repeats
from kilowatch.sources.messages import (
    PAYLOAD_TEXT,
    with_well_formed_flag,
    decode,
    missing_key_reason,
    with_outcome,
)
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import replace_table

LANDING_BATCH_SIZE = 20

# Each replay file is read in full by a single task, so limit it to about 20 MB.
_REPLAY_FILE_LINES = 50_000

# Matches truthy flag values, ignoring case and surrounding spaces.
_TRUTHY_PATTERN = r"(?i)^ *(?:1|1\.0|yes|true|y) *\z"

# Offsets are unique within a shard, so this also bounds the row count per segment.
_OFFSETS_PER_SEGMENT = 1 << 16
_SHARD_WINDOW = SegmentedWindow(["shard_id"], ["shard_offset"])


def decode_to_table(messages: DataFrame, output: str) -> DataFrame:
    """Decode the log into typed readings, write them partitioned by received day, and return them.

    Malformed messages go to the `outcome=quarantined` partition of the same table.
    """
    missing_count = count_missing(MEASURES).alias("missing_measures")
    decoded_df = with_outcome(
        decode(messages), "decoded", ["read_at", *FEATURES, missing_count]
    )
    output_df = decoded_df.withColumn(
        "received_day", format_period(F.col("received_at"), "day")
    )
    stored_df = replace_table(output_df, output, ["outcome", "received_day"])
    return stored_df.filter("outcome = 'decoded'").drop(
        "reason", "payload", "outcome", "received_day"
    )


def audit_fields(messages: DataFrame) -> DataFrame:
    """Count well-formed messages and distinct meters per top-level key and JSON type.

    Keys in the schema are marked `expected`; messages missing one are counted under the kind `absent`.
    """
    expected_fields = [TIME_FIELD, *(WIRE_NAMES[name] for name in FEATURES)]
    fields = F.array_union("entries.key", F.lit(expected_fields))
    field_entries = F.arrays_zip(fields.alias("field"), F.col("entries").alias("entry"))
    json_type = F.when(F.isnull("entry"), "absent").otherwise(
        json_text.kind("entry.token")
    )
    masked_counts_df = messages.groupBy(
        "meter_id", json_text.mask_simple_values(PAYLOAD_TEXT).alias("outline")
    ).agg(F.count("*").alias("alike"), F.min("received_at").alias("received_at"))
    return (
        with_columns_evaluated_once(
            masked_counts_df, {"entries": json_text.parse_entries("outline")}
        )
        .select("meter_id", "alike", "received_at", F.inline(field_entries))
        .groupBy("field", json_type.alias("kind"))
        .agg(
            F.col("field").isin(expected_fields).alias("expected"),
            F.sum("alike").alias("messages"),
            F.count_distinct("meter_id").alias("meters"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def _raw_flag_value(flag: str) -> Column:
    """Return the raw payload value of a flag that `json_text.with_json_values` parsed as a string."""
    field_args = flag, PAYLOAD_TEXT, WIRE_NAMES[flag]
    return (
        F.when(F.isnull(flag), "(none)")
        .when(json_text.is_nested(*field_args), "(nested)")
        .otherwise(json_text.restore_number_format(*field_args))
    )


def audit_flag_values(messages: DataFrame) -> DataFrame:
    """Count the raw values of each flag. A `suspect` value looks truthy but is decoded as false."""
    json_keys = {name: WIRE_NAMES[name] for name in FLAGS}
    flags_df = json_text.with_json_values(
        messages, PAYLOAD_TEXT, {}, json_keys, "well_formed"
    )
    raw_values = {name: _raw_flag_value(name) for name in FLAGS}
    is_true = F.col("spelling").isin(*TRUE_FLAG_VALUES)
    looks_truthy = F.col("spelling").rlike(_TRUTHY_PATTERN)
    return (
        unpivot_values(flags_df.filter("well_formed"), raw_values, "flag", "spelling")
        .groupBy("flag", "spelling")
        .agg(
            F.count("*").alias("messages"), F.count_distinct("meter_id").alias("meters")
        )
        .withColumns(
            {"decoded": is_true.cast("double"), "suspect": looks_truthy & ~is_true}
        )
        .select("flag", "spelling", "decoded", "suspect", "messages", "meters")
    )


def audit_rejected_messages(messages: DataFrame) -> DataFrame:
    """Count rejected messages per meter and `reason`, with their `share` of the meter's messages.

    These are the messages the live table quarantines. Unknown senders are counted under a null meter.
    """
    meter_total = F.sum("messages").over(Window.partitionBy("meter_id"))
    return (
        decode(messages, features=())
        .groupBy("meter_id", missing_key_reason().alias("reason"))
        .agg(
            F.count("*").alias("messages"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn("share", F.col("messages") / meter_total)
        .filter("reason IS NOT NULL")
    )


def _with_offset_segments(messages: DataFrame, segment_offsets: int) -> DataFrame:
    return messages.withColumn(SEGMENT, F.expr(f"shard_offset div {segment_offsets}"))


def landing_batches(
    messages: DataFrame,
    size: int = LANDING_BATCH_SIZE,
    segment_offsets: int = _OFFSETS_PER_SEGMENT,
) -> DataFrame:
    """Group each shard's well-formed messages, in offset order, into batches of `size`.

    A batch's `file_name` uses its latest message timestamp in whole seconds, so names can collide.
    """
    valid_df = with_well_formed_flag(messages).filter("well_formed")
    sizes_df = valid_df.selectExpr(
        "shard_id", "shard_offset", "received_at", "length(payload) AS bytes"
    )
    segmented_df = checkpointed(_with_offset_segments(sizes_df, segment_offsets))
    last_second = time_bucket_index(F.max("received_at"), SECOND)
    return (
        _SHARD_WINDOW.sum_before(segmented_df, F.lit(1), "earlier")
        .groupBy("shard_id", F.expr(f"earlier div {size} + 1").alias("batch_no"))
        .agg(
            F.expr("int(count(*)) AS messages"),
            F.expr(f"count(*) = {size} AS complete"),
            F.min("shard_offset").alias("first_offset"),
            F.max("shard_offset").alias("last_offset"),
            F.sum("bytes").alias("payload_bytes"),
            F.format_string("batch_%d.json", last_second).alias("file_name"),
        )
    )


def lost_offset_ranges(
    messages: DataFrame, segment_offsets: int = _OFFSETS_PER_SEGMENT
) -> DataFrame:
    """Find the offset gaps in each shard, with the broker timestamps before and after each gap."""
    offsets_df = messages.select("shard_id", "shard_offset", "received_at")
    segmented_df = _with_offset_segments(offsets_df, segment_offsets)
    return (
        _SHARD_WINDOW.max_before(
            segmented_df, F.struct("shard_offset", "received_at"), "previous"
        )
        .filter("previous.shard_offset + 1 < shard_offset")
        .selectExpr(
            "shard_id",
            "previous.shard_offset + 1 AS first_lost",
            "shard_offset - 1 AS last_lost",
            "shard_offset - previous.shard_offset - 1 AS lost_messages",
            "previous.received_at AS before_at",
            "received_at AS after_at",
        )
    )


def encode_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and serialize each as a meter's JSON `payload`, omitting missing values."""
    deduped_df = without_repeats(
        readings.select("reading_id", "meter_id", "read_at", *MEASURES)
    )
    fields = [finite_or_null(name).alias(WIRE_NAMES[name]) for name in MEASURES]
    message = F.struct(F.col("timestamp_text").alias(TIME_FIELD), *fields)
    key_count = F.expr(f"int(read_at IS NOT NULL) + {len(MEASURES)}") - count_missing(
        MEASURES
    )
    return deduped_df.withColumn(
        "timestamp_text", format_iso_time(F.col("read_at"))
    ).select(
        "reading_id",
        "meter_id",
        "timestamp_text",
        key_count.alias("key_count"),
        F.to_json(message, {"ignoreNullFields": "true"}).alias("payload"),
    )


def export_for_replay(readings: DataFrame, output: str) -> DataFrame:
    """Write the payloads from `encode_readings` as JSON Lines and return the encoded readings.

    Payloads contain no IDs, so the output is partitioned by meter. Any streaming job can then
    replay `output` as a `jsonl:` topic.
    """
    encoded_df = encode_readings(readings)
    payloads_df = encoded_df.select("meter_id", "payload").hint("rebalance", "meter_id")
    options = {
        "maxRecordsPerFile": _REPLAY_FILE_LINES,
        "partitionOverwriteMode": "static",
    }
    payloads_df.write.options(**options).save(output, "text", "overwrite", ["meter_id"])
    return encoded_df
