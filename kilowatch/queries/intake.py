"""Ingestion queries for the message topic, logger files, archive loads and prediction files."""

from pyspark.sql import DataFrame, SparkSession

from kilowatch.plans import archive_upkeep, csv_intake, message_log, prediction_history
from kilowatch.queries import folder
from kilowatch.storage.scratch import new_folder
from kilowatch.streaming import activity, landing, live_tables
from kilowatch.streaming.runner import finish


def land_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic as JSON files and return the outcome of each message."""
    output, checkpoint = folder.new_stream_folders(spark, "landing")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(landing.start_landing(messages, output, checkpoint))
    return landing.read_landing(spark, output)


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode well-formed messages and write them to a table of typed readings."""
    output = new_folder(spark, "decoded")
    return message_log.decode_to_table(folder.messages(spark, data_dir), output)


def audit_message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON types seen for each payload key, and any missing or unknown keys."""
    return message_log.audit_fields(folder.messages(spark, data_dir))


def audit_flag_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the formats meters use for the two flags, and which set flags are parsed as unset."""
    return message_log.audit_flag_values(folder.messages(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected messages by meter and reason to identify meters that need repair."""
    return message_log.audit_rejected_messages(folder.messages(spark, data_dir))


def landing_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each shard's messages into landing batches of 20, with offsets and file names."""
    return message_log.landing_batches(folder.messages(spark, data_dir))


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each shard."""
    return message_log.lost_offset_ranges(
        folder.scan_table(spark, data_dir, "meter_messages")
    )


def encode_readings_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON messages for replay."""
    output = new_folder(spark, "replay")
    return message_log.export_for_replay(folder.readings(spark, data_dir), output)


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings into the live table, keeping the latest message per meter and timestamp."""
    output, checkpoint = folder.new_stream_folders(spark, "live-readings")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(live_tables.start_live_readings(messages, output, checkpoint))
    return live_tables.read_live_readings(spark, output)


def stream_meter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each meter's messages and report malformed and late messages per session."""
    output, checkpoint = folder.new_stream_folders(spark, "sessions")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(activity.start_sessions(messages, output, checkpoint))
    return activity.read_sessions(spark, output)


def approx_reporting_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate hourly distinct counts of meters and readings on the topic."""
    output, checkpoint = folder.new_stream_folders(spark, "reporting")
    messages = folder.stream(spark, data_dir, "meter_messages")
    finish(activity.start_reporting_counts(messages, output, checkpoint))
    return activity.read_reporting_counts(spark, output)


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV header for the batch jobs and report the label training would use."""
    return csv_intake.validate_headers(folder.load_exports(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types and flag columns that cleaning would skip."""
    return csv_intake.infer_column_types(folder.load_exports(spark, data_dir))


def import_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import CSV files with different headers into one typed table."""
    output = new_folder(spark, "csv-import")
    exports = folder.load_exports(spark, data_dir)
    return csv_intake.import_exports(
        exports, f"{output}/records", f"{output}/quarantine"
    )


def merge_corrected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archive into a table, keeping the latest correction for each reading."""
    output = new_folder(spark, "merged")
    archive_upkeep.upsert_readings(folder.readings(spark, data_dir), output)
    return archive_upkeep.read_merged(spark, output)


def compact_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small prediction files into one typed history table."""
    history_path = new_folder(spark, "prediction-history")
    return prediction_history.compact(
        folder.prediction_files(spark, data_dir), history_path
    )
