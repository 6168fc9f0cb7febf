"""Readers for logger CSV files stored in a table of uploads or in a directory.

The first line of a file is its header, and each subsequent non-empty line is a *record*. A
*standard* file has the timestamp followed by the 15 numeric columns, in order.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kilowatch.errors import InputError, SettingsError
from kilowatch.fields import FLAGS, NUMERIC_COLUMNS, TIME_FIELD, WIRE_NAMES
from kilowatch.functions import csv_text
from kilowatch.functions.expressions import sql_name, with_columns_evaluated_once
from kilowatch.functions.times import parse_time_lenient, parse_time
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.sources.folders import explode_numbered_lines
from kilowatch.sources.tables import EXPORTS_SCHEMA, repartition_if_small
from kilowatch.storage.scratch import checkpointed
from kilowatch.storage.tables import replace_table

log = logging.getLogger(__name__)

LAYOUTS = ("exports", "files", "inferred")
_STANDARD_NAMES = (TIME_FIELD, *WIRE_NAMES.values())
STANDARD_HEADER = ",".join(_STANDARD_NAMES)
RECORD_COLUMNS = ("read_at", *NUMERIC_COLUMNS)
_FILE_NAME = "_metadata.file_path AS file_name"


@dataclass(frozen=True)
class CsvInput:
    """Typed records and, for layouts that validate headers, the rejected files."""

    records: DataFrame
    set_aside: DataFrame | None = None

    def report_set_aside(self, output_dir: str) -> None:
        """Write the list of rejected files to `<output_dir>/_set_aside` and warn if non-empty."""
        if self.set_aside is None:
            return
        path = f"{output_dir}/_set_aside"
        if count := replace_table(self.set_aside, path).count():
            log.warning(
                "set aside %d files with another header, listed in %s", count, path
            )


def header_line() -> Column:
    """Extract the first line of an export."""
    return csv_text.first_line(F.col("content"))


def split_export_records(exports: DataFrame) -> DataFrame:
    """Explode exports into records, replacing `content` with `line_no` (header = 1) and `cells`."""
    lines = explode_numbered_lines(exports).filter("line_no > 1")
    return with_columns_evaluated_once(
        lines, {"cells": csv_text.split_fields(F.col("line"))}
    ).drop("line")


def typed_columns() -> dict[str, Column]:
    """Return expressions that parse each of `RECORD_COLUMNS` from its same-named string column."""
    numeric_exprs = {
        name: (
            csv_text.parse_integer(name)
            if name in FLAGS
            else csv_text.parse_decimal(name)
        )
        for name in NUMERIC_COLUMNS
    }
    return {"read_at": parse_time(F.col("read_at"))} | numeric_exprs


def parse_standard_exports(exports: DataFrame) -> CsvInput:
    """Parse standard exports into records with their export ID, meter ID and line number."""
    is_standard = header_line() == STANDARD_HEADER
    standard_exports = exports.filter(is_standard).select(
        "export_id", "meter_id", "content"
    )
    rejected_exports = exports.filter(~is_standard).withColumn("header", header_line())
    cell_exprs = (
        f"get(cells, {position}) AS {name}"
        for position, name in enumerate(RECORD_COLUMNS)
    )
    id_columns = ("export_id", "meter_id", "bigint(line_no) AS line_no")
    records = split_export_records(standard_exports).selectExpr(
        *id_columns, *cell_exprs
    )
    return CsvInput(
        records.withColumns(typed_columns()),
        rejected_exports.select("export_id", "file_name", "header"),
    )


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with one uploaded file per row."""
    return repartition_if_small(spark.read.schema(EXPORTS_SCHEMA).parquet(path))


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first line as `header` from a text file scan."""
    return (
        lines.filter("_metadata.file_block_start = 0")
        .selectExpr(_FILE_NAME, "value", "monotonically_increasing_id() AS position")
        .groupBy("file_name")
        .agg(
            F.min_by("value", "position").alias("header"), F.count("*").alias(KEY_ROWS)
        )
    )


def read_standard_files(spark: SparkSession, path: str) -> CsvInput:
    """Read records from the standard files at `path`, including their `file_name`.

    Unlike exports, files can be any size because Spark splits large files across tasks.
    """
    file_key = F.xxhash64("file_name").alias("file_key")
    headers = _extract_file_headers(spark.read.text(path))
    rejected_files = checkpointed(headers.filter(F.col("header") != STANDARD_HEADER))
    rejected_lookup = Lookup(
        rejected_files.select(file_key, KEY_ROWS, F.lit(True).alias("refused")),
        ["file_key"],
    )

    schema = StructType([StructField(name, StringType()) for name in _STANDARD_NAMES])
    lines = spark.read.csv(path, schema, header=True, escape='"').selectExpr(
        _FILE_NAME, "*"
    )
    raw_records = lines.toDF("file_name", *RECORD_COLUMNS)
    records = rejected_lookup.join_to(raw_records.select("*", file_key)).filter(
        "refused IS NULL"
    )
    typed_records = records.select(raw_records.columns).withColumns(typed_columns())
    return CsvInput(typed_records, rejected_files.drop(KEY_ROWS))


def _read_aligned_cells(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return all header names in first-seen order, and each record's `cells` aligned to them."""
    headers = checkpointed(
        _extract_file_headers(spark.read.text(path).filter("trim(value) != ''"))
        .withColumn("header", csv_text.split_fields(F.col("header")))
        .withColumn("file_key", F.xxhash64("file_name"))
    )
    columns = (
        headers.select("file_name", F.posexplode("header"))
        .groupBy("col")
        .agg(
            F.min(F.struct("file_name", "pos")).alias("first_seen"),
            F.max("pos").alias("last"),
        )
        .collect()
    )
    if not columns:
        raise InputError(f"there is no CSV file with a header at {path}")
    names = [
        column.col for column in sorted(columns, key=lambda column: column.first_seen)
    ]
    positions = F.transform(
        F.lit(names), lambda name: F.array_position("header", name).cast("int")
    )
    layouts = headers.select("file_key", KEY_ROWS, positions.alias("places"))

    raw_columns = [
        f"c{position}" for position in range(max(column.last for column in columns) + 1)
    ]
    schema = ", ".join(f"{name} string" for name in raw_columns)
    lines = spark.read.csv(path, schema, header=True, escape='"').select(
        F.xxhash64("_metadata.file_path").alias("file_key"),
        F.array(*raw_columns).alias("own"),
    )
    joined = Lookup(layouts, ["file_key"], row_bytes=F.size("places") * 4 + 48).join_to(
        lines
    )
    return names, joined.selectExpr(
        "transform(places, place -> get(own, place - 1)) AS cells"
    )


def _disambiguate_column_names(header_names: Sequence[str]) -> list[str]:
    """Map header names to unique column names, allowing for Spark's case-insensitive resolution."""
    wire_to_column = {wire: name for name, wire in WIRE_NAMES.items()} | {
        TIME_FIELD: "read_at"
    }
    unique_names: dict[str, str] = {}
    for position, header_name in enumerate(header_names):
        name = wire_to_column.get(header_name, header_name)
        while not name or name.lower() in unique_names:
            name += f"_{position}"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _try_cast_column(name: str, data_type: str) -> Column:
    if data_type == "timestamp":
        return parse_time_lenient(F.col(sql_name(name)))
    return F.col(sql_name(name)).try_cast(data_type)


def read_inferred_csv(spark: SparkSession, path: str) -> CsvInput:
    """Read CSV files with any headers, matching columns by exact name. Missing columns are null.

    Each column gets the narrowest type that fits all its values, or `double` if all are empty.
    Timestamps may omit seconds or be date-only. Known fields get their canonical column names.
    """
    header_names, records = _read_aligned_cells(spark, path)
    types = dict(
        records.select(F.posexplode("cells"))
        .withColumn("col", F.trim("col"))
        .filter("col != ''")
        .groupBy("pos")
        .agg(csv_text.narrowest_type(F.bit_and(csv_text.compatible_type_mask("col"))))
        .collect()
    )
    if TIME_FIELD in header_names:
        types[header_names.index(TIME_FIELD)] = "timestamp"
    names = dict(enumerate(_disambiguate_column_names(header_names)))
    raw_records = records.select(
        *(F.col("cells")[i].alias(name) for i, name in names.items())
    )
    cast_exprs = (
        _try_cast_column(name, types.get(i, "double")).alias(name)
        for i, name in names.items()
    )
    return CsvInput(raw_records.select(*cast_exprs))


def read_csv(spark: SparkSession, path: str, layout: str) -> CsvInput:
    """Read a table of `exports`, standard `files`, or files whose schema is `inferred`."""
    if layout == "exports":
        return parse_standard_exports(read_exports(spark, path))
    if layout == "files":
        return read_standard_files(spark, path)
    if layout == "inferred":
        return read_inferred_csv(spark, path)
    raise SettingsError(f"the CSV layout must be one of {LAYOUTS}, not {layout!r}")
