"""Validation and ingestion of uploaded logger CSV files with varying headers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.fields import (
    FEATURES,
    LABEL,
    LABEL_CANDIDATES,
    LOAD_FACTORS,
    NUMERIC_COLUMNS,
    TIME_FIELD,
    WIRE_NAMES,
)
from kilowatch.functions import csv_text
from kilowatch.functions.expressions import with_columns_evaluated_once
from kilowatch.operators.cleaning import CLEANABLE_TYPES
from kilowatch.sources.csv_files import (
    RECORD_COLUMNS,
    header_line,
    split_export_records,
    typed_columns,
)
from kilowatch.storage.tables import append_table, filter_new_rows


def _with_header(exports: DataFrame) -> DataFrame:
    with_header_line = with_columns_evaluated_once(
        exports, {"header_line": header_line()}
    )
    header = csv_text.split_fields(F.col("header_line"))
    return with_columns_evaluated_once(with_header_line, {"header": header}).drop(
        "header_line"
    )


def _with_record_count(files: DataFrame) -> DataFrame:
    non_empty_lines = F.size(F.array_remove(csv_text.split_lines(F.col("content")), ""))
    return files.withColumn(
        "record_count", non_empty_lines - F.expr("bigint(size(header) > 0)")
    )


def _header_contains(name: str) -> Column:
    return F.array_contains("header", name)


def _columns_in_header(names: Sequence[str]) -> Column:
    """Return the `names` present in the header, preserving their input order."""
    return F.array_intersect(F.lit(list(names)), "header")


def validate_headers(exports: DataFrame) -> DataFrame:
    """Report each file's record count, validity for batch jobs, and label column for training.

    The `verdict` is `empty`, `no_timestamp`, `no_power` or `ok`. `correlation_pairs` counts the
    load factors that could be correlated with power.
    """
    has_power = _header_contains(WIRE_NAMES["power_kw"])
    verdict = (
        F.when(F.size("header") == 0, "empty")
        .when(~_header_contains(TIME_FIELD), "no_timestamp")
        .when(~has_power, "no_power")
        .otherwise("ok")
    )
    feature_count = F.size(_columns_in_header([WIRE_NAMES[name] for name in FEATURES]))
    factor_count = F.size(
        _columns_in_header([WIRE_NAMES[name] for name in LOAD_FACTORS])
    )
    label = F.coalesce(
        F.get(_columns_in_header(LABEL_CANDIDATES), 0),
        F.expr("try_element_at(header, -1)"),
    )
    return _with_record_count(_with_header(exports)).select(
        "export_id",
        "record_count",
        verdict.alias("verdict"),
        (len(FEATURES) - feature_count).alias("absent_features"),
        F.when(has_power, factor_count).otherwise(0).alias("correlation_pairs"),
        label.alias("target_column"),
    )


def infer_column_types(exports: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag whether it is cleanable.

    A single non-numeric value makes a sensor column `string`, which excludes it from cleaning.
    """
    cells = split_export_records(exports.select("export_id", "content")).select(
        "export_id", F.posexplode("cells").alias("position", "cell")
    )
    column_stats = (
        cells.withColumn("cell", F.trim("cell"))
        .withColumn("types", csv_text.compatible_type_mask("cell"))
        .groupBy("export_id", "position")
        .agg(F.bit_and("types").alias("types"), F.count("types").alias("filled"))
    )
    header_columns = _with_record_count(_with_header(exports)).select(
        "export_id",
        "record_count",
        F.posexplode("header").alias("position", "column_name"),
    )
    return (
        header_columns.join(column_stats, ["export_id", "position"], "left")
        .fillna({"filled": 0})
        .select(
            "export_id",
            F.expr("position + 1 AS column_no"),
            "column_name",
            csv_text.narrowest_type(F.col("types")).alias("inferred_type"),
            F.expr("filled AS filled_cells"),
            F.expr("record_count - filled AS empty_cells"),
        )
        .withColumn("cleanable", F.col("inferred_type").isin(*CLEANABLE_TYPES))
    )


def parse_records_by_header(exports: DataFrame) -> DataFrame:
    """Parse typed records from files with a timestamp column, resolving columns by name.

    Missing columns are null. `bad_cells` counts the non-empty cells in numeric columns that
    cannot be parsed as numbers.
    """
    label = F.get(_columns_in_header([*LABEL_CANDIDATES, WIRE_NAMES[LABEL]]), 0)
    expected = F.array_append(
        F.lit([TIME_FIELD, *(WIRE_NAMES[name] for name in FEATURES)]), label
    )
    positions = F.transform(
        expected, lambda name: (F.array_position("header", name) - 1).cast("int")
    )
    files = _with_header(exports).filter(_header_contains(TIME_FIELD))
    cells = split_export_records(
        files.select("export_id", "meter_id", positions.alias("at"), "content")
    )

    cell_exprs = (
        f"get(cells, at[{index}]) AS {name}"
        for index, name in enumerate(RECORD_COLUMNS)
    )
    non_empty_count = " + ".join(f"IF({name} != '', 1, 0)" for name in NUMERIC_COLUMNS)
    parsed_count = " + ".join(f"int({name} IS NOT NULL)" for name in NUMERIC_COLUMNS)
    return (
        cells.selectExpr("export_id", "line_no", "meter_id", *cell_exprs)
        .withColumns(typed_columns() | {"bad_cells": F.expr(non_empty_count)})
        .withColumn("bad_cells", F.expr(f"bad_cells - ({parsed_count})"))
    )


def import_exports(
    exports: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Append records from files not yet imported to the typed table, and return that table.

    Files without a timestamp column are written to the quarantine table unparsed.
    """
    invalid_files = (
        _with_header(exports).filter(~_header_contains(TIME_FIELD)).drop("header")
    )
    append_table(
        filter_new_rows(invalid_files, quarantine_path, "export_id"), quarantine_path
    )
    return append_table(
        parse_records_by_header(filter_new_rows(exports, table_path, "export_id")),
        table_path,
    )
