"""Summary statistics for any number of numeric and string columns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from kilowatch.functions.csv_text import parse_decimal
from kilowatch.functions.expressions import sql_name
from kilowatch.functions.statistics import sample_stddev
from kilowatch.operators.reshape import aggregate_per_column
from kilowatch.session import create_small_df

_SUMMARY_SCHEMA = (
    "column_name string, present_values bigint, mean double, stddev double, "
    "minimum double, maximum double, min_text string, max_text string"
)


def describe(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute present and missing counts, mean, stddev, min and max per key and `column_name`."""
    agg_exprs = [
        F.count("value").alias("present_values"),
        F.expr("count(*) - count(value) AS missing_values"),
        F.avg("value").alias("mean"),
        sample_stddev("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    ]
    stats_df = aggregate_per_column(df, columns, agg_exprs, keys)
    return stats_df.fillna(0, ["present_values", "missing_values"])


def columns_of_type(df: DataFrame, data_type: type) -> list[str]:
    """Return the names of the columns whose type is an instance of `data_type`."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def _describe_string_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarize string columns in wide format, as grouping by column would sort all the strings."""
    projection, agg_exprs = [], []
    for position, name in enumerate(columns):
        str_col = f"text_{position}"
        num_col = f"number_{position}"
        projection += [
            F.col(sql_name(name)).alias(str_col),
            parse_decimal(name).alias(num_col),
        ]
        agg_exprs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(str_col).alias("present_values"),
                F.avg(num_col).alias("mean"),
                sample_stddev(num_col).alias("stddev"),
                F.min(str_col).alias("min_text"),
                F.max(str_col).alias("max_text"),
            )
        )
    return (
        df.select(projection)
        .agg(F.array(*agg_exprs).alias("all"))
        .select(F.inline("all"))
    )


def describe_table(df: DataFrame) -> DataFrame:
    """Return one summary row per numeric or string column. Other columns are skipped.

    For string columns, `min_text` and `max_text` use code point order. The mean and standard
    deviation cover only the values that parse as finite decimal numbers.
    """
    summary_dfs = [create_small_df(df.sparkSession, [], _SUMMARY_SCHEMA)]
    if numeric_cols := columns_of_type(df, NumericType):
        summary_dfs.append(describe(df, numeric_cols).drop("missing_values"))
    if string_cols := columns_of_type(df, StringType):
        summary_dfs.append(_describe_string_columns(df, string_cols))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summary_dfs)
