"""Expressions for splitting file contents into lines and CSV fields, and parsing them strictly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_name
from kilowatch.functions.times import parse_time

# Spark's casts also accept `1d`, `0x1p3`, `inf` and tabs, so validate fields before casting.
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_DECIMAL_CHARS_PATTERN = r"^[ +\-.]*+\d[\d.eE+\- ]*+\z"

_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'

# One bit per candidate type for schema inference, narrowest type first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def split_lines(content: Column) -> Column:
    """Split text into lines on LF or CRLF."""
    return F.split(F.replace(content, F.lit("\r\n"), F.lit("\n")), "\n")


def first_line(content: Column) -> Column:
    """Return the first line, as `split_lines` would, without splitting the entire text."""
    return F.regexp_extract(content, r"^([^\n]*?)(?:\r?\n|\z)", 1)


def _unquote(cell: Column) -> Column:
    unquoted = F.substring(cell, 2, F.length(cell) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(cell.rlike(rf"^{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(cell)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, returning an empty array for an empty line.

    Quoted fields may contain commas, and their enclosing quotes are stripped.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return (
        F.when(line == "", F.array())
        .when(line.contains('"'), F.transform(fields, _unquote))
        .otherwise(F.split(line, ","))
    )


def _decimal_sql(col_name: str) -> str:
    col_sql = sql_name(col_name)
    return f"IF({col_sql} RLIKE r'{_DECIMAL_CHARS_PATTERN}', try_cast({col_sql} AS double), NULL)"


def is_decimal(col_name: str) -> Column:
    """Check whether a string column is a decimal number, with optional sign, point and exponent."""
    return F.expr(f"{_decimal_sql(col_name)} IS NOT NULL")


def parse_decimal(col_name: str) -> Column:
    """Parse a string column as a double, returning null unless it is a finite decimal number."""
    # Modulo infinity preserves finite values and turns overflow into NaN, avoiding a second parse.
    return F.expr(f"nanvl({_decimal_sql(col_name)} % double('inf'), NULL)")


def parse_integer(col_name: str, integer_type: str = "int") -> Column:
    """Parse a string column as `integer_type`, returning null if invalid or out of range."""
    col_sql = sql_name(col_name)
    cast_sql = f"try_cast({col_sql} AS {integer_type})"
    return F.expr(f"IF({col_sql} RLIKE r'{_INTEGER_PATTERN}', {cast_sql}, NULL)")


def compatible_type_mask(col_name: str) -> Column:
    """Return a bitmask of the types a trimmed field can be parsed as, or null if it is empty."""
    text = F.col(col_name)
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(parse_integer(col_name).isNotNull(), int_bit | bigint_bit | double_bit)
        .when(parse_integer(col_name, "bigint").isNotNull(), bigint_bit | double_bit)
        .when(is_decimal(col_name) | (text == "NaN"), double_bit)
        .when(parse_time(text).isNotNull(), timestamp_bit)
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a `compatible_type_mask`, defaulting to `string`."""
    candidates = (
        F.when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    )
    return F.coalesce(*candidates, F.lit("string"))
