"""SQL expression builders for per-row text processing.

Intermediate values are bound to lambda variables rather than columns, so each is evaluated once
and cannot collide with a column in the caller's DataFrame.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import let_sql

TEXT_SQL = "coalesce(text, '')"


def nested_let_sql(bindings: Mapping[str, str], body: str) -> str:
    """Wrap `body` in nested let bindings, each of which may reference earlier ones."""
    for name, value in reversed(list(bindings.items())):
        body = let_sql(name, value, body)
    return body


def struct_sql(**fields: str) -> str:
    """Build SQL for a struct of named expressions."""
    return f"named_struct({', '.join(f'{name!r}, {value}' for name, value in fields.items())})"


def with_struct_fields(df: DataFrame, struct: str) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing any with the same names."""
    fields = F.inline(F.array(F.expr(struct)))
    return df.drop(*df.select(fields).columns).select("*", fields)


def total(numbers: str) -> str:
    """Build SQL that sums an array as a double."""
    return f"aggregate({numbers}, 0D, (so_far, term) -> so_far + term)"


def prefix_sums(integers: str) -> str:
    """Build SQL for the prefix sums of a non-empty array (an O(n log n) Hillis-Steele scan)."""
    steps = "sequence(0, int(log2(size(terms))))"
    scan_step = "transform(sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, step)), 0))"
    return let_sql(
        "terms", integers, f"aggregate({steps}, terms, (sums, step) -> {scan_step})"
    )


def merge_spans(spans: str) -> str:
    """Build SQL that sorts `[start, end)` spans and merges overlapping or adjacent ones."""
    return nested_let_sql(
        {
            "unmerged": spans,
            "starts": "sort_array(unmerged.start)",
            "ends": "sort_array(unmerged.end)",
            "opening": "filter(starts, (place, at) -> at = 0 OR place > ends[at - 1])",
            "closing": "filter(ends, (place, at) -> coalesce(place < get(starts, at + 1), true))",
        },
        f"zip_with(opening, closing, (low, high) -> {struct_sql(start='low', end='high')})",
    )


def gaps_between(spans: str, length: str) -> str:
    """Build SQL for the gaps before, between and after sorted spans. Outer gaps may be empty."""
    starts = f"concat(array(0), {spans}.end)"
    ends = f"concat({spans}.start, array({length}))"
    return f"zip_with({starts}, {ends}, (low, high) -> {struct_sql(start='low', end='high')})"
