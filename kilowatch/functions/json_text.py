"""Strict JSON object parsing using Spark's built-in parser.

`from_json` alone is too permissive for meter data: it ignores content after the first value, and
it does not distinguish a single type mismatch from malformed JSON. The input is therefore wrapped
in an array to expose trailing content, and parsed in up to two passes:

* The fast path is a single typed pass, which handles nearly all input.
* The fallback reparses the remaining input as *tokens*. It first inserts a space after every
  double quote. This has no effect between values, but gives every key and string a leading space
  that no other value has. A token is that space plus the content for a string, null for JSON null
  or a missing key, and the JSON text for anything else.

Only top-level keys are read, and duplicate keys resolve to the last value. Each `json_sql`
argument is a SQL expression that evaluates to the JSON text.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import let_sql, sql_name, sql_string
from kilowatch.functions.numbers import finite_or_else_sql

_TOKEN_MARKER = " "
_FROM_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'broken')"
)
_STRING_PATTERN = r'"[^"]*"'
# Matches the next number outside a string, plus all text since the previous number.
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:[^"\dNI-]++|{_STRING_PATTERN})*+)(NaN|-?Infinity|-?\d[\d.eE+-]*)'
)
# Matches the parser's output format for a non-integer number read as a string.
_NORMALISED_NUMBER_PATTERN = r'^(?:-?\d++[.E][\dE+-]++|"NaN"|"-?Infinity")\z'
_NEGATIVE_ZERO_PATTERN = r"-0(?![\d.])"
# Matches the end of a key followed by a simple number or timestamp. A double quote after a letter,
# digit or parenthesis can only close a string, so this never matches inside one.
_SIMPLE_VALUE_PATTERN = (
    r'":(?<=[\w)]":) ?(?:-?(?:0|[1-9]\d{0,99})(?:\.\d++)?|(")[\d:T. -]++")(?=[,}])'
)


def _replace_sql(expr: str, old: str, new: str) -> str:
    return f"replace({expr}, {sql_string(old)}, {sql_string(new)})"


def _normalise_escaped_quotes(json_sql: str) -> str:
    """Rewrite escaped quotes and backslashes as Unicode escapes, so quotes only delimit strings."""
    return _replace_sql(_replace_sql(json_sql, r"\\", r"\u005c"), r"\"", r"\u0022")


def _has_nonstandard_infinity(json_sql: str) -> str:
    """Check for possible `+INF`, `-INF` or `+Infinity`, which only Spark accepts as numbers."""
    return f"(contains({json_sql}, 'I') AND (contains({json_sql}, 'INF') OR contains({json_sql}, '+I')))"


def _build_object_schema(numbers: Iterable[str] = (), texts: Iterable[str] = ()) -> str:
    fields = [f"{sql_name(key)}: double" for key in numbers]
    fields += [f"{sql_name(key)}: string" for key in texts]
    return f"struct<{', '.join(fields)}>"


def _parse_as_array(json_sql: str, item_type: str) -> str:
    """Wrap the input in an array and parse it into `items`, setting `broken` on any parse error."""
    schema = sql_string(f"items array<{item_type}>, broken string")
    return f"""from_json(concat('{{"items":[', {json_sql}, ']}}'), {schema}, {_FROM_JSON_OPTIONS})"""


def _parse_as_tokens(json_sql: str, object_type: str) -> str:
    """Parse into a struct or map of tokens, or null unless the input is exactly one JSON object.

    A sentinel is appended to the input. Its key has no leading space, so no input key can match it.
    """
    normalised = _normalise_escaped_quotes(json_sql)
    without_strings = f"regexp_replace({normalised}, {sql_string(_STRING_PATTERN)}, '')"
    is_nonstandard = f"{_has_nonstandard_infinity(json_sql)} AND {_has_nonstandard_infinity(without_strings)}"
    marked = _replace_sql(normalised, '"', '"' + _TOKEN_MARKER)
    content = f"""IF({is_nonstandard}, NULL, concat({marked}, ',{{"end":""}}'))"""
    is_valid = "parsed.broken IS NULL AND get(parsed.items, 1)['end'] IS NOT NULL"
    first_item = f"IF({is_valid}, parsed.items[0], NULL)"
    return let_sql("parsed", _parse_as_array(content, object_type), first_item)


def _extract_text_value(json_sql: str, key: str) -> str:
    """Extract a key's value as a parser-formatted string. The input must be a valid JSON object."""
    return f"from_json({json_sql}, {sql_string(_build_object_schema(texts=[key]))}).{sql_name(key)}"


def _parse_typed_values(
    json_sql: str, numbers: Iterable[str], texts: Iterable[str]
) -> str:
    """Parse with a typed schema, returning null to defer ambiguous input to the fallback."""
    # Reject input containing a closing bracket, which could end the wrapper array early.
    content = f"IF(contains({json_sql}, ']') OR {_has_nonstandard_infinity(json_sql)}, NULL, {json_sql})"
    item = "parsed.items[0]"
    values = [finite_or_else_sql(f"{item}.{sql_name(key)}") for key in numbers]
    values += [f"{item}.{sql_name(key)}" for key in texts]
    is_valid = (
        f"parsed.broken IS NULL AND size(parsed.items) = 1 AND {item} IS NOT NULL"
    )
    parsed = _parse_as_array(content, _build_object_schema(numbers, texts))
    return let_sql("parsed", parsed, _struct_if(is_valid, values))


def _parse_fallback_values(
    json_sql: str, numbers: Iterable[str], texts: Iterable[str]
) -> str:
    """Parse any single JSON object into the same struct as `_parse_typed_values`."""

    def parse_number(marked_key: str) -> str:
        token = f"tokens.{sql_name(marked_key)}"
        value = finite_or_else_sql(f"try_cast({token} AS double)")
        return f"IF(startswith({token}, '{_TOKEN_MARKER}'), NULL, {value})"

    marked_keys = [_TOKEN_MARKER + key for key in numbers]
    tokens = _parse_as_tokens(
        json_sql, _build_object_schema(texts=[*marked_keys, "end"])
    )
    values = [
        *map(parse_number, marked_keys),
        *(_extract_text_value(json_sql, key) for key in texts),
    ]
    return let_sql("tokens", tokens, _struct_if("tokens IS NOT NULL", values))


def _struct_if(condition: str, values: Iterable[str]) -> str:
    """Build SQL for a struct of `true` followed by `values`, or null unless `condition` holds."""
    fields = (
        f"{value} AS field_{index}" for index, value in enumerate(["true", *values])
    )
    return f"IF({condition}, struct({', '.join(fields)}), NULL)"


def with_json_values(
    df: DataFrame,
    json_sql: str,
    numbers: Mapping[str, str],
    texts: Mapping[str, str],
    is_object_col: str,
) -> DataFrame:
    """Add a column for each entry in `numbers` and `texts`, which map column names to JSON keys.

    Numeric columns are null unless the value is a finite JSON number. String columns hold the
    content of a string or the JSON text of any other value, and are null for JSON null or a missing
    key. The `is_object_col` column indicates whether the input is exactly one JSON object. When it
    is false, all extracted columns are null.
    """
    keys = numbers.values(), texts.values()
    parse_sql = f"coalesce({_parse_typed_values('source', *keys)}, {_parse_fallback_values('source', *keys)})"
    aliases = ", ".join(map(sql_name, [is_object_col, *numbers, *texts]))
    parsed_df = df.selectExpr(
        "*", f"inline(array({let_sql('source', json_sql, parse_sql)})) AS ({aliases})"
    )
    return parsed_df.withColumn(is_object_col, F.col(is_object_col).isNotNull())


def restore_number_format(col_name: str, json_sql: str, key: str) -> Column:
    """Undo number normalisation (`1.50` to `1.5`) in a string column from `with_json_values`.

    Only rows that may have been normalised are reparsed, with their numbers quoted.
    """
    value = sql_name(col_name)
    normalised = _normalise_escaped_quotes(json_sql)
    quoted_numbers = f"""regexp_replace({normalised}, {sql_string(_NEXT_NUMBER_PATTERN)}, '$1"$2"')"""
    needs_reparse = f"""{value} RLIKE {sql_string(_NORMALISED_NUMBER_PATTERN)}
                         OR {value} = '0' AND {json_sql} RLIKE {sql_string(_NEGATIVE_ZERO_PATTERN)}"""
    return F.expr(
        f"IF({needs_reparse}, {_extract_text_value(quoted_numbers, key)}, {value})"
    )


def is_nested(col_name: str, json_sql: str, key: str) -> Column:
    """Check whether a string column from `with_json_values` holds a JSON array or object.

    A string can also start with a bracket, so the key's token is parsed to disambiguate, but only
    for values that start with one.
    """
    tokens = _parse_as_tokens(
        json_sql, _build_object_schema(texts=[_TOKEN_MARKER + key, "end"])
    )
    values = sql_name(col_name), f"{tokens}.{sql_name(_TOKEN_MARKER + key)}"
    return F.expr(" AND ".join(f"left({value}, 1) IN ('[', '{{')" for value in values))


def mask_simple_values(json_sql: str) -> Column:
    """Replace simple numbers and timestamps in the JSON text with placeholders.

    The result is a JSON object if and only if the input is, with the same keys and value types.
    Most messages from a producer mask to the same text, so they can be counted first and parsed
    once.
    """
    replacement = r'":$1\0$1'
    return F.expr(
        f"regexp_replace({json_sql}, {sql_string(_SIMPLE_VALUE_PATTERN)}, {sql_string(replacement)})"
    )


def parse_entries(json_sql: str) -> Column:
    """Return an array with one (`key`, `token`) per distinct key, or null if not a JSON object."""
    keys = "map_keys(tokens)"
    entries = "map_entries(tokens)"
    is_last = f"NOT array_contains(slice({keys}, place + 2, size(tokens)), pair.key)"
    deduplicated = f"""IF(size(array_distinct({keys})) = size(tokens), {entries},
                        filter({entries}, (pair, place) -> {is_last}))"""
    entry = f"struct(substr(pair.key, {len(_TOKEN_MARKER) + 1}) AS key, pair.value AS token)"
    tokens = _parse_as_tokens(json_sql, "map<string, string>")
    return F.expr(
        let_sql("tokens", tokens, f"transform({deduplicated}, pair -> {entry})")
    )


def kind(token_sql: str) -> Column:
    """Return the JSON type of a token SQL expression, or `not_finite` for NaN and infinities."""
    number = finite_or_else_sql(f"try_cast({token_sql} AS double)")
    return F.expr(f"""CASE WHEN {token_sql} IS NULL THEN 'null'
                 WHEN startswith({token_sql}, '{_TOKEN_MARKER}') THEN 'string'
                 WHEN startswith({token_sql}, '[') THEN 'array'
                 WHEN startswith({token_sql}, '{{') THEN 'object'
                 WHEN {token_sql} IN ('true', 'false') THEN 'boolean'
                 WHEN {number} IS NOT NULL THEN 'number'
                 ELSE 'not_finite' END""")
