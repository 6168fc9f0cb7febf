"""Test JSON parsing against Python's strict parser. The malformed inputs are synthetic."""

import json
import math
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.functions import json_text
from kilowatch.session import create_small_df

KEYS = ["a", "Temperature (°C)"]

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "{}",
        " {} ",
        "null",
        "7",
        '""',
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{},",
        "{} x",
    ],
    *[
        '{}],"x":[{}',
        '{},{"end":""}]}',
        '{"end":""}',
        '{"items":1,"broken":"x"}',
        "\ufeff{}",
    ],
    *[
        "{'a':1}",
        "{a:1}",
        '{"a":1,}',
        '{"a":01}',
        '{"a":+1}',
        '{"a":.5}',
        '{"a":1.}',
        '{"a":1}//',
    ],
    *['{"a":NaN}', '{"a":-Infinity}', '{"a":+Infinity}', '{"b":[-INF]}', '{"a":nan}'],
    *['{"a":1.50}', '{"a":1e2}', '{"a":-0}', '{"a":1e999}', '{"a":1E+2}'],
    *[
        '{"a":"1.5"}',
        '{"a":" 1"}',
        '{"a":"NaN"}',
        '{"a":"+INF"}',
        '{" a":1}',
        '{"A":1}',
    ],
    *['{"a":1,"a":"x"}', '{"a":"x","a":2}', '{"a":1,"a":null}', '{"b":{"a":1}}'],
    *[
        r'{"\u0061":2}',
        r'{"Temperature (\u00b0C)":3}',
        r'{"a":"\" \\\" \u0022 "}',
        r'{"a\\":"\\"}',
    ],
    *[
        '{"a":"x\t, "b":1}',
        '{"a":"x\n}',
        '{"b":"x\ty"}',
        r'{"a":"\x"}',
        r'{"b":"\x"}',
        '{"a":[1,}',
    ],
    *[
        '{": 12,": 1}',
        r'{"x\": 12,": 1}',
        '{"b": "10:30", "a": -0 }',
        '{"a":' + "9" * 400 + "}",
    ],
    '{"b":"' + 'long \\" ' * 50_000 + '","a":4.0}',
]


class RawNumber(str):
    """A JSON number preserved as its source text."""


def parse_strict_object(text):
    try:
        value = json.loads(
            text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=RawNumber
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def to_finite_float(value):
    return (
        float(value)
        if isinstance(value, RawNumber) and math.isfinite(float(value))
        else None
    )


def json_type_of(value):
    if isinstance(value, RawNumber):
        return "not_finite" if to_finite_float(value) is None else "number"
    return {str: "string", bool: "boolean", list: "array", dict: "object"}.get(
        type(value), "null"
    )


def assert_matches_python_parser(spark, texts):
    df = create_small_df(spark, enumerate(texts), "id int, text string")
    numeric_fields = {f"number_{index}": key for index, key in enumerate(KEYS)}
    parsed_df = json_text.with_json_values(df, "text", numeric_fields, {}, "is_object")
    parsed_df = json_text.with_json_values(
        parsed_df, "text", {}, {"as_text": "a"}, "has_texts"
    )
    parsed_df = json_text.with_json_values(parsed_df, "text", {}, {}, "is_checked")
    for row in parsed_df.select(
        "text",
        F.array("is_object", "has_texts", "is_checked").alias("verdicts"),
        F.array(*numeric_fields).alias("numbers"),
        json_text.restore_number_format("as_text", "text", "a").alias("written"),
        json_text.is_nested("as_text", "text", "a").alias("nested"),
    ).collect():
        expected = parse_strict_object(row.text)
        assert row.verdicts == [expected is not None] * 3, row.text
        value = (expected or {}).get("a")
        assert row.numbers == [
            to_finite_float((expected or {}).get(key)) for key in KEYS
        ], row.text
        assert bool(row.nested) == isinstance(value, list | dict), row.text
        if value is None or isinstance(value, str):
            assert row.written == value, row.text

    objects = enumerate(parse_strict_object(text) or {} for text in texts)
    expected_types = sorted(
        (i, key, json_type_of(v)) for i, obj in objects for key, v in obj.items()
    )
    for source_df in (df, df.withColumn("text", json_text.mask_simple_values("text"))):
        entries_df = source_df.select("id", F.inline(json_text.parse_entries("text")))
        actual_types = entries_df.select("id", "key", json_text.kind("token")).collect()
        assert sorted(map(tuple, actual_types)) == expected_types


def test_payloads_with_same_schema_are_identical_after_masking(spark):
    texts = [
        '{"t": "2025-03-01T00:00:00.5", "a (V)": -2.5}',
        '{"t": "2025-03-02", "a (V)": 7}',
    ]
    masked_df = create_small_df(spark, zip(texts), "text string").select(
        json_text.mask_simple_values("text")
    )
    assert {row[0] for row in masked_df.collect()} == {'{"t":"0", "a (V)":0}'}


def test_edge_cases_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_TEXTS)


def test_fuzzed_inputs_match_python_parser(spark):
    rng = Random(0)
    fragments = [
        *'{}[]:,"\\ \n-+.e01',
        "",
        "",
        '"a"',
        "NaN",
        "INF",
        "null",
        '"a":1,',
        '\\"',
    ]

    def mutate(text):
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index] + rng.choice(fragments) + text[index + rng.randrange(2) :]
            )
        return text

    assert_matches_python_parser(
        spark, [mutate(rng.choice(EDGE_CASE_TEXTS[:-1])) for _ in range(20_000)]
    )


values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=4,
)
json_objects = st.dictionaries(st.sampled_from(KEYS) | st.text(), values, max_size=4)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(json_objects, min_size=10, max_size=20))
def test_generated_objects_match_python_parser(spark, objects):
    dump_options = [
        {},
        {"ensure_ascii": False, "indent": 1},
        {"separators": (",", ":")},
    ]
    assert_matches_python_parser(
        spark, [json.dumps(obj, **kwargs) for obj in objects for kwargs in dump_options]
    )
