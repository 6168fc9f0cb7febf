"""All keys, passwords and tokens in this module are synthetic test data."""

import hashlib
import random
import re
import string

import pytest
from py4j.java_gateway import get_field

from kilowatch.llm import queries
from kilowatch.llm.scans.randomness import ALPHABETS, infer_encoding, randomness_p_value
from kilowatch.llm.scans.secrets import (
    compute_fdr_thresholds,
    redact_secrets,
    with_secrets,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
NON_RANDOM_TOKENS = [
    "getElementByTagNameAndClass2023",
    "usr/local/lib/python3/dist/packages",
    "release-candidate-2024-01-15-final",
    "123e4567-e89b-12d3-a456-426614174000",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "X1X1X1X1X1X1X1X1X1X1X1X1",
    "MAXIMUM_CONNECTION_POOL_SIZE_64",
    "thehaonthndingstreinthanea2",
]


def reference_spans(text):
    rules = [("assign", f"(?ia){ASSIGNMENT}", 2, 6), ("access", "AKIA[A-Z0-9]+", 0, 20)]
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(
            [*rules, ("hex", "[0-9a-f]+", 0, 24)]
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def random_keys(count):
    rng = random.Random(1)
    alphabets = [alphabet for group in ALPHABETS.values() for alphabet in group]
    samples = (
        rng.choices(rng.choice(alphabets), k=rng.choice([22, 32, 64]))
        for _ in range(count)
    )
    return [*map("".join, samples)]


def compute_p_values(spark, tokens):
    p_value = randomness_p_value("text", infer_encoding("text"))
    return dict(
        create_documents_df(spark, enumerate(tokens))
        .selectExpr("text", p_value)
        .collect()
    )


def test_secret_report_matches_regex_reference_without_false_positives(
    spark, larger_dir, given_texts
):
    rows_by_id = collect_by_id(queries.secret_report(spark, larger_dir))
    for doc_id, text in given_texts:
        spans, row = reference_spans(text), rows_by_id[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert re.sub(r",random_[^,]*", "", row.spans) == serialized_spans


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [(1, "😀 Token = 'hunter2' password=short api_key:" + "0a" * 12)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    serialized_spans = "assign:2:18,assign:35:67,hex:43:67"
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    assert queries.secret_report(spark, str(tmp_path)).collect() == [
        (1, 2, 0, 1, digest, serialized_spans)
    ]
    (redacted_row,) = redact_secrets(docs_df).collect()
    assert redacted_row.text == "😀 Token = '[SECRET]' password=short api_key:[SECRET]"


def test_span_offsets_in_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        '😀 é PassWord\' : "hunter2=" token=short',
        "secret:token: abcdefgh",
    ]
    texts += [
        "AKIA" + "A" * 15,
        "xAKIAAKIA" + "Z" * 12,
        "f" * 23,
        "api_key=" + "0a" * 12,
    ]
    texts += [
        "to\u212aen=abcdefg",
        "😀 token=abcdef " * 5000 + prose(1, 20_000) + " " + "e" * 24,
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[5])]
    result_rows = with_secrets(
        with_conflicting_columns(create_documents_df(spark, rows), "secrets whole m")
    ).collect()
    assert len(result_rows) == len(rows)
    assert all(row.secrets == reference_spans(row.text) for row in result_rows)


@pytest.mark.parametrize("level", [0.01, 0.1, 0.5])
def test_random_key_p_values_are_approximately_uniform(spark, level):
    p_values = compute_p_values(spark, random_keys(3000)).values()
    assert 0.5 * level < sum(p <= level for p in p_values) / len(p_values) < 1.6 * level


def test_detects_random_keys_and_ignores_non_random_tokens(spark):
    keys = random_keys(400)
    rows = [
        (i, f"see {token}, then") for i, token in enumerate(keys + NON_RANDOM_TOKENS)
    ]
    flagged = {
        row.text[span.start : span.end]
        for row in with_secrets(create_documents_df(spark, rows)).collect()
        for span in row.secrets
        if span.kind.startswith("random_")
    }
    assert flagged <= set(keys) and len(flagged) > 0.99 * len(keys)


def test_redacts_alphabetic_keys_and_ignores_long_words(spark):
    rng = random.Random(2)
    alphabets = (string.ascii_letters, string.ascii_lowercase)
    keys = [
        "".join(rng.choices(a, k=n)) for a in alphabets for n in [20, 24, 32, 64] * 50
    ]
    words = """internationalization getElementsByClassName AbstractSingletonProxyFactoryBean
        Donaudampfschifffahrtsgesellschaft anticonstitutionnellement electroencephalography
        usr/local/share/applications state-of-the-art-methods MAXIMUM_CONNECTION_POOL_SIZE"""
    texts = keys + words.split()
    redacted_by_id = collect_by_id(
        redact_secrets(create_documents_df(spark, enumerate(texts)))
    )
    flagged = {text for i, text in enumerate(texts) if redacted_by_id[i].text != text}
    assert flagged <= set(keys) and len(flagged) > 0.99 * len(keys)


def test_key_embedded_in_non_random_token_is_detected_once(spark):
    keys = [key for key in random_keys(200) if key.isalnum()]
    templates = (
        "https://a.example/services/incoming/webhook/{}/send",
        "service_account_key_{}",
    )
    texts = [f"é {templates[i % 2].format(key)}" for i, key in enumerate(keys)]
    rows_by_id = collect_by_id(
        with_secrets(create_documents_df(spark, enumerate(texts)))
    )
    detected_count = 0
    for i, key in enumerate(keys):
        spans = [
            texts[i][s.start : s.end]
            for s in rows_by_id[i].secrets
            if s.kind.startswith("random")
        ]
        assert len(spans) <= 1
        detected_count += any(key in span for span in spans)
    assert detected_count > 0.95 * len(keys)


def test_fdr_thresholds_follow_benjamini_hochberg_and_ignore_duplicates(spark):
    words = [re.sub("[^a-z]", "", prose(i))[:28] + f"{i:04d}" for i in range(80)]
    tokens = words + [key for key in random_keys(300) if len(key) == 32]
    p_values = sorted(compute_p_values(spark, tokens).values())
    cutoff = max(
        p for rank, p in enumerate(p_values, 1) if p <= 0.05 * rank / len(p_values)
    )
    docs_df = create_documents_df(spark, enumerate(tokens + tokens[-1:] * 500))
    (threshold,) = compute_fdr_thresholds(docs_df, 0.05).values()
    assert cutoff <= 10 ** (-threshold / 50) < 1.05 * cutoff


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    key = "Zq7xK2mP9vLw4Tn8Rb3YcH6d"
    rows = [
        (1, f"\ufeff😀 token = '{'0a9f' * 8}' and {key}"),
        (2, None),
        (3, prose(3)),
        (4, key),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows), "found")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = ["\ufeff😀 token = '[SECRET]' and [SECRET]", None, prose(3), "[SECRET]"]
    assert [row.text for row in sorted(redacted_df.collect())] == expected


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("scan", [with_secrets, redact_secrets])
def test_scan_does_not_bloat_global_parser_dfa_cache(spark, scan):
    docs_df = create_documents_df(spark, [(1, prose(1, 20))])
    original_conf = spark.conf.getAll
    parser = spark._jvm.org.apache.spark.sql.catalyst.parser.SqlBaseParser(
        None
    ).getInterpreter()
    parser.clearDFA()
    assert len(scan(docs_df).collect()) == 1
    assert (
        sum(len(get_field(dfa, "states")) for dfa in get_field(parser, "decisionToDFA"))
        < 100
    )
    assert spark.conf.getAll == original_conf
