import hashlib
import random
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kilowatch.llm import queries
from kilowatch.llm.dedup.substrings import (
    remove_repeated_passages,
    find_repeated_passages,
)
from kilowatch.llm.dedup.suffix_array import adjacent_common_prefixes, suffix_array
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    reference_substring_dedup,
    prose,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=80).map(
    bytes
)


@settings(deadline=None)
@given(BYTE_STRINGS, st.integers(1, 90))
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(data, depth):
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text, depth)
    keys = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data)))
    assert keys == sorted(keys)
    expected_lcp = [0] + [len(commonprefix(pair)) for pair in zip(keys, keys[1:])]
    assert list(adjacent_common_prefixes(text, order, depth)) == expected_lcp


def assert_matches_brute_force(actual, rows, window):
    expected = reference_substring_dedup(rows, window)
    actual = actual.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.removed_spans, row.kept_bytes) == expected[row.doc_id]
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)


def test_repeated_passage_report_matches_brute_force(spark, larger_dir, given_texts):
    rows_by_id = collect_by_id(queries.repeated_passage_report(spark, larger_dir))
    for doc_id, (spans, kept_bytes) in reference_substring_dedup(
        given_texts, 100
    ).items():
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(kept_bytes).hexdigest()
        assert rows_by_id[doc_id][1:5] == (
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            digest,
        )


def test_handles_edge_case_texts_ids_and_duplicate_rows(spark):
    shared_passage = prose(0).encode()[:300].decode(errors="ignore")
    full_window = "".join(random.Random(1).choices("abcdef", k=100))
    texts = [
        None,
        "",
        "a" * 100,
        "b" * 101,
        "xy" * 9000,
        full_window,
        full_window[:99],
        f"<{full_window}>",
    ]
    texts += [
        full_window[:50],
        full_window[50:],
        prose(1, 30_000) + shared_passage + prose(1, 900),
        "\0" * 150,
    ]
    rows = [
        *enumerate(texts),
        (-5, shared_passage),
        (None, shared_passage),
        (50, prose(2)),
        (50, prose(2)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "data start piece row key spans whole"
    )
    assert_matches_brute_force(find_repeated_passages(docs_df), rows, 100)


def test_splitting_skewed_keys_does_not_change_results(spark):
    rng = random.Random(2)
    noise = ["".join(rng.choices("abc", k=rng.randint(0, 90))) for _ in range(400)]
    rows = [(i, noise[i] + prose(i % 2, 12) * (i % 3) + noise[-i]) for i in range(200)]
    rows += [(300, prose(7))] * 30
    assert_matches_brute_force(
        find_repeated_passages(create_documents_df(spark, rows), 12, 1000), rows, 12
    )


def test_passage_removal_preserves_utf8_boundaries_and_all_columns(spark):
    shared_passage = prose(3, 40)
    rows = [
        (1, f"é{shared_passage}é"),
        (2, f"keep ©{shared_passage}è this"),
        (3, None),
        (4, shared_passage),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "row removed_spans"
    )
    deduplicated_df = remove_repeated_passages(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        rows[0][1],
        "keep  this",
        None,
        "",
    ]


def test_passage_is_kept_once_when_distinct_texts_share_an_id(spark):
    rows = [(1, "A" + prose(4)), (1, "B" + prose(4))]
    removed_counts = sorted(
        row.n_removed
        for row in find_repeated_passages(create_documents_df(spark, rows)).collect()
    )
    assert removed_counts == [0, len(prose(4).encode())]


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).collect() == []
