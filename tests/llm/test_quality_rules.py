import numpy as np
import pytest

from kilowatch.llm import queries
from kilowatch.llm.quality.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from kilowatch.llm.quality.rules import drop_low_quality, with_quality_labels
from kilowatch.llm.quality.statistics import with_statistics
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    reference_statistics,
    prose,
    with_conflicting_columns,
)

# Generators of synthetic, deliberately corrupted text for the tests.
JUNK_GENERATORS = {
    "symbols": lambda words: " ".join(f"{word}###" for word in words),
    "shouting": lambda words: " ".join(f"{word.upper()}!!" for word in words),
    "menu": lambda words: " | ".join(words),
    "numbers": lambda words: " ".join(str(i * 7919) for i in range(len(words))),
    "stutter": lambda words: " ".join(word for word in words[:9] for _ in range(7)),
}


def assert_statistics_match_reference(results, rows):
    for doc_id, text in rows:
        expected = reference_statistics(text)
        assert {name: results[doc_id][name] for name in expected} == expected


def test_quality_verdicts_match_reference_statistics_and_labels(
    spark, larger_dir, given_texts
):
    results = collect_by_id(queries.quality_verdicts(spark, larger_dir))
    assert_statistics_match_reference(results, given_texts)
    for row in results.values():
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = queries.read_table(spark, larger_dir, "labels").collect()
    labelled_rows = [(label.quality, results[label.doc_id]) for label in labels]
    assert (
        np.mean(
            [
                row.kept
                for is_good, row in labelled_rows
                if is_good and not row.base_failed
            ]
        )
        > 0.99
    )
    assert np.mean([row.kept for is_good, row in labelled_rows if not is_good]) < 0.05


def test_statistics_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n\t",
        "a " * 8,
        "a " * 9,
        "x\r\nx\n x\nx\n\n\n",
        "😀 <b>\u00a0#\x0b\x1c",
    ]
    texts += [
        "ab c d e f g h i, a bc d e f g h i,",
        prose(1, 40_000) + "\n" + prose(1, 20_000),
    ]
    rows = list(enumerate(texts))
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "words lines n_words whole at"
    )
    assert_statistics_match_reference(collect_by_id(with_statistics(docs_df)), rows)


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    is_good = rng.random(50_000) < 0.5
    accuracy = np.array([0.97, 0.9, 0.8, 0.7, 0.55])
    votes = np.where(
        (rng.random((len(is_good), 5)) < accuracy) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert list(np.argsort(-model.accuracy_on_good)) == [0, 1, 2, 3, 4]
    assert list(np.argsort(-model.accuracy_on_bad)) == [0, 1, 2, 3, 4]
    baseline_accuracy = np.mean((votes != BAD).all(axis=1) == is_good)
    assert np.mean((model.posterior(votes) >= 0.5) == is_good) > baseline_accuracy + 0.2


def test_single_failed_rule_does_not_reject_document(spark):
    rows = [(i, prose(i)) for i in range(40)] + [(40, prose(40).replace(".", ""))]
    results = collect_by_id(
        with_quality_labels(with_statistics(create_documents_df(spark, rows)))
    )
    assert results[40].objections == ["sentence_ends"]
    assert all(row.kept for row in results.values())


@pytest.mark.parametrize("copies", [1, 40])
def test_drops_all_junk_types_even_when_one_dominates(spark, copies):
    junk_texts = [
        corrupt(prose(kind).split()) for kind, corrupt in JUNK_GENERATORS.items()
    ]
    rows = [(i, prose(i, 25 + 5 * i)) for i in range(60)] + [
        (None, prose(99)),
        (0, prose(0, 25)),
    ]
    rows += enumerate(
        [*junk_texts, *junk_texts[:1] * copies, None, "", "Too short."], start=100
    )
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept row n_words"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in filtered_df.collect()) == [
        0,
        0,
        *range(60),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_documents_df(spark, [])).collect() == []
