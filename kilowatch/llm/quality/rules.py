"""Quality filtering by weak supervision.

Heuristic rules vote on each document or abstain. A label model estimates each rule's accuracy from
the whole corpus, and a document is kept if it is likely to be good, even if some rules vote
against it. Documents are processed entirely with built-in SQL functions; only the vote pattern
counts, at most `3 ** len(rules)` rows, are collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.expressions import sql_double, sql_string
from kilowatch.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from kilowatch.llm.quality.statistics import with_statistics
from kilowatch.storage.scratch import checkpointed

MIN_PROBABILITY = 0.5


class Rule(NamedTuple):
    """A SQL metric over the text statistics, with the conditions for a bad or a good vote."""

    name: str
    measure: str
    bad: str
    good: str

    def choose(self, if_bad: str, if_good: str, otherwise: str) -> str:
        """Build a CASE expression on the rule's vote. The rule abstains if `measure` is null."""
        return (
            f"CASE WHEN {self.measure} {self.bad} THEN {if_bad} "
            f"WHEN {self.measure} {self.good} THEN {if_good} ELSE {otherwise} END"
        )


RULES = (
    Rule("length", "n_words", "< 20", ">= 50"),
    Rule(
        "word_length", "try_divide(word_chars, n_words)", "NOT BETWEEN 3 AND 10", "<= 8"
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "> 0.1", "< 0.02"),
    Rule("letters", "try_divide(n_letters, word_chars)", "< 0.75", "> 0.92"),
    Rule("real_words", "try_divide(n_letterless_words, n_words)", "> 0.2", "< 0.05"),
    Rule("capitals", "try_divide(n_capitals, n_letters)", "> 0.5", "< 0.15"),
    Rule("doubled_marks", "try_divide(n_doubled_marks, n_words)", "> 0.1", "< 0.01"),
    Rule("sentence_ends", "try_divide(n_closed_lines, n_lines)", "< 0.3", "> 0.9"),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, nullif(n_lines, 1))",
        "> 0.4",
        "< 0.1",
    ),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", "> 0.3", "< 0.05"),
    Rule(
        "vocabulary",
        "try_divide(n_distinct_words, least(sqrt(n_words), 100))",
        "< 2",
        "> 4",
    ),
    Rule(
        "variety",
        "try_divide(n_distinct_words, least(n_words, 500))",
        "< 0.25",
        "> 0.4",
    ),
)

# Hard filter: reject documents that are too short or too repetitive, regardless of rule votes.
_BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def fit_rule_accuracies(
    doc_stats: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Fit the label model to the rule votes on all rows returned by `with_statistics`."""
    votes_sql = ", ".join(
        rule.choose(str(BAD), str(GOOD), str(ABSTAIN)) for rule in rules
    )
    pattern_counts = sorted(
        doc_stats.groupBy(F.expr(f"array({votes_sql})")).count().collect()
    )
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, len(rules)
    )
    return fit_label_model(
        patterns, np.array([count for _, count in pattern_counts], float)
    )


def with_quality_labels(
    doc_stats: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Add `base_failed`, `kept`, `quality_probability` and `objections` to `with_statistics` rows.

    A row fails the base check, and is never kept, if it has fewer than 20 words (including null or
    empty text) or more than 30% of its words are repeated. Any other row is kept if its probability
    is at least `min_probability`. Duplicate rows all count towards the fit and get the same label.
    Existing columns with the same names are replaced. The input is checkpointed, so drop unneeded
    columns first.
    """
    doc_stats = checkpointed(doc_stats)
    model = fit_rule_accuracies(doc_stats, rules)
    log_odds_terms = [sql_double(model.prior_log_odds)] + [
        rule.choose(sql_double(bad_weight), sql_double(good_weight), "0D")
        for rule, bad_weight, good_weight in zip(
            rules, model.evidence(BAD), model.evidence(GOOD)
        )
    ]
    probability = F.expr(f"1 / (1 + exp(-({' + '.join(log_odds_terms)})))")
    failed_rules_sql = ", ".join(
        rule.choose(sql_string(rule.name), "NULL", "NULL") for rule in rules
    )
    return doc_stats.withColumns(
        {
            "base_failed": F.expr(_BASE_FAILED),
            "kept": ~F.expr(_BASE_FAILED) & (probability >= min_probability),
            "quality_probability": probability,
            "objections": F.expr(f"array_compact(array({failed_rules_sql}))"),
        }
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the documents kept by `with_quality_labels`, with exactly their original columns."""
    doc_stats = with_statistics(docs.select(F.struct("*").alias("row"), "text")).drop(
        "text"
    )
    return (
        with_quality_labels(doc_stats, rules, min_probability)
        .filter("kept")
        .select("row.*")
    )
