"""Licence detection using the Dice coefficient over word bigrams.

A licence is usually a small part of a document, so matching runs on passages: spans of closely
spaced bigrams that occur in any template. Dice is 2 * len(A & B) / (len(A) + len(B)), so it can
reach a threshold `t` only if the set sizes differ by a factor of at most (2 - t) / t. Templates are
indexed by every compatible passage size, and passages are joined to their candidates on size.

A notice may also be embedded in a longer passage. Wherever a template's last bigram occurs in a
passage, the template is compared with all windows of a compatible size that end there. Notices end
with the licence name, so this anchor keeps "licensed under the" from being a false positive.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.functions.expressions import let_sql, sql_double, sql_string
from kilowatch.llm.common.sql import TEXT_SQL, nested_let_sql, merge_spans, struct_sql
from kilowatch.llm.scans.licence_texts import TEMPLATES

MIN_DICE = 0.8

# Maximum consecutive unknown bigrams allowed within a passage, e.g. a copyright holder's name.
_MAX_GAP = 8
_PREFIX_WORDS = 5
_NON_WORD_PATTERN = sql_string(r"[^\p{L}\p{N}]+")
_PARAGRAPH_END_PATTERN = r"\n\s*\n"
_SENTENCE_END_PATTERN = r"\n|[.!?]\s"


def _hash_bigrams(text: str) -> str:
    """Build SQL to hash word bigrams in order, normalising case, punctuation and "licence"."""
    words = f"array_remove(split(replace(lower({text}), 'licence', 'license'), {_NON_WORD_PATTERN}), '')"
    next_words = "slice(words, 2, size(words))"
    return let_sql(
        "words",
        words,
        f"transform({next_words}, (word, i) -> xxhash64(words[i], word))",
    )


def _passages(text: str, known_bigrams: Sequence[int]) -> str:
    """Build SQL to extract passages as bigram arrays that start and end with a known bigram."""
    is_known = (
        f"bigram IN ({', '.join(f'{bigram}L' for bigram in known_bigrams) or 'NULL'})"
    )
    padded_spans = (
        f"transform(hits, at -> {struct_sql(start='at', end=f'at + {_MAX_GAP + 1}')})"
    )
    passage_bigrams = (
        f"transform(sequence(run.start, run.end - {_MAX_GAP + 1}), at -> bigrams[at])"
    )
    return nested_let_sql(
        {
            "bigrams": _hash_bigrams(text),
            "hits": f"array_remove(transform(bigrams, (bigram, at) -> if({is_known}, at, -1)), -1)",
        },
        f"transform({merge_spans(padded_spans)}, run -> {passage_bigrams})",
    )


def _build_template_start_pattern(templates: Sequence[tuple[str, str]]) -> str:
    """Build a regex matching the start of any multi-sentence template or the end of the text."""
    template_words = (
        re.findall(r"\w+", text)
        for _, text in templates
        if re.search(_SENTENCE_END_PATTERN, text)
    )
    prefixes = sorted(
        {r"\W+".join(words[:_PREFIX_WORDS]) for words in template_words if words}
    )
    return f"(?iu)(?={'|'.join([*prefixes, '$'])})"


def _build_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = (
        struct_sql(license=sql_string(name), text=sql_string(text))
        for name, text in templates
    )
    return (
        spark.range(0, 1, 1, 1)
        .selectExpr(f"inline(array({', '.join(rows)}))")
        .selectExpr("license", f"{_hash_bigrams('text')} AS chain")
        .selectExpr(
            "license",
            "array_distinct(chain) AS bigrams",
            "get(reverse(chain), 0) AS last",
        )
    )


def _index_templates_by_size(templates_df: DataFrame, min_dice: float) -> DataFrame:
    """Group templates by the passage sizes for which they could reach `min_dice`."""
    ratio = sql_double(min_dice / (2 - min_dice))
    sizes = f"sequence(floor(size(bigrams) * {ratio}), ceil(size(bigrams) / {ratio}))"
    return (
        templates_df.selectExpr(
            f"explode({sizes}) AS size", "struct(license, bigrams) AS template"
        )
        .groupBy("size")
        .agg(F.collect_list("template").alias("candidates"))
    )


def _index_templates_by_last_bigram(templates_df: DataFrame) -> DataFrame:
    """Return a single row whose `endings` column maps each final bigram to its templates."""
    return (
        templates_df.filter("last IS NOT NULL")
        .groupBy("last")
        .agg(F.collect_list(F.struct("license", "bigrams")).alias("ended"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("last", "ended"))).alias(
                "endings"
            )
        )
    )


def _score_template_match(distinct_bigrams: str, **extra_fields: str) -> str:
    """Build a SQL struct scoring bigrams against template `t`. Better matches sort higher."""
    dice = "2 * shared / (size(own) + size(t.bigrams))"
    return nested_let_sql(
        {"own": distinct_bigrams, "shared": "size(array_intersect(own, t.bigrams))"},
        struct_sql(dice=dice, shared="shared", license="t.license", **extra_fields),
    )


def _find_window_matches(min_dice: float) -> str:
    """Build SQL to find matching windows in `passage`, dropping any that overlap a better match."""
    ratio = sql_double(min_dice / (2 - min_dice))
    sizes = f"sequence(int(size(t.bigrams) * {ratio}), int(ceil(size(t.bigrams) / {ratio})))"
    is_valid_start = "n > 0 AND array_contains(t.bigrams, get(passage, stop - n))"
    window = (
        "array_distinct(transform(sequence(stop - n, stop - 1), at -> passage[at]))"
    )
    scored_window = _score_template_match(window, start="stop - n", end="stop")
    best_window = f"array_max(transform(filter({sizes}, n -> {is_valid_start}), n -> {scored_window}))"
    shorter_templates = (
        "filter(try_element_at(endings, bigram), t -> size(t.bigrams) < size(passage))"
    )
    best_match = f"array_max(transform({shorter_templates}, t -> {best_window}))"
    matches_by_end = f"transform(passage, (bigram, place) -> {let_sql('stop', 'place + 1', best_match)})"
    return let_sql(
        "near",
        f"filter({matches_by_end}, m -> m.dice >= {min_dice}D)",
        "filter(near, m -> NOT exists(near, o -> o.start < m.end AND m.start < o.end AND o > m))",
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return the primary `license`, its `dice` score and all `licenses` (sorted) per `doc_id`.

    Passages are extracted from the full text. To separate adjacent licences, they are also
    extracted after splitting by paragraph, by sentence and at the start of each multi-sentence
    template. Each passage is matched to its best template scoring at least `min_dice`, as is each
    window in it that this template does not cover.

    The primary licence comes from the match with the most shared bigrams. Ties are broken by the
    higher Dice score, then by the name that sorts last. If nothing matches (e.g. null or empty
    text), `license` and `dice` are null and `licenses` is empty. Rows with the same id, including
    null, are aggregated into one document. Other columns are ignored.

    Only the templates, which do not grow with the corpus, are collected and broadcast.
    """
    templates_df = _build_templates_df(docs.sparkSession, templates)
    known_bigrams = [
        row[0]
        for row in templates_df.selectExpr("explode(bigrams)").distinct().collect()
    ]
    split_patterns = (
        _PARAGRAPH_END_PATTERN,
        _SENTENCE_END_PATTERN,
        _build_template_start_pattern(templates),
    )
    segments = f"concat({', '.join(f'split(text, {sql_string(pattern)})' for pattern in split_patterns)})"
    segment_passages = f"transform(array_remove({segments}, text), part -> {_passages('part', known_bigrams)})"
    passages = let_sql(
        "overall",
        f"filter({_passages(TEXT_SQL, known_bigrams)}, passage -> size(passage) > 1)",
        f"if(size(overall) = 0, overall, concat(overall, flatten({segment_passages})))",
    )
    scored_candidates = f"transform(candidates, t -> {_score_template_match('once', bigrams='t.bigrams')})"
    is_uncovered = (
        "NOT coalesce(array_contains(closest.bigrams, passage[m.end - 1]), false)"
    )
    match_struct = struct_sql(dice="m.dice", shared="m.shared", license="m.license")
    matches = nested_let_sql(
        {
            "once": "array_distinct(passage)",
            "closest": f"array_max(filter({scored_candidates}, m -> m.dice >= {min_dice}D))",
            "entire": f"transform(array(closest), m -> {match_struct})",
        },
        f"if(closest.dice = 1, entire, concat(entire, "
        f"transform(filter({_find_window_matches(min_dice)}, m -> {is_uncovered}), m -> {match_struct})))",
    )
    return (
        docs.selectExpr("doc_id", f"explode_outer({passages}) AS passage")
        .withColumn("size", F.array_size(F.array_distinct("passage")))
        .join(
            F.broadcast(_index_templates_by_size(templates_df, min_dice)),
            "size",
            "left",
        )
        .join(
            F.broadcast(_index_templates_by_last_bigram(templates_df)),
            F.col("size") > 1,
            "left",
        )
        .selectExpr("doc_id", f"explode_outer({matches}) AS match")
        .groupBy("doc_id")
        .agg(
            F.max(F.struct("match.shared", "match.dice", "match.license")).alias(
                "main"
            ),
            F.sort_array(F.collect_set("match.license")).alias("licenses"),
        )
        .select("doc_id", "main.license", "main.dice", "licenses")
    )
