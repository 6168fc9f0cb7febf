"""Secret detection and redaction using three regex patterns and token randomness tests.

Any long token containing a letter is treated as a key unless the tests in `randomness` reject the
null hypothesis that it is random. The Benjamini-Hochberg procedure, applied to all distinct tokens
in the corpus, controls the false discovery rate: the fraction of tokens classified as non-random
that are actually random. The tests have more power on longer tokens, so each length band has its
own threshold. A key may be embedded in a non-random token, such as at the end of a URL, so long
parts of a token are also tested.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.expressions import let_sql, sql_string
from kilowatch.llm.common.sql import (
    TEXT_SQL,
    gaps_between,
    nested_let_sql,
    merge_spans,
    struct_sql,
    prefix_sums,
)
from kilowatch.llm.scans.randomness import infer_encoding, randomness_p_value
from kilowatch.session import session_settings

FALSE_DISCOVERY_RATE = 0.01
PLACEHOLDER = "[SECRET]"

# Parsing the randomness tests fills tens of MB of parser caches that Spark otherwise never clears.
_DROP_PARSER_CACHES = {
    "spark.sql.parser.manageParserCaches": "true",
    "spark.sql.parser.parserDfaCacheFlushThreshold": "0",
}

# Secret kind -> (regex, trailing capture group holding the secret, minimum group length).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]{24,}", 0, 24),
}
_TOKEN = ("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}", 0, 20)
_TOKEN_PART = ("[A-Za-z0-9]{20,}+={0,2}", 0, 20)

# P-values are binned on a log scale: level L has an upper bound of 10 ** (-L / 50).
_P_VALUE_BINS_PER_DECADE = 50
_MIN_P_VALUE = 1e-20


def _find_matches(pattern: str, group: int, min_length: int) -> str:
    """Build SQL for the `start`, `end` and captured `value` of each regex match in `whole`.

    Offsets are computed from prefix sums of the match and gap lengths.
    """
    regex = sql_string(pattern)
    match_struct = let_sql(
        "value",
        f"regexp_extract(hit, {regex}, {group})",
        struct_sql(start="ends[i] - length(hit)", end="ends[i]", value="value"),
    )
    segment_lengths = "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))"
    matches = nested_let_sql(
        {
            "hits": f"regexp_extract_all(whole, {regex}, 0)",
            "gaps": f"if(size(hits) = 0, NULL, split(whole, {regex}))",
            "ends": f"if(size(hits) = 0, NULL, {prefix_sums(segment_lengths)})",
        },
        f"transform(hits, (hit, i) -> {match_struct})",
    )
    return f"filter({matches}, m -> length(m.value) >= {min_length})"


def _find_group_spans(pattern: str, group: int, min_length: int) -> str:
    """Build SQL for the `start` and `end` of the capture group in each match."""
    span = struct_sql(start="m.end - length(m.value)", end="m.end")
    return f"transform({_find_matches(pattern, group, min_length)}, m -> {span})"


def _score_candidates(matches: str) -> str:
    """Build SQL to select candidate keys and compute their length `band` and p-value `level`."""
    p_value = f"greatest({randomness_p_value('bare', 'encoding')}, {_MIN_P_VALUE})"
    scored_candidate = nested_let_sql(
        {"bare": "replace(m.value, '=', '')", "encoding": infer_encoding("bare")},
        struct_sql(
            start="m.start",
            end="m.end",
            encoding="encoding.name",
            digest="xxhash64(bare)",
            band="int(2 * log2(length(bare) + 0.5D))",
            level=f"if(encoding IS NULL, NULL, int(-{_P_VALUE_BINS_PER_DECADE} * log10({p_value})))",
        ),
    )
    candidates = f"filter({matches}, m -> m.value RLIKE '[A-Za-z]')"
    return f"filter(transform({candidates}, m -> {scored_candidate}), t -> t.encoding IS NOT NULL)"


def _score_tokens() -> str:
    """Build SQL to apply `_score_candidates` to each token in `whole`, then to its long parts."""
    parts = let_sql("whole", "token.value", _find_matches(*_TOKEN_PART))
    absolute_span = struct_sql(
        start="token.start + p.start", end="token.start + p.end", value="p.value"
    )
    subtokens = (
        f"transform(filter({parts}, p -> p.value != token.value), p -> {absolute_span})"
    )
    return f"transform({_find_matches(*_TOKEN)}, token -> {_score_candidates(f'concat(array(token), {subtokens})')})"


def compute_fdr_thresholds(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[int, int]:
    """Return the minimum p-value level that classifies a token as non-random, per length band.

    There are fewer than 64 bands, so the result is safe to collect to the driver.
    """
    band_window = Window.partitionBy("band")
    rank = F.sum("count").over(band_window.orderBy(F.desc("level")))
    p_value = F.pow(10.0, -F.col("level") / _P_VALUE_BINS_PER_DECADE)
    with session_settings(docs.sparkSession, _DROP_PARSER_CACHES):
        tokens_df = docs.selectExpr(
            f"inline(flatten({let_sql('whole', TEXT_SQL, _score_tokens())}))"
        )
    thresholds_df = (
        tokens_df.select("band", "level", "digest")
        .distinct()
        .groupBy("band", "level")
        .count()
        .withColumn(
            "is_discovery", p_value <= rate * rank / F.sum("count").over(band_window)
        )
        .filter("is_discovery")
        .groupBy("band")
        .agg(F.min("level"))
    )
    return dict(thresholds_df.collect())


def _find_secret_spans(
    thresholds: dict[int, int], find_spans: Callable[[str, int, int], str]
) -> str:
    """Build SQL for all secret spans in `whole`, sorted by start and then kind.

    `find_spans` builds the SQL for the spans of a single regex pattern.
    """
    map_entries = ", ".join(
        f"{band}, {level}" for band, level in sorted(thresholds.items())
    )
    threshold = f"try_element_at(CAST(map({map_entries}) AS map<int, int>), t.band)"
    outermost_spans = let_sql(
        "suspects",
        f"filter(of_token, t -> coalesce(t.level < {threshold}, true))",
        "filter(suspects, (t, i) -> i = 0 OR t.start >= suspects[0].end)",
    )
    random_token_spans = (
        f"flatten(transform({_score_tokens()}, of_token -> {outermost_spans}))"
    )
    sources = [(find_spans(*rule), sql_string(kind)) for kind, rule in PATTERNS.items()]
    sources.append((random_token_spans, "concat('random_', m.encoding)"))
    ranked_spans = []
    for rank, (spans, kind) in enumerate(sources):
        sortable_span = struct_sql(
            start="m.start", rank=str(rank), end="m.end", kind=kind
        )
        ranked_spans.append(f"transform({spans}, m -> {sortable_span})")
    span = struct_sql(kind="s.kind", start="s.start", end="s.end")
    return f"transform(sort_array(concat({', '.join(ranked_spans)})), s -> {span})"


def with_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of each secret in `text`.

    Offsets are in code points and `end` is exclusive. `kind` is a key of `PATTERNS` or
    `random_<encoding>`. Spans of different kinds may overlap; they are sorted by start and then
    kind, with the random kinds last. Null or empty text yields no spans. Duplicate rows get the
    same spans, and tokens are deduplicated when computing thresholds. An existing `secrets` column
    is overwritten.

    A regex span covers the full match, so an assignment's span starts at the key name.
    """
    secret_spans = let_sql(
        "whole",
        TEXT_SQL,
        _find_secret_spans(compute_fdr_thresholds(docs, rate), _find_matches),
    )
    with session_settings(docs.sparkSession, _DROP_PARSER_CACHES):
        return docs.withColumn("secrets", F.expr(secret_spans))


def redact_secrets(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each merged span of secrets in `text` with `placeholder`.

    All rows and columns are preserved, and null text stays null. For assignments, only the value
    is redacted.
    """
    # UTF-32 is fixed-width, so slicing needs no scan. Prepend a space to preserve a leading BOM.
    gap_bytes = "substring(wide, 4 * gap.start + 1, 4 * (gap.end - gap.start))"
    gap_text = f"substring(decode(concat(X'00000020', {gap_bytes}), 'UTF-32'), 2)"
    redacted = nested_let_sql(
        {"runs": merge_spans("found"), "wide": "encode(whole, 'UTF-32')"},
        f"array_join(transform({gaps_between('runs', 'length(whole)')}, gap -> {gap_text}), "
        f"{sql_string(placeholder)})",
    )
    bindings = {
        "whole": TEXT_SQL,
        "found": _find_secret_spans(
            compute_fdr_thresholds(docs, rate), _find_group_spans
        ),
    }
    text = nested_let_sql(bindings, f"if(size(found) = 0, text, {redacted})")
    with session_settings(docs.sparkSession, _DROP_PARSER_CACHES):
        return docs.withColumn("text", F.expr(text))
