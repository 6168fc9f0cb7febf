"""Per-row text statistics computed with built-in SQL functions."""

from pyspark.sql import DataFrame

from kilowatch.functions.expressions import sql_string
from kilowatch.llm.common.sql import (
    TEXT_SQL,
    nested_let_sql,
    struct_sql,
    total,
    with_struct_fields,
)

_WINDOW_WORDS = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WHITESPACE_PATTERN = sql_string(f"[{_WHITESPACE_CHARS}]+")
_NON_WHITESPACE_PATTERN = sql_string(f"[^{_WHITESPACE_CHARS}]")
_SYMBOL_PATTERN = sql_string("[#*$%&|<>]")
_LETTERS_PATTERN = sql_string(r"[\p{L}\p{M}]+")
_UPPERCASE_PATTERN = sql_string(r"\p{Lu}")
_NON_ALPHA_WORD_PATTERN = sql_string(
    rf"[{_WHITESPACE_CHARS}][^{_WHITESPACE_CHARS}\p{{L}}]++(?![^{_WHITESPACE_CHARS}])"
)
_REPEATED_PUNCTUATION_PATTERN = sql_string(r"[!?#*$%&|<>@~^]{2,}")
_SENTENCE_END_PATTERN = sql_string(rf"""[.!?…。！？:;"'”’»)][{_WHITESPACE_CHARS}]*$""")


def _count_repeated_words() -> str:
    """Build SQL to count the `words` covered by repeated n-grams.

    Hashes are used only as a fast path to skip texts with no repeated n-grams.
    """
    hash_exprs, last_alias = {}, "words"
    for offset in (1 << step for step in range(_WINDOW_WORDS.bit_length() - 1)):
        shifted_sql = f"slice({last_alias}, {offset + 1}, size(words))"
        hash_exprs[f"of_{2 * offset}"] = (
            f"zip_with({last_alias}, {shifted_sql}, (a, b) -> xxhash64(a, b))"
        )
        last_alias = f"of_{2 * offset}"
    all_distinct_sql = nested_let_sql(
        hash_exprs, f"size(array_distinct({last_alias})) = size(words)"
    )

    ngram_sql = (
        f"concat_ws(' ', {', '.join(f'words[at + {i}]' for i in range(_WINDOW_WORDS))})"
    )
    starts_sql = f"sequence(0, size(words) - {_WINDOW_WORDS})"
    is_duplicate_sql = (
        "w.phrase IN (get(windows, i - 1).phrase, get(windows, i + 1).phrase)"
    )
    repeated_count_sql = nested_let_sql(
        {
            "windows": f"sort_array(transform({starts_sql}, at -> {struct_sql(phrase=ngram_sql, at='at')}))",
            "hits": f"sort_array(filter(windows, (w, i) -> {is_duplicate_sql}).at)",
        },
        total(
            f"transform(hits, (at, i) -> least({_WINDOW_WORDS}, get(hits, i + 1) - at))"
        ),
    )
    return f"if(size(words) <= {_WINDOW_WORDS} OR {all_distinct_sql}, 0, {repeated_count_sql})"


_INTERMEDIATE_EXPRS = {
    "whole": TEXT_SQL,
    "words": f"array_remove(split(whole, {_WHITESPACE_PATTERN}), '')",
    "lines": rf"filter(split(whole, '\n'), line -> line RLIKE {_NON_WHITESPACE_PATTERN})",
    "solid": "array_join(words, '')",
    "marks": f"regexp_replace(whole, {_LETTERS_PATTERN}, '')",
}
_COUNT_EXPRS = {
    "n_words": "size(words)",
    "word_chars": "length(solid)",
    "n_symbols": f"regexp_count(marks, {_SYMBOL_PATTERN})",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_repeated_words(),
    "n_lines": "size(lines)",
    "n_closed_lines": f"size(filter(lines, line -> right(line, 8) RLIKE {_SENTENCE_END_PATTERN}))",
    "n_distinct_words": "size(array_distinct(transform(words, word -> xxhash64(word))))",
    "n_letters": "length(whole) - length(marks)",
    "n_capitals": f"regexp_count(solid, {_UPPERCASE_PATTERN})",
    "n_letterless_words": f"regexp_count(concat(' ', whole), {_NON_ALPHA_WORD_PATTERN})",
    "n_doubled_marks": f"regexp_count(whole, {_REPEATED_PUNCTUATION_PATTERN})",
}
STATISTICS = tuple(_COUNT_EXPRS)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` of `text` as bigint columns, replacing any with the same names.

    Words are split on ASCII whitespace, and only lines containing a word are counted. `word_chars`
    counts the code points in words, `n_symbols` the characters in `#*$%&|<>`, `n_dup_lines` the
    lines that duplicate an earlier line, and `n_repeat_words` the words in 8-grams that occur more
    than once. All statistics are zero for null or empty text.
    """
    counts_sql = struct_sql(
        **{name: f"bigint({expr})" for name, expr in _COUNT_EXPRS.items()}
    )
    return with_struct_fields(docs, nested_let_sql(_INTERMEDIATE_EXPRS, counts_sql))
