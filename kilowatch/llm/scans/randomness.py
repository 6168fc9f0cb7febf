"""A battery of tests, in SQL, of whether a token could have been drawn at random.

The encoding is the narrowest alphabet that holds the token. Were it a key, its characters would be
independent and uniform over that alphabet; names, paths and counters are not.
"""

import math
import statistics
import string
from collections import Counter

from kilowatch.functions.expressions import let_sql, sql_double, sql_string
from kilowatch.llm.common.sql import nested_let_sql, struct_sql, total

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase
# From narrow to wide.
ALPHABETS = {
    "base16": (_DIGITS + "abcdef", _DIGITS + "ABCDEF"),
    "base26": (_UPPER, _LOWER),
    "base32": ("234567" + _UPPER, "234567" + _LOWER),
    "base36": (_DIGITS + _UPPER, _DIGITS + _LOWER),
    "base52": (_UPPER + _LOWER,),
    "base62": (_DIGITS + _UPPER + _LOWER,),
    "base64": (_DIGITS + _UPPER + _LOWER + "+/", _DIGITS + _UPPER + _LOWER + "_-"),
}
_CHARACTERS = _DIGITS + _UPPER + _LOWER + "+/_-"
_CLASSES = "d" * 10 + "U" * 26 + "l" * 26 + "s" * 4
_VOWELS = "aeiouy"
# The letters, from those that are rare in languages of the Latin script to those that are common.
_LETTER_FREQUENCY_TIERS = ("jqxz", "bfkvwy", "cdghmpu", "aeilnorst")
_COMMON_BIGRAMS = (
    """th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as
    ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe
    ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ul
    ni ts mo ow pa im mi ai sh""".split()
)


def _encoding_struct(name: str, alphabet: str) -> str:
    sizes = Counter(alphabet.translate(str.maketrans(_CHARACTERS, _CLASSES)))
    classes = (
        struct_sql(mark=sql_string(mark), share=sql_double(size / len(alphabet)))
        for mark, size in sizes.items()
    )
    return struct_sql(
        name=sql_string(name),
        alphabet=sql_string(alphabet),
        classes=f"array({', '.join(classes)})",
    )


def infer_encoding(token: str) -> str:
    """A struct of the `name`, `alphabet` and character `classes` that fit a token, or null."""
    known = (
        _encoding_struct(name, each)
        for name, alphabets in ALPHABETS.items()
        for each in alphabets
    )
    fits = f"translate({token}, known.alphabet, '') = ''"
    return f"get(filter(array({', '.join(known)}), known -> {fits}), 0)"


def _normal_tail(z: str) -> str:
    """P(Z > z) by the approximation of Börjesson and Sundberg, good to 0.3% far into the tail."""
    density = f"exp(-z * z / 2) / {sql_double(math.sqrt(2 * math.pi))}"
    tail = f"{density} / (0.661D * abs(z) + 0.339D * sqrt(z * z + 5.51D))"
    return nested_let_sql({"z": z, "tail": tail}, "if(z < 0, 1 - tail, tail)")


def _chi_squared_tail(statistic: str, freedom: str) -> str:
    """By the cube-root transformation of Wilson and Hilferty."""
    z = f"(cbrt(({statistic}) / df) - 1 + 2 / (9 * df)) / sqrt(2 / (9 * df))"
    return let_sql("df", f"double({freedom})", _normal_tail(z))


def _symbol_uniformity_test() -> str:
    """Chi-squared over the alphabet. Most counts are 0 or 1, so three exact moments are matched."""
    squares = "transform(split(alphabet, ''), c -> pow(n - length(replace(tested, c, '')), 2))"
    return nested_let_sql(
        {
            "statistic": f"k / n * {total(squares)} - n",
            "variance": "2 * (k - 1) * (n - 1) / n",
            "skew": "4 * (k - 1) * (n - 1) * (2 * n + k - 6) / (n * n)",
            "matched": "8 * pow(variance, 3) / (skew * skew)",
            "rescaled": "matched + (statistic - k + 1) * sqrt(2 * matched / variance)",
        },
        _chi_squared_tail("rescaled", "matched"),
    )


def _class_uniformity_test() -> str:
    """Chi-squared over digits, capitals, small letters and signs."""
    term = (
        "pow(n - length(replace(marks, c.mark, '')) - n * c.share, 2) / (n * c.share)"
    )
    return _chi_squared_tail(
        total(f"transform(classes, c -> {term})"), "size(classes) - 1"
    )


def _runs() -> str:
    """The Wald-Wolfowitz test for too few runs of one class. Too many are no sign of language."""
    variance = "(n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same)"
    return nested_let_sql(
        {
            "same": total("transform(classes, c -> pow(c.share, 2))"),
            "thrice": total("transform(classes, c -> pow(c.share, 3))"),
            "changes": "regexp_count(marks, 'd+|U+|l+|s+') - 1",
        },
        _normal_tail(f"((n - 1) * (1 - same) - changes) / sqrt({variance})"),
    )


def _serial_correlation_test() -> str:
    """The correlation of each character's place in the alphabet with the next one's."""
    products = total(
        "transform(centred, (x, i) -> x * coalesce(get(centred, i + 1), 0))"
    )
    correlation = f"coalesce(try_divide({products}, {total('transform(centred, x -> x * x)')}), 1)"
    return nested_let_sql(
        {
            "places": "transform(split(tested, ''), c -> instr(alphabet, c))",
            "mean": f"{total('places')} / n",
            "centred": "transform(places, x -> x - mean)",
        },
        "2 * " + _normal_tail(f"abs({correlation} + 1 / n) * sqrt(n)"),
    )


def _letter_frequency_test() -> str:
    """The test for too many of the letters that words are mostly made of."""
    grades = [
        grade for grade, letters in enumerate(_LETTER_FREQUENCY_TIERS) for _ in letters
    ]
    found = " + ".join(
        f"{grade} * (n_letters - length(translate(letters, '{letters}', '')))"
        for grade, letters in enumerate(_LETTER_FREQUENCY_TIERS)
    )
    mean = sql_double(statistics.mean(grades))
    variance = sql_double(statistics.pvariance(grades))
    return _normal_tail(
        f"({found} - n_letters * {mean}) / sqrt(n_letters * {variance})"
    )


def _bigram_frequency_test() -> str:
    """The test for too many of the pairs of letters that are common in words. Pairs overlap."""
    share = len(_COMMON_BIGRAMS) / len(_LOWER) ** 2
    chained = (
        sum(a[1] == b[0] for a in _COMMON_BIGRAMS for b in _COMMON_BIGRAMS)
        / len(_LOWER) ** 3
    )
    spread = sql_double(1 + 2 * (chained - share**2) / (share * (1 - share)))
    pairs = "greatest(n_letters - 1, 1)"
    found = f"regexp_count(letters, '(?={'|'.join(_COMMON_BIGRAMS)}).')"
    excess = (
        f"asin(sqrt({found} / {pairs})) - {sql_double(math.asin(math.sqrt(share)))}"
    )
    return _normal_tail(f"2 * sqrt({pairs} / {spread}) * ({excess})")


def _vowel_transition_test() -> str:
    """The test for too many changes between vowels and consonants."""
    share = len(_VOWELS) / len(_LOWER)
    variance = "pairs * differ * (1 - differ) + (pairs - 1) * differ * (1 - 2 * differ)"
    return nested_let_sql(
        {
            "differ": sql_double(2 * share * (1 - share)),
            "pairs": "greatest(n_letters - 1, 1)",
            "changes": f"regexp_count(letters, '[{_VOWELS}]+|[^{_VOWELS}]+') - 1",
        },
        _normal_tail(f"(changes - pairs * differ) / sqrt({variance})"),
    )


def _total_surprisal(*tests: str) -> str:
    return " + ".join(f"-ln(greatest(least({test}, 1), 1e-300))" for test in tests)


def randomness_p_value(token: str, encoding: str) -> str:
    """The chance that a random token of this length and encoding looks at least as patterned.

    Without digits, the classes of its characters hardly tell a key from a word, so two tests for
    language are added. An alphabet of one class leaves nothing to the two tests of classes.

    The four or six tests are combined by Fisher's method. They overlap somewhat, so their sum is
    read with two degrees of freedom fewer (Brown's correction).
    """
    of_symbols = _total_surprisal(_symbol_uniformity_test(), _serial_correlation_test())
    of_classes = f"if(size(classes) = 1, 0D, {_total_surprisal(_class_uniformity_test(), _runs())})"
    of_language = nested_let_sql(
        {
            "letters": "regexp_replace(lower(tested), '[^a-z]', '')",
            "n_letters": "greatest(length(letters), 1)",
        },
        # Letters and their pairs say much the same, so they count as one test (Bonferroni).
        _total_surprisal(
            f"2D * least({_letter_frequency_test()}, {_bigram_frequency_test()})",
            _vowel_transition_test(),
        ),
    )
    surprise = (
        f"{of_symbols} + {of_classes} + if(contains(marks, 'd'), 0D, {of_language})"
    )
    has_six = "size(classes) > 1 AND NOT contains(marks, 'd')"
    further_terms = f"if({has_six}, pow(half, 3D) / 6D + pow(half, 4D) / 24D, 0D)"
    return nested_let_sql(
        {
            "tested": token,
            "alphabet": f"{encoding}.alphabet",
            "classes": f"{encoding}.classes",
            "marks": f"translate(tested, {sql_string(_CHARACTERS)}, {sql_string(_CLASSES)})",
            "n": "double(length(tested))",
            "k": "double(length(alphabet))",
            "half": f"if({has_six}, 5D / 6D, 0.75D) * ({surprise})",
        },
        f"exp(-half) * (1 + half + half * half / 2 + {further_terms})",
    )
