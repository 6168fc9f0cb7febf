"""Main-text extraction by inferring each site's template (after Arasu and Garcia-Molina, 2003).

A token's occurrence vector holds its count on each page of a host. Tokens generated by the same
template fragment share a vector and form an equivalence class; content tokens rarely do. Vectors
are never materialized: each is fingerprinted by a sum of hashes that partitions aggregate
independently, so a host can be any size. The classes valid on each page are then nested, and the
article is extracted from the remaining slots.

Sections of a host can differ completely, so each layout (a set of containers) has its own
template. A layout with few pages, often a variant of another, falls back to host-level occurrence
vectors for its tokens.
"""

from collections.abc import Iterator
from dataclasses import fields
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kilowatch.functions.expressions import sql_string
from kilowatch.llm.common.buckets import SMALL_TABLE_BYTES
from kilowatch.llm.web.article import extract_article_blocks
from kilowatch.llm.web.page import CONTAINER_TAGS, Token, parse_page
from kilowatch.llm.web.template import (
    Layout,
    TokenRole,
    TokenStats,
    Template,
    compute_token_stats,
)
from kilowatch.operators.lookup import KEY_ROWS, Lookup
from kilowatch.storage.scratch import checkpoint_and_clean_shuffle

MIN_PAGE_FRACTION = 0.2

_HOST_NAME_PATTERN = sql_string(
    r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_HOST_HASH_SQL = f"xxhash64(lower(regexp_extract(coalesce(url, ''), {_HOST_NAME_PATTERN}, 1))) AS host"
_VALID_HTML_SQL = "make_valid_utf8(coalesce(html, '')) AS html"
_OCCURRENCE_COLUMNS = (
    "host",
    "layout",
    "page",
    "token",
    *(field.name for field in fields(TokenStats)),
)
_PAGES_PER_BATCH = 256
_BYTES_PER_ROLE = 80
_PAGE_TOKEN = 0


def _layout_id(page: list[Token]) -> int:
    """Hash the distinct container paths of a page, ignoring how often each occurs."""
    paths = sorted({token.key for token in page if token.tag in CONTAINER_TAGS})
    return xxh64_intdigest(b"".join(path.to_bytes(8) for path in paths)) >> 1


def _layout_ids(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_layout_id(parse_page(html.as_py())) for html in pages], pa.int64()
    )


def _token_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page and token, with the token's `TokenStats` fields."""
    for batch in batches:
        for start in range(0, len(batch), _PAGES_PER_BATCH):
            rows = []
            for host, page, html in zip(
                *batch.slice(start, _PAGES_PER_BATCH).to_pydict().values()
            ):
                tokens = parse_page(html)
                page_key, token_stats = (
                    host,
                    _layout_id(tokens),
                    page,
                ), compute_token_stats(tokens)
                rows += [
                    (*page_key, key, *vars(stats).values())
                    for key, stats in token_stats.items()
                ]
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in zip(*rows)], list(_OCCURRENCE_COLUMNS)
            )


def _aggregate_token_stats(stats_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate token statistics by `keys`. The result can be rolled up again by fewer keys."""
    sum_columns = (
        "pages",
        "vector",
        "position",
        "prose",
        "paragraph_prose",
        "times_amid_prose",
    )
    sums = (F.sum(name).alias(name) for name in sum_columns)
    return stats_df.groupBy(*keys).agg(F.max("times").alias("times"), *sums)


def _role_column() -> Column:
    """Build a struct of the token and its `TokenRole` fields from aggregated statistics."""
    mean_columns = ("position", "prose", "paragraph_prose")
    return F.struct(
        "token",
        F.xxhash64("pages", "vector").alias("class_id"),
        "pages",
        (F.col("times") > 1).alias("repeats"),
        *((F.col(name) / F.col("pages")).alias(name) for name in mean_columns),
        (F.col("times_amid_prose") > 0).alias("amid_prose"),
    )


def _page_counts(stats_df: DataFrame, count_column: str, *keys: str) -> Lookup:
    roots_df = stats_df.filter(F.col("token") == _PAGE_TOKEN)
    counts_df = roots_df.groupBy(*keys).agg(F.sum("pages").alias(KEY_ROWS))
    return Lookup(
        counts_df.withColumn(count_column, F.col(KEY_ROWS)), keys, SMALL_TABLE_BYTES
    )


def infer_templates(
    pages: DataFrame, min_fraction: float = MIN_PAGE_FRACTION
) -> DataFrame:
    """Return the `roles` of frequent tokens and the page count per hashed `host` and `layout`.

    A token is frequent if it occurs on at least `min_fraction` of the layout's pages. If that is
    under two pages, any two pages of the host suffice. A template thus has at most
    `2 / min_fraction` times the tokens of an average page. `site_roles` holds the host-level roles
    of tokens that occur on at least `min_fraction` of the host's pages.
    """
    page_stats_df = (
        pages.selectExpr(
            _HOST_HASH_SQL, "xxhash64(page_id, url) AS page", _VALID_HTML_SQL
        )
        .mapInArrow(
            _token_counts, ", ".join(f"{name} bigint" for name in _OCCURRENCE_COLUMNS)
        )
        .withColumns({"pages": F.lit(1), "vector": F.hash("page", "times")})
    )
    layout_stats_df = checkpoint_and_clean_shuffle(
        _aggregate_token_stats(page_stats_df, "host", "layout", "token")
    )
    host_counts = _page_counts(layout_stats_df, "host_pages", "host")
    layout_counts = _page_counts(layout_stats_df, "layout_pages", "host", "layout")
    host_stats_df = _aggregate_token_stats(layout_stats_df, "host", "token").filter(
        "pages > 1"
    )
    roles_df = layout_stats_df.select(
        "host", "layout", "token", _role_column().alias("own")
    ).join(
        host_stats_df.select("host", "token", _role_column().alias("site")).hint(
            "merge"
        ),
        ["host", "token"],
    )
    min_support = min_fraction * F.col("layout_pages")
    role = F.when(min_support < 2, F.col("site")).when(
        F.col("own.pages") >= min_support, F.col("own")
    )
    site_role = F.when(
        F.col("site.pages") >= min_fraction * F.col("host_pages"), F.col("site")
    )
    return (
        layout_counts.join_to(host_counts.join_to(roles_df))
        .groupBy("host", "layout")
        .agg(
            F.collect_list(role).alias("roles"),
            F.collect_list(site_role).alias("site_roles"),
            F.max("layout_pages").alias(KEY_ROWS),
        )
    )


def _is_duplicate_article(
    page: list[Token], template: Template, site_template: Template
) -> bool:
    """Check if all titles are fixed in the layout, implying a duplicated article, not a section."""
    titles = [
        t
        for t in page
        if t.text and t.parent.tag in ("h1", "h2") and t.key not in site_template
    ]
    if not titles or any(title.key not in template for title in titles):
        return False
    return Layout(page, template).fixed.issuperset(titles)


def _template(roles: pa.Scalar) -> Template:
    return {role.pop("token"): TokenRole(**role) for role in roles.as_py() or ()}


def _extract_main_texts(
    keys: pa.Array, roles: pa.Array, site_roles: pa.Array, pages: pa.Array
) -> pa.Array:
    texts = [""] * len(pages)
    get_key = keys.to_pylist().__getitem__
    for _, group in groupby(sorted(range(len(pages)), key=get_key), get_key):
        rows = list(group)
        layout_template = _template(roles[rows[0]])
        site_template = _template(site_roles[rows[0]])
        template = site_template | layout_template
        for row in rows:
            page = parse_page(pages[row].as_py())
            blocks = extract_article_blocks(
                page,
                (
                    site_template
                    if _is_duplicate_article(page, template, site_template)
                    else template
                ),
            )
            texts[row] = "\n".join(blocks)
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, min_fraction: float = MIN_PAGE_FRACTION
) -> DataFrame:
    """Extract the article `text` and its `n_chars` for each row of `page_id`, `url` and `html`.

    The text contains the headline and body, one line per block, with character references decoded
    and whitespace collapsed. It is empty if the HTML is null, empty or has no article, such as when
    the site's article slot is empty. Pages without a URL are treated as one host, and a host's only
    page is extracted using its own structure. Duplicate rows are all counted and get the same text.
    Ties between slots go to the first. Other columns are ignored.
    """
    templates = Lookup(
        infer_templates(pages, min_fraction),
        ["host", "layout"],
        row_bytes=(F.size("roles") + F.size("site_roles") + 1) * _BYTES_PER_ROLE,
    )
    layout = F.arrow_udf(_layout_ids, "bigint")("html").alias("layout")
    joined_df = templates.join_to(
        pages.selectExpr("page_id", "url", _HOST_HASH_SQL, _VALID_HTML_SQL).select(
            "*", layout
        )
    )
    extract_udf = F.arrow_udf(_extract_main_texts, "string")
    text = extract_udf(
        F.xxhash64("host", "layout"), "roles", "site_roles", "html"
    ).alias("text")
    return joined_df.select("page_id", "url", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )
