"""Tests for main-text extraction. All pages and reader comments are synthetic."""

import html
import random
import re

import pytest

from kilowatch.llm import queries
from kilowatch.llm.web.article import extract_article_blocks
from kilowatch.llm.web.extraction import infer_templates, extract_main_text
from kilowatch.llm.web.page import parse_page
from kilowatch.llm.web.template import TokenRole, valid_occurrences
from kilowatch.session import create_small_df
from tests.llm.support import collect_by_id, prose, with_conflicting_columns

COOKIE_NOTICE = "We store cookies. " * 60
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article>
        <header><h1>{title}</h1></header>{first}<aside>{noise}</aside>{rest}<footer>{noise}</footer>
        <section id=comments>{comments}</section></article></main><form>{noise}<input></form>""",
    "named": """<div class="page has-sidebar"><div class=cookieBar>{notice}</div>
        <div id=menu>{menu}</div><div class=content><h1>{title}</h1>{first}<div class="ad slot-7">
        {noise}</div>{rest}</div><div class=sidebar><p>{noise}<p>{noise}</div>
        <div class=comment-list>{comments}</div></div>""",
    "obfuscated": """<div class=qa>{menu}</div><div class=qb><p>{notice}</p><p>Agreed?</p></div>
        <div class=qc><h1>{title}</h1><div class=qd>{first}<p>Subscribe today!</p>
        <div class=qe>{menu}</div>{rest}</div><div class=qf><h3>Responses</h3>{comments}</div></div>
        <div class=qg>{noise}</div>""",
    "bare": """<div>{menu}</div><div><h1>{title}</h1>{first}{rest}</div>
        <div><p>{noise}</p><p>{notice}</p></div>""",
    "table": """<table><tr><td>{menu}<td><h2>{title}</h2>{first}{rest}<td>{noise}<br>{noise}
        <tr><td>{notice}</table>""",
    "flat": """<div class=x>{menu}</div><h1>{title}</h1>{first}{rest}{comments}
        <div class=y>{noise}</div>""",
    "threaded": """<article><h1>{title}</h1><div class=k>{first}</div><div class=k>{rest}</div>
        <div class=m><h3>{count} thoughts</h3>{comments}</div></article>""",
    "wrapped": """<div class=top><h1>Site</h1></div><div class=post>
        <div class=post-header><h1>{title}</h1></div>{wrapped}
        <div class=u><p>{noise}</p><p>{noise}</p><p>{noise}</p><p>{noise}</p></div></div>""",
    "sections": """<div class=v><h1>{title}</h1>{first}<section>{rest}</section>{menu}
        <div class=w><h3>Letters</h3><p>{noise}</p><p>{noise}</p></div></div>""",
    "boxed": """<article><h1>{title}</h1>{first}<div class=n>{noise}</div>{rest}</p>
        <div class=o><div class=r>{noise}</div><div class=r>{noise}</div></div></article>""",
    "tagged": """<div class=sidebar-layout><main><article class="post category-social tag-share">
        <h1>{title}</h1><div class="entry has-comments">{first}{rest}</div></article>
        <div id=comments>{comments}</div></main><div class=sidebar>{notice}</div></div>""",
    "one form": """<form><div id=top>{menu}</div><div id=story><h2>{title}</h2>{first}{rest}</div>
        <div id=bottom>{noise}</div></form>""",
    "nested": """<nav>{menu}</nav><article><h1>{title}</h1>{first}{rest}
        <section><article><h4>A reader</h4><p>{noise}</p></article></section></article>""",
}


def random_sentence(rng, n_words):
    return " ".join(prose(rng.random(), n_words).split())


def make_synthetic_page(layout, seed, paragraphs=None):
    rng = random.Random(f"{layout}{seed}")
    blocks = paragraphs or [
        random_sentence(rng, rng.randint(20, 70)) for _ in range(rng.randint(3, 8))
    ]
    comments = [
        f"<div class=zz><h5>{random_sentence(rng, 2)}</h5><p>{random_sentence(rng, 60)}</p></div>"
        for _ in range(rng.randint(0, 7))
    ]
    markup = LAYOUTS[layout].format(
        title=blocks[0][:30].strip(),
        first=f"<p>{blocks[1]}</p>",
        rest="".join(f"<p>{block}" for block in blocks[2:]),
        wrapped="".join(f"<div><p>{block}</p></div>" for block in blocks[1:]),
        menu="<ul>"
        + "".join(f"<li><a href=/x>{random_sentence(rng, 4)}</a>" for _ in range(9))
        + "</ul>",
        noise=random_sentence(rng, 15),
        notice=COOKIE_NOTICE,
        comments="".join(comments),
        count=len(comments),
    )
    return markup, "\n".join([blocks[0][:30].strip(), *blocks[1:]])


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def assert_extracted(spark, cases):
    rows = [
        (i, f"https://a.example/{i}", markup) for i, (markup, _) in enumerate(cases)
    ]
    results = collect_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert [results[i].text for i in range(len(cases))] == [text for _, text in cases]


@pytest.mark.parametrize("scale", ["given_dir", "larger_dir"])
def test_page_texts_returns_article_blocks(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    results = collect_by_id(queries.page_texts(spark, data_dir), "page_id")
    for page in queries.read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        assert results[page.page_id] == (page.page_id, page.url, text, len(text))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(spark, layout):
    assert_extracted(spark, [make_synthetic_page(layout, seed) for seed in range(25)])


def test_infers_template_per_layout_on_mixed_layout_host(spark):
    assert_extracted(
        spark,
        [make_synthetic_page(name, seed) for name in LAYOUTS for seed in range(25)],
    )


@pytest.mark.parametrize("copies", [3, 12])
def test_duplicate_articles_with_extra_container_do_not_form_site_section(
    spark, copies
):
    article = [random_sentence(random.Random(seed), 12) for seed in range(3)]
    cases = (make_synthetic_page("obfuscated", seed, article) for seed in range(copies))
    duplicates = [(markup + "<div class=chart></div>", text) for markup, text in cases]
    assert_extracted(
        spark,
        duplicates
        + [make_synthetic_page("obfuscated", seed) for seed in range(20, 90)],
    )


def test_joins_templates_to_pages_without_broadcast(spark, large_lookups):
    assert_extracted(
        spark, [make_synthetic_page("obfuscated", seed) for seed in range(10)]
    )


def test_infers_template_from_two_pages_with_numbered_css_classes(spark):
    def number_css_classes(markup):
        return re.sub(
            "class=q(.)", lambda match: f"class=c{ord(match[1]) % 10}", markup
        )

    cases = (make_synthetic_page("obfuscated", seed) for seed in range(2))
    numbered_cases = [
        (number_css_classes(page.replace("<p>Subscribe today!</p>", "")), text)
        for page, text in cases
    ]
    assert_extracted(spark, numbered_cases)


def test_keeps_line_shared_by_only_two_articles(spark):
    articles = (
        [random_sentence(random.Random(seed), n_words) for n_words in (5, 40)]
        for seed in range(2)
    )
    assert_extracted(
        spark,
        [
            make_synthetic_page("bare", 0, [*article, "The end."])
            for article in articles
        ],
    )


@pytest.mark.parametrize(
    "layout", ["semantic", "named", "bare", "tagged", "one form", "nested"]
)
def test_extracts_single_page_without_template(layout):
    for markup, text in (make_synthetic_page(layout, seed) for seed in range(25)):
        assert "\n".join(extract_article_blocks(parse_page(markup), {})) == text


@pytest.mark.parametrize("others", [0, 4, 20])
def test_heavily_duplicated_article_is_not_treated_as_boilerplate(spark, others):
    article = [random_sentence(random.Random(seed), 40) for seed in range(5)]
    duplicates = [make_synthetic_page("semantic", seed, article) for seed in range(10)]
    assert_extracted(
        spark,
        duplicates + [make_synthetic_page("semantic", seed) for seed in range(others)],
    )


def test_keeps_short_duplicated_article_with_distinct_markup(spark):
    markup, text = make_synthetic_page(
        "semantic", 0, ["Brief", "A short story.", "The end."]
    )
    blockquote_case = (
        markup.replace("<p>The end.", "<blockquote>The end.</blockquote>"),
        text,
    )
    assert_extracted(
        spark,
        [blockquote_case] * 5
        + [make_synthetic_page("semantic", seed) for seed in range(10)],
    )


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>{}", "<div class=a>{}</div><div>{}</div>"]
)
def test_quotes_code_blocks_and_sections_are_not_treated_as_comments(spark, frame):
    block_templates = (
        "<p>{}</p>",
        "<p>{}</p>",
        "<div class=quote><p>{}</p></div>",
        "<div class=code><pre>{}</pre></div>",
        "<section><h2>{}</h2><p>{}</p><p>{}</p><p>{}</p></section>",
    )

    def make_page(rng):
        article = "<h1>{}</h1><p>{}</p>" + "".join(rng.choices(block_templates, k=6))
        blocks = [random_sentence(rng, 20) for _ in range(article.count("{}"))]
        comments = "".join(
            f"<div class=b><p>{random_sentence(rng, 20)}</p></div>" for _ in range(3)
        )
        return frame.format(article.format(*blocks), comments), "\n".join(blocks)

    assert_extracted(spark, [make_page(random.Random(seed)) for seed in range(25)])


def test_empty_article_does_not_fall_back_to_sidebar(spark):
    def make_page(seed, n_blocks):
        rng = random.Random(seed)
        texts = [random_sentence(rng, 30) for _ in range(n_blocks)]
        article = "".join(
            ("<p>" if i else "<h1>") + text for i, text in enumerate(texts)
        )
        return (
            f"<div class=a>{article}</div><div class=b><p>{random_sentence(rng, 40)}",
            "\n".join(texts),
        )

    assert_extracted(
        spark, [*map(make_page, range(10), [0, 1, 2, 5, 5, 6, 6, 7, 7, 8])]
    )


def test_extracts_full_article_when_lead_and_comment_are_empty(spark):
    def make_page(seed):
        rng = random.Random(seed)
        title, lead, body, comment = (
            random_sentence(rng, n_words) for n_words in (5, 50, 60, 150)
        )
        lead, comment = (lead, comment) if seed else ("", "")
        markup = f"""<article><h1>{title}</h1><div class=a><p>{lead}</div>
            <div class=b><p>{body}</div></article><div class=c><p>{comment}</div>"""
        return markup, "\n".join(filter(None, [title, lead, body]))

    assert_extracted(spark, [*map(make_page, range(10))])


def test_co_occurring_tokens_share_equivalence_class(spark):
    markups = [
        "<h1>Shop" + f"<div><h2>{n}</h2></div>" * n + "<p>x" * (n % 2)
        for n in range(1, 7)
    ]
    rows = [(i, "//User@A.example:80/", markup) for i, markup in enumerate(markups)]
    (host,) = infer_templates(pages(spark, rows)).collect()
    template = {role.token: TokenRole(*role[1:]) for role in host.roles}
    occurrences = valid_occurrences(parse_page(markups[2]), template)
    results = [
        [token.tag or token.text for token in occurrence] for occurrence in occurrences
    ]
    assert results == [["body", "h1", "Shop"], ["p", "x"], *[["div", "h2"]] * 3]


def test_handles_edge_case_malformed_and_large_html(spark):
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Legal</footer><script>a = '<p>x</p>'</script>": "",
        "Just   text &amp; 1 < 2": "Just text & 1 < 2",
        "<P title='a>b'>A<b>B</b>&#67;&eacute;<!-- <p>x --><br>D\n\tE": "ABCé\nD E",
        "<p>Press <button>Go</button><span hidden>not <span>this</span></span>on": "Press on",
        "<article><h1>T</h1><ul><li>a<li>b</ul><table><td>c<td>d<a href=": "T\na\nb\nc\nd",
        "<div>" * 5000 + "deep": "deep",
        "<p>line" * 20_000: "\n".join(["line"] * 20_000),
    }
    rows = [(i, f"http://{i}.example", markup) for i, markup in enumerate(cases)]
    rows += [(None, None, "<p>twice")] * 2
    pages_df = with_conflicting_columns(pages(spark, rows), "text host roles n_chars")
    results = sorted(
        extract_main_text(pages_df).collect(), key=lambda row: str(row.page_id)
    )
    assert [row.text for row in results] == [*cases.values(), "twice", "twice"]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
