"""Select the template slots on a page that contain the article."""

from collections import Counter, defaultdict
from itertools import accumulate

from kilowatch.llm.web.page import CONTAINER_TAGS, HEADING_TAGS, Token
from kilowatch.llm.web.template import Layout, Template

# Score multiplier for a slot inside an `article`, applied again if the slot follows the headline.
_LANDMARK_WEIGHT = 4
_FIXED_TEXT_WEIGHT = 0.05
# With fewer articles than this, a shared line could easily be a coincidence.
_MIN_PAGES_TO_STRIP = 3
_NON_PARAGRAPH_TAGS = (CONTAINER_TAGS | HEADING_TAGS) - {"td"}

Slots = dict[Token, list[Token]]


def _with_descendants(page: list[Token], elements: set[Token]) -> set[Token]:
    """Return the given elements and all their descendants."""
    result = set(elements)
    for token in page if elements else ():
        if token.parent in result:
            result.add(token)
    return result


def _is_article_heading(text: Token, layout: Layout) -> bool:
    """Return whether `text` is a heading in an article header rather than the site header."""
    heading, header = text.parent, text.parent.parent
    if heading.tag not in HEADING_TAGS or header.parent is None:
        return False
    in_article = header.parent.tag in ("article", "main", "section")
    if heading.tag == "h1":
        return in_article or (layout.knows_texts and text not in layout.fixed)
    return in_article and header.tag == "header"


def _find_boilerplate(page: list[Token]) -> set[Token]:
    """Return boilerplate elements and descendants. Article wrappers are exempt even if flagged."""

    def find_first_ancestry(*tags: str) -> set[Token]:
        return {
            *next((token for token in page if token.tag in tags), page[0]).ancestry()
        }

    prose_before = [0, *accumulate(token.prose for token in page)]
    # Some sites wrap the entire page in a single form.
    page_forms = {
        e.parent
        for e in find_first_ancestry("h2")
        if e.tag == "div" and e.parent.tag == "form"
    }
    wrappers = {
        element
        for element in find_first_ancestry("main", "article", "h1")
        | find_first_ancestry("h1")
        | page_forms
        if element.tag not in ("aside", "footer", "header", "nav")
        and 2 * (prose_before[element.end] - prose_before[element.position])
        > prose_before[-1]
    }
    return _with_descendants(
        page, {token for token in page if token.is_furniture} - wrappers
    )


def _non_boilerplate_texts(
    boilerplate: set[Token], page: list[Token], layout: Layout
) -> list[Token]:
    return [
        token
        for token in page
        if token.text
        and (
            token.parent.parent.parent if _is_article_heading(token, layout) else token
        )
        not in boilerplate
    ]


def _find_headline(
    page: list[Token], texts: list[Token], layout: Layout
) -> Token | None:
    """Return the first `h1` text that is inside an `article` or is not template text."""
    article_tokens = _with_descendants(
        page, {token for token in page if token.tag == "article"}
    )
    headings = (text for text in texts if text.parent.tag == "h1")
    return next(
        (
            text
            for text in headings
            if text in article_tokens or text not in layout.fixed
        ),
        None,
    )


def _mean_prose_by_slot(
    texts: list[Token], layout: Layout, template: Template
) -> Counter:
    """Estimate each slot's mean prose length across the site's pages."""
    page_prose, mean_prose = Counter(), Counter()
    for text in texts:
        page_prose[text.parent.key] += text.prose
    for text in texts:
        role = template.get(text.parent.key)
        scale = role.prose / page_prose[text.parent.key] if role and text.prose else 1
        weight = _FIXED_TEXT_WEIGHT if text in layout.fixed else 1
        mean_prose[layout.slot_of[text]] += text.prose * scale * weight
    return mean_prose


def _find_empty_slots(
    page: list[Token], texts: list[Token], layout: Layout
) -> set[Token]:
    """Return empty or heading-only slots where an article could start (at its title, if any)."""
    body = [text for text in texts if text.parent.tag not in HEADING_TAGS]
    non_empty = set(body)
    for token in reversed(page):
        if token in non_empty:
            non_empty.add(token.parent)
    empty_slots = {*layout.slot_of.values()} - non_empty
    titles = (
        t for t in texts if t.parent.tag in ("h1", "h2") and t not in layout.fixed
    )
    if not (title := next(titles, None)):
        return empty_slots
    body_start = next(
        (text.position for text in body if text.position > title.position), len(page)
    )
    return {
        slot
        for slot in empty_slots
        if title.position < slot.end and slot.position < body_start
    }


def _series_key(slot: Token, layout: Layout) -> Token | int:
    """Return a grouping key shared by slots that may belong to the same article body."""
    return (
        slot.key
        if slot.is_named or slot.tag == "section" or slot in layout.records
        else slot
    )


def _find_main_slot(
    page: list[Token], layout: Layout, slot_prose: Counter, headline: Token | None
) -> Token:
    """Return the slot with the most prose. A series is summed only right after the headline."""
    scores = slot_prose.copy()
    series_prose = Counter()
    for slot, length in slot_prose.items():
        series_prose[_series_key(slot, layout)] += length
    threshold = max(slot_prose.values()) / _LANDMARK_WEIGHT
    for token in page[headline.position + 1 :] if headline else ():
        slot = layout.slot_of[token]
        if (
            token.text
            and slot in slot_prose
            and (length := series_prose[_series_key(slot, layout)]) > threshold
        ):
            scores[slot] = length * _LANDMARK_WEIGHT
            break
    articles = {token for token in page if token.tag == "article"} - layout.records
    for slot in _with_descendants(page, articles) & scores.keys():
        scores[slot] *= _LANDMARK_WEIGHT
    return max(scores, key=scores.get)


def _expand_to_enclosing_slot(
    slot: Token, slots: Slots, layout: Layout, headline: Token | None
) -> Token:
    """Expand a section or quotation to its enclosing slot, even if that slot has less prose."""
    headline_ancestors = {*headline.ancestry()} if headline else set()
    while slot in layout.embedded and slot not in headline_ancestors:
        parent_slot = layout.slot_of[slot.parent]
        if all(text in layout.fixed for text in slots.get(parent_slot, ())):
            break
        slot = parent_slot
    return slot


def _article_range(
    main_slot: Token, body_slots: set[Token], slots: Slots, headline: Token | None
) -> range:
    """Return the token range of the enclosing `article`, or else of the body and its lead-in."""
    if article := next(
        (element for element in main_slot.ancestry() if element.tag == "article"), None
    ):
        return range(article.position, article.end)
    if main_slot.parent is None:
        return range(slots[main_slot][0].position, slots[main_slot][-1].position + 1)
    start = min(slot.position for slot in body_slots)
    end = max(slot.end for slot in body_slots)
    headings = [
        text
        for text in slots.get(main_slot.parent, ())
        if text.parent.tag in HEADING_TAGS
    ]
    for heading in [headline] if headline else headings:
        if 0 < main_slot.parent.position < heading.position:
            start = min(start, heading.position)
    return range(start, end)


def _link_density(texts: list[Token]) -> float:
    return 1 - sum(text.prose for text in texts) / sum(len(text.text) for text in texts)


def _find_non_body_elements(
    page: list[Token], layout: Layout, other_slots: Slots, body_end: int
) -> set[Token]:
    """Return elements inside or next to the article body that are not part of it.

    These are menus, other articles, widgets that have a template label or no paragraphs,
    and lists of records after the body, such as comments.
    """

    def is_widget(slot: Token, texts: list[Token]) -> bool:
        lacks_paragraphs = all(text.parent.tag in _NON_PARAGRAPH_TAGS for text in texts)
        lacks_paragraphs &= slot.is_named or len(texts) == 1
        is_labelled = any(text in layout.fixed for text in texts)
        return (
            slot.tag == "article"
            or is_labelled
            or lacks_paragraphs
            or _link_density(texts) > 0.5
        )

    excluded = {slot for slot, texts in other_slots.items() if is_widget(slot, texts)}
    for record in layout.records & other_slots.keys():
        excluded |= {
            e for e in (record, layout.slot_of[record.parent]) if e.position > body_end
        }

    texts_by_list = defaultdict(list)
    for token in page:
        if token.text and token.parent.tag == "li":
            texts_by_list[token.parent.parent].append(token)
    menus = {
        menu
        for menu, texts in texts_by_list.items()
        if len(texts) > 2 and _link_density(texts) > 0.9
    }
    return _with_descendants(
        page, excluded | {menu for menu in menus if menu.tag in ("ol", "ul")}
    )


def _without_template_text(
    texts: list[Token], layout: Layout, template: Template
) -> list[Token]:
    """Remove template text unless it dominates, as when a site mostly duplicates one article."""
    mean_prose = sum(
        template[key].prose for key in {t.parent.key for t in texts} & template.keys()
    )
    template_texts = {
        t
        for t in texts
        if t in layout.fixed and template[t.key].pages >= _MIN_PAGES_TO_STRIP
    }
    is_duplicate = 2 * sum(text.prose for text in template_texts) > mean_prose
    return [text for text in texts if is_duplicate or text not in template_texts]


def extract_article_blocks(page: list[Token], template: Template) -> list[str]:
    """Return the text blocks of the main slot and its series, the headline and adjacent prose."""
    layout = Layout(page, template)
    boilerplate = _find_boilerplate(page)
    texts = _non_boilerplate_texts(boilerplate, page, layout)
    if not any(text.prose for text in texts):
        return []
    slots: Slots = defaultdict(list)
    for text in texts:
        slots[layout.slot_of[text]].append(text)
    headline = _find_headline(page, texts, layout)
    slot_prose = _mean_prose_by_slot(texts, layout, template)
    empty_slot_roles = (
        template.get(slot.key)
        for slot in _find_empty_slots(page, texts, layout) - boilerplate
    )
    missing_prose = max(
        (
            role.paragraph_prose
            for role in empty_slot_roles
            if role and not role.repeats
        ),
        default=0,
    )
    if missing_prose > max(slot_prose.values()):
        return [headline.text] if headline else []

    main_slot = _expand_to_enclosing_slot(
        _find_main_slot(page, layout, slot_prose, headline), slots, layout, headline
    )
    body_slots = {
        slot
        for slot in slots
        if _series_key(slot, layout) == _series_key(main_slot, layout)
    }
    other_slots = {
        slot: slots[slot]
        for slot in slots.keys() - body_slots - {*main_slot.ancestry()}
    }
    article_range = _article_range(main_slot, body_slots, slots, headline)
    excluded = _find_non_body_elements(
        page, layout, other_slots, max(slots[slot][-1].position for slot in body_slots)
    )
    selected = [
        text
        for text in texts
        if (text is headline and text.position < article_range.stop)
        or (text.position in article_range and text not in excluded)
    ]
    return [text.text for text in _without_template_text(selected, layout, template)]
