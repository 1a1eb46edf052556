"""Extract a page's article from the content slots of its host's template.

The slot with the most page-specific prose across the host is the main slot, and the article includes every variable
slot under the same element. Static template text is dropped unless it is embedded in the article, as a recurring
heading is.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

from shelfcast.llm.html_pages import HEADING_TAGS, TextBlock, Element, ParsedPage

# Elements that are text content rather than containers for it.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset("p pre blockquote".split())
TEXT_CONTENT_TAGS = PARAGRAPH_TAGS | frozenset(
    "ul ol li dl dt dd figure figcaption".split()
)

# Labels are kept with the text that follows them, and items are kept with their siblings.
LABEL_TAGS = HEADING_TAGS | frozenset("caption th dt summary".split())
ITEM_TAGS = frozenset("li dd td".split())

# Score multiplier, applied once if a slot follows the headline and once if it is within <article> or <main>.
CUE_WEIGHT = 4


class Template(NamedTuple):
    """The template tokens found on a page.

    `prose` maps each token to the amount of page-specific prose in the slot it opens, and `repeating` holds the
    tokens of repeating classes.
    """

    prose: dict[int, float]
    repeating: set[int]

    @classmethod
    def of(cls, rows: Iterable[tuple[int, float, bool]] | None) -> Self:
        """Build a template from the (`token`, `prose`, `repeats`) rows of `infer_templates`; empty if there are none."""
        rows = list(rows or ())
        return cls(
            {token: prose for token, prose, _ in rows},
            {token for token, _, repeats in rows if repeats},
        )

    def prints(self, block: TextBlock) -> bool:
        """Return whether the block is static template text."""
        return block.token in self.prose


def get_container_element(block: TextBlock) -> Element:
    """Return the element whose slot contains the block."""
    container = block.element
    if (
        container.tag == "div"
        and not container.is_named
        and container.last - container.first == 2
    ):
        container = container.parent
    while container.tag in TEXT_CONTENT_TAGS:
        container = container.parent
    return container


def article_blocks(page: ParsedPage, template: Template) -> list[TextBlock]:
    """Return the article's blocks in page order. Elements missing from the template are scored on this page alone."""
    visible, suspects = _filter_boilerplate(page, template)
    non_links = [block for block in visible if not _is_link(block)]
    records = _find_record_blocks(page, non_links, template)
    prose = [
        block for block in non_links if block not in records and block not in suspects
    ] or non_links
    if not prose:
        return []
    slot = _find_main_slot(page, prose, template)
    first, last, headline = _find_article_bounds(page, template, slot, prose)
    in_bounds = [
        block for block in visible if first <= block.place <= last or block is headline
    ]
    content = {
        *prose,
        *(block for block in suspects if block not in records and not _is_link(block)),
    }.intersection(in_bounds)
    variable_blocks = {block for block in content if not template.prints(block)}
    # If even the headline is static, the host's pages are duplicates of one article, so keep the "template" text.
    is_duplicate = (
        not variable_blocks
        or not headline
        and any(block.element.tag == "h1" for block in content)
    )
    return _merge_article_blocks(
        in_bounds, content if is_duplicate else variable_blocks, records, slot
    )


def _merge_article_blocks(
    blocks: list[TextBlock],
    content: set[TextBlock],
    records: set[TextBlock],
    slot: Element,
) -> list[TextBlock]:
    """Return the content blocks along with any interleaved links, records and template text that belong to them."""
    if len(content) == len(blocks):
        return blocks
    containers = {get_container_element(block) for block in content}
    parents = {block.element.parent for block in content}
    start = min(content).place
    end = max((block.place for block in content if slot.holds(block.place)), default=0)
    selected, is_next_included = [], False
    for block in reversed(blocks):
        element = block.element
        container = get_container_element(block)
        if block in content or block in records:
            is_included = block in content or start < block.place < end
        elif element.tag in LABEL_TAGS:
            is_included = is_next_included
        else:
            in_flow = (
                container in containers and not element.is_named or element.tag == "td"
            )
            is_eligible = (
                block.place < end
                or _is_link(block)
                and element.tag in ITEM_TAGS
                and container.parent
            )
            is_included = (
                element.tag in ITEM_TAGS
                and element.parent in parents
                or in_flow
                and start < block.place
                and is_eligible
            )
        selected += [block] if is_included else []
        is_next_included = is_included
    return selected[::-1]


def _find_main_slot(
    page: ParsedPage, blocks: list[TextBlock], template: Template
) -> Element:
    prose_chars = Counter()
    cue_counts = Counter()
    slot_after_headline = None
    in_content = _find_outermost_matches(
        page, lambda element: element.tag in ("article", "main")
    )
    headline = next(
        (
            block
            for block in blocks
            if block.element.tag == "h1" and not template.prints(block)
        ),
        None,
    )
    for block in [
        block for block in blocks if block.element.tag not in HEADING_TAGS
    ] or blocks:
        container = get_container_element(block)
        prose_chars[container] += block.prose
        if (
            slot_after_headline is None
            and headline
            and block.place > headline.place
            and block.prose > len(headline.text)
        ):
            slot_after_headline = container
        cue_counts[container] = bool(in_content[container]) + (
            container is slot_after_headline
        )
    return max(
        prose_chars,
        key=lambda e: (
            (template.prose.get(e.role, prose_chars[e]) + 1)
            * CUE_WEIGHT ** cue_counts[e],
            prose_chars[e],
        ),
    )


def _find_article_bounds(
    page: ParsedPage, template: Template, slot: Element, prose: list[TextBlock]
) -> tuple[int, int, TextBlock | None]:
    """Return the article's first and last token positions and its headline, which may precede that range."""
    article = next(
        (
            element
            for element in _iter_self_and_ancestors(slot)
            if element.tag == "article"
        ),
        None,
    )
    container = article or (
        slot.parent
        if sum(element.role == slot.role for element in page.elements) > 1
        else slot
    )
    variable_blocks = {block for block in prose if not template.prints(block)}
    headline = max(
        (
            block
            for block in variable_blocks
            if block.element.tag == "h1" and block.place < container.last
        ),
        default=None,
    )
    slot_prose = template.prose.get(slot.role, float("inf"))
    larger_sibling_ends = [
        e.last
        for e in page.elements
        if e.parent is container.parent and template.prose.get(e.role, 0) > slot_prose
    ]
    last = container.last if article else max([container.last, *larger_sibling_ends])

    def all_variable_between(start: int, end: int) -> bool:
        return all(
            block in variable_blocks
            for block in page.blocks
            if start < block.place < end
        )

    if headline is None:
        has_title = (
            next(block for block in prose if container.holds(block.place)).element.tag
            in HEADING_TAGS
        )
        outer = (
            container
            if article
            or has_title
            or not (container.parent and container.parent.parent)
            else container.parent
        )
        return (
            (
                outer.first
                if all_variable_between(outer.first, container.first)
                else container.first
            ),
            last,
            None,
        )
    common_ancestor = next(
        element
        for element in _iter_self_and_ancestors(container)
        if element.holds(headline.place)
    )
    if (
        common_ancestor.parent
        and not article
        and all_variable_between(common_ancestor.first, headline.place)
    ):
        return common_ancestor.first, max(common_ancestor.last, last), headline
    if all_variable_between(headline.place, container.first):
        return min(headline.place, container.first), last, headline
    # A heading separated from the article by a menu is treated as the site name, unless it varies across the host.
    return (
        container.first,
        last,
        headline if headline.element.role in template.prose else None,
    )


def _filter_boilerplate(
    page: ParsedPage, template: Template
) -> tuple[list[TextBlock], set[TextBlock]]:
    """Return the blocks outside boilerplate (menus, adverts, etc.), and the subset flagged only by class, id or role.

    A boilerplate-like name removes an element only with a second signal: the element recurs across the host, or its
    text is not in paragraphs. Wrappers of the main content or headline are not boilerplate, nor are article headers.
    """
    landmarks = {
        e.tag: e.first
        for e in reversed(page.elements)
        if e.tag in ("main", "article", "h1")
    }.values()
    in_content = _find_outermost_matches(
        page, lambda element: element.tag in ("article", "main")
    )
    titles = [
        block.element
        for block in page.blocks
        if block.element.tag == "h1" and not template.prints(block)
    ]
    title_ancestors = {
        e
        for title in titles
        if in_content[title] or title.role in template.prose
        for e in _iter_self_and_ancestors(title)
    }

    def is_boilerplate(element: Element) -> bool:
        return (
            element.is_furniture
            or element.tag == "header"
            and not (in_content[element] or element in title_ancestors)
        )

    boilerplate_roots = _find_outermost_matches(page, is_boilerplate)
    blocks = [block for block in page.blocks if not boilerplate_roots[block.element]]
    longest = max(
        blocks,
        key=lambda block: (bool(in_content[block.element]), len(block.text)),
        default=None,
    )

    def is_suspect(element: Element) -> bool:
        if not element.is_suspect or element in title_ancestors:
            return False
        return not (
            longest
            and element.holds(longest.place)
            and any(map(element.holds, landmarks))
        )

    suspect_roots = _find_outermost_matches(page, is_suspect)
    recurring_roots = _find_outermost_matches(
        page, lambda e: is_suspect(e) and (e.tag == "form" or e.role in template.prose)
    )
    roots_with_paragraphs = {
        None,
        *(
            suspect_roots[block.element]
            for block in blocks
            if block.element.tag in TEXT_CONTENT_TAGS
        ),
    }
    blocks = [
        block
        for block in blocks
        if suspect_roots[block.element] in roots_with_paragraphs
        and not recurring_roots[block.element]
    ]
    return blocks, {block for block in blocks if suspect_roots[block.element]}


def _find_record_blocks(
    page: ParsedPage, blocks: list[TextBlock], template: Template
) -> set[TextBlock]:
    """Return the blocks in repeating multi-field elements, such as comments. Those with an h1 to h3 count as sections."""
    record_roots = _find_outermost_matches(
        page, lambda e: e.role in template.repeating and e.tag in ("div", "article")
    )
    fields = defaultdict(dict)
    for block in blocks:
        fields[record_roots[block.element]][block.element.role] = block.element.tag
    records = {
        e
        for e, tags in fields.items()
        if e and len(tags) > 1 and not {"h1", "h2", "h3"} & {*tags.values()}
    }
    return {block for block in blocks if record_roots[block.element] in records}


def _is_link(block: TextBlock) -> bool:
    return 2 * block.prose < len(block.text) and block.element.tag not in PARAGRAPH_TAGS


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_outermost_matches(
    page: ParsedPage, predicate: Callable[[Element], bool]
) -> dict[Element | None, Element | None]:
    """Map each element to its outermost ancestor (including itself) that satisfies the predicate, or to None."""
    matches = {None: None}
    for element in page.elements:
        matches[element] = matches[element.parent] or (
            element if predicate(element) else None
        )
    return matches
