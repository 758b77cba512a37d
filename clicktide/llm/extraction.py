"""Extract the main content of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). Density alone cannot distinguish an
article from a long notice or user comment, so elements whose markup identifies them as boilerplate are removed first.
"""

import math
import re

from pyspark.sql import DataFrame

from clicktide.llm.dom import HEADING_TAGS, INLINE_TAGS, Element, parse_body
from clicktide.llm.frames import map_text_column

MIN_DENSITY_RATIO = 0.3

# Tags, ARIA roles and class/id keywords that identify non-article content.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion replies reply respond responses".split()
)
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs consent cookie cookies copyright
    footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related share
    sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

# Inside these tags, classes such as "comment" indicate syntax highlighting, not boilerplate.
_CODE_TAGS = frozenset(("code", "pre"))

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_TEXT_BLOCKS = HEADING_TAGS | frozenset("blockquote dd dl dt li ol p pre ul".split())


def extract_main_text(
    pages: DataFrame, min_density_ratio: float = MIN_DENSITY_RATIO
) -> DataFrame:
    """Add a ``text`` column with the article blocks of the full ``html``, space-separated in document order.

    The main element is the one with the highest sum of child densities; ties go to the first. The minimum density
    on its path to the body is the threshold. Elements with the same tag and class are also included if their
    ancestors meet that threshold. Generic, classless ones need ``min_density_ratio`` of the main element's sum.

    Character references are decoded. Null or empty pages, and pages without an article, produce an empty string.
    Rows are processed independently. An existing ``text`` column is replaced.
    """

    def extract_batch(html_batch) -> dict:
        return {
            "text": [
                _main_text(html, min_density_ratio) for html in html_batch.to_pylist()
            ]
        }

    return map_text_column(pages, "html", extract_batch, "text string")


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, weighted to favour a low proportion of link text and link tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    inverse_link_density = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log(max(inverse_link_density, 1), math.log(link_penalty + math.e))
    )


def _main_text(html: str, min_density_ratio: float) -> str:
    body = parse_body(html)
    _remove_boilerplate(body)
    elements = body.subtree()
    _compute_subtree_counts(elements)
    if not body.chars:
        return ""
    _compute_density(elements)

    main_element = _find_main_element(elements)
    container = _find_content_container(main_element)
    threshold = min(element.density for element in main_element.path())

    def is_continuation(element: Element) -> bool:
        css_class = element.attributes.get("class")
        is_eligible = (
            css_class
            or element.tag == "section"
            or element.density_sum >= min_density_ratio * main_element.density_sum
        )
        return (
            (element.tag, css_class)
            == (container.tag, container.attributes.get("class"))
            and _has_prose(element)
            and is_eligible
        )

    selected = {container}
    stack = [] if _is_article(container) else [body]
    container_path = set(container.path())
    while stack:
        element = stack.pop()
        if element not in container_path and is_continuation(element):
            selected.add(element)
        elif element is not container and element.density >= threshold:
            stack += element.elements
    return _render_text(body, selected, threshold)


def _find_main_element(elements: list[Element]) -> Element:
    """Find the element with the highest density sum, descending into wrappers whose sum is mostly from one child."""
    densest_in_subtree = {}
    for element in reversed(elements):
        densest_in_subtree[element] = max(
            [element, *map(densest_in_subtree.get, element.elements)],
            key=lambda node: node.density_sum,
        )
    main_element = densest_in_subtree[elements[0]]
    while main_element.elements and not _has_prose(main_element):
        child = max(main_element.elements, key=lambda node: node.density)
        if 2 * child.density <= main_element.density_sum:
            break
        main_element = densest_in_subtree[child]
    return main_element


def _has_prose(element: Element) -> bool:
    """Return whether an element directly contains text or a non-empty paragraph."""
    return bool(_count_direct_chars(element)) or any(
        child.tag == "p" and child.chars for child in element.elements
    )


def _remove_boilerplate(body: Element) -> None:
    """Clear hidden and boilerplate elements in place, preserving wrappers around the article itself."""
    candidates, in_code_block = [], set()
    elements = body.subtree()
    for element in elements:
        if _is_hidden(element):
            element.children = []
        elif element.tag in INLINE_TAGS and (
            element.parent in in_code_block or element.parent.tag in _CODE_TAGS
        ):
            in_code_block.add(element)
        elif markers := _get_boilerplate_markers(element):
            candidates.append((element, markers))
    _compute_subtree_counts(elements)

    wrappers, in_article = set(), set()
    for element in reversed(elements):
        if element in wrappers or element.tag in ("main", "h1") or _is_article(element):
            wrappers.update((element, element.parent))
    for element in elements:
        if (
            element.parent in in_article
            or element.tag == "main"
            or _is_article(element)
        ):
            in_article.add(element)
    for element, markers in candidates:
        wraps_article = (
            element in wrappers
            and 2 * element.chars > body.chars
            and not markers & _COMMENT_WORDS
        )
        is_article_header = markers == {"header"} and element in in_article
        if not wraps_article and not is_article_header:
            element.children = []


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return (
        element.tag in _HIDDEN_TAGS
        or is_hidden
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _get_boilerplate_markers(element: Element) -> set[str]:
    markers = {element.tag} & _BOILERPLATE_TAGS
    if attributes := element.attributes:
        # Ignore heading IDs: they are anchor slugs of the heading text, such as "market-share".
        element_id = None if element.tag in HEADING_TAGS else attributes.get("id")
        names = _STATE_CLASS.sub(
            "", f"{attributes.get('class') or ''} {element_id or ''}"
        )
        markers |= {
            word.lower() for word in _NAME_WORD.findall(names)
        } & _BOILERPLATE_WORDS
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
    return markers


def _is_article(element: Element) -> bool:
    return element.tag == "article" or element.attributes.get("role") == "article"


def _count_direct_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _compute_subtree_counts(elements: list[Element]) -> None:
    """Count the characters, tags and links in each element's subtree, ignoring elements without text."""
    for element in elements:
        element.chars, element.link_chars, element.tags, element.links = (
            _count_direct_chars(element),
            0,
            0,
            0,
        )
    for element in reversed(elements):
        is_link = element.tag == "a" and "href" in element.attributes
        if is_link:
            element.link_chars = element.chars
        if element.chars and (parent := element.parent) and parent.children:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.tags += element.tags + 1
            parent.links += element.links + is_link


def _compute_density(elements: list[Element]) -> None:
    """Set each element's density and sum of child densities, treating its direct text as an extra child."""
    page_link_ratio = max(elements[0].link_chars, 1) / elements[0].chars
    for element in reversed(elements):
        element.density = composite_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.links,
            page_link_ratio,
        )
        if element.link_chars < element.chars:
            direct_text_density = composite_density(
                _count_direct_chars(element), 0, 0, 0, page_link_ratio
            )
            element.density_sum = direct_text_density + sum(
                child.density for child in element.elements
            )


def _find_content_container(main_element: Element) -> Element:
    """Return the nearest enclosing article, or else the nearest element that is neither inline nor a text block."""
    path = main_element.path()
    containers = (
        element
        for element in path
        if element.tag not in INLINE_TAGS and element.tag not in _TEXT_BLOCKS
    )
    return next(filter(_is_article, path), None) or next(containers)


def _render_text(body: Element, selected: set[Element], threshold: float) -> str:
    """Return the text of the selected subtrees and their preceding headings, excluding link lists."""
    ancestors = {ancestor for element in selected for ancestor in element.path()}
    texts, headings, stack = [], [], [body]
    while stack:
        element = stack.pop()
        if element in selected:
            for descendant in element.subtree()[1:]:
                if _is_link_list(descendant) and descendant.density < threshold:
                    descendant.children = []
            if not _is_link_list(element):
                texts += [*headings, element.text()]
            headings = []
        elif element in ancestors:
            stack += reversed(element.elements)
        elif element.tag in HEADING_TAGS:
            headings.append(element.text())
        elif _is_link_list(element):
            headings = []
    return " ".join(filter(None, texts))


def _is_link_list(element: Element) -> bool:
    return (
        element.links > 1
        and element.link_chars >= 0.8 * element.chars
        and element.tag not in INLINE_TAGS
    )
