"""A lenient DOM parser for a page's visible elements, built on the standard library's HTML tokeniser."""

from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Inline elements. All other elements are treated as block-level.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr noscript
    q rb rp rt ruby s samp script small span strike strong style sub sup svg time tt u var wbr""".split()
)

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# For elements with optional end tags, maps each start tag to the open elements it implicitly closes.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}


@dataclass(eq=False)
class Element:
    """A DOM element. Its subtree counts and text densities are populated after parsing."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    children: list["Element | str"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def elements(self) -> list["Element"]:
        return [child for child in self.children if not isinstance(child, str)]

    def subtree(self) -> list["Element"]:
        """Return this element and its descendants in breadth-first order."""
        nodes = [self]
        for element in nodes:
            nodes += element.elements
        return nodes

    def path(self) -> list["Element"]:
        """Return this element and its ancestors, up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes

    def text(self) -> str:
        """Return all text in document order, with whitespace collapsed and blocks separated by a single space."""
        fragments, stack = [], [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                fragments.append(node)
            else:
                separator = "" if node.tag in INLINE_TAGS else " "
                stack += [separator, *reversed(node.children), separator]
        return " ".join("".join(fragments).split())


def parse_body(html: str) -> Element:
    """Parse a page into a single body element without recursion, repairing missing and unmatched end tags."""
    builder = _TreeBuilder()
    builder.feed(html)
    # Avoid flushing a truncated tag or comment at the end of the page as text.
    if not builder.rawdata.startswith("<"):
        builder.close()
    return builder.open[0]


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("body", {}, None)]
        self._open_blocks = ["body"]
        self._open_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag == "a":
            self.handle_endtag("a")
        elif tag not in INLINE_TAGS and tag not in _VOID_TAGS:
            while self._ends_before(self._open_blocks[-1], tag):
                self.handle_endtag(self._open_blocks[-1])
        element = Element(tag, dict(attrs), self.open[-1])
        self.open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self.open.append(element)
            self._open_tags[tag] += 1
            if tag not in INLINE_TAGS:
                self._open_blocks.append(tag)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in ("p", "br"):
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self.open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag not in INLINE_TAGS:
                self._open_blocks.pop()

    def handle_data(self, data: str) -> None:
        self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the tokeniser fail on unknown marked sections."""
        return self.parse_bogus_comment(i, report)

    @staticmethod
    def _ends_before(open_tag: str, next_tag: str) -> bool:
        closes_heading = open_tag in HEADING_TAGS and (
            next_tag == "p" or next_tag in HEADING_TAGS
        )
        return (
            open_tag == "p"
            or closes_heading
            or open_tag in _CLOSED_BY.get(next_tag, ())
        )
