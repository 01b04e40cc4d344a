"""Parse an HTML page into a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_UNSTACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tokens in a class, id or role attribute that indicate boilerplate around the main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog footer header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[^\W_]*\d[a-zA-Z][^\W_]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Deeper blocks are flattened into their ancestor at this depth, preserving their text.
_MAX_DEPTH = 64


@dataclass(eq=False)
class Node:
    """A block element, or a text run if ``tag`` is empty.

    ``furniture`` is true if the element's markup indicates boilerplate.
    """

    tag: str
    names: frozenset[str] = frozenset()
    furniture: bool = False
    text: str = ""
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)
    slot: tuple[int, ...] = ()

    def walk(self, skip_furniture: bool = False) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if not (skip_furniture and node.furniture):
                yield node
                stack += node.children[::-1]

    def runs(self) -> list["Node"]:
        """Return the text runs outside boilerplate elements."""
        return [node for node in self.walk(skip_furniture=True) if node.text]


def parse_page(html: str) -> Node:
    """Parse HTML into a block tree without failing on malformed markup.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored.
    """
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do; HTMLParser may fail on them.
    builder.feed(html.replace("<![", "<! ["))
    builder.close()
    builder.end_run()
    _unmark_content_wrappers(builder.root)
    return builder.root


def _unmark_content_wrappers(root: Node) -> None:
    """Clear the boilerplate flag on elements that wrap the article, such as a page-wide form."""
    if any(node.tag in ("main", "article") for node in root.walk(skip_furniture=True)):
        return
    total_chars = sum(len(node.text) - node.link_chars for node in root.walk())
    for candidate in (node for node in root.walk() if node.furniture):
        tags = {node.tag for node in candidate.walk()}
        chars = sum(len(node.text) - node.link_chars for node in candidate.walk())
        if (
            "main" in tags
            or tags >= {"h1", "article"}
            or (tags >= {"h1", "p"} and 2 * chars > total_chars)
        ):
            candidate.furniture = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = Node("body")
        # Stack of open elements: (tag, block that receives its text, whether that text is hidden).
        self._open: list[tuple[str, Node, bool]] = [("body", self.root, False)]
        self._open_tags = Counter()
        self._block_places = [0]
        self._parts, self._link_chars = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _UNSTACKED_TAGS:
            if tag in ("br", "hr"):
                self.end_run()
            return
        if tag in _BLOCK_TAGS and not self._open[-1][2]:
            self.end_run()
        while tag in _BLOCK_TAGS and self._innermost_block() in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close_from(self._block_places[-1])

        _, block, hidden = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = _extract_name_tokens(attributes) if attributes else frozenset()
        # A header inside an article contains its title, so it is not boilerplate.
        exempt = {"header"} if self._open_tags["article"] else set()
        is_boilerplate = bool(
            ({tag} & _BOILERPLATE_TAGS | names & _BOILERPLATE_WORDS) - exempt
        )
        hidden = (
            hidden
            or tag in _NON_TEXT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        if tag in _BLOCK_TAGS:
            self._block_places.append(len(self._open))
        if tag in _BLOCK_TAGS and not hidden and len(self._block_places) <= _MAX_DEPTH:
            parent = block
            block = Node(
                "main" if attributes.get("role") == "main" else tag,
                names,
                is_boilerplate,
            )
            parent.children.append(block)
        else:
            hidden = hidden or is_boilerplate
        self._open.append((tag, block, hidden))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in ("p", "br") and not self._open[-1][2]:
            self.end_run()
        if self._open_tags[tag]:
            boundary = (
                0
                if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
                else self._block_places[-1]
            )
            for depth in range(len(self._open) - 1, boundary, -1):
                if self._open[depth][0] == tag:
                    return self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def end_run(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            run = Node("", text=text, link_chars=min(self._link_chars, len(text)))
            self._open[-1][1].children.append(run)
        self._parts, self._link_chars = [], 0

    def _innermost_block(self) -> str:
        return self._open[self._block_places[-1]][0]

    def _close_from(self, depth: int) -> None:
        if self._block_places[-1] >= depth and not self._open[depth][2]:
            self.end_run()
        while self._block_places[-1] >= depth:
            self._block_places.pop()
        while len(self._open) > depth:
            self._open_tags[self._open.pop()[0]] -= 1


def _extract_name_tokens(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    return frozenset(
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", names))
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
