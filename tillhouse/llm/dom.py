"""Parse HTML into trees of block elements and text runs, stored as flat lists in document order."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Matches tags with their attributes. Comments and elements with no visible text are matched whole.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
MARKUP_PATTERN = re.compile(
    r"<(?:(script|style|title|textarea|noscript|template|iframe|svg)(?![^\s/>])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
# Class names that describe an element's topic or surroundings rather than its purpose.
IGNORED_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:tag|category)-[\w-]+|\b(?:has|with|without|no)-[\w-]+"
)
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# No code point has this many digits, and the longest exceed Python's integer parsing limit.
OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
QUOTED_STRING_PATTERN = re.compile(r""""[^"]*"|'[^']*'""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Block elements by kind. All other elements are inline and only propagate flags to their text.
TEXT, PARAGRAPH, HEADLINE, HEADING, LIST, TABLE, QUOTE, BOX = KINDS = range(8)
BLOCK_TAG_KINDS = {
    tag: kind
    for kind, tags in {
        PARAGRAPH: "p",
        HEADLINE: "h1",
        HEADING: "h2 h3 h4 h5 h6",
        LIST: "ul ol li dl dt dd menu",
        TABLE: "table caption thead tbody tfoot tr td th",
        QUOTE: "blockquote pre figure figcaption details summary",
        BOX: "div section article main header footer nav aside form fieldset address center dialog",
    }.items()
    for tag in tags.split()
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
FORM_CONTROL_TAGS = set("button input select".split())
NON_TEXT_TAGS = FORM_CONTROL_TAGS | set("audio canvas datalist object video".split())

# The open elements that each start tag implicitly closes when end tags are omitted.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Bit flags derived from an element's tag and from keywords in its class, id and role.
CLUTTER, HEADER, ARTICLE, CONTENT, LINK, UNSEEN = (1 << bit for bit in range(6))
TAG_FLAGS = {
    "article": ARTICLE | CONTENT,
    "main": CONTENT,
    "header": HEADER,
} | dict.fromkeys("nav aside footer form dialog menu label".split(), CLUTTER)
KEYWORD_FLAGS = {
    keyword: flag
    for flag, keywords in {
        CONTENT: "article body content entry main post prose story text",
        HEADER: "head header masthead",
        CLUTTER: """
            nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination toolbar
            topbar skip toc sidebar side aside rail widget widgets complementary related
            recommended popular trending teaser more links tags share sharing social
            ad ads adsbygoogle advert adverts advertisement advertising banner promo sponsor
            sponsored cookie cookies consent gdpr notice alert modal popup overlay dialog
            disclaimer paywall newsletter subscribe signup login search form
            comment comments reply replies respond responses discussion thread feedback
            footer foot contentinfo copyright legal colophon byline meta author
        """,
    }.items()
    for keyword in keywords.split()
}
# Words that carry no signal alone but form compound names with keywords: `adbox`, `topnav`.
FILLER_WORDS = """
    area bar block bottom box container global holder item left list page panel right section site
    slot sub top unit user wrap wrapper
""".split()
COMPOUND_NAME_PATTERN = re.compile(2 * f"({'|'.join([*KEYWORD_FLAGS, *FILLER_WORDS])})")


class Node(NamedTuple):
    """A block element or text run. Siblings with equal `shape` share a tag and name tokens."""

    parent: int
    kind: int
    marks: int = 0
    shape: int = 0
    chars: int = 0
    link_chars: int = 0
    clutter_chars: int = 0


class _Tag(NamedTuple):
    name: str
    closes: bool
    kind: int | None
    marks: int
    shape: int


class DomForest:
    """DOM trees for a batch of pages. Parents precede children, and each root is its own parent.

    `texts` holds each run's text, with character references decoded and whitespace collapsed. Runs
    end at block boundaries and line breaks. Malformed markup is repaired during parsing: unmatched
    end tags are ignored and unclosed elements are closed with their parent.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.nodes: list[Node] = []
        self.roots: list[int] = []
        self.texts: dict[int, str] = {}
        self.controls: list[int] = []
        self._tags: dict[tuple[str, str], _Tag] = {}
        self._shapes: dict[tuple[str, ...], int] = {}
        for page in pages:
            self._read(page)

    def _read(self, page: str) -> None:
        root = len(self.nodes)
        self.roots.append(root)
        self.nodes.append(Node(root, BOX))
        # Stack of open elements: (tag name, block node index, block stack level, flags).
        # The block is the element itself or its nearest block ancestor.
        self._open = [("", root, 0, 0)]
        self._open_names: Counter[str] = Counter()
        self._run: list[tuple[str, int]] = []
        tokens = [
            *MARKUP_PATTERN.split(OVERLONG_CHARREF_PATTERN.sub("&#0;", page)),
            None,
            "br",
            "",
        ]
        for text, name, attributes in zip(tokens[::4], tokens[2::4], tokens[3::4]):
            if text and not self._open[-1][3] & UNSEEN:
                self._run.append((html.unescape(text), self._open[-1][3]))
            if name:
                tag = self._tags.get((name, attributes)) or self._describe(
                    name, attributes
                )
                if self._run and (tag.kind or tag.name in ("br", "hr")):
                    self._end_run()
                (self._leave if tag.closes else self._enter)(tag)

    def _describe(self, raw_name: str, attributes: str) -> _Tag:
        name = raw_name.lower().lstrip("/")
        # Treat a custom element's hyphenated tag name like a class name, as it signals purpose.
        words = _tokenize_names(
            " ".join(
                [name * ("-" in name), *NAME_ATTRIBUTE_PATTERN.findall(attributes)]
            )
        )
        flags = TAG_FLAGS.get(name, 0)
        for word in words * (name not in ("html", "head", "body")):
            flags |= KEYWORD_FLAGS.get(word, 0)
        if name == "a" and "href" in attributes.lower():
            flags |= LINK
        attr_tokens = (
            QUOTED_STRING_PATTERN.sub("", attributes).replace("=", " =").lower().split()
        )
        if (
            name in NON_TEXT_TAGS
            or "hidden" in attr_tokens
            or HIDDEN_STYLE_PATTERN.search(attributes)
        ):
            flags |= UNSEEN * (name not in ("html", "body"))
        shape = self._shapes.setdefault((name, *words), len(self._shapes) + 1)
        kind = (
            BOX
            if "-" in name and flags & (CLUTTER | HEADER)
            else BLOCK_TAG_KINDS.get(name)
        )
        tag = _Tag(name, raw_name[0] == "/", kind, flags, shape)
        return self._tags.setdefault((raw_name, attributes), tag)

    def _enter(self, tag: _Tag) -> None:
        _, block, level, flags = self._open[-1]
        while tag.kind and (
            self.nodes[block].kind in (PARAGRAPH, HEADLINE, HEADING)
            or self._open[level][0] in IMPLIED_END_TAGS.get(tag.name, ())
        ):
            self._close_from(level)
            _, block, level, flags = self._open[-1]
        if tag.name in FORM_CONTROL_TAGS:
            self.controls.append(block)
        if tag.kind:
            inherited_flags = (flags | tag.marks) & (LINK | UNSEEN)
            self._open.append(
                (tag.name, len(self.nodes), len(self._open), inherited_flags)
            )
            self.nodes.append(
                Node(block, tag.kind, tag.marks | flags & CLUTTER, tag.shape)
            )
        elif tag.name not in VOID_TAGS:
            self._open.append((tag.name, block, level, flags | tag.marks))
        self._open_names[tag.name] += tag.name not in VOID_TAGS

    def _leave(self, tag: _Tag) -> None:
        while self._open_names[tag.name]:
            name, _, level, _ = self._open[-1]
            if self._run and level == len(self._open) - 1:
                self._end_run()
            self._close_from(len(self._open) - 1)
            if name == tag.name:
                return

    def _close_from(self, level: int) -> None:
        while len(self._open) > level:
            self._open_names[self._open.pop()[0]] -= 1

    def _end_run(self) -> None:
        run, self._run = self._run, []
        if text := " ".join("".join([fragment for fragment, _ in run]).split()):
            link_chars, clutter_chars = (
                min(
                    sum([len(fragment) for fragment, flags in run if flags & flag]),
                    len(text),
                )
                for flag in (LINK, CLUTTER)
            )
            self.texts[len(self.nodes)] = text
            self.nodes.append(
                Node(
                    self._open[-1][1], TEXT, 0, 0, len(text), link_chars, clutter_chars
                )
            )


def _tokenize_names(names: str) -> list[str]:
    words = []
    for word in map(
        str.lower, NAME_TOKEN_PATTERN.findall(IGNORED_CLASS_PATTERN.sub("", names))
    ):
        compound = word not in KEYWORD_FLAGS and COMPOUND_NAME_PATTERN.fullmatch(word)
        words += compound.groups() if compound else [word]
    return words
