"""Parse possibly malformed HTML into a tree of block elements and text tokens.

Inline markup is flattened to text. A single line break becomes a space, and two consecutive breaks end the block.
Content that a browser doesn't render as prose (scripts, styles, comments, controls, hidden elements) is dropped,
as are elements without text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for body text and for page layout, respectively.
PROSE_TAGS = HEADINGS | set(
    """p pre blockquote address ul ol li dl dt dd figure figcaption table caption thead tbody tfoot tr td th
    summary""".split()
)
_LAYOUT_TAGS = frozenset(
    "div section article main header footer nav aside form fieldset details dialog menu center hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS | _LAYOUT_TAGS

# Raw text elements, elements with non-prose content, and void elements, respectively.
_RAW_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_SILENT_TAGS = frozenset("template svg button select object video audio canvas".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Any block start tag implicitly closes an open heading. These tags also close other elements.
_IMPLIED_ENDS = {
    "li": HEADINGS | {"li"},
    "dt": HEADINGS | {"dt", "dd"},
    "dd": HEADINGS | {"dt", "dd"},
    "td": HEADINGS | {"td", "th"},
    "th": HEADINGS | {"td", "th"},
    "tr": HEADINGS | {"td", "th", "tr"},
}

# Tags and class/id/role keywords that indicate boilerplate (page chrome) around an article.
_CHROME_TAGS = frozenset("nav header footer aside form dialog menu".split())
_ADVERT_WORDS = frozenset("ad ads advert adverts advertisement".split())
_CHROME_WORDS = _ADVERT_WORDS | set(
    """advertising sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs pagination pager
    toolbar topbar header masthead footer contentinfo copyright sidebar aside widget complementary related
    recommended share sharing social cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup
    login search comment comments reply replies""".split()
)

# Words that only describe the position or layout of a boilerplate element.
_QUALIFIERS = frozenset(
    """top bottom left right main site page primary secondary bar box block area section container wrapper list
    item items links buttons form posts articles""".split()
)

# Landmarks that each token tracks for its subtree: these tags, and text that is not mostly links.
PLAIN_TEXT = "#text"
_LANDMARKS = HEADINGS | {"article", "main"}
_HOLDS_NOTHING = frozenset()
_HOLDS_PLAIN_TEXT = frozenset([PLAIN_TEXT])

_LINKED_TEXT = "#link"

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMBER = re.compile(r"&#0*(\d{1,8})\d*")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}


class BoilerplateLevel:
    """Strength of the markup's evidence that an element is boilerplate (menus, ads, etc.), in ascending order.

    ``HINT`` means a name combines a boilerplate keyword with other words, as in ``related-work``.
    """

    NONE, HINT, NAME, TAG = range(4)


_UNDESCRIBED = "", BoilerplateLevel.NONE, False


@dataclass(eq=False, slots=True)
class Token:
    """An element with ``children``, or a block of ``text`` if ``tag`` is empty.

    Tokens with the same ``label`` can be aligned. ``is_paragraph`` is true if the token is part of its parent's text
    rather than a separate container. ``prose`` is the length of its body text, ``paragraphs`` counts the ``p``
    elements in its subtree (including itself), and ``holds`` is the set of landmarks in that subtree. These are
    aggregated when an element closes, which avoids recursing through deeply nested pages.
    """

    label: str
    tag: str
    chrome: int
    children: Sequence["Token"]
    text: str = ""
    prose: int = 0
    holds: frozenset[str] = _HOLDS_NOTHING
    is_paragraph: bool = True
    paragraphs: int = 0

    @property
    def linked(self) -> bool:
        """Whether this is a text token that consists mostly of links."""
        return self.label == _LINKED_TEXT

    @property
    def is_running_text(self) -> bool:
        """Whether the token's prose counts towards its parent's."""
        return self.is_paragraph and self.chrome <= BoilerplateLevel.HINT

    @property
    def is_box(self) -> bool:
        """Whether the token is a layout container that could hold an article's main content."""
        return bool(self.tag) and (self.tag not in PROSE_TAGS or self.tag == "td")

    def sum_up(self) -> None:
        """Aggregate statistics from the children. Call after all children have been added."""
        tag, children = self.tag, self.children
        if tag in {"div", "td"}:
            self.is_paragraph = len(children) == 1 and children[0].is_paragraph
        else:
            self.is_paragraph = tag in PROSE_TAGS
        self.paragraphs = 1 if tag == "p" else 0
        for child in children:
            if child.prose and child.is_running_text:
                self.prose += child.prose
            self.paragraphs += child.paragraphs
            # Most elements have the same landmarks as their first child, so reuse its set.
            if not self.holds:
                self.holds = child.holds
            elif not child.holds <= self.holds:
                self.holds |= child.holds
        if tag in _LANDMARKS:
            self.holds |= {tag}


def tokenize(page: str) -> Token:
    """Parse an HTML page and return the root of its token tree."""
    builder, position = _TokenTreeBuilder(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            builder.add_text(page[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            builder.end(tag)
        elif tag not in _RAW_TAGS:
            builder.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_ENDS[tag].search(page, position).end()
    builder.add_text(page[position:])
    return builder.finish()


def _collapse_whitespace(text: str) -> str:
    """Trim ``text`` and collapse whitespace to single spaces.

    Space is the only printable whitespace character, so the ``isprintable`` check lets most inputs skip the split.
    """
    text = text.strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


def _parse_attributes(attributes: str) -> tuple[str, int, bool]:
    """Return an element's name (first class or else id, with numbers stripped), boilerplate level and hidden flag."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}"
    boilerplate_level = max(
        map(_classify_boilerplate, _MODIFIER_CLASS.sub("", names).split()),
        default=BoilerplateLevel.NONE,
    )
    is_hidden = "hidden" in values or bool(_INVISIBLE.search(values.get("style", "")))
    return (
        re.sub(r"[-_]\d+|\d{3,}", "", "".join(names.split()[:1]))[:40],
        boilerplate_level,
        is_hidden,
    )


def _split_name_words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}


def _classify_boilerplate(name: str) -> int:
    words = _split_name_words(name)
    if words.isdisjoint(_CHROME_WORDS):
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.NAME
        if words & _ADVERT_WORDS or not words - _CHROME_WORDS - _QUALIFIERS
        else BoilerplateLevel.HINT
    )


class _TokenTreeBuilder:
    """Balances tags incrementally and emits a token when an element that contains text is closed.

    Each entry on the open-element stack holds the tag, label, boilerplate level, text suppression flag and preceding
    siblings. Inline elements have no sibling list, since they are only tracked to suppress text.
    """

    def __init__(self):
        self._open: list[tuple[str, str, int, bool, list[Token] | None]] = []
        self._open_tags = defaultdict(int)
        self._children: list[Token] = []
        self._pieces: list[str] = []
        self._silencers = self._linked_length = 0
        self._link_depth, self._after_break = None, False

    def add_text(self, source: str) -> None:
        if not self._silencers:
            text = (
                html.unescape(_LONG_NUMBER.sub(r"&#\1", source))
                if "&" in source
                else source
            )
            self._pieces.append(text)
            self._after_break = self._after_break and text.isspace()
            if self._link_depth is not None:
                self._linked_length += len(_collapse_whitespace(text))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag == "a":
            self._link_depth = len(self._open) if "href" in attributes.lower() else None
        elif tag == "hr" or (tag == "br" and self._after_break):
            self._end_text()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        elif (
            tag not in _VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            _, boilerplate_level, is_hidden = (
                _parse_attributes(attributes) if attributes else _UNDESCRIBED
            )
            is_advert = (
                boilerplate_level == BoilerplateLevel.NAME
                and tag in ("span", "ins")
                and _split_name_words(attributes) & _ADVERT_WORDS
            )
            if tag in _SILENT_TAGS or is_hidden or is_advert:
                self._push(tag, tag, boilerplate_level, True, None)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = None
        elif self._open_tags.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "p" or tag in HEADINGS:
            self._end_text()

    def finish(self) -> Token:
        while self._open:
            self._pop()
        self._end_text()
        root = Token("body", "body", BoilerplateLevel.NONE, self._children)
        root.sum_up()
        return root

    def _start_block(self, tag: str, attributes: str) -> None:
        name, boilerplate_level, is_hidden = (
            _parse_attributes(attributes) if attributes else _UNDESCRIBED
        )
        if self._open_tags["p"]:
            self.end("p")
        tags_to_close = _IMPLIED_ENDS.get(tag, HEADINGS)
        while self._open and self._open[-1][0] in tags_to_close:
            self._pop()
        if self._pieces:
            self._end_text()
        if tag in HEADINGS or (
            self._open_tags["article"] and "header" in (tag, name[-6:])
        ):
            boilerplate_level = BoilerplateLevel.NONE
        elif tag in _CHROME_TAGS:
            boilerplate_level = BoilerplateLevel.TAG
        self._push(
            tag,
            f"{tag}.{name}" if name and tag not in HEADINGS else tag,
            boilerplate_level,
            is_hidden,
            self._children,
        )
        self._children = []

    def _push(
        self,
        tag: str,
        label: str,
        boilerplate_level: int,
        suppress_text: bool,
        siblings: list[Token] | None,
    ) -> None:
        self._open.append((tag, label, boilerplate_level, suppress_text, siblings))
        self._open_tags[tag] += 1
        if suppress_text:
            self._silencers += 1

    def _pop(self) -> str:
        tag, label, boilerplate_level, suppress_text, siblings = self._open.pop()
        self._open_tags[tag] -= 1
        if suppress_text:
            self._silencers -= 1
        if self._link_depth is not None and self._link_depth > len(self._open):
            self._link_depth = None
        if siblings is not None:
            if self._pieces:
                self._end_text()
            if self._children:
                if label in {"div", "section", "td"}:
                    # Distinguish unnamed containers by their first child's label.
                    label = f"{tag}>{self._children[0].label}"[:60]
                token = Token(label, tag, boilerplate_level, self._children)
                token.sum_up()
                siblings.append(token)
            self._children = siblings
        return tag

    def _end_text(self) -> None:
        if text := _collapse_whitespace("".join(self._pieces)):
            if 2 * self._linked_length > len(text):
                self._children.append(
                    Token(_LINKED_TEXT, "", BoilerplateLevel.NONE, (), text)
                )
            else:
                self._children.append(
                    Token(
                        PLAIN_TEXT,
                        "",
                        BoilerplateLevel.NONE,
                        (),
                        text,
                        len(text),
                        _HOLDS_PLAIN_TEXT,
                    )
                )
        self._pieces, self._linked_length = [], 0
