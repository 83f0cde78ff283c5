"""Extract a page's article text from the slots of its host's wrapper.

The wrapper locates the article: its main container is the one whose slots hold the most variable text across the
host's pages. When the markup does not delimit the article, the wrapper also identifies which leading and trailing
texts and records belong to the template. Text inside the article is never dropped just for appearing on other pages.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import dropwhile, islice

from keyloom.llm import wrappers
from keyloom.llm.page_tokens import HEADINGS, PLAIN_TEXT, BoilerplateLevel, Token
from keyloom.llm.wrappers import Term

# Boost factor for a container's text weight, applied once for article markup and again for a headline. The weight is
# divided by the same factor for each boilerplate-like name on the container or its ancestors.
_ADVANTAGE = 3

# Weight of text that is constant across pages relative to variable text, in a container with no boost.
_CONSTANT_WEIGHT = 0.05


class ArticleExtractor:
    """Extracts articles using a single host's wrapper."""

    def __init__(self, wrapper: Term | None):
        self._wrapper = wrapper

    def article(self, root: Token) -> str:
        """Return the text blocks of the page's article, separated by blank lines."""
        page = _Page(root, self._wrapper)
        container = page.main_box()
        return (
            "\n\n".join(block.text for block in page.story(container))
            if container
            else ""
        )


def _contains_article(element: Token, headline_tag: str) -> bool:
    """Return whether an element marked as boilerplate actually wraps the article, as a form or unclosed menu can."""
    if element.chrome == BoilerplateLevel.TAG:
        headline_tag = "h1"
    # A site name with a tagline looks like a headline with a single paragraph.
    has_body = "article" in element.holds or element.paragraphs > (
        element.tag != "form"
    )
    return "main" in element.holds or (headline_tag in element.holds and has_body)


def _find_content_tokens(root: Token, headline_tag: str) -> dict[Token, Token | None]:
    """Map each candidate article token to its parent, in document order, given the headline's tag."""
    parents, stack = {}, [(root, None)]
    while stack:
        token, parent = stack.pop()
        # Sections are often named after their topic, which can look like boilerplate (e.g. advertising or search).
        if (
            token.chrome <= BoilerplateLevel.HINT
            or _contains_article(token, headline_tag)
            or (token.tag == "section" and parent)
        ):
            parents[token] = parent
            stack += [(child, token) for child in reversed(token.children)]
    return parents


class _Page:
    """A page's non-boilerplate tokens in document order, each with its parent and matching wrapper term."""

    def __init__(self, root: Token, wrapper: Term | None):
        self._parents = _find_content_tokens(root, "h1")
        if "h2" in root.holds and not any(
            token.tag in ("h1", "h2") for token in self._parents
        ):
            self._parents = _find_content_tokens(root, "h2")
        self._terms = wrappers.match(
            wrapper,
            wrappers.build_outline(root, {token.label for token in self._parents}),
        )
        self._order = {token: position for position, token in enumerate(self._parents)}
        headlines, subheadings = (
            [token for token in self._parents if token.tag == tag]
            for tag in ("h1", "h2")
        )
        self._headlines = set(headlines or subheadings[:1])
        self._note_surroundings()
        self._note_contents()

    def _note_surroundings(self) -> None:
        """Record each token's boilerplate penalty, including its ancestors', and nearest article or main element."""
        self._doubts, self._frames = {None: 0}, {None: None}
        for token, parent in self._parents.items():
            self._doubts[token] = self._doubts[parent] + min(
                token.chrome, BoilerplateLevel.NAME
            )
            self._frames[token] = (
                token if token.tag in ("article", "main") else self._frames[parent]
            )

    def _note_contents(self) -> None:
        """Record each token's amount of constant body text, first text, and whether it has variable text or records."""
        self._constant_prose, self._captions = defaultdict(int), {}
        self._varying, self._with_records = set(), set()
        for token, parent in reversed(self._parents.items()):
            term = self._terms[token]
            if not token.tag:
                if (
                    term.pages < 2
                    or not term.constants
                    or wrappers.checksum(token.text) not in term.constants
                ):
                    self._varying.add(token)
                else:
                    self._constant_prose[token] = token.prose
            elif not token.is_paragraph and token.tag != "td":
                if token.tag == "article" or (term.repeated and not _is_section(token)):
                    self._with_records.add(token)
            self._captions[parent] = self._captions.get(token, token)
            if token.is_running_text and token in self._constant_prose:
                self._constant_prose[parent] += self._constant_prose[token]
            for token_set in (self._varying, self._with_records):
                if token in token_set:
                    token_set.add(parent)

    def main_box(self) -> Token | None:
        """Return the container whose terms score highest on average body text (the first on ties), or None."""
        candidates = [
            token
            for token in self._parents
            if token.is_box and token.prose and self._may_be_article(token)
        ]
        headline_containers = self._headlined()
        prose_by_group = defaultdict(dict)
        scores = {}
        boosts = {
            token: (token in headline_containers) + bool(self._frames[token])
            for token in candidates
        }
        for token in candidates:
            discount = (
                0
                if boosts[token]
                else (1 - _CONSTANT_WEIGHT) * self._constant_prose[token]
            )
            prose_by_group[self._kin(token)][self._terms[token]] = max(
                self._usual_prose(token) - discount, 1
            )
        totals = {
            group_key: sum(by_term.values())
            for group_key, by_term in prose_by_group.items()
        }
        for token in candidates:
            scores[token] = (
                math.log(totals[self._kin(token)], _ADVANTAGE)
                + boosts[token]
                - self._doubts[token]
            )
        return max(scores, key=scores.get, default=None)

    def _may_be_article(self, container: Token) -> bool:
        """Return False for a container with a boilerplate-like name, only constant text and no heading."""
        return (
            not container.chrome
            or container in self._varying
            or not HEADINGS.isdisjoint(container.holds)
        )

    def _usual_prose(self, container: Token) -> float:
        return self._terms[container].prose / self._terms[container].instances

    def _kin(self, token: Token) -> tuple[Token | None, str | Token]:
        """Return the grouping key (parent and label) shared by containers that are parts of the same text."""
        return self._parents[token], (
            token.label if ">" not in token.label or _is_section(token) else token
        )

    def _headlined(self) -> set[Token]:
        """Return the containers that hold a headline or the first paragraph after one."""
        containers, after_headline = set(), False
        for token, parent in self._parents.items():
            if token in self._headlines or (after_headline and token.tag == "p"):
                containers.add(parent)
                after_headline = token in self._headlines
        return containers

    def _lineage(self, token: Token | None) -> Iterator[Token]:
        while token:
            yield token
            token = self._parents[token]

    def story(self, container: Token) -> list[Token]:
        """Return the article's text blocks, including its headline, given its main ``container``."""
        ancestors = set(self._lineage(container))
        article = next(
            (token for token in self._lineage(container) if token.tag == "article"),
            None,
        )
        parts = [article] if article else self._parts(container)
        # If most of the article is constant, the pages are near-duplicates and reveal nothing about the template.
        can_detect_template = (
            self._usual_prose(container) > 2 * self._constant_prose[container]
        )

        def is_template(token: Token) -> bool:
            return can_detect_template and token not in self._varying

        body_blocks = list(
            self._blocks(container, lambda element: not element.is_running_text)
        )
        body_end = self._order[
            next(dropwhile(is_template, reversed(body_blocks)), body_blocks[-1])
        ]
        unflagged_blocks = self._blocks(
            parts[-1], lambda element: bool(element.chrome) and element not in ancestors
        )
        content_end = max([body_end, *map(self._order.get, unflagged_blocks)])

        def is_boilerplate(element: Token) -> bool:
            """Detect link lists, boilerplate-like names backed by a second signal, and trailing template content."""
            if element in ancestors:
                return False
            after_body = self._order[element] > body_end
            after_content = self._order[element] > content_end
            if element.chrome:
                is_extra = after_content and (
                    element.chrome > BoilerplateLevel.HINT
                    or element in self._with_records
                )
                return is_extra or is_template(element) or _is_link_list(element)
            if (
                element.is_paragraph
                or not after_body
                or (element.label == container.label and element.tag != "article")
            ):
                return _is_link_list(element)
            if article:
                return "article" in element.holds or _is_link_list(element)
            has_template_caption = is_template(
                self._captions.get(element)
            ) and not _is_section(element)
            return (
                element in self._with_records
                or has_template_caption
                or _is_link_list(element)
            )

        def is_template_line(block: Token) -> bool:
            return is_template(block) and self._parents[block].tag not in HEADINGS

        blocks = [
            block for part in parts for block in self._blocks(part, is_boilerplate)
        ]
        if not article and any(block in self._varying for block in blocks):
            blocks = list(
                dropwhile(
                    is_template_line,
                    reversed(list(dropwhile(is_template, reversed(blocks)))),
                )
            )
        if not any(self._parents[block] in self._headlines for block in blocks):
            headlines = [
                token
                for token in islice(self._parents, self._order[parts[0]])
                if token in self._headlines
            ]
            blocks = [
                text
                for headline in headlines[-1:]
                for text in headline.children
                if text.prose
            ] + blocks
        return blocks

    def _parts(self, container: Token) -> list[Token]:
        """Expand a section to its enclosing container, then return all containers with the same grouping key."""
        while (
            (parent := self._parents[container])
            and self._parents[parent]
            and _is_section(container)
        ):
            if container.children[0] in self._headlines:
                break
            container = parent
        return [
            token
            for token in self._parents
            if token.label == container.label
            and self._kin(token) == self._kin(container)
        ]

    def _blocks(
        self, element: Token, is_excluded: Callable[[Token], bool]
    ) -> Iterator[Token]:
        """Yield the text tokens in ``element``, skipping standalone links and excluded elements."""
        stack = element.children[::-1]
        while stack:
            if (token := stack.pop()) not in self._parents:
                continue
            if not token.tag:
                if not token.linked or self._parents[token].is_paragraph:
                    yield token
            elif not is_excluded(token):
                stack += token.children[::-1]


def _is_section(element: Token) -> bool:
    return element.children[0].tag in ("h2", "h3") or (
        element.tag == "section" and element.children[0].tag != "h1"
    )


def _is_link_list(element: Token) -> bool:
    """Return whether a list or container holds only links, ignoring headings."""
    if element.tag not in ("ul", "ol", "div", "section"):
        return False
    items = [child for child in element.children if child.tag not in HEADINGS]
    return bool(items) and not any(PLAIN_TEXT in item.holds for item in items)
