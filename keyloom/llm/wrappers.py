"""Wrappers: union-free regular expressions over page tokens (after Crescenzi, Mecca and Merialdo, VLDB 2001).

A page's initial wrapper is the page itself, with adjacent repeats collapsed into repeated groups. Two wrappers are
generalised into one by aligning them. On a tag mismatch, a sequence that matches one of the other wrapper's groups
becomes that group, and unmatched terms become optional. On a text mismatch, a constant becomes a slot.
Alternation is not supported. The result is also a wrapper, so a host's pages can be merged by tree reduction.
"""

import json
import zlib
from collections import deque
from collections.abc import Container, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import groupby, islice
from operator import attrgetter

from keyloom.llm.page_tokens import Token

# Maximum number of terms in the body of a repeated group.
_MAX_PERIOD = 4

# A stored wrapper keeps about this many of its most frequent terms. The rest of a page falls back to its own wrapper.
_MAX_TERMS = 1000

_get_label = attrgetter("label")


@dataclass(eq=False, slots=True)
class Term:
    """An element, parenthesised group or text slot, with statistics from the pages that matched it.

    ``prose`` is the length of the running text directly inside its ``instances``. ``constants`` holds the checksums
    of the texts that appeared in a slot on all its ``pages``. ``tokens`` are its instances on the current page.
    """

    label: str
    body: list["Term"]
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    instances: int = 1
    prose: int = 0
    constants: frozenset[int] = frozenset()
    tokens: Sequence[Token] = ()

    @property
    def is_group(self) -> bool:
        return self.label[0] == "("

    def terms(self) -> list["Term"]:
        """Return this term and all its descendants in breadth-first order."""
        result = [self]
        for term in result:
            result += term.body
        return result

    def __str__(self) -> str:
        inner = " ".join(map(str, self.body))
        if self.body:
            inner = (
                f"({inner})"
                if self.is_group
                else f"<{self.label.partition('>')[0]} {inner}>"
            )
        return (inner or self.label) + {
            (0, 0): "",
            (1, 0): "?",
            (0, 1): "+",
            (1, 1): "*",
        }[self.optional, self.repeated]


def checksum(text: str) -> int:
    """Return the CRC-32 checksum that a slot stores for ``text``."""
    return zlib.crc32(text.encode())


def from_page(root: Token) -> Term:
    """Build the wrapper for a single page."""
    wrapper = build_outline(root)
    for term in wrapper.terms():
        if term.tokens and not term.tokens[0].tag:
            term.constants = frozenset([checksum(token.text) for token in term.tokens])
    return wrapper


def build_outline(root: Token, labels: Container[str] | None = None) -> Term:
    """Build a page's wrapper without constants. If ``labels`` is given, descend only into elements with those labels.

    Only terms with the same label are merged, so skipped content does not affect other terms. Adjacent siblings with
    the same structure, such as menu items or paragraphs, share one term from the start.
    """
    root_terms, pending = [], []
    # Each entry holds tokens with the same label, whether they are adjacent, and the list to append their term to.
    queue = deque([([root], False, root_terms)])
    while queue:
        run, repeated, siblings = queue.popleft()
        first = run[0]
        term = Term(first.label, [])
        if first.children and (labels is None or first.label in labels):
            if children := _get_single_children(run):
                queue.append((children, False, term.body))
            else:
                for _, adjacent in groupby(first.children, _get_label):
                    children = list(adjacent)
                    queue.append((children, len(children) > 1, term.body))
                # The remaining tokens may differ in structure, so outline them separately and merge them at the end.
                others = []
                queue += [([token], False, others) for token in run[1:]]
                pending.append((term, others))
                run = [first]
        term.repeated, term.tokens, term.instances = repeated, run, len(run)
        if first.is_box:
            term.prose = sum([token.prose for token in run])
        siblings.append(term)
    while pending:
        term, others = pending.pop()
        term.body = _collapse_repeats(term.body)
        for other in others:
            generalise(term, other, same_page=True)
    return root_terms[0]


def _get_single_children(elements: list[Token]) -> list[Token]:
    """Return each element's only child, or an empty list if any has multiple children or the child labels differ."""
    label = elements[0].children[0].label
    children = []
    for element in elements:
        if len(element.children) > 1 or element.children[0].label != label:
            return []
        children += element.children
    return children


def generalise(wrapper: Term, other: Term, same_page: bool = False) -> Term:
    """Generalise ``wrapper`` in place to also match everything ``other`` does. ``other`` must not be reused."""
    pairs = [(wrapper, other)]
    for target, source in pairs:
        target.optional |= source.optional
        target.repeated |= source.repeated
        target.instances += source.instances
        target.prose += source.prose
        if same_page:
            target.tokens += source.tokens
            target.constants |= source.constants
        else:
            target.pages += source.pages
            target.constants &= source.constants
        if target.body or source.body:
            aligned = _align_terms(target.body, source.body)
            target.body = [left or right for left, right in aligned]
            for left, right in aligned:
                if left and right:
                    pairs.append((left, right))
                else:
                    (left or right).optional = True
    return wrapper


def match(wrapper: Term | None, page: Term) -> dict[Token, Term]:
    """Map each token of ``page`` to its matching term in ``wrapper``, falling back to the page's own term."""
    matched, pairs = {}, [(wrapper, page)]
    for wrapper_term, page_term in pairs:
        matched |= dict.fromkeys(page_term.tokens, wrapper_term or page_term)
        if page_term.body:
            pairs += (
                pair
                for pair in _align_terms(
                    wrapper_term.body if wrapper_term else [], page_term.body
                )
                if pair[1]
            )
    return matched


def trim_wrapper(wrapper: Term) -> Term:
    """Prune the least frequent terms from ``wrapper`` if it has more than ``_MAX_TERMS``."""
    if len(terms := wrapper.terms()) > _MAX_TERMS:
        top_terms = set(sorted(terms, key=lambda term: -term.pages)[:_MAX_TERMS])
        for term in terms:
            term.body = [child for child in term.body if child in top_terms]
    return wrapper


def finalize_wrapper(wrapper: Term) -> Term:
    """Clear the constants of terms seen on only one page. They are useful only if more pages will be merged."""
    for term in wrapper.terms():
        if term.pages < 2:
            term.constants = frozenset()
    return wrapper


def dumps(wrapper: Term) -> bytes:
    """Trim ``wrapper`` and serialise it as compressed JSON: a flat list of its terms in breadth-first order."""
    records = [
        [
            len(t.body),
            t.label,
            t.optional,
            t.repeated,
            t.pages,
            t.instances,
            t.prose,
            sorted(t.constants),
        ]
        for t in trim_wrapper(wrapper).terms()
    ]
    return zlib.compress(json.dumps(records, separators=(",", ":")).encode(), level=1)


def loads(stored: bytes) -> Term:
    """Deserialise a wrapper produced by :func:`dumps`."""
    records = json.loads(zlib.decompress(stored))
    terms = [
        Term(label, [], *fields, frozenset(constants))
        for _, label, *fields, constants in records
    ]
    descendants = iter(terms[1:])
    for term, fields in zip(terms, records):
        term.body += islice(descendants, fields[0])
    return terms[0]


def _get_labels(terms: list[Term]) -> list[str]:
    return [term.label for term in terms]


def _make_group(body: list[Term]) -> Term:
    return Term(
        f"({' '.join(_get_labels(body))})", body, pages=max(term.pages for term in body)
    )


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a label sequence into one repeated group."""
    for period in range(2, _MAX_PERIOD + 1):
        if 2 * period > len(terms):
            break
        labels, collapsed, pos = _get_labels(terms), [], 0
        while pos < len(terms):
            pattern = terms[pos : pos + period]
            end = pos + period
            while labels[end : end + period] == labels[pos : pos + period]:
                for target, source in zip(pattern, terms[end : end + period]):
                    generalise(target, source, same_page=True)
                end += period
            if end > pos + period:
                collapsed.append(_make_group(pattern))
                collapsed[-1].repeated, pos = True, end
            else:
                collapsed.append(terms[pos])
                pos += 1
        terms = collapsed
    return terms


def _apply_known_groups(terms: list[Term], reference_terms: list[Term]) -> list[Term]:
    """Group each run of ``terms`` that matches one repetition of a group in ``reference_terms``."""
    group_labels = {term.label for term in reference_terms if term.is_group}
    if not group_labels:
        return terms
    labels, regrouped, pos = _get_labels(terms), [], 0
    while pos < len(terms):
        periods = range(2, _MAX_PERIOD + 1)
        size = next(
            (
                period
                for period in periods
                if f"({' '.join(labels[pos : pos + period])})" in group_labels
            ),
            1,
        )
        regrouped.append(
            terms[pos] if size == 1 else _make_group(terms[pos : pos + size])
        )
        pos += size
    return regrouped


def _align_terms(
    left_terms: list[Term], right_terms: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with ``None``.

    The longest common run is matched first, then recursively the longest on either side of it. This keeps a template
    paragraph aligned with its neighbours instead of matching it to an article paragraph.
    """
    if _get_labels(left_terms) == _get_labels(right_terms):
        return list(zip(left_terms, right_terms))
    left_terms, right_terms = _apply_known_groups(
        left_terms, right_terms
    ), _apply_known_groups(right_terms, left_terms)
    pairs = []
    for opcode, *bounds in SequenceMatcher(
        None, _get_labels(left_terms), _get_labels(right_terms)
    ).get_opcodes():
        left, right = left_terms[slice(*bounds[:2])], right_terms[slice(*bounds[2:])]
        if opcode == "equal":
            pairs += zip(left, right)
        else:
            pairs += [(term, None) for term in left] + [(None, term) for term in right]
    return pairs
