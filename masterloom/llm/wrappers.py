"""Wrapper induction: union-free regular expressions over the tokens of a site's pages.

This follows Crescenzi, Mecca and Merialdo (VLDB 2001). A single page's wrapper matches only pages
like it. Aligning it with another page generalises it: differing texts become a slot, recurring
tokens become a repeated group, and tokens present on only one side become optional.

Terms are indexed by label, and those missing from a page are never visited, so alignment time does
not grow with the wrapper. All traversals are iterative; a serialized wrapper is a flat list of
terms, each with the index of its parent.
"""

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from xxhash import xxh64_intdigest

from masterloom.llm.html_tokens import NOISE, PROSE_TAGS, Label, Page

# A slot counts as template text if less than this fraction of its text is page-specific.
UNIQUE_TEXT_FRACTION = 0.1

# Sort key for a term's children. A new key can always be inserted directly after an existing one.
Place = tuple[int, ...]

_place = attrgetter("place")


class PageFrequency(NamedTuple):
    """The number of distinct ``pages`` containing a text, out ``of`` those with a slot for it."""

    pages: int
    of: int


@dataclass(eq=False, slots=True, repr=False)
class Term:
    """An element or text slot in a wrapper, with statistics from the pages seen so far.

    ``uses`` counts the term's occurrences, and ``found`` the parent occurrences that contain it.
    ``loops_to`` is the position where a repeated group may restart after this term. For a slot,
    ``common_chars`` counts characters in its ``common`` texts, which many pages share, and
    ``own_chars`` counts the rest. In a single-page wrapper, ``nodes`` lists the source nodes.
    """

    label: Label
    children: list["Term"] = field(default_factory=list)
    place: Place = ()
    repeated: bool = False
    loops_to: Place | None = None
    uses: int = 1
    found: int = 1
    pages: int = 1
    own_chars: int = 0
    common_chars: int = 0
    common: dict[int, PageFrequency | None] = field(default_factory=dict)
    nodes: list[int] = field(default_factory=list)
    index: dict[Label, list["Term"]] | None = None

    @property
    def is_text(self) -> bool:
        """Whether the term represents text rather than an element."""
        return self.label.tag[0] == "#"

    @property
    def is_constant(self) -> bool:
        """Whether the slot holds template text, either one fixed value or a few variants."""
        return self.own_chars < UNIQUE_TEXT_FRACTION * (
            self.own_chars + self.common_chars
        )

    def may_lack(self, child: "Term") -> bool:
        """Return whether ``child`` is optional in this term."""
        return child.found < self.uses

    def by_label(self) -> dict[Label, list["Term"]]:
        """Return the children grouped by label, preserving their order."""
        if self.index is None:
            self.index = {}
            for child in self.children:
                self.index.setdefault(child.label, []).append(child)
        return self.index


def flatten(wrapper: Term) -> tuple[list[Term], list[int]]:
    """Return all terms in breadth-first order, and the index of each term's parent."""
    terms, parents = [wrapper], [-1]
    for index, term in enumerate(terms):
        terms += term.children
        parents += [index] * len(term.children)
    return terms, parents


def hash_paths(terms: list[Term], parents: list[int], host: str) -> list[int]:
    """Hash the host and the label path from the root for each term returned by `flatten`."""
    hashes = [hash_text(host)]
    for term, parent in zip(terms[1:], parents[1:]):
        hashes.append(hash_text(" ".join(term.label), hashes[parent]))
    return hashes


def hash_text(text: str, seed: int = 0) -> int:
    """Return a hash of the text that fits in a signed 64-bit column."""
    return xxh64_intdigest(text.encode(), seed) >> 1


def build_page_wrapper(page: Page) -> Term:
    """Build the wrapper for a single page. Its slots hold text hashes without page frequencies."""
    terms = [Term(label, nodes=[node]) for node, label in enumerate(page.labels)]
    for node in range(len(terms) - 1, -1, -1):
        term = terms[node]
        if page.texts[node]:
            term.common[hash_text(page.texts[node])] = None
        elif term.children:
            term.children = _collapse_repeats(term.children[::-1])
        if node:
            terms[page.parents[node]].children.append(term)
    return terms[0]


def generalise(wrapper: Term, other: Term) -> Term:
    """Merge ``other`` into ``wrapper`` in place to match both. Terms are reused, not copied."""
    pairs = [(wrapper, other)]
    for target, source in pairs:
        if source.children:
            pairs += _merge_children(target, source.children)
        target.repeated |= source.repeated
        target.uses += source.uses
        target.pages += source.pages
        target.own_chars += source.own_chars
        target.common_chars += source.common_chars
        target.common.update(source.common)
        target.nodes += source.nodes
    return wrapper


def match(wrapper: Term, other: Term) -> dict[Term, Term]:
    """Map each term of ``other`` to its match in ``wrapper``, if any, leaving both unchanged."""
    pairs = [(other, wrapper)]
    for source, target in pairs:
        if source.children:
            pairs += filter(
                all, zip(source.children, _align_children(target, source.children))
            )
    return dict(pairs)


def prune(wrapper: Term, terms_to_drop: Container[Term]) -> Term:
    """Drop the given terms in place. Pages containing them fall back to their own markup there."""
    for term in flatten(wrapper)[0]:
        pruned_groups = [
            [child for child in group if child not in terms_to_drop]
            for group in _group_children(term)
        ]
        term.children, term.index = [
            child for group in pruned_groups for child in group
        ], None
        for first, *rest in filter(None, pruned_groups):
            first.loops_to = None
            for member in rest:
                member.loops_to = first.place
    return wrapper


def format_wrapper(wrapper: Term) -> str:
    """Render a wrapper as text, e.g. ``<ul>(<li>#text</li>)+</ul>``. Template text is ``#const``."""
    rendered: dict[Term, str] = {}

    def apply_quantifier(child: Term, optional: bool) -> str:
        suffix = (("", "+"), ("?", "*"))[optional][child.repeated]
        return f"({rendered.pop(child)}){suffix}" if suffix else rendered.pop(child)

    for term in reversed(flatten(wrapper)[0]):
        content = "".join(
            (
                f"({''.join(apply_quantifier(child, True) for child in group)})+"
                if len(group) > 1
                else apply_quantifier(group[0], term.may_lack(group[0]))
            )
            for group in _group_children(term)
        )
        tag, name, role, _ = term.label
        element = f"<{' '.join(filter(None, (tag, name, role != tag and role)))}>{content}</{tag}>"
        rendered[term] = (
            "#const" if term.is_constant else tag if term.is_text else element
        )
    return rendered[wrapper]


def dumps(wrapper: Term) -> str:
    """Serialize a wrapper to JSON, omitting page-specific text hashes."""
    terms = [wrapper]
    rows = [_serialize_term(wrapper, -1, False, False)]
    for index, parent in enumerate(terms):
        terms += parent.children
        for group in _group_children(parent):
            rows += (
                _serialize_term(t, index, parent.may_lack(t), t is not group[0])
                for t in group
            )
    return json.dumps(rows, separators=(",", ":"))


def loads(serialized: str) -> Term:
    """Deserialize a wrapper from the JSON produced by `dumps`."""
    terms: list[Term] = []
    for (
        parent,
        label,
        optional,
        repeated,
        continues_group,
        *counts,
        common,
    ) in json.loads(serialized):
        term = Term(Label(*label), repeated=bool(repeated), found=1 - optional)
        term.pages, term.own_chars, term.common_chars = counts
        term.common = {
            text_hash: PageFrequency(*frequency) for text_hash, *frequency in common
        }
        if terms:
            siblings = terms[parent].children
            term.place, term.loops_to = (len(siblings),), (
                siblings[-1].place if continues_group else None
            )
            siblings.append(term)
        terms.append(term)
    return terms[0]


def _serialize_term(
    term: Term, parent: int, optional: bool, continues_group: bool
) -> tuple:
    common = sorted(
        (text_hash, *frequency)
        for text_hash, frequency in term.common.items()
        if frequency
    )
    flags = int(optional), int(term.repeated), int(continues_group)
    return (
        parent,
        term.label,
        *flags,
        term.pages,
        term.own_chars,
        term.common_chars,
        common,
    )


def _group_children(parent: Term) -> list[list[Term]]:
    """Return the children in order, with the members of each repeated group in one list."""
    groups: list[list[Term]] = []
    start = None
    for child in reversed(parent.children):
        if start is None or child.place < start:
            groups.append([])
            start = child.place
        groups[-1].append(child)
        start = min(start, child.loops_to or start)
    return [group[::-1] for group in reversed(groups)]


def _term_signature(term: Term) -> tuple:
    """Return the key for detecting repeated siblings: the label, plus child labels unless prose."""
    if term.label.tag in PROSE_TAGS:
        return (term.label,)
    return term.label, frozenset(child.label for child in term.children)


def _collapse_repeats(siblings: list[Term]) -> list[Term]:
    """Collapse repetitions among the siblings of one page into repeated terms and groups.

    A term is merged into the last one with the same signature, at any distance, if the sequence
    since that term is about to repeat, is continuous prose, or lies in the current repeated group.
    """
    if len(siblings) == 1:
        siblings[0].place = (0,)
        return siblings
    runs, signatures = [], []
    for signature, (first, *rest) in groupby(siblings, _term_signature):
        for repeat in rest:
            generalise(first, repeat).repeated = True
        runs.append(first)
        signatures.append(signature)

    collapsed = []
    seen = []
    last_index_by_signature = {}
    prose_start = group_start = 0
    for index, (term, signature) in enumerate(zip(runs, signatures)):
        head = last_index_by_signature.get(signature, -1)
        period = len(seen) - head
        if head >= min(prose_start, group_start) or (
            head >= 0
            and index + period <= len(signatures)
            and all(
                signatures[index + offset] == seen[head + offset]
                for offset in range(period)
            )
        ):
            generalise(collapsed[head], term)
            group_start = min(group_start, head)
            collapsed[-1].loops_to = (group_start,)
            continue
        group_start = last_index_by_signature[signature] = len(collapsed)
        term.place = (len(collapsed),)
        collapsed.append(term)
        seen.append(signature)
        if not (
            term.label.tag in PROSE_TAGS or term.is_text or term.label.role == NOISE
        ):
            prose_start = len(collapsed)
    return collapsed


def _merge_children(
    parent: Term, source_terms: list[Term]
) -> Iterator[tuple[Term, Term]]:
    """Insert unmatched ``source_terms`` under ``parent`` and yield (target, source) matches."""
    position_map: dict[Place, Place] = {}
    previous = ()
    insertion_rank = -len(parent.children)
    for index, (term, target) in enumerate(
        zip(source_terms, _align_children(parent, source_terms))
    ):
        position_map[term.place] = (
            target.place if target else (*previous, insertion_rank, index)
        )
        loops_to = position_map.get(term.loops_to)
        if target:
            previous = target.place
            target.found += term.found
            target.loops_to = min(
                filter(None, (target.loops_to, loops_to)), default=None
            )
            yield target, term
        else:
            term.place, term.loops_to = position_map[term.place], loops_to
            insort(parent.by_label().setdefault(term.label, []), term, key=_place)
            insort(parent.children, term, key=_place)


def _align_children(parent: Term, source_terms: list[Term]) -> list[Term | None]:
    """Match ``source_terms`` to the parent's children, preserving order and maximising similarity.

    This is the heaviest common subsequence, restricted to pairs with equal labels (Jacobson and Vo,
    1992). ``ends`` holds the end position of each chain that outscores all chains ending earlier.
    """
    target_terms = parent.children
    if len(target_terms) == len(source_terms) and all(
        a.label == b.label for a, b in zip(target_terms, source_terms)
    ):
        return target_terms.copy()
    ends, scores, chains = [()], [0.0], [None]
    for index, term in enumerate(source_terms):
        for candidate in reversed(parent.by_label().get(term.label, ())):
            insert_at = bisect_left(ends, candidate.place)
            score = scores[insert_at - 1] + _similarity(candidate, term)
            if (
                insert_at == len(ends)
                or ends[insert_at] != candidate.place
                or scores[insert_at] < score
            ):
                dominated = slice(insert_at, bisect_right(scores, score, insert_at))
                ends[dominated], scores[dominated] = [candidate.place], [score]
                chains[dominated] = [(index, candidate, chains[insert_at - 1])]

    matches = [None] * len(source_terms)
    chain = chains[-1]
    while chain:
        index, matches[index], chain = chain
    return matches


def _similarity(target: Term, source: Term) -> float:
    """Score two terms from 1 to 2 by their shared child labels and how well their texts match."""
    target_by_label, n_shared = target.by_label(), 0
    score = 1.0
    for label, (child, *_) in source.by_label().items():
        if label in target_by_label:
            target_child, n_shared = target_by_label[label][0], n_shared + 1
            has_same_text = any(
                text_hash in target_child.common for text_hash in child.common
            )
            score += (
                1
                if has_same_text
                else 0.5 if target_child.is_constant or child.is_constant else 0.75
            )
    return 1 + score / (len(target_by_label) + len(source.by_label()) - n_shared + 1)
