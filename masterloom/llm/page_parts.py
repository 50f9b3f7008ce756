"""Match a page to its host's wrapper to detect template text and compute structural features."""

import re
from collections import Counter
from dataclasses import dataclass, field

from masterloom.llm.html_tokens import (
    ARTICLE,
    HEADINGS,
    HINTS,
    LINK,
    MAIN,
    PROSE_TAGS,
    TABLE_PARTS,
    TEXT,
    Label,
    Page,
)
from masterloom.llm.wrappers import (
    PageFrequency,
    Term,
    flatten,
    hash_text,
    match,
    build_page_wrapper,
)

# Text belongs to the template if it appears on at least this fraction of pages with a slot for it.
CONSTANT_SHARE = 0.75

# A headline shared by all pages is treated as the site name if the ratio of variable text to
# constant prose reaches this value. Inside an article, where the headline is more likely the
# article's title, the ratio must be at least 1.
VARIETY_THRESHOLD = 0.25

# Multiplier that down-weights text inside a record.
RECORD_DISCOUNT = 0.1

# Tags that hold authored text, as opposed to generic containers.
CONTENT_TAGS = PROSE_TAGS | TABLE_PARTS
_BODY_TAGS = CONTENT_TAGS - HEADINGS
_RECORD_TAGS = ("article", "div", "li")

# Marks a part that is, or contains, an element whose name suggests boilerplate.
NAMED = "named"


@dataclass(eq=False, slots=True, repr=False)
class Part:
    """A page node. Its subtree covers the node indices in ``range(start, end)``.

    ``term`` is the matching term in the host's wrapper, falling back to the page's own wrapper.
    ``children`` lists only the children that contain text. ``weight``, ``blocks``, ``paragraphs``
    and ``marks`` describe non-template text only: its length on an average page of the host, the
    number of text blocks, the number of those in `CONTENT_TAGS`, and the enclosing tags and roles.
    ``plain_weight`` excludes elements whose names suggest boilerplate.
    """

    label: Label
    text: str
    start: int
    end: int
    parent: "Part | None" = None
    term: Term | None = None
    children: list["Part"] = field(default_factory=list)
    repeats: bool = False
    is_optional: bool = False
    in_article: bool = False
    in_side_box: bool = False
    is_template: bool = False
    weight: float = 0
    plain_weight: float = 0
    blocks: int = 0
    paragraphs: int = 0
    fields: int = 1
    marks: set[str] = field(default_factory=set)
    is_record: bool = False
    lists_records: bool = False

    @property
    def tag(self) -> str:
        return self.label.tag

    @property
    def is_link_box(self) -> bool:
        """Whether this is a list or container whose non-template text is all links, with no h1 or h2."""
        is_container = self.tag in ("div", "ol", "section", "ul")
        return (
            is_container
            and LINK in self.marks
            and self.marks.isdisjoint((TEXT, "h1", "h2"))
        )

    def announces(self, pattern: re.Pattern) -> bool:
        """Return whether this is a heading or text node that fully matches ``pattern``."""
        return bool(
            pattern.fullmatch((self.children[0] if self.tag in HEADINGS else self).text)
        )

    def has_child(self, *tags: str) -> bool:
        """Return whether a direct child with one of ``tags`` contains non-template text."""
        return any(child.blocks and child.tag in tags for child in self.children)


def read_parts(page: Page, wrapper: Term | None) -> list[Part]:
    """Return a page's parts in document order. Without a wrapper, no text counts as template."""
    parts = [
        Part(label, text, i, i + 1) for i, (label, _, text) in enumerate(zip(*page))
    ]
    page_wrapper = build_page_wrapper(page)
    matches = match(wrapper, page_wrapper) if wrapper else {}
    terms, parent_indices = flatten(page_wrapper)
    for term, parent_index in zip(terms, parent_indices):
        resolved_term = matches.get(term, term)
        parent = matches.get(terms[parent_index], terms[parent_index])
        for node in term.nodes:
            part = parts[node]
            part.term, part.repeats = (
                resolved_term,
                term.repeated or resolved_term.repeated,
            )
            part.is_optional = parent.may_lack(resolved_term)
    for part, parent_index in zip(parts[1:], page.parents[1:]):
        part.parent = parent = parts[parent_index]
        part.in_article = parent.in_article or parent.label.role == ARTICLE
        is_secondary = parent.label.role in HINTS or (
            parent.repeats and parent.tag in _RECORD_TAGS
        )
        part.in_side_box = parent.in_side_box or is_secondary

    _assign_text_weights([part for part in parts if part.text], wrapper)
    for part in reversed(parts):
        if part.children:
            part.children.reverse()
            _aggregate_children(part)
        if part.parent:
            part.parent.end = max(part.parent.end, part.end)
            if part.text or part.children:
                part.parent.children.append(part)
    return parts


def _assign_text_weights(blocks: list[Part], wrapper: Term | None) -> None:
    """Flag template blocks, and weight the remaining blocks by their slot's average text length."""
    frequencies = {
        b: b.term.common.get(hash_text(b.text)) for b in blocks if b.term.common_chars
    }
    n_captures = (
        _count_article_captures(blocks, frequencies, wrapper.pages)
        if frequencies
        else 0
    )
    for block, frequency in frequencies.items():
        is_shared = bool(frequency) and frequency.pages > n_captures + 1
        block.is_template = is_shared and _is_template_text(block, frequency)
        if block.is_template and block.term.is_constant and len(block.term.common) == 1:
            block.fields = 0

    content_blocks = [block for block in blocks if not block.is_template]
    slot_lengths = Counter()
    for block in content_blocks:
        slot_lengths[block.term] += len(block.text)
    for block in content_blocks:
        slot, parent_tag = block.term, block.parent.tag
        avg_length = slot.own_chars / slot.pages
        if not avg_length or slot.common_chars:
            # Captures of the same article add nothing to ``own_chars``, however long the text is.
            avg_length = max(avg_length, slot_lengths[slot])
        block.weight = (
            (1 if block.tag == LINK else avg_length)
            * len(block.text)
            / slot_lengths[slot]
        )
        block.plain_weight = 0 if block.label.role in HINTS else block.weight
        block.blocks, block.marks = 1, {block.tag}
        block.paragraphs = int(block.tag == TEXT and parent_tag in _BODY_TAGS)


def _count_article_captures(
    blocks: list[Part], frequencies: dict[Part, PageFrequency | None], host_pages: int
) -> int:
    """Count the captures of this page's article if there are several, e.g. with new comments.

    Captures are identified by a shared headline or, if there is none, by shared prose. Text that
    only these captures share is not template text.
    """
    headlines = [block for block in blocks if block.parent.tag in ("h1", "h2")]
    if not any(block.parent.tag == "h1" for block in headlines):
        headlines = [block for block in blocks if block.parent.tag in PROSE_TAGS]
    n_captures = min(
        (frequencies[b].pages if frequencies.get(b) else 0 for b in headlines),
        default=0,
    )
    return 0 if n_captures >= host_pages and _has_variety(blocks) else n_captures


def _has_variety(blocks: list[Part]) -> bool:
    """Return whether the host has different articles in these slots, not just different comments."""
    article_blocks = [block for block in blocks if block.in_article]
    slot_tags = {
        block.term: block.parent.tag
        for block in article_blocks or blocks
        if not block.in_side_box
    }
    constant_prose_chars = sum(
        slot.common_chars for slot, tag in slot_tags.items() if tag in PROSE_TAGS
    )
    min_ratio = (
        1
        if any(block.parent.tag == "h1" for block in article_blocks)
        else VARIETY_THRESHOLD
    )
    return sum(slot.own_chars for slot in slot_tags) >= min_ratio * constant_prose_chars


def _is_template_text(block: Part, frequency: PageFrequency) -> bool:
    """Return whether most pages have this text, or its slot rotates among a few common texts.

    A rare slot within prose may contain a widely quoted line by chance, so in prose the rotation
    rule applies only to frequent slots.
    """
    is_prose = block.in_article or block.parent.tag in PROSE_TAGS
    is_rotating = block.term.is_constant and (
        not is_prose or 2 * block.term.pages >= frequency.of
    )
    return is_rotating or frequency.pages >= CONSTANT_SHARE * frequency.of


def _aggregate_children(part: Part) -> None:
    """Compute an element's features from its children.

    A record is a repeated element with no major heading that is an article or has multiple fields.
    Fields are the slots present in every instance, excluding nested lists and constant text.
    """
    content_children = [child for child in part.children if child.blocks]
    required = (
        c for c in part.children if not c.is_optional and c.tag not in ("ul", "ol")
    )
    part.fields = max(
        sum({child.term: child.fields for child in required}.values()),
        bool(content_children),
    )
    if not content_children:
        return
    tag, _, role, _ = part.label
    part.marks = {tag, NAMED if role in HINTS else role}
    if role not in (ARTICLE, MAIN):
        part.marks -= {ARTICLE, MAIN}
    for child in content_children:
        part.weight += child.weight
        part.plain_weight += child.plain_weight
        part.blocks += child.blocks
        part.paragraphs += child.paragraphs
        part.marks |= child.marks
    part.is_record = (
        part.repeats
        and tag in _RECORD_TAGS
        and (tag == "article" or part.fields > 1)
        and part.marks.isdisjoint(("h1", "h2", "h3"))
    )
    body = [child for child in content_children if child.tag not in HEADINGS]
    part.lists_records = part.is_record or (
        bool(body) and all(c.lists_records for c in body)
    )

    if tag == "h1":
        part.weight = part.plain_weight = 1
    elif part.is_record:
        part.weight *= RECORD_DISCOUNT
        part.plain_weight *= RECORD_DISCOUNT
        part.marks.discard(ARTICLE)
    if role in HINTS:
        part.plain_weight = 0
