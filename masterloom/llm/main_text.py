"""Main content extraction: select the wrapper slots that contain a page's article.

The article region is where a host's pages have most of their non-template, non-link text. Within
it, text shared across pages is removed and page-specific text is kept. A boilerplate name hint is
never enough to remove page-specific text there: the element must also be structured like
boilerplate, or appear where the article has plausibly ended.
"""

import re

from masterloom.llm.html_tokens import (
    ARTICLE,
    FURNITURE,
    HEADINGS,
    HINTS,
    LIKELY,
    LINK,
    MAIN,
    PROSE_TAGS,
    SUSPECT,
    TABLE_PARTS,
    TEXT,
    Page,
    split_identifier,
)
from masterloom.llm.page_parts import (
    NAMED,
    RECORD_DISCOUNT,
    CONTENT_TAGS,
    Part,
    read_parts,
)
from masterloom.llm.wrappers import Term

# Minimum number of distinct pages a text must appear on to count as template text.
MIN_SUPPORT = 3

# Fraction of the candidates' total score a child must exceed for the search to descend into it.
DOMINANT_SHARE = 0.6

# Score multipliers: bonuses for content marks and penalties for boilerplate name hints.
MARK_BONUS = {ARTICLE: 10, MAIN: 4, "h1": 3}
NAME_DISCOUNT = {FURNITURE: 0.05, LIKELY: 0.05, SUSPECT: 0.2}

# Words in a container's name that indicate user comments.
COMMENT_WORDS = frozenset(("comment", "comments", "replies", "reply"))

# Maximum number of words in a comment's author line.
SIGNATURE_WORDS = 4

# Captions indicating that a container, or the content that follows, is not part of the article.
_APPENDIX = r"(\d+ )?((reader )?comments|related (articles|posts|stories))"
APPENDIX_CAPTION = re.compile(rf"{_APPENDIX}[\W\d]*", re.IGNORECASE)
CAPTION = re.compile(rf"({_APPENDIX}|advertisement|sponsored)[\W\d]*", re.IGNORECASE)

_CONTAINER_TAGS = ("div", "section")
_LIST_TAGS = ("dl", "ol", "table", "ul")


def extract_article_text(page: Page, wrapper: Term | None = None) -> str:
    """Return the article text, one block per line. Without a host wrapper, use only the markup."""
    extractor = _ContentExtractor(read_parts(page, wrapper))
    return "\n".join(block.text for block in extractor.article())


class _ContentExtractor:
    """Extracts one page's article in a series of forward and backward passes over its parts."""

    def __init__(self, parts: list[Part]):
        self.parts = [part for part in parts if part.text or part.children]
        self.root = parts[0]
        self.named = {
            part
            for part in self.parts
            if part.label.role in HINTS and not self._is_frame(part)
        }
        self.weights: dict[Part, float] = {}
        self.marks: dict[Part, set[str]] = {}

    def article(self) -> list[Part]:
        if not self.root.blocks:
            return []
        self._attract()
        region = self._find_region()
        descendants = [
            part for part in self.parts if region.start < part.start < region.end
        ]
        boilerplate = self._furniture(region, descendants)
        blocks = _drop_orphan_headings(
            region,
            descendants,
            _select_content_blocks(region, descendants, boilerplate),
        )
        if blocks and not any(block.parent.tag == "h1" for block in blocks):
            return [*self._headline_before(blocks[0], region), *blocks]
        return blocks

    def _is_frame(self, part: Part) -> bool:
        """Return whether an element wraps the article despite having a boilerplate name hint."""
        if MAIN in part.marks or part.marks >= {ARTICLE, "h1"}:
            return True
        has_title = "h1" in part.marks and part.blocks > 1 and part.tag != "header"
        has_marked_child = any(
            not child.marks.isdisjoint((ARTICLE, NAMED)) for child in part.children
        )
        is_layout = part.label.has_plain_name and has_marked_child
        if not (has_title or is_layout or (part.tag == "form" and part.paragraphs > 1)):
            return False
        weight = (
            part.weight
            if has_title
            else sum(child.plain_weight for child in part.children)
        )
        return weight > DOMINANT_SHARE * (weight + self.root.plain_weight)

    def _is_furniture(self, part: Part, is_inside: bool, is_closing: bool) -> bool:
        """Return whether a part is boilerplate.

        ``is_inside`` means that markup, or prose on both sides, places the part in the article.
        """
        tag, _, role, words = part.label
        if tag in _CONTAINER_TAGS and part.children[0].announces(CAPTION):
            return part.marks.isdisjoint((MAIN, "h1"))
        if part not in self.named:
            return False
        has_comment_hint = role != SUSPECT and not COMMENT_WORDS.isdisjoint(
            words.split()
        )
        if _is_structural_content(part, is_inside):
            return has_comment_hint and tag == "tr" and part.repeats
        if (
            tag in ("form", "header")
            or TEXT not in part.marks
            or (has_comment_hint and is_closing)
        ):
            return True
        is_unstructured = (
            not part.paragraphs and not _get_leading_heading(part) and tag != "section"
        )
        if role == SUSPECT:
            return is_unstructured and not is_inside and self.root.paragraphs > 0
        return (
            is_unstructured
            or part.lists_records
            or not _is_article_prose(part, is_inside)
        )

    def _attract(self) -> None:
        """Compute each part's weight and content marks bottom-up, excluding boilerplate."""
        for part in reversed(self.parts):
            weight = part.weight
            marks = {part.label.role, "h1" if part.tag == "h1" else ""}
            if part.children and part.tag != "h1":
                weight = sum(self.weights[child] for child in part.children)
                marks.update(*(self.marks[child] for child in part.children))
            if not part.blocks:
                marks = set()
            elif self._is_furniture(part, part.in_article, is_closing=True):
                marks &= {"h1"} if part.in_article else set()
                weight = len(marks)
            elif part.is_record:
                weight = weight * RECORD_DISCOUNT
                marks = marks - {ARTICLE}
            elif part in self.named and not part.in_article:
                weight *= NAME_DISCOUNT[part.label.role]
            self.weights[part], self.marks[part] = weight, marks & MARK_BONUS.keys()

    def _pull(self, part: Part) -> float:
        score = self.weights[part]
        for mark in self.marks[part]:
            score *= MARK_BONUS[mark]
        return score

    def _find_region(self) -> Part:
        """Descend while one child dominates the score or is the only one with a titled article."""
        part = self.root
        while part.label.role != ARTICLE:
            titled = [
                child for child in part.children if self.marks[child] >= {ARTICLE, "h1"}
            ]
            candidates = titled or part.children
            best = max(candidates, key=self._pull)
            if self._pull(best) <= DOMINANT_SHARE * sum(map(self._pull, candidates)):
                break
            if ARTICLE not in self.marks[best] and self._is_only_a_piece(best):
                break
            part = best
        return part

    def _is_only_a_piece(self, part: Part) -> bool:
        """Return whether a part is only a fragment of the article, regardless of its weight."""
        parent = part.parent
        has_paragraphs = part.has_child("p")
        if part.text or part.tag in PROSE_TAGS:
            return True
        if has_paragraphs and any(
            self._continues(sibling, part) for sibling in parent.children
        ):
            return True
        if self.marks[part]:
            return False
        has_sibling_prose = parent.has_child("p")
        has_title = parent.has_child("h1") and (
            parent is not self.root or has_sibling_prose
        )
        is_unclosed = (
            has_sibling_prose and has_paragraphs and part.label == parent.label
        )
        return part.repeats or has_title or is_unclosed

    def _continues(self, sibling: Part, part: Part) -> bool:
        """Return whether two siblings are fragments of the same text, e.g. split by an ad."""
        has_same_name = sibling.label == part.label and sibling.label.name
        is_similar = has_same_name or sibling.tag == part.tag == "section"
        return bool(
            sibling is not part
            and is_similar
            and self.weights[sibling]
            and sibling.has_child("p")
        )

    def _furniture(self, region: Part, descendants: list[Part]) -> set[Part]:
        """Return the roots of the boilerplate subtrees to remove from the region."""
        non_prose, prose = set(), []
        for part in descendants:
            is_plain = self.weights[part] and not (part in self.named or part.is_record)
            if part.parent in non_prose or not is_plain:
                non_prose.add(part)
            elif part.tag == TEXT and (
                part.parent.tag == "h1" or part.parent.tag not in HEADINGS
            ):
                prose.append(part)
        first, last = (
            (prose[0].start, prose[-1].start) if prose else (region.end, region.start)
        )
        body = prose[0].parent if prose else region
        while body is not region and (body.end <= last or body.tag in PROSE_TAGS):
            body = body.parent

        boilerplate, pruned = set(), set()
        for parent in (region, *descendants):
            if parent in boilerplate or parent.parent in pruned:
                pruned.add(parent)
                continue
            boilerplate.update(_find_appendix(parent, after=first))
            for previous, part in zip([None, *parent.children], parent.children):
                is_closing = part.start > last
                is_inside = part.in_article or first < part.start < last
                is_after_body = not part.in_article and part.start >= body.end
                is_trailing_list = part.lists_records and is_closing and bool(prose)
                follows_boilerplate = (
                    is_trailing_list
                    and previous
                    and (
                        previous.announces(CAPTION)
                        or (previous in boilerplate and previous.term is part.term)
                    )
                )
                if (
                    part.is_link_box
                    or self._is_furniture(part, is_inside, is_closing)
                    or (
                        is_trailing_list
                        and (is_after_body or follows_boilerplate or _is_comment(part))
                    )
                ):
                    boilerplate.add(part)
        return boilerplate

    def _headline_before(self, block: Part, region: Part) -> list[Part]:
        """Return the text of the last h1 before a block, falling back to an h2 before the region.

        An h1 inside boilerplate is only used if it is known to vary across pages.
        """
        siblings = region.parent.children if region.parent else ()
        preceding_h2s = [
            p for p in siblings if p.tag == "h2" and p.blocks and p.start < region.start
        ]
        headline = (
            preceding_h2s[-1].children
            if preceding_h2s and block.parent.tag not in HEADINGS
            else []
        )
        in_boilerplate = set()
        for part in self.parts:
            if part.start >= block.start:
                break
            if part.parent in in_boilerplate or not self.weights[part]:
                in_boilerplate.add(part)
            if part.tag == "h1" and part.blocks:
                is_page_specific = (
                    part.term.pages >= MIN_SUPPORT and not self.marks[self.root]
                )
                headline = (
                    part.children
                    if is_page_specific or part not in in_boilerplate
                    else headline
                )
        return [part for part in headline if part.text]


def _get_leading_heading(part: Part) -> Part | None:
    return next((child for child in part.children[:1] if child.tag in HEADINGS), None)


def _is_structural_content(part: Part, is_inside: bool) -> bool:
    """Return whether a part is table, heading, code or inline content, whose name is styling."""
    if not part.text:
        return part.tag in TABLE_PARTS or part.tag in HEADINGS or part.tag == "pre"
    return part.parent.tag in CONTENT_TAGS or (
        is_inside and len(part.parent.children) == 1
    )


def _is_article_prose(part: Part, is_inside: bool) -> bool:
    """Return whether an element with page-specific paragraphs is content despite its name hint.

    Inside the article it is, unless its class marks it as a separate box and it has a single
    paragraph or a template caption. At the article's edges, it must look like a full section.
    """
    tag, _, role, words = part.label
    heading = _get_leading_heading(part)
    has_h2 = bool(heading) and heading.tag == "h2"
    heading_varies = bool(heading and heading.blocks)
    name_matches_heading = bool(heading) and set(words.split()) <= set(
        split_identifier(heading.children[0].text)
    )
    if not is_inside:
        is_section = role == LIKELY and (
            tag == "section" or (has_h2 and heading_varies)
        )
        return (has_h2 and name_matches_heading) or (
            is_section and part.parent.has_child("h1", "p")
        )
    if role != FURNITURE or tag not in _CONTAINER_TAGS:
        return True
    return (
        has_h2 or heading_varies or name_matches_heading if heading else part.blocks > 1
    )


def _find_appendix(parent: Part, after: int) -> list[Part]:
    """Return the children forming a trailing comments or related-articles section.

    The section's heading must not be followed by another of the same or a higher level.
    """
    highest_heading = "h7"
    for i in range(len(parent.children) - 1, -1, -1):
        part = parent.children[i]
        if part.tag in HEADINGS and part.tag < highest_heading and part.start > after:
            if part.announces(APPENDIX_CAPTION):
                return parent.children[i:]
            highest_heading = part.tag
    return []


def _is_comment(part: Part) -> bool:
    """Return whether a trailing record is a nested article, or is optional with an author line."""
    if not part.is_record or part.tag == "article":
        return part.is_record
    container = part.parent
    if not (part.is_optional or container.is_optional) or container.tag == "ol":
        return False
    for edge in (0, -1):
        block = part
        while block.children:
            block = block.children[edge]
        is_title_or_sentence = (
            block.parent.tag in ("h4", "dt", "summary") or block.text[-1] in ".!?"
        )
        if (
            not (is_title_or_sentence or block.is_template)
            and len(block.text.split()) <= SIGNATURE_WORDS
        ):
            return True
    return False


def _select_content_blocks(
    region: Part, descendants: list[Part], boilerplate: set[Part]
) -> set[Part]:
    """Return the region's content blocks. Orphan subheadings are removed in a later pass.

    Links and template text are kept as labels in a list, table or record with page-specific text.
    Code blocks and tables within an article are never treated as template text. Only headings and
    sentences are kept from an article's header.
    """
    is_main_region = region.label.role == MAIN
    selected = set()
    excluded = set()
    in_header = set()
    preserved = set()
    for part in descendants:
        parent = part.parent
        is_heading = part.tag in HEADINGS
        if part in boilerplate or parent in excluded:
            is_header = part.tag == "header" or "header" in part.label.words.split()
            is_sentence = part.tag == "p" and part.children[-1].text.endswith(
                (".", "!", "?")
            )
            is_intro = is_heading or (is_sentence and part not in boilerplate)
            is_title = part.tag == "h1" or (is_intro and parent in in_header)
            if parent in in_header or (is_header and parent not in excluded):
                in_header.add(part)
            if not (is_title and (part.in_article or is_main_region)):
                excluded.add(part)
        elif not part.text:
            is_data = (
                part.tag in _LIST_TAGS or part.is_record
            ) and "h1" not in part.marks
            is_verbatim = part.tag == "pre" or (part.tag == "table" and part.in_article)
            if parent in preserved or is_verbatim or (is_data and TEXT in part.marks):
                preserved.add(part)
        elif parent in preserved or parent.tag in HEADINGS:
            if not (part.is_template and parent.tag == "h1" and not part.in_article):
                selected.add(part)
        elif part.is_template:
            if parent.tag == "summary" and parent.parent.blocks:
                selected.add(part)
        elif part.tag != LINK or parent.tag in PROSE_TAGS - {"li"}:
            selected.add(part)
    return selected


def _drop_orphan_headings(
    region: Part, descendants: list[Part], selected: set[Part]
) -> list[Part]:
    """Return the selected blocks in order, dropping subheadings whose content was removed.

    A template heading is kept only if it has content. A page-specific heading without content is
    dropped only if it introduces a removed list or is a boilerplate caption.
    """
    scope_ends, successors = {region: region.end}, {}
    for parent in (region, *descendants):
        for part, following in zip(parent.children, [*parent.children[1:], None]):
            is_only_child = len(parent.children) == 1
            scope_ends[part] = scope_ends[parent] if is_only_child else parent.end
            successors[part] = successors.get(parent) if is_only_child else following

    next_content = region.end
    next_heading = dict.fromkeys(HEADINGS, region.end)
    for part in reversed(descendants):
        if part in selected and part.parent.tag not in HEADINGS:
            next_content = part.start
        elif (
            part.tag in HEADINGS
            and part.tag != "h1"
            and not selected.isdisjoint(part.children)
        ):
            following = successors[part]
            has_content = next_content < min(scope_ends[part], next_heading[part.tag])
            is_next_removed = bool(following) and next_content >= following.end
            precedes_list = is_next_removed and (
                following.is_link_box or following.lists_records
            )
            precedes_notice = (
                is_next_removed
                and not following.blocks
                and following.tag not in HEADINGS
            )
            if part.blocks:
                is_orphan = not has_content and (
                    precedes_list or part.announces(CAPTION)
                )
            else:
                is_orphan = not has_content or precedes_list or precedes_notice
            if is_orphan:
                selected.difference_update(part.children)
            else:
                next_heading.update(
                    (tag, part.start) for tag in HEADINGS if tag >= part.tag
                )
    return [part for part in descendants if part in selected]
