"""Parse HTML, even if malformed, into a well-nested stream of block elements and text nodes.

Inline markup is flattened into the surrounding text. Parsing time is linear in the page length,
regardless of nesting depth.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Element roles derived from markup: never content, unclassified, or the main content or article.
NOISE = "noise"
PLAIN = ""
MAIN = "main"
ARTICLE = "article"

# Boilerplate hints, in decreasing confidence: a whole class matches; a whole id or the last word of
# a name matches, as in "google-ad"; or only some other word matches, as in "side-effects".
FURNITURE, LIKELY, SUSPECT = HINTS = "furniture", "likely", "suspect"

# Tag names by category.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
TABLE_PARTS = frozenset("caption tbody td tfoot th thead tr".split())
BLOCK_TAGS = (PROSE_TAGS | TABLE_PARTS).union(
    "address article aside center details dialog div fieldset footer form header hgroup legend "
    "main menu nav section summary table".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
TAG_ROLES = {"article": ARTICLE, "main": MAIN, "form": FURNITURE, "header": FURNITURE}

# ARIA roles, and words in classes and ids, that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog complementary contentinfo dialog menu menubar navigation".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright discussion foot footer gdpr header login masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply search share sharing side sidebar signup social sponsor sponsored "
    "subscribe tags toolbar topbar widget".split()
)

# Stop words that only describe position or layout. For example, "ad-slot" is treated as "ad".
LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons card container content entry "
    "form inline inner item items left link links list main middle outer page panel post posts "
    "reader right section site slot stories text thread top unit user wrap wrapper".split()
)

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_ENDS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}

# Elements that cannot contain the main content. If it starts inside one, assume a missing end tag.
CONTROLS = ("button", "label", "select")
FORBIDDEN_ANCESTORS = {"article": CONTROLS, "main": (*CONTROLS, "menu", "nav")}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|noscript|noframes|noembed|iframe)(?=[\s/>]){_ATTRIBUTES}"
    r"""(?:(?<=[\s"']/)>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))"""
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTES = re.compile(
    r"class|id\s*=|role|hidden|style|itemprop", re.IGNORECASE
)
# The ``hidden`` value for content that is only collapsed until the user searches for it.
_COLLAPSED = "until-found"
_NOT_DISPLAYED = re.compile(r"(?<![\w-])display\s*+:\s*+none", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# The modifier in a name like "content-with-sidebar" does not identify the element itself.
_MODIFIER_SUFFIX = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_].*")
# A number after one of these words is an instance ID. Other numbers, as in "col-8", denote layout.
_NUMBERED_NAME = re.compile(
    r"(article|comment|entry|item|node|page|part|post|section|story)[-_]?[0-9]+"
)


class Label(NamedTuple):
    """The comparison key for matching two tokens.

    Consists of the tag, its full first class or id, its role, and the ``words`` that suggest
    boilerplate.
    """

    tag: str
    name: str = ""
    role: str = PLAIN
    words: str = ""

    @property
    def has_plain_name(self) -> bool:
        """Whether the first class or id is set and is not a boilerplate name, ignoring the rest."""
        return bool(self.name) and not _is_boilerplate_name(self.name)


# Pseudo-tags for text nodes. ``LINK`` marks text that consists mostly of links.
TEXT, LINK = "#text", "#link"


class Page(NamedTuple):
    """A page's block elements and text nodes in document order, starting with the root.

    Each node stores its parent's index. Elements have empty text, and noise nodes have no children.
    """

    labels: list[Label]
    parents: list[int]
    texts: list[str]


def parse_page(html: str | None) -> Page:
    """Parse HTML into nodes, decoding character references and collapsing whitespace."""
    parser = _PageParser()
    tokens = iter(_MARKUP.split(html or ""))
    parser.text(next(tokens))
    for _, slash, tag, attributes, text in zip(*[tokens] * 5):
        if slash:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end_block()
    return parser.page


def split_identifier(name: str) -> list[str]:
    """The lower-case words of a name like ``cookieNotice`` or ``side-effects``."""
    return [word.lower() for word in _NAME_PARTS.findall(name)]


class _PageParser:
    """Builds a page's node list from tag and text events.

    Each open tag is paired with its node index, or None if its content is skipped. An inline
    element's class or id never causes text to be skipped. Its boilerplate hint is only inherited by
    blocks that it fully contains.
    """

    def __init__(self):
        self.page = Page([Label("html")], [-1], [""])
        self.open: list[tuple[str, int | None]] = [("", 0)]
        self.open_tags = Counter()
        self.run: list[str] = []
        self.target = self.linked = 0
        self.in_link = False
        self.run_hints: set[Label | None] = set()
        # By depth: the open inline element with a boilerplate hint, and its tag's nesting count.
        self.inline: dict[int, Label] = {}
        self.nesting = Counter()

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr"):
                self.end_block()
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            if tag in FORBIDDEN_ANCESTORS and not self.open_tags["template"]:
                while any(map(self.open_tags.get, FORBIDDEN_ANCESTORS[tag])):
                    self._pop()
            while self.open[-1][0] == "p" or self.open[-1][0] in IMPLIED_ENDS.get(
                tag, ()
            ):
                self._pop()
        elif attributes.endswith("/") and tag != "a":
            return

        parent_tag, element = self.open[-1]
        if element is not None:
            is_attribution = tag == "footer" and parent_tag in ("blockquote", "figure")
            label = _build_label("figcaption" if is_attribution else tag, attributes)
            if tag in BLOCK_TAGS:
                element = self._add(label, self.inline.get(len(self.open)), element, "")
            elif label.role != NOISE:
                self.in_link |= tag == "a" and not _is_anchor(attributes)
                self._start_inline(label)
                return
            if label.role == NOISE:
                element = None
        self.open.append((tag, element))
        self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS or tag == "br":
            self.end_block()
        if tag == "a" or tag in BLOCK_TAGS:
            self.in_link = False
        if self.open_tags.get(tag):
            while self._pop() != tag:
                pass
        elif (depth := len(self.open)) in self.inline and self.inline[depth].tag == tag:
            self.nesting[depth] -= 1
            if not self.nesting[depth]:
                del self.inline[depth]

    def text(self, raw: str) -> None:
        element = self.open[-1][1]
        if element is not None:
            self.target = element
            self.run.append(
                unescape(_OVERLONG_NUMBER.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if visible_chars := len(self.run[-1].strip()):
                self.linked += visible_chars if self.in_link else 0
                self.run_hints.add(self.inline.get(len(self.open)))

    def end_block(self) -> None:
        if not self.run:
            return
        if text := " ".join("".join(self.run).split()):
            label = Label(LINK if self.linked > 0.6 * len(text) else TEXT)
            inline_hint = self.run_hints.pop() if len(self.run_hints) == 1 else None
            self._add(label, inline_hint, self.target, text)
        self.run, self.linked, self.run_hints = [], 0, set()

    def _start_inline(self, label: Label) -> None:
        if (depth := len(self.open)) in self.inline:
            self.nesting[depth] += self.inline[depth].tag == label.tag
        elif label.role in HINTS:
            self.inline[depth], self.nesting[depth] = label, 1

    def _add(
        self, label: Label, inline_hint: Label | None, parent: int, text: str
    ) -> int:
        if inline_hint and label.role == PLAIN:
            label = label._replace(role=inline_hint.role, words=inline_hint.words)
        self.page.labels.append(label)
        self.page.parents.append(parent)
        self.page.texts.append(text)
        return len(self.page.texts) - 1

    def _pop(self) -> str:
        self.inline.pop(len(self.open), None)
        tag, _ = self.open.pop()
        self.open_tags[tag] -= 1
        return tag


def _build_label(tag: str, attributes: str) -> Label:
    role = NOISE if tag in BOILERPLATE_TAGS else TAG_ROLES.get(tag, PLAIN)
    # A custom element's tag, like "cookie-banner", is site-defined, so treat it as a class name.
    custom_tag = tag if "-" in tag else ""
    if not (custom_tag or (attributes and _RELEVANT_ATTRIBUTES.search(attributes))):
        return Label(tag, "", role)

    values = _parse_attributes(attributes)
    # A heading's id is generated from its text, so it does not indicate the element's role.
    ids = [] if tag in HEADINGS else _normalize_names(values.get("id", ""))
    classes = _normalize_names(values.get("class", "")) + _normalize_names(custom_tag)
    aria_role = values.get("role", "").strip().lower()
    words = BOILERPLATE_WORDS.intersection(
        split_identifier(" ".join([*classes, *ids, aria_role]))
    )
    if aria_role in (MAIN, ARTICLE) and role != NOISE:
        role = aria_role
    if (
        values.get("hidden", _COLLAPSED).lower() != _COLLAPSED
        or aria_role in BOILERPLATE_ROLES
        or _NOT_DISPLAYED.search(values.get("style", ""))
    ):
        role = NOISE
    elif words and role in (PLAIN, ARTICLE):
        if any(map(_is_boilerplate_name, [*classes, aria_role])):
            role = FURNITURE
        elif any(
            words.intersection(_get_significant_words(name)[-1:])
            for name in (*classes, *ids)
        ):
            role = LIKELY
        elif role == PLAIN:
            role = SUSPECT
    name = (
        _NUMBERED_NAME.sub(r"\1", classes[0])
        if classes
        else "-".join(split_identifier(" ".join(ids)))
    )
    return Label(tag, name, role, " ".join(sorted(words)) if role in HINTS else "")


def _parse_attributes(attributes: str) -> dict[str, str]:
    """Map each full attribute name to its first value. ``:hidden`` is distinct from ``hidden``."""
    return {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attributes)[::-1]
    }


def _is_anchor(attributes: str) -> bool:
    """Return whether an ``a`` is only a link target: it has an id or name but no ``href``."""
    return "href" not in attributes.lower() and bool(
        _parse_attributes(attributes).keys() & {"id", "name"}
    )


def _normalize_names(attribute_value: str) -> list[str]:
    return [
        base_name
        for name in attribute_value.split()
        if (base_name := _MODIFIER_SUFFIX.sub("", name))
    ]


def _get_significant_words(name: str) -> list[str]:
    return [
        word
        for word in split_identifier(name)
        if len(word) > 1 and word not in LAYOUT_WORDS
    ]


def _is_boilerplate_name(name: str) -> bool:
    return bool(
        significant_words := _get_significant_words(name)
    ) and BOILERPLATE_WORDS.issuperset(significant_words)
