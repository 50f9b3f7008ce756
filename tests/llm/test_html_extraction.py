"""Test wrapper induction and article extraction on sites with and without semantic markup.

All pages and reader comments are synthetic.
"""

import random
import re
import sys
from functools import reduce
from html import escape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from masterloom.llm import wrappers
from masterloom.llm.html_tokens import parse_page
from masterloom.llm.main_text import extract_article_text
from masterloom.llm.wrappers import format_wrapper, generalise, build_page_wrapper

# Maps each host to (page layout, reader comment template).
SITE_TEMPLATES = {
    "semantic.example": (
        "<header><h1>The Gazette</h1><nav>{links}</nav></header><main><article><header>{title}"
        "<p>By the desk</p></header>{body}<aside>{other}</aside></article>"
        "<section>{comments}</section></main><form>{other}</form><footer>{other}</footer>",
        "<article><b>{name}</b><p>{other}</article>",
    ),
    "classes.example": (
        '<div class="cookieNotice">{other}</div><div class="page has-sidebar"><div id="post-7">'
        '{title}</div><div class="entry">{body}<div class="ad-slot">{other}</div></div>'
        '<div id="sidebar">{other}</div><ol class="comment-list">{comments}</ol></div>',
        "<li>{name}: {other}",
    ),
    "opaque.example": (
        '<div class="k">We use cookies, and by staying you agree.</div><div class="q">{links}</div>'
        '<div class="w"><div class="z">{title}{body}<div class="v">Tell your friends!</div></div>'
        '<div class="u">{comments}</div></div><div class="j">{other}</div>',
        '<div class="c"><div class="n">{name}</div><p>{other} {other}</p></div>',
    ),
    "bare.example": (
        "<div>{links}</div><div>Welcome to the site, where all the news is.</div>"
        "<div>{title}{body}</div><div>{comments}</div><div>All rights reserved by the owner.</div>",
        "<div><h5>{name}</h5><p>{other}</p></div>",
    ),
    "tables.example": (
        "<form><table><tr><td>{links}<td>{title}{body}<td>{other}<tr><td>Imprint</table></form>",
        "",
    ),
}


def make_site_page(host, seed):
    """Return a generated page's HTML and its expected article text."""
    rng = random.Random(seed)

    def make_text(n_words):
        return " ".join(
            rng.choices(["alpha", "bêta", "x<y", "R&D", "gamma", "delta"], k=n_words)
        )

    layout, comment = SITE_TEMPLATES[host]
    title = make_text(6)
    blocks = [make_text(rng.randint(15, 60)) for _ in range(rng.randint(1, 7))]
    tags = ["p", *rng.choices(["p", "p", "p", "h2", "blockquote"], k=6)]
    comments = (
        comment.format(name=n, other=escape(make_text(40)))
        for n in range(rng.randrange(9))
    )
    html = layout.format(
        title=f"<h1>{escape(title)}</h1>",
        body="".join(
            f"<{tag}>\n {escape(text)}</{tag}>" for tag, text in zip(tags, blocks)
        ),
        links="".join(f'<a href="/{n}">Section {rng.random()}</a> ' for n in range(8)),
        comments="".join(comments),
        other=escape(make_text(8)),
    )
    return html, "\n".join([title, *blocks])


def induce_wrapper(*pages):
    return reduce(generalise, (build_page_wrapper(parse_page(html)) for html in pages))


# Layouts with misleading markup, each paired with a reader comment template.
MISLEADING_LAYOUTS = {
    "frame named for its sidebar": (
        '<div class="layout sidebar-right"><div class="text"><h2>{title}</h2>{body}</div>'
        '<div class="sidebar">{other}</div></div>',
        "",
    ),
    "frame around an article": (
        '<div class="page nav-open"><article><h2>{title}</h2>{body}</article></div>',
        "",
    ),
    "comments with a second name": (
        '<div class="text"><h2>{title}</h2>{body}</div><div class="row comments">{comments}</div>',
        '<article class="comment">{other}</article>',
    ),
    "columns that differ in a number": (
        '<div class="col-8"><h1>{title}</h1>{body}</div><div class="col-4"><p>{other}</div>',
        "",
    ),
    "headline in a header": (
        "<header><h1>The Gazette</h1></header><div><header><h1>{title}</h1></header>{body}</div>",
        "",
    ),
    "notice among the paragraphs": (
        "<h1>{title}</h1>{body}<p>All rights reserved.</p>",
        "",
    ),
    "long closing notice": (
        "<h1>{title}</h1>{body}<p>" + "No liability. " * 40 + "</p>",
        "",
    ),
    "long opening notice": (
        "<h1>{title}</h1><p>" + "No liability. " * 40 + "</p>{body}",
        "",
    ),
    "captioned comments": (
        "<article><h1>{title}</h1>{body}<section><h3>Comments</h3>{comments}</section></article>",
        "<p>{other}</p>",
    ),
    "nested articles": (
        "<article><h1>{title}</h1>{body}<section><h3>Leserpost</h3>{comments}</section></article>",
        "<article><p>{other}</p></article>",
    ),
    "boxes of links": (
        "<article><h1>{title}</h1><div><p><a>{other}</a></p></div>{body}"
        "<h3>Read on</h3><ul><li><a>{other}</a></ul></article>",
        "",
    ),
    "notice inside the article": (
        "<article><h1>{title}</h1>{body}<p>Subscribe to our newsletter today.</p></article>",
        "",
    ),
    "notice with a heading": (
        "<article><h1>{title}</h1><h3>Newsletter</h3><p>Subscribe today.</p>{body}</article>",
        "",
    ),
    "two notices longer than the paragraphs": (
        "<h1>{title}</h1><p>"
        + "No liability. " * 90
        + "</p>{body}<p>"
        + "No advice. " * 90,
        "",
    ),
    "adverts inside the article": (
        '<article><h1>{title}</h1><div class="google-ad">{other}</div>{body}'
        '<div class="ad-box"><p>{other}</p></div><span class="promo">{other}</span></article>',
        "",
    ),
    "comment container inside the article": (
        '<article><h1>{title}</h1>{body}<section id="comments">{comments}</section></article>',
        "<p>{other}</p>",
    ),
    "signed records inside the article": (
        "<article><h1>{title}</h1>{body}<div>{comments}</div></article>",
        '<div class="c"><div class="n">{name}</div><p>{other}</p></div>',
    ),
    "records after a caption": (
        "<article><h1>{title}</h1>{body}<h3>Comments</h3>{comments}</article>",
        "<div><h4>{name}</h4><p>{other}</p></div>",
    ),
    "paragraphs after a caption": (
        "<article><h1>{title}</h1>{body}<h2>Comments (2)</h2>{comments}</article>",
        "<h5>{name}</h5><p>{other}</p>",
    ),
    "sidebar inside the article": (
        '<article><h1>{title}</h1>{body}<div class="sidebar"><h3>Trending</h3><p>{other}</p></div>',
        "",
    ),
    "minor headline beside the body": (
        '<div class="post"><h2>{title}</h2><div class="text">{body}</div></div><div>{other}</div>',
        "",
    ),
    "custom elements": (
        "<site-header>{other}</site-header><app-post><h1>{title}</h1><amp-ad>{other}</amp-ad>{body}"
        "</app-post><cookie-banner><p>{other}</p></cookie-banner>",
        "",
    ),
    "menu that is never closed": (
        '<nav><a href="/">{other}</a><main><h1>{title}</h1>{body}</main><footer>{other}',
        "",
    ),
    "attributes that scripts fill in": (
        '<div v-bind:class="sidebar"><h2>{title}</h2><div :hidden="no" [hidden]="no">{body}</div>'
        "</div><div>{other}</div>",
        "",
    ),
    "names that differ only at their ends": (
        f'<div class="{"x" * 60}a"><h1>{{title}}</h1>{{body}}</div>'
        f'<div class="{"x" * 60}b"><p>{{other}}</p></div>',
        "",
    ),
    **{
        f"{depth} unclosed elements": (
            "<div>" * depth
            + '<div class="cookie-notice">{other}</div><article><h1>{title}</h1>'
            '{body}</article><div class="sidebar"><p>{other}</div><div>{comments}</div>',
            '<div class="comment"><p>{other}</p></div>',
        )
        for depth in (5, 5000)
    },
}

# Article endings that resemble boilerplate, each paired with its expected text blocks.
ENDINGS = {
    **{
        f"section {name}": (
            f'<section id="{name}"><h2>More</h2><p>On {name} of {{n}}.</p></section>',
            f"More\nOn {name} of {{n}}.",
        )
        for name in ("side-effects", "related-work", "discussion")
    },
    "box named after its heading": (
        '<div class="discussion"><h2>Discussion</h2><p>Of {n}.</p></div>',
        "Discussion\nOf {n}.",
    ),
    "steps": (
        "<h2>Steps</h2><ol><li><h4>First</h4><p>Do {n}.</p><li><h4>Then {n}</h4><p>Undo {n}.</ol>",
        "Steps\nFirst\nDo {n}.\nThen {n}\nUndo {n}.",
    ),
    "questions and answers": (
        '<div class="qa"><div class="q">Why {n}?</div><div class="a">So {n}.</div></div>'
        '<div class="qa"><div class="q">How?</div><div class="a">Thus {n}.</div></div>',
        "Why {n}?\nSo {n}.\nHow?\nThus {n}.",
    ),
    "named link": (
        '<p>Use <a class="search-term">X{n}</a> here.</p>',
        "Use X{n} here.",
    ),
    "anchor": ('<div><a name="end">The end of {n}.</a></div>', "The end of {n}."),
    "comment in code": (
        '<pre>x = 1 <span class="hljs-comment"># one</span></pre>'
        '<pre><span class="comment"># {n}</span></pre>',
        "x = 1 # one\n# {n}",
    ),
    "header row": (
        '<table><tr class="header"><th>Drug<th>Dose<tr><td>D{n}<td>5 mg</table>',
        "Drug\nDose\nD{n}\n5 mg",
    ),
    "quotation": (
        "<blockquote>Be {n}.<footer>Poet {n}</footer></blockquote>",
        "Be {n}.\nPoet {n}",
    ),
}


def make_article(n):
    """Return an article's title, body HTML and full plain text."""
    blocks = [f"Paragraph {k} of story {n}{' goes on' * 20}" for k in range(1 + n % 4)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    return f"Story {n}", body, "\n".join([f"Story {n}", *blocks])


def make_misleading_page(layout, comment, n):
    (title, body, text), filler = make_article(n), f"Beside the point {n}."
    comments = comment.format(name=f"Reader {n}", other=filler * 20) * (n % 3)
    return layout.format(title=title, body=body, other=filler, comments=comments), text


def make_page_with_ending(tag, markup, blocks, n):
    title, body, text = make_article(n)
    html = f"<div>Welcome</div><{tag}><h1>{title}</h1>{body}{markup}</{tag}><div>Seen {{n}}</div>"
    return html.format(n=n), f"{text}\n{blocks.format(n=n)}".strip()


def make_recrawled_page(tag, n, crawl_id):
    title, body, text = make_article(n)
    comments = (
        f"<li><h5>Reader {k}</h5><p>{f'Seen {crawl_id}. ' * 30}</p>" for k in range(3)
    )
    return (
        f"<{tag}><h1>{title}</h1>{body}</{tag}><ul>{''.join(comments)}</ul>{crawl_id}",
        text,
    )


# Maps each host to its (HTML, expected article text) pairs.
PAGES_BY_HOST = {
    **{
        name: [make_misleading_page(*case, n) for n in range(12)]
        for name, case in MISLEADING_LAYOUTS.items()
    },
    **{
        f"{name} closing {tag}": [
            make_page_with_ending(tag, *case, n) for n in range(12)
        ]
        for name, case in ENDINGS.items()
        for tag in ("article", "div")
    },
    **{
        f"{tag} captured often beside {n_others} more": [
            make_recrawled_page(tag, n, crawl_id)
            for crawl_id, n in enumerate([7] * 9 + [*range(n_others)])
        ]
        for tag in ("article", "div")
        for n_others in (0, 1)
    },
    "notices that take turns": [
        make_page_with_ending("article", f"<div>Offer {n % 3}</div>", "", n)
        for n in range(12)
    ],
    "a notice that one page lacks": [
        make_page_with_ending("article", "<p>Subscribe.</p>" * (n > 0), "", n)
        for n in range(12)
    ],
    "a line that some articles quote": [
        make_page_with_ending(
            "article", *(("<p>Be kind.", "Be kind.") if n < 4 else ("", "")), n
        )
        for n in range(12)
    ],
    "a page without an article": [
        *(
            make_page_with_ending("article", "<p>Subscribe.</p>", "", n)
            for n in range(11)
        ),
        ("<div>Welcome</div><article><p>Subscribe.</p></article>", ""),
    ],
}


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["p", "h2", "div", "section"]), max_size=7), min_size=1
    )
)
def test_induced_wrapper_matches_all_input_pages(pages):
    streams = ["".join(f"<{tag}>#text</{tag}>" for tag in tags) for tags in pages[:4]]
    pattern = format_wrapper(induce_wrapper(*streams))
    assert all(re.fullmatch(pattern, f"<html>{stream}</html>") for stream in streams)


def make_boilerplate_page(layout, n, n_boxes):
    """Return a page dominated by static boilerplate, and its expected article text."""
    boilerplate = "".join(
        f'<div class="{layout}{k}">Box {k}</div>' for k in range(n_boxes)
    )
    blocks = [f"Paragraph {k} of story {layout}{n}{' goes on' * 9}" for k in range(3)]
    body = "".join(f"<p>{block}</p>" for block in blocks)
    html = f'{boilerplate}<div class="{layout}">{body}<div class="v">Tell your friends!</div></div>'
    return html, "\n".join(blocks)


def test_extraction_keeps_text_missing_from_pruned_wrapper():
    html, text = make_site_page("semantic.example", 1)
    terms, _ = wrappers.flatten(induce_wrapper(html))
    pruned = wrappers.loads(wrappers.dumps(wrappers.prune(terms[0], terms[3:])))
    assert extract_article_text(parse_page(html), pruned) == text
    assert len(wrappers.flatten(pruned)[0]) == 3


def test_wrapper_collapses_long_repeated_groups():
    group = [f'<div class="f{n}">#text</div>' for n in range(12)]
    group_pattern = "".join(f"(<div f{n}>#text</div>)?" for n in range(12))
    assert (
        format_wrapper(induce_wrapper("".join(group * 3)))
        == f"<html>({group_pattern})+</html>"
    )


def count_executed_lines(func):
    """Count the lines executed by `func`. Unlike elapsed time, this is machine-independent."""
    line_count = 0

    def trace(*_):
        nonlocal line_count
        line_count += 1
        return trace

    previous_trace = sys.gettrace()
    sys.settrace(trace)
    try:
        func()
    finally:
        sys.settrace(previous_trace)
    return line_count


def test_per_page_cost_is_independent_of_host_size():
    def make_page(n, crawl_id):
        return f'<h1>Story {n}</h1><div class="own{n}"><p>Text {n}</p></div><div>At {crawl_id}</div>'

    def measure_page_cost(n_pages):
        wrapper = induce_wrapper(*(make_page(n // 2, n) for n in range(n_pages)))
        assert len(wrapper.children) == 2 + n_pages // 2
        extraction_cost = count_executed_lines(
            lambda: extract_article_text(parse_page(make_page(7, 0)), wrapper)
        )
        return extraction_cost, count_executed_lines(
            lambda: generalise(wrapper, induce_wrapper(make_page(-1, 0)))
        )

    assert measure_page_cost(10_000) == pytest.approx(measure_page_cost(100), rel=0.05)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<P>un<B>break</B>able&nbsp;\n &#x1F600; &amp;lt; 1 < 2",
            "unbreakable 😀 &lt; 1 < 2",
        ),
        (
            '<p title="a>b">one<br>two<p>three <a href=x/>link</a>',
            "one\ntwo\nthree link",
        ),
        ('<title>t</title><script>"<p>x</p>"</script><!-- <p>y --><p>z<style>p{}', "z"),
        (
            "<p>a<span hidden><span>b</span>c</span>d<svg/>e<button>f</button></i></div>",
            "ade",
        ),
        (
            '<div style="display: none">a</div><p>b</p><ul><li><a>c</a><li><a>d</a></ul>',
            "b",
        ),
        (
            "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "a\nb\nc\nd",
        ),
        (
            "<div class=x><p>a lot</div><div class=ad>b</div><div class=x><p>c",
            "a lot\nc",
        ),
        ('<script src="s"/><div class="text-with-sidebar"><p>a</div>', "a"),
        (
            "<p>a<div>b</div><div>c<br><a>link</a></div><ul><li>d<li><a>e",
            "a\nb\nc\nd\ne",
        ),
        ("<nav>only a menu</nav><header>and a header</header>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article><header><h1>a</h1><p>In short.<p>By me</header><p>b",
            "a\nIn short.\nb",
        ),
        (
            "<article><p>a<div class=side-effects>b</div><div><i class=comment># c",
            "a\nb\n# c",
        ),
        ("<div><p>ever deeper</p>" * 5000, "\n".join(["ever deeper"] * 5000)),
        ("kept" + "<a " * 50_000, "kept"),
        (f"&#{'0' * 5000}65; &#{'1' * 5000};", "A \N{REPLACEMENT CHARACTER}"),
    ],
    ids=range(16),
)
def test_extracts_text_without_wrapper(html, text):
    assert extract_article_text(parse_page(html)) == text


@pytest.mark.parametrize(
    "before",
    [
        "<!-->",
        "<!--->",
        "<!-- gone --!>",
        "<script>gone</scripts>gone</script\n defer>",
        "<span><button>Gone</span>",
        "<label>Gone<select><option>Gone",
        "<nav><template><main><h1>Gone</h1><p>Gone for good</main></template></nav>",
        "<nav><article><h1>Gone</h1><p>Gone for good</article></nav>",
    ],
)
def test_preceding_markup_does_not_hide_article(before):
    assert (
        extract_article_text(parse_page(f"{before}<article><p>Kept</article>"))
        == "Kept"
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ('<p style="color: red; DISPLAY :\n\tNone">x</p>', []),
        ('<p style="--menu-display: none">x</p>', ["x"]),
        ('<p hidden="hidden">x</p><p hidden/>y</p>', []),
        ('<p hidden="until-found">x</p>', ["x"]),
        ('<div class="note" class="ad">x</div>', ["x"]),
        ('<ul ROLE="Menubar"><li>x<li>y</ul>', []),
        (
            "<noframes>x</noframes><noembed>y</noembed><datalist><option>z</datalist>",
            [],
        ),
        ('<div><a id="more" HREF="/x">x</a></div>', []),
        ("<p>x</br>y</p>", ["x", "y"]),
        ("<fieldset><legend>x</legend>y</fieldset>", ["x", "y"]),
    ],
)
def test_article_markup_follows_browser_parsing_rules(markup, blocks):
    text = extract_article_text(
        parse_page(f"<article><p>First</p>{markup}<p>Last</p></article>")
    )
    assert text.split("\n") == ["First", *blocks, "Last"]


@settings(deadline=None, max_examples=300, database=None)
@given(st.randoms(use_true_random=True))
def test_extraction_handles_arbitrary_markup(rng):
    tags = "div p a h1 li ul td article main header nav form span button my-ad".split()
    tokens = [*(f"<{slash}{tag}>" for tag in tags for slash in ("", "/")), *"xyz" * 4]
    tokens += [
        "<div class=ad>",
        "<span class=ad>",
        "<section id=comments>",
        "<h2>",
        "<br>",
    ]
    pages = ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(4)]
    wrapper = wrappers.loads(wrappers.dumps(induce_wrapper(*pages)))
    assert set(extract_article_text(parse_page(pages[0]), wrapper)) <= set("xyz\n")
