"""Tests for main text extraction from synthetic HTML pages, with and without semantic markup."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from allotment.llm import html_text
from allotment.llm.html_text import extract_main_text, html_to_text
from allotment.llm.html_tree import parse_page
from tests.compare import collect_sorted_tuples
from tests.inputs import frame
from tests.llm.corpora import TextGenerator

TEXT_GENERATOR = TextGenerator(12)
A, B, C, NOISE = (TEXT_GENERATOR.text(size) for size in (60, 45, 70, 14))
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word} {word}</a>' for word in TEXT_GENERATOR.words(8)
    )
    + "</ul>"
)
BODY = f"<h1>Title</h1><p>{A}<p>{B}</p><p>Ok.</p><p>{C}</p>"
TEXT = f"Title\n{A}\n{B}\nOk.\n{C}"
BODY_WITH_H2 = BODY.replace("h1>", "h2>")
COMMENTS = f"<article><p>{TEXT_GENERATOR.text(400)}</p></article>" * 3

PAGES = {
    "semantic tags": f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
        <header><h1>Site</h1><p>{NOISE}</header><nav>{LINKS}</nav><main><article>{BODY}</article>
        <section id="comments">{COMMENTS}</section></main><aside><p>{NOISE}</aside><footer>{NOISE}</footer>""",
    "class names": f"""<div class="cookieNotice">{NOISE}</div><div class="page has-sidebar"><div>{BODY}</div>
        <div class="side-menu">{NOISE}</div></div><div role="contentinfo">{NOISE}</div>""",
    "density alone": f"""<div>{LINKS}</div><div>{NOISE}</div><div><div>{BODY}</div><div>{NOISE}{LINKS}</div></div>
        <p>{NOISE}</p>""",
    "long unmarked comments": f"<div><div>{BODY}</div><div>{COMMENTS.replace('article', 'div')}</div></div>",
    "comments in the article": f"<article>{BODY}{COMMENTS}</article>{COMMENTS}",
    "table layout": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>{NOISE}</table>",
    "page-wide form": f"<form>{LINKS}<div>{BODY}</div><select><option>{NOISE}</select></form>",
    "furniture in the article": f"""<article><header><h1>Title</h1></header><p>{A}</p><div class="ad">{NOISE}</div>
        <div><p>{B}<!-- {NOISE} --></p><p hidden>{NOISE}</p><p>Ok.</p><p>{C}</p></div>
        {LINKS}<form>{NOISE}</form></article>""",
    "article in two parts": f"""{LINKS}<div><h1>Title</h1><div class="x"><p>{A}</p></div><div>{LINKS}</div>
        <div class="x"><p>{B}</p><p>Ok.</p><p>{C}</p></div></div>""",
    "line breaks": f"{LINKS}<div><b>Title</b><br>{A}<br><br>{B}<br/>Ok.<br>{C}</div><div>{NOISE}</div>",
    "furniture word on the article": f'<article class="post social">{BODY}</article><div id=comments>{COMMENTS}</div>',
    "tagged article": f'<article class="post tag-social">{BODY}</article><div class="comments">{COMMENTS}</div>',
    "layout class": f'{LINKS}<div class="content has-sidebar">{BODY_WITH_H2}</div><footer>{NOISE}</footer>',
    "furniture word on the wrapper": f'<nav>{LINKS}</nav><div class="sidebar-layout">{BODY_WITH_H2}</div>',
    "article as a form": f"<nav>{LINKS}</nav><form>{BODY_WITH_H2}</form>",
    "site banner": f"<div><h1>Site</h1><p>Since 1990</p><p>All the news</p></div><article>{BODY_WITH_H2}</article>",
    "deep nesting": "<div>" * 5_000 + BODY,
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_text(name):
    assert html_to_text(PAGES[name]) == TEXT


BOILERPLATE_BLOCKS = {
    "teaser": '<div><h3>Read next</h3><p>Ten ways to rest <a href="/rest">more</a></p></div>',
    "advert": '<div class="k7"><p>Buy <b>two</b>, pay for one</p></div>',
    "comments": "<section>"
    + "<div><b>ann</b> <i>today</i><p>Nice one!</p></div>" * 3
    + "</section>",
}


@pytest.mark.parametrize("name", BOILERPLATE_BLOCKS)
@pytest.mark.parametrize("layout", ["{}{}", "<div>{}</div>{}", "<div>{}{}</div>"])
def test_removes_low_density_boilerplate_inside_article(name, layout):
    assert (
        html_to_text(
            f"{LINKS}<article>{layout.format(BODY, BOILERPLATE_BLOCKS[name])}</article>"
        )
        == TEXT
    )


@pytest.mark.parametrize(
    "part, text",
    [
        (
            '<div class="code"><div><pre><b>x</b> <i>=</i> <b>1</b></pre></div></div>',
            "x = 1",
        ),
        ('<div class="wide"><table><tr><td>1<td>2</table></div>', "1\n2"),
        ('<div class="head"><h2>End</h2></div>', "End"),
        (
            '<section id="discussion"><h2>End</h2><p>Ok.</p></section><section id="related-work"><p>So.',
            "End\nOk.\nSo.",
        ),
        (
            '<p>Use <a class="search-term">binary search</a> on sorted data.</p>',
            "Use binary search on sorted data.",
        ),
        (
            "<h2>Sources</h2><ul><li><a href=x>One book</a><li><a href=y>Another</a></ul>",
            "Sources\nOne book\nAnother",
        ),
        ("<section><h2>End</h2><p>Ok.</p></section>", "End\nOk."),
        (
            f'<div class="x"><p>{C}</p></div><div class="x"><p>See <a href=x>it</a>.</p></div>',
            f"{C}\nSee it.",
        ),
    ],
)
def test_keeps_low_density_article_content(part, text):
    assert html_to_text(f"<article>{BODY}{part}</article>") == f"{TEXT}\n{text}"


def test_density_alone_distinguishes_article_from_similar_container(monkeypatch):
    teasers = "<p>Read <a href=x>this</a> next, <b>or</b> that</p>" * 12
    page = f'<div class="a"><h1>More</h1>{teasers}</div><div class="b">{BODY}</div>'
    assert html_to_text(page) == TEXT
    for constant in (0.0, 1.0):
        monkeypatch.setattr(
            html_text, "composite_density", lambda *_, constant=constant: constant
        )
        assert html_to_text(page) != TEXT


# A node is either a text length in characters or a (tag, children) tuple.
_PARAGRAPHS = st.tuples(
    st.just("p"), st.lists(st.integers(1, 300) | st.just(("a", [9])), max_size=3)
)
_NESTED_DIVS = st.recursive(
    _PARAGRAPHS, lambda inner: st.tuples(st.just("div"), st.lists(inner, max_size=4))
)


@given(st.lists(_NESTED_DIVS, min_size=1, max_size=4))
def test_densities_sums_and_best_container_match_recursive_reference(subtrees):
    def render(node):
        return (
            "x" * node
            if isinstance(node, int)
            else f"<{node[0]}>{''.join(map(render, node[1]))}</{node[0]}>"
        )

    def counts(node):
        """Return the node's character, tag, link character and link counts."""
        if isinstance(node, int):
            return node, -1, 0, 0
        chars, tags, link_chars, links = (
            sum(col) for col in zip((0, len(node[1]), 0, 0), *map(counts, node[1]))
        )
        return (
            (chars, tags, chars, 1)
            if node[0] == "a"
            else (chars, tags, link_chars, links)
        )

    def density(node):
        (c, t, lc, lt), (body_c, _, body_lc, _) = counts(node), counts(body)
        if not c:
            return 0
        base = math.log(c / (c - lc or 1) * (lc or 1) + body_lc / body_c * c + math.e)
        return (
            c
            / (t or 1)
            * math.log(c / (lc or 1) * (t or 1) / (lt or 1))
            / math.log(base)
        )

    def score(node):
        paragraph_chars = sum(
            counts(child)[0] - counts(child)[2] for child in node[1] if child[0] == "p"
        )
        return sum(map(density, node[1])) * (
            1 if 2 * paragraph_chars > counts(node)[0] else 1 / 8
        )

    nodes = [body := ("body", subtrees)]
    for node in nodes:
        nodes += [child for child in node[1] if not isinstance(child, int)]
    containers = [node for node in nodes if node[0] in ("body", "div")]
    elements = parse_page(render(body))
    densities, density_sums = html_text.compute_text_densities(elements)
    assert list(densities.values()) == pytest.approx([density(node) for node in nodes])
    assert list(density_sums.values()) == pytest.approx(
        [sum(map(density, node[1])) for node in containers]
    )
    best = nodes[elements.index(html_text.find_best_container(elements, density_sums))]
    assert score(best) == pytest.approx(max(map(score, containers)))


def test_decodes_html_entities_and_joins_inline_text():
    html = "<p> caf&eacute; &amp;&#32;&#x1F347;\n\t<b>bo</b>ld <a href=x>link</a>&nbsp;&lt;p&gt; </p><p>next</p>"
    assert html_to_text(html) == "café & 🍇 bold link <p>\nnext"


MARKUP_FRAGMENTS = [
    " ",
    *"< > </ <! <![ <!-- --> & &# ; x a p div <a> </a> <p> <li> <td> <nav> <script> =".split(),
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in html_to_text("".join(fragments)).splitlines()
    )


def test_extracts_text_for_every_row(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", f"<nav>{LINKS}"),
        (3, "u", BODY),
        (3, "u", BODY),
    ]
    rows.append((4, None, BODY * 2_000))
    pages_df = frame(spark, rows, "page_id BIGINT, url STRING, html STRING").withColumn(
        "text", lit(7)
    )
    texts = ["", "", "", TEXT, TEXT, "\n".join([TEXT] * 2_000)]
    assert collect_sorted_tuples(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, texts)
    ]
