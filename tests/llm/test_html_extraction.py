"""Tests for wrapper induction and main text extraction on synthetic sites with known articles."""

import random
import re
import sys
from collections import Counter
from functools import reduce
from html.parser import HTMLParser
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyloom.llm import page_tokens, wrappers
from keyloom.llm.html_extraction import extract_main_text, infer_wrappers
from keyloom.llm.main_text import ArticleExtractor
from keyloom.llm.page_tokens import tokenize
from keyloom.llm.queries import page_articles, read_table
from tests.helpers import collect_sorted_rows
from tests.llm.made_up import prose, table

MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>News</a></ul>"
COOKIE_NOTICE = "We store small files on your device, and by reading on you agree to whatever we may do with them."

# Page layouts with descriptive markup, opaque class names or ids, and no class names or ids at all.
LAYOUTS = {
    "semantic": """<header>Daily</header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <aside>{teaser}</aside><footer>Filed under news</footer></article><section id='comments'>{comments}""",
    "named": """<div class='top-menu'>{menu}</div><div class='cookieBar'>{notice}</div><h1>{title}</h1>
        <div class='text has-comments'>{body}<div class='ad'>{teaser}</div></div><div class='sidebar'><p>{teaser}""",
    "opaque": """<div class='q1'>{menu}</div><div class='q2'>{teaser}</div><div class='q3'><h1>{title}</h1>{body}
        <div class='q6'><h4>Our partners say</h4><p>{teaser}</div>
        <p>{notice}</p><div class='q4'>{comments}</div></div><div class='q5'><p>{notice}<p>{notice}</div>""",
    "nameless": """<div>{menu}</div><div><p>{notice}</p></div><div><div><h1>{title}</h1>{body}</div>
        <div><h3>More</h3><p>{teaser}</p>{menu}</div></div><div><h3>Readers write</h3>{comments}</div>""",
    "table": """<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td><h4>Tip</h4>{teaser}
        <tr><td>{notice}</table></form>""",
    "split": """<div class='a'>{menu}</div><h1>{title}</h1><div class='b'>{opening}</div><div class='c'>{teaser}</div>
        <div class='b'>{rest}</div><div class='d'>{comments}</div><div class='e'>{notice}</div>""",
    "minor": """<div id='all'><div id='m'>{menu}</div><div id='t'><h2>{title}</h2>{body}</div>
        <div id='s'><h2>Elsewhere</h2><p>{teaser}</div><div id='r'>{comments}</div></div>""",
}


def page(rng, layout):
    """Generate a page with the given layout and return its HTML and expected article text."""
    title = prose(rng, 5)
    blocks = [
        ("h2" if n and rng.random() < 0.2 else "p", prose(rng, rng.randint(8, 60)))
        for n in range(rng.randint(2, 12))
    ]
    elements = [f"<{tag}>{text}</{tag}>" for tag, text in blocks]
    comments = (
        f"<div><div>{prose(rng, 2)}</div><p>{prose(rng, 40)}</p></div>"
        for _ in range(rng.randrange(9))
    )
    parts = {
        "body": "\n".join(elements),
        "opening": elements[0],
        "rest": "".join(elements[1:]),
        "comments": "".join(comments),
    }
    html = LAYOUTS[layout].format(
        menu=MENU, notice=COOKIE_NOTICE, title=title, teaser=prose(rng, 15), **parts
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n\n".join(
        [title, *(text for _, text in blocks)]
    )


def induce_wrapper(*pages):
    return wrappers.loads(
        wrappers.dumps(
            reduce(
                wrappers.generalise,
                (wrappers.from_page(tokenize(html)) for html in pages),
            )
        )
    )


def extract_without_wrapper(html):
    return ArticleExtractor(None).article(tokenize(html))


def test_mismatches_generalize_to_optional_repeated_and_variable_terms():
    wrapper = induce_wrapper(
        "<h1>Books</h1><dl><dt>a<dd>b</dl><p>x</p>",
        "<h1>Books</h1><pre>new</pre><dl><dt>c<dd>d<dt>e<dd>f</dl><p>y<p>z",
    )
    assert (
        str(wrapper)
        == "<body <h1 #text> <pre #text>? <dl (<dt #text> <dd #text>)+> <p #text>+>"
    )
    assert [term.body[0].constants for term in wrapper.body[::3]] == [
        {wrappers.checksum("Books")},
        set(),
    ]


def test_differing_siblings_merge_into_one_term_with_all_texts():
    wrapper = induce_wrapper(
        "<ul><li>a<li><a href='/'>b</a><li>c<p>d</p><li>a</ul>"
        + "<div class='x'><p>efg</div>" * 3
    )
    assert (
        str(wrapper) == "<body <ul <li #text? #link? <p #text>?>+> <div.x <p #text>>+>"
    )
    li_term = wrapper.body[0].body[0]
    div_term = wrapper.body[1]
    assert (
        li_term.instances,
        li_term.body[0].instances,
        div_term.instances,
        div_term.prose,
    ) == (4, 3, 3, 9)
    assert li_term.body[0].constants == set(map(wrappers.checksum, "ac"))
    assert str(induce_wrapper("")) == "body"


def test_extraction_skips_unneeded_terms_and_checksums(monkeypatch):
    def make_html(word):
        return f"<nav>{MENU * 50}</nav><article>{f'<p>{word}' * 100}</article>"

    extractor = ArticleExtractor(induce_wrapper(make_html("one"), make_html("two")))
    spy = Mock()
    for name in ("Term", "checksum"):
        spy.attach_mock(Mock(wraps=getattr(wrappers, name)), name)
        monkeypatch.setattr(wrappers, name, getattr(spy, name))
    assert extractor.article(tokenize(make_html("three"))) == "\n\n".join(
        ["three"] * 100
    )
    assert [call.args[0] for call in spy.mock_calls] == [
        "body",
        "nav",
        "article",
        "p",
        "#text",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_generalizes_to_unseen_pages(layout):
    rng = random.Random(12)
    extractor = ArticleExtractor(
        induce_wrapper(*(page(rng, layout)[0] for _ in range(10)))
    )
    for html, article in (page(rng, layout) for _ in range(100)):
        assert extractor.article(tokenize(html)) == article


def test_extracts_article_from_every_page_across_hosts(large_spark):
    rng = random.Random(13)
    layouts = [*LAYOUTS, "opaque", "opaque"] * 12
    rows = [
        (f"https://{rng.choice([name, name.upper()])}.example/{n}", *page(rng, name))
        for n, name in enumerate(layouts)
    ]
    rows += [
        rows[0],
        (None, "<p>No address", "No address"),
        ("nowhere", "", ""),
        (rows[0][0], None, ""),
    ]
    rows += [("http://mirror.example/", *page(rng, "semantic"))] * 10
    rows += [
        ("http://long.example/", "<p>word" * 30_000, "\n\n".join(["word"] * 30_000))
    ]
    pages_df = table(
        large_spark, rows, "url string, html string, host string"
    ).selectExpr("*", "0 AS text", "1 AS wrapper")
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["url", "html", "host", "wrapper", "text"]
    assert Counter(extracted_df.select("url", "html", "text").collect()) == Counter(
        rows
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t b&nbsp;&amp;lt; &#233;&eacute;<b>bo</b>ld<br>on </p><p></p><p>1 < 2",
            "a b &lt; éébold on\n\n1 < 2",
        ),
        (
            "<script>x='</p><p>no'</script><style>p{}</style><!-- <p>no --><p title='a>b'>yes<button>no</button>",
            "yes",
        ),
        (
            "<article><p>one<span class='ad'>no</span><p hidden>no<ul><li>two<li>three</ul>four</article>",
            "one\n\ntwo\n\nthree\n\nfour",
        ),
        ("<div>one<br>line<br> <br>two</div>", "one line\n\ntwo"),
        ("<nav>menu<article><h1>Title</h1><p>Text</article>", "Title\n\nText"),
        ("<nav>menu</nav><form><p>Sign up</form><footer>end</footer>", ""),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000};", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_without_wrapper(html) == text


# Synthetic markup that is intentionally unusual or malformed.
@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("<p>a<SCRIPT x='</script>'>no</scripts><p>no</Script\n>b", "ab"),
        ("<p>a<script src='x'/>b<scripted>c</script>d", "abcd"),
        ("<p>a<style>never closed<p>no", "a"),
        ("<p>a<title", "a"),
        ("<p>a </ b <3 &am<!---->p; <", "a </ b <3 &amp; <"),
        ("<h2>a<li>b<li>c<h3>d<p>e", "a\n\nb\n\nc\n\nd\n\ne"),
    ],
)
def test_handles_malformed_markup_and_raw_text_elements(html, text):
    assert extract_without_wrapper(html) == text


def test_normalizes_all_whitespace_to_single_space():
    for space in filter(str.isspace, map(chr, range(sys.maxunicode + 1))):
        assert (
            extract_without_wrapper(
                f"<p>{space}a{space}b{space}<p>c{space}{space}d\u200be"
            )
            == "a b\n\nc d\u200be"
        )


def test_tokenizer_allocates_only_retained_tokens(monkeypatch):
    created_labels = []

    class RecordingToken(page_tokens.Token):
        def __init__(self, label, *args, **kwargs):
            super().__init__(label, *args, **kwargs)
            created_labels.append(label)

    monkeypatch.setattr(page_tokens, "Token", RecordingToken)
    root = tokenize("<div><img></div>" * 100 + "<p>text</p>")
    assert sorted(created_labels) == ["#text", "body", "p"]
    assert root.holds is root.children[0].holds


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <h2> <article> <section> <nav> <a/href> <svg> <!-- < ' x y".split()


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_arbitrary_markup_yields_trimmed_blocks(pages):
    extractor = ArticleExtractor(induce_wrapper(*pages))
    for text in filter(None, (extractor.article(tokenize(html)) for html in pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n\n")
        )


def test_opaque_layout_requires_wrapper_to_remove_boilerplate():
    rng = random.Random(14)
    pages = [page(rng, "opaque") for _ in range(20)]
    extractor = ArticleExtractor(induce_wrapper(*(html for html, _ in pages)))
    assert all(
        extractor.article(tokenize(html)) == article != extract_without_wrapper(html)
        for html, article in pages
    )


# Articles that could be mistaken for template text or boilerplate. "~" is a placeholder for page-specific text and
# "=" for text shared by all pages. Non-article content is marked "skip".
SIMILAR_PAGE_TEMPLATES = {
    "recrawled": "<article><h1>=</h1><p>Updated ~</p><p>=<p>=<p>=<p>=<p>=</article>",
    "recrawled, unmarked": "<div id='a'><h1>=</h1><p>Updated ~</p><p>=<p>=<p>=<p>=<p>=</div><div id='b'>skip ~</div>",
    "recipe": "<article><h1>~</h1><section><h2>=</h2><p>~</section><section><h2>=</h2><p>~<p>~<p>=</section></article>",
    "unmarked recipe": "<div><h1>~</h1><p>~<h2>=</h2><p>=<p>~<section><h2>=</h2><p>~</section></div>",
    "open for comments": "<article class='post comments-open'><h2>~</h2><p>~</article>",
    "beside a sidebar": "<div class='layout-sidebar-left'><h2>~</h2><p>~<p>~<div class='sidebar'>skip</div></div>",
    "in a sidebar's name": "<div class='sidebar-left'><h2>~</h2><p>~<p>~</div>",
    "named sections": """<article><h1>~</h1><p>~<section id='advertising'><h2>=</h2><p>~</section><p>~
        <section id='related-work'><h2>=</h2><p>~</section><section id='comments'><p>skip</section></article>""",
    "named words": "<article><h1>~</h1><p>The <span class='share-price'>12 dollars</span> ~</article>",
    "steps": "<article><h1>~</h1><p>~<div><div class='step'><p>~<p>~</div><div class='step'><p>~<p>~</div></div>",
    "deep": "<div>" * 3000
    + "<div id='a'><h1>~</h1><p>~<p>~</div><div id='b'><p>skip ~</div>",
    "deep in a form": "<div>" * 70 + "<form><article><h1>~</h1><p>~</article></form>",
}


@pytest.mark.parametrize("n_pages", [1, 2, 3, 8, 50])
@pytest.mark.parametrize("name", SIMILAR_PAGE_TEMPLATES)
def test_extracts_full_article_regardless_of_host_page_count(name, n_pages):
    rng = random.Random(16)
    shared_rng = random.Random(17)
    layout = re.sub(
        ">=", lambda _: f">{prose(shared_rng, 30)}", SIMILAR_PAGE_TEMPLATES[name]
    )
    pages = [re.sub("~", lambda _: prose(rng, 12), layout) for _ in range(n_pages)]
    extractor = ArticleExtractor(induce_wrapper(*pages))
    for html in pages[:3]:
        blocks = map(str.strip, re.split("<[^>]*>", re.sub("</?span[^>]*>", "", html)))
        assert extractor.article(tokenize(html)) == "\n\n".join(
            block for block in blocks if block and "skip" not in block
        )


def test_wrappers_are_invariant_to_row_order_duplicates_and_partitioning(spark):
    rng = random.Random(18)
    divs = [f"<div class='{name}'><p>{{}}<p>{{}}</div>" for name in "abcdef"]
    layouts = ["".join(rng.sample(divs, 4)) for _ in range(300)]
    rows = [
        (f"http://{n % 5}/", html.format(*(prose(rng, 9) for _ in range(8))))
        for n, html in enumerate(layouts)
    ]
    baseline_df = table(spark, rows, "url string, html string", partitions=1)
    reordered_df = table(spark, rows[::-1] + rows[:40], baseline_df.schema)
    assert collect_sorted_rows(infer_wrappers(baseline_df)) == collect_sorted_rows(
        infer_wrappers(reordered_df)
    )


class ArticleBlockParser(HTMLParser):
    """Reference parser that collects the text blocks of a page's ``article`` element using the standard library."""

    def __init__(self, html):
        super().__init__()
        self.blocks, self._inside = [""], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self._inside |= tag == "article"
        self.handle_data(" " * (tag == "br"))
        self.blocks += [""] * (tag in ("p", "li", "h1", "h2", "h3"))

    def handle_endtag(self, tag):
        self._inside &= tag != "article"

    def handle_data(self, data):
        self.blocks[-1] += data * self._inside


def test_sample_page_articles_match_reference_parser(spark, sample_folder):
    pages = collect_sorted_rows(
        read_table(spark, sample_folder, "pages"), "page_id", "html"
    )
    blocks = {
        page_id: [" ".join(block.split()) for block in ArticleBlockParser(html).blocks]
        for page_id, html in pages
    }
    expected = [
        (page_id, "\n\n".join(filter(None, page_blocks)))
        for page_id, page_blocks in blocks.items()
    ]
    assert (
        collect_sorted_rows(page_articles(spark, sample_folder), "page_id", "text")
        == expected
    )
