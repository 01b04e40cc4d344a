import html
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import queries, tree_matching
from orderlake.llm.dom import parse_page
from orderlake.llm.html_extraction import extract_main_text, extract_site
from tests.llm.corpora import generate_text


def generate_article(seed: int) -> list[str]:
    """Generate a synthetic title followed by paragraphs."""
    return [
        generate_text(seed, 4),
        *(generate_text(100 * seed + n, 40) for n in range(2 + seed % 4)),
    ]


def unmarked_page(seed: int) -> str:
    """Build a page without semantic markup, so detecting boilerplate requires comparing pages."""
    title, *paragraphs = generate_article(seed)
    cookie_banner = "<div><p>We store crumbs in your browser.</p><p>Fine.</p></div>" * (
        seed % 2
    )
    links = "".join(
        f"<li><a href=/{n}>{generate_text(seed + n + 5000, 5)}</a>"
        for n in range(seed % 5)
    )
    return (
        f"<div><h1>The Daily Example</h1></div>{cookie_banner}"
        f"<div><div><h1>{title}</h1><div>{''.join(f'<p>{p}' for p in paragraphs)}"
        f"<p>Tell your friends.</p><ul>{links}</ul></div></div>"
        f"<div>{generate_text(seed + 9000, 8)}</div></div><div><p>{generate_text(0, 300)}</p></div>"
    )


def marked_page(seed: int) -> str:
    title, *paragraphs = generate_article(seed)
    advert = f'<div class="inlineAd">{generate_text(seed + 7000, 30)}</div>'
    return (
        f"<title>{title}</title><script>if (a<b) '</p>'</script>"
        f"<header>{generate_text(seed + 8000, 5)}</header>"
        f"<main><article><header><h1>{title}</h1></header>"
        f"{advert.join(f'<p>{p}</p>' for p in paragraphs)}<form>Mail <input></form></article>"
        f'<section id="comments"><article>{generate_text(seed + 6000, 500)}</article></section></main>'
    )


@pytest.mark.parametrize("page", [unmarked_page, marked_page])
def test_extracts_only_article_text(page):
    seeds = range(1, 13)
    assert extract_site([page(n) for n in seeds]) == [
        "\n".join(generate_article(n)) for n in seeds
    ]


def test_duplicate_and_revised_articles_are_not_treated_as_boilerplate():
    text = "\n".join(generate_article(3))
    assert extract_site([marked_page(3)] * 5) == [text] * 5
    versions = [marked_page(3).replace("<h1>", f"<h1>v{n} ") for n in range(5)]
    assert extract_site(versions) == [f"v{n} {text}" for n in range(5)]


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just  text", "just text"),
        ("<nav>only a menu</nav>", ""),
        ("<p>a&amp;b &lt;i&gt; &#233;&copy;<p>&amp;lt;", "a&b <i> é©\n&lt;"),
        ("<p> so\n\t<b>bo</b>ld<br>next", "so bold\nnext"),
        ("<p><b>open<p>two</i></div><!-- <p>no --><![if x]>", "open\ntwo"),
        ("<p>a<span hidden>b</span><style>p{}</style>c", "ac"),
        (
            "<form><h1>Title</h1><p>Body text</p></form><footer>x</footer>",
            "Title\nBody text",
        ),
        ("<div>" * 5000 + "deep<p>down", "deep\ndown"),
    ],
)
def test_extracts_text_from_single_page(markup, text):
    assert extract_site([markup]) == [text]


def test_preserves_all_text_in_wide_dom_trees():
    page_blocks = [
        [(f"p{seed}-{n}", f"i{seed}-{n}") for n in range(3000 + seed)]
        for seed in range(3)
    ]
    pages = [
        "<article>" + "".join(f"<p>{p}<ul><li>{i}</ul>" for p, i in blocks)
        for blocks in page_blocks
    ]
    assert extract_site(pages) == [
        "\n".join(map("\n".join, blocks)) for blocks in page_blocks
    ]


def extract_text_slots(pages: list[str]) -> list[dict]:
    trees = [parse_page(page) for page in pages]
    tree_matching.assign_slots(trees)
    return [
        {node.text: node.slot for node in tree.walk() if not node.tag} for tree in trees
    ]


@pytest.mark.parametrize(
    "extra", ["<section>extra</section>", "<p class=note>extra</p>"]
)
def test_unmatched_block_does_not_break_wide_tree_alignment(extra):
    body = "".join(f"<p>p{n}</p><ul><li>i{n}</ul>" for n in range(80))
    base_slots, extended_slots = extract_text_slots([body, extra + body])
    assert len(base_slots) == 160 and base_slots.items() < extended_slots.items()


def test_large_and_small_table_code_paths_assign_same_slots(monkeypatch):
    rng = random.Random(0)
    templates = (
        "<p>{}</p>",
        "<ul><li>{}</ul>",
        "<div>{}</div>",
        "<div class=note><p>{}</p></div>",
    )
    pages = [
        "".join(rng.choice(templates).format(n) for n in range(200)) for _ in range(4)
    ]
    slots = extract_text_slots(pages)
    monkeypatch.setattr(tree_matching, "_SMALL_TABLE_CELLS", 10**9)
    assert extract_text_slots(pages) == slots


_TAGS = "p div article main nav li td tr a b h1 script svg br form".split()
_HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in _TAGS for slash in ("", "/")]
_HTML_FRAGMENTS += "x y < <! <![ <? &# &#x110000;".split()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_malformed_html_yields_trimmed_non_empty_lines(pages):
    for text in extract_site(pages):
        assert not text or all(
            line and line == line.strip() for line in text.split("\n")
        )


def test_learns_templates_per_host_and_preserves_edge_case_rows(spark):
    seeds = range(1, 150)
    rows = [
        (n, f"http://big.test/{n}", unmarked_page(n), "\n".join(generate_article(n)))
        for n in seeds
    ]
    rows += [
        (200, "http://one.test/", marked_page(2), "\n".join(generate_article(2)))
    ] * 2
    rows += [
        (None, None, None, ""),
        (201, "", "", ""),
        (202, "http://b.test", "a " * 10**6, None),
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string, host string"
    )
    actual = extract_main_text(pages.selectExpr("*", "1 AS text")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.text == (("a " * 10**6).strip() if row.host is None else row.host)
        assert row.n_chars == len(row.text)
    assert extract_main_text(pages.limit(0)).collect() == []


def test_query_extracts_article_element_text(spark, sample_dir):
    expected = {}
    for row in queries.read_table(spark, sample_dir, "pages").collect():
        article_html = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        expected[row.page_id] = "\n".join(filter(None, blocks))
    assert (
        dict(queries.main_texts(spark, sample_dir)["page_id", "text"].collect())
        == expected
    )
