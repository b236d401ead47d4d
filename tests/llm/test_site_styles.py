"""Tests for main text extraction and site style trees. All pages are synthetic."""

import random
from itertools import product

import pytest

from forumlex.llm.page_layout import Layout
from forumlex.llm.site_styles import extract_main_texts, build_style_trees
from tests.llm.samples import make_frame, random_text
from tests.support import assert_same_rows, configured

SCHEMA = "page_id long, url string, html string"
STORY = "<h1>Title</h1><p>The story, which is long enough to be one.</p><p>Its end.</p>"
STORY_TEXT = "Title\n\nThe story, which is long enough to be one.\n\nIts end."


def make_unmarked_page(rng, paragraphs=None):
    """Return (html, main text) for a page whose boilerplate is only detectable across pages."""
    blocks = [random_text(rng, 30) for _ in range(paragraphs or rng.randint(2, 4))]
    article = "<div class=k3>Join our club today, it is free.</div>".join(
        f"<p>{block}</p>" for block in blocks
    )
    legal = "The same long legal text stands on every page. " * 30
    html = f"<div><div>Welcome to the site</div><div>{article}</div><div><p>{legal}</p></div></div>"
    return html, "\n\n".join(blocks)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp; simple &#233;&lt;p&gt;", "plain & simple é<p>"),
        ("<P>un<B>closed<br>line<p>\n next \t one ", "unclosed line\n\nnext one"),
        (
            '<p title="a > b">x < y<!-- <p>no --><script>"</p>"</script><style>p{}</style>',
            "x < y",
        ),
        (
            "<p>seen<span hidden><span>not</span> this</span><svg><text>nor</text></svg>!",
            "seen!",
        ),
        (
            "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>",
            "one\n\ntwo\n\na\n\nb",
        ),
        ("</div><p>kept</p><a href='never closed", "kept"),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        (
            f"<header><h1>Site</h1></header><article>{STORY}</article><p>Notice</p>",
            STORY_TEXT,
        ),
        (
            f"<article>{STORY}<aside>See also</aside><div class=ad-1>Buy</div></article>",
            STORY_TEXT,
        ),
        (
            f"<form><div class='page has-sidebar'>{STORY}</div></form><form>Mail</form>",
            STORY_TEXT,
        ),
        (
            f"<div>{STORY}<ul><li><a href=/1>Next</a></ul></div><div>Other</div>",
            STORY_TEXT,
        ),
        (
            f"<div>{STORY}</div><div id=comments><article>{'Me too. ' * 99}</article>",
            STORY_TEXT,
        ),
        (
            "<article><header><h1>Title</h1></header><p>Body</p></article>",
            "Title\n\nBody",
        ),
        (f"<div><button>Never closed</div><div>{STORY}</div>", STORY_TEXT),
        (
            "<div><div class=entry-header><h1>Title</h1></div><p>Body</div>",
            "Title\n\nBody",
        ),
        (
            "<div class=q><p>The story itself</div><div class=z><p>A remark",
            "The story itself",
        ),
        (
            "<section>A long first part</section><section>End",
            "A long first part\n\nEnd",
        ),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<p>word" * 20_000, "\n\n".join(["word"] * 20_000), id="long"),
        pytest.param("text<a " + 'x=" ' * 20_000, "text", id="broken"),
    ],
)
def test_extracts_main_text_from_single_page_using_markup(html, text):
    assert Layout(html).main_text({}) == text


def test_extracts_article_despite_longer_unmarked_comments():
    rng = random.Random(21)
    article = random_text(rng, 100)
    comments = f"<div><p>{random_text(rng, 100)}</div>" * 20
    html = f"<div><h1>Title</h1><p>{article}</div><div>{comments}</div>"
    assert Layout(html).main_text({}) == f"Title\n\n{article}"


@pytest.mark.parametrize("lead_words", [5, 100, 5_000])
@pytest.mark.parametrize(
    "layout",
    [
        "<main><section>{0}</section><section>{1}</section><section>{2}</section></main>",
        "<main><div>{0}</div><div><div><p>{1}</div><div><p>{2}</div></div></main><p>Notice",
        "<section>{0}</section><section><p>{1}</section><section><p>{2}</section>",
        "<div class=lead>{0}</div><aside>See also</aside><div class=body><p>{1}<p>{2}</div>",
        "<div><div>{0}</div><div>{1}</div></div><div><p>{2}</div><footer>Imprint</footer>",
        "<div><div>{0}</div>{1}</div>{2}",
    ],
)
def test_extracts_all_sections_of_unmarked_article(layout, lead_words):
    rng = random.Random(22)
    lead, body, end = (
        random_text(rng, num_words) for num_words in (lead_words, 4_000, 10)
    )
    html = layout.format(f"<h1>Title</h1><p>{lead}</p>", body, end)
    assert Layout(html).main_text({}).split("\n\n") == ["Title", lead, body, end]


def test_removes_unmarked_boilerplate_using_site_template(spark):
    rng = random.Random(16)
    pages = [("https://One.example/", *make_unmarked_page(rng)) for _ in range(40)]
    pages += [("http://one.example:80/copy", *pages[0][1:])] * 20
    pages += [
        ("https://mirror.example/", f"<article>{STORY}</article>", STORY_TEXT)
    ] * 3
    assert "legal" in Layout(pages[0][1]).main_text({})
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    rows += [
        rows[0],
        (None, None, "<p>lone", "lone"),
        (7, "no url", None, ""),
        (8, "//x", "", ""),
    ]
    result_df = extract_main_texts(make_frame(spark, (row[:3] for row in rows), SCHEMA))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


def test_detects_template_used_by_one_percent_of_large_host(spark):
    rng = random.Random(23)
    pages = [make_unmarked_page(rng) for _ in range(20)]
    pages += [(f"<p>Note {i}", f"Note {i}") for i in range(1_980)]
    rows = [(page_id, "//large.example", *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_texts(make_frame(spark, (row[:3] for row in rows), SCHEMA))
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in rows]
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_detects_all_equally_frequent_templates_on_host(spark, broadcast_limit):
    rng, rows = random.Random(24), [(None, None, "<p>lone", "lone")]
    for i, letters in enumerate([*product("jkqxz", repeat=3)] * 3):
        html, text = make_unmarked_page(rng, paragraphs=3)
        rows.append(
            (i, "//varied.example", f"<div class={''.join(letters)}>{html}", text)
        )
    rows += [(None, "//plain.example", *make_unmarked_page(rng)) for _ in range(3)]
    rows += [rows[1], (1, "//varied.example", None, "")]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        result_df = extract_main_texts(
            make_frame(spark, (row[:3] for row in rows), SCHEMA)
        )
        assert_same_rows(
            result_df, [(page_id, url, text) for page_id, url, _, text in rows]
        )


def test_node_importance_is_entropy_with_page_count_as_log_base(spark):
    bodies = ["<p>a</p>", "<p>b</p>", "<p>c</p><pre>x</pre>", "<p>c</p><pre>y</pre>"]
    rows = [(0, "http://a.example/", f"<h2>same</h2>{body}") for body in bodies]
    nodes_df = build_style_trees(make_frame(spark, rows, SCHEMA)).drop("site", "node")
    root = (4, 2, 0.5, 1.0)
    heading = (4, 1, 0.0, 0.0)
    paragraph = (4, 1, 0.0, 0.75)
    assert_same_rows(nodes_df, [root, heading, paragraph, (2, 1, 0.0, 1.0)])


def test_empty_input_returns_no_rows(spark):
    assert_same_rows(extract_main_texts(make_frame(spark, [], SCHEMA)), [])
