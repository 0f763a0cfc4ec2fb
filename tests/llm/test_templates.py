"""Tests for HTML parsing and boilerplate removal. Pages are synthetic, some malformed on purpose."""

import html
import re

from hypothesis import given
from hypothesis import strategies as st

from tallyfold.llm.markup import ParsedPage
from tallyfold.llm.queries import page_texts
from tallyfold.llm.tables import PAGES
from tallyfold.llm.templates import extract_main_text, fit_templates
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_words, with_conflicting_columns

TOKENS = "<p> </p> <div> </div> <li> <b> </b> <a> </a> </body> <hr> x".split()
HTML_TO_TEXT_CASES = {
    None: "",
    "": "",
    " plain  text ": "plain text",
    "<p>a&amp;lt; &#x41;&eacute;<br>b\n\tc<P>d<b>e</b> 1 < 2": "a&lt; Aé b c\n\nde 1 < 2",
    "<title>t</title><script>x='</p>'</script><!-- <p>c --><p title='a>b'>x<style>p{": "x",
    "<header>h</header><nav>n</nav><p>x</p><aside>s</aside><form>f</form><footer>f": "x",
    "out<article><header><h1>t</h1></header><ul><li>a<li>b</ul></article>": "t\n\na\n\nb",
    "<main><p>x <span class='ad'>buy</span>y<button>go</button></p><p hidden>h</main>z": "x y",
    "<article>x</article><div id='readerComments'><article>long comment</article></div>": "x",
    "<div class='has-sidebar'><p>x</p><div class='cookie-notice'>c</div></div>": "x",
    "<form><h1>t</h1><p>the whole page is a form</p></form>": "t\n\nthe whole page is a form",
    "<div><a href=/>Home</a> | <a href=/a/>About</a></div><p>see <a href=x>this</a>": "see this",
    "<div class=header>h</div><div class=post-header>t</div>a<br> <br>b<br>c": "t\n\na\n\nb c",
    "<table><tr><td>a<td>b<tr><td>c</table>": "a\n\nb\n\nc",
    "<div>" * 20_000 + "deep": "deep",
    "<p>many" * 20_000: "\n\n".join(["many"] * 20_000),
}


def extract_texts(spark, pages):
    pages_df = make_df(
        spark, PAGES.schema, [(i, *page) for i, page in enumerate(pages)]
    )
    result = extract_main_text(pages_df, fit_templates(pages_df))
    return [text for _, text in collect_sorted_rows(result, "page_id", "text")]


def make_paragraphs(seed):
    return [" ".join(generate_words(10 * seed + i, 20)) for i in range(3)]


def make_unmarked_page(paragraphs, ad_id):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    header = "<div><div>Site name</div><div>Motto</div></div>"
    return f"{header}{body}<h5>Offer {ad_id}</h5>"


def test_extracts_text_using_markup_only(spark):
    assert extract_texts(spark, [(None, page) for page in HTML_TO_TEXT_CASES]) == list(
        HTML_TO_TEXT_CASES.values()
    )


def test_boilerplate_removal_is_scoped_to_host(spark):
    articles = [
        make_paragraphs(seed) + ["A line that some quote."] * (seed < 8)
        for seed in range(40)
    ]
    articles += [articles[-1]] * 80
    pages = [
        ("http://a.test/", make_unmarked_page(article, i % 5))
        for i, article in enumerate(articles)
    ]
    *cleaned, other_host_text = extract_texts(
        spark, [*pages, ("http://b.test/", make_unmarked_page(["x"], 0))]
    )
    assert cleaned == ["\n\n".join(article) for article in articles]
    assert other_host_text == "Site name\n\nMotto\n\nx\n\nOffer 0"


def test_removes_sitewide_and_rotating_blocks_inside_article(spark):
    pages = [
        f"<article><p>Story {i}<div>Offer {i % 3}</div><p>Quote {i % 3}<p>Follow us!</article>"
        for i in range(9)
    ]
    texts = extract_texts(spark, [("http://a.test/", page) for page in pages])
    assert texts == [f"Story {i}\n\nQuote {i % 3}" for i in range(9)]


def test_removes_unmarked_comments_and_keeps_all_article_sections(spark):
    first = make_paragraphs(0)
    second = make_paragraphs(1)[:2]
    comments = make_paragraphs(2) * 4
    sections = "".join(
        f"<section><p>{'<p>'.join(section)}</section>" for section in (first, second)
    )
    thread = "".join(f"<div><b>Reader</b><p>{comment}</div>" for comment in comments)
    page = f"<div><div><h1>Title</h1><p>Lead</div>{sections}<p>End</div><div>{thread}</div>"
    (text,) = extract_texts(spark, [(None, page)])
    assert text.split("\n\n") == ["Title", "Lead", *first, *second, "End"]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    rows = [(None, "http://a.test/", "<p>same</p>")] * 9
    pages = with_conflicting_columns(
        make_df(spark, PAGES.schema, rows), "text", "host", "sitewide"
    )
    result = extract_main_text(pages, fit_templates(pages))
    assert (
        collect_sorted_rows(result, "text", "host", "sitewide")
        == [("same", "mine", "mine")] * 9
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    texts = dict(collect_sorted_rows(page_texts(spark, dataset_dir), "page_id", "text"))
    for page in PAGES.read(spark, dataset_dir).collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        blocks = (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        assert texts[page.page_id] == "\n\n".join(filter(None, blocks))


@given(st.lists(st.sampled_from(TOKENS)))
def test_parser_preserves_text_for_any_tag_nesting(tokens):
    assert "".join(ParsedPage("".join(tokens)).blocks) == "x" * tokens.count("x")
