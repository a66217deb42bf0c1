import random
import re
from html import unescape
from itertools import product

import pytest
from pyspark.sql.functions import lit

from crm_lake.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    main_text,
    train_block_classifier,
)
from crm_lake.llm.min_cut import find_source_side
from crm_lake.llm.queries import page_texts
from tests.llm.support import documents
from tests.support import rows

SCHEMA = "page_id long, html string"
# All pages, notices and reader comments are synthetic test data.
FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, after a winter in which storms had torn away most of the old wooden pier. "
    * 2
)
SECOND_PARAGRAPH = "Fishing crews said that the new wall, though plain to look at, would let them land their catch in any wind."
BOILERPLATE_PARAGRAPH = "This paragraph is long enough to pass for prose, and ends like a sentence, but is no part of the story."
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>At last.</p><h2>Reactions</h2><p>{SECOND_PARAGRAPH}</p>"
EXPECTED_TEXT = f"Harbour reopens\n{FIRST_PARAGRAPH.strip()}\nAt last.\nReactions\n{SECOND_PARAGRAPH}"
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>The Courier</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
        <aside><p>{BOILERPLATE_PARAGRAPH}</p></aside></main><footer><p>{BOILERPLATE_PARAGRAPH}</p></footer>""",
    "classes": f"""<div class="cookieBar">{BOILERPLATE_PARAGRAPH}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}</div>
        <div id="sidebar"><p>{BOILERPLATE_PARAGRAPH}</p></div></div>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><p>{BOILERPLATE_PARAGRAPH}</p></div><div>© 2026. All rights reserved.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Privacy policy</table>",
    "long comments": f'<article>{ARTICLE_HTML}<section id="comments">{f"<article><p>{BOILERPLATE_PARAGRAPH}</p></article>" * 30}</section></article>',
    "advert within": "<article>"
    + ARTICLE_HTML.replace("<h2>", f'<div class="ad">{BOILERPLATE_PARAGRAPH}</div><h2>')
    + "</article>",
    "form around": f"<form><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div></form><form><label>Search the site</label></form>",
    "own header": "<article>"
    + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace("</h1>", "</h1></header>")
    + "</article>",
    "hidden": f"""<title>No</title><style>p {{}}</style><article>{ARTICLE_HTML}<script>s = "</p>no"</script><!-- no -->
        <p hidden>{BOILERPLATE_PARAGRAPH}</p><div style="display: none">{BOILERPLATE_PARAGRAPH}</div><![bogus[ no ]]><button>Print</button>""",
}


@pytest.fixture(scope="module")
def trained(spark, sample_dir) -> dict[str, float]:
    return train_block_classifier(
        spark.read.parquet(f"{sample_dir}/pages.parquet"), max_pages=100
    )


def test_min_cut_cost_matches_brute_force():
    rng = random.Random(1)
    for _ in range(200):
        terminal_weights = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]

        def compute_cut_cost(labels) -> int:
            terminal_cost = sum(
                abs(weight)
                for weight, label in zip(terminal_weights, labels)
                if (weight > 0) != label
            )
            return terminal_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            )

        assert compute_cut_cost(find_source_side(terminal_weights, edges)) == min(
            map(compute_cut_cost, product([False, True], repeat=7))
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout, trained):
    assert (
        main_text(LAYOUTS[layout])
        == main_text(LAYOUTS[layout], trained)
        == EXPECTED_TEXT
    )


def test_keeps_single_link_between_paragraphs_but_drops_link_list():
    page = f'<div><p>{FIRST_PARAGRAPH}<p><a href="/r">The full report</a><p>{SECOND_PARAGRAPH}{NAV_LINKS_HTML}</div>'
    assert (
        main_text(page)
        == f"{FIRST_PARAGRAPH.strip()}\nThe full report\n{SECOND_PARAGRAPH}"
    )


def test_html_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    page = "<article><p> caf&eacute; &amp;lt; &#x41;&#66;\n\t<b>bo</b>ld<br>line<br><br>next<ul><li>one<li>two</ul>a < b"
    assert main_text(page) == "café &lt; AB bold line\nnext\none\ntwo\na < b"


def test_training_updates_only_text_feature_weights(spark, trained):
    assert (
        trained["length"] > PRIOR_WEIGHTS["length"]
        and trained["in_story"] == PRIOR_WEIGHTS["in_story"]
    )
    assert (
        train_block_classifier(documents(spark, [(1, None)], SCHEMA)) == PRIOR_WEIGHTS
    )


def test_returns_text_for_every_edge_case_page(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}"),
        (4, "\U0001d11e"),
        (4, "\U0001d11e"),
        (None, "<div>" * 5000 + FIRST_PARAGRAPH),
    ]
    pages_df = documents(
        spark, [*pages, (5, f"<p>{SECOND_PARAGRAPH}" * 20_000)], SCHEMA
    ).withColumn("text", lit(1))
    assert rows(extract_main_text(pages_df), "page_id", "n_chars") == [
        (None, len(FIRST_PARAGRAPH) - 1),
        *[(1, 0), (2, 0), (3, 0), (4, 1), (4, 1)],
        (5, 20_000 * (len(SECOND_PARAGRAPH) + 1) - 1),
    ]
    empty_df = documents(spark, [], SCHEMA)
    assert extract_main_text(empty_df, train_block_classifier(empty_df)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p)>", re.search(r"<article>(.*)</article>", html, re.S)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = rows(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html")
    assert rows(page_texts(spark, sample_dir), "page_id", "text") == [
        (page_id, extract_article(html)) for page_id, html in pages
    ]
