"""Tests for main text extraction from HTML. All pages, including their ads and comments, are synthetic."""

import html
import re

import pytest

from ridgepole.llm.extraction import extract_main_text
from ridgepole.llm.queries import page_main_texts
from tests.llm.samples import (
    collect_by_key,
    get_physical_plan,
    generate_text,
    with_extra_columns,
)

A = generate_text(1, 60)
B = generate_text(2, 60)
NOISE = generate_text(3, 60)
MENU = "<div><a href=/>Home</a> | <a href=/x>About us</a></div>"
KEYWORDS = " ".join(f"cheap{n}" for n in range(30))
STORY = f"<h1>Title</h1><p>{A}</p><p>{B}</p>"
STORY_TEXT = f"Title\n{A}\n{B}"
NON_ENGLISH_TEXT = " ".join(["река течёт мимо города"] * 6)

CASES = {
    "null": (None, ""),
    "empty": ("", ""),
    "plain_text": ("just  words", "just words"),
    "only_furniture": (f"{MENU}<footer>{NOISE}</footer>", ""),
    "references_and_space": (
        "<p> caf&eacute;&nbsp;&amp;lt;\n\t&#x1F600; <b>bo</b>ld<br>next 1 < 2 </p>",
        "café &lt; 😀 bold next 1 < 2",
    ),
    "double_break": (f"<div>{A}<br> <br>{B}</div>", f"{A}\n{B}"),
    "silent_parts": (
        f"<title>{NOISE}</title><style>p{{}}</style><script>'</p><p>{NOISE}'</script><!-- <p>{NOISE} -->"
        f"<p>{A}<span class=ad>Buy</span></p><p hidden>{NOISE}</p><select><option>{NOISE}</select>",
        A,
    ),
    "marked_article": (
        f"<body class=has-sidebar><header><h1>Site</h1></header><div>{NOISE}</div><article><header><h1>Title</h1>"
        f"<p>Posted today</header><p>Short.<div class='slot inlineAd'>{NOISE}</div><p>{KEYWORDS}<p>{A}"
        f"<form>{NOISE}</form><ul><li>one<li>two</ul>{MENU}<article>{NOISE}</article></article>"
        f"<section id=comments><article>{NOISE}</article></section><aside>{NOISE}</aside>",
        f"Title\nShort.\n{KEYWORDS}\n{A}\none\ntwo",
    ),
    "article_of_short_blocks": (
        f"{MENU}<article><h1>Hi</h1><p>Yo</article><div>Imprint</div>",
        "Hi\nYo",
    ),
    "unmarked_page": (
        f"<div>{MENU}<div>Buy now</div><div><h1>Title</h1><p>{A}</p><p>Short.</p><blockquote><p>{B}</blockquote>"
        f"<p>The end.</p></div><div>{KEYWORDS}</div><div>Imprint</div></div>",
        f"Title\n{A}\nShort.\n{B}\nThe end.",
    ),
    "prose_beside_the_story": (
        f"<div><p>{NOISE}</p></div><table><tr><td>{MENU}<td><h1>Title</h1><p>{A}<p>{B}</table>",
        f"Title\n{A}\n{B}",
    ),
    "story_beside_its_headline": (
        f"<div><h1>Title</h1><p>{A}</p></div><div><p>{B}</p><p>{B}</p></div>",
        f"Title\n{A}\n{B}\n{B}",
    ),
    "short_at_page_edges": (
        f"<div><div>Welcome</div><div><p>{A}</p></div><div>Imprint</div></div>",
        A,
    ),
    "short_between_bad": (f"{MENU}<p>Top stories</p>{MENU}<p>{A}</p>", A),
    "short_with_its_links": (
        f"<div><p>{A}</p><div><h3>More</h3>{MENU}</div><p>{B}</p></div>",
        f"{A}\n{B}",
    ),
    "links_in_prose": (
        f"<p>{A} <a href=/x>See this.</a> <a name=top>{B}</p>",
        f"{A} See this. {B}",
    ),
    "code_with_comments": (
        f"<article><p>{A}</p><pre>x = 1 <span class=comment># one</span></pre></article>",
        f"{A}\nx = 1 # one",
    ),
    "page_in_a_form": (
        f"<form>{MENU}<article><p>{A}</p></article><p>{NOISE}</p></form>",
        A,
    ),
    "unmarked_page_in_a_form": (
        f"<form>{MENU}<div>{STORY}</div><footer>{NOISE}</footer></form>",
        STORY_TEXT,
    ),
    "wrapper_named_like_furniture": (
        f"<div class=content-sidebar-wrap><div>{STORY}</div><div class=sidebar>{NOISE}</div></div>",
        STORY_TEXT,
    ),
    "nested_wrappers": (
        f"<div class='layout sidebar-right'><article class='post comments-open'><div class=entry-header><h1>Title</h1>"
        f"<p>Posted today</div><p>{A}<p>{B}</article><p>{NOISE}</div>",
        STORY_TEXT,
    ),
    "unclosed_menu": (
        f"<body><nav>{MENU}<article>{STORY}</article></body>",
        STORY_TEXT,
    ),
    "furniture_with_a_top_heading": (
        f"<div class=site-header><h1>Site</h1><p>{NOISE}</div><aside><h1>Us</h1><p>{A}</aside><article></article>",
        "",
    ),
    "long_comments_on_a_short_story": (
        f"<div><h1>Hi</h1><p>Yo</div><div class=comment-list><h1>Talk</h1><p>{NOISE}<p>{A}</div>",
        "Hi\nYo",
    ),
    "teaser_article": (
        f"<main>{STORY}</main><article><h3><a href=/x>Next</a></h3><p>Read on</article>",
        STORY_TEXT,
    ),
    "comments_as_articles": (
        f"<article>{STORY}</article><section><article><p>{NOISE}</article></section>",
        STORY_TEXT,
    ),
    "article_with_a_marked_body": (
        f"<article><h1>Title</h1><div itemprop=articleBody><p>{A}<p>{B}</div></article>",
        STORY_TEXT,
    ),
    "headline_in_a_marked_body": (
        f"<article><div itemprop=articleBody>{STORY}</div></article>",
        STORY_TEXT,
    ),
    "site_name_as_top_heading": (
        f"<h1>Site</h1><p>{NOISE}</p><article><h2>Hi</h2><p>Yo</article>",
        "Hi\nYo",
    ),
    "unmarked_comments": (
        f"<div>{STORY}</div><div><h3>3 Comments</h3>"
        + f"<div><h3>Ann</h3><p>{NOISE}</div>" * 3,
        STORY_TEXT,
    ),
    "trailer_inside_the_article": (
        f"<article><p>{A}<h2>Related posts</h2><p>{NOISE}<h2>Part two</h2><p>{B}<h2>Comments (1)</h2><p>{NOISE}",
        f"{A}\nPart two\n{B}",
    ),
    "chapters_named_like_furniture": (
        f"<article><h2 id=related-work>Related work</h2><p>{A}<section id=Social_life><h2>Social life</h2><p>{B}"
        f"</section><section id=social-links><h2>Follow us</h2><p>{NOISE}</section></article>",
        f"Related work\n{A}\nSocial life\n{B}",
    ),
    "unmarked_notices": (
        f"<div>We use cookies. {NOISE}</div><p>{A}<div>Advertisement</div><p>{B}",
        f"{A}\n{B}",
    ),
    "hidden_by_style": (
        f"<p>{A}<p style='DISPLAY: NONE'>{NOISE}<p style=visibility:hidden>{NOISE}",
        A,
    ),
    "slash_in_a_tag": (
        f"<article><div class='ad'/><p>{A}<div class=ad data-to=/x/>{NOISE}</div></article>",
        A,
    ),
    "unknown_language": (
        f"{MENU}<div><p>{NON_ENGLISH_TEXT}<p>Да.<p>{NON_ENGLISH_TEXT} вниз</div><div>{NON_ENGLISH_TEXT}</div>",
        f"{NON_ENGLISH_TEXT}\nДа.\n{NON_ENGLISH_TEXT} вниз",
    ),
    "broken_markup": (
        f"</div></p><div><p><b>{A}<p>{B}</i></td><![x[ y ]]></div></div></html>",
        f"{A}\n{B}",
    ),
    "endless_markup": (
        f"<p title='a > b'>{A} &#{'9' * 5000};</p>" + "<a x=" * 50_000,
        f"{A} \N{REPLACEMENT CHARACTER}",
    ),
    "headings_under_an_endless_id": (
        f"<div id={'a-' * 100_000}ad>" + "<h2>x</h2>" * 2000 + f"</div><p>{A}",
        A,
    ),
    "deep": ("<div>" * 20_000 + A, A),
    "long": (
        "<article>" + f"<p>{A}</p><p>Yes.</p><p>No.</p>" * 5000,
        "\n".join([A, "Yes.", "No."] * 5000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages_df = spark.createDataFrame(
        [(name, page) for name, (page, _) in CASES.items()], "name string, html string"
    )
    return collect_by_key(extract_main_text(pages_df))


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert (extracted[name].text, extracted[name].n_chars) == (
        CASES[name][1],
        len(CASES[name][1]),
    )


def test_other_columns_pass_through_without_a_shuffle(spark):
    pages_df = spark.createDataFrame(
        [(None, "<p>x</p>")] * 2, "url string, html string"
    )
    result_df = extract_main_text(
        with_extra_columns(pages_df, "text", "n_chars", "blocks")
    )
    assert [row.asDict() for row in result_df.collect()] == [
        {"url": None, "text": "x", "n_chars": 1, "blocks": "mine"}
    ] * 2
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, medium_dir):
    results_by_id = collect_by_key(page_main_texts(spark, medium_dir))
    for page_id, url, page in spark.read.parquet(
        f"{medium_dir}/pages.parquet"
    ).collect():
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected_text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        assert results_by_id.pop(page_id) == (
            page_id,
            url,
            expected_text,
            len(expected_text),
        )
    assert not results_by_id
