"""Tests for main-text extraction from HTML. All test pages are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotwatch.llm import jobs
from lotwatch.llm.html_blocks import BLOCK_TYPE, extract_blocks
from lotwatch.llm.html_text import STOP_WORDS, extract_main_text
from tests.llm.support import frame
from tests.support import read_table_rows, collect_sorted_values

LONG_PARAGRAPH = (
    "The ferry to the isle is late in spring, and the people on the quay have time to talk. "
    * 2
    + "So it goes."
)
GERMAN_PARAGRAPH = (
    "Die Fähre ist nicht mit der Flut gekommen, und die Leute auf dem Kai reden von dem Wetter. "
    * 2
    + "So ist es."
)
MEDIUM_PARAGRAPH = (
    "It is the first of the boats that the town has had in all of its years."
)
KEYWORDS = "ferries islands tickets timetables harbours cabins weather luggage bicycles discounts"
MENU = '<div><a href="/">Home</a> | <a href="/news">All of the news</a> | <a href="/shop">Shop</a></div>'
STORY = f"<p>{LONG_PARAGRAPH}</p><p>End.</p>"
TOLD = f"Late\n{LONG_PARAGRAPH}\nEnd."
COMMENTS = (
    f"<div class='comments'><h2>Comments</h2>{f'<p>{GERMAN_PARAGRAPH}</p>' * 9}</div>"
)
LAYOUTS = {
    "a category like furniture": f"<article class='post category-social-media'><h2>Late</h2>{STORY}</article>",
    "a tag like furniture": f"<article class='post tag-cookies'><h1>Late</h1>{STORY}</article>{COMMENTS}",
    "a furniture word on the article": f"<article class='sponsored'><header><h2>Late</h2></header>{STORY}</article>",
    "a qualified wrapper": f"<div class='layout has-sidebar'><article><h1>Late</h1>{STORY}</article></div>{COMMENTS}",
    "a wrapper without an article": f"<div class='sidebar-layout'><h1>Late</h1>{STORY}</div>{COMMENTS}",
    "a page-wide form": f"<form><nav>{MENU}</nav><div><h2>Late</h2>{STORY}</div>{COMMENTS}</form>",
    "a page-wide form with an article": f"<form>{MENU}<article><h2>Late</h2>{STORY}</article></form>",
    "a linked headline": f"<article><h1><a href='/late'>Late</a></h1>{STORY}</article>",
    "a linked headline without an article": f"{MENU}<div><h1><a href='/late'>Late</a></h1>{STORY}</div>",
    "longer teasers": f"<article><h2>More</h2><p>{GERMAN_PARAGRAPH * 3}</article><article><h1>Late</h1>{STORY}</article>",
    "teasers round a plain story": f"<article><p>{GERMAN_PARAGRAPH}</article><div><h1>Late</h1>{STORY}</div><article>x</article>",
    "a nested comment": f"<article><h2>Late</h2>{STORY}<article><p>{GERMAN_PARAGRAPH * 3}</p></article></article>",
    "unmarked comments": f"<article><h2>Late</h2>{STORY}</article><div>{f'<p>{GERMAN_PARAGRAPH}</p>' * 9}</div>",
    "an unclosed menu": f"<nav>{MENU}<article><h1>Late</h1>{STORY}</article>",
}

CASES = {
    **{name: (page, TOLD) for name, page in LAYOUTS.items()},
    "ids that repeat a heading": (
        f"<article><h1>Late</h1><h2 id='social-impact'>Impact</h2><p>{LONG_PARAGRAPH}</p>"
        "<section id='related-work'><h2>Work</h2><p>None.</p></section><div id='related-posts'>More</div></article>",
        f"Late\nImpact\n{LONG_PARAGRAPH}\nWork\nNone.",
    ),
    "only furniture": (
        f"<div id='cookie-notice'>{LONG_PARAGRAPH}</div>{COMMENTS}<aside><article>{LONG_PARAGRAPH}</article></aside>",
        "",
    ),
    "null": (None, ""),
    "empty": ("", ""),
    "only a menu": (MENU, ""),
    "marked article among furniture": (
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><div id='cookieNotice'>{LONG_PARAGRAPH}</div><main><article>"
        f"<header><h1>Late</h1><p>By a writer</p></header><p>{LONG_PARAGRAPH}<div class='Ad-Slot'>{GERMAN_PARAGRAPH}</div><p>{KEYWORDS}"
        f"<p>End.<form>{LONG_PARAGRAPH}</form><section class='comments'><article>{GERMAN_PARAGRAPH}</article></section></article></main>"
        f"<aside>{GERMAN_PARAGRAPH}</aside><div>{GERMAN_PARAGRAPH}</div><footer>{LONG_PARAGRAPH}</footer>",
        f"Late\n{LONG_PARAGRAPH}\n{KEYWORDS}\nEnd.",
    ),
    "no marks at all": (
        f"{MENU}<div>Sign in</div><div><h2>Late</h2><p>{LONG_PARAGRAPH}</p><p>Yes.</p><p>{GERMAN_PARAGRAPH}</p><p>End.</p></div>"
        f"<div>{KEYWORDS}</div><div>Top</div>{MENU}<div>© The paper of the town and of the island</div>",
        f"Late\n{LONG_PARAGRAPH}\nYes.\n{GERMAN_PARAGRAPH}\nEnd.",
    ),
    "short blocks follow their neighbours": (
        f"<div><p>{LONG_PARAGRAPH}</p></div><ul><li>between<li>good</ul><div><p>{GERMAN_PARAGRAPH}</p></div><div><p>{MEDIUM_PARAGRAPH}</p></div>"
        f"<div><p>on the border</p></div>{MENU}<div><p>{MEDIUM_PARAGRAPH}</p></div>{MENU}",
        f"{LONG_PARAGRAPH}\nbetween\ngood\n{GERMAN_PARAGRAPH}\n{MEDIUM_PARAGRAPH}",
    ),
    "link lists inside an article": (
        f"<article><p>{LONG_PARAGRAPH}</p>{MENU}<p>More</p>{MENU}</article>",
        LONG_PARAGRAPH,
    ),
    "wrappers named like furniture": (
        f"<body class='has-sidebar'><form><div class='with-sidebar'><h1>Late</h1><p>{LONG_PARAGRAPH}</p></div></form>",
        f"Late\n{LONG_PARAGRAPH}",
    ),
    "teasers marked as articles": (
        f"<div class='story'><h1>Late</h1><p>{LONG_PARAGRAPH}</p></div><article><p>Other news</p></article>",
        f"Late\n{LONG_PARAGRAPH}",
    ),
    "references and white space": (
        "<article><p> a&amp;lt;b &#x41;&eacute;&nbsp;\n\t<b>bo</b>ld <a href=x>link</a><br>on<br> <br>next</article>",
        "a&lt;b Aé bold link on\nnext",
    ),
    "unseen text": (
        "<title>t</title><article>a<script>'</p>'</script>b<style>p{}</style><!-- c --><p hidden>d</p>"
        "<p style='display: none'>e<p>f</article>",
        "ab\nf",
    ),
    "broken markup": (
        "</div><article><p>a</i></span><![odd]><p>b &#" + "9" * 5000 + ";",
        "a\nb �",
    ),
    "deep and long": (
        "<article>" + "<div>" * 20_000 + "<p>line" * 20_000,
        "\n".join(["line"] * 20_000),
    ),
}


@pytest.fixture(scope="module")
def extracted(spark):
    names = [*CASES, "unseen text"]
    markup = pa.array([CASES[name][0] for name in names], pa.string())
    pages_df = frame(
        spark,
        page_id=pa.nulls(len(names), pa.int64()),
        url=pa.array(names),
        html=markup,
        text=markup,
    )
    return collect_sorted_values(extract_main_text(pages_df), "url", "text")


@pytest.mark.parametrize("name", CASES)
def test_extracts_main_text(extracted, name):
    assert dict(extracted)[name] == CASES[name][1]


def test_preserves_duplicate_and_null_id_rows(extracted):
    assert len(extracted) == len(CASES) + 1


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <a href=x> <svg> </svg> <br/> <nav> <![ <!-- &# < > x &nbsp;".split()
        )
    )
)
def test_arbitrary_markup_yields_no_empty_blocks(fragments):
    assert all(
        text and n_words
        for text, _, n_words, *_ in extract_blocks("".join(fragments), STOP_WORDS)
    )


def test_job_extracts_exact_article_text_from_sample_pages(spark, medium_data):
    expected = []
    for page in read_table_rows(medium_data, "pages"):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(fragment).split())
            for fragment in fragments
            if fragment.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_values(
        jobs.page_texts(spark, medium_data), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def classify_context_free(block):
    length = len(block["text"])
    stop_word_density = block["n_stop_words"] / block["n_words"]
    in_article = block["zone"] == "article"
    if block["headline"]:
        return "one"
    if block["link_chars"] > (0.6 if in_article else 0.3) * length or (
        "©" in block["text"] and not in_article
    ):
        return "bad"
    if length >= 150 and stop_word_density >= 0.2:
        return "one" if block["doubtful"] else "good"
    if (in_article or block["heading"]) and not block["doubtful"]:
        return "one"
    return (
        "both"
        if length < 60 or block["doubtful"]
        else "one" if stop_word_density >= 0.12 else "bad"
    )


def reference_extraction(page):
    blocks = [
        dict(zip(BLOCK_TYPE.names, row)) for row in extract_blocks(page, STOP_WORDS)
    ]
    blocks = [
        block | {"label": classify_context_free(block)}
        for block in blocks
        if block["zone"] != "furniture"
    ]
    candidates = [
        (block["label"] == "good", len(block["text"]), block["parent"])
        for block in blocks
        if block["label"] != "bad"
    ]
    for block in (
        block
        for block in blocks
        if candidates
        and block["parent"] == max(candidates)[2]
        and block["label"] != "good"
    ):
        if block["label"] != "bad" and len(block["text"]) == max(candidates)[1]:
            block["label"] = "good"
        elif not (block["link_chars"] or "©" in block["text"] or block["doubtful"]):
            block["label"] = "one"
    labels = [block["label"] for block in blocks]
    for index, block in enumerate(blocks):
        boundary_label = "good" if block["zone"] == "article" else "bad"
        contexts = [*labels[index::-1], boundary_label], [
            *labels[index:],
            boundary_label,
        ]
        between_good = all(
            next(label for label in context if label in ("good", "bad")) == "good"
            for context in contexts
        )
        if between_good or any(
            next(label for label in context if label != "one") == "good"
            for context in contexts
        ):
            yield block["text"]


def test_two_pass_extraction_matches_reference_on_generated_pages(spark):
    texts = [
        LONG_PARAGRAPH,
        GERMAN_PARAGRAPH,
        MEDIUM_PARAGRAPH,
        KEYWORDS,
        "Yes.",
        "© Town",
        f"<a href=x>{MEDIUM_PARAGRAPH}</a> {MEDIUM_PARAGRAPH}",
    ]
    fragments = [
        *(f"<{tag}>{text}</{tag}>" for text in texts for tag in ("p", "h2")),
        "<h1>Late</h1>",
        MENU,
        "<article>",
    ]
    fragments += [
        "<div>",
        "<div>",
        "</div>",
        "</div>",
        "</div>",
        "<div id='social-life'>",
        "<div class='ad'>",
    ]
    pages = [
        "".join(random.Random(seed).choices(fragments, k=14)) for seed in range(600)
    ]
    result_df = extract_main_text(
        frame(
            spark,
            page_id=pa.array(range(600)),
            url=pa.array(pages),
            html=pa.array(pages),
        )
    )
    assert collect_sorted_values(result_df, "page_id", "text") == [
        (n, "\n".join(reference_extraction(page))) for n, page in enumerate(pages)
    ]
