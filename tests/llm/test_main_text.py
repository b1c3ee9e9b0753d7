"""Main texts of hand-made pages, and of given pages whose article is marked."""

from __future__ import annotations

import math
import random
import re
from html import unescape

import pytest

from gtmforge.llm.main_text import extract_main_text, main_text, measure, parse

TEXT = "This sentence belongs to the article and is long enough. "
PAGES = {
    "": "",
    "just text": "just text",
    "<p>one<p>two &lt;&amp;&#233;": "one\n\ntwo <&é",
    f"<div class=menu><a href=a>A</a><a href=b>B</a></div><div><h1>T</h1><p>{TEXT}<i>x</i><br>y</p><p> {TEXT}</div>":
        f"T\n\n{TEXT}x y\n\n{TEXT.strip()}",
    f"<main><header><h1>T</h1></header><p>{TEXT}</p><div class='comments'><p>{TEXT}</p></div></main><aside>more</aside>":
        f"T\n\n{TEXT.strip()}",
    f"<div><p>{TEXT}</p><div><p>{TEXT * 3}</p><p>{TEXT * 3}</p></div></div><ul><li><a href=x>link</a><li><a href=y>link</a></ul>":
        "\n\n".join([TEXT.strip(), (TEXT * 3).strip(), (TEXT * 3).strip()]),
    "<script>if (a < b) '</p>'</script><style>p{}</style><!-- <p>no</p> --><p title='a>b'>yes</p><script>never closed": "yes",
    "<p>cut <b": "cut",
    "<nav>menu <div>deep</nav><p>after</p>": "after",
}


LONG = "x" * 300
FIVE = f"<p>{LONG}</p>" * 5
SHORT = f"<p>{'s' * 100}</p>" * 5
BESIDE = {
    "title": (f"<article><h1>{'t' * 60}</h1><div>{FIVE}</div></article>", ["t" * 60, *[LONG] * 5]),
    "linked title": (f"<article><h1><a href=x>Title</a></h1><div>{FIVE}</div></article>", ["Title", *[LONG] * 5]),
    "lead": (f"<article><p>{'l' * 200}</p><div>{FIVE}</div></article>", ["l" * 200, *[LONG] * 5]),
    "no article element": (f"<div><h1>Title</h1><p>Lead</p><div>{FIVE}</div></div>", ["Title", "Lead", *[LONG] * 5]),
    "long and short section": (f"<section>{FIVE}</section><section><p>{LONG}</p></section>", [LONG] * 6),
    "section of short paragraphs": (f"<section>{FIVE}</section><section>{SHORT}</section>",
                                    [*[LONG] * 5, *["s" * 100] * 5]),
    "text in no paragraph": (f"<article>See <a href=x>this</a> first.<div>By A</div><div>{FIVE}</div></article>",
                             ["See this first.", "By A", *[LONG] * 5]),
    "links": (f"<article><div>{FIVE}</div><ul><li><a href=x>more</a></ul><a href=y>next</a> |</article>", [LONG] * 5),
    "scraps outside": (f"<div>Site</div><main><div>{FIVE}</div></main><div><div>(c) Site</div></div>", [LONG] * 5),
}


ADVERT = "Buy our new product today, it is better than all others and you will never want another one. "
CONTAINER = {
    "short parts": (f"<div><div>A short intro line.</div><div>{FIVE}</div><ul><li>one<li>two</ul></div>",
                    ["A short intro line.", *[LONG] * 5, "one", "two"]),
    "short parts beside paragraphs": (f"<div>A short intro line.</div>{FIVE}<ul><li>one<li>two</ul>",
                                      ["A short intro line.", *[LONG] * 5, "one", "two"]),
    "column": (f"<article>{FIVE}</article><div class=right-column><h3>Popular</h3><p>{ADVERT}</p></div>", [LONG] * 5),
    "advert": (f"<p>{ADVERT}</p><article><div>{FIVE}</div></article><div>{ADVERT}</div>", [LONG] * 5),
    "advert without article element": (f"<p>{ADVERT}</p><div>{FIVE}</div>", [LONG] * 5),
    "readers": (f"<article>{FIVE}<div class=comment-list><h3>Two comments</h3><p>{LONG}</p></div></article>", [LONG] * 5),
}


@pytest.mark.parametrize("name", CONTAINER)
def test_the_article_is_kept_whole_and_nothing_else(name):
    html, lines = CONTAINER[name]
    assert main_text(html) == "\n\n".join(lines)


def test_densities_equal_plain_sums():
    """Characters, tags and densities of random pages, each subtree counted by itself."""
    rng = random.Random(2)
    for _ in range(30):
        parts = [rng.choice(("<div>", "</div>", "<a href=x>", "</a>", "<p>", "<b>", "</b>", "word ", "longer text ")) for _ in range(80)]
        root = parse("".join(parts))
        elements = measure(root)

        def below(x, linked=False):
            linked |= x.name == "a"
            sums = [0, 0, 0, 0]
            for c in x.children:
                more = (len(c.strip()), linked * len(c.strip()), 0, 0) if isinstance(c, str) else [
                    a + b for a, b in zip(below(c, linked), (0, 0, 1, linked or c.name == "a"))]
                sums = [a + b for a, b in zip(sums, more)]
            return sums
        chars, linked, _, _ = below(root)
        for x in elements:
            c, lc, t, lt = below(x)
            lt += x.name == "a"
            assert (x.chars, x.link_chars, x.tags, x.link_tags) == (c, lc, t, lt)
            if c:
                base = math.log(c / max(c - lc, 1) * lc + linked / chars * c + math.e)
                density = c / max(t, 1) * math.log(c / max(lc, 1) * max(t, 1) / max(lt, 1) + 1) / math.log(base + 1)
                assert x.density == pytest.approx(density)
            assert x.total == pytest.approx(sum(k.density for k in x.children if not isinstance(k, str)))


LABELLED = {
    "section": (f"<article><p>{LONG}</p><section id='related-work'><h2>Related work</h2><p>Some.</p></section></article>",
                [LONG, "Related work", "Some."]),
    "long part without heading": (f"<main><p>{LONG}</p><div class=social-history>{FIVE}</div></main>", [LONG] * 6),
    "heading": (f"<article><h2 id=social-history>One</h2>{FIVE}<h2 id='advertising'>Two</h2>{FIVE}</article>",
                ["One", *[LONG] * 5, "Two", *[LONG] * 5]),
    "heading outside": (f"<div><h2 id=advertising>One</h2>{FIVE}</div>", ["One", *[LONG] * 5]),
    "header": (f"<article><div class='entry-header'><h1>Title</h1></div><div>{FIVE}</div></article>", ["Title", *[LONG] * 5]),
    "within a line": ("<article><p>an <span class='ad-hoc'>ad hoc</span> test</article>", ["an ad hoc test"]),
    "furniture": (f"<article>{FIVE}<div class='share-bar'>Share this</div><div class='x related'><p>{LONG}</p></div>"
                  f"<div class='related-posts'><h3>More</h3><a href=x>{LONG}</a></div></article>", [LONG] * 5),
    "furniture outside": (f"<div class='site-footer'><p>{LONG}</p></div><main>{FIVE}</main>", [LONG] * 5),
}


@pytest.mark.parametrize("name", LABELLED)
def test_labels_that_name_furniture(name):
    html, lines = LABELLED[name]
    assert main_text(html) == "\n\n".join(lines)


@pytest.mark.parametrize("name", BESIDE)
def test_parts_beside_the_densest_element(name):
    html, lines = BESIDE[name]
    assert main_text(html) == "\n\n".join(lines)


@pytest.mark.parametrize("html", PAGES)
def test_pages(html):
    assert main_text(html) == PAGES[html]


def test_deep_and_broken_pages_end():
    assert main_text("<div>" * 50_000 + "deep") == "deep"
    assert main_text("<a href=\"" * 20_000) == ""


def test_given_pages(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    for page, row in zip(pages.orderBy("page_id").collect(), extract_main_text(pages).orderBy("page_id").collect()):
        inside = page.html.partition("<article>")[2].partition("</article>")[0].replace("<br>", " ")
        lines = [" ".join(unescape(re.sub("<.*?>", "", b)).split()) for b in re.split("</?(?:p|h1)>", inside)]
        assert row.text == "\n\n".join(filter(None, lines)) and row.n_chars == len(row.text)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (1, None, None, "x"), (None, "u", "<p>a", "x")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, None, "", 0), (1, None, "", 0), (None, "u", "a", 1)]
    assert extract_main_text(pages.limit(0)).count() == 0
