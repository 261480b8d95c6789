"""Page layouts that wrap an article in elements with misleading names, made up for the test."""

from __future__ import annotations

import random
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokes.llm import language, quality
from spokes.llm import main_text as main_text_module
from spokes.llm.main_text import main_text, page_blocks

ARTICLE = "<p>" + "The ferry leaves at noon. " * 20 + "</p>"


def _texts(html):
    return [text for path, text, _ in page_blocks(html) if "/-" not in path]


@pytest.mark.parametrize(
    "html",
    [
        f'<div class="overflow-hidden">{ARTICLE}</div>',
        f'<div aria-hidden="false">{ARTICLE}</div>',
        f'<div class="search-engine-history">{ARTICLE}</div>',
        f'<body><form action="/all"><nav>menu</nav>{ARTICLE}<footer>end</footer></form></body>',
        f'<div hidden>a</div><div style="display: none">b</div><div class="site-header">c</div><div id="cookie-notice">d</div><form>e</form>{ARTICLE}',
    ],
)
def test_the_article_alone_is_kept(html):
    assert _texts(html) == [ARTICLE[3:-5]]


def test_a_header_in_an_article_holds_its_title():
    assert _texts(f"<header>site</header><article><header><h1>Ferries</h1></header>{ARTICLE}</article>") == ["Ferries", ARTICLE[3:-5]]


@pytest.mark.parametrize("html", ["<a" * 50_000, "<script" * 20_000, '<a "' * 20_001, "<!" * 50_000, "<a b=c " * 20_000])
def test_tags_that_never_close_take_no_time(html):
    began = time.perf_counter()
    page_blocks(html)
    assert time.perf_counter() - began < 2


@pytest.mark.parametrize("sent_bytes", [main_text_module.SENT_BYTES, -1])
def test_wrapped_articles_survive_the_templates_of_their_host(spark, monkeypatch, sent_bytes):
    monkeypatch.setattr(main_text_module, "SENT_BYTES", sent_bytes)
    pages = [(k, f"http://a.example/{k}", f'<form class="overflow-hidden"><nav>menu</nav><p>{"word " * 40}{k}</p></form>') for k in range(12)]
    got = main_text(spark.createDataFrame([*pages, (12, None, None)], "page_id long, url string, html string")).orderBy("page_id").collect()
    assert [row["text"] for row in got] == [f"{'word ' * 40}{k}" for k in range(12)] + [""]
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_repeated_runs_of_words_match_the_plain_version(spark):
    pick = random.Random(3)
    texts = [" ".join(pick.choices("abcde", k=n)) for n in (0, 1, 2, 3, 4, 9, 40, 200)]
    texts.append(" ".join(f"w{k}" for k in range(300_000)))

    def plain(text):
        words = text.split()
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(runs)
        return len({k + step for k, run in enumerate(runs) if counts[run] > 1 for step in range(3)})

    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {row["doc_id"]: row["n_repeat_words"] for row in quality.text_measures(frame).collect()}
    assert got == {k: plain(text) for k, text in enumerate(texts)}


def test_without_models_all_languages_are_unknown(spark):
    documents = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    found = language.identify_languages(documents, None)
    assert sorted(tuple(row) for row in found.collect()) == [(1, "und", 0.0, False), (2, "und", 0.0, False)]
    assert language.identify_languages(documents.filter(F.lit(False)), None).collect() == []
