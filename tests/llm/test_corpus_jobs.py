"""Corpus operators on small invented texts: odd rows, empty tables, and plain versions of each result."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokes.llm import (
    decontamination,
    language,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    shingle_frequencies,
    url_reputation,
)
from spokes.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, node string, band long, root long, size long"


def _prose(seed: int, words: int, letters: str = "abcdefghij") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(letters, k=pick.randint(2, 8))) for _ in range(words))


def _documents(spark, texts):
    """Texts with extra columns whose names the operators also use."""
    rows = [(k, text, "en", f"s{k % 3}", "x", 1, 2, 3) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(2)


@pytest.fixture(scope="module")
def odd_texts():
    long = _prose(1, 300)
    words = long.split()
    near = " ".join([*words[:150], "changed", *words[151:]])
    other = _prose(2, 400, "klmnopqrst")
    return [
        None, "", " ", "!!!", "one", long, long, near, other, "intro " + long[100:700] + " " + other[:500], "a" * 3000, "ab " * 900,
        "mail ann.lee@mail.example.com from 10.2.3.4 é 4026083977531332 or +1 (017) 555-7713", _prose(3, 30_000), "ÉÀ ß Σ 漢字 \x1c",
    ]


def _by_id(frame):
    return {row["doc_id"]: row for row in frame.collect()}


def test_document_operators_on_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    for found in (
        near_duplicates.near_duplicate_classes(none), personal_data.personal_data_summary(none), repeated_passages.remove_repeated_passages(none),
        decontamination.contamination(none, benchmark), quality.judge_quality(none), sharding.hilbert_shards(none, ["source", "size"]),
        packing.pack_documents(none, tokenizer_file()),
    ):
        assert found.collect() == []
    with pytest.raises(ValueError, match="no text has a language"):
        language.learn_languages(none)


def test_near_duplicates_join_copies_and_edited_texts(spark, odd_texts):
    found = {k: row["class_id"] for k, row in _by_id(near_duplicates.near_duplicate_classes(_documents(spark, odd_texts))).items()}
    assert found == {k: 5 if k in (5, 6, 7) else k for k in range(len(odd_texts))}


def test_a_text_finds_its_class_though_another_text_stands_for_the_band(spark):
    words = _prose(4, 400).split()
    chain = [" ".join([f"new{n}" for n in range(12 * k)] + words[12 * k :]) for k in range(6)]  # neighbours are alike, the ends are not
    found = _by_id(near_duplicates.near_duplicate_classes(_documents(spark, chain)))
    assert {row["class_id"] for row in found.values()} == {0}


def test_near_copies_are_found_among_many_texts_from_one_form(spark):
    """Pages filled in from one form share most words, but only two versions of one page are alike."""
    form = _prose(1, 256).split()
    texts = []
    for page in range(200):
        words = form[:128] + _prose(1000 + page, 40).split() + form[128:]
        texts += [" ".join(words), " ".join("changed" if k % 60 == 20 else word for k, word in enumerate(words))]
    classes = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_classes(_documents(spark, texts)).collect()}
    assert classes == {doc: doc - doc % 2 for doc in range(len(texts))}


def test_texts_that_only_share_a_form_are_no_near_duplicates(spark):
    """Four fifths of the shingles of two pages are the form's, but many documents have those."""
    form = _prose(1, 300)
    pages = [f"{form} {_prose(1000 + page, 30)}" for page in range(60)]
    found = _by_id(near_duplicates.near_duplicate_classes(_documents(spark, pages)))
    assert {k: row["class_id"] for k, row in found.items()} == {k: k for k in range(60)}


def test_shingle_frequencies_are_counted_over_all_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_frequencies, "RANGE_BYTES", 1000)  # several ranges of hashes
    texts = [None, "", "few words", *(" ".join(_prose(seed, 60) for seed in range(k, k + 3)) for k in range(40))]
    parts = [Counter(zip(*(text.split()[k:] for k in range(5)), strict=False)) if text and len(text.split()) > 4 else Counter([text] if text else []) for text in texts]
    having = Counter(shingle for part in parts for shingle in part)
    blocks, total = shingle_frequencies.blocks_with_frequencies(_documents(spark, texts).select("doc_id", "text"))
    found = {}
    for row in blocks.collect():
        batch = pa.RecordBatch.from_pydict({"rows": pa.array([bytes(row["rows"])], pa.binary()), "counts": [row["counts"]]})
        for rows, _, _, frequencies, begins in shingle_frequencies.read_blocks([batch]):
            found |= {doc: frequencies[begins[k] : begins[k + 1]].tolist() for k, doc in enumerate(rows.column(0).to_pylist())}
    assert total == len(texts)
    assert found == {doc: [having[shingle] for shingle in part] for doc, part in enumerate(parts)}


def test_near_duplicate_pairs_equal_a_comparison_of_all_texts(spark):
    texts = []
    for family in range(12):
        words = _prose(family, 200).split()
        for copy in range(8):
            pick = random.Random(100 * family + copy)
            edits = pick.sample(range(200), pick.randint(0, 8))
            texts.append(" ".join("edited" if k in edits else word for k, word in enumerate(words)))
    shingles = [Counter(tuple(text.split()[k : k + 5]) for k in range(196)) for text in texts]
    having = Counter(shingle for text in shingles for shingle in text)

    def weight(counts):
        return sum(n * (1 + math.log((len(texts) + near_duplicates.PRIOR_DOCUMENTS + 1) / (having[shingle] + 1))) for shingle, n in counts.items())

    alike = {
        (a, b) for a in range(len(texts)) for b in range(a + 1, len(texts))
        if weight(shingles[a] & shingles[b]) >= near_duplicates.SIMILARITY * weight(shingles[a] | shingles[b])
    }
    classes = list(range(len(texts)))
    for a, b in alike:
        classes = [classes[a] if known == classes[b] else known for known in classes]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(_documents(spark, texts)).collect()}
    assert len(alike) > 50
    assert sum(found[a] == found[b] for a, b in alike) >= 0.9 * len(alike)  # sampling may miss a few
    assert all(classes[a] == classes[b] for a, b in found.items())  # nothing else is joined


def test_consistent_samples_agree_as_often_as_weights_overlap():
    shingles = np.arange(1, 61, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one, other = np.ones(60), np.ones(60)
    one[:20], other[:20], other[40:] = 3.0, 0.5, 2.0
    samples = near_duplicates.weighted_samples(np.tile(shingles, 2), np.append(one, other), np.array([0, 60, 120]), 4000)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((samples[0] == samples[1]).mean() - expected) < 0.03


@pytest.mark.parametrize("hot_runs", [0, repeated_passages.HOT_RUNS])  # no run is hot, or all are
def test_repeated_passages_equal_a_search_over_all_starts(spark, odd_texts, monkeypatch, hot_runs):
    monkeypatch.setattr(repeated_passages, "HOT_RUNS", hot_runs)
    data = [(text or "").encode() for text in odd_texts]
    counts = Counter(x[k : k + 400] for x in data for k in range(len(x) - 399))
    found = _by_id(repeated_passages.remove_repeated_passages(_documents(spark, odd_texts)))
    for k, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for start in range(len(text) - 399):
            if counts[text[start : start + 400]] > 1:
                gone[start : start + 400] = True
        assert (found[k]["n_bytes"], found[k]["n_removed"]) == (len(text), int(gone.sum())), k
    assert found[6]["n_removed"] == len(data[6]) and found[13]["n_removed"] == 0


def test_texts_are_returned_without_their_repeated_passages(spark):
    passage = _prose(8, 120)[:450]
    texts = [f"before {passage} after", f"{passage}! end", "é" + "x" * 500, "ĩ" + "x" * 500, None]
    cut = _by_id(repeated_passages.cut_repeated_passages(_documents(spark, texts)))
    found = _by_id(repeated_passages.remove_repeated_passages(_documents(spark, texts)))
    assert [found[k]["text"] for k in range(5)] == ["before  after", "! end", "\ufffd", "\ufffd", ""]
    assert [tuple(x) for x in cut[0]["spans"]] == [(7, 457)]
    for k, text in enumerate(texts):
        data = (text or "").encode()
        removed = b"".join(data[start:end] for start, end in cut[k]["spans"])
        assert len(cut[k]["kept"]) + len(removed) == len(data) == found[k]["n_bytes"]
        assert found[k]["kept_sha256"] == hashlib.sha256(cut[k]["kept"]).hexdigest()


def test_a_passage_between_many_different_texts_is_found_without_sorting_them_at_once(spark, monkeypatch):
    search, most = repeated_passages._sort_surroundings, 20_000

    def bounded(batches):
        held = Counter()
        for batch in batches:
            for string, size in zip(batch["string"].to_pylist(), batch["size"].to_pylist(), strict=True):
                held[string] += size
            assert max(held.values()) <= most
            yield from search([batch])

    monkeypatch.setattr(repeated_passages, "SORT_BYTES", most)
    monkeypatch.setattr(repeated_passages, "_sort_surroundings", bounded)
    passage = _prose(5, 120)[:450]
    texts = [_prose(100 + k, 80, "klmnopqrst") + "<" + passage + ">" * (k % 2) + _prose(300 + k, 80, "klmnopqrst") for k in range(100)]
    found = _by_id(repeated_passages.remove_repeated_passages(_documents(spark, texts)))
    data = [text.encode() for text in texts]
    counts = Counter(x[k : k + 400] for x in data for k in range(len(x) - 399))
    for k, text in enumerate(data):
        gone = {at for start in range(len(text) - 399) if counts[text[start : start + 400]] > 1 for at in range(start, start + 400)}
        assert found[k]["n_removed"] == len(gone) >= 451


def test_suffix_sort_is_lexicographic_inside_groups():
    pick = np.random.default_rng(5)
    data = pick.integers(0, 2, 600).astype(np.uint8)
    groups = np.sort(pick.integers(0, 9, 500))
    starts = repeated_passages.SuffixOrder(data, 40).sort(np.arange(500), groups)
    keys = [(group, data[start : start + 40].tobytes()) for group, start in zip(groups, starts, strict=True)]
    assert keys == sorted(keys) and sorted(starts) == list(range(500))


def test_contamination_equals_a_search_for_every_window(spark, odd_texts):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, " ".join(odd_texts[5].split()[20:45]).upper()), (2, "One"), (3, None), (4, " "), (5, _prose(9, 20)), (6, "ab " * 12)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {size: _by_id(decontamination.benchmark_matches(_documents(spark, odd_texts), benchmark, pass_bytes=size)) for size in (50, 10**6)}
    summary = _by_id(decontamination.contamination(_documents(spark, odd_texts), benchmark))
    for k, text in enumerate(odd_texts):
        own = words.findall((text or "").lower()) if k != 14 else []
        hit, names = set(), set()
        for item, passage in items:
            item_words = words.findall((passage or "").lower())
            for start in range(max(1, len(item_words) - 9) if item_words else 0):
                window = item_words[start : start + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        names.add(str(item))
                        hit |= set(range(at, at + len(window)))
        assert (summary[k]["n_hit"], summary[k]["n_items"]) == (len(hit), len(names)), k
        assert sorted(map(tuple, found[50][k]["matches"])) == sorted(map(tuple, found[10**6][k]["matches"]))


def test_personal_data_is_found_and_masked(spark, odd_texts):
    masked = _by_id(personal_data.mask_personal_data(_documents(spark, odd_texts)))
    assert masked[12]["text"] == "mail <EMAIL> from <IP> é <CARD> or <PHONE>"
    assert all(masked[k]["text"] == text for k, text in enumerate(odd_texts) if k != 12)
    spans = personal_data.find_spans('x@y.co 1.2.3.4.5 token = "0a1b2c3d4e5f" 256.1.1.1 https://h.example/?id=7')  # made up
    assert [kind for kind, _, _ in spans] == ["email", "ip", "account", "url"]


@pytest.mark.parametrize(("text", "found"), [  # all made up
    ("IBAN DE89 3704 0044 0532 0130 00 at once", "DE89 3704 0044 0532 0130 00"), ("iban: BE68 5390 0754 7034 with", "BE68 5390 0754 7034"),
    ("account number: 12345678.", "12345678"), ("Passport no. X1234567", "X1234567"), ('"account_number": "12345678"', "12345678"),
    ("the password is tree-2024-x", "tree-2024-x"), ("IBAN DE88 3704 0044 0532 0130 00", None), ("account notes 12345678", None),
])
def test_identifiers_are_found_behind_words_and_in_groups(text, found):
    assert [text[start:end] for kind, start, end in personal_data.find_spans(text) if kind == "account"] == ([found] if found else [])


def test_languages_are_told_apart_on_texts_left_out(spark):
    letters = {"aa": "aeiounrst", "bb": "aekilmopu", "cc": "bcdfgxyzw"}
    texts = [(k, _prose(k, 60, x), lang) for lang, x in letters.items() for k in range(40)]
    models = language.learn_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    unseen = [(100 * k + n, _prose(1000 + n, 40, x)) for k, x in enumerate(letters.values()) for n in range(20)] + [(900, None), (901, "12 !"), (902, "а б в " * 90)]
    found = _by_id(language.identify_languages(spark.createDataFrame(unseen, "doc_id long, text string"), models))
    assert all(found[100 * k + n]["lang_pred"] == lang for k, lang in enumerate(letters) for n in range(20))
    assert [(found[k]["lang_pred"], found[k]["accepted"]) for k in (900, 901)] == [("und", False)] * 2
    assert not found[902]["accepted"]  # letters that no language has


def test_quality_measures_count_repeated_runs(spark, odd_texts):
    found = _by_id(quality.judge_quality(_documents(spark, odd_texts)))
    assert found[11]["n_words"] == found[11]["n_repeat_words"] == 900
    assert [found[k]["kept"] for k in (0, 1, 2, 4, 5, 11)] == [False, False, False, False, True, False]


def test_pieces_fill_sequences_and_keep_all_tokens(spark, odd_texts):
    rows = packing.pack_documents(_documents(spark, odd_texts), tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for k, text in enumerate(odd_texts):
        assert sum(r["length"] for r in rows if r["doc_id"] == k) == len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1
    sequences: dict = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= packing.CAPACITY


def test_exchanges_try_every_one_and_two_items_of_a_bin():
    lengths = np.random.default_rng(4).integers(1, 60, 80)
    groups = packing._one_or_two(lengths, set(range(80)))
    pairs = {int(lengths[x] + lengths[y]) for x in range(80) for y in range(x)}
    assert set(groups) == pairs | set(lengths.tolist())
    assert all(len(set(items)) == len(items) and lengths[list(items)].sum() == size for size, items in groups.items())


def test_exchanges_empty_bins_that_best_fit_leaves():
    lengths = np.random.default_rng(0).integers(300, 1000, 3000)
    bins = packing.best_fit(lengths, 2048)
    fewer = packing.exchange(lengths, bins, 2048)
    assert np.bincount(fewer, lengths).max() <= 2048
    assert len(set(fewer)) < len(set(bins))


def test_hilbert_shards_are_even_and_the_curve_has_no_jumps(spark, odd_texts):
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(sharding.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    rows = sharding.hilbert_shards(_documents(spark, odd_texts), ["source", "lang"], 4).collect()
    slots = {shard: sorted(r["slot"] for r in rows if r["shard"] == shard) for shard in range(4)}
    assert sorted(map(len, slots.values())) == [3, 4, 4, 4] and all(v == list(range(len(v))) for v in slots.values())


def test_urls_follow_the_longest_rule_and_then_the_host(spark):
    urls = [None, "no scheme", "https://A.Example.org/en/12?x", "http://x.org", "http://a.org/b#c", "http://bad.net/7"] + [f"http://bad.net/{k}" for k in range(100, 160)]
    urls += [f"http://h{k % 6}.fine.com/{k}" for k in range(200, 260)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, k >= 66) for k in range(6, 126)], "page_id long, good boolean")
    found = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages, outcomes).orderBy("page_id").collect()]
    assert found[:6] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/en/12", "example.org/en/1", "block"),
        ("x.org", "", None, "allow"), ("a.org", "/b", "org/", "allow"), ("bad.net", "/7", None, "block"),
    ]


def test_hosts_are_judged_by_the_text_of_their_pages(spark):
    # made-up spam: every word carries symbols
    prose = [_prose(k, 80) for k in range(60)]
    pages = [(k, "http://good.co.uk/1", f"<style>{'$$$ ' * 90}</style><p class='a'>{text}</p>") for k, text in enumerate(prose)]
    pages += [(100 + k, "http://spam.co.uk/1", f"<p>{text.replace(' ', '$$$ &amp;&amp; ')}</p>") for k, text in enumerate(prose)]
    pages += [(200, "http://spam.co.uk/2", None), (201, "http://new.co.uk/", "<p>short"), (201, "http://new.co.uk/", "<p>short"), (None, None, "")]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("good", F.lit(1))
    outcomes = url_reputation.page_outcomes(pages)
    found = url_reputation.judge_urls(pages, outcomes).collect()
    assert len(found) == len(pages.collect())
    assert {(r["host"], r["verdict"]) for r in found} == {("good.co.uk", "allow"), ("spam.co.uk", "block"), ("new.co.uk", "allow"), ("", "allow")}
    assert url_reputation.judge_urls(pages.limit(0), outcomes.limit(0)).isEmpty()


def test_domains_are_registered_under_country_sections_too(spark):
    hosts = {"a.b.co.uk": ("co.uk", "b.co.uk"), "x.example.com": ("com", "example.com"), "localhost": ("localhost", "localhost"), "": ("", ""), "de.fr": ("fr", "de.fr")}
    rows = spark.createDataFrame([(host,) for host in hosts], "host string")
    found = rows.select("host", url_reputation.suffix_of(F.col("host")), url_reputation.domain_of(F.col("host"))).collect()
    assert {row[0]: (row[1], row[2]) for row in found} == hosts


def test_main_text_leaves_out_what_pages_share(spark):
    page = "<body><nav><a href='/'>Home</a></nav><div>Our paper, since 1900</div><article><h1>T{0} &amp; x</h1><p>Some <b>bold</b> text of this page<br>{0}<p>End {0}</article><div class=comments>Hi {0}</div></body>"
    pages = spark.createDataFrame([(k, "http://h.example/", page.format(k)) for k in range(9)] + [(9, None, None), (10, "x", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_text.main_text(pages.withColumn("host", F.lit(1))).collect()}
    assert found == {k: f"T{k} & x\n\nSome bold text of this page {k}\n\nEnd {k}" for k in range(9)} | {9: "", 10: ""}


@pytest.mark.parametrize("note", ["", "<p>Copy {0}</p>"])  # equal pages, and pages that differ in a line
def test_copies_of_an_article_keep_its_title_and_lists(spark, note):
    prose = _prose(6, 50)
    article = f"<h1>Title</h1><p>{prose}</p><h2>Part</h2><ul><li>One</li></ul>{note}"
    pages = [(k, "http://h.example/", f"<body><div>Our paper</div><article>{article.format(k)}</article></body>") for k in range(20)]
    found = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all("\n\n".join(["Title", prose, "Part", "One"]) in text for text in found.values())


def test_pipeline_drops_copies_and_packs_the_rest(spark, odd_texts):
    import corpus_pipeline

    docs = _documents(spark, odd_texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == [k for k in range(len(odd_texts)) if k not in (6, 7)]
    assert os.environ["TOKENIZER_DIR"] in tokenizer_file()


def test_corpus_pipeline_keeps_pages_that_only_share_a_form(spark):
    import corpus_pipeline

    form = _prose(1, 300)
    docs = _documents(spark, [f"{form} {_prose(2000 + page // 2, 30)}" for page in range(60)])  # each page twice
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 60, 2))
