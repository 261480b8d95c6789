"""Divergence of sources against a plain version in whole numbers, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from spokes.llm import source_divergence as divergence
from spokes.llm.source_divergence import SCALE, source_divergence

SCHEMA = "text string, lang string, source string, term string, n long, total long, item long"


def _plain(rows):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        lowered = re.sub("[A-Z]", lambda found: found[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in documents:
        kept = [term for term, n in documents[lang].items() if n >= 10]
        groups = {source: found for (name, source), found in counts.items() if name == lang}

        def shares(found, kept=kept):
            total = sum(found[term] for term in kept)
            return {term: 1 + SCALE * (found[term] + 2) // (total + 2 * len(kept)) for term in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum(groups.values(), Counter()))
        known = {source: shares(found) for source, found in groups.items()}
        for source, own in known.items():
            pairs = [(other, sum(apart(own[term], theirs[term]) for term in kept)) for other, theirs in known.items() if other != source]
            terms = [(term, apart(own[term], whole[term])) for term in kept if groups[source][term] and own[term] > whole[term]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[:most]
                out += [(lang, source, part, item, value, rank + 1) for rank, (item, value) in enumerate(ranked)]
    return sorted(out)


def _rows():
    pick = random.Random(8)
    words = [f"{a}{b}" for a in "abcdeéß漢" for b in ("X", "y", "zz", "\U0001f600")]
    rows = [(" ".join(pick.choices(words, k=pick.randint(1, 30))) + "_1", pick.choice(["en", "de", None]), pick.choice(["s1", "s2", "s3", None])) for _ in range(160)]
    odd = [(None, "en", "empty"), ("", "fr", "s1"), ("rare words", "fr", "s2"), ("word", "it", "alone"), ("aX " * 3000, "en", "s1")]
    return rows + odd + rows[:5]


def _frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1, 2, 3) for row in rows], SCHEMA).repartition(4)


def test_distances_and_terms_match_the_plain_version(spark):
    rows = _rows()
    assert sorted(tuple(row) for row in source_divergence(_frame(spark, rows)).collect()) == _plain(rows)


def test_small_blocks_give_the_same_counts(spark):
    rows = _rows()
    assert sorted(tuple(row) for row in source_divergence(_frame(spark, rows), block_terms=20).collect()) == _plain(rows)


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "Eins zwei3drei ÉÀ  ß" * 9
    whole = [term for terms in divergence._terms(text.encode()) for term in terms]
    monkeypatch.setattr(divergence, "PIECE_BYTES", 5)
    assert [term for terms in divergence._terms(text.encode()) for term in terms] == whole


def test_an_empty_table_gives_an_empty_one(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
