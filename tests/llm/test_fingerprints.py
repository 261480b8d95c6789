"""Linked fingerprints against a plain version of the same definition, on texts made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from spokes.llm import fingerprints
from spokes.llm.fingerprints import DISTANCE, fingerprint, linked_fingerprints

SCHEMA = "doc_id long, text string, bits string, node string, part long, root long, n long"


def _documents(spark, texts):
    """Texts with extra columns whose names the operator also uses."""
    return spark.createDataFrame([(k, text, "x", "y", 1, 2, 3) for k, text in enumerate(texts)], SCHEMA).repartition(3)


def _plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def _plain_components(found):
    root = list(range(len(found)))
    for _ in found:
        for one, x in enumerate(found):
            root[one] = min(root[other] for other, y in enumerate(found) if (x ^ y).bit_count() <= DISTANCE)
    return root


def _texts():
    pick = random.Random(5)
    base = [f"word{pick.randrange(400)}" for _ in range(900)]
    edited = []
    for _ in range(25):
        words = edited[-1].split() if edited else list(base)
        for _ in range(3):
            words[pick.randrange(len(words))] = f"other{pick.randrange(90)}"
        edited.append(" ".join(words))
    odd = [None, "", " \t\n", "one", "ONE", "ÉÀ ß Σ\x1c漢字 x", "a b c", "a b c d", "A  b\nc d", "a b c d e", "ab " * 500]
    return [*odd, *edited, *edited[:3], *(" ".join(pick.choices(base, k=pick.randint(3, 9))) for _ in range(40))]


def test_components_match_the_plain_version(spark):
    texts = _texts()
    want = [_plain_fingerprint(text) for text in texts]
    rows = sorted(tuple(row) for row in linked_fingerprints(_documents(spark, texts)).collect())
    assert rows == [(k, f"{bits:016x}", root) for k, (bits, root) in enumerate(zip(want, _plain_components(want), strict=True))]
    assert len({root for *_, root in rows}) < len(texts) - 20


def test_no_table_of_documents_is_gathered_for_a_join(spark):
    found = linked_fingerprints(_documents(spark, _texts()))
    assert len(found.collect()) == len(_texts())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_long_texts_are_read_in_pieces(monkeypatch):
    texts = [text for text in _texts() if text]
    whole = [fingerprint(text) for text in texts]
    for size in (1, 7, 64):
        monkeypatch.setattr(fingerprints, "PIECE_BYTES", size)
        assert [fingerprint(text) for text in texts] == whole


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "CELL", 4)
    texts = _texts()
    want = _plain_components([_plain_fingerprint(text) for text in texts])
    assert [root for _, _, root in sorted(tuple(row) for row in linked_fingerprints(_documents(spark, texts)).collect())] == want


def test_any_close_pair_shares_a_bucket_that_accepts_it():
    pick = random.Random(6)
    for _ in range(3000):
        one = pick.getrandbits(64)
        other = one
        for bit in pick.sample(range(64), DISTANCE):
            other ^= 1 << bit
        shared = [k // 5 for k, mask in enumerate(fingerprints.BUCKETS) if one & mask == other & mask]
        pairs = [np.full(len(shared), x, np.uint64) for x in (one, other)]
        assert len(fingerprints._within_budget(*pairs, np.array(shared, np.int64)))


def test_an_empty_table_gives_an_empty_one(spark):
    assert linked_fingerprints(spark.createDataFrame([], SCHEMA)).collect() == []
