"""Near-duplicate texts by fingerprint: bits that most shingles agree on, linked where few bits differ."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.components import components
from spokes.llm.scratch import stored

#: Words in a shingle, and the seed of its hash.
SHINGLE_WORDS, SEED = 4, 42
#: Bits in which the fingerprints of linked texts may differ.
DISTANCE = 4
#: Bits of the segments that a fingerprint is cut into. They form a ring: the first follows the last.
SEGMENTS = (13, 13, 13, 13, 12)
#: Fingerprints of a crowded bucket that are compared with each other at once, about.
CELL = 4096
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20

_SPACE = b" \t\n\r\x0b\x0c"


def _mask(segment: int, first: int = 0, last: int | None = None) -> int:
    """The bits from `first` up to `last` of a segment."""
    segment %= len(SEGMENTS)
    last = SEGMENTS[segment] if last is None else last
    return ((1 << last) - (1 << first)) << sum(SEGMENTS[:segment])


#: For each segment, the masks of the chains of one, two and more segments that start with it.
CHAINS = np.array([np.cumsum([_mask(start + k) for k in range(len(SEGMENTS))], dtype=np.uint64) for start in range(len(SEGMENTS))])
#: Differences that a chain of one, two and more segments may hold: its share of DISTANCE.
BUDGETS = [DISTANCE * (k + 1) // len(SEGMENTS) for k in range(len(SEGMENTS))]


def _bucket_masks(start: int) -> list[int]:
    """Masks of which one covers no difference, if the chains from a segment keep within their budgets.

    The first segment then holds no difference, the second one at most, and both followers two at
    most. So either the second segment has none, or half of it and half of the third have none.
    """
    second, third = ((_mask(start + k, last=6), _mask(start + k, first=6)) for k in (1, 2))
    halves = [second, *((one, other) for one in second for other in third)]
    return [_mask(start) | one | other for one, other in halves]


#: Fingerprints that are linked agree in all bits of one of these masks. Each segment has five.
BUCKETS = [mask for start in range(len(SEGMENTS)) for mask in _bucket_masks(start)]


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, some at a time; each piece starts with the last words of the one before."""
    begin, last = 0, []
    while begin < len(text):
        end = begin + PIECE_BYTES
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        words = last + text[begin:end].split()
        if end >= len(text) or len(words) >= SHINGLE_WORDS:
            yield words
            words = words[1 - SHINGLE_WORDS :]
        begin, last = end, words


def fingerprint(text: str | None) -> int:
    """The bits that are set in over half of the hashes of a text's shingles, repeats included.

    A text of fewer words than a shingle is one shingle; one without words has no bit set.
    """
    ones, total = np.zeros(64, np.int64), 0
    for words in _pieces((text or "").encode().lower()):
        count = len(words) - SHINGLE_WORDS + 1
        if count < 1 and (total or not words):
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])[: max(count, 1)].tolist()
        ends = ends[min(SHINGLE_WORDS, len(words)) - 1 :].tolist()
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column(1)], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def document_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint as a signed number: doc_id and bits."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_fingerprints, f"doc_id {kind}, bits long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _within_budget(one: np.ndarray, other: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which pairs of fingerprints keep all chains from a segment within their budgets.

    The last chain is the whole ring, so these are the pairs at DISTANCE or less.
    """
    found = np.arange(len(one))
    differ = one ^ other
    for chain, budget in enumerate(BUDGETS):
        found = found[np.bitwise_count(differ[found] & CHAINS[start[found], chain]) <= budget]
    return found


def linking_pairs(runs: np.ndarray, start: np.ndarray, bits: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked fingerprints that stand in one run and have different roots.

    Each turn compares all fingerprints with those some places further on. Of the pairs found, those
    are left out that earlier ones have joined already.
    """
    roots = roots.copy()
    one, others, step = np.arange(len(bits)), [np.zeros((2, 0), np.int64)], 0
    while len(one):
        step += 1
        one = one[one + step < len(bits)]
        one = one[runs[one] == runs[one + step]]
        apart = one[roots[one] != roots[one + step]]
        found = apart[_within_budget(bits[apart], bits[apart + step], start[apart])]
        if len(found):
            others.append(np.stack([found, found + step]))
            least = np.minimum(roots[found], roots[found + step])
            np.minimum.at(roots, found, least)
            np.minimum.at(roots, found + step, least)
    return tuple(np.concatenate(others, axis=1))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Linked fingerprints in each run of equal bucket, part, one and other; runs may span batches."""

    def pairs(rows: pa.Table, runs: np.ndarray) -> pa.RecordBatch:
        roots = rows["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        one, other = linking_pairs(runs, rows["bucket"].to_numpy() // (len(BUCKETS) // len(SEGMENTS)), rows["bits"].to_numpy().view(np.uint64), roots)
        node = rows["node"].combine_chunks()
        return pa.RecordBatch.from_arrays([node.take(pa.array(one)), node.take(pa.array(other))], ["node", "hub"])

    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        keys = np.stack([rows[name].to_numpy() for name in ("bucket", "part", "one", "other")])
        runs = np.concatenate([[0], np.cumsum((keys[:, 1:] != keys[:, :-1]).any(axis=0))]) if rows.num_rows else np.zeros(0, np.int64)
        whole = int(np.searchsorted(runs, runs[-1])) if len(runs) else 0
        if whole:
            yield pairs(rows.slice(0, whole), runs[:whole])
        rest = rows.slice(whole)
    if rest is not None and rest.num_rows:
        yield pairs(rest, np.zeros(rest.num_rows, np.int64))


def linked_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint and component: doc_id, fingerprint and component_id.

    Fingerprints that differ in DISTANCE bits or fewer are linked. component_id is the smallest doc_id
    that a document reaches over links, its own included. The fingerprint is given in 16 hexadecimal
    digits. Texts without words, null ones too, have the fingerprint zero and are linked like any
    other. Other columns are ignored, and an empty table gives an empty one.

    Documents with one fingerprint count as one. Going round the ring of segments, the differences
    of two linked fingerprints must start somewhere with chains that all keep within their share. So
    they share a segment and two halves of those that follow, about 26 bits. In each such bucket all
    are compared with one of them first. Buckets that then still hold several components are compared
    in full, crowded ones in cells of two parts each. Tables that grow with the documents are joined by
    sorting, so that none is gathered in the driver's memory.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    known = stored(document_fingerprints(documents))
    nodes = known.groupBy("bits").agg(F.min("doc_id").alias("node"))
    buckets = F.array(*(F.struct(F.lit(k).alias("bucket"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("part")) for k, mask in enumerate(BUCKETS)))
    members = nodes.select("node", "bits", F.inline(buckets))

    hub = F.min(F.struct(F.xxhash64("bits").alias("order"), F.col("bits").alias("hub_bits"), F.col("node").alias("hub")))
    hubs = members.groupBy("bucket", "part").agg(hub.alias("hub"), F.count("*").alias("n")).filter("n > 1")
    members = stored(members.join(hubs.select("bucket", "part", "n", "hub.hub_bits", "hub.hub").hint("merge"), ["bucket", "part"]))
    links = members.filter((F.col("node") != F.col("hub")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("hub_bits"))) <= DISTANCE)).select("node", "hub").distinct()
    links = stored(links)

    placed = members.filter("n > 2").join(components(links).hint("merge"), "node", "left").withColumn("root", F.coalesce("root", "node"))
    several = placed.groupBy("bucket", "part").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.first("n").alias("crowd")).filter("low != high")
    parts = F.when(F.col("crowd") <= CELL, 1).otherwise(F.ceil(F.col("crowd") * 2 / CELL)).cast("int")
    dealt = placed.join(several.select("bucket", "part", parts.alias("parts")).hint("merge"), ["bucket", "part"]).withColumn("deal", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
    cells = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("parts = 1 or deal != with")
    cells = cells.select("bucket", "part", F.least("deal", "with").alias("one"), F.greatest("deal", "with").alias("other"), "node", "bits", "root")
    run = ["bucket", "part", "one", "other"]
    found = cells.repartition(*run).sortWithinPartitions(*run).mapInArrow(_compare, f"node {kind}, hub {kind}")

    joined = components(links.unionByName(found))
    groups = nodes.join(joined.hint("merge"), "node", "left").select("bits", F.coalesce("root", "node").alias("component_id"))
    return known.join(groups.hint("merge"), "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
