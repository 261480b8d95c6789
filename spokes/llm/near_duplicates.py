"""Near-duplicate texts: consistent weighted samples of their shingles, compared in bands."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import mixed, seeds
from spokes.llm.components import components
from spokes.llm.scratch import stored
from spokes.llm.shingle_frequencies import blocks_with_frequencies, distinct_shingles, read_blocks

#: Weighted Jaccard similarity from which two texts are near duplicates.
SIMILARITY = 0.8
#: Bands of samples, and samples in each: texts at 0.8 share a band in 99.98 % of cases.
BANDS, BAND_ROWS = 16, 4
#: Documents that are taken to lack every shingle, besides the real ones.
PRIOR_DOCUMENTS = 1000
#: Turns of comparing texts with a representative of their bands, before the rest are compared with
#: each other.
TURNS = 2
#: Texts and bytes of them that are compared with each other at once, about.
CELL_TEXTS, CELL_BYTES = 2048, 8 << 20


def rarity(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Inverse document frequency of shingles that so many of the documents have.

    It is given in proportion to that of a shingle which only one document has.
    """
    total = documents + PRIOR_DOCUMENTS + 1
    return (1 + np.log(total / (1.0 + frequencies))) / (1 + np.log(total / 2.0))


def _uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def weighted_samples(shingles: np.ndarray, weights: np.ndarray, begins: np.ndarray, size: int) -> np.ndarray:
    """`size` improved consistent weighted samples of each text that has shingles.

    Two texts agree in a sample with a probability equal to their weighted Jaccard similarity. Each
    shingle has r and c from a Gamma(2, 1) and b from a uniform distribution. They are drawn by way
    of the value a that a shingle of weight 1 gets, which is exponential, and of two exponential
    rests: then only shingles of other weights need r, b and c at all.
    """
    other = np.flatnonzero(weights != 1.0)
    levels = np.log(weights[other])
    out = np.empty((len(begins) - 1, size), np.uint64)
    for k, factor in enumerate(seeds(size, stream=4)):
        hashes = mixed(shingles * factor)
        ranks, turns = _uniform(hashes), np.zeros(len(other))
        if len(other):
            a = -np.log1p(-ranks[other])
            first, second = (-np.log(_uniform(mixed(hashes[other] + np.uint64(step)))) for step in (1, 2))
            s = np.log1p(first / a)
            r = s + second
            b, c = 1 - s / r, a + first
            turns = np.floor(levels / r + b)
            ranks[other] = -np.expm1(-c / np.exp(r * (turns - b) + r))
        least = np.minimum.reduceat(ranks, begins[:-1])
        chosen = np.flatnonzero(ranks == np.repeat(least, np.diff(begins)))
        text = np.searchsorted(begins, chosen, "right") - 1
        turn = np.zeros(len(shingles), np.int64)
        turn[other] = turns
        out[text, k] = mixed(hashes[chosen] + turn[chosen].view(np.uint64))
    return out


def _sketch(batches: Iterable[pa.RecordBatch], documents: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Bands, text and shingle frequencies of the texts that may be similar to another one.

    What two texts share, two documents have. So a text has no partner if the shingles that no other
    document has make up more of its weight than the similarity leaves.
    """
    for rows, shingles, times, frequencies, begins in read_blocks(batches):
        weights = times * rarity(frequencies, documents)
        text = np.repeat(np.arange(rows.num_rows), np.diff(begins))
        shared = np.bincount(text, weights * (frequencies > 1), rows.num_rows)
        likely = (shared > 0) & (shared >= (similarity - 1e-9) * np.bincount(text, weights, rows.num_rows))
        chosen, used = np.flatnonzero(likely), likely[text]
        bands = np.zeros((len(chosen), BANDS), np.uint64)
        if len(chosen):
            places = np.concatenate([[0], np.cumsum(np.diff(begins)[chosen])])
            samples = weighted_samples(shingles[used], weights[used], places, BANDS * BAND_ROWS)
            for row, factor in enumerate(seeds(BAND_ROWS, stream=5)):
                bands += samples[:, row::BAND_ROWS] * factor
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
        cuts = np.zeros(rows.num_rows + 1, np.int32)
        cuts[chosen + 1] = BANDS
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(cuts, dtype=np.int32)), pa.array(bands.ravel().view(np.int64)))
        packed = [_pack_frequencies(frequencies[begins[k] : begins[k + 1]]) if likely[k] else None for k in range(rows.num_rows)]
        texts = pc.if_else(pa.array(likely), rows.column(2), pa.scalar(None, rows.column(2).type))
        yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), lists, texts, pa.array(packed, pa.binary())], ["doc_id", "text_key", "bands", "text", "frequencies"])


def _pack_frequencies(frequencies: np.ndarray) -> bytes:
    return zlib.compress(frequencies.tobytes(), 1)


def _weighted_shingles(texts: list[str], frequencies: list[bytes], documents: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different shingles of texts, their weights, and each text's first place."""
    data = [text.encode() for text in texts]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in data], dtype=np.int64)])
    shingles, times, begins = distinct_shingles(np.frombuffer(b"".join(data), np.uint8), offsets)
    return shingles, times * rarity(np.frombuffer(b"".join(map(zlib.decompress, frequencies)), np.uint32), documents), begins


def weighted_similarity(texts: list[str], frequencies: list[bytes], documents: int) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each two texts that follow each other."""
    if not texts:
        return np.zeros(0)
    shingles, values, begins = _weighted_shingles(texts, frequencies, documents)
    pair = np.repeat(np.arange(len(texts)), np.diff(begins)) // 2
    keys = mixed(shingles + pair.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
    order = np.argsort(keys, kind="stable")
    keys, values, pair = keys[order], values[order], pair[order]
    shared = np.flatnonzero(keys[1:] == keys[:-1])
    low = np.bincount(pair[shared], np.minimum(values[shared], values[shared + 1]), len(texts) // 2)
    total = np.bincount(pair, values, len(texts) // 2)
    return low / np.maximum(total - low, 1e-12)


def _verify(batches: Iterable[pa.RecordBatch], documents: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 100):
            rows = batch.slice(first, 100)
            texts, frequencies = ([x for pair in zip(*(rows.column(k).to_pylist() for k in at), strict=True) for x in pair] for at in ((2, 3), (4, 5)))
            alike = weighted_similarity(texts, frequencies, documents)
            yield pa.RecordBatch.from_arrays(rows.columns[:2], ["node", "hub"]).filter(pa.array(alike >= similarity))


def joining_pairs(
    texts: list[str], frequencies: list[bytes], roots: np.ndarray, documents: int, similarity: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all texts with different roots, and give the similar pairs that it takes to join their classes.

    Texts with one root stand together. A pair whose classes earlier pairs have joined is left out.
    """
    shingles, values, begins = _weighted_shingles(texts, frequencies, documents)
    totals = np.add.reduceat(values, begins[:-1])
    _, places = np.unique(shingles, return_inverse=True)
    own = np.zeros(places.max(initial=0) + 1)
    ends = np.append(np.flatnonzero(roots[1:] != roots[:-1]) + 1, len(roots))
    classes = roots.copy()
    one, other = [], []
    for text, rest in enumerate(ends[np.searchsorted(ends, np.arange(len(texts)), "right")].tolist()):
        if rest == len(texts):
            break
        mine, first = slice(begins[text], begins[text + 1]), begins[rest]
        own[places[mine]] = values[mine]
        low = np.add.reduceat(np.minimum(own[places[first:]], values[first:]), begins[rest:-1] - first)
        own[places[mine]] = 0
        found = np.flatnonzero(low >= similarity * np.maximum(totals[text] + totals[rest:] - low, 1e-12)) + rest
        met, at = np.unique(classes[found], return_index=True)
        new = found[at[met != classes[text]]]
        if len(new):
            classes[np.isin(classes, met)] = classes[text]
            one += [text] * len(new)
            other += new.tolist()
    return np.array(one, np.int64), np.array(other, np.int64)


def _rest_of_bands(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Cells of texts in which all pairs of a band meet whose roots differ: band, one, other, node and root.

    A crowded band is dealt into parts, and each two of them make a cell. Bands with the same texts
    count once.
    """
    placed = stored(members.join(roots, "node"))
    several = placed.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("node")).alias("texts"), F.min("root").alias("low"), F.max("root").alias("high")
    ).filter("low != high")
    several = several.groupBy("n", "bytes", "texts").agg(F.min("band").alias("band"))
    crowd = F.greatest(F.col("n") / CELL_TEXTS, F.col("bytes") / CELL_BYTES)
    parts = F.when(crowd <= 1, 1).otherwise(F.ceil(2 * crowd)).cast("int")
    dealt = placed.join(several.select("band", parts.alias("parts")), "band").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    cells = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("parts = 1 or part != with")
    return cells.select("band", F.least("part", "with").alias("one"), F.greatest("part", "with").alias("other"), "node", "root")


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The class of near duplicates of every document: doc_id and class_id.

    class_id is the smallest doc_id in the class. Texts belong together if they are equal, or if a
    chain of pairs links them whose shingles (five words, without regard to case and punctuation)
    have a weighted Jaccard similarity of `similarity` or more. A shingle weighs its number in the text
    times its inverse document frequency, which is counted over all documents. A null text stands alone; so does a
    text without words, apart from its exact copies. Other columns are ignored.

    Equal texts count as one from the start. All texts that share a band are compared, unless other
    pairs already link them. Comparing each with one representative of the band, and then with one
    of another class, links most; only what is left in bands of several classes is compared in pairs.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks, total = blocks_with_frequencies(documents.select("doc_id", F.md5(F.col("text").cast("binary")).alias("text_key"), "text"))
    columns = f"doc_id {kind}, text_key string, bands array<long>, text string, frequencies binary"
    sketches = stored(blocks.mapInArrow(lambda batches: _sketch(batches, total, similarity), columns))

    distinct = sketches.filter("text_key is not null").groupBy("text_key").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"))
    members = distinct.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    members = stored(members.join(shared, "band"))
    nodes = members.select("node").distinct()
    texts = sketches.filter("text is not null").select(F.col("doc_id").alias("node"), "text", "frequencies")
    involved = stored(texts.join(nodes, "node"))

    joined = None
    roots = nodes.withColumn("root", F.col("node"))
    for turn in range(TURNS):
        placed = members.join(roots, "node")
        # The first turn picks alike in all bands, which keeps pairs few. Later ones, for bands that
        # still hold several classes, pick anew in each band, so a text meets many representatives.
        picked = [F.lit(turn), *([F.col("band")] if turn else [])]
        order = F.struct(F.xxhash64("root", *picked).alias("rank"), "root", F.xxhash64("node", *picked).alias("pick"), "node")
        hubs = placed.groupBy("band").agg(F.min(order).alias("low"), F.max(order).alias("high")).filter("low.root != high.root")
        hub = F.when(F.col("root") == F.col("low.root"), F.col("high.node")).otherwise(F.col("low.node")).alias("hub")
        # the lowest has then met all others of its band, and bands of one class are done
        members = stored(placed.join(hubs, "band").filter("node != low.node").select("node", "band", hub))
        pairs = members.select("node", "hub").distinct()
        hub_texts = involved.toDF("hub", "hub_text", "hub_frequencies")
        with_text = pairs.join(involved, "node").join(hub_texts, "hub")
        found = with_text.select("node", "hub", "text", "hub_text", "frequencies", "hub_frequencies").mapInArrow(
            lambda batches: _verify(batches, total, similarity), f"node {kind}, hub {kind}"
        )
        # the classes so far stand for all earlier links
        joined = components(found if joined is None else joined.union(found))
        roots = nodes.join(joined, "node", "left").select("node", F.coalesce("root", "node").alias("root"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("root")
        roots = cell["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        one, other = joining_pairs(cell["text"].to_pylist(), cell["frequencies"].to_pylist(), roots, total, similarity)
        return pa.table({"node": cell["node"].take(pa.array(one)), "hub": cell["node"].take(pa.array(other))})

    sizes = involved.select("node", F.octet_length("text").alias("size"))
    cells = _rest_of_bands(members.select("node", "band").join(sizes, "node"), roots).join(involved, "node")
    found = cells.groupBy("band", "one", "other").applyInArrow(compare, f"node {kind}, hub {kind}")
    joined = components(joined.union(found))

    classes = distinct.select("text_key", "node").join(joined, "node", "left").select("text_key", F.coalesce("root", "node").alias("class_id"))
    return sketches.select("doc_id", "text_key").join(classes, "text_key", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, the one with the smallest doc_id."""
    kept = near_duplicate_classes(documents, similarity).filter("doc_id = class_id").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi")
