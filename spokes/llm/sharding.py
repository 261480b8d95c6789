"""Dealing documents into shards along a Hilbert curve, so that each shard spans little metadata."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spokes.llm.scratch import stored

#: Steps of each dimension, as a power of two.
BITS = 8
SHARDS = 40


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below 2 ** bits.

    `points` has a row for each point. Neighbours on the curve are neighbours in space. Coordinates
    are turned into the curve's transposed index from the highest bit down, and its bits are then
    interleaved.
    """
    x = points.astype(np.int64).T.copy()
    size = len(x)
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for k in range(size):
            flip = (x[k] & high) != 0
            swapped = np.where(flip, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(flip, low, swapped)
            if k:
                x[k] ^= swapped
    for k in range(1, size):
        x[k] ^= x[k - 1]
    parity = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= parity
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for k in range(size):
            out = (out << 1) | ((x[k] >> bit) & 1)
    return out


def _numbers(frame: DataFrame, names: Sequence[str]) -> list[Column]:
    """Each column as a number in the same order.

    A text gives the bytes after the start that all its values share, seven at most.
    """
    texts = [name for name in names if not isinstance(frame.schema[name].dataType, NumericType)]
    ends = frame.agg(*(f(F.col(name).cast("string")).alias(f"{kind}_{k}") for k, name in enumerate(texts) for kind, f in (("low", F.min), ("high", F.max)))).first() if texts else None
    out = []
    for name in names:
        if name not in texts:
            out.append(F.col(name).cast("double"))
            continue
        low, high = ((ends[f"{kind}_{texts.index(name)}"] or "").encode() for kind in ("low", "high"))
        shared = next((k for k, (a, b) in enumerate(zip(low, high, strict=False)) if a != b), min(len(low), len(high)))
        rest = F.rpad(F.hex(F.substring(F.col(name).cast("string").cast("binary"), shared + 1, 7)), 14, "0")
        out.append(F.conv(rest, 16, 10).cast("double"))
    return out


def hilbert_order(documents: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> DataFrame:
    """Every document's place on the curve: doc_id, size, text_crc32 and curve.

    Each dimension is cut at its quantiles over all documents into up to 2 ** bits steps, equal
    values together; null comes first. `size` is the text's UTF-8 bytes plus 16.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    names = [f"at_{k}" for k in range(len(dimensions))]
    known = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), *(F.col(x).alias(name) for x, name in zip(dimensions, names, strict=True)))
    known = stored(known)
    known = known.select("doc_id", "size", "text_crc32", *(x.alias(name) for x, name in zip(_numbers(known, names), names, strict=True)))
    steps = [k / 2**bits for k in range(1, 2**bits)]
    cuts = known.agg(*(F.percentile_approx(name, steps, 10_000).alias(name) for name in names)).first()
    edges = [np.unique(np.array(cuts[name] or [], np.float64)) for name in names]
    kind = documents.schema["doc_id"].dataType.simpleString()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [x.fill_null(-np.inf).to_numpy(zero_copy_only=False) for x in batch.columns[3:]]
            points = np.stack([np.searchsorted(edge, value, "right") for edge, value in zip(edges, values, strict=True)], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(hilbert_index(points, bits))], ["doc_id", "size", "text_crc32", "curve"])

    return known.mapInArrow(place, f"doc_id {kind}, size long, text_crc32 long, curve long")


def hilbert_shards(documents: DataFrame, dimensions: Sequence[str], shards: int = SHARDS) -> DataFrame:
    """Sort documents along the curve and cut the order into runs of equal counts.

    Returns doc_id, size, text_crc32, curve, shard and slot. Counts of shards differ by one at most,
    and slots number each shard's documents from 0. Equal texts with equal metadata stand together.
    A null text has no bytes; an empty table gives an empty one.

    The order is made by a range partitioning on a key without ties, so no value is too common for
    it. Each partition then needs only the number of documents before it.
    """
    order = ["curve", "text_crc32", "doc_id"]
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    ranked = hilbert_order(documents, dimensions).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # the identifier holds the partition above 33 bits and the row's place in it below
    ranked = stored(ranked.withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).cast("int")
    counts = ranked.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    total, before = 0, {}
    for row in counts:
        before[row.part] = total
        total += row.n
    if not total:
        return ranked.select("doc_id", "size", "text_crc32", "curve", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    starts = F.array(*(F.lit(before.get(k, 0)).cast("long") for k in range(max(before) + 1)))
    rank = F.element_at(starts, part + 1) + F.col("at").bitwiseAND((1 << 33) - 1)
    shard = F.expr(f"rank * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return ranked.withColumn("rank", rank).withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "curve", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def write_shards(documents: DataFrame, folder: str, dimensions: Sequence[str], shards: int = SHARDS) -> None:
    """Write the documents with a folder for each shard, in the order of the curve.

    Statistics in the files then let readers skip shards by any of the dimensions.
    """
    placed = hilbert_shards(documents, dimensions, shards).select("doc_id", "shard", "slot")
    ordered = documents.join(placed, "doc_id").repartitionByRange(shards, "shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.drop("slot").write.partitionBy("shard").parquet(folder)
