"""How many documents have each shingle of a text, counted over all documents.

Texts are stored in blocks. Each block sends its different shingles to the ranges of hashes that they
fall in, and each range sends the counts back in the same order. So no task sees all shingles, and
what a block gets back has the size of the block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import mixed, shingle_hashes, text_blocks, word_hashes
from spokes.llm.scratch import stored

#: Words in a shingle.
SHINGLE_WORDS = 5
#: Bytes of text whose shingles fall in one range of hashes, about, and the most ranges.
RANGE_BYTES, MOST_RANGES = 4 << 20, 2048

_KEY_BYTES = 6  # of a shingle's hash are sent: two of a billion shingles rarely share them


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles, how often they occur in it, and each text's first place."""
    shingles, begins = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins))
    keys = mixed(shingles + text * np.uint64(0xD1342543DE82EF95))
    _, at, counts = np.unique(keys, return_index=True, return_counts=True)
    order = np.argsort(at)
    at = at[order]
    return shingles[at], counts[order].astype(np.float64), np.searchsorted(at, begins)


def _keys(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(64 - 8 * _KEY_BYTES)


def _to_bytes(keys: np.ndarray) -> bytes:
    """Sorted keys, all their first bytes before all second ones: the first ones compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _KEY_BYTES :].T.tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    columns = np.frombuffer(data, np.uint8).reshape(_KEY_BYTES, -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, 8 - _KEY_BYTES :] = columns.T
    return out.view(">u8").ravel().astype(np.uint64)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, _ in text_blocks(batches, "text"):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(rows)
        yield pa.RecordBatch.from_pydict({"rows": pa.array([sink.getvalue().to_pybytes()], pa.binary()), "n": [rows.num_rows], "size": [len(data)]})


def _unpack(packed: bytes) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    return next(text_blocks(pa.ipc.open_stream(packed), "text"))


def _send(batches: Iterable[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    edges = np.array([(k << 8 * _KEY_BYTES) // ranges for k in range(ranges + 1)], np.uint64)
    for batch in batches:
        for block, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            keys, counts = np.unique(_keys(distinct_shingles(*_unpack(packed.as_buffer())[1:])[0]), return_counts=True)
            cuts = np.searchsorted(keys, edges)
            filled = np.flatnonzero(np.diff(cuts))
            places = [slice(cuts[k], cuts[k + 1]) for k in filled]
            counts = counts.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(filled), block, np.int64)), pa.array(filled.astype(np.int32)),
                    pa.array([_to_bytes(keys[at]) for at in places], pa.binary()), pa.array([counts[at].tobytes() for at in places], pa.binary()),
                ],
                ["block", "range", "keys", "counts"],
            )


def _add_up(sent: pa.Table) -> pa.Table:
    """The counts of one range, added over all blocks, for each block's keys."""
    keys = [_from_bytes(data) for data in sent["keys"].to_pylist()]
    counts = np.frombuffer(b"".join(sent["counts"].to_pylist()), np.uint32)
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, counts).astype(np.uint32)[place]
    ends = np.cumsum([len(x) for x in keys])
    back = [sums[end - len(x) : end].tobytes() for x, end in zip(keys, ends, strict=True)]
    return pa.table({"block": sent["block"], "range": sent["range"], "counts": pa.array(back, pa.binary())})


def blocks_with_frequencies(texts: DataFrame) -> tuple[DataFrame, int]:
    """The texts in blocks, each with the counts of its shingles, and the number of texts.

    Read the blocks with :func:`read_blocks`. Other columns of `texts` are kept in them.
    """
    blocks = stored(texts.mapInArrow(_pack, "rows binary, n long, size long").withColumn("block", F.monotonically_increasing_id()))
    total, size = blocks.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(max(size // RANGE_BYTES, 1), MOST_RANGES)
    sent = blocks.select("block", "rows").mapInArrow(lambda batches: _send(batches, ranges), "block long, range int, keys binary, counts binary")
    back = sent.groupBy("range").applyInArrow(_add_up, "block long, range int, counts binary")
    back = back.groupBy("block").agg(F.transform(F.array_sort(F.collect_list(F.struct("range", "counts"))), lambda x: x["counts"]).alias("counts"))
    return blocks.join(back, "block", "left").select("rows", "counts"), total


def read_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's rows, their different shingles, the counts of these in the text and of documents
    that have them, and each text's first place."""
    for batch in batches:
        for packed, counts in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            rows, data, offsets = _unpack(packed.as_buffer())
            shingles, times, begins = distinct_shingles(data, offsets)
            _, place = np.unique(_keys(shingles), return_inverse=True)
            yield rows, shingles, times, np.frombuffer(b"".join(counts or []), np.uint32)[place], begins
