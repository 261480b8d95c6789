"""Removing long passages that stand elsewhere in the corpus too, byte by byte.

Sorting every suffix of a corpus takes many times its size. Here each passage of LENGTH bytes is
filed under the rarest-looking short string inside it, so equal passages meet whatever surrounds
them. Only surroundings that differ between two occurrences go to the suffix sort.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import mixed, prefix_hashes, range_hashes, seeds, text_blocks
from spokes.llm.scratch import stored

#: Bytes of a passage that may stand only once.
LENGTH = 400
#: Bytes of the strings that passages are filed under.
ANCHOR = 100
#: Bytes of surroundings sorted at once. Those of a string that has more are counted start by start.
SORT_BYTES = 1 << 20
#: A run of passages is hot if its copies are more than one in this many of all runs.
HOT_RUNS = 1000

_PLACE = np.uint64((1 << 31) - 1)
_BYTE_CODES = seeds(256, stream=6)


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of `width` values."""
    count = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)).reshape(-1, width)
    before = np.minimum.accumulate(padded, axis=1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def filed_passages(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> list[np.ndarray]:
    """Runs of passages in a row that are filed under the same string.

    Gives the text's number, the first and last start in it, the string's place after the first
    start, its hash, and a hash of everything the run covers.
    """
    if len(data) < length:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    prefixes = prefix_hashes(_BYTE_CODES[data])
    starts = np.arange(len(data) - anchor + 1)
    strings = mixed(range_hashes(prefixes, starts, starts + anchor))
    places = _least_in_windows((strings & ~_PLACE) | starts.astype(np.uint64), length - anchor + 1) & _PLACE
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(places)]
    start = np.flatnonzero(np.arange(len(places)) + length <= offsets[text + 1])
    places, text = places[start].astype(np.int64), text[start]
    new = np.append(True, (places[1:] != places[:-1]) | (text[1:] != text[:-1]))[: len(start)]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1 if len(first) else first
    text, places, begin, end = text[first], places[first], start[first], start[last]
    whole = range_hashes(prefixes, begin, end + length) + (places - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return [text, begin - offsets[text], end - offsets[text], places - begin, strings[places], mixed(whole + (end - begin).astype(np.uint64))]


def _file(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, "text"):
        text, first, last, place, string, whole = filed_passages(data, offsets)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (first, last, place)), pa.array(string.view(np.int64)), pa.array(whole.view(np.int64))],
            ["doc_id", "first", "last", "place", "string", "whole"],
        )


class SuffixOrder:
    """Compares suffixes of one buffer over `length` bytes by hashes of their prefixes."""

    def __init__(self, data: np.ndarray, length: int) -> None:
        self.data, self.length = data, length
        self.prefixes = prefix_hashes(_BYTE_CODES[data])

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Bytes that two suffixes share from their starts, by binary search; `length` at most."""
        low, high = np.zeros(len(one), np.int64), np.full(len(one), self.length)
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = range_hashes(self.prefixes, one, one + middle) == range_hashes(self.prefixes, other, other + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, one: np.ndarray, other: np.ndarray, or_equal: np.ndarray) -> np.ndarray:
        """Whether each suffix comes before its partner, or also if both are equal."""
        out = or_equal.copy()
        differ = np.flatnonzero(range_hashes(self.prefixes, one, one + self.length) != range_hashes(self.prefixes, other, other + self.length))
        one, other = one[differ], other[differ]
        shared = np.minimum(self.common(one, other), self.length - 1)
        out[differ] = self.data[one + shared] < self.data[other + shared]
        return out

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Merge-sort suffixes inside each group; groups stand together. All merges of a turn run at once."""
        starts = starts.copy()
        begins = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        sizes = np.diff(np.append(begins, len(groups)))
        base, size = np.repeat(begins, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            at = np.flatnonzero(size > width)
            inside = at - base[at]
            run = inside // width
            right = run % 2 == 1
            sibling = np.where(right, run - 1, run + 1) * width
            low = np.minimum(sibling, size[at])
            first, high = low.copy(), np.minimum(sibling + width, size[at])
            while len(open_ := np.flatnonzero(low < high)):
                middle = (low[open_] + high[open_]) // 2
                less = self.before(starts[base[at[open_]] + middle], starts[at[open_]], right[open_])
                low[open_] = np.where(less, middle + 1, low[open_])
                high[open_] = np.where(less, high[open_], middle)
            target = base[at] + np.minimum(run, np.where(right, run - 1, run)) * width + inside % width + low - first
            starts[target] = starts[at]
            width *= 2
        return starts

    def equal(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether suffixes agree over `length` bytes: by hash, and then byte by byte."""
        out = range_hashes(self.prefixes, one, one + self.length) == range_hashes(self.prefixes, other, other + self.length)
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        alike = np.flatnonzero(out)
        for k in range(0, len(alike), 4096):
            part = alike[k : k + 4096]
            out[part] = (views[one[part]] == views[other[part]]).all(axis=1)
        return out


def repeated_starts(data: np.ndarray, offsets: np.ndarray, places: np.ndarray, groups: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Starts in `data` of the passages that occur twice or more among surroundings of one group."""
    counts = np.diff(offsets) - length + 1
    text = np.repeat(np.arange(len(counts)), counts)
    step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    # equal passages have their string at the same place, so only those are compared
    key = groups[text] * (2 * length) + (places[text] - step)
    order = np.argsort(key, kind="stable")
    key, starts = key[order], (offsets[text] + step)[order]
    several = np.append(False, key[1:] == key[:-1])
    several |= np.append(several[1:], False)
    key, starts = key[several], starts[several]
    suffixes = SuffixOrder(data, length)
    starts = suffixes.sort(starts, key)
    near = np.flatnonzero(key[1:] == key[:-1])
    near = near[suffixes.equal(starts[near], starts[near + 1])]
    return np.unique(np.concatenate([starts[near], starts[near + 1]]))


def _sort_surroundings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in the order of `string`. Gives doc_id and the repeated ranges of its bytes."""

    def search(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        parts = [x.as_py() for x in table["bytes"]]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts], dtype=np.int64)])
        string, first = table["string"].to_numpy(), table["first"].to_numpy()
        groups = np.cumsum(np.append(False, string[1:] != string[:-1]))
        found = repeated_starts(np.frombuffer(b"".join(parts), np.uint8), offsets, table["place"].to_numpy().astype(np.int64), groups)
        text = np.searchsorted(offsets, found, "right") - 1
        new = np.append(True, (found[1:] != found[:-1] + 1) | (text[1:] != text[:-1]))[: len(found)]
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(found)) - 1 if len(begin) else begin
        shift = first[text[begin]] - offsets[text[begin]]
        ids = table["doc_id"].combine_chunks().take(pa.array(text[begin]))
        return pa.RecordBatch.from_arrays([ids, pa.array(found[begin] + shift), pa.array(found[end] + shift + LENGTH)], ["doc_id", "start_at", "end_at"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        string = batch.column(batch.schema.get_field_index("string")).to_numpy()
        weight = batch.column(batch.schema.get_field_index("size")).to_numpy()
        begin = 0
        for cut in [*(np.flatnonzero(string[1:] != string[:-1]) + 1), len(string)]:
            if held and size >= SORT_BYTES and string[begin] != held[-1].column(batch.schema.get_field_index("string"))[-1].as_py():
                yield search(pa.Table.from_batches(held))
                held, size = [], 0
            held.append(batch.slice(begin, cut - begin))
            size += int(weight[begin:cut].sum())
            begin = cut
    if held:
        yield search(pa.Table.from_batches(held))


def _single_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage in some surroundings: its start, and a hash of its bytes and its string's place."""
    for batch in batches:
        for row in range(0, batch.num_rows, 1000):
            rows = batch.slice(row, 1000)
            parts = rows.column(4).to_pylist()
            sizes = np.array([len(x) for x in parts], np.int64)
            prefixes = prefix_hashes(_BYTE_CODES[np.frombuffer(b"".join(parts), np.uint8)])
            counts = sizes - LENGTH + 1
            text = np.repeat(np.arange(len(parts)), counts)
            step = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = (np.cumsum(sizes) - sizes)[text] + step
            place = (rows.column(2).to_numpy()[text] - step).astype(np.uint64)
            whole = mixed(range_hashes(prefixes, start, start + LENGTH) + place * np.uint64(0x9E3779B97F4A7C15))
            taken = [rows.column(k).take(pa.array(text)) for k in (0, 1, 3)]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(rows.column(1).to_numpy()[text] + step), pa.array(whole.view(np.int64))], ["doc_id", "first", "string", "start", "whole"])


def _count_passages(surroundings: DataFrame) -> DataFrame:
    """Repeated ranges among surroundings of crowded strings, without gathering those of a string."""
    kind = surroundings.schema["doc_id"].dataType.simpleString()
    passages = surroundings.select("doc_id", "first", "place", "string", "bytes").mapInArrow(
        _single_passages, f"doc_id {kind}, first int, string long, start long, whole long"
    )
    counts = stored(passages.groupBy("string", "whole").agg(F.count("*").alias("n")).filter("n > 1"))
    # Passages of one run all overlap, so the first and the last repeated one bound what they cover.
    found = _with_copies(passages, counts).groupBy("doc_id", "first", "string").agg(F.min("start").alias("start_at"), (F.max("start") + LENGTH).alias("end_at"))
    return found.select("doc_id", "start_at", "end_at")


def _with_copies(runs: DataFrame, wholes: DataFrame) -> DataFrame:
    """The runs that occur twice or more, by the counts in `wholes`.

    Each run with more than one in HOT_RUNS of all rows is looked up in a broadcast table, which has
    fewer than HOT_RUNS rows, so that no task gets all copies of it.
    """
    keys = ["string", "whole"]
    total = wholes.agg(F.sum("n")).first()[0] or 0
    copied = wholes.filter("n > 1")
    hot = F.broadcast(copied.filter(F.col("n") * HOT_RUNS > total).select(keys))
    rest = copied.filter(F.col("n") * HOT_RUNS <= total).select(keys)
    return runs.join(hot, keys, "left_semi").unionByName(runs.join(hot, keys, "left_anti").join(rest, keys, "left_semi"))


def repeated_ranges(documents: DataFrame) -> DataFrame:
    """Ranges of bytes that passages of LENGTH bytes cover which also start elsewhere.

    Returns doc_id, start_at and end_at (exclusive), with overlaps. `documents` has doc_id and text.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    filed = documents.mapInArrow(_file, f"doc_id {kind}, first int, last int, place int, string long, whole long")
    # Most strings occur once, so only those that don't are kept between the steps.
    strings = filed.groupBy("string").agg(F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("varied"))
    repeated = stored(filed.join(stored(strings.filter("n > 1").drop("n")), "string"))
    example = F.min(F.struct("doc_id", "first", "last", "place")).alias("example")
    wholes = stored(repeated.groupBy("string", "whole").agg(F.count("*").alias("n"), F.max("varied").alias("varied"), example))
    # A run that occurs twice as a whole is settled. One of its kind still stands for it in the sort.
    settled = _with_copies(repeated, wholes).select(
        "doc_id", F.col("first").cast("long").alias("start_at"), (F.col("last") + LENGTH).cast("long").alias("end_at")
    )
    size = F.col("last") - F.col("first") + LENGTH
    varied = wholes.filter("varied").select("string", "example.*").withColumn("size", size)
    crowded = stored(varied.groupBy("string").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > SORT_BYTES).select("string"))
    # Texts are the bulk of all data, so they are shuffled once for the surroundings of all strings.
    part = F.substring(F.col("text").cast("binary"), F.col("first") + 1, F.col("size")).alias("bytes")
    surroundings = stored(documents.join(varied, "doc_id").select("doc_id", "first", "place", "string", "size", part))
    if not crowded.isEmpty():
        settled = settled.unionByName(_count_passages(surroundings.join(F.broadcast(crowded), "string", "left_semi")))
        surroundings = surroundings.join(F.broadcast(crowded), "string", "left_anti")
    ranges = surroundings.repartition("string").sortWithinPartitions("string").mapInArrow(_sort_surroundings, f"doc_id {kind}, start_at long, end_at long")
    return settled.unionByName(ranges)


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ranges of each text and cut them out."""
    kind = pa.list_(pa.struct([("start_at", pa.int64()), ("end_at", pa.int64())]))
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            data = (text.as_py() or "").encode()
            runs: list[dict[str, int]] = []
            for start, end in sorted((x["start_at"], x["end_at"]) for x in ranges or ()):
                if runs and start <= runs[-1]["end_at"]:
                    runs[-1]["end_at"] = max(end, runs[-1]["end_at"])
                else:
                    runs.append({"start_at": start, "end_at": end})
            begins = [0, *(x["end_at"] for x in runs)]
            ends = [*(x["start_at"] for x in runs), len(data)]
            kept.append(b"".join(data[begin:end] for begin, end in zip(begins, ends, strict=True)))
            spans.append(runs)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "kept", "spans"])


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """Each text without the passages that stand elsewhere too: doc_id, `kept` and `spans`.

    Every byte goes that lies in a string of LENGTH bytes which starts at another place as well, in
    the same text or another one. `kept` has the bytes left, and `spans` the runs removed, as an array
    of start_at and end_at (exclusive). Texts are UTF-8; null counts as empty, and shorter texts stay
    whole. Other columns are ignored.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    ranges = stored(repeated_ranges(documents)).groupBy("doc_id").agg(F.collect_list(F.struct("start_at", "end_at")).alias("ranges"))
    return documents.join(ranges, "doc_id", "left").mapInArrow(_cut, f"doc_id {kind}, kept binary, spans array<struct<start_at:long, end_at:long>>")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """What :func:`cut_repeated_passages` leaves of each text, with measures of what it removes.

    Columns: doc_id, n_bytes (of the whole text), n_removed, n_spans (runs removed), kept_sha256 (of
    the bytes left) and text (the same as text; U+FFFD stands for what is left of a split character).
    """
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end_at"] - x["start_at"])
    return cut_repeated_passages(documents).select(
        "doc_id",
        (F.octet_length("kept") + removed).alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
