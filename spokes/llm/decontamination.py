"""Finding benchmark passages in training texts with suffix arrays over their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import text_blocks, word_hashes

#: Bytes of benchmark text that one pass over the documents looks for.
PASS_BYTES = 32 << 20
#: Bytes of training text in one suffix array.
SHARD_BYTES = 2 << 20

_CODE_BITS = 21
_MATCH = "item_id string, item_word long, word long, n_words long"


@dataclass
class Passages:
    """Benchmark items as word hashes, end to end, with the windows to look for."""

    items: list[str]
    words: np.ndarray
    starts: np.ndarray  # of each window, in `words`
    lengths: np.ndarray
    owners: np.ndarray  # the item of each window

    @classmethod
    def build(cls, items: list[str], texts: list[str | None], window: int) -> Passages:
        data = [(text or "").encode() for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in data], dtype=np.int64)])
        words, firsts = word_hashes(np.frombuffer(b"".join(data), np.uint8), offsets)
        counts = np.diff(firsts)
        windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        owners = np.repeat(np.arange(len(items)), windows)
        begins = np.concatenate([[0], np.cumsum(windows)])
        starts = np.arange(begins[-1]) - begins[owners] + firsts[owners]
        return cls(items, words, starts, np.minimum(window, counts[owners]), owners)


def codes_of(words: np.ndarray) -> np.ndarray:
    """Shorten word hashes so that three fit a 64-bit key. Never 0, which ends a text."""
    return (words >> np.uint64(64 - _CODE_BITS)) | np.uint64(1)


def suffix_array(codes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `depth` codes or more; also give the first three as keys.

    Ranks over three codes double their reach each turn, and only tied suffixes are sorted again.
    """
    padded = np.append(codes, np.zeros(3, np.uint64))
    bits = np.uint64(_CODE_BITS)
    keys = (((padded[:-3] << bits) | padded[1:-2]) << bits) | padded[2:-1]
    order = np.argsort(keys)
    firsts = np.append(True, keys[order][1:] != keys[order][:-1])
    reach, count = 3, len(codes)
    while reach < depth:
        group = np.maximum.accumulate(np.where(firsts, np.arange(count), 0))
        tied = np.flatnonzero(~(firsts & np.append(firsts[1:], True)))
        if not len(tied):
            break
        ranks = np.zeros(count + reach, np.int64)
        ranks[order] = group + 1
        pairs = group[tied] * (count + 2) + ranks[order[tied] + reach]
        again = np.argsort(pairs)
        order[tied], pairs = order[tied][again], pairs[again]
        firsts[tied] = np.append(True, pairs[1:] != pairs[:-1])
        reach *= 2
    return order, keys


def _bound(
    codes: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, lengths: np.ndarray, after: bool
) -> np.ndarray:
    """Binary search for all wanted passages at once: the first suffix not before (or after) each."""
    low, high = low.copy(), high.copy()
    steps = np.arange(wanted.shape[1])
    within = steps < lengths[:, None]
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = codes[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        differs = (found != wanted) & within
        at = differs.argmax(axis=1)[:, None]
        equal = ~differs.any(axis=1)
        less = np.take_along_axis(found, at, 1)[:, 0] < np.take_along_axis(wanted, at, 1)[:, 0]
        right = np.where(equal, after, less)
        low, high = np.where(open_ & right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def find_windows(words: np.ndarray, firsts: np.ndarray, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """All places of all windows in one shard: numbers of training words and of windows."""
    none = np.zeros(0, np.int64)
    if not len(words) or not len(passages.starts):
        return none, none
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    place = np.arange(len(words)) + text  # a gap after each text keeps matches inside it
    longest = int(passages.lengths.max())
    codes = np.zeros(len(words) + len(firsts) + longest, np.uint64)
    codes[place] = codes_of(words)
    order, keys = suffix_array(codes, longest)

    wanted = codes_of(np.append(passages.words, np.zeros(longest, np.uint64)))[passages.starts[:, None] + np.arange(longest)]
    wanted[np.arange(longest) >= passages.lengths[:, None]] = 0
    bits = np.uint64(_CODE_BITS)
    three = np.zeros((len(wanted), 3), np.uint64)
    three[:, : min(3, longest)] = wanted[:, :3]
    low_key = (((three[:, 0] << bits) | three[:, 1]) << bits) | three[:, 2]
    room = np.maximum(3 - passages.lengths, 0).astype(np.uint64) * bits
    high_key = low_key | ((np.uint64(1) << room) - np.uint64(1))
    ordered = keys[order]
    low, high = np.searchsorted(ordered, low_key, "left"), np.searchsorted(ordered, high_key, "right")
    window = np.flatnonzero(low < high)
    padded = np.append(codes, np.zeros(longest, np.uint64))
    search = (padded, order, low[window], high[window], wanted[window], passages.lengths[window])
    low, high = _bound(*search, after=False), _bound(*search, after=True)

    count = high - low
    window = np.repeat(window, count)
    begins = np.cumsum(count) - count
    found = order[np.arange(len(window)) - np.repeat(begins - low, count)]
    numbers = np.zeros(len(codes), np.int64)
    numbers[place] = np.arange(len(words))
    found = numbers[found]
    same = np.ones(len(found), bool)  # short codes may agree by chance; the whole hashes decide
    ends, other = np.append(words, np.zeros(longest, np.uint64)), np.append(passages.words, np.zeros(longest, np.uint64))
    for step in range(longest):
        same &= (ends[found + step] == other[passages.starts[window] + step]) | (step >= passages.lengths[window])
    return found[same], window[same]


def longest_matches(found: np.ndarray, window: np.ndarray, text: np.ndarray, passages: Passages) -> list[np.ndarray]:
    """Join windows that continue each other: text, item, first item word, first word and length."""
    item, at = passages.owners[window], passages.starts[window]
    order = np.lexsort((found, found - at, item, text))
    text, item, at, found, length = text[order], item[order], at[order], found[order], passages.lengths[window][order]
    new = np.ones(len(found), bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (found[1:] != found[:-1] + 1) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(found)) - 1 if len(found) else first
    return [text[first], item[first], at[first], found[first], found[last] + length[last] - found[first]]


def _search(batches: Iterable[pa.RecordBatch], passages: Passages, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    begin_of_item = np.full(len(passages.items), 0, np.int64)
    if len(passages.starts):
        first = np.flatnonzero(np.append(True, passages.owners[1:] != passages.owners[:-1]))
        begin_of_item[passages.owners[first]] = passages.starts[first]
    for rows, data, offsets in text_blocks(batches, "text", SHARD_BYTES):
        words, firsts = word_hashes(data, offsets)
        found, window = find_windows(words, firsts, passages)
        of = np.searchsorted(firsts, found, "right") - 1
        text, item, at, found, length = longest_matches(found, window, of, passages)
        matches = pa.StructArray.from_arrays(
            [pa.array(passages.items, pa.string()).take(pa.array(item)), pa.array(at - begin_of_item[item]), pa.array(found - firsts[text]), pa.array(length)],
            ["item_id", "item_word", "word", "n_words"],
        )
        cuts = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).cast(id_type), pa.array(np.diff(firsts)), pa.ListArray.from_arrays(pa.array(cuts), matches)],
            ["doc_id", "n_words", "matches"],
        )


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, window: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """The longest verbatim matches of benchmark items in each document, with their places.

    Returns a row for each document: doc_id, n_words and `matches`, an array of item_id, item_word,
    word and n_words (numbers of words, from 0). A match has `window` words at least, or the whole
    item if that is shorter. A text without words, null or empty, has no matches; items without
    words are found nowhere. Copies of items and documents each count. Other columns are ignored.

    Each task sorts the word suffixes of a few megabytes of documents and looks every passage up by
    binary search. The benchmark is the query set: it goes to all tasks in passes of at most
    `pass_bytes` of text, so a larger benchmark takes more passes and not more memory.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    id_type = {"bigint": pa.int64(), "int": pa.int32()}.get(kind, pa.string())
    source = documents.select("doc_id", "text")
    passes = []
    for passages in _passes(benchmark, window, pass_bytes):
        sent = documents.sparkSession.sparkContext.broadcast(passages)
        passes.append(
            source.mapInArrow(lambda batches, sent=sent: _search(batches, sent.value, id_type), f"doc_id {kind}, n_words long, matches array<struct<{_struct()}>>")
        )
    out = passes[0]
    for more in passes[1:]:
        out = out.unionByName(more)
    if len(passes) == 1:
        return out
    return out.groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))


def _struct() -> str:
    return ", ".join(x.strip().replace(" ", ":") for x in _MATCH.split(","))


def _passes(benchmark: DataFrame, window: int, pass_bytes: int) -> Iterator[Passages]:
    """Benchmark items in groups of at most `pass_bytes` of text; one empty group if there are none."""
    items, texts, size, given = [], [], 0, False
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        length = len((row[1] or "").encode())
        if items and size + length > pass_bytes:
            yield Passages.build(items, texts, window)
            items, texts, size, given = [], [], 0, True
        items.append(row[0] or "")
        texts.append(row[1])
        size += length
    if items or not given:
        yield Passages.build(items, texts, window)


def _words_hit(matches: Column) -> Column:
    """Words inside any match, those in several matches once."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, match: Column) -> Column:
        stop = match.word + match.n_words
        new = F.greatest(F.lit(0), stop - F.greatest(match.word, state.end))
        return F.struct((state.hit + new).alias("hit"), F.greatest(state.end, stop).alias("end"))

    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m.word.alias("word"), m.n_words.alias("n_words"))))
    return F.aggregate(spans, start, add, lambda state: state.hit)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in benchmark items.

    Columns: doc_id, n_words, n_hit (words inside matches), n_items, items_sha256 (of their ids,
    sorted as text and joined with commas), longest_match (in words) and contaminated.
    """
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    longest = F.coalesce(F.array_max(F.transform("matches", lambda m: m.n_words)), F.lit(0))
    return (
        benchmark_matches(documents, benchmark, window)
        .select("doc_id", "n_words", _words_hit(F.col("matches")).alias("n_hit"), items.alias("items"), longest.alias("longest_match"))
        .select(
            "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "longest_match", (F.col("n_hit") > 0).alias("contaminated"),
        )
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    found = contamination(documents, benchmark, window)
    return documents.join(found.filter("contaminated").select("doc_id"), "doc_id", "left_anti")
