"""Packing tokenised documents into training sequences: best fit, then exchanges between sequences."""

from __future__ import annotations

import json
import math
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from spokes.llm.scratch import stored

#: Tokens in a sequence, at most.
CAPACITY = 2048
#: Token that ends each document.
END_ID = 0
#: Pieces packed together in one task, on average. Each such group ends with one loose sequence.
GROUP_PIECES = 20_000

#: Words whose tokens a task remembers before it starts afresh.
_MEMORY = 500_000
#: Characters below this are Latin letters and signs, without combining marks.
_LATIN_END = 0x250
_LATIN_LIMIT = chr(_LATIN_END)
#: Stands between words among ids, all of which have a last byte of zero.
_WORD_END = b"\xff" * 4
_NOT_SPACE = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, tokenizers don't


class WordTokens:
    """Token ids of texts, for tokenizers that cut at white space before all else.

    A word then has the same ids wherever it stands, so each is tokenised once and remembered.
    Tokenizers that ignore case and cut words by a pattern into byte-level pieces go further: their
    pieces are remembered too, and a new word often consists of known ones.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}
        parts = json.loads(definition)
        self._special = [x["content"] for x in parts.get("added_tokens") or ()]
        self._pattern = self._piece_pattern(parts)
        if self._pattern:
            level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self._bytes = {code: level.pre_tokenize_str(chr(code))[0][0] for code in range(_LATIN_END)}

    @staticmethod
    def _piece_pattern(parts: dict) -> regex.Pattern | None:
        """How lines of one word are cut into pieces, if case and the pieces' bytes are all else that matters."""
        normal = [x["type"] for x in (parts.get("normalizer") or {}).get("normalizers", ())]
        steps = (parts.get("pre_tokenizer") or {}).get("pretokenizers", ())
        if normal != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in steps] != ["Split", "ByteLevel"]:
            return None
        cut, level = steps
        plain = cut["invert"] and cut["behavior"] == "Removed" and not level["add_prefix_space"] and not level["use_regex"]
        return regex.compile(rf"{cut['pattern']['Regex']}|\n") if plain and "Regex" in cut["pattern"] else None

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers."""
        split = [self._words(text) for text in texts]
        known = self._known
        new = list({word for words in split for word in words if word not in known})
        if len(known) + len(new) > _MEMORY:
            known.clear()
            self._pieces.clear()
            new = list({word for words in split for word in words})
        if self._pattern and new:
            latin = [word for word in new if word.isascii() or (max(word) < _LATIN_LIMIT and "\u0130" not in word)]
            found = "\n".join(latin)
            if any(x in found for x in self._special):
                latin = [word for word in latin if not any(x in word for x in self._special)]
            known.update(zip(latin, self._latin(latin), strict=True) if latin else ())
            new = [word for word in new if word not in known]
        for start in range(0, len(new), 64):
            known.update(self._new(new[start : start + 64]))
        return [b"".join(map(known.__getitem__, words)) for words in split]

    def _latin(self, words: list[str]) -> list[bytes]:
        """Ids of words of Latin letters, which have one composed form and one small letter each."""
        parts = self._pattern.findall("\n".join(words).lower())
        new = [piece for piece in set(parts) if piece not in self._pieces]
        tokens = [self._model.tokenize(piece.translate(self._bytes)) for piece in new if piece != "\n"]
        ids = np.array([x.id for found in tokens for x in found], "<u4").tobytes()
        start = 0
        for piece, found in zip((x for x in new if x != "\n"), tokens, strict=True):
            self._pieces[piece] = ids[start : start + 4 * len(found)]
            start += 4 * len(found)
        self._pieces["\n"] = _WORD_END
        return b"".join(map(self._pieces.__getitem__, parts)).split(_WORD_END)

    def _new(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of different words, tokenised as one text and dealt back by their places in it."""
        starts = np.cumsum([0] + [len(word) + 1 for word in words])
        found = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
        cuts = np.searchsorted(places, starts)
        ids = np.array(found.ids, "<u4")
        return ((word, ids[cuts[k] : cuts[k + 1]].tobytes()) for k, word in enumerate(words))

    @staticmethod
    def _words(text: str) -> list[str]:
        if any(x in text for x in _NOT_SPACE):
            return [x for x in text.replace("\n", " ").replace("\t", " ").split(" ") if x]
        return text.split()


@lru_cache(maxsize=1)
def _word_tokens(definition: str) -> WordTokens:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task for each core
    return WordTokens(definition)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenise whole texts, end each with `end_id`, and cut those over `capacity` tokens.

    Returns a row for each piece: doc_id, piece (from 0), start (tokens of the document before it),
    length and ids_crc32 (of its ids as little-endian 32-bit numbers). A null text counts as empty,
    so it gives one piece with the end token alone. `tokenizer_file` is read by the Spark driver.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    ending = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _word_tokens(sent.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                rows = batch.slice(first, 500)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                of, pieces = [], []
                for row, ids in enumerate(tokens.encode(texts)):
                    ids += ending
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start : start + 4 * capacity]
                        of.append(row)
                        pieces.append((piece, start // 4, len(part) // 4, zlib.crc32(part)))
                columns = [pa.array(x) for x in np.array(pieces, np.int64).reshape(-1, 4).T]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(of, pa.int64())), columns[0].cast(pa.int32()), *columns[1:]],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Put each item, largest first, into the fullest bin that still takes it; gives their bins."""
    bins = np.zeros(len(lengths), np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, count = 0, 0  # bit r is set while a bin with room r exists
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = open_rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = rooms[room].pop()
            if not rooms[room]:
                open_rooms &= ~(1 << room)
        else:
            room, target, count = capacity, count, count + 1
        bins[item] = target
        if room > length:
            rooms[room - length].append(target)
            open_rooms |= 1 << (room - length)
    return bins


def exchange(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by moving items, or exchanging one or two for one, with fuller bins.

    Each step takes tokens from the emptiest bin left to a bin at least as full, so the sum of
    squared fills grows and the search ends. It stops early once no packing can need fewer bins.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = math.ceil(int(lengths.sum()) / capacity)
    count = len(fill)
    members: list[set[int]] = [set() for _ in range(count)]
    for item, where in enumerate(bins.tolist()):
        members[where].add(item)

    active = np.flatnonzero(fill[bins] < capacity)  # items in bins that aren't full
    active = active[np.argsort(lengths[active], kind="stable")]

    def put(item: int, target: int) -> None:
        source = int(bins[item])
        members[source].remove(item)
        members[target].add(item)
        fill[source] -= lengths[item]
        fill[target] += lengths[item]
        bins[item] = target

    def improve(weak: int) -> bool:
        """Take as many tokens from a bin as one step can."""
        groups = _one_or_two(lengths, members[weak])
        sizes = np.array(list(groups))
        room = capacity - fill
        room[(fill == 0) | (fill < fill[weak])] = -capacity
        room[weak] = -capacity
        moved = sizes[sizes <= room.max()]
        if len(moved):
            size = int(moved.max())
            back, target = None, int(np.where(room >= size, room, capacity + 1).argmin())
        else:
            # the shortest item whose bin could hold each size in its stead
            reach = np.maximum.accumulate(lengths[active] + room[bins[active]])
            at = np.searchsorted(reach, sizes)
            gains = np.where(at < len(active), sizes - lengths[active[np.minimum(at, len(active) - 1)]], 0)
            if gains.max() <= 0:
                return False
            size, back = int(sizes[gains.argmax()]), int(active[at[gains.argmax()]])
            target = int(bins[back])
            put(back, weak)
        for item in groups[size]:
            put(item, target)
        return True

    before = count + 1
    while least < count < before:  # each bin that empties can let others do so
        before = count
        for weak in np.argsort(fill, kind="stable").tolist():
            if count <= least or fill[weak] == capacity:
                break
            if members[weak]:
                while members[weak] and improve(weak):
                    pass
                count -= not members[weak]
    return bins


def _one_or_two(lengths: np.ndarray, items: set[int]) -> dict[int, tuple[int, ...]]:
    """One item or two for every number of tokens that one or two of the items have together."""
    alike: dict[int, list[int]] = {}
    for item in sorted(items):
        alike.setdefault(int(lengths[item]), []).append(item)
    groups: dict[int, tuple[int, ...]] = {}
    for one, (first, *others) in alike.items():
        for other, (second, *_) in alike.items():
            if other < one:
                groups[one + other] = (first, second)
        if others:
            groups[2 * one] = (first, others[0])
    return groups | {length: (first,) for length, (first, *_) in alike.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack pieces into sequences of at most `capacity` tokens.

    Adds sequence_id and offset, the piece's place in its sequence. Pieces are dealt by a hash into
    groups of about `group_pieces`, and each group is packed on its own: best fit first, then
    exchanges. An empty table gives an empty one.
    """
    groups = max(1, math.ceil(pieces.count() / group_pieces))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = rows["length"].to_numpy()
        bins = exchange(lengths, best_fit(lengths, capacity), capacity)
        rows = rows.assign(sequence_id=(rows["pack_group"].to_numpy().astype(np.int64) << 32) + bins)
        rows = rows.sort_values("sequence_id", kind="stable", ignore_index=True)
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows.drop(columns="pack_group")

    schema = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in pieces.schema)
    place = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int")
    return pieces.withColumn("pack_group", place).groupBy("pack_group").applyInPandas(fit, f"{schema}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise documents and pack them into as few sequences as the search finds.

    See `token_pieces` and `pack` for the columns. Columns other than doc_id and text are ignored.
    """
    return pack(stored(token_pieces(documents, tokenizer_file, capacity)), capacity)
