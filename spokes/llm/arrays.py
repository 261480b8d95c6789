"""Texts as flat arrays: splitting Arrow batches into blocks and hashing words inside them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. Working arrays need about 40 times this much memory.
BLOCK_BYTES = 2 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D  # odd, so it has an inverse modulo 2**64


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    out = (values ^ (values >> np.uint64(32))) * _MIX
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def seeds(count: int, stream: int) -> np.ndarray:
    """`count` odd 64-bit numbers, the same in every process."""
    start = np.uint64(stream << 32)
    return mixed(np.arange(1, count + 1, dtype=np.uint64) + start) | np.uint64(1)


@lru_cache(maxsize=4)
def powers(count: int, inverse: bool = False) -> np.ndarray:
    """The powers 0 to count - 1 of the hash base, or of its inverse, modulo 2**64."""
    step = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    out = np.full(count, step, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _table_size(count: int) -> int:
    """Few distinct sizes, so that the tables of powers are reused from block to block."""
    return max(BLOCK_BYTES, 1 << max(count - 1, 1).bit_length()) + 1


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every prefix; `codes` holds one 64-bit number for each symbol."""
    out = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_table_size(len(codes)))[: len(codes)], out=out[1:])
    return out


def range_hashes(prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges [start, end), equal for equal content wherever it stands."""
    inverse = powers(_table_size(len(prefixes) - 1), inverse=True)
    return (prefixes[ends] - prefixes[starts]) * inverse[starts]


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows with at most `max_bytes` of text; a longer text stands alone.

    Gives the rows, their UTF-8 bytes end to end, and the offset of each text (plus the end).
    A null text counts as empty.
    """
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            first, last = int(offsets[row]), int(offsets[stop])
            yield batch.slice(row, stop - row), data[first:last], offsets[row : stop + 1] - first
            row = stop


def _word_codes() -> np.ndarray:
    """A random number for each byte of a word, the same for both cases of a letter; else 0."""
    codes = seeds(256, stream=1)
    codes[:128] = 0
    for low, high in ((48, 57), (97, 122)):
        codes[low : high + 1] = seeds(high - low + 1, stream=low)
    codes[65:91] = codes[97:123]
    return codes


WORD_CODES = _word_codes()


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the number of the first word of each text (plus the total).

    Words are runs of ASCII letters, digits and non-ASCII characters. ASCII case is ignored.
    """
    codes = WORD_CODES[data]
    inside = codes != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]  # a word ends where its text ends
    begins, finals = offsets[:-1][filled], offsets[1:][filled] - 1
    first[begins], last[finals] = inside[begins], inside[finals]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes = mixed(range_hashes(prefix_hashes(codes), starts, ends) + (ends - starts).astype(np.uint64))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and the number of each text's first run.

    A text of fewer words, but not none, is one run.
    """
    counts = np.diff(firsts)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    begins = np.concatenate([[0], np.cumsum(runs)])
    text = np.repeat(np.arange(len(runs)), runs)
    starts = np.arange(begins[-1]) - begins[text] + firsts[text]
    ends = np.minimum(starts + size, firsts[text + 1])
    padded = np.append(words, np.zeros(size, np.uint64))
    out = np.zeros(len(starts), np.uint64)
    for step, factor in enumerate(seeds(size, stream=2)):
        at = starts + step
        out += np.where(at < ends, padded[at], np.uint64(0)) * factor
    return mixed(out), begins
