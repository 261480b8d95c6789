"""Naming the language of texts with character models in interpolated Kneser-Ney smoothing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.arrays import seeds, text_blocks
from spokes.llm.scratch import stored

#: Characters in the longest sequence counted.
ORDER = 4
#: Labelled documents of each language that the models learn from, on average.
TRAINING_DOCUMENTS = 600
#: Distinct characters that an unseen one is taken to be one of.
ALPHABET = 65536
#: Cross-entropy above the usual for its language, in nats a character, that any text may have.
TOLERANCE = 1.0
UNKNOWN = "und"

_SPACE = 32
_BUCKET_BITS = 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Small letters for the letters of the basic plane, else a space."""
    out = np.full(65536, _SPACE, np.uint32)
    for code in range(65536):
        letter = chr(code)
        if letter.isalpha():
            small = letter.lower()
            out[code] = ord(small) if len(small) == 1 else code
    return out


def letters_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters of texts in small type, each word after one space, and each text's first place.

    Each text starts with enough spaces for its first letter to have a full context.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
    firsts = leads[offsets]
    out = _letters()[np.minimum(codes, 65535)]
    for place in np.flatnonzero(codes > 65535):
        out[place] = codes[place] if chr(codes[place]).isalpha() else _SPACE
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    before = np.append(np.uint32(_SPACE), out[:-1])
    starts = firsts[:-1][np.diff(firsts) > 0]
    before[starts] = _SPACE
    kept = (out != _SPACE) | (before != _SPACE)
    text, out = text[kept], out[kept]
    padded = np.full(len(out) + (ORDER - 1) * (len(firsts) - 1), _SPACE, np.uint32)
    padded[np.arange(len(out)) + (ORDER - 1) * (text + 1)] = out
    return padded, np.searchsorted(text, np.arange(len(firsts))) + (ORDER - 1) * np.arange(len(firsts))


def _keys(columns: list[np.ndarray]) -> np.ndarray:
    """Hashes of character sequences, given as one array for each place in them."""
    out = np.full(len(columns[0]), len(columns), np.uint64)
    for column, factor in zip(columns, seeds(ORDER, stream=3), strict=False):
        out = (out + column.astype(np.uint64)) * factor
        out ^= out >> np.uint64(31)
    return out


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of ORDER characters and their counts, by language and block."""
    for rows, data, offsets in text_blocks(batches, "text"):
        letters, firsts = letters_of(data, offsets)
        languages = np.array(rows.column(1).to_pylist(), object)
        for language in sorted(set(languages)):
            parts = [letters[firsts[i] : firsts[i + 1]] for i in np.flatnonzero(languages == language)]
            parts = [np.lib.stride_tricks.sliding_window_view(x, ORDER) for x in parts if len(x) > ORDER]
            if parts:
                grams = np.ascontiguousarray(np.concatenate(parts))
                _, at, counts = np.unique(_keys(list(grams.T)), return_index=True, return_counts=True)
                texts = [row.tobytes().decode("utf-32-le") for row in grams[at]]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(texts), pa.array(counts)], ["lang", "gram", "n"])


@dataclass
class _Level:
    """Sequences of one length: their hashes in order, and a column for each language."""

    keys: np.ndarray
    chances: np.ndarray  # natural logarithms of the last character's probability
    backoffs: np.ndarray  # of the weight that shorter contexts have after this sequence
    starts: np.ndarray  # the first key of each bucket of leading bits

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Rows of hashes, or -1. Hashes are spread evenly, so few keys share a bucket."""
        at = self.starts[(wanted >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)]
        out = np.where(self.keys[at] == wanted, at, -1)
        rest = np.flatnonzero(self.keys[at] < wanted)
        at = at[rest]
        while len(rest):
            at = at + 1
            out[rest] = np.where(self.keys[at] == wanted[rest], at, -1)
            further = self.keys[at] < wanted[rest]
            rest, at = rest[further], at[further]
        return out


@dataclass
class LanguageModels:
    """Character models of all languages side by side, and the limits for accepting a text."""

    languages: list[str]
    levels: list[_Level]  # by length, from 1
    unseen: np.ndarray  # logarithms of the probability of a character that was never seen
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    spread: float = np.inf

    @classmethod
    def build(cls, counts: pd.DataFrame) -> LanguageModels:
        """Models from the counts of character sequences: lang, gram (ORDER characters) and n."""
        languages = sorted(counts["lang"].unique())
        grams = sorted(counts["gram"].unique())
        chars = np.array([[ord(c) for c in gram] for gram in grams], np.uint32).reshape(-1, ORDER)
        seen = np.zeros((len(grams), len(languages)))
        seen[np.searchsorted(grams, counts["gram"]), np.searchsorted(languages, counts["lang"])] = counts["n"]
        tables = [(chars, seen)]
        while tables[-1][0].shape[1] > 1:  # shorter ones count the different characters before them
            chars, seen = tables[-1]
            _, at, group = np.unique(_keys(list(chars[:, 1:].T)), return_index=True, return_inverse=True)
            fewer = np.zeros((len(at), len(languages)))
            np.add.at(fewer, group, (seen > 0).astype(float))
            tables.append((chars[at, 1:], fewer))
        levels: list[_Level] = []
        for chars, seen in reversed(tables):
            once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
            discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
            width = chars.shape[1]
            context = _keys(list(chars[:, :-1].T)) if width > 1 else np.zeros(len(chars), np.uint64)
            contexts, group = np.unique(context, return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, group, seen)
            np.add.at(kinds, group, (seen > 0).astype(float))
            with np.errstate(divide="ignore", invalid="ignore"):
                weight = np.where(total > 0, discount * kinds / total, 1.0)
                shorter = np.exp(levels[-1].chances[levels[-1].find(_keys(list(chars[:, 1:].T)))]) if levels else 1 / ALPHABET
                chance = np.where(total[group] > 0, np.maximum(seen - discount, 0) / total[group], 0) + weight[group] * shorter
            if levels:
                at = levels[-1].find(contexts)
                levels[-1].backoffs[at[at >= 0]] = np.log(weight[at >= 0])
            else:
                unseen = np.log(weight[0] / ALPHABET).astype(np.float32)
            keys = _keys(list(chars.T))
            order = np.argsort(keys)
            levels.append(_level(keys[order], np.log(chance[order])))
        return cls(languages, levels, unseen)

    def entropies(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy of each text per character under each language; the number of characters."""
        letters, firsts = letters_of(data, offsets)
        lengths = np.diff(firsts) - (ORDER - 1)
        text = np.repeat(np.arange(len(lengths)), lengths)
        places = np.arange(len(text)) + (ORDER - 1) * (text + 1)
        columns = [letters[places - back] for back in range(ORDER - 1, -1, -1)]
        row = self.levels[-1].find(_keys(columns))
        scores = self.levels[-1].chances[row]
        rest = np.flatnonzero(row < 0)
        scores[rest] = 0
        for width in range(ORDER - 1, 0, -1):  # what is unseen falls back to shorter contexts
            columns = [column[rest] for column in columns] if width == ORDER - 1 else [column[left] for column in columns]
            level = self.levels[width - 1]
            context = level.find(_keys(columns[:-1]))
            scores[rest] += np.where(context[:, None] >= 0, level.backoffs[context], 0)
            columns = columns[1:]
            row = level.find(_keys(columns))
            scores[rest] += np.where(row[:, None] >= 0, level.chances[row], 0)
            left = np.flatnonzero(row < 0)
            rest = rest[left]
        scores[rest] += self.unseen
        sums = np.zeros((len(lengths), len(self.languages)))
        filled = np.flatnonzero(lengths > 0)
        if len(filled):
            sums[filled] = np.add.reduceat(scores, (np.cumsum(lengths) - lengths)[filled], axis=0, dtype=np.float64)
        return -sums / np.maximum(lengths, 1)[:, None], lengths

    def judge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The best language of each text (-1: no letters), its score, and whether it is accepted."""
        entropies, lengths = self.entropies(data, offsets)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(best)), best]
        score = 1 / np.exp(-self.sharpness * (entropies - lowest[:, None])).sum(axis=1)
        usual = 0 if self.usual is None else self.usual[best]
        excess = lowest - usual
        accepted = (lengths > 0) & ((excess <= TOLERANCE) | (excess * np.sqrt(lengths) <= self.spread))
        return np.where(lengths > 0, best, -1), np.where(lengths > 0, score, 0.0), accepted

    def calibrated(self, texts: list[str], languages: list[str]) -> LanguageModels:
        """Fit scores and the limit of acceptance to labelled texts that the counts leave out.

        Scores are made as sharp as the share of right answers allows. A text may exceed the mean
        cross-entropy of its language by TOLERANCE, and a short one by half as much again as any
        of these texts does at equal length.
        """
        texts, languages = zip(*sorted(zip(texts, languages, strict=True)), strict=True) if texts else ([], [])
        data = [x.encode() for x in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in data], dtype=np.int64)])
        entropies, lengths = self.entropies(np.frombuffer(b"".join(data), np.uint8), offsets)
        true = np.array([self.languages.index(x) for x in languages], int)
        used = lengths > 0
        if not used.any():
            return self
        entropies, lengths, true = entropies[used], lengths[used], true[used]
        own = entropies[np.arange(len(true)), true]
        gaps = entropies - own[:, None]
        sharpness = min((2.0**k for k in range(-2, 8)), key=lambda k: np.log(np.exp(np.minimum(-k * gaps, 500)).sum(axis=1)).mean())
        right = entropies.argmin(axis=1) == true
        usual = np.array([own[right & (true == k)].mean() if (right & (true == k)).any() else own.mean() for k in range(len(self.languages))])
        excess = ((own - usual[true]) * np.sqrt(lengths))[right]
        self.sharpness, self.usual = sharpness, usual
        self.spread = 1.5 * max(float(excess.max(initial=0)), 1.0)
        return self


def _level(keys: np.ndarray, chances: np.ndarray) -> _Level:
    # a last key above all others ends every search
    keys = np.append(keys, np.uint64(2**64 - 1))
    chances = np.vstack([chances, np.zeros(chances.shape[1])]).astype(np.float32)
    buckets = np.arange(1 << _BUCKET_BITS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)
    return _Level(keys, chances, np.zeros_like(chances), np.searchsorted(keys, buckets))


def learn_languages(labelled: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LanguageModels:
    """Learn from whole texts with their `lang`; rows that lack either are left out.

    About `documents` texts of each language are used, chosen by a hash of their text, or all if
    there are fewer. That bounds the models, which go to every task. A tenth of the texts is kept
    from the counts and calibrates the scores. At least one labelled text is needed.
    """
    labelled = labelled.select("text", "lang").filter("text is not null and lang is not null")
    sizes = {row[0]: row[1] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        raise ValueError("no text has a language to learn from")
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, documents / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    chosen = stored(labelled.withColumn("place", place / F.element_at(share, F.col("lang"))).filter("place < 1"))
    counts = chosen.filter("place < 0.9").select("text", "lang").mapInArrow(_count, "lang string, gram string, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        counts = pd.DataFrame({"lang": sorted(sizes), "gram": " " * ORDER, "n": 1})
    models = LanguageModels.build(counts)
    held_out = chosen.filter("place >= 0.9").filter(F.col("lang").isin(models.languages)).select("text", "lang").toPandas()
    return models.calibrated(list(held_out["text"]), list(held_out["lang"]))


def identify_languages(documents: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score (0 to 1) and accepted.

    The language whose model needs the fewest bits for each character wins. A text that is null or
    has no letter gives `und`, score 0, and is not accepted. Nor is a text that fits its best
    language much worse than texts of that language do. Without models every text gives `und`. Other
    columns are ignored.
    """
    if models is None:
        return documents.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    sent = documents.sparkSession.sparkContext.broadcast(models)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*sent.value.languages, UNKNOWN])
        for rows, data, offsets in text_blocks(batches, "text"):
            best, score, accepted = sent.value.judge(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), names.take(pa.array(best % len(names))), pa.array(score), pa.array(accepted)],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, by their id, that models must not learn from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2
