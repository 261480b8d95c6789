"""How differently the sources of each language use its words, and which words set a source apart."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.scratch import stored

#: Documents of a language that a term must stand in.
LEAST_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Shares are whole numbers of this part.
SCALE = 1_000_000_000
#: Entries of an index block; it is passed on when it has more.
BLOCK_TERMS = 400_000
#: Bytes of a text whose terms are held at once.
PIECE_BYTES = 1 << 20

#: Bytes of letters with A-Z lower-cased; all other ASCII is a space.
_LETTERS = bytes(k if k > 127 else ord(chr(k).lower()) if chr(k).isalpha() else 32 for k in range(256))


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, some at a time."""
    begin = 0
    while begin < len(text):
        end = begin + PIECE_BYTES
        while end < len(text) and _LETTERS[text[end]] != 32:
            end += 1
        yield text[begin:end].translate(_LETTERS).split()
        begin = end


def _index(batches: Iterable[pa.RecordBatch], block_terms: int) -> Iterator[pa.RecordBatch]:
    """Count the terms of each language and source in blocks, and pass each block on in order of terms."""
    block: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    entries = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            counts, documents = block.setdefault((lang, source), (Counter(), Counter()))
            seen, before = set(), len(counts)
            for terms in _terms(text):
                counts.update(terms)
                seen.update(terms)
            documents.update(seen)
            entries += len(counts) - before
            if entries > block_terms:
                yield from _run(block)
                block, entries = {}, 0
    yield from _run(block)


def _run(block: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
    parts = []
    for (lang, source), (counts, documents) in block.items():
        terms = pa.array(list(counts), pa.binary()).cast(pa.string())
        names = [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
        numbers = [pa.array(np.fromiter(x, np.int64, len(terms))) for x in (counts.values(), map(documents.__getitem__, counts))]
        parts.append(pa.table([names[0], terms, names[1], *numbers], ["lang", "term", "source", "n", "documents"]))
    if parts:
        yield from pa.concat_tables(parts).sort_by([("lang", "ascending"), ("term", "ascending")]).to_batches(10_000)


def _starts(rows: pa.Table, names: list[str]) -> np.ndarray:
    """Where runs of equal values begin, in sorted rows."""
    new = np.zeros(max(rows.num_rows - 1, 0), bool)
    for name in names:
        column = rows[name].combine_chunks()
        new |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def _added(rows: pa.Table) -> pa.Table:
    """Rows of equal language, term and source as one."""
    starts = _starts(rows, ["lang", "term", "source"])
    sums = [pa.array(np.add.reduceat(rows[name].to_numpy(), starts)) for name in ("n", "documents")]
    return pa.table([*rows.select(["lang", "term", "source"]).take(pa.array(starts)).columns, *sums], rows.schema.names)


def _whole_terms(batches: Iterable[pa.RecordBatch], added: bool = False) -> Iterator[pa.Table]:
    """Sorted rows again, cut between terms; with `added`, rows of one source are added up on the way."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            rows = _added(rows) if added else rows
            whole = int(_starts(rows, ["lang", "term"])[-1])
            if whole:
                yield rows.slice(0, whole)
            rest = rows.slice(whole)
    if rest is not None:
        yield rest


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks' counts, and keep terms of enough documents with their counts in all sources."""
    for rows in _whole_terms(batches, added=True):
        starts = _starts(rows, ["lang", "term"])
        sizes = np.diff(np.append(starts, rows.num_rows))
        n, documents = (np.repeat(np.add.reduceat(rows[name].to_numpy(), starts), sizes) for name in ("n", "documents"))
        first = np.zeros(rows.num_rows, np.int64)
        first[starts] = 1
        found = rows.select(["lang", "term", "source", "n"]).append_column("n_lang", pa.array(n)).append_column("terms", pa.array(first))
        yield from found.filter(pa.array(documents >= LEAST_DOCUMENTS)).combine_chunks().to_batches()


def term_frequencies(documents: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """How often each kept term stands in each source that has it: lang, term, source, n, n_lang and terms.

    n_lang counts the term in the whole language. `terms` is 1 in one row of each term, else 0.
    Blocks are passed on when memory fills. Spark sorts their rows by term in each shard, so that
    counts of one term meet there, one row for each block and source.
    """
    texts = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    runs = texts.mapInArrow(lambda batches: _index(batches, block_terms), "lang string, term string, source string, n long, documents long")
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return merged.mapInArrow(_merge, "lang string, term string, source string, n long, n_lang long, terms long")


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term that stands `count` times among `total`, exact at any size."""
    number = "cast({} as decimal(19,0))".format
    return F.expr(f"{number(count + ' + 2')} * cast({SCALE} as decimal(10,0)) div {number(total + ' + 2 * terms')} + 1")


def _apart(one: str, other: str) -> Column:
    return F.expr(f"({one} - {other}) * ({one} - {other}) div ({one} + {other})")


def _both(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For two sources with a term in common, what their distance has beyond that of each to a source without it.

    Each turn pairs all rows of a term with those some places further on. Sums are passed on for each
    pair of sources, not for each term.
    """

    def apart(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (one - other) ** 2 // (one + other)

    for rows in _whole_terms(batches):
        term = np.zeros(rows.num_rows, np.int64)
        term[_starts(rows, ["lang", "term"])] = 1
        term = np.cumsum(term)
        lang, source = (rows[name].combine_chunks().dictionary_encode() for name in ("lang", "source"))
        share, none = rows["share"].to_numpy(), rows["none"].to_numpy()
        width = len(source.dictionary)
        keys = (lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy()) * width
        found, one, step = [], np.arange(rows.num_rows), 0
        while len(one):
            step += 1
            one = one[one + step < rows.num_rows]
            one = one[term[one] == term[one + step]]
            p, q, p0, q0 = share[one], share[one + step], none[one], none[one + step]
            value = apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)
            pairs, place = np.unique(keys[one] + source.indices.to_numpy()[one + step], return_inverse=True)
            sums = np.zeros(len(pairs), np.int64)
            np.add.at(sums, place, value)
            found.append((pairs, sums))
        pairs, sums = (np.concatenate(x) for x in zip(*found, strict=True))
        rest, item = np.divmod(pairs, width)
        names = [lang.dictionary.take(pa.array(rest // width)), source.dictionary.take(pa.array(rest % width)), source.dictionary.take(pa.array(item))]
        yield from pa.table([*names, pa.array(sums)], ["lang", "source", "item", "value"]).to_batches(10_000)


def source_divergence(documents: DataFrame, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each source.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased. A language keeps those
    in LEAST_DOCUMENTS documents or more. The share p of a kept term in a source is smoothed and a
    whole number of SCALE; two shares p and q are (p - q)^2 / (p + q) apart, rounded down. Returned are
    lang, source, part, item, value and rank, where `part` is

    - pair: `item` is another source of the language, `value` their distance over all kept terms
    - term: `item` is a term with a larger share here than in the whole language, `value` how far
      these shares are apart; the first TOP_TERMS only

    Ranks go by falling value and then by item. A null text, language or source counts as empty, and
    a source without a term counts like any other. An empty table gives an empty one.

    For two sources most terms stand in neither or one. So their distance is taken from how many terms
    each has with each count, as if the other source lacked them all, and only terms that both have
    are corrected for.
    """
    source = ["lang", "source"]
    terms = stored(term_frequencies(documents, block_terms))
    kept = terms.groupBy("lang").agg(F.sum("terms").alias("terms"), F.sum("n").alias("total_lang"))
    totals = terms.groupBy(*source).agg(F.sum("n").alias("total"))
    groups = documents.select(*(F.coalesce(name, F.lit("")).alias(name) for name in source)).distinct()
    groups = groups.join(totals, source, "left").join(kept, "lang", "left").fillna(0, ["total", "terms", "total_lang"])
    groups = stored(groups.withColumn("none", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(1)))

    known = terms.drop("terms").join(groups, source).withColumn("share", _share("n", "total"))
    standing_out = known.withColumn("share_lang", _share("n_lang", "total_lang")).filter("share > share_lang")
    standing_out = standing_out.select(*source, F.lit("term").alias("part"), F.col("term").alias("item"), _apart("share", "share_lang").alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("none_item"))
    pairs = groups.join(others, "lang").filter("source != item")
    neither = pairs.select(*source, "item", (F.col("terms") * _apart("none", "none_item")).alias("value"))
    often = known.groupBy(*source, "share", "none").agg(F.count("*").alias("often"))
    alone = often.join(others, "lang").filter("source != item")
    alone = alone.groupBy(*source, "item").agg(F.sum(F.col("often") * (_apart("share", "none_item") - _apart("none", "none_item"))).alias("value"))
    common = known.select("lang", "term", "source", "share", "none").repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    common = common.mapInArrow(_both, "lang string, source string, item string, value long").groupBy(*source, "item").agg(F.sum("value").alias("value"))
    halves = alone.unionByName(common)
    turned = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    distances = neither.unionByName(halves).unionByName(turned).groupBy(*source, "item").agg(F.sum("value").alias("value"))
    distances = distances.select(*source, F.lit("pair").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy(*source).orderBy(F.desc("value"), "item")).alias("rank")
    columns = [*source, "part", "item", "value", rank]
    return distances.select(*columns).unionByName(standing_out.select(*columns).filter(F.col("rank") <= TOP_TERMS))
