"""Main text of web pages: the pages of a host show which parts are its template."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.llm.scratch import stored
from spokes.llm.url_reputation import host_of

#: A part is template if this share of the host's pages have the same text there,
CONSTANT = 0.8
#: and if the host has this many pages.
LEAST_PAGES = 5
#: Bytes of templates that are sent to every task. If there are more, pages are joined with them in parts,
SENT_BYTES = 16 << 20
#: and each host's pages are dealt into so many.
HOST_PARTS = 64
#: Links may be at most this share of a part's text.
MOST_LINKS = 0.5

#: Elements that begin a block of text. All others are part of the line they stand in.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
OTHER_ELEMENTS = frozenset("head nav header footer aside form menu dialog".split())
#: Words in an element's class, id or role that say the same.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner sponsored promo nav navigation navbar menu breadcrumb breadcrumbs header footer sidebar side "
    "cookie cookies consent notice popup modal newsletter subscribe share social related comment comments reply replies search login form".split()
)

#: Words that only say where such an element stands.
PLACES = frozenset("main site page top bottom left right global primary secondary".split())
#: A form with more than this share of a page's text is wrapped around the whole page.
WRAPPED = 0.5

_CLOSED_BY_BLOCK = frozenset(("p", "h1", "h2", "h3", "h4", "h5", "h6"))
_CLOSES_ITSELF = {"li": "li", "td": "td", "th": "td", "tr": "tr", "dt": "dd", "dd": "dd"}
_TOKEN = re.compile(
    # possessive repeats, which end at the next "<": a tag that never closes is passed over once
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title|button)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/<>]*+)((?:"[^"]*+"|'[^']*+'|[^'"<>])*+)>|<[!?][^<>]*+>""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=<>"'/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s<>]++))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_FORM = re.compile(r"/-form(?=[./]|$)")

Block = tuple[str, str, int]  # path, text, characters in links


def _names_other(name: str) -> bool:
    """Whether a whole class, id or role is made of words for parts other than the article."""
    words = set(re.findall(r"[a-z]+", name))
    return not words.isdisjoint(OTHER_NAMES) and words <= OTHER_NAMES | PLACES


def _label(tag: str, attributes: str, in_article: bool) -> str:
    """The element's tag, with its names, and a `-` in front if these rule out an article.

    A header inside an article holds its title, so the tag alone doesn't rule it out there.
    """
    found = {name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    names = " ".join(found.get(name, "") for name in ("class", "id", "role")).lower().split()
    hidden = found.get("hidden", "until-found").lower() != "until-found" or _NO_DISPLAY.search(found.get("style", ""))
    other = tag in OTHER_ELEMENTS and not (tag == "header" and in_article)
    other = other or (tag not in ("html", "body", "article", "main") and any(map(_names_other, names)))
    words = sorted({word for name in names for word in re.findall(r"[a-z]+", name)})
    return ("-" if other or hidden else "") + ".".join([tag, *words[:3]])


def page_blocks(html: str | None) -> list[Block]:
    """A page's blocks of text in order, each with the path of its elements below the root.

    Elements alike under one parent share a path, so a list of paragraphs is one part of the page.
    A form around most of the text is an element like any other.
    Character references are decoded and white space is reduced to single spaces.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = []  # tag and path
    pieces: list[str] = []
    linked, link = 0, False
    done = 0

    def finish() -> None:
        nonlocal linked, link
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append((stack[-1][1] if stack else "", text, linked))
        pieces.clear()
        linked, link = 0, False

    def add(piece: str) -> None:
        nonlocal linked
        piece = unescape(piece) if "&" in piece else piece
        pieces.append(piece)
        linked += len(piece) if link else 0

    for token in _TOKEN.finditer(html or ""):
        if token.start() > done:
            add(html[done : token.start()])
        done = token.end()
        tag = token[3] and token[3].lower()
        if not tag:
            continue
        if tag not in BLOCKS:
            if tag == "a":
                link = not token[2]
            elif tag == "br":
                pieces.append(" ")
            continue
        finish()
        if token[2]:
            depth = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if stack and stack[-1][0] in _CLOSED_BY_BLOCK:
            stack.pop()
        if stack and tag in _CLOSES_ITSELF and _CLOSES_ITSELF.get(stack[-1][0]) == _CLOSES_ITSELF[tag]:
            stack.pop()
        if tag != "hr":
            stack.append((tag, (stack[-1][1] if stack else "") + "/" + _label(tag, token[4], any(name == "article" for name, _ in stack))))
    if html and done < len(html):
        add(html[done:])
    finish()
    wrapped = sum(len(text) for path, text, _ in blocks if _FORM.search(path))
    if wrapped > WRAPPED * sum(len(text) for _, text, _ in blocks):
        return [(_FORM.sub("/form", path), text, linked) for path, text, linked in blocks]
    return blocks


def _tree(paths: Iterable[str]) -> dict:
    root: dict = {}
    for path in paths:
        node = root
        for label in path.split("/")[1:]:
            node = node.setdefault(label, {})
    return root


def match_trees(one: dict, other: dict) -> tuple[int, dict[str, str]]:
    """Simple tree matching: the most nodes of `one` that pair with nodes of `other`, and the pairs.

    Pairs have the same tag and paired parents, and keep the order of siblings.
    """
    names, others = list(one), list(other)
    best = [[(0, ())] * (len(others) + 1) for _ in range(len(names) + 1)]
    for i, name in enumerate(names):
        for j, candidate in enumerate(others):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], key=lambda x: x[0])
            if name.lstrip("-").partition(".")[0] == candidate.lstrip("-").partition(".")[0]:
                size, inner = match_trees(one[name], other[candidate])
                size += 1 + (name == candidate)  # the same names count for more than the tag alone
                if best[i][j][0] + size > best[i + 1][j + 1][0]:
                    best[i + 1][j + 1] = (best[i][j][0] + size, (*best[i][j][1], (name, candidate, inner)))
    size, chosen = best[-1][-1]
    pairs = {}
    for name, candidate, inner in chosen:
        pairs["/" + name] = "/" + candidate
        pairs |= {f"/{name}{a}": f"/{candidate}{b}" for a, b in inner.items()}
    return size, pairs


@lru_cache(maxsize=10_000)
def _aligned(outline: str, reference: str) -> dict[str, str]:
    return match_trees(_tree(json.loads(outline)), _tree(json.loads(reference)))[1]


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page and path: all text there, as a hash, and its length."""
    schema = pa.schema([("host", pa.string()), ("page", pa.int64()), ("outline", pa.string()), ("path", pa.string()), ("text", pa.int64()), ("chars", pa.int64()), ("linked", pa.int64())])
    for batch in batches:
        rows = []
        for host, html in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            parts: dict[str, list] = {}
            for path, text, linked in page_blocks(html.as_py()):
                part = parts.setdefault(path, [[], 0, 0])
                part[0].append(text)
                part[1] += len(text)
                part[2] += linked
            outline = json.dumps(list(parts))
            found = [(path, hash_of(texts), chars, linked) for path, (texts, chars, linked) in parts.items() if "/-" not in path]
            page = hash_of([outline, *(str(text) for _, text, _, _ in found)])
            rows += [(host, page, outline, *part) for part in found]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True) if rows else [[]] * 7, schema.types, strict=True)], schema=schema)


def hash_of(texts: list[str]) -> int:
    """A 64-bit hash of texts in a row, the same in every process."""
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each part's place in the host's reference page; parts without one keep their own path."""
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("outline", "reference", "path")), strict=True)
        slots = [_aligned(outline, reference).get(path, path) for outline, reference, path in rows]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(slots, pa.string())], [*batch.schema.names, "slot"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The parts that are template on each host: host, outline and template (paths).

    `pages` has host and html. An outline lists a page's paths. The most frequent outline is the
    host's reference, and all others are aligned with it by simple tree matching. A part is template
    if its text hardly varies between pages or is mostly links; the part with the most text is not.
    Equal pages count once, and what stands in one container with the most text may be constant.
    """
    parts = pages.select("host", "html").mapInArrow(_parts, "host string, page long, outline string, path string, text long, chars long, linked long")
    parts = parts.groupBy("host", "outline", "path", "text", "page").agg(F.max("chars").alias("chars"), F.max("linked").alias("linked"))
    parts = stored(parts.groupBy("host", "outline", "path", "text").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked")))
    outlines = parts.groupBy("host", "outline", "path").agg(F.sum("n").alias("n")).groupBy("host", "outline").agg(F.max("n").alias("n"))
    references = outlines.groupBy("host").agg(F.max(F.struct("n", "outline")).getField("outline").alias("reference"))
    schema = "host string, outline string, path string, text long, n long, chars long, linked long, reference string, slot string"
    aligned = stored(parts.join(references, "host").select("host", "outline", "path", "text", "n", "chars", "linked", "reference").mapInArrow(_align, schema).drop("reference"))
    same = aligned.groupBy("host", "slot", "text").agg(F.sum("n").alias("n"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    slots = same.groupBy("host", "slot").agg(F.sum("n").alias("n"), F.max("n").alias("same"), F.sum("chars").alias("chars"), F.sum("linked").alias("linked"))
    largest = slots.groupBy("host").agg(F.max(F.struct("chars", "slot")).getField("slot").alias("largest"))
    container = F.regexp_extract("largest", "^(.*/)[^/]*$", 1)
    inside = F.startswith("slot", container) & ~container.rlike(r"^(/(html|body)[^/]*)*/$")  # a page's body holds more than the article
    constant = (F.col("n") >= LEAST_PAGES) & (F.col("same") >= CONSTANT * F.col("n")) & ~inside
    template = slots.join(largest, "host").filter("slot != largest").filter(constant | (F.col("linked") > MOST_LINKS * F.col("chars")))
    found = aligned.select("host", "outline", "path", "slot").distinct().join(template.select("host", "slot"), ["host", "slot"])
    return found.groupBy("host", "outline").agg(F.collect_set("path").alias("template"))


def _with_templates(parsed: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each page's template, without gathering the pages of a large host in one task."""
    sizes = templates.agg(F.sum(F.octet_length("outline") + F.octet_length(F.array_join("template", ""))))
    keys = ["host", "outline"]
    if (sizes.first()[0] or 0) <= SENT_BYTES:
        return parsed.join(F.broadcast(templates), keys, "left")
    parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    dealt = parsed.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    return dealt.join(parts, [*keys, "part"], "left")


def main_text(pages: DataFrame) -> DataFrame:
    """The article on every page: page_id, url, text and n_chars.

    Left out are the parts that the host's pages have in common, see `host_templates`, and those
    whose elements say that they are menus, headers, footers, sidebars, notices, adverts, forms or
    comments. Blocks are joined by two line breaks. A page without an article, or with a null html,
    gives an empty text. Pages without a host count as one host. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), "html")
    templates = stored(host_templates(pages))
    kind = pages.schema["page_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.list_(pa.struct([("path", pa.string()), ("text", pa.string())]))
        for batch in batches:
            found = [page_blocks(html.as_py()) for html in batch.column(3)]
            outlines = [json.dumps(list(dict.fromkeys(path for path, _, _ in blocks))) for blocks in found]
            kept = [[{"path": path, "text": text} for path, text, _ in blocks if "/-" not in path] for blocks in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(outlines, pa.string()), pa.array(kept, block)], ["page_id", "url", "host", "outline", "blocks"])

    parsed = pages.mapInArrow(read, f"page_id {kind}, url string, host string, outline string, blocks array<struct<path:string, text:string>>")
    joined = _with_templates(parsed, templates)
    content = F.filter("blocks", lambda block: F.col("template").isNull() | ~F.array_contains("template", block.path))
    text = F.array_join(F.transform(content, lambda block: block.text), "\n\n")
    return joined.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
