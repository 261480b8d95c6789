"""Finding and masking personal data: anchors first, then parsers that grow each one to its bounds."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of personal data, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]

#: Words before a secret or an identifier: passwords, access tokens and numbers of accounts.
CUES = ("password", "passwd", "secret", "token", "api_key", "api key", "apikey", "iban", "account", "passport", "ssn")
SCHEMES = ("http://", "https://", "ftp://")

_DIGITS = frozenset(digits)
_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_LABEL = frozenset(ascii_letters + digits + "-")
_PHONE = frozenset(digits + " ().-")
_ID = frozenset(ascii_letters + digits + "-_/+=")
_URL_END = frozenset(" \t\n\r\f\v<>\"'`|")

#: What may stand between a cue and its identifier, as in `account_number is: "` or `passport no. `.
_LEAD = re.compile(r"""(?:[ :=#"'_-]{1,6}(?:numbers?|num|no|nr|id|code|is|was)(?![a-z0-9])\.?){0,4}[ :=#"']{0,6}""", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ \u00a0-]?[A-Z0-9]{4}){2,7}(?:[ \u00a0-]?[A-Z0-9]{1,3})?(?![A-Z0-9])", re.IGNORECASE | re.ASCII)

Span = tuple[int, int]  # end exclusive


def _run(text: str, at: int, allowed: frozenset[str]) -> int:
    """The end of the run of allowed characters that starts at `at`."""
    end = len(text)
    while at < end and text[at] in allowed:
        at += 1
    return at


def _email(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """Grow an at-sign to both sides. `free` is where the last address ended."""
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    end = _run(text, at + 1, _LABEL)
    if start == at or end == at + 1:
        return None, free
    labels = 1
    while end + 1 < len(text) and text[end] == "." and text[end + 1] in _LABEL:
        end = _run(text, end + 1, _LABEL)
        labels += 1
    return ((start, end), end) if labels > 1 else (None, free)


def _ip(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """Grow a digit to four numbers with single dots between them."""
    end = _run(text, at, _DIGITS)
    parts = [text[at:end]]
    while len(parts) < 4 and end + 1 < len(text) and text[end] == "." and text[end + 1] in _DIGITS:
        begin, end = end + 1, _run(text, end + 1, _DIGITS)
        parts.append(text[begin:end])
    valid = len(parts) == 4 and all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in parts)
    return ((at, end) if valid else None), end


def passes_luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(reversed(number)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _card(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """Grow a digit to all that follow, one space or hyphen at most between two."""
    end, size = at + 1, len(text)
    while end < size:
        if text[end] in _DIGITS:
            end += 1
        elif text[end] in " -" and end + 1 < size and text[end + 1] in _DIGITS:
            end += 2
        else:
            break
    found = end - at >= 12 and (number := text[at:end].replace(" ", "").replace("-", "")) and 12 <= len(number) <= 19
    return ((at, end) if found and passes_luhn(number) else None), end


def _phone(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """Grow a plus sign to the last digit of an international number."""
    if at + 1 >= len(text) or text[at + 1] not in _DIGITS:
        return None, free
    end = _run(text, at + 2, _PHONE)
    while text[end - 1] not in _DIGITS:
        end -= 1
    if end < at + 4:  # the first digit, something between, and the last digit
        return None, free
    count = sum(x in _DIGITS for x in text[at:end])
    return ((at, end) if 9 <= count <= 15 else None), end


def _url(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """Grow a scheme to the end of its address if that carries a user name or a query."""
    end = at
    while end < len(text) and text[end] not in _URL_END:
        end += 1
    while text[end - 1] in ".,;:!?)":
        end -= 1
    rest = text[at:end].partition("://")[2]
    return ((at, end) if "@" in rest.partition("/")[0] or "?" in rest else None), end


def passes_iban_check(number: str) -> bool:
    """Whether the check digits of an international account number, without spaces, are right."""
    return int("".join(str(int(x, 36)) for x in number[4:] + number[:4])) % 97 == 1


def _iban(text: str, at: int) -> int:
    """The end of the account number at `at`, in one piece or in groups of four; `at` if there is none."""
    found = _IBAN.match(text, at)
    end = found.end() if found else at
    while end > at:
        number = re.sub("[ \u00a0-]", "", text[at:end])
        if 15 <= len(number) <= 34 and passes_iban_check(number):
            return end
        end = max(text.rfind(x, at, end) for x in " \u00a0-")  # the last group may be the next word
    return at


def _account(text: str, at: int, free: int) -> tuple[Span | None, int]:
    """From the end of a cue, skip signs and words such as `number` or `is`, and take the identifier there.

    It needs eight characters or more and four digits, so that prose after a cue isn't taken. Only
    international account numbers may have spaces; their check digits must be right.
    """
    begin = _LEAD.match(text, at).end()
    end = _run(text, begin, _ID)
    found = text[begin:end]
    valid = begin > at and len(found) >= 8 and sum(x in _DIGITS for x in found) >= 4
    if begin > at and (whole := _iban(text, begin)) > begin:
        valid, end = True, max(whole, end)
    return ((begin, end) if valid else None), (end if valid else free)


_PARSERS: dict[str, Callable[[str, int, int], tuple[Span | None, int]]] = {
    "email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url, "account": _account,
}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Everything that personal data starts from, each with the kinds it may lead to."""
    found = ahocorasick.Automaton()
    found.add_word("@", (("email",), 0))
    found.add_word("+", (("phone",), 0))
    for digit in digits:
        found.add_word(digit, (("ip", "card"), 0))
    for scheme in SCHEMES:
        found.add_word(scheme, (("url",), len(scheme) - 1))
    for cue in CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(word, (("account",), -1))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All personal data in a text as (kind, start, end) in characters, by start and then kind.

    Spans of one kind do not overlap and are found from left to right; those of different kinds may.
    """
    ends = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kinds, back) in _anchors().iter(text) if text else ():
        at = last - back
        for kind in kinds:
            if at >= ends[kind]:
                span, ends[kind] = _PARSERS[kind](text, at, ends[kind])
                if span:
                    spans.append((kind, *span))
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def mask(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    """Put the name of its kind in the place of each span, as in `<EMAIL>`. Overlaps become one."""
    out, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Every document's personal data: doc_id and `spans`, an array of kind, start_at and end_at.

    Places count characters, ends exclusive. A null or empty text has no spans. Other columns are
    ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.list_(pa.struct([("kind", pa.string()), ("start_at", pa.int64()), ("end_at", pa.int64())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start_at", "end_at"), x, strict=True)) for x in find_spans(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, schema)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, spans array<struct<kind:string, start_at:long, end_at:long>>")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with all personal data in `text` masked; other columns stay as they are."""
    place = documents.columns.index("text")

    def rewrite(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() for x in batch.column(place)]
            texts = [x and mask(x, find_spans(x)) for x in texts]
            columns = [pa.array(texts, pa.string()) if k == place else x for k, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return documents.mapInArrow(rewrite, documents.schema)


def _joined(spans: Iterable[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_data_summary(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of these four kinds' spans) and
    spans (those of all kinds), each span written kind:start:end and joined with commas.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py()) for text in batch.column(1)]
            base = [[x for x in spans if x[0] in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(x[0] == kind for x in spans) for spans in base], pa.int64()) for kind in BASE_KINDS]
            hashes = [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array(hashes, pa.string()), pa.array([_joined(x) for x in found], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return documents.select("doc_id", "text").mapInArrow(summarise, f"doc_id {kind}, {counts}, base_sha256 string, spans string")
