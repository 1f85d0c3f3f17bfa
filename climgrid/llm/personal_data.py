"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climgrid.llm.rows import slices, texts_of
from climgrid.session import ship_code

#: Characters on either side of a span in which a context word counts.
CONTEXT = 48
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
#: Letters and digits of a bank account number by country.
IBAN_LENGTHS = {"AT": 20, "BE": 16, "BG": 22, "CH": 21, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "EE": 20, "ES": 24, "FI": 18,
                "FR": 27, "GB": 22, "GR": 27, "HR": 21, "HU": 28, "IE": 22, "IT": 27, "LT": 20, "LU": 20, "LV": 21, "MT": 31,
                "NL": 18, "NO": 15, "PL": 28, "PT": 25, "RO": 24, "SE": 24, "SI": 19, "SK": 24}


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum of the others."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether the check digits of a bank account number hold."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, from each @ outwards: one pass however long the runs of letters are."""
    end = 0
    for domain in re.finditer(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", text):
        before = text[end:domain.start()]
        name = len(before) - len(before.rstrip(LOCAL_PART))
        if name:
            end = domain.end()
            yield domain.start() - name, end


def _matches(pattern: str, accept: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text) if accept(m.group()))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers of the length that their country uses, in groups or not."""
    for start in re.finditer(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=[ ]?[A-Z0-9])", text):
        length = IBAN_LENGTHS.get(start.group(1))
        found = length and re.compile(rf"(?:[ ]?[A-Z0-9]){{{length}}}(?![A-Za-z0-9])").match(text, start.start())
        if found and passes_mod_97(found.group().replace(" ", "")):
            yield found.span()


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: how to find it, how sure a match alone is, and the words that speak for it."""

    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    alone: float
    words: str


#: In the order in which spans of equal start are listed. A match alone scores ``alone``; a context word nearby halves the doubt.
KINDS = (
    Kind("email", _emails, 0.9, "mail|contact|write|address"),
    Kind("ip", _matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", lambda m: all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.split("."))),
         0.6, r"ip|address|host|server|login"),
    Kind("card", _matches(r"[0-9](?:[ -]?[0-9])++", lambda m: 12 <= len(d := _digits(m)) <= 19 and passes_luhn(d)),
         0.7, "card|visa|mastercard|credit|debit|pay"),
    Kind("phone", _matches(r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15), 0.7, "phone|call|tel|mobile|fax|dial"),
    Kind("iban", _ibans, 0.95, "iban|account|bank|transfer"),
    Kind("local_phone", _matches(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])", bool), 0.2,
         "phone|call|tel|mobile|fax|dial"),
    Kind("social_security", _matches(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", bool), 0.2,
         "ssn|social security"),
)


def spans_of(text: str, least: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all spans that score ``least`` or more, by start and then in the order of ``KINDS``."""
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.find(text):
            near = f"{text[max(0, start - CONTEXT):start]} {text[end:end + CONTEXT]}"
            spoken = re.search(rf"\b(?:{kind.words})", near, re.IGNORECASE)
            score = (1 + kind.alone) / 2 if spoken else kind.alone
            if score >= least:
                found.append((start, order, end, score))
    return [(KINDS[order].name, start, end, score) for start, order, end, score in sorted(found)]


SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """(doc_id, spans) of every row: kind, start, end (exclusive, in code points) and score of all personal data.

    E-mail addresses, IP addresses, payment cards, international phone numbers and
    bank account numbers score above one half by themselves; phone numbers without
    a country and social security numbers only near a word that names them. Spans
    of different kinds may overlap. A null text has no spans; repeated rows give
    repeated results.
    """
    ship_code()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans_of(t.decode("utf-8", "replace"), least)]
                         for t in texts_of(part.column("text"))]
                yield pa.record_batch([part.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: str, least: float = 0.5) -> str:
    """The text with each stretch of personal data replaced by its kind, like ``<email>``; overlapping spans by the first's."""
    parts, at = [], 0
    for kind, start, end, _ in spans_of(text, least):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents with personal data in ``text`` masked; other columns and null texts stay as they are."""
    ship_code()
    place = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                column = part.column(place)
                texts = [None if t is None else masked(t, least) for t in column.to_pylist()]
                yield part.set_column(place, part.schema.field(place), pa.array(texts, column.type))

    return docs.mapInArrow(mask, docs.schema)
