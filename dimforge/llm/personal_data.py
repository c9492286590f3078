"""Find and mask personal data: anchors from an Aho-Corasick automaton, grown by local parsers.

The automaton walks each text once and stops only at characters and words that personal data
must contain: at-signs, plus signs, digits, URL schemes and words that announce an identifier.
Around each anchor a small parser settles the exact bounds and validates what it found, so
the cost of a text without anchors is one pass over its characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "account")
#: Words that announce an account or identity number, in any case.
CUES = ("account", "acct", "iban", "passport", "ssn", "social security", "customer id", "member id")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_DIGITS = re.compile(r"[0-9]+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: User and password in front of a host.
_LOGIN = re.compile(r"[^\s/@:?#]{1,256}:[^\s/@?#]{1,256}@[A-Za-z0-9.-]{1,256}")
#: What may stand between a cue and its number, and the number with at least six digits. Few
#: letters may part them, but for the bank code after the country and check digits of an IBAN.
_ACCOUNT = re.compile(r"(?:\s?(?:(?i:number|no\.?|nr\.?)|#))?\s?[:=#]?\s?"
                      r"((?=(?:[A-Z]{2}[0-9]{2}[ -]?[A-Z]{4}(?:[A-Z -]{0,4}[0-9]){4}|(?:[A-Z -]{0,4}[0-9]){6}))"
                      r"[A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,33})\b")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789"):
        found.add_word(mark, (mark[-1] if mark == "://" else "0" if mark.isdigit() else mark, len(mark)))
    for cue in CUES:
        found.add_word(cue, ("cue", len(cue)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _email(text: str, at: int, after: int) -> tuple[int, int] | None:
    """Bounds of the address around the at-sign, which may not begin before ``after``."""
    start = at
    while start > after and text[start - 1] in _LOCAL:
        start -= 1
    return (start, domain.end()) if start < at and (domain := _DOMAIN.match(text, at + 1)) else None


def personal_spans(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in a text, in code points, by start and kind.

    Spans of one kind never overlap; those of two kinds may. NULL counts as the empty text.
    """
    text = text or ""
    out: list[tuple[int, int, str]] = []
    free = dict.fromkeys(KINDS, 0)  # where the next span of a kind may begin
    # the dotted capital I is the only letter that becomes longer in lower case
    for last, (mark, size) in _anchors().iter(text.replace("İ", "i").lower()):
        if mark == "0":
            if last >= free["card"]:
                run = _CARD.match(text, last)
                free["card"] = run.end() if run else last + 1
                if run and 14 <= len(digits := run[0].replace(" ", "").replace("-", "")) <= 19 and _luhn(digits):
                    out.append((last, run.end(), "card"))
            if last >= free["ip"]:
                run = _IP.match(text, last)
                free["ip"] = (run or _DIGITS.match(text, last)).end()
                if run and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in run.groups()):
                    out.append((last, run.end(), "ip"))
        elif mark == "@":
            if span := _email(text, last, free["email"]):
                out.append((*span, "email"))
                free["email"] = span[1]
        elif mark == "+":
            if last >= free["phone"] and (run := _PHONE.match(text, last)):
                free["phone"] = run.end()
                if 10 <= sum(map(str.isdigit, run[0])) <= 15:
                    out.append((last, run.end(), "phone"))
        elif mark == "/":
            if last >= free["login"] and (run := _LOGIN.match(text, last + 1)):
                free["login"] = run.end()
                out.append((last + 1, run.end(), "login"))
        elif last >= free["account"] and not text[last - size:last - size + 1].isalnum():
            if run := _ACCOUNT.match(text, last + 1):
                free["account"] = run.end(1)
                out.append((run.start(1), run.end(1), "account"))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str | None, spans: list[tuple[int, int, str]]) -> str | None:
    """The text with each group of overlapping spans replaced by the kind of its first, as <KIND>."""
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_personal`` (array of start, end and kind) and ``_masked`` (the masked text) to each row.

    Rows are handled one by one, without a shuffle, so repeated rows and texts of any length
    need nothing special. A NULL text has no spans and stays NULL. ``docs`` must not have the
    two added columns; any others pass through.
    """
    schema = (docs.withColumn("_personal", F.lit(None).cast("array<struct<start:int,end:int,kind:string>>"))
              .withColumn("_masked", F.lit(None).cast("string")).schema)
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            spans = [personal_spans(text) for text in texts]
            added = [pa.array([[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans], spans_type),
                     pa.array(map(mask, texts, spans), pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "_personal", "_masked"])

    return docs.mapInArrow(find, schema)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Documents with personal data in ``text`` masked; ``n_chars`` follows, where there is one."""
    found = find_personal_data(docs)
    new = {"text": F.col("_masked")} | ({"n_chars": F.when(F.size("_personal") > 0, F.char_length("_masked").cast("long"))
                                         .otherwise(F.col("n_chars"))} if "n_chars" in docs.columns else {})
    return found.withColumns(new).select(*docs.columns)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, and every span as kind:start:end."""
    docs = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("_personal", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = KINDS[:4]
    return docs.select("doc_id", *map(count, base), F.sha2(listed(F.filter("_personal", lambda s: s.kind.isin(*base))), 256)
                       .alias("base_sha256"), listed(F.col("_personal")).alias("spans"))
