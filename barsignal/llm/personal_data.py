"""Personal data in texts, plain or disguised, with exact source positions.

Plain identifiers are found by pattern. Disguised ones ("jane (at) example dot com",
"five five five ...", look-alike letters) are first normalised by small transducers.
Each rewrite records which source characters every new character stands for, so a span
found in the normalised text maps back to the original one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

#: Digits in English, German, French and Spanish, from zero to nine.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGIT_OF = {word: str(i) for words in SPELLED_DIGITS for i, word in enumerate(words.split())}
_DIGIT = "(?:" + "|".join(sorted(DIGIT_OF, key=len, reverse=True)) + ")"
_DOT_WORD = "(?:dot|punkt|point|punto)"
SPELLED = re.compile(rf"(?:\bplus[ -]+)?\b{_DIGIT}\b(?:[ ,-]+(?:{_DOT_WORD}[ -]+)?{_DIGIT}\b){{3,}}", re.I)
SPELLED_PART = re.compile(rf"\b(?:plus|{_DOT_WORD}|{_DIGIT})\b", re.I)

# White space is matched from its first character only; else long runs would take quadratic time.
_AT_BOXED = r"(?<!\s)\s*[\[({<]\s*(?:at|arroba|arr?obase|@)\s*[\])}>]\s*"
_AT_BARE = r"(?<!\s)\s+(?:at|arroba|arr?obase)\s+"
#: French for "@" and nothing else, so a bare "point" after it is a dot.
_AT_FRENCH = r"(?<!\s)(?:\s*[\[({<]\s*arr?obase\s*[\])}>]\s*|\s+arr?obase\s+)"
_DOT = rf"(?<!\s)(?:\s*[\[({{<]\s*(?:{_DOT_WORD}|\.)\s*[\])}}>]\s*|\s+(?:dot|punkt|punto)\s+)"  # a bare "point" is an ordinary word
_LABEL = "[A-Za-z0-9-]+"
HIDDEN_DOMAIN = re.compile(
    rf"(?:{_AT_FRENCH}{_LABEL}(?:(?:{_DOT}|\s+point\s+|\.){_LABEL})+"
    rf"|{_AT_BOXED}{_LABEL}(?:(?:{_DOT}|\.){_LABEL})+|(?:{_AT_BARE}|@){_LABEL}(?:{_DOT}{_LABEL})+)", re.I)
HIDDEN_AT = re.compile(rf"^(?:{_AT_BOXED}|{_AT_BARE}|@)", re.I)
HIDDEN_DOT = re.compile(rf"{_DOT}|(?<!\s)\s+point\s+", re.I)
HIDDEN_IP = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:{_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
HIDDEN_LOCAL_DOT = re.compile(rf"{_DOT}(?=[A-Za-z0-9._%+-]+@)", re.I)

#: Cyrillic and Greek letters and the Latin letters that they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁӏАВЕКМНОРСТХІЈЅοανιΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdlABEKMHOPCTXIJSoaviABEZHIKMNOPTYX"))
#: Soft hyphen, zero-width space and joiners, word joiner, byte-order mark.
INVISIBLE = frozenset(map(chr, (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)))


def emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + doubled) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written out in ``text``: per kind leftmost and non-overlapping."""
    found = list(emails(text))
    if any(d in text for d in "0123456789"):
        found += [("ip", *m.span()) for m in IP.finditer(text)
                  if all(len(x) <= 3 and int(x) <= 255 for x in (p.lstrip("0") or "0" for p in m.group().split(".")))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if 12 <= len(d := NOT_DIGIT.sub("", m.group())) <= 19 and luhn(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text)
                  if 9 <= len(NOT_DIGIT.sub("", m.group())) <= 15]
    return found


class Aligned:
    """A text under rewriting; every character knows the source characters it stands for."""

    def __init__(self, text: str):
        self.text, self.starts = text, np.arange(len(text))
        self.ends = self.starts + 1

    def rewrite(self, pattern: re.Pattern, new_text: Callable[[re.Match], str]) -> bool:
        """Replace each match; all characters of a replacement stand for the whole match."""
        parts, starts, ends, at = [], [], [], 0
        for match in pattern.finditer(self.text):
            new, (a, b) = new_text(match), match.span()
            if new != match.group():
                parts += [self.text[at:a], new]
                starts += [self.starts[at:a], np.full(len(new), self.starts[a])]
                ends += [self.ends[at:a], np.full(len(new), self.ends[b - 1])]
                at = b
        if parts:
            self.text = "".join([*parts, self.text[at:]])
            self.starts = np.concatenate([*starts, self.starts[at:]])
            self.ends = np.concatenate([*ends, self.ends[at:]])
        return bool(parts)


def plain_character(char: str) -> str:
    if char in INVISIBLE:
        return ""
    if char.isdigit():
        return str(unicodedata.digit(char))
    folded = LOOK_ALIKES.get(char) or unicodedata.normalize("NFKC", char)
    return folded if len(folded) == 1 and folded.isascii() else char


#: Every character that may have a plain form. Most letters and signs of Western European
#: texts have none; the no-break space and raised digits do.
FOREIGN = re.compile("[^\x00-\xff]|[" + "".join(c for c in map(chr, range(0x80, 0x100)) if plain_character(c) != c) + "]")


def _digits(match: re.Match) -> str:
    words = [w.lower() for w in SPELLED_PART.findall(match.group())]
    return "".join("+" if w == "plus" else DIGIT_OF.get(w, ".") for w in words)


def _domain(match: re.Match) -> str:
    return "@" + HIDDEN_DOT.sub(".", HIDDEN_AT.sub("", match.group(), count=1))


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that show only once the text is normalised, at their source positions."""
    aligned = Aligned(text)
    changed = aligned.rewrite(FOREIGN, lambda match: plain_character(match.group()))
    changed |= aligned.rewrite(SPELLED, _digits)
    changed |= aligned.rewrite(HIDDEN_DOMAIN, _domain)
    changed |= aligned.rewrite(HIDDEN_IP, lambda match: HIDDEN_DOT.sub(".", match.group()))
    while "@" in aligned.text and aligned.rewrite(HIDDEN_LOCAL_DOT, lambda _: "."):
        changed = True
    if not changed:
        return []
    return [(kind, int(aligned.starts[a]), int(aligned.ends[b - 1])) for kind, a, b in plain_spans(aligned.text)]


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """All identifiers as (kind, start, end, plain), by start and kind.

    Disguised ones are added unless they lie within a plain one, which may be part of them.
    """
    plain = plain_spans(text)
    hidden = [(k, a, b) for k, a, b in disguised_spans(text) if not any(x <= a and b <= y for _, x, y in plain)]
    found = [(*s, True) for s in plain] + [(*s, False) for s in dict.fromkeys(hidden)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPAN_TYPE = "array<struct<kind: string, start: long, end: long, plain: boolean>>"


def find(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every document; positions count code points, end exclusive.

    Null and empty texts have no spans. Repeated documents are searched one by one.
    """
    def batches(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ("kind", "start", "end", "plain")
        for part in parts:
            found = [[dict(zip(names, s)) for s in spans(t)] if t else [] for t in part["text"]]
            yield pd.DataFrame({"doc_id": part["doc_id"], "spans": found})

    return docs.select("doc_id", "text").mapInPandas(batches, f"doc_id long, spans {SPAN_TYPE}")


def of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str) -> str:
    """The text with each identifier replaced by its kind, such as ``[email]``."""
    parts, at = [], 0
    for kind, start, end, _ in spans(text):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text``; other columns and rows stay."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(redacted, na_action="ignore")

    return docs.withColumn("text", clean("text"))
