"""Credentials left in texts.

One Aho-Corasick automaton finds the keywords that credentials stand beside or
begin with. Regular expressions run only where a keyword was found, anchored
there, and tokens that carry a checksum must pass it. Long hexadecimal strings
have no keyword and are found by their own scan.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from examlens.llm.offsets import points_before

ASSIGN, ACCESS, HEX, CHECKED = KINDS = ("assign", "access", "hex", "checked")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24

ASSIGNMENT = re.compile(
    rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
HEX_STRING = re.compile(rb"[0-9a-f]{%d,}" % LEAST_HEX)
# Public token formats whose last six characters are the CRC-32 of the 30 before them, in base 62.
CHECKED_TOKEN = re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

KEYWORDS = {word: ASSIGN for word in ("password", "passwd", "secret", "token", "apikey", "api_key")}
KEYWORDS |= {"akia": ACCESS} | dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), CHECKED)


def base62(number: int, width: int) -> bytes:
    digits = bytearray()
    for _ in range(width):
        number, digit = divmod(number, 62)
        digits.append(DIGITS[digit])
    return bytes(reversed(digits))


def _kept(kind: str, found: re.Match[bytes]) -> bool:
    if kind == ASSIGN:
        return len(found[1]) >= LEAST_VALUE
    if kind == ACCESS:
        return len(found[0]) >= LEAST_ACCESS
    return base62(zlib.crc32(found[1]), 6) == found[2]


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, in code points, by start and then
    by the order of :data:`KINDS`.

    Of each kind the leftmost matches that don't overlap are taken, and those
    too short or with a wrong checksum are then left out.
    """
    data = (text or "").encode()
    expressions = {ASSIGN: ASSIGNMENT, ACCESS: ACCESS_KEY, CHECKED: CHECKED_TOKEN}
    spans, reached = [], dict.fromkeys(KINDS, 0)
    for last, (length, kind) in _keywords().iter(data.lower().decode("latin-1")):
        start = last + 1 - length
        if start >= reached[kind] and (found := expressions[kind].match(data, start)):
            reached[kind] = found.end()
            if _kept(kind, found):
                spans.append((kind, *found.span()))
    spans += [(HEX, *found.span()) for found in HEX_STRING.finditer(data)]
    if not spans:
        return []
    points = points_before(data)
    spans.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return [(kind, int(points[start]), int(points[end])) for kind, start, end in spans]


def _spans(texts: pd.Series) -> pd.Series:
    names = ("kind", "start", "end")
    return pd.Series([[dict(zip(names, span, strict=True)) for span in find_secrets(text)] for text in texts])


def secrets(text: str) -> Column:
    """The secrets of a text column, as an array of (kind, start, end); none
    for a null or empty text."""
    return F.pandas_udf(_spans, "array<struct<kind: string, start: long, end: long>>")(text)
