"""Secrets in texts: keyword hits first, anchored patterns near them, then checksums."""

from __future__ import annotations

import re
import zlib
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.words import add_columns, read_documents

KINDS = ("assign", "access", "hex", "checked", "private_key")

# Each pattern is tried only where one of its keywords begins.
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Tokens that end in six base-62 digits, the CRC-32 of the 30 characters before.
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
# A key block to its end mark, or, where that is missing, to its last full line of base64.
# In quoted strings, such as those of JSON, line breaks are written as \n or \r\n.
_PRIVATE_KEY = re.compile(
    r"-----BEGIN (?P<kind>(?:[A-Z]+ ){0,3})PRIVATE KEY(?P<block>(?: BLOCK)?)-----"
    r"(?:(?:(?:\r?\n|(?:\\r)?\\n)[A-Za-z-]+: (?:[^\r\n\\]|\\(?!n|r\\n))*+)*+(?:[A-Za-z0-9+/=\s]|(?:\\r)?\\n)*+-----END (?P=kind)PRIVATE KEY(?P=block)-----"
    r"|(?:(?:\s|(?:\\r)?\\n)*+[A-Za-z0-9+/=]{60,}+)*+)"
)
_HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
    "private_key": ("-----begin ",),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def checksum(body: str) -> str:
    """Six base-62 digits of the CRC-32 of a token's body."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


_RULES = {
    "assign": (_ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (_ACCESS, lambda m: len(m[0]) >= 16),
    "checked": (_CHECKED, lambda m: checksum(m[1]) == m[2]),
    "private_key": (_PRIVATE_KEY, lambda m: True),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """Start, end (code points, end exclusive) and kind of every secret, by start, then in the order of KINDS.

    Matches of one kind do not overlap, the leftmost wins, and a match too
    short or with a wrong checksum is dropped but still takes its place.
    Runs of hexadecimal digits have no keyword and are searched for directly.
    """
    # One byte for each character, A-Z in lower case; places stay those of the text.
    plain = text.encode("latin-1", "replace").lower().decode("latin-1")
    free, spans = dict.fromkeys(KEYWORDS, 0), [(*m.span(), "hex") for m in _HEX.finditer(text)]
    for last, (kind, size) in _automaton().iter(plain):
        start = last + 1 - size
        pattern, holds = _RULES[kind]
        if start >= free[kind] and (match := pattern.match(text, start)):
            free[kind] = match.end()
            if holds(match):
                spans.append((*match.span(), kind))
    return sorted(spans, key=lambda x: (x[0], KINDS.index(x[2])))


def masked(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with a mark such as [hex] for every secret; overlapping ones share the first one's mark."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = "array<struct<start:int,end:int,kind:string>>"


def scan_secrets(frame: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Append the secrets of each text as an array of (start, end, kind); null and empty texts have none."""

    def compute(texts):
        return ([[{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(x or "")] for x in texts.to_pylist()],)

    return add_columns(frame, {spans: SPANS}, compute, [text])


def mask_secrets(frame: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret of each text by a mark; null stays null, texts without secrets stay as they are."""

    def compute(texts):
        return ([x and masked(x, find_secrets(x)) for x in texts.to_pylist()],)

    return add_columns(frame, {text: "string"}, compute, [text]).select(*(F.col(f"`{c}`") for c in frame.columns))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the basic kinds, and all spans."""
    found = scan_secrets(read_documents(spark, folder).select("doc_id", "text")).drop("text")
    told = lambda rows: F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")
    of = lambda *kinds: F.filter("secrets", lambda x: x.kind.isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(told(of(*KINDS[:3])).cast("binary"), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"),
    )
