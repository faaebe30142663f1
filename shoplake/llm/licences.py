"""Licences that texts name: an Aho-Corasick search for notices and identifier tags, and a parser for licence expressions."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shoplake.llm.words import add_columns, read_documents, utf8

#: Notices whose places are counted: their words, one after another, and the licence they stand for.
COUNTED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices, which only add labels.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache-2",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons zero": "cc0",
}
#: How freely a text may be used under a licence, from 0 (not at all) to 1.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "isc": 0.9, "bsd": 0.9, "apache-2": 0.9, "cc-by": 0.8, "mpl-2": 0.6,
    "lgpl": 0.6, "cc-by-sa": 0.5, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3, "cc-by-nc": 0.1,
}
#: Of licences that are not in the list, and of any licence with an exception at least.
UNLISTED, EXCEPTED = 0.2, 0.6

_TAG = "spdx license identifier"
_TAGGED = re.compile(r"SPDX-License-Identifier\s*:[ \t]*", re.I | re.A)
_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)", re.A)
#: Operators of licence expressions, by how strongly they bind.
BINDING = {"or": 1, "and": 2, "with": 3}

# A-Z to lower case, every other ASCII byte but digits and a-z to a space; bytes of other characters stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def licence_of(identifier: str) -> str:
    """The label of an identifier: its family and major version, as in the lists above, else the identifier itself."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    name = re.sub(r"^(bsd|cc0|lgpl)-.*", r"\1", name)
    if name.startswith("cc-"):
        return re.sub(r"-[0-9].*", "", name)
    return re.sub(r"(-[0-9]+)(\.0)+$", r"\1", name)


def evaluate(text: str, start: int = 0) -> tuple[set[str], float] | None:
    """The licences of the expression that begins at a place of a text, and how freely it lets the text be used.

    A choice (or) is as free as its freer side, and a combination (and) as its
    stricter one. The expression ends where the next token can't continue it;
    None if there is no complete one.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, (names, right), (others, left) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # the right side names an exception, not a licence
            values.append((others, max(left, EXCEPTED)))
        else:
            values.append((others | names, (max if operator == "or" else min)(left, right)))

    operand, at = True, start  # whether an operand may come next
    while found := _TOKEN.match(text, at):
        token = found[1].lower()
        if operand and token == "(":
            waiting.append(token)
        elif operand and token != ")" and token not in BINDING:
            label = licence_of(found[1].rstrip("."))
            values.append(({label}, FREEDOM.get(label, UNLISTED)))
            operand = False
        elif not operand and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand and token in BINDING:
            while waiting and BINDING.get(waiting[-1], 0) >= BINDING[token]:
                apply()
            waiting.append(token)
            operand = True
        else:
            break
        at = found.end()
    while operand and waiting:  # "MIT or" at the end of a line
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":  # never closed
            waiting.pop()
        else:
            apply()
    return values[-1] if values else None


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in {**COUNTED, **NOTICES, _TAG: None}.items():
        found.add_word(f" {phrase} ", (len(phrase) + 1, phrase, label))
    found.make_automaton()
    return found


def scan(text: bytes) -> tuple[int, int, int | None, int | None, list[str], list[str], float]:
    """Values of the columns that `scan_licences` appends, for a text as UTF-8."""
    words = text.translate(_PLAIN).split()
    plain = b" ".join([b"", *words, b""]).decode("latin-1")  # one character for each byte
    places, counted, labels, freedom = [], set(), set(), []
    at = word = 0
    tagged = False
    for last, (size, phrase, label) in _automaton().iter(plain):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in COUNTED:
            start = last - size
            # Hits come by their end, so a longer one may begin before the hit that precedes it.
            word += plain.count(" ", at, start) if start >= at else -plain.count(" ", start, at)
            at = start
            places.append(word)
            counted.add(label)
    told = text.decode() if tagged else ""
    for tag in _TAGGED.finditer(told):
        if value := evaluate(told, tag.end()):
            labels |= value[0]
            freedom.append(value[1])
    return len(words), len(places), min(places, default=None), max(places, default=None), sorted(counted), sorted(labels), min(freedom, default=0.0)


FIELDS = {
    "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
    "base_labels": "array<string>", "labels": "array<string>", "score": "double",
}


def scan_licences(frame: DataFrame, text: str = "text") -> DataFrame:
    """Append what each text says about its licence.

    Words are runs of letters and digits, with A-Z in lower case and characters
    beyond ASCII as letters. n_base counts the places of COUNTED notices,
    first_word and last_word are the first and last of their starts (in words,
    from 0), and base_labels their licences. `labels` adds those of NOTICES and
    of tags such as `SPDX-License-Identifier: MIT OR GPL-2.0-only`. `score`
    tells how freely the text may be used if all that it says holds: 0 without
    any licence. Null and empty texts have no words and no labels.
    """

    def compute(texts: pa.Array) -> list:
        data, offsets = utf8(texts)
        rows = [scan(data[a:b].tobytes()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return list(zip(*rows)) if rows else [[] for _ in FIELDS]

    return add_columns(frame, FIELDS, compute, [text])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and labels of every document, labels joined by commas."""
    found = scan_licences(read_documents(spark, folder).select("doc_id", "text"))
    return found.selectExpr(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        "array_join(base_labels, ',') AS base_labels", "array_join(labels, ',') AS labels", "score")
