"""Licence scans against a plain word search, and licence expressions against worked examples."""

import random
import re

import pytest

from shoplake.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plainly(text):
    """n_words, n_base, first and last place, and labels, by looking at every word."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in licences.COUNTED.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({x for _, x in places})


def test_places_match_a_plain_search(spark):
    draw = random.Random(5)
    parts = ["under", "the", "MIT", "license", "Apache", "version", "2", "cc", "by", "nc", "é", "under the mit license", "CC-BY-NC", "\n", "ſ", "2é"]
    texts = [" ".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    texts += [None, "", " ", "under the MIT license", "cc by nc by nc cc by nc", "Under  the\n(MIT) License. " * 3000, "unders the mit license"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plainly(texts[r.id]), r.text
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


@pytest.mark.parametrize("text,labels,score", [
    ("MIT", {"mit"}, 0.9),
    ("Apache-2.0 */", {"apache-2"}, 0.9),
    ("MIT OR GPL-3.0-only", {"mit", "gpl-3"}, 0.9),
    ("MIT and GPL-2.0-or-later", {"mit", "gpl-2"}, 0.4),
    ("MIT OR Apache-2.0 AND CC-BY-NC-4.0", {"mit", "apache-2", "cc-by-nc"}, 0.9),
    ("(MIT OR Apache-2.0) AND CC-BY-NC-4.0", {"mit", "apache-2", "cc-by-nc"}, 0.1),
    ("GPL-2.0+ WITH Classpath-exception-2.0 AND MIT", {"gpl-2", "mit"}, 0.6),
    ("((BSD-3-Clause))", {"bsd"}, 0.9),
    ("(MIT and Zed-1.1", {"mit", "zed-1.1"}, 0.2),
    ("MIT or", {"mit"}, 0.9),
    ("MIT and (", {"mit"}, 0.9),
    ("MIT is one licence", {"mit"}, 0.9),
])
def test_expressions(text, labels, score):
    assert licences.evaluate(text) == (labels, score)


@pytest.mark.parametrize("text", ["", "()", ")", "or MIT", "(", "\nMIT"])
def test_what_is_no_expression(text):
    assert licences.evaluate(text) is None


def test_tags_are_found_in_any_case_and_more_than_once():
    text = "// spdx-license-identifier: MIT\nx\n# SPDX-License-Identifier: LGPL-2.1-only OR MPL-2.0\n"
    assert licences.scan(text.encode())[4:] == ([], ["lgpl", "mit", "mpl-2"], 0.6)
    assert licences.scan(b"GNU General Public License, version 3.")[4:] == ([], ["gpl-3"], 0.4)
