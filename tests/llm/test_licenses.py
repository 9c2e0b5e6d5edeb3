"""Licence findings against a plain search, and licence expressions with known values."""

from __future__ import annotations

import re

import pytest

from timecard.llm import licenses
from tests.llm.conftest import prose


def plain_search(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for phrase, label in licenses.BASE_PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_places_match_a_plain_search(spark, odd_documents):
    # made-up texts around the phrases: repeated, overlapping, broken by signs, next to other scripts
    texts = ["MIT License", "mit-license mit\nlicense", "the GNU General Public\tLicense; cc by CC-BY 4.0", "mit licenses",
             "émit license", "mit license" + " " * 3000 + "apache license", "ccby cc by", "gnu general public",
             prose(4, 500) + " Apache License, Version 2.0 " + prose(5, 9000) + " mit license"]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").unionByName(
        odd_documents.select("doc_id", "text"))
    given = {r.doc_id: r.text for r in docs.collect()}
    rows = licenses.scan_licenses(docs).collect()
    assert len(rows) == len(given)
    for row in rows:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == plain_search(given[row.doc_id])
        assert 0 <= row.score <= 1 and set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))


@pytest.mark.parametrize(("text", "spelling", "labels", "obligation"), [
    ("MIT", "mit", "mit", "notice"),
    ("GPL-2.0-only OR MIT", "(gpl-2.0-only OR mit)", "gpl,mit", "notice"),
    ("GPL-2.0-only AND MIT", "(gpl-2.0-only AND mit)", "gpl,mit", "share the whole work"),
    ("MIT OR ISC AND AGPL-3.0-only", "(mit OR (isc AND agpl-3.0-only))", "agpl,isc,mit", "notice"),
    ("(MIT OR ISC) AND AGPL-3.0-only", "((mit OR isc) AND agpl-3.0-only)", "agpl,isc,mit", "share when served"),
    ("GPL-2.0-or-later WITH Classpath-exception-2.0", "gpl-2.0-or-later WITH classpath-exception-2.0", "gpl", "share changes"),
    ("Apache-2.0. It covers all files", "apache-2.0", "apache", "notice"),
    ("MIT OR (ISC AND", "mit", "mit", "notice"),
])
def test_expressions(text, spelling, labels, obligation):
    found = licenses.scan(f"// SPDX-License-Identifier: {text}\nGPL-3.0-only")
    assert (found[7], found[5], found[8]) == ([spelling], labels, obligation)


def test_without_findings(spark):
    for text in (None, "", "license: see the file", "License: )", "SPDX-License-Identifier:"):
        assert licenses.scan(text)[4:] == ("", "", 0.0, [], None)
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string, score string")).count() == 0
