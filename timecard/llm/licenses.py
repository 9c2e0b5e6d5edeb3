"""Licences that texts name, found by phrases and by identifier tags.

One Aho-Corasick automaton finds notice phrases among a text's words, another finds tags such as
`SPDX-License-Identifier:`. What follows a tag is read as a licence expression: a shunting-yard parser evaluates `and`,
`or` and `with`, so that a choice of licences counts with its mildest terms and a combination with its strictest.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases whose places are counted, and the label each gives.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further phrases, which only add labels.
NOTICE_PHRASES = {
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAGS = ["spdx-license-identifier:", "license-expression:", "license:", '"license":', "license ="]

# What a licence asks of those who pass a work on, mildest first.
OBLIGATIONS = ["none", "notice", "share changes", "share the whole work", "share when served", "restricted"]
FREE, NOTICE, WEAK, STRONG, NETWORK, RESTRICTED = range(6)
# Licence families by the start of their identifiers.
FAMILIES = {
    "0bsd": FREE, "agpl": NETWORK, "apache": NOTICE, "artistic": NOTICE, "bsd": NOTICE, "bsl": NOTICE, "busl": RESTRICTED,
    "cc-by": NOTICE, "cc-by-nc": RESTRICTED, "cc-by-nc-nd": RESTRICTED, "cc-by-nc-sa": RESTRICTED, "cc-by-nd": RESTRICTED,
    "cc-by-sa": STRONG, "cc0": FREE, "cddl": WEAK, "epl": WEAK, "eupl": STRONG, "gpl": STRONG, "isc": NOTICE, "lgpl": WEAK,
    "licenseref": RESTRICTED, "mit": NOTICE, "mpl": WEAK, "odbl": STRONG, "ofl": NOTICE, "proprietary": RESTRICTED,
    "psf": NOTICE, "public-domain": FREE, "python": NOTICE, "sspl": RESTRICTED, "unlicense": FREE, "wtfpl": FREE,
    "zlib": NOTICE,
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# How likely a tagged expression or a phrase is to state the terms of the text that it stands in.
TAG_WEIGHT, PHRASE_WEIGHT = 0.95, 0.8

_separators = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_token = re.compile(r"[ \t\"'\[]*([()]|[a-z0-9.+:-]+)")

SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, expressions array<string>, obligation string")


class Terms(NamedTuple):
    """A licence expression's value: its canonical spelling, the licence families in it, and its obligation."""

    spelling: str
    families: frozenset[str]
    obligation: int


def family(identifier: str) -> str | None:
    """The longest known start of a licence identifier, cut at a hyphen."""
    parts = identifier.rstrip("+").split("-")
    return next((f for n in range(len(parts), 0, -1) if (f := "-".join(parts[:n])) in FAMILIES), None)


def _expression(text: str, at: int) -> list[str]:
    """The longest complete expression that starts at a place in lower-cased text and stays in its line."""
    tokens, complete, depth, wants_value = [], 0, 0, True
    while found := _token.match(text, at):
        token, at = found[1].rstrip(".:") or found[1], found.end()
        if tokens and tokens[-1] == "with":
            if "exception" not in token:
                break
            wants_value = False
        elif token == "(" and wants_value:
            depth += 1
        elif token == ")" and depth and not wants_value:
            depth -= 1
        elif token in PRECEDENCE and not wants_value and (token != "with" or tokens[-1] != ")"):
            wants_value = True
        elif wants_value and family(token):
            wants_value = False
        else:
            break
        tokens.append(token)
        if not depth and not wants_value:
            complete = len(tokens)
    return tokens[:complete]


def _combine(operator: str, left: Terms, right: Terms) -> Terms:
    spelling = f"{left.spelling} {operator.upper()} {right.spelling}"
    if operator == "with":  # an exception lets works be combined without sharing the whole
        return Terms(spelling, left.families, WEAK if left.obligation == STRONG else left.obligation)
    choose = min if operator == "or" else max
    return Terms(f"({spelling})", left.families | right.families, choose(left.obligation, right.obligation))


def evaluate(tokens: list[str]) -> Terms:
    """Value of a complete expression, by the shunting-yard algorithm."""
    values, operators = [], []

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append(_combine(operators.pop(), left, right))

    for token in tokens:
        if token == "(":
            operators.append(token)
        elif token == ")":
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
        else:
            known = family(token)
            values.append(Terms(token, frozenset([known] if known else []), FAMILIES.get(known, FREE)))
    while operators:
        apply()
    return values[0]


@functools.cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (len(phrase) + 1, phrase, label))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: str | None) -> tuple:
    """The columns of SCHEMA but for doc_id, for one whole text."""
    phrases, tags = _automata()
    lowered = (text or "").encode("utf-8", "surrogatepass").lower()
    words = lowered.translate(_separators)
    while b"  " in words:
        words = words.replace(b"  ", b" ")
    words = words.strip(b" ")
    n_words = words.count(b" ") + 1 if words else 0
    # one letter for each byte: phrases are ASCII, and no byte of another character is a space
    joined = f" {words.decode('latin-1')} "
    places, base, found, at, word = [], set(), {}, 0, 0
    for end, (length, phrase, label) in phrases.iter(joined):
        found[phrase] = label
        if phrase in BASE_PHRASES:
            start = end - length
            # phrases can end in another order than they start
            word += joined.count(" ", at, start) if start >= at else -joined.count(" ", start, at)
            at = start
            places.append(word)
            base.add(label)
    lowered = lowered.decode("latin-1")
    expressions = [evaluate(tokens) for end, _ in tags.iter(lowered) if (tokens := _expression(lowered, end + 1))]
    labels = set(found.values()).union(*(e.families for e in expressions))
    duties = [FAMILIES[label] for label in found.values()] + [e.obligation for e in expressions]
    doubt = (1 - PHRASE_WEIGHT) ** len(found) * (1 - TAG_WEIGHT) ** len(expressions)
    return (n_words, len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), 1 - doubt, sorted({e.spelling for e in expressions}),
            OBLIGATIONS[max(duties)] if duties else None)


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string()), pa.string()]
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    for batch in batches:
        rows = [scan(text.as_py()) for text in batch.column(1)]
        columns = zip(*rows) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find the licences that each whole text of `docs` (doc_id, text) names.

    Words are runs of ASCII letters (A-Z lower-cased), digits and characters beyond ASCII. Returns one row for each row:
    doc_id, n_words, n_base (places of BASE_PHRASES), first_word and last_word (first and last word at which one starts,
    from 0), base_labels (of these phrases), labels (also of further phrases and tagged expressions), score (0 to 1: how
    sure it is that the text names its terms), expressions (tagged ones, canonical, distinct) and obligation (the
    strictest that all findings add up to, one of OBLIGATIONS). Labels are distinct, sorted and joined by commas.

    Null and empty texts, and those without a finding, have empty labels, score 0 and no obligation. Rows that repeat or
    lack a doc_id are scanned like others. What follows a tag counts up to the last word that completes an expression.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan_batches, SCHEMA)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences of the whole documents table."""
    return scan_licenses(spark.read.parquet(f"{base}/documents.parquet"))
