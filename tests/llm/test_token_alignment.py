"""Token links and their counts against a plain computation with both libraries, and the pieces that make them."""

from __future__ import annotations

import collections
import hashlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.conftest import prose
from timecard.llm import token_alignment
from timecard.llm.token_ids import BYTE_LETTERS


def plain_alignment(texts: list[str | None], byte_path: str, piece_path: str) -> list[tuple]:
    first, second = Tokenizer.from_file(byte_path), sentencepiece.SentencePieceProcessor(model_file=piece_path)
    first.encode_special_tokens = True
    letters = {c: b for b, c in BYTE_LETTERS.items()}
    aligned = []
    for text in texts:
        whole, a, b = (" " + (text or "")).encode(), [], []
        if text:
            found = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(map(letters.get, token))) for i, token in zip(found.ids, found.tokens)]
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            aligned.append(([], [], [], []))
            continue
        at, spans = 0, ([], [])
        for tokens, out in zip((a, b), spans):
            at = 0
            for i, token in tokens:
                out.append((i, at, at + len(token)))
                at += len(token)
        ends = [{end for _, _, end in out} for out in spans]
        links, low = [], 0
        for i, start, end in spans[0]:
            while spans[1][low][2] <= start:
                low += 1
            k = low
            while k < len(spans[1]) and spans[1][k][1] < end:
                links.append((i, spans[1][k][0]))
                k += 1
        groups, start = [], 0
        sides = [collections.deque(out) for out in spans]
        for end in sorted(ends[0] & ends[1]):
            group = []
            for side in sides:
                ids = []
                while side and side[0][2] <= end:
                    ids.append(str(side.popleft()[0]))
                group.append(",".join(ids))
            groups.append("|".join(group))
        aligned.append((a, b, groups, links))
    counts = collections.Counter(link for *_, links in aligned for link in links)
    best = collections.defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[link] == best[link[1]] for link in links),
             sum(counts[link] for link in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "")
            for a, b, groups, links in aligned]


@pytest.fixture
def texts():
    # made-up texts: special tokens as plain text, runs of white space, a mark that the piece model turns into a space
    odd = ["<s> <|endoftext|> <0x0A>", "  two  spaces ", " ", "\n\n a\tb\r\n", "a▁b", "x ▁", "\x1c a\x85b　c", "naïve 日本語 😀é"]
    return [None, "", prose(1, 80), prose(1, 80), prose(2, 4000), *odd, "=" * 3000, prose(3, 900) + "▁"]


@pytest.mark.parametrize("limits", [{}, {"BLOCK_CHARACTERS": 500}, {"SLICES_AT_ONCE": 2, "SLICE_PAIRS": 300}])
def test_alignment_matches_a_plain_one(spark, monkeypatch, byte_tokenizer, piece_model, texts, limits):
    for name, value in limits.items():
        monkeypatch.setattr(token_alignment, name, value)
    if "BLOCK_CHARACTERS" in limits:  # tasks have their own copy of the limits, so align here
        known = token_alignment.aligner(byte_tokenizer, piece_model)
        known.forget()
        found = np.zeros((len(texts), 4), dtype=int)
        for block in known.blocks(texts):
            np.add.at(found, block.owners, block.sums(known.sizes))
            known.forget()
        assert found.tolist() == [list(row[:4]) for row in plain_alignment(texts, byte_tokenizer, piece_model)]
        return
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_links string").repartition(4)
    found = token_alignment.align_tokens(docs, byte_tokenizer, piece_model).collect()
    expected = plain_alignment(texts, byte_tokenizer, piece_model)
    assert sorted((r[0] or 0, *r[1:]) for r in found) == [(i, *row) for i, row in enumerate(expected)]


def test_perfect_hash_numbers_every_pair_once():
    pairs = np.random.default_rng(5).choice(1 << 31, size=50_000, replace=False).astype(np.int64)
    parts = []
    for number in range(3):
        own = pairs[:40_000][token_alignment.slice_of(pairs[:40_000], 3) == number]
        sizes, bits, order = token_alignment.perfect_hash(own)
        parts.append((number, sizes, bits.tobytes(), order.tobytes()))
    table = token_alignment.PairTable(3, parts)
    assert sorted(table.numbers(pairs[:40_000])) == list(range(40_000))
    assert (table.numbers(pairs[40_000:]) == -1).all()


def test_no_texts(spark, byte_tokenizer, piece_model):
    for rows in ([], [(1, None)]):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = token_alignment.align_tokens(docs, byte_tokenizer, piece_model).collect()
        assert [tuple(r) for r in found] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
