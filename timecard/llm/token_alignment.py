"""Alignment of two tokenizers over whole texts: which tokens share bytes, and how often each pair of ids does.

Tokens of both tokenizers are laid over a text's bytes; two that overlap are linked. Words align alike wherever they
stand, so each process keeps the alignment of those it has met. Pairs of ids are counted over all texts and given to the
texts again in a second pass. For that, a minimal perfect hash numbers the distinct pairs from 0 without gaps, so that
counts are plain vectors: each task adds up its own, and a tree of sums makes one of them. The pair stored under a
number verifies every look-up. Pairs are dealt into slices by hash. If they are too many to be sent out at once, the
second pass is repeated for a few slices at a time.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.shingles import mix
from timecard.llm.token_ids import BYTE_LETTERS, tokenizer_path
from timecard.session import cut_lineage, scratch_path

BLOCK_CHARACTERS = 1 << 20
# Pairs in one slice, and slices sent out at once: 16 bytes a pair, 270 MB at most.
SLICE_PAIRS, SLICES_AT_ONCE = 1 << 20, 16
# Words whose alignment a process keeps, and their characters; beyond either it starts anew.
MAX_WORDS, MAX_CHARACTERS = 500_000, 1 << 25
# Counts in one piece of a vector; tasks that make vectors, and vectors added up at once: two levels make one of all.
VECTOR_PIECE, LEAVES, FAN_IN = 1 << 16, 256, 16

PAIR_SCHEMA = "pair long, links long"
SLICE_SCHEMA = "slice int, sizes array<int>, bits binary, pairs binary"
VECTOR_SCHEMA = "part int, piece int, counts binary"
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")
PARTIAL_SCHEMA = "doc_id long, text string, n_best long, count_sum long"

# Both tokenizers start a token at a single space between other characters, so words cut there align by themselves.
_cut = re.compile(r"(?<=[^ ]) (?=\S)")
# How byte-level tokenizer files split a text before they merge its bytes. Their ids are in the order of the merges.
SPLITTER = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINE_WORDS = 200  # words that the piece model encodes at once; it is slower on longer lines
_GOLDEN = 0x9E3779B97F4A7C15


def _parts(text: str) -> Iterator[str]:
    """Cut a long text between words into parts of about BLOCK_CHARACTERS."""
    at = 0
    while at < len(text):
        found = _cut.search(text, at + BLOCK_CHARACTERS)
        end = found.start() if found else len(text)
        yield text[at:end]
        at = end + 1


class Links:
    """Links between the tokens of words that lie end to end, as arrays.

    `sizes` has each word's tokens of both kinds, groups and links. `first` and `second` are the ids of all tokens, `a` and
    `b` those of the links.
    """

    def __init__(self, word_ends: np.ndarray, first: np.ndarray, second: np.ndarray,
                 first_ends: np.ndarray, second_ends: np.ndarray) -> None:
        self.first, self.second = first, second
        at_first, at_second = (np.zeros(int(word_ends[-1]) + 1, dtype=bool) for _ in range(2))
        at_first[first_ends], at_second[second_ends] = True, True
        shared = at_first & at_second
        # between two neighbouring ends lie the bytes that just one pair of tokens shares
        places = np.flatnonzero(at_first | at_second)
        self.a, self.b = (ids[np.cumsum(marks)[places] - marks[places]]
                          for ids, marks in ((first, at_first), (second, at_second)))
        bounds = [np.searchsorted(ends, word_ends, side="right") for ends in (first_ends, second_ends, np.flatnonzero(shared), places)]
        self.sizes = np.diff(np.array(bounds), axis=1, prepend=0).T
        self.first_opens = np.append(True, shared[first_ends[:-1]])
        self.second_opens = np.append(True, shared[second_ends[:-1]])

    def spelled_groups(self, spellings: list[bytes]) -> Iterator[bytes]:
        """Each word's groups as `;a1,a2|b1;a3|b2,b3`, from the spellings of `,id`, `;id` and `|id`."""
        size = len(spellings) // 3
        first_at, second_at = np.flatnonzero(self.first_opens), np.flatnonzero(self.second_opens)
        order = np.empty(len(self.first) + len(self.second), dtype=np.int64)
        order[np.arange(len(self.first)) + second_at[np.cumsum(self.first_opens) - 1]] = self.first + size * self.first_opens
        after = np.append(first_at[1:], len(self.first))[np.cumsum(self.second_opens) - 1]
        order[np.arange(len(self.second)) + after] = self.second + 2 * size * self.second_opens
        items = list(map(spellings.__getitem__, order.tolist()))
        low = 0
        for high in np.cumsum(self.sizes[:, :2].sum(axis=1)).tolist():
            yield b"".join(items[low:high])
            low = high


class Block(NamedTuple):
    """Parts of texts: the number of each part's text, where its words end, and the numbers of all words."""

    owners: np.ndarray
    ends: np.ndarray
    words: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums over each part's words of `values`, which has a row for each known word."""
        return np.add.reduceat(values[self.words], np.append(0, self.ends[:-1]), axis=0)


class Aligner:
    """Both tokenizers of one process, and the alignment of the words it has met."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        with open(byte_path, encoding="utf-8") as file:
            known = json.load(file)
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        special = {token["content"] for token in known["added_tokens"]}  # those written in a text are plain text
        ids = {bytes(letters[c] for c in token): n for token, n in known["model"]["vocab"].items() if token not in special}
        self.first = tiktoken.Encoding("byte-level", pat_str=SPLITTER, mergeable_ranks=ids, special_tokens={})
        self.first_bytes = [b""] * (max(ids.values()) + 1)
        for spelling, number in ids.items():
            self.first_bytes[number] = spelling
        self.second = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        pieces = self.second.id_to_piece(list(range(self.second.get_piece_size())))
        self.second_bytes = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(n) else piece.replace("▁", " ").encode()
                             for n, piece in enumerate(pieces)]
        self.first_sizes, self.second_sizes = (np.array([len(b) for b in known], dtype=np.int64)
                                               for known in (self.first_bytes, self.second_bytes))
        self.spellings = [b"%s%d" % (sign, n) for sign in (b",", b";", b"|")
                          for n in range(max(len(self.first_bytes), len(pieces)))]
        self.forget()

    def forget(self) -> None:
        """Forget all words."""
        self.words, self.groups, self.characters = {}, [], 0
        # by word: tokens of both kinds, groups, links; whether both tokenizers give its bytes back; linked pairs
        self.sizes, self.faithful = np.zeros((0, 4), dtype=np.int64), np.zeros(0, dtype=bool)
        self.pairs = np.zeros(0, dtype=np.int64)

    def full(self) -> bool:
        return len(self.words) > MAX_WORDS or self.characters > MAX_CHARACTERS

    def _learn(self, words: list[str]) -> None:
        """Align new words, each after a space."""
        self.characters += sum(map(len, words))
        # words with white space at an end may align otherwise next to others
        alone = [word[0].isspace() or word[-1] == " " for word in words]
        self._add([word for word, odd in zip(words, alone) if not odd])
        for word in itertools.compress(words, alone):
            self._add([word])

    def _add(self, words: list[str]) -> None:
        if not words:
            return
        text = " ".join(words)
        whole = b" " + text.encode()
        a = np.array(self.first.encode_ordinary(" " + text))
        lines = [" ".join(words[at:at + LINE_WORDS]) for at in range(0, len(words), LINE_WORDS)]
        b = np.array(list(itertools.chain.from_iterable(self.second.encode(lines, num_threads=1))))
        faithful = b"".join(map(self.second_bytes.__getitem__, b.tolist())) == whole  # the byte-level one always is
        if not faithful and len(words) > 1:
            self._add(words[:len(words) // 2])
            self._add(words[len(words) // 2:])
            return
        self.words.update(zip(words, itertools.count(len(self.words))))
        self.faithful = np.append(self.faithful, np.full(len(words), faithful))
        if faithful:
            links = Links(np.cumsum([len(word.encode()) + 1 for word in words]), a, b,
                          np.cumsum(self.first_sizes[a]), np.cumsum(self.second_sizes[b]))
            self.sizes = np.concatenate([self.sizes, links.sizes])
            self.groups += links.spelled_groups(self.spellings)
            self.pairs = np.append(self.pairs, links.a * len(self.second_bytes) + links.b)
        else:
            self.sizes = np.concatenate([self.sizes, np.zeros((1, 4), dtype=np.int64)])
            self.groups.append(b"")

    def _numbered(self, parts: list[tuple[int, str]]) -> Block:
        split = [_cut.split(text) for _, text in parts]
        words = list(itertools.chain.from_iterable(split))
        new = set(words).difference(self.words)
        if new:
            self._learn(list(new))
        numbers = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        return Block(np.array([owner for owner, _ in parts]), np.cumsum([len(s) for s in split]), numbers)

    def _whole(self, parts: list[tuple[int, str]]) -> Iterator[Block]:
        """The parts, without those that a tokenizer does not give back byte for byte."""
        if not parts:
            return
        block = self._numbered(parts)
        good = block.sums(~self.faithful) == 0
        if good.all():
            yield block
        elif good.any():
            yield self._numbered([part for part, kept in zip(parts, good) if kept])

    def blocks(self, texts: Sequence[str | None]) -> Iterator[Block]:
        """The words of whole texts, in blocks of about BLOCK_CHARACTERS. Words may be forgotten between blocks."""
        waiting, size = [], 0
        for number, text in enumerate(texts):
            parts = [(number, part) for part in _parts(text or "")]
            if len(parts) > 1 and not all(any(True for _ in self._whole([part])) for part in parts):
                continue
            for part in parts:
                waiting.append(part)
                size += len(part[1])
                if size >= BLOCK_CHARACTERS:
                    yield from self._whole(waiting)
                    waiting, size = [], 0
        yield from self._whole(waiting)


@functools.cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The aligner of this process for two tokenizer files."""
    return Aligner(byte_path, piece_path)


def _summed(pairs: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs in order, and their sums."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(links[order], first) if len(first) else links


def _counter(byte_path: str, piece_path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def linked(known: Aligner, seen: np.ndarray) -> pa.RecordBatch:
        pairs = _summed(known.pairs, np.repeat(seen, known.sizes[:len(seen), 3]))
        return pa.RecordBatch.from_arrays([pa.array(c[pairs[1] > 0]) for c in pairs], names=["pair", "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = aligner(byte_path, piece_path), np.zeros(0, dtype=np.int64)
        for batch in batches:
            for block in known.blocks(batch.column(0).to_pylist()):
                more = np.bincount(block.words, minlength=len(known.words))
                more[:len(seen)] += seen
                seen = more
                if known.full():
                    yield linked(known, seen)
                    known.forget()
                    seen = np.zeros(0, dtype=np.int64)
        yield linked(known, np.append(seen, np.zeros(len(known.words) - len(seen), dtype=np.int64)))
    return count


def _hashed(pairs: np.ndarray, level: int) -> np.ndarray:
    return mix(pairs.astype(np.uint64) + np.uint64((level + 1) * _GOLDEN % (1 << 64)))


def perfect_hash(pairs: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sizes of the levels, their bits in 64-bit words, and the distinct pairs in the order of their numbers.

    On each level a pair that is alone at its place sets the bit there; the others go on to the next. A pair's number is
    that of the bits set before its own.
    """
    sizes, bits, order = [], [], []
    while len(pairs):
        size = -(-len(pairs) // 64) * 64
        place = (_hashed(pairs, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(place, minlength=size)[place] == 1
        marks = np.zeros(size, dtype=bool)
        marks[place[alone]] = True
        order.append(pairs[alone][np.argsort(place[alone])])
        bits.append(np.packbits(marks, bitorder="little").view("<u8"))
        sizes.append(size)
        pairs = pairs[~alone]
    return sizes, np.concatenate(bits), np.concatenate(order)


class PairTable:
    """The numbers of the distinct pairs in some slices, and their counts."""

    def __init__(self, slices: int, parts: list[tuple[int, list[int], bytes, bytes]]) -> None:
        self.slices, self.counts = slices, np.zeros(0, dtype=np.int64)
        levels = max((len(sizes) for _, sizes, _, _ in parts), default=0)
        self.sizes, self.starts = (np.zeros((slices, levels), dtype=np.int64) for _ in range(2))
        at = 0
        for number, sizes, _, _ in parts:
            self.sizes[number, :len(sizes)] = sizes
            self.starts[number, :len(sizes)] = at + np.append(0, np.cumsum(sizes)[:-1])
            at += sum(sizes)
        self.bits = np.frombuffer(b"".join([bits for _, _, bits, _ in parts]), dtype="<u8")
        self.pairs = np.frombuffer(b"".join([pairs for _, _, _, pairs in parts]), dtype="<i8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))

    def numbers(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's number, or -1 if it is in none of these slices."""
        found, left, own = np.full(len(pairs), -1), np.arange(len(pairs)), slice_of(pairs, self.slices)
        for level in range(self.sizes.shape[1]):
            size = self.sizes[own[left], level]
            left, size = left[size > 0], size[size > 0]
            place = (_hashed(pairs[left], level) % size.astype(np.uint64)).astype(np.int64) + self.starts[own[left], level]
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit & np.uint64(1)).astype(bool)
            lower = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            found[left[here]] = self.before[place[here] >> 6] + np.bitwise_count(lower)
            left = left[~here]
        known = np.flatnonzero(found >= 0)
        found[known[self.pairs[found[known]] != pairs[known]]] = -1
        return found

    def links(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count over all texts; 0 if it is in none of these slices."""
        numbers = self.numbers(pairs)
        return np.where(numbers >= 0, np.append(self.counts, 0)[numbers], 0)


def slice_of(pairs: np.ndarray, slices: int) -> np.ndarray:
    return (_hashed(pairs, -2) % np.uint64(slices)).astype(np.int64)


def _slicer(slices: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = slice_of(batch.column(0).to_numpy(zero_copy_only=False), slices)
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), batch.column(0)], names=["slice", "pair"])
    return deal


def _build_slice(table: pa.Table) -> pa.Table:
    sizes, bits, order = perfect_hash(table.column("pair").to_numpy())
    columns = [[table.column("slice")[0].as_py()], [sizes], [bits.tobytes()], [order.tobytes()]]
    types = [pa.int32(), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["slice", "sizes", "bits", "pairs"])


def _vectors(rows: list[tuple[int, int, np.ndarray]]) -> pa.Table:
    parts, pieces, counts = zip(*rows)
    return pa.table([pa.array(parts, pa.int32()), pa.array(pieces, pa.int32()),
                     pa.array([c.tobytes() for c in counts], pa.binary())], names=["part", "piece", "counts"])


def _add_vectors(table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(c.as_py(), dtype=np.int64) for c in table.column("counts")], axis=0)
    return _vectors([(table.column("part")[0].as_py() // FAN_IN, table.column("piece")[0].as_py(), total)])


def _counted(partial: DataFrame, table: PairTable) -> np.ndarray:
    """The table's vector of counts, summed in a tree of tasks."""
    sent = partial.sparkSession.sparkContext.broadcast(table)

    def leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(sent.value.pairs), dtype=np.int64)
        for batch in batches:
            pairs, links = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            numbers = sent.value.numbers(pairs)
            np.add.at(counts, numbers[numbers >= 0], links[numbers >= 0])
        part = TaskContext.get().partitionId()
        for at in range(0, len(counts), VECTOR_PIECE):
            yield from _vectors([(part, at // VECTOR_PIECE, counts[at:at + VECTOR_PIECE])]).to_batches()

    vectors = partial.coalesce(LEAVES).mapInArrow(leaf, VECTOR_SCHEMA)
    for _ in range(2):
        vectors = vectors.groupBy("piece", F.expr(f"part div {FAN_IN}")).applyInArrow(_add_vectors, VECTOR_SCHEMA)
    pieces = {row.piece: row.counts for row in vectors.collect()}
    sent.unpersist()
    return np.frombuffer(b"".join([pieces[n] for n in sorted(pieces)]), dtype=np.int64)


def _looker(byte_path: str, piece_path: str, table: PairTable, best: np.ndarray,
            last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds this table's counts to each row; the last table's pass replaces the text by what else is known of it."""
    def values(known: Aligner, start: int) -> np.ndarray:
        """Leading links and counts of the words from number `start` on."""
        sizes = known.sizes[start:, 3]
        pairs = known.pairs[len(known.pairs) - sizes.sum():]
        counts = table.value.links(pairs)
        leading = (counts > 0) & (counts == best[pairs % len(best)])
        upto = np.cumsum(np.stack([leading, counts], axis=1), axis=0)
        return np.diff(np.concatenate([np.zeros((1, 2), dtype=np.int64), upto])[np.append(0, np.cumsum(sizes))], axis=0)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = aligner(byte_path, piece_path), np.zeros((0, 2), dtype=np.int64)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            totals, digests = np.zeros((len(texts), 6), dtype=np.int64), [None] * len(texts)
            for block in known.blocks(texts):
                found = np.concatenate([found, values(known, len(found))])
                np.add.at(totals, block.owners, np.concatenate([block.sums(known.sizes), block.sums(found)], axis=1))
                if last:
                    low, groups = 0, list(map(known.groups.__getitem__, block.words.tolist()))
                    for owner, high in zip(block.owners.tolist(), block.ends.tolist()):
                        spelled = b"".join(groups[low:high])
                        if digests[owner] is None:
                            digests[owner], spelled = hashlib.sha256(), spelled[1:]
                        digests[owner].update(spelled)
                        low = high
                if known.full():
                    known.forget()
                    found = found[:0]
            sums = [pa.array(new + old.to_numpy(zero_copy_only=False)) for new, old in zip(totals.T[4:], batch.columns[2:])]
            if last:
                hashes = pa.array([d.hexdigest() if d else "" for d in digests], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, totals.T[:4]), *sums, hashes],
                                                 names=[c.split()[0] for c in RESULT_SCHEMA.split(", ")])
            else:
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], *sums], names=batch.schema.names)
    return look


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) over each whole text of `docs`.

    Both encode a space and the text, without special tokens. Returns doc_id, n_a, n_b (tokens), n_groups (stretches
    between places where tokens of both end), n_links (pairs of tokens that share bytes), n_best (links whose pair of ids
    is linked most often, over all texts, among those with its B id), count_sum (how often each link's pair is linked, in
    sum) and groups_sha256 (of the ids by group, as `a1,a2|b1;a3|b2,b3`).

    Null and empty texts, and those that a tokenizer does not give back byte for byte, have no tokens: zeros and an empty
    string; they add nothing to the counts. Rows that repeat or lack a doc_id are aligned and counted like others.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    path = scratch_path(spark, "linked-pairs")
    texts.select("text").mapInArrow(_counter(byte_path, piece_path), PAIR_SCHEMA).write.parquet(path)
    partial = spark.read.parquet(path)
    slices = partial.agg(F.approx_count_distinct("pair")).first()[0] // SLICE_PAIRS + 1
    hashes = cut_lineage(partial.select("pair").distinct().mapInArrow(_slicer(slices), "slice int, pair long")
                         .groupBy("slice").applyInArrow(_build_slice, SLICE_SCHEMA))

    def table(low: int) -> PairTable:
        rows = hashes.where(F.col("slice").between(low, low + SLICES_AT_ONCE - 1)).orderBy("slice").collect()
        found = PairTable(slices, [tuple(row) for row in rows])
        found.counts = _counted(partial, found)
        return found

    starts = range(0, slices, SLICES_AT_ONCE)
    known = aligner(byte_path, piece_path)
    best = np.zeros(len(known.second_bytes), dtype=np.int64)
    for low in starts:
        now = table(low)
        np.maximum.at(best, now.pairs % len(best), now.counts)
    found = texts.select("*", *(F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")))
    for low in starts:
        now = now if len(starts) == 1 else table(low)
        last = low == starts[-1]
        found = found.mapInArrow(_looker(byte_path, piece_path, spark.sparkContext.broadcast(now), best, last),
                                 RESULT_SCHEMA if last else PARTIAL_SCHEMA)
        found = found if last else cut_lineage(found)
    return found


def document_token_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of the byte-level and the SentencePiece tokenizer over the whole documents table."""
    return align_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"),
                        tokenizer_path("piece_bpe_32k.model"))
