"""Exact token counts of whole texts by finite-state transducers, without producing the tokens.

Two transducers are compiled from a byte-level pair-merging tokenizer file. The first splits texts into pieces: its
eight states read character classes and mark where pieces start. Texts are cut into chunks; each chunk's map from
start state to end state is computed for all states at once, and the maps compose through a parallel prefix scan, which
gives every chunk its true start state. The second reads the bytes of a piece and adds to the token count at each
transition. Its states are built when a text first needs them: one holds, for every place at which a token might still
be open, the open bytes and the last token before them. Pairs of tokens that merging would leave alone decide which
token ends at a place, and exactly one does.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.shingles import span_hashes
from timecard.llm.token_ids import BYTE_LETTERS, tokenizer_path

TOKEN_LIMIT = 512
CHUNK = 64
BATCH_CHARACTERS = 1 << 20
# States of the counting transducer beyond which a process starts compiling anew; this bounds its memory.
MAX_STATES = 300_000

# Character classes as the splitter sees them. White space differs by what follows it, an apostrophe by the number of
# letters of the English contraction it starts.
LETTER, DIGIT, OTHER, SHORT, LONG, JOINED_SPACE, LAST_SPACE, SPACE, BREAK = range(9)
# What the splitter is in after a character: nothing that goes on, a run of one class, a space that joins the next run,
# or a contraction with one or two letters to come.
NONE, LETTERS, DIGITS, OTHERS, SPACES, JOINING, ONE_MORE, TWO_MORE = range(8)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start mark, by 8 * class + state."""
    step, mark = np.zeros((9, 8), np.uint8), np.ones((9, 8), bool)
    for kind, run in ((LETTER, LETTERS), (DIGIT, DIGITS), (OTHER, OTHERS), (SHORT, OTHERS), (LONG, OTHERS)):
        step[kind] = run
        mark[kind, [run, JOINING]] = False
    for kind, then in ((SHORT, ONE_MORE), (LONG, TWO_MORE)):
        step[kind, [s for s in range(8) if s not in (OTHERS, JOINING)]] = then
    step[LETTER, [ONE_MORE, TWO_MORE]] = NONE, ONE_MORE
    mark[LETTER, [ONE_MORE, TWO_MORE]] = False
    step[JOINED_SPACE], step[SPACE] = JOINING, SPACES
    mark[SPACE, SPACES] = False
    return step.ravel(), mark.ravel()


_STEP, _MARK = _splitter()


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], dtype=np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def _symbols(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    kind = _classes()[points]
    kind[breaks] = BREAK
    follows = np.append(kind[1:], np.uint8(BREAK))
    ending = (kind == SPACE) & (follows != SPACE) & (follows != BREAK)
    kind[ending] = np.where(points[ending] == 0x20, JOINED_SPACE, LAST_SPACE)
    quotes = np.flatnonzero((points == ord("'")) & (kind == OTHER))
    if len(quotes):
        after = np.append(np.where(kind == BREAK, 0, points), [0, 0])
        one, two = after[quotes + 1], after[quotes + 2]
        kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kind[quotes[np.any([(one == a) & (two == b) for a, b in pairs], axis=0)]] = LONG
    return kind


def piece_starts(points: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """Places at which the tokenizer's pieces start; `breaks` are the places between texts."""
    kind = _symbols(points, breaks)
    chunks = -(-len(kind) // CHUNK)
    grid = np.full(chunks * CHUNK, BREAK * 8, np.uint8)
    grid[:len(kind)] = kind * np.uint8(8)
    grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, axis=1)
    for row in grid:
        maps = _STEP[row + maps]
    reach = 1
    while reach < chunks:  # after each pass a chunk's map covers twice as many chunks up to it
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].astype(np.intp), axis=0)
        reach *= 2
    state = np.concatenate([[np.uint8(NONE)], maps[NONE, :-1]])
    marks = np.empty((CHUNK, chunks), bool)
    for row, mark in zip(grid, marks):
        state = row + state
        mark[:], state = _MARK[state], _STEP[state]
    return np.flatnonzero(marks.T.ravel()[:len(kind)] & (kind != BREAK))


def _opened(node: int, before: int | None, count: int) -> int:
    """One number for a place where a token may be open: its bytes so far, the token before it, tokens since."""
    return node << 40 | (0 if before is None else before + 1) << 12 | count + 2048


def _open(place: int) -> tuple[int, int | None, int]:
    before = place >> 12 & 0xFFFFFFF
    return place >> 40, before - 1 if before else None, (place & 4095) - 2048


class PieceCounter:
    """The transducer that counts the tokens of a piece, compiled as far as texts have needed it."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            known = json.load(file)
        letters, vocabulary = {c: b for b, c in BYTE_LETTERS.items()}, known["model"]["vocab"]
        self.added = [token["content"] for token in known["added_tokens"]]
        special = set(self.added)
        self.bytes_of = {n: bytes(letters[c] for c in token) for token, n in vocabulary.items() if token not in special}
        single = {b[0]: n for n, b in self.bytes_of.items() if len(b) == 1}
        self.single = [single.get(b, -1) for b in range(256)]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in known["model"]["merges"]]
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        # open tokens: node number by node and byte, the token that ends there, and whether it goes on
        self.child: dict[tuple[int, int], int] = {}
        self.token, self.goes_on = [None], [True]
        for number, spelling in self.bytes_of.items():
            node = 0
            for byte in spelling:
                self.goes_on[node] = True
                if (node, byte) not in self.child:
                    self.child[node, byte] = len(self.token)
                    self.token.append(None)
                    self.goes_on.append(False)
                node = self.child[node, byte]
            self.token[node] = number
        self.stays = functools.lru_cache(1 << 17)(self._stays)
        self.restart()

    def restart(self) -> None:
        """Forget all states but the first."""
        start = (_opened(0, None, 0),)
        self.numbers, self.states = {start: 0}, [start]
        # next state plus one (0: not compiled yet) and tokens to add, by state and byte; columns in order of need
        self.column, self.columns = np.zeros(256, np.int16), np.zeros(0, np.int64)
        self.step, self.adds = np.zeros((MAX_STATES, 128), np.int32), np.zeros((MAX_STATES, 128), np.int8)

    def _add_columns(self, data: np.ndarray) -> None:
        new = np.setdiff1d(np.flatnonzero(np.bincount(data, minlength=256)), self.columns)
        self.column[new] = np.arange(len(self.columns), len(self.columns) + len(new))
        self.columns = np.append(self.columns, new)
        if len(self.columns) > self.step.shape[1]:
            self.step, self.adds = (np.concatenate([t, np.zeros_like(t)], axis=1) for t in (self.step, self.adds))

    def merged(self, ids: list[int]) -> list[int]:
        """Merge neighbours, lowest rank first, as long as any pair merges."""
        while len(ids) > 1:
            rank, new, at = min((*self.merges.get(pair, (1 << 60, 0)), i) for i, pair in enumerate(zip(ids, ids[1:])))
            if rank == 1 << 60:
                break
            ids = [*ids[:at], new, *ids[at + 2:]]
        return ids

    def _stays(self, before: int | None, token: int) -> bool:
        """Whether merging the bytes of these tokens gives just them."""
        pair = [token] if before is None else [before, token]
        return self.merged([self.single[b] for t in pair for b in self.bytes_of[t]]) == pair

    def _compile(self, state: int, column: int) -> None:
        byte = int(self.columns[column])
        grown = [(self.child[node, byte], before, count) for node, before, count in map(_open, self.states[state])
                 if (node, byte) in self.child]
        last, more = next((self.token[node], count + 1) for node, before, count in grown
                          if self.token[node] is not None and self.stays(before, self.token[node]))
        then = (*(_opened(node, before, count - more) for node, before, count in grown if self.goes_on[node]),
                _opened(0, last, 0))
        if then not in self.numbers:
            self.numbers[then] = len(self.states)
            self.states.append(then)
            if len(self.states) > len(self.step):
                self.step, self.adds = (np.concatenate([t, np.zeros_like(t)]) for t in (self.step, self.adds))
        self.step[state, column], self.adds[state, column] = self.numbers[then] + 1, more

    def counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Token counts of pieces, which all advance by one byte at a time together."""
        if len(self.states) > MAX_STATES:
            self.restart()
        self._add_columns(data)
        order = np.argsort(start - end, kind="stable")
        at, left = start[order], (end - start)[order]
        state, total = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for place in range(int(left[0]) if len(left) else 0):
            live = np.searchsorted(-left, -place, side="left")
            now, byte = state[:live], self.column[data[at[:live] + place]]
            then = self.step[now, byte]
            new = np.flatnonzero(then == 0)
            if len(new):
                for code in np.unique(now[new].astype(np.int64) * 256 + byte[new]).tolist():
                    self._compile(code >> 8, code & 255)
                then = self.step[now, byte]
            total[:live] += self.adds[now, byte]
            state[:live] = then - 1
        out = np.empty_like(total)
        out[order] = total
        return out


@functools.cache
def piece_counter(path: str) -> PieceCounter:
    """The counter of this process for a tokenizer file."""
    return PieceCounter(path)


def _plain_counts(texts: Sequence[str], counter: PieceCounter) -> np.ndarray:
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(points, text_ends)
    data = np.frombuffer(joined.encode("utf-8"), dtype=np.uint8)
    byte_at = np.flatnonzero((data & 0xC0) != 0x80)  # where each character starts
    edges = np.union1d(starts, text_ends)
    ends = edges[np.searchsorted(edges, starts, side="right")]
    low, high = byte_at[starts], byte_at[ends]
    _, first, number = np.unique(span_hashes(data, low, high), return_index=True, return_inverse=True)
    counts = np.append(0, np.cumsum(counter.counts(data, low[first], high[first])[number]))
    upto = counts[np.searchsorted(starts, text_ends)]
    return np.diff(upto, prepend=0)


def token_counts(texts: Sequence[str | None], counter: PieceCounter) -> np.ndarray:
    """Token counts of whole texts. Special tokens written inside a text count as one each."""
    special = re.compile("|".join(map(re.escape, counter.added))) if counter.added else None
    parts, owner, extra = [], [], np.zeros(len(texts), np.int64)
    for number, text in enumerate(texts):
        own = special.split(text or "") if special and any(t in (text or "") for t in counter.added) else [text or ""]
        extra[number] = len(own) - 1
        parts += own
        owner += [number] * len(own)
    if not parts:
        return extra
    return extra + np.bincount(owner, weights=_plain_counts(parts, counter), minlength=len(texts)).astype(np.int64)


def _counter(path: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            filled = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARACTERS
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
            found = [token_counts(texts[a:b], piece_counter(path)) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate(found))],
                                             names=["doc_id", "n_bytes", "n_tokens"])
    return count


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Count the tokens of every whole text of `docs` (doc_id, text) as the tokenizer file gives them.

    Returns doc_id, n_bytes (UTF-8), n_tokens (no tokens added at the ends) and over_limit (more than `limit` tokens). A
    null or empty text has none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), text, F.octet_length(text).cast("long")).mapInArrow(
        _counter(path), "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
