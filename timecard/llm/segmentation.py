"""Encodings of whole texts by a SentencePiece model, and the other segmentations that are most likely.

A model of the pair-merging kind has no scores that can be added up: it keeps the order of its merges. So the encoding is the
library's, and segmentations are ranked by how frequent their pieces are in all encoded documents.

No piece goes on past a space that follows other characters, so a text's segmentations combine those of its words, each
with the spaces before it. Within a word, forward Viterbi scores tell exactly how well any start of the word can do.
Backward A* search uses them as its heuristic, so it completes the segmentations in order of their scores and never
follows a path that isn't among the best. A text's N best differ only in the N-1 words that lose least by a change.

The search's first path, and what a word loses by any other, are found for many new words at once; only the words that a
text's other segmentations change are searched further.
"""

from __future__ import annotations

import collections
import functools
import heapq
import itertools
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecard.llm.token_ids import tokenizer_path

BEST = 4
# Different words that are held while pieces are counted.
COUNTED_WORDS = 1 << 17
SPACE = "▁"
# Score of each byte of a character that no piece covers: below any piece's.
BYTE_SCORE = -100_000.0
MAX_WORDS = 600_000
# Characters of text whose new words are segmented together.
BATCH_CHARACTERS = 1 << 21
# Words advance together in groups of this size; longer words than this many characters are searched on their own.
GROUP_WORDS = 4096
GROUP_LENGTH = 48

RESULT_SCHEMA = ("doc_id long, rank int, score double, n_pieces long, ids_crc32 long, restored boolean")

_spaced = re.compile(" ( *[^ ]+| *$)")


def split_words(text: str | None) -> list[str]:
    """A text's words without the space that starts each of them; the first one's is added by the library."""
    if not text:
        return []
    return _spaced.findall(" " + text) if text[0] == " " or "  " in text else text.split(" ")


class Segmenter(dict):
    """What is known of each word met so far: its best segmentation (ids as bytes, score, how much the second best loses)
    and the library's encoding (ids as bytes, score).

    Words are found without the space that starts them. `altered` has those that their encoding doesn't give back. Pieces
    have the given scores, or else the model's own.
    """

    def __init__(self, path: str, scores: Sequence[float] | None = None) -> None:
        super().__init__()
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.scores = np.array([model.get_score(n) for n in range(model.get_piece_size())] if scores is None else scores)
        numbers = range(model.get_piece_size())
        plain = [n for n in numbers if not (model.is_control(n) or model.is_unknown(n) or model.is_byte(n))]
        self.pieces = {model.id_to_piece(n).replace(SPACE, " "): (n, float(self.scores[n])) for n in plain}
        self.bytes = {int(model.id_to_piece(n)[3:5], 16): n for n in numbers if model.is_byte(n)}
        self.spelling = {n: piece.encode() for piece, (n, _) in self.pieces.items()}
        self.spelling |= {n: bytes([b]) for b, n in self.bytes.items()}
        self.longest = max(map(len, self.pieces))
        self.ranked = functools.lru_cache(1 << 16)(self.best)
        self.altered: set[str] = set()
        self._index_prefixes()

    def _index_prefixes(self) -> None:
        """Number the beginnings of pieces; `steps` has (beginning, next character) as one sorted number each."""
        prefixes = {p: n for n, p in enumerate(sorted({piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}))}
        steps = sorted((prefixes[p[:-1]] << 21 | ord(p[-1]) + 1, n) for p, n in prefixes.items() if p)
        self.steps = np.array([s for s, _ in steps] + [1 << 62])
        self.reached = np.array([n for _, n in steps])
        self.piece_at = np.array([self.pieces.get(p, (-1, 0))[0] for p in prefixes], np.int32)
        self.score_at = np.array([self.pieces.get(p, (-1, -np.inf))[1] for p in prefixes])

    def _ending(self, word: str, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """The pieces (start, score, ids) that end at a place of the word."""
        for start in range(max(0, end - self.longest), end):
            found = self.pieces.get(word[start:end])
            if found:
                yield start, found[1], (found[0],)
        if word[end - 1] not in self.pieces:
            spelled = word[end - 1].encode("utf-8", "surrogatepass")
            yield end - 1, BYTE_SCORE * len(spelled), tuple(self.bytes[b] for b in spelled)

    def best(self, word: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The `count` best segmentations (score, ids), best first; of equal ones, the smaller ids from the end first.

        In words longer than GROUP_LENGTH, equal ones come in any order, but always the same. An unfinished way stands for at
        least one segmentation of just its score, so no more are kept than segmentations are wanted.
        """
        best, ending = [0.0], functools.cache(lambda end: list(self._ending(word, end)))
        short = len(word) <= GROUP_LENGTH
        if not short:  # long words may have too many pieces to keep
            ending = functools.partial(self._ending, word)
        for end in range(1, len(word) + 1):
            best.append(max([best[start] + score for start, score, _ in ending(end)]))
        turn, found = itertools.count(), []
        ways = [(-best[-1], (), next(turn), len(word), 0.0, None)]
        while ways and len(found) < count:
            _, order, _, end, done, path = ways.pop(0)
            if not end:
                ids = []
                while path:
                    own, path = path
                    ids += own
                found.append((done, tuple(ids)))
                continue
            for start, score, own in ending(end):
                key = (*order, own) if short else ()
                ways.append((-(best[start] + score + done), key, next(turn), start, score + done, (own, path)))
            ways = sorted(ways)[:count - len(found)]
        return found

    def __missing__(self, word: str) -> tuple[bytes, float, float, bytes, float]:
        first, *others = self.best(" " + word, 2)
        own, scores = self._encodings([word])
        entry = self[word] = (np.array(first[1], "<u4").tobytes(), first[0], first[0] - others[0][0] if others else np.inf,
                              own[0], scores[0])
        return entry

    def _encodings(self, words: list[str]) -> tuple[list[bytes], list[float]]:
        """Ids as bytes and scores of the library's encodings of words; it adds the space that starts each of them."""
        found = self.model.encode(words, num_threads=1)
        if "" in words:  # the library gives nothing for a text of no characters
            found[words.index("")] = [self.pieces[" "][0]]
        spelling, together = self.spelling.__getitem__, list(itertools.chain.from_iterable(found))
        if b"".join(map(spelling, together)) != (" " + " ".join(words)).encode("utf-8", "surrogatepass"):
            self.altered.update(word for word, ids in zip(words, found)
                                if b"".join(map(spelling, ids)) != (" " + word).encode("utf-8", "surrogatepass"))
        ids, ends = np.array(together, "<u4"), np.cumsum(list(map(len, found)))
        joined, places = ids.tobytes(), [0, *(4 * ends).tolist()]
        return ([joined[a:b] for a, b in zip(places, places[1:])],
                np.add.reduceat(self.scores[ids], np.append(0, ends[:-1])).tolist())

    def learn(self, words: Iterable[str]) -> None:
        """Segment new words in groups of similar length."""
        new = sorted((w for w in words if len(w) < GROUP_LENGTH and w not in self), key=len, reverse=True)
        for at in range(0, len(new), GROUP_WORDS):
            self._learn_group(new[at:at + GROUP_WORDS])

    def _lattice(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids (-1: none) and scores of the pieces by the place where they end, their length less one, and the word.

        A character that no piece covers has the id -2 less its code point.
        """
        wide, count = int(lengths[0]), len(words)
        depth = min(self.longest, wide)
        rows = np.zeros((count, wide + depth), np.int64)
        rows[np.arange(wide + depth) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") + 1
        letters = np.ascontiguousarray(rows.T).ravel()
        ids, scores = np.full((wide + 1, depth, count), -1, np.int32), np.full((wide + 1, depth, count), -np.inf)
        cells = np.flatnonzero(letters)
        start, prefix = cells, np.zeros(len(cells), np.int64)
        for size in range(depth):
            step = prefix << 21 | letters[start + size * count]
            found = np.searchsorted(self.steps, step)
            known = self.steps[found] == step
            start, prefix = start[known], self.reached[found[known]]
            place, word = np.divmod(start, count)
            ids[place + size + 1, size, word] = self.piece_at[prefix]
            scores[place + size + 1, size, word] = self.score_at[prefix]
        place, word = np.divmod(cells, count)
        bare = ids[place + 1, 0, word] == -1
        place, word, points = place[bare], word[bare], letters[cells[bare]] - 1
        ids[place + 1, 0, word] = -2 - points
        scores[place + 1, 0, word] = BYTE_SCORE * (1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))
        return ids, scores

    def _learn_group(self, known_as: list[str]) -> None:
        """Segment words, longest first, that all advance by one place at a time together."""
        words = [" " + word for word in known_as]
        lengths = np.array(list(map(len, words)))
        ids, scores = self._lattice(words, lengths)
        wide, depth, count = len(ids) - 1, ids.shape[1], len(words)
        live = np.searchsorted(-lengths, -np.arange(wide + 1), side="right")  # words that reach each place
        # row `depth + place`: best score from the word's start to the place, and from the place to its end
        before, after = (np.full((depth + wide + 1, count), -np.inf) for _ in range(2))
        before[depth] = 0
        after[depth + lengths, np.arange(count)] = 0
        size = np.zeros((wide + 1, count), np.int64)  # length less one of the best way's last piece
        for end in range(1, wide + 1):
            n = live[end]
            ways = before[end:end + depth, :n][::-1] + scores[end, :, :n]
            before[depth + end, :n] = ways.max(axis=0)
            tied = np.where(ways == before[depth + end, :n], ids[end, :, :n], np.iinfo(np.int32).max)
            size[end, :n] = tied.argmin(axis=0)
        # follow the first path from the end of every word
        chosen, on_path = np.full((count, wide), -1, np.int32), np.full((wide + 1, count), -1)
        at, word, column = lengths.copy(), np.arange(count), wide - 1
        while len(word):
            last = size[at, word]
            chosen[word, column], on_path[at, word] = ids[at, last, word], last
            at = at - last - 1
            word, at, column = word[at > 0], at[at > 0], column - 1
        second = np.full(count, -np.inf)  # best way through a piece that isn't on the first path
        for end in range(wide, 0, -1):
            n = live[end]
            rest = scores[end, :, :n] + after[depth + end, :n]
            np.maximum(after[end:end + depth, :n][::-1], rest, out=after[end:end + depth, :n][::-1])
            ways = before[end:end + depth, :n][::-1] + rest
            used = np.flatnonzero(on_path[end, :n] >= 0)
            ways[on_path[end, used], used] = -np.inf
            second[:n] = np.maximum(second[:n], ways.max(axis=0))
        first = before[depth + lengths, np.arange(count)]
        taken = chosen != -1
        joined, ends = chosen[taken].astype("<i4").tobytes(), (4 * np.cumsum(taken.sum(axis=1))).tolist()
        found = [joined[a:b] for a, b in zip([0, *ends], ends)]
        for n in np.flatnonzero((chosen < -1).any(axis=1)).tolist():
            parts = [[i] if i >= 0 else [self.bytes[b] for b in chr(-2 - i).encode()] for i in chosen[n][taken[n]].tolist()]
            found[n] = np.array(sum(parts, []), "<u4").tobytes()
        encoded, scores = self._encodings(known_as)
        encoded = [best if best == own else own for best, own in zip(found, encoded)]  # mostly the same, so kept once
        self.update(zip(known_as, zip(found, first.tolist(), (first - second).tolist(), encoded, scores)))

    def encode(self, text: str | None, count: int = BEST) -> list[tuple[float, bytes]]:
        """The library's encoding of a whole text, then its `count` best segmentations, or all if there are fewer.

        Each is its score and its ids as bytes.
        """
        return self._encode_words(text, split_words(text), count)

    def _encode_words(self, text: str | None, words: list[str], count: int) -> list[tuple[float, bytes]]:
        if not text:
            return [(0.0, b"")] * 2
        ids, scores, losses, encoded, encoded_scores = zip(*map(self.__getitem__, words))
        if SPACE in text:  # the library takes the mark for a space, so words may not end where they seem to
            own = np.array(self.model.encode(text), "<u4")
            encoding = float(self.scores[own].sum()), own.tobytes()
        else:
            encoding = sum(encoded_scores), b"".join(encoded)
        total, best, losses = sum(scores), b"".join(ids), np.array(losses)
        order = np.argsort(losses, kind="stable")[:count - 1].tolist() if count > 1 else []
        changes = [(0.0, ())]  # what is lost, and the changed words with their ids
        for at in order:
            if np.isfinite(losses[at]):
                own = self.ranked(" " + words[at], count)
                changes = heapq.nsmallest(count, [
                    (lost + own[0][0] - score, (*changed, (at, ids)) if number else changed)
                    for lost, changed in changes for number, (score, ids) in enumerate(own)])
        lengths = list(map(len, ids[:max(order, default=0)]))
        starts = {at: sum(lengths[:at]) for at in order}
        out = [encoding]
        for lost, changed in changes:
            parts, done = [], 0
            for at, other in sorted(changed):
                parts += [best[done:starts[at]], np.array(other, "<u4").tobytes()]
                done = starts[at] + len(ids[at])
            out.append((total - lost, b"".join([*parts, best[done:]])))
        return out

    def encode_all(self, texts: list[str | None], count: int = BEST) -> Iterator[list[tuple[float, bytes]]]:
        """`encode` for many texts; new words are segmented together. Forgets all words once there are MAX_WORDS."""
        filled = np.cumsum([len(t or "") for t in texts]) // BATCH_CHARACTERS
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
        for low, high in zip(cuts[:-1], cuts[1:]):
            if len(self) > MAX_WORDS:
                self.clear()
                self.altered.clear()
            split = list(map(split_words, texts[low:high]))
            self.learn(set(itertools.chain.from_iterable(split)))
            yield from (self._encode_words(text, words, count) for text, words in zip(texts[low:high], split))

    def restores(self, text: str | None, ids: bytes) -> bool:
        """Whether the encoding of a text that was just encoded gives it back; it does if it gives back every word."""
        if text and (SPACE in text or self.altered and not self.altered.isdisjoint(split_words(text))):
            return self.decode(ids) == text
        return True

    def decode(self, ids: bytes) -> str:
        """The text of some ids."""
        spelled = b"".join(map(self.spelling.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return spelled.decode("utf-8", "surrogatepass")[1:]


@functools.lru_cache(2)
def segmenter(path: str, scores: tuple[float, ...] | None = None) -> Segmenter:
    """The segmenter of this process for a model file and scores."""
    return Segmenter(path, scores)


def piece_scores(docs: DataFrame, path: str) -> tuple[float, ...]:
    """Log frequency of each piece in the library's encodings of all documents; unseen ones count as half a piece."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, words = sentencepiece.SentencePieceProcessor(model_file=path), collections.Counter()
        total = np.zeros(model.get_piece_size(), np.int64)

        def add_words() -> None:
            total[model.piece_to_id(SPACE)] += words.pop("", 0)  # the library gives nothing for a text of no characters
            found = model.encode(list(words), num_threads=1)
            times = np.repeat(np.fromiter(words.values(), np.int64), list(map(len, found)))
            np.add.at(total, np.fromiter(itertools.chain.from_iterable(found), np.int64), times)
            words.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                if SPACE in text:  # see `Segmenter._encode_words`
                    total += np.bincount(np.array(model.encode(text), np.int64), minlength=len(total))
                elif text:
                    words.update(split_words(text))
                if len(words) > COUNTED_WORDS:
                    add_words()
        add_words()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen])], names=["id", "n"])

    rows = docs.where("text is not null").select("text").mapInArrow(count, "id int, n long").groupBy("id").sum("n").collect()
    counts = np.full(sentencepiece.SentencePieceProcessor(model_file=path).get_piece_size(), 0.5)
    for number, found in rows:
        counts[number] += found
    return tuple(np.log(counts / counts.sum()).tolist())


def _segment(path: str, scores: tuple[float, ...], count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    types = (pa.int64(), pa.int32(), pa.float64(), pa.int64(), pa.int64(), pa.bool_())
    names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = segmenter(path, scores)
        for batch in batches:
            rows, texts = [], batch.column(1).to_pylist()
            for doc_id, text, found in zip(batch.column(0).to_pylist(), texts, model.encode_all(texts, count)):
                restored = model.restores(text, found[0][1])
                rows += [(doc_id, rank, score, len(ids) // 4, zlib.crc32(ids), restored)
                         for rank, (score, ids) in enumerate(found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, types)],
                                             names=names)
    return run


def segment_documents(docs: DataFrame, path: str, count: int = BEST) -> DataFrame:
    """Segment every whole text of `docs` (doc_id, text) with a SentencePiece model file.

    Returns the model's encoding of each text, with rank 0, and its `count` most likely segmentations, or fewer if it has no
    more, with ranks from 1: doc_id, rank, score (sum of its pieces' log frequencies, see `piece_scores`), n_pieces, ids_crc32
    (of its ids as little-endian unsigned 32-bit numbers) and restored (the encoding gives back the very text; false where the
    text has the model's own mark for a space). A null or empty text has an encoding and one segmentation, without pieces. Rows
    that repeat or lack a doc_id are segmented like others.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(_segment(path, piece_scores(texts, path), count), RESULT_SCHEMA)


def document_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """Encodings and most likely segmentations of the whole documents table."""
    return segment_documents(spark.read.parquet(f"{base}/documents.parquet"), tokenizer_path("piece_bpe_32k.model"))
