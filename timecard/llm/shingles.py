"""Word and shingle hashing of whole texts, vectorised over a batch of documents.

Words are the runs of characters other than the six ASCII white-space ones, with A-Z lower-cased. A text's
shingles are its windows of `width` consecutive words; a text with fewer words has one shingle, its whole word
sequence; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

WIDTH = 5
SEGMENT_BYTES = 1 << 18

_rng = np.random.default_rng(20240817)
_BASE = int(_rng.integers(1 << 62, 1 << 63)) * 2 + 5
_FACTORS = _rng.integers(1, 1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTE = _rng.integers(1, 1 << 63, size=256, dtype=np.uint64)
_RAW_BYTE = _BYTE.copy()
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (multiply and xor-shift)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < size:
        room = max(size, SEGMENT_BYTES * 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(room, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in UTF-8 bytes."""
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(space, prepend=True, append=True))
    return edge[::2], edge[1::2]


def _segments(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long data at white space into segments of about SEGMENT_BYTES, so that temporaries stay small."""
    at = 0
    while at < len(data):
        end = at + SEGMENT_BYTES
        while end < len(data):
            found = np.flatnonzero(_SPACE[data[end:end + SEGMENT_BYTES]])
            if len(found):
                end += int(found[0])
                break
            end += SEGMENT_BYTES
        end = min(end, len(data))
        yield at, end
        at = end


def joined_bytes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts with a space between them, and where each text starts (one more than texts)."""
    parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    return np.frombuffer(b" ".join(parts), dtype=np.uint8), np.cumsum([0] + [len(p) + 1 for p in parts])


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each word. The hash is a polynomial over the word's bytes, taken from running sums."""
    hashes, starts, ends = ([np.zeros(0, dtype=t)] for t in (np.uint64, np.int64, np.int64))
    for lo, hi in _segments(data):
        piece = data[lo:hi]
        start, end = word_spans(piece)
        up, down = _base_powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[piece] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        starts.append(start + lo)
        ends.append(end + lo)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes, which tell letter case apart."""
    up, down = _base_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_RAW_BYTE[data] * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and where each text's words start (one more than texts).

    Null and empty texts have no words.
    """
    data, text_starts = joined_bytes(texts)
    hashes, starts, _ = _hash_words(data)
    return hashes, np.searchsorted(starts, text_starts)


def distinct_words(
        texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Hashes of the distinct words, each word's number among them, and where each text's words start.

    Also one span (start and end) of each distinct word, and the bytes that these point into.
    """
    data, text_starts = joined_bytes(texts)
    hashes, starts, ends = _hash_words(data)
    distinct, first, number = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, number, np.searchsorted(starts, text_starts), (starts[first], ends[first]), data


def character_sequences(data: np.ndarray, spans: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all sequences of `size` bytes within words, and the number of the word that each is from.

    A shorter word is one sequence. A word's first sequence is told apart from the same bytes further on.
    """
    start, end = spans
    counts = np.maximum(end - start - size, 0) + 1
    owner = np.repeat(np.arange(len(start)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    total = (place == 0).astype(np.uint64)
    for k in range(size):
        at = start[owner] + place + k
        inside = at < end[owner]
        total += np.where(inside, _BYTE[data[np.where(inside, at, 0)]], 0) * _FACTORS[k]
    return mix(total), owner


def shingle_hashes(words: np.ndarray, width: int = WIDTH) -> np.ndarray:
    """Hashes of one text's shingles in order, repeats included."""
    n = len(words)
    if n == 0:
        return words
    size = min(n, width)
    total = np.full(n - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total += words[k:n - size + 1 + k] * _FACTORS[k]
    return mix(total)


def shingle_sets(texts: Sequence[str | None], width: int = WIDTH) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, at = word_hashes(texts)
    for lo, hi in zip(at[:-1], at[1:]):
        found = np.sort(shingle_hashes(words[lo:hi], width))
        yield found[np.concatenate([[True], found[1:] != found[:-1]])] if len(found) else found
