"""Token ids of whole texts with a byte-level tokenizer file, fast on corpora that repeat their words.

A byte-level tokenizer starts a new piece at every space that is followed by a character other than white space, so a
text's ids are those of its space-separated words in a row. Each task process keeps the ids of the words it has met;
the tokenizers library encodes the new ones. Words of letters alone go straight to its model, since the splitter leaves
them whole, and a full stop or comma after such a word is a piece of its own.
"""

from __future__ import annotations

import functools
import os
import re

from tokenizers import Tokenizer

MAX_WORDS = 1_000_000
# Bytes per id in what `encode` returns: little-endian unsigned 32-bit numbers.
ID_BYTES = 4

# Letters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_REST = [b for b in range(256) if b not in _PRINTABLE]
BYTE_LETTERS = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(_REST)}

_word_start = re.compile(r" (?=\S)")


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder(dict):
    """Ids of words that follow a space, as bytes. Forgets all of them once there are MAX_WORDS."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.marks = {mark: self.ids(mark) for mark in ".,"}
        added = self.tokenizer.get_added_tokens_decoder()
        self.added = {token.content: number.to_bytes(ID_BYTES, "little") for number, token in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None

    def ids(self, text: str) -> bytes:
        numbers = self.tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([n.to_bytes(ID_BYTES, "little") for n in numbers])

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            spelled = word if word.isascii() else "".join(map(BYTE_LETTERS.__getitem__, word.encode()))
            pieces = self.tokenize(BYTE_LETTERS[0x20] + spelled)
            found = b"".join([piece.id.to_bytes(ID_BYTES, "little") for piece in pieces])
        elif word[-1:] in self.marks and word[:-1].isalpha():
            found = self[word[:-1]] + self.marks[word[-1]]
        else:
            found = self.ids(" " + word)
        self[word] = found
        return found

    def _plain(self, text: str) -> bytes:
        first, *words = _word_start.split(text)
        if len(self) > MAX_WORDS:
            self.clear()
        return self.ids(first) + b"".join(map(self.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text, without special tokens at its ends; those written inside it are recognised."""
        if not text:
            return b""
        if self.added_pattern is None or not any(token in text for token in self.added):
            return self._plain(text)
        return b"".join([self.added.get(part) or self._plain(part) for part in self.added_pattern.split(text) if part])


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process for a tokenizer file."""
    return WordEncoder(path)
