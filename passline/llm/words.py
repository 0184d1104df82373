"""Token ids of whole texts, looked up word by word.

Running a subword tokenizer over whole texts repeats the same merges for every copy of a word. The classes
here cut a text where the tokenizer would cut it anyway, look each word up in a table and let the tokenizer
see new words only. The ids are those that the tokenizer gives for the whole text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words kept per Python worker.
KNOWN_WORDS = 1_200_000

# Marks that often end a word. Tokenizers cut between a letter and a mark, whatever their pattern.
_MARKS = ".,;:!?#$%&*"
_SPACE_THEN_TEXT = re.compile(r" (?=\S)")
_SPACE_THEN_SPACE = re.compile(r" (?=\s|\Z)")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write each byte as a visible letter: its own one, or the next free one from 256 on."""
    table, free = {}, 256
    for b in range(256):
        if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b):
            table[b], free = free, free + 1
    return table


_BYTE_LETTERS = _byte_letters()


class Known(dict):
    """A table that makes missing entries itself and keeps the ``most`` recent ones at most.

    A full half becomes the older half. Words found there move to the new one; the rest goes when that is full.
    """

    def __init__(self, make, most: int = KNOWN_WORDS):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, word):
        made = self.older.get(word)
        if made is None:
            made = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.most // 2:
                self.older = dict(self)
                self.clear()
            self[word] = made
        return made


class SpacedText:
    """For byte-level vocabularies that keep white space: a word carries the space before it."""

    #: How such vocabularies cut a text into words.
    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, tokenizer: Tokenizer, vocabulary: dict[str, int], special: dict[str, int]):
        own_byte = {chr(letter): byte for byte, letter in _BYTE_LETTERS.items()}
        ranks = {bytes(own_byte.get(c, ord(c) & 255) for c in piece): i for piece, i in vocabulary.items() if piece not in special}
        self.merges = tiktoken.Encoding("words", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.piece_of_id = {i: piece for piece, i in ranks.items()} | {i: piece.encode() for piece, i in special.items()}
        self.tokenizer = tokenizer
        self.first = Known(lambda w: self.piece_ids(w), KNOWN_WORDS // 7)
        self.spaced = Known(self.later_word)

    @staticmethod
    def words(text: str) -> list[str]:
        """The text cut before every space that is followed by something else; those spaces are left out."""
        return _SPACE_THEN_TEXT.split(text) if _SPACE_THEN_SPACE.search(text) else text.split(" ")

    def piece_ids(self, piece: str) -> bytes:
        """Ids of a piece that the pattern may cut further; special tokens count as such."""
        ids = self.merges.encode(piece, allowed_special="all") if "<|" in piece else self.merges.encode_ordinary(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    @staticmethod
    def pieces(word: str) -> tuple[str, ...]:
        """A word that follows a space, as the pieces that are encoded: itself, or its letters and the marks after them."""
        letters = word.rstrip(_MARKS)
        return (" " + letters, word[len(letters):]) if letters != word and letters[-1:].isalpha() else (" " + word,)

    def later_word(self, word: str) -> bytes:
        letters, *marks = self.pieces(word)
        return self.spaced[letters[1:]] + self.first[marks[0]] if marks else self.piece_ids(letters)

    def encode(self, text: str) -> bytes:
        words = self.words(text)
        return self.first[words[0]] + b"".join(map(self.spaced.__getitem__, words[1:]))


class SeparateWords:
    """For lower-case vocabularies that drop white space: each word stands alone."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known = Known(self.of_word)

    def of_word(self, word: bytes) -> bytes:
        letters = word.rstrip(_MARKS.encode())
        text = letters.decode()
        if letters != word and text[-1:].lower().isalpha():
            return self.known[letters] + self.known[word[len(letters):]]
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            ids = [t.id for t in self.tokenizer.model.tokenize(letters.decode("latin-1").translate(_BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        data = text.encode()
        # Special tokens are written in lower case and count only as written, so texts that may hold one keep their case.
        return b"".join(map(self.known.__getitem__, (data if b"<|" in data else data.lower()).split()))


class AnyText:
    """For every other vocabulary: the tokenizer encodes each text whole."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def vocabulary_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def encoder(spec: str) -> SpacedText | SeparateWords | AnyText:
    """The encoder for a tokenizer file's content. ``encode(text)`` gives ids as little-endian unsigned 32-bit integers.

    One encoder per Python worker serves all its tasks. Padding and truncation stay off.
    """
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    parts = json.loads(spec)
    before, lower = parts["pre_tokenizer"] or {}, json.dumps(parts["normalizer"] or {})
    special = [t["content"] for t in parts["added_tokens"]]
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in parts["added_tokens"]) or not all(
            re.fullmatch(r"<\|[a-z]+\|>", t) for t in special):
        return AnyText(tokenizer)
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and lower == "{}":
        vocabulary, special = parts["model"]["vocab"], {t["content"]: t["id"] for t in parts["added_tokens"]}
        made = ["".join(m if isinstance(m, list) else m.split(" ")) for m in parts["model"]["merges"]]
        if made == sorted(made, key=vocabulary.get):  # ids are merge ranks
            return SpacedText(tokenizer, vocabulary, special)
    if '"Lowercase"' in lower and before.get("type") == "Sequence" and before["pretokenizers"][0].get("behavior") == "Removed":
        return SeparateWords(tokenizer)
    return AnyText(tokenizer)
