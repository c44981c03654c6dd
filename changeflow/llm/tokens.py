"""Fast token ids of whole texts, equal to those of the vocabulary files' own library.

Both vocabularies hold their merges in the order of their ids, so a byte-pair encoder that looks
up ranks of byte strings gives the same ids several times faster.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level vocabulary cuts a text before merging.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space, and characters whose lower case and composition do not depend on their neighbours.
_SIMPLE = re.compile(r"[ \t-\r\x21-\x7E\xA1-į]*")
_WORDS = regex.compile(r"[^ \t-\r]+")


def _pieces() -> re.Pattern:
    """How a word-level vocabulary cuts a lower-case text of simple characters; white space is dropped."""
    simple = [chr(c) for c in [*range(0x21, 0x7F), *range(0xA1, 0x130)]]
    letters, digits = (re.escape("".join(c for c in simple if regex.fullmatch(kind, c))) for kind in (r"\p{L}", r"\p{N}"))
    return re.compile(rf"[{letters}]+|'(?:s|t|re|ve|m|ll|d)|[{digits}]|[^\s{letters}{digits}]+")


_PIECES = _pieces()
_END = "</w>"
_LONG_GAP = 100_000


def byte_of_symbol() -> dict[str, int]:
    """The bytes that the printable symbols of byte-level vocabularies stand for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(whole: Tokenizer) -> dict[int, bytes]:
    """The bytes of every ordinary token of a byte-level vocabulary."""
    symbols, special = byte_of_symbol(), whole.get_added_tokens_decoder()
    return {i: bytes([symbols[c] for c in token]) for token, i in whole.get_vocab(with_added_tokens=False).items() if i not in special}


class ByteLevelEncoder:
    """Ids of texts under a byte-level vocabulary; special tokens in a text are plain text."""

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        self.whole.encode_special_tokens = True
        self.tokens = byte_level_tokens(self.whole)
        ranks = {token: i for i, token in self.tokens.items()}
        self.encoder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text` as unsigned 32-bit numbers."""
        if len(text) > _LONG_GAP and regex.search(rf"\s{{{_LONG_GAP}}}", text):
            # The faster encoder's pattern cannot step back over so much white space.
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.encoder.encode_ordinary(text), "<u4")


class WordEncoder:
    """Ids of texts under a vocabulary of lower-case words whose last token carries an end mark.

    The end mark is a space here, which no word holds, and joins the last letter before all other merges.
    """

    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        symbols, special = byte_of_symbol(), self.whole.get_added_tokens_decoder()
        tokens = {}
        for token, i in self.whole.get_vocab(with_added_tokens=False).items():
            if i not in special:
                tokens[i] = bytes([symbols[c] for c in token.removesuffix(_END)]) + b" " * token.endswith(_END)
        order = sorted(tokens, key=lambda i: (not (len(tokens[i]) == 2 and tokens[i].endswith(b" ")), i))
        ranks = {tokens[i]: rank for rank, i in enumerate(order)} | {b" ": len(order)}
        self.ids = np.array([*order, 0], "<u4")
        self.encoder = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _simple(self, text: str) -> np.ndarray:
        pieces = _PIECES.findall(text.lower())
        return self.ids[self.encoder.encode_ordinary(" ".join(pieces) + " ")] if pieces else self.ids[:0]

    def encode(self, text: str) -> np.ndarray:
        """The ids of `text` as unsigned 32-bit numbers, without special tokens added."""
        if _SIMPLE.fullmatch(text) and "<|" not in text:
            return self._simple(text)
        found, plain = [], []
        for word in _WORDS.findall(text):
            if _SIMPLE.fullmatch(word) and "<|" not in word:
                plain.append(word)
                continue
            found += [self._simple(" ".join(plain)), np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4")]
            plain = []
        return np.concatenate([*found, self._simple(" ".join(plain))])


@lru_cache(2)
def word_encoder(vocabulary: str) -> WordEncoder:
    """One encoder per vocabulary and Python process."""
    return WordEncoder(vocabulary)


@lru_cache(2)
def byte_level_encoder(vocabulary: str) -> ByteLevelEncoder:
    """One encoder per vocabulary and Python process."""
    return ByteLevelEncoder(vocabulary)
