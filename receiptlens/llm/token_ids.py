"""Token ids of whole texts, with every distinct word encoded only once.

The tokenizer's split pattern never joins characters across white space, so a
text's ids are those of its words one after another. Texts repeat most of
their words; a bounded cache of encoded words saves most of the library's work.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np

END_ID = 1
ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 600_000
# Letters that every Unicode normal form keeps and that lower-case alone.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)").fullmatch


class _Bytes(dict):
    """Each character as the tokenizer's byte-level alphabet spells it."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        self[code] = spelled
        return spelled


def _packed(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Maps a UTF-8 word to its ids as little-endian unsigned 32-bit bytes.

    When the cache is full it becomes the earlier one, from which words still
    in use move on; the others go with it the next time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.spelling = _Bytes()
        self.pieces: dict[str, bytes] = {}
        self.marks = {mark: self._ids(mark) for mark in ("", ".", ",")}
        self.earlier: dict[bytes, bytes] = {}

    def _ids(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """A run of plain letters goes straight to the model; normalizing and splitting would not change it."""
        if len(self.pieces) >= CACHED_WORDS:
            self.pieces.clear()
        ids = self.pieces.get(piece)
        if ids is None:
            spelled = piece.lower()
            if not spelled.isascii():
                spelled = spelled.translate(self.spelling)
            ids = self.pieces[piece] = _packed([token.id for token in self.model.tokenize(spelled)])
        return ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.get(word)
        if ids is None:
            ids = self._encoded(word.decode())
        self[word] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        plain = _PLAIN(text)
        if plain is None:
            return self._ids(text)
        return self._piece(plain[1]) + self.marks[plain[2]]

    def encode(self, text: bytes, end_id: int | None = END_ID) -> np.ndarray:
        """The ids of a whole UTF-8 text, and ``end_id`` after them unless it is None."""
        ids = b"".join(map(self.__getitem__, text.split()))
        if end_id is not None:
            ids += _packed([end_id])
        return np.frombuffer(ids, ID_TYPE)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer file."""
    return WordEncoder(path)
