"""Exact tokenization with a table of pieces seen before.

Both supported kinds of tokenizer never merge across a space, nor across the end
of a run of letters, so texts can be cut there.  Each distinct piece of a batch
is looked up once, and the ids are joined in order.  The table belongs to a worker
process and forgets pieces not used for long; it saves time and never changes the ids.

Most pieces are single words of Latin letters.  The tokenizer would search them for
places to split and keep track of offsets, so they go straight to its model.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The table is two dictionaries of this size: when the newer is full, the older is dropped.
TABLE_PIECES = 1 << 18
# Longer pieces are encoded each time; the table would fill with them.
PIECE_CHARS = 64

# Letters below this are those of European languages in Latin script.
_LATIN_END = 0x250

_BYTES = np.arange(256)
_WHITE = (_BYTES == 32) | (_BYTES >= 9) & (_BYTES <= 13)
_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_SIGN = (_BYTES < 128) & ~_LETTER & ~_WHITE
# White space beyond ASCII, in UTF-8.
_RARE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def read_definition(path: str) -> str:
    """The tokenizer file's content, to be sent along with the tasks."""
    return Path(path).read_text(encoding="utf-8")


def piece_starts(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where pieces start in ``raw``, the UTF-8 bytes of texts that start at ``edges``.

    A word takes one space before it along; the rest of that white space stays together.
    """
    white = _WHITE[raw]
    starts = np.zeros(len(raw), bool)
    ended = white[:-1] & ~white[1:]
    starts[1:] = white[1:] & ~white[:-1] | _LETTER[raw[:-1]] & _SIGN[raw[1:]] | ended & (raw[:-1] != 32)
    # White space that ends a text has no word to part for.
    ended[edges[1:] - 1] = False
    starts[:-1] |= ended
    for found in _RARE_SPACE.finditer(raw):
        # Such white space is left in one piece with all that touches it.
        low, high = found.span()
        while low and white[low - 1]:
            low -= 1
        while high < len(raw) and white[high]:
            high += 1
        starts[low : high + 1] = False
    starts[edges] = True
    return np.flatnonzero(starts)


class _Pieces(dict):
    """Ids by piece; a piece that is not there is learned when it is asked for."""

    def __init__(self, learn: Callable[[str], bytes]):
        super().__init__()
        self.learn = learn

    def __missing__(self, piece: str) -> bytes:
        return self.learn(piece)


class TokenTable:
    """Encodes texts to little-endian unsigned 32-bit ids; special strings are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.plain = Tokenizer.from_str(definition)
        self.plain.encode_special_tokens = True
        splitter = json.loads(definition).get("pre_tokenizer") or {}
        splits = splitter.get("pretokenizers") or [splitter]
        byte_level = any(s.get("type") == "ByteLevel" and s.get("use_regex") and not s.get("add_prefix_space") for s in splits)
        spaces_dropped = any(s.get("type") == "Split" and s.get("behavior") == "Removed" and s.get("invert") for s in splits)
        self.cuts = byte_level or spaces_dropped
        # The model reads words in letters of its own for bytes.
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(1, _LATIN_END)}
        self.model, self.lower = self.plain.model, spaces_dropped
        self.known, self.older = _Pieces(self._learn), _Pieces(self._learn)

    def _encode(self, text: str) -> bytes:
        # The fast form leaves out the offsets, which nothing here needs.
        return array("I", self.plain.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()

    def _word_ids(self, piece: str) -> bytes | None:
        """Ids of a piece that the tokenizer would hand to its model whole; None for any other piece."""
        letters = piece[1:] if piece[0] == " " else piece
        word = piece
        if self.lower:
            word = letters = letters.lower()
        if not letters.isalpha():
            return None
        if letters.isascii():
            word = word.replace(" ", self.letters[32])
        elif ord(max(letters)) < _LATIN_END:
            word = word.translate(self.letters)
        else:
            return None
        return array("I", [token.id for token in self.model.tokenize(word)]).tobytes()

    def _new_ids(self, piece: str) -> bytes:
        if piece[-1] in punctuation:
            # Punctuation after a letter is a token run of its own.  In lower case, some letters end in an accent.
            word = piece.rstrip(punctuation)
            if word and ord(word[-1]) < _LATIN_END and word[-1].lower().isalpha():
                return self.known[word] + self.known[piece[len(word) :]]
        ids = self._word_ids(piece)
        return self._encode(piece) if ids is None else ids

    def _learn(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self._new_ids(piece)
        if len(piece) <= PIECE_CHARS:
            self.known[piece] = ids
        return ids

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; a NULL text is empty."""
        texts = texts.fill_null("").cast(pa.large_binary())
        if not pc.any(pc.greater(pc.binary_length(texts), 0)).as_py():
            return [b""] * len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        edges = offsets[:-1][np.diff(offsets) > 0]
        starts = piece_starts(raw, edges) if self.cuts else edges
        ends = np.append(starts, len(raw))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(raw)).dictionary_encode()
        if len(self.known) > TABLE_PIECES:
            self.known, self.older = _Pieces(self._learn), self.known
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist takes eight times as long
        ids = pa.array(list(map(self.known.__getitem__, distinct)), pa.large_binary()).take(pieces.indices)
        joined = memoryview(ids.buffers()[2] or b"")
        at = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
        return [bytes(joined[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]


@lru_cache(maxsize=2)
def token_table(definition: str) -> TokenTable:
    """The worker's table for this tokenizer."""
    return TokenTable(definition)
