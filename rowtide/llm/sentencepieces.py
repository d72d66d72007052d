"""SentencePiece encoding and decoding through a table of distinct marked words.

Where no piece of the model crosses from a word into the next word's space
marker, a text's segmentation is the segmentation of its marked words in order.
Each distinct one is segmented once per worker and its ids are joined back by
position.  Other models, and texts with the marker itself, are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_WORDS = 1 << 19
WORD_CHARS = 64
_MARKED = re.compile(r" +[^ ]*")


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


class WordTable:
    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        probe = " a  b ﬁ "  # changed by any rule that rewrites text or drops spaces
        unchanged = self.model.normalize(probe) == MARK + probe.replace(" ", MARK)
        self.by_word = unchanged and not any(MARK in p.lstrip(MARK) for p in pieces)
        self.begin, self.end = _packed([self.model.bos_id()]), _packed([self.model.eos_id()])
        self.known: dict[str, bytes] = {}
        self._clear()

    def _clear(self) -> None:
        self.known.clear()
        # A lone marker: the library gives no ids for an empty text.
        self.known[""] = _packed([self.model.piece_to_id(MARK)])

    def encode(self, text: str) -> bytes:
        """Ids with begin and end, as little-endian unsigned 32-bit integers."""
        return self.begin + self._body(text) + self.end

    def _body(self, text: str) -> bytes:
        if not text:
            return b""
        if not self.by_word or MARK in text:
            return _packed(self.model.encode(text))
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in _MARKED.findall(" " + text)]
        else:
            words = text.split(" ")
        try:
            return b"".join(map(self.known.__getitem__, words))
        except KeyError:
            known = self.known
            if len(known) > TABLE_WORDS:
                self._clear()
            new = [w for w in set(words) if w not in known]
            ids = dict(zip(new, map(_packed, self.model.encode(new, num_threads=1)), strict=True))
            known.update((w, i) for w, i in ids.items() if len(w) <= WORD_CHARS)
            return b"".join([ids[w] if w in ids else known[w] for w in words])

    def decode(self, ids: bytes) -> str:
        return self.model.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=2)
def word_table(model: bytes) -> WordTable:
    return WordTable(model)


def encode_and_decode(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (with begin and end ids) and ``decoded`` of every row; a NULL text counts as empty.

    No shuffle: rows stay in their partitions.  Other columns are not carried.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(model)
        for batch in batches:
            ids = [table.encode(t or "") for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array([table.decode(i) for i in ids], pa.string())],
                ["key", "ids", "decoded"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, ids binary, decoded string").withColumnRenamed("key", key)
