"""Words and hashes of UTF-8 texts, for use inside Spark tasks.

Texts arrive as bytes (a string column cast to binary), so that no decoding
is needed to find words: every separator is ASCII, and ASCII bytes never occur
inside a multi-byte character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a blank.
_ALNUM = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

#: Whether a byte is ASCII white space, as ``bytes.split`` has it.
_BLANK = np.array([bytes([c]).isspace() for c in range(256)])

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: Odd multipliers that mix 64-bit hashes (the constants of the splitmix64 finalizer).
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def blank_words(text: bytes | None) -> list[bytes]:
    """Words separated by ASCII white space, A-Z lower-cased; none for a null text."""
    return text.lower().split() if text else []


def alnum_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for a null text."""
    return text.translate(_ALNUM).split() if text else []


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places where the words between ASCII white space begin."""
    blank = _BLANK[text]
    return np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]])[: len(blank)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX_1
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX_2
    return x ^ (x >> np.uint64(31))


def word_hash(word: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


class WordHashes(dict):
    """Hash of each word, computed once; emptied when it has grown to ``limit`` words, so memory stays bounded."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = word_hash(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; the whole sequence is one if it is shorter."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    n = len(hashes) - width + 1
    out = hashes[:n]
    for k in range(1, width):
        out = mix(out + np.uint64(0x9E3779B97F4A7C15)) ^ hashes[k : n + k]
    out = np.sort(mix(out))
    return out[np.concatenate(([True], out[1:] != out[:-1]))]


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``max_bytes`` (one row at least)."""
    for batch in batches:
        sizes = batch.column(column)
        ends = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in sizes], dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def parts(column: pa.ListArray) -> list[pa.Array]:
    """Elements of each list of a column; an empty array for a null."""
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(column), 0).to_pylist()]) if len(column) else [0]
    values = column.flatten()
    return [values.slice(a, b - a) for a, b in zip(ends[:-1], ends[1:])]


def texts_of(docs: DataFrame, carry: bool = False) -> DataFrame:
    """``doc_id`` and the ``text``'s bytes; with ``carry`` also the whole row, as ``document``.

    Texts are longer than the rows that Spark's default number per Arrow batch is meant for, so a session that has
    not chosen one gets smaller batches.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING) == "10000":
        conf.set(BATCH_SETTING, "1000")
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *([F.struct("*").alias("document")] if carry else []))
