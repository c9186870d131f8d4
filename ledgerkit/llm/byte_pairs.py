"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into words by a pattern, and each word starts as single bytes.
Of all neighbours whose joint bytes are in the vocabulary, the pair of the lowest
rank is merged, the leftmost first, until none is left.

The pairs wait in a queue with one bucket for each rank. A bitmap of three
levels, 64 bits a word, marks the buckets in use, so the next rank is found by
three find-first-set steps however many pairs wait. A merge only adds pairs; those
that it made obsolete stay and are skipped when their turn comes. That keeps
words of millions of bytes close to linear.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.text import slices, texts_of

#: How texts are cut into words for the rank files of byte-level BPE.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A worker that remembers more distinct words than this forgets those that a batch adds when it is done.
WORDS = 400_000
#: Bytes of new words that are merged together.
GROUP_BYTES = 1 << 18
#: Bytes of text whose words are held at once; of a longer text, one part of its words after another.
LONG_TEXT = 2 << 20


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Rank of every token of a vocabulary file with lines of base64 bytes and a number."""
    with open(rank_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Places waiting at ranks below 2 ** 18, in one heap for each rank; bitmaps find the lowest rank in use."""

    def __init__(self):
        self.buckets: dict[int, list[int]] = {}
        self.top, self.middle, self.low = 0, [0] * 64, [0] * 4096

    def push(self, rank: int, place: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.open(rank, [place])
        else:
            heappush(bucket, place)

    def open(self, rank: int, places: list[int]) -> None:
        """Let ascending places wait at a rank at which none does."""
        self.buckets[rank] = places
        self.low[rank >> 6] |= 1 << (rank & 63)
        self.middle[rank >> 12] |= 1 << (rank >> 6 & 63)
        self.top |= 1 << (rank >> 12)

    def close(self, rank: int) -> None:
        """Forget a rank whose places are used up."""
        del self.buckets[rank]
        self.low[rank >> 6] ^= 1 << (rank & 63)
        if not self.low[rank >> 6]:
            self.middle[rank >> 12] ^= 1 << (rank >> 6 & 63)
            if not self.middle[rank >> 12]:
                self.top ^= 1 << (rank >> 12)

    def lowest(self) -> int:
        high = (self.top & -self.top).bit_length() - 1
        word = self.middle[high]
        mid = high << 6 | (word & -word).bit_length() - 1
        word = self.low[mid]
        return mid << 6 | (word & -word).bit_length() - 1


def _linked(values: np.ndarray) -> array:
    return array("i", values.astype(np.int32).tobytes())


def merge_words(words: list[bytes], ranks: dict[bytes, int], pairs: np.ndarray) -> list[bytes]:
    """Packed tokens of words that are not empty.

    All words share one queue; no pair reaches from one to the next. ``pairs`` has the rank of every two bytes, or -1.
    """
    data, sizes = b"".join(words), np.array([len(w) for w in words])
    letters, places, stops = np.frombuffer(data, np.uint8), np.arange(len(data)), np.cumsum(sizes)
    after, before, waiting = places + 1, places - 1, np.full(len(data), -1)
    after[stops - 1] = before[stops - sizes] = -1
    inner = np.flatnonzero(after > 0)
    waiting[inner] = pairs[letters[inner].astype(np.int32) << 8 | letters[inner + 1]]
    queue = RankQueue()
    order = np.argsort(waiting, kind="stable")[np.count_nonzero(waiting < 0) :]
    if len(order):
        cuts = np.flatnonzero(np.diff(waiting[order])) + 1
        for group in np.split(order, cuts):
            queue.open(int(waiting[group[0]]), group.tolist())
    after, before, waiting, end = _linked(after), _linked(before), _linked(waiting), _linked(places + 1)
    token = _linked(np.array([ranks[bytes([b])] for b in range(256)])[letters])
    find, push = ranks.get, queue.push
    while queue.top:
        rank = queue.lowest()
        bucket, lower = queue.buckets[rank], False
        while bucket and not lower:
            place = heappop(bucket)
            if waiting[place] != rank:
                continue  # an earlier merge took one of the two
            gone = after[place]
            stop, following, previous = end[gone], after[gone], before[place]
            token[place], token[gone] = rank, -1
            end[place], after[place], waiting[gone], waiting[place] = stop, following, -1, -1
            if following >= 0:
                before[following] = place
                new = find(data[place : end[following]], -1)
                if new >= 0:
                    waiting[place] = new
                    push(new, place)
                    lower = new < rank
            if previous >= 0:
                new = waiting[previous] = find(data[previous:stop], -1)
                if new >= 0:
                    push(new, previous)
                    lower = lower or new < rank
        if not bucket:
            queue.close(rank)
    tokens = np.frombuffer(token, np.int32)
    left = tokens >= 0
    packed = tokens[left].astype("<u4").tobytes()
    ends = np.concatenate([[0], np.cumsum(left)[stops - 1] * 4]).tolist()
    return [packed[a:b] for a, b in zip(ends, ends[1:])]


class PackedWords(dict):
    """Tokens of each word as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks, self.recent = ranks, set()
        self.pairs = np.full(1 << 16, -1, np.int32)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] << 8 | token[1]] = rank

    def learn(self, words: Iterable[str]) -> None:
        """Merge the words that aren't known yet, some at a time; one that is itself a token stays whole."""
        if len(self) > WORDS:
            for word in self.recent:  # frequent words have come earlier
                del self[word]
        self.recent, group, size = {*words} - self.keys(), [], 0
        for word in self.recent:
            data = word.encode()
            if data in self.ranks:
                self[word] = np.array([self.ranks[data]], "<u4").tobytes()
                continue
            group.append((word, data))
            size += len(data)
            if size > GROUP_BYTES:
                self._merge(group)
                group, size = [], 0
        self._merge(group)

    def _merge(self, group: list[tuple[str, bytes]]) -> None:
        if group:
            self.update(zip((w for w, _ in group), merge_words([d for _, d in group], self.ranks, self.pairs)))

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        self.learn(chain.from_iterable(texts))
        return [b"".join(map(self.__getitem__, words)) for words in texts]


def _encode(known, pattern: str) -> Callable:
    """``known`` is a broadcast ``PackedWords``, which the tasks of a worker go on filling one after another."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, cut = known.value, regex.compile(pattern)

        def pieces(text: str) -> bytes:
            found = (m[0] for m in cut.finditer(text))
            return b"".join(words.encode([part])[0] for part in iter(lambda: list(islice(found, LONG_TEXT >> 4)), []))

        for batch in slices(batches, "text", LONG_TEXT):
            texts = [(x.as_py() or b"").decode() for x in batch.column("text")]
            tokens = [pieces(texts[0])] if len(texts[0]) > LONG_TEXT else words.encode([cut.findall(t) for t in texts])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": pa.array(tokens, pa.binary())})
    return run


def encoded_texts(docs: DataFrame, rank_file: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns ``doc_id`` and ``tokens``: the ids as little-endian unsigned
    32-bit integers one after another, the form in which training jobs read
    them. A null or empty text has no tokens, and repeated rows stay.
    """
    known = docs.sparkSession.sparkContext.broadcast(PackedWords(read_ranks(rank_file)))
    return texts_of(docs).mapInArrow(_encode(known, pattern), "doc_id long, tokens binary")


def _decode(vocabulary) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meaning = pa.array(vocabulary.value, pa.binary())
        for batch in slices(batches, "tokens"):
            column = batch.column("tokens")
            ids = np.frombuffer(b"".join(x.as_py() or b"" for x in column), "<u4")
            written = meaning.take(pa.array(ids))
            places = np.frombuffer(written.buffers()[1], np.int32)[: len(written) + 1]
            data = memoryview(written.buffers()[2] or b"")
            ends = places[np.cumsum([0] + [len(x.as_buffer()) // 4 if x.is_valid else 0 for x in column])].tolist()
            texts = [bytes(data[a:b]) if x.is_valid else None for a, b, x in zip(ends, ends[1:], column)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tokens": column, "text": pa.array(texts, pa.binary())})
    return run


def decoded_texts(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``tokens`` with the bytes they stand for as ``text``; null tokens give a null text."""
    ranks = read_ranks(rank_file)
    meaning = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        meaning[rank] = token
    vocabulary = encoded.sparkSession.sparkContext.broadcast(meaning)
    return encoded.select("doc_id", "tokens").mapInArrow(_decode(vocabulary), "doc_id long, tokens binary, text binary")


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text they decode to."""
    encoded = encoded_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), default_ranks())
    return decoded_texts(encoded, default_ranks()).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
