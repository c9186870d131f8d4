"""Alignment of the tokens that two tokenizers cut the same text into.

Where a token of either tokenizer ends at the same byte, the text is cut; the
tokens between two cuts are a group, and every token of one tokenizer is linked
with every token of the other in its group. How many documents hold a pair of
linked ids tells how well the pair translates one vocabulary into the other.

The tokenizers' own spans give the cuts: character offsets of the byte-level BPE
tokenizer and byte spans of the SentencePiece one. Where characters have several
bytes, tokens may end inside them, which spans don't show; there the cuts come from
the bytes that the tokens decode to.

Texts are aligned word by word, and each distinct word once: no token goes on
from a visible character to a blank or a line end, nor from a letter to most marks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.scratch import Scratch
from ledgerkit.llm.text import slices, texts_of

#: A letter, or a number that is no decimal digit.
LETTER = r"[^\W\d_]"
#: A worker whose tables hold more tokens than this forgets the words that a batch adds when it is done.
TOKENS = 2_000_000
#: Words that are tokenized together.
GROUP = 20_000
#: Bytes of text that share one list of linked pairs.
CHUNK_BYTES = 4 << 20


def byte_meanings(spelling: dict[str, int]) -> list[bytes]:
    """Bytes of every token of a byte-level vocabulary, which writes each byte as a printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    meaning = [b""] * (max(spelling.values()) + 1)
    for token, i in spelling.items():
        meaning[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
    return meaning


def word_pattern(pieces: list[str]) -> re.Pattern:
    """Cuts a text where neither a byte-level tokenizer nor one with these pieces has a token that goes on."""
    if any(re.search(r"[^▁]▁|\n", p) for p in pieces):
        return re.compile(r"(?s).+")
    inside = {p[m.end()] for p in pieces for m in re.finditer(f"{LETTER}(?=.)", p)}
    marks = re.escape("".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c not in inside))
    return re.compile(rf"\s*+{LETTER}++(?=[ \n{marks}]|\Z)|(?:\s*+\S++)+?(?:(?=[ \n]|\Z)|\s++\Z)|\s+")


def ranges(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges that start at ``begin`` and have the given sizes, one range after another."""
    return np.repeat(begin - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _flat(parts: Iterable, kind=np.int64) -> np.ndarray:
    return np.fromiter(chain.from_iterable(parts), kind)


class Aligner(dict):
    """Row of every word met in tables of aligned tokens; -1 where the tokens don't give back the word.

    Row r has ``codes[code_ends[r]:code_ends[r + 1]]``, fragments of its groups written as text, and likewise the linked
    ``pairs`` (the first tokenizer's id in the upper half) with ``times``; ``counts`` has tokens of both kinds and groups.
    """

    def __init__(self, byte_file: str, piece_file: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        self.a = Tokenizer.from_str(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=piece_file)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.words = word_pattern(names)
        self.meanings = [pa.array(byte_meanings(self.a.get_vocab(with_added_tokens=True)), pa.binary()), pa.array(
            [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
            pa.binary())]
        self.sizes = [np.array([len(x.as_buffer()) for x in m]) for m in self.meanings]
        self.beyond_ascii = [np.array([x.as_py()[-1:] > b"\x7f" for x in m]) for m in self.meanings]
        self.second = 2 * len(self.sizes[0])  # where the second tokenizer's fragments begin
        self.fragments = pa.array([f"{i}{mark}" for m, marks in zip(self.meanings, (",|", ",;"))
                                   for i in range(len(m)) for mark in marks])
        self.recent: list[str] = []
        self.counts = np.empty((0, 3), np.int64)
        self.codes, self.code_ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.pairs, self.times, self.pair_ends = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def learn(self, words: Iterable[str]) -> None:
        """Align the words that aren't known yet."""
        if len(self.codes) > TOKENS:
            self._forget()
        self.recent, self.kept = [*({*words} - self.keys())], len(self.counts)
        for i in range(0, len(self.recent), GROUP):
            self._tokenize(self.recent[i : i + GROUP])

    def _forget(self) -> None:
        """Drop the words of the last batch; frequent words have come earlier."""
        for word in self.recent:
            del self[word]
        self.counts, self.code_ends, self.pair_ends = (
            self.counts[: self.kept], self.code_ends[: self.kept + 1], self.pair_ends[: self.kept + 1])
        self.codes = self.codes[: self.code_ends[-1]]
        self.pairs, self.times = self.pairs[: self.pair_ends[-1]], self.times[: self.pair_ends[-1]]

    def _tokenize(self, new: list[str]) -> None:
        first = self.a.encode_batch(new, add_special_tokens=False)
        # The line end keeps the blank that SentencePiece puts first apart from the word.
        second = self.b.encode(["\n" + w for w in new], return_type="offset_mapping", num_threads=1)
        ids = [_flat(x.ids for x in first), _flat(x["ids"][2:] for x in second)]
        stops = [np.fromiter((end for x in first for _, end in x.offsets), np.int64, len(ids[0])),
                 np.fromiter((end - 1 for x in second for _, end in x["offsets"][2:]), np.int64, len(ids[1]))]
        owner = [np.repeat(np.arange(len(new)), [len(x) for x in first]),
                 np.repeat(np.arange(len(new)), [len(x["ids"]) - 2 for x in second])]
        right = np.ones(len(new), bool)
        data = [w.encode() for w in new]
        for side in (0, 1):
            written = b"".join(self.meanings[side].take(pa.array(ids[side])).to_pylist())
            if written != b"".join(data):
                ends = np.cumsum(np.bincount(owner[side], self.sizes[side][ids[side]], len(new)).astype(np.int64))
                right &= [written[a:b] == w for a, b, w in zip([0, *ends.tolist()], ends.tolist(), data)]
        for word, known, row in zip(new, right.tolist(), (len(self.counts) + np.cumsum(right) - 1).tolist()):
            self[word] = row if known else -1
        if not right.all():
            kept = [right[o] for o in owner]
            ids, stops = ([x[k] for x, k in zip(values, kept)] for values in (ids, stops))
            owner = [(np.cumsum(right) - 1)[o[k]] for o, k in zip(owner, kept)]
            new = [w for w, known in zip(new, right.tolist()) if known]
        self._add(new, ids, stops, owner)

    def _add(self, words: list[str], ids: list[np.ndarray], stops: list[np.ndarray], owner: list[np.ndarray]) -> None:
        """Append words to the tables, given their tokens, where these end by the tokenizers' spans, and whose they are."""
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        width = 1 + (letters > 0x7F) + (letters > 0x7FF) + (letters > 0xFFFF)
        byte_ends = np.cumsum(width)
        lengths = np.array([len(w) for w in words], np.int64)
        begin, ends = np.cumsum(lengths) - lengths, []
        for own, stop, word, size, beyond in zip(ids, stops, owner, self.sizes, self.beyond_ascii):
            # A span names whole characters; a token that ends in one of several bytes is placed by its decoded bytes.
            ends.append(np.where(beyond[own], np.cumsum(size[own]), byte_ends[np.maximum(begin[word] + stop - 1, 0)]))
        cut = np.zeros((2, (byte_ends[-1] if len(letters) else 0) + 1), bool)
        cut[0, ends[0]] = cut[1, ends[1]] = True
        before = np.cumsum(cut[0] & cut[1])
        group = [before[e - 1] for e in ends]  # cuts to the left of each token's last byte
        n_groups = int(before[-1])

        last = [np.append(g[1:] != g[:-1], True)[: len(g)] for g in group]
        codes = np.concatenate([2 * ids[0] + last[0], self.second + 2 * ids[1] + last[1]]).astype(np.int32)
        order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
        counts = [np.bincount(o, minlength=len(words)) for o in owner]
        groups = np.bincount(owner[0][last[0]], minlength=len(words))
        self.counts = np.vstack([self.counts, np.column_stack([*counts, groups])])
        self.codes = np.concatenate([self.codes, codes[order]])
        self.code_ends = np.concatenate([self.code_ends, self.code_ends[-1] + np.cumsum(counts[0] + counts[1])])

        # Within a group, every distinct id of one side meets every distinct one of the other.
        a, m = np.unique(group[0] << 32 | ids[0], return_counts=True)
        b, n = np.unique(group[1] << 32 | ids[1], return_counts=True)
        partners = np.bincount(b >> 32, minlength=n_groups)
        size = partners[a >> 32]
        other = ranges((np.cumsum(partners) - partners)[a >> 32], size)
        self.pairs = np.concatenate([self.pairs, np.repeat(a & 0xFFFFFFFF, size) << 32 | b[other] & 0xFFFFFFFF])
        self.times = np.concatenate([self.times, np.repeat(m, size) * n[other]])
        word = owner[0][last[0]]  # of each group
        self.pair_ends = np.concatenate([self.pair_ends, self.pair_ends[-1] + np.cumsum(
            np.bincount(np.repeat(word[a >> 32], size), minlength=len(words)))])

    def written(self, rows: list[np.ndarray]) -> list[str]:
        """Each text's groups, given the rows of its words."""
        flat = np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64)
        sizes = np.diff(self.code_ends)[flat]
        text = self.fragments.take(pa.array(self.codes[ranges(self.code_ends[flat], sizes)]))
        places = np.frombuffer(text.buffers()[1], np.int32)[: len(text) + 1] if len(text) else np.zeros(1, np.int32)
        data = memoryview(text.buffers()[2] or b"")
        stops = places[np.append(0, np.cumsum(sizes))[np.cumsum([0] + [len(r) for r in rows])]].tolist()
        return [str(data[a : max(a, b - 1)], "ascii") for a, b in zip(stops, stops[1:])]

    def linked(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Pairs linked in some text, in how many texts each is, and every text's own pairs (places in the first) and times."""
        used = np.unique(np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64))
        sizes = np.diff(self.pair_ends)[used]
        at = ranges(self.pair_ends[used], sizes)
        pairs, local = np.unique(self.pairs[at], return_inverse=True)
        times, begin = self.times[at], np.cumsum(sizes) - sizes
        texts, found = np.zeros(len(pairs), np.int64), []
        for own in rows:
            word = np.searchsorted(used, own)
            place = ranges(begin[word], sizes[word])
            held, where = np.unique(local[place], return_inverse=True)
            texts[held] += 1
            found.append((held, np.bincount(where, times[place]).astype(np.int64)))
        return pairs, texts, found


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: bytes) -> Aligner:
    """Shared by the tasks that a worker runs one after another."""
    return Aligner(byte_file, piece_file)


def _align(files) -> Callable:
    """A row for each text and, after each chunk, one that lists its pairs and how many texts hold each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunk = _aligner(*files.value), TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", CHUNK_BYTES):
            words = [aligner.words.findall(" " + x.as_py().decode()) if x.is_valid and len(x.as_buffer()) else []
                     for x in batch.column("text")]
            aligner.learn(chain.from_iterable(words))
            rows = [np.fromiter(map(aligner.__getitem__, w), np.int64, len(w)) for w in words]
            rows = [r[:0] if (r < 0).any() else r for r in rows]
            pairs, texts, found = aligner.linked(rows)
            n_a, n_b, n_groups = (x.tolist() for x in np.array([aligner.counts[r].sum(axis=0) for r in rows]).T)
            yield pa.record_batch({
                "doc_id": pa.concat_arrays([batch.column("doc_id"), pa.nulls(1, pa.int64())]),
                "n_a": pa.array([*n_a, 0]), "n_b": pa.array([*n_b, 0]), "n_groups": pa.array([*n_groups, 0]),
                "n_links": pa.array([int(t.sum()) for _, t in found] + [0]),
                "groups": pa.array([*aligner.written(rows), None], pa.string()),
                "chunk": pa.array([chunk] * (len(rows) + 1)), "listing": pa.array([False] * len(rows) + [True]),
                "pairs": pa.array([p.astype(np.int32).tobytes() for p, _ in found] + [pairs.tobytes()], pa.binary()),
                "times": pa.array([t.tobytes() for _, t in found] + [texts.tobytes()], pa.binary())})
            chunk += 1
    return run


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Groups of tokens of every whole text, cut where tokens of both tokenizers end.

    ``byte_file`` is the JSON file of a byte-level BPE tokenizer, which reads the text after a blank; ``piece_file`` is a
    SentencePiece model that puts a blank first by itself. ``docs`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens of the first and second tokenizer), ``n_groups``, ``n_links``
    and ``groups``: ids as in ``1,2|3;4|5,6``, the first tokenizer's to the left of each bar. A text that is null or empty,
    or that one tokenizer doesn't give back byte for byte, has no tokens. Repeated rows stay.

    For ``counted_links`` there are also the columns ``chunk``, ``listing``, ``pairs`` and ``times``, and rows where
    ``listing`` is true, which stand for no text.
    """
    with open(byte_file, encoding="utf-8") as text, open(piece_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((text.read(), model.read()))
    return texts_of(docs).mapInArrow(_align(files), "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "groups string, chunk long, listing boolean, pairs binary, times binary")


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, pairs, texts in zip(*(batch.column(c) for c in ("chunk", "pairs", "times"))):
            pairs = np.frombuffer(pairs.as_buffer(), np.int64)
            yield pa.record_batch({"chunk": pa.array([chunk.as_py()] * len(pairs), pa.int64()),
                                   "place": pa.array(np.arange(len(pairs))), "pair": pa.array(pairs),
                                   "texts": pa.array(np.frombuffer(texts.as_buffer(), np.int64))})


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by chunk, the counts of its pairs first."""
    chunk, total, best = None, np.empty(0, np.int64), np.empty(0, bool)
    for batch in batches:
        chunks = batch.column("chunk").to_numpy()
        is_text = batch.column("place").is_null().to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(True, (chunks[1:] != chunks[:-1]) | (is_text[1:] != is_text[:-1]))[: len(chunks)])
        sums = []
        for start, stop in zip(starts, [*starts[1:], len(chunks)]):
            rows = batch.slice(start, stop - start)
            if chunks[start] != chunk:
                chunk, total, best = chunks[start], np.empty(0, np.int64), np.empty(0, bool)
            if is_text[start]:
                for pairs, times in zip(rows.column("pairs"), rows.column("times")):
                    pairs, times = np.frombuffer(pairs.as_buffer(), np.int32), np.frombuffer(times.as_buffer(), np.int64)
                    sums.append((int(times[best[pairs]].sum()), int(times @ total[pairs])))
            else:
                place = rows.column("place").to_numpy()
                more = max(0, int(place.max()) + 1 - len(total))
                total, best = np.append(total, np.zeros(more, np.int64)), np.append(best, np.zeros(more, bool))
                total[place] = rows.column("texts").to_numpy()
                best[place] = rows.column("best").to_numpy(zero_copy_only=False)
        yield pa.record_batch({"text": batch.column("text").filter(pa.array(is_text)),
                               "n_best": pa.array([x for x, _ in sums], pa.int64()),
                               "count_sum": pa.array([x for _, x in sums], pa.int64())})


def counted_links(aligned: DataFrame) -> DataFrame:
    """Every text of ``aligned`` with what the whole collection says of its links.

    ``aligned`` is a stored result of ``aligned_tokens``, where columns may be added or dropped. A pair of ids counts once
    for every text that links it. ``n_best`` is the number of links whose count no other partner of the first tokenizer's
    id exceeds, and ``count_sum`` the sum of the counts over all links; both are 0 without links.
    """
    working = ("chunk", "listing", "pairs", "times")
    listed = (aligned.where("listing").select("chunk", "pairs", "times")
              .mapInArrow(_unpack, "chunk long, place long, pair long, texts long"))
    totals = listed.groupBy("pair").agg(F.sum("texts").alias("texts")).withColumn("token", F.shiftright("pair", 32))
    highest = totals.groupBy("token").agg(F.max("texts").alias("highest"))
    marked = totals.join(highest, "token").select("pair", "texts", (F.col("texts") == F.col("highest")).alias("best"))
    counts = listed.select("chunk", "place", "pair").join(marked, "pair").drop("pair")
    texts = aligned.where("not listing").select("chunk", "pairs", "times", F.struct(
        *(c for c in aligned.columns if c not in working)).alias("text"))
    schema = texts.select("text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return (counts.unionByName(texts, allowMissingColumns=True)
            .repartition("chunk").sortWithinPartitions("chunk", F.col("place").isNull())
            .mapInArrow(_count, schema).select("text.*", "n_best", "count_sum"))


def document_token_links(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Counts of aligned tokens and links of every document; tokenizers come from ``folder`` or the one TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(spark.read.parquet(f"{base_dir}/documents.parquet"),
                             os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return counted_links(Scratch(spark).save(aligned.withColumn("groups_sha256", digest).drop("groups")))
