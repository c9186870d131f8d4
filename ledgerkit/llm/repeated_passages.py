"""Removal of long passages that occur more than once in a collection.

A passage is any string of ``length`` bytes. Every place where one starts is a
suffix; two suffixes match when their first ``length`` bytes are equal. Most
of them never reach an index:

1. Every window of ``length`` bytes is represented by the anchor that its own
   bytes choose (the smallest hash of a ``HEAD``-byte string inside it), about
   one anchor for 100 bytes. Equal windows have equal anchors.
2. Anchors whose head occurs once stand for windows that occur once. Anchors
   whose whole surroundings occur again stand for windows that all repeat.
3. What is left, the edges of passages, is indexed suffix by suffix. Each key
   range of suffixes has a logarithmic family of sorted arrays: a new batch is
   sorted, scanned against the existing levels, and then merged with levels of
   its size, so every suffix is merged a logarithmic number of times.

Suffixes are sorted by a 64-bit fingerprint of their first ``length`` bytes,
which puts equal ones side by side; their alphabetical order is of no use here.

Passages can also be measured in words: then each word's hash takes the place of
a byte in all of this, and only the cuts are turned back into bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.scratch import Scratch
from ledgerkit.llm.text import WordHashes, mix, parts, slices, texts_of, word_starts

#: Window starts handled at once, which bounds the memory that a very long text takes.
PIECE = 1 << 19
#: Low bits that hold a position when positions are ordered by hash.
PLACE_BITS = np.uint64(31)
#: Anything odd; fingerprints are sums of bytes times its powers.
BASE = 0x9E3779B97F4A7C15

#: One suffix: fingerprint, number of its text in the batch, and its start (-1: known to repeat already).
ENTRY = np.dtype([("print", "<u8"), ("text", "<u4"), ("start", "<i4")])


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def series(x: int) -> np.ndarray:
        factors = np.full(count + 1, x, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)
    return series(BASE), series(pow(BASE, -1, 1 << 64))


class Fingerprints:
    """Fingerprints of substrings of one piece of text in constant time each."""

    def __init__(self, data: np.ndarray, tables: tuple[np.ndarray, np.ndarray]):
        up, self.down = tables
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * self.down[start] + np.asarray(salt, np.uint64))


def symbols(text: pa.Scalar, hashes: WordHashes | None) -> np.ndarray:
    """What passages of a text are made of: its bytes, or with ``hashes`` one number for each word between blanks."""
    return np.frombuffer(text.as_buffer(), np.uint8) if hashes is None else hashes.of(text.as_py().split())


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, by running minima from both ends of fixed blocks."""
    count = len(values)
    padded = np.full(-(-count // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:count] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: count - width + 1], ahead[width - 1 : count])


def pieces(text: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Offset and bytes of parts that together hold every window of ``length`` bytes once."""
    for offset in range(0, len(text) - length + 1, PIECE):
        yield offset, text[offset : offset + PIECE + length - 1]


def anchors(text: np.ndarray, length: int, head: int, tables: tuple) -> Iterator[tuple[np.ndarray, ...]]:
    """Per anchor: fingerprint of its head and of its surroundings, first window start and number of windows."""
    for offset, data in pieces(text, length):
        prints = Fingerprints(data, tables)
        begin = np.arange(len(data) - head + 1)
        order = (prints.of(begin, begin + head) >> PLACE_BITS << PLACE_BITS) | begin.astype(np.uint64)
        chosen = (sliding_minimum(order, length - head + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.append(first[1:], len(chosen)) - 1
        at = chosen[first]
        yield (prints.of(at, at + head), prints.of(first, last + length, at - first),
               first + offset, last - first + 1)


def _anchor_rows(length: int, head: int, words: bool) -> Callable:
    """Anchors of every text; those of one text with the same surroundings share a row.

    ``start`` is the first place of a row, ``more`` holds the others (null: none) and ``places`` counts them all, so a
    text that goes on repeating itself has few rows.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, hashes = powers(PIECE + length), WordHashes() if words else None
        for batch in slices(batches, "text", 2 << 20):
            keys, found, owners = batch.column("text_key").to_numpy(), [], []
            for number, text in enumerate(batch.column("text")):
                if text.is_valid and len(text.as_buffer()) >= length:
                    for part in anchors(symbols(text, hashes), length, head, tables):
                        found.append(part)
                        owners.append(np.full(len(part[0]), number))
            if found:
                heads, around, start, windows = map(np.concatenate, zip(*found))
                owner = np.concatenate(owners)
                order = np.lexsort((start, around, owner))
                heads, around, start, windows, owner = (x[order] for x in (heads, around, start, windows, owner))
                new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (around[1:] != around[:-1])])
                first = np.flatnonzero(new)
                places = np.diff(np.append(first, len(start)))
                others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(places - 1)), pa.int32()),
                                                  pa.array(start[~new].astype(np.int32)), mask=pa.array(places == 1))
                yield pa.record_batch({"text_key": keys[owner[first]], "head": heads[first].view(np.int64),
                                       "around": around[first].view(np.int64), "start": start[first].astype(np.int32),
                                       "windows": windows[first].astype(np.int32), "places": places.astype(np.int32),
                                       "more": others})
    return run


def _suffixes(length: int, buckets: int, words: bool) -> Callable:
    """Packed suffix entries of the windows asked for, one row per key range that a batch of texts has."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, hashes = powers(PIECE + length), WordHashes() if words else None
        for batch in slices(batches, "text", 8 << 20):
            keys, entries = batch.column("text_key").to_numpy(), []
            for number, (text, edges) in enumerate(zip(batch.column("text"), batch.column("edges").to_pylist())):
                data = symbols(text, hashes)
                asked = np.zeros(len(data) - length + 1, np.int8)
                for edge in edges:
                    asked[edge["start"] : edge["start"] + edge["windows"]] = 2 if edge["known"] else 1
                for offset, part in pieces(data, length):
                    here = asked[offset : offset + len(part) - length + 1]
                    start = np.flatnonzero(here)
                    if len(start):
                        own = np.empty(len(start), ENTRY)
                        own["print"] = Fingerprints(part, tables).of(start, start + length)
                        own["text"], own["start"] = number, np.where(here[start] == 2, -1, start + offset)
                        entries.append(own)
            if entries:
                entries = np.concatenate(entries)
                bucket = (entries["print"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                order = np.argsort(bucket, kind="stable")
                entries, bucket = entries[order], bucket[order]
                cuts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
                rows, owners = [], []
                for part in np.split(entries, cuts[1:]):
                    used, part["text"] = np.unique(part["text"], return_inverse=True)
                    rows.append(part.tobytes())
                    owners.append(keys[used].tobytes())
                yield pa.record_batch({"bucket": bucket[cuts].astype(np.int32), "entries": pa.array(rows, pa.binary()),
                                       "texts": pa.array(owners, pa.binary())})
    return run


class SuffixLevels:
    """Sorted arrays of suffixes, one per distinct fingerprint, in levels of geometrically growing size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Index a batch; return the suffixes, new or old, of which this batch is the first to show that they repeat.

        ``batch`` has the fields ``print``, ``text`` (long) and ``start``; a
        start of -1 marks a suffix that is known to repeat and isn't returned.
        """
        batch = batch[np.lexsort((batch["start"], batch["print"]))]
        new = np.concatenate([[True], batch["print"][1:] != batch["print"][:-1]])
        first = np.flatnonzero(new)
        sizes = np.diff(np.append(first, len(batch)))
        repeats, known, found = sizes > 1, np.zeros(len(first), bool), []
        for level in self.levels:
            at = np.minimum(np.searchsorted(level["print"], batch["print"][first]), len(level) - 1)
            match = level["print"][at] == batch["print"][first]
            old = at[match]
            found.append(level[old])
            level["start"][old] = -1
            known |= match
        repeats |= known
        found.append(batch[np.repeat(repeats, sizes)])
        fresh = batch[first[~known]]
        fresh["start"][repeats[~known]] = -1
        self._push(fresh)
        found = np.concatenate(found)
        return found[found["start"] >= 0]

    def _push(self, level: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) < 2 * len(level):
            level = np.concatenate([self.levels.pop(), level])
            level = level[np.argsort(level["print"], kind="stable")]
        if len(level):
            self.levels.append(level)


#: A window that repeats: its text and its start.
PLACE = np.dtype([("text", "<i8"), ("start", "<i4")])


def _repeated(groups: int) -> Callable:
    """Rows come sorted by key range, and the levels of one range are in memory at a time.

    What a task finds leaves it packed, one row for each group of texts.
    """
    wide = np.dtype([("print", "<u8"), *PLACE.descr])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, levels, places = None, SuffixLevels(), [np.empty(0, PLACE)]
        for batch in batches:
            for bucket, entries, texts in zip(*(batch.column(x).to_pylist() for x in ("bucket", "entries", "texts"))):
                if bucket != current:
                    current, levels = bucket, SuffixLevels()
                packed = np.frombuffer(entries, ENTRY)
                own = np.empty(len(packed), wide)
                own["print"], own["start"] = packed["print"], packed["start"]
                own["text"] = np.frombuffer(texts, np.int64)[packed["text"]]
                found = levels.add(own)
                part = np.empty(len(found), PLACE)
                part["text"], part["start"] = found["text"], found["start"]
                places.append(part)
        found = np.concatenate(places)
        group = found["text"] % groups
        order = np.argsort(group, kind="stable")
        found, group = found[order], group[order]
        cuts = np.flatnonzero(np.concatenate([group[:1] >= 0, group[1:] != group[:-1]]))
        rows = [x.tobytes() for x in np.split(found, cuts[1:])] if len(cuts) else []
        yield pa.record_batch({"part": pa.array(group[cuts].astype(np.int32)), "places": pa.array(rows, pa.binary())})
    return run


def _by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by group of texts; returns the repeating starts of each text."""
    def gathered(rows: list[bytes]) -> pa.RecordBatch:
        found = np.sort(np.frombuffer(b"".join(rows), PLACE), order="text")
        cuts = np.flatnonzero(np.concatenate([np.ones(min(1, len(found)), bool), found["text"][1:] != found["text"][:-1]]))
        starts = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(found)), pa.int32()),
                                          pa.array(np.ascontiguousarray(found["start"])))
        return pa.record_batch({"text_key": np.ascontiguousarray(found["text"][cuts]), "singles": starts})

    current, rows = None, []
    for batch in batches:
        for part, places in zip(batch.column("part").to_pylist(), batch.column("places").to_pylist()):
            if part != current:
                yield gathered(rows)
                current, rows = part, []
            rows.append(places)
    yield gathered(rows)


def _cut(length: int, words: bool) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = {"n_removed": [], "spans": [], "kept_sha256": [], "kept_text": []}
            for text, runs, singles in zip(batch.column("text"), parts(batch.column("runs")),
                                           parts(batch.column("singles"))):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                begin = word_starts(data) if words else None
                change = np.zeros((len(begin) if words else len(data)) + 1, np.int32)
                # Neither anchors nor single windows share a start, so each place is named once.
                for start, windows in ((runs.field(0).to_numpy(), runs.field(1).to_numpy()), (singles.to_numpy(), 1)):
                    change[start] += 1
                    change[start + windows + length - 1] -= 1
                covered = np.cumsum(change[:-1]) > 0
                if words:  # a word goes with the blanks behind it
                    covered = np.repeat(np.append(False, covered), np.diff(begin, prepend=0, append=len(data)))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
                kept = data[~covered].tobytes()
                out["n_removed"].append(int(covered.sum()))
                out["spans"].append(edges.reshape(-1, 2).tolist())
                out["kept_sha256"].append(hashlib.sha256(kept).hexdigest())
                out["kept_text"].append(kept.decode("utf-8", "ignore"))
            yield pa.record_batch({
                "text_key": batch.column("text_key"), "n_removed": pa.array(out["n_removed"], pa.int64()),
                "spans": pa.array(out["spans"], pa.list_(pa.list_(pa.int64()))),
                "kept_sha256": pa.array(out["kept_sha256"], pa.string()), "kept_text": pa.array(out["kept_text"], pa.string())})
    return run


def repeated_passages(docs: DataFrame, length: int = 400, head: int = 200, words: bool = False) -> DataFrame:
    """Repeated passages of every distinct text that has some.

    Returns ``text_key`` (see :func:`text_key`), ``n_removed`` bytes,
    ``spans`` (start and end byte of each maximal run), ``kept_sha256`` of the
    remaining bytes and ``kept_text`` (a character cut in two is left out).
    A string repeats if it also starts anywhere else, be it in the same text or
    overlapping itself; repeated rows repeat each other. Matches never cross
    texts. Null texts and those below ``length`` bytes have no passages.
    With ``words``, ``length`` and ``head`` count words between blanks: passages
    are runs of ``length`` equal words, whatever blanks separate them.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark)
    docs = texts_of(docs).select(text_key(), "text")
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    found = scratch.save(docs.mapInArrow(_anchor_rows(length, head, words),
                                         "text_key long, head long, around long, start int, windows int, places int, "
                                         "more array<int>"))
    heads = scratch.save(found.groupBy("head").agg(F.sum("places").alias("places")).where("places > 1").select("head"))
    found_again = scratch.save(found.join(heads, "head"))
    scratch.drop(found, heads)
    # One row for each distinct surroundings; ``known``: they occur again, so all their windows repeat.
    kinds = scratch.save(found_again.groupBy("head", "around").agg(
        F.min(F.struct("text_key", "start", "windows")).alias("first"), (F.sum("places") > 1).alias("known")))
    several = scratch.save(kinds.groupBy("head").count().where("count > 1").select("head"))
    edges = (kinds.join(several, "head").select("first.*", "known").groupBy("text_key")
             .agg(F.collect_list(F.struct("start", "windows", "known")).alias("edges")))
    runs = (found_again.join(kinds.where("known").select("head", "around"), ["head", "around"])
            .select("text_key", "windows", F.concat(F.array("start"), F.coalesce("more", F.array().cast("array<int>")))
                    .alias("starts")).distinct()
            .select("text_key", F.transform("starts", lambda s: F.struct(s.alias("start"), "windows")).alias("runs"))
            .groupBy("text_key").agg(F.flatten(F.collect_list("runs")).alias("runs")))

    wanted = scratch.save(found_again.select("text_key").distinct())
    texts = scratch.save(docs.groupBy("text_key").agg(F.first("text").alias("text")).join(wanted, "text_key"))
    suffixes = (texts.join(edges, "text_key").select("text_key", "text", "edges")
                .mapInArrow(_suffixes(length, buckets, words), "bucket int, entries binary, texts binary"))
    singles = (suffixes.repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(_repeated(buckets // 2), "part int, places binary")
               .repartition("part").sortWithinPartitions("part").mapInArrow(_by_text, "text_key long, singles array<int>"))
    result = scratch.save(
        texts.join(runs, "text_key", "left").join(singles, "text_key", "left")
        .where("runs is not null or singles is not null").select("text_key", "text", "runs", "singles")
        .mapInArrow(_cut(length, words), "text_key long, n_removed long, spans array<array<long>>, kept_sha256 string, "
                                  "kept_text string"))
    scratch.drop(found_again, kinds, several, wanted, texts)
    return result


def text_key() -> F.Column:
    """What names a text in these tables: a hash of its bytes."""
    return F.xxhash64("text").alias("text_key")


def cut_digests(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per document, the size of its text and of what :func:`repeated_passages` removes, and a digest of the rest."""
    cuts = repeated_passages(docs, length).select("text_key", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                                                  "kept_sha256")
    text = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    whole = docs.select("doc_id", text_key(), F.octet_length(text).cast("long").alias("n_bytes"),
                        F.sha2(text, 256).alias("whole_sha256"))
    return whole.join(cuts, "text_key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"))


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte passages that occur more than once."""
    return cut_digests(spark.read.parquet(f"{base_dir}/documents.parquet"))
