"""Benchmark passages inside documents, by a prefix-filtered join on rare words.

A benchmark item occurs where one of its windows, ``width`` consecutive words,
stands in a document. Words are ordered by how often the documents use them; a
window contained in a document must bring its rarest word along, so that word
is all the prefix the join needs. A match gives the only place where the window
can start; windows that would begin before or end after the text are out, and
the rest are compared word by word.

Item windows are sent to the tasks in parts of bounded size, one pass over the
documents for each part, so a benchmark of any size is searched completely.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.scratch import Scratch
from ledgerkit.llm.text import alnum_words, slices, texts_of

#: Bytes of item texts that one pass over the documents searches for.
PART_BYTES = 16 << 20


def windows(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    """All runs of ``width`` words; the whole sequence if it is shorter, and none without words."""
    width = min(width, len(words))
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)] if words else []


def _word_counts(vocabulary) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = vocabulary.value, Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                counts.update(w for w in alnum_words(text.as_py()) if w in known)
        yield pa.record_batch({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
    return run


def count_words(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How often all texts together use each word of ``vocabulary``, which must fit a task."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    counts = (texts.select("text").mapInArrow(_word_counts(known), "word binary, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r.word): r.n for r in counts}


def rare_word_index(items: dict[str, list[tuple[bytes, ...]]], counts: dict[bytes, int]) -> tuple[dict, dict]:
    """Rarest word -> its (place in the window, window length) pairs, and window -> items."""
    places, owners = defaultdict(set), defaultdict(set)
    for item, own in items.items():
        for window in own:
            if window not in owners:
                at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
                places[window[at]].add((at, len(window)))
            owners[window].add(item)
    return dict(places), dict(owners)


def search(words: list[bytes], places: dict, owners: dict) -> tuple[list[list[int]], set[str]]:
    """Places of occurring windows, as ``[first word, past-the-last word]``, and the items they belong to."""
    found, items = [], set()
    for i in [i for i, w in enumerate(words) if w in places]:
        for at, length in places[words[i]]:
            start = i - at
            if start >= 0 and start + length <= len(words):
                own = owners.get(tuple(words[start : start + length]))
                if own:
                    found.append([start, start + length])
                    items |= own
    return found, items


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Maximal runs covered by ``[start, stop)`` spans."""
    out: list[list[int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def _search_part(index) -> Callable:
    """Add what one part of the benchmark finds to each document's spans and items."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n_words, spans, items = [], [], []
            for text, spans_before, items_before in zip(batch.column("text"), batch.column("spans").to_pylist(),
                                                        batch.column("items").to_pylist()):
                words = alnum_words(text.as_py())
                found, own = search(words, *index.value)
                n_words.append(len(words))
                spans.append(merged(spans_before + found))
                items.append(sorted(own.union(items_before)))
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(n_words, pa.int64()), "spans": pa.array(spans, pa.list_(pa.list_(pa.int32()))),
                        "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch(columns)
    return run


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The items in parts of about ``PART_BYTES``; a single part for all but very large benchmarks."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             F.col("text").cast("binary").alias("text")).where("item_id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // PART_BYTES))
    return [items.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == k) for k in range(count)]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, carry: bool = False) -> DataFrame:
    """Where documents contain windows of benchmark items.

    Returns one row per document: ``doc_id``, ``n_words``, ``spans`` (first
    and past-the-last word of each maximal run inside occurring windows) and
    ``items`` (ids as sorted strings); with ``carry`` also the input row as ``document``. An item shorter than ``width`` words is
    one window. Null or empty texts have no words and match nothing; rows of
    the benchmark without an id are left out, and those that share an id are
    one item.
    """
    context, scratch = docs.sparkSession.sparkContext, Scratch(docs.sparkSession)
    result = texts_of(docs, carry).select("*", F.lit(0).cast("long").alias("n_words"),
                                          F.array().cast("array<array<int>>").alias("spans"),
                                          F.array().cast("array<string>").alias("items"))
    texts = result.select("text")
    for number, part in enumerate(_parts(benchmark)):
        items: dict[str, list] = defaultdict(list)
        for row in part.toLocalIterator():
            items[row.item_id] += windows(alnum_words(bytes(row.text or b"")), width)
        index = rare_word_index(items, count_words(texts, {w for own in items.values() for x in own for w in x}))
        result = (scratch.save(result) if number else result).mapInArrow(
            _search_part(context.broadcast(index)), result.schema)
    return result.drop("text")


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document, its words, those inside benchmark windows, and the items found."""
    ids = F.concat_ws(",", "items").cast("binary")
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x[1] - x[0])
    return benchmark_passages(docs, benchmark).select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.size("items") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain ten consecutive words of a benchmark item."""
    return contamination_digests(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                 spark.read.parquet(f"{base_dir}/benchmark.parquet"))
