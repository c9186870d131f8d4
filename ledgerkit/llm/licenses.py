"""Licence notices in documents, found with a positional index of rare words.

Each template is the wording of a notice with a key phrase that must be there.
The index holds the words of each key phrase that the fewest documents use, with
their positions. Where all of them stand in a document at the same distances as in
the template, it is laid over the text; if the whole key phrase stands there, the notice
counts, and its score is the share of the template that matches, rare words weighing more.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.text import alnum_words, slices, texts_of


class Template(NamedTuple):
    label: str
    before: str
    key: str
    after: str = ""


#: The short names of licences; every place where one stands is reported.
NAMES = (
    Template("gpl", "", "gnu general public license"),
    Template("apache", "", "apache license"),
    Template("cc-by", "", "cc by"),
    Template("mit", "", "mit license"),
)
#: Rare words of a key phrase whose places must agree.
RARE_WORDS = 3
#: Further names, versions and variants, and opening words of licence texts that do not name themselves.
NOTICES = (
    Template("gpl-2", "", "gnu general public license version 2"),
    Template("gpl-3", "", "gnu general public license version 3"),
    Template("apache-2", "", "apache license version 2"),
    Template("cc-by-nc", "", "cc by nc"),
    Template("cc-by-nd", "", "cc by nd"),
    Template("cc-by-sa", "", "cc by sa"),
    Template("lgpl", "", "gnu lesser general public license"),
    Template("agpl", "", "gnu affero general public license"),
    Template("mpl", "", "mozilla public license"),
    Template("bsd", "", "bsd license"),
    Template("isc", "", "isc license"),
    Template("apache", "", "licensed under the apache license", "version 2 0"),
    Template("mit", "", "permission is hereby granted free of charge", "to any person obtaining a copy of this software"),
    Template("bsd", "", "redistribution and use in source and binary forms", "with or without modification are permitted"),
    Template("gpl", "this program is free software", "you can redistribute it and or modify it under the terms of the gnu"),
    Template("cc-by", "this work is licensed under a", "creative commons attribution"),
)


class Notice(NamedTuple):
    label: str
    words: list[bytes]
    key: int
    key_words: list[bytes]
    is_name: bool
    #: The key phrase's rarest words and their places in the template, the rarest first.
    rare: list[tuple[bytes, int]]


def _documents_with(vocabulary) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text"):
                counts.update(vocabulary.value.intersection(alnum_words(text.as_py())))
        yield pa.record_batch({"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})
    return run


def document_counts(texts: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many texts use each word of the templates' ``vocabulary``."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)
    counts = texts.select("text").mapInArrow(_documents_with(known), "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


def index_templates(counts: dict[bytes, int], n_docs: int) -> tuple[list[Notice], dict[bytes, float]]:
    """The notices with the rarest words of their key phrases, and the weight of every word (its inverse document frequency)."""
    notices, weights = [], {}
    for t in (*NAMES, *NOTICES):
        before, key, after = (alnum_words(x.encode()) for x in (t.before, t.key, t.after))
        words = before + key + after
        weights |= {w: math.log((n_docs + 2) / (counts.get(w, 0) + 1)) for w in words}
        rare = sorted(range(len(key)), key=lambda i: (-weights[key[i]], i))[:RARE_WORDS]
        notices.append(Notice(t.label, words, len(before), key, t in NAMES, [(key[i], len(before) + i) for i in rare]))
    return notices, weights


def starts_of(notice: Notice, places: dict[bytes, set[int]]) -> set[int]:
    """Where the template may begin: its rare words' places, each less its own position, intersected."""
    (word, at), *others = notice.rare
    starts = {i - at for i in places.get(word, ())}
    for word, at in others:
        if starts:
            starts = {start for start in starts if start + at in places.get(word, ())}
    return starts


def notices_in(words: list[bytes], notices: list[Notice], weights: dict[bytes, float]) -> tuple[list[tuple[int, str]], set[str], float]:
    """Starts and labels of licence names, labels of all notices, and the best notice's score."""
    places = defaultdict(set)
    for i, w in enumerate(words):
        if w in weights:
            places[w].add(i)
    names, labels, best = [], set(), 0.0
    for notice in notices:
        for start in starts_of(notice, places):
            key = start + notice.key
            if words[key : key + len(notice.key_words)] == notice.key_words:
                labels.add(notice.label)
                if notice.is_name:
                    names.append((key, notice.label))
                total = sum(weights[w] for w in notice.words) or 1.0
                same = sum(weights[w] for k, w in enumerate(notice.words) if start + k in places[w])
                best = max(best, min(1.0, same / total))
    return sorted(names), labels, best


def _scan(index) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text"):
                words = alnum_words(text.as_py())
                names, labels, score = notices_in(words, *index.value)
                rows.append((len(words), [x[0] for x in names], sorted({x[1] for x in names}), sorted(labels), float(score)))
            types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(x, t) for x, t in zip(zip(*rows), types))],
                                  ["doc_id", "n_words", "places", "names", "labels", "score"])
    return run


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence names and notices in every whole text.

    Returns ``doc_id``, ``n_words``, ``places`` (first word of every licence
    name, from 0), ``names`` (their labels), ``labels`` (those of all notices) and
    ``score``, the matching share of the best notice's wording (0 without any).
    A null or empty text has no words.
    """
    texts = texts_of(docs)
    vocabulary = {w for t in (*NAMES, *NOTICES) for w in alnum_words(f"{t.before} {t.key} {t.after}".encode())}
    index = index_templates(document_counts(texts, vocabulary), docs.select("doc_id").count())
    return texts.mapInArrow(_scan(docs.sparkSession.sparkContext.broadcast(index)),
                            "doc_id long, n_words long, places array<long>, names array<string>, labels array<string>, "
                            "score double")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence names and notices of every document."""
    found = license_notices(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), F.concat_ws(",", "names").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"), "score")
