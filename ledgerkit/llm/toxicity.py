"""Toxic passages by a linear-chain conditional random field.

Each word is tagged toxic or not. Training tags come from document labels: in a
toxic document, words tell on it whose form or beginning occurs almost only in
toxic documents. The field learns weights for word forms, for beginnings (which
also cover compounds and inflections it has not seen) and for transitions.
Forward-backward marginals then give each word's probability, the places of
toxic passages, and a score for the document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.learning import Adam, Sample, fit_logistic, held_out, labelled_sample, sigmoid
from ledgerkit.llm.text import alnum_words, slices, texts_of

#: Lengths in bytes of the word beginnings that are features.
BEGINNINGS = (4, 5, 6, 7)
#: A feature is telling if it occurs in this many toxic documents, and in this share of them, and is so many times
#: likelier there.
LEAST_DOCUMENTS, LEAST_SHARE, LEAST_RATIO = 4, 0.02, 12
#: Words tagged at once in one chain, and the words on either side that settle its first and last messages.
CHAIN, SETTLE = 512, 64
#: The field is learnt from about so many words, in runs of so many; every sampled document gives some.
LEARNT_WORDS, RUN = 800_000, 128
#: A document counts as toxic from this score on, and a word from this marginal on.
THRESHOLD, TAGGED = 0.3, 0.5


def features(word: bytes) -> list[bytes]:
    """The word itself (marked by a leading blank) and its beginnings."""
    return [b" " + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def messages(lift: np.ndarray, begins: np.ndarray, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Odds that each word is toxic by what stands up to it, itself included, and by what follows.

    ``lift``: odds that the word's own features give; ``begins``: whether it is
    the first of its text. Chains of equal length run side by side. Messages
    are odds, so each step is one fraction; what lies further back than
    ``SETTLE`` words no longer shows in them.
    """
    count = len(lift)
    rows = -(-count // CHAIN)
    index = np.arange(-SETTLE, CHAIN + SETTLE)[:, None] + np.arange(rows) * CHAIN
    inside = (index >= 0) & (index < count)
    index = np.clip(index, 0, count - 1)
    odds, new = np.where(inside, lift[index], 1.0), begins[index] | ~inside
    t = np.exp(model["move"])  # t[i, j]: weight of tag j after tag i
    start = float(np.exp(model["start"][0]))
    ahead, behind = np.empty_like(odds), np.empty_like(odds)
    message = np.full(rows, start)
    for k in range(len(odds)):
        message = np.where(new[k], start, (t[0, 1] + t[1, 1] * message) / (t[0, 0] + t[1, 0] * message)) * odds[k]
        ahead[k] = message
    message = np.ones(rows)
    for k in range(len(odds) - 1, -1, -1):
        behind[k] = message
        message = message * odds[k]
        message = np.where(new[k], 1.0, (t[1, 0] + t[1, 1] * message) / (t[0, 0] + t[0, 1] * message))
    return tuple(x[SETTLE : SETTLE + CHAIN].T.ravel()[:count] for x in (ahead, behind))


def marginals(lift: np.ndarray, begins: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Probability that each word is toxic."""
    ahead, behind = messages(lift, begins, model)
    return ahead * behind / (1 + ahead * behind)


def pair_marginals(lift: np.ndarray, ahead: np.ndarray, behind: np.ndarray, follows: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Probability of each pair of tags, ``[tag before, tag, word]``, for the words numbered ``follows``."""
    first = np.stack([np.ones(len(follows)), ahead[follows - 1]])
    second = np.stack([np.ones(len(follows)), lift[follows] * behind[follows]])
    pairs = first[:, None] * np.exp(move)[:, :, None] * second[None]
    return pairs / pairs.sum(axis=(0, 1))


def runs(documents: list[list[bytes]], most: int) -> list[list[list[bytes]]]:
    """Runs of consecutive words from every document, about ``most`` words together.

    Documents up to a common length give all their words; longer ones give
    evenly spaced runs of that length together, one run at least.
    """
    sizes = np.sort([len(d) for d in documents])
    shares = (most - np.cumsum(sizes) + sizes) / np.arange(len(sizes), 0, -1)
    short = np.flatnonzero(sizes > shares)
    length = max(RUN, int(shares[short[0]])) if len(short) else int(sizes.max(initial=0))
    return [[d] if len(d) <= length else [d[i : i + RUN] for i in np.linspace(0, len(d) - RUN, length // RUN).astype(int)]
            for d in documents]


def telling_features(documents: list[list[bytes]], labels: np.ndarray) -> dict[bytes, int]:
    """Numbered features that occur almost only in toxic documents."""
    counts, seen = (Counter(), Counter()), (set(), set())
    for words, label in zip(documents, labels):
        known, text = seen[int(label)], hash(tuple(words))
        if text not in known:  # copies are no further evidence
            known.add(text)
            counts[int(label)].update({f for w in set(words) for f in features(w)})
    clean, toxic = (max(1, len(x)) for x in seen)
    found = sorted(f for f, n in counts[1].items()
                   if n >= max(LEAST_DOCUMENTS, LEAST_SHARE * toxic) and n / toxic >= LEAST_RATIO * (counts[0][f] + 0.5) / clean)
    return {f: i for i, f in enumerate(found)}


def fit(sample: Sample, steps: int = 80, most: int = LEARNT_WORDS) -> dict:
    """Learn the field from tagged words, then how word marginals make a document's score."""
    documents = [alnum_words(t) for t in sample.texts]
    names = telling_features(documents, sample.labels)
    model = {"weights": np.zeros(len(names)), "bias": np.full(1, -4.0), "move": np.zeros((2, 2)), "start": np.zeros(1)}
    result = {"names": names, "model": model, "judge": np.array([0.0, 0.0, 0.0])}
    if not len(sample.labels):
        return result
    # The toxic documents and as many clean ones carry the tagged words.
    order = np.argsort(-sample.labels, kind="stable")[: 2 * int(max(1, sample.labels.sum()))]
    hits, owners, tags, begins, at = [], [], [], [], 0
    for toxic, own_runs in zip(sample.labels[order] == 1, runs([documents[d] for d in order], most)):
        for k, word in chain.from_iterable(map(enumerate, own_runs)):
            own = [names[f] for f in features(word) if f in names]
            hits += own
            owners += [at] * len(own)
            tags.append(bool(own) and toxic)
            begins.append(k == 0)
            at += 1
    if at:
        hits, owners = np.array(hits, np.int64), np.array(owners, np.int64)
        tags, begins = np.array(tags, int), np.array(begins)
        follows = np.flatnonzero(~begins)
        seen = np.bincount(2 * tags[follows - 1] + tags[follows], minlength=4).reshape(2, 2)
        optimizer = Adam(model, 0.15)
        for _ in range(steps):
            lift = np.exp(np.clip(model["bias"] + np.bincount(owners, model["weights"][hits], minlength=at), -30, 30))
            ahead, behind = messages(lift, begins, model)
            off = (ahead * behind / (1 + ahead * behind) - tags) / at
            pairs = (pair_marginals(lift, ahead, behind, follows, model["move"]).sum(axis=2) - seen) / at
            optimizer.update({"weights": np.bincount(hits, off[owners], minlength=len(names)) + 1e-7 * model["weights"],
                              "bias": np.array([off.sum()]), "move": pairs + 1e-4 * model["move"],
                              "start": np.array([off[begins].sum()]) + 1e-4 * model["start"]})
    totals = document_totals(result, documents)[0]
    result["judge"] = fit_logistic(totals, sample.labels, sample.weights)
    return result


class Lifts(dict):
    """Odds given by each word's own features, computed once per word; emptied when it has grown to ``limit``."""

    def __init__(self, fitted: dict, limit: int = 200_000):
        super().__init__()
        self.names, self.weights, self.limit = fitted["names"], fitted["model"]["weights"], limit
        self.bias = float(fitted["model"]["bias"][0])

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.limit:
            self.clear()
        score = self.bias + sum(self.weights[self.names[f]] for f in features(word) if f in self.names)
        value = self[word] = float(np.exp(np.clip(score, -30, 30)))
        return value


def document_totals(fitted: dict, documents: list[list[bytes]], lifts: Lifts | None = None
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document, the inputs of its score; the words' marginals, and where each document's begin."""
    lifts = Lifts(fitted) if lifts is None else lifts
    sizes = np.array([len(d) for d in documents])
    first = np.cumsum(sizes) - sizes
    total = np.zeros(len(documents))
    p = np.empty(0)
    if sizes.sum():
        lift = np.fromiter(map(lifts.__getitem__, chain.from_iterable(documents)), float, sizes.sum())
        begins = np.zeros(len(lift), bool)
        begins[first[sizes > 0]] = True
        p = marginals(lift, begins, fitted["model"])
        total = np.diff(np.concatenate([[0.0], np.cumsum(p)])[np.append(first, len(p))])
    return np.column_stack([np.log(total.clip(0) + 1e-3), np.log(sizes + 10.0)]), p, first


def _score(broadcast) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = broadcast.value
        lifts = Lifts(fitted)
        for batch in slices(batches, "text", 4 << 20):
            documents = [alnum_words(x.as_py()) for x in batch.column("text")]
            totals, p, first = document_totals(fitted, documents, lifts)
            scores = sigmoid(totals @ fitted["judge"][:-1] + fitted["judge"][-1])
            tagged = np.flatnonzero(p >= TAGGED)
            ends = np.searchsorted(tagged, np.append(first, len(p)))
            places = tagged - np.repeat(first, np.diff(ends))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores),
                                   pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int64()))],
                                  ["doc_id", "score", "toxic_words"])
    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, parts: int = 4, part: int = 2) -> DataFrame:
    """Score every document's whole text for toxicity.

    ``labels`` has ``doc_id`` and ``toxic`` (1: toxic). Documents in share
    ``part`` of ``parts`` are never learnt from; of the others, at most
    ``SAMPLE_PER_CLASS`` of each class are, and of their words about ``LEARNT_WORDS``,
    some from every one of them. Returns ``doc_id``,
    ``held_out``, ``score`` (0 to 1), ``predicted`` and ``toxic_words``, the
    positions of words tagged toxic (letters and digits make words, counted from 0).
    A null text or one without words gets the score of an empty document.
    Without labels the scores say nothing.
    """
    unseen = held_out(parts, part)
    fitted = docs.sparkSession.sparkContext.broadcast(fit(labelled_sample(docs, labels, "toxic", unseen)))
    scored = texts_of(docs).mapInArrow(
        _score(fitted), "doc_id long, score double, toxic_words array<long>")
    return scored.select("doc_id", unseen.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "toxic_words")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    return toxicity_scores(spark.read.parquet(f"{base_dir}/documents.parquet"),
                           spark.read.parquet(f"{base_dir}/labels.parquet"))
