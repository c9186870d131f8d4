"""Sampled SentencePiece segmentations without replacement, and decoding.

Every way to cut a text into pieces of a given SentencePiece vocabulary is a
path through a lattice. A piece's weight falls with its rank in the vocabulary,
as word frequencies do, and a path's probability is the product of its weights.

Sampling ``k`` distinct paths uses Gumbel top-k (Kool, van Hoof and Welker,
2019): give every path its log-probability plus Gumbel noise and keep the k
best. An A-star search finds them without listing the paths: the noise of the
best path below a lattice prefix is known from the prefix's total probability,
so the search always extends the most promising prefix and splits off the
others with noise that is conditioned to lie below.

Pieces never cross the start of a run of blanks, so a text's lattice is a row of
small lattices, one per word, which are built once per distinct word; all words
of a batch of texts are walked side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.repeated_passages import Fingerprints, powers
from ledgerkit.llm.text import mix, slices, texts_of

#: A run of blanks with the word after it, blanks at the end, or line ends.
UNITS = re.compile(rb" *[^ \n]+| +|\n+")
#: Prefixes less likely than this (in nats) have a chance below 1e-13 of being among the best, and aren't split off.
NEGLIGIBLE = 30.0
#: A worker whose lattices have more edges than this forgets the words that a batch adds when it is done.
EDGES = 3_000_000
#: Bytes of new words whose lattices are built together.
GROUP_BYTES = 1 << 17
#: Weight of writing a character as bytes because it has no piece of its own.
AS_BYTES = 1e-6


def size_bit(size: int) -> np.uint64:
    """The bit that stands for a piece's length; pieces of 63 bytes or more share one."""
    return np.uint64(1 << min(size, 63))


class Vocabulary:
    """Pieces of a SentencePiece model: weights, meaning, and a hash table to find them in texts."""

    def __init__(self, model_file: str):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.meaning, self.single, found = [], np.zeros(256, np.int32), []
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.single[int(name[3:5], 16)] = i
                self.meaning.append(bytes([int(name[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.meaning.append(b"")
            else:
                self.meaning.append(name.replace("▁", " ").encode())
                found.append(i)
        self.weights = np.zeros(len(self.meaning))
        self.weights[found] = 1 / (np.arange(len(found)) + 3.0)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.filter = np.zeros(1 << 20, bool)
        self.openings = np.ones(1 << 16, np.uint64) * np.uint64(2)  # bit n: pieces of n bytes start with these two bytes
        tables = powers(max(map(len, self.meaning)) + 1)
        for size in sorted({len(self.meaning[i]) for i in found}):
            own = np.array([i for i in found if len(self.meaning[i]) == size], np.int32)
            prints = np.concatenate([Fingerprints(np.frombuffer(self.meaning[i], np.uint8), tables)
                                     .of(np.array([0]), np.array([size])) for i in own])
            order = np.argsort(prints)
            self.by_length[size] = prints[order], own[order]
            self.filter[prints >> np.uint64(44)] = True
            if size > 1:
                self.openings[[self.meaning[i][0] << 8 | self.meaning[i][1] for i in own]] |= size_bit(size)


    @cached_property
    def lattices(self) -> Lattices:
        """Lattices of the words that this process has met; the tasks of a worker share them one after another."""
        return Lattices(self)


def decode(pieces: pa.ListArray, meaning: pa.Array) -> list[bytes | None]:
    """The text that each list of pieces stands for, without the blank that encoding put in front; null for a null."""
    written = meaning.take(pieces.flatten())
    places = np.frombuffer(written.buffers()[1], np.int32)[written.offset : written.offset + len(written) + 1]
    data = memoryview(written.buffers()[2] or b"")
    stops = np.cumsum([0, *pc.fill_null(pc.list_value_length(pieces), 0).to_pylist()])
    ends = places[stops].tolist()
    return [bytes(data[a + 1 : b]) if known else None for a, b, known in zip(ends, ends[1:], pieces.is_valid().to_pylist())]


class Lattices(dict):
    """First state of every word seen; the lattices form one table of states (byte places in words) and weighted edges.

    The edges of state s lie at ``first[s]`` to ``first[s + 1]``, the likeliest
    first; ``reach`` is their running probability. State 0 is the end.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.new: list[bytes] = []
        self.recent: list[bytes] = []
        self.states = self.kept = 1
        self.first = np.array([0, 0])
        self.reach, self.log = np.empty(0, np.float32), np.empty(0)
        self.target, self.piece = np.empty(0, np.int32), np.empty(0, np.int32)

    def __missing__(self, word: bytes) -> int:
        state = self[word] = self.states
        self.states += len(word)
        self.new.append(word)
        return state

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Place, length, piece and weight of all pieces that fit somewhere in the new words."""
        known, prints = self.vocabulary, Fingerprints(data, powers(len(data)))
        lead = (data & 0xC0) != 0x80
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        alone = ~lead  # continuation bytes need no piece, unless their character has none
        found, likely = [], known.openings[data.astype(np.uint16) << 8 | np.append(data[1:], 0)]
        for size, (values, ids) in sorted(known.by_length.items(), reverse=True):  # long pieces are the likeliest
            at = np.flatnonzero((likely & size_bit(size)) != 0)
            at = at[at + size <= ends[at]]
            own = prints.of(at, at + size)
            maybe = np.flatnonzero(known.filter[own >> np.uint64(44)])
            at, own = at[maybe], own[maybe]
            place = np.minimum(np.searchsorted(values, own), len(values) - 1)
            hit = values[place] == own
            at, piece = at[hit], ids[place[hit]]
            alone[at[width[at] == size]] = True
            found.append((at, np.full(len(at), size), piece, known.weights[piece]))
        missing = np.flatnonzero(~alone)
        for k in range(4):
            at = missing[width[missing] > k] + k
            at = at[at < len(data)]
            found.append((at, np.ones(len(at), int), known.single[data[at]], np.full(len(at), AS_BYTES if k == 0 else 1.0)))
        return tuple(map(np.concatenate, zip(*found)))

    def forget(self) -> None:
        """Drop the words of the last batch if the table has outgrown its limit; frequent words have come earlier."""
        if len(self.reach) > EDGES:
            for word in self.recent:
                del self[word]
            self.states, self.first = self.kept, self.first[: self.kept + 1]
            edges = self.first[-1]
            self.reach, self.log = self.reach[:edges], self.log[:edges]
            self.target, self.piece = self.target[:edges], self.piece[:edges]

    def settle(self) -> None:
        """Add the words met since the last call to the table."""
        self.recent, self.new, self.kept = self.new, [], len(self.first) - 1
        ends = np.cumsum([len(w) for w in self.recent])
        cuts = np.flatnonzero(np.diff(ends // GROUP_BYTES)) + 1 if len(ends) else []
        for start, stop in zip([0, *cuts], [*cuts, len(ends)]):
            if start < stop:
                self._add(self.recent[start:stop])

    def _add(self, words: list[bytes]) -> None:
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.repeat(np.cumsum(sizes), sizes)
        at, size, piece, weight = self._edges(data, ends)
        order = np.argsort(at, kind="stable")
        at, size, piece, weight = at[order], size[order], piece[order], weight[order]
        left = ends[at] - at
        # Total weight of all ways from each place to the word's end, from the last place to the first.
        order = np.argsort(left.astype(np.uint16) if len(left) and left.max() < 1 << 16 else left, kind="stable")
        mass, chance, longest = np.ones(len(data) + 1), np.empty(len(at)), max(self.vocabulary.by_length)
        stops = np.cumsum(np.bincount(left))
        for distance in np.flatnonzero(np.diff(stops, prepend=0)):
            own = order[stops[distance - 1] : stops[distance]]
            here = at[own]
            value = weight[own] * np.where(size[own] == distance, 1.0, mass[here + size[own]])
            new = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
            total = np.add.reduceat(value, new)
            chance[own] = value / np.repeat(total, np.diff(np.append(new, len(here))))
            mass[here[new]] = total
            low = here[new][total < 1e-200]
            if len(low) and distance > longest:  # only the ratio of masses within a piece's length matters
                for k in range(longest + 1):
                    mass[low + k] *= 1e150
        counts = np.bincount(at, minlength=len(data))
        running = np.cumsum(chance)
        used = np.flatnonzero(counts)
        last = np.cumsum(counts)[used] - 1
        inside = running - np.repeat(np.concatenate([[0.0], running[last[:-1]]]), counts[used])
        inside[last] = 1.0
        base = len(self.first) - 1
        self.reach = np.concatenate([self.reach, np.minimum(inside, 1.0).astype(np.float32)])
        self.log = np.concatenate([self.log, np.log(np.maximum(chance, 1e-300))])
        self.target = np.concatenate([self.target, np.where(size == left, 0, at + size + base).astype(np.int32)])
        self.piece = np.concatenate([self.piece, piece])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(counts)])


def uniform(*parts: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on nothing but the given integers."""
    value = np.array([0x2545F4914F6CDD1D], np.uint64)
    for part in parts:
        value = mix(value * np.uint64(0x9E3779B97F4A7C15) + np.asarray(part).astype(np.uint64))
    return ((value >> np.uint64(12)).astype(float) + 0.5) / (1 << 52)


def walk(lattices: Lattices, start: np.ndarray, seeds: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample a path for every word from its start state; returns the edges in order, their states, and how many a word has."""
    active, steps = np.flatnonzero(start), []
    state, counts = start[active], np.zeros(len(start), int)
    while len(active):
        edge, chance = lattices.first[state], uniform(seeds[active], turn * 65536 + len(steps))
        beyond = np.flatnonzero(chance > lattices.reach[edge])
        while len(beyond):
            edge[beyond] += 1
            beyond = beyond[chance[beyond] > lattices.reach[edge[beyond]]]
        steps.append((active, edge, state))
        counts[active] += 1
        state = lattices.target[edge]
        going = np.flatnonzero(state)
        active, state = active[going], state[going]
    offset = np.cumsum(counts) - counts
    edges, states = np.empty(counts.sum(), int), np.empty(counts.sum(), int)
    for k, (words, edge, state) in enumerate(steps):
        places = offset[words] + k
        edges[places], states[places] = edge, state
    return edges, states, counts


def _branches(lattices: Lattices, edges: np.ndarray, state: np.ndarray, logs: np.ndarray, texts: np.ndarray, places: np.ndarray,
              noise: np.ndarray, keys: np.ndarray, turn: int, most: int) -> Iterator[tuple]:
    """The ``most`` best prefixes of each text that leave its path: text, noisy score, place, edge and log-probability.

    For every path edge: its state, log-probability of the prefix before it, its text and its place in the path.
    """
    begin = lattices.first[state]
    counts = lattices.first[state + 1] - begin
    owner = np.repeat(np.arange(len(edges)), counts)
    edge = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - begin, counts)
    other = edge != edges[owner]
    owner, edge = owner[other], edge[other]
    log, text = logs[owner] + lattices.log[edge], texts[owner]
    # Gumbel noise around the prefix's log-probability, conditioned to lie below the path it leaves.
    score = log - np.log(np.exp(np.minimum(log - noise[text], 700))
                         - np.log(uniform(keys[text], places[owner], edge - begin[owner], turn)))
    order = np.lexsort((-score, text))
    new = np.flatnonzero(np.diff(text[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    best = order[rank < most]
    return zip(*(x.tolist() for x in (text[best], score[best], places[owner[best]], edge[best], log[best])))


def sample_batch(lattices: Lattices, texts: list[bytes], keys: np.ndarray, k: int) -> list[list[tuple]]:
    """Up to ``k`` distinct segmentations of each text, best noisy score first.

    Each is (piece ids, log-probability, log of its chance to be included).
    """
    words = [UNITS.findall(b" " + t) if t else [] for t in texts]
    sizes = np.array([len(w) for w in words])
    start = np.fromiter(map(lattices.__getitem__, chain.from_iterable(words)), int, sizes.sum())
    lattices.settle()
    owner, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    seeds = mix(keys[owner] + (np.arange(len(start)) - first[owner]).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    found: list[list] = [[] for _ in texts]
    open_prefixes: list[list] = [[] for _ in texts]
    # What each text samples next: the prefix, its log-probability, and the noisy score of its best path.
    prefixes = {d: np.empty(0, int) for d in np.flatnonzero(sizes).tolist()}
    logs, noise = np.zeros(len(texts)), -np.log(-np.log(uniform(keys, 0, 0, 1 << 20)))
    for turn in range(k):
        begin = start if turn == 0 else np.zeros(len(start), int)
        if turn:
            for d, prefix in prefixes.items():
                inside = lattices.target[prefix[-1]]
                next_word = first[d] + int(np.count_nonzero(lattices.target[prefix] == 0))  # words that the prefix completes
                begin[next_word : first[d] + sizes[d]] = start[next_word : first[d] + sizes[d]]
                if inside:
                    begin[next_word] = inside
        edges, states, counts = walk(lattices, begin, seeds, turn)
        ends = np.append(0, np.cumsum(counts))[np.append(first, len(start))]
        steps, running = lattices.log[edges], np.append(0.0, np.cumsum(lattices.log[edges]))
        text = np.repeat(np.arange(len(texts)), np.diff(ends))
        before = (logs - running[ends[:-1]])[text] + running[:-1]
        kept = np.array([len(prefixes.get(d, ())) for d in range(len(texts))])
        near = np.flatnonzero(before > -NEGLIGIBLE)
        place = near - (ends[:-1] - kept)[text[near]]
        for d, prefix in prefixes.items():
            rest = slice(ends[d], ends[d + 1])
            path = edges[rest] if turn == 0 else np.concatenate([prefix, edges[rest]])
            found[d].append((path, logs[d] + steps[rest].sum()))
        for d, score, at, edge, log in _branches(lattices, edges[near], states[near], before[near], text[near], place,
                                                 noise, keys, turn, k - turn):
            open_prefixes[d].append((score, turn, at, edge, log))
        following = {}
        for d in prefixes if turn + 1 < k else ():
            open_prefixes[d].sort(reverse=True)
            if open_prefixes[d]:
                noise[d], source, at, edge, logs[d] = open_prefixes[d].pop(0)
                following[d] = np.append(found[d][source][0][:at], edge)
        prefixes = following
    results = []
    for own, left in zip(found, open_prefixes):
        limit = max(left)[0] if left else -np.inf  # the best score that was not sampled
        results.append([(lattices.piece[path], log, float(np.log(-np.expm1(-np.exp(min(log - limit, 700.0)))))
                         if log - limit > -30 else log - limit) for path, log in own])
    return results


def _encode(vocabulary, k: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meaning = pa.array(vocabulary.value.meaning, pa.binary())
        lattices = vocabulary.value.lattices
        for batch in slices(batches, "text", 2 << 20):
            lattices.forget()
            texts = [x.as_py() or b"" for x in batch.column("text")]
            keys = batch.column("seed").to_numpy().view(np.uint64)
            sampled = sample_batch(lattices, texts, keys, k)
            rows = [(d, n, *x) for d, own in enumerate(sampled) for n, x in enumerate(own or [(np.empty(0, int), 0.0, 0.0)])]
            ids = np.concatenate([r[2] for r in rows]) if rows else np.empty(0)
            ends = np.cumsum([0] + [len(r[2]) for r in rows])
            pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64())),
                "sample": pa.array([r[1] for r in rows], pa.int32()),
                "pieces": pieces,
                "log_probability": pa.array([float(r[3]) for r in rows]), "log_inclusion": pa.array([r[4] for r in rows]),
                "decodes": pa.array([text == texts[r[0]] for r, text in zip(rows, decode(pieces, meaning))])})
    return run


def sampled_segmentations(docs: DataFrame, model_file: str, k: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``k`` distinct sampled segmentations of every text (all, if it has fewer).

    Returns ``doc_id``, ``sample`` (from 0), ``pieces`` (ids of the model's
    vocabulary), ``log_probability``, ``log_inclusion`` (log of the chance that
    the segmentation is among the k, given the best one left out) and
    ``decodes`` (the pieces give back the text byte for byte). The draw depends on
    ``doc_id``, ``seed`` and the text only, so a repeated row repeats its
    result. A null or empty text has one segmentation without pieces.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    return texts_of(docs).withColumn("seed", F.xxhash64("doc_id", F.lit(seed))).mapInArrow(_encode(vocabulary, k), "doc_id long, sample int, pieces array<int>, "
                                    "log_probability double, log_inclusion double, decodes boolean")


def decoded_texts(segmented: DataFrame, model_file: str) -> DataFrame:
    """``segmented`` with its ``pieces`` decoded into ``text``; null pieces give a null text."""
    vocabulary = segmented.sparkSession.sparkContext.broadcast(Vocabulary(model_file).meaning)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meaning = pa.array(vocabulary.value, pa.binary())
        for batch in batches:
            texts = [None if x is None else x.decode("utf-8", "replace") for x in decode(batch.column("pieces"), meaning)]
            yield pa.record_batch({**{c: batch.column(c) for c in batch.schema.names}, "text": pa.array(texts, pa.string())})

    segmented = segmented.drop("text")
    return segmented.mapInArrow(run, segmented.schema.add("text", "string"))


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_segmentations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return sampled_segmentations(spark.read.parquet(f"{base_dir}/documents.parquet"), default_model())
