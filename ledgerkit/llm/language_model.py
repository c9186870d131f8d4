"""Probability of texts under a small causal language model.

A text is a sequence of words and one end mark; each word is written in the
subwords of a tokenizer. A causal self-attention model predicts every subword
from those before it. Context windows overlap, and each subword is scored in one
window only. The output has two levels, so that no score needs the whole
vocabulary: the most frequent subwords are groups of their own, others share one.

The model learns from every subword of all training texts, cut into context windows
one after another. Each training task improves its own copy of the model on its
share of the windows; the mean of all copies starts the next pass.

Shares of words among all training words give a second, simpler score. Word
counts never pass through the driver. Each task packs the words of a slice of
documents by hash range; each range adds up its counts and returns, per slice and
document, the sums that the score needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.learning import Adam, held_out
from ledgerkit.llm.scratch import Scratch
from ledgerkit.llm.segmentations import default_model
from ledgerkit.llm.text import WordHashes, blank_words, slices, texts_of

#: Size of the model's vectors; subwords of a window; subwords scored by each window, after the others as context.
WIDTH, WINDOW, SCORED = 16, 16, 12
#: Passes over the windows; most and fewest windows of a step; fewest steps of a task; windows that a task mixes at once.
PASSES, BATCH, SMALL_BATCH, LEAST_STEPS, MIXED = 2, 1024, 256, 200, 1 << 17
#: Subwords that make a task of their own worth while: the mean of many hardly taught copies knows less than one taught copy.
TASK_SUBWORDS = 800_000
#: Numbers of an array that tasks add up together.
PIECE = 1 << 16
#: Windows scored at once.
CHUNK = 1024
#: Numbers of an array that several steps go over: it stays in a processor's cache, and products stay below a million
#: multiplications, for which OpenBLAS has faster code.
CACHED = 60_000
#: Windows of a stored row. Parquet writers hold some hundred rows before they look at their size, so rows must be small.
STORED = 1024
#: Subwords by frequency: so many are groups of their own, then come groups of MIDDLE up to RARE, then of LARGE.
SINGLE, MIDDLE, RARE, LARGE = 64, 64, 1088, 1024

ENTRY = np.dtype([("word", "<u4"), ("doc", "<u4"), ("n", "<u4")])
WORD = np.dtype([("hash", "<u8"), ("learnt", "<u4")])


def tokenizer(model: bytes):
    """A SentencePiece tokenizer from the contents of its file."""
    import sentencepiece
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of each window's inputs in the joined texts (-1: before the text), and of what it predicts."""
    count = -(-sizes // SCORED)
    first = np.repeat(np.cumsum(sizes) - sizes, count)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    place = (number * SCORED - (WINDOW - SCORED))[:, None] + np.arange(WINDOW)
    size = np.repeat(sizes, count)[:, None]
    target = np.where((place >= 0) & (place < size), place + first[:, None], -1)
    source = np.where((place >= 1) & (place <= size), place - 1 + first[:, None], -1)
    return source, target


#: No place sees a later one.
SEEN = np.tri(WINDOW, dtype=np.float32)


def forward(model: dict[str, np.ndarray], symbols: np.ndarray, first: int = 0) -> dict[str, np.ndarray]:
    """What the model makes of each window at its places from ``first`` on."""
    x = model["symbols"].take(symbols, axis=0)
    x += model["places"]
    turned, asking = x.transpose(0, 2, 1).copy(), x[:, first:]
    match = model["ask"] @ model["offer"].T / np.float32(WIDTH**0.5)
    asked = asking @ match
    share = asked @ turned
    if share.size and max(share.max(), -share.min()) > 60:
        share += np.where(SEEN[first:], 0, np.float32(-1e9))
        share -= share.max(axis=2, keepdims=True)
    np.exp(share, out=share)
    share *= SEEN[first:]
    share /= share @ np.ones((WINDOW, 1), np.float32)
    met = share @ x
    h = met @ model["give"]
    h += asking
    np.maximum(h, 0, out=h)
    return {"x": x, "turned": turned, "match": match, "asked": asked, "share": share, "met": met, "h": h}


def group_starts(size: int) -> np.ndarray:
    """First subword of each output group, and the end of the last."""
    starts = np.concatenate([np.arange(SINGLE), np.arange(SINGLE, RARE, MIDDLE), np.arange(RARE, max(size, RARE + 1), LARGE)])
    return np.append(starts[starts < size], size)


def choices(h: np.ndarray, own: np.ndarray, tell: np.ndarray, usual: np.ndarray,
            slopes: tuple[np.ndarray, np.ndarray] | None = None, weight: float = 1) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each row's own output among all of ``tell``.

    With ``slopes``, adds to them those of the loss by ``tell`` and ``usual``, times ``weight``, and also returns those
    by ``h``.
    """
    scores, back = np.empty(len(h), np.float32), np.empty_like(h) if slopes else None
    turned, ones = np.ascontiguousarray(tell.T), np.ones(len(tell), np.float32)
    size = max(16, CACHED // len(tell))
    starts = np.arange(0, size * len(tell), len(tell))
    sides = np.ones(h.shape[1], np.float32)
    reach = ((np.square(h) @ sides).max() * (np.square(tell) @ sides).max()) ** 0.5 + np.abs(usual).max()
    for i in range(0, len(h), size):
        rows = h[i : i + size]
        out = rows @ turned
        out += usual
        if not reach < 80:  # else no power overflows or vanishes
            out -= out.max(axis=1, keepdims=True)
        flat, at = out.reshape(-1), starts[: len(rows)] + own[i : i + size]
        wanted = flat.take(at)
        np.exp(out, out=out)
        total = out @ ones
        scores[i : i + size] = wanted - np.log(total)
        if slopes:
            flat[at] -= total
            part = np.float32(weight) / total
            slopes[0][:] += out.T @ (rows * part[:, None])
            slopes[1][:] += part @ out
            np.multiply(out @ tell, part[:, None], out=back[i : i + size])
    return scores, back


def log_probabilities(model: dict[str, np.ndarray], h: np.ndarray, wanted: np.ndarray,
                      slopes: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """Natural log-probability of each wanted subword: that of its group, and its own within the group.

    With ``slopes``, adds to them the slopes of the mean loss by parameter, and sets those by ``h``.
    """
    if not len(h):
        return np.zeros(0, np.float32)
    starts = group_starts(len(model["usual"]))
    sizes = np.diff(starts)
    group = np.repeat(np.arange(len(sizes), dtype=np.min_scalar_type(len(sizes))), sizes).take(wanted)
    order = np.argsort(group, kind="stable")
    h, group, wanted = h.take(order, axis=0), group.take(order), wanted.take(order)
    cuts = np.searchsorted(group, np.arange(len(starts)))

    def level(rows: slice, own: np.ndarray, tell: str, usual: str, part: slice) -> tuple[np.ndarray, np.ndarray | None]:
        return choices(h[rows], own, model[tell][part], model[usual][part],
                       slopes and (slopes[tell][part], slopes[usual][part]), 1 / len(h))

    found, back = level(slice(None), group, "tell_group", "usual_group", slice(None))
    for g in np.flatnonzero(np.diff(cuts) * (sizes > 1)).tolist():
        rows = slice(cuts[g], cuts[g + 1])
        within, within_back = level(rows, wanted[rows] - starts[g], "tell", "usual", slice(starts[g], starts[g + 1]))
        found[rows] += within
        if slopes:
            back[rows] += within_back
    scores = np.empty_like(found)
    scores[order] = found
    if slopes:
        slopes["h"] = np.empty_like(back)
        slopes["h"][order] = back
    return scores


def new_model(counts: np.ndarray) -> dict[str, np.ndarray]:
    """A model that knows only how frequent subwords are; ``counts`` go from the most frequent one to the rarest."""
    rng, starts = np.random.default_rng(0), group_starts(len(counts))
    shapes = {"symbols": (len(counts) + 1, WIDTH), "places": (WINDOW, WIDTH), "ask": (WIDTH, WIDTH), "offer": (WIDTH, WIDTH),
              "give": (WIDTH, WIDTH)}
    model = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
    usual = counts + 0.1
    return model | {"tell": np.zeros((len(counts), WIDTH), np.float32), "usual": np.log(usual).astype(np.float32),
                    "tell_group": np.zeros((len(starts) - 1, WIDTH), np.float32),
                    "usual_group": np.log(np.add.reduceat(usual, starts[:-1])).astype(np.float32)}


def mixed(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All windows, so many together that random steps can be drawn from them."""
    held, size = [], 0
    for batch in batches:
        held.append(_unpacked([batch]))
        size += len(held[-1])
        if size >= MIXED:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def steps(groups: Iterable[np.ndarray], rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Every window once, in random order; the last group again where a task has too few for its least steps."""
    done, group = 0, np.empty((0, WINDOW + 1), np.int32)
    for group in groups:
        batch = BATCH if len(group) >= 40 * BATCH else SMALL_BATCH
        order = rng.permutation(len(group))
        for i in range(0, len(group), batch):
            yield group[order[i : i + batch]]
            done += 1
    while len(group) and done < LEAST_STEPS:
        yield group[rng.permutation(len(group))[:SMALL_BATCH]]
        done += 1


def add_rows(sums: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add each row to the one of ``sums`` at its place; places may repeat, and -1 is the last one."""
    places = places % len(sums)
    order = np.argsort(places.astype(np.min_scalar_type(len(sums))), kind="stable")
    places = places[order]
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
    sums[places[first]] += np.add.reduceat(rows.take(order, axis=0), first, axis=0)


def improve(model: dict[str, np.ndarray], picks: Iterable[np.ndarray]) -> dict[str, np.ndarray]:
    """A copy of the model after a step of Adam for each pick of windows (-1: after a text's end)."""
    model = {k: v.copy() for k, v in model.items()}
    optimizer = Adam(model, 0.01)
    sums = {k: np.zeros_like(model[k]) for k in ("symbols", "tell", "usual", "tell_group", "usual_group")}
    for pick in picks:
        inputs, wanted = pick[:, :-1], pick[:, 1:].ravel()
        known, f = np.flatnonzero(wanted >= 0), forward(model, inputs)
        for total in sums.values():
            total.fill(0)
        slopes, x, met, share = dict(sums), f["x"], f["met"], f["share"]
        log_probabilities(model, f["h"].reshape(-1, WIDTH).take(known, axis=0), wanted.take(known), slopes)
        h_off = np.zeros_like(x)
        h_off.reshape(-1, WIDTH)[known] = slopes.pop("h")
        h_off *= f["h"] > 0
        met_off = h_off @ model["give"].T
        match_off = met_off @ f["turned"]
        match_off -= np.einsum("wpi,wpi->wp", match_off, share)[:, :, None]  # exactly nothing where a place sees only itself
        match_off *= share
        asked_off = match_off @ x
        x_off = share.transpose(0, 2, 1) @ met_off
        x_off += match_off.transpose(0, 2, 1) @ f["asked"]
        x_off += asked_off @ f["match"].T
        x_off += h_off
        add_rows(slopes["symbols"], inputs.ravel(), x_off.reshape(-1, WIDTH))
        pairs = x.reshape(-1, WIDTH).T @ asked_off.reshape(-1, WIDTH) / np.float32(WIDTH**0.5)
        optimizer.update(slopes | {"places": x_off.sum(axis=0), "ask": pairs @ model["offer"], "offer": pairs.T @ model["ask"],
                                   "give": met.reshape(-1, WIDTH).T @ h_off.reshape(-1, WIDTH)})
    return model


def text_scores(model: dict[str, np.ndarray], flat: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text; ``flat`` joins their subwords."""
    source, target = windows(sizes)
    flat, scores = np.append(flat, len(model["usual"])), np.zeros(len(flat))
    for i in range(0, len(source), CHUNK):
        places = target[i : i + CHUNK, WINDOW - SCORED :]
        known = np.flatnonzero(places >= 0)
        h = forward(model, flat[source[i : i + CHUNK]], WINDOW - SCORED)["h"].reshape(-1, WIDTH)
        places = places.ravel()[known]
        scores[places] = log_probabilities(model, h.take(known, axis=0), flat[places])
    return np.diff(np.append(0.0, np.cumsum(scores))[np.append(0, np.cumsum(sizes))])


def subwords_of(tokens, documents: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The different words, the number of each word in turn, all texts' subwords and how many each text has.

    An end mark follows every text, with the number after the vocabulary's.
    """
    sizes = np.array([len(d) + 1 for d in documents])
    joined = list(chain.from_iterable(documents))
    ids = pa.array(joined, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    # Words are numbered as they come, so each new one raises the highest number so far.
    words = [joined[i] for i in np.flatnonzero(np.diff(np.maximum.accumulate(ids), prepend=-1))]
    flat = np.full(sizes.sum(), len(words))
    inner = np.ones(len(flat), bool)
    inner[np.cumsum(sizes) - 1] = False
    flat[inner] = ids
    written = [*tokens.encode(words, num_threads=1), [tokens.get_piece_size()]]
    lengths = np.array([len(w) for w in written])
    subwords = np.fromiter(chain.from_iterable(written), np.int64, lengths.sum())
    count = lengths[flat]
    shift = (np.cumsum(lengths) - lengths)[flat] - (np.cumsum(count) - count)
    return (words, ids, subwords[np.arange(count.sum()) + np.repeat(shift, count)],
            np.add.reduceat(count, np.cumsum(sizes) - sizes))


def _cut(vocabulary) -> Callable:
    """Windows that together predict every subword of the texts once, packed in small rows.

    A window has one symbol more than the model sees, the last one to predict. What
    precedes a text follows the end mark in number.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokenizer(vocabulary.value)
        before = tokens.get_piece_size() + 1
        for batch in slices(batches, "text", 2 << 20):
            _, _, flat, sizes = subwords_of(tokens, [blank_words(x.as_py()) for x in batch.column("text")])
            flat = np.insert(flat, np.cumsum(sizes) - sizes, before).astype(np.int32)
            count = -(-sizes // WINDOW)
            number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            place = (number * WINDOW)[:, None] + np.arange(WINDOW + 1)
            first = np.repeat(np.cumsum(sizes + 1) - sizes - 1, count)[:, None]
            inside = place <= np.repeat(sizes, count)[:, None]
            rows = np.where(inside, flat[np.where(inside, first + place, 0)], np.int32(-1))
            parts = [rows[i : i + STORED].tobytes() for i in range(0, len(rows), STORED)]
            yield pa.record_batch({"windows": pa.array(parts, pa.binary())})
    return run


def _unpacked(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    rows = [np.frombuffer(x.as_buffer(), np.int32) for batch in batches for x in batch.column("windows")]
    return np.concatenate([np.empty(0, np.int32), *rows]).reshape(-1, WINDOW + 1)


def _arrays(arrays: dict[str, np.ndarray]) -> pa.RecordBatch:
    part = TaskContext.get().partitionId()
    rows = [(name, i // PIECE, part, x.ravel()[i : i + PIECE].astype(np.float32).tobytes())
            for name, x in arrays.items() for i in range(0, x.size, PIECE)]
    return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.binary()))],
                           ["name", "piece", "part", "numbers"])


ARRAYS = "name string, piece int, part int, numbers binary"


def _frequencies(size: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size)
        for batch in batches:
            wanted = _unpacked([batch])[:, 1:]
            counts += np.bincount(wanted[wanted >= 0], minlength=size)
        yield _arrays({"counts": counts})
    return run


def _train(broadcast, turn: int) -> Callable:
    """The model after a pass over the task's windows, times their number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, ranks), n = broadcast.value, 0

        def ranked() -> Iterator[np.ndarray]:
            nonlocal n
            for group in mixed(batches):
                n += len(group)
                yield np.where(group >= 0, ranks[group], -1).astype(np.int32)

        better = improve(model, steps(ranked(), np.random.default_rng((TaskContext.get().partitionId() << 8) + turn)))
        if n:
            yield _arrays({k: v * np.float32(n) for k, v in better.items()} | {"windows": np.array([n])})
    return run


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for *key, numbers in zip(batch.column("name").to_pylist(), batch.column("piece").to_pylist(), batch.column("numbers")):
            sums[*key] = sums.get((*key,), 0) + np.frombuffer(numbers.as_buffer(), np.float32).astype(float)
    names, pieces = zip(*sums) if sums else ((), ())
    yield pa.record_batch({"name": pa.array(names, pa.string()), "piece": pa.array(pieces, pa.int32()),
                           "numbers": pa.array([x.tobytes() for x in sums.values()], pa.binary())})


def added(arrays: DataFrame) -> dict[str, np.ndarray]:
    """Sums over all tasks of the arrays of each name, added up in Spark piece by piece."""
    rows = (arrays.repartition("name", "piece").sortWithinPartitions("name", "piece", "part").select("name", "piece", "numbers")
            .mapInArrow(_add, "name string, piece int, numbers binary").collect())
    pieces: dict[str, list[np.ndarray]] = {}
    for row in sorted(rows, key=lambda r: (r.name, r.piece)):
        pieces.setdefault(row.name, []).append(np.frombuffer(row.numbers))
    return {name: np.concatenate(x) for name, x in pieces.items()}


def learn(texts: DataFrame, vocabulary, scratch: Scratch) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The model, and the rank by frequency of each subword, the end mark and what precedes a text."""
    context, end = texts.sparkSession.sparkContext, tokenizer(vocabulary.value).get_piece_size()
    windows_of_all = scratch.save(texts.select("text").mapInArrow(_cut(vocabulary), "windows binary"))
    counts = added(windows_of_all.mapInArrow(_frequencies(end + 1), ARRAYS)).get("counts", np.zeros(end + 1))
    order = np.argsort(-counts, kind="stable")
    ranks = np.append(np.argsort(order), end + 1)
    model = new_model(counts[order])
    tasks = int(counts.sum() // TASK_SUBWORDS) + 1
    for turn in range(PASSES):
        shared = context.broadcast((model, ranks))
        sums = added(windows_of_all.coalesce(tasks).mapInArrow(_train(shared, turn), ARRAYS))
        if sums:
            model = {k: (sums[k] / sums["windows"]).astype(np.float32).reshape(v.shape) for k, v in model.items()}
    scratch.drop(windows_of_all)
    return model, ranks


def _pack(broadcast, vocabulary, buckets: int) -> Callable:
    """Per slice of documents: one row with sizes and scores of its documents, and its words by hash range."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (model, ranks), tokens = broadcast.value, tokenizer(vocabulary.value)
        hashes, part = WordHashes(), 0
        for batch in slices(batches, "text", 2 << 20):
            part += 1
            name = (TaskContext.get().partitionId() << 32) + part
            documents = [blank_words(x.as_py()) for x in batch.column("text")]
            sizes = np.array([len(d) + 1 for d in documents])
            different, ids, subwords, lengths = subwords_of(tokens, documents)
            scores = text_scores(model, ranks[subwords], lengths)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            rows = [(name, -1, sizes.astype(np.int32).tobytes(), scores.tobytes())]
            owner = np.repeat(np.arange(len(documents)), sizes - 1)
            pairs, n = np.unique(ids * len(documents) + owner, return_counts=True)
            words = np.zeros(len(different), WORD)
            words["hash"] = hashes.of(different)
            word, doc = pairs // len(documents), pairs % len(documents)
            words["learnt"] = np.bincount(word, n * learn[doc], minlength=len(words))
            bucket = ((words["hash"] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(int)
            order = np.argsort(bucket, kind="stable")
            rank = np.empty(len(order), int)
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rank[order] = np.arange(len(order)) - ends[bucket[order]]
            entries = np.empty(len(pairs), ENTRY)
            entries["word"], entries["doc"], entries["n"] = rank[word], doc, n
            to = np.argsort(bucket[word], kind="stable")
            cuts = np.searchsorted(bucket[word][to], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(ends)).tolist():
                rows.append((name, b, words[order[ends[b] : ends[b + 1]]].tobytes(), entries[to[cuts[b] : cuts[b + 1]]].tobytes()))
            docs = pa.array([batch.column("doc_id").to_pylist()] + [None] * (len(rows) - 1), pa.list_(pa.int64()))
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))]
            yield pa.record_batch([*columns, docs], ["slice", "bucket", "first", "second", "docs"])
    return run


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by hash range. Returns sums per document of each slice, and what the range adds to the totals."""
    def answers(bucket: int | None, rows: list[tuple]) -> pa.RecordBatch:
        words = [np.frombuffer(r[1], WORD) for r in rows]
        joined = np.concatenate([np.empty(0, WORD), *words])
        values, inverse = np.unique(joined["hash"], return_inverse=True)
        counts = np.bincount(inverse, joined["learnt"], minlength=len(values))
        out, at = [], 0
        for (name, _, entries), own in zip(rows, words):
            entries = np.frombuffer(entries, ENTRY)
            c = counts[inverse[at : at + len(own)]][entries["word"]]
            at += len(own)
            sums = np.stack([np.bincount(entries["doc"], entries["n"] * np.log10(c + 1)),
                             np.bincount(entries["doc"], entries["n"] * (c > 0))])
            out.append((name, sums.tobytes(), None))
        out.append((-1, None, [float(counts.sum()), float((counts > 0).sum())]))
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.list_(pa.float64())))],
                               ["slice", "sums", "totals"])

    current, rows = None, []
    for batch in batches:
        for bucket, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "slice", "first", "second"))):
            if bucket != current:
                if rows:
                    yield answers(current, rows)
                current, rows = bucket, []
            rows.append(tuple(row))
    if rows:
        yield answers(current, rows)


def _finish(tokens: int, types: int, end: int) -> Callable:
    """Rows come sorted by slice; its documents are put together from all ranges' sums."""
    def scores(rows: list[tuple]) -> pa.RecordBatch:
        docs, first, second, _ = next(r for r in rows if r[0] is not None)
        sizes = np.frombuffer(first, np.int32).astype(np.int64)
        sums = np.zeros((2, len(docs)))
        for row in rows:
            if row[3] is not None:
                part = np.frombuffer(row[3]).reshape(2, -1)
                sums[:, : part.shape[1]] += part
        return pa.record_batch({
            "doc_id": pa.array(docs, pa.int64()), "n_tokens": sizes,
            "n_known": (sums[1].round() + (end > 0)).astype(np.int64),
            "base_score": sums[0] + np.log10(end + 1) - sizes * np.log10(tokens + types + 1),
            "score": np.frombuffer(second) / np.log(10)})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for name, *row in zip(*(batch.column(c).to_pylist() for c in ("slice", "docs", "first", "second", "sums"))):
                if name != current:
                    if rows:
                        yield scores(rows)
                    current, rows = name, []
                rows.append(tuple(row))
        if rows:
            yield scores(rows)
    return run


def text_probabilities(docs: DataFrame, model_file: str, parts: int = 7, part: int = 2) -> DataFrame:
    """Log10 probability of every whole text, by word counts and by the attention model.

    Documents in share ``part`` of ``parts`` are scored but never learnt from.
    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and the end mark),
    ``n_known`` (those that training texts use), ``train_tokens``, ``base_score``
    (counts plus one, over all) and ``score`` (the model's, over all subwords). A null or empty text is an end mark.
    """
    spark: SparkSession = docs.sparkSession
    scratch, unseen = Scratch(spark), held_out(parts, part)
    buckets = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts_of(docs).withColumn("learn", ~unseen)
    taught = texts.where("learn")
    ends = taught.count()
    with open(model_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    model = spark.sparkContext.broadcast(learn(taught, vocabulary, scratch))

    packed = scratch.save(texts.mapInArrow(_pack(model, vocabulary, buckets),
                                           "slice long, bucket int, first binary, second binary, docs array<long>"))
    answers = scratch.save(packed.where("bucket >= 0").select("bucket", "slice", "first", "second")
                           .repartition("bucket").sortWithinPartitions("bucket")
                           .mapInArrow(_count, "slice long, sums binary, totals array<double>"))
    totals = answers.where("slice < 0").select(F.posexplode("totals")).groupBy("pos").agg(F.sum("col").alias("n")).collect()
    sums = {row.pos: int(row.n) for row in totals}
    tokens, types = sums.get(0, 0) + ends, sums.get(1, 0) + (ends > 0)  # one end mark for each training text
    joined = packed.where("bucket < 0").select("slice", "docs", "first", "second", F.lit(None).cast("binary").alias("sums")).union(
        answers.where("slice >= 0").select("slice", F.lit(None).cast("array<long>"), F.lit(None).cast("binary"),
                                           F.lit(None).cast("binary"), "sums"))
    scored = joined.repartition("slice").sortWithinPartitions("slice").mapInArrow(
        _finish(tokens, types, ends), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them."""
    return text_probabilities(spark.read.parquet(f"{base_dir}/documents.parquet"), default_model())
