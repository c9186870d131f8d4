"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Every passage is encoded; a gated attention
network (Ilse, Tomczak and Welling, 2018) decides how much each one counts, and
the weighted sum of the encodings gives the score. Only documents are labelled,
so the attention learns by itself which passages give a document away.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from ledgerkit.llm.learning import Adam, Sample, held_out, labelled_sample, sigmoid
from ledgerkit.llm.text import slices, texts_of

#: Bytes of a passage.
PASSAGE = 512
#: Size of an encoded passage, and of the attention's hidden layer.
HIDDEN, GATE = 16, 8
#: A document counts as good from this score on.
THRESHOLD = 0.3


def _byte_kinds() -> np.ndarray:
    """Kind of each byte: capital, small letter, digit, blank, line end, control, non-ASCII, or its own for punctuation."""
    kinds = np.zeros(256, np.int64)
    own = 7
    for c in range(256):
        if c >= 0x80:
            kinds[c] = 6
        elif chr(c).isupper():
            kinds[c] = 0
        elif chr(c).islower():
            kinds[c] = 1
        elif chr(c).isdigit():
            kinds[c] = 2
        elif c == 0x20:
            kinds[c] = 3
        elif c == 0x0A:
            kinds[c] = 4
        elif c < 0x20 or c == 0x7F:
            kinds[c] = 5
        else:
            kinds[c] = own
            own += 1
    return kinds


KINDS = _byte_kinds()
FEATURES = int(KINDS.max()) + 4


def passages(text: bytes) -> np.ndarray:
    """One row of features for each passage: shares of byte kinds, distinct words, word length, passage length."""
    count = max(1, -(-len(text) // PASSAGE))
    data = np.frombuffer(text, np.uint8)
    cells = np.bincount(np.arange(len(data)) // PASSAGE * FEATURES + KINDS[data], minlength=count * FEATURES)
    rows = cells.reshape(count, FEATURES).astype(np.float64)
    sizes = np.maximum(rows.sum(axis=1), 1)
    rows = np.sqrt(rows / sizes[:, None])
    for k in range(count):
        words = text[k * PASSAGE : (k + 1) * PASSAGE].split()
        rows[k, -3] = len(set(words)) / max(1, len(words))
        rows[k, -2] = sizes[k] / (len(words) + 1) / 10
    rows[:, -1] = sizes / PASSAGE
    return rows


def _forward(model: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of bags whose passages are consecutive rows of ``x``; ``first`` holds where each bag begins."""
    owner = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
    h = np.tanh(((x - model["mean"]) / model["scale"]) @ model["encode"] + model["shift"])
    t, s = np.tanh(h @ model["value"]), sigmoid(h @ model["gate"])
    logit = (t * s) @ model["attend"]
    share = np.exp(logit - np.maximum.reduceat(logit, first)[owner])
    share /= np.add.reduceat(share, first)[owner]
    z = np.add.reduceat(share[:, None] * h, first)
    return {"owner": owner, "h": h, "t": t, "s": s, "share": share, "z": z,
            "score": sigmoid(z @ model["judge"] + model["bias"])}


def fit(sample: Sample, steps: int = 400, seed: int = 0) -> dict[str, np.ndarray]:
    """Learn encoder, attention and judge together from document labels."""
    rng = np.random.default_rng(seed)
    model = {"encode": rng.normal(0, 0.2, (FEATURES, HIDDEN)), "shift": np.zeros(HIDDEN),
             "value": rng.normal(0, 0.3, (HIDDEN, GATE)), "gate": rng.normal(0, 0.3, (HIDDEN, GATE)),
             "attend": rng.normal(0, 0.3, GATE), "judge": rng.normal(0, 0.3, HIDDEN), "bias": np.zeros(1)}
    fixed = {"mean": np.zeros(FEATURES), "scale": np.ones(FEATURES)}
    if not len(sample.labels):
        return model | fixed
    bags = [passages(t) for t in sample.texts]
    first = np.cumsum([0] + [len(b) for b in bags[:-1]])
    x = np.concatenate(bags)
    fixed = {"mean": x.mean(axis=0), "scale": x.std(axis=0) + 0.02}
    inputs = (x - fixed["mean"]) / fixed["scale"]
    weights, optimizer = sample.weights / sample.weights.sum(), Adam(model, 0.01)
    for _ in range(steps):
        f = _forward(model | fixed, x, first)
        off = weights * (f["score"] - sample.labels)
        z_off = np.outer(off, model["judge"])[f["owner"]]
        pull = (z_off * f["h"]).sum(axis=1)
        logit_off = f["share"] * (pull - np.add.reduceat(f["share"] * pull, first)[f["owner"]])
        t_off = np.outer(logit_off, model["attend"]) * f["s"] * (1 - f["t"] ** 2)
        s_off = np.outer(logit_off, model["attend"]) * f["t"] * f["s"] * (1 - f["s"])
        h_off = f["share"][:, None] * z_off + t_off @ model["value"].T + s_off @ model["gate"].T
        h_off *= 1 - f["h"] ** 2
        gradients = {"judge": f["z"].T @ off, "bias": np.array([off.sum()]), "attend": (f["t"] * f["s"]).T @ logit_off,
                     "value": f["h"].T @ t_off, "gate": f["h"].T @ s_off, "encode": inputs.T @ h_off, "shift": h_off.sum(axis=0)}
        optimizer.update({k: g + 1e-5 * model[k] for k, g in gradients.items()})
    return model | fixed


def score_texts(model: dict[str, np.ndarray], texts: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """Score of each text, and which of its passages counted most."""
    bags = [passages(t) for t in texts]
    first = np.cumsum([0] + [len(b) for b in bags[:-1]])
    f = _forward(model, np.concatenate(bags), first)
    return f["score"], [int(part.argmax()) for part in np.split(f["share"], first[1:])]


def _score(model: dict[str, np.ndarray]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores, places = score_texts(model, [x.as_py() or b"" for x in batch.column("text")])
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"score": pa.array(scores), "telling_passage": pa.array(places, pa.int32())}
            yield pa.record_batch(columns)
    return run


def quality_scores(docs: DataFrame, labels: DataFrame, parts: int = 5, part: int = 0, carry: bool = False) -> DataFrame:
    """Score every document's whole text for quality.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Documents in share
    ``part`` of ``parts`` are never learnt from. Returns ``doc_id``,
    ``held_out``, ``score`` (0 to 1, higher is better), ``predicted`` and
    ``telling_passage``, the number of the passage with the most attention; with
    ``carry`` also the input row as ``document``. A null or empty text is one
    empty passage. Without labels the scores say nothing.
    """
    unseen, texts = held_out(parts, part), texts_of(docs, carry)
    model = fit(labelled_sample(docs, labels, "quality", unseen))
    schema = StructType([*texts.schema.fields, StructField("score", DoubleType()), StructField("telling_passage", IntegerType())])
    return texts.mapInArrow(_score(model), schema).select(
        "doc_id", unseen.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "telling_passage", *(["document"] if carry else []))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    return quality_scores(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          spark.read.parquet(f"{base_dir}/labels.parquet"))
