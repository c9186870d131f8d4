"""Learned scores by held-out accuracy, counts by brute force, and every operator on empty tables; texts are made up."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import (decontamination, language_model, learning, licenses, near_duplicates, quality, repeated_passages,
                           segmentations, sharding, toxicity)

SCHEMA = "doc_id long, text string, score double, words string, document string"
TEXTS = ["The mit license and MIT-License", "apache license", None, "", " \n\t", "one two two three", "one two two three",
         "x" * 70_000, "cc by gnu general  public license", "Ünï cödé one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 3 else None, t, 0.5, "w", None) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(30)], "doc_id long, quality int, toxic int")


def held_out(doc_id, parts, part):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % parts == part


@pytest.mark.parametrize("job, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_unseen_documents_are_told_apart(spark, job, label):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = job(spark, base).where("held_out").join(truth, "doc_id").where("label is not null").collect()
    good, bad = ([r.score for r in rows if r.label == k] for k in (1, 0))
    wins = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert good and bad and wins / (len(good) * len(bad)) > 0.8


@pytest.mark.parametrize("score", [quality.quality_scores, toxicity.toxicity_scores])
def test_every_row_gets_a_score(docs, labels, score):
    rows = score(docs, labels).collect()
    assert len(rows) == len(TEXTS) * 3 and all(0 <= r.score <= 1 for r in rows)
    assert all(0 <= r.score <= 1 for r in score(docs, labels.limit(0)).collect())


def test_licence_names_stand_where_their_words_do(docs):
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

    def places(text):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
        phrases = [n.encode().split() for n in names]
        return len(words), sorted(i for p in phrases for i in range(len(words)) if words[i : i + len(p)] == p)

    rows = licenses.license_notices(docs).collect()
    assert sorted((r.n_words, sorted(r.places)) for r in rows) == sorted(places(t) for t in TEXTS * 3)


def test_word_counts_behind_text_probabilities(docs):
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    ids = [r.doc_id for r in docs.collect()]
    learnt = Counter(t for i, text in zip(ids, TEXTS * 3) if not held_out(i, 7, 2) for t in tokens(text))
    total, distinct = sum(learnt.values()), len(learnt)
    want = sorted((len(t), sum(x in learnt for x in t), total,
                   round(sum(math.log10((learnt[x] + 1) / (total + distinct + 1)) for x in t), 6))
                  for t in map(tokens, TEXTS * 3))
    rows = language_model.text_probabilities(docs, segmentations.default_model()).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == want
    assert all(r.score <= 0 for r in rows)


def test_every_subword_counts_in_text_probabilities(spark):
    # Made-up words that all begin with the same subword.
    words = [f"zq{c}" for c in "abcdefgh"]
    texts = [" ".join(words * 6)] * 60 + [" ".join(words[::-1] * 6)]
    ids = [i for i in range(200) if not held_out(i, 7, 2)][:60] + [next(i for i in range(200) if held_out(i, 7, 2))]
    rows = language_model.text_probabilities(spark.createDataFrame([*zip(ids, texts)], "doc_id long, text string"),
                                             segmentations.default_model()).collect()
    assert min(r.score for r in rows if not r.held_out) > next(r.score for r in rows if r.held_out) + 5


def test_a_long_text_leaves_room_for_those_after_it(spark):
    with open(segmentations.default_model(), "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    end = language_model.tokenizer(vocabulary.value).get_piece_size()

    def drawn(texts):
        table = spark.createDataFrame([*enumerate(texts)], "seed long, text string").selectExpr("seed", "cast(text as binary) text")
        rows = table.coalesce(1).mapInArrow(language_model._cut(vocabulary), "windows binary").collect()
        return np.concatenate([np.frombuffer(r.windows, np.int32) for r in rows]).reshape(-1, language_model.WINDOW + 1)

    long, short = "one " * 200_000, ["two three " * 30] * 100
    alone, both, twice = drawn([long]), drawn([long, *short]), drawn([long, *short, *short])
    assert len(alone) < len(both) < len(twice)
    assert not (both[:, :2] == [end + 1, end]).all(axis=1).any()  # no text is taken for an empty one


def test_the_model_learns_from_every_subword(spark):
    with open(segmentations.default_model(), "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    tokens = language_model.tokenizer(vocabulary.value)
    texts = ["one two three " * n for n in (0, 1, 5, 6, 700)] + [f"word{i}" for i in range(300)]
    table = spark.createDataFrame([(t,) for t in texts], "text string").selectExpr("cast(text as binary) text")
    rows = table.mapInArrow(language_model._cut(vocabulary), "windows binary").collect()
    wanted = np.concatenate([np.frombuffer(r.windows, np.int32).reshape(-1, language_model.WINDOW + 1)[:, 1:].ravel() for r in rows])
    want = Counter(i for t in texts for w in t.split() for i in tokens.encode(w)) + Counter({tokens.get_piece_size(): len(texts)})
    assert Counter(wanted[wanted >= 0].tolist()) == want
    # Steps go over each window, also where a task mixes them in several groups.
    groups = [np.full((n, language_model.WINDOW + 1), i, np.int32) for i, n in enumerate((150_000, 90_000, 7))]
    seen = np.concatenate([*language_model.steps(groups, np.random.default_rng(0))])
    assert np.bincount(seen[:, 0]).tolist() == [150_000, 90_000, 7]


def test_slopes_of_the_language_model_equal_small_differences():
    """Over every output group, with many rows in some and none in others, and with outputs too large for plain powers."""
    rng, size = np.random.default_rng(5), 2500
    model = language_model.new_model(np.arange(size, 0, -1.0))
    for name in ("tell", "tell_group"):
        model[name] = rng.normal(0, 0.5, model[name].shape).astype(np.float32)
    wanted = np.concatenate([np.zeros(700, int), rng.integers(0, 200, 900), [64, 1087, 1088, size - 1]])
    starts = language_model.group_starts(size)
    for large in (1, 60):
        h = (large * rng.random((len(wanted), language_model.WIDTH))).astype(np.float32)

        def direct(h, tell, wanted):
            def log_shares(out):
                return out - out.max() - np.log(np.exp(out - out.max()).sum())
            g = np.searchsorted(starts, wanted, "right") - 1
            part = slice(starts[g], starts[g + 1])
            return (log_shares(model["tell_group"].astype(float) @ h + model["usual_group"])[g]
                    + log_shares(tell[part] @ h + model["usual"][part])[wanted - starts[g]])

        slopes = {k: np.zeros_like(v) for k, v in model.items()}
        scores = language_model.log_probabilities(model, h, wanted, slopes)
        tell, wide = model["tell"].astype(float), h.astype(float)
        assert np.allclose(scores, [direct(*x) for x in zip(wide, [tell] * len(h), wanted)], rtol=1e-4, atol=1e-3)
        for row in (0, 800, len(h) - 3, len(h) - 1):
            step = np.eye(language_model.WIDTH)[3] * 1e-5
            slope = (direct(wide[row] - step, tell, wanted[row]) - direct(wide[row] + step, tell, wanted[row])) / 2e-5
            assert abs(slopes["h"][row, 3] * len(h) - slope) < 1e-3
        moved = tell.copy()
        moved[size - 1, 3] += 1e-4
        rare = np.flatnonzero(wanted >= starts[-2])
        slope = sum(direct(wide[i], tell, wanted[i]) - direct(wide[i], moved, wanted[i]) for i in rare) / 1e-4
        assert abs(slopes["tell"][size - 1, 3] * len(h) - slope) < 1e-2 * large


def test_steps_take_rows_that_repeat_and_leave_unused_parameters():
    sums, places = np.zeros((70_000, 2), np.float32), np.array([69_999, 3, -1, 0, 3, 3])
    language_model.add_rows(sums, places, np.ones((6, 2), np.float32))
    assert np.bincount(places % 70_000).tolist() == sums[:, 0].tolist() == sums[:, 1].tolist()
    found = {"w": np.ones((70_000, 2), np.float32)}
    optimizer = learning.Adam(found, 0.1)
    optimizer.update({"w": sums})
    optimizer.update({"w": np.zeros_like(sums)})
    assert np.flatnonzero((found["w"] != 1).any(axis=1)).tolist() == [0, 3, 69_999]


def test_windows_of_long_texts_are_stored_in_small_rows(spark):
    """A Parquet writer holds some hundred rows before it looks at their size."""
    with open(segmentations.default_model(), "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    table = spark.createDataFrame([("one two three " * 40_000,)] * 3, "text string").selectExpr("cast(text as binary) text")
    sizes = [len(r.windows) for r in table.coalesce(1).mapInArrow(language_model._cut(vocabulary), "windows binary").collect()]
    assert sum(sizes) > 3 * 4 * 120_000 and max(sizes) <= 100_000


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_groups, repeated_passages.cut_digests, licenses.license_notices,
    lambda docs: sharding.shuffled_shards(docs, shards=3),
    lambda docs: segmentations.sampled_segmentations(docs, segmentations.default_model()),
    lambda docs: language_model.text_probabilities(docs, segmentations.default_model()),
    lambda docs: decontamination.benchmark_passages(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
], ids=["near duplicates", "passages", "licences", "shards", "segmentations", "probabilities", "benchmark"])
def test_an_empty_table_gives_an_empty_result(docs, operator):
    assert operator(docs.limit(0)).count() == 0
