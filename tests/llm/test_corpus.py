"""Small brute-force checks of the corpus operators; all texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerkit.llm import decontamination, exact_search, near_duplicates, repeated_passages, segmentations, sharding

SCHEMA = "doc_id long, text string, score string, node string"
WORDS = " ".join(f"w{i}" for i in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, WORDS), (2, WORDS), (3, WORDS + " end"), (4, None), (5, ""), (6, "one"), (7, "one"), (None, WORDS),
            (8, "a b c d e f g h"), (8, "a b c d e f g h")]
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def test_near_duplicates_group_copies_and_keep_odd_rows(docs):
    found = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 6), (None, None), (8, 8)}


def test_repeated_passages_match_brute_force(docs):
    texts, length = [(r.text or "").encode() for r in docs.collect()], 40
    starts = [t[i : i + length] for t in texts for i in range(len(t) - length + 1)]
    want = []
    for t in texts:
        covered = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            covered[i : i + length] |= starts.count(t[i : i + length]) > 1
        want.append((len(t), int(covered.sum())))
    cuts = repeated_passages.repeated_passages(docs, length, head=20).select("text_key", "n_removed")
    got = docs.withColumn("text_key", repeated_passages.text_key()).join(cuts, "text_key", "left").select(
        F.coalesce(F.octet_length("text"), F.lit(0)), F.coalesce("n_removed", F.lit(0)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_passages_of_over_fifty_short_words_are_cut(spark):
    passage = [f"p{i}" for i in range(51)]
    texts = [f"one two {' '.join(passage)} three", f"four  {'\n'.join(passage)}\nfive six",
             f"seven {' '.join(passage[:50])} eight", None, " \n"]
    rows = [(i, t, 0 if t is None else len(t)) for i, t in enumerate(texts)]
    kept = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    # The third text shares only 50 words with the others.
    want = ["one two three", "four  five six", *texts[2:]]
    assert sorted(map(tuple, kept.collect())) == [(i, t, 0 if t is None else len(t)) for i, t in enumerate(want)]


def test_benchmark_window_is_found_where_it_stands(spark, docs):
    items = spark.createDataFrame([(9, "w5 w6 W7, w8 w9"), (10, "absent words"), (11, None)], "item_id long, text string")
    rows = decontamination.benchmark_passages(docs, items, width=4).where("doc_id = 1").collect()
    assert [(r.spans, r.items) for r in rows] == [([[5, 10]], ["9"])]


def test_segmentations_are_distinct_and_decode(docs):
    rows = segmentations.sampled_segmentations(docs.where("doc_id < 8"), segmentations.default_model(), k=2).collect()
    assert all(r.decodes for r in rows)
    assert len({(r.doc_id, tuple(r.pieces)) for r in rows}) == len(rows)


def test_search_matches_all_products(spark):
    x = np.random.default_rng(0).integers(-9, 9, (200, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<long>")
    found = exact_search.top_inner_products(table, F.col("vec_id") % 50 == 0, 3).collect()
    want = {(q, n + 1, j) for q in range(0, 200, 50)
            for n, j in enumerate([j for j in np.lexsort((np.arange(200), -(x @ x[q]))) if j != q][:3])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == want


def test_shards_are_even_and_slots_have_no_gaps(docs):
    rows = sharding.shuffled_shards(docs, shards=3).collect()
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(3)]
    assert sorted(map(len, slots)) == [3, 3, 4] and all(s == list(range(len(s))) for s in slots)
