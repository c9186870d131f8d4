"""What the operators' methods promise, by enumeration and brute force; texts and vectors are made up."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from ledgerkit.llm import exact_search, licenses, toxicity
from ledgerkit.llm.learning import Sample


def test_tag_marginals_match_all_tag_sequences():
    dice = np.random.default_rng(5)
    lift, begins = np.exp(dice.normal(size=9)), np.array([1, 0, 0, 0, 0, 1, 0, 0, 1], bool)
    model = {"move": dice.normal(size=(2, 2)), "start": dice.normal(size=1)}
    ahead, behind = toxicity.messages(lift, begins, model)
    follows = np.flatnonzero(~begins)
    pairs = toxicity.pair_marginals(lift, ahead, behind, follows, model["move"])
    single, double, total = np.zeros(9), np.zeros((2, 2, len(follows))), 0.0
    for tags in map(np.array, product((0, 1), repeat=9)):
        weight = np.prod(lift**tags) * np.exp(model["start"][0] * tags[begins].sum() + model["move"][tags[follows - 1], tags[follows]].sum())
        total += weight
        single += weight * tags
        double[tags[follows - 1], tags[follows], np.arange(len(follows))] += weight
    np.testing.assert_allclose(toxicity.marginals(lift, begins, model), single / total)
    np.testing.assert_allclose(pairs, double / total)


def test_a_long_toxic_text_leaves_room_for_the_others():
    filler = [b"w%d" % i for i in range(50)]
    long = [b"oldslur", *filler] * 2000
    short = [[b"newslur", *filler]] * 20
    learnt = toxicity.runs([long, *short], 5000)
    assert learnt[1:] == [[d] for d in short] and 3000 < sum(map(len, learnt[0])) <= 5000
    assert toxicity.runs([], 10) == [] and toxicity.runs([[]], 10) == [[[]]]
    texts = [b" ".join(d) for d in (*[long] * 6, *short[:18])] + [b" ".join(filler[i:]) for i in range(24)]
    # Copies are no further evidence, so each text gets a word of its own.
    texts = [t + b" own%d" % i for i, t in enumerate(texts)]
    labels = np.repeat([1.0, 0.0], 24)
    fitted = toxicity.fit(Sample(texts, labels, np.ones(48)), most=5000)
    weights = fitted["model"]["weights"]
    assert weights[fitted["names"][b" newslur"]] > 1 and weights[fitted["names"][b" oldslur"]] > 1


def test_notices_need_all_their_rare_words_in_place():
    notices, weights = licenses.index_templates({b"license": 90, b"the": 100, b"gnu": 3, b"version": 40}, 100)
    gpl = next(n for n in notices if n.label == "gpl")
    assert gpl.rare[0][0] == b"general" and len(gpl.rare) == licenses.RARE_WORDS

    def found(text):
        return licenses.notices_in(text.encode().split(), notices, weights)

    grant = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    assert found(f"x {grant} y")[:2] == ([], {"mit"}) and found(grant)[2] == 1.0
    assert found(grant.replace("person", "body"))[1] == {"mit"} and found(grant.replace("person", "body"))[2] < 1
    assert found("gnu general public license version 3")[:2] == ([(0, "gpl")], {"gpl", "gpl-3"})
    # The rare words are there, but not at these distances, or the phrase is not whole.
    assert found("public gnu license general")[1] == set() and found("gnu general public licence")[1] == set()
    assert found("cc by nc cc by")[0] == [(0, "cc-by"), (3, "cc-by")]


def test_search_stops_early_where_few_vectors_are_long():
    dice = np.random.default_rng(1)
    vectors = dice.integers(-9, 10, (4000, 8)).astype(float)
    vectors[::400] *= 50
    lists = exact_search.Lists(vectors, np.arange(4000))
    shares = []
    for skip, query in enumerate(vectors[:50]):
        best, depth = lists.best(query, 5, skip, -np.inf)
        scores = vectors @ query
        scores[skip] = -np.inf
        assert [i for i, _ in best] == np.lexsort((np.arange(4000), -scores))[:5].tolist()
        shares.append(len(lists.met(query, depth)) / 4000)
    assert np.median(shares) < 0.1  # of the vectors were scored


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [5, 6, 7]), (4, [1, 1, 1]), (5, [1]), (6, []), (7, None), (8, [None, 1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = exact_search.top_inner_products(table, F.lit(True)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 11), (2, 1, 1, 11), (3, 1, 4, 18), (4, 1, 3, 18)]
    assert exact_search.top_inner_products(table.limit(0), F.lit(True)).count() == 0
