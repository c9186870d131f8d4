"""Encoding against the tokenizers' own libraries and alignment against brute force; all texts are made up for the tests."""

from collections import Counter
import os
import random

import numpy as np
import pytest
import tiktoken

from ledgerkit.llm import byte_pairs, token_links
from ledgerkit.llm.scratch import Scratch

rng = random.Random(4)
TEXTS = [None, "", " ", "\n", "a" * 5000, "ab" * 3000, "It's the cat's 12 tails,\n\n  isn't it?  ", "日本語🎉🎉 é　x\r\n",
         "left ▁ right", "<|endoftext|> <s> <0x0A>", "\x1c!\x1c", "ﷺﬁ é", "one two", "one two",
         "".join(rng.choices("etaoin", k=40_000)), "".join(rng.choices("abcé日🎉　 \n\t'.\r", k=3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 6 else None, t, "x", b"y", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens string, pairs binary, chunk int")


def test_tokens_are_those_of_the_library_and_decode(docs, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP_BYTES", 64)
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encoded_texts(docs, byte_pairs.default_ranks())
    rows = byte_pairs.decoded_texts(encoded, byte_pairs.default_ranks()).collect()
    got = Counter((r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist()), bytes(r.text)) for r in rows)
    assert got == Counter((i if i != 6 else None, tuple(library.encode_ordinary(t or "")), (t or "").encode())
                          for i, t in enumerate(TEXTS))


def test_a_text_longer_than_a_part_is_encoded_as_a_whole(spark):
    text = "word, " * (byte_pairs.LONG_TEXT // 5)
    encoded = byte_pairs.encoded_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), byte_pairs.default_ranks())
    ranks = byte_pairs.read_ranks(byte_pairs.default_ranks())
    library = tiktoken.Encoding("own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert np.frombuffer(encoded.first().tokens, "<u4").tolist() == library.encode_ordinary(text)


def test_a_lower_rank_made_by_a_merge_goes_first():
    # Joining a and b makes way for abc, which ranks before the pair of c and d.
    ranks = {bytes([b]): 300 + b for b in range(256)} | {b"ab": 5, b"abc": 1, b"cd": 6, b"aa": 7}
    pairs = byte_pairs.PackedWords(ranks).pairs
    assert [np.frombuffer(x, "<u4").tolist() for x in byte_pairs.merge_words([b"abcd", b"aaa", b"d"], ranks, pairs)] == [
        [1, 300 + ord("d")], [7, 300 + ord("a")], [300 + ord("d")]]


def test_queue_gives_lowest_ranks_and_leftmost_places():
    queue, waiting = byte_pairs.RankQueue(), [(rng.randrange(1 << 18), rng.randrange(99)) for _ in range(500)]
    for rank, place in waiting * 2:
        queue.push(rank, place)
    found = []
    while queue.top:
        rank = queue.lowest()
        found += [(rank, p) for p in sorted(queue.buckets[rank])]
        queue.close(rank)
    assert found == sorted(waiting * 2)


def brute_groups(aligner, text):
    """Groups of ids between the bytes where tokens of both kinds end."""
    sides = [aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)] if text else [[], []]
    written = [[aligner.meanings[k][i].as_py() for i in ids] for k, ids in enumerate(sides)]
    if any(b"".join(w) != (" " + (text or "")).encode() for w in written):
        return []
    ends = [np.cumsum([len(x) for x in w]).tolist() for w in written]
    cuts = [0, *sorted({*ends[0]} & {*ends[1]})]
    return [[[i for i, e in zip(ids, own) if a < e <= b] for ids, own in zip(sides, ends)] for a, b in zip(cuts, cuts[1:])]


def test_alignment_and_counts_match_brute_force(spark, docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    with open(files[0], encoding="utf-8") as text, open(files[1], "rb") as model:
        aligner = token_links.Aligner(text.read(), model.read())
    groups = [brute_groups(aligner, t) for t in TEXTS]
    links = [Counter((a, b) for left, right in g for a in left for b in right) for g in groups]
    held, highest = Counter(pair for own in links for pair in own), Counter()
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    want = Counter((i if i != 6 else None, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(own.values()),
                    ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g),
                    sum(n for pair, n in own.items() if held[pair] == highest[pair[0]]), sum(n * held[p] for p, n in own.items()))
                   for i, (g, own) in enumerate(zip(groups, links)))
    aligned = Scratch(spark).save(token_links.aligned_tokens(docs.repartition(3), *files))
    assert Counter(map(tuple, token_links.counted_links(aligned).collect())) == want


def test_empty_tables(spark, docs):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    assert byte_pairs.encoded_texts(docs.limit(0), byte_pairs.default_ranks()).count() == 0
    aligned = Scratch(spark).save(token_links.aligned_tokens(docs.limit(0), *files))
    assert token_links.counted_links(aligned).count() == 0
