"""Near-duplicate documents by circulant MinHash.

1. Each document's set of word shingles gets a MinHash signature from two
   permutations: the first scatters the shingles, the second, shifted by one
   place per coordinate, gives all coordinates (Li and Li, "C-MinHash", 2022).
2. Documents that agree on all coordinates of some band are candidates. In
   each such bucket the member with the smallest hash is the centre, and every
   candidate pair shares a centre. As centres are chosen by one order for all
   bands, a document has few of them.
3. Members are compared with their centre on full sets. Those that fall below
   the threshold are then compared with the other members of the centre's
   family, block by block, so a link between two members is not lost when
   neither, or only one, is linked with the centre.
4. Connected components of the confirmed links are the groups.

Equal sets are one node throughout. Pairs are never expanded: blocks have a
fixed number of members and return a spanning forest of their links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.scratch import Scratch
from ledgerkit.llm.text import WordHashes, blank_words, mix, shingle_set, slices, texts_of

#: 42 bands of 6 coordinates: a pair at similarity 0.8 shares no band with a probability of 3 in a million.
BANDS, ROWS = 42, 6
#: Places of the permuted universe that shingles are scattered over.
UNIVERSE_BITS = 22
#: Most members of a family that meet in one block.
BLOCK = 256


def circulant_table(seed: int = 1) -> np.ndarray:
    """Row i holds what all coordinates see of a shingle at place i: a run of the second permutation."""
    size, width = 1 << UNIVERSE_BITS, BANDS * ROWS
    order = np.random.default_rng(seed).permutation(size).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[: width - 1]]), width)


def signature(shingles: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Minimum of every coordinate over a set; the top bits of a shingle's mixed hash are the first permutation."""
    places = (shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)
    parts = [table[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)]
    return np.min(parts, axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band of each signature."""
    rows = signatures.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)


def set_hash(shingles: np.ndarray) -> int:
    """Hash of a whole set, as a signed 64-bit integer."""
    total = np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


def _sketches(width: int, words: Callable) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, table = WordHashes(), circulant_table()
        for batch in slices(batches, "text"):
            sizes, nodes, found = [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(hashes.of(words(text.as_py())), width)
                sizes.append(len(shingles))
                nodes.append(set_hash(shingles) if len(shingles) else None)
                if len(shingles):
                    found.append(signature(shingles, table))
            keys = band_keys(np.array(found, np.uint32)).ravel() if found else np.empty(0, np.int64)
            ends = np.cumsum([0] + [BANDS * (n > 0) for n in sizes])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "node": pa.array(nodes, pa.int64()),
                                   "bands": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))})
    return run


def _sets(width: int, words: Callable) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text"):
            sets = [shingle_set(hashes.of(words(x.as_py())), width) for x in batch.column("text")]
            # An id that occurs with several texts is read with each of them; only the one asked for counts.
            keep = [i for i, (s, n) in enumerate(zip(sets, batch.column("node").to_pylist()))
                    if len(s) and set_hash(s) == n]
            yield pa.record_batch({"node": batch.column("node").take(pa.array(keep, pa.int64())),
                                   "shingles": pa.array([sets[i].tobytes() for i in keep], pa.binary())})
    return run


def _similar(common: np.ndarray | int, size: int, sizes: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * common >= percent * (size + sizes - common)


def _check_centres(percent: int) -> Callable:
    """Rows come sorted by centre and block, the centre's own set first."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch in batches:
            rows = zip(batch.column("centre").to_pylist(), batch.column("node").to_pylist(), batch.column("shingles"))
            out = []
            for c, node, shingles in rows:
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                if node == c:
                    centre, own = c, shingles.copy()
                    continue
                if c != centre:
                    raise ValueError("the centre's set is missing")
                at = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
                common = int(np.count_nonzero(own[at] == shingles))
                out.append((c, node, bool(_similar(common, len(own), len(shingles), percent))))
            yield pa.record_batch([pa.array(x, t) for x, t in zip(
                zip(*out) if out else ((), (), ()), (pa.int64(), pa.int64(), pa.bool_()))], ["centre", "node", "linked"])
    return run


def forest(left: dict[int, np.ndarray], right: dict[int, np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between ``left`` and ``right`` sets that join what earlier links of this call left apart."""
    names = list(right)
    sizes = np.array([len(right[x]) for x in names])
    values = np.concatenate([right[x] for x in names])
    owners = np.repeat(np.arange(len(names)), sizes)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    parent = {x: x for x in [*names, *left]}

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for node, shingles in left.items():
        start, stop = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
        counts = stop - start
        places = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        common = np.bincount(owners[places], minlength=len(names))
        for k in np.flatnonzero(_similar(common, len(shingles), sizes, percent)):
            a, b = root(node), root(names[k])
            if a != b:
                parent[a] = b
                links.append((node, names[k]))
    return links


def _compare_blocks(percent: int) -> Callable:
    """Rows come sorted by family and pair of blocks; a pair of blocks is held in memory, not more."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sides = None, ({}, {})

        def links() -> pa.RecordBatch:
            found = forest(*sides, percent) if all(sides) else []
            return pa.record_batch({"a": pa.array([x for x, _ in found], pa.int64()),
                                    "b": pa.array([x for _, x in found], pa.int64())})

        for batch in batches:
            columns = [batch.column(x).to_pylist() for x in ("centre", "i", "j", "side", "node")]
            for c, i, j, side, node, shingles in zip(*columns, batch.column("shingles")):
                if (c, i, j) != key:
                    yield links()
                    key, sides = (c, i, j), ({}, {})
                sides[side][node] = np.frombuffer(shingles.as_buffer(), np.uint64).copy()
        yield links()
    return run


def _links(docs: DataFrame, sketches: DataFrame, scratch: Scratch, width: int, percent: int,
           words: Callable) -> DataFrame:
    """Confirmed links between different sets, enough to connect all that are similar."""
    entries = sketches.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    centres = scratch.save(entries.groupBy("bucket").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
                           .where("centre < last").select("bucket", "centre"))
    stars = scratch.save(entries.join(centres, "bucket").where("node != centre").select("centre", "node").distinct())
    scratch.drop(centres)

    nodes = stars.select("node").union(stars.select("centre")).distinct()
    owners = sketches.join(nodes, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    texts = docs.join(owners, "doc_id").select("node", "text")
    sets = scratch.save(texts.mapInArrow(_sets(width, words), "node long, shingles binary")
                        .groupBy("node").agg(F.max("shingles").alias("shingles")))

    def blocks(count: str) -> F.Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def block(of: F.Column) -> F.Column:
        return F.pmod(F.xxhash64("node"), of).cast("int")

    sizes = scratch.save(stars.groupBy("centre").agg(F.count("*").alias("n")))
    members = stars.join(sizes, "centre").select("centre", block(blocks("n")).alias("i"), "node")
    own = sizes.select("centre", F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("i"),
                       F.col("centre").alias("node"))
    checked = scratch.save(
        members.union(own).join(sets, "node")
        .repartition("centre", "i").sortWithinPartitions("centre", "i", F.col("node") != F.col("centre"))
        .select("centre", "node", "shingles")
        .mapInArrow(_check_centres(percent), "centre long, node long, linked boolean"))

    # Members below the threshold meet the rest of their family in pairs of blocks.
    families = scratch.save(checked.groupBy("centre").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("m"))
                            .where("m > 0 and n > 1"))
    rest = checked.join(families, "centre")
    left = rest.where(~F.col("linked")).select(
        "centre", block(blocks("m")).alias("i"), F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("j"),
        F.lit(0).alias("side"), "node")
    right = rest.select("centre", F.explode(F.sequence(F.lit(0), blocks("m") - 1)).alias("i"),
                        block(blocks("n")).alias("j"), F.lit(1).alias("side"), "node")
    more = (left.union(right).join(sets, "node").repartition("centre", "i", "j").sortWithinPartitions("centre", "i", "j")
            .select("centre", "i", "j", "side", "node", "shingles")
            .mapInArrow(_compare_blocks(percent), "a long, b long"))
    links = scratch.save(checked.where("linked").select(F.col("centre").alias("a"), F.col("node").alias("b")).union(more))
    scratch.drop(stars, sets, sizes, checked, families)
    return links


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          words: Callable[[bytes | None], list[bytes]] = blank_words) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id of the group) and ``kept`` (whether the
    document is that one). A text with fewer words than ``width`` counts as
    one shingle. A null text or one without words, and a row without an id,
    is a group of its own and is kept; its ``component_id`` is its id. Repeated rows
    give repeated result rows. Sets are told apart by a 64-bit hash.
    """
    spark: SparkSession = docs.sparkSession
    scratch = Scratch(spark)
    docs = texts_of(docs)
    sketches = scratch.save(docs.mapInArrow(_sketches(width, words),
                                            "doc_id long, n_shingles long, node long, bands array<long>"))
    named = sketches.where("doc_id is not null")
    roots = scratch.save(connected_components(_links(docs, named, scratch, width, percent, words), scratch))
    labelled = named.where("node is not null").join(roots, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "node").alias("label"))
    # Stored, so that the join below reads both sides by a plain shuffle, which adaptive execution can split.
    first = scratch.save(labelled.groupBy("label").agg(F.min("doc_id").alias("component_id")))
    alone = sketches.where("doc_id is null or node is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (labelled.join(first, "label").select("doc_id", "n_shingles", "component_id").union(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by two-word shingles at a similarity of 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), width=2)
