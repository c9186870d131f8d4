"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are packed into blocks, and every block of queries meets every block of
candidates. Inside a block each dimension has its list of candidates in order
of value. A query reads all lists from the end that suits it, deeper and deeper;
whatever it meets is scored in full. A candidate not met yet can score no more
than the values at the current depth allow, so the search stops once that bound
is below the k-th best score found so far, in this block or an earlier one. Blocks'
results are then merged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerkit.llm.scratch import Scratch

#: Vectors of a block.
BLOCK = 4096
#: Groups that candidate blocks are dealt to; queries visit each.
GROUPS = 64


class Lists:
    """A block of vectors with one list per dimension, in order of value."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.up = np.argsort(vectors, axis=0, kind="stable")
        #: Depths at which bounds are known, each four times the one before, and the values there from either end.
        self.depths = np.unique(np.minimum(8 * 4 ** np.arange(16), len(vectors)))
        self.low = np.take_along_axis(vectors, self.up[self.depths - 1], axis=0)
        self.high = np.take_along_axis(vectors, self.up[-self.depths], axis=0)

    def met(self, query: np.ndarray, depth: int) -> np.ndarray:
        """Vectors that stand in the first ``depth`` places of a list, read from the end that suits the query."""
        if depth * len(query) >= len(self.vectors):
            return np.arange(len(self.vectors))  # the lists' heads may name every vector
        return np.unique(np.where(query > 0, self.up[-depth:], self.up[:depth]))

    def scored(self, query: np.ndarray, depth: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        rows = self.met(query, depth)
        scores = (self.vectors if len(rows) == len(self.vectors) else self.vectors[rows]) @ query
        return (rows[rows != skip], scores[rows != skip]) if skip >= 0 else (rows, scores)

    def best(self, query: np.ndarray, k: int, skip: int, floor: float) -> tuple[list[tuple[int, float]], int]:
        """Rows and scores of the ``k`` best inner products, ties to smaller ids, and the depth read; row ``skip`` takes no part.

        Scores below ``floor``, which ``k`` vectors elsewhere reach, may be left out.
        """
        # What an unmet vector can score: a positive weight reads its list from the top, a negative one from the bottom.
        bounds = self.high @ np.maximum(query, 0) + self.low @ np.minimum(query, 0)

        def last_depth() -> int:
            """The first depth whose bound is below the floor; the floor only rises, so no deeper one is needed."""
            enough = np.flatnonzero(bounds < floor)
            return int(self.depths[enough[0]]) if len(enough) else len(self.vectors)

        depth, first = last_depth(), int(self.depths[0])
        if depth > first and first * len(query) < len(self.vectors):
            scores = self.scored(query, first, skip)[1]
            if len(scores) >= k:
                floor = max(floor, np.partition(scores, -k)[-k])
                depth = last_depth()
        rows, scores = self.scored(query, depth, skip)
        if len(scores) > k:
            near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            rows, scores = rows[near], scores[near]
        return [(int(rows[i]), scores[i]) for i in np.lexsort((self.ids[rows], -scores))[:k]], depth


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length as one row each."""
    for batch in batches:
        lengths = pc.list_value_length(batch.column("vector"))
        for length in pc.unique(lengths):
            own = batch.filter(pc.equal(lengths, length))
            for start in range(0, own.num_rows, BLOCK):
                part = own.slice(start, BLOCK)
                yield pa.record_batch({
                    "length": pa.array([length.as_py()], pa.int32()), "rows": [part.column("row").to_numpy().tobytes()],
                    "ids": [part.column("vec_id").to_numpy().tobytes()], "size": pa.array([part.num_rows], pa.int32()),
                    "vectors": [part.column("vector").flatten().to_numpy().tobytes()]})


def _search(k: int) -> Callable:
    """Rows come sorted by query block; what a query has found in earlier blocks raises its floor in later ones."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, floors, held, lists, where = None, {}, None, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                q_rows, q_ids, rows, ids = (np.frombuffer(row[c], np.int64) for c in ("q_rows", "q_ids", "rows", "ids"))
                queries = np.frombuffer(row["q_vectors"], np.int64).reshape(row["q_size"], -1)
                if row["q_rows"] != asked:
                    asked, floors = row["q_rows"], {}
                if row["rows"] != held:
                    held, vectors = row["rows"], np.frombuffer(row["vectors"], np.int64).reshape(row["size"], -1)
                    largest = float(np.abs(vectors).max())
                    # Whole numbers up to 2**53 are exact as doubles, which multiply much faster.
                    lists = Lists(vectors.astype(float) if largest**2 * vectors.shape[1] < 2**50 else vectors, ids)
                    where = {r: i for i, r in enumerate(rows.tolist())}
                if lists.vectors.dtype == float and float(np.abs(queries).max()) * largest * queries.shape[1] < 2**53:
                    queries = queries.astype(float)
                found = []
                for query_row, query_id, query in zip(q_rows.tolist(), q_ids.tolist(), queries):
                    best = floors.setdefault(query_row, [])
                    floor = best[-1] if len(best) == k else -np.inf
                    for i, score in lists.best(query, k, where.get(query_row, -1), floor)[0]:
                        if score >= floor:
                            found.append((query_row, query_id, int(ids[i]), int(score)))
                            best.append(score)
                    best.sort(reverse=True)
                    del best[k:]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in (zip(*found) if found else ((),) * 4)],
                                      ["query_row", "query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product with each query, the query's own row left out.

    ``vectors`` has ``vec_id`` (long) and ``vector`` (array of long); rows
    with a null id, vector or component take no part, and vectors only meet those of their own length. A repeated
    row is a candidate for its copies, and a repeated query is answered each time, under the same id.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    """
    scratch = Scratch(vectors.sparkSession)
    usable = scratch.save(vectors.where("vec_id is not null and vector is not null and size(vector) > 0 "
                                        "and not exists(vector, x -> x is null)")
                          .select("vec_id", "vector", is_query.alias("is_query"), F.monotonically_increasing_id().alias("row")))
    layout = "length int, rows binary, ids binary, size int, vectors binary"
    packed = [x.select("row", "vec_id", "vector").mapInArrow(_pack, layout) for x in (usable, usable.where("is_query"))]
    blocks = packed[0].withColumn("part", F.pmod(F.xxhash64("rows"), F.lit(GROUPS)).cast("int"))
    queries = packed[1].select("length", *(F.col(c).alias(f"q_{c}") for c in ("rows", "ids", "size", "vectors")),
                               F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("part"))
    found = blocks.join(queries, ["part", "length"]).sortWithinPartitions("q_rows").drop("part", "length").mapInArrow(
        _search(k), "query_row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, components taken as whole multiples of 1/256."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return top_inner_products(vectors.where(finite).select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)
