"""Approximate nearest neighbours by cosine, with a hierarchical k-means tree.

The tree is fitted on a bounded sample and sent to every task; all vectors are
put into its leaves. A query descends to the nearest leaf and keeps the branches
that it passed in a priority queue, from which it takes the best bin next, leaf
after leaf. How many leaves a search visits is calibrated: for some queries the
true neighbours are found by brute force, and visits widen until the wanted
share of them lies in a visited leaf.

Queries meet the vectors of a leaf in blocks of bounded size, so a crowded leaf
spreads over tasks. A query is sent once for every few leaves that lie beside each
other in the tree, with a note of those it visits. Of vectors with equal components only those of the smallest
ids can be among the nearest, so the others need not be compared.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.session import scratch_path

#: The sample that the tree is fitted on holds at most so many numbers (20,000 vectors of 64).
SAMPLE_NUMBERS = 1_280_000
#: Queries whose true neighbours calibrate the search.
CALIBRATION = 200
#: Vectors of a leaf are compared in blocks of so many numbers, with up to so many queries.
BLOCK_NUMBERS, QUERIES = 1 << 17, 1000
#: Neighbours that a task holds before it passes them on.
HELD = 1_000_000
BRANCHES, LEAF_ROWS, ROUNDS = 8, 250, 8
#: Neighbouring leaves that a query is sent to together.
TOGETHER = 4
#: Scores closer than this are ties: sums of equal products differ by less.
TIE = 12


@dataclass
class Tree:
    """Inner nodes by number, each with its children's centres and numbers; leaf i is numbered -1 - i."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    root: int = -1
    leaves: int = 1

    def place(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector."""
        out, open_ = np.zeros(len(vectors), dtype=np.int32), [(self.root, np.arange(len(vectors)))]
        while open_:
            node, rows = open_.pop()
            if node < 0:
                out[rows] = -1 - node
                continue
            side = np.argmax(vectors[rows] @ self.centres[node].T, axis=1)
            open_ += [(child, rows[side == i]) for i, child in enumerate(self.children[node]) if (side == i).any()]
        return out

    def nearest_leaves(self, vector: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, self.root)]
        while queue:
            _, node = heapq.heappop(queue)
            while node >= 0:
                near = self.centres[node] @ vector
                best = int(np.argmax(near))
                for i, child in enumerate(self.children[node]):
                    if i != best:
                        heapq.heappush(queue, (-float(near[i]), child))
                node = self.children[node][best]
            yield -1 - node


def fit(sample: np.ndarray, seed: int = 0) -> Tree:
    """The tree of k-means splits of ``sample`` (unit vectors), down to leaves of a few rows."""
    rng, tree = np.random.default_rng(seed), Tree(leaves=0)
    open_: list[tuple[np.ndarray, int, int]] = [(np.arange(len(sample)), -1, 0)]
    while open_:
        rows, parent, place = open_.pop()
        sides = _split(sample[rows], rng) if len(rows) > LEAF_ROWS else None
        if sides is None:
            number, tree.leaves = -1 - tree.leaves, tree.leaves + 1
        else:
            centres, side = sides
            number = len(tree.centres)
            tree.centres.append(centres)
            tree.children.append([0] * len(centres))
            open_ += [(rows[side == i], number, i) for i in range(len(centres))]
        if parent < 0:
            tree.root = number
        else:
            tree.children[parent][place] = number
    return tree


def _split(vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray] | None:
    """Centres and sides of a k-means split; None where all vectors fall on one side."""
    centres = vectors[rng.choice(len(vectors), BRANCHES, replace=False)]
    for _ in range(ROUNDS):
        used, side = np.unique(np.argmax(vectors @ centres.T, axis=1), return_inverse=True)
        if len(used) < 2:
            return None
        centres = np.stack([vectors[side == i].sum(axis=0) for i in range(len(used))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-300)
    used, side = np.unique(np.argmax(vectors @ centres.T, axis=1), return_inverse=True)
    return (centres[used], side) if len(used) > 1 else None


def _numbers(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` (finite, not zero) at length one, in double precision."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return _unit(_numbers(column, dim))


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to the smaller id."""
    rounded = np.round(scores, TIE)
    if len(scores) > k:
        least = np.partition(rounded, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(rounded >= least)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -rounded[places]))][:k]


def _compare(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per query, its id repeated and the places and cosines of its best ``k`` other vectors."""
    near = queries @ vectors.T
    near[query_ids[:, None] == ids[None, :]] = -np.inf
    for i, scores in enumerate(near):
        places = _best(scores, ids, k)
        places = places[scores[places] > -np.inf]
        yield np.full(len(places), query_ids[i]), places, (vectors[places] * queries[i]).sum(axis=1).clip(-1, 1)


def _leading(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The best ``k`` of each query among all that was found."""
    queries, ids, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((ids, -np.round(scores, TIE), queries))
    new = np.r_[True, np.diff(queries[order]) != 0] if len(order) else np.zeros(0, bool)
    rank = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    order = order[rank < k]
    return queries[order], ids[order], scores[order]


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.round("score", TIE).desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _blocks(rows: DataFrame, dim: int) -> DataFrame:
    """Rows (leaf, vec_id, vector) gathered into blocks (leaf, ids, vectors) of one leaf each."""
    schema = pa.schema([("leaf", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    size = max(BLOCK_NUMBERS // dim, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaf, held, n = None, [], 0

        def block() -> pa.RecordBatch:
            numbers, vectors = (np.concatenate(x) for x in zip(*held, strict=True))
            return pa.record_batch([[leaf], [numbers.tobytes()], [vectors.tobytes()]], schema=schema)

        for batch in batches:
            leaves = batch.column(0).to_numpy(zero_copy_only=False)
            numbers, vectors = batch.column(1).to_numpy(zero_copy_only=False), _numbers(batch.column(2), dim)
            starts = np.flatnonzero(np.r_[True, leaves[1:] != leaves[:-1]]) if len(leaves) else []
            for a, b in zip(starts, [*starts[1:], len(leaves)], strict=True):
                for c in range(a, b, size):
                    d = min(b, c + size)
                    if held and (leaves[a] != leaf or n + d - c > size):
                        yield block()
                        held, n = [], 0
                    leaf = int(leaves[a])
                    held.append((numbers[c:d], vectors[c:d]))
                    n += d - c
        if held:
            yield block()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.select("leaf", "vec_id", "vector").repartitionByRange(parts, "leaf", "vec_id").sortWithinPartitions("leaf")
        .mapInArrow(run, "leaf int, ids binary, vectors binary")
    )


def usable(vectors: DataFrame, name: str = "embedding") -> DataFrame:
    """(vec_id, vector) of the vectors that can be compared: not NULL, not zero, without NULL and non-finite numbers."""
    v = F.col(name)
    odd = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kind = "array<float>" if vectors.schema[name].dataType.simpleString() == "array<float>" else "array<double>"
    return vectors.filter(F.col("vec_id").isNotNull() & ~odd & F.exists(v, lambda x: x != 0)).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), v.cast(kind).alias("vector")
    )


def _mapped(rows: DataFrame, schema: str, work: Callable[[pa.RecordBatch], Iterator[dict]]) -> DataFrame:
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    kinds |= {"array<float>": pa.list_(pa.float32()), "array<double>": pa.list_(pa.float64())}
    fields = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in schema.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in work(batch):
                yield pa.record_batch([pa.array(found[f.name], f.type) for f in fields], schema=fields)

    return rows.mapInArrow(run, schema)


def _calibrate(tree: Tree, placed: DataFrame, dim: int, k: int, recall: float) -> tuple[int, float]:
    """Leaves to visit so that this share of true neighbours is found, and the share that it finds."""
    asked = pa.Table.from_pandas(placed.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION).select("vec_id", "vector").toPandas())
    if not len(asked):
        return 1, 1.0
    query_ids, queries = asked["vec_id"].to_numpy(), _matrix(asked["vector"].combine_chunks(), dim)

    def work(batch: pa.RecordBatch) -> Iterator[dict]:
        leaves, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        vectors = _matrix(batch.column(2), dim)
        for numbers, places, scores in _compare(queries, query_ids, vectors, ids, k):
            yield {"query_id": numbers, "vec_id": ids[places], "leaf": leaves[places], "score": scores}

    found = _top(_mapped(placed.select("leaf", "vec_id", "vector"), "query_id bigint, vec_id bigint, leaf int, score double", work), k)
    true = found.select("query_id", "leaf").toPandas()
    rows = dict(zip(query_ids.tolist(), queries, strict=True))
    needed = []
    for query, leaves in true.groupby("query_id")["leaf"]:
        order = {leaf: i for i, leaf in enumerate(tree.nearest_leaves(rows[query]), 1)}
        needed += [order[leaf] for leaf in leaves]
    needed = np.sort(needed)
    if not len(needed):
        return 1, 1.0
    visits = int(needed[int(np.ceil(recall * len(needed))) - 1])
    return visits, float((needed <= visits).mean())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, name: str = "embedding") -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries``, other than the query's own.

    Both have vec_id and the vector column ``name``; a query's own row is the one
    of its vec_id. Vectors that are not ``usable``, or of another length than
    most of ``vectors``, neither ask nor answer. Returns query_id, rank (from
    1), vec_id and score (the cosine, in double precision; ties go to the
    smaller vec_id), with ``visited`` and ``recall``: how many leaves a search
    visits, and the share of true neighbours that this found in the calibration.
    Where fewer than ``k`` others exist, all are returned. Repeated rows count
    once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors, name), usable(queries, name)
    usual = rows.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    dim = usual["dim"] if usual else 1
    rows, asked = (x.filter(F.size("vector") == dim).distinct() for x in (rows, asked))
    kind = rows.schema["vector"].dataType.simpleString()
    number = np.float32 if kind == "array<float>" else np.float64
    same = Window.partitionBy("vector").orderBy("vec_id")
    path = scratch_path(spark, "vectors")
    rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).drop("copy").write.parquet(path)
    different = spark.read.parquet(path)
    sample = different.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(SAMPLE_NUMBERS // dim, 1)).select("vector").toArrow()
    tree = fit(_matrix(sample["vector"].combine_chunks(), dim)) if len(sample) else Tree()
    shared = spark.sparkContext.broadcast(tree)

    def place(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"leaf": shared.value.place(_matrix(batch.column(1), dim)), "vec_id": batch.column(0), "vector": batch.column(1)}

    path = scratch_path(spark, "leaves")
    _mapped(different, f"leaf int, vec_id bigint, vector {kind}", place).write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = np.zeros(tree.leaves, dtype=np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    visits, reached = _calibrate(tree, placed, dim, k, recall)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries by the leaves that they visit: as many as calibrated, and more until k others are in reach."""
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                part = batch.slice(start, QUERIES)
                numbers, queries = part.column(0).to_numpy(), _numbers(part.column(1), dim)
                visited = np.zeros((len(numbers), -(-len(sizes) // TOGETHER), TOGETHER), dtype=bool)
                for i, query in enumerate(_unit(queries)):
                    reach = 0
                    for n, leaf in enumerate(shared.value.nearest_leaves(query), 1):
                        visited[i, leaf // TOGETHER, leaf % TOGETHER] = True
                        reach += sizes[leaf]
                        if n >= visits and reach > k:
                            break
                for group in np.flatnonzero(visited.any(axis=(0, 2))):
                    rows = np.flatnonzero(visited[:, group].any(axis=1))
                    yield pa.record_batch(
                        [pa.array([group], pa.int32()), *([x.tobytes()] for x in (numbers[rows], queries[rows], visited[rows, group]))],
                        ["group", "query_ids", "queries", "visited"],
                    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best of each query in this task's leaves; what is held is passed on when it grows large."""
        held, n = [], 0
        for query_ids, queries, visited, leaf, ids, vectors in (row for batch in batches for row in zip(*batch.columns, strict=True)):
            here = np.frombuffer(visited.as_buffer(), bool).reshape(-1, TOGETHER)[:, leaf.as_py() % TOGETHER]
            if not here.any():
                continue
            query_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (query_ids, ids))
            queries, vectors = (np.frombuffer(x.as_buffer(), number).reshape(-1, dim) for x in (queries, vectors))
            for asking, places, scores in _compare(_unit(queries[here]), query_ids[here], _unit(vectors), ids, k):
                held.append((asking, ids[places], scores))
                n += len(places)
            if n > HELD:
                held = [_leading(held, k)]
                n = len(held[0][0])
                if n > HELD // 2:
                    yield pa.record_batch(list(held[0]), ["query_id", "vec_id", "score"])
                    held, n = [], 0
        if held:
            yield pa.record_batch(list(_leading(held, k)), ["query_id", "vec_id", "score"])

    # Spark cannot know how many leaves a query visits; it would take the questions for a table small enough to broadcast.
    questions = asked.mapInArrow(route, "group int, query_ids binary, queries binary, visited binary").hint("merge")
    blocks = _blocks(placed, dim).withColumn("group", F.floor(F.col("leaf") / TOGETHER).cast("int"))
    pairs = questions.join(blocks, "group").select("query_ids", "queries", "visited", "leaf", "ids", "vectors")
    return _top(pairs.mapInArrow(search, "query_id bigint, vec_id bigint, score double"), k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score",
        F.lit(visits).alias("visited"), F.lit(reached).alias("recall"),
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest others of every 50th vector of ``embeddings``, by vec_id."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))
