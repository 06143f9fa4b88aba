"""Exact Jaccard join of documents on word n-grams, by vertical partitioning.

The hashes of all n-grams have one global order, which is cut into fragments. If
two documents differ in at most d n-grams, then of d+1 or more fragments at
least one is the same in both, so only documents that agree in a whole fragment
can be similar. Some more fragments are cut, and as many with few n-grams
overlooked, since common passages fill such fragments alike. Between those candidates, overlaps are counted per fragment in
separate tasks and summed per pair.

Large groups of copies take no pairs within the group:

* documents with the same n-grams are one node from the start;
* a first round links each node to the one most like it among those that share
  a fragment (the most central of them, where there are many), which connects
  most groups;
* a second round tries the closest candidates that would join what is still apart,
  a spanning forest per large fragment;
* a third round tries what is left: all candidates in different components.

Parities of n-gram counts bound how far two nodes differ at least, and so drop
most false candidates before they are paired; no possible link is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm import arrays
from tenderlake.llm.components import components
from tenderlake.session import scratch_path

#: Bytes of parities per node, and of their sum in blocks, which buckets carry.
PARITY, SHORT = 256, 32
#: Fragments in which the overlaps of a pair are counted.
COUNTED = 4
#: Buckets of up to so many nodes are compared together.
SMALL = 64
#: Central nodes of a larger bucket that all its nodes are compared with first.
CENTRAL = 256
#: Pairs of a larger bucket that are compared at a time.
AT_ONCE = 1 << 20
FAR = 1 << 40
FILTER_BITS = 1 << 24

NODES = "doc_id bigint, size bigint, node bigint, parity binary"


def ngrams(data: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each text in ascending order, and where each text's start.

    ASCII letters count in lower case. A text with fewer words is one n-gram;
    one without words has none.
    """
    words, first = arrays.word_hashes(data, at, lower=True)
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    grams = arrays.mix(words)
    for k in range(1, min(n, len(words))):
        grams[:-k] = arrays.mix(grams[:-k] + words[k:])
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    whole = np.arange(len(words)) + n <= first[1:][text]
    for i in short.tolist():
        gram = sizes[i : i + 1].astype(np.uint64)
        for k in range(first[i], first[i + 1]):
            gram = arrays.mix(gram + words[k : k + 1])
        grams[first[i]], whole[first[i]] = gram[0], True
    grams, text = grams[whole], text[whole]
    starts = np.searchsorted(text, np.arange(len(sizes) + 1))
    parts = [np.unique(grams[a:b]) for a, b in zip(starts[:-1], starts[1:], strict=True)]
    return (np.concatenate(parts) if parts else grams), np.cumsum([0, *map(len, parts)])


class Cuts:
    """How sets of each size are cut, for a threshold of ``percent``.

    Sizes fall into classes; similar sets are in the same class or, where the
    smaller one lies close below the next class, both in that one. All sets in a
    class are cut alike.
    """

    def __init__(self, percent: int):
        self.percent = percent
        self.edges = [1]
        while self.edges[-1] < 2**40:
            self.edges.append(max(self.edges[-1] + 1, self.edges[-1] * 10_000 // percent**2))

    def classes(self, size: int) -> list[tuple[int, int, int]]:
        """(class, fragments, fragments to overlook) for a set of this size."""
        own = int(np.searchsorted(self.edges, size, "right"))
        out = []
        for c in (own, own + 1):
            low, high = self.edges[c - 1], self.edges[c] - 1
            if 100 * size >= self.percent * low:
                differ = high * (100 - self.percent) // self.percent
                if differ:
                    spare = (differ + 3) // 4
                    out.append((c, differ + 1 + spare, spare))
        return out

    def fragments(self, grams: np.ndarray) -> np.ndarray:
        """A hash per fragment and its content, without the fragments to overlook.

        Those are the ones with the fewest n-grams, which unlike texts are most
        likely to share. Similar sets agree in one fragment more than either
        overlooks. All sets order fragments alike, so of those in which two sets
        agree, neither overlooks the last.
        """
        out = [np.zeros(0, np.uint64)]
        for c, count, spare in self.classes(len(grams)):
            place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
            starts = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
            label = arrays.mix(np.arange(count, dtype=np.uint64) + np.uint64(c << 40))
            label[place[starts]] += np.add.reduceat(arrays.mix(grams), starts)
            label = arrays.mix(label)
            weight = np.bincount(place.astype(np.int64), minlength=count)
            out.append(label[np.lexsort((label, weight))[spare:]])
        return np.concatenate(out)


def _hashed(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]:
    """A function from batches of texts to (batch, hash of each text's n-grams, n-grams, where each text's start)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                grams, at = ngrams(*arrays.utf8(batch["text"]), n)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(arrays.mix(grams), dtype=np.uint64)))
                nodes = arrays.mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))
                yield batch, nodes.view(np.int64), grams, at

    return run


def _nodes(docs: DataFrame, n: int) -> DataFrame:
    """One row per document: the size, hash and parities of its set."""
    hashed = _hashed(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = PARITY * 8
        for batch, nodes, grams, at in hashed(batches):
            text = np.repeat(np.arange(len(nodes)), np.diff(at))
            odd = np.bincount(text * bits + (grams & np.uint64(bits - 1)).astype(np.int64), minlength=len(nodes) * bits) & 1
            parity = np.packbits(odd.astype(bool).reshape(-1, bits), axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(np.diff(at)), pa.array(nodes),
                 pa.array([p.tobytes() for p in parity], pa.binary())],
                ["doc_id", "size", "node", "parity"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, NODES)


def _fragments(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(fragment, node) for the fragments of every set; a task lists equal sets once."""
    hashed = _hashed(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts, seen = Cuts(percent), set()
        for _, nodes, grams, at in hashed(batches):
            found, owners = [np.zeros(0, np.uint64)], []
            for node, i, j in zip(nodes.tolist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                new = j > i and node not in seen
                seen.add(node)
                found.append(cuts.fragments(grams[i:j]) if new else found[0])
                owners.append(len(found[-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(nodes, owners))], ["fragment", "node"]
            )

    return docs.select("text").mapInArrow(run, "fragment bigint, node bigint")


def shared(fragments: DataFrame) -> DataFrame:
    """The rows (fragment, node) whose fragment several nodes have, without repeats.

    Sorted rows stream past; only the last one is held, until the next tells
    whether its fragment is shared.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, sent = np.zeros((2, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate([held, np.stack([batch["fragment"].to_numpy(), batch["node"].to_numpy()])], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
            rows = rows[:, new]
            if not rows.shape[1]:
                continue
            same = np.concatenate(([False], rows[0, 1:] == rows[0, :-1], [False]))
            several = same[1:] | same[:-1]
            sent_before, sent = sent, bool(several[-1]) or (sent and rows.shape[1] == 1)
            several[0] &= not sent_before
            yield pa.RecordBatch.from_arrays([pa.array(rows[0, several]), pa.array(rows[1, several])], ["fragment", "node"])
            held = rows[:, -1:]

    return (
        fragments.repartition("fragment").sortWithinPartitions("fragment", "node")
        .mapInArrow(run, "fragment bigint, node bigint")
    )


def _may_be_similar(x: np.ndarray, y: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """In how many parities sets of sizes a and b differ, and whether they can be similar at all.

    |A or B| is at least half of a + b + distance, and distance at most its (100 - percent) %.
    """
    distance = np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)
    possible = (200 * distance <= (100 - percent) * (a + b + distance)) & (
        100 * np.minimum(a, b) >= percent * np.maximum(a, b)
    )
    return distance, possible


def _central(parity: np.ndarray) -> np.ndarray:
    """The ``CENTRAL`` rows that are closest to what most rows have; copies of one text are closest to that text."""
    counts = np.zeros(SHORT * 8, np.int64)
    for a in range(0, len(parity), 1 << 16):
        counts += np.unpackbits(parity[a : a + (1 << 16)].view(np.uint8), axis=1).sum(axis=0, dtype=np.int64)
    most = np.packbits(2 * counts > len(parity)).view(np.uint64)
    return np.argsort(np.bitwise_count(parity ^ most).sum(axis=1), kind="stable")[:CENTRAL]


def _pairs(buckets: DataFrame, percent: int, take: str) -> DataFrame:
    """Candidates (a, b, distance) among the nodes of each fragment that are in different components.

    ``buckets`` has fragment, node, size, parity and root. ``take`` says which:

    * ``nearest``: for each node the one that its parities are closest to, in a
      large bucket among the most central nodes;
    * ``forest``: the same in small buckets; in a large one, pairs that connect
      all that candidates can connect, the closest first, and no more than that;
    * ``all``: every one.
    """

    def near(block: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How far the parities of rows i and j differ; FAR where they cannot be similar or are linked."""
        distance, possible = _may_be_similar(
            block["parity"][i], block["parity"][j], block["size"][i], block["size"][j], percent
        )
        return np.where(possible & (block["root"][i] != block["root"][j]), distance, FAR)

    def compared(block: dict[str, np.ndarray], asking: np.ndarray, others: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Distances of some of the asking rows to all others, and which rows of ``asking`` those are."""
        step = max(1, AT_ONCE // max(1, len(others)))
        for a in range(0, len(asking), step):
            own = slice(a, a + step)
            yield own, near(block, asking[own, None], others[None, :])

    def forest(block: dict[str, np.ndarray], every: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Candidates (i, j, distance) that connect the components of a bucket, without cycles."""
        label = np.unique(block["root"][every], return_inverse=True)[1]
        joined = True
        while joined:
            joined = False
            asking = np.flatnonzero(label != np.bincount(label).argmax())
            best, partner = np.full(len(asking), FAR), np.zeros(len(asking), np.int64)
            for own, distance in compared(block, every[asking], every):
                distance[label[asking[own], None] == label[None, :]] = FAR
                best[own], partner[own] = distance.min(axis=1), distance.argmin(axis=1)
            for k in np.argsort(best, kind="stable")[: np.count_nonzero(best < FAR)].tolist():
                i, j = asking[k], partner[k]
                if label[i] != label[j]:
                    label[label == label[i]] = label[j]
                    joined = True
                    yield every[i], every[j], best[k]

    def proposed(block: dict[str, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Rows that are to be paired. Small buckets are compared together, step by step, large ones one by one."""
        edges = np.flatnonzero(np.diff(block["fragment"], prepend=block["fragment"][0] - 1, append=block["fragment"][-1] + 1))
        end = np.repeat(edges[1:], np.diff(edges))
        large = np.diff(edges) > SMALL
        best, partner = np.full(len(end), FAR), np.zeros(len(end), np.int64)
        rows = np.flatnonzero(np.repeat(~large, np.diff(edges)))
        for step in range(1, SMALL):
            rows = rows[rows + step < end[rows]]
            if not len(rows):
                break
            distance = near(block, rows, rows + step)
            if take == "all":
                yield rows[distance < FAR], rows[distance < FAR] + step, distance[distance < FAR]
                continue
            for own, other in ((rows, rows + step), (rows + step, rows)):
                closer = distance < best[own]
                best[own[closer]], partner[own[closer]] = distance[closer], other[closer]
        for first, last in zip(edges[:-1][large], edges[1:][large], strict=True):
            every = np.arange(first, last)
            if take == "nearest":
                central = first + _central(block["parity"][first:last])
                for own, distance in compared(block, every, central):
                    best[every[own]], partner[every[own]] = distance.min(axis=1), central[distance.argmin(axis=1)]
            elif take == "forest":
                found = list(forest(block, every))
                if found:
                    yield tuple(np.array(found).T)
            else:  # of two components, one at least is not the largest
                roots, member = np.unique(block["root"][first:last], return_inverse=True)
                asking = every[member != np.bincount(member, minlength=len(roots)).argmax()]
                for own, distance in compared(block, asking, every):
                    i, j = np.nonzero(distance < FAR)
                    yield asking[own][i], every[j], distance[i, j]
        yield np.flatnonzero(best < FAR), partner[best < FAR], best[best < FAR]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            for i, j, distance in proposed(block):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["node"][i]), pa.array(block["node"][j]), pa.array(distance)], ["a", "b", "distance"]
                )

    found = (
        buckets.select("fragment", "node", "size", "root", "parity")
        .repartition(_tasks(buckets), "fragment").sortWithinPartitions("fragment")
        .mapInArrow(run, "a bigint, b bigint, distance bigint")
    )
    if take == "nearest":
        found = found.groupBy("a").agg(F.min(F.struct("distance", "b")).alias("m")).select("a", "m.b")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that all parities of both sets allow to be similar."""

    def run(x: pa.Array, y: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(v.to_pylist()), np.uint64).reshape(-1, PARITY // 8) for v in (x, y))
        return pa.array(_may_be_similar(x, y, a.to_numpy(), b.to_numpy(), percent)[1])

    left, right = (
        nodes.select(F.col("node").alias(k), F.col("parity").alias(f"p{k}"), F.col("size").alias(f"s{k}")) for k in "ab"
    )
    may = F.arrow_udf(run, "boolean")
    return pairs.join(left, "a").join(right, "b").filter(may("pa", "pb", "sa", "sb")).select("a", "b")


def _tasks(df: DataFrame) -> int:
    """A fixed number of tasks, as Spark would merge those with few bytes, however much they compute."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Blocks of whole buckets, from batches that are sorted by fragment."""
    held: list[dict[str, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = {k: batch[k].to_numpy() for k in ("fragment", "node", "size", "root")}
        columns["parity"] = np.frombuffer(b"".join(batch["parity"].to_pylist()), np.uint64).reshape(-1, SHORT // 8)
        held.append(columns)
        last = columns["fragment"][-1]
        if held[0]["fragment"][0] != last:
            cut = int(np.searchsorted(columns["fragment"], last))
            held[-1] = {k: v[:cut] for k, v in columns.items()}
            yield {k: np.concatenate([h[k] for h in held]) for k in columns}
            held = [{k: v[cut:] for k, v in columns.items()}]
    if held:
        yield {k: np.concatenate([h[k] for h in held]) for k in held[0]}


def _sets(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """(node, part, grams): the n-grams of the wanted (node, doc_id), in parts of the global order."""
    hashed = _hashed(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found, grams, at in hashed(batches):
            nodes, parts, content = [], [], []
            for node, own, i, j in zip(batch["node"].to_pylist(), found.tolist(), at[:-1], at[1:], strict=True):
                if node != own:  # another text under the same doc_id
                    continue
                cuts = np.searchsorted(grams[i:j], np.arange(1, COUNTED, dtype=np.uint64) << np.uint64(62)) + i
                for k, (x, y) in enumerate(zip([i, *cuts], [*cuts, j], strict=True)):
                    nodes.append(node)
                    parts.append(k)
                    content.append(grams[x:y].tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(parts, pa.int32()), pa.array(content, pa.binary())],
                ["node", "part", "grams"],
            )

    return (
        docs.select("doc_id", "text").filter(among(wanted, "doc_id")).join(wanted, "doc_id").select("node", "text")
        .mapInArrow(run, "node bigint, part int, grams binary")
    )


def among(wanted: DataFrame, key: str) -> Column:
    """Whether a row's ``key`` is one of ``wanted``; true for few others, false for none of them.

    It keeps most rows out of a join, so that this moves few texts. The filter
    is a bitmap of ``FILTER_BITS`` bits, whatever the number of rows.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    words = wanted.groupBy(F.floor(place / 32).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(place, F.lit(32)).cast("int"))).alias("bits")
    )
    bits = np.zeros(FILTER_BITS // 32, np.int64)
    for word, own in words.collect():
        bits[word] = own
    sent = wanted.sparkSession.sparkContext.broadcast(bits.astype(np.uint32))

    def has(at: pa.Array) -> pa.Array:
        at = at.to_numpy()
        return pa.array((sent.value[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1)

    return F.arrow_udf(has, "boolean")(place)


def _overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(
        [
            len(np.intersect1d(np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64), True))
            for x, y in zip(a, b, strict=True)
        ],
        pa.int64(),
    )


def _links(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """The candidates that are similar, by overlaps that are counted per part and summed."""
    pairs = _kept(_likely(candidates, nodes, percent), "pairs")
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = _kept(nodes.join(ends, "node").select("node", "doc_id"), "wanted")
    sets = _kept(_sets(docs, wanted, n), "sets")
    # Both joins have the same key, so the sets are moved once.
    parts = pairs.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(COUNTED - 1))))
    left, right = (sets.select(F.col("node").alias(k), "part", F.col("grams").alias(f"g{k}")) for k in "ab")
    count = F.arrow_udf(_overlap, "bigint")
    both = (
        parts.join(left, ["a", "part"]).join(right, ["b", "part"])
        .select("a", "b", "part", count("ga", "gb").alias("common"),
                ((F.octet_length("ga") + F.octet_length("gb")) / 8).cast("bigint").alias("together"))
        .groupBy("a", "b", "part").agg(F.max("common").alias("common"), F.max("together").alias("together"))
        .groupBy("a", "b").agg(F.sum("common").alias("common"), F.sum("together").alias("together"))
    )
    return both.filter(100 * F.col("common") >= percent * (F.col("together") - F.col("common"))).select("a", "b")


def _folded(parity: pa.Array) -> pa.Array:
    """The parities of ``SHORT`` bytes that those of ``PARITY`` bytes imply."""
    every = np.frombuffer(b"".join(parity.to_pylist()), np.uint8).reshape(-1, PARITY // SHORT, SHORT)
    return pa.array([p.tobytes() for p in np.bitwise_xor.reduce(every, axis=1)], pa.binary())


def _kept(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once to the shared folder."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document (doc_id, n_shingles, component_id): whom it is linked with, directly or through others.

    Two documents are linked when their sets of word n-grams have a Jaccard
    similarity of ``percent`` or more. ``component_id`` is the smallest doc_id
    of the component. NULL, empty and blank texts have no n-grams and stay
    alone. One row per input row; repeated rows are copies of each other. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = _kept(_nodes(docs, n), "nodes")
    nodes = _kept(
        found.filter("size > 0").groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("parity").alias("parity")),
        "sets",
    )
    folded = F.arrow_udf(_folded, "binary")
    short = nodes.select("node", "size", folded("parity").alias("parity"))
    buckets = _kept(shared(_fragments(docs, n, percent)).join(short, "node"), "buckets")
    roots, tried = nodes.select("node", F.col("node").alias("root")), None
    for take in ("nearest", "forest", "all"):
        placed = buckets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        pairs = _pairs(placed, percent, take)
        pairs = _kept(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        links = _kept(_links(docs, nodes, pairs, n, percent), "links")
        if links.take(1):
            roots = components(roots.toDF("a", "b").union(links))
    placed = _kept(
        nodes.select("node", "doc_id").join(roots, "node", "left")
        .select("node", "doc_id", F.coalesce("root", "node").alias("root")),
        "placed",
    )
    least = placed.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = _kept(_attached(placed.select("node", "root"), least, "root").select("node", "component_id"), "named")
    sized = found.select("doc_id", "size", "node")
    alone = sized.filter("size = 0").withColumn("component_id", F.col("doc_id"))
    return _attached(sized.filter("size > 0"), named, "node").unionByName(alone).select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _attached(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``values``, which has one row for each of their keys.

    Keys that a thousandth of all rows have, at most a thousand, are broadcast,
    so that no task gets all rows of a large group.
    """
    often = rows.groupBy(key).count().filter(F.col("count") >= rows.count() / 1000)
    hot = F.broadcast(_kept(often.select(key).join(values, key), "hot"))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(values, key))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents that share 90 % of their three-word shingles."""
    return similar(spark.read.parquet(f"{sf_dir}/documents.parquet"), n=3, percent=90)
