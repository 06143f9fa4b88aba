"""Shared fragments against a plain count, with repeats across batches."""

import collections
import random

from tenderlake.llm import similarity


def test_shared_fragments_match_a_count(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(60), rng.randrange(4)) for _ in range(150)] + [(7, i) for i in range(40)] + [(99, 1)] * 30
    nodes = collections.defaultdict(set)
    for fragment, node in rows:
        nodes[fragment].add(node)
    want = sorted((f, n) for f, own in nodes.items() if len(own) > 1 for n in own)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    df = spark.createDataFrame(rows, "fragment bigint, node bigint")
    try:
        for size in ("1", "2", "3", "10000"):
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
            assert sorted(map(tuple, similarity.shared(df).collect())) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert similarity.shared(df.limit(0)).count() == 0
