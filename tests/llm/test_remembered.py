"""What a worker remembers lasts as long as stages ask for it."""

import os

import pyarrow as pa

from tenderlake.llm import bpe, remembered


def test_earlier_stages_are_forgotten(monkeypatch):
    built, stage = [], [1]
    monkeypatch.setattr(remembered, "_kept", {})
    monkeypatch.setattr(remembered, "TaskContext", type("Fake", (), {"get": lambda: type("", (), {"stageId": lambda s: stage[0]})()}))

    def ask(name):
        return remembered.remember(name, lambda: built.append(name) or name)

    assert [ask("a"), ask("b"), ask("a"), ask("b")] == ["a", "b", "a", "b"] and built == ["a", "b"]
    stage[0] = 2
    assert ask("b") == "b" and built == ["a", "b"] and set(remembered._kept) == {"b"}
    ask("a")
    assert built == ["a", "b", "a"] and set(remembered._kept) == {"a", "b"}
    stage[0] = 3
    remembered.forget()
    assert not remembered._kept


def test_words_go_with_the_task(spark, docs):
    bpe.token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)).collect()

    def left(batches):
        words = sum(len(thing.known) for _, thing in remembered._kept.values() if isinstance(thing, bpe.Codec))
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": pa.array([words] * batch.num_rows, pa.int64())})

    assert {r.id for r in spark.range(0, 64, 1, 8).mapInArrow(left, "id bigint").collect()} == {0}
