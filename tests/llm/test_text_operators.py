"""The text operators against plain versions of what they compute."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import pytest
from pyspark.sql import functions as F

from tenderlake.llm import (
    bpe, chat, components, contamination, fertility, language, lines, merging, pii, sharding, similarity, substrings,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _same(df, expected):
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, expected))


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_fertility_counts(docs, rows):
    expected = []
    for doc_id, text in rows:
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        full = [x for x in text.split("\n") if WORD.search(x)]
        expected.append((doc_id, len(words), sum(map(len, words)), len(full) - len(set(full)), len(inside)))
    found = fertility.quality(docs, _vocabulary(fertility.VOCABULARY))
    _same(found.select("doc_id", "n_words", "word_chars", "n_dup_lines", "n_repeat_words"), expected)
    assert not found.filter("base_failed and kept").count()


def test_fertility_limits_hold_for_few_texts(spark):
    rng = random.Random(4)
    words = "river stone garden window market summer winter letter paper music teacher doctor village mountain bridge".split()

    def text():
        return " ".join(rng.sample(words * 6, 6 * len(words)))

    # Made-up texts: prose of common words, and noise that breaks into many tokens.
    noise = " ".join("".join(rng.choices("qxzjvkw", k=7)) for _ in range(100))
    rows = [(i, text(), "en") for i in range(12)] + [(21, text(), "la")]
    rows += [(30, noise, "en"), (31, noise, "la")]
    found = fertility.quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), _vocabulary(fertility.VOCABULARY))
    kept = {r.doc_id: r.kept for r in found.collect()}
    assert {i for i in kept if kept[i]} == {*range(12), 21}


def test_scripts_spelled_in_bytes_have_their_own_band(spark):
    """Made-up texts in scripts that the vocabulary does not know stay; strange signs in Latin text go."""
    rng, rows = random.Random(6), []
    for lang, letters in (("hi", range(0x915, 0x939)), ("hy", range(0x561, 0x587)), ("ka", range(0x10D0, 0x10F1)), (None, range(0x1200, 0x1240))):
        words = ["".join(chr(rng.choice(letters)) for _ in range(rng.randint(3, 9))) for _ in range(300)]
        rows += [(len(rows) + i, " ".join(rng.sample(words, 120)), lang) for i in range(40)]
    plain = "river stone garden window market summer winter letter paper music teacher doctor village mountain bridge".split()
    rows += [(len(rows) + i, " ".join(rng.sample(plain * 8, 120)), "en") for i in range(40)]
    odd = [" ".join(rng.sample(plain * 6, 60) + [chr(rng.choice(range(0x13000, 0x13400))) for _ in range(60)]) for _ in range(3)]
    rows += [(1000 + i, text, "en") for i, text in enumerate(odd)]
    found = fertility.quality(spark.createDataFrame(rows, "doc_id int, text string, lang string"), _vocabulary(fertility.VOCABULARY))
    kept = {r.doc_id for r in found.filter("kept").collect()}
    assert len(kept & {*range(200)}) >= 190 and not kept & {1000, 1001, 1002}


def test_shards_are_even_and_reproducible(spark, docs):
    def places(df):
        return sorted(map(str, sharding.shards(df, ["doc_id"], 3, seed=5).select("doc_id", "shard", "slot").collect()))

    named = spark.range(1000).withColumnRenamed("id", "doc_id")
    assert places(named) == places(named.repartition(7))
    found = sharding.shards(docs.select("doc_id"), ["doc_id"], 3).groupBy("shard").agg(
        F.count("*").alias("n"), F.max("slot").alias("last"), F.countDistinct("slot").alias("slots")
    ).collect()
    assert all(r.n == r.last + 1 == r.slots for r in found) and max(r.n for r in found) - min(r.n for r in found) <= 1
    assert sharding.shards(docs.select("doc_id").limit(0), ["doc_id"], 3).count() == 0


def _repeats(rows):
    size = substrings.LENGTH
    raw = [(d, t.encode()) for d, t in rows]
    seen = collections.Counter(t[i : i + size] for _, t in raw for i in range(len(t) - size + 1))
    out = []
    for doc_id, text in raw:
        covered = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                covered[i : i + size] = b"\1" * size
        kept = bytes(c for c, gone in zip(text, covered, strict=True) if not gone)
        out.append((doc_id, len(text), sum(covered), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_substrings(docs, rows):
    some = docs.filter("text is null or length(text) < 10000")
    found = substrings.repeats(some).select("doc_id", "n_bytes", "n_removed", "kept_sha256")
    _same(found, _repeats([r for r in rows if len(r[1]) < 10000]))


def test_merge_keeps_order_and_shared_prefixes():
    rng = random.Random(3)
    for _ in range(50):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 80))) for _ in range(9)) for _ in range(rng.randint(1, 6))]
        merged = list(merging.merge([merging.decoded(*merging.front_coded(r), r) for r in runs]))
        assert [m[0] for m in merged] == sorted(x for r in runs for x in r)
        assert all(b[1] == merging.common(a[0], b[0]) for a, b in zip(merged, merged[1:], strict=False))


def test_contamination_maps_back_to_the_text(spark):
    words = [f"w{i}" for i in range(12)]
    text = "Before, " + " -- ".join(words).upper() + " after"
    items = spark.createDataFrame([(1, " ".join(words)), (2, "short item"), (3, None), (4, "")], "item_id int, text string")
    docs = spark.createDataFrame([(1, text), (2, "a Short, item!"), (3, None), (4, "clean")], "doc_id int, text string")
    found = {r.doc_id: r for r in contamination.scan(docs, items).collect()}
    assert [(found[i].n_hit, found[i].items) for i in (1, 2, 3, 4)] == [(12, ["1"]), (2, ["2"]), (0, []), (0, [])]
    assert text[found[1].hits[0].start : found[1].hits[0].end] == " -- ".join(words).upper()


def test_bpe_equals_the_tokenizers_library(docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    path = _vocabulary(bpe.VOCABULARY)
    theirs, ours = tokenizers.Tokenizer.from_file(path), bpe.codec(path)
    odd = ["a  b", " \n x", "it's", "a<|endoftext|>b", "\x1c x", "ab" * 300]
    for text in [t for _, t in rows] + odd:
        ids = ours.encode([text])[0]
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == theirs.encode(
            text, add_special_tokens=False
        ).ids
        assert ours.decode(ids) == text
    assert bpe.token_digests(docs, path).count() == len(rows)


def test_chat_folds_events_and_reads_back(spark):
    # Made-up turns that contain the template's own marks.
    said = "<|end|>\n<|user|>\n \\ </s>[INST] ok [/INST]"
    events = [
        (1, 1, 0, "delta", "user", said[:9]), (1, 1, 1, "delta", "user", said[9:]), (1, 1, 1, "delta", "user", said[9:]),
        (1, 2, 0, "delta", "assistant", "draft"), (1, 2, 1, "regenerate", "assistant", None),
        (1, 2, 2, "delta", "assistant", "bad"), (1, 2, 3, "edit", "assistant", said), (None, 1, 0, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id bigint, message bigint, sequence int, kind string, role string, text string")
    formatted = chat.format_chats(log)
    whole = "".join(r.formatted for r in formatted.filter("conv_id = 1").orderBy("message").collect())
    assert chat.parse(whole) == [("user", said), ("assistant", said)]
    digest = chat.digests(formatted).filter("conv_id = 1").first()
    assert (digest.n_turns, digest.loss_chars, digest.formatted_chars) == (2, len(said), len(whole))
    assert digest.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat.format_chats(log.limit(0)).count() == 0


def test_later_copies_of_line_runs_go(docs):
    found = {(r.doc_id, r.text) for r in lines.without_copies(docs).collect()}
    kept = {d: t for d, t in found if d is not None}
    assert kept[9] == "" and kept[8] and kept[13] == "other" and kept[12].startswith("intro\n")
    assert kept[0] is None and kept[7] == "one two three\n\none two three"


def test_copied_runs_go_to_their_last_line(spark):
    def line(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    rng = random.Random(2)
    pool = [line(f"l{k}x", rng.choice([1, 5, 20, 30, 49, 50, 60])) for k in range(12)]
    texts = ["\n".join([line("a", 60), line("b", 5)])] * 2
    texts += ["\n".join(rng.choices(pool, k=rng.randint(1, 8))) for _ in range(60)]
    found = lines.without_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        split, gone = text.split("\n"), set()
        for a in range(len(split)):
            for b in range(a + 1, len(split) + 1):
                run = tuple(split[a:b])
                if len(" ".join(run).split()) >= 50:
                    gone |= set(range(a, b)) if run in seen else set()
                    seen.add(run)
        expected.append((doc_id, "\n".join(x for i, x in enumerate(split) if i not in gone), len(gone)))
    assert expected[1] == (1, "", 2)
    _same(found.select("doc_id", "text", "n_removed"), expected)


def test_words_of_a_line_are_parted_by_any_white_space(spark):
    tabs, indented = "\t".join(f"w{i}" for i in range(60)), " " * 50 + "return x"
    docs = spark.createDataFrame([(i, t) for t in (tabs, indented) for i in (len(t), len(t) + 1)], "doc_id int, text string")
    found = {r.doc_id: r.n_removed for r in lines.without_copies(docs).collect()}
    assert found == {len(tabs): 0, len(tabs) + 1: 1, len(indented): 0, len(indented) + 1: 0}


def _similar(rows, n, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall(text.lower())
        sets.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and a and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for (doc_id, _), r in zip(rows, root, strict=True):
        if doc_id is not None:
            least[r] = min(doc_id, least.get(r, doc_id))
    return [(d, len(s), least.get(r)) for (d, _), s, r in zip(rows, sets, root, strict=True)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_similar_documents(docs, rows, n, percent):
    _same(similarity.similar(docs, n, percent), _similar(rows, n, percent))


def test_similar_documents_in_a_large_group(spark):
    rng = random.Random(5)
    rows = []
    for doc_id in range(500):
        words = [f"w{i}" for i in range(90)]
        for i in rng.sample(range(90), rng.randint(0, 3)):
            words[i] = f"x{rng.random()}"
        rows.append((doc_id, " ".join(words)))
    found = similarity.similar(spark.createDataFrame(rows, "doc_id int, text string"), 3, 90)
    expected = _similar(rows, 3, 90)
    assert 1 < len({r[2] for r in expected}) < 500
    _same(found, expected)


def test_similar_documents_that_drift_apart(spark):
    rows = [(i, " ".join(f"{'x' if k < i else 'w'}{k}" for k in range(300))) for i in range(0, 200, 2)]
    found = similarity.similar(spark.createDataFrame(rows, "doc_id int, text string"), 3, 90)
    assert {r.component_id for r in found.collect()} == {0}
    apart = [(i, text) for i, text in rows if not 80 <= i < 120]
    _same(similarity.similar(spark.createDataFrame(apart, "doc_id int, text string"), 3, 90), _similar(apart, 3, 90))


def test_components_of_a_long_chain(spark):
    links = spark.range(40).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(90, 80)], "a bigint, b bigint"))
    found = dict(map(tuple, components.components(links).collect()))
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_language_of_held_out_texts(spark):
    german, english = "der die und ist nicht schön auch ein", "the of and is not nice also one"
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(t.split(), k=20)), name) for i in range(60) for name, t in (("de", german), ("en", english))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    profiles = language.fit(docs.filter("doc_id < 40"))
    p = language.identify(F.col("text"), profiles)
    assert docs.filter("doc_id >= 40").withColumn("p", p).filter("p.lang <> lang").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 ...",)], "text string")
    assert {r.p.lang for r in odd.withColumn("p", p).collect()} == {language.UNKNOWN}


def test_copies_of_a_text_shape_a_language_once(spark):
    rows = [("the owl and the fox", "en"), ("a garden near the river", "en"), ("der Hund und die Katze", "de")]
    once, often = (language.fit(spark.createDataFrame(r, "text string, lang string")) for r in (rows, rows + rows[:1] * 50))
    assert once.names == often.names and abs(once.vectors - often.vectors).max() < 1e-5


def test_identifiers_plain_and_disguised():
    # Made-up addresses and numbers.
    cases = {
        "write joe@host.com now": "joe@host.com", "mail joe (at) host (dot) org": "joe (at) host (dot) org",
        "jоe@hоst.com": "jоe@hоst.com", "ring +one seven one seven five five five zero two zero": "+one seven one seven five five five zero two zero",
        "server 10.0.0.255": "10.0.0.255", "look at that dot": None, "version 1.2.3.999": None,
        "host 192 dot 168 dot 0 dot 1 is up": "192 dot 168 dot 0 dot 1", "ip one nine two dot 168.0 dot one": "one nine two dot 168.0 dot one",
        "ask john at example.com, please": "john at example.com", "ask ann at mail dot example.com": "ann at mail dot example.com",
        "look at example.com": None, "look at joe at example.com": "joe at example.com", "Ann stayed at home.Then she left": None,
        "write joe at travel dot constructionsites today": "joe at travel dot constructionsites", "we met at 5 dot com": None,
        "3 dot 5 dot 1": None, "1 dot 2 dot 3 dot 999": None,
    }
    for text, expected in cases.items():
        base = pii.plain(text)
        spans = [text[a:b] for _, a, b in base + pii.disguised(text, base)]
        assert spans == ([expected] if expected else []), text
