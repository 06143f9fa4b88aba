"""The jobs over whole document tables, against plain versions of what they compute."""

import hashlib
import re
import zlib

import pytest
from tenderlake.llm import contamination, language, pii, sharding, similarity

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def _texts(spark, path, table="documents", key="doc_id"):
    return [(r[0], r[1] or "") for r in spark.read.parquet(f"{path}/{table}.parquet").select(key, "text").collect()]


def _same(df, expected):
    assert sorted(map(str, map(tuple, df.collect()))) == sorted(map(str, expected))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@FOLDERS
def test_shards_hold_every_document_once(spark, data_dir, folder):
    found = sharding.document_shards(spark, f"{data_dir}/{folder}")
    expected = [(d, len(t.encode()) + 1, zlib.crc32(t.encode())) for d, t in _texts(spark, f"{data_dir}/{folder}")]
    _same(found.select("doc_id", "size", "text_crc32"), expected)
    slots = {}
    for r in found.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(8)]
    assert max(sizes) - min(sizes) <= 1


@FOLDERS
def test_contaminated_words(spark, data_dir, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    path, windows = f"{data_dir}/{folder}", {}
    for item, text in _texts(spark, path, "benchmark", "item_id"):
        found = words(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows.setdefault(tuple(found[i : i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    expected = []
    for doc_id, text in _texts(spark, path):
        found, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(found) - n + 1):
                if own := windows.get(tuple(found[i : i + n])):
                    hit |= set(range(i, i + n))
                    items |= own
        expected.append((doc_id, len(found), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit)))
    _same(contamination.contaminated_documents(spark, path), expected)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": True,
        "ip": all(int(p) <= 255 for p in found.split(".")) if kind == "ip" else None,
        "card": 14 <= len(digits) <= 19 and _luhn(digits),
        "phone": 10 <= len(digits) <= 15,
    }[kind]


@FOLDERS
def test_plain_identifiers(spark, data_dir, folder):
    expected = []
    for doc_id, text in _texts(spark, f"{data_dir}/{folder}"):
        spans = [(m.start(), i, k, m.end()) for i, (k, p) in enumerate(KINDS.items()) for m in re.finditer(p, text) if _valid(k, m[0])]
        counts = [sum(s[2] == k for s in spans) for k in KINDS]
        expected.append((doc_id, *counts, _sha(",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans)))))
    found = pii.document_identifiers(spark, f"{data_dir}/{folder}")
    _same(found.select("doc_id", *[f"n_{k}" for k in KINDS], "base_sha256"), expected)


def test_most_disguised_identifiers_are_found():
    """Made-up identifiers under made-up disguises: nine of ten or more are found at their exact place."""
    names, hosts = ["joe", "ann.lee", "sales42", "m_ruiz"], ["host.com", "mail.example.org", "uni-graz.at", "shop.travel"]
    spoken = "zero one two three four five six seven eight nine".split()
    disguises = [
        lambda x: x.replace("@", " (at) ").replace(".", " (dot) "), lambda x: x.replace("@", " [at] "),
        lambda x: x.replace("@", " at ").replace(".", " dot "), lambda x: x.replace("o", "о").replace("a", "а"),
        lambda x: x.replace("@", "＠"), lambda x: x.replace("@", "(at)").replace(".", "(dot)"),
    ]
    cases = [d(f"{n}@{h}") for d in disguises for n in names for h in hosts]
    cases = [c for c in cases if not re.fullmatch(KINDS["email"], c)]
    cases += [" ".join(spoken[int(d)] if d.isdigit() else "dot" for d in ip) for ip in ("10.0.0.1", "192.168.1.20", "8.8.4.4")]
    cases += ["+" + " ".join(spoken[int(d)] for d in n) for n in ("43316555012", "15175550123", "50622334455")]
    found = 0
    for case in cases:
        text = f"Please note: {case}, thank you"
        base = pii.plain(text)
        found += any(text[a:b] == case for _, a, b in base + pii.disguised(text, base))
    assert found >= 0.9 * len(cases), (found, len(cases))


def test_languages_of_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.001"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    found = language.document_languages(spark, path).collect()
    assert {r.doc_id for r in found} == set(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and truth[r.doc_id] and r.lang_pred != language.UNKNOWN]
    assert held and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)


def test_texts_of_unmarked_rows_are_kept_out_of_a_join(spark):
    wanted, rows = spark.range(0, 1000, 10).toDF("key"), spark.range(1000).toDF("key")
    met = {r.key for r in rows.filter(similarity.among(wanted, "key")).collect()}
    assert met >= set(range(0, 1000, 10)) and len(met) < 120
