"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from tenderlake.llm import spelling


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) < len(b):
        a, b = b, a
    p = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[p + 1 :] == (b[p + 1 :] if len(a) == len(b) else b[p:])


def _groups(counts):
    """(word, form, root, n, n_near, form_n) of every word, by brute force."""
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= 10 * counts[w] else None

    def root(w):
        while form[w] is not None:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_match_all_pairs(spark):
    """Words with edits at every place, repeated letters and common beginnings and ends."""
    rng = random.Random(3)
    counts = {}
    for base in ["abcdefg", "aaaaaaa", "interessant", "interesting", "überfällige", "x" * 300, "abababababab", "zzzzzzzzzzzzzé"]:
        for _ in range(40):
            word, i = base, rng.randrange(len(base))
            for _ in range(rng.randint(0, 2)):
                i = rng.choice([0, len(word) - 1, len(word), rng.randrange(len(word))])
                word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abxé") + word[i:], word[:i] + rng.choice("abxé") + word[i + 1 :]])
            counts[word] = rng.choice([2, 3, 20, 30, 200, 2000, 20_000])
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").withColumnRenamed("N", "n").repartition(3)
    assert {tuple(r) for r in spelling.variants(words).collect()} == _groups(counts)


def test_words_of_documents(spark, docs, rows):
    texts = [t for _, t in rows] + ["Zusätze×÷ZUSÄTZE zusätze", "Zusätze " * 5000, "a" * 100_000 + " " + "A" * 100_000]
    df = docs.select("text", "node").unionByName(spark.createDataFrame([(t, 0) for t in texts[len(rows) :]], "text string, node int"))
    words = Counter(
        "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t)
    )
    found = spelling.count_words(df)
    assert {tuple(r) for r in found.collect()} == {(w, n) for w, n in words.items() if n > 1}
    assert {tuple(r) for r in spelling.variants(found).collect()} == _groups({w: n for w, n in words.items() if n > 1})
    assert spelling.variants(found.limit(0)).count() == 0
