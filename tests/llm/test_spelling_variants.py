"""Near words and their usual forms on made-up words, against all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trendlake.llm.spelling_variants import count_words, document_variants, group_variants


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)) :] == b[start + (len(b) >= len(a)) :]


def expected(counts: dict[str, int], ratio: float = 5) -> set[tuple]:
    forms, out = {}, {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
        out[w] = len(others)
    def root(w):
        return root(forms[w]) if forms[w] else w
    return {(w, forms[w], root(w), n, out[w], counts.get(forms[w])) for w, n in counts.items()}


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(2)
    letters = "abàÿ"
    words = {"".join(rng.choices(letters, k=rng.choice([2, 5, 6, 6, 7, 8, 13]))) for _ in range(700)}
    for w in list(words)[:300]:
        at = rng.randrange(len(w))
        words |= {w[:at] + w[at + 1 :] or "aa", w[:at] + rng.choice(letters) + w[at:], w[:at] + "b" + w[at + 1 :]}
    counts = {w: rng.choice([5, 25, 25, 124, 125, 700, 10**4, 10**6]) for w in words if len(w) > 1}
    got = group_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()
    assert len(got) == len(counts) and set(map(tuple, got)) == expected(counts)


def test_long_chains_of_forms_lead_to_the_last(spark):
    chain = {"aaaaaa" + "b" * i: 5**i for i in range(12)}
    got = {r.word: r.root for r in group_variants(spark.createDataFrame(list(chain.items()), "word string, n bigint")).collect()}
    assert set(got.values()) == {"aaaaaa" + "b" * 11}


def test_texts_are_counted_like_a_plain_loop(spark):
    rng = random.Random(6)
    parts = ["Winter", "WINTER", "wınter", "Été", "ÉTÉétéÉ", "étÉétéÉ", "winte", "wintér", " ", "\n", "-", "1", "𝔘", "×÷×÷×÷", ""]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)] + [None, "", "winter " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[5], "x")] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = Counter(w.translate(lower) for _, t, _ in rows for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    want = {w: n for w, n in found.items() if len(w) >= 6 and n >= 5}
    assert {r.word: r.n for r in count_words(docs).collect()} == want
    assert set(map(tuple, document_variants(docs).collect())) == expected(want)
    assert document_variants(docs.limit(0)).count() == 0


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError, match="circle"):
        group_variants(spark.createDataFrame([("ab", 1)], "word string, n bigint"), ratio=1)
