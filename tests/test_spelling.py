"""Suggestions for misspelt names, against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from galley.operators.spelling import misspelt_names


def alike(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 6:
        return False
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]]
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_all_suggestions(spark):
    rng = random.Random(5)
    words = ["HOSPITAL", "CLINICA", "UNIVERSIDADE", "NORTE", "SAO", "CENTRAL", "ABABAB", "ANAIDE"]

    def damaged(w):
        i = rng.randrange(len(w) - 1)
        return rng.choice([w, w, w[:i] + w[i + 1:], w[:i] + w[i + 1] + w[i] + w[i + 2:], w[:i] + "X" + w[i + 1:], w[:i] + "É" + w[i:]])

    names = [" ".join(map(damaged, rng.choices(words, k=rng.choice([1, 2, 2, 3])))) for _ in range(900)] + ["", "--", "HOSPITAL"]
    n = Counter(names)
    want = {}
    for k in n:
        better = [(-n[o], o) for o in n if n[o] > n[k] and len(o.split(" ")) == len(k.split(" "))
                  and all(map(alike, k.split(" "), o.split(" ")))]
        if better:
            best = min(better)[1]
            want[k] = n[k], best, n[best], sum(a != b for a, b in zip(k.split(" "), best.split(" ")))
    got = misspelt_names(spark.createDataFrame([(x,) for x in names], "affiliation_key string")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want and len(got) == len(want) > 50
