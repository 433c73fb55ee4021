import numpy as np
from llm.conftest import prose, shingles

from galley.llm import jaccard, passages


def edited(text, places):
    w = text.split()
    for i in places:
        w[i] = f"new{i}"
    return " ".join(w)


def components(rows, percent=80):
    sets, best = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and best[b] < best[a]:
                    best[a], changed = best[b], True
    return best


def test_groups_equal_brute_force(documents):
    base, line = prose(5, 200), "a line that very many of the texts begin with"
    rows = [(i, edited(base, [i])) for i in range(40)]  # a chain of copies, each with another word changed
    rows += [(100 + i, edited(base, range(0, 5 * i, 5))) for i in range(8)]
    rows += [(200 + i, f"{line} {prose(i, 6 + i)}") for i in range(20)]
    rows += [(300, base.upper()), (301, "same text"), (302, "Same  text"), (303, None), (304, "")]
    got = {r.doc_id: r for r in jaccard.near_copy_groups(documents(rows)).collect()}
    assert {i: r.component_id for i, r in got.items()} == components(rows)
    assert all(r.n_shingles == len(shingles(dict(rows)[i])) for i, r in got.items())


def test_prefix_tree_links_equal_direct_comparison():
    rng = np.random.default_rng(3)
    query = np.unique(rng.integers(0, 400, 300)).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(query, k, replace=False), rng.integers(0, 400, 9).astype(np.uint64)])) for k in range(20, len(query), 4)]
    want = [100 * len(np.intersect1d(query, s)) >= 80 * len(np.union1d(query, s)) for s in sets]
    assert jaccard.linked_sets(query, sets).tolist() == want and any(want) and not all(want)


def test_compact_windows_hold_every_wide_window_once():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 1 << 62, 90).astype(np.uint64)
    first, width = np.array([0, 5, 60, 90]), 12
    found = list(zip(*(x.tolist() for x in passages.compact_windows(values, first, width))))
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        for i in range(a, b):
            for j in range(i + width - 1, b):
                least = i + int(values[i:j + 1].argmin())
                assert [c for c, low, high in found if low <= i and j <= high and i <= c <= j] == [least]


def test_passages_are_found_and_cut(documents):
    shared = prose(9, 70)
    rows = [(1, f"{prose(1, 80)} {shared} {prose(2, 30)}"), (2, f"{prose(3, 40)}\n{shared} {prose(4, 90)}"), (3, edited(shared, [35])),
            (4, f"{prose(6, 60)} {' '.join(shared.split()[:30])}"), (5, None)]
    docs = documents(rows)
    spans = passages.repeated_passages(docs)
    found = {r.doc_id: r for r in spans.collect()}
    assert set(found) == {2, 3} and (found[2].first_word, found[2].n_words, found[2].of_doc_id, found[2].of_first_word) == (40, 70, 1, 80)
    cut = {r.doc_id: r for r in passages.cut_passages(docs, spans).collect()}
    assert cut[2].text == f"{prose(3, 40)}\n {prose(4, 90)}" and cut[2].n_chars == len(cut[2].text)
    assert [cut[i].text for i in (1, 4, 5)] == [dict(rows)[i] for i in (1, 4, 5)]


def test_passages_are_found_behind_earlier_partial_holders(documents):
    rows, want = [], set()
    for i in range(0, 400, 10):  # two documents share a passage of which earlier ones hold parts or a variant
        shared = prose(1000 + i, 60).split()
        parts = ([shared[:30], shared[30:]], [shared[:49]], [edited(" ".join(shared), [20, 40]).split()])[i // 10 % 3]
        rows += [(i + k, f"{prose(2000 + i + k, 40)} {' '.join(part)} {prose(3000 + i + k, 40)}") for k, part in enumerate([*parts, shared, shared])]
        want.add((i + len(parts) + 1, i + len(parts)))
    assert {(r.doc_id, r.of_doc_id) for r in passages.repeated_passages(documents(rows)).collect()} == want


def test_repeats_equal_brute_force(documents):
    rng = np.random.default_rng(8)
    source = prose(77, 400).split()  # texts quote stretches of one source, which overlap and hide one another
    rows = []
    for i in range(120):
        at, n = int(rng.integers(0, 300)), int(rng.integers(20, 100))
        rows.append((i, f"{prose(5000 + i, 30)} {' '.join(source[at:at + n])} {prose(6000 + i, 30)}"))
    seen, want = set(), set()
    for i, text in rows:
        w = text.split()
        runs = {" ".join(w[k:k + 50]): k for k in range(len(w) - 49)}
        want |= {(i, k) for run, k in runs.items() if run in seen}
        seen |= set(runs)
    held = {(r.doc_id, k) for r in passages.repeated_passages(documents(rows)).collect()
            for k in range(r.first_word, r.first_word + r.n_words - 49)}
    assert want and want <= held


def test_a_column_named_spans_stays(documents):
    docs = documents([(1, prose(1, 60)), (2, prose(1, 60))]).selectExpr("*", "'kept' AS spans")
    assert [(r.spans, r.text == "") for r in passages.cut_passages(docs, passages.repeated_passages(docs)).orderBy("doc_id").collect()] == [("kept", False), ("kept", True)]


def test_odd_rows(odd):
    got = jaccard.near_copy_groups(odd).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9)]
    assert {(r.doc_id, r.of_doc_id) for r in passages.repeated_passages(odd).collect()} == {(8, 7)}
    none = odd.limit(0)
    assert jaccard.near_copy_groups(none).count() == passages.repeated_passages(none).count() == 0
