import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm import near_copies
from clickprep.llm.near_copies import aligned_similarity, group_near_copies
from tests.llm.test_vectors import components_by_search


def common_in_order(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


@settings(max_examples=600, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=60), st.lists(st.tuples(st.integers(0, 59), st.integers(-1, 30)), max_size=6))
def test_alignment_equals_dynamic_programming(a, edits):
    b = list(a)
    for place, value in edits:
        b[place % (len(b) + 1):place % (len(b) + 1) + (value < 0)] = [] if value < 0 else [value]
    if b:
        common = common_in_order(a, b)
        want = common / (len(a) + len(b) - common)
        got = aligned_similarity(np.array(a, dtype=np.uint64), np.array(b, dtype=np.uint64))
        assert got == want if want >= 0.8 else got < 0.8


def made_up_corpus():
    rng = random.Random(8)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 5000}"
    rows, next_id = [], 1
    for group in range(25):
        base = [word() for _ in range(rng.choice([8, 60, 200, 400]))]
        for _ in range(rng.choice([1, 1, 2, 5, 40])):
            text = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5, 12])):
                text[rng.randrange(len(text))] = word()
            rows.append((next_id, " ".join(text)))
            next_id += 1
    rng.shuffle(rows)
    return rows


def by_all_pairs(rows):
    shingles = {i: [tuple(w[k:k + 5]) for k in range(len(w) - 4)] for i, w in ((i, t.split()) for i, t in rows)}
    text, edges, close = dict(rows), [], 0
    ids = sorted(text)
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = shingles[ids[x]], shingles[ids[y]]
            both = sum((Counter(a) & Counter(b)).values())
            if text[ids[x]].split() == text[ids[y]].split():
                edges.append((ids[x], ids[y]))
            elif a and b and both >= 0.8 * (len(a) + len(b) - both):
                common = common_in_order(a, b)
                if common >= 0.8 * (len(a) + len(b) - common):
                    edges.append((ids[x], ids[y]))
    return components_by_search(edges)


def test_classes_equal_comparison_of_all_pairs(spark):
    rows = made_up_corpus()
    want = by_all_pairs(rows)
    for part_rows in (6, 256):
        got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), part_rows=part_rows).collect()
        assert {r.doc_id: r.class_id for r in got} == {i: want.get(i, i) for i, _ in rows}
        assert all(r.kept == (r.doc_id == r.class_id) for r in got)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "one two", 0), (4, " one\ttwo", 0), (5, "two one", 0), (6, "a b c d e", 0), (6, "a b c d e", 0),
            (7, "a " * 5000, 0), (8, "a " * 5001, 0), (None, "one two", 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, class_id int")
    got = {r.doc_id: r.class_id for r in group_near_copies(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7, 8: 7}
    assert group_near_copies(docs.limit(0)).count() == 0


def test_unlike_documents_with_a_common_passage_meet_in_bounded_groups(spark, monkeypatch):
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    footer, rows = words(60), []
    for i in range(0, 600, 2):
        text = words(rng.randint(40, 80)) + footer
        rows += [(i, " ".join(text)), (i + 1, " ".join(text[3:]))]
    largest, link = [], near_copies._link

    def measured(members, *args):
        largest.append(members.groupBy("bucket", "part").count().agg({"count": "max"}).first()[0])
        return link(members, *args)

    monkeypatch.setattr(near_copies, "_link", measured)
    got = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), part_rows=16).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in rows}
    assert len(largest) == 2 and max(largest) <= 4 * 16
