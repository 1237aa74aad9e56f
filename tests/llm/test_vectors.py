import math
import random

import numpy as np

from clickprep.operators.components import connected_components
from clickprep.llm.vectors import link_vectors


def components_by_search(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += near[node]
    return out


def test_components(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(100, 160)]
    edges = path + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(7, i) for i in range(300, 400)] + [(9, 9)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = components_by_search([e for e in edges if e[0] != e[1]])
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_brute_force(spark):
    random_ = np.random.default_rng(6)
    base = random_.standard_normal((40, 32))
    rows = []
    for i in range(400):
        noise = random_.choice([0, 0.02, 0.1, 0.2, 0.3])
        rows.append((i, (base[random_.integers(40)] + noise * random_.standard_normal(32)).astype("float32").tolist(), int(random_.integers(2))))
    rows += [(500 + i, (base[0] + 0.01 * random_.standard_normal(32)).astype("float32").tolist(), 0) for i in range(150)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [math.nan] * 32, 0), (903, base[0].tolist(), None), (904, [None] * 32, 0), (905, [math.inf] * 32, 0)]
    units = np.array([r[1] for r in rows], dtype="float64")
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in rows]
    roots = components_by_search([(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked))])
    want = {i: (int(n), roots.get(i, i)) for i, n in zip(ids, linked.sum(axis=1))} | {r[0]: (0, r[0]) for r in odd}
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    for part_rows in (40, 512):
        got = link_vectors(vectors, part_rows=part_rows).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want and len(got) == len(want)
        assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert link_vectors(vectors.limit(0)).count() == 0


def test_vectors_of_every_length_link(spark):
    rows = [(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, [3.0, 1.0, 2.0], 0), (4, [3.0, 1.0, 2.0], 0), (5, [2.0, 1.0], 0), (5, [2.0, 1.0], 0), (6, [], 0)]
    got = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1))
    assert {tuple(r)[:3] for r in got.collect()} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (6, 0, 6)}
