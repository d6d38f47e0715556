"""Links of vectors close to the threshold: complete on request, and always counted at both ends."""

import numpy as np
import pytest

from thermolake.llm.vector_links import near_vectors

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize("recall", [0.5, 1.0])
def test_links_count_for_both_ends(spark, recall):
    # Made-up vectors around centres, many of them right at the threshold.
    r = np.random.default_rng(8)
    centres = r.normal(size=(60, 12))
    x = centres[r.integers(0, 60, 3000)] + 0.27 * r.normal(size=(3000, 12))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    got = {v.vec_id: v for v in near_vectors(spark.createDataFrame(rows, SCHEMA), recall=recall).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.arange(3000) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(3000, dtype=bool)
    found = np.array([got[i].n_links for i in range(3000)])
    assert found.sum() % 2 == 0 and (found <= linked.sum(1)).all()
    if recall == 1:
        assert found.tolist() == linked.sum(1).tolist()


def test_vectors_of_one_component(spark):
    rows = [(1, [2.0], 0), (2, [0.5], 0), (3, [-1.0], 0), (4, [1.0], 1), (5, [3.0, 0.0], 0)]
    got = {v.vec_id: (v.n_links, v.component_id) for v in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 3), 4: (0, 4), 5: (0, 5)}
