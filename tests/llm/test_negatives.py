"""Hard negatives against plain Python over all pairs."""

import math
import random

from tickscope.llm import negatives

ROWS = "vec_id long, label int, embedding array<double>, rank string"


def brute_force(rows, is_anchor):
    one = {}
    for i, label, x in rows:
        if i is not None and label is not None and x and all(v is not None and math.isfinite(v) for v in x):
            one[i] = max(one.get(i, (-1, [])), (label, [math.floor(256 * v) for v in x]))
    for i, (label, x) in one.items():
        if not is_anchor(i):
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y)), j, other) for j, (other, y) in one.items() if j != i and len(x) == len(y))
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -p <= 100 * -s[0] <= 90 * -p]
            yield from ((i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(fits[:10]))


def test_negatives_equal_brute_force(spark):
    random.seed(4)
    rows = [(i, random.randrange(3), [random.gauss(0, 1) + (k == i % 5) for k in range(6)]) for i in range(400)]
    rows += [(500 + i, i % 3, [0.5] * 6) for i in range(60)]  # ties
    rows += [(600, 1, [0.0] * 6), (610, 1, [1.0, 1.0]), (611, 1, [1.0, 2.0]), (612, 2, [1.0, 1.0])]
    rows += [(None, 1, [1.0] * 6), (700, None, [1.0] * 6), (710, 1, None), (720, 1, []), (730, 1, [math.nan] * 6), (740, 1, [None] * 6), (750, 1, [math.inf] * 6)]
    rows += [(10, 2, [1.0] * 6), (10, 2, [1.0] * 6), (20, 0, [3.0] * 6)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], ROWS)
    found = sorted(map(tuple, negatives.hard_negatives(frame, "anchor_id % 10 = 0").collect()))
    assert found == sorted(brute_force(rows, lambda i: i % 10 == 0))
    assert len(found) > 500


def test_tables_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(1, 1, [1.0], "x")], ROWS)
    assert negatives.hard_negatives(frame, "anchor_id = 1").count() == 0
    assert negatives.hard_negatives(frame, "anchor_id = 2").count() == 0
    assert negatives.hard_negatives(frame.where("false"), "anchor_id = 1").count() == 0
