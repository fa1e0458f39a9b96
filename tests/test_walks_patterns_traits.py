"""Item importance, session patterns, revisit curves and learned traits on small inputs."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F
from shopflow.operators import item_importance, revisit_survival, session_patterns
from shopflow.plans import behavior

LOG = "user_id long, item_id long, category_id long, behavior string, ts long"
DAY = 86400


def test_importance_equals_the_solved_equations(spark, tmp_path):
    rng = np.random.default_rng(5)
    n, damping = 12, 0.85
    chances = rng.random((n, n)) * (rng.random((n, n)) < 0.3)
    chances[[2, 7]] = 0  # dead ends
    chances[:, 4] = 0  # never reached
    sums = chances.sum(1, keepdims=True)
    chances = np.divide(chances, sums, out=np.zeros_like(chances), where=sums > 0)
    moves = [(i, j, float(chances[i, j])) for i, j in zip(*np.nonzero(chances))]
    dead = chances.sum(1) == 0
    spread = chances.T + dead[None, :] / n
    want = np.linalg.solve(np.eye(n) - damping * spread, np.full(n, (1 - damping) / n))
    items = spark.createDataFrame([(i, 1 + i) for i in range(n)], "item_id long, rows long")
    transitions = spark.createDataFrame([(int(i), int(j), p) for i, j, p in moves], "item_id long, next_item_id long, probability double")
    got = dict(map(tuple, item_importance.item_importance(spark, items, transitions, str(tmp_path / "a")).collect()))
    assert np.allclose([got[i] for i in range(n)], want, rtol=1e-3, atol=0)
    assert item_importance.item_importance(spark, items.limit(0), transitions.limit(0), str(tmp_path / "b")).count() == 0


def test_importance_takes_few_hops_and_settles_on_circles(spark, tmp_path):
    def walk(moves, name):
        items = spark.createDataFrame([(i, 1 + i * i) for i in range(8)], "item_id long, rows long")
        chances = spark.createDataFrame([(i, j, p) for i, j, p in moves], "item_id long, next_item_id long, probability double")
        got = dict(map(tuple, item_importance.item_importance(spark, items, chances, str(tmp_path / name)).collect()))
        matrix = np.zeros((8, 8))
        for i, j, p in moves:
            matrix[j, i] = p
        want = np.linalg.solve(np.eye(8) - 0.85 * matrix, np.full(8, 0.15 / 8))
        assert np.allclose([got[i] for i in range(8)], want, rtol=1e-3, atol=0)
        return len(list((tmp_path / name).iterdir()))

    # Shoppers go back as often as forth; plain hops would take more than 50.
    assert item_importance.HOPS_PER_TABLE * walk([(i, (i + d) % 8, 0.5) for i in range(8) for d in (1, 7)], "line") <= 32
    walk([(i, (i + 1) % 4 + 4 * (i == 7), 1.0) for i in range(8)], "circle")


def test_importance_of_the_log_sums_to_one(spark, sf001):
    total, least, n = behavior.item_importance(spark, sf001).agg(F.sum("importance"), F.min("importance"), F.count("*")).first()
    assert abs(total - 1) < 1e-3 and least > 0.149 / n


def test_survival_by_hand(spark):
    rows = [
        (1, 1, 0, "buy", 0),
        (1, 1, 0, "buy", 0),  # a repeated row is a purchase of its own
        (1, 1, 0, "pv", DAY),  # the last second of day 1
        (2, 1, 0, "buy", 0),
        (2, 1, 0, "buy", DAY + 1),  # day 2 of the first purchase; itself observed for one day
        (3, 1, 0, "buy", 2 * DAY),  # no whole day observed
        (4, 1, 0, "BUY", 0),
        (5, 1, 0, "buy", None),
        (6, None, 0, "buy", 0),
        (7, 1, 0, "buy", -1),  # before the log begins
    ]
    curve = revisit_survival.survival_curve(spark.createDataFrame(rows, LOG), 0, 3 * DAY, days=3)
    assert sorted(map(tuple, curve.collect())) == [(1, 4, 2, 0.5), (2, 1, 1, 0.0), (3, 0, 0, 0.0)]
    empty = revisit_survival.survival_curve(spark.createDataFrame([], LOG), 0, 3 * DAY, days=2)
    assert sorted(map(tuple, empty.collect())) == [(1, 0, 0, 1.0), (2, 0, 0, 1.0)]


def test_patterns_equal_every_order_counted(spark):
    rng = random.Random(2)
    rows = [(u, 1, t, rng.randint(1, 4), b) for u in range(25) for t in range(6) for b in rng.choices(["cart", "buy", "pv", None], k=2)]
    rows += rows[:20]
    log = spark.createDataFrame(rows, "user_id long, session_no int, ts long, item_id long, behavior string")
    want = Counter()
    for user in range(25):
        steps = sorted({(t, i) for u, _, t, i, b in rows if u == user and b in ("cart", "buy")})
        found = {tuple(i for _, i in c) for k in range(1, 7) for c in combinations(steps, k) if len({t for t, _ in c}) == k}
        want.update(found)
    sequences = session_patterns.item_sequences(log).cache()
    for support in (0.08, 0.2):
        need = max(2, round(support * sequences.count()))
        got = {tuple(r["items"]): r["freq"] for r in session_patterns.frequent_patterns(sequences, support).collect()}
        assert got == {p: n for p, n in want.items() if n >= need}
    assert session_patterns.frequent_patterns(sequences.limit(0)).count() == 0
