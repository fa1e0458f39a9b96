"""Segments of shoppers: how tight they are, and small or uniform inputs."""

import numpy as np

from shopflow.ml import segments
from shopflow.plans import behavior

PROFILE = "user_id long, pv_count long, buy_count long, cart_count long, fav_count long"


def test_segments_of_the_log_are_tight(spark, sf001):
    users = behavior.user_behavior_profile(spark, sf001).join(behavior.user_segments(spark, sf001), "user_id").collect()
    assert len(users) == behavior.user_behavior_profile(spark, sf001).count()
    logs = np.log1p(np.array([[r[c] for c in segments.COUNTS] for r in users], float))
    points = (logs - logs.mean(0)) / logs.std(0, ddof=1)
    own = np.array([r["segment"] for r in users])
    centers = np.array([points[own == s].mean(0) for s in range(1, 6)])
    apart = ((points[:, None] - centers[None]) ** 2).sum(2)
    to_own = apart[np.arange(len(own)), own - 1]
    assert (to_own <= apart.min(1) + 1e-9).mean() >= 0.99
    assert to_own.sum() <= 0.25 * (points**2).sum()
    assert len({tuple(r[c] for c in segments.COUNTS) for r in users}) == len({(*(r[c] for c in segments.COUNTS), r["segment"]) for r in users})


def test_few_and_equal_users(spark, tmp_path):
    seven = [(i, i * i, i % 2, 0, 0) for i in range(7)]
    for n, rows in enumerate((seven, [], [(1, 2, 0, 0, 0)], [(1, 2, 0, 0, 0), (2, 2, 0, 0, 0), (3, 9, 0, 1, 0)])):
        found = segments.user_segments(spark, spark.createDataFrame(rows, PROFILE), str(tmp_path / str(n))).collect()
        assert sorted(r["user_id"] for r in found) == [r[0] for r in rows]
        assert all(1 <= r["segment"] <= 5 for r in found)
