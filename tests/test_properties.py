"""Property tests: operators against plain-Python brute force on small generated logs."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shopflow.operators import behavior
from shopflow.sources.tables import USER_ACTIONS_SCHEMA

H = behavior.REVISIT_HORIZON_SECONDS
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

behaviors = st.sampled_from(["pv", "buy", "cart", "fav", "PV", " pv", "", None])
rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 2),  # user
        st.integers(1, 3),  # item
        st.one_of(st.none(), st.integers(1, 2)),  # category
        behaviors,
        st.integers(0, 6000),  # ts: gaps around the 1,200 s session gap
    ),
    min_size=1,
    max_size=40,
)


def _df(spark, rows):
    full = [(u, i, c, b, t, dt.datetime.fromtimestamp(t + 1, tz=dt.timezone.utc)) for (u, i, c, b, t) in rows]
    return spark.createDataFrame(full, USER_ACTIONS_SCHEMA)


def _order_key(r):
    u, i, c, b, t = r
    return (t, i, (b is not None, b or ""), (c is not None, c or 0))


@SETTINGS
@given(rows=rows_strategy)
def test_timeline_and_gaps_match_brute_force(spark, rows):
    want = set()
    for user in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == user), key=_order_key)
        for k, r in enumerate(mine, start=1):
            gap = None if k == 1 else r[4] - mine[k - 2][4]
            want.add((user, k, r[4], gap))
    got = {(r["user_id"], r["seq"], r["ts"], r["gap"]) for r in behavior.event_gaps(_df(spark, rows)).collect()}
    assert got == want


revisit_rows = st.lists(
    st.tuples(
        st.integers(0, 1),
        st.integers(1, 2),
        st.just(1),
        st.sampled_from(["buy", "pv", "cart", "buy "]),
        st.sampled_from([0, 1, 5, 86399, 86400, H - 1, H, H + 1, H + 5, 2 * H, 2 * H + 1, 3 * H]),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=revisit_rows)
def test_revisits_match_brute_force(spark, rows):
    want = Counter()
    for u, i, _, b, t in rows:
        if b == "buy":
            n = sum(1 for (u2, i2, _, _, t2) in rows if u2 == u and i2 == i and t + 1 <= t2 <= t + H)
            want[(u, i, t, n)] += 1
    got = Counter(
        (r["user_id"], r["item_id"], r["ts"], r["revisits"]) for r in behavior.purchase_revisits(_df(spark, rows)).collect()
    )
    assert got == want
