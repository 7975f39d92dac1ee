"""Bucketed running sums and positions against a plain Python computation
on random small ledgers (generated for the test)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlake.operators.common import ordered_prefix

ROW = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40),
                st.integers(-500, 500))


@settings(max_examples=12, deadline=None, derandomize=True,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60), heavy=st.sampled_from([0, 5, 10 ** 6]),
       block=st.sampled_from([1, 2, 4, 64]), seed_ids=st.randoms(use_true_random=False))
def test_matches_python(spark, rows, heavy, block, seed_ids):
    ids = list(range(1, len(rows) + 1))
    seed_ids.shuffle(ids)
    start = dt.date(2024, 1, 25)
    data = [(i, u, start + dt.timedelta(days=d), Decimal(a)) for i, (u, d, a) in zip(ids, rows)]
    df = spark.createDataFrame(data, "id long, user_id string, entry_date date, amount decimal(12,2)")
    got = {r["id"]: (r["pos"], r["rb"]) for r in ordered_prefix(
        df, ["user_id"], value="amount", running="rb", position="pos", heavy_rows=heavy,
        block_rows=block).collect()}
    expected = {}
    for user in {u for _, u, _, _ in data}:
        mine = sorted((d, i, a) for i, u, d, a in data if u == user)
        total = Decimal(0)
        for pos, (_, i, a) in enumerate(mine, start=1):
            total += a
            expected[i] = (pos, total)
    assert got == expected
