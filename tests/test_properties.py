"""Property tests: key operators equal a sequential model for random inputs and any partitioning."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from statlake.operators.dedup import keep_first, keep_last, resolve_two_keys

rows_strategy = st.lists(st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 6))), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_two_keys_match_sequential_rule(spark, rows, parts):
    data = [(i, a, b) for i, (a, b) in enumerate(rows)]
    seen_a, seen_b, expected = set(), set(), []
    for o, a, b in data:
        if a in seen_a or (b is not None and b in seen_b):
            continue
        expected.append((o, a, b))
        seen_a.add(a)
        if b is not None:
            seen_b.add(b)
    df = spark.createDataFrame(data, "o long, a long, b long").repartition(parts)
    assert sorted(tuple(r) for r in resolve_two_keys(df, "o", "a", "b").collect()) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_keep_first_and_last_match_sequential_rule(spark, rows, parts):
    data = [(i, b, a) for i, (a, b) in enumerate(rows)]
    first, last, nulls = {}, {}, []
    for o, k, v in data:
        if k is None:
            nulls.append((o, k, v))
            continue
        first.setdefault(k, (o, k, v))
        last[k] = (o, k, v)
    df = spark.createDataFrame(data, "o long, k long, v long").repartition(parts)
    assert sorted(tuple(r) for r in keep_first(df, ["k"], ["o"]).collect()) == sorted(list(first.values()) + nulls)
    assert sorted(tuple(r) for r in keep_last(df, ["k"], ["o"]).collect()) == sorted(list(last.values()) + nulls)
