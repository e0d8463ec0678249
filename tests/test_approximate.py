"""Approximate reports stay inside their stated error against exact brute-force values."""

import bisect
import collections

import pytest

from tessera import jobs
from tessera.functions.text import parse_number
from pyspark.sql import functions as F


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_value_quantiles_rank_error(spark, data_dir, scale):
    root = str(data_dir / scale)
    frags = jobs.ingest_archives_daily(spark, root)
    values = collections.defaultdict(list)
    for r in frags.select("set_id", "series", "day", parse_number(F.col("value")).cast("double").alias("v")).collect():
        if r.v is not None:
            values[(r.set_id, r.series, r.day)].append(r.v)
    got = {(r.set_id, r.series, r.day): r for r in jobs.approx_value_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[key]
        assert row.n == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            target = q * n
            lo, hi = bisect.bisect_left(vs, est), bisect.bisect_right(vs, est)
            # Some rank of the estimate lies within the slack of the requested rank.
            assert lo - slack <= target <= hi + slack, (key, q, est)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_time_estimates(spark, data_dir, scale):
    root = str(data_dir / scale)
    exact = collections.defaultdict(set)
    rows = collections.Counter()
    sets = collections.defaultdict(set)
    for r in jobs.ingest_archives_daily(spark, root).collect():
        exact[(r.series, r.day)].add(r.time)
        rows[(r.series, r.day)] += 1
        sets[(r.series, r.day)].add(r.set_id)
    got = {(r.series, r.day): r for r in jobs.approx_fragment_counts(spark, root).collect()}
    assert set(got) == set(exact)
    over = 0
    for key, times in exact.items():
        row = got[key]
        assert row.n_rows == rows[key] and row.n_sets == len(sets[key])
        err = abs(row.approx_times - len(times)) / len(times)
        assert err <= 0.05
        over += err > 0.02
    assert over <= 0.01 * len(exact)
