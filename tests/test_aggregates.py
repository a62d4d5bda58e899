import math

import pytest

from msglog.plans import dead_letters as DL
from msglog.plans import publishers as P
from msglog.plans import sketches as S
from tests.oracle import assert_same, duck_rows

CASES = [
    (P.publisher_enrichment, P.PUBLISHER_ENRICHMENT_SQL),
    (P.publisher_daily_activity, P.PUBLISHER_DAILY_ACTIVITY_SQL),
    (P.publisher_sessions, P.PUBLISHER_SESSIONS_SQL),
    (DL.dead_letter_rates, DL.DEAD_LETTER_RATES_SQL),
    (DL.dead_letter_reasons, DL.DEAD_LETTER_REASONS_SQL),
    (DL.dead_letter_redrive, DL.DEAD_LETTER_REDRIVE_SQL),
    (DL.redrive_outcomes, DL.REDRIVE_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_approx_distinct_publishers_within_error(spark, sf001):
    got = {r.routingKey: (r.messages, r.approx_publishers) for r in P.approx_distinct_publishers(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(sf001, P.APPROX_DISTINCT_PUBLISHERS_SQL)}
    assert got.keys() == want.keys()
    for k, (m, exact) in want.items():
        assert got[k][0] == m
        tol = 2 if exact < 40 else 0.05 * exact
        assert abs(got[k][1] - exact) <= tol, (k, got[k], exact)


def test_approx_daily_orders_within_error(spark, sf001):
    got = {r.day.isoformat(): (r.messages, r.approx_orders) for r in S.approx_daily_orders(spark, sf001).collect()}
    want = {r[0]: (r[1], r[2]) for r in duck_rows(sf001, S.APPROX_DAILY_ORDERS_SQL)}
    assert got.keys() == want.keys()
    for k, (m, exact) in want.items():
        assert got[k][0] == m and abs(got[k][1] - exact) <= 0.03 * exact


def test_body_size_quantiles_rank_error(spark, sf001):
    sizes = {}
    for stream, size in duck_rows(sf001, 'SELECT stream, octet_length(body) FROM (SELECT DISTINCT stream, "offset", body FROM envelopes) WHERE body IS NOT NULL'):
        sizes.setdefault(stream, []).append(size)
    for r in S.body_size_quantiles(spark, sf001).collect():
        xs = sorted(sizes[r.stream])
        n = len(xs)
        assert r.messages == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert v in xs and lo - 0.01 * n <= target <= hi + 0.01 * n, (r.stream, q, v)


def test_heavy_hitters_reported(spark, sf001):
    exact = duck_rows(sf001, """
        SELECT p, count(*) FROM (SELECT json_extract_string(properties, '$.publisher_id') AS p
        FROM (SELECT DISTINCT stream, "offset", properties FROM envelopes)) WHERE p IS NOT NULL GROUP BY p""")
    n = sum(c for _, c in exact)
    got = {r.publisher: r.approx_messages for r in P.heavy_hitter_publishers(spark, sf001).collect()}
    for p, c in exact:
        if c >= 0.05 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
        if c < 0.04 * n:
            assert p not in got


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = S.sampled_messages(spark, sf001, 0.1, 7)
    keys = [(r.stream, r.offset) for r in a.select("stream", "offset").collect()]
    assert len(keys) == len(set(keys))
    again = {(r.stream, r.offset) for r in S.sampled_messages(spark, sf001, 0.1, 7).select("stream", "offset").collect()}
    assert set(keys) == again
    n = duck_rows(sf001, 'SELECT count(*) FROM (SELECT DISTINCT stream, "offset" FROM envelopes)')[0][0]
    assert abs(len(keys) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9)


def test_redrive_outcomes_of_odd_rows(spark, odd):
    assert_same(DL.redrive_outcomes(spark, odd), odd, DL.REDRIVE_OUTCOMES_SQL)
