import pytest

from msglog.plans import catalog as J
from tests.oracle import assert_same

CASES = [
    (J.routing_key_summary, J.ROUTING_KEY_SUMMARY_SQL),
    (J.queue_catalog, J.QUEUE_CATALOG_SQL),
    (J.queue_selection, J.QUEUE_SELECTION_SQL),
    (J.offset_gap_report, J.OFFSET_GAP_REPORT_SQL),
    (J.redelivery_report, J.REDELIVERY_REPORT_SQL),
    (J.routing_key_variants, J.ROUTING_KEY_VARIANTS_SQL),
    (J.header_key_inventory, J.HEADER_KEY_INVENTORY_SQL),
    (J.top_routing_keys, J.TOP_ROUTING_KEYS_SQL),
    (J.body_size_by_routing_key, J.BODY_SIZE_BY_ROUTING_KEY_SQL),
    (J.body_json_validity, J.BODY_JSON_VALIDITY_SQL),
    (J.body_search, J.BODY_SEARCH_SQL),
    (J.offset_for_time, J.OFFSET_FOR_TIME_SQL),
    (J.routing_key_drift, J.ROUTING_KEY_DRIFT_SQL),
    (J.body_schema_drift, J.BODY_SCHEMA_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[-2:], ids=[c[0].__name__ for c in CASES[-2:]])
def test_drift_matches_reference_sql_on_odd_tables(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_presence_changes_brute_force(spark):
    import datetime as dt
    from collections import defaultdict

    from msglog.operators.drift import presence_changes

    d = lambda n: dt.date(2025, 3, n)
    # Made-up daily counts: group "a" has a steady item, a late one, an early
    # one and a one-day one; the NULL group must join only its own extents.
    item_days = [
        ("a", "steady", d(1), 3), ("a", "steady", d(2), 1), ("a", "steady", d(4), 2),
        ("a", "late", d(2), 5), ("a", "late", d(4), 6),
        ("a", "early", d(1), 7), ("a", "early", d(2), 8),
        ("a", "once", d(2), 9),
        (None, "x", d(1), 1), (None, "y", d(3), 2),
        ("b", "only", d(5), 4),
    ]
    # Days a group was observed without any item carry a NULL item.
    quiet = [("a", None, d(4), 1), (None, None, d(3), 1), ("b", None, d(6), 2)]
    observed = [(g, day) for g, _, day, _ in item_days + quiet]
    got = presence_changes(
        spark.createDataFrame(item_days + quiet, "g string, item string, day date, messages long"),
        ["g"],
        "item",
    )
    assert got.columns == ["g", "item", "change", "day", "messages"]

    days = defaultdict(dict)
    for g, item, day, n in item_days:
        days[(g, item)][day] = n
    extent = defaultdict(list)
    for g, day in observed:
        extent[g].append(day)
    want = []
    for (g, item), seen in days.items():
        first, last = min(seen), max(seen)
        if first > min(extent[g]):
            want.append((g, item, "appeared", first, seen[first]))
        if last < max(extent[g]):
            want.append((g, item, "vanished", last, seen[last]))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert ("a", "steady") not in {(r[0], r[1]) for r in want}


def test_queue_name_is_required(spark, sf001):
    with pytest.raises(ValueError, match="rmq.queuename"):
        J.select_messages(spark.read.parquet(f"{sf001}/envelopes.parquet"), None)


def test_queue_names_are_case_sensitive(spark, sf001):
    env = spark.read.parquet(f"{sf001}/envelopes.parquet")
    assert J.select_messages(env, "Shipments").count() == 0
    assert J.select_messages(env, "shipments", on_bad_body="null").count() > 0
