import pytest

from msglog.functions import decode as D
from msglog.functions.bodies import is_json_object
from msglog.plans import decoding as J
from tests.oracle import assert_same

CASES = [
    (J.message_rows, J.MESSAGE_ROWS_SQL),
    (J.routing_key, J.ROUTING_KEY_ONLY_SQL),
    (J.headers_entries, J.HEADERS_ENTRIES_SQL),
    (J.headers_json, J.HEADERS_JSON_SQL),
    (J.body_text, J.BODY_TEXT_JOB_SQL),
    (J.receive_timestamp, J.RECEIVE_TIMESTAMP_SQL),
    (J.envelope_validation, J.ENVELOPE_VALIDATION_SQL),
    (J.annotation_forms, J.ANNOTATION_FORMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_a_header_that_is_written_twice_has_its_last_value(spark):
    # Made-up properties for the test.
    rows = spark.createDataFrame([('{"a":1,"b":"x","a":"2"}',), ("{}",), ('{"a":null,"a":3,"a":null}',)], "properties string")
    got = rows.select(D.headers_map().alias("m"), D.headers_json(D.headers_map()).alias("j")).collect()
    assert [r.m for r in got] == [{"a": "2", "b": "x"}, {}, {"a": None}]
    assert [r.j for r in got] == ['{"a":"2","b":"x"}', "{}", '{"a":null}']


def test_only_one_complete_object_is_valid(spark):
    good = ['{"a":1}', ' {"a":1,"a":2}\n', "{}", '{"x":[{"y":"]}"}]}']
    bad = ['{"a":1}]}', '{"a":1}] [{"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1},"y":{"b":2}', '{"a":1},"v":{"b":2}', "[1]", "", '{"a":1} x', "{'a':1}", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(good + bad)], "i int, t string")
    assert sorted(r.i for r in rows.where(is_json_object(rows.t)).collect()) == list(range(len(good)))
