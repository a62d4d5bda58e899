import json

import pytest

from msglog.functions.bodies import is_json_object
from msglog.plans import values as V
from tests.oracle import assert_same

CASES = [
    (V.order_lines, V.ORDER_LINES_SQL),
    (V.payment_reconciliation, V.PAYMENT_RECONCILIATION_SQL),
    (V.telemetry_rollup, V.TELEMETRY_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)


def test_json_objects_are_complete_and_strict(spark):
    # Made-up bodies for the test.
    texts = {'{"a":1}': True, ' {"a":1,"a":2}\n': True, "{}": True, '{"a":1} xyz': False, "{'a':1}": False,
             '{"a":NaN}': False, "[1]": False, '{"a":1},{"b":2}': False, "": False, "null": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r[0]: r[1] for r in rows.select("t", is_json_object(rows.t)).collect()} == texts


def test_orders_of_another_shape_do_not_fit(spark):
    # Made-up orders for the test: one good, the rest each wrong in one field.
    good = {"order_id": 1, "customer": "c", "currency": "EUR", "lines": [{"sku": "s", "qty": 2, "price": 1}], "more": None}
    line = good["lines"][0]
    wrong = [{**good, "order_id": "1"}, {**good, "order_id": 1.0}, {**good, "customer": 5}, {**good, "lines": None},
             {**good, "lines": [None]}, {**good, "lines": [line, {**line, "qty": 1.5}]}, {**good, "lines": [{**line, "price": "2"}]},
             {**good, "order_id": 2**63}]
    rows = spark.createDataFrame([(json.dumps(o),) for o in [good, {**good, "lines": []}, *wrong]], "t string")
    fits = [r[0] for r in rows.select(V.order_body(rows.t).isNotNull()).collect()]
    assert fits == [True, True] + [False] * len(wrong)
