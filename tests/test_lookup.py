import pytest
from pyspark.sql import functions as F

from msglog.operators import lookup as L
from msglog.plans import dead_letters as J
from tests.oracle import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(J.message_lookup(spark, path), path, J.MESSAGE_LOOKUP_SQL)


def test_one_id_gives_the_same_rows(spark, sf0001):
    every = J.message_lookup(spark, sf0001).cache()
    for wanted in [r.id for r in every.groupBy("id").count().orderBy(F.desc("count"), "id").limit(2).collect()]:
        assert sorted(spark_rows(J.message_lookup(spark, sf0001, wanted))) == sorted(spark_rows(every.where(every.id == wanted)))


def test_a_search_skips_most_row_groups(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "ROW_GROUP_BYTES", 1 << 20)
    # Made-up ids for the test, spread over the whole log so that no range of ids can be left out.
    log = spark.range(200_000).selectExpr(
        "'q' AS stream", "id AS offset", "id AS timestamp_ms", "'{}' AS annotations",
        """concat('{"correlation_id":"', sha(cast(id div 2 AS string)), '","message_id":"', sha(cast(-id AS string)), '"}') AS properties""")
    L.write_lookup(log, str(tmp_path))
    table = L.read_lookup(spark, str(tmp_path))
    found = L.with_id(table, table.where("offset = 777").first().correlation_id)
    plan = found._jdf.queryExecution().executedPlan()
    assert sorted(r[0] for r in found.select("offset").collect()) == [776, 777]
    plan.executeCollect()
    scans = plan.collectLeaves()
    read = sum(scans.apply(i).metrics().apply("numOutputRows").value() for i in range(scans.size()))
    assert 2 <= read < 60_000
