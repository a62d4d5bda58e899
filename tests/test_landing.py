import re

import pytest
from pyspark.sql import functions as F

from msglog.functions.decode import routing_key
from msglog.operators import landing as L
from tests.oracle import spark_rows


def test_log_writer_files_are_sorted_and_restart_writes_nothing_twice(spark, sf0001, tmp_path):
    archive = str(tmp_path / "log")
    env = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    L.append_to_log(spark, env.where("offset < 300"), archive)
    L.append_to_log(spark, env, archive)
    L.append_to_log(spark, env, archive)
    landed = L.read_archive(spark, archive)
    assert landed.count() == env.select("stream", "offset").distinct().count()
    for path in [r[0] for r in landed.select(F.input_file_name()).distinct().collect()]:
        offsets = [r[0] for r in spark.read.parquet(path).select("offset").collect()]
        assert offsets == sorted(offsets)


def test_merge_is_idempotent_and_existing_rows_win(spark, sf0001, tmp_path):
    archive = str(tmp_path / "log")
    env = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    L.write_archive(env.where("offset <= 400"), archive, "overwrite")
    # A made-up slice whose overlapping offsets carry a different body: the archived copy must stay.
    changed = env.where("offset >= 200").withColumn("body", F.lit(b"changed"))
    L.merge_into_archive(spark, changed, archive)
    once = sorted(spark_rows(L.read_archive(spark, archive)))
    L.merge_into_archive(spark, changed, archive)
    assert sorted(spark_rows(L.read_archive(spark, archive))) == once
    merged = L.read_archive(spark, archive)
    assert merged.where("offset <= 400 AND body = X'6368616E676564'").count() == 0
    assert merged.where("offset > 400 AND body != X'6368616E676564'").count() == 0
    assert merged.count() == env.select("stream", "offset").distinct().count()


def test_retention_keeps_what_a_consumer_has_not_read(spark):
    # A made-up log for the test, one message a day; offset 3 came late, and the reader stopped at offset 5.
    day = 86_400_000
    log = spark.createDataFrame([("q", o, o * day) for o in range(20)], "stream string, offset long, timestamp_ms long")
    late = log.withColumn("timestamp_ms", F.when(F.col("offset") == 3, 19 * day).otherwise(F.col("timestamp_ms")))
    readers = spark.createDataFrame([("q", 5), ("q", 12)], "stream string, position long")
    first = [L.expired_below(*args, 7).first().first_kept for args in ((log, readers), (late, readers), (log, readers.limit(0)))]
    assert first == [6, 3, 12]


def test_late_offsets_wait_beside_the_log_for_a_merge(spark, sf0001, tmp_path):
    archive = str(tmp_path / "log")
    env = spark.read.parquet(f"{sf0001}/envelopes.parquet").where("stream = 'orders'")
    for part in ("offset >= 100", "offset < 200", "offset < 200"):
        L.append_to_log(spark, env.where(part), archive)
    assert L.read_archive(spark, archive).agg(F.min("offset")).first()[0] >= 100
    for _ in range(2):
        L.merge_late_messages(spark, archive)
        assert L.read_archive(spark, archive).count() == env.select("offset").distinct().count()


def test_a_write_that_was_cut_off_is_indexed_by_the_next(spark, sf0001, tmp_path, monkeypatch):
    archive = str(tmp_path / "log")
    env = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    L.append_to_log(spark, env.where("offset < 100"), archive)
    with monkeypatch.context() as cut:
        cut.setattr(L, "index_files", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            L.append_to_log(spark, env.where("offset < 200"), archive)
    for _ in range(2):
        L.append_to_log(spark, env.where("offset < 300"), archive)
    index = L.offset_index(spark, archive)
    assert index.agg(F.sum("n_messages")).first()[0] == L.read_archive(spark, archive).count() == env.where("offset < 300").select(*L.KEY).distinct().count()


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_routing_keys_are_read_without_the_annotations(spark, request, tmp_path, folder):
    env = spark.read.parquet(f"{request.getfixturevalue(folder)}/envelopes.parquet")
    archive = str(tmp_path / "log")
    L.append_to_log(spark, env, archive)
    keys = L.routing_keys(spark, archive)
    want = env.select("stream", "offset", routing_key().alias("routingKey")).distinct()
    assert sorted(spark_rows(keys)) == sorted(spark_rows(want))
    plan = keys._jdf.queryExecution().executedPlan().toString()
    assert "annotation_values:struct<0:variant" in plan and "annotations:string" not in plan
    assert sorted(spark_rows(L.read_archive(spark, archive))) == sorted(spark_rows(env.select(*L.ENVELOPE_COLUMNS).distinct()))


def test_limits_of_queues_never_gather_a_queue_in_one_task(spark, sf001):
    env = spark.read.parquet(f"{sf001}/envelopes.parquet")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Below the size of the table, as a large one would be.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        first_kept = L.expired_below(env, spark.createDataFrame([("orders", 9)], "stream string, position long"), 7)
        for joined in (env.join(first_kept, "stream"), L.missing_from_archive(env, env.where("offset < 9"))):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and not re.search(r"hashpartitioning\(stream#\d+,? \d+", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
