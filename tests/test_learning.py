import math

import pandas as pd
from pyspark.sql import functions as F

from msglog.plans import learning as J
from tests.oracle import duck


def test_dead_letter_classifier_quality(spark, sf001, tmp_path):
    run = str(tmp_path / "model")
    scored = J.dead_letter_classifier(spark, sf001, run)
    assert scored.columns == ["stream", "offset", "p_rejected"]
    auc = J.classifier_auc(spark, run)
    assert auc is not None and auc >= 0.75, auc
    bounds = scored.agg(F.min("p_rejected"), F.max("p_rejected"), F.count(F.lit(1))).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    con = duck(sf001)
    want = con.execute(
        'SELECT count(*) FROM (SELECT DISTINCT stream, "offset" FROM envelopes '
        "WHERE timestamp_ms >= epoch_ms(TIMESTAMP '2025-03-10 00:00:00'))"
    ).fetchone()[0]
    assert bounds[2] == want
    assert scored.select("stream", "offset").distinct().count() == want


def test_training_and_scoring_read_finished_features(spark, sf0001):
    env, rejected = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("envelopes", "dead_letters"))
    labelled = J.labelled_messages(env, rejected)
    assert "body" not in labelled.columns and labelled.count() == env.select("stream", "offset").distinct().count()
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "json" not in plan and "Exchange" not in plan


def _hourly_by_hand(folder):
    con = duck(folder)
    rows = con.execute('SELECT DISTINCT stream, "offset", timestamp_ms FROM envelopes').df()
    rows["hour"] = rows["timestamp_ms"] // J.HOUR_MS
    out = []
    for stream, grp in rows.groupby("stream"):
        counts = grp.groupby("hour").size()
        full = counts.reindex(range(int(counts.index.min()), int(counts.index.max()) + 1), fill_value=0)
        med = float(full.median())
        mad = float((full - med).abs().median())
        scale = max(mad * J.MAD_TO_SIGMA, math.sqrt(med), 1.0)
        for hour, n in full.items():
            score = (n - med) / scale
            out.append((stream, int(hour) * J.HOUR_MS, int(n), med, round(score, 6), abs(score) > J.ANOMALY_THRESHOLD))
    return sorted(out)


def test_volume_anomaly_matches_brute_force(spark, odd):
    got = J.volume_anomaly(spark, odd).select(
        "stream", (F.unix_micros("hour") / 1000).cast("long"), "messages", "expected", F.round("score", 6), "anomaly"
    )
    assert sorted(tuple(r) for r in got.collect()) == _hourly_by_hand(odd)


def test_volume_anomaly_flags_an_injected_burst(spark, sf0001, tmp_path):
    env = spark.read.parquet(f"{sf0001}/envelopes.parquet")
    # Made-up burst: 500 extra audit messages at new offsets inside one hour.
    top = env.agg(F.max("offset")).first()[0]
    hour_start = env.where("stream = 'audit'").agg(F.min("timestamp_ms")).first()[0] + 5 * J.HOUR_MS
    extra = (
        env.where("stream = 'audit'").limit(1).crossJoin(spark.range(500).withColumnRenamed("id", "k"))
        .withColumn("offset", F.col("k") + F.lit(top + 1)).withColumn("timestamp_ms", F.lit(hour_start) + F.col("k"))
        .drop("k")
    )
    folder = str(tmp_path)
    env.unionByName(extra).write.parquet(f"{folder}/envelopes.parquet")
    flagged = J.volume_anomaly(spark, folder).where("anomaly").collect()
    hour = (hour_start // J.HOUR_MS) * J.HOUR_MS
    assert any(r.stream == "audit" and r.direction == "spike" and r.hour.timestamp() * 1000 == hour for r in flagged)


def test_publisher_forecast_beats_naive_on_held_out_day(spark, sf001):
    fc = J.publisher_volume_forecast(spark, sf001).toPandas()
    assert fc["publisher_id"].is_unique
    assert (fc["forecast_low"] <= fc["forecast_messages"]).all()
    assert (fc["forecast_messages"] <= fc["forecast_high"]).all()
    con = duck(sf001)
    daily = con.execute(
        "SELECT TRY_CAST(json_extract_string(properties, '$.publisher_id') AS BIGINT) AS publisher_id, "
        'timestamp_ms // 86400000 AS day, count(*) AS n FROM (SELECT DISTINCT stream, "offset", timestamp_ms, '
        "properties FROM envelopes) GROUP BY 1, 2"
    ).df().dropna()
    last = int(daily["day"].max())
    actual = daily[daily["day"] == last].set_index("publisher_id")["n"]
    naive = daily[daily["day"] == last - 1].set_index("publisher_id")["n"]
    ids = fc.dropna(subset=["backtest_forecast"])["publisher_id"]
    pred = fc.set_index("publisher_id").loc[ids, "backtest_forecast"]
    truth = actual.reindex(ids, fill_value=0)
    assert (fc.set_index("publisher_id").loc[ids, "backtest_actual"] == truth).all()
    err_model = (pred - truth).abs().sum()
    err_naive = (naive.reindex(ids, fill_value=0) - truth).abs().sum()
    assert err_model <= err_naive, (err_model, err_naive)
    assert pd.notna(fc["forecast_day"]).all()
