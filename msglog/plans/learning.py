"""Learned reports over the log: rejection scoring, hourly volume anomalies, publisher forecasts.

All three train on Spark: features are built-in column expressions, the
rejection model is an MLlib pipeline fitted by distributed gradient steps,
and the volume models are per-key statistics computed by grouped
aggregation, so nothing is collected to the driver but a handful of numbers.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import Optional, Tuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.functions import decode as D
from msglog.functions.features import NUMERIC_FEATURES, message_features
from msglog.operators.dedupe import distinct_messages
from msglog.plans.common import messages
from msglog.plans.dead_letters import rejected_keys
from msglog.session import work_dir, written
from msglog.tables import load

log = logging.getLogger(__name__)

# Messages received before this instant train the rejection model; later ones are scored.
REJECTION_CUTOFF = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)

HASHED_FEATURES = 1 << 14

ENVELOPE_FEATURE_COLUMNS = ["annotations", "properties", "body_kind", "body", "timestamp_ms"]


def labelled_messages(envelope: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """The features of distinct messages, with ``label`` 1.0 when any consumer dead-lettered them, else 0.0.

    Features are taken before copies are dropped, so no body is shuffled, and written,
    so training and scoring don't parse the messages again.
    """
    features = message_features(envelope.select("stream", "offset", *ENVELOPE_FEATURE_COLUMNS))
    msgs = distinct_messages(features, ["timestamp_ms", "tokens", *NUMERIC_FEATURES])
    flagged = msgs.join(rejected_keys(dead_letters), ["stream", "offset"], "left")
    return written(flagged.withColumn("label", F.col("rejected").isNotNull().cast("double")).drop("rejected"), "message-features")


def rejection_pipeline() -> Pipeline:
    """Hashed categorical tokens plus numeric sizes, into a class-weighted logistic regression."""
    hashed = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=HASHED_FEATURES, binary=True)
    assembled = VectorAssembler(inputCols=["hashed", *NUMERIC_FEATURES], outputCol="features")
    model = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", regParam=0.002, elasticNetParam=0.0,
        maxIter=200, standardization=True,
    )
    return Pipeline(stages=[hashed, assembled, model])


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight rejected messages by the negative-to-positive ratio so both classes count equally."""
    counts = train.agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos = float(counts["pos"] or 0.0)
    neg = float(counts["n"]) - pos
    ratio = neg / pos if pos > 0 else 1.0
    return train.withColumn("weight", F.when(F.col("label") > 0, F.lit(ratio)).otherwise(F.lit(1.0)))


def train_and_score(labelled: DataFrame, cutoff: dt.datetime = REJECTION_CUTOFF) -> Tuple[PipelineModel, DataFrame]:
    """Fit on messages received before ``cutoff``; score the rest.

    Returns the fitted model and the scored rows (stream, offset, label,
    p_rejected), not yet computed.
    """
    cutoff_ms = int(cutoff.timestamp() * 1000)
    train = with_class_weights(labelled.where(F.col("timestamp_ms") < F.lit(cutoff_ms)))
    model = rejection_pipeline().fit(train)
    scored = model.transform(labelled.where(F.col("timestamp_ms") >= F.lit(cutoff_ms))).select(
        "stream", "offset", "label", vector_to_array("probability").getItem(1).alias("p_rejected")
    )
    return model, scored


def area_under_roc(scored: DataFrame) -> Optional[float]:
    """Exact area under the ROC curve of ``p_rejected`` against ``label``; None with a single class."""
    classes = scored.agg(F.countDistinct("label").alias("k")).first()["k"]
    if classes != 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_rejected", labelCol="label", metricName="areaUnderROC", numBins=0
    ).evaluate(scored)


SCORED_SCHEMA = "stream string, offset bigint, label double, p_rejected double"


def dead_letter_classifier(spark: SparkSession, folder: str, model_dir: Optional[str] = None) -> DataFrame:
    """Learn which messages consumers dead-letter and score every later message.

    The fitted pipeline is saved under ``model_dir`` (a fresh folder under the
    checkpoint root by default).  The scored rows are written there once and
    read back, both for the result and for the area under the ROC curve,
    which is recorded next to the model.
    """
    run = model_dir or work_dir(spark, "dead-letter-model")
    labelled = labelled_messages(load(spark, folder, "envelopes"), load(spark, folder, "dead_letters"))
    model, scored = train_and_score(labelled)
    model.write().overwrite().save(f"{run}/model")
    scored.write.mode("overwrite").parquet(f"{run}/scores")
    scores = spark.read.schema(SCORED_SCHEMA).parquet(f"{run}/scores")
    auc = area_under_roc(scores)
    spark.createDataFrame([(auc,)], "area_under_roc double").write.mode("overwrite").json(f"{run}/metrics")
    log.info("dead-letter classifier: area under ROC %s over messages from %s", auc, REJECTION_CUTOFF)
    return scores.select("stream", "offset", "p_rejected")


def classifier_auc(spark: SparkSession, model_dir: str) -> Optional[float]:
    """The area under the ROC curve recorded by a run of :func:`dead_letter_classifier`."""
    return spark.read.schema("area_under_roc double").json(f"{model_dir}/metrics").first()["area_under_roc"]


# -- hourly volume anomalies -------------------------------------------------

HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# A robust z-score beyond this marks an hour as anomalous.
ANOMALY_THRESHOLD = 3.5

# Scale of a median absolute deviation relative to a standard deviation for normal data.
MAD_TO_SIGMA = 1.4826


def zero_filled_counts(counts: DataFrame, key: str, slot: str, first: str, last: str) -> DataFrame:
    """Per ``key``: one row for every slot from ``first`` to ``last`` with its ``messages`` (0 if none).

    ``counts`` holds (key, slot, messages) for slots that have messages;
    ``first``/``last`` are columns of per-key bounds computed by the caller
    and already joined on.  The slots are generated per key with
    ``sequence``, so only the (small) slot grid is built, never pairs of
    messages.
    """
    bounds = counts.select(key, first, last).distinct()
    grid = bounds.select(key, F.explode(F.sequence(F.col(first), F.col(last))).alias(slot))
    return grid.join(counts.select(key, slot, "messages"), [key, slot], "left").select(
        key, slot, F.coalesce("messages", F.lit(0)).cast("long").alias("messages")
    )


def hourly_counts(msgs: DataFrame) -> DataFrame:
    """Per queue and receive hour since its first message to its last: message count, zero when idle."""
    per_hour = msgs.groupBy("stream", F.floor(F.col("timestamp_ms") / F.lit(HOUR_MS)).alias("hour_index")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    spans = per_hour.groupBy("stream").agg(F.min("hour_index").alias("_first"), F.max("hour_index").alias("_last"))
    return zero_filled_counts(per_hour.join(spans, "stream"), "stream", "hour_index", "_first", "_last")


def volume_baseline(hourly: DataFrame) -> DataFrame:
    """Per queue: the median hourly count and the median absolute deviation from it."""
    medians = hourly.groupBy("stream").agg(F.median("messages").alias("expected"))
    spread = hourly.join(medians, "stream").groupBy("stream").agg(
        F.first("expected").alias("expected"), F.median(F.abs(F.col("messages") - F.col("expected"))).alias("mad")
    )
    return spread


def flag_hours(hourly: DataFrame, baseline: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score every hour against its queue's baseline with a robust z-score.

    The scale is the MAD in standard-deviation units, but never below the
    Poisson noise of the median count (its square root) nor below 1, so a
    quiet queue whose MAD is 0 does not flag every hour that differs by one.
    """
    scale = F.greatest(
        F.col("mad") * F.lit(MAD_TO_SIGMA), F.sqrt(F.col("expected")), F.lit(1.0)
    )
    scored = hourly.join(baseline, "stream").withColumn("scale", scale.cast("double")).withColumn(
        "score", ((F.col("messages") - F.col("expected")) / F.col("scale")).cast("double")
    )
    return scored.select(
        "stream",
        F.timestamp_millis(F.col("hour_index") * F.lit(HOUR_MS)).alias("hour"),
        "messages",
        F.col("expected").cast("double").alias("expected"),
        "scale",
        "score",
        (F.abs(F.col("score")) > F.lit(threshold)).alias("anomaly"),
        F.when(F.col("score") > F.lit(threshold), "spike").when(F.col("score") < F.lit(-threshold), "drop")
        .alias("direction"),
    )


def volume_anomaly(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour of every queue with its message count, the queue's normal volume and an anomaly flag."""
    hourly = hourly_counts(messages(spark, folder, ["timestamp_ms"]))
    return flag_hours(hourly, volume_baseline(hourly))


# -- publisher volume forecast -----------------------------------------------

# Days of history the forecast averages.
FORECAST_WINDOW_DAYS = 7


def daily_publisher_counts(msgs: DataFrame) -> DataFrame:
    """Messages per publisher id and UTC day (publisher ids as in the ``publisher_id`` header)."""
    from msglog.plans.publishers import _with_publisher_id

    return (
        _with_publisher_id(msgs)
        .where(F.col("publisher_id").isNotNull())
        .groupBy("publisher_id", F.floor(F.col("timestamp_ms") / F.lit(DAY_MS)).alias("day_index"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def window_mean(daily: DataFrame, last_day: int, days: int) -> DataFrame:
    """Per publisher: mean and standard deviation of daily counts over ``days`` days ending ``last_day``.

    Days without messages count as zero; a publisher first seen inside the
    window is averaged from its first day on.
    """
    lo = last_day - days + 1
    inside = daily.where(F.col("day_index").between(lo, last_day))
    firsts = daily.groupBy("publisher_id").agg(F.min("day_index").alias("_seen"))
    counts = inside.join(firsts, "publisher_id").select(
        "publisher_id", "day_index", "messages",
        F.greatest(F.col("_seen"), F.lit(lo)).alias("_first"), F.lit(last_day).cast("long").alias("_last"),
    )
    filled = zero_filled_counts(counts, "publisher_id", "day_index", "_first", "_last")
    return filled.groupBy("publisher_id").agg(
        F.avg("messages").alias("mean"), F.coalesce(F.stddev_samp("messages"), F.lit(0.0)).alias("sd"),
        F.count(F.lit(1)).alias("days"),
    )


def forecast_next_day(daily: DataFrame, last_day: int, days: int = FORECAST_WINDOW_DAYS) -> DataFrame:
    """Forecast of day ``last_day + 1`` per publisher: the recent daily mean with a 95% band."""
    stats = window_mean(daily, last_day, days)
    band = F.lit(1.96) * F.col("sd")
    return stats.select(
        "publisher_id",
        F.col("mean").alias("forecast_messages"),
        F.greatest(F.col("mean") - band, F.lit(0.0)).alias("forecast_low"),
        (F.col("mean") + band).alias("forecast_high"),
        F.col("days").alias("history_days"),
    )


def publisher_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next day's message volume per publisher, with a one-day backtest against the last day of the log.

    The backtest forecasts the log's last day from the days before it with
    the same method and reports what actually arrived, so the forecast's
    accuracy can be judged from the output itself.
    """
    daily = daily_publisher_counts(messages(spark, folder, ["timestamp_ms", "properties"]))
    last = daily.agg(F.max("day_index").alias("d")).first()["d"]
    if last is None:
        schema = ("publisher_id bigint, app string, team string, region string, forecast_day date, "
                  "forecast_messages double, forecast_low double, forecast_high double, history_days bigint, "
                  "backtest_forecast double, backtest_actual bigint")
        return spark.createDataFrame([], schema)
    ahead = forecast_next_day(daily, last)
    back = forecast_next_day(daily.where(F.col("day_index") < F.lit(last)), last - 1).select(
        "publisher_id", F.col("forecast_messages").alias("backtest_forecast")
    )
    actual = daily.where(F.col("day_index") == F.lit(last)).select(
        "publisher_id", F.col("messages").alias("backtest_actual")
    )
    pubs = load(spark, folder, "publishers").select("publisher_id", "app", "team", "region")
    return (
        ahead.join(back, "publisher_id", "left")
        .join(actual, "publisher_id", "left")
        .join(pubs, "publisher_id", "left")
        .select(
            "publisher_id", "app", "team", "region",
            D.utc_day(F.lit((last + 1) * DAY_MS)).alias("forecast_day"),
            "forecast_messages", "forecast_low", "forecast_high", "history_days",
            "backtest_forecast",
            F.when(F.col("backtest_forecast").isNotNull(), F.coalesce("backtest_actual", F.lit(0)))
            .cast("long").alias("backtest_actual"),
        )
    )
