"""Mixing sources to target weights.

Every document gets a hash-random key.  Ordered by that key, a source is cut
exactly where the running sum of its words reaches the source's budget, after
as many full passes (epochs) as the budget holds.  The running sum is taken in
two levels: one row per source and key range, then the rows of the single range
in which the budget ends.  What decides about a document is therefore one small
row per source, and texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msglog.llm.common import WORD, whole_row, written
from msglog.tables import load

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 20240601

# Ranges of the 64-bit key per source: the cut looks closer at one of them only.
KEY_RANGES_LOG2 = 12


def word_count(column: str = "text"):
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("long")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        whole_row(docs), "doc_id", "text", "source", word_count().alias("_size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("_key"),
    )


def source_targets(sized: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source: its size and its target share of all words, by weight.

    Weights repeat over the sources in code point order, null last.  A target
    stops at ``max_epochs`` times its source; the excess goes to the others by
    weight.  With sources ordered by (limit / weight), those that stop are a
    prefix, and ``level`` is the words per unit of weight left for the rest.
    """
    sizes = sized.groupBy("source").agg(F.sum("_size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    by_limit = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    every = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_w").over(onward)
    return (
        sizes.withColumn("_w", w)
        .withColumn("_limit", F.col("source_size") * float(max_epochs))
        .withColumn("_level", level)
        .withColumn("_stops", F.col("_limit") <= F.col("_level") * F.col("_w"))
        .withColumn("_level", F.max(F.when(~F.col("_stops"), F.col("_level"))).over(every))
        .select("source", "source_size", F.when(F.col("_stops"), F.col("_limit")).otherwise(F.col("_level") * F.col("_w")).alias("target"))
    )


def mixing_plan(sized: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: full epochs, the key at which the last epoch ends, and the words left there.

    Rows that share that key (repeated rows) share those words evenly.
    """
    budget = F.round("target").cast("long")
    targets = (
        source_targets(sized, weights, max_epochs)
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", budget - F.col("epochs") * F.col("source_size"))
    )
    ranges = F.shiftright("_key", 64 - KEY_RANGES_LOG2)
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = (
        sized.groupBy("source", ranges.alias("_range")).agg(F.sum("_size").alias("_words"))
        .withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
    )
    t, r = targets.alias("t"), per_range.alias("r")
    ends_in = t.join(
        r, F.col("t.source").eqNullSafe(F.col("r.source")) & (F.col("_before") < F.col("_rest"))
        & (F.col("_before") + F.col("_words") >= F.col("_rest")), "left",
    ).select("t.*", "_range", "_before")
    s = sized.select("source", "_key", "_size", ranges.alias("_range")).alias("s")
    upto = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        s.join(ends_in.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source")) & (F.col("s._range") == F.col("e._range")))
        .groupBy("s.source", "_key", "_before", "_rest").agg(F.sum("_size").alias("_words"), F.count(F.lit(1)).alias("_rows"))
        .withColumn("_at", F.col("_before") + F.coalesce(F.sum("_words").over(upto), F.lit(0)))
        .where((F.col("_at") < F.col("_rest")) & (F.col("_at") + F.col("_words") >= F.col("_rest")))
        .select("source", F.col("_key").alias("cut_key"), F.floor((F.col("_rest") - F.col("_at")) / F.col("_rows")).alias("cut_words"))
    )
    return ends_in.alias("e").join(cut.alias("c"), F.col("e.source").eqNullSafe(F.col("c.source")), "left").select(
        "e.source", "source_size", "target", "epochs", "cut_key", "cut_words")


def _last_epoch():
    """Words that the last, partial epoch takes of a document."""
    return (
        F.when(F.col("_key") < F.col("cut_key"), F.col("_size"))
        .when(F.col("_key") == F.col("cut_key"), F.least("_size", "cut_words"))
        .otherwise(F.lit(0)).cast("long")
    )


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    # Written, so that Spark sees how small it is and sends it to the texts.
    plan = written(plan.withColumnRenamed("source", "_source"), "mix-plan")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it.

    A null or empty text has size 0 and gives 0 words.  Repeated rows count each.
    An empty table gives no rows.  Other columns play no part.
    """
    sized = written(_sized(docs, seed).select("doc_id", "source", "_size", "_key"), "mix-sizes")
    taken = F.col("epochs") * F.col("_size") + _last_epoch()
    return _with_plan(sized, mixing_plan(sized, weights, max_epochs)).select(
        "doc_id", F.col("_size").alias("size"), "source_size", "target", taken.alias("taken"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixed documents, in their own columns: one row per epoch that takes the document.

    The document at which a source's budget ends gives only its leading words.
    Documents without words add nothing to a mix and are left out.
    """
    sized = _sized(docs, seed)
    small = written(sized.select("source", "_size", "_key"), "mix-sizes")
    words = F.expr(rf"array_join(slice(regexp_extract_all(text, '[\\x20\\x09-\\x0D]*[^\\x20\\x09-\\x0D]+', 0), 1, int(_last)), '')")
    rows = (
        _with_plan(sized, mixing_plan(small, weights, max_epochs))
        .withColumn("_last", _last_epoch())
        .withColumn("_copies", F.when(F.col("_size") > 0, F.col("epochs") + (F.col("_last") > 0).cast("int")).otherwise(0).cast("int"))
        .where("_copies > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("text", F.when((F.col("_epoch") > F.col("epochs")) & (F.col("_last") < F.col("_size")), words).otherwise(F.col("text")))
    )
    return rows.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` of a folder mixed at weights 5, 2, 1 over their sources."""
    return mix_report(load(spark, folder, "documents"))
