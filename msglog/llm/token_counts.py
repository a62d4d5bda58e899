"""Exact token counts for every context limit, from one histogram of document lengths.

Documents are counted by their encoded length.  Sums over that small table,
from either end, answer for any limit how many documents fit, how many tokens
a cut at the limit keeps, and every quantile, without encoding anything again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglog.llm.common import written
from msglog.llm.encoding import token_lengths, tokenizer_file
from msglog.operators.ordering import cumulative_sum
from msglog.tables import load


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(n_tokens, n_docs)`` over all documents; a null or empty text has length 0."""
    return token_lengths(docs, tokenizer).groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit; one row per length that occurs, none for an empty table.

    ``docs_over`` and ``tokens_over`` are the suffix sums above the limit,
    ``kept_tokens`` what is left if every document is cut at the limit, and
    ``quantile`` the share of documents no longer than it.  Between two lengths
    L < M, a limit x keeps ``kept_tokens(L) + (x - L) * docs_over(L)``.
    """
    sums = histogram.withColumn("_tokens", F.col("n_tokens") * F.col("n_docs"))
    for value, name in (("n_docs", "_docs_upto"), ("_tokens", "_tokens_upto")):
        sums = cumulative_sum(sums, value, [], "n_tokens", name)
    totals = histogram.agg(F.sum("n_docs").alias("total_docs"), F.sum(F.col("n_tokens") * F.col("n_docs")).alias("total_tokens"))
    over = F.col("total_docs") - F.col("_docs_upto")
    return sums.join(F.broadcast(totals)).select(
        F.col("n_tokens").alias("context_limit"), "n_docs",
        over.alias("docs_over"),
        (F.col("total_tokens") - F.col("_tokens_upto")).alias("tokens_over"),
        (F.col("_tokens_upto") + over * F.col("n_tokens")).alias("kept_tokens"),
        "total_docs", "total_tokens",
        (F.col("_docs_upto") / F.col("total_docs")).alias("quantile"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals, quantiles and truncated totals of a folder's ``documents`` at every length that occurs."""
    return context_limits(written(length_histogram(load(spark, folder, "documents"), tokenizer_file()), "token-lengths"))
