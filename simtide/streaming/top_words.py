"""Frequent words of the whole chat stream in bounded memory.

Each micro-batch counts its words exactly (a distributed aggregation), folds
them into the Misra-Gries summary left by the previous batch and writes the new
summary as the next version; the summary never holds more than ``k`` words, so
the state carried between batches is bounded whatever the vocabulary. A batch
replayed after a failure rebuilds from the same earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.functions.text import explode_words
from simtide.operators.sketches import misra_gries_merge
from simtide.sources import versioned
from simtide.streaming.chat_streams import run_messages
from simtide.streaming.runner import read_epochs


def run_top_words(
    spark: SparkSession, source: str, out: str, support: float = 0.001, k: int = 10_000, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Words whose estimated count reaches ``support`` of all words, minus the error bound.

    With ``k`` counters every estimate undercounts by at most ``T / (k + 1)``, so
    keeping estimates of at least ``support * T - T / (k + 1)`` returns every word
    with ``support * T`` occurrences and only words with more than
    ``support * T - 2 T / (k + 1)``. Returns ``word, n_est``.
    """
    summaries, totals = f"{out}/summary", f"{out}/totals"

    def fold(batch: DataFrame, batch_id: int) -> None:
        counts = explode_words(batch, "value").groupBy("word").agg(F.count("*").alias("n")).persist()
        try:
            prior = versioned.latest_version(spark, summaries, below=batch_id)
            summary = None if prior is None else spark.read.parquet(f"{summaries}/version={prior}")
            reduced, _ = misra_gries_merge(summary, counts, k)
            reduced.write.mode("overwrite").parquet(f"{summaries}/version={batch_id}")
            counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("pieces")).write.mode("overwrite").parquet(
                f"{totals}/epoch={batch_id}"
            )
        finally:
            counts.unpersist()

    run_messages(spark, source, out, fold, max_files_per_trigger)
    summary = versioned.read_latest(spark, summaries)
    if summary is None:
        return spark.createDataFrame([], "word string, n_est bigint")
    total = read_epochs(spark, totals, "pieces bigint").agg(F.sum("pieces")).first()[0] or 0
    floor = support * total - total / (k + 1)
    return summary.filter(F.col("n") >= floor).select("word", F.col("n").cast("bigint").alias("n_est"))
