"""From raw documents to token ids: quality, near copies, benchmark leaks, personal data, tokens.

Every stage takes ``(spark, docs, root)``, works on all documents that the one before kept,
and returns them in the columns of ``documents``; the last one adds token ids. ``root`` is
the folder with the tables ``documents``, ``labels`` and ``benchmark``. Documents without
an id can't be told apart by the filters and pass them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.llm import byte_bpe, decontaminate, ngram_join, pii, quality
from simtide.session import job_dir, read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents whose quality score is below the threshold."""
    return _without(docs, quality.document_quality(docs, read_table(spark, root, "labels")).filter("predicted = 0"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; of repeated rows, one."""
    kept = _without(docs, ngram_join.linked_documents(docs).filter("component_id <> doc_id"))
    repeated = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.filter("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    return _without(docs, decontaminate.find_items(docs, read_table(spark, root, "benchmark")))


def replace_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give personal data surrogates and count the characters again."""
    replaced = pii.replace_private_data(docs, key="surrogates")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and whether the ids decode to the text again."""
    ranks = byte_bpe.default_ranks_file()
    decoded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return decoded.withColumn("decodes", same).drop("decoded")


STAGES = [
    ("quality", keep_good),
    ("near_copies", keep_first_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("private_data", replace_private_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's output is stored before the next begins."""
    path = job_dir(spark, "pipeline")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, root).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return STAGES[-1][1](spark, docs, root)
