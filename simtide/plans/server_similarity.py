"""Server-similarity jobs over raw request logs.

Which servers see the same clients? Each job reads the ``request_lines`` table
under ``root``, parses it with the two-integer schema, keeps the valid lines once
each, and works on the long count table ``(sid, ip, n)``.

Every function takes ``(spark, root)`` plus keyword parameters with the usual
defaults (server domain of 100, score threshold 3000) and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtide.functions.keyed_random import keyed_uniform
from simtide.functions.timebuckets import floor_seconds, utc_day
from simtide.operators import frequency, graph, pairs, sketches
from simtide.session import ensure_checkpoint_dir, job_dir, read_table, table_path
from simtide.sources import files
from simtide.sources import request_logs as rl
from simtide.streaming import request_streams

log = logging.getLogger(__name__)

NUM_KEYS = rl.DEFAULT_NUM_KEYS
THRESHOLD = pairs.DEFAULT_THRESHOLD


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "request_lines")


def _counts(spark: SparkSession, root: str, num_keys: int) -> DataFrame:
    return frequency.request_counts(rl.valid_requests(_lines(spark, root), num_keys))


def request_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-empty line with ``sid`` and ``ip`` as declared INTs (NULL if unfit)."""
    return rl.parsed_requests(_lines(spark, root))


def request_domain_filter(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Distinct valid lines: ``sid`` in the server domain and a known client."""
    return rl.valid_requests(_lines(spark, root), num_keys)


def request_validation_summary(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS
) -> DataFrame:
    """Distinct lines per validation outcome, for monitoring the log intake."""
    return rl.validation_summary(_lines(spark, root), num_keys)


def request_frequency_counts(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Requests per server and client address."""
    return _counts(spark, root, num_keys)


def server_frequency_maps(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """One sparse ``ip -> count`` vector per server."""
    return frequency.frequency_maps(_counts(spark, root, num_keys))


def server_sorted_ips(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Per server, the ascending addresses of all its valid requests."""
    return frequency.sorted_addresses(_counts(spark, root, num_keys))


def server_map_stats(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, probe_ip: int = -1
) -> DataFrame:
    """Per server: distinct clients, requests, min/max address and one probe count."""
    return frequency.map_stats(_counts(spark, root, num_keys), probe_ip)


def ip_server_fanout(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Per client address: servers reached and requests sent (finds shared proxies)."""
    return frequency.address_fanout(_counts(spark, root, num_keys))


def server_pair_scores(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Exact overlap score and shared-address count of every pair sharing a client.

    Only a domain of more than ``pairs.WIDE_ADDRESS`` servers can have addresses that need matrix blocks.
    """
    counts = _counts(spark, root, num_keys)
    if num_keys <= pairs.WIDE_ADDRESS:
        return pairs.pair_scores(counts)
    path = f"{job_dir(spark, 'server_pair_scores')}/counts"
    counts.write.parquet(path)
    return pairs.blocked_pair_scores(spark.read.parquet(path), num_keys)


def server_pairs_all(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD
) -> DataFrame:
    """Every pair of the server domain, scored and flagged."""
    return pairs.all_pair_scores(spark, _counts(spark, root, num_keys), num_keys, threshold)


def similar_server_pairs(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD
) -> DataFrame:
    """Pairs whose exact score is strictly above the threshold."""
    return pairs.similar_pairs(_counts(spark, root, num_keys), threshold)


def server_pair_cosine(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Cosine-normalised overlap of every pair sharing a client."""
    return pairs.pair_cosine(_counts(spark, root, num_keys))


def server_pair_scores_as_written(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS
) -> DataFrame:
    """Exact score next to the early-stopping merge's score, per pair sharing a client."""
    return pairs.pair_scores_as_written(_counts(spark, root, num_keys))


def server_overlap_report(
    spark: SparkSession,
    root: str,
    num_keys: int = NUM_KEYS,
    threshold: int = THRESHOLD,
    mode: str = "exact",
) -> DataFrame:
    """The whole similarity job as one summary row: ``n_rows, n_similar, report``.

    ``mode="exact"`` scores pairs by the full dot product; ``mode="bounded"``
    reproduces the early-stopping merge. Only the summary row reaches the caller.
    """
    lines = _lines(spark, root)
    parsed = rl.parsed_requests(lines)
    counts = frequency.request_counts(parsed.filter(rl.is_valid(num_keys)))
    # Reading the same columns as the counts lets both share one scan and shuffle of the log.
    valid = F.coalesce(rl.is_valid(num_keys), F.lit(False))
    n_rows = parsed.agg((F.count_if(valid) + F.count_if(~valid)).cast("bigint").alias("n_rows"))
    if mode == "exact":
        scores, col = pairs.pair_scores(counts), "score"
    elif mode == "bounded":
        scores, col = pairs.pair_scores_as_written(counts), "bounded"
    else:
        raise ValueError(f"mode must be 'exact' or 'bounded', not {mode!r}")
    return pairs.overlap_report(n_rows, scores, col, threshold)


def server_overlap_report_as_written(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD
) -> DataFrame:
    """The summary row as the early-stopping merge computes it."""
    return server_overlap_report(spark, root, num_keys, threshold, mode="bounded")


def similar_server_groups(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD
) -> DataFrame:
    """Connected components of servers linked by a score above the threshold."""
    ensure_checkpoint_dir(spark)
    counts = _counts(spark, root, num_keys).checkpoint()  # feeds both nodes and edges
    nodes = counts.select("sid").distinct()
    edges = pairs.similar_pairs(counts, threshold).select(
        F.col("sid_a").alias("src"), F.col("sid_b").alias("dst")
    )
    return graph.connected_components(nodes, edges, "sid").select(
        "sid", F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def daily_server_overlap(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Per UTC day of event time, the overlap score of every pair sharing a client that day.

    Late lines count on the day they were logged; lines without ``logged_at`` are left out.
    """
    valid = rl.valid_requests(_lines(spark, root), num_keys, keep=("logged_at",))
    by_day = (
        valid.filter(F.col("logged_at").isNotNull())
        .withColumn("day", utc_day("logged_at"))
        .groupBy("day", "sid", "ip")
        .agg(F.count("*").alias("n"))
    )
    return pairs.daily_pair_scores(by_day).select("day", "sid_a", "sid_b", "score")


def server_request_rate(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, stream: bool = False
) -> DataFrame:
    """Requests and distinct clients per server per minute of event time.

    With ``stream=True`` the lines are read as a stream and merged per minute
    across micro-batches; the final rows are the same.
    """
    if stream:
        return request_streams.run_request_rate(
            spark, table_path(root, "request_lines"), job_dir(spark, "server_request_rate"), num_keys
        )
    valid = rl.valid_requests(_lines(spark, root), num_keys, keep=("logged_at",))
    return per_minute_rate(valid)


def stream_request_rate(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """The rates of :func:`server_request_rate` from a stream, checked against the batch result.

    Rows that only one of the two has are written to ``differences`` beside the job's
    ``rates``, and their number is logged as a warning.
    """
    out = job_dir(spark, "stream_request_rate")
    source = table_path(root, "request_lines")
    request_streams.run_request_rate(spark, source, f"{out}/stream", num_keys).write.parquet(f"{out}/rates")
    rates = spark.read.parquet(f"{out}/rates")
    _warn_of_differences(rates, server_request_rate(spark, root, num_keys), f"{out}/differences")
    return rates


def _warn_of_differences(streamed: DataFrame, batch: DataFrame, path: str) -> None:
    """Write the rows that only one of two results has to ``path`` and log a warning if there are any."""
    both = streamed.withColumn("side", F.lit(1)).unionByName(batch.withColumn("side", F.lit(-1)))
    both.groupBy(streamed.columns).agg(F.sum("side").alias("side")).filter("side <> 0").write.parquet(path)
    differing = streamed.sparkSession.read.parquet(path).count()
    if differing:
        log.warning("%d rows differ between stream and batch: %s", differing, path)


def log_folder_report(spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD) -> DataFrame:
    """The similarity report of every log folder, straight from raw text files.

    The delivered lines are written to headerless text files in their folders. The files are
    then read twice, at once and as a stream of text lines; both must give the same report.
    """
    out = job_dir(spark, "log_folder_report")
    lines = rl.distinct_by(_lines(spark, root).select("line_id", "log_file", "line"), ["line_id"])
    folder = F.regexp_replace("log_file", "/?[^/]*$", "")
    files.write_folders(lines.select(folder.alias("folder"), F.col("line").alias("value")), f"{out}/logs")
    counts = request_streams.folder_counts(files.folder_lines(spark.read, f"{out}/logs"), num_keys)
    pairs.folder_report(counts, threshold).write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    _warn_of_differences(request_streams.run_folder_report(spark, f"{out}/logs", f"{out}/stream", num_keys, threshold), report, f"{out}/differences")
    return report


def per_minute_rate(valid: DataFrame) -> DataFrame:
    """``minute_start, sid, n, n_clients`` from distinct valid lines with ``logged_at``.

    Counted in two aggregations (per client, then per server) so the distinct
    count needs no single-task set per group.
    """
    per_client = (
        valid.filter(F.col("logged_at").isNotNull())
        .withColumn("minute_start", floor_seconds("logged_at", 60))
        .groupBy("minute_start", "sid", "ip")
        .agg(F.count("*").alias("n"))
    )
    return per_client.groupBy("minute_start", "sid").agg(
        F.sum("n").cast("bigint").alias("n"), F.count("*").cast("bigint").alias("n_clients")
    )


def request_log_ingest(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Stream raw lines into a clean typed table (and a quarantine table); return the clean one."""
    clean, _ = request_streams.run_ingest(
        spark, table_path(root, "request_lines"), job_dir(spark, "request_log_ingest"), num_keys
    )
    return clean


def request_log_quarantine(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """The lines the ingest rejects, with the first reason, as written to its quarantine table."""
    _, quarantine = request_streams.run_ingest(
        spark, table_path(root, "request_lines"), job_dir(spark, "request_log_quarantine"), num_keys
    )
    return quarantine


def streaming_server_overlap(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, threshold: int = THRESHOLD
) -> DataFrame:
    """Pair overlap scores kept current while request lines stream in; the final snapshot."""
    return request_streams.run_overlap(
        spark, table_path(root, "request_lines"), job_dir(spark, "streaming_server_overlap"),
        num_keys, threshold,
    )


def approx_distinct_clients(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Requests and an HyperLogLog++ estimate of distinct clients per server."""
    return sketches.distinct_clients(rl.valid_requests(_lines(spark, root), num_keys))


def approx_heavy_clients(
    spark: SparkSession, root: str, num_keys: int = NUM_KEYS, fraction: float = 0.01
) -> DataFrame:
    """Per server, the addresses sending at least ``fraction`` of its requests."""
    return sketches.heavy_clients(_counts(spark, root, num_keys), fraction)


def approx_server_pair_scores(spark: SparkSession, root: str, num_keys: int = NUM_KEYS) -> DataFrame:
    """Every pair's overlap score estimated from bounded per-server samples."""
    return sketches.sampled_pair_scores(spark, _counts(spark, root, num_keys), num_keys)


def keyed_request_sample(
    spark: SparkSession, root: str, rate: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable sample of distinct lines: ``u = md5_uniform('<seed>:sample:<line_id>') < rate``.

    The draw depends only on the line id, so any partitioning or rerun picks the
    same lines; the filter runs before the de-duplicating shuffle.
    """
    u = keyed_uniform(seed, "sample", F.col("line_id"))
    sampled = _lines(spark, root).select("line_id", "log_file", "line", u.alias("u")).filter(F.col("u") < rate)
    return rl.distinct_by(sampled, ["line_id"])
