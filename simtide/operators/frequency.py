"""Sparse frequency vectors: requests per (server, client address).

The long table ``(sid, ip, n)`` is the working representation: it is built by a
hash aggregation with map-side partial counts, so a hot server or a shared proxy
address only ever moves one partial count per task. Maps and sorted lists are
produced from it only as output formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_counts(valid: DataFrame) -> DataFrame:
    """``n(sid, ip)``: the number of valid lines per server and client address."""
    return valid.groupBy("sid", "ip").agg(F.count("*").cast("bigint").alias("n"))


def frequency_maps(counts: DataFrame) -> DataFrame:
    """One ``ip -> n`` map per server that has lines, keys in ascending order.

    The map of a server holds all its distinct addresses, so this output format is
    bounded by the busiest server's distinct clients; the pair jobs never use it.
    """
    return counts.groupBy("sid").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("ip", "n")))).alias(
            "ip_counts"
        )
    )


def sorted_addresses(counts: DataFrame) -> DataFrame:
    """Per server, the address of every valid request in ascending order, repeats kept.

    Distinct ``(ip, n)`` entries are collected (partial aggregates stay small) and
    expanded with ``array_repeat`` only at the end.
    """
    entries = F.array_sort(F.collect_list(F.struct("ip", "n")))
    return counts.groupBy("sid").agg(
        F.flatten(
            F.transform(entries, lambda e: F.array_repeat(e["ip"], e["n"].cast("int")))
        ).alias("ips")
    )


def map_stats(counts: DataFrame, probe_ip: int = -1) -> DataFrame:
    """Per server: distinct clients, requests, extreme addresses and one looked-up count."""
    return counts.groupBy("sid").agg(
        F.count("*").cast("bigint").alias("n_keys"),
        F.sum("n").cast("bigint").alias("n_requests"),
        F.min("ip").alias("min_ip"),
        F.max("ip").alias("max_ip"),
        F.max(F.when(F.col("ip") == probe_ip, F.col("n"))).cast("bigint").alias("probe_n"),
    )


def map_lookup_stats(maps: DataFrame, probe_ip: int = -1) -> DataFrame:
    """The same summary read off ``frequency_maps`` output with map functions."""
    keys = F.map_keys("ip_counts")
    return maps.select(
        "sid",
        F.size("ip_counts").cast("bigint").alias("n_keys"),
        F.aggregate(F.map_values("ip_counts"), F.lit(0).cast("bigint"), lambda s, v: s + v).alias(
            "n_requests"
        ),
        F.array_min(keys).alias("min_ip"),
        F.array_max(keys).alias("max_ip"),
        F.try_element_at("ip_counts", F.lit(probe_ip)).cast("bigint").alias("probe_n"),
    )


def address_fanout(counts: DataFrame) -> DataFrame:
    """Per client address: servers reached and requests sent."""
    return counts.groupBy("ip").agg(
        F.count("*").cast("bigint").alias("n_servers"),
        F.sum("n").cast("bigint").alias("n_requests"),
    )
