"""Every job with a DuckDB statement of its result returns the same rows as DuckDB.

Runs on the smallest tables and on the odd tables (NULLs, repeated rows and
repeated keys).
"""

import pytest

from helpers import assert_same
from simtide.plans import chat, feeds, price_preparation, series, series_sql
from simtide.plans import server_similarity as srv
from simtide.plans import server_similarity_sql as srv_sql

CASES = {
    "request_parse": (srv.request_parse, srv_sql.REQUEST_PARSE_SQL),
    "request_domain_filter": (srv.request_domain_filter, srv_sql.REQUEST_DOMAIN_FILTER_SQL),
    "request_validation_summary": (srv.request_validation_summary, srv_sql.REQUEST_VALIDATION_SUMMARY_SQL),
    "request_frequency_counts": (srv.request_frequency_counts, srv_sql.REQUEST_FREQUENCY_COUNTS_SQL),
    "server_frequency_maps": (srv.server_frequency_maps, srv_sql.SERVER_FREQUENCY_MAPS_SQL),
    "server_sorted_ips": (srv.server_sorted_ips, srv_sql.SERVER_SORTED_IPS_SQL),
    "server_map_stats": (srv.server_map_stats, srv_sql.SERVER_MAP_STATS_SQL),
    "ip_server_fanout": (srv.ip_server_fanout, srv_sql.IP_SERVER_FANOUT_SQL),
    "server_pair_scores": (srv.server_pair_scores, srv_sql.SERVER_PAIR_SCORES_SQL),
    "server_pairs_all": (srv.server_pairs_all, srv_sql.SERVER_PAIRS_ALL_SQL),
    "similar_server_pairs": (srv.similar_server_pairs, srv_sql.SIMILAR_SERVER_PAIRS_SQL),
    "server_pair_cosine": (srv.server_pair_cosine, srv_sql.SERVER_PAIR_COSINE_SQL),
    "server_pair_scores_as_written": (srv.server_pair_scores_as_written, srv_sql.SERVER_PAIR_SCORES_AS_WRITTEN_SQL),
    "server_overlap_report": (srv.server_overlap_report, srv_sql.SERVER_OVERLAP_REPORT_SQL),
    "server_overlap_report_as_written": (srv.server_overlap_report_as_written, srv_sql.SERVER_OVERLAP_REPORT_AS_WRITTEN_SQL),
    "similar_server_groups": (srv.similar_server_groups, srv_sql.SIMILAR_SERVER_GROUPS_SQL),
    "daily_server_overlap": (srv.daily_server_overlap, srv_sql.DAILY_SERVER_OVERLAP_SQL),
    "server_request_rate": (srv.server_request_rate, srv_sql.SERVER_REQUEST_RATE_SQL),
    "request_log_ingest": (srv.request_log_ingest, srv_sql.REQUEST_LOG_INGEST_SQL),
    "request_log_quarantine": (srv.request_log_quarantine, srv_sql.REQUEST_LOG_QUARANTINE_SQL),
    "streaming_server_overlap": (srv.streaming_server_overlap, srv_sql.STREAMING_SERVER_OVERLAP_SQL),
    "keyed_request_sample": (srv.keyed_request_sample, srv_sql.KEYED_REQUEST_SAMPLE_SQL),
    "series_vectors": (series.series_vectors, series_sql.SERIES_VECTORS_SQL),
    "series_norms": (series.series_norms, series_sql.SERIES_NORMS_SQL),
    "consecutive_series_dot": (series.consecutive_series_dot, series_sql.CONSECUTIVE_SERIES_DOT_SQL),
    "series_elementwise_aggregates": (series.series_elementwise_aggregates, series_sql.SERIES_ELEMENTWISE_AGGREGATES_SQL),
    "adjacent_triple_scores": (series.adjacent_triple_scores, series_sql.ADJACENT_TRIPLE_SCORES_SQL),
    "adjacent_triple_modes": (series.adjacent_triple_modes, series_sql.ADJACENT_TRIPLE_MODES_SQL),
    "triples_at_most": (series.triples_at_most, series_sql.TRIPLES_AT_MOST_SQL),
    "triples_at_least": (series.triples_at_least, series_sql.TRIPLES_AT_LEAST_SQL),
    "full_triple_search": (series.full_triple_search, series_sql.FULL_TRIPLE_SEARCH_SQL),
    "keyed_uniform_series": (series.keyed_uniform_series, series_sql.KEYED_UNIFORM_SERIES_SQL),
    "cosine_triple_search": (series.cosine_triple_search, series_sql.COSINE_TRIPLE_SEARCH_SQL),
    "series_pair_cosine_at_least": (series.series_pair_cosine_at_least, series_sql.SERIES_PAIR_COSINE_AT_LEAST_SQL),
    "series_nearest_neighbors": (series.series_nearest_neighbors, series_sql.SERIES_NEAREST_NEIGHBORS_SQL),
    "close_series_quality": (series.close_series_quality, series_sql.CLOSE_SERIES_QUALITY_SQL),
    "close_revision_merge": (series.close_revision_merge, series_sql.CLOSE_REVISION_MERGE_SQL),
    "feed_daily_prices": (price_preparation.feed_daily_prices, price_preparation.FEED_DAILY_PRICES_SQL),
    "close_series_gaps": (price_preparation.close_series_gaps, price_preparation.CLOSE_SERIES_GAPS_SQL),
    "filled_price_export": (price_preparation.filled_price_export, price_preparation.FILLED_PRICE_EXPORT_SQL),
    "stream_request_rate": (srv.stream_request_rate, srv_sql.SERVER_REQUEST_RATE_SQL),
    "feed_keyword_lines": (feeds.feed_keyword_lines, feeds.KEYWORD_LINES_SQL),
    "feed_keyword_line_count": (feeds.feed_keyword_line_count, feeds.KEYWORD_LINE_COUNT_SQL),
    "feed_file_profile": (feeds.feed_file_profile, feeds.FEED_FILE_PROFILE_SQL),
    "feed_quarantine": (feeds.feed_quarantine, feeds.FEED_QUARANTINE_SQL),
    "feed_csv_load": (feeds.feed_csv_load, feeds.FEED_CSV_LOAD_SQL),
    "feed_head_export": (feeds.feed_head_export, feeds.FEED_HEAD_EXPORT_SQL),
    "chat_tokens": (chat.chat_tokens, chat.CHAT_TOKENS_SQL),
    "chat_word_count": (chat.chat_word_count, chat.CHAT_WORD_COUNT_SQL),
    "stream_batch_top_words": (chat.stream_batch_top_words, chat.STREAM_BATCH_TOP_WORDS_SQL),
    "late_message_report": (chat.late_message_report, chat.LATE_MESSAGE_REPORT_SQL),
    "stream_batch_word_count": (chat.stream_batch_word_count, chat.STREAM_BATCH_WORD_COUNT_SQL),
    "window_word_count": (chat.window_word_count, chat.WINDOW_WORD_COUNT_SQL),
    "window_word_count_late_cutoff": (chat.window_word_count_late_cutoff, chat.WINDOW_WORD_COUNT_LATE_CUTOFF_SQL),
    "stream_keyword_count": (chat.stream_keyword_count, chat.STREAM_KEYWORD_COUNT_SQL),
    "running_word_totals": (chat.running_word_totals, chat.RUNNING_WORD_TOTALS_SQL),
    "ticker_mentions": (chat.ticker_mentions, chat.TICKER_MENTIONS_SQL),
    "log_folder_report": (srv.log_folder_report, srv_sql.LOG_FOLDER_REPORT_SQL),
    "chat_stream_ingest": (chat.chat_stream_ingest, chat.CHAT_STREAM_INGEST_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, small_root, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, small_root), small_root, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql_on_odd_rows(spark, odd_root, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd_root), odd_root, sql)
