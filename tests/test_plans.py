"""Physical plans: no cartesian products, no row-at-a-time Python, pruned scans."""

import pytest

from simtide.plans import chat, feeds, series
from simtide.plans import server_similarity as srv


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        srv.server_overlap_report,
        srv.server_pair_scores,
        srv.server_pairs_all,
        srv.daily_server_overlap,
        srv.approx_server_pair_scores,
        series.adjacent_triple_scores,
        series.full_triple_search,
        series.series_nearest_neighbors,
        series.series_pair_cosine_at_least,
    ],
)
def test_no_cartesian_or_nested_loop_join(spark, small_root, fn):
    text = plan_text(fn(spark, small_root))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


def test_request_scan_reads_only_needed_columns(spark, small_root):
    text = plan_text(srv.server_pair_scores(spark, small_root))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in text


def test_keyword_filter_reaches_the_scan(spark, small_root):
    text = plan_text(feeds.feed_keyword_line_count(spark, small_root))
    assert "StringContains(line,NASDAQ)" in text


def test_word_count_aggregates_partially_before_the_shuffle(spark, small_root):
    text = plan_text(chat.chat_word_count(spark, small_root))
    assert "partial_count" in text


@pytest.mark.parametrize("fn", [series.adjacent_triple_scores, series.full_triple_search])
def test_triples_leave_their_tasks_in_batches(spark, small_root, fn):
    text = plan_text(fn(spark, small_root))
    assert "MapInArrow" in text and "CoGroup" not in text


def test_series_pairs_are_scored_as_matrices(spark, small_root):
    text = plan_text(series.series_pair_cosine_at_least(spark, small_root))
    assert "MapInArrow" in text and "zip_with" not in text
