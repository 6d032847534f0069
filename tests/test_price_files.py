"""Wide price files: what is written, read back and searched."""

import datetime as dt
import glob

from helpers import rows_of, table
from simtide.plans import price_preparation, series
from simtide.session import work_dir
from simtide.sources import closes as C

CLOSES = "symbol_id bigint, trade_date date, close double, volume bigint, revision int, loaded_at timestamp"


def test_search_of_the_written_file_equals_the_search_of_the_table(spark, small_root):
    found = price_preparation.wide_file_triple_search(spark, small_root)
    direct = series.triples_at_least(spark, small_root).select("ordinal", "score")
    assert rows_of(found.select("ordinal", "score")) == rows_of(direct)
    assert found.count() > 0


def test_repeated_tickers_and_unusable_prices(spark, scratch):
    """Symbols 1 and 2 share a ticker but for its case; symbol 5 has an infinite price."""
    day, now = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)
    prices = {1: (1.0, 2.0), 2: (1.0, 2.0), 3: (1.0, 2.5), 4: (0.1, 1e-9), 5: (float("inf"), 1.0)}
    rows = [(s, day + dt.timedelta(t), p, 1, 1, now) for s, v in prices.items() for t, p in enumerate(v)]
    table(spark, scratch, "daily_closes", rows, CLOSES)
    table(spark, scratch, "symbols", [(1, "AB"), (2, "ab"), (3, "C"), (4, "D.E")], "symbol_id bigint, ticker string")
    exported = series.close_wide_export(spark, scratch)
    assert exported.columns == ["trade_date", "symbol_1", "symbol_2", "C", "D.E", "symbol_5"]
    assert [tuple(r)[1:5] for r in exported.collect()] == [(1.0, 1.0, 1.0, 0.1), (2.0, 2.0, 2.5, 1e-9)]
    found = price_preparation.wide_file_triple_search(spark, scratch).orderBy("ordinal").collect()
    assert [(r.sym_i, r.sym_j, r.sym_k) for r in found] == [(1, 2, 3), (1, 2, 4), (2, 3, 4)]
    assert glob.glob(f"{work_dir(spark)}/simtide/wide_file_triple_search/*/closes/part-*")


def test_wide_lines_have_a_cell_for_every_symbol(spark):
    day, now = dt.date(2025, 1, 2), dt.datetime(2025, 1, 3)
    rows = [(s, day, float(s), 1, 1, now) for s in range(2, 2999)] + [(1, day, None, 1, 1, now), (2999, day, float("nan"), 1, 1, now), (3000, day + dt.timedelta(1), 0.5, 1, 1, now)]
    header, lines = C.wide_lines(spark.createDataFrame(rows, CLOSES))
    assert header.first().value == ",".join(["trade_date", *(f"symbol_{s}" for s in range(1, 3001))])
    first, second = (r.value for r in lines.orderBy("trade_date").collect())
    assert first == ",".join(["2025-01-02", "", *(f"{s}.0" for s in range(2, 2999)), "", ""])
    assert second == "2025-01-03" + "," * 3000 + "0.5"
