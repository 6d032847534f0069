"""DuckDB statements that state what the price-series jobs return.

They work in long form (one row per symbol and date position) rather than on
arrays, so they share no formula with the Spark code: positions come from
``row_number``, scores from plain sums, and undefined results from counting
non-NULL terms.
"""

# Latest revision per (symbol, date), dense date and symbol positions, and the
# long grid of element values (NULL when absent, NULL or NaN).
SERIES_GRID_CTE = """
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, trade_date ORDER BY revision DESC) AS rn
    FROM daily_closes
), latest AS (
    SELECT symbol_id, trade_date, close FROM ranked WHERE rn = 1
), dates AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) - 1 AS t
    FROM (SELECT DISTINCT trade_date FROM daily_closes)
), syms AS (
    SELECT symbol_id, row_number() OVER (ORDER BY symbol_id) - 1 AS pos
    FROM (SELECT DISTINCT symbol_id FROM daily_closes)
), grid AS (
    SELECT s.symbol_id, s.pos, d.t, CASE WHEN isnan(l.close) THEN NULL ELSE l.close END AS v
    FROM syms s CROSS JOIN dates d
    LEFT JOIN latest l ON l.symbol_id = s.symbol_id AND l.trade_date = d.trade_date
), nser AS (SELECT count(*) AS n FROM syms), ndates AS (SELECT count(*) AS d FROM dates)
"""

SERIES_VECTORS_SQL = SERIES_GRID_CTE + """
SELECT g.symbol_id, g.pos, any_value(sy.ticker) AS ticker, list(g.v ORDER BY g.t) AS vec,
       count(*) - count(g.v) AS n_null
FROM grid g LEFT JOIN symbols sy ON sy.symbol_id = g.symbol_id
GROUP BY g.symbol_id, g.pos
"""

SERIES_NORMS_SQL = SERIES_GRID_CTE + """
SELECT symbol_id, pos, CASE WHEN count(v) = count(*) THEN sqrt(sum(v * v)) END AS norm
FROM grid GROUP BY symbol_id, pos
"""

CONSECUTIVE_SERIES_DOT_SQL = SERIES_GRID_CTE + """
SELECT a.pos AS p, CASE WHEN count(a.v * b.v) = count(*) THEN sum(a.v * b.v) END AS dot
FROM grid a JOIN grid b ON b.pos = a.pos + 1 AND b.t = a.t
GROUP BY a.pos
"""

SERIES_ELEMENTWISE_AGGREGATES_SQL = SERIES_GRID_CTE + """
SELECT a.pos AS p,
  list(CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL ELSE least(a.v, b.v) END ORDER BY a.t) AS v_min,
  list(CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL ELSE greatest(a.v, b.v) END ORDER BY a.t) AS v_max,
  list(CASE WHEN a.v IS NULL OR b.v IS NULL THEN NULL ELSE (a.v + b.v) / 2 END ORDER BY a.t) AS v_avg
FROM grid a JOIN grid b ON b.pos = a.pos + 1 AND b.t = a.t
GROUP BY a.pos
"""

# Adjacent triples (i, i+1, k), k >= i+2, with the element-wise aggregates of x_j and x_k.
ADJACENT_TERMS_CTE = SERIES_GRID_CTE + """
, trip AS (
    SELECT a.pos AS i, b.pos AS j, c.pos AS k
    FROM syms a JOIN syms b ON b.pos = a.pos + 1 JOIN syms c ON c.pos >= a.pos + 2
), terms AS (
    SELECT tr.i, tr.j, tr.k, x.v AS x,
      CASE WHEN yj.v IS NULL OR yk.v IS NULL THEN NULL ELSE least(yj.v, yk.v) END AS ymin,
      CASE WHEN yj.v IS NULL OR yk.v IS NULL THEN NULL ELSE greatest(yj.v, yk.v) END AS ymax,
      CASE WHEN yj.v IS NULL OR yk.v IS NULL THEN NULL ELSE (yj.v + yk.v) / 2 END AS yavg
    FROM trip tr
    JOIN grid x ON x.pos = tr.i
    JOIN grid yj ON yj.pos = tr.j AND yj.t = x.t
    JOIN grid yk ON yk.pos = tr.k AND yk.t = x.t
), sums AS (
    SELECT i, j, k, count(*) AS cnt,
      count(x * ymax) AS c_ok,
      sum(x * x) AS xx,
      sum(x * ymin) AS d_min, sum(ymin * ymin) AS q_min,
      sum(x * ymax) AS d_max, sum(ymax * ymax) AS q_max,
      sum(x * yavg) AS d_avg, sum(yavg * yavg) AS q_avg
    FROM terms GROUP BY i, j, k
), scored AS (
    SELECT row_number() OVER (ORDER BY i, k) - 1 AS ordinal, i, j, k,
      CASE WHEN c_ok = cnt AND xx > 0 AND q_min > 0 THEN d_min / (sqrt(xx) * sqrt(q_min)) END AS cos_min,
      CASE WHEN c_ok = cnt AND xx > 0 AND q_max > 0 THEN d_max / (sqrt(xx) * sqrt(q_max)) END AS cos_max,
      CASE WHEN c_ok = cnt AND xx > 0 AND q_avg > 0 THEN d_avg / (sqrt(xx) * sqrt(q_avg)) END AS cos_avg
    FROM sums
)
"""

ADJACENT_TRIPLE_SCORES_SQL = ADJACENT_TERMS_CTE + """
SELECT ordinal, i, j, k, cos_max AS score FROM scored
"""

ADJACENT_TRIPLE_MODES_SQL = ADJACENT_TERMS_CTE + """
SELECT ordinal, i, j, k, cos_min, cos_max, cos_avg FROM scored
"""

TRIPLES_AT_MOST_SQL = ADJACENT_TERMS_CTE + """
SELECT ordinal, i, j, k, cos_max AS score FROM scored WHERE cos_max <= 0.2
"""

TRIPLES_AT_LEAST_SQL = ADJACENT_TERMS_CTE + """
SELECT ordinal, i, j, k, cos_max AS score FROM scored WHERE cos_max >= 0.8
"""

FULL_TRIPLE_SEARCH_SQL = SERIES_GRID_CTE + """
, usable AS (
    SELECT pos FROM grid GROUP BY pos HAVING count(v) = count(*) AND sum(v * v) > 0
), trip AS (
    SELECT a.pos AS i, b.pos AS j, c.pos AS k
    FROM usable a, usable b, usable c WHERE b.pos < c.pos
), sums AS (
    SELECT tr.i, tr.j, tr.k, sum(x.v * greatest(yj.v, yk.v)) AS d,
           sum(x.v * x.v) AS xx, sum(greatest(yj.v, yk.v) ^ 2) AS q
    FROM trip tr
    JOIN grid x ON x.pos = tr.i
    JOIN grid yj ON yj.pos = tr.j AND yj.t = x.t
    JOIN grid yk ON yk.pos = tr.k AND yk.t = x.t
    GROUP BY tr.i, tr.j, tr.k
)
SELECT i, j, k, d / (sqrt(xx) * sqrt(q)) AS score FROM sums WHERE q > 0 AND d / (sqrt(xx) * sqrt(q)) >= 0.8
"""

KEYED_UNIFORM_SERIES_SQL = """
SELECT symbol_id, trade_date,
  ('0x' || substr(md5('42:Q_2:' || symbol_id || ':' || strftime(trade_date, '%Y-%m-%d')), 1, 8))::UBIGINT / 4294967296.0 AS q_2,
  ('0x' || substr(md5('42:Q_3:' || symbol_id || ':' || strftime(trade_date, '%Y-%m-%d')), 1, 8))::UBIGINT / 4294967296.0 AS q_3
FROM (SELECT DISTINCT symbol_id, trade_date FROM daily_closes)
"""

# Pairwise cosine of usable series.
USABLE_PAIRS_CTE = SERIES_GRID_CTE + """
, usable AS (
    SELECT symbol_id, pos, sqrt(sum(v * v)) AS nrm FROM grid
    GROUP BY symbol_id, pos HAVING count(v) = count(*) AND sum(v * v) > 0
), cos AS (
    SELECT a.symbol_id AS symbol_a, b.symbol_id AS symbol_b,
           sum(ga.v * gb.v) / (any_value(a.nrm) * any_value(b.nrm)) AS cosine
    FROM usable a JOIN usable b ON a.symbol_id < b.symbol_id
    JOIN grid ga ON ga.symbol_id = a.symbol_id
    JOIN grid gb ON gb.symbol_id = b.symbol_id AND gb.t = ga.t
    GROUP BY 1, 2
)
"""

SERIES_PAIR_COSINE_AT_LEAST_SQL = USABLE_PAIRS_CTE + """
SELECT symbol_a, symbol_b, cosine FROM cos WHERE cosine >= 0.95
"""

SERIES_NEAREST_NEIGHBORS_SQL = USABLE_PAIRS_CTE + """
, both_ways AS (
    SELECT symbol_a AS symbol_id, symbol_b AS neighbor_id, cosine FROM cos
    UNION ALL
    SELECT symbol_b, symbol_a, cosine FROM cos
), neighbor_ranks AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_id ORDER BY cosine DESC, neighbor_id) AS rank
    FROM both_ways
)
SELECT symbol_id, rank::INTEGER AS rank, neighbor_id, cosine FROM neighbor_ranks WHERE rank <= 5
"""

# The whole search: symbols plus two built series Q_2 (position n) and Q_3 (n + 1).
COSINE_TRIPLE_SEARCH_SQL = SERIES_GRID_CTE + """
, built AS (
    SELECT NULL::BIGINT AS symbol_id, (SELECT n FROM nser) AS pos, t,
       ('0x' || substr(md5('42:Q_2:' || t), 1, 8))::UBIGINT / 4294967296.0 AS v FROM dates
    UNION ALL
    SELECT NULL::BIGINT, (SELECT n FROM nser) + 1, t,
       ('0x' || substr(md5('42:Q_3:' || t), 1, 8))::UBIGINT / 4294967296.0 FROM dates
), g AS (SELECT symbol_id, pos, t, v FROM grid UNION ALL SELECT * FROM built),
allpos AS (SELECT DISTINCT pos, symbol_id FROM g),
trip AS (
    SELECT a.pos AS i, b.pos AS j, c.pos AS k, a.symbol_id AS sym_i, b.symbol_id AS sym_j, c.symbol_id AS sym_k
    FROM allpos a JOIN allpos b ON b.pos = a.pos + 1 JOIN allpos c ON c.pos >= a.pos + 2
), sums AS (
    SELECT tr.i, tr.j, tr.k, any_value(sym_i) AS sym_i, any_value(sym_j) AS sym_j, any_value(sym_k) AS sym_k,
       count(*) AS cnt,
       count(x.v * CASE WHEN yj.v IS NULL OR yk.v IS NULL THEN NULL ELSE greatest(yj.v, yk.v) END) AS c_ok,
       sum(x.v * greatest(yj.v, yk.v)) AS d, sum(x.v * x.v) AS xx, sum(greatest(yj.v, yk.v) ^ 2) AS q
    FROM trip tr
    JOIN g x ON x.pos = tr.i
    JOIN g yj ON yj.pos = tr.j AND yj.t = x.t
    JOIN g yk ON yk.pos = tr.k AND yk.t = x.t
    GROUP BY tr.i, tr.j, tr.k
), scored AS (
    SELECT row_number() OVER (ORDER BY i, k) - 1 AS ordinal, *,
       CASE WHEN c_ok = cnt AND xx > 0 AND q > 0 THEN d / (sqrt(xx) * sqrt(q)) END AS score
    FROM sums
)
SELECT ordinal, i, j, k, sym_i, sym_j, sym_k, score FROM scored WHERE score >= 0.8
"""

CLOSE_SERIES_QUALITY_SQL = """
WITH d AS (SELECT count(DISTINCT trade_date) AS d FROM daily_closes),
per_key AS (
    SELECT symbol_id, trade_date, revision, count(*) AS copies, any_value(close) AS close
    FROM daily_closes GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, trade_date ORDER BY revision DESC) AS rn,
           max(revision) OVER (PARTITION BY symbol_id, trade_date) AS top_rev,
           sum(copies - 1) OVER (PARTITION BY symbol_id, trade_date) AS reps
    FROM per_key
), per_date AS (SELECT * FROM ranked WHERE rn = 1)
SELECT symbol_id, count(*) AS n_dates, any_value(d.d) - count(*) AS n_missing,
       count(*) FILTER (WHERE close IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(close)) AS n_nan,
       count(*) FILTER (WHERE top_rev > 1) AS n_revised,
       sum(reps) AS n_repeated,
       (count(*) = any_value(d.d) AND count(*) FILTER (WHERE close IS NULL) = 0
        AND count(*) FILTER (WHERE isnan(close)) = 0
        AND coalesce(bool_or(close IS NOT NULL AND NOT isnan(close) AND close <> 0), false)) AS usable
FROM per_date, d GROUP BY symbol_id
"""

CLOSE_REVISION_MERGE_SQL = """
SELECT symbol_id, trade_date, close, volume, revision, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol_id, trade_date ORDER BY revision DESC) AS rn
    FROM daily_closes
) WHERE rn = 1
"""
