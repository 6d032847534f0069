"""DuckDB statements that state what the server-similarity jobs return.

They read the raw tables registered as views under their own names and spell
the parsing rules out in SQL, independently of the Spark code; the tests run
both and compare.
"""

# Distinct lines with sid and ip parsed as plain 32-bit integers (NULL when unfit).
PARSED_LINES_CTE = """
WITH lines AS (
    SELECT line_id, any_value(log_file) AS log_file, any_value(logged_at) AS logged_at,
           any_value(ingested_at) AS ingested_at, any_value(line) AS line
    FROM request_lines GROUP BY line_id
), fields AS (
    SELECT *, string_split(line, ',') AS f FROM lines
), parsed AS (
    SELECT line_id, log_file, logged_at, ingested_at, line,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS sid,
        CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS ip
    FROM fields
), valid AS (
    SELECT * FROM parsed WHERE line <> '' AND sid BETWEEN 0 AND 99 AND ip IS NOT NULL
), counts AS (
    SELECT sid, ip, count(*) AS n FROM valid GROUP BY sid, ip
), scores AS (
    SELECT a.sid AS sid_a, b.sid AS sid_b, sum(a.n * b.n) AS score, count(*) AS n_shared
    FROM counts a JOIN counts b ON a.ip = b.ip AND a.sid < b.sid GROUP BY 1, 2
)
"""

REQUEST_PARSE_SQL = PARSED_LINES_CTE + "SELECT line_id, sid, ip FROM parsed WHERE line <> ''"

REQUEST_DOMAIN_FILTER_SQL = PARSED_LINES_CTE + "SELECT line_id, sid, ip FROM valid"

REQUEST_VALIDATION_SUMMARY_SQL = PARSED_LINES_CTE + """
, outcomes AS (
    SELECT CASE WHEN line = '' THEN 'blank' WHEN sid IS NULL THEN 'bad_sid'
                WHEN sid NOT BETWEEN 0 AND 99 THEN 'sid_out_of_domain'
                WHEN ip IS NULL THEN 'bad_ip' ELSE 'valid' END AS outcome
    FROM parsed
), names(outcome) AS (VALUES ('blank'), ('bad_sid'), ('sid_out_of_domain'), ('bad_ip'), ('valid'))
SELECT names.outcome, count(outcomes.outcome) AS n_lines
FROM names LEFT JOIN outcomes USING (outcome) GROUP BY names.outcome
"""

REQUEST_FREQUENCY_COUNTS_SQL = PARSED_LINES_CTE + "SELECT sid, ip, n FROM counts"

SERVER_MAP_STATS_SQL = PARSED_LINES_CTE + """
SELECT sid, count(*) AS n_keys, sum(n) AS n_requests, min(ip) AS min_ip, max(ip) AS max_ip,
       max(CASE WHEN ip = -1 THEN n END) AS probe_n
FROM counts GROUP BY sid
"""

IP_SERVER_FANOUT_SQL = PARSED_LINES_CTE + """
SELECT ip, count(DISTINCT sid) AS n_servers, sum(n) AS n_requests FROM counts GROUP BY ip
"""

SERVER_PAIR_SCORES_SQL = PARSED_LINES_CTE + "SELECT sid_a, sid_b, score, n_shared FROM scores"

SERVER_PAIRS_ALL_SQL = PARSED_LINES_CTE + """
, grid AS (
    SELECT a.range::INTEGER AS sid_a, b.range::INTEGER AS sid_b
    FROM range(100) a, range(100) b WHERE a.range < b.range
)
SELECT g.sid_a, g.sid_b, coalesce(s.score, 0) AS score,
       CASE WHEN coalesce(s.score, 0) > 3000 THEN 1 ELSE 0 END AS is_similar
FROM grid g LEFT JOIN scores s USING (sid_a, sid_b)
"""

SIMILAR_SERVER_PAIRS_SQL = PARSED_LINES_CTE + """
SELECT sid_a, sid_b, score FROM scores WHERE score > 3000
"""

SERVER_PAIR_COSINE_SQL = PARSED_LINES_CTE + """
, norms AS (SELECT sid, sqrt(sum(n * n)) AS norm FROM counts GROUP BY sid)
SELECT s.sid_a, s.sid_b, s.score / (na.norm * nb.norm) AS cosine
FROM scores s JOIN norms na ON na.sid = s.sid_a JOIN norms nb ON nb.sid = s.sid_b
"""

# The early-stopping merge: a shared address counts when its rank in the sorted
# union of both servers' address sets is at most the larger set's size.
SERVER_PAIR_SCORES_AS_WRITTEN_SQL = PARSED_LINES_CTE + """
, sizes AS (SELECT sid, count(*) AS sz FROM counts GROUP BY sid),
pairs AS (SELECT sid_a, sid_b FROM scores),
unioned AS (
    SELECT p.sid_a, p.sid_b, c.ip FROM pairs p JOIN counts c ON c.sid = p.sid_a
    UNION
    SELECT p.sid_a, p.sid_b, c.ip FROM pairs p JOIN counts c ON c.sid = p.sid_b
), union_ranked AS (
    SELECT sid_a, sid_b, ip, row_number() OVER (PARTITION BY sid_a, sid_b ORDER BY ip) AS urank
    FROM unioned
)
SELECT a.sid AS sid_a, b.sid AS sid_b, sum(a.n * b.n) AS exact,
       sum(CASE WHEN u.urank <= greatest(sa.sz, sb.sz) THEN a.n * b.n ELSE 0 END) AS bounded
FROM counts a JOIN counts b ON a.ip = b.ip AND a.sid < b.sid
JOIN union_ranked u ON u.sid_a = a.sid AND u.sid_b = b.sid AND u.ip = a.ip
JOIN sizes sa ON sa.sid = a.sid JOIN sizes sb ON sb.sid = b.sid
GROUP BY 1, 2
"""

SERVER_OVERLAP_REPORT_SQL = PARSED_LINES_CTE + """
SELECT n_rows, n_similar, printf('%d, %d', n_rows, n_similar) AS report
FROM (SELECT count(*) AS n_rows FROM parsed WHERE line <> ''),
     (SELECT count(*) FILTER (WHERE score > 3000) AS n_similar FROM scores)
"""

SERVER_OVERLAP_REPORT_AS_WRITTEN_SQL = (
    "WITH bounded AS ("
    + SERVER_PAIR_SCORES_AS_WRITTEN_SQL
    + """)
SELECT n_rows, n_similar, printf('%d, %d', n_rows, n_similar) AS report
FROM (SELECT count(*) AS n_rows FROM (
        SELECT DISTINCT line_id FROM request_lines WHERE line <> '')),
     (SELECT count(*) FILTER (WHERE bounded > 3000) AS n_similar FROM bounded)
"""
)

DAILY_SERVER_OVERLAP_SQL = PARSED_LINES_CTE + """
, day_counts AS (
    SELECT CAST(timezone('UTC', logged_at) AS DATE) AS day, sid, ip, count(*) AS n
    FROM valid WHERE logged_at IS NOT NULL GROUP BY 1, 2, 3
)
SELECT a.day, a.sid AS sid_a, b.sid AS sid_b, sum(a.n * b.n) AS score
FROM day_counts a JOIN day_counts b ON a.day = b.day AND a.ip = b.ip AND a.sid < b.sid
GROUP BY 1, 2, 3
"""

SERVER_REQUEST_RATE_SQL = PARSED_LINES_CTE + """
SELECT date_trunc('minute', timezone('UTC', logged_at)) AS minute_start, sid,
       count(*) AS n, count(DISTINCT ip) AS n_clients
FROM valid WHERE logged_at IS NOT NULL GROUP BY 1, 2
"""

REQUEST_LOG_INGEST_SQL = PARSED_LINES_CTE + """
SELECT line_id, log_file, logged_at, ingested_at, sid, ip FROM valid
"""

REQUEST_LOG_QUARANTINE_SQL = PARSED_LINES_CTE + """
SELECT line_id, log_file, line,
       CASE WHEN line = '' THEN 'blank' WHEN sid IS NULL THEN 'bad_sid'
            WHEN sid NOT BETWEEN 0 AND 99 THEN 'sid_out_of_domain' ELSE 'bad_ip' END AS reason
FROM parsed WHERE NOT coalesce(line <> '' AND sid BETWEEN 0 AND 99 AND ip IS NOT NULL, false)
"""

STREAMING_SERVER_OVERLAP_SQL = PARSED_LINES_CTE + """
SELECT sid_a, sid_b, score, CASE WHEN score > 3000 THEN 1 ELSE 0 END AS is_similar FROM scores
"""

SERVER_FREQUENCY_MAPS_SQL = PARSED_LINES_CTE + """
SELECT sid, map_from_entries(list((ip, n) ORDER BY ip)) AS ip_counts FROM counts GROUP BY sid
"""

SERVER_SORTED_IPS_SQL = PARSED_LINES_CTE + """
SELECT sid, list(ip ORDER BY ip) AS ips FROM valid GROUP BY sid
"""

# Components by recursive reachability over edges in both directions.
SIMILAR_SERVER_GROUPS_SQL = PARSED_LINES_CTE.replace("WITH lines", "WITH RECURSIVE lines", 1) + """
, nodes AS (SELECT DISTINCT sid FROM counts),
edges AS (
    SELECT sid_a AS s, sid_b AS t FROM scores WHERE score > 3000
    UNION ALL SELECT sid_b, sid_a FROM scores WHERE score > 3000
), reach(node, other) AS (
    SELECT sid, sid FROM nodes
    UNION SELECT r.node, e.t FROM reach r JOIN edges e ON e.s = r.other
), comp AS (SELECT node AS sid, min(other) AS group_id FROM reach GROUP BY node)
SELECT sid, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""

KEYED_REQUEST_SAMPLE_SQL = """
SELECT line_id, any_value(log_file) AS log_file, any_value(line) AS line,
       ('0x' || substr(md5('42:sample:' || line_id), 1, 8))::UBIGINT / 4294967296.0 AS u
FROM request_lines GROUP BY line_id HAVING u < 0.01
"""

LOG_FOLDER_REPORT_SQL = """
WITH lines AS (
    SELECT line_id, any_value(log_file) AS log_file, any_value(line) AS line FROM request_lines GROUP BY line_id
), texts AS (
    SELECT regexp_extract(log_file, '^(.*)/[^/]*$', 1, 's') AS folder, unnest(regexp_split_to_array(line, '\\r\\n|\\r|\\n')) AS text
    FROM lines
), fields AS (
    SELECT folder, string_split(text, ',') AS f FROM texts WHERE text <> ''
), parsed AS (
    SELECT folder,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS sid,
        CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS ip
    FROM fields
), counts AS (
    SELECT folder, sid, ip, count(*) AS n FROM parsed WHERE sid BETWEEN 0 AND 99 AND ip IS NOT NULL GROUP BY ALL
), scores AS (
    SELECT folder, sum(a.n * b.n) AS score
    FROM counts a JOIN counts b USING (folder, ip) WHERE a.sid < b.sid GROUP BY folder, a.sid, b.sid
), totals AS (
    SELECT folder, count(*) AS n_rows, (SELECT count(*) FROM scores s WHERE s.folder = p.folder AND score > 3000) AS n_similar
    FROM parsed p GROUP BY folder
)
SELECT *, n_rows || ', ' || n_similar AS report FROM totals
"""
