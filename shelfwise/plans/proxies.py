"""Proxy jobs over a folder of tables (``endpoint_page``, ``proxy_add``, ``fetch_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import proxies as px
from shelfwise.session import new_run_dir
from shelfwise.sources.tables import read_table, write_snapshot


def extract_endpoints(spark: SparkSession, root: str) -> DataFrame:
    return px.extract_endpoints(read_table(spark, root, "endpoint_page"))


def harvest_proxy_endpoints(spark: SparkSession, root: str) -> DataFrame:
    proxy = px.harvest_endpoints(read_table(spark, root, "endpoint_page"),
                                 read_table(spark, root, "proxy_add"))
    return write_snapshot(proxy, f"{new_run_dir(spark, 'harvest_proxy_endpoints')}/proxy_add")


def fetch_log_stats(spark: SparkSession, root: str) -> DataFrame:
    return px.fetch_log_stats(read_table(spark, root, "fetch_log"))


def refresh_proxy_counters(spark: SparkSession, root: str) -> DataFrame:
    proxy = px.refresh_counters(read_table(spark, root, "proxy_add"),
                                px.fetch_log_stats(read_table(spark, root, "fetch_log")))
    return write_snapshot(proxy, f"{new_run_dir(spark, 'refresh_proxy_counters')}/proxy_add")


def lowest_error_hosts(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    """The next proxies to use; the chosen hosts are marked in use in a new snapshot."""
    proxy = read_table(spark, root, "proxy_add")
    chosen = write_snapshot(px.lowest_error_hosts(proxy, n),
                            f"{new_run_dir(spark, 'lowest_error_hosts')}/chosen")
    write_snapshot(px.mark_in_use(proxy, chosen),
                   f"{new_run_dir(spark, 'lowest_error_hosts')}/proxy_add")
    return chosen


def reset_proxy_flags(spark: SparkSession, root: str) -> DataFrame:
    proxy = write_snapshot(px.reset_proxy_flags(read_table(spark, root, "proxy_add")),
                           f"{new_run_dir(spark, 'reset_proxy_flags')}/proxy_add")
    return proxy.select("host", "flag")


# Reference SQL (DuckDB) stating what the jobs above return.
TRIM_SQL = "regexp_replace({x}, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g')"
EXTRACT_ENDPOINTS_SQL = f"""
WITH pieces AS (
  SELECT page_id, list_filter(regexp_split_to_array(body, '<br>|\\r\\n|\\n'),
                              lambda p: contains(p, ':')) AS arr
  FROM endpoint_page),
parsed AS (
  SELECT page_id, list_filter(list_transform(arr, lambda p: {{
           'host': {TRIM_SQL.format(x="split_part(p, ':', 1)")},
           'port': {TRIM_SQL.format(x="split_part(p, ':', 2)")}}}),
         lambda e: e.host <> '' AND regexp_full_match(e.port, '[+-]?[0-9]+')
                   AND TRY_CAST(e.port AS INTEGER) IS NOT NULL) AS kept
  FROM pieces),
numbered AS (SELECT page_id, kept, unnest(generate_series(1, len(kept))) AS pos FROM parsed)
SELECT page_id, CAST(pos AS INTEGER) AS pos, kept[pos].host AS host,
       CAST(kept[pos].port AS INTEGER) AS port
FROM numbered
"""
FETCH_LOG_STATS_SQL = """
WITH a AS (SELECT DISTINCT * FROM fetch_log)
SELECT host, count(*) AS total, count(*) FILTER (WHERE outcome <> 'ok') AS err_total,
       CASE arg_max(outcome, (ts, attempt_id)) WHEN 'ok' THEN 2 WHEN 'malformed' THEN 3
            WHEN 'fetch_error' THEN 4 WHEN 'no_title' THEN 0 END AS flag,
       arg_max_null(detail, (ts, attempt_id)) FILTER (WHERE outcome <> 'ok') AS error_info,
       max(ts) FILTER (WHERE outcome = 'ok') AS time
FROM a GROUP BY host
"""
REFRESH_PROXY_COUNTERS_SQL = f"""
WITH s AS ({FETCH_LOG_STATS_SQL})
SELECT p.host, p.port,
       CASE WHEN s.host IS NULL THEN p.flag ELSE s.flag END AS flag,
       CASE WHEN s.time IS NOT NULL THEN s.time ELSE p.time END AS time,
       CAST(CASE WHEN s.host IS NULL THEN p.total ELSE coalesce(p.total, 0) + s.total END
            AS INTEGER) AS total,
       CASE WHEN s.err_total > 0 THEN s.error_info ELSE p.error_info END AS error_info,
       CAST(CASE WHEN s.host IS NULL THEN p.err_total
                 ELSE coalesce(p.err_total, 0) + s.err_total END AS INTEGER) AS err_total
FROM proxy_add p LEFT JOIN s ON p.host = s.host
"""
LOWEST_ERROR_HOSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY err_total ASC NULLS LAST, host) AS INTEGER) AS rank,
       host, port, err_total
FROM proxy_add WHERE flag = 0
ORDER BY err_total ASC NULLS LAST, host LIMIT 1
"""
RESET_PROXY_FLAGS_SQL = """
SELECT host, CASE WHEN flag <> 1 THEN 0 ELSE flag END AS flag FROM proxy_add
"""
HARVEST_PROXY_ENDPOINTS_SQL = f"""
WITH e AS ({EXTRACT_ENDPOINTS_SQL}),
first AS (SELECT e.host, arg_min(e.port, (p.fetched_at, e.page_id, e.pos)) AS port
          FROM e JOIN endpoint_page p USING (page_id) GROUP BY e.host)
SELECT host, port, flag, time, total, error_info, err_total FROM proxy_add
UNION ALL
SELECT host, port, 0, CAST(NULL AS TIMESTAMPTZ), 0, CAST(NULL AS VARCHAR), 0
FROM first WHERE host NOT IN (SELECT host FROM proxy_add)
"""
