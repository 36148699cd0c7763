"""Queries over the log of HTTP requests of the ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import requests as ops
from salesmart.sources.tables import read_table


def fetch_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Latency, failures and open requests per ingestion run and endpoint."""
    return ops.fetch_latency_report(read_table(spark, root, "requisicao_http"))


# Reference SQL (DuckDB).

FETCH_LATENCY_REPORT_SQL = """
WITH r AS (
  SELECT run_date, split_part(url, '?', 1) AS endpoint, started_at, ended_at, status,
         CASE WHEN ended_at >= started_at THEN epoch_us(ended_at) - epoch_us(started_at) END AS us
  FROM (SELECT DISTINCT ON (request_id) * FROM requisicao_http)),
ranked AS (
  SELECT run_date, endpoint, us, COUNT(*) OVER g AS timed,
         COUNT(*) OVER (g ORDER BY us) AS not_above
  FROM r WHERE us IS NOT NULL WINDOW g AS (PARTITION BY run_date, endpoint)),
p AS (
  SELECT run_date, endpoint, MIN(us) FILTER (not_above * 100 >= timed * 50) / 1000 AS p50_ms,
         MIN(us) FILTER (not_above * 100 >= timed * 95) / 1000 AS p95_ms,
         MIN(us) FILTER (not_above * 100 >= timed * 99) / 1000 AS p99_ms
  FROM ranked GROUP BY ALL),
opened AS (
  SELECT run_date, endpoint, SUM(change) OVER (PARTITION BY run_date, endpoint ORDER BY moment, change) AS n
  FROM (SELECT run_date, endpoint, started_at AS moment, 1 AS change FROM r WHERE us > 0
        UNION ALL SELECT run_date, endpoint, ended_at, -1 FROM r WHERE us > 0))
SELECT run_date, endpoint, COUNT(*) AS requests, COUNT(*) FILTER (ended_at IS NULL) AS unanswered,
       COUNT(*) FILTER (status >= 400) AS errors, ANY_VALUE(p50_ms) AS p50_ms, ANY_VALUE(p95_ms) AS p95_ms,
       ANY_VALUE(p99_ms) AS p99_ms, MAX(us) / 1000 AS max_ms,
       COALESCE((SELECT MAX(n) FROM opened o WHERE o.run_date = r.run_date AND o.endpoint = r.endpoint), 0) AS peak_open
FROM r LEFT JOIN p USING (run_date, endpoint) GROUP BY run_date, endpoint
"""
