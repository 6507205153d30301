"""DuckDB reference queries for the serving streams' output after all input is processed."""

from txnrisk.plans.common_sql import REQUEST_VERDICTS, REQUESTS
from txnrisk.plans.files_sql import UPLOAD_SUMMARY

SCORED_REQUESTS = f"SELECT * FROM {REQUEST_VERDICTS}"

HOURLY_FLAG_RATE = f"""
SELECT to_timestamp(floor(epoch(coalesce(sent_at, received_at)) / 3600) * 3600) AS hour_start,
       count(*) FILTER (verdict <> 'Rejected') AS scored_rows,
       count(*) FILTER (verdict = 'Fraud') AS flagged,
       count(*) FILTER (verdict = 'Rejected') AS rejected,
       100 * flagged / nullif(scored_rows, 0) AS flagged_pct
FROM {REQUEST_VERDICTS} JOIN {REQUESTS} USING (request_id)
GROUP BY hour_start
"""

STARTED_UPLOAD_SUMMARY = f"SELECT * FROM ({UPLOAD_SUMMARY}) WHERE status <> 'empty'"
