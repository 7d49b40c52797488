"""Platform health metrics, computed from the topic, the history table and the logs."""

from pyspark.sql import DataFrame, SparkSession

from callmeter.operators import health
from callmeter.sources.tables import read_events, read_table

_LOAD_LAG = "epoch_us(committed_at) // 1000 - event_time"

_COMMIT_LAGS = """
heads AS (
    SELECT msg_partition, msg_timestamp,
           max(max(msg_offset)) OVER (PARTITION BY msg_partition ORDER BY msg_timestamp) AS head
    FROM topic_messages GROUP BY msg_partition, msg_timestamp),
lags AS (
    SELECT commits.*, greatest(coalesce(head - consumed_offset, 0), 0) AS lag
    FROM (SELECT DISTINCT * FROM offset_commits) AS commits ASOF LEFT JOIN heads
        ON commits.msg_partition = heads.msg_partition AND committed_at >= msg_timestamp)"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current lag per consumer group and partition."""
    messages = read_table(spark, data_dir, "topic_messages")
    return health.consumer_lag(messages, read_table(spark, data_dir, "offset_commits"))


CONSUMER_LAG_SQL = """
WITH spans AS (
    SELECT msg_partition, min(msg_offset) AS oldest_offset, max(msg_offset) AS newest_offset
    FROM topic_messages GROUP BY msg_partition),
latest AS (
    SELECT consumer_group, msg_partition,
           first(consumed_offset ORDER BY committed_at DESC, consumed_offset DESC)
               AS consumed_offset
    FROM offset_commits GROUP BY consumer_group, msg_partition)
SELECT consumer_group, msg_partition, newest_offset, consumed_offset,
       greatest(newest_offset - coalesce(consumed_offset, oldest_offset - 1), 0) AS lag_offsets
FROM (SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM latest)) AS consumer_group
      FROM spans)
LEFT JOIN latest USING (consumer_group, msg_partition)"""


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly average and maximum lag per consumer group and partition."""
    messages = read_table(spark, data_dir, "topic_messages")
    return health.consumer_lag_history(
        messages, read_table(spark, data_dir, "offset_commits")
    )


CONSUMER_LAG_HISTORY_SQL = f"""WITH {_COMMIT_LAGS}
SELECT consumer_group, msg_partition, date_trunc('hour', committed_at) AS commit_hour,
       count(*) AS commits, avg(lag) AS avg_lag, max(lag) AS max_lag
FROM lags GROUP BY ALL"""


def event_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's event rate, per-second peak and five-minute moving average."""
    return health.event_throughput(read_events(spark, data_dir))


EVENT_THROUGHPUT_SQL = """
SELECT date_trunc('minute', second_ts) AS minute_ts, sum(events)::BIGINT AS event_count,
       event_count / 60 AS events_per_second, max(events) AS peak_second_events,
       sum(event_count) OVER (ORDER BY minute_ts RANGE INTERVAL 4 MINUTE PRECEDING) / 300 AS rate_5m
FROM (
    SELECT date_trunc('second', event_timestamp) AS second_ts, count(*) AS events
    FROM agent_events GROUP BY second_ts)
GROUP BY minute_ts"""


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag between event time and commit time for each load."""
    return health.ingestion_lag(read_events(spark, data_dir))


INGESTION_LAG_SQL = f"""
SELECT batch_id, max(committed_at) AS committed_at, count(*) AS event_count,
       avg({_LOAD_LAG}) AS avg_lag_ms, max({_LOAD_LAG}) AS max_lag_ms
FROM agent_events GROUP BY batch_id"""


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late events that watermark delays from one minute to one day would drop."""
    return health.late_event_profile(read_events(spark, data_dir))


LATE_EVENT_PROFILE_SQL = f"""
SELECT allowed_minutes, count(agent_id) AS late_events,
       late_events / (SELECT greatest(count(*), 1) FROM agent_events) AS late_share,
       count(DISTINCT agent_id) AS agents,
       count(DISTINCT date_trunc('hour', event_timestamp)) AS hours_touched
FROM (SELECT unnest([1, 10, 60, 360, 1440]) AS allowed_minutes)
LEFT JOIN agent_events ON {_LOAD_LAG} > allowed_minutes * 60000
GROUP BY allowed_minutes"""


def api_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p95 and p99 request latency per day, service and route."""
    return health.api_latency_percentiles(read_table(spark, data_dir, "api_requests"))


API_LATENCY_PERCENTILES_SQL = """
SELECT requested_at::DATE AS request_date, service, route, count(*) AS requests,
       count(latency_ms) AS timed_requests, quantile_cont(latency_ms, 0.95) AS p95_ms,
       quantile_cont(latency_ms, 0.99) AS p99_ms
FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL"""


def write_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly write failure rates from the history loader's write log."""
    return health.compute_write_failure_rates(
        read_table(spark, data_dir, "write_attempts")
    )


WRITE_FAILURES_SQL = """
SELECT date_trunc('hour', attempted_at) AS attempt_hour, count(*) AS attempts,
       count(*) FILTER (NOT ok) AS failed_attempts,
       count(*) FILTER (ok IS NULL) AS unknown_attempts,
       failed_attempts / attempts AS failure_share,
       count(DISTINCT batch_id) FILTER (NOT ok) AS loads_affected
FROM (SELECT DISTINCT * FROM write_attempts) GROUP BY attempt_hour"""


def failed_load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most common error, event count and recovery time per load with failed writes."""
    attempts = read_table(spark, data_dir, "write_attempts")
    return health.summarize_load_recovery(attempts, read_events(spark, data_dir))


FAILED_LOAD_RECOVERY_SQL = """
WITH failures AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id, error_text) AS alike
    FROM (SELECT DISTINCT * FROM write_attempts WHERE NOT ok)),
loads AS (
    SELECT batch_id, count(*) AS events, max(committed_at) AS done_at
    FROM agent_events GROUP BY batch_id)
SELECT batch_id, count(*) AS failed_attempts, min(attempted_at) AS first_failed_at,
       first(error_text ORDER BY alike DESC, error_text) FILTER (error_text IS NOT NULL)
           AS top_error,
       coalesce(events, 0) AS event_count,
       epoch_us(done_at) // 1000 - epoch_us(first_failed_at) // 1000 AS recovery_ms
FROM failures LEFT JOIN loads USING (batch_id) GROUP BY batch_id, events, done_at"""


def health_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all five health metrics into one row per hour, to help correlate issues."""
    return health.build_health_overview(
        messages=read_table(spark, data_dir, "topic_messages"),
        commits=read_table(spark, data_dir, "offset_commits"),
        history=read_events(spark, data_dir),
        requests=read_table(spark, data_dir, "api_requests"),
        attempts=read_table(spark, data_dir, "write_attempts"),
    )


HEALTH_OVERVIEW_SQL = f"""WITH {_COMMIT_LAGS}
SELECT hour_ts, coalesce(messages, 0) / 3600 AS messages_per_second, max_consumer_lag,
       max_ingestion_lag_ms, api_p95_ms, api_p99_ms, coalesce(failed, 0) AS failed_writes
FROM (SELECT date_trunc('hour', msg_timestamp) AS hour_ts, count(*) AS messages
      FROM topic_messages GROUP BY ALL)
FULL JOIN (SELECT date_trunc('hour', committed_at) AS hour_ts, max(lag) AS max_consumer_lag
           FROM lags GROUP BY ALL) USING (hour_ts)
FULL JOIN (SELECT date_trunc('hour', committed_at) AS hour_ts,
                  max({_LOAD_LAG}) AS max_ingestion_lag_ms
           FROM agent_events GROUP BY ALL) USING (hour_ts)
FULL JOIN (SELECT date_trunc('hour', requested_at) AS hour_ts,
                  quantile_cont(latency_ms, 0.95) AS api_p95_ms,
                  quantile_cont(latency_ms, 0.99) AS api_p99_ms
           FROM (SELECT DISTINCT * FROM api_requests) GROUP BY ALL) USING (hour_ts)
FULL JOIN (SELECT date_trunc('hour', attempted_at) AS hour_ts,
                  count(DISTINCT attempt_id) FILTER (NOT ok) AS failed
           FROM write_attempts GROUP BY ALL) USING (hour_ts)"""
