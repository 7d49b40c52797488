"""DuckDB SQL fragments shared by multiple queries."""

EVENT_FIELDS_SQL = """event_time, agent_id, task_id, trace_id, model, tool, status,
    latency_ms, input_tokens, output_tokens"""

DIMENSIONS_SQL = "agent_id, task_id, trace_id, model, tool, status"

EVENT_METRICS = """count(*) AS event_count,
    sum(latency_ms)::BIGINT AS total_latency_ms,
    sum(input_tokens)::BIGINT AS total_input_tokens,
    sum(output_tokens)::BIGINT AS total_output_tokens"""

CELL_COUNT = (
    f"count(DISTINCT (date_trunc('minute', event_timestamp), {DIMENSIONS_SQL}))"
)

IN_YEAR_RANGE = "BETWEEN -62135596800000 AND 253402300799999"


def cells(events_table: str = "agent_events") -> str:
    """Build the `cells` CTE: the minute rollup, with each cell's truncated mean latency."""
    return f"""cells AS (
    SELECT date_trunc('minute', event_timestamp) AS minute_ts, {DIMENSIONS_SQL}, {EVENT_METRICS},
           total_latency_ms // event_count AS cell_mean
    FROM {events_table} GROUP BY minute_ts, {DIMENSIONS_SQL})"""


def build_kpis_sql(as_of: object) -> str:
    """Build the SQL that computes the dashboard KPIs from the `cells` CTE."""
    return f"""
day AS (FROM cells WHERE minute_ts >= TIMESTAMPTZ '{as_of}' - INTERVAL 24 HOUR),
figures AS (
    SELECT coalesce(sum(event_count) FILTER (
               minute_ts >= TIMESTAMPTZ '{as_of}' - INTERVAL 1 HOUR), 0)::BIGINT AS total_events,
           coalesce(sum(event_count) FILTER (status <> 'success'), 0)::BIGINT AS total_errors,
           sum(event_count) AS day_events,
           count(DISTINCT model) AS models_tracked
    FROM day)
SELECT total_events, total_errors,
       coalesce(floor(1000 * total_errors / nullif(total_events, 0) + 0.5) / 10, 0)
           AS error_rate_pct,
       coalesce(floor(1000 * total_errors / day_events + 0.5) / 10, 0) AS error_rate_24h_pct,
       if(error_rate_pct > 5, 'up', 'down') AS error_trend,
       (SELECT coalesce(floor(avg(mean) + 0.5), 0)::BIGINT
        FROM (SELECT avg(cell_mean) AS mean FROM day GROUP BY model)) AS avg_latency_ms,
       models_tracked
FROM figures"""


def _extract_varint_sql(hex_expr: str) -> str:
    return f"nullif(regexp_extract({hex_expr}, '^([89A-F].){{0,9}}[0-7].'), '')"


def _varint_to_zigzag_sql(varint: str) -> str:
    return f"""list_sum([(('0x' || substr({varint}, 2 * i + 1, 2))::INTEGER % 128)::HUGEINT << 7 * i
                   FOR i IN range(length({varint}) // 2)])"""


def _decode_double_sql(little_endian_hex: str) -> str:
    digits = " || ".join(
        f"substr({little_endian_hex}, {pos}, 2)" for pos in range(15, 0, -2)
    )
    bits = f"('0x' || {digits})::UBIGINT"
    exponent = f"(({bits} >> 52) % 2048)::INTEGER"
    fraction = f"({bits} % (1::UBIGINT << 52)) / 2 ** 52"
    return f"""if({bits} >> 63 = 1, -1, 1) * CASE {exponent}
        WHEN 2047 THEN if({fraction} = 0, 'infinity', 'nan')::DOUBLE
        WHEN 0 THEN {fraction} * 2 ** -1022
        ELSE (1 + {fraction}) * 2 ** ({exponent} - 1023) END"""


def _parse_records_sql(schema_id_expr: str) -> str:
    """Build the `records` CTE: decoded fields of the payloads valid under the given schema."""
    return f"""
framed AS (
    SELECT *, hex(msg_value) AS digits,
           if(length(digits) >= 10, ('0x0' || substr(digits, 3, 8))::BIGINT, NULL) AS header_id
    FROM topic_messages),
schema_fields AS (
    SELECT schema_id, place, field_count, json_type(field -> 'type') = 'ARRAY' AS optional,
           coalesce(field ->> '$.type[1]', field ->> '$.type.type', field ->> '$.type') AS kind
    FROM (SELECT schema_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place,
                 len(fields) AS field_count
          FROM (SELECT schema_id, schema_text -> '$.fields[*]' AS fields FROM schema_versions))),
reading AS (
    SELECT msg_partition, msg_offset, ({schema_id_expr})::BIGINT AS schema_id,
           substr(digits, 11) AS rest,
           []::VARCHAR[] AS found, false AS done
    FROM framed WHERE header_id IS NOT NULL
    UNION ALL
    SELECT msg_partition, msg_offset, schema_id, substr(body, width + 1),
           list_append(found, if(absent, NULL, content)), place = field_count
    FROM (
        SELECT *, if(zigzag % 2 = 0, zigzag // 2, -(zigzag // 2) - 1) AS number,
               if(number BETWEEN 0 AND length(body), 2 * number, NULL)::BIGINT AS text_width,
               CASE WHEN absent THEN 0 WHEN kind = 'double' THEN 16
                    WHEN kind = 'string' THEN length(varint) + text_width
                    ELSE length(varint) END AS width,
               CASE kind
                   WHEN 'double' THEN left(body, 16)
                   WHEN 'string'
                       THEN try(decode(unhex(substr(body, length(varint) + 1, text_width))))
                   WHEN 'int'
                       THEN if(length(varint) <= 10, try_cast(number AS INTEGER), NULL)::VARCHAR
                   ELSE try_cast(number AS BIGINT)::VARCHAR END AS content
        FROM (
            SELECT *, if(optional, {_varint_to_zigzag_sql("tag")}, 2) AS branch, branch = 0 AS absent,
                   {_varint_to_zigzag_sql("varint")} AS zigzag
            FROM (
                SELECT reading.*, place, field_count, optional, kind,
                       if(optional, {_extract_varint_sql("rest")}, '') AS tag,
                       substr(rest, length(tag) + 1) AS body, {_extract_varint_sql("body")} AS varint
                FROM reading JOIN schema_fields
                    ON reading.schema_id = schema_fields.schema_id AND place = len(found) + 1)))
    WHERE branch IN (0, 2) AND width <= length(body) AND (absent OR content IS NOT NULL)),
records AS (
    SELECT msg_partition, msg_offset, schema_id, found[1]::BIGINT AS event_time,
           found[2] AS agent_id, found[3] AS task_id, found[4] AS trace_id, found[5] AS model,
           found[6] AS tool, found[7] AS status, found[8]::BIGINT AS latency_ms,
           found[9]::INTEGER AS input_tokens, found[10]::INTEGER AS output_tokens,
           found[11] AS error_code, found[12] AS user_id, {_decode_double_sql("found[13]")} AS cost_usd
    FROM reading WHERE done AND found[1]::BIGINT {IN_YEAR_RANGE})"""


_TOPIC_EVENTS_CTE = """
topic_events AS (
    SELECT records.*, msg_key, msg_timestamp, epoch_ms(event_time)::TIMESTAMPTZ AS event_timestamp
    FROM records JOIN framed USING (msg_partition, msg_offset))"""

# `topic_events`: messages that decode with the schema ID in their header.
DECODED_EVENTS_CTE = f"""
WITH RECURSIVE {_parse_records_sql("if(digits LIKE '00%', header_id, NULL)")}, {_TOPIC_EVENTS_CTE}"""

# `topic_events`: messages that decode with the v1 schema, regardless of their header.
DECODED_EVENTS_V1_CTE = f"WITH RECURSIVE {_parse_records_sql('1')}, {_TOPIC_EVENTS_CTE}"

# `dead_letters`: undecodable messages and their failure reason. Must follow `DECODED_EVENTS_CTE`.
DEAD_LETTERS_CTE = """dead_letters AS (
    SELECT msg_partition, msg_offset, msg_timestamp, msg_key, msg_value,
           CASE WHEN msg_value IS NULL THEN 'null_value'
                WHEN header_id IS NULL THEN 'short_frame'
                WHEN digits NOT LIKE '00%' THEN 'bad_magic'
                WHEN header_id NOT IN (SELECT schema_id FROM schema_versions) THEN 'unknown_schema'
                ELSE 'bad_payload' END AS reason
    FROM framed ANTI JOIN records USING (msg_partition, msg_offset))"""

# `problems`: field-level validation errors in the producer records.
VALIDATION_ERRORS_CTE = f"""problems AS (
    SELECT record_id, field_name, CASE
        WHEN raw_value IS NULL THEN if(field_name IN ('trace_id', 'tool'), NULL, 'missing')
        WHEN field_name NOT IN ('event_time', 'latency_ms', 'input_tokens', 'output_tokens')
            THEN NULL
        WHEN NOT regexp_full_match(raw_value, '-?[0-9]+') THEN 'not_integer'
        WHEN try_cast(raw_value AS BIGINT) IS NULL
            OR field_name LIKE '%tokens' AND try_cast(raw_value AS INTEGER) IS NULL
            OR field_name = 'event_time' AND try_cast(raw_value AS BIGINT) NOT {IN_YEAR_RANGE}
            THEN 'out_of_range'
        END AS problem, raw_value
    FROM producer_records UNPIVOT INCLUDE NULLS (raw_value FOR field_name IN ({EVENT_FIELDS_SQL}))
    WHERE problem IS NOT NULL)"""
