"""DuckDB SQL fragments for the event parsing, cleaning and storage rules, shared by the jobs' queries."""

from __future__ import annotations

from tillflow.schemas import EVENT_FIELDS, FEED_COLUMNS

FIELDS = ", ".join(EVENT_FIELDS)

_TIMEZONE_PATTERN = r"(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)"
_TIMESTAMP_PATTERN = (
    r"\d{4}(-\d\d(-\d\d([T ]([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{1,6})?"
    + _TIMEZONE_PATTERN
    + r"?)?)?)?)?)?"
)


def event_time(expr: str) -> str:
    """Return SQL that parses an ISO-8601 string to a UTC timestamp, or null if it is invalid."""
    trimmed = f"trim({expr}, ' ')"
    local_time = f"regexp_replace({trimmed}, '{_TIMEZONE_PATTERN}$', '')"
    utc_offset = rf"try_cast(ltrim(regexp_extract({trimmed}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL)"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') THEN
        try_cast({local_time} || substr('0000-01-01T00:00:00', length({local_time}) + 1) AS TIMESTAMP)
        - coalesce({utc_offset}, INTERVAL 0 HOUR) END"""


def round_to_cents(expr: str) -> str:
    """Return SQL that rounds a double's string representation half up to cents, or null on overflow."""
    return f"try_cast({expr}::VARCHAR AS DECIMAL(10,2))"


def split_csv_line(line: str) -> str:
    """Return SQL that splits a CSV line into a list of fields, with empty fields as null."""
    return rf"""[
        nullif(if(field[1] = '"', regexp_replace(field[2:], '"("?)', '\1', 'g'), field), '')
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"?|[^,]*),', 1)]"""


def cast_field(name: str, expr: str) -> str:
    """Return SQL that casts the string expression ``expr`` to the type of the event field ``name``."""
    data_type = FEED_COLUMNS[name]
    if data_type == "string":
        return expr
    pattern = (
        r"[+-]?\d+"
        if data_type == "int"
        else r"NaN|-?Inf|[+-]?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


def file_lines_ctes(files: str) -> str:
    """Return the CTEs ``split`` (each file's ``header`` and ``body``) and ``lines`` (one row per data line)."""
    return rf"""
texts AS (
    SELECT * EXCLUDE (csv_text),
           [line FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS all_lines
    FROM {files}),
split AS (SELECT * EXCLUDE (all_lines), all_lines[1] AS header, all_lines[2:] AS body FROM texts),
lines AS (
    SELECT *, {split_csv_line("line")} AS f
    FROM (SELECT * EXCLUDE (body), unnest(body) AS line FROM split))"""


def parsed_feed_ctes(files: str) -> str:
    """Return CTEs defining ``parsed``: the data lines of ``files`` with fields mapped to columns by position."""
    columns = ", ".join(
        f"{cast_field(name, f'f[{n}]')} AS {name}"
        for n, name in enumerate(EVENT_FIELDS, 1)
    )
    return f"{file_lines_ctes(files)},\nparsed AS (SELECT *, {columns} FROM lines)"


def clean_feed_ctes(feed: str) -> str:
    """Return the ``clean`` and ``storable`` CTEs for ``feed``.

    ``clean`` holds the rows with all required fields. ``storable`` keeps those that meet the
    storage constraints and conforms them to the stored schema.
    """
    return f"""
clean AS (
    SELECT *, date_trunc('hour', timestamp) AS hour, {round_to_cents("total_amount")} AS amount,
           product_category IS NOT NULL
           AND greatest(length(user_id), length(event_type), length(product_category)) <= 50
           AND length(product_id) <= 100
           AND coalesce(length(device) <= 20, true) AND coalesce(length(country) <= 10, true)
           AND coalesce(regexp_full_match(session_id, '{UUID}'), true)
           AND (product_price IS NULL OR {round_to_cents("product_price")} IS NOT NULL)
           AND (total_amount IS NULL OR {round_to_cents("total_amount")} IS NOT NULL) AS fits
    FROM (SELECT * REPLACE ({event_time("timestamp")} AS timestamp) FROM {feed})
    WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND product_id IS NOT NULL
      AND timestamp IS NOT NULL),
storable AS (
    SELECT * REPLACE ({round_to_cents("product_price")} AS product_price, amount AS total_amount,
                      lower(session_id) AS session_id)
    FROM clean WHERE fits)"""


def with_max_event_time(events: str, arrival_col: str) -> str:
    """Return SQL that adds ``clock`` to ``events``: the max event time of rows with an earlier ``arrival_col``."""
    return f"""{events} JOIN (
        SELECT {arrival_col},
               max(max(timestamp)) OVER (ORDER BY {arrival_col} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
        FROM {events} GROUP BY {arrival_col}) USING ({arrival_col})"""


def daily_batches_cte(arrival_col: str) -> str:
    """Return CTEs defining ``batched``: the clean rows with their ``batch_date`` and an ``on_time`` flag."""
    return f"""
dated AS (SELECT *, {arrival_col}::DATE AS batch_date FROM clean),
batched AS (
    SELECT *, coalesce(hour + INTERVAL 70 MINUTE > clock, true) AS on_time
    FROM {with_max_event_time("dated", "batch_date")})"""


def family_join_condition(product_id: str) -> str:
    """Return the join condition that matches a product ID to its ``product_families`` row."""
    return f"""id_prefix = regexp_replace({product_id}, '_[0-9]+$', '')
    AND try_cast(regexp_extract({product_id}, '_(0|[1-9][0-9]*)$', 1) AS BIGINT) < product_count"""


UUID = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
CLEAN_FEED = clean_feed_ctes("raw_events")
BATCHED_FEED = f"{CLEAN_FEED},{daily_batches_cte('landed_at')}"

# Defines the ``current`` CTE: the latest row for each group in the statistics log.
CURRENT_STATS = """
current AS (
    SELECT *, count(*) OVER (PARTITION BY hour, event_type, product_category) AS versions
    FROM stats_log
    QUALIFY row_number() OVER (PARTITION BY hour, event_type, product_category
                               ORDER BY calculated_at DESC NULLS LAST, stats_id DESC) = 1)"""
