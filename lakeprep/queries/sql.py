"""DuckDB expressions and subqueries shared by the ``*_SQL`` constants.

Times are represented as naive UTC timestamps, so no result depends on DuckDB's time zone.
"""

CUTOFF = "TIMESTAMPTZ '2025-02-15 00:00:00+00'"


def to_utc_timestamp(expr: str) -> str:
    """Return SQL that converts a stored timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({expr}))"


def parse_iso_timestamp(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if it is invalid."""
    offset_pattern = r"(Z|[+-]\d\d(:?\d\d)?)$"
    iso_pattern = rf"\d{{4}}(-\d\d(-\d\d([T ]([01]\d|2[0-3])(:\d\d(:\d\d(\.\d+)?)?)?({offset_pattern})?)?)?)?"
    trimmed = f"trim({expr}, ' ')"
    offset = f"regexp_extract({trimmed}[11:], '{offset_pattern}')"
    local_time = f"{trimmed}[:length({trimmed}) - length({offset})]"
    padding = f"'0000-01-01T00:00:00'[length({local_time}) + 1:]"
    normalized = f"{local_time} || {padding} || coalesce(nullif({offset}, ''), 'Z')"
    parsed = to_utc_timestamp(f"TRY_CAST({normalized} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({trimmed}, '{iso_pattern}') THEN {parsed} END"


def iso_date(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC date."""
    return f"CAST({parse_iso_timestamp(expr)} AS DATE)"


def year_to_date(expr: str) -> str:
    """Return SQL that parses a ``year`` string (a four-digit year or a timestamp) to a date."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}') THEN TRY_CAST({expr} || '-01-01' AS DATE)
        WHEN regexp_matches({expr}, '^\d{{4}}-\d\d-\d\d[T ]') THEN TRY_CAST({expr}[:10] AS DATE)
    END"""


def epoch_to_date(seconds: str) -> str:
    """Return SQL that converts Unix epoch seconds to a UTC date."""
    return f"""CASE WHEN {seconds} >= -62135596800 AND {seconds} < 253402300800
        THEN DATE '1970-01-01' + CAST(floor({seconds} / 86400) AS INTEGER) END"""


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def parse_json_lines(relation: str) -> str:
    """Return a subquery of non-blank lines with ``doc`` set to the parsed JSON object, or null."""
    return rf"""(
        SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT'
                  THEN CAST(line AS JSON) END END AS doc
        FROM {relation} WHERE regexp_matches(line, '[^ \t]')
    )"""


EVENTS = f"""(
    SELECT *, CAST(event_time AS DATE) AS dt, {finite_or_null("payload.amount")} AS amount
    FROM (SELECT *, {parse_iso_timestamp("event_ts")} AS event_time FROM app_events)
)"""

RECORDS = f"""(SELECT *, {year_to_date('"year"')} AS dt FROM yearly_records)"""

EVENT_LINES = rf"""(
    SELECT *, {iso_date("event_ts")} AS dt FROM (
        SELECT *, doc ->> '$.event_id' AS event_id, doc ->> '$.timestamp' AS event_ts,
               doc ->> '$.source' AS source, doc ->> '$.message' AS message,
               CASE WHEN json_type(doc, '$.payload.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      OR regexp_full_match(doc ->> '$.payload.amount', '-?\d+(\.\d+)?')
                    THEN CAST(doc ->> '$.payload.amount' AS DOUBLE) END AS amount,
               CASE WHEN doc IS NULL THEN line END AS corrupt_record
        FROM {parse_json_lines("event_lines")}
    )
)"""

LATEST_UPLOADS = """(
    SELECT * FROM uploads
    QUALIFY row_number()
        OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
)"""

FIRST_UPLOADS_BEFORE_CUTOFF = f"""(
    SELECT * FROM uploads WHERE uploaded_at < {CUTOFF}
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at, upload_id) = 1
)"""

OBJECT_CREATED_NOTIFICATIONS = """(
    SELECT * FROM object_notices
    WHERE detail_type = 'Object Created' AND bucket = 'lake-main'
      AND starts_with(object_key, 'raw/')
)"""


def curated(relation: str) -> str:
    """Return a query that aggregates the events in ``relation`` by date and source."""
    return f"""
SELECT dt, source, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_id
FROM {relation} GROUP BY dt, source"""
