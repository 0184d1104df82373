"""SQL fragments for stating report results in DuckDB over the raw feed tables.

The report modules build reference SQL for their reports from these pieces, so
that every statement reads time text exactly as the Spark code does: an instant
needs a date, ``T`` or a space, a time with optional fraction and an offset;
wall-clock text drops its offset.
"""

INSTANT_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})"
WALL_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?"
WALL_PART = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"
TZ = "Asia/Jakarta"


def instant(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{INSTANT_RE}') THEN try_cast({col} AS TIMESTAMPTZ) END)"


def wall(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{WALL_RE}') "
            f"THEN try_cast(regexp_extract({col}, '{WALL_PART}', 1) AS TIMESTAMP) END)")


def local(ts: str) -> str:
    return f"timezone('{TZ}', {ts})"


def local_date(ts: str) -> str:
    return f"CAST({local(ts)} AS DATE)"


def bucket_label(wall_ts: str) -> str:
    """``HH:mm - HH:mm`` of the five-minute bucket of a wall-clock timestamp."""
    start = f"time_bucket(INTERVAL 5 MINUTE, {wall_ts})"
    return f"(strftime({start}, '%H:%M') || ' - ' || strftime({start} + INTERVAL 5 MINUTE, '%H:%M'))"


def mean_interval(expr: str) -> str:
    """Mean of an interval expression rounded half up to whole microseconds."""
    return f"to_microseconds(CAST(round(avg(epoch_us({expr}))) AS BIGINT))"


def ts_lit(text: str) -> str:
    return f"TIMESTAMPTZ '{text}'"
