"""Run-time stamps and their text form."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_run_ts(run_ts) -> datetime:
    """An aware UTC datetime from an ISO-8601 string or a datetime."""
    if isinstance(run_ts, datetime):
        dt = run_ts
    else:
        dt = datetime.fromisoformat(str(run_ts).replace("Z", "+00:00"))
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def stamp_time(run_ts) -> Column:
    """The run time truncated to whole seconds, as a timestamp literal."""
    dt = parse_run_ts(run_ts).replace(microsecond=0)
    return F.lit(dt).cast("timestamp")


def utc_text(c, session_tz: str) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss+00:00`` regardless of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    shifted = F.to_utc_timestamp(col, session_tz)
    return F.concat(F.date_format(shifted, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))
