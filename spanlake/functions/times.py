"""Version time parsing.

Versions are ordered by their ``created_at`` text read as a UTC time of form
``YYYY-MM-DD HH:MM:SS`` with an optional fraction of 1 to 6 digits. Anything else (junk, an
impossible date such as Feb 30, NULL) has no time and ranks after every timed version.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_time(c: Column | str) -> Column:
    """The version time as ``timestamp_ntz`` (wall-clock UTC, independent of the session zone)."""
    t = _col(c)
    return F.when(t.rlike(VERSION_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def version_time_utc(c: Column | str) -> Column:
    """The version time as a ``timestamp`` instant, reading the text as UTC."""
    t = _col(c)
    return F.when(t.rlike(VERSION_TIME_SHAPE), F.concat(t, F.lit("Z")).try_cast("timestamp"))
