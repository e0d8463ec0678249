"""Run parameters: the as-of day, the wall clock of a run, and fixed policy values.

Jobs never read the machine clock, so a rerun with the same settings gives the
same result.  A session may override the clock with the Spark settings
``tessera.asOf`` (``YYYY-MM-DD``) and ``tessera.now`` (``YYYY-MM-DD HH:MM:SS``,
UTC).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

# Default run clock: archives are needed up to (not including) the as-of day, and
# the run happens at ``now``.
DEFAULT_AS_OF = date(2026, 3, 1)
DEFAULT_NOW = datetime(2026, 3, 1, 6, 0, 0)

# The minimum timeframe of coverage ranges, in milliseconds.
MIN_TIMEFRAME_MS = 60_000
# A raw file must be this old before it is read.
SETTLE_DELAY = timedelta(minutes=2)
# Extra days, on top of an archive type's lookback, before a missing day is judged.
GAP_GRACE_DAYS = 7
# An archive landing more than this long after its day counts as late.
LATE_THRESHOLD = timedelta(days=2)
# Deliveries are audited every day at 06:00 UTC since data collection began, and published less often.
AUDIT_RUNS = tuple(datetime(2026, 1, 16, 6) + timedelta(days=i) for i in range(45))
PUBLISH_RUNS = (datetime(2026, 2, 10, 6), datetime(2026, 2, 20, 6), datetime(2026, 3, 1, 6))
# The hours that research panels cover, by their ends: from the first archived hour to the end of February.
PANEL_HOURS = (datetime(2026, 1, 15, 1), datetime(2026, 3, 1))
# Days from here on are published anew when user rules change, as the rules are meant for recent data.
REPROCESS_SINCE = date(2026, 2, 1)
# Base of remote download addresses.
REMOTE_BASE = "https://dl.example.invalid/data"


@dataclass(frozen=True)
class RunClock:
    as_of: date = DEFAULT_AS_OF
    now: datetime = DEFAULT_NOW
    timeframe_ms: int = MIN_TIMEFRAME_MS

    @property
    def settled_before(self) -> datetime:
        """Files modified at or before this instant have settled."""
        return self.now - SETTLE_DELAY

    def with_now(self, now: datetime) -> RunClock:
        return replace(self, now=now)


def clock_of(spark: SparkSession) -> RunClock:
    """The run clock of a session: its ``tessera.*`` settings, else the defaults."""
    as_of = spark.conf.get("tessera.asOf", None)
    now = spark.conf.get("tessera.now", None)
    return RunClock(
        as_of=date.fromisoformat(as_of) if as_of else DEFAULT_AS_OF,
        now=datetime.fromisoformat(now) if now else DEFAULT_NOW,
    )
