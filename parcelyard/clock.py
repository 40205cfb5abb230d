"""Run time helpers. Jobs take their run time as an argument and never read the system clock, so they are reproducible.

The nightly run starts after local midnight, so its UTC and local dates differ. The UTC date, ``run_time.date()``, is
the business day that just ended: delivery promises are evaluated as of that date, and follow-up covers bookings up to
and including it. The local time serves as the current time: it is the booking cutoff for the promise mart and the
reference time for stuck-parcel countdowns.
"""

from datetime import datetime, timedelta

# Warehouse timestamps are in the carrier's local time; run times are in UTC.
UTC_OFFSET = timedelta(hours=7)

# Run time of the nightly load that reports use by default.
SNAPSHOT_TIME = datetime(2021, 11, 15, 18, 30)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()


def to_local_time(run_time: datetime) -> datetime:
    """Convert a UTC run time to the carrier's local time."""
    return run_time + UTC_OFFSET


def get_recent_run_times(
    run_time: datetime, count: int, every_days: int = 1
) -> list[datetime]:
    """Return ``count`` evenly spaced run times ending at ``run_time``, oldest first."""
    return [
        run_time - timedelta(days=runs_ago * every_days)
        for runs_ago in reversed(range(count))
    ]
