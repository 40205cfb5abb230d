"""Open parcels that have stalled or are at risk of missing their delivery SLA."""

from parcelyard.plans.stuck.backlog import backlog_history, open_backlog
from parcelyard.plans.stuck.deadlines import sales_channel, stuck_deadlines, stuck_flags
from parcelyard.plans.stuck.mart import (
    run_closed_case_purge,
    run_open_parcel_refresh,
    run_stuck_parcels,
    stuck_case_purge,
    stuck_mart_refresh,
    stuck_parcels,
)
from parcelyard.plans.stuck.tickets import run_ticket_opening, stuck_ticket_opening

__all__ = [
    "backlog_history",
    "open_backlog",
    "run_closed_case_purge",
    "run_open_parcel_refresh",
    "run_stuck_parcels",
    "run_ticket_opening",
    "sales_channel",
    "stuck_case_purge",
    "stuck_deadlines",
    "stuck_flags",
    "stuck_mart_refresh",
    "stuck_parcels",
    "stuck_ticket_opening",
]
