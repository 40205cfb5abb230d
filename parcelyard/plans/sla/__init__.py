"""Delivery SLA reports: the days allowed for each parcel and whether it was delivered on time."""

from parcelyard.plans.sla.adherence import route_adherence
from parcelyard.plans.sla.attainment import promise_calibration, sla_attainment
from parcelyard.plans.sla.budget import sla_budget, sla_outcomes
from parcelyard.plans.sla.mart import (
    run_age_mart,
    run_sla_mart,
    sla_mart,
    sla_mart_refresh,
)
from parcelyard.plans.sla.routes import sla_routes
from parcelyard.plans.sla.scope import sla_parcel_scope
from parcelyard.plans.sla.zones import delivery_zones

__all__ = [
    "delivery_zones",
    "promise_calibration",
    "route_adherence",
    "run_age_mart",
    "run_sla_mart",
    "sla_attainment",
    "sla_budget",
    "sla_mart",
    "sla_mart_refresh",
    "sla_outcomes",
    "sla_parcel_scope",
    "sla_routes",
]
