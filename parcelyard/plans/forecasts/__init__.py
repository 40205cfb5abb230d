"""Forecasts from historical parcel data: transit times, late-delivery risk and booking volumes."""

from parcelyard.plans.forecasts.bookings import booking_forecast
from parcelyard.plans.forecasts.deliveries import (
    late_risk_model,
    run_late_risk_training,
    run_parcel_scoring,
    run_transit_time_training,
    transit_percentiles,
    transit_time_model,
)

__all__ = [
    "booking_forecast",
    "late_risk_model",
    "run_late_risk_training",
    "run_parcel_scoring",
    "run_transit_time_training",
    "transit_percentiles",
    "transit_time_model",
]
