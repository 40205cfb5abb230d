"""Shipment orders from apps and marketplaces: nightly extract, staging, data mart and order funnel."""

from parcelyard.plans.shipments.funnel import shipment_funnel
from parcelyard.plans.shipments.mart import (
    run_shipment_flow,
    run_shipment_mart,
    shipment_extract_to_mart,
    shipment_mart,
)
from parcelyard.plans.shipments.staging import run_shipment_staging, shipment_stage_load

__all__ = [
    "run_shipment_flow",
    "run_shipment_mart",
    "run_shipment_staging",
    "shipment_extract_to_mart",
    "shipment_funnel",
    "shipment_mart",
    "shipment_stage_load",
]
