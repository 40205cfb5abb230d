"""Warehouse data quality checks: load completeness, load timeliness and lookup table coverage."""

from parcelyard.plans.monitoring.loads import (
    load_lateness,
    load_reconciliation,
    recap_row_diff,
)
from parcelyard.plans.monitoring.lookups import (
    district_alias_suggestions,
    lookup_gap_audit,
    waybill_reuse_audit,
)

__all__ = [
    "district_alias_suggestions",
    "load_lateness",
    "load_reconciliation",
    "lookup_gap_audit",
    "recap_row_diff",
    "waybill_reuse_audit",
]
