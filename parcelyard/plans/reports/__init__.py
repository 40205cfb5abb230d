"""Landing, validation, cleaning and loading of CSV reports from business teams and upstream systems."""

from parcelyard.plans.reports.booking import booking_report_clean, run_booking_report
from parcelyard.plans.reports.checks import (
    report_footer_check,
    report_head_tail,
    report_header_check,
)
from parcelyard.plans.reports.complaints import (
    complaint_resolution,
    complaints_report,
    run_complaints_report,
)
from parcelyard.plans.reports.delivery import delivery_report_clean, run_delivery_report
from parcelyard.plans.reports.landing import (
    latest_report_file,
    report_landing,
    run_report_landing,
)
from parcelyard.plans.reports.parts import (
    delivery_parts_to_table,
    report_parts_merge,
    run_delivery_parts_load,
    run_parts_merge,
)

__all__ = [
    "booking_report_clean",
    "complaint_resolution",
    "complaints_report",
    "delivery_parts_to_table",
    "delivery_report_clean",
    "latest_report_file",
    "report_footer_check",
    "report_head_tail",
    "report_header_check",
    "report_landing",
    "report_parts_merge",
    "run_booking_report",
    "run_complaints_report",
    "run_delivery_parts_load",
    "run_delivery_report",
    "run_parts_merge",
    "run_report_landing",
]
