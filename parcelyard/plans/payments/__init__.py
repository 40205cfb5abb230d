"""Payment ledger jobs: latest entries per waybill, wide-format pivots, and checks for the financial close."""

from parcelyard.plans.payments.finance import (
    cancel_refund_audit,
    payment_booking_check,
    payment_daily_totals,
    payment_status_as_of,
)
from parcelyard.plans.payments.latest import payment_latest, run_payment_latest
from parcelyard.plans.payments.wide import (
    payment_spread,
    payment_wide,
    run_payment_spread,
    run_payment_wide,
)

__all__ = [
    "cancel_refund_audit",
    "payment_booking_check",
    "payment_daily_totals",
    "payment_latest",
    "payment_spread",
    "payment_status_as_of",
    "payment_wide",
    "run_payment_latest",
    "run_payment_spread",
    "run_payment_wide",
]
