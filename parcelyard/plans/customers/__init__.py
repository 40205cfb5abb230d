"""Customer jobs and reports: the daily CRM feed, follow-up tickets, phone numbers and corporate accounts."""

from parcelyard.plans.customers.accounts import (
    account_revenue,
    account_roots,
    branch_master_load,
    run_branch_master_load,
)
from parcelyard.plans.customers.feed import crm_feed, run_crm_feed
from parcelyard.plans.customers.phones import (
    customer_identity,
    frequent_phones,
    phone_validity,
)
from parcelyard.plans.customers.tickets import (
    closed_ticket_purge,
    phone_cleanse,
    run_closed_ticket_purge,
    run_phone_cleanse,
    run_queue_copy,
    run_queue_export,
    validation_queue_export,
)

__all__ = [
    "account_revenue",
    "account_roots",
    "branch_master_load",
    "closed_ticket_purge",
    "crm_feed",
    "customer_identity",
    "frequent_phones",
    "phone_cleanse",
    "phone_validity",
    "run_branch_master_load",
    "run_closed_ticket_purge",
    "run_crm_feed",
    "run_phone_cleanse",
    "run_queue_copy",
    "run_queue_export",
    "validation_queue_export",
]
