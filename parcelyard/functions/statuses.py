"""The carrier's scan status codes and their mapping to parcel journey stages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column

# Counted as delivered: proof of delivery, or cash on delivery refused by the recipient.
DELIVERED = ("POD", "CODREJ")
# Cancelled by the customer or desk staff; these generate no revenue.
CANCELLED = ("CNX", "CANX", "STT REMOVE")
# Ended without a delivery, so the delivery promise is void.
VOIDED = ("CNX", "STT REMOVE", "SCRAP", "CANX")
# Marked as delivered by staff, without proof.
FORCED = ("POX", "SPOD")
# Terminal statuses: no further scan is expected.
CLOSED = ("POD", "CNX", "POX", "CANX", "SCRAP", "RTS", "CODREJ")

# Loaded for a linehaul leg between hubs, mapped to the status names used by customer care.
CARGO = {"CARGO TRUCK": "TRUCK", "CARGO TRAIN": "E-CARGO", "CARGO PLANE": "E-CARGO"}
AT_DESTINATION_HUB = "STI-DEST"

# Normalized statuses in each journey stage.
STAGES = {
    "First Mile": (
        "BKD",
        "PUP",
        "STT ADJUSTED",
        "BAGGING",
        "CONS",
        "STI-SC",
        "STI",
        "STT REMOVE",
    ),
    "Linehaul": ("E-CARGO", "TRUCK", "SHORTLAND", "TRANSIT", "MIS-ROUTE"),
    "Last Mile": (
        "STI-DEST",
        "STI DEST-SC",
        "HND",
        "DEL",
        "DEX",
        "HAL",
        "ODA",
        "REJECTED",
    ),
}


def is_delivered(status: ColumnOrName) -> Column:
    return column(status).isin(*DELIVERED)


def is_open(status: ColumnOrName) -> Column:
    """Check whether more scans are expected. A null status returns null, which counts as not open."""
    return ~column(status).isin(*CLOSED)


def normalize_status(status: ColumnOrName) -> Column:
    """Map cargo statuses to ``TRUCK`` or ``E-CARGO``, leaving other statuses unchanged."""
    status = column(status)
    return F.coalesce(
        *(F.when(status == code, normalized) for code, normalized in CARGO.items()),
        status
    )


def journey_stage(status: ColumnOrName) -> Column:
    """Map a normalized status to its journey stage, defaulting to ``Finished``."""
    status = column(status)
    return F.coalesce(
        *(F.when(status.isin(*codes), stage) for stage, codes in STAGES.items()),
        F.lit("Finished")
    )
