"""Column expressions for parcel products, sources and sales channels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column

NEXT_DAY_PRODUCT = "ONEPACK"
INTERNATIONAL_PRODUCT = "INTERPACK"
MARKETPLACES = ("BUKALAPAK", "TOKOPEDIA")

# Maximum hours that an open parcel may go without a scan.
NEXT_DAY_SCAN_HOURS, STANDARD_SCAN_HOURS = 8, 24

# Waybill series (the first two digits of the waybill number), grouped by issuer.
OUTLET_SERIES = ("09", "10", "11")
CORPORATE_SERIES = ("76", "77", "78", "95", "96", "97", "98", "99")
CLIENT_SERIES = "19"
APP_SERIES = "81"
ONLINE_SERIES = "88"

# Shipment id patterns that identify the channel in any waybill series. They allow for the space padding added by feeds.
ORDER_PATTERNS = {
    "BUKALAPAK": "^( {0,5}B2| {1,3}B)",
    "TOKOPEDIA": "T1|^ {1,3}T",
    "CUST APP": "^( AG| ?A[DSP])",
}


def display_product(product: ColumnOrName) -> Column:
    """Return the product's display name for reports."""
    product = column(product)
    return F.when(product == "Jagopack", "JAGOPACK").otherwise(
        F.coalesce(product, F.lit("undefined"))
    )


def lane_product(product: ColumnOrName) -> Column:
    """Return the product used for lane lookups. Overland parcels share the economy lanes."""
    product = column(product)
    return F.when(product == "LANDPACK", "JAGOPACK").otherwise(product)


def scan_limit_hours(product: ColumnOrName) -> Column:
    return F.when(column(product) == NEXT_DAY_PRODUCT, NEXT_DAY_SCAN_HOURS).otherwise(
        STANDARD_SCAN_HOURS
    )


def source_group(source: ColumnOrName) -> Column:
    """Classify a source as ``MARKETPLACE``, ``CORPORATE`` or, by default, ``RETAIL``."""
    source = column(source)
    return (
        F.when(source.isin(*MARKETPLACES), "MARKETPLACE")
        .when(source == "CORPORATE", source)
        .otherwise("RETAIL")
    )


def booking_channel(
    stt_no: ColumnOrName, shipment_id: ColumnOrName, booked_by_type: ColumnOrName
) -> Column:
    """Derive the sales channel from the waybill series, shipment id and booker type. The first match wins."""
    series = F.substring(stt_no, 1, 2)
    order_id = column(shipment_id)
    booked_by = column(booked_by_type)
    is_online = series == ONLINE_SERIES
    is_client = series == CLIENT_SERIES
    rules = {
        "POS": series.isin(*OUTLET_SERIES),
        "CORPORATE": series.isin(*CORPORATE_SERIES)
        | (is_client & (booked_by == "internal")),
        "BUKALAPAK": is_online & order_id.startswith("B1"),
        "TOKOPEDIA": is_online & order_id.startswith("TK"),
        "CUST APP": is_online | ((series == APP_SERIES) & order_id.startswith("AG")),
        "CBP": is_client & (booked_by == "pos"),
    }
    for channel, pattern in ORDER_PATTERNS.items():
        rules[channel] |= order_id.rlike(pattern)
    return F.coalesce(
        *(F.when(condition, channel) for channel, condition in rules.items()),
        F.lit("OTHER")
    )
