"""Normalization and validation of phone numbers, whose local format starts with ``08``."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelyard.functions.columns import ColumnOrName, column
from parcelyard.functions.text import digits_only

# Prefix replacement rules, tried in order: prefix -> (number of characters to strip, replacement).
MISTYPED_PREFIXES = {
    "62808": (3, ""),
    "6208": (2, ""),
    "6262": (4, "0"),
    "6228": (3, "0"),
    "8": (0, "0"),
    "2": (1, "0"),
    "00": (1, ""),
}
CARE_FEED_PREFIXES = {"8": (1, "08"), "62": (2, "08"), "+62": (3, "0")}
COUNTRY_CODES = ("62", "65")

# Maximum number of characters kept after the stripped prefix.
MAX_SUFFIX_LENGTH = 20

# Digits that follow ``08`` in placeholder numbers entered only to fill the field.
FILLER_DIGITS = (
    "00",
    "111111",
    "222222",
    "444444",
    "555555",
    "666666",
    "777777",
    "888888",
    "999999",
)


def repair_phone(phone: ColumnOrName) -> Column:
    """Normalize a manually entered phone number to local format; null if it does not resemble a number.

    Applies one fix (correcting the prefix, or else removing hyphens), then replaces any country code with ``0``.
    """
    phone = column(phone)
    unhyphenated = F.when(phone.rlike("^[0-9]|-"), F.replace(phone, F.lit("-")))
    repaired = F.coalesce(_replace_prefix(phone, MISTYPED_PREFIXES), unhyphenated)
    return F.regexp_replace(
        repaired,
        f"(?s)^{_regex_alternation(COUNTRY_CODES)}(.{{0,{MAX_SUFFIX_LENGTH}}}).*",
        "0$1",
    )


def care_feed_phone(phone: ColumnOrName) -> Column:
    """Apply the minimal normalization that the customer-care system expects: a single prefix replacement."""
    phone = column(phone)
    return F.coalesce(_replace_prefix(phone, CARE_FEED_PREFIXES), phone)


def is_mobile_number(phone: ColumnOrName) -> Column:
    """Check whether a normalized number is a plausible mobile number; false for null."""
    is_mobile = column(phone).rlike(
        f"^08(?!{_regex_alternation(FILLER_DIGITS)})"
    ) & F.length(phone).between(10, 13)
    return F.coalesce(is_mobile, F.lit(False))


def phone_key(phone: ColumnOrName) -> Column:
    """Return the last ten digits as a format-independent match key; null if there are fewer than ten."""
    return F.regexp_substr(digits_only(phone), F.lit(r"[0-9]{10}\z"))


def _replace_prefix(phone: Column, rules: Mapping[str, tuple[int, str]]) -> Column:
    return F.coalesce(
        *(
            F.when(
                phone.startswith(prefix),
                F.concat(
                    F.lit(repl), F.substring(phone, offset + 1, MAX_SUFFIX_LENGTH)
                ),
            )
            for prefix, (offset, repl) in rules.items()
        )
    )


def _regex_alternation(literals: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, literals))})"
