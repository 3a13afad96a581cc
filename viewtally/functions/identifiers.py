"""Normalization and validation of contract IDs, MAC addresses and app codes."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that a device reports when its contract or MAC address is unknown.
PLACEHOLDER_CONTRACT = "0"
PLACEHOLDER_MAC = "000000000000"


def ascii_upper(text: Column, dropping: str = "") -> Column:
    """Uppercase only ASCII letters, so that locale or Unicode case rules cannot merge distinct values."""
    return F.translate(text, string.ascii_lowercase + dropping, string.ascii_uppercase)


def canonical_mac() -> Column:
    """Normalize ``mac``: uppercase it and remove colons and spaces."""
    return ascii_upper(F.col("mac"), dropping=": ")


def canonical_contract() -> Column:
    """Normalize ``contract``: trim spaces and tabs, convert full-width digits to ASCII and uppercase it."""
    return ascii_upper(
        F.translate(
            F.btrim("contract", F.lit(" \t")), "０１２３４５６７８９", string.digits
        )
    )


def normalize_app_name() -> Column:
    """Trim and uppercase ``app_name`` to recover the most likely intended app code."""
    return ascii_upper(F.trim("app_name"))


def is_valid_contract(contract: Column) -> Column:
    return ~contract.isin("", PLACEHOLDER_CONTRACT)


def is_valid_mac(mac: Column) -> Column:
    return ~mac.isin("", PLACEHOLDER_MAC)
