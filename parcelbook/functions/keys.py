"""Deterministic fact table surrogate keys: unsigned 64-bit hashes of the business key, as decimal strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def digest(*columns: str) -> Column:
    """Return the MD5 hex digest of the given columns, or null if any of them is null.

    Each value is length-prefixed as ``<length>:<text>``, so ("ab", "c") and ("a", "bc") hash differently.
    """
    cast_exprs = [f"CAST({column} AS string)" for column in columns]
    return F.md5(
        F.expr(
            " || ".join(
                f"CAST(length({expr}) AS string) || ':' || {expr}"
                for expr in cast_exprs
            )
        )
    )


def unsigned_hash_key(*columns: str) -> Column:
    """Return the first 64 bits of the columns' ``digest`` as an unsigned decimal string."""
    return F.conv(F.substring(digest(*columns), 1, 16), 16, 10)


def sale_key(order_number: str, posting_number: str, good_id: str) -> Column:
    """Build the surrogate key for a sale.

    The key excludes the marketplace and line id, so a posting's lines for the same product share a key.
    """
    return unsigned_hash_key(order_number, posting_number, good_id)


def return_key(
    order_number: str, posting_number: str, good_id: str, return_id: str
) -> Column:
    """Build the surrogate key for a return from the sale's key columns plus the return id."""
    return unsigned_hash_key(order_number, posting_number, good_id, return_id)
