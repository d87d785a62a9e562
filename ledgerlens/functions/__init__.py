"""Column expressions: parsing, normalization, hashing and rounding."""

from ledgerlens.functions.columns import (
    normalize_address,
    pack_hex,
    parse_number,
    parse_utc_timestamp,
    pseudonym,
    round2_half_even,
    strip_whitespace,
    unpack_hex,
    wallet_key,
    wallet_label,
)

__all__ = [
    "normalize_address",
    "pack_hex",
    "parse_number",
    "parse_utc_timestamp",
    "pseudonym",
    "round2_half_even",
    "strip_whitespace",
    "unpack_hex",
    "wallet_key",
    "wallet_label",
]
