"""Built-in column expressions for the lenient parsing rules.

Everything here compiles to JVM expressions inside whole-stage codegen; none
of it calls Python per row. Bad text becomes NULL instead of failing the job,
which matters because ANSI mode makes a plain ``cast`` raise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as a plain set, for trimming without a regex: tab, line
# feed, vertical tab, form feed, carriage return, NEL, space, no-break space,
# ogham space mark, en quad through hair space (U+2000..U+200A), line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x85 \xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# ISO-8601 block time: date, space or T, time with optional fraction, then an
# optional zone of Z, ' UTC', +HH:MM, -HH:MM or +HHMM.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z| UTC|[+-]\d{2}:\d{2}|[+-]\d{4})?$"
)

# A zone at the end of block-time text, in one of the accepted forms.
ZONE_SUFFIX_PATTERN = r"(Z| UTC|[+-]\d{2}:?\d{2})$"

# Decimal or scientific number: optional sign, digits with an optional point,
# optional exponent such as E18, E+18 or E-9.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (plain ``trim`` only removes spaces)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def normalize_address(c: Column | str) -> Column:
    """Stripped and lower-cased text; empty becomes NULL.

    Idempotent, and case or surrounding white space never matter, so one
    wallet spelled several ways becomes one key.
    """
    return nonempty_lower(strip_whitespace(c))


def nonempty_lower(s: Column) -> Column:
    """Lower-cased text, with empty text as NULL."""
    s = F.lower(s)
    return F.when(s != "", s)


def parse_utc_timestamp(c: Column | str) -> Column:
    """Parse block-time text to a UTC instant; anything unreadable is NULL.

    A strict pattern gates the text first, so epoch digits, month/day/year
    forms and bare dates never reach the cast. The zone is rewritten to an
    offset and ``try_cast`` rejects impossible dates such as 0000-00-00.
    """
    return parse_stripped_timestamp(strip_whitespace(c))


def parse_stripped_timestamp(s: Column) -> Column:
    """``parse_utc_timestamp`` of text already stripped of white space.

    Text that passes the strict pattern is one of the accepted ISO forms,
    which Spark's own cast reads; zone-less text gets an explicit ``Z`` so
    the result never depends on the session time zone.
    """
    zoned = F.when(s.rlike(ZONE_SUFFIX_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def parse_number(c: Column | str) -> Column:
    """Parse decimal or scientific text to a double; junk, NaN and infinities are NULL.

    Doubles keep wei amounts beyond 64 bits; nothing is clipped.
    """
    return parse_stripped_number(strip_whitespace(c))


def parse_stripped_number(s: Column) -> Column:
    """``parse_number`` of text already stripped of white space."""
    x = s.try_cast("double")
    return F.when(s.rlike(NUMBER_PATTERN) & ~F.isnan(x) & (F.abs(x) != float("inf")), x)


def pseudonym(c: Column | str, salt: str) -> Column:
    """Lower-hex SHA-256 of the normalized address followed by the salt.

    ``concat`` keeps NULL as NULL; ``concat_ws`` would hash the bare salt.
    """
    if not salt:
        raise ValueError("a non-empty salt is required to pseudonymize addresses")
    return F.sha2(F.concat(normalize_address(c), F.lit(salt)), 256)


def wallet_key(c: Column | str) -> Column:
    """Storage key: first 16 characters, '_', SHA-1 of the whole pseudonym."""
    w = _col(c)
    return F.concat(F.substring(w, 1, 16), F.lit("_"), F.sha1(w))


def wallet_label(c: Column | str) -> Column:
    """Short preview label: first 16 characters and '...'."""
    return F.concat(F.substring(_col(c), 1, 16), F.lit("..."))


def pack_hex(c: Column | str) -> Column:
    """Text as bytes, hexadecimal text (with or without ``0x``) in half its room; ``unpack_hex`` gives it back exactly.

    The first byte says how the rest is to be read: as text, or as digits with or without ``0x``.
    """
    text = _col(c)
    even = F.length(text) % 2 == 0
    return (F.when(even & text.rlike(r"\A0x[0-9a-f]*\z"), F.concat(F.unhex(F.lit("01")), F.unhex(F.substr(text, F.lit(3)))))
            .when(even & text.rlike(r"\A[0-9a-f]+\z"), F.concat(F.unhex(F.lit("02")), F.unhex(text)))
            .otherwise(F.concat(F.unhex(F.lit("00")), text.cast("binary"))))


def unpack_hex(c: Column | str) -> Column:
    """The text that ``pack_hex`` packed."""
    packed = _col(c)
    kind, rest = F.hex(F.substring(packed, 1, 1)), F.substr(packed, F.lit(2))
    digits = F.lower(F.hex(rest))
    return (F.when(kind == "01", F.concat(F.lit("0x"), digits)).when(kind == "02", digits)
            .when(kind == "00", rest.cast("string")))


def round2_half_even(c: Column | str) -> Column:
    """Round to 2 decimals, half to even on the binary value: rint(100 x) / 100."""
    return F.rint(_col(c) * 100.0) / 100.0
