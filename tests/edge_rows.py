"""Made-up transactions covering padding, zones, ties, NULL ends, huge values and junk."""

from __future__ import annotations

EDGE_HEADER = ["hash", "timestamp", "from", "to", "value_wei", "gas", "gas_price"]
EDGE_ROWS = [
    ("t1", "2025-01-01 00:00:00+00:00", " 0xAA ", "0xbb", "1E18", "21000", "1E9"),
    ("t2", "2025-01-01 00:00:12 UTC", "0xaa", "0xbb", "2E18", "21000", "1E9"),
    ("t3", "2025-01-01T02:00:12+02:00", "0xaa", "0xaa", "3E18", "21000", "1E9"),
    ("t4", "2025-01-01 05:00:00", "0xbb", "", "0E-9", "30000000", "1000000000000"),
    ("t5", "junk", "0xcc", "0xbb", "400000000000000000000", "abc", "1E9"),
    ("t6", "2025-01-01 23:00:00", "0xcc", "0xdd", "400000000000000000000", "21000", "1E9"),
    ("t7", "2025-01-01 23:00:30", None, "0xdd", "oops", "21000", "1E9"),
]


def edge_frame(spark):
    schema = ", ".join(f"`{c}` string" for c in EDGE_HEADER)
    return spark.createDataFrame(EDGE_ROWS, schema)
