"""Lenient parsing, normalization, hashing and rounding rules, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import (
    normalize_address,
    parse_number,
    parse_utc_timestamp,
    pseudonym,
    round2_half_even,
    wallet_key,
    wallet_label,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_timestamps_accept_iso_forms_and_convert_to_utc(spark):
    got = one_col(spark, [
        "2025-01-01 00:00:00+00:00", "2025-01-01 00:00:12 UTC", "2025-01-01T02:00:12+02:00",
        "2025-09-26T15:54:40Z", "2025-09-03T15:46:10.000Z", "2025-08-31T20:26:28-05:00",
        "2025-09-01 10:00:00+0530", "  2025-10-24 12:33:43\t", "2025-09-01 10:00:00.5",
    ], parse_utc_timestamp)
    assert got == [
        dt.datetime(2025, 1, 1, 0, 0, 0), dt.datetime(2025, 1, 1, 0, 0, 12), dt.datetime(2025, 1, 1, 0, 0, 12),
        dt.datetime(2025, 9, 26, 15, 54, 40), dt.datetime(2025, 9, 3, 15, 46, 10),
        dt.datetime(2025, 9, 1, 1, 26, 28), dt.datetime(2025, 9, 1, 4, 30), dt.datetime(2025, 10, 24, 12, 33, 43),
        dt.datetime(2025, 9, 1, 10, 0, 0, 500000),
    ]


def test_timestamps_reject_other_text_as_null(spark):
    bad = ["1756771021", "09/01/2025 08:19", "0000-00-00 00:00:00", "2025-02-30 00:00:00",
           "2025-09-01", "pending", "not a date", "N/A", "", None, "2025-09-01 25:00:00"]
    assert one_col(spark, bad, parse_utc_timestamp) == [None] * len(bad)


def test_timestamps_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-01 05:00:00",)], "s string")
        micros = df.select(F.unix_micros(parse_utc_timestamp("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 1, 1, 5, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_numbers_keep_big_and_scientific_values(spark):
    got = one_col(spark, ["400000000000000000000", "1.2345E18", "1.2345E+18", "0E-9", "0.0",
                          "-1", " 21000.0 ", "9992475121028910941"], parse_number)
    assert got == [4e20, 1.2345e18, 1.2345e18, 0.0, 0.0, -1.0, 21000.0, 9.992475121028911e18]


def test_numbers_reject_junk_nan_and_infinity(spark):
    bad = ["oops", "0x1bc16d674ec80000", "1,000,000", "NaN", "inf", "Infinity", "-", "", None,
           "21k", "1e9 wei", "fast", "1e400"]
    assert one_col(spark, bad, parse_number) == [None] * len(bad)


def test_addresses_normalize_case_and_unicode_space(spark):
    # Made-up addresses padded with tab, no-break space and em space.
    got = one_col(spark, [" 0xAA ", "\t0XBB ", "  0xCc", "   ", "", None, "0x a b"],
                  normalize_address)
    assert got == ["0xaa", "0xbb", "0xcc", None, None, None, "0x a b"]
    again = one_col(spark, got, normalize_address)
    assert again == got


def test_pseudonym_matches_known_digest(spark):
    got = one_col(spark, ["0xabc", " 0XABC ", None], lambda c: pseudonym(c, "test-salt"))
    assert got[0] == "3ee9594dd6ffc99ce056c3f624cc76d5e93acae83af0c2436c886a8de3064757"
    assert got[1] == got[0]
    assert got[2] is None


def test_wallet_key_and_label(spark):
    import hashlib

    w = "3ee9594dd6ffc99ce056c3f624cc76d5e93acae83af0c2436c886a8de3064757"
    key = one_col(spark, [w], wallet_key)[0]
    assert key == w[:16] + "_" + hashlib.sha1(w.encode()).hexdigest()
    assert len(key) == 57
    assert one_col(spark, [w], wallet_label)[0] == w[:16] + "..."


def test_rounding_is_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.285,), (1.005,), (94.995,), (99.999999,)], "x double")
    got = [r[0] for r in df.select(round2_half_even("x")).collect()]
    assert got == [0.12, 0.28, 1.0, 95.0, 100.0]
