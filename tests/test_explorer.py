"""Explorer queries on made-up wallets: prefix search, activity sides and KPIs."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators.explorer import wallet_activity, wallet_kpis, wallet_prefix_search, wallet_summary
from ledgerlens.operators.watchlist import wallet_set

T0 = dt.datetime(2025, 10, 1)


@pytest.fixture(scope="module")
def scored(spark):
    # Made-up pseudonyms; t3 is a self-transfer and t5 has no receiver.
    rows = [("t1", T0, "aa01", "bb02", 1.0, 10.0), ("t2", T0 + dt.timedelta(hours=1), "bb02", "aa01", 2.0, 90.0),
            ("t3", T0 + dt.timedelta(hours=2), "aa01", "aa01", 3.0, None), ("t4", None, "cc03", "bb02", 4.0, 50.0),
            ("t5", T0, "ab04", None, 5.0, 20.0)]
    return spark.createDataFrame(rows, "transaction_hash string, block_timestamp timestamp, from_address_hashed string, "
                                       "to_address_hashed string, value_eth double, risk_score double")


def test_prefix_search_ignores_case_and_counts_both_roles(scored):
    got = {r[0]: (r[1], r[2]) for r in wallet_prefix_search(scored, "  A ").collect()}
    assert got == {"aa01": (2, 2), "ab04": (1, 0)}
    assert len(wallet_prefix_search(scored, "").collect()) == 4


@pytest.mark.parametrize("side,expect", [
    ("sent", {("aa01", "t1", "sent"), ("aa01", "t3", "sent")}),
    ("received", {("aa01", "t2", "received"), ("aa01", "t3", "received")}),
    ("both", {("aa01", "t1", "sent"), ("aa01", "t2", "received"), ("aa01", "t3", "sent")}),
])
def test_activity_sides_list_each_pair_once(spark, scored, side, expect):
    got = {(r[0], r[1], r[2]) for r in wallet_activity(scored, wallet_set(spark, [" AA01 "]), side).collect()}
    assert got == expect


def test_activity_rejects_unknown_side(spark, scored):
    with pytest.raises(ValueError):
        wallet_activity(scored, wallet_set(spark, ["aa01"]), "all")


def test_kpis_keep_wallets_without_activity(spark, scored):
    wallets = wallet_set(spark, ["aa01", "zz99"])
    got = {r[0]: tuple(r[1:]) for r in wallet_kpis(wallet_activity(scored, wallets, "both"), wallets).collect()}
    assert got["aa01"] == (3, 50.0, 90.0, T0 + dt.timedelta(hours=2))
    assert got["zz99"] == (0, None, None, None)


def test_summary_counts_a_self_transfer_in_both_roles_and_averages_it_once(scored):
    got = {r[0]: tuple(r[1:]) for r in wallet_summary(scored).collect()}
    assert got["aa01"] == (2, 2, 50.0, 90.0)
    assert got["bb02"] == (1, 2, 50.0, 90.0)
