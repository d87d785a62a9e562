"""Features and heuristic risk on the made-up edge transactions, and plan properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import pack_hex, unpack_hex
from ledgerlens.operators import features
from ledgerlens.operators.features import FEATURE_COLUMNS, build_features, feature_matrix
from ledgerlens.operators.scoring import heuristic_risk
from ledgerlens.operators.watchlist import deep_dive, watchlist_with_levels
from ledgerlens.sources.transactions import ingest_transactions, resolve_header_aliases
from tests.edge_rows import edge_frame

SALT = "test-salt"

# id: value_eth, tx_fee, hour, sender count, receiver count, z, gap, heuristic risk
EXPECTED = {
    "t1": (1.0, 2.1e13, 0, 3, 2, -1.0, 0.0, 100.0),
    "t2": (2.0, 2.1e13, 0, 3, 2, 0.0, 12.0, 0.0),
    "t3": (3.0, 2.1e13, 0, 3, 1, 1.0, 0.0, 100.0),
    "t4": (0.0, 3e19, 5, 1, 0, 0.0, 0.0, 66.67),
    "t5": (400.0, 0.0, 0, 1, 2, 0.0, 0.0, 0.0),
    "t6": (400.0, 2.1e13, 23, 1, 2, 0.0, 0.0, 0.0),
    "t7": (0.0, 2.1e13, 23, 0, 2, 0.0, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def scored(spark):
    tx = ingest_transactions(resolve_header_aliases(edge_frame(spark)))
    return heuristic_risk(build_features(tx, SALT)).cache()


def test_feature_matrix_matches_hand_computed_values(scored):
    rows = {r["transaction_hash"]: r for r in feature_matrix(scored).collect()}
    risk = {r["transaction_hash"]: r["risk_score"] for r in scored.collect()}
    for tx, exp in EXPECTED.items():
        r = rows[tx]
        got = (r.value_eth, r.tx_fee, r.hour, r.from_address_hashed_tx_count,
               r.to_address_hashed_tx_count, r.value_z_score, r.gas * 0 + r.time_since_last_sender_tx)
        for g, e in zip(got, exp[:7]):
            assert g == pytest.approx(e, rel=1e-9, abs=1e-12), (tx, got, exp)
        assert risk[tx] == exp[7], tx


def test_reports_keep_nulls_that_the_matrix_zero_fills(scored):
    r = {x["transaction_hash"]: x for x in scored.collect()}
    assert r["t7"]["from_address_hashed"] is None and r["t7"]["from_address_hashed_tx_count"] is None
    assert r["t4"]["to_address_hashed"] is None and r["t4"]["to_address_hashed_tx_count"] is None
    assert r["t5"]["block_timestamp"] is None and r["t5"]["tx_fee"] is None
    assert r["t4"]["sender_std"] is None and r["t6"]["sender_std"] == 0.0
    assert "from_address" not in scored.columns and "to_address" not in scored.columns


def test_watchlist_levels_and_deep_dive(spark, scored):
    aa = spark.createDataFrame([("0xaa",), ("0xbb",)], "a string").select(
        F.sha2(F.concat("a", F.lit(SALT)), 256).alias("h")).collect()
    h_aa, h_bb = aa[0][0], aa[1][0]
    wl = {r["wallet_hash"]: (r["risky_tx_count"], r["risk_level"])
          for r in watchlist_with_levels(scored, 95).collect()}
    assert wl == {h_aa: (3, "High"), h_bb: (1, "Low")}
    deep = {r["transaction_hash"]: (r["direction"], r["risky_tx_count"])
            for r in deep_dive(scored, watchlist_with_levels(scored, 95)).collect()}
    assert deep == {"t1": ("sent", 3), "t2": ("sent", 3), "t3": ("sent", 3), "t4": ("sent", 1),
                    "t5": ("received", 0)}


def test_empty_reports_keep_schema(scored):
    wl = watchlist_with_levels(scored, 101)
    assert wl.count() == 0 and wl.columns == ["wallet_hash", "risky_tx_count", "risk_level"]
    deep = deep_dive(scored, wl)
    assert deep.count() == 0 and deep.columns[-2:] == ["direction", "risky_tx_count"]


def test_features_do_not_depend_on_partitioning_or_bucket_width(spark, sf001):
    from ledgerlens.plans.common import transactions

    tx = transactions(spark, sf001).cache()
    keep = ["transaction_hash", *FEATURE_COLUMNS, "sender_mean", "sender_std"]

    def rows(df):
        return {r[0]: tuple(None if v is None else float(v) for v in r[1:]) for r in df.select(*keep).collect()}

    def close(x, y):
        if x.keys() != y.keys():
            return False
        for k in x:
            for u, v in zip(x[k], y[k]):
                if (u is None) != (v is None) or (u is not None and not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)):
                    return False
        return True

    a = rows(build_features(tx, SALT))
    b = rows(build_features(tx.repartition(3), SALT, bucket_seconds=86400, busy_rows=0))
    c = rows(build_features(tx.repartition(17), SALT, bucket_seconds=60, busy_rows=0))
    d = rows(build_features(tx, SALT, busy_rows=2))  # some senders are split, others are not
    assert close(a, b) and close(a, c) and close(a, d)


def test_only_busy_senders_are_split(spark):
    tx = spark.sql("""SELECT CAST(id AS string) AS transaction_hash, unhex(if(id < 8, 'aa', 'bb')) AS from_address_hashed,
                      timestamp_seconds(id * 7200) AS block_timestamp FROM range(10)""")
    found = features._bucketed(tx, 3600, features._busy_senders(tx, 5)).groupBy(F.hex("from_address_hashed")).agg(F.count_distinct("_bucket"))
    assert dict(map(tuple, found.collect())) == {"AA": 8, "BB": 1}


def test_packed_text_comes_back_and_hexadecimal_text_takes_half_the_room(spark):
    texts = ["", "0x", "0xab01", "0xAB01", "0xabc", "ab01", "abc", "0xab\n", "é🙂", "x" * 9, None, "0x" + "ab" * 20_000]
    df = spark.createDataFrame([*enumerate(texts)], "id int, text string").withColumn("packed", pack_hex("text"))
    found = df.select("id", unpack_hex("packed"), F.length("packed")).orderBy("id").collect()
    assert [r[1] for r in found] == texts
    assert found[2][2] == 3 and found[5][2] == 3 and found[-1][2] == 20_001


def test_feature_plan_has_no_python_and_no_unpartitioned_window(spark, sf001):
    from ledgerlens.plans.common import transactions

    df = build_features(transactions(spark, sf001), SALT)
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not any("Python" in line or "ArrowEval" in line for line in plan)
    # The only single-task step allowed is over the table of range partitions.
    for i, line in enumerate(plan):
        if "Exchange SinglePartition" in line:
            assert "key=[_pid" in plan[i + 1], plan[i + 1]


def test_wallets_are_stored_as_digests_between_the_steps(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(features, "materialize", lambda df: stored.append(df) or df)
    built = build_features(ingest_transactions(resolve_header_aliases(edge_frame(spark))), SALT)
    assert [stored[0].schema[c].dataType.typeName() for c in ("from_address_hashed", "to_address_hashed")] == ["binary"] * 2
    assert all(r[0] is None or len(r[0]) == 64 and r[0] == r[0].lower() for r in built.select("from_address_hashed").collect())
