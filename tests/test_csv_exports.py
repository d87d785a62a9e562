"""CSV exports with different headers: every text survives, every column is kept, every delivery counts."""

from __future__ import annotations

import os

import pytest

from ledgerlens.operators.features import build_features, scored_in_time_order
from ledgerlens.plans.reports import score_csv_exports
from ledgerlens.sources.sinks import read_report, write_report
from ledgerlens.sources.transactions import ingest_transactions, latest_required, load_exports, read_typed_exports

# Text made up for the test: each value would be damaged by some usual CSV setting.
TEXTS = ['say "hi", ok', " outer ", "two\nlines", "a\r\nb", "back\\slash\\", '"', '\\"q\\"', "#no comment", "é🙂", "\t"]


def write_lines(folder: str, name: str, *lines: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return path


def test_text_survives_a_written_report(spark, workdir):
    df = spark.createDataFrame([*enumerate(TEXTS), (98, ""), (99, None)], "id int, text string")
    path = write_report(df, f"{workdir}/report", "csv")
    found = {r.id: r.text for r in read_report(spark, path, "csv", df.schema).collect()}
    assert found == {**dict(enumerate(TEXTS)), 98: None, 99: None}


@pytest.fixture()
def exports(workdir):
    return [
        write_lines(workdir, "chain.csv", "transaction_hash,block_timestamp,from_address,to_address,value,gas,gas_price,ingested_at,block_number",
                    "0x1,2025-09-01 00:00:00,0xA,0xB,1e18,21000,5,2025-09-01 01:00:00.000001Z,7",
                    "0x1,2025-09-01 00:00:00,0xA,0xB,1e18,21000,6,2025-09-02 01:00:00Z,no number",
                    "0x2,2025-09-01 00:01:00,0xA,0xB,3e18,21000,5,2025-09-01 01:00:00Z,8"),
        # Another order of columns, aliases instead of names, and one hash that the first file holds as well.
        write_lines(workdir, "upload.csv", "memo,gas,gas_price,amount,to,from,timestamp,tx_hash,hour",
                    '"a ""b"",\nc ",21000,5,2e18,0xB,0xa,2025-09-01 00:02:00,0x3,late',
                    "other,1,1,1,0xB,0xA,2025-09-01 00:00:00,0x2,"),
        write_lines(workdir, "third.csv", "hash,time,from,to,value_wei,gas,gas_price", "0x4,2025-09-03T00:00:00Z,,0xB,5e18,21000,9"),
    ]


def test_headers_are_mapped_for_each_file(spark, exports):
    for order in (exports, exports[::-1]):
        rows = {r.transaction_hash: r.asDict() for r in load_exports(spark, order).collect()}
        assert set(rows) == {"0x1", "0x2", "0x3", "0x4"}
        assert rows["0x1"]["gas_price"] == 6 and rows["0x1"]["block_number"] is None
        assert rows["0x2"]["value"] == 3e18 and rows["0x2"]["memo"] is None  # a row that was ingested wins over one that was not
        assert rows["0x3"]["memo"] == 'a "b",\nc ' and rows["0x3"]["value"] == 2e18 and rows["0x3"]["tx_hash"] == "0x3"
        assert rows["0x4"]["from_address"] is None and rows["0x4"]["value_wei"] == "5e18"
        assert not {"from", "to"} & set(rows["0x4"])


def test_exports_are_scored_together_with_all_their_columns(spark, exports, workdir):
    scored = score_csv_exports(spark, exports, f"{workdir}/out", "salt")
    rows = {r.transaction_hash: r for r in scored.collect()}
    assert len(rows) == 4 and not {"from", "to", "from_address", "to_address"} & set(scored.columns)
    assert rows["0x3"].memo == 'a "b",\nc ' and rows["0x3"].hour == 0 and rows["0x3"].input_hour == "late"
    assert rows["0x3"].from_address_hashed_tx_count == 3 and rows["0x3"].time_since_last_sender_tx == 60
    assert rows["0x1"].ingested_at.isoformat().startswith("2025-09-02")
    for report in ("top_alerts", "watchlist", "deep_dive"):
        assert read_report(spark, f"{workdir}/out/{report}", "csv").columns


def test_nothing_risky_still_writes_headers(spark, exports, workdir):
    score_csv_exports(spark, exports, f"{workdir}/out", "salt", threshold=101)
    assert read_report(spark, f"{workdir}/out/watchlist", "csv").columns == ["wallet_hash", "risky_tx_count", "risk_level"]
    assert "direction" in read_report(spark, f"{workdir}/out/deep_dive", "csv").columns


def test_a_file_without_a_required_column_fails(spark, exports, workdir):
    exports.append(write_lines(workdir, "short.csv", "hash,time,from,to,gas,gas_price", "0x5,,,,,"))
    with pytest.raises(ValueError, match="'value'"):
        load_exports(spark, exports)
    with pytest.raises(FileNotFoundError):
        load_exports(spark, [f"{workdir}/none.csv"])


def test_a_row_without_ingestion_time_keeps_its_values(spark):
    row = ("0x1", "2025-09-01 00:00:00", "0xa", "0xb", "7", "1", "2")
    raw = spark.createDataFrame([(*row, None)], "transaction_hash string, block_timestamp string, from_address string, to_address string, "
                                                "value string, gas string, gas_price string, ingested_at timestamp")
    found = ingest_transactions(raw).first()
    assert (found.value, found.from_address, found.gas_price) == (7, "0xa", 2)


def test_landed_columns_are_shuffled_once(spark, workdir):
    header = "hash,time,from,to,value,gas,gas_price,ingested_at,note"
    lines = ["b,2025-09-01 00:02:00,0xA,0xB,1,1,1,2025-09-01 01:00:00Z,old",  # delivered again with an earlier time
             "b,2025-09-01 00:01:00,0xA,0xB,2,1,1,2025-09-02 01:00:00Z,new",
             "0xc,2025-09-01 00:01:00,0xA,0xB,3,1,1,2025-09-01 01:00:00Z,",
             "Z,,0xA,0xB,4,1,1,,untimed", "0xa,,0xA,0xB,5,1,1,2025-09-01 01:00:00Z,first untimed",
             "a,2025-09-01 00:00:00,0xA,0xB,6,1,1,,first"]
    typed = read_typed_exports(spark, [write_lines(workdir, "made_up.csv", header, *lines)])
    found = scored_in_time_order(build_features(latest_required(typed), "salt"), typed)
    assert [(r.transaction_hash, r.value, r.note) for r in found.collect()] == [
        ("a", 6, "first"), ("0xc", 3, None), ("b", 2, "new"), ("0xa", 5, "first untimed"), ("Z", 4, "untimed")]
    path = write_report(build_features(latest_required(typed), "salt"), f"{workdir}/features")
    plan = scored_in_time_order(read_report(spark, path), typed)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_only_long_csv_reports_are_compressed(spark, exports, workdir):
    score_csv_exports(spark, exports, f"{workdir}/out", "salt")
    for report, ending in {"scored": ".csv.gz", "deep_dive": ".csv.gz", "top_alerts": ".csv", "watchlist": ".csv"}.items():
        files = [f for f in os.listdir(f"{workdir}/out/{report}") if f.startswith("part-")]
        assert files and all(f.endswith(ending) for f in files)
