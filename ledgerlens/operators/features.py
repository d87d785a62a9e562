"""Per-transaction and per-wallet behavioural features.

The nine model features, in their fixed order, are value in ether, fee,
UTC hour, the sender's and receiver's timestamped transaction counts, the
value's z-score against the sender's history, gas, gas price and the seconds
since the sender's previous transaction.

Busy wallets are the hard part at scale: one exchange can send a tenth of all
rows. Rows are therefore dealt out by sender, those of busy senders by (sender, time bucket). Each
bucket is summed up in one small row that holds its share of the sender's statistics and its last
time; over these rows the statistics are merged, and each bucket learns the last time
of the sender's bucket before it. So one shuffle of the rows serves all
sender features, and a busy sender is split over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import pack_hex, pseudonym, unpack_hex
from ledgerlens.session import materialize
from ledgerlens.sources.transactions import ADDRESS_HEADERS, REQUIRED_COLUMNS

FEATURE_COLUMNS = [
    "value_eth", "tx_fee", "hour",
    "from_address_hashed_tx_count", "to_address_hashed_tx_count",
    "value_z_score", "gas", "gas_price", "time_since_last_sender_tx",
]

SCORED_BASE_COLUMNS = [
    "transaction_hash", "block_timestamp", "value", "gas", "gas_price", "block_number",
    "input_data", "ingested_at", "source_file",
]

FEATURE_TABLE_COLUMNS = SCORED_BASE_COLUMNS + [
    "from_address_hashed", "to_address_hashed", "value_eth", "tx_fee", "hour",
    "from_address_hashed_tx_count", "to_address_hashed_tx_count", "sender_mean",
    "sender_std", "value_z_score", "time_since_last_sender_tx",
]

# Width of the time buckets that split a sender's history, in seconds.
DEFAULT_BUCKET_SECONDS = 3600
# Senders with more rows than this are split into time buckets; all rows of another fit one task.
BUSY_ROWS = 100_000
# Rows without a timestamp or sender are spread over this many buckets so
# they never gather in one task.
UNTIMED_SPREAD = 64

SENDER = "from_address_hashed"
RECEIVER = "to_address_hashed"


def pseudonymize(tx: DataFrame, salt: str, keep_addresses: bool = False) -> DataFrame:
    """Replace plain addresses by salted SHA-256 pseudonyms."""
    out = tx.withColumns({
        SENDER: pseudonym("from_address", salt),
        RECEIVER: pseudonym("to_address", salt),
    })
    return out if keep_addresses else out.drop("from_address", "to_address")


def add_row_features(tx: DataFrame) -> DataFrame:
    """Row-local features: value in ether, fee in wei and UTC hour."""
    return tx.withColumns({
        "value_eth": F.col("value") / F.lit(1e18),
        "tx_fee": F.col("gas") * F.col("gas_price"),
        "hour": F.hour("block_timestamp"),
    })


def receiver_tx_counts(df: DataFrame) -> DataFrame:
    """Timestamped transactions per receiver, aggregated map-side before the shuffle."""
    return (df.where(F.col(RECEIVER).isNotNull())
            .groupBy(RECEIVER)
            .agg(F.count("block_timestamp").alias("to_address_hashed_tx_count")))


def sender_value_stats(df: DataFrame) -> DataFrame:
    """Per sender: count, mean and sample deviation of its values in ether.

    All the sender's rows count, whatever their time. The mean is NULL
    without values and the deviation NULL with fewer than two.
    """
    return (df.where(F.col(SENDER).isNotNull())
            .groupBy(SENDER)
            .agg(F.count("value_eth").alias("n_values"),
                 F.avg("value_eth").alias("sender_mean"),
                 F.stddev_samp("value_eth").alias("sender_std")))


def _busy_senders(df: DataFrame, busy_rows: int) -> DataFrame:
    """The senders with more than ``busy_rows`` rows: few, whatever the size of the table."""
    counts = df.where(F.col(SENDER).isNotNull()).groupBy(SENDER).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > int(busy_rows)).select(SENDER, F.lit(True).alias("_busy"))


def _bucketed(df: DataFrame, bucket_seconds: int, busy: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``; only senders in ``busy`` are split, or all without it."""
    width = int(bucket_seconds) * 1_000_000
    spread = -1 - F.pmod(F.xxhash64("transaction_hash"), F.lit(UNTIMED_SPREAD))
    timed = F.col("block_timestamp").isNotNull() & F.col(SENDER).isNotNull()
    bucket = F.when(timed, F.floor(F.unix_micros("block_timestamp") / F.lit(width))).otherwise(spread).cast("bigint")
    if busy is None:
        return df.withColumn("_bucket", bucket)
    whole = F.col(SENDER).isNotNull() & F.col("_busy").isNull()
    return (df.join(F.broadcast(busy), on=SENDER, how="left")
            .withColumn("_bucket", F.when(whole, F.lit(0)).otherwise(bucket)).drop("_busy"))


def _sender_bucket_stats(rows: DataFrame) -> DataFrame:
    """Partial statistics per (sender, bucket), combined over the sender's buckets.

    Means and deviations merge exactly from per-bucket counts, means and
    second moments, so a sender's statistics do not depend on the bucketing.
    ``_before`` is the sender's last time in any earlier bucket.
    """
    parts = (rows.where(F.col(SENDER).isNotNull())
             .groupBy(SENDER, "_bucket")
             .agg(F.count("block_timestamp").alias("_n_ts"),
                  F.max("block_timestamp").alias("_last"),
                  F.count("value_eth").alias("_n_v"),
                  F.sum("value_eth").alias("_sum_v"),
                  F.avg("value_eth").alias("_mean_b"),
                  F.var_pop("value_eth").alias("_var_b"),
                  F.min("value_eth").alias("_min_v"),
                  F.max("value_eth").alias("_max_v")))
    whole = Window.partitionBy(SENDER)
    earlier = whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    n_v = F.sum("_n_v").over(whole)
    mean = F.try_divide(F.sum("_sum_v").over(whole), n_v)
    combined = parts.select(
        SENDER, "_bucket", "_n_v", "_mean_b", "_var_b",
        F.sum("_n_ts").over(whole).alias("from_address_hashed_tx_count"),
        n_v.alias("_n_values"),
        mean.alias("sender_mean"),
        F.min("_min_v").over(whole).alias("_vmin"),
        F.max("_max_v").over(whole).alias("_vmax"),
        F.max("_last").over(earlier).alias("_before"),
    )
    m2_part = F.col("_n_v") * F.col("_var_b") + F.col("_n_v") * F.pow(F.col("_mean_b") - F.col("sender_mean"), 2)
    m2 = F.sum(F.when(F.col("_n_v") > 0, m2_part)).over(whole)
    return combined.select(
        SENDER, "_bucket", "from_address_hashed_tx_count", "sender_mean", "_vmin", "_vmax", "_before",
        F.when(F.col("_n_values") >= 2, F.sqrt(m2 / (F.col("_n_values") - 1))).alias("sender_std"),
    )


def _finite(c):
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def value_z_score(value: Column, mean: Column, std: Column, lowest: Column, highest: Column) -> Column:
    """A value against its sender's values; 0 where that is undefined, infinite, or the values are all equal."""
    z = F.try_divide(value - mean, std)
    known = value.isNotNull() & std.isNotNull() & (std != 0) & (lowest != highest) & z.isNotNull()
    return F.when(known & _finite(z), z).otherwise(F.lit(0.0))


def add_wallet_features(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, stored: bool = True,
                        busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Attach row features, wallet counts, sender statistics, value z-score and sender time gap.

    ``df`` holds one row per transaction with pseudonyms and a packed hash.
    NULL wallets never form a group: their counts and statistics are NULL
    and their z-score and gap are 0. ``df`` is stored once first: the bucket
    summaries, receiver counts and rows are separate passes, and each would
    otherwise redo the scan, parsing and deduplication behind it. Without
    ``stored`` no file is written and those steps run again for each pass, as suits one uploaded file;
    every sender is then split, which saves the pass that finds busy ones.
    """
    if stored:
        df = materialize(df)
    busy = _busy_senders(df, busy_rows) if stored else None
    stats = _sender_bucket_stats(_bucketed(add_row_features(df), bucket_seconds, busy))
    rows = _bucketed(df.join(receiver_tx_counts(df), on=RECEIVER, how="left"), bucket_seconds, busy)
    # Row features follow from other columns, so they are not shuffled.
    joined = add_row_features(rows.join(stats, on=[SENDER, "_bucket"], how="left"))
    timed = F.col(SENDER).isNotNull() & F.col("block_timestamp").isNotNull()
    # Untimed rows sort first, so the first timed row of a bucket finds no time before it here.
    within = F.lag("block_timestamp").over(Window.partitionBy(SENDER, "_bucket").orderBy("block_timestamp", unpack_hex("transaction_hash")))
    gap = (F.unix_micros("block_timestamp") - F.unix_micros(F.coalesce(within, F.col("_before")))) / F.lit(1e6)
    return joined.withColumns({
        "value_z_score": value_z_score(*map(F.col, ("value_eth", "sender_mean", "sender_std", "_vmin", "_vmax"))),
        "time_since_last_sender_tx": F.when(timed, F.coalesce(gap, F.lit(0.0))).otherwise(F.lit(0.0)),
    }).drop("_bucket", "_vmin", "_vmax", "_before")


def build_features(tx: DataFrame, salt: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                   keep_addresses: bool = False, stored: bool = True, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Typed transactions to the feature table, without plain addresses.

    Columns that no feature needs may be wide (call data), so features are built without
    them; ``scored_in_time_order`` joins them back where a report lists them.
    """
    base = pseudonymize(tx.select(*REQUIRED_COLUMNS), salt, keep_addresses=keep_addresses)
    # Wallets are shuffled as digests, which take half the room of their hexadecimal text; so are hashes.
    digests = base.withColumns({c: F.unhex(c) for c in (SENDER, RECEIVER)} | {"transaction_hash": pack_hex("transaction_hash")})
    out = add_wallet_features(digests, bucket_seconds, stored, busy_rows).withColumns(
        {c: F.lower(F.hex(c)) for c in (SENDER, RECEIVER)} | {"transaction_hash": unpack_hex("transaction_hash")})
    first = [c for c in FEATURE_TABLE_COLUMNS if c in out.columns]
    return out.select(*first, *[c for c in out.columns if c not in first])


# Columns of a scored table that hold hexadecimal text, and those that follow from others of the same row.
HEX_COLUMNS = ["transaction_hash", SENDER, RECEIVER, "input_data"]
ROW_FEATURES = ["value_eth", "tx_fee", "hour"]


def narrowed(scored: DataFrame) -> DataFrame:
    """A scored table as it is shuffled and stored between steps: hexadecimal text packed, row features left out."""
    return scored.withColumns({c: pack_hex(c) for c in HEX_COLUMNS if c in scored.columns}).drop(*ROW_FEATURES)


def widened(narrow: DataFrame) -> DataFrame:
    """The scored table that ``narrowed`` was given, with its row features last."""
    return add_row_features(narrow.withColumns({c: unpack_hex(c) for c in HEX_COLUMNS if c in narrow.columns}))


def scored_in_time_order(scored: DataFrame, landed: DataFrame) -> DataFrame:
    """A scored table in time order, with the other columns of the typed transactions; plain addresses stay out.

    ``landed`` may hold several deliveries of a transaction, of which the latest counts. A landed column
    that bears the name of a computed one is called ``input_<name>``.

    Landed columns may be wide (call data), so they are shuffled only once: the rows of both tables are dealt out
    by ranges of time and hash, where those of one transaction meet, and come out in order.
    """
    others = [c for c in landed.columns if c not in REQUIRED_COLUMNS and c not in ADDRESS_HEADERS]
    others.sort(key=lambda c: c != "ingested_at")  # first, as the greatest row is taken
    named = {c: f"input_{c}" if c in scored.columns else c for c in others}
    texts = {c for c, kind in landed.dtypes if kind == "string"}
    narrow, key = narrowed(scored), ["block_timestamp", "transaction_hash"]
    computed = [c for c in narrow.columns if c not in key]
    rows = narrow.select(*key, F.struct(*[F.col(f"`{c}`") for c in computed]).alias("_scored"))
    columns = [(pack_hex(f"`{c}`") if c in texts else F.col(f"`{c}`")).alias(named[c]) for c in others]
    deliveries = landed.select("block_timestamp", pack_hex("transaction_hash").alias("transaction_hash"), F.struct(F.lit(True).alias("_landed"), *columns).alias("_landed"))
    time, text = F.col("block_timestamp").asc_nulls_last(), unpack_hex("transaction_hash")
    met = (rows.unionByName(deliveries, allowMissingColumns=True).repartitionByRange(time, text)
           .groupBy("block_timestamp", text.alias("transaction_hash")).agg(F.max("_scored").alias("_scored"), F.max("_landed").alias("_landed"))
           .where(F.col("_scored").isNotNull())  # else an older delivery with another time
           .sortWithinPartitions(time, "transaction_hash"))
    found = met.select(*key, *[(unpack_hex(f"_scored.{c}") if c in HEX_COLUMNS else F.col(f"_scored.`{c}`")).alias(c) for c in computed],
                       *[(unpack_hex(f"_landed.`{named[c]}`") if c in texts else F.col(f"_landed.`{named[c]}`")).alias(named[c]) for c in others])
    return add_row_features(found).select(*[F.col(f"`{c}`") for c in [*scored.columns, *(named[c] for c in landed.columns if c in named)]])


def feature_matrix(features: DataFrame, key: str = "transaction_hash") -> DataFrame:
    """The nine model features as doubles, NULL set to 0, in the model's order."""
    return features.select(
        key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
