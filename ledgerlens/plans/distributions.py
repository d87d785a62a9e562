"""Distribution jobs over saved scores: the tables behind the risk charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import distributions as D
from ledgerlens.operators.watchlist import TOP_K, top_risky
from ledgerlens.plans.common import SAVED_CTE, saved_scores
from ledgerlens.session import materialize

SAVED_WITH = f"WITH {SAVED_CTE}"


def risk_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Counts of saved risk in 30 equal-width bins between the observed extremes."""
    return D.histogram(materialize(saved_scores(spark, data_dir)), "risk_score", bins)


def _histogram_sql(source: str, bins: int, lo: str | None = None, hi: str | None = None) -> str:
    observed = f"SELECT min(risk_score) AS lo, max(risk_score) AS hi FROM {source} WHERE risk_score IS NOT NULL"
    fixed = f"SELECT CAST({lo} AS DOUBLE) AS lo, CAST({hi} AS DOUBLE) AS hi"
    return f"""r AS ({observed if lo is None else fixed}),
rr AS (SELECT CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
              CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM r WHERE lo IS NOT NULL),
w AS (SELECT lo, (hi - lo) / {bins} AS width, hi FROM rr),
c AS (SELECT CAST(least(floor((risk_score - w.lo) / w.width) + 1, {bins}) AS INTEGER) AS bin, count(*) AS n
      FROM {source}, w WHERE risk_score IS NOT NULL AND risk_score >= w.lo AND risk_score <= w.hi GROUP BY 1)
SELECT CAST(g.bin AS INTEGER) AS bin, w.lo + (g.bin - 1) * w.width AS lo, w.lo + g.bin * w.width AS hi,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM w, range(1, {bins} + 1) g(bin) LEFT JOIN c ON c.bin = g.bin"""


RISK_HISTOGRAM_SQL = f"{SAVED_WITH}, {_histogram_sql('scores', 30)}"


def risk_density(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of saved risk on a 200-point grid."""
    return D.kernel_density(saved_scores(spark, data_dir), "risk_score", points)


def _density_sql(keys: str, points: int, reach: float, filt: str) -> str:
    k_sel = f"{keys}, " if keys else ""
    k_grp = f"GROUP BY {keys}" if keys else ""
    k_join = f"USING ({keys})" if keys else "ON true"
    return f"""v AS (SELECT {k_sel}risk_score FROM scores WHERE risk_score IS NOT NULL {filt}),
st AS (SELECT {k_sel}count(*) AS n, stddev_samp(risk_score) * pow(count(*), -0.2) AS h,
              min(risk_score) AS mn, max(risk_score) AS mx FROM v {k_grp}),
ok AS (SELECT *, mn - {reach} * h AS x0, mx + {reach} * h AS x1 FROM st WHERE n >= 2 AND h > 0),
g AS (SELECT ok.*, p.point, x0 + (p.point - 1) * ((x1 - x0) / {points - 1}) AS x
      FROM ok, range(1, {points} + 1) p(point))
SELECT {k_sel}CAST(point AS INTEGER) AS point, x,
       sum(exp(-((x - risk_score) / h) * ((x - risk_score) / h) / 2) / (n * h * sqrt(2 * pi()))) AS density
FROM g JOIN v {k_join} GROUP BY {k_sel}point, x"""


RISK_DENSITY_SQL = f"{SAVED_WITH}, {_density_sql('', 200, 3.0, '')}"


def risk_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: quartiles, whiskers and outlier count of saved risk."""
    return D.box_stats(saved_scores(spark, data_dir), "hour", "risk_score")


RISK_BOX_BY_HOUR_SQL = f"""{SAVED_WITH}, v AS (
  SELECT hour, risk_score FROM scores WHERE risk_score IS NOT NULL AND hour IS NOT NULL),
q AS (SELECT hour, count(*) AS n, quantile_cont(risk_score, 0.25) AS q1,
             quantile_cont(risk_score, 0.5) AS median, quantile_cont(risk_score, 0.75) AS q3
      FROM v GROUP BY hour),
wk AS (SELECT q.hour, min(CASE WHEN risk_score >= q1 - 1.5 * (q3 - q1) THEN risk_score END) AS lo,
              max(CASE WHEN risk_score <= q3 + 1.5 * (q3 - q1) THEN risk_score END) AS hi
       FROM v JOIN q USING (hour) GROUP BY q.hour),
o AS (SELECT hour, CAST(sum(CASE WHEN risk_score < lo OR risk_score > hi THEN 1 ELSE 0 END) AS BIGINT) AS outliers
      FROM v JOIN wk USING (hour) GROUP BY hour)
SELECT CAST(hour AS INTEGER) AS hour, n, q1, median, q3, lo, hi, outliers
FROM q JOIN wk USING (hour) JOIN o USING (hour)"""


def risk_density_by_hour(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Kernel density of saved risk for each UTC hour (the violin)."""
    return D.kernel_density_by(saved_scores(spark, data_dir), "hour", "risk_score", points)


RISK_DENSITY_BY_HOUR_SQL = f"{SAVED_WITH}, {_density_sql('hour', 100, 2.0, 'AND hour IS NOT NULL')}"


def value_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and risk of every saved transaction where both are known."""
    return D.value_vs_risk(saved_scores(spark, data_dir))


VALUE_VS_RISK_SQL = f"""{SAVED_WITH} SELECT transaction_hash, value_eth, risk_score FROM scores
WHERE risk_score IS NOT NULL AND value_eth IS NOT NULL"""


def sampled_value_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample (seed 42) of the value and risk pairs."""
    return D.sampled(D.value_vs_risk(saved_scores(spark, data_dir)), 0.01, 42)


def risk_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar hour holding rows: count, mean and maximum saved risk."""
    return D.risk_over_time(saved_scores(spark, data_dir), "1 hour")


RISK_OVER_TIME_SQL = f"""{SAVED_WITH}
SELECT date_trunc('hour', block_timestamp) AS bucket_start, count(*) AS n, avg(risk_score) AS avg_risk,
       max(risk_score) AS max_risk
FROM scores WHERE risk_score IS NOT NULL AND block_timestamp IS NOT NULL GROUP BY 1"""


def top_alert_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk of the top 100 alerts in ten fixed bins over 0..100."""
    alerts = top_risky(saved_scores(spark, data_dir), TOP_K)
    return D.histogram(alerts, "risk_score", 10, lo=0.0, hi=100.0)


TOP_ALERT_DISTRIBUTION_SQL = f"""{SAVED_WITH}, alerts AS (
  SELECT risk_score FROM scores WHERE risk_score IS NOT NULL ORDER BY risk_score DESC, transaction_hash LIMIT 100),
{_histogram_sql('alerts', 10, '0.0', '100.0')}"""


def approx_risk_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk percentiles within a rank error of 0.001 n, from a mergeable sketch."""
    return D.approx_quantiles(saved_scores(spark, data_dir), "risk_score")
