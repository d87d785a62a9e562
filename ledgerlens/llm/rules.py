"""Quality rules whose cutoffs limit, for certain, how many good documents they reject.

Rules compare counts taken from a text, such as its share of symbols, with a cutoff.
Documents are judged by strata (say, languages), each with cutoffs of its own. Half of
the labelled documents propose several sets of cutoffs, from lenient to strict. The
other half tests them: a set is allowed only if an exact binomial test shows that it
rejects at most ``LIMIT`` of the good documents. All tests together share one
chance of error (Angelopoulos et al., "Learn then Test: Calibrating Predictive Algorithms to
Achieve Risk Control").
A stratum with too few labels for any proof rejects nothing.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window

from ledgerlens.llm.tables import staged, table
from ledgerlens.llm.words import numbered, repeated

#: Most good documents of a stratum that the rules may reject, as a share.
LIMIT = 0.02
#: Chance that this fails to hold in any stratum.
ERROR = 0.05
#: Shares of the good documents that each set of cutoffs leaves above, for every rule.
LEVELS = (0.0, 0.001, 0.002, 0.005, 0.01)
#: A rule is used in a stratum only if it catches this share of the poor documents there.
USEFUL = 0.05
WINDOW = 5
SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long>"

#: What each rule compares with its cutoff: the first count as a share of the second. Texts without words have no value.
RULES = [("n_symbols", "word_chars"), ("n_dup_lines", "n_words"), ("n_repeat_words", "n_words"), ("word_chars", "n_words")]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines with a word, and words in windows of five found more than once."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACE)]
    return (len(words), len(text) - sum(map(text.count, SPACE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            int(repeated(numbered(words), WINDOW).sum()))


def counts_column(text: Column) -> Column:
    """A struct of ``text_counts`` for each whole text."""

    @arrow_udf(COUNTS)
    def of(texts: pa.Array) -> pa.Array:
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        columns = list(zip(*map(text_counts, texts.to_pylist()))) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return of(text)


def at_most(successes: int, trials: int, rate: float) -> float:
    """Chance of at most ``successes`` in ``trials`` tries at ``rate`` each; 1 if as many are to be expected."""
    if successes >= trials * rate:
        return 1.0
    log_choices = math.lgamma(trials + 1) - math.lgamma(successes + 1) - math.lgamma(trials - successes + 1)
    term = math.exp(log_choices + successes * math.log(rate) + (trials - successes) * math.log1p(-rate))
    total, i = term, successes
    while i and term > 1e-17 * total:  # terms shrink from the last one down
        term *= i * (1 - rate) / ((trials - i + 1) * rate)
        total, i = total + term, i - 1
    return min(total, 1.0)


def chance(successes: Column, trials: Column) -> Column:
    """How likely so few good documents would be rejected if the rules rejected more than ``LIMIT`` of them."""

    @arrow_udf("double")
    def of(successes: pa.Array, trials: pa.Array) -> pa.Array:
        return pa.array([at_most(k, n, LIMIT) for k, n in zip(successes.to_pylist(), trials.to_pylist())], pa.float64())

    return of(successes, trials)


def _above(cutoffs: Column) -> Column:
    """Whether any value of ``measures`` is above its cutoff; a rule without a cutoff rejects nothing."""
    return F.exists(F.zip_with("measures", cutoffs, lambda value, cutoff: F.coalesce(value > cutoff, F.lit(False))), lambda above: above)


def cutoffs(labelled: DataFrame) -> DataFrame:
    """(stratum, cutoffs): for each stratum with allowed cutoffs the best set of them, a value for each rule or null.

    ``labelled`` holds stratum, measures (a value for each rule), good (whether
    the document is a good one) and teaches (whether it proposes cutoffs or tests them).
    Of the allowed sets the one counts that best tells poor from good documents, or the most lenient of equals.
    """
    rules, levels = range(len(RULES)), range(len(LEVELS))
    teaching, testing = labelled.where("teaches"), labelled.where("NOT teaches")
    kept = F.array(*[F.lit(1.0 - level) for level in LEVELS])
    proposed = teaching.where("good").groupBy("stratum").agg(
        *[F.percentile_approx(F.get("measures", F.lit(r)), kept, 100_000).alias(f"rule_{r}") for r in rules])
    over = lambda r, level: F.coalesce(F.get("measures", F.lit(r)) > F.get(f"rule_{r}", F.lit(level)), F.lit(False)).cast("int")
    useful = (teaching.where("NOT good").join(proposed, "stratum").groupBy("stratum", *[f"rule_{r}" for r in rules])
              .agg(*[F.avg(over(r, level)).alias(f"caught_{r}_{level}") for r in rules for level in levels]))
    sets = useful.select("stratum", *[F.array(*[F.when(F.col(f"caught_{r}_{level}") >= USEFUL, F.get(f"rule_{r}", F.lit(level))) for r in rules])
                                      .alias(f"set_{level}") for level in levels])
    rejected = lambda level, good: F.count_if(_above(F.col(f"set_{level}")) & (F.col("good") == good))
    tested = testing.join(sets, "stratum").groupBy("stratum", *[f"set_{level}" for level in levels]).agg(
        F.count_if("good").alias("n_good"), F.count_if(~F.col("good")).alias("n_poor"),
        *[rejected(level, True).alias(f"wrong_{level}") for level in levels], *[rejected(level, False).alias(f"right_{level}") for level in levels])
    each = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.col(f"set_{level}").alias("cutoffs"), F.col(f"wrong_{level}").alias("wrong"),
                                        F.col(f"right_{level}").alias("right")) for level in levels]))
    # Within a stratum sets are tested in order up to the first that fails, which needs no correction; strata share the chance of error.
    strata = max(1, labelled.select("stratum").distinct().count())
    so_far = Window.partitionBy("stratum").orderBy("level")
    allowed = (tested.select("stratum", "n_good", "n_poor", each.alias("s")).select("stratum", "n_good", "n_poor", "s.*")
               .withColumn("chance", chance(F.col("wrong"), F.col("n_good")))
               .withColumn("chance", F.max("chance").over(so_far)).where(F.col("chance") <= ERROR / strata))
    gain = F.coalesce(F.try_divide("right", "n_poor"), F.lit(0.0)) - F.try_divide("wrong", "n_good")
    return allowed.groupBy("stratum").agg(F.max_by("cutoffs", F.struct(gain, -F.col("level"))).alias("cutoffs"))


def judged(docs: DataFrame, labels: DataFrame, stratum: str | None = None) -> DataFrame:
    """Counts and verdict for every row of ``docs``: (doc_id, the counts of ``text_counts``, base_failed, kept).

    ``base_failed`` marks texts under ten words and those with over a fifth of their words in repeated windows. The
    others are kept unless a value is above its cutoff. ``labels`` holds doc_id
    and quality (1: good); rows without either and documents without an id teach nothing, and an id labelled more than once has its
    largest label. ``stratum`` names a column of ``docs``, whose null is a stratum of its own; without it all documents are one. Null
    texts count as empty. Without labels only ``base_failed`` decides.
    """
    own = F.coalesce(F.col(stratum).cast("string"), F.lit("")) if stratum else F.lit("")
    counted = docs.select("doc_id", own.alias("stratum"), counts_column(F.col("text")).alias("c")).select("doc_id", "stratum", "c.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = staged(counted.withColumns({"base_failed": failed, "measures": F.array(*[F.try_divide(count, whole) for count, whole in RULES])}), "rules")
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = staged(counted.where("NOT base_failed").join(known, "doc_id")
                      .select("stratum", "measures", "good", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("teaches")), "rules")
    found = staged(cutoffs(labelled), "rules")
    verdict = ~F.col("base_failed") & ~(F.col("cutoffs").isNotNull() & _above(F.col("cutoffs")))
    return counted.join(found, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", verdict.alias("kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document, with cutoffs for each language."""
    return judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"), "lang")
