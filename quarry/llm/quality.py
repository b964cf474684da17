"""Quality rules whose cutoffs are proven on labelled documents.

Fixed rules drop texts of fewer than ten words and texts of which over a fifth lies in
repeated five-word runs. The other measures (symbols, capitals and repeated lines) are put
on one scale, on which 1 is a usual limit. For each stratum, cutoffs are tried from the
most lenient on: one holds if an exact binomial test on the good labelled documents shows
that it rejects at most ``MOST_REJECTED`` of the good ones. The tests stop at the first
cutoff that fails and share the error probability among the strata, so that all chosen
cutoffs hold together with the confidence ``1 - ERROR``.

A stratum with too few labels keeps whatever passes the fixed rules. A null text has no
words and fails them. Null is a stratum of its own; of several labels of one document, the
highest holds.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import materialised
from quarry.sources.tables import read_table

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
RUN = 5  # words in a run
MOST_REJECTED = 0.02
ERROR = 0.05
# Usual limits: shares of a text's word characters, and of its lines.
SYMBOL_LIMIT, CAPITAL_LIMIT, LINE_LIMIT = 0.1, 0.5, 0.5
CUTOFFS = [round(4 * 0.9**i, 3) for i in range(30)]


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lines`` and ``n_capitals``; columns of these names are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        docs.withColumn("_words", F.filter(F.split(text, GAP, -1), lambda w: w != ""))
        .withColumn("_lines", lines)
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long"),
            "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
        })
        .drop("_words", "_lines")
    )

    def run(i: Column) -> Column:
        return F.xxhash64(*(F.get("_hashes", i + k) for k in range(RUN)))

    starts = F.when(F.size("_hashes") >= RUN, F.sequence(F.lit(0), F.size("_hashes") - RUN))
    runs = counted.withColumn("_runs", F.transform(starts, run))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    in_order = F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("run"), i.alias("at"))))
    # Only texts with a repeated run are looked at more closely.
    ordered = runs.withColumn("_runs", F.when(repeats, in_order))

    def is_repeated(x: Column, i: Column) -> Column:
        earlier = F.when(i > 0, F.get("_runs", i - 1)["run"])
        return F.coalesce(earlier == x["run"], F.lit(False)) | F.coalesce(F.get("_runs", i + 1)["run"] == x["run"], F.lit(False))

    at = F.sort_array(F.transform(F.filter("_runs", is_repeated), lambda x: x["at"]))
    covered = F.aggregate(
        at,
        F.struct(F.lit(0).alias("words"), F.lit(-RUN).alias("last")),
        lambda seen, i: F.struct((seen["words"] + F.least(F.lit(RUN), i - seen["last"])).alias("words"), i.alias("last")),
        lambda seen: seen["words"],
    )
    return ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_runs", "_hashes")


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 10, exact to about ten digits."""
    z = n + F.lit(10.0)
    series = z * F.ln(z) - z + F.ln(2 * math.pi * z) / 2 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - sum((F.ln(n + F.lit(float(i))) for i in range(2, 11)), F.ln(n + F.lit(1.0)))


def binomial_tail(k: str, n: str, rate: float) -> Column:
    """Probability of at most ``k`` events in ``n`` trials at ``rate``, which is what an exact
    (Clopper-Pearson) upper bound compares; 1 if ``k`` is not below the mean."""
    hits, trials = F.col(k).cast("double"), F.col(n).cast("double")
    top = F.exp(
        log_factorial(trials) - log_factorial(hits) - log_factorial(trials - hits)
        + hits * math.log(rate) + (trials - hits) * math.log1p(-rate)
    )
    # Terms further down are too small to count.
    steps = F.when(hits >= 1, F.sequence(F.lit(1), F.least(hits, 50 * F.ceil(F.sqrt(trials))).cast("int")))
    terms = F.aggregate(
        F.coalesce(steps, F.array().cast("array<int>")),
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda seen, i: F.struct(
            (seen["term"] * (hits - i + 1) * (1 - rate) / ((trials - hits + i) * rate)).alias("term"),
            (seen["sum"] + seen["term"] * (hits - i + 1) * (1 - rate) / ((trials - hits + i) * rate)).alias("sum"),
        ),
        lambda seen: seen["sum"],
    )
    return F.when(hits >= trials * rate, 1.0).otherwise(F.least(F.lit(1.0), top * terms))


def proven_cutoffs(labelled: DataFrame, most_rejected: float = MOST_REJECTED, error: float = ERROR) -> DataFrame:
    """``(stratum, cutoff)`` from labelled documents' ``(stratum, good, excess)``, where
    ``excess`` counts the ``CUTOFFS`` that reject a document. A stratum without a proven
    cutoff is left out."""
    good, bad = F.col("good").cast("int"), (~F.col("good")).cast("int")
    counts = labelled.groupBy("stratum", "excess").agg(F.sum(good).alias("good"), F.sum(bad).alias("bad"))
    strata = counts.groupBy("stratum").agg(F.sum("good").alias("n"), F.sum("bad").alias("n_bad"))
    n_strata = F.count("*").over(Window.partitionBy())
    tries = strata.withColumn("allowed", error / n_strata).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS)))))
    # The strictest cutoffs come last, and reject first.
    rejects = F.col("stratum").eqNullSafe(F.col("_stratum")) & (F.col("excess") + F.col("step") > len(CUTOFFS))
    tested = (
        tries.join(counts.withColumnRenamed("stratum", "_stratum"), rejects, "left")
        .groupBy("stratum", "n", "n_bad", "allowed", "step")
        .agg(F.coalesce(F.sum("good"), F.lit(0)).alias("k"), F.coalesce(F.sum("bad"), F.lit(0)).alias("k_bad"))
        .withColumn("holds", binomial_tail("k", "n", most_rejected) <= F.col("allowed"))
        .withColumn("proven", F.min("holds").over(Window.partitionBy("stratum").orderBy("step")))
    )
    gain = F.col("k_bad") / F.greatest("n_bad", F.lit(1)) - F.col("k") / F.greatest("n", F.lit(1))
    best = tested.where("proven").groupBy("stratum").agg(F.max(F.struct(gain.alias("gain"), (-F.col("step")).alias("step"))).alias("best"))
    return best.select("stratum", F.element_at(F.array(*map(F.lit, CUTOFFS)), -F.col("best.step")).alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs(doc_id, text, ...)`` without their texts, with the measures of ``measure``,
    ``base_failed``, ``kept`` and the ``cutoff`` that held; columns of these names are replaced."""
    n_words = F.col("n_words")
    excess = F.greatest(
        F.col("n_symbols") / F.greatest("word_chars", F.lit(1)) / SYMBOL_LIMIT,
        F.col("n_capitals") / F.greatest("word_chars", F.lit(1)) / CAPITAL_LIMIT,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) / LINE_LIMIT,
    )
    measured = materialised(
        measure(docs.drop("cutoff")).drop("text")
        .withColumn("base_failed", (n_words < 10) | (100 * F.col("n_repeat_words") > 20 * n_words))
        .withColumn("_excess", excess)
    )
    label = labels.where("quality IS NOT NULL").groupBy("doc_id").agg((F.max("quality") > 0).alias("good"))
    steps = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: F.col("_excess") > c))
    tested = measured.where("NOT base_failed").select("doc_id", F.col(stratum).alias("stratum"), steps.alias("excess"))
    cutoffs = materialised(proven_cutoffs(tested.join(label, "doc_id")))
    named = cutoffs.withColumnRenamed("stratum", "_stratum")
    judged = measured.join(named, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    kept = ~F.col("base_failed") & (F.col("cutoff").isNull() | (F.col("_excess") <= F.col("cutoff")))
    return judged.withColumn("kept", kept).drop("_stratum", "_excess")


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures all documents and keeps those that pass, with cutoffs proven per language."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return judge_quality(docs, read_table(spark, tables_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "cutoff"
    )
