"""Quality rules whose cutoffs provably reject few good documents.

Half of the labelled good documents propose sets of cutoffs. A set is used only if an exact binomial test on the other half shows that
all its rules together reject less than the allowed rate in its stratum; the test's level is divided by the number
of sets tried in all strata. Where labels are few, no set passes and all documents stay.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_insights.llm.common import BLANKS, let, read_documents, stage

#: A document is suspect if the value is high; cutoffs are tried in this order of strictness.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0]),
    "dup_lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]),
    "repeats": ("n_repeat_words / n_words", [0.05, 0.1, 0.15, 0.2, 0.25]),
    "long_words": ("word_chars / n_words", [8.0, 10.0, 12.0, 15.0, 20.0, 30.0]),
}
#: Shares of the allowed rate that the rules of a proposed set may reject between them.
BUDGETS = [2.0, 1.0, 0.5, 0.25, 0.0]
SYMBOLS = "#*$%&|<>"
WINDOW = 8


def _covered_by_repeats(words: Column) -> Column:
    """Words in windows that occur twice or more in the same text."""
    def count(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return let(in_order, lambda s: let(
            F.array_sort(F.transform(F.filter(F.transform(s, lambda x, i: F.struct(
                x["at"].alias("at"), (x["hash"].eqNullSafe(F.get(s, i - 1)["hash"]) | x["hash"].eqNullSafe(F.get(s, i + 1)["hash"])).alias("twice"))),
                lambda x: x["twice"]), lambda x: x["at"])),
            lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))),
                                   F.lit(0), lambda a, b: a + b)))

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(
        hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(count(h))))


def text_statistics(text: Column) -> Column:
    """Struct of counts: words, their characters, symbols, lines, repeated lines and words in repeated windows.

    Words are separated by ASCII white space. A null text has none of all.
    """
    whole = F.coalesce(text, F.lit(""))
    bare = F.btrim(whole, F.lit(BLANKS))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return let(words, lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _covered_by_repeats(w).cast("long").alias("n_repeat_words"))))


def _log_factorial(n: Column) -> Column:
    """Stirling's series, ten steps up where it is exact to double precision."""
    x = n + 11.0
    series = (x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return series - sum((F.ln(n + float(i)) for i in range(2, 11)), F.ln(n + 1.0))


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Exact probability of at most ``k`` hits in ``n`` trials of the given rate; 1 where k is above the mean.

    Terms are summed downwards from k and left out where they no longer change the sum.
    """
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    terms = F.least(k, F.ceil(12 * F.sqrt(n * rate)) + 60)
    total = F.aggregate(
        F.sequence(F.lit(0).cast("long"), terms.cast("long")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, i: F.struct((a["term"] * (k - i) / (n - k + i + 1) * ((1 - rate) / rate)).alias("term"), (a["sum"] + a["term"]).alias("sum")),
        lambda a: a["sum"])
    return F.when(k > n * rate, 1.0).otherwise(F.least(top * total, F.lit(1.0)))


def safe_cutoffs(good: DataFrame, allowed: float, error: float) -> DataFrame:
    """Cutoffs of all rules for each stratum, from good documents with ``id``, ``stratum`` and the rules' values.

    Half of the documents propose sets of cutoffs, from strict to lenient. The other half tests how often the rules of a set reject a good document
    between them. With probability 1 - ``error``, no set in the result rejects more than ``allowed`` of the good documents of its stratum. Strata without a
    safe set have no row, and a rule without a cutoff in its set is null.
    """
    def reached(rule: str, cutoffs: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, cutoffs)), lambda cutoff: cutoff <= F.col(rule)))

    proposing = F.pmod(F.xxhash64("id"), F.lit(2)) == 0
    values = good.filter(proposing).select("stratum", F.explode(F.array(*(
        F.struct(F.lit(rule).alias("rule"), reached(rule, cutoffs).alias("passed"))
        for rule, (_, cutoffs) in RULES.items()))).alias("v")).groupBy("stratum", "v.rule", "v.passed").count()
    steps = F.create_map(*(x for rule, (_, cutoffs) in RULES.items() for x in (F.lit(rule), F.array(*map(F.lit, cutoffs)))))
    per_rule = values.groupBy("stratum", "rule").agg(
        F.sum("count").alias("n"), F.collect_list(F.struct("passed", "count")).alias("by_passed"))  # one entry per cutoff
    rates = per_rule.select("stratum", "rule", "n", "by_passed", F.posexplode(steps[F.col("rule")]).alias("i", "cutoff")).select(
        "stratum", "rule", "cutoff",
        (F.aggregate(F.filter("by_passed", lambda x: x["passed"] > F.col("i")), F.lit(0).cast("long"), lambda a, x: a + x["count"]) / F.col("n")).alias("rate"))
    budget = F.explode(F.array(*(F.lit(allowed * share / len(RULES)) for share in BUDGETS)))
    sets = rates.withColumn("budget", budget).groupBy(F.col("stratum").alias("of"), "budget").agg(*(
        F.min(F.when((F.col("rule") == rule) & (F.col("rate") <= F.col("budget")), F.col("cutoff"))).alias(f"{rule}_cutoff") for rule in RULES))

    tested = good.filter(~proposing).join(sets, F.col("stratum").eqNullSafe(F.col("of"))).groupBy("of", "budget", *(f"{rule}_cutoff" for rule in RULES)).agg(
        F.count("*").cast("double").alias("n"), F.count_if(suspect()).cast("double").alias("rejected"))
    tests = F.count("*").over(Window.partitionBy(F.lit(0)))  # a row per stratum and set
    safe = tested.withColumn("tests", tests).filter(binomial_tail(F.col("rejected"), F.col("n"), allowed) <= error / F.col("tests"))
    return safe.groupBy("of").agg(F.max(F.struct("budget", *(f"{rule}_cutoff" for rule in RULES))).alias("best")).select("of", "best.*").drop("budget")


def suspect() -> Column:
    """Whether any rule's value reaches its cutoff."""
    return reduce(lambda a, b: a | b, (F.coalesce(F.col(rule) >= F.col(f"{rule}_cutoff"), F.lit(False)) for rule in RULES))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, text: str = "text", row_id: str = "doc_id", stratum: str = "lang",
                        allowed: float = 0.005, error: float = 0.05) -> DataFrame:
    """Judge every document by fixed base rules and by cutoffs that are safe for its stratum.

    ``labels`` has the id column and ``quality``, 1 for good documents; repeated labels count once, and an id
    that is labelled both ways counts as good. The base rules reject texts of under 20 words and texts with over 30 % of
    their words in repeated windows of 8 words.

    Returns ``row`` (the input row as a struct), the counts of :func:`text_statistics`, ``base_failed`` and
    ``kept``. Null strata form a stratum of their own. Rows without an id are judged but teach nothing.
    """
    counted = (docs.select(F.struct("*").alias("row"), F.col(row_id).alias("id"), F.col(stratum).alias("stratum"),
                           text_statistics(F.col(text)).alias("counts")).select("row", "id", "stratum", "counts.*"))
    counted = stage(counted.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "text-statistics")
    values = {rule: F.coalesce(F.expr(f"try_divide({how.replace(' / ', ', ')})"), F.lit(0.0)) for rule, (how, _) in RULES.items()}
    judged = counted.withColumns(values)
    good = labels.filter("quality = 1").select(F.col(row_id).alias("id")).distinct()
    cutoffs = safe_cutoffs(judged.filter(~F.col("base_failed")).join(good, "id"), allowed, error)
    return judged.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "row", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~suspect()).alias("kept"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    docs = read_documents(spark, base_dir).select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    return apply_quality_rules(docs, labels).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
