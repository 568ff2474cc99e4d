"""Quality rules on documents, backed by how often each host's documents break them.

A document is measured with column expressions only. Rules that mark bad text surely reject it
alone. Weaker rules convict a document only together with its host: rule failures are counted per
host, each rate is shrunk towards the rate of all hosts with a beta prior fitted to the hosts, and a
document that breaks a rule which its host breaks habitually is rejected. A document that breaks no
rule is never rejected, whatever its host.

Defined results: a null text counts as empty and fails for having too few words; documents without a
host form one group of their own; repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_corpus, rolling, stored, words_of

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
HOST_LIMIT = 0.5

# Rules that count only when the host breaks them habitually.
HOST_RULES = {
    "symbols": "n_symbols > 0.1 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "repeated_phrases": "n_repeat_words > 0.1 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}


def _covered(starts: Column, width: int) -> Column:
    """Positions covered by windows of ``width`` at the given ascending starts."""
    pairs = F.arrays_zip(starts.alias("a"), F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))).alias("b"))
    return F.aggregate(pairs, F.lit(0).cast("long"), lambda total, p: total + F.least(
        F.lit(width), F.coalesce(p["b"] - p["a"], F.lit(width))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` packed into the column ``row``, with the measures that the rules read."""
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.select(F.struct("*").alias("row"), words_of(F.col(text)).alias("words"), lines.alias("lines"),
                     (F.length(t) - F.length(F.regexp_replace(t, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"))
    df = df.select("row", F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", F.size("words").cast("long").alias("n_words"),
                   F.size("lines").cast("long").alias("n_lines"),
                   (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                   F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    df = df.withColumn("grams", F.transform(rolling(F.col("hashes"), WINDOW), lambda g: F.xxhash64(g))).drop("hashes")
    # Only texts with a repeated window are sorted; equal windows become neighbours there.
    df = df.withColumn("sorted", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.array_sort(F.transform("grams", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twins = F.filter(F.arrays_zip(F.col("sorted").alias("a"), F.slice("sorted", 2, F.size("grams")).alias("b")),
                     lambda p: p["a"]["h"] == p["b"]["h"])
    df = df.withColumn("starts", F.sort_array(F.array_distinct(F.flatten(
        F.transform(twins, lambda p: F.array(p["a"]["i"], p["b"]["i"]))))))
    df = df.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts"), WINDOW), F.lit(0).cast("long")))
    return df.drop("grams", "sorted", "starts")


def host_rates(measured: DataFrame, host: Column) -> DataFrame:
    """Per host and rule, the failure rate shrunk with a beta prior fitted to all hosts by moments."""
    counts = stored(measured.groupBy(host.alias("host")).agg(F.count("*").alias("n"), *[
        F.count_if(F.expr(rule)).alias(name) for name, rule in HOST_RULES.items()]), "host-counts")
    moments = counts.agg(*[f(F.col(name) / F.col("n")).alias(f"{kind}_{name}") for name in HOST_RULES
                           for kind, f in (("mean", F.avg), ("var", F.var_samp))]).first()
    rates = []
    for name in HOST_RULES:
        mean, var = moments[f"mean_{name}"] or 0.0, moments[f"var_{name}"] or 0.0
        mean = min(max(mean, 1e-6), 1 - 1e-6)
        weight = max(mean * (1 - mean) / var - 1, 1.0) if var > 0 else 1000.0
        rates.append(((F.col(name) + mean * weight) / (F.col("n") + weight)).alias(f"rate_{name}"))
    return stored(counts.select("host", *rates), "host-rates")


def judge(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Measures of every document with ``base_failed`` (its own fault) and ``kept`` (the final verdict).

    The input row stays whole in the column ``row``.
    """
    return _with_verdict(measure(docs, text), F.col(f"row.{host}"))


def _with_verdict(measured: DataFrame, host: Column) -> DataFrame:
    rates = host_rates(measured, host)
    convicted = F.lit(False)
    for name, rule in HOST_RULES.items():
        convicted = convicted | (F.expr(rule) & (F.col(f"rate_{name}") > HOST_LIMIT))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    joined = measured.join(rates, host.eqNullSafe(F.col("host")), "left")
    return (joined.withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(convicted, F.lit(False))))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and the verdict for every document."""
    docs = read_corpus(spark, folder).select("doc_id", "source", "text")
    measures = stored(measure(docs).withColumn("row", F.struct("row.doc_id", "row.source")), "quality-measures")
    return _with_verdict(measures, F.col("row.source")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they were."""
    # Spark never moves a filter below a random column that it reads. Moved below the measures, this one would work
    # out every one of them again for each time the verdict mentions it.
    return judge(docs).withColumn("pin", F.rand(0)).where((F.col("pin") >= 0) & F.col("kept")).select("row.*")
