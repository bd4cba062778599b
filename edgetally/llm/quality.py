"""Quality rules on texts and on the hosts they come from.

A document fails by itself when it is too short or repeats itself.  Further rules are weak evidence on one text but
strong on many: their failures are added up by host, each host's rate is drawn towards that of all hosts by a beta
prior fitted to them, and every document of a host with too high a rate goes.  DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.llm.stages import stage

MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_PERCENT = 20
MAX_HOST_RATE = 0.5
LEAST_PRIOR = 10  # documents that the prior weighs at least: one bad text doesn't condemn a host
SYMBOLS = "#*$%&|<>"
SPACES = "\t\n\x0b\x0c\r "

# Rules whose failures are judged by host, on the columns of ``measured``.
HOST_RULES = {
    "short_or_repetitive": "base_failed",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
    "word_length": "word_chars < 2.5 * n_words or word_chars > 12 * n_words",
}


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it, also for each array element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = REPEAT_WORDS) -> Column:
    """Words that lie in a run of ``window`` words found at least twice, the first time included.

    Runs are compared by a 64-bit hash.  If some occur again, sorting them by it puts equal ones side by side, so the
    work grows with n log n of the text's length."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (window - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(window))))

    def places(ordered: Column) -> Column:
        same = lambda run, i: (run["hash"] == F.get(ordered, i - 1)["hash"]) | (run["hash"] == F.get(ordered, i + 1)["hash"])
        return F.array_sort(F.transform(F.filter(ordered, lambda run, i: F.coalesce(same(run, i), F.lit(False))), lambda run: run["at"]))

    def covered(at: Column) -> Column:  # each run covers its words up to the next one
        lengths = F.transform(at, lambda x, i: F.least(F.coalesce(F.get(at, i + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)

    def counted(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound(bound(ordered, places), covered))

    return F.when(F.size(words) > window, bound(hashes, counted)).otherwise(0)


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id, host`` and the measures of every text; one row in, one out."""
    text = F.coalesce("text", F.lit(""))
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)) != "")
    words = F.filter(F.split(spaced, " "), lambda word: word != "")
    counted = docs.select(
        F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"),
        F.length(F.translate(text, SPACES, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        bound(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("_lines"),
        bound(words, lambda x: F.struct(F.size(x).alias("n_words"), repeated_words(x).alias("n_repeat_words"))).alias("_words"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
    counted = counted.select("doc_id", "host", "word_chars", "n_symbols", "_lines.*", "_words.*")
    failed = f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return counted.select("doc_id", "host", *[F.col(c).cast("long") for c in counts]).withColumn("base_failed", F.expr(failed))


def host_rates(rows: DataFrame, rules: Mapping[str, str] = HOST_RULES) -> DataFrame:
    """``host, documents`` and, under each rule's name, the rate at which the host's documents fail it.

    The beta prior has the mean of all documents, and the strength that explains how far the hosts' rates lie apart
    beyond chance; a host with few documents stays near the mean, one with many near its own rate."""
    hosts = stage(rows.groupBy("host").agg(F.count("*").alias("documents"), *[
        F.sum(F.expr(f"int({rule})")).alias(name) for name, rule in rules.items()]), "hosts")
    means = hosts.agg(F.sum("documents").alias("documents"), F.count("*").alias("hosts"), *[
        (F.sum(name) / F.sum("documents")).alias(name) for name in rules]).first()
    if not means["hosts"]:
        return hosts
    apart = hosts.agg(*[(F.sum(F.col("documents") * (F.col(name) / F.col("documents") - means[name]) ** 2)
                         / means["documents"]).alias(name) for name in rules]).first()

    def rate(name: str) -> Column:
        mean = means[name]
        chance = mean * (1 - mean) * means["hosts"] / means["documents"]
        variance = max(apart[name] - chance, 1e-9)
        strength = max(mean * (1 - mean) / variance - 1, float(LEAST_PRIOR))
        return (F.col(name) + strength * mean) / (F.col("documents") + strength)

    return hosts.select("host", "documents", *[rate(name).alias(name) for name in rules])


def judge(docs: DataFrame, host: str = "source", rules: Mapping[str, str] = HOST_RULES,
          max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Every row of ``docs (doc_id, text, host)`` with its measures, ``base_failed``, ``host_failed`` and ``kept``.

    Words are runs of anything but ASCII white space.  ``word_chars`` counts their characters, ``n_symbols`` the
    symbols, ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_repeat_words`` the words in
    five-word runs that the text has twice or more.  A null or empty text has no words and fails.  Repeated rows are
    judged and counted each; rows without a host count as one host.  An empty table gives no rows.  Texts are read
    once; only counts are grouped by host, so a host with a third of all documents sends a few partial sums."""
    rows = stage(measured(docs, host), "measured")
    rates = host_rates(rows, rules)
    bad = rates.where(F.greatest(F.lit(0.0), *[F.col(name).cast("double") for name in rules]) > max_rate)
    key = lambda column: F.coalesce(F.concat(F.lit(":"), column), F.lit(""))
    bad = bad.select(key("host").alias("_bad"))
    judged = rows.join(bad, key("host") == F.col("_bad"), "left").withColumn("host_failed", F.col("_bad").isNotNull())
    return judged.select(*rows.columns, "host_failed", (~F.col("base_failed") & ~F.col("host_failed")).alias("kept"))
