"""Learned quality rules: an ordered list of threshold conjunctions.

Text statistics are computed with built-in functions only.  The rules are
grown by sequential covering: each rule adds the threshold that best sets
rejected documents apart, is cut back on documents it was not grown on, and
then hides what it covers from the next rule.  All labelled documents count,
as sums per threshold that Spark computes; the driver sees a few hundred
numbers per step.  The result is one ``CASE WHEN`` expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyscope.session import fresh_folder

SPACE = "[\\x20\\x09-\\x0D]"
CUTS = 16


def text_statistics(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Column ``carry`` with the counts of the whole text; a null text has no words.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, the
    characters ``# * $ % & | < >``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words inside a window of three
    words that occurs at least twice; ``n_upper``, upper-case letters;
    ``n_marks``, exclamation and question marks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
    base = docs.select(
        carry,
        F.array_remove(F.split(text, f"{SPACE}+"), "").alias("words"),
        lines.alias("lines"),
        removed("[#*$%&|<>]").cast("long").alias("n_symbols"),
        removed("\\p{Lu}+").cast("long").alias("n_upper"),
        removed("[!?]+").cast("long").alias("n_marks"),
    )
    window = lambda i: F.struct(F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)).alias("hash"), i.alias("at"))
    sorted_windows = F.when(F.size("words") > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), window)))
    counted = base.select(
        carry, "n_symbols", "n_upper", "n_marks",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        sorted_windows.alias("windows"),
    )
    near = lambda i: F.get(F.col("windows"), i)["hash"]
    repeated = F.filter("windows", lambda w, i: (w["hash"].eqNullSafe(near(i - 1))) | (w["hash"].eqNullSafe(near(i + 1))))
    starts = counted.withColumn("starts", F.sort_array(F.transform(repeated, lambda w: w["at"]))).drop("windows")
    new_words = F.transform("starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get(F.col("starts"), i + 1) - at, F.lit(3))))
    repeats = F.coalesce(F.aggregate(new_words, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    return starts.select(carry, "n_words", "word_chars", "n_symbols", "n_dup_lines", repeats.alias("n_repeat_words"), "n_upper", "n_marks")


def features() -> dict[str, Column]:
    """What thresholds are set on, from the columns of ``text_statistics``."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "marks_per_word": F.col("n_marks") / words,
        "duplicate_lines_per_word": F.col("n_dup_lines") / words,
        "repeated_word_share": F.col("n_repeat_words") / words,
        "upper_case_share": F.col("n_upper") / chars,
    }


@dataclass(frozen=True)
class Threshold:
    """``feature`` at or above ``cut``, or below it."""

    feature: str
    cut: float
    above: bool

    def column(self) -> Column:
        value = features()[self.feature]
        return value >= self.cut if self.above else value < self.cut


def both(rule: list[Threshold]) -> Column:
    """All thresholds of a rule hold."""
    out = F.lit(True)
    for threshold in rule:
        out = out & threshold.column()
    return out


def learn_rules(labelled: DataFrame, most_rules: int = 6, most_thresholds: int = 3, precision: float = 0.9, least_rows: int = 5) -> list[list[Threshold]]:
    """Rules for documents to reject, in order.

    ``labelled`` has the columns of ``text_statistics`` and a boolean
    ``reject``; rows where it is null teach nothing.  A rule is kept if at
    least ``least_rows`` documents and ``precision`` of those it covers are to
    be rejected, on the part of the documents that pruned it and on all.  One
    that falls short is put aside with what it covers, and the search goes on
    among the rest.  With no such rule the list is empty.
    """
    spark = labelled.sparkSession
    folder = fresh_folder(spark, "labelled")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    labelled.where(F.col("reject").isNotNull()).withColumn("prune", fold).write.parquet(f"{folder}/rows")
    rows, names = spark.read.parquet(f"{folder}/rows"), list(features())
    shares = [i / CUTS for i in range(1, CUTS)] + [0.98, 0.99]
    found = rows.groupBy("reject").agg(*(F.percentile_approx(features()[n], shares, 1000).alias(n) for n in names)).collect()
    cuts = {n: sorted({float(x) for r in found for x in r[n] or []}) for n in names}
    reached = lambda value: lambda cut: value >= cut
    cells = [F.size(F.filter(F.array(*map(F.lit, cuts[name])).cast("array<double>"), reached(value))) for name, value in features().items()]
    rows.withColumn("cells", F.array(*cells)).write.parquet(f"{folder}/cells")
    rows = spark.read.parquet(f"{folder}/cells")
    rules: list[list[Threshold]] = []
    tried: list[list[Threshold]] = []
    while len(tried) < most_rules and len(found) == 2:
        left = rows
        for rule in tried:
            left = left.where(~both(rule))
        rule: list[Threshold] = []
        while len(rule) < most_thresholds:
            best = _best_threshold(left.where(~F.col("prune") & both(rule)), cuts)
            if best is None:
                break
            rule.append(best[0])
            if best[1][0] == best[1][1]:
                break
        if not rule:
            break
        counts = left.agg(*(F.count_if(both(rule[:k]) & keep).alias(f"{name}{k}") for k in range(1, len(rule) + 1) for name, keep in (
            ("bad", F.col("prune") & F.col("reject")), ("all", F.col("prune")), ("every_bad", F.col("reject")), ("every", F.lit(True))))).first()
        worth = {k: (counts[f"bad{k}"] + 1) / (counts[f"all{k}"] + 2) for k in range(1, len(rule) + 1)}
        size = max(worth, key=lambda k: (worth[k], -k))
        exact = lambda bad, total: counts[f"{bad}{size}"] >= precision * counts[f"{total}{size}"]
        tried.append(rule[:size])
        if counts[f"every_bad{size}"] >= least_rows and exact("bad", "all") and exact("every_bad", "every"):
            rules.append(rule[:size])
    return rules


def _best_threshold(rows: DataFrame, cuts: dict[str, list[float]]) -> tuple[Threshold, tuple[int, int]] | None:
    """The threshold of highest information gain, with the numbers of rejected
    and of all documents that it keeps.  ``cells`` holds, per feature, how many
    of its cuts a document reaches."""
    counted = rows.select("reject", F.posexplode("cells").alias("feature", "cell")).groupBy("feature", "cell").agg(F.count_if("reject").alias("bad"), F.count(F.lit(1)).alias("n"))
    by_feature: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counted.collect():
        by_feature.setdefault(list(cuts)[r["feature"]], {})[r["cell"]] = (r["bad"], r["n"])
    best, most = None, 1e-9
    for name, cell in by_feature.items():
        bad, total = (sum(x[k] for x in cell.values()) for k in (0, 1))
        if not bad:
            return None
        prior = math.log2(bad / total)
        for i, cut in enumerate(cuts[name]):
            above = tuple(sum(x[k] for c, x in cell.items() if c > i) for k in (0, 1))
            for side, (b, n) in ((True, above), (False, (bad - above[0], total - above[1]))):
                gain = b * (math.log2(b / n) - prior) if b else 0
                if gain > most:
                    best, most = (Threshold(name, cut, side), (b, n)), gain
    return best


def verdict(rules: list[list[Threshold]]) -> Column:
    """False for documents that a rule rejects, in the order of the rules."""
    if not rules:
        return F.lit(True)
    out = F.when(both(rules[0]), F.lit(False))
    for rule in rules[1:]:
        out = out.when(both(rule), F.lit(False))
    return out.otherwise(F.lit(True))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``.

    Rules are learned from ``labels`` (doc_id, quality) where quality is 0 or
    1, on the documents that pass the base test.  Rows that repeat a doc_id are
    each judged.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "statistics")
    text_statistics(docs).write.parquet(folder)
    stored = spark.read.parquet(folder)
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((F.min("quality") == 0).alias("reject"))
    rules = learn_rules(stored.where(~base_failed()).join(known, "doc_id"))
    return stored.withColumn("base_failed", base_failed()).withColumn("kept", ~base_failed() & verdict(rules))


def base_failed() -> Column:
    """Under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns.

    The rules are learned from the labelled rows among them.  Documents are
    stored with their statistics first, as a filter on unstored ones would
    compute them anew for each threshold."""
    spark = docs.sparkSession
    folder = fresh_folder(spark, "statistics")
    text_statistics(docs.select(F.struct(*docs.columns).alias("document"), "text"), "document").write.parquet(folder)
    stored = spark.read.parquet(folder)
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg((F.min("quality") == 0).alias("reject"))
    rules = learn_rules(stored.where(~base_failed()).withColumn("doc_id", F.col("document.doc_id")).drop("document").join(known, "doc_id"))
    return stored.where(~base_failed() & verdict(rules)).select("document.*")


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by rules learned from the stored labels."""
    return quality_verdicts(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
