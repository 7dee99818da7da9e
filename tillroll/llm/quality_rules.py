"""Learned quality rules: ordered threshold conjunctions that reject poor documents.

Statistics of every document are built-in column expressions.  Sequential
covering grows one rule at a time on labelled documents, prunes it on held-out
ones and goes on with what no rule covers yet; each step is one small grouped
count, so only counts per statistic and threshold reach Spark's driver.  The
finished list is a single ordered ``CASE WHEN`` expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]+"
WHITE_SPACE = " \t\n\x0b\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Statistics that rules may test, as SQL over the counts in ``_quality``.
STATISTICS = {
    "n_words": "double(_quality.n_words)",
    "mean_word_chars": "_quality.word_chars / greatest(_quality.n_words, 1)",
    "symbols_per_word": "_quality.n_symbols / greatest(_quality.n_words, 1)",
    "repeated_word_share": "_quality.n_repeat_words / greatest(_quality.n_words, 1)",
    "repeated_lines": "double(_quality.n_dup_lines)",
    "capital_share": "_quality.n_capitals / greatest(_quality.word_chars, 1)",
    "exclamations_per_word": "_quality.n_exclamations / greatest(_quality.n_words, 1)",
    "distinct_word_share": "_quality.n_distinct_words / greatest(_quality.n_words, 1)",
}


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows found twice or more; ``hashes`` has one value per window.

    Only a text that repeats a window is sorted: equal windows become
    neighbours, and each repeated window adds the words up to the next one.
    """

    def covered(places: Column) -> Column:
        steps = F.transform(
            places, lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS)))
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        twins = F.filter(
            ordered,
            lambda x, k: (F.get(ordered, k + 1)["h"] == x["h"]) | ((k > 0) & (F.get(ordered, k - 1)["h"] == x["h"])),
        )
        return _let(F.sort_array(F.transform(twins, lambda x: x["at"])), covered)

    placed = F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
        _let(F.sort_array(placed), repeated)
    )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add ``_quality``, a struct of counts over the whole text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    read = documents.withColumns(
        {
            "_words": F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+")),
            "_lines": lines,
        }
    ).withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    hashes, last = F.col("_hashes"), F.size("_hashes") - WINDOW_WORDS
    windows = F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last), lambda k: F.xxhash64(*[hashes[k + i] for i in range(WINDOW_WORDS)]))
    ).otherwise(F.array().cast("array<bigint>"))
    read = read.withColumns({"_windows": windows, "_joined": F.array_join("_words", "")})
    length = F.length("_joined")
    counts = {
        "n_words": F.size("_words"),
        "word_chars": length,
        "n_symbols": length - F.length(F.regexp_replace("_joined", SYMBOLS, "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_windows")),
        "n_capitals": length - F.length(F.regexp_replace("_joined", "\\p{Lu}+", "")),
        "n_exclamations": length - F.length(F.replace("_joined", F.lit("!"), F.lit(""))),
        "n_distinct_words": F.size(F.array_distinct("_hashes")),
    }
    counted = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])
    # Exploding a single element keeps filters on the counts from being rewritten
    # into copies of the expressions that compute them.
    return read.withColumn("_quality", F.explode(F.array(counted))).drop(
        "_words", "_lines", "_hashes", "_windows", "_joined"
    )


def base_failed() -> Column:
    """Too short, or more than 30 % of the words lie in repeated windows."""
    words = F.col("_quality.n_words")
    return (words < 20) | (100 * F.col("_quality.n_repeat_words") > 30 * words)


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value > self.cut if self.above else value <= self.cut


def _all(conditions: list[Condition]) -> Column:
    return reduce(lambda a, b: a & b, (c.column() for c in conditions), F.lit(True))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]]) -> Condition | None:
    """The threshold with the highest information gain for poor documents."""

    def cuts_below(value: Column, at: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, at)), lambda cut: cut < value))

    bins = [
        F.struct(F.lit(name).alias("name"), cuts_below(F.expr(STATISTICS[name]), at).alias("bin"))
        for name, at in cuts.items()
    ]
    counted = (
        rows.select("poor", F.explode(F.array(*bins)).alias("b")).groupBy("b.name", "b.bin")
        .agg(F.sum("poor").alias("p"), F.count(F.lit(1)).alias("all")).collect()
    )
    best, chosen = 0.0, None
    for name, at in cuts.items():
        own = {r["bin"]: (r["p"], r["all"]) for r in counted if r["name"] == name}
        p0, n0 = (sum(v[k] for v in own.values()) for k in (0, 1))
        if not p0 or p0 == n0:
            continue
        p = n = 0
        for k, cut in enumerate(at):
            p, n = p + own.get(k, (0, 0))[0], n + own.get(k, (0, 0))[1]
            for above, q, m in ((False, p, n), (True, p0 - p, n0 - n)):
                if q and m < n0 and (gain := q * (log2(q / m) - log2(p0 / n0))) > best:
                    best, chosen = gain, Condition(name, above, cut)
    return chosen


def _pruned(rule: list[Condition], held_out: DataFrame) -> tuple[list[Condition], int, int]:
    """The beginning of the rule that does best on held-out rows, with its poor and all rows there."""
    sums = [
        F.sum(F.when(_all(rule[: k + 1]), value).otherwise(0)).alias(f"{kind}{k}")
        for k in range(len(rule)) for kind, value in (("p", F.col("poor")), ("n", F.lit(1)))
    ]
    row = held_out.agg(*sums).first()
    found = [(row[f"p{k}"] or 0, row[f"n{k}"] or 0, k + 1) for k in range(len(rule))]
    p, n, k = max(found, key=lambda x: ((2 * x[0] - x[1]) / max(x[1], 1), x[0]))
    return rule[:k], p, n


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9,
    min_covered: int = 3, thresholds: int = 40,
) -> list[list[Condition]]:
    """Learn an ordered list of rules for poor documents from all labelled rows.

    ``labelled`` has the counts in ``_quality``, ``poor`` (0 or 1) and ``held_out``.
    A rule enters the list if at least ``min_precision`` of the held-out rows
    it covers are poor.  Without labels, or without poor documents, the list
    is empty.
    """
    shares = [(k + 0.5) / thresholds for k in range(thresholds)]
    found = labelled.agg(
        *[F.percentile_approx(F.expr(sql), shares, 10_000).alias(name) for name, sql in STATISTICS.items()]
    ).first()
    cuts = {name: sorted(set(found[name])) for name in STATISTICS if found[name]}
    rules: list[list[Condition]] = []
    while cuts and len(rules) < max_rules:
        left = labelled.where(reduce(lambda a, r: a & ~_all(r), rules, F.lit(True)))
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            condition = _best_condition(left.where(~F.col("held_out") & _all(rule)), cuts)
            if condition is None:
                break
            rule.append(condition)
        if not rule:
            break
        rule, poor, covered = _pruned(rule, left.where("held_out"))
        if covered < min_covered or poor < min_precision * covered:
            break
        rules.append(rule)
    return rules


def rejecting_rule(rules: list[list[Condition]]) -> Column:
    """The number, from 1, of the first rule that covers a row; null if none does."""
    out = F.lit(None).cast("int")
    for k, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(_all(rule), F.lit(k)).otherwise(out)
    return out


def _labelled(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents within the fixed limits; one of four is held out by a hash of its id.

    Where labels of one document differ, the lower quality counts.
    """
    usable = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.min("quality").alias("_label")
    )
    return checkpoint(
        counted.where(~base_failed()).join(usable, "doc_id").select(
            "_quality",
            (1 - F.col("_label")).cast("long").alias("poor"),
            (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("held_out"),
        )
    )


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that neither the fixed limits nor a learned rule rejects, columns unchanged.

    Rules are learned from the labelled ones among ``documents``.  Their counts
    are taken first and those of all documents while filtering, so texts are
    never shuffled.  Null texts count as empty and are rejected as too short.
    """
    ids = labels.select("doc_id").distinct()
    sample = with_statistics(documents.select("doc_id", "text").join(ids, "doc_id", "left_semi"))
    rules = learn_rules(_labelled(sample.select("doc_id", "_quality"), labels))
    judged = with_statistics(documents)
    return judged.where(~base_failed() & rejecting_rule(rules).isNull()).select(*documents.columns)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, whether it fails the fixed limits, and whether it is kept."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = checkpoint(with_statistics(documents).select("doc_id", "_quality"))
    rules = learn_rules(_labelled(counted, read_table(spark, folder, "labels")))
    rule = rejecting_rule(rules)
    return counted.select(
        "doc_id",
        *[F.col(f"_quality.{name}") for name in COUNTS],
        base_failed().alias("base_failed"),
        (~base_failed() & rule.isNull()).alias("kept"),
        rule.alias("rule"),
    )
