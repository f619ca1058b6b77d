"""Quality rules as a learned decision list.

Sequential covering: each rule is grown by adding the threshold condition with the
best gain on one part of the labelled rows, cut back where that helps on the other
part, and removes the rows it covers.  The list becomes one ordered Spark
conditional expression over text statistics.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.running import unit_random
from shelfmark.session import materialize

WORD = r"[^\x20\x09-\x0D]"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SHARES = {"symbol_share": "try_divide(n_symbols, word_chars)", "capital_share": "try_divide(n_capitals, word_chars)",
          "word_length": "try_divide(word_chars, n_words)", "repeat_share": "try_divide(n_repeat_words, n_words)",
          "dup_lines": "n_dup_lines", "words": "n_words"}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold


Rule = tuple[Condition, ...]


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of each document; all 0 for a null text.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals`` (A-Z), ``n_dup_lines`` (lines with a word that equal an earlier
    one) and ``n_repeat_words`` (words in 3-word windows found twice or more).
    """
    def without(characters: str) -> Column:
        return (F.length("text") - F.length(F.translate("text", characters, ""))).cast("long")

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.array_remove(F.split("text", SPACES), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(WORD))).alias("lines"),
        without(SYMBOLS).alias("n_symbols"), without(CAPITALS).alias("n_capitals"))
    # Each step is read more than once by the next, which keeps Spark from computing it again in place.
    windows = texts.withColumn("windows", F.slice(F.transform("words", lambda word, k: F.xxhash64(
        word, F.get("words", k + 1), F.get("words", k + 2))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda window, k: F.struct(window.alias("window"), k.alias("place"))))))
    repeated = F.filter("ordered", lambda one, k: (one["window"] == F.get("ordered", k - 1)["window"])
                        | (one["window"] == F.get("ordered", k + 1)["window"]))
    covered = F.array_distinct(F.flatten(F.transform(
        repeated, lambda one: F.array(one["place"], one["place"] + 1, one["place"] + 2))))
    return ordered.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), 0).otherwise(F.size(covered)).cast("long").alias("n_repeat_words"))


def _covers(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def with_shares(statistics: DataFrame) -> DataFrame:
    """Add the features that rules test; 0 where a text has no words."""
    return statistics.withColumns({name: F.coalesce(F.expr(share), F.lit(0)).cast("double") for name, share in SHARES.items()})


def _grow(rows: DataFrame, cuts: dict[str, list[float]], most: int = 3) -> Rule:
    """Add the condition with the best gain until the rule covers bad rows only or nothing gains."""
    rule: Rule = ()
    stacked = ", ".join(f"'{name}', {name}_level" for name in SHARES)
    while len(rule) < most:
        counts: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in SHARES}
        binned = (rows.filter(_covers(rule)).selectExpr("bad", f"stack({len(SHARES)}, {stacked}) AS (feature, level)")
                  .groupBy("feature", "level").agg(F.sum("bad").alias("bad"), F.count("*").alias("all")))
        for feature, level, bad, every in binned.collect():  # a row for each feature and threshold
            counts[feature][level] = bad, every
        bad_now, now = (sum(x[k] for x in counts["words"].values()) for k in (0, 1))
        if not bad_now or bad_now == now:
            break
        best = 0.0, None
        for feature, levels in counts.items():
            for k, threshold in enumerate(cuts[feature]):
                over = [sum(x[side] for level, x in levels.items() if level > k) for side in (0, 1)]
                for above, (bad, every) in ((True, over), (False, (bad_now - over[0], now - over[1]))):
                    if bad and every < now:
                        gain = bad * (math.log2(bad / every) - math.log2(bad_now / now))
                        best = max(best, (gain, Condition(feature, above, threshold)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
    return rule


def learn_rules(labelled: DataFrame, precision: float = 0.8, most_rules: int = 8, sample_rows: int = 50_000) -> list[Rule]:
    """Rules for bad texts, most useful first.

    ``labelled`` has the columns of :func:`text_statistics` and ``bad`` (0 or 1).  At
    most about ``sample_rows`` rows are drawn by hash.  A rule stays only if at least
    ``precision`` of what it covers in the pruning part is bad; the first one that
    fails ends the list.
    """
    labelled = with_shares(labelled).select("doc_id", "bad", *SHARES)
    share = sample_rows / max(1, labelled.count())
    sample = materialize(labelled.filter(unit_random(5, "doc_id") < share).repartition(4), "sample")
    steps = ", ".join(str(k / 20) for k in range(1, 20))
    found = sample.selectExpr(*[f"percentile_approx({name}, array({steps})) AS {name}" for name in SHARES]).first()
    cuts = {name: sorted(set(found[name] or [0.0])) for name in SHARES}
    # A row's level of a feature is the number of cuts below its value.
    levels = {f"{name}_level": reduce(Column.__add__, [(F.col(name) > c).cast("int") for c in cuts[name]]) for name in SHARES}
    rows = materialize(sample.withColumns(levels).withColumn("growing", unit_random(6, "doc_id") < 2 / 3), "levels")
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.filter(~reduce(Column.__or__, [_covers(r) for r in rules], F.lit(False)))
        rule = _grow(left.filter("growing"), cuts)
        if not rule:
            break
        held = left.filter("NOT growing").agg(*[x for k in range(1, len(rule) + 1) for x in (
            F.sum(F.when(_covers(rule[:k]), F.col("bad"))), F.count(F.when(_covers(rule[:k]), 1)))]).first()
        # Counted as if two more good rows were covered, so a rule needs support to stay.
        value, shorter = max(((held[2 * k] or 0) / (held[2 * k + 1] + 2), -k) for k in range(len(rule)))
        if value < precision:
            break
        rules.append(rule[:1 - shorter])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule that covers a row, from 1; null where none does.

    For rows with the columns of :func:`with_shares`.
    """
    return reduce(lambda rest, k: F.when(_covers(rules[k]), k + 1).otherwise(rest),
                  range(len(rules) - 1, -1, -1), F.lit(None).cast("int"))
