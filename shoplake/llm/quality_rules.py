"""Weak supervision of text quality: simple rules vote, their accuracy is estimated, and a posterior decides.

Every rule looks at one statistic of a text and votes good (1), bad (-1) or
abstains (0).  No labels are needed: expectation-maximisation over the counts
of vote patterns estimates how often each rule votes good or bad on good and
on bad texts, and each text gets the posterior probability that it is good.

All per-document work is built-in Spark SQL.  The driver sees only the counts
of vote patterns, at most 3 ** number of rules.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.session import new_run_dir

BLANKS = " \t\n\u000b\f\r"
WORD_BREAK = r"[\x20\x09-\x0D]+"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters")

# rule: (part, whole), limits between which part / whole gets a good vote, limits outside which it gets a bad one
RULES = {
    "symbols": (("n_symbols", "n_words"), (0, 0.05), (0, 0.2)),
    "repetition": (("n_repeat_words", "n_words"), (0, 0.15), (0, 0.4)),
    "duplicate_lines": (("n_dup_lines", "n_lines"), (0, 0.2), (0, 0.5)),
    "capitals": (("n_upper", "n_letters"), (0, 0.2), (0, 0.5)),
    "word_length": (("word_chars", "n_words"), (3, 12), (2, 20)),
    "letters": (("n_letters", "word_chars"), (0.7, 1), (0.4, 1)),
}


def text_statistics(docs: DataFrame, text: str = "text", prefix: str = "_q_") -> DataFrame:
    """Add a struct column ``<prefix>stats`` with the counts named in COUNTS; a null text counts as empty.

    Repeated 3-word windows are found by sorting one 64-bit key per window: its
    hash in the high bits and its position in the low ones, so equal windows
    stand side by side.
    """
    t, words, lines, bits = (f"{prefix}{x}" for x in ("text", "words", "lines", "bits"))
    keys, twice = f"{prefix}keys", f"{prefix}twice"
    blank = F.lit(BLANKS)
    out = docs.withColumn(t, F.coalesce(F.col(text), F.lit("")))
    out = out.withColumn(words, F.when(F.btrim(F.col(t), blank) == "", F.array().cast("array<string>"))
                         .otherwise(F.split(F.btrim(F.col(t), blank), WORD_BREAK)))
    out = out.withColumns({
        lines: F.filter(F.split(F.col(t), "\n"), lambda x: F.btrim(x, blank) != ""),
        bits: F.length(F.bin(F.size(words))),
    })

    def window_key(word: Column, i: Column) -> Column:
        hashed = F.xxhash64(word, F.get(F.col(words), i + 1), F.get(F.col(words), i + 2))
        return F.call_function("shiftleft", hashed, F.col(bits)).bitwiseOR(i.cast("bigint"))

    out = out.withColumn(keys, F.sort_array(F.transform(
        F.slice(F.col(words), 1, F.greatest(F.size(words) - 2, F.lit(0))), window_key)))

    def same_window(a: Column, b: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), F.col(bits)) == 0, F.lit(False))

    out = out.withColumn(twice, F.sort_array(F.transform(
        F.filter(F.col(keys), lambda k, i: same_window(k, F.get(F.col(keys), i + 1))
                 | ((i > 0) & same_window(k, F.get(F.col(keys), F.greatest(i - 1, F.lit(0)))))),
        lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(bits)) - 1))))
    covered = F.aggregate(
        F.transform(F.col(twice), lambda p, i: F.least(F.lit(3).cast("bigint"),
                                                       F.coalesce(F.get(F.col(twice), i + 1) - p, F.lit(3).cast("bigint")))),
        F.lit(0).cast("bigint"), lambda a, b: a + b)

    def count_without(pattern: str) -> Column:
        return F.length(F.regexp_replace(F.col(t), pattern, "")).cast("bigint")

    out = out.withColumn(f"{prefix}stats", F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        count_without(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.size(lines).cast("bigint").alias("n_lines"),
        count_without(r"[^\p{Lu}]+").alias("n_upper"),
        count_without(r"[^\p{L}]+").alias("n_letters"),
    ))
    return out.drop(t, words, lines, bits, keys, twice)


def rule_votes(stats: str) -> dict[str, Column]:
    """Each rule's vote on a struct of COUNTS: 1 good, -1 bad, 0 no opinion (always 0 without words)."""
    votes = {}
    for name, ((part, whole), good, bad) in RULES.items():
        share = F.col(f"{stats}.{part}") / F.greatest(F.col(f"{stats}.{whole}"), F.lit(1))
        votes[name] = (F.when(F.col(f"{stats}.n_words") == 0, 0)
                       .when(share.between(*good), 1).when(share.between(*bad), 0).otherwise(-1))
    return votes


def estimate_accuracies(patterns: list[tuple[tuple[int, ...], int]], steps: int = 500,
                        false_alarms: float = 0.001) -> tuple[float, list[dict[int, float]]]:
    """Fit the two-class model to counted vote patterns.

    Returns the log odds of a good text before any vote, and for each rule the
    log odds that each of its votes adds; an abstention adds nothing.  A rule's
    limits for a bad vote are set so wide that a good text hardly ever gets
    one: ``false_alarms`` bounds that chance.  How often a rule catches a bad
    text, which need only fail one rule, and the share of good texts are free.
    """
    rules = len(patterns[0][0]) if patterns else 0
    total = sum(n for _, n in patterns)
    prior, wrong, caught = 0.8, [false_alarms] * rules, [0.2] * rules
    for _ in range(steps if total else 0):
        good_texts, change = 4.0, 0.0
        # per rule: bad votes and all votes, on good and on bad texts
        sums = [[false_alarms / 2, 1.0, 0.2, 1.0] for _ in range(rules)]
        for votes, n in patterns:
            odds = math.log(prior / (1 - prior)) + sum(
                math.log(wrong[r] / caught[r]) if v < 0 else math.log((1 - wrong[r]) / (1 - caught[r]))
                for r, v in enumerate(votes) if v)
            p = 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0
            good_texts += n * p
            for r, v in enumerate(votes):
                if v:
                    bad_vote = n * (v < 0)
                    sums[r] = [x + y for x, y in zip(sums[r], (bad_vote * p, n * p, bad_vote * (1 - p), n * (1 - p)), strict=True)]
        prior = good_texts / (total + 5)
        for r, (false, on_good, true, on_bad) in enumerate(sums):
            change = max(change, abs(caught[r] - true / on_bad))
            wrong[r], caught[r] = min(false_alarms, false / on_good), max(2 * false_alarms, true / on_bad)
        if change < 1e-6:
            break
    return math.log(prior / (1 - prior)), [
        {1: math.log((1 - w) / (1 - c)), 0: 0.0, -1: math.log(w / c)} for w, c in zip(wrong, caught, strict=True)]


def score_quality(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Return all rows and columns of ``docs`` plus one struct column ``quality_rules``.

    Its fields are the counts of COUNTS, ``base_failed`` (under 50 words, or
    over half of them in repeated 3-word windows), ``posterior`` (the chance
    that the text is good) and ``kept`` (not base_failed, and posterior at
    least ``threshold``).  Statistics are written once to the shared work
    folder, so texts are read once.  A null or blank text has no words and is
    not kept; repeated rows stay as they are; an empty table gives no rows.
    An input column of the name ``quality_rules`` is replaced.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "quality-rules")
    text_statistics(docs.drop("quality_rules"), text).write.parquet(path)
    stored = spark.read.parquet(path)
    votes = rule_votes("_q_stats")
    counted = stored.groupBy(*[v.alias(name) for name, v in votes.items()]).count().collect()
    start, added = estimate_accuracies(sorted((tuple(row[:-1]), row[-1]) for row in counted))
    fields = {name: F.col("_q_stats").getField(name) for name in COUNTS}
    odds = F.lit(float(start))
    for vote, gain in zip(votes.values(), added, strict=False):
        odds = odds + F.when(vote == 1, gain[1]).when(vote == -1, gain[-1]).otherwise(gain[0])
    failed = (fields["n_words"] < 50) | (100 * fields["n_repeat_words"] > 50 * fields["n_words"])
    posterior = 1 / (1 + F.exp(-odds))
    return stored.withColumn("quality_rules", F.struct(
        *[c.alias(name) for name, c in fields.items()], failed.alias("base_failed"),
        posterior.alias("posterior"), (~failed & (posterior >= threshold)).alias("kept"))).drop("_q_stats")
