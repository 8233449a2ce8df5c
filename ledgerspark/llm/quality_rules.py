"""Quality rules whose cutoffs come with a bound on false rejection.

Each rule rejects documents whose measure exceeds a cutoff. Labelled documents
decide the cutoffs, separately for every stratum (by default the language), in
two ways. One cutoff for the highest of all measures may spend the whole
``risk``, the share of good documents that may be rejected, and so needs few
labels. Cutoffs for single rules share the risk evenly; they need five times
as many labels and then separate better. The way that better separates the
stratum's bad from its good documents is used.

A cutoff may be used only if an exact binomial test shows that it keeps to its
share of the risk. Cutoffs are tested from the loosest to the tightest,
stopping at the first that fails, so that testing many of them costs nothing;
the error level is divided among the strata, the two ways and the rules. With
the defaults and four strata, a stratum needs about 250 labelled good
documents. One with fewer gets no cutoff and keeps all documents but those
that ``base_failed`` marks, since no test could prove the bound for it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.common import SPACES, if_small, materialize

SYMBOLS = "#*$%&|<>"
RISK = 0.02  # share of a stratum's good documents that all rules together may reject
ERROR = 0.05  # chance that any cutoff breaks its bound
STEPS = 40  # cutoffs tried per rule
MIN_WORDS = 50

# The rules: a measure from 0 to 1, higher for worse text.
RULES = {
    "symbols": "try_divide(n_symbols, n_words) / 2",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "exclamations": "try_divide(n_exclamations, n_words)",
}
HIGHEST = "highest"  # names the highest step of all rules


def _length_without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def measure_words(docs: DataFrame) -> DataFrame:
    """The documents plus counts of words, characters, symbols and repetition in their texts.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line), ``n_repeat_words`` (words in
    three-word windows that occur twice or more), ``n_lines``, ``n_capitals``
    and ``n_exclamations``. Columns of these names are replaced. A null text
    has no words.

    Write the result before filtering on these columns. Spark would otherwise
    move the filter below the steps that count, and repeat them for every word.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
             "n_capitals", "n_exclamations"]
    text = F.coalesce("text", F.lit(""))
    space = "[\\x20\\x09-\\x0D]+"
    rows = (docs.drop(*names).select(F.struct("*").alias("doc"), text.alias("text"))
            .withColumn("trimmed", F.btrim("text", F.lit(SPACES)))
            .withColumn("w", F.when(F.col("trimmed") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("trimmed", space)))
            .withColumn("n_words", F.size("w"))
            .withColumn("lines", F.expr(
                r"filter(split(text, '\n', -1), x -> x rlike '[^\\x20\\x09-\\x0D]')"))
            # Each window's hash with its position in the lowest bits, in order of the hash:
            # equal windows then lie side by side.
            .withColumn("low", F.expr("shiftleft(1L, length(bin(n_words))) - 1"))
            .withColumn("windows", F.expr("""
                CASE WHEN n_words < 3 THEN array() ELSE sort_array(transform(
                    sequence(0, n_words - 3),
                    i -> (xxhash64(w[i], w[i + 1], w[i + 2]) & ~low) | i)) END"""))
            .withColumn("alike", F.expr("""
                filter(windows, (x, i) ->
                    (i > 0 AND ((x ^ windows[greatest(i - 1, 0)]) & ~low) = 0)
                    OR (i < size(windows) - 1
                        AND ((x ^ windows[least(i + 1, size(windows) - 1)]) & ~low) = 0))"""))
            # Long texts leave the hash few bits, so windows with equal hashes are sorted again
            # by their words.
            .withColumn("spelled", F.expr("""
                sort_array(transform(transform(alike, x -> int(x & low)),
                    p -> struct(struct(w[p] AS a, w[p + 1] AS b, w[p + 2] AS c) AS words, p AS at)))
                """))
            .withColumn("repeated", F.expr("""
                filter(spelled, (x, i) ->
                    (i > 0 AND x.words = spelled[greatest(i - 1, 0)].words)
                    OR (i < size(spelled) - 1
                        AND x.words = spelled[least(i + 1, size(spelled) - 1)].words)).at"""))
            .withColumn("covered", F.expr("""
                array_distinct(flatten(transform(repeated, p -> array(p, p + 1, p + 2))))""")))
    chars = F.char_length("text")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ"
    return rows.select(
        "doc.*", F.col("n_words").cast("long").alias("n_words"),
        _length_without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (chars - _length_without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("covered").cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (chars - _length_without(F.col("text"), capitals)).cast("long").alias("n_capitals"),
        (chars - _length_without(F.col("text"), "!")).cast("long").alias("n_exclamations"))


def base_failed() -> Column:
    """Too short, or more than half of the words repeated: rejected without any rule."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _steps(measure: str) -> Column:
    """A measure as a whole number of steps, rounded up; 0 where it is undefined."""
    value = F.coalesce(F.expr(measure), F.lit(0.0))
    return F.least(F.ceil(value * STEPS), F.lit(STEPS)).cast("int")


def _all_steps() -> dict[str, Column]:
    """Each rule's step, and the highest of them."""
    steps = {name: _steps(measure) for name, measure in RULES.items()}
    return steps | {HIGHEST: F.greatest(*steps.values())}


def _exceeds(steps: Column, cutoff: Column) -> Column:
    """Whether any step in a map lies above its cutoff in another map; absent cutoffs allow all."""
    return F.exists(F.map_entries(cutoff), lambda c: F.element_at(steps, c["key"]) > c["value"])


def cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK,
            error: float = ERROR) -> DataFrame:
    """``stratum, cutoff`` with a map from rules, or from ``HIGHEST``, to the highest allowed step.

    ``measured`` has the documents' measures, ``labels`` their ``quality``: 1
    is good, 0 bad, anything else is ignored.
    """
    steps = F.create_map(*[x for name, step in _all_steps().items() for x in (F.lit(name), step)])
    scored = materialize(
        measured.where(~base_failed())
        .join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"), "doc_id")
        .select(F.col(stratum).alias("stratum"), "quality", steps.alias("steps")), "labelled-steps")
    good, bad = F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)
    counts = (scored.select("stratum", "quality", F.explode("steps").alias("rule", "step"))
              .groupBy("stratum", "rule", "step").agg(good.alias("good"), bad.alias("bad")))
    # From here on, at most STEPS + 1 rows per stratum and rule.
    counts = materialize(counts, "rule-counts")
    every = (counts.select("stratum", "rule").distinct()
             .withColumn("cutoff", F.explode(F.expr(f"sequence(0, {STEPS - 1})"))))
    of_rule = [F.col("e.stratum").eqNullSafe(F.col("c.stratum")),
               F.col("e.rule") == F.col("c.rule")]
    above = F.col("c.step") > F.col("e.cutoff")
    tails = (every.alias("e").join(counts.alias("c"), of_rule)
             .groupBy("e.stratum", "e.rule", "e.cutoff")
             .agg(F.sum("good").alias("n"), F.sum(F.when(above, F.col("good")).otherwise(0))
                  .alias("k"), F.sum("bad").alias("n_bad"),
                  F.sum(F.when(above, F.col("bad")).otherwise(0)).alias("k_bad")))
    # Strata with too few good labels for any proof take no part of the error level.
    least = math.log(error) / math.log(1 - risk)
    strata = (counts.where(F.col("rule") == HIGHEST).groupBy("stratum")
              .agg(F.sum("good").alias("n")).where(F.col("n") >= least).count())
    level = error / max(strata, 1) / 2
    joint = F.col("rule") == HIGHEST
    tested = (tests_passed(tails.where(joint), risk, level)
              .unionByName(tests_passed(tails.where(~joint), risk / len(RULES), level / len(RULES))))
    loosest_first = (Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
                     .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gain = F.try_divide("k_bad", "n_bad") - F.try_divide("k", "n")
    ways = materialize(
        tested.withColumn("usable", F.every("passed").over(loosest_first))
        .where("usable AND k_bad > 0").withColumn("gain", gain).where("gain > 0")
        .groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct("gain", "cutoff"))
                                        .alias("cutoff"))
        .groupBy("stratum", joint.alias("joint"))
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoff")),
        "usable-cutoffs")
    # Both ways keep the bound, so the labels may choose between them.
    rejected = _exceeds(F.col("steps"), F.col("cutoff"))
    caught = (scored.join(if_small(ways.withColumnRenamed("stratum", "of")),
                          F.col("stratum").eqNullSafe(F.col("of")))
              .groupBy("stratum", "joint")
              .agg((F.count_if((F.col("quality") == 0) & rejected) / bad
                    - F.count_if((F.col("quality") == 1) & rejected) / good).alias("gain")))
    best = caught.groupBy("stratum").agg(
        F.max_by("joint", F.struct("gain", ~F.col("joint"))).alias("joint"))
    return (ways.alias("w").join(best.alias("b"), F.col("w.stratum").eqNullSafe(F.col("b.stratum"))
                                 & (F.col("w.joint") == F.col("b.joint")))
            .select("w.stratum", "w.cutoff"))


def tests_passed(tails: DataFrame, share: float, level: float) -> DataFrame:
    """Adds ``passed``: whether k rejections among n good documents prove a rate below ``share``.

    They do if a rate of exactly ``share`` would give k or fewer with a
    probability of at most ``level``. The terms of the binomial distribution
    are summed as logarithms.
    """
    odds = f"ln({share!r}D / {1 - share!r}D)"
    return tails.withColumn("passed", F.expr(f"""
        CASE WHEN n = 0 OR k > n * {share!r}D THEN false ELSE aggregate(
            sequence(0L, k),
            named_struct('term', 0D, 'total', -1e300D),
            (s, j) -> named_struct(
                'term', CASE WHEN j = 0 THEN n * ln({1 - share!r}D)
                             ELSE s.term + ln((n - j + 1) / j) + {odds} END,
                'total', CASE WHEN j = 0 THEN n * ln({1 - share!r}D)
                              ELSE s.total + ln(1 + exp(s.term + ln((n - j + 1) / j) + {odds}
                                                        - s.total)) END),
            s -> s.total <= ln({level!r}D)) END"""))


def judge(measured: DataFrame, allowed: DataFrame, stratum: str = "lang") -> DataFrame:
    """The measured documents plus ``base_failed`` and ``kept``."""
    within = F.lit(True)
    for name, step in _all_steps().items():
        limit = F.coalesce(F.element_at("allowed", F.lit(name)), F.lit(STEPS))
        within = within & (step <= limit)
    allowed = if_small(allowed.select(F.col("stratum").alias("of"), F.col("cutoff").alias("allowed")))
    return (measured.drop("base_failed", "kept")
            .join(allowed, F.col(stratum).eqNullSafe(F.col("of")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & within).drop("of", "allowed"))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                    risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``doc_id``, all measures, ``base_failed`` and ``kept`` for every document.

    A null or blank text has no words, so it fails the base rule. Each repeated row
    is judged; an empty table gives an empty result.
    """
    measured = materialize(measure_words(docs.select("doc_id", F.col(stratum), "text"))
                           .drop("text"), "word-measures")
    return judge(measured, materialize(cutoffs(measured, labels, stratum, risk, error), "cutoffs"),
                 stratum)


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK,
              error: float = ERROR) -> DataFrame:
    """The documents that pass, with their own columns. Texts without words never do."""
    packed = docs.select(F.struct("*").alias("whole"), "doc_id", F.col(stratum), "text")
    measured = materialize(measure_words(packed).drop("text"), "measured-documents")
    allowed = materialize(cutoffs(measured, labels.select("doc_id", "quality"), stratum, risk,
                                  error), "cutoffs")
    return judge(measured, allowed, stratum).where("kept").select("whole.*")
