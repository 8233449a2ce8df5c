"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate that brings its share of the corpus,
measured in characters, to its target weight. A document is repeated as often
as a Poisson variable with that mean says. The variable is found by inverting
the distribution at a number between 0 and 1 hashed from the document and the
seed, so a rerun or a retried task repeats every document equally often. The
copies are then shuffled over the whole corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerspark.llm.common import if_small, materialize

# Target shares follow the sources' sizes to this power: below 1, small sources gain.
DEFAULT_POWER = 0.7


@F.pandas_udf(ArrayType(DoubleType()))
def poisson_cdf(mean: pd.Series) -> pd.Series:
    """P(X <= k) for k = 0, 1, ... until what is left is below 1e-15."""
    out = []
    for m in mean:
        if not m > 0:
            out.append([1.0])
            continue
        k = np.arange(1, int(m + 12 * math.sqrt(m) + 40))
        logs = np.concatenate([[0.0], np.cumsum(math.log(m) - np.log(k))]) - m
        cdf = np.cumsum(np.exp(logs))
        out.append(cdf[:np.searchsorted(cdf, 1 - 1e-15) + 1].tolist())
    return pd.Series(out)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     power: float = DEFAULT_POWER, growth: float = 1.0) -> DataFrame:
    """``source, chars, rate, cdf``: how often each source's documents are repeated on average.

    ``weights`` maps sources to target weights; sources that it does not name
    get none and disappear. Without it, a source's weight is its size to the
    power ``power``. ``growth`` is the size of the mixture as a multiple of
    the corpus. Documents without a source form a source of their own, which
    ``weights`` names by ''.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(F.greatest(F.char_length("text"), F.lit(1)))
                                   .cast("double").alias("chars")), "source-sizes")
    sizes = sizes.withColumn("chars", F.coalesce("chars", F.lit(1.0)))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("chars", F.lit(power)))
    else:
        wanted = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighted = (sizes.join(wanted, F.coalesce("source", F.lit("")) == F.col("name"), "left")
                    .drop("name").fillna(0.0, ["weight"]))
    totals = weighted.agg(F.sum("weight").alias("all_weight"), F.sum("chars").alias("all_chars"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_chars") * growth / F.col("chars")
    return (weighted.crossJoin(F.broadcast(totals))  # one row of totals
            .select("source", "chars", F.coalesce(rate, F.lit(0.0)).alias("rate"))
            .withColumn("cdf", poisson_cdf("rate")))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                power: float = DEFAULT_POWER, growth: float = 1.0, seed: int = 0) -> DataFrame:
    """The documents repeated to the target weights, in random order, plus ``copy`` from 1.

    All other columns pass through; one named copy is replaced. Rows that are equal in doc_id and text are
    repeated equally often. A null text counts as one character; an empty
    table gives an empty result.
    """
    docs = docs.drop("copy")
    rates = materialize(repetition_rates(docs, weights, power, growth), "source-rates")
    rates = rates.select(F.col("source").alias("rated"), "cdf")
    identity = F.xxhash64("doc_id", "text", F.lit(seed))
    # 53 bits of the hash, moved off both ends of the interval.
    draw = (F.shiftrightunsigned(identity, 11) + 0.5) / F.lit(float(2 ** 53))
    mixed = (docs.select(F.struct("*").alias("doc"), "source", identity.alias("identity"),
                         draw.alias("draw"))
             .join(if_small(rates), F.col("source").eqNullSafe(F.col("rated")))
             .withColumn("times", F.expr("size(filter(cdf, p -> p < draw))"))
             .where("times > 0")
             .select("doc", "identity", F.explode(F.expr("sequence(1, times)")).alias("copy"))
             .withColumn("place", F.xxhash64("identity", "copy", F.lit("place"))))
    return (mixed.repartition("place").sortWithinPartitions("place").select("doc.*", "copy"))
