"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the output over
its share of the input.  Every document then draws its own number of copies by
inverting the Poisson distribution at a number that is hashed from the document
and a seed, so no document needs to know of any other and a rerun gives the
same mix.  Copies are then shuffled over the whole output.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.frames import with_value
from tessera.session import bounded_broadcast


def _uniform(*of: Column | str) -> Column:
    """A number in [0, 1) hashed from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0**-53)


def source_rates(
    docs: DataFrame, weights: Mapping[str, float] | None = None, temperature: float = 0.5, size: float = 1.0
) -> DataFrame:
    """Per ``source``: ``n_docs``, target ``weight`` and mean repetition ``rate``.

    ``weights`` gives relative weights by source; a source it does not name
    gets weight 0 and drops out.  Without it, weights are the document counts
    to the power ``temperature``, which lifts small sources.  ``size`` is the
    expected output size relative to the input.  A null source is a source of
    its own and is named by the key ``None``.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        raw = F.pow(F.col("n_docs").cast("double"), F.lit(float(temperature)))
    else:
        raw = F.lit(0.0)
        for name, w in weights.items():
            raw = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(w))).otherwise(raw)
    counts = counts.withColumn("_raw", raw)
    totals = counts.agg(F.sum("_raw").alias("_all_raw"), F.sum("n_docs").alias("_all_docs"))
    share = F.when(F.col("_all_raw") > 0, F.col("_raw") / F.col("_all_raw")).otherwise(0.0)
    return (
        counts.join(F.broadcast(totals), how="cross")  # one row of totals
        .select("source", "n_docs", share.alias("weight"), (share * F.col("_all_docs") * size / F.col("n_docs")).alias("rate"))
    )


def poisson_steps(rate: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... at a mean of ``rate``.

    Summed from logarithms, so that large rates do not underflow.  The array
    ends where the rest is below the resolution of a double.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(a: Column, k: Column) -> Column:
        log_p = a["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.array_append(a["steps"], F.element_at(a["steps"], -1) + F.exp(log_p)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), last), start, add, lambda a: a["steps"])
    return F.when(rate > 0, steps).otherwise(F.array(F.lit(1.0)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    seed: int = 20260301,
    number: str | None = "copy",
) -> DataFrame:
    """The rows of ``docs``, each repeated by its own Poisson count, in one global random order.

    Adds the column ``number`` (1, 2, ... per document), or none if that is None.  The count depends on ``doc_id``,
    ``text`` and ``seed`` only, so equal rows get equal counts.  Nulls are
    ordinary values.  An empty table gives an empty table.  A column of the
    input that is called like ``number`` is replaced; all others stay as they are.
    """
    names = [c for c in docs.columns if number is None or c.lower() != number.lower()]
    rates = source_rates(docs, weights, temperature, size)
    rates = rates.where("rate > 0").select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"), F.col("source").alias("_key"))
    drawn = with_value(rows, "_u", _uniform(F.lit(seed), "_row.doc_id", "_row.text"))
    drawn = drawn.join(bounded_broadcast(rates), F.col("_key").eqNullSafe(F.col("_source")))
    count = F.size(F.filter("_steps", lambda p: p <= F.col("_u")))
    copies = with_value(drawn.select("_row", "_u", count.alias("_n")).where("_n > 0"), "_copies", F.sequence(F.lit(1), F.col("_n")))
    copies = copies.select("_row", "_u", F.explode("_copies").alias("_copy"))
    # Sorting by a hash is a global shuffle: range partitions are even, as hashes are.
    order = F.xxhash64(F.lit(seed + 1), "_u", "_copy")
    copies = copies.withColumn("_order", order).orderBy("_order")
    return copies.select("_row.*", *([] if number is None else [F.col("_copy").alias(number)]))
