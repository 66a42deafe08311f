"""Mix the sources of a corpus to target weights by repeating each document a Poisson number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.session import stored

# A Poisson number with a larger mean is drawn as the sum of several with means up to this.
MOST_AT_ONCE = 32.0


def source_rates(documents: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.7, epochs: float = 1.0,
                 source_column: str = "source", text_column: str = "text") -> DataFrame:
    """How often a document of each source is repeated on average: ``source``, ``size`` (characters), ``rate``.

    ``weights`` has ``source`` and ``weight`` columns, the wanted shares of the mixed corpus up to a factor;
    sources it does not name are left out of the mix. Without it a source's weight is its size to the
    power ``smoothing``, which lifts small sources. The mixed corpus has ``epochs`` times the characters
    of the sources that take part. Documents without a source are one source of their own.
    """
    sizes = documents.groupBy(F.col(source_column).alias("source")).agg(
        F.sum(F.coalesce(F.length(text_column), F.lit(0))).cast("double").alias("size")
    )
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        wanted = weights.groupBy(F.col("source").alias("named")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(wanted, sizes.source.eqNullSafe(wanted.named)).drop("named").where("weight > 0")
    total = sizes.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    scale = epochs * (total[0] or 0.0) / (total[1] or 1.0)
    rate = F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(F.lit(epochs))
    return sizes.select("source", "size", rate.cast("double").alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(N <= 0), P(N <= 1), ... of a Poisson number, far enough that the rest is below a double's precision."""
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    first = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("all"))

    def more(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), (state["sum"] + p).alias("sum"), F.concat(state["all"], F.array(state["sum"] + p)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), last), first, more, lambda state: state["all"])


def mix(documents: DataFrame, rates: DataFrame, seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
        source_column: str = "source") -> DataFrame:
    """Every document as many times as a Poisson number with its source's mean says, in random order.

    The number is the inverse of the Poisson distribution at a hash of seed, id and text, so a run can be
    repeated and a task retried; equal rows are repeated equally often. Returns the columns of
    ``documents`` and ``copy``, counted from 1 (a column of that name is replaced). Copies are dealt to
    partitions by another hash and ordered by it there, so no source or document sits in one place.
    """
    columns = [name for name in documents.columns if name != "copy"]
    times = F.greatest(F.ceil(F.col("rate") / MOST_AT_ONCE), F.lit(1)).cast("int")
    table = rates.select(F.col("source").alias("_source"), times.alias("_draws"), "rate").withColumn(
        "_cumulative", _cumulative(F.col("rate") / F.col("_draws"))
    )
    table = stored(table.drop("rate"), "mixing_rates")
    key = F.xxhash64(F.lit(seed), id_column, text_column)
    rows = documents.select(*columns, key.alias("_key")).join(table, F.col(source_column).eqNullSafe(F.col("_source")))

    def draw(total: Column, k: Column) -> Column:
        part = F.pmod(F.xxhash64("_key", k), F.lit(1 << 52)) / F.lit(float(1 << 52))
        return total + F.size(F.filter("_cumulative", lambda p: p <= part))

    count = F.aggregate(F.sequence(F.lit(1), "_draws"), F.lit(0), draw)
    copies = rows.withColumn("_count", count).where("_count > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "_count")))
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.xxhash64(F.lit("order"), "_key", "copy")
    return copies.select(*columns, "copy", order.alias("_order")).repartition(tasks, "_order").sortWithinPartitions("_order").drop("_order")
