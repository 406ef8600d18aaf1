"""Mixing the sources of a corpus to given weights, in words.

Every source gets a target: its share of the mix by weight, but no more than
its documents give when each is taken ``most`` times.  Within a source the
documents' rates are balanced by entropy: of all rates between 0 and ``most`` that
reach the target, those closest to taking every document once.  They have the form
``min(most, exp(tilt * words))``, with one tilt per source, the root of a convex
dual problem.  Newton's method finds it; each of its steps is one aggregation over
the number of documents of every length, for all sources at once.

Rates become whole copies by systematic rounding: along the documents of a source,
the longest first, a copy is due whenever the running sum of the rates reaches the
next whole number.  What is too much or too little is made up by the documents of
similar length behind it, so a source misses its target by less than a long document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.texts import saved
from trayline.operators.sequences import running_total

WORD = r"[^ \t-\r]+"
# Rates are summed as whole numbers of this fraction, so that sums never depend on their order.
UNIT = 1 << 20
STEPS = 100


def shared_out(sizes: dict[str | None, int], weights: dict[str | None, float], total: float,
               most: float) -> dict[str | None, float]:
    """``total`` dealt out by weight, to no source more than ``most`` times its size;
    what one can't take goes to the others by weight."""
    targets = {source: 0.0 for source in sizes}
    open_ = {s for s in sizes if weights.get(s, 0) > 0}
    while open_:
        left = total - sum(targets[s] for s in sizes if s not in open_)
        weight = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        for s in full or open_:
            targets[s] = float(most * sizes[s]) if full else left * weights[s] / weight
        open_ = open_ - full if full else set()
    return targets


def _rate(tilt: Column, size: Column, most: float) -> Column:
    return F.least(F.lit(float(most)), F.exp(tilt * size))


def _with_parameter(df: DataFrame, values: dict[str | None, float], name: str) -> DataFrame:
    """Add the value of each row's ``source``; there is one per weight of the mix."""
    table = df.sparkSession.createDataFrame(list(values.items()), f"_source string, {name} double")
    return df.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def balanced_tilts(lengths: DataFrame, targets: dict[str | None, float], most: float) -> dict[str | None, float]:
    """The tilt of each source with which its rates reach its target.

    ``lengths`` has the number ``n`` of documents per ``source`` and ``size``."""
    none, every = -math.inf, math.log(most)  # no document at all, and all as often as allowed
    tilts = {s: 0.0 if target > 0 else none for s, target in targets.items()}
    bounds = {s: (none, every) for s in targets}
    rate, size = _rate(F.col("tilt"), F.col("size"), most), F.col("size")
    open_ = {s for s, target in targets.items() if target > 0}
    for _ in range(STEPS):
        if not open_:
            break
        tried = _with_parameter(lengths, {s: tilts[s] for s in open_}, "tilt")
        sums = tried.groupBy("source").agg(
            F.sum(F.col("n") * size * rate).alias("reached"),
            F.sum(F.when(rate < most, F.col("n") * size * size * rate).otherwise(0.0)).alias("slope"))
        for source, reached, slope in sums.collect():
            target, tilt = targets[source], tilts[source]
            if abs(reached - target) <= 1e-9 * target:
                open_.remove(source)
                continue
            low, high = bounds[source] = (tilt, bounds[source][1]) if reached < target else (bounds[source][0], tilt)
            # The logarithm of the sum is closer to a straight line than the sum itself.
            step = tilt + reached * math.log(target / reached) / slope if reached and slope else math.inf
            tilts[source] = step if low < step < high else (low + high) / 2 if low > none else 2 * high - 1
            if low >= high or tilts[source] in (low, high):
                open_.remove(source)
    # The last digits may depend on the order of a sum; copies must not.
    return {s: float(f"{tilt:.9g}") for s, tilt in tilts.items()}


def mix_sources(documents: DataFrame, weights: dict[str | None, float], share: float = 1.5, most: float = 2,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``, ``target``,
    ``rate``, ``copies`` and ``taken`` (words that the mix takes, ``copies * size``).

    The mix holds ``share`` times the words of all documents; ``most`` is at least 1.
    ``weights`` names the sources, None those without one; sources that it leaves out
    are not taken.  Null and empty texts have size 0 and are never taken.  Repeated
    rows count one by one.  Other columns are not read, and a second run gives
    the same copies.
    """
    sized = saved(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    lengths = saved(sized.groupBy("source", "size").agg(F.count("*").alias("n")), "source-lengths")
    # One row per source, as in the weights.
    sizes = {s: n for s, n in lengths.groupBy("source").agg(F.sum(F.col("n") * F.col("size"))).collect()}
    targets = shared_out(sizes, weights, share * sum(sizes.values()), most)
    tilts = balanced_tilts(lengths.where("size > 0"), targets, most)

    rated = sized
    for name, values in (("tilt", tilts), ("target", targets), ("source_size", sizes)):
        rated = _with_parameter(rated, {s: float(v) for s, v in values.items()}, name)
    rated = rated.withColumn("rate", F.when(F.col("size") > 0, _rate(F.col("tilt"), F.col("size"), most)).otherwise(0.0))
    rated = rated.withColumn("units", F.round(F.col("rate") * UNIT).cast("long")).withColumns(
        {"shorter": -F.col("size"), "turn": F.xxhash64("id")})
    summed = running_total(rated, ["source"], ["shorter", "turn", "id"], "units", "due")
    half = F.lit(UNIT // 2)

    def whole(units: Column) -> Column:
        return F.floor((units + half) / UNIT)

    return summed.withColumn("copies", (whole(F.col("due")) - whole(F.col("due") - F.col("units"))).cast("long")).select(
        F.col("id").alias(id_column), "size", F.col("source_size").cast("long").alias("source_size"), "target", "rate",
        "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(documents: DataFrame, mix: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The documents, all columns, each as often as ``mix`` takes it.  Ids must be unique."""
    taken = mix.where("copies > 0").select(id_column, F.col("copies").alias("__copies"))
    repeated = documents.join(taken, id_column).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__copies")))
    return repeated.select(*documents.columns)
