"""Mix the documents of several sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents that is gone through up to ``passes`` times.
A document's virtual finish time is the number of words its source has sent by then,
divided by the source's target. All documents are ranked by finish time, and the mix ends
where the running total reaches the budget.

Everything runs as DataFrame expressions. No queue is ever sorted by one task: the shuffle
key is uniform, so its leading bits cut each source into ranges of bounded size, whose
totals give every range its starting point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import WORD_PATTERN, cut_lineage, whole_row

#: Documents that a range holds on average.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def shuffle_key(doc_id: Column, seed: int) -> Column:
    """A uniform number from 0 to 2^62 - 1 that only the id and the seed decide."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 2)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget: float, passes: int) -> DataFrame:
    """Words that each source should give to the mix.

    ``sizes`` has a row per source: ``source``, ``source_size``. Sources in code-point
    order, null last, take the ``weights`` in turn. A source gives at most ``passes`` times
    its size; what it can't give is shared out by weight among the others. With the sources
    ordered by how soon they are exhausted, one running total finds the common level.
    """
    numbered = sizes.withColumn("n", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = numbered.select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int")).alias("weight"),
        (F.col("source_size") * float(passes)).alias("most"), "n",
    )
    soonest = Window.orderBy(F.col("most") / F.col("weight"), "n")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn(
        "level", (total * float(budget) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    )
    # the first source that isn't exhausted at the level of those that remain sets it for all
    level = F.min(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.struct(F.col("most") / F.col("weight"), "n", "level"))).over(Window.partitionBy())
    return levels.select(
        "source", "source_size",
        F.least(F.col("most"), F.coalesce(level["level"] * F.col("weight"), F.col("most"))).alias("target"),
    )


def mixing_plan(
    docs: DataFrame, weights: Sequence[float], budget: float = 1.5, passes: int = 2, seed: int = 7,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """The sized documents, and one row per source that says how far its queue is taken.

    Returns ``(sized, plan)``. ``sized``: ``doc_id, source, size, key``. ``plan``: ``source,
    source_size, target`` and ``last``, the greatest shuffle key taken in each pass (null: none).
    """
    sized = cut_lineage(docs.select(
        F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{source}`").alias("source"),
        word_count(F.col(f"`{text}`")).alias("size"), shuffle_key(F.col(f"`{doc_id}`"), seed).alias("key"),
    ))
    # the same id many times over becomes one entry of the queue
    queue = sized.where("size > 0").groupBy("source", "key").agg(F.sum("size").alias("size"))
    rows, words = sized.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(1, rows // RANGE_ROWS)
    sources = cut_lineage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, passes))

    in_range = (F.col("key") / float(1 << 62) * ranges).cast("int")
    queue = queue.withColumn("range", in_range)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = queue.groupBy("source", "range").agg(F.sum("size").alias("n")).select(
        F.col("source").alias("of"), F.col("range").alias("at"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start")
    )
    sent = F.sum("size").over(Window.partitionBy("source", "range").orderBy("key"))
    goal = sources.select(F.col("source").alias("whose"), "source_size", "target")
    timed = (
        queue.withColumn("sent", sent)
        .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .join(goal, F.col("source").eqNullSafe(F.col("whose")))
        .select("source", "key", "size", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))).alias("pass"), (F.col("start") + F.col("sent")).alias("sent"), "source_size", "target")
        .select("source", "key", "size", "pass", ((F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("target")).alias("finish"))
    )
    timed = cut_lineage(timed)
    end = _end_of_budget(timed, float(words) * budget, ranges)
    reached = timed.where(F.col("finish") <= end).groupBy("source").pivot("pass", list(range(passes))).agg(F.max("key"))
    last = reached.select(F.col("source").alias("of"), F.array(*[F.col(f"`{n}`") for n in range(passes)]).alias("last"))
    plan = sources.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return sized, cut_lineage(plan)


def _end_of_budget(timed: DataFrame, budget: float, ranges: int) -> float:
    """The finish time up to which the documents of all sources together fill the budget."""
    bins = timed.withColumn("bin", F.floor(F.least(F.col("finish"), F.lit(4.0)) * 16 * ranges))
    totals = bins.groupBy("bin").agg(F.sum("size").alias("n"))
    upto = totals.select("bin", "n", F.sum("n").over(Window.orderBy("bin")).alias("upto"))
    over = upto.where(F.col("upto") > budget).orderBy("bin").first()
    if over is None:
        return float("inf")
    inside = bins.where(F.col("bin") == over["bin"]).groupBy("finish").agg(F.sum("size").alias("size"))
    fits = inside.withColumn("upto", F.sum("size").over(Window.orderBy("finish")) + (over["upto"] - over["n"]))
    end = fits.where(F.col("upto") <= budget).agg(F.max("finish")).first()[0]
    return over["bin"] / (16 * ranges) if end is None else end


def times_taken(key: Column, last: Column) -> Column:
    """How often the mix takes a document: once for each pass that reaches its key."""
    return F.size(F.filter(F.coalesce(last, F.array().cast("array<bigint>")), lambda x: key <= x))


def mixed_sizes(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """Per document: ``doc_id, size, source_size, target, taken`` (words the mix takes of it).

    Documents without words, null texts included, have size 0 and nothing taken. A null
    source is a source of its own. Rows that share an id are taken together or not at all.
    An empty table gives no rows.
    """
    sized, plan = mixing_plan(docs, weights, **options)
    plan = plan.withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("key"), F.col("last"))).cast("long").alias("taken")
    )


def mix(docs: DataFrame, weights: Sequence[float], seed: int = 7, **options) -> DataFrame:
    """The rows of the mix with all columns of ``docs``; a document taken twice is there twice.

    The texts don't move: each row is held against its source's row of the plan.
    """
    _, plan = mixing_plan(docs, weights, seed=seed, **options)
    source, doc_id = options.get("source", "source"), options.get("doc_id", "doc_id")
    plan = plan.select(F.col("source").alias("of"), "last")
    rows = docs.select(whole_row(docs)).withColumn("key", shuffle_key(F.col("row")[doc_id], seed))
    taken = rows.join(plan, F.col("row")[source].eqNullSafe(F.col("of"))).withColumn("times", times_taken(F.col("key"), F.col("last")))
    return taken.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
