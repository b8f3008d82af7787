"""Mix sources to target weights by Pareto order sampling.

Every document of a source is first taken as often as the source's target
surely allows. For the remainder each document has an inclusion probability that
rises with its preference; documents are ranked by random odds divided by
inclusion odds, and the first are taken until the remainder is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.tables import free_name, kept, small_side

MOST_COPIES = 3
#: Bins of a source's ranks; only the bin where the remainder ends is sorted.
BINS = 4096


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target``.

    ``sizes`` has ``source`` and ``size``. Sources in code-point order, null
    last, get the weights in turn and share the sum of all sizes. A target ends
    at ``most`` times the source's size; what is left over goes to the others by
    weight. Works on one row per source.
    """
    everything = Window.partitionBy()
    listed = F.array(*map(F.lit, weights))
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = by_source.withColumn(
        "weight", listed[(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)]
    ).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources are full in order of cap / weight: the level is what the others would share.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    upto = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0.0))) / F.sum("weight").over(onward)
    full = ranked.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    )
    return full.select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target"))


def _uniform(*columns: str | Column) -> Column:
    """A number strictly between 0 and 1 that only the columns decide."""
    return (F.pmod(F.xxhash64(*columns), F.lit(2**52)) + 0.5) / F.lit(float(2**52))


def copies(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``preference`` (0 to 1; null
    counts as 0). Returns these with ``source_size``, ``target`` and ``copies``.
    Sizes taken from a source differ from its target by less than one document.
    Documents of size 0 or null are taken as the others of their source. Rows
    that are equal in all columns are interchangeable; reruns agree.
    """
    docs = kept(docs.select(
        "doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.least(F.greatest(F.coalesce("preference", F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("preference"),
    ))
    liking = docs.groupBy("source").agg(
        F.coalesce(F.sum(F.col("preference") * F.col("size")) / F.nullif(F.sum("size"), F.lit(0)), F.lit(0.0)).alias("usual")
    )
    share = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    plan = source_targets(docs, weights, most).withColumn("whole", F.least(F.floor(share), F.lit(most)))
    plan = plan.withColumn("part", share - F.col("whole")).join(
        liking.withColumnRenamed("source", "liked"), F.col("source").eqNullSafe(F.col("liked"))
    ).drop("liked")
    plan = kept(plan.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))

    # Inclusion: the part, moved by preference so that the expected size stays the same.
    inclusion = F.col("part") + F.least("part", 1 - F.col("part")) * (F.col("preference") - F.col("usual"))
    chance = F.least(F.greatest(inclusion, F.lit(1e-9)), F.lit(1 - 1e-9))
    luck = _uniform("doc_id", "size", F.lit(seed))
    odds = (luck / (1 - luck)) / (chance / (1 - chance))
    named = plan.withColumnRenamed("source", "planned")
    ranked = docs.join(small_side(named), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")
    ranked = ranked.withColumn("rank", odds / (1 + odds)).withColumn("bin", F.floor(F.col("rank") * BINS))

    # The bin in which the remainder ends, then the document in that bin.
    bins = ranked.where("rest > 0").groupBy("source", "bin").agg(F.sum("size").alias("held"), F.first("rest").alias("rest"))
    before = Window.partitionBy("source").orderBy("bin")
    last = bins.withColumn("upto", F.sum("held").over(before)).where("upto >= rest").groupBy("source").agg(
        F.min(F.struct("bin", (F.col("upto") - F.col("held")).alias("before"))).alias("end")
    ).select(F.col("source").alias("ended"), "end.*")
    last = small_side(kept(last.withColumnRenamed("bin", "last_bin")))
    placed = ranked.join(last, F.col("source").eqNullSafe(F.col("ended")), "left")
    inside = placed.where("bin = last_bin").withColumn(
        "upto", F.col("before") + F.sum("size").over(
            Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
        )
    )
    cut = inside.where(F.col("upto") - F.col("size") / 2 <= F.col("rest")).groupBy("source").agg(
        F.max(F.struct("rank", "doc_id", "size")).alias("cut")
    ).select(F.col("source").alias("cut_source"), "cut")
    out = placed.join(small_side(kept(cut)), F.col("source").eqNullSafe(F.col("cut_source")), "left")
    chosen = F.when(F.col("rest") <= 0, False).when(F.col("bin") != F.coalesce("last_bin", F.lit(BINS)), F.col("bin") < F.coalesce("last_bin", F.lit(BINS)))
    chosen = chosen.otherwise(F.coalesce(F.struct("rank", "doc_id", "size") <= F.col("cut"), F.lit(False)))
    return out.select(
        "doc_id", "source", "size", "preference", "source_size", "target",
        F.least(F.col("whole") + chosen.cast("long"), F.lit(most)).alias("copies"),
    )


def mixed(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), most: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as :func:`copies` takes it.

    ``docs`` has ``doc_id``, ``source`` and ``text``; its size is its number of words,
    and longer texts are preferred.
    """
    size, times = free_name(docs, "size"), free_name(docs, "times")
    sized = docs.withColumn(size, word_count(F.col("text")))
    plan = copies(sized.select("doc_id", "source", F.col(size).alias("size"), preference(F.col(size)).alias("preference")), weights, most, seed)
    plan = plan.where("copies > 0").select(
        F.col("doc_id").alias("mix_id"), F.col("source").alias("mix_source"), F.col("size").alias("mix_size"), F.col("copies").alias(times)
    ).distinct()
    plan = small_side(kept(plan))
    same = sized["doc_id"].eqNullSafe(plan["mix_id"]) & sized["source"].eqNullSafe(plan["mix_source"]) & (sized[size] == plan["mix_size"])
    taken = sized.join(plan, same).withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times).cast("int"))))
    return taken.select(*(sized[c] for c in docs.columns))


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def preference(size: Column) -> Column:
    """From 0 for an empty text towards 1 for a long one, a half at 500 words."""
    return size / (size + 500.0)
