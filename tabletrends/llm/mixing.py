"""Mixing sources to target weights by thresholds on a hash, without sorting documents.

Every document gets a position in [0, 2**62) from its id's hash.  A source's
budget is met by taking the documents below a threshold.  The threshold is found
in a histogram: words are summed by source and leading bits of the position, the
running sum shows the bucket in which the budget ends, and only that bucket is
split by further bits.  Whatever the number of documents, a source contributes
at most one histogram of 2**12 buckets to each pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabletrends.llm.stored import stored

POSITION_BITS = 62
BUCKET_BITS = 12
#: Passes over the histogram; after the last, a bucket spans 2**26 of 2**62 positions.
PASSES = 3

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between spaces and control characters; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int
) -> DataFrame:
    """Per source: source_size and target, from one row of (source, source_size) each.

    Sources in code-point order, null last, take the weights in turn.  Targets are
    proportional to the weights and add up to ``share`` of all words, but none
    exceeds ``max_repeats`` times its source; what that leaves over goes to the
    others by weight.  The sources that hit their cap are those with the smallest
    cap per weight, so one ordered pass over the sources settles all of them.
    """
    everything = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    ranked = sizes.select(
        "source", "source_size", weight.cast("double").alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("cap"),
    )
    by_cap = everything.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(before), F.lit(0.0)
    )
    weight_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", left / weight_left)
    # The level stops moving at the first source that stays below its cap.
    free = F.min(
        F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(
            (F.col("cap") / F.col("weight")).alias("at"), F.col("level")))
    ).over(everything)["level"]
    target = F.least("cap", F.coalesce(free * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", target.alias("target"))


def thresholds(docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the position below which its documents add up to about ``rest`` words.

    ``docs`` has source, position and size; ``budgets`` has source and rest.  Sources
    whose documents hold no more than ``rest`` words get no row.
    """
    found = budgets.select("source", "rest", F.lit(0).cast("long").alias("start"))
    for step in range(1, PASSES + 1):
        width = 1 << (POSITION_BITS - step * BUCKET_BITS)
        d, f = docs.alias("d"), found.alias("f")
        offset = F.col("position") - F.col("start")
        inside = d.join(f, F.col("d.source").eqNullSafe(F.col("f.source"))).where(
            (offset >= 0) & (offset < F.lit(width << BUCKET_BITS))
        )
        buckets = inside.groupBy(
            F.col("d.source").alias("source"), "rest",
            (F.col("position") - F.col("position") % F.lit(width)).alias("bucket"),
        ).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        ending = F.struct("bucket", (F.col("rest") - before).alias("rest"), "words")
        found = (
            buckets.withColumn("ending", ending)
            .where(F.col("ending.rest") < F.col("words"))
            .groupBy("source")
            .agg(F.min("ending").alias("e"))
            .select("source", "e.rest", F.col("e.bucket").alias("start"), "e.words")
        )
        found = stored(found, "thresholds")
    # The last bucket goes to the side that leaves the sum nearer to the budget.
    whole = F.when(2 * F.col("rest") >= F.col("words"), F.lit(width)).otherwise(F.lit(0))
    return found.select("source", (F.col("start") + whole).alias("threshold"))


def position(key: Column, seed: int = 0) -> Column:
    """Where a document stands among all, from its id's hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 64 - POSITION_BITS)


def mix_plan(sized: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Per source: source_size, target, rounds and threshold.

    ``sized`` has source, position and size.  A source's documents are taken ``rounds``
    times, and once more if they stand below the threshold.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        source_targets(sizes, weights, share, max_repeats)
        .withColumn("rounds", rounds.cast("long"))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size")),
        "targets",
    )
    limits = thresholds(sized, targets).alias("l")
    plan = targets.alias("t").join(limits, F.col("t.source").eqNullSafe(F.col("l.source")), "left")
    return stored(plan.select("t.*", "threshold"), "mix-plan")


def repeats(place: Column) -> Column:
    """How often the plan takes a document that stands at ``place``."""
    return F.col("p.rounds") + F.coalesce(place < F.col("p.threshold"), F.lit(False)).cast("long")


def _sized(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"), position(F.col(id_col), seed).alias("position"),
        ),
        "sizes",
    )


def mixed_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.5,
    max_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Per document: its id, size, source_size, target and repeats (how often it is taken).

    Sizes are words.  See ``source_targets`` for the targets; a source's sum is off by
    half a document at most.  Which documents are taken depends on their ids only, and a
    larger target keeps all that a smaller one took.  Null and empty texts have size 0; a
    null source is a source of its own; rows that repeat an id are taken alike.
    """
    sized = _sized(docs, id_col, text_col, source_col, seed)
    plan = mix_plan(sized, weights, share, max_repeats).alias("p")
    return sized.alias("s").join(plan, F.col("s.source").eqNullSafe(F.col("p.source"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", repeats(F.col("s.position")).alias("repeats")
    )


def mixed_documents(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.5,
    max_repeats: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 0,
) -> DataFrame:
    """The documents that the mix takes, with a column ``repeats`` (replacing one of that name).

    Only the small plan is joined, so texts are not shuffled.
    """
    plan = mix_plan(_sized(docs, id_col, text_col, source_col, seed), weights, share, max_repeats)
    taken = docs.drop("repeats").alias("d").join(
        plan.alias("p"), F.col(f"d.{source_col}").eqNullSafe(F.col("p.source"))
    )
    return taken.select("d.*", repeats(position(F.col(f"d.{id_col}"), seed)).alias("repeats")).where("repeats > 0")
