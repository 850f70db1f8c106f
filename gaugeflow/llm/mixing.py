"""Mixing sources to target weights by entropy balancing.

Each source gets a token target.  Among all ways of repeating or leaving out
its documents, the expected copies closest to one each (in entropy) that meet
the target are a logistic tilt by document size, ``2 / (1 + exp(-t * size))``.
The tilt ``t`` of every source solves a convex problem, by Newton steps on
grouped sums.  The rates are then rounded into 0, 1 or 2 copies.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gaugeflow.llm.common import map_batches, numbered, prepare, read, save, texts_of

WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-7
# Rounding: cut points are found in this many bins, again within the bin that holds them.
BINS, REFINEMENTS = 1024, 3
FILLS = 4


def _sizes(batch: pa.RecordBatch) -> pa.RecordBatch:
    sizes = [len(t.split()) for t in texts_of(batch)]
    return pa.record_batch([*(batch.column(c) for c in ("key", "doc_id", "source")), pa.array(sizes, pa.int64())],
                           ["key", "doc_id", "source", "size"])


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source_no, source, source_size, target)`` from ``(source, size)`` rows.

    The sources, in code-point order with NULL last, weigh 3, 1, 2, 3, ...
    and share 1.5 times all words; no target exceeds twice its source's size,
    the excess going to the others by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = F.array(*map(F.lit, WEIGHTS))
    sources = save(numbered(sums.orderBy(F.asc_nulls_last("source")), "mixing", "source_no").withColumn(
        "weight", weights[(F.col("source_no") % len(WEIGHTS)).cast("int")]), "mixing")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, level, capped = F.col("source_size") * float(MOST_COPIES), 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        used, n, rest = sources.agg(F.sum(F.when(full, cap)), F.count(F.when(full, 1)),
                                    F.sum(F.when(~full, F.col("weight")))).first()
        if n == capped or not rest:
            break
        level, capped = (TOTAL_SHARE * total - (used or 0.0)) / rest, n
    return sources.select("source_no", "source", "source_size", F.least(cap, F.col("weight") * level).alias("target"))


def _exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its rows."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def _rate(tilt: Column, size: Column) -> Column:
    return F.lit(float(MOST_COPIES)) / (1 + F.exp(-tilt * size))


def solve_tilts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with the ``tilt`` of each source: Newton steps, halving the bracket where a step leaves it.

    Works on counts of documents per source and size.  A source whose target
    is everything twice, or nothing, has an infinite tilt.
    """
    counts = save(sizes.where("size > 0").groupBy("source_no", "size").agg(F.count("*").alias("n")), "mixing")
    most = F.col("source_size") * float(MOST_COPIES)
    free = (F.col("target") > 0) & (F.col("target") < most * (1 - 1e-12))
    state = save(targets.withColumns({
        "tilt": F.when(free, 0.0).when(F.col("target") > 0, float("inf")).otherwise(float("-inf")),
        "lo": F.lit(-50.0), "hi": F.lit(50.0), "error": F.when(free, 1.0).otherwise(0.0)}), "mixing")
    for _ in range(60):
        if (state.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
        rate, size = _rate(F.col("tilt"), F.col("size")), F.col("size").cast("double")
        sums = counts.join(state.where("error > 0").select("source_no", "tilt"), "source_no").groupBy("source_no").agg(
            _exact_sum(F.col("n") * size * rate).alias("got"),
            _exact_sum(F.col("n") * size * size * rate * (1 - rate / MOST_COPIES)).alias("slope"))
        step = F.col("tilt") + (F.col("target") - F.col("got")) / F.col("slope")
        moved = state.join(sums, "source_no", "left").withColumns({
            "lo": F.when(F.col("got") < F.col("target"), F.col("tilt")).otherwise(F.col("lo")),
            "hi": F.when(F.col("got") >= F.col("target"), F.col("tilt")).otherwise(F.col("hi")),
            "error": F.coalesce(F.abs(F.col("got") / F.col("target") - 1), F.lit(0.0))})
        state = save(moved.withColumn("tilt", F.when(F.col("error") <= TOLERANCE, F.col("tilt")).when(
            (step > F.col("lo")) & (step < F.col("hi")), step).otherwise((F.col("lo") + F.col("hi")) / 2)
        ).select(state.columns), "mixing")
    return state.select(*targets.columns, "tilt")


def _due() -> list[Column]:
    """The level at which each copy of a document (``key, rate``) is due."""
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 40)) / float(1 << 40)
    return [k - F.col("rate") - chance for k in range(1, MOST_COPIES + 1)]


def _round(docs: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Levels per source, and single copies besides, that bring whole copies near each source's target.

    Copy k of a document is due at level ``k - rate - u`` with a
    pseudo-random ``u`` in [0, 1) drawn from its ``key``; at level 0 this rounds every rate without
    bias.  Each source's level is moved until its copies just fit the target,
    the largest copies that still fit fill what is left, and a last one may
    pass the target where that comes closer.
    """
    copies = docs.where("size > 0").select("key", "source_no", "size", F.posexplode(F.array(*_due())).alias("copy", "due"))
    copies = save(copies, "mixing")
    levels = sources.select("source_no", "target", F.lit(-2.0).alias("level"), F.lit(0.0).alias("taken"))
    width = 4.0
    for _ in range(REFINEMENTS):
        width /= BINS
        bins = copies.join(levels, "source_no").where(
            (F.col("due") >= F.col("level")) & (F.col("due") < F.col("level") + width * BINS)).groupBy(
            "source_no", "target", "level", "taken", F.floor((F.col("due") - F.col("level")) / width).alias("bin")).agg(
            F.sum("size").alias("size"))
        upto = F.col("taken") + F.sum("size").over(Window.partitionBy("source_no").orderBy("bin"))
        fits = bins.withColumn("upto", upto).where("upto <= target").groupBy("source_no").agg(
            F.max("upto").alias("upto"))
        next_bin = bins.withColumn("upto", upto).where("upto > target").groupBy("source_no").agg(
            F.min("bin").alias("bin"))
        levels = save(levels.join(fits, "source_no", "left").join(next_bin, "source_no", "left").select(
            "source_no", "target", (F.col("level") + F.coalesce("bin", F.lit(BINS)) * width).alias("level"),
            F.coalesce("upto", "taken").alias("taken")), "mixing")
    left = save(copies.join(levels, "source_no").where("due >= level").select(
        "key", "copy", "source_no", "size"), "mixing")
    room = levels.select("source_no", (F.col("target") - F.col("taken")).alias("room"))
    added = docs.sparkSession.createDataFrame([], "source_no long, key long, copy int, size long")
    for last in [False] * FILLS + [True]:
        open_copies = left.join(added.select("key", "copy"), ["key", "copy"], "left_anti")
        best = F.struct("size", "key", "copy")
        pick = open_copies.join(room, "source_no").where("size < 2 * room" if last else "size <= room").groupBy(
            "source_no").agg((F.min(best) if last else F.max(best)).alias("pick"))
        found = save(pick.select("source_no", "pick.key", "pick.copy", "pick.size"), "mixing")
        added = added.unionByName(found)
        room = save(room.join(found.select("source_no", "size"), "source_no", "left").select(
            "source_no", (F.col("room") - F.coalesce("size", F.lit(0))).alias("room")), "mixing")
    return levels.select("source_no", "level"), added


def _key() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def _with_copies(rows: DataFrame, plan: DataFrame, extra: DataFrame) -> DataFrame:
    """``rows`` (``key, source, size``) with the ``source_size``, ``target``, ``rate`` and ``copies`` of each.

    ``plan`` has a row per source and ``extra`` a few per source, so neither
    join moves the rows while these tables are small.
    """
    rated = rows.withColumn("_source", F.struct("source")).join(plan, "_source").withColumn("rate", F.when(
        F.col("tilt") == float("inf"), float(MOST_COPIES)).when(F.col("tilt") == float("-inf"), 0.0).otherwise(
        _rate(F.col("tilt"), F.col("size"))))
    if "level" not in plan.columns:
        return rated
    due = reduce(add, [(at < F.col("level")).cast("long") for at in _due()])
    return rated.join(extra, "key", "left").withColumn("copies", F.when(
        F.col("size") > 0, F.least(due + F.coalesce("added", F.lit(0)), F.lit(MOST_COPIES))).otherwise(0).cast("long"))


def _plan(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of all documents, how to treat each source, and the keys of single copies taken besides."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).select(
        _key().alias("key"), "*")
    sizes = save(map_batches(rows, _sizes, "key long, doc_id long, source string, size long"), "mixing")
    sources = solve_tilts(save(sizes.withColumn("_source", F.struct("source")).join(
        (targets := source_targets(sizes)).select("source_no", F.struct("source").alias("_source")), "_source").drop(
        "_source", "source"), "mixing"), targets)
    plan = save(sources.select("source_no", F.struct("source").alias("_source"), "source_size", "target", "tilt"), "mixing")
    levels, added = _round(_with_copies(sizes, plan, plan), plan)
    return sizes, save(plan.join(levels, "source_no"), "mixing"), save(
        added.groupBy("key").agg(F.count("*").alias("added")), "mixing")


def mix(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, copies, rate)``, one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``size`` is the number
    of words, 0 for NULL and empty texts, which are never taken.  ``taken`` is
    ``copies * size``; it depends on what the rows hold, not on how they are
    stored or split.  NULL is a source of its own.  An empty table gives an
    empty result.  Repeated rows are documents of their own that are taken
    equally often.
    """
    return _with_copies(*_plan(docs)).select("doc_id", "size", "source_size", "target", (
        F.col("copies") * F.col("size")).alias("taken"), "copies", "rate")


def apply_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix` takes it.

    The copies are worked out again while the texts are read, so no text is
    shuffled.
    """
    _, plan, extra = _plan(docs)
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.col("doc.doc_id").cast("long").alias("doc_id"), F.col("doc.source").cast("string").alias("source"),
        F.col("doc.text").cast("string").alias("text")).select("doc", "source", _key().alias("key"), words.alias("size"))
    taken = _with_copies(rows, plan, extra).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    prepare(spark)
    return mix(read(spark, root, "documents"))
