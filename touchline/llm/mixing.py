"""Mixing sources to target weights, with a cap on repetition.

Each source has a weight and may be taken at most ``max_epochs`` times over.  The
targets are found by water-filling: sources sorted by how soon they reach their cap
fill up first, and what they leave is shared by weight among the rest.  Prefix sums
give the final level at once, so no loop over redistributions is needed.

A source then takes whole repetitions of itself, and a seeded fraction of one more:
its documents are put in a random but repeatable order, and those before a cut are
taken once more.  The cut lies where the wanted words are reached; a few small
documents then make up for what the document at the cut is too long or too short.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.common import WORD, table, written

MAX_EPOCHS = 3
WEIGHTS = (5, 2, 1)
SEED = 42
#: Slices of the random order that are summed first, so that no source is sorted in one task.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Adds ``weight``: the given weights in turn over ``source`` by code point, null last.

    ``sources`` has one row per source, not per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(values, (place % len(weights) + 1).cast("int")))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS, total: float | None = None) -> DataFrame:
    """Adds ``target`` to rows of ``source, source_size, weight``.

    ``total`` words are shared, by default as many as the sources hold.  If all caps
    together hold less, every source stops at its cap.  Weights must not be negative.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy("ratio", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.lit(float(total)) if total is not None else F.sum("source_size").over(everything).cast("double")
    cap = F.col("source_size") * F.lit(float(max_epochs))
    filled = (
        sources.withColumn("cap", cap)
        .withColumn("ratio", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight")).otherwise(F.lit(float("inf"))))
        .withColumn("rest", wanted - F.coalesce(F.sum("cap").over(by_cap), F.lit(0.0)))
        .withColumn("shares", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_cap), F.lit(0.0)))
        .withColumn("level", F.try_divide("rest", "shares"))
    )
    level = F.min(F.when(F.col("ratio") > F.col("level"), F.struct("ratio", "level"))).over(everything)["level"]
    target = F.least(F.col("cap"), F.coalesce(F.col("weight") * level, F.col("cap")))
    return filled.withColumn("target", F.when(F.col("weight") > 0, target).otherwise(F.lit(0.0))).select(*sources.columns, "target")


def _order(size: Column, id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col), size)


def _cuts(dealt: DataFrame, wanted: DataFrame) -> DataFrame:
    """``source, cut_slice, cut, reached``: where ``wanted (source, part)`` words are reached in the order of ``dealt``.

    A source that holds fewer words is cut at its end.
    """
    slices = dealt.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    summed = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(before), F.lit(0))).withColumn(
        "all", F.sum("slice_size").over(Window.partitionBy("source"))
    )
    at = summed.join(wanted, _same(summed, wanted)).withColumn("part", F.least("part", F.col("all").cast("double"))).where(
        (F.col("before") < F.col("part")) & (F.col("before") + F.col("slice_size") >= F.col("part"))
    ).select(summed["source"].alias("at_source"), F.col("slice").alias("at_slice"), "before", "part")
    inner = dealt.join(at, F.col("source").eqNullSafe(F.col("at_source")) & (F.col("slice") == F.col("at_slice")))
    upto = Window.partitionBy("source").orderBy("h").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    # A document is in when more than half of it lies before the wanted number of words.
    taken = F.col("upto") - F.col("size") / 2 <= F.col("part")
    return inner.withColumn("upto", F.col("before") + F.sum("size").over(upto)).groupBy("source").agg(
        F.first("slice").alias("cut_slice"),
        F.max(F.when(taken, F.col("h"))).alias("cut"),
        F.coalesce(F.max(F.when(taken, F.col("upto"))), F.first("before")).alias("reached"),
    )


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"])


def _upto(cut_slice: str, cut: str) -> Column:
    """Whether a row of ``slice, h`` lies at or before a cut; false without one."""
    place = (F.col("slice") < F.col(cut_slice)) | ((F.col("slice") == F.col(cut_slice)) & (F.col("h") <= F.col(cut)))
    return F.coalesce(place, F.lit(False))


def _small() -> Column:
    """Documents that are small beside what a source's cut leaves missing or takes too much."""
    return (F.col("size") > 0) & (F.col("size") * 2 <= F.abs("missing"))


def plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """One row per source of ``sized (id, source, size)``: target, whole repetitions and the cuts of one more.

    The first cut misses the target by up to half a document, which may be a long one.
    The second makes up for it with small documents: those before it are put in if
    words are ``missing``, and left out if there are too many.
    """
    dealt = sized.withColumn("h", _order(F.col("size"), "id", seed)).withColumn("slice", F.pmod("h", F.lit(SLICES)))
    sources = dealt.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = water_fill(cycled_weights(written(sources, "mixing"), weights), max_epochs)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = written(
        sources.withColumn("whole", F.floor(rate)).withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")), "mixing"
    )
    first = _cuts(dealt, sources.select("source", "part"))
    # Written, so that joins with the documents are planned by its real size.
    sources = written(sources.join(first, _same(sources, first), "left").select(
        sources["source"], "source_size", "weight", "target", "whole", "cut_slice", "cut",
        F.coalesce(F.col("part") - F.col("reached"), F.lit(0.0)).alias("missing"),
    ), "mixing")
    own = sources.select(F.col("source").alias("own_source"), "cut_slice", "cut", "missing")
    movable = dealt.join(own, dealt["source"].eqNullSafe(own["own_source"])).where(
        _small() & (_upto("cut_slice", "cut") != (F.col("missing") > 0))
    ).select("source", "size", "h", "slice")
    second = _cuts(movable, sources.select("source", F.abs("missing").alias("part")))
    return written(sources.join(second, _same(sources, second), "left").select(
        *[sources[c] for c in sources.columns], second["cut_slice"].alias("small_slice"), second["cut"].alias("small_cut")
    ), "mixing")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED,
) -> DataFrame:
    """Every row of ``docs`` as ``doc`` with ``size``, its source's size and target, and ``copies`` to take.

    A null source is a source of its own.  Texts without words are taken as often as
    their place in the order says; they add no words.
    """
    size = word_count(F.col(text_col))
    sized = written(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size")), "mixing")
    return decide(docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              size.alias("size")), plan(sized, weights, max_epochs, seed), seed)


def decide(sized: DataFrame, sources: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds each row's source figures and ``copies``; a row's copies depend on the row and its source alone."""
    own = sources.withColumnRenamed("source", "own_source")
    placed = sized.withColumn("h", _order(F.col("size"), "id", seed)).withColumn("slice", F.pmod("h", F.lit(SLICES)))
    more = F.when(_small() & _upto("small_slice", "small_cut"), F.col("missing") > 0).otherwise(_upto("cut_slice", "cut"))
    return (
        placed.join(own, placed["source"].eqNullSafe(own["own_source"]), "left")
        .withColumn("copies", F.col("whole") + more.cast("long"))
        .drop("own_source", "whole", "cut_slice", "cut", "small_slice", "small_cut", "missing", "h", "slice")
    )


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    docs = table(spark, folder, "documents")
    sized = written(docs.select(F.col("doc_id").alias("id"), "source", word_count(F.col("text")).alias("size")), "mixing")
    return decide(sized, plan(sized)).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
        "source", "copies",
    )


def repeated(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows repeated, or left out, by their ``copies``."""
    mixed = mix(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
