"""Mixing sources to target weights by choosing how often each document is taken.

A source's target is a number of words.  Every document of it should appear target / source size
times; the whole part of that is certain, the fraction is a chance.  Pivotal rounding settles the
chances together: two documents meet, and words move at random from one to the other until one of them is
wholly in or wholly out.  The other goes on to the next meeting.  The words in the mix
stay the same throughout, so a source misses its target by less than one document.  Documents meet in small groups;
what each group leaves over meets in the next level, down to one document per source.

Everything here runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import Scratch, numbered
from .words import WORD

#: Documents that meet in one group, on average.
GROUP_DOCUMENTS = 64
MOST_COPIES = 2

UNIT = "struct<unit:bigint,size:bigint,words:double>"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)).cast("long"), F.lit(0).cast("long"))


def unit_of(docs: DataFrame) -> Column:
    """What names a document in a mix: its doc_id, or a hash of its text if it has none."""
    return F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"].cast("string")))


def source_targets(sources: DataFrame, total: float, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to sources (source, source_size, weight): shares of ``total`` by weight.

    No target exceeds ``most_copies`` times its source's size; the excess is shared anew by weight among the rest.
    """
    limit = F.col("source_size") * F.lit(float(most_copies))
    rate = -1.0
    while True:
        full = limit <= F.col("weight") * F.lit(rate)
        row = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        capped, weight = float(row[0] or 0), float(row[1] or 0)
        if not weight or total <= capped:
            break
        following = (total - capped) / weight
        if following <= rate:
            break
        rate = following
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(max(rate, 0.0))))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """The document carried on meets the next one: one of them is settled, the other is carried on."""
    one = state["carried"]
    into_one = F.least(one["size"] - one["words"], other["words"])
    into_other = F.least(one["words"], other["size"] - other["words"])
    chance = F.pmod(F.xxhash64(F.lit(seed), one["unit"], other["unit"]), F.lit(1 << 40)) / F.lit(float(1 << 40))
    grows = chance * (into_one + into_other) < into_other

    def outcome(settled: Column, taken: Column, carried: Column, words: Column) -> Column:
        return F.struct(
            F.struct(carried["unit"].alias("unit"), carried["size"].alias("size"), words.cast("double").alias("words")).alias("carried"),
            F.concat(state["settled"], F.array(F.struct(settled["unit"].alias("unit"), taken.alias("taken")))).alias("settled"))

    both = one["words"] + other["words"]
    yes, no = F.lit(1), F.lit(0)
    return (F.when(grows & (one["size"] - one["words"] <= other["words"]), outcome(one, yes, other, both - one["size"]))
            .when(grows, outcome(other, no, one, both))
            .when(one["words"] <= other["size"] - other["words"], outcome(one, no, other, both))
            .otherwise(outcome(other, yes, one, both - other["size"])))


def pivotal_rounding(units: DataFrame, scratch: Scratch, seed: int = 0) -> DataFrame:
    """Settle units (source, unit, size, words) with 0 < words < size: (source, unit, taken), taken 0 or 1.

    The sum of size * taken over a source differs from the sum of words by less than one unit.
    """
    nothing = F.array().cast("array<struct<unit:bigint,taken:int>>")
    counted = scratch.store(units.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("rows")))
    most = counted.agg(F.max("rows")).first()[0] or 0
    level = (units.join(counted, F.col("source").eqNullSafe(F.col("of")))
             .select("source", "rows", F.struct("unit", "size", "words").alias("item")))
    settled, depth = None, 0
    while most > 0:
        rows = F.ceil(F.col("rows") / GROUP_DOCUMENTS)
        group = F.pmod(F.xxhash64(F.lit(seed), F.lit(depth), "item.unit"), rows)
        groups = (level.groupBy("source", rows.alias("rows"), group.alias("group"))
                  .agg(F.sort_array(F.collect_list("item")).alias("items")))
        start = F.struct(F.element_at("items", 1).cast(UNIT).alias("carried"), nothing.alias("settled"))
        met = F.aggregate(F.slice("items", F.lit(2), F.size("items")), start, lambda state, item: _meet(state, item, seed))
        stored = scratch.store(groups.select("source", "rows", met.alias("met")))
        part = stored.select("source", F.inline("met.settled"))
        settled = part if settled is None else settled.union(part)
        level = stored.select("source", "rows", F.col("met.carried").alias("item"))
        depth += 1
        if most <= 1:
            break
        most = -(-most // GROUP_DOCUMENTS)
    if settled is None:
        return units.select("source", "unit", F.lit(0).alias("taken"))
    last = F.pmod(F.xxhash64(F.lit(seed), F.lit("last"), "item.unit"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return settled.union(level.select("source", "item.unit", (last * F.col("item.size") < F.col("item.words")).cast("int")))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """How often each document (doc_id, source, text) goes into a mix of ``share`` times all words.

    ``weights`` holds (source, weight), one row per source; a source without a positive weight isn't taken.
    Returns doc_id, source, unit, size (words), source_size, target, copies and taken (copies * size).  A document is
    taken at most twice.  The same input gives the same mix.

    A null text has no words; a document without words is taken 0 times.  A null source is a source of its own.
    Rows that repeat a doc_id within a source are decided together, and so are equal texts without a doc_id: ``unit``
    names what is decided together.  An empty table gives no rows.  Further columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    text = F.col("text").cast("string")
    sized = scratch.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                      unit_of(docs).alias("unit"),
                                      word_count(text).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = scratch.store(sources.join(weights.toDF("of", "weight"), F.col("source").eqNullSafe(F.col("of")), "left")
                            .select("source", "source_size", F.greatest(F.coalesce(F.col("weight"), F.lit(0)), F.lit(0)).alias("weight")))
    total = share * float(sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = scratch.store(source_targets(sources, total))

    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(of, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", expected).drop("of")
    units = (rated.where("size > 0 and expected > floor(expected)").groupBy("source", "unit")
             .agg(F.sum("size").alias("size"), F.first("expected").alias("expected")))
    units = scratch.store(units.select("source", "unit", "size", (F.col("size") * (F.col("expected") - F.floor("expected"))).alias("words")))
    taken = pivotal_rounding(units, scratch, seed).toDF("by", "settled", "more")
    copies = F.when(F.col("size") > 0, F.floor("expected").cast("int") + F.coalesce("more", F.lit(0))).otherwise(0)
    return scratch.result(
        rated.join(taken, F.col("source").eqNullSafe(F.col("by")) & (F.col("unit") == F.col("settled")), "left")
        .select("doc_id", "source", "unit", "size", "source_size", "target", copies.alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size")))


def cycling_weights(docs: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """(source, weight): weights dealt in turn to the sources in code point order, a null source last."""
    sources = docs.select(F.col("source").cast("string").alias("source")).distinct()
    ranked = numbered(sources, [F.col("source").asc_nulls_last()], "rank", Scratch(docs.sparkSession, "source-weights"))
    weight = F.element_at(F.array(*[F.lit(w) for w in cycle]), (F.col("rank") % len(cycle) + 1).cast("int"))
    return ranked.select("source", weight.alias("weight"))
