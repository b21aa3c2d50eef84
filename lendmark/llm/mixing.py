"""Mix sources to target shares by repeating or leaving out whole documents.

Each source gets a target number of words.  Its documents are then wanted
``target / size of the source`` times each: a whole part, and a fraction that is
rounded by pivotal sampling.  Two documents with fractions meet, words move at
random from one to the other until one of them is wanted a whole number of times,
and the other one goes on with what is left.  Small groups of documents are
settled this way in parallel; what is left of each group meets in the next level
of a tree.  Rounding the last document of a source is made up for by a few short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP = 64  # documents settled together, and groups joined per level

N_WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, source_size)``, one row per source.

    Sources in code point order (null last) take the weights in turn and share the
    words of the whole collection.  A target stops at ``most`` times its source, and
    the rest is shared among the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("weight", F.get(turn, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    # Sources reach their limit in the order of limit per weight; each one tests the share left to it and all later ones.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    shared = weighed.withColumn("share", left / F.sum("weight").over(onward))
    limited = F.col("share") * F.col("weight") > most * F.col("source_size")
    rate = F.min(F.when(~limited, F.struct(F.col("source_size") / F.col("weight"), "share"))).over(everything)["share"]
    return shared.withColumn("rate", rate).select(
        "source", "source_size", F.least(most * F.col("source_size"), F.col("rate") * F.col("weight")).alias("target")
    )


def _settle(group: Column, seed: int) -> Column:
    """Settle an array of (key, size, part) documents down to one: ``open`` is left, ``done`` are the others."""

    def meet(state: Column, new: Column) -> Column:
        old = state["open"]
        up = F.least((1 - old["part"]) * old["size"], new["part"] * new["size"])
        down = F.least(old["part"] * old["size"], (1 - new["part"]) * new["size"])
        draw = F.pmod(F.xxhash64(old["key"], new["key"], F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
        moved = F.when(draw * (up + down) < down, up).otherwise(-down)
        old_part, new_part = old["part"] + moved / old["size"], new["part"] - moved / new["size"]
        # The one whose bound stopped the move is whole now.
        old_whole = F.when(moved >= 0, (1 - old["part"]) * old["size"] <= new["part"] * new["size"]).otherwise(
            old["part"] * old["size"] <= (1 - new["part"]) * new["size"]
        )
        with_part = lambda x, part: F.struct(x["key"].alias("key"), x["size"].alias("size"), part.alias("part"))
        old_now, new_now = with_part(old, old_part), with_part(new, new_part)
        whole = F.when(old_whole, with_part(old, F.round(old_part))).otherwise(with_part(new, F.round(new_part)))
        return F.struct(F.when(old_whole, new_now).otherwise(old_now).alias("open"), F.concat(state["done"], F.array(whole)).alias("done"))

    start = F.struct(F.get(group, F.lit(0)).alias("open"), F.slice(group, 1, 0).alias("done"))
    return F.aggregate(F.slice(group, 2, F.greatest(F.size(group), F.lit(1))), start, meet)


def mix_sources(docs: DataFrame, *, weights: Sequence[float] = (5, 2, 1), most: int = 3, seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``source``,
    ``text_key`` (hash of the text), ``n_rows``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` and ``copies`` (0 to ``most``).  Rows equal in these three
    columns are one document with ``n_rows`` rows, all taken ``copies`` times.  The same
    rows and ``seed`` always give the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(N_WORDS)), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
    units = rows.groupBy("doc_id", "source", "text_key", "size").agg(F.count("*").alias("n_rows")).checkpoint()
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes.select("source", "source_size"), weights, most)
    known = targets.join(sizes.select(F.col("source").alias("s"), "n_docs"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    known = known.withColumnRenamed("source", "s").checkpoint()
    key = F.xxhash64("doc_id", "source", "text_key", F.lit(seed))
    wanted = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    placed = units.join(known, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("key", key).withColumn("wanted", wanted)
    placed = placed.withColumn("whole", F.floor(F.col("wanted") + 1e-9)).withColumn("part", F.greatest(F.col("wanted") - F.col("whole"), F.lit(0.0)))

    weight = (F.col("size") * F.col("n_rows")).cast("double")
    group = F.pmod("key", F.ceil(F.col("n_docs") / GROUP))
    fractional = placed.where("part > 0 and size > 0").select("source", group.alias("group"), F.struct("key", weight.alias("size"), "part").alias("doc"))
    groups = known.agg(F.max(F.ceil(F.col("n_docs") / GROUP))).first()[0] or 1
    open_, settled = fractional, []
    while True:
        met = open_.groupBy("source", "group").agg(F.sort_array(F.collect_list("doc")).alias("docs"))
        met = met.select("source", "group", _settle(F.col("docs"), seed).alias("x")).checkpoint()
        settled.append(met.select(F.explode("x.done").alias("doc")))
        if groups == 1:
            break
        groups = -(-groups // GROUP)
        open_ = met.select("source", F.floor(F.col("group") / GROUP).alias("group"), F.col("x.open").alias("doc"))
    last = met.select("source", F.col("x.open").alias("doc"))
    extra = last.select("doc")
    for more in settled:
        extra = extra.union(more)
    extra = extra.select(F.col("doc.key").alias("key"), F.round("doc.part").cast("bigint").alias("extra")).checkpoint()
    changed = _even_out(fractional.select("source", "group", "doc.key", "doc.size"), extra, last)
    return placed.join(extra, "key", "left").join(changed, "key", "left").select(
        "doc_id", "source", "text_key", "n_rows", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("changed", "extra", F.lit(0))).alias("copies"),
    )


def _even_out(some: DataFrame, extra: DataFrame, last: DataFrame) -> DataFrame:
    """``(key, changed)``: small documents that make up for rounding each source's last, perhaps long, document.

    As many groups of a source's documents are looked at as hold about twice the
    difference.  The largest documents that still fit are taken once more, or once less,
    until the difference is smaller than any of them.
    """
    part = F.col("doc.part")
    off = last.select(F.col("source").alias("s"), F.col("doc.key").alias("last"), ((part - F.round(part)) * F.col("doc.size")).alias("off"))
    fit = some.join(extra, "key").join(off, F.col("source").eqNullSafe(F.col("s")))
    fit = fit.where((F.col("key") != F.col("last")) & (F.col("size") <= F.abs("off")) & (F.col("extra") == F.when(F.col("off") > 0, 0).otherwise(1)))
    by_source = fit.groupBy(F.col("s").alias("of")).agg((F.sum("size") / (F.max("group") + 1)).alias("per_group"))
    fit = fit.join(by_source, F.col("s").eqNullSafe(F.col("of"))).where(F.col("group") <= 2 * F.abs("off") / F.col("per_group"))
    by_size = fit.groupBy("s").agg(F.abs(F.first("off")).alias("off"), F.sort_array(F.collect_list(F.struct("size", "key", "extra")), asc=False).alias("docs"))
    start = F.struct(F.col("off").alias("off"), F.slice("docs", 1, 0).alias("took"))
    took = F.aggregate("docs", start, lambda state, doc: F.when(
        doc["size"] <= state["off"], F.struct((state["off"] - doc["size"]).alias("off"), F.concat(state["took"], F.array(doc)).alias("took"))
    ).otherwise(state))
    return by_size.select(F.explode(took["took"]).alias("doc")).select("doc.key", (1 - F.col("doc.extra")).alias("changed"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them, with their columns as they are."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("key"))
    taken = mix.where("copies > 0").select("doc_id", "source", "text_key", "copies")
    same = F.col("row.doc_id").eqNullSafe(taken.doc_id) & F.col("row.source").eqNullSafe(taken.source) & (F.col("key") == taken.text_key)
    repeated = rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("row.*")
