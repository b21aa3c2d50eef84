"""Conversations repaired by the cheapest edits that make their turns alternate.

A sound conversation has an optional system turn, then user and assistant turns in turn,
ending with an assistant's.  Edits move through a lattice: its nodes say how many turns are
dealt with and which role came last, its arcs are the edits with their whole-number costs.

The cheapest way is found by an auction.  Every node has a price that never exceeds the cost
from there to the end.  A path grows from a node along the arc whose cost and next price are
least.  Where the own price is below that sum, it rises to it and the path draws back by a
node.  Nodes are settled from the last turn to the first, so a path ends as soon as it meets
a settled one.  At last all prices are exact costs, the arcs of all cheapest ways are those
where cost and price difference agree, and the first way in alphabetical order is read off.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

SPACES = " \t\n\v\f\r"

# What came last: nothing, the system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (NOTHING, ASSISTANT)  # a conversation may end here
AWAITED = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
FITS = {("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# One character stands for each turn: its role's initial, in capitals if it is truncated.
OTHER = "o"  # a role that fits nowhere
MUST_GO = "x"  # a blank or repeated turn


def _edits(turns: str, at: int, last: int) -> list[tuple[str, int, tuple[int, int]]]:
    """``(initial, cost, next node)`` of every edit possible at a node, in alphabetical order."""
    awaited = AWAITED[last]
    edits = [("I", INSERT_COST, (at, awaited))]
    if at < len(turns):
        turn = turns[at]
        edits.insert(0, ("D", DELETE_COST, (at + 1, last)))
        if turn != MUST_GO:
            extra = TRUNCATED_COST * turn.isupper()
            if (kept := FITS.get((turn.lower(), last))) is not None:
                edits.append(("K", extra, (at + 1, kept)))
            edits.append(("R", REROLE_COST + extra, (at + 1, awaited)))
    return edits


def _settle(turns: str, at: int, prices: Counter, settled: set[tuple[int, int]]) -> None:
    """Make the prices of the four nodes before turn ``at`` exact; all later ones are."""
    if at < len(turns):
        # Every way leads past the next turn, so no price can be lower than the least one there.
        prices.update({(at, last): min(prices[at + 1, role] for role in range(4)) for last in range(4)})
    for last in range(4):
        path = [(at, last)]
        while path[-1] not in settled:
            node = path[-1]
            cost, ahead = min((cost + prices[ahead], ahead) for _, cost, ahead in _edits(turns, *node))
            if prices[node] < cost:
                prices[node] = cost
                if len(path) > 1:
                    path.pop()
            else:
                path.append(ahead)
        settled.update(path)


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> tuple[int, str, list[dict]]:
    """The cost of the cheapest edits, their initials, and the turns they leave.

    ``turns`` has one character per turn (see ``MUST_GO``).  Initials are those of Delete, Insert, Keep and Rerole; among equally
    cheap ways the first in alphabetical order counts.  Each turn left has its place in
    ``turns`` (null: inserted) and its new ``role`` (null: the old one).
    """
    prices, settled = Counter(), {(len(turns), last) for last in WHOLE}
    for at in range(len(turns), -1, -1):
        _settle(turns, at, prices, settled)
    node, audit, left = (0, NOTHING), [], []
    while node[0] < len(turns) or node[1] not in WHOLE:
        initial, ahead = next((initial, ahead) for initial, cost, ahead in _edits(turns, *node) if prices[node] == cost + prices[ahead])
        if initial != "D":
            left.append({"turn": None if initial == "I" else node[0], "role": None if initial == "K" else ROLE_NAMES[ahead[1]]})
        audit.append(initial)
        node = ahead
    return prices[0, NOTHING], "".join(audit), left


@F.arrow_udf(StructType([
    StructField("cost", LongType()), StructField("audit", StringType()),
    StructField("left", ArrayType(StructType([StructField("turn", IntegerType()), StructField("role", StringType())]))),
]))
def _edited(turns: pa.Array) -> pa.Array:
    cost, audit, left = zip(*map(cheapest_edits, turns.to_pylist())) if len(turns) else ((), (), ())
    kind = pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))
    return pa.StructArray.from_arrays([pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(left, kind)], ["cost", "audit", "left"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and how it reads after the cheapest edits.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken in order of ``turn`` (nulls first), ties by role and text; null roles and
    texts count as empty.  Each turn's first fault counts: ``blank`` (no visible character),
    ``duplicate`` (role and text as in an earlier turn), ``truncated`` (the last visible
    character ends no sentence).  ``gaps`` counts the numbers missing between the first and
    the last turn, ``illegal`` the neighbours whose roles can't follow each other.

    Keeping a turn is free.  Giving it another role costs 2, deleting it 3, inserting an empty
    one 2, and a truncated turn that stays 1; blank and duplicate turns must go.  ``cost`` and
    ``audit`` tell the edits, and ``repaired`` holds the ``role`` and ``text`` of each turn left.

    A conversation is one sequence and is put together in one task, where Python sees one
    character per turn.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    # Dealt out once, by conversation, for both windows and the grouping.
    seen = rows.repartition("conv_id").withColumn("place", F.row_number().over(in_order))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    ends = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    fault = F.when(ends == "", "blank").when(again, "duplicate").when(~ends.isin(".", "!", "?"), "truncated")
    initial = F.substring("role", 1, 1)
    judged = seen.withColumn("fault", fault).withColumn("pair", F.concat(F.lag(initial).over(Window.partitionBy("conv_id").orderBy("place")), initial))
    sign = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    sign = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(sign)).otherwise(sign)
    whole = judged.withColumn("sign", sign).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "sign"))).alias("turns"),
    )
    edited = whole.withColumn("edited", _edited(F.array_join("turns.sign", "")))
    old = lambda x: F.get("turns", x["turn"])
    repaired = F.transform("edited.left", lambda x: F.struct(
        F.coalesce(x["role"], old(x)["role"]).alias("role"), F.coalesce(old(x)["text"], F.lit("")).alias("text")
    ))
    return edited.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edited.cost", "edited.audit", repaired.alias("repaired"))
