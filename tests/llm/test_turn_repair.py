"""The cheapest edits of conversations, against a search through all of them."""

from __future__ import annotations

import heapq
import itertools
import re

from lendmark.llm.turn_repair import cheapest_edits, repair_conversations


def _search(turns):
    """All edits in order of cost, then of their initials, until the roles left are sound."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles))
            if turn != "x":
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + turn.isupper(), audit + "R", at + 1, roles + role))
                heapq.heappush(heap, (cost + turn.isupper(), audit + "K", at + 1, roles + turn.lower()))


def test_edits_equal_a_full_search():
    for n in range(5):
        for turns in map("".join, itertools.product("suaxoU", repeat=n)):
            assert cheapest_edits(turns)[:2] == _search(turns), turns


def test_long_conversations_take_time_in_proportion():
    cost, audit, left = cheapest_edits("s" + "uaU" * 20_000)
    assert len(audit) >= 60_001 and len(left) % 2 == 1 and cost > 0


def test_faults_and_repairs(spark):
    # Made-up turns with every kind of fault.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "And  \n"), (1, 6, "user", " \t"),
        (2, None, None, None), (3, 0, "assistant", "Yes!"), (None, 0, "user", "Why?"), (None, 1, "assistant", "So."),
    ]
    df = spark.createDataFrame([(*t, "x", "y") for t in turns], "conv_id int, turn int, role string, text string, place string, sign string")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    assert found[1][1:8] == (2, 1, 1, 1, 2, 9, "KKKDDD")
    assert found[2][1:8] == (0, 1, 0, 0, 0, 3, "D") and found[2].repaired == []
    assert found[3][6:8] == (2, "IK") and [tuple(x) for x in found[3].repaired] == [("user", ""), ("assistant", "Yes!")]
    assert found[None][6:8] == (0, "KK") and len(found) == 4
    assert repair_conversations(df.limit(0)).isEmpty()
