import hashlib
import heapq
import itertools

import pytest

from newsflow.llm.repair import cheapest_edits, repair_conversations, repaired_turns

TURNS = "conv_id long, turn int, role string, text string"


def searched(symbols: str) -> tuple[int, str]:
    """Cheapest edits by a search over all of them, the first in the alphabet among equals."""
    queue, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, last = heapq.heappop(queue)
        if (place, last) in done:
            continue
        done.add((place, last))
        if place == len(symbols) and last in ("", "a"):
            return cost, edits
        due = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", place, due))
        if place < len(symbols):
            symbol = symbols[place]
            heapq.heappush(queue, (cost + 2, edits + "D", place + 1, last))
            if symbol != "-":
                extra, role = (5 if symbol.isupper() else 0), symbol.lower()
                heapq.heappush(queue, (cost + extra + 1, edits + "R", place + 1, due))
                if role == due or (role, last) == ("s", ""):
                    heapq.heappush(queue, (cost + extra, edits + "K", place + 1, role))


def test_edits_equal_a_search_over_all_of_them():
    for length in range(5):
        for symbols in map("".join, itertools.product("suaxSUA-", repeat=length)):
            assert cheapest_edits(symbols) == searched(symbols), symbols


@pytest.mark.parametrize("symbols", ["u" * 37 + "a" * 22, "s" * 9 + "ua" * 20 + "U" * 30, "-" * 50 + "A" * 13 + "x" * 17, "a" * 100])
def test_long_runs(symbols):
    assert cheapest_edits(symbols) == searched(symbols)


def test_a_million_equal_turns():
    cost, edits = cheapest_edits("u" * 1_000_000)
    assert (cost, len(edits), edits.count("R")) == (500_000, 1_000_000, 500_000)


def test_findings_edits_and_texts(spark):
    """Made-up turns, each conversation with faults of its own."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "One?"), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 4, "assistant", " \t"),
        (3, None, "assistant", "First."), (3, 1, None, "Second."), (3, 2, "user", None),
        (None, 1, "user", "Lost and cut"), (None, 2, "assistant", "Found."),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], f"{TURNS}, plan string")
    ids = spark.createDataFrame([(1,), (9,), (9,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(turns, ids).collect()}

    def sha(*lines):
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello.", "assistant:Hello!")),
        2: (2, 1, 1, 0, 2, 5, "KRDD", sha("user:One?", "assistant:Two.")),
        3: (0, 1, 0, 0, 2, 4, "RRD", sha("user:First.", "assistant:Second.")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 1, 0, 4, "DD", sha("")),
    }
    rows = sorted(map(tuple, repaired_turns(turns).filter("conv_id in (2, 3)").collect()))
    assert rows == [(2, 0, "Keep", "user", "One?"), (2, 1, "Rerole", "assistant", "Two."),
                    (3, 0, "Rerole", "user", "First."), (3, 1, "Rerole", "assistant", "Second.")]


def test_a_leading_answer_goes_and_empty_tables_stay_empty(spark):
    """Made-up turns that begin with an answer."""
    turns = spark.createDataFrame([(1, 0, "assistant", "A."), (1, 1, "user", "B."), (1, 2, "assistant", "C.")], TURNS)
    assert [(r.edit, r.text) for r in repaired_turns(turns).orderBy("place").collect()] == [("Keep", "B."), ("Keep", "C.")]
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repaired_turns(turns.limit(0)).count() == 0
