"""The agenda's repairs against every possible repair, and repaired turns against a plain walk."""

import hashlib
import itertools
import random
import re
from functools import lru_cache

import pytest

from marketlane.llm.conversation_repair import cheapest_repair, repair_conversations, turn_digests

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns: str, faults: str):
    """The least (cost, edits) of all repairs with at most one insertion more than there are turns."""
    size = len(turns)

    @lru_cache(None)
    def options(at: int, inserts: int) -> list:
        out = [(0, "", "")] if at == size else []
        if inserts:
            out += [(c + 3, "I" + e, r + t) for c, e, t in options(at, inserts - 1) for r in "ua"]
        if at < size:
            rest = options(at + 1, inserts)
            out += [(c + 4, "D" + e, t) for c, e, t in rest]
            if faults[at] in ".t":
                extra = 3 * (faults[at] == "t")
                out += [(c + extra, "K" + e, turns[at] + t) for c, e, t in rest]
                out += [(c + extra + 3, "R" + e, r + t) for c, e, t in rest for r in "ua"]
        return out

    return min((c, e) for c, e, t in options(0, 2) if SOUND.fullmatch(t))


def test_every_short_conversation():
    for size in range(4):
        for turns in itertools.product("sua?", repeat=size):
            for faults in itertools.product(".btd", repeat=size):
                pair = "".join(turns), "".join(faults)
                assert cheapest_repair(*pair) == every_repair(*pair), pair


def test_longer_conversations():
    rng = random.Random(5)
    for _ in range(60):
        pair = "".join(rng.choices("suuaa?", k=5)), "".join(rng.choices("...btd", k=5))
        assert cheapest_repair(*pair) == every_repair(*pair), pair


def test_very_long_conversation():
    assert cheapest_repair("ua" * 50_000, "." * 100_000) == (0, "K" * 100_000)


# The turns below are made up for the test.
TURNS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 4, "assistant", None),
    (3, None, "user", ""), (4, 5, "assistant", "Yes."), (None, 0, "user", "Lost?"),
]


@pytest.fixture(scope="module")
def repaired(spark):
    rows = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, cost string")
    return repair_conversations(rows)


def test_faults_and_edits(repaired):
    got = {r.conv_id: tuple(r)[1:] for r in repaired.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 2, 14, "KDRD"), 3: (0, 1, 0, 0, 0, 4, "D"),
                   4: (0, 0, 0, 0, 0, 3, "IK"), None: (0, 0, 0, 0, 0, 3, "KI")}


def test_repaired_turns(repaired):
    got = sorted((tuple(r) for r in repaired.turns.collect()), key=lambda r: (r[0] or 0, r[1]))
    assert got == [(None, 1, "K", "user", "Lost?"), (None, 2, "I", "assistant", ""),
                   (1, 1, "K", "user", "Hello."), (1, 2, "K", "assistant", "Hi!"),
                   (2, 1, "K", "user", "One."), (2, 2, "R", "assistant", "Two"),
                   (4, 1, "I", "user", ""), (4, 2, "K", "assistant", "Yes.")]
    digests = {r.conv_id: r.sha256 for r in turn_digests(repaired.turns).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:Two").hexdigest() and len(digests) == 4


def test_empty_table(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.conversations.collect() == repair.turns.collect() == []
