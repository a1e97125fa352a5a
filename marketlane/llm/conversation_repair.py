"""Repair conversations whose turns are missing, empty, repeated, cut off or in the wrong role.

A sound conversation has an optional system turn, then user and assistant in
turn, and ends with the assistant.  A repair keeps, re-roles or deletes each
turn and may insert empty ones; the cheapest repair wins.

The search is a lightest-derivation agenda.  An item stands for the turns from
some place on, together with the roles that may still follow.  A deduction puts
one edit in front of an item, at a price.  Items leave the agenda in the order
of (cost, turns covered, first edit); every deduction raises the cost or covers
one more turn, so an item's first appearance is its cheapest, and the search
ends when the whole conversation appears.  One edit leads to one item only, so
repairs of equal cost are told apart by their first edit.

Only one character per turn goes through the search.  Texts are shuffled once and
then streamed past their conversation's edits, so no task holds a whole
conversation, however long it is.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlane.functions.lineage import cut

#: What follows an item: an optional system turn, a user after the system turn, an assistant, another user or the end.
START, FIRST_USER, ASSISTANT, USER = range(4)
#: (state before, role) -> state after.
FOLLOWS = {(START, "s"): FIRST_USER, (START, "u"): ASSISTANT, (FIRST_USER, "u"): ASSISTANT, (ASSISTANT, "a"): USER,
           (USER, "u"): ASSISTANT}
ENDS = (START, USER)
WRITABLE = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
SPACE = r"\x20\x09-\x0D"

REPAIRED = "conv_id long, place long, edit string, role string, text string"


def _before(turns: str, faults: str, at: int, state: int) -> Iterator[tuple]:
    """Deductions from the item (at, state): (price, edit, item with that edit in front)."""
    for (earlier, role), later in FOLLOWS.items():
        if later != state:
            continue
        if role in WRITABLE:
            yield INSERT, "I", (at, earlier)
        if at and faults[at - 1] in ".t":
            price = CUT_OFF * (faults[at - 1] == "t")
            if turns[at - 1] == role:
                yield price, "K", (at - 1, earlier)
            elif role in WRITABLE:
                yield price + REROLE, "R", (at - 1, earlier)
    if at:
        yield DELETE, "D", (at - 1, state)


@lru_cache(maxsize=10_000)
def cheapest_repair(turns: str, faults: str) -> tuple[int, str]:
    """(cost, edits) for turns given by role initials and faults (b, d, t, or a point for none).

    Edits are K(eep), R(ole), D(elete) and I(nsert), in order; of equally cheap ones the first in ASCII order.
    """
    size, goal = len(turns), (0, START)
    agenda = [(0, 0, "", (size, state), None) for state in ENDS]
    done = {}
    while goal not in done:
        cost, covered, edit, item, rest = heapq.heappop(agenda)
        if item in done:
            continue
        done[item] = (cost, edit, rest)
        for price, first, earlier in _before(turns, faults, *item):
            if earlier not in done:
                heapq.heappush(agenda, (cost + price, size - earlier[0], first, earlier, item))
    edits, item = [], goal
    while item is not None:
        _, edit, item = done[item]
        edits.append(edit)
    return done[goal][0], "".join(edits)


def _search(turns: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cheapest_repair(*pair) for pair in zip(turns, faults)], columns=["cost", "audit"])


def _illegal(turns: pd.Series) -> pd.Series:
    return turns.map(lambda t: sum(a + b not in ("su", "ua", "au") for a, b in zip(t, t[1:]))).astype("int64")


def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sorted rows, each conversation led by a row that holds its edits, to repaired turns."""
    edits, at, place, expected = "", 0, 0, "u"
    for batch in batches:
        out = []

        def write(edit: str, role: str | None, text: str) -> None:
            nonlocal place, expected
            role = role or WRITABLE[expected]
            expected = "a" if role[:1] == "u" else "u"
            place += 1
            out.append((conv_id, place, edit, role, text))

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == "I":
                write("I", None, "")
                at += 1

        for conv_id, leads, role, text in zip(batch.conv_id, batch.leads, batch.role, batch.text):
            if leads:
                edits, at, place, expected = text, 0, 0, "u"
            else:
                edit = edits[at]
                at += 1
                if edit != "D":
                    write(edit, role if edit == "K" else None, text)
            insert()
        yield pd.DataFrame(out, columns=["conv_id", "place", "edit", "role", "text"])


@dataclass
class Repair:
    #: conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    conversations: DataFrame
    #: conv_id, place (from 1), edit, role, text; each conversation's turns stand together and in order
    turns: DataFrame


def repair_conversations(conversations: DataFrame) -> Repair:
    """Count the faults of each conversation and mend it at the least cost.

    Takes conv_id, turn, role and text; other columns are ignored.  Turns are read
    by turn (null first); those with an equal turn by role, then by the text's
    SHA-256.  A null role or text reads as one space, which makes the turn blank.
    Repeated rows are duplicates and go.  Faults, of which a turn's first counts:
    ``blank`` text, ``duplicate`` of an earlier role and text, ``truncated`` text
    that ends without . ! or ?.  ``gaps`` are numbers missing between the first and
    the last turn, ``illegal`` neighbours whose roles can't follow each other.  Rows
    without conv_id are one conversation.  An empty table gives empty results.
    Texts may have any length.
    """
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                                F.coalesce("role", F.lit(" ")).alias("role"),
                                F.coalesce("text", F.lit(" ")).alias("text")) \
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    own = F.when(~F.col("text").rlike(f"[^{SPACE}]"), "b").when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "t") \
        .otherwise(".")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    marks = rows.select("conv_id", "turn", "role", "digest", initial.alias("initial"), own.alias("own")) \
        .withColumn("copy", F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))) \
        .withColumn("fault", F.when((F.col("own") != "b") & (F.col("copy") > 1), "d").otherwise(F.col("own")))
    ordered = marks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "digest", "copy", "fault", "initial"))).alias("all"),
        F.max("turn").alias("last"), F.min("turn").alias("first"))
    numbers = F.size(F.array_distinct(F.filter(F.col("all.turn"), lambda t: t.isNotNull())))
    texts = ordered.select("conv_id", F.coalesce(F.col("last") - F.col("first") + 1 - numbers, F.lit(0)).alias("gaps"),
                           F.array_join("all.initial", "").alias("turns"), F.array_join("all.fault", "").alias("faults"))

    def count(fault: str):
        return F.regexp_count("faults", F.lit(fault)).cast("long")

    found = F.pandas_udf(_search, "cost long, audit string")("turns", "faults")
    summary = cut(texts.withColumn("found", found).select(
        "conv_id", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.pandas_udf(_illegal, "long")("turns").alias("illegal"), "found.cost", "found.audit"))

    leads = summary.select("conv_id", F.lit(True).alias("leads"), F.lit(None).cast("long").alias("turn"),
                           F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    turns = rows.withColumn("leads", F.lit(False)).unionByName(leads).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.desc("leads"), "turn", "role", "digest") \
        .select("conv_id", "leads", "role", "text").mapInPandas(_apply, REPAIRED)
    return Repair(summary, turns)


def _hash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    current, sha = None, None
    for batch in batches:
        out = []
        for conv_id, place, role, text in zip(batch.conv_id, batch.place, batch.role, batch.text):
            if place == 1:
                if sha:
                    out.append((current, sha.hexdigest()))
                current, sha = conv_id, hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode())
        yield pd.DataFrame(out, columns=["conv_id", "sha256"])
    if sha:
        yield pd.DataFrame([(current, sha.hexdigest())], columns=["conv_id", "sha256"])


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each repaired conversation's ``role:text`` lines, joined by line breaks."""
    return turns.mapInPandas(_hash, "conv_id long, sha256 string")
