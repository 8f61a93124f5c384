"""Repairs the order of turns in conversations with the cheapest edits.

A repaired conversation is an optional system turn, then user and assistant
turns in alternation, ending with the assistant.  Finding the cheapest edits is
a search for the lightest derivation: an item says that some turns have been read
and what the repaired turns now end with, each edit deduces another item from it,
and an agenda hands out items by (cost, edits so far).  An edit never makes a
derivation lighter, so an item is settled when the agenda first hands it out.

Long conversations are cut into blocks.  Each block is searched on its own, from
everything that the turns before it may end with; the blocks' results are then
chained, so the search of one huge conversation spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube.llm.tables import staged

#: Turns searched together.
BLOCK = 256

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a turn that stays although its text breaks off.
BROKEN_OFF = 5

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: Role initials that may follow what the repaired turns end with ("": no turn yet).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
#: Role initials of neighbours that need no repair.
LEGAL = {"su", "ua", "au"}

_WAYS = "array<struct<entry:string,exit:string,cost:long,audit:string>>"
_COUNTS = ("blank", "duplicate", "truncated", "illegal")


def lightest(turns: list[tuple[str, int]], entry: str = "") -> dict[str, tuple[int, str]]:
    """Least (cost, edits) from ``entry`` over ``turns`` (role initial, fault) to each possible end."""
    agenda, settled, ends = [(0, "", 0, entry)], set(), {}
    while agenda:
        cost, audit, read, end = heappop(agenda)
        if (read, end) in settled:
            continue
        settled.add((read, end))
        options = [(INSERT, 0, read, role) for role in FOLLOWS[end] if role in ROLES]
        if read == len(turns):
            ends[end] = (cost, audit)
        else:
            initial, fault = turns[read]
            options.append((DELETE, 0, read + 1, end))
            if fault not in (BLANK, DUPLICATE):
                extra = BROKEN_OFF if fault == TRUNCATED else 0
                for role in FOLLOWS[end]:
                    if role == initial:
                        options.append((KEEP, extra, read + 1, role))
                    elif role in ROLES:
                        options.append((REROLE, extra, read + 1, role))
        for edit, extra, *item in options:
            if tuple(item) not in settled:
                heappush(agenda, (cost + COST[edit] + extra, audit + edit, *item))
    return ends


class _Chain:
    """Least derivations over consecutive blocks of one conversation."""

    def __init__(self):
        self.settled: list[str] = []
        self.ends = {"": (0, "")}
        self.counts = [0] * len(_COUNTS)
        self.last = None

    def add(self, ways: list[dict], counts: list[int], first: str, last: str) -> None:
        ends: dict[str, tuple[int, str]] = {}
        for way in ways:
            if way["entry"] in self.ends:
                cost, audit = self.ends[way["entry"]]
                found = (cost + way["cost"], audit + way["audit"])
                ends[way["exit"]] = min(ends.get(way["exit"], found), found)
        # what all derivations share is settled and need not be compared again
        shared = commonprefix([audit for _, audit in ends.values()])
        self.settled.append(shared)
        self.ends = {end: (cost, audit[len(shared) :]) for end, (cost, audit) in ends.items()}
        self.counts = [a + b for a, b in zip(self.counts, counts)]
        self.counts[3] += self.last is not None and self.last + first not in LEGAL
        self.last = last

    def result(self) -> tuple:
        cost, audit = min(self.ends[end] for end in ("", "a") if end in self.ends)
        return (*self.counts, cost, "".join(self.settled) + audit)


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, as conv_id, turn, role, text and ``place``, which rises with conversation, turn, role and text.

    Nulls come first; a null role or text is one space.  Written to shared
    storage, as places must not change between the steps that use them.
    """
    keys = ["conv_id", "turn", "role", "text"]
    turns = conversations.select("conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in keys[2:]))
    return staged(turns.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_faults(turns: DataFrame) -> DataFrame:
    """The first fault of each of ``ordered_turns``: conv_id, place, initial (of the role) and fault.

    A turn is blank without a visible character, a duplicate if an earlier turn
    of the conversation has its role and text, truncated if it doesn't end with
    a full stop, exclamation or question mark.
    """
    told = turns.select(
        "conv_id", "place", F.substring("role", 1, 1).alias("initial"),
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(SOUND).alias("fault"),
        F.sha2(F.concat(F.length("role"), F.lit(":"), "role", "text"), 256).alias("words"),
    )
    first = told.groupBy("conv_id", "words").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when((F.col("fault") != BLANK) & F.col("first").isNull(), DUPLICATE).otherwise(F.col("fault"))
    return told.join(first, "place", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def _searched_blocks(faults: DataFrame, kind: str) -> DataFrame:
    """Each block's derivations, counts and outer role initials."""
    columns = ["conv_id", "block", "ways", "counts", "first", "last"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, starts = None, None, False
        out: list[tuple] = []

        def finish() -> None:
            (conv_id, block), turns = held
            counts = [sum(fault == f for _, fault in turns) for f in (BLANK, DUPLICATE, TRUNCATED)]
            counts.append(sum(a[0] + b[0] not in LEGAL for a, b in zip(turns, turns[1:])))
            ways = [
                {"entry": entry, "exit": end, "cost": cost, "audit": audit}
                for entry in ([""] if starts else FOLLOWS)
                for end, (cost, audit) in lightest(turns, entry).items()
            ]
            out.append((conv_id, block, ways, counts, turns[0][0], turns[-1][0]))

        for batch in batches:
            for conv_id, block, initial, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or held[0] != (conv_id, block):
                    if held:
                        finish()
                        before = held[0]
                    # only a conversation seen to follow another one surely starts here
                    starts = before is not None and before[0] != conv_id
                    held = ((conv_id, block), [])
                held[1].append((initial, fault))
            if out:
                yield _batch(out, columns, schema)
                out.clear()
        if held:
            finish()
            yield _batch(out, columns, schema)

    blocks = faults.withColumn("block", F.floor(F.col("place") / BLOCK)).repartitionByRange("block").sortWithinPartitions("place")
    schema = f"conv_id {kind}, block long, ways {_WAYS}, counts array<long>, first string, last string"
    found = blocks.select("conv_id", "block", "initial", "fault")
    schema, text = _arrow(found, schema), schema
    return found.mapInArrow(search, text)


def _arrow(df: DataFrame, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)


def _batch(rows: list[tuple], names: list[str], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], schema.field(n).type) for i, n in enumerate(names)], names)


def cheapest_repairs(faults: DataFrame) -> DataFrame:
    """For each conversation in ``turn_faults``: counts of its faults, and the cheapest edits.

    ``illegal`` counts neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: K keeps a turn, R gives it
    another role, D deletes it, I inserts one; of equally cheap edits the first
    by ASCII.  Its length follows the conversation's; one task chains the blocks
    of a conversation.
    """
    kind = faults.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", *_COUNTS, "cost", "audit"]
    text = f"conv_id {kind}, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    schema = _arrow(faults, text)

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            out = []
            for conv_id, _, *block in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or conv_id != current:
                    if held:
                        out.append((current, *held.result()))
                    current, held = conv_id, _Chain()
                held.add(*block)
            if out:
                yield _batch(out, names, schema)
        if held:
            yield _batch([(current, *held.result())], names, schema)

    return _searched_blocks(faults, kind).repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(chain, text)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Applies ``cheapest_repairs`` to ``ordered_turns``: conv_id, step, edit, role, text of every turn that is left.

    ``step`` numbers the edits, deletions included.  Rows come conversation by
    conversation in order; texts are streamed, so memory does not grow with them.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    names, text = ["conv_id", "step", "edit", "role", "text"], f"conv_id {kind}, step long, edit string, role string, text string"
    schema = _arrow(turns, text)
    # each conversation's edits come ahead of its turns
    both = repairs.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = both.unionByName(turns.select("conv_id", "place", "role", "text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, audit, step, end = None, "", 0, ""

        def inserted() -> Iterator[tuple]:
            nonlocal step, end
            while audit[step : step + 1] == INSERT:
                end = FOLLOWS[end][-1]
                yield (current, step, INSERT, ROLES[end], "")
                step += 1

        for batch in batches:
            out = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place < 0:
                    out += inserted()
                    current, audit, step, end = conv_id, text, 0, ""
                    continue
                out += inserted()
                edit = audit[step]
                if edit != DELETE:
                    end = role[0] if edit == KEEP else FOLLOWS[end][-1]
                    out.append((current, step, edit, role if edit == KEEP else ROLES[end], text))
                step += 1
            if out:
                yield _batch(out, names, schema)
        out = list(inserted())
        if out:
            yield _batch(out, names, schema)

    return both.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(apply, text)


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired ``role:text``, joined by newlines; needs the order of ``repaired_turns``."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    names, text = ["conv_id", "repaired_sha256"], f"conv_id {kind}, repaired_sha256 string"
    schema = _arrow(repaired, text)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            out = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or conv_id != current:
                    if held:
                        out.append((current, held.hexdigest()))
                    current, held = conv_id, hashlib.sha256()
                else:
                    held.update(b"\n")
                held.update(f"{role}:{text}".encode())
            if out:
                yield _batch(out, names, schema)
        if held:
            yield _batch([(current, held.hexdigest())], names, schema)

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, text)


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row for each conversation in ``conversations`` (conv_id, turn, role, text): its faults and cheapest repair.

    Turns are taken by ``turn``, ties by role and text, nulls first; a null role
    or text is one space, repeated rows are duplicate turns, and rows with a null
    conv_id form one conversation.  Other columns are ignored.  An empty table
    gives no rows.

    Returns conv_id, gaps (numbers missing between the least and the greatest
    turn), blank, duplicate, truncated, illegal, cost, audit and repaired_sha256.
    """
    turns = ordered_turns(conversations)
    repairs = staged(cheapest_repairs(turn_faults(turns)), "repairs")
    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    digests = _digests(repaired_turns(turns, repairs))
    out = repairs.alias("r").join(numbers.alias("n"), F.col("r.conv_id").eqNullSafe(F.col("n.conv_id")), "left")
    out = out.join(digests.alias("d"), F.col("r.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return out.select("r.conv_id", "gaps", *_COUNTS, "cost", "audit", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
