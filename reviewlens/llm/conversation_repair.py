"""Repair of conversations: every one becomes empty, or an optional system message and then pairs of user and assistant.

Faults of a message, the first of which counts: it is blank, it repeats an earlier one of its
conversation (same role and text), or it is cut short (its last sign is not one of ``.!?``).  Edits
make a conversation legal: Keep a message, Rerole it to user or assistant (3), Delete it (4), Insert
an empty one (3).  Blank and repeated messages must go; a message that is cut short and stays costs
3.  The cheapest edits win, and of equally cheap ones those whose initials come first in ASCII.

That choice is a shortest path through the messages and the four states of the pattern.  All that
decides is in one whole number per path: its high digits are the cost, and below them every message
has three octal digits for its letters (up to two inserts, then its own edit), padded with zeros at
their end.  Letters of a message always end with its own edit, so numbers compare as the texts do,
and the path with the smallest number is both cheapest and first.

Conversations may be very long.  Messages are sorted by range, cut into pieces of PIECE rows, and
each piece becomes a small table: the best number from each state before it to each state after it.
Only these tables come together for a conversation.

A role counts by its first letter.  Null roles and texts count as one space.  Messages follow their
turn, null turns first; those of one turn go by role, then text.  Repeated rows are repeated messages.
Very long texts are read whole; only a digest takes part in the search.  Null ids form a conversation
of their own, other columns are left out, and an empty table gives empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.llm.common import stored

PIECE = 512
SPACE = r"\x20\x09-\x0D"
REROLE, DELETE, INSERT, CUT_SHORT = 3, 4, 3, 3
LETTERS = "DIKR"  # digits 1 to 4
FINE, SHORT, GONE = range(3)

# States of the pattern: nothing yet, after the system message, after user, after assistant.
KEPT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
FORCED = [2, 2, 3, 2]  # the state after an inserted or reroled message
ROLES = [None, None, "user", "assistant"]
INSERTS_AT_END = [0, 2, 1, 0]


def message_edges(initial: str, state: int) -> list[list[tuple[int, int, int]]]:
    """For each state before a message the cheapest ways over it: state after it, cost, and its three octal digits."""
    table = []
    for before in range(4):
        best: dict[int, tuple[int, int]] = {}
        at, cost, letters = before, 0, ""
        for _ in range(3):
            edits = [(at, DELETE, "D")]
            if state != GONE:
                extra = CUT_SHORT * (state == SHORT)
                edits += [(KEPT[at][initial], extra, "K")] if initial in KEPT[at] else []
                edits.append((FORCED[at], REROLE + extra, "R"))
            for after, more, letter in edits:
                digits = int("".join(str(LETTERS.index(x) + 1) for x in letters + letter).ljust(3, "0"), 8)
                best[after] = min(best.get(after, (1 << 30, 0)), (cost + more, digits))
            at, cost, letters = FORCED[at], cost + INSERT, letters + "I"
        table.append([(after, *way) for after, way in best.items()])
    return table


EDGES = {(initial, state): message_edges(initial, state) for initial in ("s", "u", "a", "") for state in (FINE, SHORT, GONE)}


def best_numbers(messages: list[tuple[str, int]], before: int) -> list[int | None]:
    """The smallest number from state ``before`` to each state after the messages (initial, state); None where no way leads."""
    width = 9 * len(messages)
    numbers: list[int | None] = [0 if state == before else None for state in range(4)]
    for left, (initial, state) in enumerate(messages, 1):
        found: list[int | None] = [None] * 4
        for number, edges in zip(numbers, EDGES[initial if initial in "sua" else "", state], strict=True):
            if number is not None:
                for after, cost, digits in edges:
                    way = number + (cost << width) + (digits << width - 9 * left)
                    if found[after] is None or way < found[after]:
                        found[after] = way
        numbers = found
    return numbers


def best_path(tables: list[tuple[int, list[list[int | None]]]]) -> tuple[int, str]:
    """Cost and octal digits of the best way through the pieces, each given as its length and its numbers by state before and after.

    Between pieces only the cost of the way to each state counts, and which of these ways comes first.
    """
    ways, steps = {0: (0, 0)}, []
    for size, numbers in tables:
        width, best = 9 * size, {}
        for before, (cost, place) in ways.items():
            for after, number in enumerate(numbers[before]):
                if number is not None:
                    spent, digits = number >> width, number & (1 << width) - 1
                    way = ((cost + spent) * 4 + place << width) + digits
                    if after not in best or way < best[after][0]:
                        best[after] = (way, before)
        order = sorted(best, key=lambda after: best[after][0] & (4 << width) - 1)
        ways = {after: (best[after][0] >> width + 2, order.index(after)) for after in best}
        steps.append({after: (before, way & (1 << width) - 1) for after, (way, before) in best.items()})
    last = min(ways, key=lambda state: ((ways[state][0] + INSERT * INSERTS_AT_END[state]) * 4 + ways[state][1]))
    digits, state = ["2" * INSERTS_AT_END[last]], last
    for (size, _), step in zip(reversed(tables), reversed(steps), strict=True):
        state, number = step[state]
        digits.append(format(number, f"0{3 * size}o"))
    return ways[last][0] + INSERT * INSERTS_AT_END[last], "".join(reversed(digits))


class Repair(NamedTuple):
    """Messages of the repaired conversations, and what each conversation needed; both stored or cheap to compute again."""

    messages: DataFrame  # conv_id, place (from 0), role, text
    conversations: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit


def message_key() -> Column:
    """A 128-bit digest of a message's conversation, role and text."""
    parts = [F.coalesce(F.col("conv_id").cast("string"), F.lit("\u0000")), F.col("role")]
    return F.unhex(F.md5(F.concat(*[x for part in parts for x in (F.length(part).cast("string"), F.lit(":"), part)], F.col("text"))))


def ordered_messages(rows: DataFrame) -> DataFrame:
    """conv_id, turn, initial, key, blank and short of every message, with an id that follows their order; stored."""
    marks = rows.select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("initial"), message_key().alias("key"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("short"),
        "role", F.substring("text", 1, 64).alias("beginning"),
    )
    order = [F.col(name).asc_nulls_first() for name in ("conv_id", "turn", "role", "beginning", "key")]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = marks.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("id", F.monotonically_increasing_id())
    return stored(placed.drop("role", "beginning"), "ordered-messages")


def piece_tables(messages: DataFrame) -> DataFrame:
    """For each conversation's stretch within a piece: its counts, its edges to the neighbours, and its best numbers."""
    fields = "first_id long, size int, first_turn long, last_turn long, turns long, blank long, duplicate long, truncated long, illegal long"
    schema = f"conv_id {messages.schema['conv_id'].dataType.simpleString()}, {fields}, ends string, keys binary, numbers array<binary>"

    def table(rows: list[tuple], whole_start: bool) -> tuple:
        """One row of the result; the search starts anywhere unless the conversation begins here."""
        first = rows[0]
        turns = [r[2] for r in rows if r[2] is not None]
        faults = ["blank" if r[5] else "duplicate" if r[7] else "truncated" if r[6] else "" for r in rows]
        initials = [r[3] for r in rows]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        steps = [(i, {"": FINE, "truncated": SHORT}.get(f, GONE)) for i, f in zip(initials, faults, strict=True)]
        numbers = [n for before in range(1 if whole_start else 4) for n in best_numbers(steps, before)]
        return (
            first[1], first[0], len(rows), turns[0] if turns else None, turns[-1] if turns else None, len(set(turns)),
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, (initials[0] or " ") + (initials[-1] or " "),
            b"".join(r[4] for r in rows), [None if n is None else n.to_bytes(-(-n.bit_length() // 8)) for n in numbers],
        )

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, piece in groupby(rows_of(batches), key=lambda r: r[0] // PIECE):
            for at, (_, rows) in enumerate(groupby(piece, key=lambda r: r[1])):
                found.append(table(list(rows), whole_start=at > 0))
            if len(found) > 2000:
                yield batch_of(found, fields_of)
                found = []
        if found:
            yield batch_of(found, fields_of)

    fields_of = arrow_schema(messages.sparkSession, schema)
    columns = messages.select("id", "conv_id", F.col("turn").cast("long").alias("turn"), "initial", "key", "blank", "short", "duplicate")
    pieces = columns.repartition(F.shiftright("id", PIECE.bit_length() - 1)).sortWithinPartitions("id")
    return pieces.mapInArrow(run, schema)


def arrow_schema(spark, ddl: str) -> pa.Schema:
    """The Arrow schema of a table with these columns."""
    return spark.createDataFrame([], ddl).toArrow().schema


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def decided(tables: DataFrame) -> DataFrame:
    """One row per conversation with its counts, cost and audit, and one for each message it has then (``place`` is not null)."""
    id_type = tables.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, place long, key binary, new_role string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    fields_of = arrow_schema(tables.sparkSession, schema)

    def repaired(conversation: object, pieces: list[dict]) -> Iterator[tuple]:
        numbers = [[None if n is None else int.from_bytes(n) for n in piece["numbers"]] for piece in pieces]
        cost, digits = best_path([(p["size"], [n[i : i + 4] for i in range(0, len(n), 4)]) for p, n in zip(pieces, numbers, strict=True)])
        with_turns = [p for p in pieces if p["turns"]]
        turns = sum(p["turns"] for p in with_turns) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(with_turns, with_turns[1:]))
        gaps = with_turns[-1]["last_turn"] - with_turns[0]["first_turn"] + 1 - turns if with_turns else 0
        illegal = sum(p["illegal"] for p in pieces) + sum(a["ends"][1] + b["ends"][0] not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
        audit = digits.translate({ord("0"): None, **{ord(str(i)): letter for i, letter in enumerate(LETTERS, 1)}})
        counts = (sum(p[name] for p in pieces) for name in ("blank", "duplicate", "truncated"))
        yield conversation, None, None, None, gaps, *counts, illegal, cost, audit
        keys, at, place = b"".join(p["keys"] for p in pieces), 0, 0
        # A conversation with a system message has an odd number of messages.
        state = (len(audit) - audit.count("D")) % 2
        for letter in audit:
            key = None if letter == "I" else keys[at : at + 16]
            at += 16 * (letter != "I")
            if letter != "D":
                first = place == 0 and state == 1
                state = state if first else FORCED[state]
                yield conversation, place, key, None if letter == "K" else ROLES[state], *[None] * 7
                place += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conversation, pieces in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["conv_id"]):
            for row in repaired(conversation, list(pieces)):
                found.append(row)
                if len(found) > 10_000:
                    yield batch_of(found, fields_of)
                    found = []
        if found:
            yield batch_of(found, fields_of)

    return tables.repartition("conv_id").sortWithinPartitions("conv_id", "first_id").mapInArrow(run, schema)


def repair(rows: DataFrame) -> Repair:
    """Repair the conversations of ``rows`` (conv_id, turn, role, text)."""
    ship_package(rows.sparkSession)
    rows = rows.select("conv_id", "turn", *[F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")])
    messages = ordered_messages(rows)
    first = messages.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    # Stored, so that both sides of the join are plain shuffles and a message repeated very often can be split.
    first = stored(first.select("key", "first_id"), "repeated-messages")
    marked = messages.join(first, "key", "left").withColumn("duplicate", F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)))
    found = stored(decided(piece_tables(marked)), "repaired-conversations")
    texts = rows.groupBy(message_key().alias("key")).agg(F.first(F.struct("role", "text")).alias("message"))
    kept = found.where("key is not null").join(texts, "key").select("conv_id", "place", F.coalesce("new_role", "message.role").alias("role"), "message.text")
    inserted = found.where("place is not null and key is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return Repair(kept.unionByName(inserted), found.where("place is null").drop("place", "key", "new_role"))
