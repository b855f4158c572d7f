"""Repairs the order of roles in conversations at the least cost.

A sound conversation has this grammar over the roles system, user, assistant:

    conversation := nothing | exchanges | system exchanges
    exchanges    := user assistant | exchanges user assistant

It is read as a generalised LR parser does, with several stacks at a time. Each
turn may be kept, given another role, or deleted, and turns may be inserted, so
a stack splits where several edits are possible. A user turn and its answer are
reduced to an exchange at once. What may follow then depends on the top of a
stack alone, and stacks with equal tops merge into the cheapest. They share
their edits up to the point where they parted, as a graph. Edits on which all
stacks agree are written out and forgotten, so a long conversation needs little
memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from venuescope.llm.words import slices

#: The top of a stack after a turn of a role, by its initial, is put on it.
NEXT = {
    ("nothing", "s"): "system",
    ("nothing", "u"): "user", ("system", "u"): "user", ("exchanges", "u"): "user",
    ("user", "a"): "exchanges",
}
COMPLETE = ("nothing", "exchanges")
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
#: Undecided edits from which those that all stacks share are written out.
PENDING = 2000


class Edit:
    """One edit, linked to the edit before it. cost is the sum up to here."""

    __slots__ = ("before", "length", "cost", "letter", "role", "turn")

    def __init__(self, before: "Edit | None", cost: int = 0, letter: str = "", role: str | None = None, turn: tuple | None = None):
        self.before, self.letter, self.role, self.turn = before, letter, role, turn
        self.length = before.length + 1 if before else 0
        self.cost = before.cost + cost if before else 0


def better(a: Edit, b: Edit) -> bool:
    """Whether a is cheaper than b, or as cheap with the lesser letters in order."""
    if a.cost != b.cost:
        return a.cost < b.cost
    less = a.length < b.length
    while a is not b:
        if a.length > b.length:
            a = a.before
        elif b.length > a.length:
            b = b.before
        else:
            if a.letter != b.letter:
                less = a.letter < b.letter
            a, b = a.before, b.before
    return less


class Stacks:
    """All stacks of one conversation: the last edit of the cheapest, by top."""

    def __init__(self):
        self.root = Edit(None)
        self.tops = self._with_inserts({"nothing": self.root})

    @staticmethod
    def _offer(tops: dict[str, Edit], top: str | None, edit: Edit) -> bool:
        if top is None or (top in tops and not better(edit, tops[top])):
            return False
        tops[top] = edit
        return True

    def _with_inserts(self, tops: dict[str, Edit]) -> dict[str, Edit]:
        new = list(tops)
        while new:
            new = [
                to for top in new for role in ("user", "assistant")
                if (to := NEXT.get((top, role[0]))) and self._offer(tops, to, Edit(tops[top], INSERT, "I", role))
            ]
        return tops

    def read(self, role: str, fault: str | None, turn: tuple) -> None:
        tops: dict[str, Edit] = {}
        more = TRUNCATED if fault == "truncated" else 0
        for top, edit in self.tops.items():
            self._offer(tops, top, Edit(edit, DELETE, "D", role, turn))
            if fault in ("blank", "duplicate"):
                continue
            self._offer(tops, NEXT.get((top, role[:1])), Edit(edit, more, "K", role, turn))
            for other in ("user", "assistant"):
                self._offer(tops, NEXT.get((top, other[0])), Edit(edit, REROLE + more, "R", other, turn))
        self.tops = self._with_inserts(tops)

    def decided(self, end: bool = False) -> list[Edit]:
        """The edits on which all stacks agree, in order, each returned once. At
        the end of the conversation: all edits of the cheapest complete stack."""
        if end:
            ends = [self.tops[top] for top in COMPLETE if top in self.tops]
            last = ends[0] if len(ends) == 1 or better(ends[0], ends[1]) else ends[1]
        else:
            open_ends = set(self.tops.values())
            while len(open_ends) > 1:
                longest = max(open_ends, key=lambda e: e.length)
                open_ends.remove(longest)
                open_ends.add(longest.before)
            last = open_ends.pop()
        out, edit = [], last
        while edit is not self.root:
            out.append(edit)
            edit = edit.before
        self.root, last.before = last, None
        return out[::-1]


COLUMNS = "position long, turn long, role string, text string, fault string, misplaced boolean, missing_before long, edit string, cost int"


def _repair(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """batches: (conv_id, turn, role, text) in order."""
    rows: list[tuple] = []
    size = position = done = 0
    conv, stacks = None, None

    def write(edits: list[Edit]) -> None:
        nonlocal size, position, done
        for e in edits:
            turn = e.turn or (None, "", None, False, 0)
            rows.append((conv, position, turn[0], e.role, *turn[1:], e.letter, e.cost - done))
            position, done, size = position + 1, e.cost, size + len(turn[1]) + 100

    def batch() -> pa.RecordBatch:
        columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for part in slices(batches):
        for conv_id, turn, role, text in zip(*(column.to_pylist() for column in part.columns)):
            if stacks is None or conv_id != conv:
                if stacks:
                    write(stacks.decided(end=True))
                conv, stacks, position, done = conv_id, Stacks(), 0, 0
                seen: set[bytes] = set()
                before, last_turn, read = None, None, 0
            key = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
            end = text.rstrip(WHITE_SPACE)[-1:]
            fault = "blank" if not end else "duplicate" if key in seen else None if end in ".!?" else "truncated"
            seen.add(key)
            misplaced = before is not None and before + role[:1] not in ("su", "ua", "au")
            missing = turn - last_turn - 1 if last_turn is not None and turn > last_turn else 0
            before, last_turn, read = role[:1], turn if turn is not None else last_turn, read + 1
            stacks.read(role, fault, (turn, text, fault, misplaced, missing))
            if read % PENDING == 0:
                write(stacks.decided())
            if size > 1 << 20:
                yield batch()
                rows, size = [], 0
    if stacks:
        write(stacks.decided(end=True))
    if rows:
        yield batch()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """turns: (conv_id, turn, role, text), one row per turn in any order. Returns
    each conversation's turns with the edits that repair it: conv_id, position,
    turn, role, text, fault, misplaced, missing_before, edit, cost.

    edit is K for a kept turn, R for one given another role, D for a deleted one
    and I for an inserted one, which has no turn and an empty text. The repaired
    conversation is all rows but the deleted ones, by position. Of the cheapest
    repairs, the one whose letters come first in the alphabet is taken.

    fault is the first that holds: blank (nothing but white space), duplicate
    (same role and text as an earlier turn), truncated (the last character that
    is not white space ends no sentence). Blank and duplicate turns are always
    deleted. misplaced says that the role may not follow the one before,
    missing_before how many turn numbers are left out before this one.

    Turns go by turn, null first, then role and text, so the result doesn't depend
    on the order of rows. A null role or text counts as an empty one. Repeated
    rows are duplicates. Rows without a conv_id form one conversation. Other
    columns are ignored. A conversation is read by one task, which keeps 16 bytes
    of each turn, to find duplicates, but not the texts.
    """
    given = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    kind = given.schema["conv_id"].dataType
    in_order = given.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    columns = [pa.field("conv_id", to_arrow_type(kind))]
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "int": pa.int32()}
    columns += [pa.field(name, types[t]) for name, t in (c.split() for c in COLUMNS.split(", "))]
    schema = pa.schema(columns)
    return in_order.mapInArrow(lambda batches: _repair(batches, schema), f"conv_id {kind.simpleString()}, {COLUMNS}")


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair_conversations`: how many turn numbers
    are missing (gaps), turns by fault, misplaced turns (illegal), the cost and
    letters of the repair (audit), and a hash of the repaired conversation."""
    rows = F.array_sort(F.collect_list(F.struct("position", "edit", F.concat("role", F.lit(":"), "text").alias("line"))))
    kept = F.filter("rows", lambda r: r["edit"] != "D")
    return (
        repaired.groupBy("conv_id").agg(
            F.sum("missing_before").alias("gaps"),
            *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
            F.count_if("misplaced").alias("illegal"), F.sum("cost").alias("cost"), rows.alias("rows"),
        )
        .withColumn("audit", F.array_join(F.transform("rows", lambda r: r["edit"]), ""))
        .withColumn("repaired_sha256", F.sha2(F.array_join(F.transform(kept, lambda r: r["line"]), "\n"), 256))
        .drop("rows")
    )
