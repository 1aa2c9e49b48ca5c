"""Repairing the structure of chat conversations at the lowest cost.

A well-formed conversation is empty, or an optional system message followed by turns of user and assistant.  Every
message is kept, given another role or deleted, and empty messages are inserted where one is missing.

Spark brings the messages of a conversation together and in order; from there they stream through a task.  A dynamic
program keeps the cheapest way into each of four states (nothing yet, after system, user or assistant), and its state
goes on from one Arrow batch to the next.  Costs matter only relative to the cheapest state, so few different
situations exist and a message's backpointers are one small number.  The messages of a conversation that is still open
wait for its end; beyond a bound they wait on disk, so a conversation may be far larger than a task's memory.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: Costs of the edits; a message that breaks off costs ``BROKEN`` more unless it is deleted.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BROKEN = 1
ROLES = {"u": "user", "a": "assistant"}

_SPACE = " \t\n\x0b\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {_START: (_USER, "u"), _SYSTEM: (_USER, "u"), _USER: (_ASSISTANT, "a"), _ASSISTANT: (_USER, "u")}
#: A state this much dearer than the cheapest one can't catch up: inserting a message and deleting one do as well.
_HOPELESS = 8
_FINE, _BROKEN, _BAD = range(3)  # what a message's fault means for its edits


def _steps(role: str, fault: int) -> list[tuple[int, int, str, str, int]]:
    """All ways past a message: state before, cost, edits, role initials they leave ('-' for none), state after."""
    out = []
    for before in range(4):
        state, cost, edits, roles = before, 0, "", ""
        for _ in range(3):  # no, one or two insertions first
            out.append((before, cost + COSTS[DELETE], edits + DELETE, roles + "-", state))
            after, needed = _AFTER[state]
            if fault != _BAD:
                extra = cost + (BROKEN if fault == _BROKEN else 0)
                out.append((before, extra + COSTS[REROLE], edits + REROLE, roles + needed, after))
                if role == needed:
                    out.append((before, extra, edits + KEEP, roles + role, after))
                elif role == "s" and state == _START:
                    out.append((before, extra, edits + KEEP, roles + role, _SYSTEM))
            state, cost, edits, roles = after, cost + COSTS[INSERT], edits + INSERT, roles + needed
    return out


_STEPS = {(role, fault): _steps(role, fault) for role in "sua-" for fault in (_FINE, _BROKEN, _BAD)}
_SYMBOLS = list(_STEPS)


class _Program:
    """The dynamic program as a table that fills up with the situations met.

    A situation lists, for each state that can still win, its cost above the cheapest one, in ascending order of the
    edits that led there.  Equally cheap ways into a state are told apart by these edits: both end with a message, so
    none is the beginning of the other, and their order never changes later.
    """

    def __init__(self) -> None:
        self.situations: list[tuple[tuple[int, int], ...]] = [((_START, 0),)]
        self.numbers = {self.situations[0]: 0}
        self.moves: dict[int, tuple[int, dict[int, tuple[int, str, str]]]] = {}

    def move(self, situation: int, symbol: int) -> int:
        """The situation after a message; its backpointers are kept under ``situation * 12 + symbol``."""
        at = situation * len(_SYMBOLS) + symbol
        if at not in self.moves:
            rank = {state: (place, cost) for place, (state, cost) in enumerate(self.situations[situation])}
            best: dict[int, tuple] = {}
            for before, cost, edits, roles, after in _STEPS[_SYMBOLS[symbol]]:
                if before in rank:
                    place, sofar = rank[before]
                    way = (sofar + cost, place, edits, before, roles)
                    best[after] = min(best.get(after, way), way)
            least = min(way[0] for way in best.values())
            ordered = sorted((way[1:3], state, way[0] - least) for state, way in best.items() if way[0] - least <= _HOPELESS)
            reached = tuple((state, cost) for _, state, cost in ordered)
            if reached not in self.numbers:
                self.numbers[reached] = len(self.situations)
                self.situations.append(reached)
            self.moves[at] = self.numbers[reached], {state: (way[3], way[2], way[4]) for state, way in best.items()}
        return self.moves[at][0]

    def end(self, situation: int) -> tuple[int, str, str]:
        """Where the cheapest way ends: its state, and the insertions that complete the last turn."""
        ends = []
        for place, (state, cost) in enumerate(self.situations[situation]):
            now, edits, roles = state, "", ""
            for _ in range(3):
                if now in (_START, _ASSISTANT):
                    ends.append((cost, place, edits, state, roles))
                now, needed = _AFTER[now]
                cost, edits, roles = cost + COSTS[INSERT], edits + INSERT, roles + needed
        _, _, edits, state, roles = min(ends)
        return state, edits, roles


class _OpenConversation:
    """Messages whose conversation goes on, with one number of backpointers each.

    Up to ``memory`` bytes stay in memory; the rest goes to an unnamed file that vanishes with the task, like the
    spills of Spark's own sorts.
    """

    def __init__(self, program: _Program, schema: pa.Schema, memory: int) -> None:
        self.program, self.situation, self.sizes = program, 0, []
        self.rows, self.trail = tempfile.SpooledTemporaryFile(memory), tempfile.SpooledTemporaryFile(memory)
        self.writer = pa.ipc.new_stream(pa.PythonFile(self.rows, "w"), schema)

    def add(self, rows: pa.RecordBatch) -> None:
        trail = array("I")
        for symbol in rows["symbol"].to_pylist():
            trail.append(self.situation * len(_SYMBOLS) + symbol)
            self.situation = self.program.move(self.situation, symbol)
        self.trail.write(trail.tobytes())
        self.sizes.append(len(trail))
        self.writer.write_batch(rows)

    def _numbers(self, at: int, count: int) -> array:
        self.trail.seek(4 * at)
        return array("I", self.trail.read(4 * count))

    def close(self) -> Iterator[tuple[pa.RecordBatch, list[str], list[str]]]:
        """The messages again, in order, with their edits and the roles these leave."""
        self.writer.close()
        state, last_edits, last_roles = self.program.end(self.situation)
        at = sum(self.sizes)
        # backwards through the trail: each message's backpointers give way to the state that it was reached in
        for count in reversed(self.sizes):
            at -= count
            trail = self._numbers(at, count)
            for k in range(count - 1, -1, -1):
                number = trail[k]
                trail[k] = number * 4 + state
                state = self.program.moves[number][1][state][0]
            self.trail.seek(4 * at)
            self.trail.write(trail.tobytes())
        self.rows.seek(0)
        for number, rows in enumerate(pa.ipc.open_stream(pa.PythonFile(self.rows, "r"))):
            ways = [self.program.moves[x // 4][1][x % 4] for x in self._numbers(at, rows.num_rows)]
            at += rows.num_rows
            edits, roles = [w[1] for w in ways], [w[2] for w in ways]
            if number == len(self.sizes) - 1:
                edits[-1], roles[-1] = edits[-1] + last_edits, roles[-1] + last_roles
            yield rows, edits, roles
        self.rows.close()
        self.trail.close()


def _repairs(batches: Iterator[pa.RecordBatch], key: str, memory: int) -> Iterator[pa.RecordBatch]:
    """Replace ``symbol`` and ``fault`` of sorted messages by the struct ``repair``."""
    program = _Program()
    current, name = None, None

    def finished() -> Iterator[pa.RecordBatch]:
        for rows, edits, roles in current.close() if current else ():
            columns = [rows["fault"], pa.array(edits, pa.string()), pa.array(roles, pa.string())]
            repair = pa.StructArray.from_arrays(columns, ["fault", "edits", "roles"])
            kept = [c for c in rows.schema.names if c not in ("symbol", "fault")]
            yield pa.RecordBatch.from_arrays([*[rows[c] for c in kept], repair], [*kept, "repair"])

    for batch in batches:
        ends = pc.run_end_encode(batch[key]).run_ends.to_pylist() if batch.num_rows else []
        for at, end in zip([0, *ends], ends, strict=False):
            if current is None or not batch[key][at].equals(name):
                yield from finished()
                current, name = _OpenConversation(program, batch.schema, memory), batch[key][at]
            current.add(batch.slice(at, end - at))
    yield from finished()


def _ordered(df: DataFrame, conversation: str, turn: str, role: str, text: str) -> tuple[DataFrame, list[str]]:
    """Messages under the neutral names c0, c1, ..., one conversation after another, with ``fault`` and ``symbol``.

    One shuffle serves both the search for duplicates and the final order.
    """
    plain = df.toDF(*[f"c{k}" for k in range(len(df.columns))])
    key, when, who, what = names = [f"c{df.columns.index(c)}" for c in (conversation, turn, role, text)]
    said = F.coalesce(F.rtrim(F.col(what), F.lit(_SPACE)), F.lit(""))
    seen = F.row_number().over(Window.partitionBy(key, who, what).orderBy(F.asc_nulls_first(when))) > 1
    initial = F.substring(who, 1, 1)
    number = lambda letters: F.coalesce(F.array_position(F.array(*map(F.lit, letters)), initial), F.lit(0)).cast("int")
    place = F.when(number("sua") == 0, 3).otherwise(number("sua") - 1)
    return (
        plain.repartition(key).withColumn("seen", seen)
        .withColumn("fault", F.when(said == "", "blank").when(F.col("seen"), "duplicate").when(~(said.endswith(".") | said.endswith("!") | said.endswith("?")), "truncated"))
        .withColumn("symbol", place * 3 + F.when(F.col("fault") == "truncated", _BROKEN).when(F.col("fault").isNotNull(), _BAD).otherwise(_FINE))
        .drop("seen").sortWithinPartitions(key, F.asc_nulls_first(when), who, what)
    ), names


def repair_conversations(
    df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", output: str = "repair", memory: int = 32 << 20,
) -> DataFrame:
    """Add ``output``, a struct that says what is wrong with a message and how to mend its conversation.

    ``fault``: 'blank', 'duplicate' (an earlier message has the same role and text), 'truncated' (does not end with
    ``.``, ``!`` or ``?``) or null.  ``edits``: K keep, R give another role, D delete, I insert an empty message before
    this one (after it, if the last message of a conversation needs one); of equally cheap ways the one that is least
    as text.  ``roles``: for each edit the initial of the role that it leaves, ``-`` for a deleted message.

    Messages are taken in order of ``turn``, null first, and equal turns by role and text.  A null text is blank, a null
    role is none, and null conversations are one conversation.  Every row is kept, an existing column named ``output``
    is replaced, and other columns may have any name.  Long texts are only moved, never searched whole.
    """
    df = df.drop(output)
    rows, (key, *_) = _ordered(df, conversation, turn, role, text)
    kept = [StructField(f.name, f.dataType) for f in rows.schema if f.name not in ("symbol", "fault")]
    repair = StructType([StructField(name, StringType()) for name in ("fault", "edits", "roles")])
    schema = StructType([*kept, StructField("repair", repair)])
    return rows.mapInArrow(lambda batches: _repairs(batches, key, memory), schema).toDF(*df.columns, output)


def repaired_messages(repaired: DataFrame, role: str = "role", text: str = "text", output: str = "repair") -> DataFrame:
    """The messages of the mended conversations: deleted ones are gone, inserted ones are rows with an empty text.

    Takes the result of ``repair_conversations``.  An inserted message has the other columns of its neighbour;
    ``output`` is replaced by ``part``, which orders the messages that come from one row.
    """
    initial = F.substring(F.col(f"{output}.roles"), F.col("part") + 1, F.lit(1))
    edit = F.substring(F.col(f"{output}.edits"), F.col("part") + 1, F.lit(1))
    named = F.when(initial == "u", ROLES["u"]).otherwise(ROLES["a"])
    each = repaired.withColumn("part", F.explode(F.sequence(F.lit(0), F.length(f"{output}.edits") - 1))).where(edit != DELETE)
    return each.withColumns({role: F.when(edit == KEEP, F.col(role)).otherwise(named), text: F.when(edit == INSERT, "").otherwise(F.col(text))}).drop(output)


def _summary(messages: Iterator[tuple]) -> dict:
    """Faults, cheapest edits and a digest of one conversation from its messages in order."""
    faults, costs, digest = Counter(), 0, hashlib.sha256()
    audit, first, last, turns, before, illegal, lines = [], None, None, 0, None, 0, 0
    for turn, role, text, repair in messages:
        if turn is not None:
            first, turns, last = turn if first is None else first, turns + (turn != last), turn
        initial = (role or " ")[:1]
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        faults[repair["fault"]] += 1
        audit.append(repair["edits"])
        for edit, left in zip(repair["edits"], repair["roles"], strict=True):
            costs += COSTS[edit] + (BROKEN if repair["fault"] == "truncated" and edit in (KEEP, REROLE) else 0)
            if edit != DELETE:
                line = f"{role if edit == KEEP else ROLES[left]}:{'' if edit == INSERT else text}"
                digest.update(("\n" * (lines > 0) + line).encode())
                lines += 1
    return {
        "gaps": last - first + 1 - turns if turns else 0, "blank": faults["blank"], "duplicate": faults["duplicate"], "truncated": faults["truncated"],
        "illegal": illegal, "cost": costs, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(),
    }


def conversation_audits(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", memory: int = 32 << 20) -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair, and a digest of the repaired conversation.

    ``gaps`` counts missing turns between the first and the last; ``blank``, ``duplicate`` and ``truncated`` messages
    count by their first fault; ``illegal`` counts neighbours whose roles don't follow each other; ``cost`` and
    ``audit`` are those of all edits (see ``repair_conversations``, also for odd input); ``repaired_sha256`` digests
    the repaired ``role:text`` lines.  ``turn`` must be a whole number or null.
    """
    rows, (key, *rest) = _ordered(df.select(conversation, turn, role, text), conversation, turn, role, text)

    def audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        messages = (row for batch in _repairs(batches, key, memory) for row in zip(*[batch[c].to_pylist() for c in (key, *rest, "repair")], strict=True))
        found = ({"conversation": name, **_summary(row[1:] for row in own)} for name, own in groupby(messages, key=lambda row: row[0]))
        for some in batched(found, 1000):
            yield pa.RecordBatch.from_pylist(some, schema=target)

    kind = df.schema[conversation].dataType
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    schema = StructType([StructField("conversation", kind), *StructType.fromDDL(counts)])
    target = to_arrow_schema(schema)
    return rows.mapInArrow(audits, schema).withColumnRenamed("conversation", conversation)
