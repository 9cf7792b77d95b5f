"""Repairing the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then alternates between user and
assistant.  Rows can be kept, given another role, or deleted, and turns can be inserted; the
cheapest way is a shortest path over four states.  Rows are dealt to tasks in order, and each
chunk of a conversation finds what completing it from every state would cost, starting from a
guess: that the conversation ends there.  Where it goes on, the chunk is run again from
the costs of the next one, but only until they differ from the guess by a constant, which
changes no choice from there on.  The joined costs then name the edit of every row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: What edits cost.  A truncated turn that stays costs as much as an insertion on top.
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 20
#: The state that a turn by each role leads to, where it may stand.
_BY_ROLE = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: The turn that may follow each state after its role was chosen freely.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
#: Row kinds: each role, or another one, whole or truncated, and rows that must go.
_ROLES = ["s", "u", "a", ""]
_MUST_GO = 2 * len(_ROLES)


def _options(kind: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits of a row in one state: (edit, cost, next state)."""
    yield DELETE, DELETE_COST, state
    if kind != _MUST_GO:
        role, extra = _ROLES[kind // 2], kind % 2 * TRUNCATED_COST
        if state in _BY_ROLE.get(role, {}):
            yield KEEP, extra, _BY_ROLE[role][state]
        yield REROLE, RELABEL_COST + extra, _NEXT[state]


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in costs:
        costs = [min(c, INSERT_COST + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return costs


class _Costs:
    """Every vector of completion costs that can occur, up to a constant, and how rows lead from one to another."""

    def __init__(self):
        ending = _with_inserts([0, _NEVER, _NEVER, 0])
        self.vectors = [tuple(ending)]
        self.before: list[list[int]] = []  # by vector and row kind: the vector before the row
        for vector in self.vectors:  # grows while new vectors turn up
            row = []
            for kind in range(_MUST_GO + 1):
                costs = _with_inserts([min(c + vector[to] for _, c, to in _options(kind, s)) for s in range(4)])
                normal = tuple(c - min(costs) for c in costs)
                if normal not in self.vectors:
                    self.vectors.append(normal)
                row.append(self.vectors.index(normal))
            self.before.append(row)
        self.edits = [[[self._edits(kind, v, s) for s in range(4)] for kind in range(_MUST_GO + 1)] for v in self.vectors]
        self.closing = [INSERT * n for n in (0, 2, 1, 0)]

    @staticmethod
    def _edits(kind: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
        """The least string of cheapest edits up to and with a row, and the state after it."""
        here = _with_inserts([min(c + after[to] for _, c, to in _options(kind, s)) for s in range(4)])
        done = ""
        while True:
            edits = {e: to for e, c, to in _options(kind, state) if c + after[to] == here[state]}
            if here[state] == INSERT_COST + here[_NEXT[state]]:
                edits[INSERT] = _NEXT[state]
            first = min(edits)
            done, state = done + first, edits[first]
            if first != INSERT:
                return done, state


_COSTS = _Costs()


def backward(kinds: bytes, start: int, known: bytearray | None = None) -> bytearray:
    """The cost vector after each row of a chunk and before its first, from the vector at its end.

    With ``known``, vectors of an earlier run, the run stops where it meets them.
    """
    before, vector = _COSTS.before, start
    found = known or bytearray(len(kinds) + 1)
    found[-1] = vector
    for i in range(len(kinds) - 1, -1, -1):
        vector = before[vector][kinds[i]]
        if known and found[i] == vector:
            break
        found[i] = vector
    return found


def trace(chunks: list[tuple[bytes, bytearray]]) -> list[str]:
    """The edits of every row, insertions before it included, and those after the last row."""
    vector = 0
    for kinds, vectors in reversed(chunks):
        if vectors[-1] != vector:
            backward(kinds, vector, vectors)
        vector = vectors[0]
    state, done, edits = _START, [], _COSTS.edits
    for kinds, vectors in chunks:
        for kind, vector in zip(kinds, vectors[1:], strict=True):
            edit, state = edits[vector][kind][state]
            done.append(edit)
    done.append(_COSTS.closing[state])
    return done


def _keyed(turns: DataFrame) -> DataFrame:
    """Rows with nulls replaced by one space, and the columns that put them in order."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    return turns.select(F.col("conv_id"), F.col("turn").cast("long"), role.alias("role"), text.alias("text")).select(
        "*", F.substring("text", 1, 32).alias("head"), F.xxhash64("role", "text").alias("k1"),
        F.xxhash64("text", "role", F.lit(1)).alias("k2"))


_ORDER = ["turn", "role", "head", "k1", "k2"]


def _chunks(turns: DataFrame, partitions: int | None) -> DataFrame:
    """Row kinds, first cost vectors and counts of each chunk of a conversation, without any text."""
    blank, truncated = ~F.col("text").rlike(r"[^\x20\x09-\x0D]"), ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    rows = turns.groupBy("conv_id", *_ORDER, blank.alias("blank"), truncated.alias("cut")).agg(F.count("*").alias("n"))
    # a text said again later in the conversation; frequent ones are dealt by turn over several tasks
    deal = F.pmod(F.xxhash64("turn"), F.lit(16))
    first = rows.groupBy("conv_id", "k1", "k2").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("times"))
    first = first.where("times > 1").select(
        F.col("conv_id").alias("c"), F.col("k1").alias("x"), F.col("k2").alias("y"), "first",
        F.explode(F.sequence(F.lit(0), F.lit(15))).alias("d"))
    rows = rows.join(first, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("k1") == F.col("x"))
                     & (F.col("k2") == F.col("y")) & (deal == F.col("d")), "left")
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False))
    key = ["conv_id", *_ORDER]
    dealt = rows.repartitionByRange(partitions, *key) if partitions else rows.repartitionByRange(*key)
    rows = dealt.sortWithinPartitions(*key).select(
        "conv_id", "turn", F.substring("role", 1, 1).alias("role"), "blank", "cut", again.alias("again"), "n",
        F.spark_partition_id().alias("part"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            if batch.num_rows:
                yield _summaries(batch, number)

    conv_id = dict(turns.dtypes)["conv_id"]
    return rows.mapInArrow(summarise, f"conv_id {conv_id}, chunk long, kinds binary, vectors binary, blank long, "
                           "duplicate long, truncated long, illegal long, ends array<string>, turns array<long>")


def _summaries(batch: pa.RecordBatch, number: int) -> pa.RecordBatch:
    ids, rows = batch["conv_id"].to_pylist(), []
    columns = [batch[c].to_pylist() for c in ("turn", "role", "blank", "cut", "again", "n")]
    starts = [i for i in range(len(ids)) if not i or ids[i] != ids[i - 1]]
    chunk = (batch["part"][0].as_py() << 32) + number
    for a, b in zip(starts, [*starts[1:], len(ids)], strict=True):
        kinds, counts, illegal, before = bytearray(), [0, 0, 0], 0, None
        for _, role, blank, cut, again, n in zip(*(c[a:b] for c in columns), strict=True):
            counts[0] += n * blank
            counts[1] += 0 if blank else n - 1 + again
            stays = not blank and not again
            counts[2] += stays and cut
            kinds.append(2 * _ROLES.index(role if role in _ROLES else "") + cut if stays else _MUST_GO)
            kinds.extend([_MUST_GO] * (n - 1))
            illegal += n - 1 + (before is not None and before + role not in ("su", "ua", "au"))
            before = role
        turns = sorted({t for t in columns[0][a:b] if t is not None})
        rows.append((ids[a], chunk, bytes(kinds), bytes(backward(kinds, 0)), *counts, illegal,
                     [columns[1][a], before], [turns[0], turns[-1], len(turns)] if turns else []))
    kinds = [batch.schema.field("conv_id").type, pa.int64(), pa.binary(), pa.binary(), *[pa.int64()] * 4, pa.list_(pa.string()),
             pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
        ["conv_id", "chunk", "kinds", "vectors", "blank", "duplicate", "truncated", "illegal", "ends", "turns"])


class _Conversation:
    """One conversation: first its chunks arrive, then its rows in the same order."""

    def __init__(self, conv_id):
        self.conv_id, self.chunks, self.edits = conv_id, [], None
        self.counts, self.last_role, self.turns = [0, 0, 0, 0], None, []
        self.state, self.kept, self.cost = _START, 0, 0

    def add_chunk(self, kinds, vectors, counts, ends, turns) -> None:
        self.chunks.append((kinds, bytearray(vectors)))
        self.counts = [a + b for a, b in zip(self.counts, counts, strict=True)]
        first, last = ends
        self.counts[3] += self.last_role is not None and self.last_role + first not in ("su", "ua", "au")
        self.last_role = last
        if turns:
            low, high, n = self.turns or (turns[0], None, 0)
            self.turns = [low, turns[1], n + turns[2] - (high == turns[0])]

    def plan(self) -> None:
        """Choose the edits, and what they cost, once all chunks are known."""
        kinds = b"".join(k for k, _ in self.chunks)
        self.edits = trace(self.chunks)
        self.audit = "".join(self.edits)
        self.cost = sum(self.audit.count(e) * c for e, c in ((DELETE, DELETE_COST), (INSERT, INSERT_COST), (REROLE, RELABEL_COST)))
        self.cost += sum(TRUNCATED_COST for k, e in zip(kinds, self.edits, strict=False) if k % 2 and e[-1] != DELETE)
        self.chunks, self.pending = [], iter(self.edits)

    def repaired(self, edits: str, role: str = "", text: str = "") -> Iterator[tuple[str, str]]:
        """The turns that a row becomes: those inserted before it, and itself unless it is deleted."""
        for edit in edits:
            if edit == KEEP:
                self.state = _BY_ROLE[role[:1]][self.state]
                yield role, text
            elif edit != DELETE:
                self.state = _NEXT[self.state]
                yield ("user" if self.state == _USER else "assistant"), (text if edit == REROLE else "")

    @property
    def gaps(self) -> int:
        return self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0


def _repair(turns: DataFrame, partitions: int | None, schema: str, emit: Callable) -> DataFrame:
    """Stream each conversation's chunks and rows through ``emit``, which gets repaired turns one by one."""
    turns = _keyed(turns)
    chunks = _chunks(turns, partitions)
    both = chunks.unionByName(turns, allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("chunk").asc_nulls_last(), *_ORDER)
    names = ["conv_id", "chunk", "kinds", "vectors", "blank", "duplicate", "truncated", "illegal", "ends", "turns", "role", "text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in names), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from emit(_walk(rows(batches)))

    return ordered.select(*names).mapInArrow(run, schema)


def _walk(rows: Iterator[tuple]) -> Iterator[tuple[_Conversation, str | None, str | None]]:
    """Repaired turns (conversation, role, text) in order, and (conversation, None, None) at the end of each."""
    now = None

    def finish() -> Iterator[tuple]:
        if now:
            yield from ((now, r, t) for r, t in now.repaired(next(now.pending)))
            yield now, None, None

    for conv_id, chunk, kinds, vectors, blank, duplicate, truncated, illegal, ends, turns, role, text in rows:
        if now is None or now.conv_id != conv_id:
            yield from finish()
            now = _Conversation(conv_id)
        if chunk is not None:
            now.add_chunk(kinds, vectors, (blank, duplicate, truncated, illegal), ends, turns)
            continue
        if now.edits is None:
            now.plan()
        yield from ((now, r, t) for r, t in now.repaired(next(now.pending), role, text))
    yield from finish()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096, characters: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(x) for x in row if isinstance(x, str))
        if len(held) >= size or weight >= characters:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, weight = [], 0
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def repair_report(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """What is wrong with each conversation and its cheapest repair, one row for each.

    Rows (conv_id, turn, role, text) stand in the order of turn, nulls first; rows of one
    turn follow by role and text.  A null role or text is one space.  A row's first fault counts: ``blank``, ``duplicate`` (role and
    text came before) or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).
    ``gaps`` are missing turn numbers and ``illegal`` neighbours that may not follow each other.
    ``audit`` holds one letter per edit, K, R, D or I, in order; of the cheapest audits it is the
    first in the alphabet.  ``repaired_sha256`` digests the repaired turns as ``role:text`` lines.

    A conversation of any length is judged in many tasks.  One task then joins its
    chunks, at two bytes a row, and streams its texts, because a digest takes them in order.
    """
    conv_id = dict(turns.dtypes)["conv_id"]
    schema = f"conv_id {conv_id}, " + "".join(f"{c} long, " for c in COUNTS) + "audit string, repaired_sha256 string"
    arrow = pa.schema([("conv_id", _arrow_type(turns)), *((c, pa.int64()) for c in COUNTS),
                       ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def lines(repaired: Iterator[tuple]) -> Iterator[tuple]:
        digest, first = hashlib.sha256(), True
        for conversation, role, text in repaired:
            if role is None:
                yield (conversation.conv_id, conversation.gaps, *conversation.counts, conversation.cost,
                       conversation.audit, digest.hexdigest())
                digest, first = hashlib.sha256(), True
            else:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False

    return _repair(turns, partitions, schema, lambda repaired: _batches(lines(repaired), arrow))


def repair(turns: DataFrame, partitions: int | None = None) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text), turns numbered from 0 without gaps.

    Rows are judged as in ``repair_report``; a conversation of which nothing is left has no rows.
    """
    arrow = pa.schema([("conv_id", _arrow_type(turns)), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def rows(repaired: Iterator[tuple]) -> Iterator[tuple]:
        turn = 0
        for conversation, role, text in repaired:
            if role is None:
                turn = 0
            else:
                yield conversation.conv_id, turn, role, text
                turn += 1

    return _repair(turns, partitions, f"conv_id {dict(turns.dtypes)['conv_id']}, turn long, role string, text string",
                   lambda repaired: _batches(rows(repaired), arrow))


def _arrow_type(turns: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(turns.schema["conv_id"].dataType)
