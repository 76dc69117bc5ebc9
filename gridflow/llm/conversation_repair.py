"""Find broken turns in conversations and the cheapest edits that mend them.

A mended conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Blank turns and turns whose role and text were
seen before must go; a turn that ends without ``.``, ``!`` or ``?`` is
truncated and costs extra when it stays.

Each conversation is first reduced to a signature, one letter per turn. The
signatures of all conversations are sorted by their endings, so that those
with a common ending follow one another, and form an automaton whose nodes are
those endings. A node is computed once: for every state of the grammar it has
the cost of mending all turns from there on, and the first edit of the best
way with a link to the rest. A signature only adds the nodes that the one
before it lacks. Last, the edits are applied to the texts.

Turns reach the tasks sorted and are read as a stream: a task keeps one letter
per turn of one conversation, never its texts. A digest of a whole conversation
can only be taken in order, so the turns of one conversation share a task.

Defined cases: a null role or text counts as one space; null turns come first;
equal turns are ordered by role and then by text (its first characters, then
its digest); a null id is a conversation of its own; an empty table gives no
rows unless ``conversations`` lists ids.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridflow.config import new_run_folder

#: Cost of each edit, and of a truncated turn that stays.
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

#: States of the grammar: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the user or assistant turn that fits next.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
#: The state that a turn of this role leads to, from the states where it fits.
KEPT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LEGAL_PAIRS = {"su", "ua", "au"}

_FAR = 1 << 60
_ORDER = ["has_turn", "turn", "role", "head", "digest"]


@lru_cache(maxsize=None)
def _node(letter: str, rest: tuple[int, ...]) -> tuple[int, tuple[int, ...], str]:
    """A node from its first turn and the costs of the node after it: the least
    cost over all states, each state's cost above that, and each one's first edit.

    Letters: ``x`` a turn that must go, ``s u a`` its role, ``o`` any other
    role; capitals are truncated. Costs above the least are bounded, so few
    different arguments exist.
    """
    extra = TRUNCATED if letter.isupper() else 0
    ways: list[dict[str, int]] = []
    for state in range(4):
        way = {"D": DELETE + rest[state]}
        if letter != "x":
            way["R"] = REROLE + extra + rest[NEXT[state]]
            kept = KEPT.get(letter.lower(), {}).get(state)
            if kept is not None:
                way["K"] = extra + rest[kept]
        ways.append(way)
    return _with_inserts(ways)


def _with_inserts(ways: list[dict[str, int]]) -> tuple[int, tuple[int, ...], str]:
    cost = [min(way.values(), default=_FAR) for way in ways]
    for _ in range(3):  # an insertion can follow another one
        cost = [min(c, INSERT + cost[NEXT[state]]) for state, c in enumerate(cost)]
    least, edits = min(cost), ""
    for state, way in enumerate(ways):
        way["I"] = INSERT + cost[NEXT[state]]
        edits += min(edit for edit, c in way.items() if c == cost[state])
    return least, tuple(c - least for c in cost), edits


#: After the last turn: "." ends the edits.
_END = _with_inserts([{".": 0}, {}, {}, {".": 0}])


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add cost and audit to signatures that come sorted from their last letter on."""
    kinds, numbers = [_END], {_END: 0}  # the different nodes; few, as their costs are relative
    path, total = array("l", [0]), array("q", [_END[0]])  # node kind and least cost by length of the ending
    before, audit = "", None
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            if audit is None or signature != before:
                shared = len(os.path.commonprefix([signature[::-1], before[::-1]]))
                del path[shared + 1 :], total[shared + 1 :]
                for letter in reversed(signature[: len(signature) - shared]):
                    node = _node(letter, kinds[path[-1]][1])
                    if node not in numbers:
                        numbers[node] = len(kinds)
                        kinds.append(node)
                    path.append(numbers[node])
                    total.append(total[-1] + node[0])
                before, audit = signature, _audit(signature, path, kinds)
            costs.append(total[-1] + kinds[path[-1]][1][START])
            audits.append(audit)
        yield batch.append_column("cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits, pa.string()))


def _audit(signature: str, path: array, kinds: list) -> str:
    """Follow the best edits from the first turn to the end."""
    out, at, state = bytearray(), 0, START
    while True:
        edit = kinds[path[len(signature) - at]][2][state]
        if edit == ".":
            return out.decode()
        out += edit.encode()
        if edit == "K":
            state = KEPT[signature[at].lower()][state]
        elif edit != "D":
            state = NEXT[state]
        at += edit != "I"


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order. A row of kind 1 stands
    before the first turn of its role and text; kind 0 only names a conversation."""
    conv, letters, n, schema = None, None, None, None

    def row() -> pa.RecordBatch:
        values = [conv, letters.decode(), n["gaps"], n["blank"], n["duplicate"], n["truncated"], n["illegal"]]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, schema, strict=True)], names=_SIGNATURE)

    done: list[pa.RecordBatch] = []
    for batch in batches:
        schema = [batch.schema.field("conv").type, pa.string(), *[pa.int64()] * 5]
        columns = (batch.column(c).to_pylist() for c in ("conv", "has_turn", "turn", "initial", "letter", "digest", "kind"))
        for this, has_turn, turn, initial, letter, digest, kind in zip(*columns, strict=True):
            if letters is None or this != conv:
                if letters is not None:
                    done.append(row())
                conv, letters, n = this, bytearray(), dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
                first, last, role, fresh = None, None, None, None
            if kind == 1:
                fresh = digest
            if kind < 2:
                continue
            if has_turn and turn != last:
                # the gap before this turn; sums to last - first + 1 - distinct turns
                n["gaps"] += 0 if first is None else turn - last - 1
                first, last = (turn if first is None else first), turn
            n["illegal"] += role is not None and role + initial not in LEGAL_PAIRS
            role = initial
            if letter == "x":
                n["blank"] += 1
            elif digest != fresh:
                n["duplicate"] += 1
                letter = "x"
            elif letter.isupper():
                n["truncated"] += 1
            fresh = None
            letters += letter.encode()
        if len(done) >= 1000:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if letters is not None:
        done.append(row())
    if done:
        yield from pa.Table.from_batches(done).combine_chunks().to_batches()


_SIGNATURE = ["conv", "signature", "gaps", "blank", "duplicate", "truncated", "illegal"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits: each conversation's result row, then its turns in order."""
    head, audit, digest, at, state, empty = None, "", None, 0, START, True

    def add(text: str) -> None:
        nonlocal empty
        digest.update(text.encode() if empty else b"\n" + text.encode())
        empty = False

    def insert() -> None:
        nonlocal at, state
        while at < len(audit) and audit[at] == "I":
            state, at = NEXT[state], at + 1
            add(ROLE_NAMES[state] + ":")

    def finish() -> pa.RecordBatch:
        insert()
        return head.append_column("repaired_sha256", pa.array([digest.hexdigest()]))

    done: list[pa.RecordBatch] = []
    for batch in batches:
        results = batch.select([c for c in batch.schema.names if c not in ("role", "text")])
        columns = (batch.column(c).to_pylist() for c in ("audit", "role", "text"))
        for i, (edits, role, text) in enumerate(zip(*columns, strict=True)):
            if edits is not None:
                if head is not None:
                    done.append(finish())
                head, audit, digest, at, state, empty = results.slice(i, 1), edits, hashlib.sha256(), 0, START, True
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit == "K":
                state = KEPT[role[0]][state]
                add(f"{role}:{text}")
            elif edit == "R":
                state = NEXT[state]
                add(f"{ROLE_NAMES[state]}:{text}")
        if head is not None:  # lets go of the batch that it is a slice of
            head = pa.RecordBatch.from_pylist(head.to_pylist(), head.schema)
        if len(done) >= 1000:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if head is not None:
        done.append(finish())
    if done:
        yield from pa.Table.from_batches(done).combine_chunks().to_batches()


def _letter(role: Column, text: Column) -> Column:
    """The turn's letter of the signature, before repeats are known."""
    initial = F.when(F.left(role, F.lit(1)).isin("s", "u", "a"), F.left(role, F.lit(1))).otherwise("o")
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "x")
        .when(text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), initial)
        .otherwise(F.upper(initial))
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id,
    turn, role, text).

    ``conversations`` may list further ids (conv_id); they have no turns.
    Returns conv_id; ``gaps``, turn numbers missing between the first and the
    last; the numbers of ``blank``, ``duplicate`` and ``truncated`` turns, each
    turn counted by its first fault; ``illegal``, adjacent roles that may not
    follow one another; ``cost``; ``audit``, the initials of the edits (keep,
    rerole, delete, insert) in order, the alphabetically least of the cheapest;
    and ``repaired_sha256`` of the mended ``role:text`` lines.
    """
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    turns = turns.select(
        F.col("conv_id").alias("conv"), F.col("turn").isNotNull().alias("has_turn"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"), role.alias("role"), text.alias("text"),
        F.left(text, F.lit(40)).alias("head"), F.md5(F.concat_ws("\0", role, text)).alias("digest"),
    )
    short = turns.select("conv", *_ORDER, F.left("role", F.lit(1)).alias("initial"), _letter(F.col("role"), F.col("text")).alias("letter"), F.lit(2).alias("kind"))
    # minima are combined before the shuffle, however often a turn is repeated
    firsts = short.groupBy("conv", "role", "digest").agg(F.min(F.struct("has_turn", "turn", "head")).alias("f"))
    firsts = firsts.select("conv", "f.*", "role", "digest", F.lit(1).alias("kind"))
    short = short.unionByName(firsts, allowMissingColumns=True)
    if conversations is not None:
        short = short.unionByName(conversations.select(F.col("conv_id").alias("conv"), F.lit(0).alias("kind")).distinct(), allowMissingColumns=True)
    conv_type = turns.schema["conv"].dataType.simpleString()
    found = short.repartition("conv").sortWithinPartitions("conv", *_ORDER, "kind").mapInArrow(
        _signatures, f"conv {conv_type}, signature string, " + ", ".join(f"{c} long" for c in _SIGNATURE[2:])
    )
    # stored, as dealing by ranges reads them twice
    folder = new_run_folder(turns.sparkSession, "signatures")
    found.write.parquet(folder)
    found = turns.sparkSession.read.schema(found.schema).parquet(folder)
    # the id spreads conversations of one signature over several tasks
    endings = found.repartitionByRange(F.reverse("signature"), "conv").sortWithinPartitions(F.reverse("signature"))
    columns = f"conv {conv_type}, signature string, " + ", ".join(f"{c} long" for c in [*_SIGNATURE[2:], "cost"]) + ", audit string"
    repaired = endings.mapInArrow(_repairs, columns).drop("signature")
    both = repaired.unionByName(turns, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", F.col("audit").isNull(), *_ORDER).select(*repaired.columns, "role", "text")
    out = ", ".join(f"{c} {t}" for c, t in repaired.dtypes)
    return both.mapInArrow(_digests, f"{out}, repaired_sha256 string").withColumnRenamed("conv", "conv_id")
