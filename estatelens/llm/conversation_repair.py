"""Repair the order of roles in conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant turns
in pairs, or nothing. Turns can be kept, get another role, be deleted or be
inserted; blank and repeated turns must go.

Each conversation becomes a sequence of letters, one for each turn's role and
fault. Pairs of letters that occur often become rules of a grammar (Re-Pair), so
that what conversations share is worked out once: each rule has a matrix with the
cheapest edits from every role before it to every role after it, put together from
the matrices of its two parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.text_arrays import text_slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# States by the last role so far: none, system, user, assistant. Sound conversations end in SOUND.
STATES = range(4)
SOUND = (0, 3)
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ROLES = {"u": "user", "a": "assistant"}
# Letters of turns: the role's initial (x: any other), upper-case if the turn is truncated, or a turn that must go.
MUST_GO = "d"
LETTERS = "suaxSUAX" + MUST_GO

BLANK = r"^[\x20\x09-\x0D]*$"
COMPLETE = r"[.!?][\x20\x09-\x0D]*$"
BLOCK_TURNS = 4096
ROPE_LEAF = 4096

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
SUMMARY = "conv_id {}, " + ", ".join(f"{x} long" for x in COUNTS)

# A long text of edits as a tree, so that joining two of them copies nothing.
Rope = str | tuple
# Cheapest cost and edits between two states; None where no edits lead from one to the other.
Way = tuple[int, Rope] | None


def joined(first: Rope, second: Rope) -> Rope:
    if not first or not second:
        return first or second
    if isinstance(first, str) and isinstance(second, str) and len(first) + len(second) <= ROPE_LEAF:
        return first + second
    return first, second


def leaves(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield part
        else:
            waiting += [part[1], part[0]]


def comes_first(rope: Rope, other: Rope) -> bool:
    """Whether the first text sorts before the second."""
    parts, other_parts, a, b = leaves(rope), leaves(other), "", ""
    while True:
        a, b = a or next(parts, ""), b or next(other_parts, "")
        length = min(len(a), len(b))
        if length == 0 or a[:length] != b[:length]:
            return a < b
        a, b = a[length:], b[length:]


def cheaper(way: Way, other: Way) -> Way:
    """The cheaper of two ways; ties go to the edits that sort first."""
    if way is None or other is None:
        return way or other
    if way[0] != other[0]:
        return min(way, other, key=lambda x: x[0])
    return way if comes_first(way[1], other[1]) else other


def continued(ways: list[Way], matrix: list[list[Way]]) -> list[Way]:
    """Ways to each state, followed by the matrix's ways.

    Of two ways with equal cost over the same turns, neither text begins with the
    other, so what sorts first does so whatever follows.
    """
    out: list[Way] = [None] * len(STATES)
    for way, row in zip(ways, matrix, strict=True):
        for state, step in enumerate(row):
            if way and step:
                out[state] = cheaper(out[state], (way[0] + step[0], joined(way[1], step[1])))
    return out


def insertions() -> list[list[Way]]:
    """Cheapest insertions between any two states."""
    matrix: list[list[Way]] = [[None] * len(STATES) for _ in STATES]
    for start in STATES:
        state, way = start, (0, "")
        while matrix[start][state] is None:
            matrix[start][state] = way
            state = AFTER[state, "a" if state == 2 else "u"]
            way = (way[0] + COSTS[INSERT], way[1] + INSERT)
    return matrix


def turn_matrix(letter: str) -> list[list[Way]]:
    """Cheapest edits over one turn, with insertions before it."""
    matrix: list[list[Way]] = [[None] * len(STATES) for _ in STATES]
    late = TRUNCATED_COST if letter.isupper() else 0
    for state in STATES:
        matrix[state][state] = (COSTS[DELETE], DELETE)
        for edit, role in () if letter == MUST_GO else ((KEEP, letter.lower()), (REROLE, "u"), (REROLE, "a")):
            if (state, role) in AFTER:
                after = AFTER[state, role]
                matrix[state][after] = cheaper(matrix[state][after], (COSTS[edit] + late, edit))
    return [continued(row, matrix) for row in insertions()]


def re_pair(codes: np.ndarray, rule: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace pairs that occur more than once by rules, the most frequent first.

    Zeros part the sequences. Rules are numbered from ``rule`` on. A round replaces
    all pairs that cannot overlap: no code is first in one and second in another.
    """
    rules: list[tuple[int, int]] = []
    while True:
        pairs = np.where((codes[:-1] > 0) & (codes[1:] > 0), codes[:-1] << 32 | codes[1:], -1)
        found, counts = np.unique(pairs, return_counts=True)
        side: dict[int, int] = {}
        chosen: dict[int, int] = {}
        for at in np.argsort(-counts, kind="stable").tolist():
            first, second = divmod(int(found[at]), 1 << 32)
            if counts[at] < 2:
                break
            free = first not in side if first == second else side.get(first, 1) == 1 and side.get(second, 2) == 2
            if found[at] >= 0 and free:
                side |= {first: 1, second: 2} if first != second else {first: 0}
                chosen[int(found[at])] = rule + len(rules)
                rules.append((first, second))
        if not chosen:
            return codes, rules
        keys = np.array(sorted(chosen))
        hits = np.flatnonzero(np.isin(pairs, keys))
        # In a run of one code every second pair counts.
        starts = np.append(True, np.diff(hits) > 1)
        run = np.maximum.accumulate(np.where(starts, hits, 0))
        hits = hits[(hits - run) % 2 == 0]
        codes = codes.copy()
        codes[hits] = np.array([chosen[x] for x in keys.tolist()])[np.searchsorted(keys, pairs[hits])]
        codes = np.delete(codes, hits + 1)


def cheapest_edits(sequences: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits for each distinct sequence of letters."""
    distinct = sorted(set(sequences))
    numbers = np.zeros(128, np.int64)
    numbers[list(LETTERS.encode())] = np.arange(1, len(LETTERS) + 1)
    text = "".join(f"{x}\0" for x in distinct)
    codes, rules = re_pair(np.append(numbers[np.frombuffer(text.encode(), np.uint8)], 0), len(LETTERS) + 1)
    matrices = [None, *map(turn_matrix, LETTERS)]
    for first, second in rules:
        matrices.append([continued(row, matrices[second]) for row in matrices[first]])
    found, last = {}, insertions()
    ends = np.flatnonzero(codes == 0).tolist()
    for sequence, start, end in zip(distinct, [0, *(x + 1 for x in ends)], ends):
        ways: list[Way] = [(0, ""), None, None, None]
        for code in codes[start:end].tolist():
            ways = continued(ways, matrices[code])
        ways = continued(ways, last)
        cost, edits = cheaper(*(ways[x] for x in SOUND))
        found[sequence] = cost, "".join(leaves(edits))
    return found


def with_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the letters of conversations by the cost and the edits."""
    for batch in text_slices(batches, "letters"):
        letters = batch.column("letters").to_pylist()
        found = cheapest_edits(letters)
        at = batch.schema.get_field_index("letters")
        columns = [*batch.columns[:at], pa.array([found[x][0] for x in letters], pa.int64()), pa.array([found[x][1] for x in letters])]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:at], "cost", "audit"])


def with_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the edits to the turns and digest the result.

    A conversation's first row has its summary and edits, the next ones its turns
    in order. Only the edits and one batch are held at a time.
    """
    summary, edits, at, state, digest, sizes = None, "", 0, 0, None, 0

    def add(role: str, text: str) -> None:
        nonlocal sizes
        digest.update(f"{chr(10) if sizes else ''}{role}:{text}".encode())
        sizes += 1

    def insert() -> None:
        nonlocal at, state
        while edits[at : at + 1] == INSERT:
            role = "a" if state == 2 else "u"
            add(ROLES[role], "")
            at, state = at + 1, AFTER[state, role]

    for batch in batches:
        done = []
        names = batch.schema.names[: batch.schema.get_field_index("audit") + 1]
        for row in batch.to_pylist():
            if row["audit"] is not None:
                if summary:
                    insert()
                    done.append(summary | {"repaired_sha256": digest.hexdigest()})
                summary, edits = {x: row[x] for x in names}, row["audit"]
                at, state, digest, sizes = 0, 0, hashlib.sha256(), 0
                continue
            insert()
            edit, role = edits[at], row["role"] or ""
            at += 1
            if edit == DELETE:
                continue
            initial = role[:1]
            if edit == REROLE:
                initial = "a" if state == 2 else "u"
                role = ROLES[initial]
            add(role, row["text"])
            state = AFTER[state, initial]
        yield pa.RecordBatch.from_pylist(done, digests_schema(batch.schema, names))
    if summary:
        insert()
        yield pa.RecordBatch.from_pylist([summary | {"repaired_sha256": digest.hexdigest()}], digests_schema(batch.schema, names))


def digests_schema(schema: pa.Schema, names: list[str]) -> pa.Schema:
    return pa.schema([*(schema.field(x) for x in names), pa.field("repaired_sha256", pa.string())])


def conversation_letters(turns: DataFrame) -> DataFrame:
    """For each conversation the letters of its turns in order, and how many faults of each kind it has."""
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    inside, same = Window.partitionBy("conv_id").orderBy(*order), Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    text = F.coalesce("text", F.lit(""))
    fault = (
        F.when(text.rlike(BLANK), "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~text.rlike(COMPLETE), "truncated")
        .otherwise("none")
    )
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    before = F.lag("initial").over(inside)
    numbered = turns.withColumns({"initial": initial, "fault": fault}).select(
        "conv_id",
        "turn",
        "fault",
        F.row_number().over(inside).alias("place"),
        F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
        .when(F.col("fault") == "truncated", F.upper(letter))
        .otherwise(letter)
        .alias("letter"),
        (~F.concat(before, "initial").isin("su", "ua", "au")).alias("illegal"),
        (~F.col("turn").eqNullSafe(F.lag("turn").over(inside)) & F.col("turn").isNotNull()).alias("new_turn"),
    )

    def in_order(place: str, text: str) -> F.Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, text))), lambda x: x[text]), "")

    # Letters are put together in blocks first: a long conversation is never collected turn by turn.
    return (
        numbered.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"))
        .agg(
            F.min("turn").alias("first_turn"),
            F.max("turn").alias("last_turn"),
            F.count_if("new_turn").alias("turns"),
            *[F.count_if(F.col("fault") == x).alias(x) for x in COUNTS[1:4]],
            F.count_if("illegal").alias("illegal"),
            in_order("place", "letter").alias("letters"),
        )
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("last_turn") - F.min("first_turn") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"),
            *[F.sum(x).alias(x) for x in COUNTS[1:]],
            in_order("block", "letters").alias("letters"),
        )
    )


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of every conversation and the cheapest edits that make it sound.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Turns are taken by
    ``turn``, nulls first; ties by role and text. A turn's first fault counts: blank,
    duplicate (same role and text as an earlier one) or truncated (the last character
    that is no white space does not end a sentence). Null texts are blank.

    Returns for each conversation ``conv_id``; ``gaps``, the turn numbers missing
    between its first and last; ``blank``, ``duplicate`` and ``truncated`` turns;
    ``illegal``, pairs of neighbours in a wrong order; the ``cost`` of the edits;
    ``audit``, their initials in order (keep, rerole, delete, insert), the first by
    ASCII among equally cheap ones; and ``repaired_sha256``, the digest of the
    repaired ``role:text`` lines. ``conversations`` may name further ``conv_id``:
    those without turns have no faults and no edits. Other columns are ignored.
    A conversation's digest needs its turns in order, so one task reads them, a
    batch at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    turns = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    found = conversation_letters(turns.repartition("conv_id"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("id")).distinct()
        zeros = {x: F.coalesce(x, F.lit(0)) for x in COUNTS} | {"letters": F.coalesce("letters", F.lit(""))}
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").withColumns(zeros).drop("conv_id").withColumnRenamed("id", "conv_id")
    columns = SUMMARY.format(kind) + ", cost long, audit string"
    edits = found.select("conv_id", *COUNTS, "letters").mapInArrow(with_edits, columns)
    return (
        edits.unionByName(turns, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text")
        .mapInArrow(with_digests, f"{columns}, repaired_sha256 string")
    )
