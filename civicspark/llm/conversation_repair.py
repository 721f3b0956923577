"""Repairing the structure of conversations with the cheapest edits.

A well-formed conversation may open with a system turn; then user and assistant alternate, and the
assistant has the last word. Turns may be kept, given to the other speaker, deleted, or inserted empty.

The best edits of a run of turns depend only on who spoke before it and who speaks at its end. So each
turn is reduced to a symbol for its speaker and fault, and each symbol has a small matrix: the cheapest
edits from every such state to every other. Sequences of symbols are compressed by Re-Pair: the most
frequent pair of neighbours becomes a symbol of its own, again and again. The matrix of a pair is the
min-plus product of its halves' matrices, computed once for all conversations of a task that contain it.
The edits in a matrix are ropes, which point to those of the halves instead of repeating them.

Turns stream through a task in order. Edits that no later turn can change are applied at once, so a
conversation of any length needs little memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
SPEAKERS = ("system", "user", "assistant")
FAULTS = ("blank", "duplicate", "truncated")

# What has been said last: nothing yet, or the turn of one of SPEAKERS.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
# States from which each speaker may go on.
BEFORE = {SYSTEM: (NOTHING,), USER: (NOTHING, SYSTEM, ASSISTANT), ASSISTANT: (USER,)}
COMPLETE = (NOTHING, ASSISTANT)
# Whether the second speaker may follow the first; NOTHING stands for any other speaker.
FOLLOWS = np.array([[a != NOTHING and a in BEFORE.get(b, ()) for b in STATES] for a in STATES])

GIVE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Pairs that occur less often in a batch are not worth a symbol; with this many symbols a task starts anew.
LEAST_REPEATS = 8
MOST_SYMBOLS = 50_000

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def spelled(rope: Rope) -> str:
    """The edits of a rope, one letter each: Keep, Rerole, Delete or Insert."""
    letters, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            waiting += (part[1], part[0])
    return "".join(letters)


def product(left: Matrix, right: Matrix) -> Matrix:
    """Cheapest edits over two neighbouring runs of turns; of equally cheap ones, the first in ASCII order."""
    out = []
    for row in left:
        best: list = [None] * len(STATES)
        for a, onward in zip(row, right):
            for state, b in enumerate(onward if a else ()):
                if b:
                    cost, rope, old = a[0] + b[0], (a[1], b[1]), best[state]
                    if not old or cost < old[0] or (cost == old[0] and spelled(rope) < spelled(old[1])):
                        best[state] = cost, rope
        out.append(best)
    return out


def _inserts() -> Matrix:
    """Turns inserted at one place: at most a user's and an assistant's, as more would only repeat."""
    matrix: Matrix = [[(0, "") if a == b else None for b in STATES] for a in STATES]
    for state in BEFORE[USER]:
        matrix[state][USER] = INSERT_COST, "I"
        if state != ASSISTANT:
            matrix[state][ASSISTANT] = 2 * INSERT_COST, "II"
    matrix[USER][ASSISTANT] = INSERT_COST, "I"
    return matrix


INSERTS = _inserts()


def _turn(speaker: int, fault: int) -> Matrix:
    """Edits of one turn of ``speaker`` (0: none that fits), and of turns inserted before it."""
    matrix: Matrix = [[(DELETE_COST, "D") if a == b else None for b in STATES] for a in STATES]
    if fault in (0, 3):
        more = TRUNCATED_COST if fault else 0
        for said in (USER, ASSISTANT, speaker):
            for state in BEFORE.get(said, ()):
                matrix[state][said] = (more, "K") if said == speaker else (GIVE_COST + more, "R")
    return product(INSERTS, matrix)


class Grammar:
    """Symbols for turns and for frequent pairs of symbols, each with its matrix."""

    def __init__(self):
        self.matrices = [_turn(speaker, fault) for fault in range(len(FAULTS) + 1) for speaker in STATES]
        self.pairs: dict[tuple[int, int], int] = {}

    def _pair(self, left: int, right: int) -> int:
        if (left, right) not in self.pairs:
            self.pairs[left, right] = len(self.matrices)
            self.matrices.append(product(self.matrices[left], self.matrices[right]))
        return self.pairs[left, right]

    def compressed(self, symbols: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``symbols`` with frequent pairs replaced, and where conversations open in the result."""
        symbols = symbols.astype(np.int64)
        while True:
            both = (symbols[:-1] << 32) | symbols[1:]
            found, counts = np.unique(both[~opens[1:]], return_counts=True)
            if not len(found) or counts.max() < LEAST_REPEATS:
                return symbols, opens
            pair = int(found[counts.argmax()])
            at = np.flatnonzero((both == pair) & ~opens[1:])
            # In a run of one repeated symbol, every other pair overlaps the one before it.
            starts = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))) % 2 == 0]
            symbols[at] = self._pair(pair >> 32, pair & 0xFFFFFFFF)
            symbols, opens = np.delete(symbols, at + 1), np.delete(opens, at + 1)


class _Conversation:
    """Turns of one conversation whose edits are not settled yet, and its report so far."""

    def __init__(self, conv_id: pa.Scalar):
        self.id, self.id_type = conv_id.as_py(), conv_id.type
        self.live: Matrix = [[(0, ""), None, None, None]]
        self.waiting: deque[tuple[str, str]] = deque()
        self.said = NOTHING
        self.counts = np.zeros(4, np.int64)
        self.last_speaker: int | None = None
        self.numbers: tuple[int, int, int] | None = None
        self.cost = 0

    def add(self, matrices: list[Matrix], turns: Iterable[tuple[str, str]], numbers: np.ndarray) -> None:
        """Go on with turns, given as the matrices of their symbols, their roles and texts, and their numbers in order."""
        for matrix in matrices:
            self.live = product(self.live, matrix)
        self.waiting.extend(turns)
        if len(numbers):
            low, high, distinct = self.numbers or (int(numbers[0]), None, 0)
            distinct += int((numbers[1:] != numbers[:-1]).sum()) + (high != numbers[0])
            self.numbers = low, int(numbers[-1]), distinct

    def count(self, faults: np.ndarray, first: int, last: int) -> None:
        """Count faults of turns of which ``first`` and ``last`` are the outer speakers."""
        self.counts += faults
        self.counts[3] += self.last_speaker is not None and not FOLLOWS[self.last_speaker, first]
        self.last_speaker = last

    def _apply(self, edits: str) -> list[tuple[str, str | None, str | None]]:
        """(edit, role, text) for each edit; deleted turns have neither."""
        out = []
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting.popleft()
            if edit == "D":
                out.append((edit, None, None))
                continue
            self.said = (ASSISTANT if self.said == USER else USER) if edit != "K" else 1 + "sua".index(role[0])
            out.append((edit, role if edit == "K" else SPEAKERS[self.said - 1], text))
        return out

    def settled(self) -> list[tuple[str, str | None, str | None]]:
        """Apply the edits that all ways to go on have in common."""
        ways = [(k, entry[0], spelled(entry[1])) for k, entry in enumerate(self.live[0]) if entry]
        low, high = min(w[2] for w in ways), max(w[2] for w in ways)
        same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        for k, cost, edits in ways:
            self.live[0][k] = cost, edits[same:]
        return self._apply(low[:same])

    def finished(self) -> list[tuple[str, str | None, str | None]]:
        ends = product(self.live, INSERTS)[0]
        self.cost, edits = min((ends[k][0], spelled(ends[k][1])) for k in COMPLETE if ends[k])
        return self._apply(edits)

    def report(self) -> dict:
        blank, duplicate, truncated, illegal = self.counts.tolist()
        low, high, distinct = self.numbers or (0, -1, 0)
        gaps = high - low + 1 - distinct
        return {"gaps": gaps, "blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": self.cost}


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Conversation, list, bool]]:
    """(conversation, edits, whether it is finished), in order; a long conversation comes in several parts."""
    grammar, current = Grammar(), None
    for batch in batches:
        if not len(batch):
            continue
        if len(grammar.matrices) > MOST_SYMBOLS:
            grammar = Grammar()
        ids, numbers = batch["conv_id"].to_pylist(), batch["turn"]
        speaker, fault = (batch[c].to_numpy().astype(np.int64) for c in ("speaker", "fault"))
        opens = np.array([True] + [a != b for a, b in zip(ids, ids[1:])])
        firsts = np.flatnonzero(opens)
        illegal = np.append(False, ~FOLLOWS[speaker[:-1], speaker[1:]]) & ~opens
        counts = np.add.reduceat(np.stack([fault == 1, fault == 2, fault == 3, illegal], axis=1).astype(np.int64), firsts)
        symbols, starts = grammar.compressed(fault * len(STATES) + speaker, opens)
        parts = np.split(symbols, np.flatnonzero(starts)[1:])
        ends = [*firsts[1:].tolist(), len(ids)]
        for k, (first, end) in enumerate(zip(firsts.tolist(), ends)):
            if current is None or current.id != ids[first]:
                if current is not None:
                    yield current, current.finished(), True
                current = _Conversation(batch["conv_id"][first])
            texts = zip(batch["role"].slice(first, end - first).to_pylist(), batch["text"].slice(first, end - first).to_pylist())
            known = numbers.slice(first, end - first).drop_null().to_numpy(zero_copy_only=False)
            current.add([grammar.matrices[s] for s in parts[k].tolist()], texts, known)
            current.count(counts[k], int(speaker[first]), int(speaker[end - 1]))
        yield current, current.settled(), False
    if current is not None:
        yield current, current.finished(), True


def _marked(turns: DataFrame) -> DataFrame:
    """Turns in order within each conversation, with their speaker and fault."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = F.when(end == "", 1).when(F.row_number().over(earlier) > 1, 2).when(~end.isin(*SENTENCE_ENDS), 3).otherwise(0)
    initial = F.left("role", F.lit(1))
    speaker = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(NOTHING)
    turns = turns.repartition("conv_id").withColumns({"fault": fault, "speaker": speaker})
    return turns.sortWithinPartitions("conv_id", "turn", "role", "text")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, step, edit, role, text): every edit of ``turns`` (conv_id, turn, role, text) in order.

    The rows that have a role are the repaired conversation. Edits are K (kept), R (given to the speaker
    whose turn it is), D (deleted) and I (inserted, with an empty text). Blank and repeated turns are
    always deleted; a turn that breaks off is deleted unless that costs more.

    Turns are ordered by number, nulls first, then by role and text. A null role or text counts as empty.
    Rows without a conv_id are one conversation. Other columns are ignored. An empty table gives no rows.
    """
    marked = _marked(turns)
    kind = marked.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, conversation = 0, None
        for current, edits, _ in _repaired(batches):
            step, conversation = (step if current is conversation else 0), current
            if edits:
                letters, roles, texts = zip(*edits)
                columns = [[current.id] * len(edits), range(step, step + len(edits)), letters, roles, texts]
                types = current.id_type, pa.int64(), pa.string(), pa.string(), pa.string()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["conv_id", "step", "edit", "role", "text"])
                step += len(edits)

    return marked.mapInArrow(rows, f"conv_id {kind}, step bigint, edit string, role string, text string")


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns``: its faults, the cost and letters of its edits, and a digest.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the turns whose first
    fault that is, ``illegal`` neighbouring turns whose speakers do not follow each other. ``audit`` holds
    the edits of :func:`repaired_turns`; ``repaired_sha256`` is that of its ``role:text`` lines.
    """
    marked = _marked(turns)
    kind = marked.schema["conv_id"].dataType.simpleString()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, audit, digest, between = [], [], hashlib.sha256(), b""
        others = [*[(c, pa.int64()) for c in numbers], ("audit", pa.string()), ("repaired_sha256", pa.string())]
        for conversation, edits, finished in _repaired(batches):
            for edit, role, text in edits:
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            if finished:
                done.append({"conv_id": conversation.id, **conversation.report(), "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
                audit, digest, between = [], hashlib.sha256(), b""
            if len(done) == 1000:
                yield pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", conversation.id_type), *others]))
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema([("conv_id", conversation.id_type), *others]))

    columns = ", ".join(f"{c} bigint" for c in numbers)
    return marked.mapInArrow(rows, f"conv_id {kind}, {columns}, audit string, repaired_sha256 string")
