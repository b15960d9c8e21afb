"""Repair of damaged chat conversations by the cheapest edits.

A sound conversation is empty, or has user and assistant turns in alternation,
ending with the assistant, after at most one system turn.  Each turn is kept
(K), given the role that is due (R) or deleted (D), and empty turns can be
inserted (I).  The letters in order are the conversation's audit.

Turns are read in order.  For each role that may have come last, the cheapest
audit so far is kept.  Audits share their beginnings: one is its last edit,
linked to the edits before.  Of equally dear audits the one first in ASCII
order stays; where two part is found by leaps to ancestors 1, 2, 4, ... edits
back, comparing hashes of all that lies before.  A hash proves only that audits
differ, so where hashes agree the linked edits must be the same ones, or the
audits are compared letter by letter.

A stretch on which all kept audits agree is final.  It is given out and
forgotten, so a very long conversation needs memory only for the turns that are
still open, and for 16-byte digests of its turns to find repeated ones.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
# What came last; and which role is due after it.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND_PAIRS = {"su", "ua", "au"}

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\v\f\r"
HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
TURNS_BETWEEN_OUTPUTS = 512
ROWS_AT_ONCE = 2048


class Audit:
    """An audit as its last edit and links 1, 2, 4, ... edits back."""

    __slots__ = ("edit", "back", "length", "hash")

    def __init__(self, before: Audit | None = None, edit: str = ""):
        self.edit, self.back, self.length, self.hash = edit, [], 0, 0
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME
            back = self.back = [before]
            while len(back[-1].back) >= len(back):
                back.append(back[-1].back[len(back) - 1])

    def first(self, length: int) -> Audit:
        """The audit's first ``length`` edits."""
        at = self
        while at.length > length:
            at = at.back[(at.length - length).bit_length() - 1]
        return at

    def since(self, start: Audit) -> list[Audit]:
        """The links after ``start``, in order."""
        links, at = [], self
        while at is not start:
            links.append(at)
            at = at.back[0]
        return links[::-1]


def comes_before(a: Audit, b: Audit, root: Audit) -> bool:
    """Whether ``a`` is less than ``b`` in ASCII order."""
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x is y:
        return a.length < b.length
    for step in reversed(range(len(x.back))):
        if step < len(x.back) and x.back[step].hash != y.back[step].hash:
            x, y = x.back[step], y.back[step]
    if x.hash != y.hash and x.back[0] is y.back[0]:
        return x.edit < y.edit
    return [n.edit for n in a.since(root)] < [n.edit for n in b.since(root)]


def common_start(audits: list[Audit]) -> Audit:
    """The longest beginning that all audits share."""
    shared = audits[0]
    for other in audits[1:]:
        length = min(shared.length, other.length)
        x, y = shared.first(length), other.first(length)
        while x is not y:
            step = next((s for s in reversed(range(len(x.back))) if x.back[s] is not y.back[s]), 0)
            x, y = x.back[step], y.back[step]
        shared = x
    return shared


class Repair:
    """Edits of one conversation whose turns are added in order."""

    def __init__(self):
        self.root = Audit()
        self.best: dict[int, tuple[int, Audit]] = {START: (0, self.root)}
        self.open: deque = deque()
        self.last = START
        self._with_inserts()

    def _offer(self, found: dict, last: int, cost: int, before: Audit, edit: str) -> None:
        held = found.get(last)
        if held is None or cost < held[0]:
            found[last] = cost, Audit(before, edit)
        elif cost == held[0]:
            audit = Audit(before, edit)
            if comes_before(audit, held[1], self.root):
                found[last] = cost, audit

    def _with_inserts(self) -> None:
        """Reach further roles by inserted turns, from the cheapest audit on."""
        for last, (cost, audit) in sorted(self.best.items(), key=lambda item: item[1][0]):
            cost, audit = self.best[last]
            for _ in ROLES:
                last, cost = DUE[last], cost + INSERT_COST
                if last in self.best and self.best[last][0] < cost:
                    break
                self._offer(self.best, last, cost, audit, INSERT)
                audit = self.best[last][1]

    def add(self, role: str | None, text: str | None, fault: str | None) -> None:
        self.open.append((role, text))
        kind = INITIALS.get((role or "")[:1])
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        found: dict[int, tuple[int, Audit]] = {}
        for last, (cost, audit) in self.best.items():
            self._offer(found, last, cost + DELETE_COST, audit, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            due = DUE[last]
            if kind == due or (kind == SYSTEM and last == START):
                self._offer(found, kind, cost + extra, audit, KEEP)
            self._offer(found, due, cost + extra + RELABEL_COST, audit, REROLE)
        self.best = found
        self._with_inserts()
        # After an assistant's turn everything can follow that follows a beginning, for one deletion more.
        limit = self.best[ASSISTANT][0] + DELETE_COST
        for last in (START, SYSTEM):
            if last in self.best and self.best[last][0] > limit:
                del self.best[last]

    def final(self, ended: bool = False) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) of edits that no further turn can change, in order."""
        if ended:
            ways = [self.best[last] for last in (START, ASSISTANT) if last in self.best]
            if len(ways) == 2 and ways[0][0] == ways[1][0]:
                ways = ways[:1] if comes_before(ways[0][1], ways[1][1], self.root) else ways[1:]
            self.best = {ASSISTANT: min(ways, key=itemgetter(0))}
        start = common_start([audit for _, audit in self.best.values()])
        for link in start.since(self.root):
            yield self._apply(link.edit)
        # Rebuild the open ends on a new root, which frees the edits given out.
        fresh = {start: Audit()}
        for _, audit in self.best.values():
            for link in audit.since(start):
                if link not in fresh:
                    fresh[link] = Audit(fresh[link.back[0]], link.edit)
        self.best = {last: (cost, fresh[audit]) for last, (cost, audit) in self.best.items()}
        self.root = fresh[start]

    def _apply(self, edit: str) -> tuple[str, str | None, str | None]:
        role, text = ("", "") if edit == INSERT else self.open.popleft()
        if edit == KEEP:
            self.last = INITIALS[role[:1]]
        elif edit != DELETE:
            self.last = DUE[self.last]
            role = ROLES[self.last]
        return edit, role, text

    @property
    def cost(self) -> int:
        return min(cost for cost, _ in self.best.values())


class Faults:
    """Counts what is wrong with the turns of one conversation."""

    def __init__(self):
        self.found = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.illegal = self.turns = 0
        self.first = self.latest = self.initial = None
        self.seen: set[bytes] = set()

    def of(self, turn, role: str | None, text: str | None) -> str | None:
        """The first fault of the next turn, if it has one."""
        if turn is not None and turn != self.latest:
            self.turns += 1
            self.first, self.latest = turn if self.first is None else self.first, turn
        initial = (role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in SOUND_PAIRS
        self.initial = initial
        fault = self._fault(role, text or "")
        if fault:
            self.found[fault] += 1
        return fault

    def _fault(self, role: str | None, text: str) -> str | None:
        last = text.rstrip(WHITE_SPACE)[-1:]
        if not last:
            return BLANK
        size, known = f"{-1 if role is None else len(role)}:", len(self.seen)
        self.seen.add(hashlib.blake2b((size + (role or "") + text).encode(), digest_size=16).digest())
        if len(self.seen) == known:
            return DUPLICATE
        return None if last in ".!?" else TRUNCATED

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.latest - self.first + 1 - self.turns


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def rows():
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))
    return groupby(rows(), key=itemgetter(0))


def _edits(turns: Iterator[tuple], faults: Faults, repair: Repair) -> Iterator[tuple]:
    for n, (_, turn, role, text) in enumerate(turns, 1):
        repair.add(role, text, faults.of(turn, role, text))
        if n % TURNS_BETWEEN_OUTPUTS == 0:
            yield from repair.final()
    yield from repair.final(ended=True)


def _turns(schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conversation, turns in _conversations(batches):
            position = 0
            for edit, role, text in _edits(turns, Faults(), Repair()):
                if edit != DELETE:
                    held.append((conversation, position, role, text, edit))
                    position += 1
                if len(held) == ROWS_AT_ONCE:
                    yield _batch(held, schema)
                    held = []
        yield _batch(held, schema)
    return run


def _reports(schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for conversation, turns in _conversations(batches):
            faults, repair, audit, digest, line = Faults(), Repair(), [], hashlib.sha256(), ""
            for edit, role, text in _edits(turns, faults, repair):
                audit.append(edit)
                if edit != DELETE:
                    digest.update(f"{line}{role}:{text}".encode())
                    line = "\n"
            held.append((conversation, faults.gaps, *faults.found.values(), faults.illegal, repair.cost,
                         "".join(audit), digest.hexdigest()))
            if len(held) == ROWS_AT_ONCE:
                yield _batch(held, schema)
                held = []
        yield _batch(held, schema)
    return run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _in_order(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")


def _apply(rows: DataFrame, run: Callable, id_col: str, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    ship_package(rows.sparkSession)
    schema = rows.sparkSession.createDataFrame([], f"id {rows.schema['id'].dataType.simpleString()}, {columns}").schema
    return rows.mapInArrow(run(to_arrow_schema(schema)), schema).withColumnRenamed("id", id_col)


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The repaired turns: id, ``position`` from 0, ``role``, ``text`` and the ``edit`` that made each.

    Turns are taken by number, NULL first; turns of one number by role, then
    text.  Blank turns (a NULL text is blank) and repetitions of an earlier turn
    go.  A role is read by its first letter (s, u or a); a NULL or other role
    never stays.  Rows with a NULL id form one conversation.  A conversation of
    which nothing is left has no rows, and an empty table gives an empty one.
    """
    return _apply(_in_order(turns, id_col, turn_col, role_col, text_col), _turns, id_col,
                  "position LONG, role STRING, text STRING, edit STRING")


def audit_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the audit and cost of its repair.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` turns by their first fault, and ``illegal`` neighbours whose
    roles may not follow each other.  ``repaired_sha256`` is the hash of the
    repaired turns as lines ``role:text``.  Odd rows are treated as in
    ``repair_conversations``.
    """
    return _apply(_in_order(turns, id_col, turn_col, role_col, text_col), _reports, id_col,
                  "gaps LONG, blank LONG, duplicate LONG, truncated LONG, illegal LONG, cost LONG, audit STRING, "
                  "repaired_sha256 STRING")
