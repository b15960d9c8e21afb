"""Repairs of made-up chat turns against an exhaustive search."""

import hashlib
import itertools
import random
from functools import cache

from veloflow.llm import conversation_repair
from veloflow.llm.conversation_repair import audit_conversations, repair_conversations

SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING, id STRING, position STRING, audit STRING"
# Made-up turns; some blank, cut short, or with roles that do not exist.
TEXTS = ["Hello there.", "Fine!", "Why?", "cut off", "cut off  ", "", " \t\n", None, "same.", "same."]
ROLES = ["user", "assistant", "system", "tool", "", None]


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        last = (text or "").strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen
                     else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit) of the best edits, by trying all from each turn and last role on."""
    wrong = faults(turns)

    @cache
    def rest(i, last, inserts):
        ways = []
        if i == len(turns):
            if last in ("", "a"):
                ways.append((0, ""))
        else:
            ways.append((3, "D", rest(i + 1, last, 3)))
            if wrong[i] not in ("blank", "duplicate"):
                extra, initial = wrong[i] == "truncated", (turns[i][0] or "")[:1]
                due = "a" if last == "u" else "u"
                if initial and initial in (due + "s" if last == "" else due):
                    ways.append((extra, "K", rest(i + 1, initial, 3)))
                ways.append((2 + extra, "R", rest(i + 1, due, 3)))
        if inserts:
            ways.append((2, "I", rest(i, "a" if last == "u" else "u", inserts - 1)))
        whole = [(w[0] + w[2][0], w[1] + w[2][1]) if len(w) == 3 else w for w in ways if len(w) < 3 or w[2]]
        return min(whole, default=None)
    return rest(0, "", 3)


def repaired(turns, audit):
    left, last, out = iter(turns), "", []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[0]
        out.append((role, text, edit))
    return out


def check(spark, conversations):
    rows = [(c, n, role, text, "clash", "clash", "clash")
            for c, turns in enumerate(conversations) for n, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA)
    reports = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    kept = {}
    for r in repair_conversations(table).orderBy("conv_id", "position").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"], r["edit"]))
    for c, turns in enumerate(conversations):
        cost, audit = cheapest(tuple(turns))
        found, wrong = reports[c], faults(turns)
        pairs = [(a or "")[:1] + (b or "")[:1] for (a, _), (b, _) in itertools.pairwise(turns)]
        assert (found["cost"], found["audit"]) == (cost, audit), turns
        assert [found[f] for f in ("blank", "duplicate", "truncated")] == [
            wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        assert (found["illegal"], found["gaps"]) == (sum(p not in ("su", "ua", "au") for p in pairs), 0)
        assert kept.get(c, []) == repaired(turns, audit)
        lines = "\n".join(f"{role}:{text}" for role, text, _ in repaired(turns, audit))
        assert found["repaired_sha256"] == hashlib.sha256(lines.encode()).hexdigest()


def test_equal_to_exhaustive_search(spark):
    rng = random.Random(7)
    made = [[(rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for _ in range(400)]
    made += [[(role, f"{i}.") for i, role in enumerate(roles)]
             for roles in itertools.product(["user", "assistant", "system"], repeat=4)]
    check(spark, made)


def test_long_conversations_are_given_out_in_parts(monkeypatch):
    monkeypatch.setattr(conversation_repair, "TURNS_BETWEEN_OUTPUTS", 3)
    rng = random.Random(8)
    for roles in (ROLES, ["user", "assistant"], ["tool"]):
        for _ in range(60):
            turns = [(rng.choice(roles), f"{i}{rng.choice('.!? x')}") for i in range(rng.randint(20, 60))]
            repair = conversation_repair.Repair()
            rows = ((0, i, *turn) for i, turn in enumerate(turns))
            edits = list(conversation_repair._edits(rows, conversation_repair.Faults(), repair))
            assert (repair.cost, "".join(e for e, _, _ in edits)) == cheapest(tuple(turns))


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(conversation_repair, "HASH_PRIME", 2)
    rng = random.Random(9)
    for _ in range(300):
        turns = [(rng.choice(ROLES), f"{i}.") for i in range(8)]
        repair = conversation_repair.Repair()
        rows = ((0, i, *turn) for i, turn in enumerate(turns))
        edits = conversation_repair._edits(rows, conversation_repair.Faults(), repair)
        assert "".join(e for e, _, _ in edits) == cheapest(tuple(turns))[1]


def test_gaps_repeated_numbers_and_empty_tables(spark):
    rows = [(1, None, "user", "a."), (1, 3, "user", "b."), (1, 3, "user", "b."), (1, 7, "assistant", "c."),
            (2, None, "user", "a."), (None, 1, "user", "x.")]
    table = spark.createDataFrame(rows, "conv_id LONG, turn LONG, role STRING, text STRING")
    found = {r["conv_id"]: r for r in audit_conversations(table).collect()}
    assert (found[1]["gaps"], found[1]["duplicate"], found[2]["gaps"]) == (3, 1, 0)
    assert found[None]["audit"] == "KI"
    assert audit_conversations(table.limit(0)).count() == repair_conversations(table.limit(0)).count() == 0
