"""Repairs against a search over all edits, on made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from hitlens.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string"
WHOLE = re.compile(r"(s?(ua)+)?")


def faults(rows: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in rows:
        kept = text.rstrip(" \t\n\x0b\f\r")
        found.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def plain_repair(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Uniform-cost search over edit strings: the first whole conversation has the least cost, then the least letters."""
    wrong = faults(rows)
    heap = [(0, "", 0, ())]
    seen = set()
    while True:
        cost, letters, at, out = heapq.heappop(heap)
        initials = "".join(role[:1] for role, _ in out)
        if at == len(rows) and WHOLE.fullmatch(initials):
            return cost, letters, list(out)
        key = (at, initials[-1:], len(initials) > 0)
        if key in seen or not re.fullmatch("s?(ua)*u?", initials):
            continue
        seen.add(key)
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 5, letters + "I", at, (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, out))
            if wrong[at] not in ("blank", "duplicate"):
                more = 5 * (wrong[at] == "truncated")
                heapq.heappush(heap, (cost + more, letters + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 1 + more, letters + "R", at + 1, (*out, (new, text))))


def made_up_turns() -> dict[int, list[tuple]]:
    rng = random.Random(13)
    texts = ["Tea?", "Yes. ", "No!\n", "cut off", "", " \t", "Good.", "Bye.", "Étoile", "A.", "B.", "C."]
    made = {}
    for c in range(400):
        roles = ["user", "assistant"] * 20 if c % 2 else [rng.choice(["user", "assistant", "system", "tool", " "]) for _ in range(40)]
        made[c] = [(t if t % 9 else None, roles[t], rng.choice(texts)) for t in sorted(rng.choices(range(1, 30), k=rng.randrange(1, 12)))]
        made[c].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    return made


def test_audit_equals_search(spark):
    made = made_up_turns()
    rows = [(c, *r) for c, own in made.items() for r in own]
    random.Random(1).shuffle(rows)
    found = {r.conv_id: r for r in repair.audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert set(found) == set(made)
    for c, own in made.items():
        cost, letters, out = plain_repair(own)
        numbers = {t for t, _, _ in own if t is not None}
        initials = [role[:1] for _, role, _ in own]
        wrong = faults(own)
        r = found[c]
        assert (r.cost, r.audit) == (cost, letters), own
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [wrong.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_repaired_turns_are_whole(spark):
    made = made_up_turns()
    turns = spark.createDataFrame([(c, *r) for c, own in made.items() for r in own], SCHEMA)
    kept: dict[int, list] = {c: [] for c in made}
    for r in sorted(repair.repair_conversations(turns).collect(), key=lambda r: (r.conv_id, r.place)):
        if r.edit != "D":
            kept[r.conv_id].append((r.role, r.text))
    assert {c: out for c, out in kept.items()} == {c: plain_repair(own)[2] for c, own in made.items()}


def test_a_long_conversation_and_odd_rows(spark):
    """One made-up conversation reaches over many batches; others have nulls everywhere."""
    long = [(1, t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(1, 25_001)]
    odd = [(None, None, None, None), (2, None, None, None), (3, 5, "", "x.")]
    found = {r.conv_id: r for r in repair.audit_conversations(spark.createDataFrame(long + odd, SCHEMA)).collect()}
    assert (found[1].cost, found[1].audit) == (0, "K" * 25_000)
    assert [(found[c].blank, found[c].gaps, found[c].audit) for c in (None, 2)] == [(1, 0, "D"), (1, 0, "D")]
    assert found[3].audit == "D"
    assert repair.audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
