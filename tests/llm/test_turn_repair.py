"""Conversation repairs against an exhaustive search, on turns made up here."""

import hashlib
import random
from functools import lru_cache

from tapcube.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits, repaired turns) by trying every edit of every turn."""
    seen, faults = set(), []
    for _, role, text in turns:
        faults.append("blank" if not text.strip() else "again" if (role, text) in seen else "broken" if text.strip()[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, end, inserted):
        found = [(0, "", ())] if i == len(turns) and end in ("", "a") else []
        for role in FOLLOWS[end]:
            name = {"u": "user", "a": "assistant"}.get(role)
            if name and inserted < 2 and (rest := best(i, role, inserted + 1)):
                found.append((5 + rest[0], "I" + rest[1], (f"{name}:", *rest[2])))
            if i < len(turns) and faults[i] in ("", "broken") and (rest := best(i + 1, role, 0)):
                extra, own, text = 5 * (faults[i] == "broken") + rest[0], turns[i][1], turns[i][2]
                if own[:1] == role:
                    found.append((extra, "K" + rest[1], (f"{own}:{text}", *rest[2])))
                if name:
                    found.append((1 + extra, "R" + rest[1], (f"{name}:{text}", *rest[2])))
        if i < len(turns) and (rest := best(i + 1, end, 0)):
            found.append((2 + rest[0], "D" + rest[1], rest[2]))
        return min(found, default=None)

    cost, audit, left = best(0, "", 0)
    return cost, audit, hashlib.sha256("\n".join(left).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark, monkeypatch):
    # made-up turns: wrong roles, gaps, blanks, repeats and broken-off texts
    monkeypatch.setattr(turn_repair, "BLOCK", 4)  # most conversations span blocks
    rng, rows = random.Random(4), []
    for conv in [None, *range(60)]:
        for turn in range(rng.choice([0, 1, 3, 9, 30])):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", None, "tool"])
            rows.append((conv, rng.choice([turn, turn, turn, None]), role, rng.choice(["Yes.", "No!", "why", "", None, " \t", f"Turn {turn}.", f"é {turn}?", f"So {turn}. "]), "x"))
    rows += rows[::7]
    wanted = {}
    for conv, turn, role, text, _ in rows:
        wanted.setdefault(conv, []).append((turn, " " if role is None else role, " " if text is None else text))
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.repair_reports(docs).collect()}
    assert got.keys() == wanted.keys()
    for conv, turns in wanted.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, *t[1:]))
        r = got[conv]
        assert (r.cost, r.audit, r.repaired_sha256) == cheapest(turns), conv
        assert r.illegal == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        numbers = {t[0] for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_faults_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hi."), (1, 2, "assistant", "well"), (1, 7, "assistant", "")]
    (r,) = turn_repair.repair_reports(spark.createDataFrame(rows, schema)).collect()
    assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (4, 1, 1, 1, 2, 8, "DDDD")
    assert turn_repair.repair_reports(spark.createDataFrame([], schema)).isEmpty()
