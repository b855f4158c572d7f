"""Cheapest repairs of conversations, against a search over all edits."""

import heapq
import random
import re

from venuescope.llm import turn_repair as tr

TURNS = "conv_id long, turn long, role string, text string, edit string"
SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Tries edits in order of (cost, letters) until the roles are sound."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip()[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, k, roles, kept = heapq.heappop(heap)
        if k == len(rows) and SOUND.fullmatch(roles):
            return cost, letters, list(kept), faults
        state = k, roles[-1:], len(roles) > 1
        if state in done:
            continue
        done.add(state)
        steps = [(2, "I", 0, role, "") for role in ("user", "assistant")]
        if k < len(rows):
            role, text = rows[k]
            more = faults[k] == "truncated"
            steps.append((3, "D", 1, None, None))
            if faults[k] not in ("blank", "duplicate"):
                steps += [(more, "K", 1, role, text), *((2 + more, "R", 1, other, text) for other in ("user", "assistant"))]
        for price, letter, read, role, text in steps:
            grown = roles if role is None else roles + (role[:1] or "-")
            if SOUND.fullmatch(grown) or SOUND.fullmatch(grown + "a") or SOUND.fullmatch(grown + "ua"):
                heapq.heappush(heap, (cost + price, letters + letter, k + read, grown, kept if role is None else (*kept, (role, text))))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    monkeypatch.setattr(tr, "PENDING", 3)
    noise = random.Random(4)
    roles, texts = ["user", "assistant", "system", "tool", "", "user", "assistant"], ["Hi.", "Yes", " ", "", "No!", "Why?\n", "é", "Ok."]
    # made-up turns in a random, mostly broken order; the last conversation is long
    convs = {c: [(noise.choice(roles), noise.choice(texts)) for _ in range(noise.randint(1, 9))] for c in range(150)}
    convs[150] = [(noise.choice(roles), f"{k}.") for k in range(300)]
    convs[151] = [("user", "a b" * 100_000), ("assistant", ".")]
    rows = [(c, 2 * t, role, text, "clash") for c, conv in convs.items() for t, (role, text) in enumerate(conv)]
    noise.shuffle(rows)
    repaired = tr.repair_conversations(spark.createDataFrame(rows, TURNS)).cache()
    found: dict[int, list] = {}
    for r in repaired.orderBy("conv_id", "position").collect():
        found.setdefault(r.conv_id, []).append(r)
    for c, conv in convs.items():
        cost, letters, kept, faults = cheapest(conv)
        assert (sum(r.cost for r in found[c]), "".join(r.edit for r in found[c])) == (cost, letters)
        assert [(r.role, r.text) for r in found[c] if r.edit != "D"] == kept
        assert [r.fault for r in found[c] if r.edit != "I"] == faults
    report = {r.conv_id: r for r in tr.repair_report(repaired).collect()}
    for c, conv in convs.items():
        pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(conv, conv[1:])]
        assert report[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs) and report[c].gaps == len(conv) - 1
        assert report[c].audit == "".join(r.edit for r in found[c])


def test_odd_turns(spark):
    # made-up turns: missing numbers, roles, texts and conversation, and repeated rows
    rows = [(1, None, None, "Hm.", ""), (1, 4, "user", None, ""), (1, 4, "user", None, ""), (None, 1, "user", "Hi.", ""), (2, 1, "user", "Hi.", ""), (2, 1, "user", "Hi.", "")]
    report = {r.conv_id: r for r in tr.repair_report(tr.repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    assert (report[1].audit, report[1].blank, report[1].gaps) == ("DDD", 2, 0)
    assert report[None].audit == "KI" and (report[2].audit, report[2].duplicate) == ("KDI", 1)
    assert tr.repair_report(tr.repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
