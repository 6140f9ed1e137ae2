"""Repair of damaged conversations and the trie of their openings, against brute-force versions.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from precis.llm import conversation_repair, prefix_trie
from precis.llm.conversation_repair import repair_report, repaired_turns
from precis.llm.prefix_trie import prefix_nodes

TURNS = "conv_id long, turn int, role string, text string, fault string, edit int"
SOUND = re.compile("(s?(ua)+)?")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS)


def cheapest(rows: list[tuple]) -> tuple:
    """Every edit of every turn, with up to two inserted turns before it."""
    seen, marks = set(), []
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        marks.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    ways = {("", ""): (0, "")}  # (audit, repaired roles) to cost and repaired lines
    for (_, role, text), mark in zip([*rows, (None, None, None)], [*marks, None]):
        new = {}
        for (audit, roles), (cost, lines) in ways.items():
            for inserted in range(3):
                for added in itertools.product("ua", repeat=inserted):
                    more = "".join(f"{'user' if a == 'u' else 'assistant'}:\n" for a in added)
                    options = [("", "", 0, "")] if role is None else [("D", "", 3, "")]
                    if role is not None and mark not in ("blank", "duplicate"):
                        late = mark == "truncated"
                        options += [("K", role[:1], late, f"{role}:{text}\n"), ("R", "u", 2 + late, f"user:{text}\n"),
                                    ("R", "a", 2 + late, f"assistant:{text}\n")]
                    for edit, initial, price, line in options:
                        all_roles = roles + "".join(added) + initial
                        if re.fullmatch("s?(ua)*u?", all_roles):
                            new[audit + "I" * inserted + edit, all_roles] = (cost + 2 * inserted + price, lines + more + line)
        least = min(cost for cost, _ in new.values())
        ways = {k: v for k, v in new.items() if v[0] <= least + 6}
    cost, audit, lines = min((c, a, lines) for (a, roles), (c, lines) in ways.items() if SOUND.fullmatch(roles))
    return cost, audit, sha(lines[:-1]), *(marks.count(m) for m in ("blank", "duplicate", "truncated"))


@pytest.mark.parametrize("held", [5_000, 2])
def test_repairs_match_brute_force(spark, monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_TURNS", held)
    draw, rows = random.Random(5), []
    for conv in range(120):
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, turn if draw.random() < .9 else None, draw.choice(["system", "user", "user", "assistant", "tool"]),
                         draw.choice(["Hi.", "Yes!", "no", " \n", "Well? ", "é."])))
    got = {r["conv_id"]: r for r in repair_report(table(spark, rows)).collect()}
    by_conv = defaultdict(list)
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, role, text))
    assert got.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        r, numbers = got[conv], {t for t, _, _ in turns if t is not None}
        assert (r["cost"], r["audit"], r["repaired_sha256"], r["blank"], r["duplicate"], r["truncated"]) == cheapest(turns), turns
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))


def test_repaired_turns_are_a_sound_conversation(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "user", "Hm."), (1, 2, None, None), (1, 2, "user", "Hm."), (None, 0, "user", "A.")]
    got = [tuple(r)[1:] for r in repaired_turns(table(spark, rows)).where("conv_id = 1").collect()]
    assert got == [(None, "Insert", None, None, "user", ""), (0, "Keep", None, "assistant", "assistant", "Hello."), (1, "Keep", None, "user", "user", "Hm."),
                   (2, "Delete", "blank", " ", None, None), (2, "Delete", "duplicate", "user", None, None),
                   (None, "Insert", None, None, "assistant", "")]


def test_conversations_without_turns(spark):
    none = table(spark, [])
    assert repair_report(none).count() == 0 and prefix_nodes(none).count() == 0
    row = repair_report(none, table(spark, [(7, 0, "user", "x")])).first()
    assert (row["conv_id"], row["cost"], row["audit"], row["repaired_sha256"]) == (7, 0, "", sha(""))
    assert [tuple(r) for r in prefix_nodes(none, table(spark, [(7, 0, "user", "x")])).collect()] == [(7, 0, None, 1, 0, 1, 0, sha("7"))]


def brute_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    out = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = [c for c in convs if len(conversations[c]) == len(path)]
        longer = {p[:-1] for p in members if p}
        out.append((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs),
                    sum(len(p) == len(path) + 1 for p in below), sum(p not in longer for p in below),
                    sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p), sha(",".join(map(str, ends)))))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("cells", [4_000_000, 40])
def test_trie_matches_brute_force(spark, monkeypatch, cells):
    monkeypatch.setattr(prefix_trie, "MATRIX_CELLS", cells)
    draw = random.Random(3)
    conversations = {conv: [(draw.choice(["user", ""]), draw.choice(["", "a", "é"])) for _ in range(draw.randint(0, 5))] for conv in range(90)}
    conversations |= {conv: [("user", "a"), ("assistant", "same")] for conv in range(100, 140)}  # copies that several ranges share
    rows = [(conv, turn or None, role or None, text) for conv, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    got = prefix_nodes(table(spark, rows), table(spark, [(conv, 0, "", "") for conv in conversations])).collect()
    assert sorted((tuple(r) for r in got), key=lambda r: r[:2]) == brute_nodes(conversations)
