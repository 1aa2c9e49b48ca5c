"""Conversation repair against a plain search over all edits.  All messages are made up for the tests."""

import hashlib
import random
from functools import lru_cache

import pytest

from meridian.llm.conversations import conversation_audits, repair_conversations, repaired_messages

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id long, turn long, role string, text string, c1 string, seen int"


def cheapest(messages):
    """What ``conversation_audits`` should say of (turn, role, text) messages in order, by trying every edit."""
    seen, marks = set(), []
    for _, role, text in messages:
        said = (text or "").strip(" \t\n\x0b\f\r")
        marks.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [(role or " ")[:1] for _, role, _ in messages]

    @lru_cache(None)
    def best(at, state, inserted=0):
        ways = [(0, "", ())] if at == len(messages) and state in ("", "a") else []
        for role in "ua" if inserted < 3 else "":
            if role in NEXT[state]:
                cost, edits, out = best(at, role, inserted + 1)
                ways.append((cost + 2, "I" + edits, ((ROLES[role], ""), *out)))
        if at < len(messages):
            cost, edits, out = best(at + 1, state)
            ways.append((cost + 3, "D" + edits, out))
            if marks[at] not in ("blank", "duplicate"):
                broken, text = marks[at] == "truncated", messages[at][2]
                for role in "sua":
                    kept = role == initials[at]
                    if role in NEXT[state] and (kept or role != "s"):
                        cost, edits, out = best(at + 1, role)
                        ways.append((cost + broken + (0 if kept else 2), ("K" if kept else "R") + edits, ((messages[at][1] if kept else ROLES[role], text), *out)))
        return min(ways, key=lambda way: way[:2]) if ways else (10**9, "", ())

    cost, edits, out = best(0, "")
    turns = {turn for turn, _, _ in messages if turn is not None}
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0, **{k: marks.count(k) for k in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), "cost": cost, "audit": edits,
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest(),
    }, list(out)


@pytest.fixture(scope="module")
def chats(spark):
    r = random.Random(3)
    texts = ["Yes.", "No!", "And then", "", " \n", "Why?\t", None, "é.", "long " * 30000 + "."]
    rows = [
        (c if c else None, r.choice([None, *range(9)]), r.choice(["user", "user", "assistant", "assistant", "system", "tool", None]),
         r.choice(texts) if r.random() < 0.4 else f"Message {r.random()}.", "extra", k)
        for c in range(150) for k in range(r.randint(1, 9))
    ]
    rows += [(1000, k, "user" if k % 3 else "assistant", f"One of many {k % 1500}" + "." * (k % 5 > 0), None, k) for k in range(4000)]
    rows += rows[:20]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def by_conversation(rows):
    found = {}
    for row in rows:
        found.setdefault(row.conv_id, []).append((row.turn, row.role, row.text))
    order = lambda m: tuple((x is not None, x.encode() if isinstance(x, str) else x or 0) for x in m)
    return {k: sorted(v, key=order) for k, v in found.items()}


@pytest.mark.parametrize("batch", [7, 10_000])
def test_repairs_are_the_cheapest_whatever_the_batches(spark, chats, batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {row.conv_id: row.asDict() for row in conversation_audits(chats, memory=20_000).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = by_conversation(chats.collect())
    assert got.keys() == wanted.keys()
    for name, messages in wanted.items():
        if name != 1000:  # too deep for the plain search; checked below
            assert got[name] == {"conv_id": name, **cheapest(messages)[0]}
    big = got[1000]["audit"]
    assert len(big.replace("I", "")) == 4000 and got[1000]["duplicate"] == 2500 and big.count("D") >= 2500


def test_repaired_messages_form_turns(chats):
    repaired = repair_conversations(chats, output="seen")
    assert repaired.columns == chats.columns and repaired.count() == chats.count()
    out = {}
    for row in repaired_messages(repaired.where("conv_id < 1000"), output="seen").collect():
        out.setdefault(row.conv_id, []).append((row.role, row.text))
    for name, messages in by_conversation(chats.where("conv_id < 1000").collect()).items():
        assert sorted(out.get(name, [])) == sorted(cheapest(messages)[1])


def test_no_messages(chats):
    assert conversation_audits(chats.where("false")).count() == 0
    assert repair_conversations(chats.where("false")).columns == [*chats.columns, "repair"]


def test_short_examples(spark):
    rows = [(1, 0, "assistant", "Hello."), (1, 1, "assistant", "How are you?"), (2, 0, "system", "Be kind."), (3, 0, "user", "Hi."), (3, 2, "user", "Hi.")]
    got = {r.conv_id: (r.audit, r.cost, r.gaps) for r in conversation_audits(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: ("RK", 2, 0), 2: ("D", 3, 0), 3: ("KDI", 5, 1)}
