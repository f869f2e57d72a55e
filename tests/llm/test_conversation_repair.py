"""Conversation repair against a plain search of all edits.  All turns are made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from supplyscope.llm import conversation_repair

WHITE = " \t\n\x0b\x0c\r"


def plain_faults(rows):
    seen, out = set(), []
    for role, text in rows:
        stripped = text.strip(WHITE)
        out.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows, faults):
    """The least (cost, letters, repaired turns) over every sequence of edits."""
    whole = re.compile(r"s?(ua)*u?")

    @lru_cache(maxsize=None)
    def best(at, roles):
        done = roles[-1:] if roles.endswith("a") else roles  # what came before whole pairs does not matter
        options = []
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", "ua" if done == "a" else done):
            options.append((0, "", ()))
        legal = lambda new: whole.fullmatch(("ua" if done == "a" else done) + new)
        if len(roles) < 2 * len(rows) + 3:
            options += [(5 + c, "I" + s, (("user" if r == "u" else "assistant", ""), *t)) for r in "ua" if legal(r) for c, s, t in [best(at, roles + r)]]
        if at < len(rows):
            (role, text), fault = rows[at], faults[at]
            c, s, t = best(at + 1, roles)
            options.append((2 + c, "D" + s, t))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                for letter, cost, new in (("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")):
                    if new[:1] in ("s", "u", "a") and legal(new[0]):
                        c, s, t = best(at + 1, roles + new[0])
                        options.append((cost + cut + c, letter + s, ((new, text), *t)))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))

    return best(0, "")


def made_up_conversation(draw):
    roles = draw.choice([["user", "assistant"], ["system", "user", "assistant", "user", "assistant"], ["user", "user", "tool", "", "assistant", "system"]])
    texts = ["Hello there.", "Yes!", "cut off", "", " \n", "Why? \t", "so.\xa0"]
    return [(roles[i % len(roles)] if draw.random() < 0.8 else draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Turn {i}{draw.choice(['.', '?', ''])}") for i in range(draw.randint(1, 9))]


def test_reports_equal_a_plain_search(spark):
    draw = random.Random(4)
    talks = {i: made_up_conversation(draw) for i in range(150)}
    turns = {i: sorted(draw.sample(range(30), len(t))) for i, t in talks.items()}
    rows = [(i, n, role, text, "x", 1) for i, t in talks.items() for n, (role, text) in zip(turns[i], t)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string, place int")
    found = {r.conv_id: r for r in conversation_repair.conversation_report(table).collect()}
    assert set(found) == set(talks)
    ordered = conversation_repair.ordered_turns(table)
    repaired = {}
    for r in conversation_repair.repaired_turns(ordered, conversation_repair.audit_conversations(ordered)).collect():
        repaired.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    for i, talk in talks.items():
        faults, row = plain_faults(talk), found[i]
        cost, letters, result = plain_repair(talk, faults)
        assert (row.cost, row.audit) == (cost, letters), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in result).encode()).hexdigest()
        assert [(r, t) for _, r, t in sorted(repaired.get(i, []))] == list(result)
        assert (row.blank, row.duplicate, row.truncated) == tuple(faults.count(k) for k in ("blank", "duplicate", "truncated"))
        assert row.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(talk, talk[1:]))
        assert row.gaps == turns[i][-1] - turns[i][0] + 1 - len(turns[i])


def test_nulls_repeats_and_a_long_conversation(spark):
    long = [(7, n, "user" if n % 2 == 0 else "assistant", f"Turn {n}.") for n in range(20_001)]
    rows = long + [(1, None, None, None), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (None, 3, "user", "Alone."), (None, 9, "assistant", "Here.")]
    found = {r.conv_id: r for r in conversation_repair.conversation_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[7].cost, found[7].audit, found[7].illegal) == (2, "K" * 20_000 + "D", 0)
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit) == (0, 1, 1, "DDD")
    assert (found[None].gaps, found[None].cost, found[None].audit) == (5, 0, "KK")
    assert conversation_repair.conversation_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
