"""Conversation repair against a plain search over written-out audits.  All conversations are made up for the tests."""

import random

from reviewlens.llm.conversation_repair import FINE, GONE, SHORT, best_numbers, best_path, repair

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def plain_search(messages):
    """Cheapest (cost, audit), smallest audit first, over every way to edit the messages (initial, state)."""

    def insert(ways):
        for _ in range(2):
            for state, (cost, audit) in list(ways.items()):
                for role in "ua":
                    if (state, role) in NEXT:
                        way, after = (cost + 3, audit + "I"), NEXT[state, role]
                        ways[after] = min(ways.get(after, way), way)
        return ways

    # Backwards, so that the audits compared are whole: best[state] is the best end from here on.
    best = {state: min((c, a) for end, (c, a) in insert({state: (0, "")}).items() if end in ("", "a")) for state in ("", "s", "u", "a")}
    for initial, fault in reversed(messages):
        step = {}
        for state in ("", "s", "u", "a"):
            found = [(4, "D", state)]
            if fault != GONE:
                extra = 3 * (fault == SHORT)
                found += [(extra, "K", NEXT[state, initial])] if (state, initial) in NEXT else []
                found += [(3 + extra, "R", NEXT[state, r]) for r in "ua" if (state, r) in NEXT]
            step[state] = min((c + best[to][0], letter + best[to][1]) for c, letter, to in found)
        best = {}
        for state in ("", "s", "u", "a"):
            options, at, cost, letters = [step[state]], state, 0, ""
            for _ in range(2):
                at = next(NEXT[at, r] for r in "ua" if (at, r) in NEXT)
                cost, letters = cost + 3, letters + "I"
                options.append((cost + step[at][0], letters + step[at][1]))
            best[state] = min(options)
    return best[""]


def letters(digits):
    return digits.replace("0", "").translate(str.maketrans("1234", "DIKR"))


def test_pieces_give_the_best_whole():
    r = random.Random(5)
    for _ in range(2000):
        messages = [(r.choice("suuuaaax"), r.choice([FINE, FINE, FINE, SHORT, GONE])) for _ in range(r.randrange(1, 14))]
        cuts = sorted({0, len(messages), *(r.randrange(len(messages)) for _ in range(r.randrange(4)))})
        pieces = [messages[a:b] for a, b in zip(cuts, cuts[1:])]
        cost, digits = best_path([(len(p), [best_numbers(p, before) for before in range(4)]) for p in pieces])
        assert (cost, letters(digits)) == plain_search(messages)


def rows_of(conversation, roles, text="Made up, number {}."):
    return [(conversation, turn, role, text.format(turn), "x") for turn, role in enumerate(roles)]


def test_long_and_odd_conversations(spark):
    r = random.Random(6)
    schema = "conv_id long, turn long, role string, text string, key string"
    long = [r.choice(["user", "user", "assistant", "system"]) for _ in range(3000)]
    rows = rows_of(1, long) + rows_of(2, ["user", "assistant"]) + rows_of(2, ["user", "assistant"])
    rows += [(3, None, None, None, None), (4, 7, "assistant", "Hello?", None), (4, 9, "user", " \n", None), (5, 1, "user", "cut sh", None), (None, 0, "user", "Hi.", None), (None, 1, "assistant", "Oh!", None)]
    found = repair(spark.createDataFrame(rows, schema).repartition(5))
    summary = {row["conv_id"]: row for row in found.conversations.collect()}
    messages = {}
    for row in found.messages.orderBy("conv_id", "place").collect():
        assert row["place"] == len(messages.setdefault(row["conv_id"], []))
        messages[row["conv_id"]].append((row["role"], row["text"]))
    assert (summary[1]["cost"], summary[1]["audit"]) == plain_search([(role[0], FINE) for role in long])
    start = messages[1][0][0] == "system"
    assert [role for role, _ in messages[1][start:]] == ["user", "assistant"] * ((len(messages[1]) - start) // 2)
    assert summary[2]["audit"] == "KDKD" and summary[2]["duplicate"] == 2 and summary[2]["gaps"] == 0
    assert messages[2] == [("user", "Made up, number 0."), ("assistant", "Made up, number 1.")]
    assert summary[3]["audit"] == "D" and summary[3]["blank"] == 1 and 3 not in messages
    assert (summary[4]["cost"], summary[4]["audit"], summary[4]["gaps"], summary[4]["illegal"]) == (7, "IKD", 1, 0)
    assert messages[4] == [("user", ""), ("assistant", "Hello?")]
    assert (summary[5]["cost"], summary[5]["audit"], summary[5]["truncated"]) == (4, "D", 1)
    assert summary[None]["audit"] == "KK" and len(messages[None]) == 2


def test_empty_table(spark):
    found = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.messages.collect() == [] and found.conversations.collect() == []
