import hashlib
import heapq
import random
import re
from itertools import groupby

from clickprep.llm.turns import Repairer, _letter, digest_turns, plan_repairs, precedes, re_pair, repaired_turns


def cheapest(symbols):
    """Dijkstra over (turns done, pattern state), in the order of cost and then edits."""
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, state = heapq.heappop(heap)
        if at == len(symbols) and state in ("", "a"):
            return cost, edits
        if (at, state) in done:
            continue
        done.add((at, state))
        for role in "ua":
            if (state, role) in follows:
                heapq.heappush(heap, (cost + 2, edits + "I", at, role))
        if at < len(symbols):
            symbol = symbols[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state))
            if symbol != "-":
                cut_off = int(symbol.isupper())
                if (state, symbol.lower()) in follows:
                    heapq.heappush(heap, (cost + cut_off, edits + "K", at + 1, symbol.lower()))
                for role in "ua":
                    if (state, role) in follows:
                        heapq.heappush(heap, (cost + 2 + cut_off, edits + "R", at + 1, role))


def test_cheapest_edits():
    rng = random.Random(5)
    texts = ["", "s", "ua", "aaaaaaaa", "uuuuuuu", "-"] + ["".join(rng.choices("suaoSUAO-", [1, 8, 8, 1, 1, 2, 2, 1, 2], k=rng.randrange(1, 30))) for _ in range(1500)]
    repairer = Repairer()
    for part in (texts[:700], texts[700:]):
        found = repairer.repair(part)
        for text in part:
            assert found[text] == cheapest(text), text


def test_long_conversation():
    cost, edits = Repairer().repair(["ua" * 40_000 + "u"])["ua" * 40_000 + "u"]
    assert (cost, edits) == (2, "K" * 80_001 + "I")


def test_rules_stand_for_the_text():
    rng = random.Random(6)
    for _ in range(300):
        texts = [rng.choices(range(3), k=rng.randrange(0, 40)) for _ in range(4)]
        short, rules = re_pair(texts, 3)

        def spell(symbol):
            return [symbol] if symbol < 3 else [c for half in rules[symbol - 3] for c in spell(half)]

        assert [[c for symbol in text for c in spell(symbol)] for text in short] == texts
        pairs = [p for text in short for p in zip(text, text[1:]) if p[0] != p[1]]
        assert len(pairs) == len(set(pairs))


def test_ropes_sort_like_text():
    rng = random.Random(7)

    def rope(text):
        if len(text) < 2:
            return _letter(text)
        cut = rng.randrange(1, len(text))
        return rope(text[:cut]) + rope(text[cut:])

    for _ in range(3000):
        a, b = ["".join(rng.choices("DK", k=rng.randrange(0, 7))) for _ in range(2)]
        assert precedes(rope(a), rope(b)) == (a < b) and str(rope(a)) == a


# Made-up turns with the faults that the repair looks for.
ROWS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."), (1, 2, "assistant", "Hi."), (1, 5, "user", "no stop"),
    (2, None, "user", "First!"), (2, 3, "user", " \n"), (2, 7, "tool", "Result."),
    (3, 0, None, None), (4, 1, "assistant", "So."), (None, 1, "user", "Who?"), (None, 2, "assistant", "You. \t"),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*row, "x") for row in ROWS], "conv_id long, turn long, role string, text string, edit string").repartition(3)
    plans = plan_repairs(turns)
    told = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in plans.collect()}
    assert told == {1: (2, 0, 1, 1, 1, 6, "KKKDD"), 2: (3, 1, 0, 0, 2, 5, "KDR"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 2, "IK"),
                    None: (0, 0, 0, 0, 0, 0, "KK")}
    repaired = repaired_turns(turns, plans)
    rows = sorted(repaired.collect(), key=lambda r: (r.conv_id or 0, r.turn))
    lines = {k: [f"{r.role}:{r.text}" for r in g] for k, g in groupby(rows, key=lambda r: r.conv_id)}
    assert lines == {None: ["user:Who?", "assistant:You. \t"], 1: ["system:Be brief.", "user:Hello?", "assistant:Hi."],
                     2: ["user:First!", "assistant:Result."], 4: ["user:", "assistant:So."]}
    assert all(re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in found)) for found in lines.values())
    digests = {r.conv_id: r.repaired_sha256 for r in digest_turns(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(found).encode()).hexdigest() for k, found in lines.items()}
    assert plan_repairs(turns.limit(0)).count() == 0
