import re

from clickprep.llm.rules import RULES, judge_quality
from tests.llm.test_repeats import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), failed


# Made-up clean, shouting, listing and symbol-ridden texts.
CLEAN = "The river rose over night and the bridge was closed.\nNobody crossed until the water had gone down again."
JUNK = ["BUY!! NOW!! " + " ".join(f"WORD{i}X!!" for i in range(30)), " | ".join(f"item{i}" for i in range(30)),
        " ".join(f"ab{i}###" for i in range(30))]


def test_counts_equal_brute_force(spark):
    rows = corpus() + [(200, "same line\n\nsame line\n same line\nsame line"), (201, "a\nb\na"), (202, "\n"), (203, "x" * 50000), (204, "é# é\n" * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = judge_quality(docs).collect()
    assert len(got) == len(rows)
    by_id = dict(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected(by_id[r.doc_id]), r.doc_id
        assert not (r.base_failed and r.kept)


def test_verdict_does_not_depend_on_the_order(spark):
    docs = spark.createDataFrame([(0, CLEAN, 1), *[(i + 1, t, 1) for i, t in enumerate(JUNK)]], "doc_id long, text string, kept int")
    for rules in (RULES, RULES[::-1]):
        assert {r.doc_id: r.kept for r in judge_quality(docs, rules=rules).collect()} == {0: True, 1: False, 2: False, 3: False}
    assert judge_quality(docs.limit(0)).count() == 0
