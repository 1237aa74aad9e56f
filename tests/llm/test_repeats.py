import random
import re

from clickprep.llm.repeats import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, length):
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - length + 1):
            key = tuple(words[i:i + length])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out)


def corpus():
    # Made-up texts: shared passages, copies, short and empty texts, odd white space.
    rng = random.Random(4)
    vocabulary = [f"wört{i}" for i in range(60)]
    passage = [" ".join(rng.choices(vocabulary, k=20)) for _ in range(4)]
    rows = [(1, None), (2, ""), (3, " \t\n "), (4, "one two three"), (5, "a " * 40), (6, "a " * 30)]
    for i in range(7, 80):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(0, 40))) for _ in range(3)]
        parts.insert(rng.randrange(4), rng.choice(passage))
        rows.append((i, rng.choice([" ", "\n", " \x0b "]).join(parts)))
    return rows + [(90, rows[20][1]), (91, rows[20][1]), (92, " " + rows[30][1])]


def test_equals_brute_force(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length, block in ((13, 500), (4, 8 << 20), (1, 2000)):
        got = remove_repeated_passages(docs, window_words=length, block_bytes=block).collect()
        assert sorted((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text))) for r in got) == brute_force(rows, length)


def test_other_columns_stay_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(1, "x " * 20, "a", 5), (None, "x " * 20, None, None), (1, "x " * 20, "a", 5)],
                                 "doc_id long, text string, block string, n_words int")
    got = remove_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "block", "n_words", "n_removed"]
    assert sorted((r.doc_id or 0, r.block or "", r.n_removed) for r in got.collect()) == [(0, "", 20), (1, "a", 0), (1, "a", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
