import math
import random
from collections import Counter, defaultdict

import pytest

from clickprep.llm.perplexity import judge_by_perplexity, kneser_ney


def brute_force(counts, order, bits=16):
    """Interpolated modified Kneser-Ney from its textbook definition, for tuples of symbols."""
    if order == 0:
        return lambda gram: 1 / 65536
    kinds = Counter(c for c in counts.values() if c)
    n1, n2, n3, n4 = (kinds[k] for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    sizes = {k: min(max(k - (k + 1) * y * more / n if n else k * 0.5, 0.1), k) for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))}
    total, freed, shorter = Counter(), defaultdict(float), Counter()
    for gram, count in counts.items():
        if count:
            total[gram[:-1]] += count
            freed[gram[:-1]] += sizes[min(count, 3)]
            shorter[gram[1:]] += 1
    lower = brute_force(shorter, order - 1)

    def chance(gram):
        if not total[gram[:-1]]:
            return lower(gram[1:])
        count = counts.get(gram, 0)
        return (count - (sizes[min(count, 3)] if count else 0) + freed[gram[:-1]] * lower(gram[1:])) / total[gram[:-1]]

    return chance


def test_probabilities_equal_the_definition(spark):
    rng = random.Random(3)
    text = [int(rng.paretovariate(0.8)) % 12 + 1 for _ in range(3000)]
    counts = Counter(tuple(text[i:i + 4]) for i in range(2500))
    counts.update({tuple(rng.choices(range(1, 14), k=4)): 0 for _ in range(200)})
    number = lambda gram: sum(x << (16 * (3 - k)) for k, x in enumerate(gram))
    got = {r.gram: r.p for r in kneser_ney(spark.createDataFrame([(number(g), c) for g, c in counts.items()], "gram long, count long")).collect()}
    chance = brute_force(counts, 4)
    assert len(got) == len(counts)
    for gram in counts:
        assert got[number(gram)] == pytest.approx(chance(gram), rel=1e-9)


def test_held_out_documents(spark):
    rng = random.Random(9)
    # Invented prose, and invented junk made of the same letters.
    words = ["".join(rng.choices(["ba", "ter", "no", "li", "sum", "er"], k=rng.randint(1, 3))) for _ in range(80)]
    prose = lambda: " ".join(rng.choices(words, k=rng.randint(1, 150)))
    junk = lambda: "".join(rng.choices("BATERNOLISUM#*$ ", k=400))
    rows = [(i, prose(), "en") for i in range(200)] + [(200 + i, junk(), "en") for i in range(20)] + [(300, None, "en"), (301, "", None), (None, prose(), "en"), (302, junk(), "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = judge_by_perplexity(docs, spark.createDataFrame([(i,) for i in range(100)], "doc_id long")).collect()
    kept = {r.doc_id: r.kept for r in got}
    assert len(got) == len(rows)
    assert not any(kept[200 + i] for i in range(20))
    assert sum(kept[i] for i in range(100, 200)) >= 98
    assert kept[300] and kept[301] and kept[None] and kept[302]
    assert all(math.isfinite(r.perplexity) for r in got)
    assert judge_by_perplexity(docs.limit(0), docs.limit(0)).count() == 0


def test_fluent_texts_with_words_never_used_are_dropped(spark):
    rng = random.Random(4)
    # Invented prose; the words "quux" and "zyzzyx" stand for words that no trusted text has.
    words = ["".join(rng.choices(["ba", "ter", "no", "li", "sum", "er"], k=rng.randint(1, 3))) for _ in range(80)]
    prose = lambda n: rng.choices(words, k=n)
    spoilt = [" ".join(rng.sample(text, len(text))) for text in (prose(300) + ["quux", "zyzzyx"] * 3 for _ in range(20))]
    clean = [" ".join(prose(rng.choice([3, 100, 300, 5000]))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(clean + spoilt)], "doc_id long, text string, lang string")
    got = judge_by_perplexity(docs, docs.where("doc_id < 200").select("doc_id")).collect()
    assert not any(r.kept for r in got if r.doc_id >= 300)
    assert sum(r.kept for r in got if 200 <= r.doc_id < 300) >= 98
    assert all(r.kept == (r.perplexity <= r.threshold * (1 + 1e-9) and r.rarest <= r.rarest_threshold) for r in got)
