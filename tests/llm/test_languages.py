import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickprep.llm import languages
from tests.conftest import data_dir


def test_labels_equal_all_paths():
    rng = np.random.default_rng(2)
    for _ in range(300):
        sizes = rng.integers(0, 6, 4)
        bounds = np.r_[0, np.cumsum(sizes)]
        scores = rng.normal(0, 3, (bounds[-1], 3)).astype(np.float32)
        labels = languages.label_words(scores, bounds, 2.0)
        for start, end in zip(bounds, bounds[1:]):
            def value(path):
                return sum(scores[start + i, x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
            best = max(map(value, itertools.product(range(3), repeat=end - start)))
            assert value(labels[start:end]) == pytest.approx(best, abs=1e-4)


# Made-up sentences in three languages and two scripts.
SENTENCES = {
    "en": "the house on the hill was sold with everything that they had in the garden while nobody would have thought this could happen",
    "de": "das haus auf dem hügel wurde verkauft und niemand hätte gedacht dass dieser garten nicht mehr zu ihnen gehören würde",
    "ru": "дом на холме был продан вместе со всем что было в саду и никто не думал что это может случиться",
}


def labelled(spark):
    rng = random.Random(3)
    rows = [(" ".join(rng.choices(words.split(), k=15)), lang) for lang, words in SENTENCES.items() for _ in range(60)]
    return spark.createDataFrame([*rows, (None, "en"), ("no language", None), ("", "en")], "text string, lang string")


def test_parts_of_a_mixed_text(spark):
    model = languages.train(labelled(spark))
    assert model.languages == ["de", "en", "ru"]
    english, german, russian = "They thought that nobody would have the house. ", "Niemand hätte gedacht, dass das Haus verkauft würde! ", "Никто не думал."
    rows = [(1, english + german + russian), (2, None), (3, ""), (4, "12 + 3 = 15 %"), (5, german * 3), (5, german * 3), (6, "漢字" * 40), (7, "The THE the")]
    docs = spark.createDataFrame([(*row, 0.5) for row in rows], "doc_id long, text string, score double")
    found = languages.identify_languages(docs, model)
    got = {r.doc_id: r for r in found.collect()}
    text = rows[0][1]
    assert [(s.lang, text[s.start:s.end]) for s in got[1].lang_spans] == [("en", english[:-2]), ("de", german[:-2]), ("ru", russian[:-1])]
    assert [(got[i].lang_pred, got[i].score, got[i].lang_spans) for i in (2, 3, 4)] == [("und", 0.0, [])] * 3
    assert (got[5].lang_pred, got[5].score, got[7].lang_pred) == ("de", 1.0, "en") and got[6].lang_pred in model.languages
    assert found.count() == 8 and found.columns == ["doc_id", "text", "lang_pred", "score", "lang_spans"]
    assert languages.identify_languages(docs.limit(0), model).count() == 0


def test_no_languages(spark):
    model = languages.train(labelled(spark).limit(0))
    assert languages.identify_languages(labelled(spark), model).where("lang_pred != 'und' or score != 0").isEmpty()


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("text is not null")
    train, held_out = [docs.where((F.crc32(F.col("doc_id").cast("string")) % 4 == 2) == held) for held in (False, True)]
    right = languages.identify_languages(held_out, languages.train(train)).agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97
