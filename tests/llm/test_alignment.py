import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from clickprep.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_FILE, PIECE_FILE = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def encoded(text, tokenizer, pieces, vocabulary):
    """Both sides' (id, first byte, end byte), straight from the tokenizer libraries."""
    a = [(i, vocabulary[i].as_py()) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([i - 3]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()) for i in pieces.encode(text)]
    sides = []
    for side in (a, b):
        if b"".join(data for _, data in side) != b" " + text.encode():
            return [], []
        at, placed = 0, []
        for i, data in side:
            placed.append((i, at, at + len(data)))
            at += len(data)
        sides.append(placed)
    return sides


def brute_force(texts):
    tokenizer = Tokenizer.from_file(BYTE_FILE)
    tokenizer.encode_special_tokens = True
    coders = tokenizer, sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE), alignment.byte_vocabulary(BYTE_FILE).tokens
    sides = [encoded(text, *coders) if text else ([], []) for text in texts]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in sides]
    counts = Counter(pair for found in links for pair in found)
    highest = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    out = []
    for (a, b), found in zip(sides, links):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in a if low <= s < cut) + "|" + ",".join(str(i) for i, s, e in b if low <= s < cut)
                  for low, cut in zip([0, *cuts], cuts)]
        out.append((len(a), len(b), len(groups), len(found), ";".join(groups), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found)))
    return out


# Made-up texts: odd white space, signs of the piece vocabulary, special tokens as text, many scripts.
TEXTS = ["The cat sat on the mat.", None, "", " ", "  two  spaces\n\nand lines\t", "under▁score", "<|endoftext|> <s> <0x41>", "naïve Übergröße, señor!",
         "漢字かな交じり文", "🎉🎉 emoji 🧑‍🚀", "The cat sat on the mat.", "x = 12345.678; y != 0x1F", " nbsp em", "ﬁ ligature", "a" * 300,
         "The dog sat on the rug, the cat did not."]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, n_best int").repartition(3)
    linked = alignment.align_tokens(docs, BYTE_FILE, PIECE_FILE)
    got = alignment.count_links(linked, block_links=40).orderBy("doc_id").collect()
    expected = brute_force(TEXTS)
    assert [tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")) for r in got] == expected
    assert expected[5][0] == 0 and expected[0][0] > 0


def test_links_of_any_ids(spark):
    rows = [("x", [1, 2, 1], [9, 9, 9]), ("x", [1, 2, 1], [9, 9, 9]), ("y", None, None), ("y", [], []), (None, [2], [8])]
    links = spark.createDataFrame(rows, "name string, links_a array<int>, links_b array<int>")
    got = alignment.count_links(links).collect()
    assert sorted((r.name or "", r.n_best, r.count_sum) for r in got) == [("", 1, 1), ("x", 2, 10), ("x", 2, 10), ("y", 0, 0), ("y", 0, 0)]
    assert alignment.count_links(links.limit(0)).count() == 0
