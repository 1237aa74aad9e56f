import os
import random
from collections import defaultdict

import numpy as np
import tiktoken

from clickprep.llm.alignment import SPLIT_PATTERN
from clickprep.llm.bpe import read_ranks
from clickprep.llm.packing import attention_cost, best_fit, pack_documents

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_every_token_is_placed_once(spark):
    rng = random.Random(2)
    texts = {i: rng.choice([" word", "漢字", "é!"]) * rng.choice([0, 1, 5, 30, 63, 64, 65, 200]) for i in range(300)} | {300: None, 301: "漢" * 4000}
    rows = [(i, text, "x") for i, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id int, text string, position string")
    tokens = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANK_FILE), special_tokens={})
    for lot in (500, 1 << 23):
        pieces, sequences = defaultdict(list), defaultdict(list)
        for r in pack_documents(docs, RANK_FILE, lengths=(16, 32, 64), lot_tokens=lot).collect():
            assert len(r.tokens) == r.n_tokens
            pieces[r.doc_id].append((r.first_token, r.tokens))
            sequences[r.sequence_id, r.sequence_length].append((r.position, r.n_tokens))
        assert len({number for number, _ in sequences}) == len(sequences)
        for doc, text in texts.items():
            assert [t for _, piece in sorted(pieces[doc]) for t in piece] == tokens.encode_ordinary(text or "")
        for (_, length), found in sequences.items():
            at = 0
            for position, n in sorted(found):
                assert position == at
                at += n + 1
            assert at <= length and (length == 16 or at > length // 2)


def test_wastes_little_and_costs_less_than_one_length():
    sizes = np.random.default_rng(1).integers(1, 4000, 5000)
    bins, _, lengths = best_fit(sizes, (512, 1024, 2048, 4096), attention_cost)
    assert sizes.sum() > 0.97 * lengths.sum()
    _, _, longest_only = best_fit(sizes, (4096,), attention_cost)
    assert len(set(lengths)) > 1
    assert sum(map(attention_cost, lengths)) < sum(map(attention_cost, longest_only))


def test_empty(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANK_FILE).count() == 0
