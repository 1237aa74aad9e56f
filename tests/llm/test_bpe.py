import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickprep.llm.bpe import Encoder, PerfectHash, decode_ids, encode_texts, read_ranks

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def encoders():
    ranks = read_ranks(RANK_FILE)
    return Encoder(ranks), tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


PIECES = ["'s", "'", "'t", "'re", "'ll", "'l", "'v", "ve", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "don", "Ünder", "é", "é", "漢字", "🎉",
          "12", "½", "٣", "...", "<|endoftext|>", "thhewhst", "_", "a" * 40, "s", "re"]


def test_equals_the_reference_encoding(encoders):
    own, reference = encoders

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=12).map("".join), st.text(max_size=12)), min_size=1, max_size=4))
    def check(texts):
        raw = [t.encode("utf-8", "ignore") for t in texts]
        offsets = np.r_[0, np.cumsum([len(r) for r in raw])]
        ids, bounds = own.encode(np.frombuffer(b"".join(raw), dtype=np.uint8), offsets)
        for i, r in enumerate(raw):
            part = ids[bounds[i]:bounds[i + 1]]
            assert part.tolist() == reference.encode_ordinary(r.decode()), texts
            assert own.decode(part) == r

    check()


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(3).integers(0, 2**63, 20_000).astype(np.uint64))
    table = PerfectHash(keys)
    assert (table.find(keys) == np.arange(len(keys))).all() and sorted(table.order) == list(range(len(keys)))
    assert (table.find(keys + np.uint64(1)) == -1).all()


def test_round_trip(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Hello  world's end\n", "x"), (3, "ab" * 30_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string")
    got = decode_ids(encode_texts(docs, RANK_FILE), RANK_FILE).collect()
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in got) == sorted((i, t or "") for i, t, _ in rows)
    assert decode_ids(encode_texts(docs.limit(0), RANK_FILE), RANK_FILE).count() == 0
