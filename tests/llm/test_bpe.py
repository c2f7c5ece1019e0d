import base64
import os
from array import array
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskweave.llm import bpe
from tests.llm.rows import ODD_TEXTS, documents

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR holds no rank file")


@pytest.fixture(scope="module")
def pair():
    own = bpe.Encoder(Path(RANKS).read_bytes(), bpe.SPLIT_PATTERN)
    return own, tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.sampled_from("ab the'sre12.,!é日\n\t   \x1c<|>"), max_size=60))
def test_ids_equal_those_of_a_known_encoder(pair, text):
    own, known = pair
    assert own.encode(text).tolist() == known.encode_ordinary(text)
    assert own.decode(own.encode(text).tolist()) == text.encode()


def test_long_pieces(pair):
    own, known = pair
    for text in ("a" * 20_000, "abcab" * 5_000, "日本語" * 3_000):
        assert own.encode(text).tolist() == known.encode_ordinary(text)


def test_tables_round_trip(spark, pair):
    rows = bpe.decode(bpe.encode(documents(spark, ODD_TEXTS), RANKS), RANKS).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in rows) == sorted((i or 0, (t or "").encode()) for i, t in ODD_TEXTS)
    assert all(r.ids == pair[1].encode_ordinary(bytes(r.decoded).decode()) for r in rows)
    assert bpe.token_digests(documents(spark, []), RANKS).count() == 0


def test_merging_leaves_nothing_waiting_for_the_next_piece():
    # Made-up ranks: all bytes, then pairs that compete for their neighbours.
    pairs = [b"ab", b"bc", b"ca", b"abc", b"aa", b"caa", b"abab"]
    tokens = [bytes([i]) for i in range(256)] + pairs
    encoder = bpe.Encoder(b"\n".join(base64.b64encode(token) + b" %d" % i for i, token in enumerate(tokens)), bpe.SPLIT_PATTERN)
    for piece in (b"abcabca", b"aaaaa", b"cabababc", b"xyz", b"bcaab" * 30):
        symbols = [piece[i : i + 1] for i in range(len(piece))]
        while (at := min(((tokens.index(a + b), i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in tokens), default=None)):
            symbols[at[1] : at[1] + 2] = [tokens[at[0]]]
        assert encoder.merge(piece) == array("i", map(tokens.index, symbols)).tobytes()
        assert not any(encoder.queue.lower)
