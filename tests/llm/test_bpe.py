import base64
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartera.llm import queries
from cartera.llm.bpe import SPLIT_PATTERN, Codec, Vocabulary, decode_ids, encode_texts
from tests.llm.corpus import create_corpus_df, edge_case_corpus
from tests.support import collect_rows

RANK_FILES = [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\r",
    "'s",
    "'LL",
    "<unk>",
    "<|endoftext|>",
    "▁",
    "\x00",
    "\x1c",
    "\x85",
]


def rank_file(name=queries.RANK_FILE):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_encoder(path):
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=RANK_FILES)
def codecs(request):
    path = rank_file(request.param)
    return Codec(Vocabulary.from_rank_file(path)), reference_encoder(path)


def assert_same_ids_and_round_trip(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_STRINGS)
        | st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codecs, parts):
    assert_same_ids_and_round_trip(codecs, ["".join(parts), *parts])


def test_encoding_matches_tiktoken_for_all_tokens_and_long_runs(codecs):
    tokens = [token.decode(errors="ignore") for token in codecs[1].token_byte_values()]
    runs = [unit * 5_001 for unit in ("a", " ", "!", "ab", "0", "\n", "é")]
    assert_same_ids_and_round_trip(codecs, tokens + runs)


def test_merges_lowest_rank_first_and_allows_rank_gaps():
    codec = Codec(Vocabulary.from_ranks(SINGLE_BYTES | {b"ab": 900, b"bc": 300}))
    assert codec.encode(pa.array(["abc", "ab", None])).to_pylist() == [
        [97, 300],
        [900],
        [],
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[500]]))
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})


@pytest.mark.parametrize("docs", [[], [*edge_case_corpus(), (None, "a"), (None, "a")]])
def test_edge_case_rows_round_trip(spark, docs):
    vocabulary = Vocabulary.from_ranks(SINGLE_BYTES | {b"ka": 256})
    encoded = encode_texts(create_corpus_df(spark, docs), vocabulary)
    actual = collect_rows(decode_ids(encoded, vocabulary), "doc_id", "decoded", "row")
    assert "text" not in encoded.columns
    assert actual == [
        (doc_id, (text or "").encode(), "own row") for doc_id, text in docs
    ]


def test_sample_document_digests_match_tiktoken(spark, sample_folder):
    def expected_digests(doc_id, text):
        ids = reference.encode_ordinary(text)
        hashes = (
            sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )
        return doc_id, len(ids), *hashes

    reference = reference_encoder(rank_file())
    docs = collect_rows(
        queries.read_corpus_table(spark, sample_folder), "doc_id", "text"
    )
    actual = collect_rows(queries.token_digests(spark, sample_folder))
    assert sorted(actual) == sorted(expected_digests(*doc) for doc in docs)
