import base64
import hashlib
import random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from crewledger.llm import bpe

# Synthetic Unicode, whitespace and repetition cases that stress the split pattern and merge order.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "It's 12,345.6 o'clock;  we'LL see\r\n\r\n\tthen   ",
    "Привет, 世界! 👩‍👩‍👧 e\u0301 \x00\x1c\x85\xa0\u2028 ١٢٣ Ⅷ",
    "<|endoftext|>",
    *("a" * length for length in (2, 3, 5, 7, 255, 256, 257, 200_000)),
    " " * 999 + "x",
    "the quick brown fox " * 30_000,
]


@pytest.fixture(scope="module")
def library():
    ranks = bpe.read_ranks(None)
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, library):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aeinst éж世.-1 \n", k=rng.randint(1, 400)))
        for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, *random_texts[:3]]
    docs = spark.createDataFrame(
        [(None, text, text, "stale", "stale") for text in texts],
        "doc_id long, text string, word string, token_ids string, decoded string",
    ).coalesce(2)

    result = bpe.decode_tokens(bpe.encode_texts(docs))

    assert result.columns == ["doc_id", "word", "token_ids", "decoded"]
    rows = result.collect()
    assert [row.word for row in rows] == texts
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.word or "")
        assert row.decoded == (row.word or "").encode()


def test_merge_can_create_lower_rank_pair(spark, tmp_path):
    # "xyz" is unreachable through merges, and "aba" has a lower rank than its prefix "ab".
    tokens = [bytes([byte]) for byte in range(256)] + [b"aba", b"ab", b"xyz", b"bb"]
    path = tmp_path / "small.tiktoken"
    path.write_text(
        "".join(f"{base64.b64encode(t).decode()} {n}\n" for n, t in enumerate(tokens))
    )
    docs = spark.createDataFrame(
        [("abab",), ("xyz",), ("bbb",)], "text string"
    ).coalesce(1)

    token_ids = [row.token_ids for row in bpe.encode_texts(docs, str(path)).collect()]

    assert token_ids == [[256, ord("b")], [258], [259, ord("b")]]


@given(st.text("abeinrstуж", min_size=40, max_size=300))
def test_merge_long_word_matches_tiktoken(library, word):
    ranks = library._mergeable_ranks
    assert bpe.merge_long_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_unknown_ids_decode_to_null(spark, library):
    rows = [([64, 65],), (None,), ([],), ([64, 10**6],), ([None],)]
    encoded = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)

    decoded = [row.decoded for row in bpe.decode_tokens(encoded).collect()]

    assert decoded == [library.decode_bytes([64, 65]), b"", b"", None, None]


def test_empty_table(spark):
    assert bpe.decode_tokens(
        bpe.encode_texts(spark.createDataFrame([], "text string"))
    ).isEmpty()


def test_sample_corpus_digests_match_reference(spark, data_dir, library):
    input_dir = str(data_dir / "sf0.001")
    expected = []
    for doc in spark.read.parquet(f"{input_dir}/documents.parquet").collect():
        token_ids = library.encode_ordinary(doc.text)
        hash_inputs = (",".join(map(str, token_ids)), doc.text)
        digests = [hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs]
        expected.append((doc.doc_id, len(token_ids), *digests))

    assert sorted(bpe.bpe_round_trip(spark, input_dir).collect()) == sorted(expected)
