import random
import zlib
from functools import cache
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    rows_of,
    read_sample_rows,
    tokenizer_path,
    drop_null_ids,
    with_edge_case_rows,
)
from tickertone.llm.pretokens import LookupEncoder, build_pretoken_table
from tickertone.llm.queries import token_counts, token_file_digests
from tickertone.llm.range_coder import MAX_VOCABULARY, decode_ids, encode_ids
from tickertone.llm.token_files import (
    TokenBlock,
    pack_block,
    read_token_files,
    unpack_blocks,
    write_token_files,
)
from tickertone.llm.tokenizing import count_tokens, broadcast_tokenizer

FRAGMENTS = st.sampled_from([*" \n.,'!JHIsSt1é̱̌̇ ", "'re", "The", "<|endoftext|>"])
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.characters(codec="utf-8"), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


@cache
def library(name="word_bpe_49k.json"):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder_with_tiny_tables():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return LookupEncoder(
        tokenizer,
        build_pretoken_table(tokenizer, pa.array(["the the . . s s t"]), 2),
        8,
    )


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(TEXTS)
def test_lookup_encoder_matches_reference_tokenizer(texts):
    ids, lengths = encoder_with_tiny_tables().encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(library(), texts)
    )


def test_token_queries_match_reference_tokenizer(spark, data_dir):
    texts = dict(sorted(read_sample_rows(data_dir, "documents", "doc_id", "text")))
    ids = {doc_id: library()(text) for doc_id, text in texts.items()}
    counts = [
        (doc_id, len(text.encode()), len(ids[doc_id]), len(ids[doc_id]) > 2048)
        for doc_id, text in texts.items()
    ]
    assert rows_of(token_counts(spark, data_dir)) == sort_rows(counts)
    ids_with_eos = [np.array([*token_ids, 2], "<u4") for token_ids in ids.values()]
    digests = zip(
        texts,
        accumulate(map(len, ids_with_eos), initial=0),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert rows_of(token_file_digests(spark, data_dir)) == sort_rows(digests)


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_count_tokens_handles_edge_cases_for_each_tokenizer(spark, name):
    rows = with_edge_case_rows([generate_text(random.Random(15), 300)])
    docs_df = documents(spark, rows)
    tokenizer = broadcast_tokenizer(docs_df, tokenizer_path(name), cache_entries=100)
    assert isinstance(tokenizer.encoder(), LookupEncoder) == name.startswith("word")
    expected = [
        (doc_id, len((text or "").encode()), len(library(name)(text or "")))
        for doc_id, text in rows
    ]
    assert rows_of(count_tokens(docs_df, tokenizer)) == sort_rows(expected)


def test_token_files_store_all_ids_in_document_order(spark, tmp_path):
    rng = random.Random(16)
    rows = with_edge_case_rows([generate_text(rng, 100) for _ in range(40)])
    docs_df = documents(spark, rows)
    output_dir = tmp_path / "tokens"
    tokenizer = broadcast_tokenizer(docs_df, tokenizer_path())
    write_token_files(
        docs_df, str(output_dir), tokenizer, end_id=2, block_ids=500, blocks_per_file=2
    )
    expected = sorted(
        (doc_id, [*library()(text or ""), 2]) for doc_id, text in drop_null_ids(rows)
    )
    files = sorted(output_dir.glob("tokens-*.bin"))
    written_ids = np.concatenate(
        [block.ids for file in files for block in unpack_blocks(file.read_bytes())]
    )
    assert len(files) > 5 and written_ids.tolist() == [
        token for _, ids in expected for token in ids
    ]
    stored_rows = sorted(read_token_files(spark, str(output_dir)).collect())
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == expected
    assert [row.start for row in stored_rows] == list(
        accumulate((len(ids) for _, ids in expected[:-1]), initial=0)
    )


def test_empty_input_produces_no_tokens(spark, tmp_path):
    empty_df = documents(spark, [])
    tokenizer = broadcast_tokenizer(empty_df, tokenizer_path())
    write_token_files(empty_df, str(tmp_path / "tokens"), tokenizer, end_id=2)
    assert (
        count_tokens(empty_df, tokenizer).count()
        == read_token_files(spark, str(tmp_path / "tokens")).count()
        == 0
    )


@pytest.mark.parametrize("vocabulary", [1, 2, 49_408, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [1, 2, 5, 60_001])
def test_range_coder_round_trip(vocabulary, count):
    rng = np.random.default_rng(17)
    near_constant_ids = np.where(rng.random(count) < 0.001, 0, vocabulary - 1)
    for ids in (
        rng.integers(0, vocabulary, count),
        rng.zipf(1.3, count) % vocabulary,
        near_constant_ids,
    ):
        np.testing.assert_array_equal(
            decode_ids(*encode_ids(ids, vocabulary), count, vocabulary), ids
        )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(18)
    first, second = rng.integers(0, 64, (2, 200_000))

    def bits_per_group(*columns):
        return (
            32
            * len(encode_ids(np.column_stack(columns).ravel(), 50_000)[0])
            / len(first)
        )

    assert bits_per_group(first) < 6.5
    assert bits_per_group(first, 64 + first) < bits_per_group(first, 64 + second) - 6
    third = 128 + (first + second) % 64
    assert (
        bits_per_group(first, 64 + second, third)
        < bits_per_group(first, 64 + second, rng.permutation(third)) - 6
    )


def test_blocks_decode_independently_and_detect_corruption():
    frames = [
        pack_block(
            TokenBlock(np.array([doc_id]), np.array([900]), np.arange(900) % doc_id),
            100,
        )
        for doc_id in (7, 50)
    ]
    assert [
        block.doc_ids.tolist() for block in unpack_blocks(frames[1] + frames[0])
    ] == [[50], [7]]
    # Deliberately corrupted copies of the first block.
    bit_flipped = [
        frames[0][:i] + bytes([frames[0][i] ^ 1]) + frames[0][i + 1 :]
        for i in range(len(frames[0]))
    ]
    for corrupted_frame in [*bit_flipped, frames[0][:10], frames[0][:-1]]:
        with pytest.raises(ValueError, match="damaged"):
            list(unpack_blocks(corrupted_frame))


def test_plain_words_skip_normalisation_unless_they_may_contain_added_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    text = "unheardof wordsmithery x2"

    def get_slow_path_pieces():
        tokenizer_spy = Mock(wraps=tokenizer)
        encoder = LookupEncoder(
            tokenizer_spy, build_pretoken_table(tokenizer, pa.array(["a a"]), 1), 8
        )
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
        return [
            piece
            for call in tokenizer_spy.encode.call_args_list
            for piece in call.args[0]
        ]

    assert get_slow_path_pieces() == ["x2"]
    tokenizer.add_tokens(["dsmi"])
    assert get_slow_path_pieces() == text.split()
