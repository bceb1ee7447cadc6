"""Test pre-tokenization, token counts, the range coder and token files, using full-text tokenization as the reference."""

import tracemalloc
import zlib
from itertools import accumulate, product
from string import punctuation
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from opsloom.llm import queries, range_coder, token_files
from opsloom.llm.pretokens import Vocabulary, tokenizer_path
from opsloom.llm.token_counts import count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, fetch_sql_rows

TOKENIZERS = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
EDGE_CASE_FRAGMENTS = [
    *"aZé日🙂1.,!'s ▁\n\r\t\xa0\x85\x1f\N{EM SPACE}\N{COMBINING TILDE}",
    "  ",
    "<|endoftext|>",
    "the",
]


def load_reference_encoder(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pretoken_encoding_matches_full_text_encoding(name):
    encoder = Vocabulary.read(tokenizer_path(name)).load()
    reference_encode = load_reference_encoder(name)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
            | st.sampled_from(EDGE_CASE_TEXTS)
        )
    )
    def assert_matches_reference(texts):
        pretoken_lists = encoder.cut(
            pa.array(["not part of the slice", *texts], pa.string())[1:]
        )
        assert [
            encoder.encode(parts.values).flatten().to_pylist()
            for parts in pretoken_lists
        ] == list(map(reference_encode, texts))

    assert_matches_reference()


def test_words_are_batched_into_few_texts_and_preserve_token_ids():
    encoder = Vocabulary.read(tokenizer_path(TOKENIZERS[0])).load()
    reference_encode = load_reference_encoder(TOKENIZERS[0])
    words = list(map("".join, product(" \n", "ThéΣ日", *["aeqñß"] * 3, ["", "ing"])))
    words = [f"{word}x" for word in words]
    # The first entry splits into three words when lowercased; the others are not plain words.
    words[700:700] = [" İstanbul", " it's", " 42", " ", ".", "start", " <|endoftext|>"]
    with patch.object(
        encoder, "encode_texts", wraps=encoder.encode_texts
    ) as mock_encode:
        assert encoder.encode(pa.array(words, pa.large_string())).to_pylist() == list(
            map(reference_encode, words)
        )
    assert (
        sum(len(call.args[0]) for call in mock_encode.call_args_list) < len(words) / 10
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_punctuation_after_letters_matches_full_text_encoding(name):
    encoder = Vocabulary.read(tokenizer_path(name)).load()
    reference_encode = load_reference_encoder(name)
    suffixes = [
        "",
        "s",
        "'s",
        "1",
        ").",
        " a",
        "\n",
        "\N{COMBINING LONG SOLIDUS OVERLAY}",
        "<|endoftext|>",
    ]
    texts = list(
        map(
            "".join,
            product(
                ["word", "a Z", "café", "4", "a<|endoftext|>"], punctuation, suffixes
            ),
        )
    )
    pretoken_lists = encoder.cut(pa.array(texts))
    assert [
        encoder.encode(parts.values).flatten().to_pylist() for parts in pretoken_lists
    ] == list(map(reference_encode, texts))


def test_word_pretoken_is_independent_of_trailing_punctuation():
    encoder = Vocabulary.read(tokenizer_path(TOKENIZERS[0])).load()
    pretokens = encoder.cut(pa.array([' call() call** call" call_id'])).to_pylist()
    assert pretokens == [[" call", "()", " call", "**", " call", '"', " call_id"]]


@pytest.mark.parametrize("lower_case", [True, False])
def test_ascii_fast_path_requires_lowercase_only_normalizer(tmp_path, lower_case):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZERS[0]))
    if not lower_case:
        tokenizer.normalizer = normalizers.NFC()
    tokenizer.save(path := str(tmp_path / "words.json"))
    encoder = Vocabulary.read(path).load()
    words = list(map("".join, product(" \n", *["aeIQs"] * 3, ["", "ing"])))
    with patch.object(
        encoder, "encode_texts", wraps=encoder.encode_texts
    ) as mock_encode:
        assert encoder.encode(pa.array(words)).to_pylist() == [
            tokenizer.encode(word).ids for word in words
        ]
    assert mock_encode.called != lower_case


def test_punctuation_is_not_split_when_tokenizer_can_merge_it(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"c": 0, "#": 1, "cc": 2, "cc#": 3}, [("c", "c"), ("cc", "#")])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "names.json"))
    encoder = Vocabulary.read(path).load()
    assert encoder.encode(encoder.cut(pa.array(["cc#"])).flatten()).to_pylist() == [[3]]


@pytest.mark.parametrize(
    ("room", "colliding"),
    list(product([0, 300, token_files.MEMO_BYTES], [False, True])),
)
def test_token_ids_are_correct_with_full_cache_or_hash_collisions(
    monkeypatch, room, colliding
):
    monkeypatch.setattr(token_files, "MEMO_BYTES", room)
    if colliding:
        monkeypatch.setattr(
            token_files, "HASH_FACTORS", np.zeros_like(token_files.HASH_FACTORS)
        )
    caching_encoder = token_files._CachingEncoder(
        Vocabulary.read(tokenizer_path(TOKENIZERS[0]))
    )
    encode = load_reference_encoder(TOKENIZERS[0])
    for texts in [
        [None, ""],
        [" "],
        ["stop, pots and tops"],
        ["tops and pots, stop", "\0 \0\0"],
        EDGE_CASE_TEXTS,
    ] * 2:
        ids, lengths = caching_encoder.encode(pa.array(texts, pa.string()))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
        ] == list(map(encode, texts))


def test_cached_pretokens_are_not_retokenized():
    caching_encoder = token_files._CachingEncoder(
        Vocabulary.read(tokenizer_path(TOKENIZERS[0]))
    )
    words = list(map("".join, product(" ", *["aeqñß"] * 4)))
    for batch in (words[::2], words[1::2]):
        caching_encoder.encode(pa.array(batch))
    with patch.object(caching_encoder._encoder, "encode_texts") as mock_encode:
        caching_encoder.encode(pa.array(["".join(words[::-1])]))
    mock_encode.assert_not_called()


def test_rejects_tokenizer_that_merges_across_whitespace(tmp_path):
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(
        path := str(tmp_path / "phrases.json")
    )
    with pytest.raises(ValueError, match="across white space"):
        Vocabulary.read(path)


@pytest.mark.parametrize(("name", "broadcast"), list(zip(TOKENIZERS, [0, 10**6, 100])))
def test_edge_case_token_counts_are_independent_of_broadcast_limit(
    documents, name, broadcast
):
    rows = make_edge_case_rows()
    encode = load_reference_encoder(name)
    docs = add_conflicting_columns(documents(rows), "pretoken", "n_tokens", "rare")
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text))) for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(docs, tokenizer_path(name), broadcast), expected)


def test_sample_corpus_token_counts_match_reference(spark, sf_dir):
    encode = load_reference_encoder(queries.COUNTING_TOKENIZER)
    rows = fetch_sql_rows(sf_dir, "SELECT doc_id, text FROM documents")
    expected = [
        (doc_id, len(text.encode()), len(encode(text)), len(encode(text)) > 4_096)
        for doc_id, text in rows
    ]
    assert_same_rows(queries.document_token_counts(spark, sf_dir), expected)


def make_varied_blocks():
    rng = np.random.default_rng(0)
    max_length = range_coder.MAX_BLOCK_IDS
    blocks = [
        [0],
        [range_coder.MAX_ID, 0, 255, 510],
        [7] * max_length,
        rng.permutation(max_length),
        [1, 2, 3] * 900,
    ]
    blocks += [rng.zipf(1.3, size) % 50_000 for size in rng.integers(1, 3_000, 60)]
    return [np.array(block) for block in blocks]


def test_blocks_round_trip_independently():
    blocks = make_varied_blocks()
    encoded = range_coder.encode_blocks(blocks)
    assert [ids.tolist() for ids in range_coder.decode_blocks(encoded[::-1])] == [
        ids.tolist() for ids in blocks[::-1]
    ]
    for index in (0, 1, 9, 30):
        assert range_coder.encode_blocks([blocks[index]]) == [encoded[index]]
        assert (
            range_coder.decode_blocks([encoded[index]])[0].tolist()
            == blocks[index].tolist()
        )


def test_encoded_bytes_are_stable_for_backward_compatibility():
    squares = np.arange(range_coder.MAX_BLOCK_IDS) ** 2
    blocks = [
        50_000 // (1 + squares % 9_973),
        squares[:4_096] // 7 % 1_021,
        squares[:700] % 5,
        squares[:1],
    ]
    assert list(map(zlib.crc32, range_coder.encode_blocks(blocks))) == [
        1465734891,
        839995511,
        3342054509,
        1289172299,
    ]


def test_encoding_does_not_retain_context_table_per_block():
    blocks = list(np.random.default_rng(0).integers(50_000, size=(1_000, 64)))
    tracemalloc.start()
    try:
        range_coder.encode_blocks(blocks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes < len(blocks) * range_coder.ORDER_2_SLOTS * np.int32().itemsize / 2
    )


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    skewed = rng.choice(16, 4_096, p=[0.85] + [0.01] * 15)
    cycle = np.tile(rng.permutation(16), 256)
    # This sequence needs an order-2 context: the previous two IDs determine the next, but one alone does not.
    pairs = np.tile(
        [value for a in range(8) for b in range(8) for value in (a, 8 + b)], 32
    )
    shuffled = rng.permutation(pairs)
    bits_per_id = [
        8 * len(encoded) / 4_096
        for encoded in range_coder.encode_blocks([skewed, cycle, pairs, shuffled])
    ]
    assert (
        bits_per_id[0] < 1.4
        and bits_per_id[1] < 0.2
        and bits_per_id[2] < 0.6
        and 3.9 < bits_per_id[3] < 4.3
    )


def test_detects_corrupted_and_truncated_blocks():
    (block,) = range_coder.encode_blocks(
        [np.random.default_rng(0).zipf(1.5, 300) % 1_000]
    )
    # Simulate corruption by flipping one bit in each copy of the block.
    offsets = range(0, len(block) - 8, 7)
    flipped = [
        block[:offset] + bytes([block[offset] ^ 0x10]) + block[offset + 1 :]
        for offset in offsets
    ]
    for corrupted in [*flipped, block[:5], block[:-40], block[:-1]]:
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode_blocks([corrupted])


def test_token_files_store_edge_case_rows_in_doc_id_order(spark, documents, tmp_path):
    rows = make_edge_case_rows(120_000)
    encode = load_reference_encoder(TOKENIZERS[0])
    path = str(tmp_path / "corpus")
    docs = add_conflicting_columns(documents(rows), "segment", "ids")
    token_files.write_token_files(
        docs, path, tokenizer_path(TOKENIZERS[0]), end_id=2, block_ids=500
    )
    stored = token_files.read_token_ids(spark, path).toArrow()
    stored = stored.sort_by([("segment", "ascending"), ("place", "ascending")])
    ids = stored["ids"].to_pylist()
    doc_ids = stored["doc_id"].to_pylist()
    assert sorted(map(repr, zip(doc_ids, ids))) == sorted(
        repr((doc_id, [*encode(text), 2])) for doc_id, text in rows
    )
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    index = (
        token_files.read_index(spark, path)
        .orderBy("start")
        .select("doc_id", "start")
        .collect()
    )
    assert list(map(tuple, index)) == list(
        zip(doc_ids, accumulate(map(len, ids), initial=0))
    )


def test_sample_corpus_token_files_match_reference(spark, sf_dir):
    encode = load_reference_encoder(queries.TRAINING_TOKENIZER)
    expected = []
    offset = 0
    for doc_id, text in fetch_sql_rows(
        sf_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_same_rows(queries.token_file_digests(spark, sf_dir), expected)


def test_token_counts_and_files_handle_empty_input(spark, documents, tmp_path):
    assert count_tokens(documents([]), tokenizer_path(TOKENIZERS[2])).count() == 0
    token_files.write_token_files(
        documents([]),
        path := str(tmp_path / "corpus"),
        tokenizer_path(TOKENIZERS[0]),
        2,
    )
    assert (
        token_files.read_token_ids(spark, path).count()
        == token_files.read_index(spark, path).count()
        == 0
    )
