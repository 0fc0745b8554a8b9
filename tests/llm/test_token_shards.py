from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm import token_ids
from tablewright.llm.grammar import Grammar
from tablewright.llm.queries import WORD_TOKENIZER
from tablewright.llm.texts import get_tokenizer_path
from tablewright.llm.token_ids import TextEncoder
from tablewright.llm.token_shards import (
    read_token_documents,
    read_token_range,
    write_token_shards,
)
from tests.support import assert_rows_equal, table_to_rows


@settings(max_examples=200)
@given(
    st.lists(st.sampled_from([0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_serialized_grammar_decodes_any_range(phrase, copies, data):
    ids = np.array(phrase * copies, np.uint32)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = Grammar.from_columns(Grammar.compress(ids).to_columns())
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_compresses_repeated_sequences():
    grammar = Grammar.compress(
        np.tile(np.random.default_rng(0).integers(0, 50_000, 1000), 100)
    )
    assert len(grammar.rules) <= 1100 and len(grammar.sequence) <= 100


def test_word_cache_preserves_token_ids():
    rng = Random(8)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    fragments = [
        *"   \n\t.,'!=<|_1Jas\x01\u030c\u0338\u00a0İΣé",
        "The",
        "ll",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(5000)]
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.by_words and encoder.ignores_case and encoder.ends_word.any()
    for _ in range(2):
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]


def test_unicode_words_and_full_cache_preserve_token_ids(monkeypatch):
    monkeypatch.setattr(token_ids, "REMEMBERED_BYTES", 200_000)
    rng = Random(9)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    words = [
        "".join(rng.choices(token_ids.LETTERS + "aeEΣİ" * 99, k=rng.randint(1, 6)))
        for _ in range(9000)
    ]
    encoder = TextEncoder(tokenizer.to_str())
    assert encoder.letters >= set("azéßя")
    for texts in [
        [""],
        *([" ".join(rng.choices(words, k=20)) for _ in range(100)] for _ in range(10)),
        [""],
    ]:
        assert encoder.encode(pa.array(texts)).to_lists().to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]
        assert encoder.known.nbytes < 2 * token_ids.REMEMBERED_BYTES


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_shards_match_reference_tokenizer(
    spark, corpus, odd_rows, tmp_path, many_slices, name
):
    rows = [*odd_rows, (700, "It's <|endoftext|> a \x01 b ́c"), (701, "last")]
    store_dir = str(tmp_path / "store")
    write_token_shards(
        corpus(rows[::-1]),
        store_dir,
        get_tokenizer_path(name),
        end_id=1,
        shard_ids=3000,
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    stream = []
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert_rows_equal(read_token_documents(spark, store_dir), expected)
    for start, stop in [(2500, 12_345), (len(stream) + 5, len(stream) + 9)]:
        chunks = sorted(table_to_rows(read_token_range(spark, store_dir, start, stop)))
        assert [token_id for _, ids in chunks for token_id in ids] == stream[start:stop]


def test_empty_table(spark, corpus, tmp_path):
    write_token_shards(
        corpus([]),
        str(tmp_path / "store"),
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    assert_rows_equal(read_token_documents(spark, str(tmp_path / "store")), [])
