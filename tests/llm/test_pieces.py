import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tablewright.llm.pieces import load_piece_transducer, decode_pieces, encode_pieces
from tablewright.llm.queries import PIECE_MODEL_FILE
from tablewright.llm.texts import get_tokenizer_path
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL_FILE))


def test_token_ids_match_sentencepiece(corpus, odd_rows, transducer, library):
    rows = [*odd_rows, (800, "a ▁ mark"), (801, " " * 333 + "=" * 500)]
    encoded = encode_pieces(corpus(rows), transducer)
    expected = [
        (doc_id, library.encode(text or ""), doc_id != 800) for doc_id, text in rows
    ]
    assert_rows_equal(encoded.select("doc_id", "ids", "round_trip"), expected)
    assert "Exchange" not in get_physical_plan(encoded)


@settings(max_examples=100)
@given(
    st.lists(
        st.text() | st.text("aeinst ▁.=-\r\n", max_size=200), min_size=1, max_size=5
    )
)
def test_encoding_and_decoding_arbitrary_text_matches_sentencepiece(
    transducer, library, texts
):
    ids = transducer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == library.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


def test_decodes_arbitrary_token_ids(table, transducer, library):
    rng = Random(5)
    id_sequences = [
        rng.choices([0, 1, 2, 35, 198, 172, 243, 259, 272, 28705, 31999], k=6)
        for _ in range(300)
    ]
    rows = [(ids, library.decode(ids)) for ids in id_sequences]
    rows += [(None, ""), ([], ""), ([None, 32_000], library.decode([0, 0]))]
    decoded = decode_pieces(table("ids array<int>, expected string", *rows), transducer)
    assert_rows_equal(decoded.filter("text IS DISTINCT FROM expected"), [])


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_with_normalization_rules(tmp_path, byte_fallback):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return (
            bytes(
                [field_number << 3 | 2, len(payload) & 0x7F | 0x80, len(payload) >> 7]
            )
            + payload
        )

    def serialize_piece(text: str, piece_type: int) -> bytes:
        score = struct.pack("<Bf", 2 << 3 | 5, -rng.randint(64, 640) / 64)
        return encode_field(
            1, encode_field(1, text.encode()) + score + bytes([3 << 3, piece_type])
        )

    # Build a synthetic model file by serializing each protobuf field manually.
    rng = Random(6)
    normal_pieces = {
        "".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(80)
    } | set("ab▁")
    special_pieces = [
        ("<unk>", 2),
        *[(f"<0x{byte:02X}>", 6) for byte in range(256 * byte_fallback)],
    ]
    entries = [
        serialize_piece(*piece)
        for piece in special_pieces + [(text, 1) for text in sorted(normal_pieces)]
    ]
    rules = [("A", "a"), ("AB", "c c"), ("\t", " "), ("é", ""), ("ß", "bb")]
    flags = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    normalizer_spec = SentencePieceNormalizer(
        norm_map=rules, **flags
    ).serialized_normalizer_spec()
    path = tmp_path / "unigram.model"
    path.write_bytes(
        b"".join(entries)
        + encode_field(2, bytes([0x98, 2, byte_fallback]))
        + encode_field(3, normalizer_spec)
    )

    texts = [
        "".join(rng.choices("aaabbbcc  AB\téßx中", k=rng.randint(0, 40)))
        for _ in range(300)
    ] + ["ab" * 200]
    transducer = load_piece_transducer(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    ids = transducer.encode(pa.array(texts))
    assert ids.to_lists().to_pylist() == reference.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_empty_table(corpus, transducer):
    assert_rows_equal(
        decode_pieces(encode_pieces(corpus([]), transducer), transducer), []
    )
