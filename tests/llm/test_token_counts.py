import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tablewright.llm.queries import PIECE_MODEL_FILE
from tablewright.llm.texts import get_tokenizer_path
from tablewright.llm.token_counts import (
    LongestMatchCounter,
    count_tokens,
    read_word_pieces,
)
from tests.support import assert_rows_equal, get_physical_plan


def build_reference_tokenizer(vocabulary) -> Tokenizer:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**9)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    return tokenizer


def get_reference_counts(
    tokenizer: Tokenizer, text: str | None
) -> tuple[int, int, int]:
    encoding = tokenizer.encode(text or "")
    return len(encoding), len(set(encoding.word_ids)), encoding.ids.count(0)


def test_counts_match_reference_tokenizer_without_shuffle(corpus, odd_rows):
    vocabulary = read_word_pieces(get_tokenizer_path(PIECE_MODEL_FILE))
    counts_df = count_tokens(corpus(odd_rows), vocabulary)
    tokenizer = build_reference_tokenizer(vocabulary)
    expected = [
        (doc_id, "score", *get_reference_counts(tokenizer, text))
        for doc_id, text in odd_rows
    ]
    assert_rows_equal(
        counts_df.select("doc_id", "score", "n_tokens", "n_words", "n_unknown"),
        expected,
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@settings(max_examples=40)
@given(
    st.sets(st.from_regex(r"(##)?[abé]{1,5}", fullmatch=True), max_size=25),
    st.lists(st.text("abé ,"), min_size=8),
)
def test_failure_links_agree_with_backtracking(vocabulary, texts):
    texts = [
        *texts,
        *(text.replace(" ", "").replace(",", "") * 50 for text in texts[:3]),
    ]
    counts = LongestMatchCounter(vocabulary).count_texts(pa.array(texts))
    tokenizer = build_reference_tokenizer(vocabulary)
    assert list(zip(*counts)) == [
        get_reference_counts(tokenizer, text) for text in texts
    ]


def test_very_long_word_is_not_truncated():
    counter = LongestMatchCounter(["a", "##a", "##aaaa", "##" + "a" * 30 + "b"])
    assert counter.count_texts(pa.array(["a" * 1_000_003]))[0].tolist() == [
        1 + 250_000 + 2
    ]


def test_reads_vocabulary_from_json_and_text_files(tmp_path):
    build_reference_tokenizer(["a", "##b"]).save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "vocab.txt").write_text("[UNK]\na\n##b\n")
    for name in ("tokenizer.json", "vocab.txt"):
        assert read_word_pieces(str(tmp_path / name)) == ["[UNK]", "a", "##b"]


def test_empty_table(corpus):
    assert_rows_equal(count_tokens(corpus([]), ["a"]), [])
