"""Batch text encoding with the ``tokenizers`` library, using a cache so frequent words are encoded only once."""

from array import array
from collections.abc import Sequence
from itertools import batched, chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tablewright.llm.ragged import Ragged
from tablewright.llm.texts import SPACE, split_at_spaces

REMEMBERED_BYTES, REMEMBERED_CHUNKS = 2**26, 256
WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_binary(), "ids": pa.large_binary()})
# Latin, Greek and Cyrillic letters. No Unicode normalisation form composes two of them.
LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
WORDS_PER_CALL = 100
# Single-character sentinel word that delimits the words encoded together in one call.
WORD_SEPARATOR = "\x01"


class TextEncoder:
    """Encodes texts to the same token ids as ``tokenizers``, without adding special tokens.

    The tokenizer is probed to find which optimisations are safe. If it drops whitespace, texts are encoded word by
    word. If it also ignores case or splits off punctuation, "Word" and "word," reuse the cached ids of "word". Words
    of letters that the normaliser and pre-tokenizer only map character by character are passed directly to the model.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = WORD_CACHE_SCHEMA.empty_table()
        self.divider = self._ids(WORD_SEPARATOR)

        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        words = ["a", "b.", "(c", "1", "2", WORD_SEPARATOR]
        self.by_words = (
            len(self.divider) == 1
            and all(
                token.split() == [token] and token[0] in punctuation
                for token in added_tokens
            )
            and all(
                self._splits_into(text, words)
                for text in (" ".join(words), " " + " \n ".join(words) + " ")
            )
        )
        self.ignores_case = self._splits_into("The Quick I", ["the", "quick", "i"])
        self.ends_word = np.zeros(256, bool)
        for mark in set(punctuation).difference(*added_tokens):
            self.ends_word[ord(mark)] = self._splits_into(
                f"the{mark} it{mark}s", ["the", mark, "it", f"{mark}s"]
            )
        char_map = {letter: "".join(self._pre_tokens(letter)) for letter in LETTERS}
        self.letters = {
            old
            for old, new in char_map.items()
            if self._pre_tokens(f"{old}a{old}") == [f"{new}a{new}"]
        }
        self.spellings = str.maketrans(char_map)

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.by_words:
            return Ragged.from_bytes(
                [self._ids(text).tobytes() for text in texts.to_pylist()], np.uint32
            )
        words, word_indices = self._words(Ragged.from_arrow(texts))
        return (
            self._of_words(words.to_binary())
            .take(word_indices.values)
            .merge(word_indices.offsets)
        )

    def _words(self, texts: Ragged) -> tuple[Ragged, Ragged]:
        data = texts.values.copy()
        data[data == ord("\n")] = SPACE
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        if self.ignores_case:
            # Preserve the case of a letter before a combining accent, since it can affect whether the two compose.
            data[1:-1] |= (
                is_letter[1:-1] & (data[:-2] == SPACE) & (data[2:] < 0x80)
            ) * np.uint8(0x20)
        letter_run_ends = (
            np.flatnonzero(is_letter[:-1] > (is_letter[1:] | (data[1:] == SPACE))) + 1
        )
        return split_at_spaces(
            Ragged(data, texts.offsets),
            letter_run_ends[self.ends_word[data[letter_run_ends]]],
        )

    def _of_words(self, words: pa.Array) -> Ragged:
        """Encode distinct words. The word cache is the probe side, as only the batch's hash table fits in CPU cache."""
        cache = (
            self.known
            if self.known.nbytes <= REMEMBERED_BYTES
            else WORD_CACHE_SCHEMA.empty_table()
        )
        word_indices = pc.index_in(cache["word"], words)
        hit_indices = word_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        trimmed_words = (
            pc.ascii_ltrim(new_words.cast(pa.large_string()), " ")
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_entries = pa.table(
            [new_words, self._of_unseen_words(trimmed_words)], schema=WORD_CACHE_SCHEMA
        )
        self.known = pa.concat_tables([cache, new_entries])
        if self.known["word"].num_chunks > REMEMBERED_CHUNKS:
            self.known = self.known.combine_chunks()

        ids = pa.chunked_array(
            cache["ids"].filter(word_indices.is_valid()).chunks
            + new_entries["ids"].chunks
        )
        order = np.empty(len(words), np.int64)
        order[np.append(hit_indices, miss_indices)] = np.arange(len(words))
        return Ragged.from_arrow(ids, np.uint32).take(order)

    def _of_unseen_words(self, words: list[str]) -> list[bytes]:
        mixed = [word for word in words if not (word and self.letters.issuperset(word))]
        mixed_ids = dict(
            zip(
                mixed,
                chain.from_iterable(
                    map(self._in_one_call, batched(mixed, WORDS_PER_CALL))
                ),
            )
        )
        tokenize = self.tokenizer.model.tokenize

        def encode_alphabetic_word(word: str) -> bytes:
            return array(
                "I", [token.id for token in tokenize(word.translate(self.spellings))]
            ).tobytes()

        return [
            mixed_ids[word] if word in mixed_ids else encode_alphabetic_word(word)
            for word in words
        ]

    def _in_one_call(self, words: Sequence[str]) -> list[bytes]:
        ids = self._ids(f" {WORD_SEPARATOR} ".join(words))
        separator_offsets = (
            np.flatnonzero(ids == self.divider[0]) * ids.itemsize
        ).tolist()
        if len(separator_offsets) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        packed = ids.tobytes()
        starts = [0, *(offset + ids.itemsize for offset in separator_offsets)]
        return [
            packed[start:end]
            for start, end in zip(starts, [*separator_offsets, len(packed)])
        ]

    def _pre_tokens(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text, returning the strings the model would receive."""
        normaliser = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = text if normaliser is None else normaliser.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [segment for segment, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _splits_into(self, text: str, segments: list[str]) -> bool:
        return np.array_equal(
            self._ids(text),
            np.concatenate([self._ids(segment) for segment in segments]),
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )
