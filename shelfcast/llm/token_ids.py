"""Token ids from a `tokenizers` file, inside tasks."""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    whole,
)
from shelfcast.llm.text import Words

# A worker remembers the ids of the first words that it meets, among them all frequent ones, up to this size.
# Beyond its letters and ids, a word takes about `ENTRY_BYTES` there.
MEMORY_BYTES, ENTRY_BYTES = 96 * 2**20, 120

WORDS_PER_CALL = 256

# A tokenizer is used word by word only if that gives its own ids for this text.
PROBE_TEXT = " It's  one, Two.3\tthree...\n\u0301x\x0b<|endoftext|>.e\u0301,\u00a0İ "


class IdEncoder:
    """Gives the ids that the tokenizer gives for a whole text without added special tokens.

    A vocabulary with word ends ignores white space, so each distinct word needs encoding only once.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                number
                for token, number in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        expected = to_list_array(*self._encode_each([PROBE_TEXT]))
        self.by_word = bool(suffix) and self._encode_by_word(
            pa.array([PROBE_TEXT])
        ).equals(expected)

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return type(self), (self._definition,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, which must be valid UTF-8 and not null."""
        return (
            self._encode_by_word(texts)
            if self.by_word
            else to_list_array(*self._encode_each(texts.to_pylist()))
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = _split_trailing_punctuation(Words.of(texts))
        coded = words.strings(np.arange(words.offsets[-1])).dictionary_encode()
        known = pa.array(
            [
                *map(
                    self._known.get, _to_python_list(coded.dictionary.view(pa.binary()))
                )
            ],
            pa.binary(),
        )
        word_ids = pc.replace_with_mask(
            known,
            known.is_null(),
            self._learn(coded.dictionary.filter(known.is_null())),
        )
        ids, offsets = from_binary_array(word_ids.take(coded.indices), np.uint32)
        return to_list_array(ids, offsets[words.offsets])

    def _learn(self, words: pa.Array) -> pa.BinaryArray:
        """The ids of new words as bytes, which are remembered while there is room."""
        order = pc.sort_indices(pc.utf8_is_alpha(words))
        grouped = _to_python_list(words.take(order))
        calls = (
            grouped[first : first + WORDS_PER_CALL]
            for first in range(0, len(grouped), WORDS_PER_CALL)
        )
        word_ids = whole(
            pa.chunked_array(map(self._encode_words, calls), pa.binary())
        ).take(np.argsort(order))
        size = (
            self._known_bytes
            + words.nbytes
            + word_ids.nbytes
            + ENTRY_BYTES * len(words)
        )
        if size <= MEMORY_BYTES:
            self._known.update(
                zip(_to_python_list(words.view(pa.binary())), _to_python_list(word_ids))
            )
            self._known_bytes = size
        return word_ids

    def _encode_words(self, words: Sequence[str]) -> pa.BinaryArray:
        """A word of letters has at least one word end. If there are no more ends than words, they divide the ids."""
        if all(map(str.isalpha, words)):
            ids, _ = self._encode_each([" ".join(words)])
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return to_binary_array(ids, np.append(0, ends))
        return to_binary_array(*self._encode_each(words))

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            [*map(len, ids)]
        )


def _to_python_list(values: pa.Array) -> list:
    """`to_pylist`, without making an Arrow scalar of every value."""
    return values.to_numpy(False).tolist()


def _split_trailing_punctuation(words: Words) -> Words:
    """Make a word of each comma or full stop that ends a word after an ASCII letter, so that fewer are distinct."""
    last = words.edges[1::2][words.lengths > 1] - 1
    follows_letter = (words.data[last - 1] | 0x20) - np.uint8(ord("a")) < 26
    cuts = np.repeat(last[follows_letter & np.isin(words.data[last], list(b".,"))], 2)
    edges = np.insert(words.edges, np.searchsorted(words.edges, cuts), cuts)
    return Words(
        words.data,
        words.text_offsets,
        edges,
        words.offsets + np.searchsorted(cuts, words.text_offsets) // 2,
    )
