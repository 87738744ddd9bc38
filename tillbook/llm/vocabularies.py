"""Tokenizer file loading and a common interface over the tokenizers and SentencePiece libraries.

When tokens cannot span word boundaries, each distinct word is encoded once and the result is cached per worker.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import cycle
from pathlib import Path

import sentencepiece
import tokenizers

ID_BYTES = 4
WORD_START = "▁"

_WORDS_WITH_SPACES = re.compile(r" +[^ ]*|[^ ]+")
_MAX_CACHED_WORD_LENGTH = 64
# Overhead per cache entry: one dict slot and two object headers.
_BYTES_PER_ENTRY = 120
# Appending these protobuf fields to a SentencePiece model disables its character map, dummy prefix and space removal.
_NO_NORMALISATION = bytes.fromhex("1a06 1200 1800 2000")
_SPACING_PROBE = " New York's  2 024 ,. .\tof the\nend \r\n\x0b\x0ce \u0301 日 本 "
# Letters in the Latin, Greek and Cyrillic blocks (all non-combining), and common trailing punctuation.
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))
_STOPS = ".,;:!?"


class WordCache(dict):
    """Cache of a function's results for short words, limited to about ``most_bytes`` of memory.

    When full, it evicts the newest entries first, since frequent words tend to appear early.
    """

    def __init__(self, compute: Callable, most_bytes: int = 32 << 20) -> None:
        self._compute = compute
        self._most_bytes = most_bytes
        self._bytes = 0

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if self._bytes >= self._most_bytes:
                while self._bytes > self._most_bytes * 3 // 4:
                    evicted_word, evicted_result = self.popitem()
                    self._bytes -= (
                        _BYTES_PER_ENTRY + len(evicted_word) + len(evicted_result)
                    )
            self[word] = result
            self._bytes += _BYTES_PER_ENTRY + len(word) + len(result)
        return result


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizers ``.json`` or SentencePiece ``.model`` file, shipped to executors in the task closure."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"Not a .json or .model tokenizer: {path}")
        return cls(path.suffix, path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file content and the tokenizer library's name and version."""
        library = tokenizers if self.suffix == ".json" else sentencepiece
        return hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + self.content
        ).hexdigest()

    @lru_cache(maxsize=1)
    def load(self) -> JsonTokenizer | PieceTokenizer:
        """Load the tokenizer. Each worker caches the most recently used one."""
        return (
            JsonTokenizer(self.content)
            if self.suffix == ".json"
            else PieceTokenizer(self.content)
        )


def pack_ids(ids: Sequence[int]) -> bytes:
    return array("I", ids).tobytes()


def pieces_span_words(processor: sentencepiece.SentencePieceProcessor) -> bool:
    pieces = processor.id_to_piece(list(range(len(processor))))
    return WORD_START not in pieces or any(
        WORD_START in piece.lstrip(WORD_START) or " " in piece for piece in pieces
    )


class JsonTokenizer:
    """A tokenizers wrapper with two fast paths, each enabled only if it matches the library's ids on a probe text.

    If the tokenizer drops whitespace, words are encoded individually. Words of plain letters are also normalised with a
    per-letter lookup table and passed directly to the model, as the preceding pipeline steps take three times as long.
    """

    def __init__(self, content: bytes) -> None:
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._added = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        self._letters = frozenset()
        self._final_letters = b""
        self._letter_forms = {}
        self._words = WordCache(self._encode_word)
        self._drops_spaces = (
            self._library.pre_tokenizer is not None
            and all(
                token.split() == [token] and not token.rstrip(_STOPS).isalpha()
                for token in self._added
            )
            and self._encode_by_word(_SPACING_PROBE)
            == self._encode_whole(_SPACING_PROBE)
        )
        if self._drops_spaces:
            self._learn_letters()

    def normalise(self, text: str) -> str:
        """Return a normalised form that two texts share only if they tokenize identically."""
        normaliser = self._library.normalizer
        # Added tokens are matched before normalisation, so a text containing one is keyed by its raw content.
        if normaliser is None or any(token in text for token in self._added):
            return f"raw {text}"
        return f"normal {normaliser.normalize_str(text)}"

    def encode(self, text: str) -> bytes:
        """Return token ids packed as little-endian 32-bit integers, without adding special tokens."""
        return (
            self._encode_by_word(text)
            if self._drops_spaces
            else self._encode_whole(text)
        )

    def _encode_by_word(self, text: str) -> bytes:
        return b"".join(map(self._words.__getitem__, text.encode().split()))

    def _encode_word(self, word: bytes) -> bytes:
        if not word.strip(self._final_letters):
            return pack_ids([token.id for token in self._model.tokenize(word.decode())])
        stem = word.rstrip(_STOPS.encode())
        if not (stem and self._letters.issuperset(stem.decode())):
            return self._encode_whole(word.decode())
        if stem != word:
            return self._words[stem] + self._words[word[len(stem) :]]
        return pack_ids(
            [
                token.id
                for token in self._model.tokenize(
                    word.decode().translate(self._letter_forms)
                )
            ]
        )

    def _encode_whole(self, text: str) -> bytes:
        return pack_ids(self._library.encode(text, add_special_tokens=False).ids)

    def _learn_letters(self) -> None:
        def pre_tokenize(text: str) -> list[str]:
            normaliser = self._library.normalizer
            normalised = text if normaliser is None else normaliser.normalize_str(text)
            return [
                piece
                for piece, _ in self._library.pre_tokenizer.pre_tokenize_str(normalised)
            ]

        letters = "".join(
            letter for letter in _PLAIN_LETTERS if len(pre_tokenize(f"a{letter}a")) == 1
        )
        self._letters = frozenset(letters)
        self._letter_forms = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in letters
        }
        self._final_letters = bytes(
            code for code in range(128) if self._letter_forms.get(code) == chr(code)
        )
        words = [
            f"{letter}ing th{letter}{punct} in{letter}s"
            for letter, punct in zip(letters, cycle(_STOPS))
        ]
        probe = " ".join([*words, letters])
        if self._encode_by_word(probe) != self._encode_whole(probe):
            self._letters, self._final_letters = frozenset(), b""
            self._words.clear()


class PieceTokenizer:
    def __init__(self, content: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        raw_processor = sentencepiece.SentencePieceProcessor(
            model_proto=content + _NO_NORMALISATION
        )
        self._words = WordCache(lambda word: pack_ids(raw_processor.encode(word)))
        self._by_word = not pieces_span_words(self._library)

    def normalise(self, text: str) -> str:
        """Return a normalised form that two texts share only if they tokenize identically."""
        return self._library.normalize(text)

    def encode(self, text: str) -> bytes:
        """Return token ids packed as little-endian 32-bit integers, without BOS or EOS tokens."""
        if not self._by_word:
            return pack_ids(self._library.encode(text))
        words = _WORDS_WITH_SPACES.findall(
            self.normalise(text).replace(WORD_START, " ")
        )
        return b"".join(map(self._words.__getitem__, words))
