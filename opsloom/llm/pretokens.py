"""Split texts into pre-tokens, the substrings that a tokenizer encodes independently of each other.

A corpus has far fewer distinct pre-tokens than occurrences, so only the distinct ones need to be encoded.
"""

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, cycle, pairwise, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TEXT_BYTES_PER_BATCH = 2**22
PRETOKEN_BATCH_SIZE = 8_192

PUNCTUATION = ".,;:!?"
# The remaining ASCII punctuation, except the apostrophe and the underscore, which often count as word characters.
SYMBOLS = '"#$%&()*+-/<=>@[\\]^`{|}~'
# Matches a token or special string that spans a pre-token boundary.
CROSSES_BOUNDARY_PATTERN = re.compile(rf"[^▁\s][▁ \n]|[A-Za-z][{PUNCTUATION}]")

# Non-ASCII whitespace, plus the character that SentencePiece uses to represent a space.
UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x2581,
    0x3000,
)
PROBE_TEXTS = [
    "It's  a test.\n\n  Of 1 000 cuts;\r\nthe\tend \n",
    "\nOne more, of\xa0 the same kind",
    " ",
    "x",
]


def tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizer file. It is serialized with the tasks, so executors need no copy of the file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file.

        Raises ``ValueError`` if the tokenizer is found to merge text across pre-token boundaries.
        """
        vocabulary = cls(Path(path).read_bytes(), path.endswith(".model"))
        if not vocabulary.load().respects_cuts():
            raise ValueError(
                f"The tokens of {path} reach across white space, so it cannot encode word by word"
            )
        return vocabulary

    def load(self) -> "PretokenEncoder":
        return (_SentencePieceEncoder if self.is_sentencepiece else _TokenizersEncoder)(
            self.content
        )


class PretokenEncoder:
    """A loaded tokenizer that adds no special tokens, and neither truncates nor pads."""

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        raise NotImplementedError

    def largest_id(self) -> int:
        raise NotImplementedError

    def _encode_pretokens(self, pretokens: Sequence[str]) -> list[list[int]]:
        return self.encode_texts(pretokens)

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into pre-tokens. A null text gives an empty list."""
        return _split_pretokens(texts)

    def encode(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token."""
        list_type = pa.large_list(pa.int32())
        batches = (
            pretokens.slice(start, PRETOKEN_BATCH_SIZE)
            for start in range(0, len(pretokens), PRETOKEN_BATCH_SIZE)
        )
        chunks = [
            pa.array(self._encode_pretokens(batch.to_pylist()), list_type)
            for batch in batches
        ]
        return pa.chunked_array(chunks, list_type).combine_chunks()

    def respects_cuts(self) -> bool:
        piecewise_ids = [
            self.encode(parts.values).flatten().to_pylist()
            for parts in self.cut(pa.array(PROBE_TEXTS))
        ]
        return piecewise_ids == self.encode_texts(PROBE_TEXTS)


class _TokenizersEncoder(PretokenEncoder):
    # Small enough that the library's objects for one call fit in the CPU cache.
    TEXTS_PER_CALL = 16
    WORDS_PER_TEXT = 64
    WORD = r"^[ \n]\pL*[A-Za-z]\pL*$"
    ASCII_WORD = r"^[ \n][A-Za-z]{1,32}$"

    def __init__(self, content: bytes):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ends = np.array(self._find_word_ends(), np.int32)
        self._marks = PUNCTUATION + self._find_separate_symbols()
        self._for_ascii = self._find_ascii_tokenizer()

    def _find_ascii_tokenizer(self) -> Tokenizer | None:
        """Return the same model without its costly preprocessing, if that only lowercases and splits ASCII words."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(re.fullmatch(r"[\w\s]*", token.content) for token in added_tokens)
        ):
            return None
        words = [
            *ascii_letters,
            *map("".join, product(ascii_letters, repeat=2)),
            "a" * 32,
            "Z" * 32,
        ]
        probe = "".join(space + word for space, word in zip(cycle(" \n"), words))
        if [
            word
            for word, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(probe)
            )
        ] != probe.lower().split():
            return None
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = WhitespaceSplit()
        return tokenizer

    def _find_separate_symbols(self) -> str:
        """Return the symbols that the tokenizer splits from any preceding letter and that no added token contains."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return ""
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )

        def starts_pretoken(symbol: str) -> bool:
            suffixes = cycle(
                [symbol, 2 * symbol, symbol + "ab", symbol + "Z", symbol + "1"]
            )
            parts = [
                part
                for letter, suffix in zip(ascii_letters, suffixes)
                for part in (" a" + letter, suffix)
            ]
            text = "".join(parts)
            starts = {start for _, (start, _) in pre_tokenizer.pre_tokenize_str(text)}
            text_ids, *part_ids = self.encode_texts([text, *parts])
            return starts.issuperset(
                list(accumulate(map(len, parts)))[::2]
            ) and text_ids == list(chain(*part_ids))

        return "".join(
            symbol
            for symbol in SYMBOLS
            if symbol not in added_token_chars and starts_pretoken(symbol)
        )

    def _find_word_ends(self) -> list[int]:
        """Return the end-of-word token ids, or an empty list unless every word is guaranteed to end in one."""
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not suffix or any(token.content.strip().isalpha() for token in added_tokens):
            return []
        vocab = self._tokenizer.get_vocab()
        if not all(byte + suffix in vocab for byte in ByteLevel.alphabet()):
            return []
        return [token_id for token, token_id in vocab.items() if token.endswith(suffix)]

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        return _split_pretokens(texts, self._marks)

    def encode(self, pretokens: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each pre-token.

        The library has a high per-text overhead. If the vocabulary has end-of-word markers, words are concatenated,
        encoded as one text and split at the markers. A text with more markers than words is re-encoded word by word.
        """
        if not len(self._word_ends):
            return super().encode(pretokens)
        word_indices = np.flatnonzero(
            np.asarray(pc.match_substring_regex(pretokens, self.WORD))
        )
        # Group ASCII words together, since ASCII-only texts can use the fast path.
        is_ascii = np.asarray(pc.match_substring_regex(pretokens, self.ASCII_WORD))[
            word_indices
        ]
        word_indices = np.append(word_indices[~is_ascii], word_indices[is_ascii])
        first_ascii = np.count_nonzero(~is_ascii)
        words = pretokens.take(word_indices)
        ids = array("i")
        text_offsets = [0]
        starts = range(0, len(words), self.WORDS_PER_TEXT)
        texts = pc.binary_join(
            pa.LargeListArray.from_arrays([*starts, len(words)], words),
            pa.scalar("", words.type),
        )
        for start, text in zip(starts, texts.to_pylist()):
            if self._for_ascii is not None and start >= first_ascii:
                ids.fromlist(
                    self._for_ascii.encode_batch_fast(
                        [text.lower()], add_special_tokens=False
                    )[0].ids
                )
            else:
                ids.fromlist(*self.encode_texts([text]))
            text_offsets.append(len(ids))
        ids = np.asarray(ids, np.int32)
        word_offsets = np.append(
            0, np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
        )
        first_words = np.searchsorted(word_offsets, text_offsets)
        text_indices, positions = np.divmod(np.arange(len(words)), self.WORDS_PER_TEXT)
        is_aligned = (np.diff(first_words) == np.bincount(text_indices))[text_indices]

        row_indices = np.full(len(pretokens), -1)
        row_indices[word_indices[is_aligned]] = (first_words[text_indices] + positions)[
            is_aligned
        ]
        fallback_indices = np.flatnonzero(row_indices < 0)
        row_indices[fallback_indices] = (
            len(word_offsets) - 1 + np.arange(len(fallback_indices))
        )
        chunks = [
            pa.LargeListArray.from_arrays(word_offsets, ids),
            super().encode(pretokens.take(fallback_indices)),
        ]
        return pa.concat_arrays(chunks).take(row_indices)

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        batches = (
            texts[start : start + self.TEXTS_PER_CALL]
            for start in range(0, len(texts), self.TEXTS_PER_CALL)
        )
        return [
            encoding.ids
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]

    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values(), default=0)

    def respects_cuts(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return (
            not any(map(CROSSES_BOUNDARY_PATTERN.search, added_tokens))
            and super().respects_cuts()
        )


class _SentencePieceEncoder(PretokenEncoder):
    """An encoder for SentencePiece, which prepends a space to every input. That space is added to each text before
    splitting, and each pre-token is encoded with an anchor prefix whose ids are then dropped.
    """

    ANCHOR = "a"

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self._anchor_ids = len(self._processor.encode(self.ANCHOR))

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        return self._processor.encode(list(texts), num_threads=1)

    def _encode_pretokens(self, pretokens: Sequence[str]) -> list[list[int]]:
        return [
            ids[self._anchor_ids :]
            for ids in self.encode_texts(
                [self.ANCHOR + pretoken for pretoken in pretokens]
            )
        ]

    def cut(self, texts: pa.Array) -> pa.LargeListArray:
        return _split_pretokens(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

    def largest_id(self) -> int:
        return self._processor.get_piece_size() - 1

    def respects_cuts(self) -> bool:
        pieces = self._processor.id_to_piece(
            list(range(self._processor.get_piece_size()))
        )
        return (
            not any(map(CROSSES_BOUNDARY_PATTERN.search, pieces))
            and super().respects_cuts()
        )


def _split_pretokens(
    texts: pa.Array, delimiters: str = PUNCTUATION
) -> pa.LargeListArray:
    """Split texts (zero-copy) where a space or newline starts a whitespace run or a delimiter follows a letter."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    content = content.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    data = np.frombuffer(content, np.uint8)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data > 127)) + 1
    preceding_bytes = sum(
        data.take(after_multibyte - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    spaces = [
        int.from_bytes(chr(code_point).encode())
        for code_point in UNICODE_SPACE_CODE_POINTS
    ]
    is_boundary[
        after_multibyte[
            np.isin(preceding_bytes, spaces) | np.isin(preceding_bytes & 0xFFFF, spaces)
        ]
    ] = False
    is_letter = (data | 0x20) - ord("a") < 26
    after_letter = (
        np.flatnonzero(
            (is_letter[:-1] > is_letter[1:]) & (data[1:].view(np.int8) > ord(" "))
        )
        + 1
    )
    is_boundary[
        after_letter[
            np.isin(np.arange(128), list(delimiters.encode()))[data[after_letter]]
        ]
    ] = True
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    pretokens = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), content
    )
    return pa.LargeListArray.from_arrays(
        np.searchsorted(boundaries, offsets), pretokens
    )


def in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into row slices with a few megabytes of ``text`` each; pre-tokens need ten times that memory."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // TEXT_BYTES_PER_BATCH, prepend=-1)
    )
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
