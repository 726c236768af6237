"""Pretrained tokenizers for Spark tasks: ``tokenizers`` for ``.json`` files and ``sentencepiece`` for ``.model``.

Texts are encoded without BOS, EOS or padding tokens and without truncation. Special tokens that appear in a text get
the library's default handling.
"""

import os
import string
from functools import cached_property, lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

# Limits for the per-worker token id cache: number of distinct words, and bytes per word.
REMEMBERED_WORDS = 1 << 20
MAX_CACHED_WORD_BYTES = 48

# Maximum number of uncached words concatenated into one tokenizer input.
WORDS_PER_TEXT = 128

_TRAILING_PUNCTUATION = ",.\n"
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts. The ids of text i are ``ids[bounds[i] : bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray


class TokenizerFile(NamedTuple):
    """The contents of a tokenizer file, serialized with each task so executors do not need a local copy."""

    name: str
    content: bytes

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read a tokenizer file from a local path on the driver."""
        if Path(path).suffix not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        return cls(Path(path).name, Path(path).read_bytes())


def _concat_ids(id_lists: list[list[int]]) -> EncodedBatch:
    return EncodedBatch(
        np.fromiter(chain.from_iterable(id_lists), np.uint32),
        np.cumsum([0, *map(len, id_lists)]),
    )


def _byte_lookup_table(byte_set: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes in ``byte_set`` to 1 and all others to 0."""
    return bytes(byte in byte_set for byte in range(256))


_LETTERS = _byte_lookup_table(string.ascii_letters.encode())
_CLOSERS = _byte_lookup_table(_TRAILING_PUNCTUATION.encode())


def _byte_mask(data: bytes, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(lookup_table), bool)


def _concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and their offsets (each start, then the final end). Texts must not be null."""
    list_array = pa.LargeListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return (
        pc.binary_join(list_array, b"")[0].as_py(),
        np.r_[0, pc.binary_length(texts).to_numpy().cumsum()],
    )


class JsonEncoder:
    """A tokenizer that splits text into pre-tokens using local context and encodes each one independently."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # No special tokens are added, so the post-processor would only trim offsets.
        self._tokenizer.post_processor = None
        vocabulary = self._tokenizer.get_vocab()
        self.id_limit = max(vocabulary.values()) + 1

        added_tokens = list(self._tokenizer.get_added_tokens_decoder().values())
        self._reach = 8 + max((len(token.content) for token in added_tokens), default=0)
        self._splits_at_words = self._is_plain_byte_level() and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or set(token.content) & set(f" {_TRAILING_PUNCTUATION}")
            for token in added_tokens
        )
        # A byte only counts as a word start if it cannot begin whitespace or an added token.
        ambiguous = b"\xc2\xe1\xe2\xe3" + bytes(
            token.content.encode()[0] for token in added_tokens
        )
        self._word_openers = _byte_lookup_table(
            bytes(byte for byte in range(0x21, 0x100) if byte not in ambiguous)
        )
        self._remembered = _WORD_IDS_SCHEMA.empty_table()
        # In a byte-level vocabulary, each character of a token represents one byte.
        self._token_bytes = np.zeros(self.id_limit, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token in added_tokens:
            self._token_bytes[vocabulary[token.content]] = len(token.content.encode())

    def _is_plain_byte_level(self) -> bool:
        """Return whether this is a standard byte-level BPE tokenizer whose tokens reproduce the input bytes exactly."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(model.token_to_id, ByteLevel.alphabet())
        )

    def _library_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Return the same ids as ``tokenizers``. If words tokenize independently, encode each distinct word once."""
        if not self._splits_at_words:
            return _concat_ids(self._library_ids(texts.to_pylist()))
        data, text_bounds = _concat_texts(texts)
        word_bounds = self._certain_cuts(data, text_bounds)
        buffers = [None, pa.py_buffer(word_bounds.astype(np.int32)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        return EncodedBatch(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, text_bounds)],
        )

    def _opens_word(self, data: bytes) -> np.ndarray:
        """Return a mask over offsets 0 to ``len(data)``, true at each space that is followed by a word start."""
        mask = np.zeros(len(data) + 1, bool)
        mask[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & _byte_mask(
            data, self._word_openers
        )[1:]
        return mask

    def _certain_cuts(self, data: bytes, text_bounds: np.ndarray) -> np.ndarray:
        """Return offsets where the byte-level pre-tokenizer always splits: at a leading space, and after a word."""
        is_boundary = self._opens_word(data)
        # A trailing space in one text is not the leading space of the next text's first word.
        is_boundary[text_bounds - 1] = False
        is_boundary[1:-1] |= (
            _byte_mask(data, _LETTERS)[:-1] & _byte_mask(data, _CLOSERS)[1:]
        )
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Look up ids for distinct words, encoding cache misses. The Arrow cache uses a quarter of a dict's memory."""
        indices = pc.index_in(self._remembered["word"], words)
        cached_chunks = self._remembered["ids"].filter(indices.is_valid()).chunks
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(words)), hits, assume_unique=True)
        new_words = words.take(misses)
        new_entries = pa.table(
            [new_words, self._first_encoding(new_words)], schema=_WORD_IDS_SCHEMA
        )
        self._remember(
            new_entries.filter(
                pc.less_equal(pc.binary_length(new_words), MAX_CACHED_WORD_BYTES)
            )
        )
        ids = pa.chunked_array(
            cached_chunks + new_entries["ids"].chunks,
            _WORD_IDS_SCHEMA.field("ids").type,
        ).combine_chunks()
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _first_encoding(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words, concatenating them wherever the tokenizer is guaranteed to split them again.

        The tokenizer is faster on one long text than on many short ones.
        """
        data, word_bounds = _concat_texts(words)
        starts = word_bounds[:-1]
        joinable = self._opens_word(data)[starts] & (np.diff(word_bounds) > 1)
        joinable[::WORDS_PER_TEXT] = False
        texts = (
            data[start:stop].decode()
            for start, stop in pairwise([*starts[~joinable].tolist(), len(data)])
        )
        ids = np.fromiter(
            chain.from_iterable(self._library_ids([text])[0] for text in texts),
            np.uint32,
        )
        bounds = np.searchsorted(self._token_bytes[ids].cumsum(), word_bounds, "right")
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids)

    def _remember(self, new_entries: pa.Table) -> None:
        """Add entries to the cache. When it is full, evict the newest quarter, as frequent words tend to come first."""
        if len(self._remembered) > REMEMBERED_WORDS:
            self._remembered = self._remembered.slice(0, REMEMBERED_WORDS * 3 // 4)
        self._remembered = pa.concat_tables([self._remembered, new_entries])

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return the chunk's token count and a map from pre-token start offsets to the number of preceding tokens.

        No merge crosses these boundaries, and splitting after one is independent of the preceding text. Boundaries near
        the end of the chunk are excluded because later text could move them, e.g. by completing a special token.
        """
        encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
        limit = len(chunk.rstrip()) - self._reach
        transitions = zip(encoding.offsets[1:], pairwise(encoding.word_ids))
        return len(encoding), {
            start: n_tokens
            for n_tokens, ((start, _), (prev_word_id, word_id)) in enumerate(
                transitions, 1
            )
            if word_id != prev_word_id and self._reach <= start <= limit
        }


class PieceEncoder:
    """A SentencePiece tokenizer, which encodes each text as a whole."""

    _REACH = 8

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        self.id_limit = self._model.get_piece_size()

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode the texts to SentencePiece token ids."""
        return _concat_ids(self._model.encode(texts.to_pylist(), num_threads=1))

    @cached_property
    def _pieces(self) -> list[str]:
        """The piece for each id. Empty for byte-fallback tokens, which represent out-of-vocabulary characters."""
        return [
            "" if self._model.is_byte(id_) else self._model.id_to_piece(id_)
            for id_ in range(self.id_limit)
        ]

    @cached_property
    def _joinable(self) -> set[tuple[str, str]]:
        return {pair for piece in self._pieces for pair in pairwise(piece)}

    def stable_boundaries(self, chunk: str) -> tuple[int, dict[int, int]]:
        """Return the chunk's token count and a map from offsets no piece can span to the number of preceding tokens."""
        encoding = self._model.encode(chunk, return_type="offset_mapping")
        limit = len(chunk.rstrip()) - self._REACH
        transitions = zip(
            encoding["offsets"], pairwise(self._pieces[id_] for id_ in encoding["ids"])
        )
        return len(encoding["ids"]), {
            end: n_tokens
            for n_tokens, ((start, end), (piece, next_piece)) in enumerate(
                transitions, 1
            )
            if start < end
            and (piece[-1:], next_piece[:1]) not in self._joinable
            and self._REACH <= end <= limit
        }


@lru_cache(maxsize=1)
def encoder_for(file: TokenizerFile) -> JsonEncoder | PieceEncoder:
    """Return the encoder for a tokenizer file, cached per Python worker."""
    return (
        JsonEncoder(file.content)
        if file.name.endswith(".json")
        else PieceEncoder(file.content)
    )
