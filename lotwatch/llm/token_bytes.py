"""Tokenizers whose tokens map to bytes, and helpers to batch-encode texts with each distinct word encoded once."""

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from lotwatch.llm import arrays

SPACE = 0x20
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
ENCODE_BATCH_BYTES = 32 * 1024
# Byte-level vocabularies represent these bytes as their Latin-1 characters, and map the rest to U+0100 and up.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Whether each byte value ends the UTF-8 encoding of a whitespace character. The highest such character is U+3000.
IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [
        chr(codepoint).encode()[-1]
        for codepoint in range(0x3001)
        if chr(codepoint).isspace()
    ],
)


class ByteTokenizer(NamedTuple):
    """A serialized tokenizer, with ``pieces`` mapping each token id to its bytes.

    ``by_word`` is true if no token can span a word and the following space, so words can be encoded independently.
    """

    library: str
    content: bytes
    pieces: pa.Array
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "ByteTokenizer":
        """Load a byte-level Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        return {
            ".json": _load_byte_level_tokenizer,
            ".model": _load_sentencepiece_tokenizer,
        }[Path(path).suffix](Path(path).read_bytes())

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Return a single-threaded function that encodes space-prefixed texts to id lists, adding no special tokens."""
        encode = (
            _build_sentencepiece_encoder(self.content)
            if self.library == "sentencepiece"
            else _build_byte_level_encoder(self.content)
        )

        def encode_texts(texts: pa.Array) -> pa.Array:
            counts, ids = [], [np.empty(0, np.int32)]
            for batch in arrays.iter_text_slices(
                texts.cast(pa.large_string()), ENCODE_BATCH_BYTES
            ):
                encoded = encode(batch.to_numpy(zero_copy_only=False).tolist())
                counts += map(len, encoded)
                ids.append(np.fromiter(chain.from_iterable(encoded), np.int32))
            return pa.LargeListArray.from_arrays(
                arrays.lengths_to_offsets(counts), np.concatenate(ids)
            )

        return encode_texts

    def spell(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        pieces = pa.LargeListArray.from_arrays(
            ids.offsets, self.pieces.take(ids.values)
        )
        return pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))


def _load_byte_level_tokenizer(content: bytes) -> ByteTokenizer:
    config = json.loads(content)
    if (config["decoder"] or {}).get("type") != "ByteLevel":
        raise ValueError("The entries of this tokenizer don't stand for bytes.")
    non_printable = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    to_latin = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    pieces = {
        token_id: token.translate(to_latin).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    pre_tokenizer = config["pre_tokenizer"] or {}
    by_word = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
    )
    piece_table = pa.array(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
        pa.large_binary(),
    )
    return ByteTokenizer(
        "tokenizers",
        content,
        piece_table,
        by_word and all(token["special"] for token in config["added_tokens"]),
    )


def _build_byte_level_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoded.ids
        for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _load_sentencepiece_tokenizer(content: bytes) -> ByteTokenizer:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = [
        (
            bytes.fromhex(token[3:5])
            if model.is_byte(token_id)
            else token.replace(SPACE_MARK, " ").encode()
        )
        for token_id, token in enumerate(model.id_to_piece(list(range(len(model)))))
    ]
    by_word = not any(re.search(rb"[^ ] ", piece) for piece in pieces)
    return ByteTokenizer(
        "sentencepiece", content, pa.array(pieces, pa.large_binary()), by_word
    )


def _build_sentencepiece_encoder(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    """Build an encoder that strips each text's leading space, since SentencePiece adds it back."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: model.encode([text[1:] for text in texts], num_threads=1)


def split_space_prefixed_words(
    texts: pa.Array, *, by_word: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prepend a space to each text and split it into space-prefixed words. Return the words and the count per text.

    Null and empty texts have no words. If ``by_word`` is false, every other text is treated as a single word.
    """
    empty, space = pa.array([b"", b" "], pa.large_binary())
    is_nonempty = arrays.byte_lengths(texts) > 0
    prefixed = pc.binary_join_element_wise(
        empty, texts.filter(is_nonempty).cast(pa.large_binary()), space
    )
    data, lengths = arrays.to_buffers(prefixed)
    offsets = arrays.lengths_to_offsets(lengths)
    is_word_start = np.zeros(len(data), bool)
    if by_word:
        space_idx = np.flatnonzero(data == SPACE)
        is_word_start[space_idx[~IS_WHITESPACE_LAST_BYTE[data[space_idx - 1]]]] = True
        # Keep a trailing space attached to the last word, since SentencePiece would treat it alone as empty text.
        is_word_start[offsets[1:] - 1] = False
    is_word_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_word_start)
    counts = np.zeros(len(texts), np.int64)
    counts[is_nonempty] = np.diff(np.searchsorted(starts, offsets))
    return (
        arrays.from_buffers(
            data, np.diff(starts, append=len(data))
        ).dictionary_encode(),
        counts,
    )
