"""A vocabulary file of `tokenizers` or `sentencepiece`, made ready to encode inside tasks."""

import hashlib
import json
import os
import string
from array import array
from functools import cached_property
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from kerbstone.llm.batches import (
    to_list_array,
    to_string_array,
    get_bytes_and_offsets,
    lookup_indices,
    byte_isin,
    lengths_to_offsets,
    release_memory,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# A worker remembers the ids of this many fragments, in about 35 bytes each.
MAX_CACHED_FRAGMENTS = 690_000

_MAX_CACHED_FRAGMENT_LENGTH = 40
_FRAGMENTS_PER_CALL = 1024
_FRAGMENTS_PER_BLOCK = 2**15
_SPACES = b" \n"
_PUNCTUATION = b".,;:!?"
# UTF-8 lead bytes under which Unicode has white space.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NON_SPACE_BYTES = bytes(
    code for code in range(0x21, 256) if code not in _UNICODE_SPACE_LEAD_BYTES
)


class _FragmentCache:
    """The ids of the fragments seen so far, in blocks of flat arrays rather than two Python objects each."""

    def __init__(self):
        self._blocks: list[tuple[pa.Array, pa.ListArray]] = []

    def find(self, fragments: pa.Array) -> tuple[list[np.ndarray], list[pa.ListArray]]:
        """In matching parts, the places among the distinct `fragments` of those that are known, and their ids."""
        if not self._blocks:
            return [], []
        known, ids = zip(*self._blocks)
        places = np.split(
            lookup_indices(pa.chunked_array(known), fragments),
            np.cumsum([*map(len, known)]),
        )[:-1]
        return [part[part >= 0] for part in places], [
            lists.filter(part >= 0) for lists, part in zip(ids, places)
        ]

    def add(self, fragments: pa.Array, ids: pa.ListArray) -> None:
        """Remember the short ones of these new `fragments`, while there is room."""
        if sum(len(known) for known, _ in self._blocks) >= MAX_CACHED_FRAGMENTS:
            return
        are_short = (
            np.diff(get_bytes_and_offsets(fragments)[1]) <= _MAX_CACHED_FRAGMENT_LENGTH
        )
        block = fragments.filter(are_short), ids.filter(are_short)
        if self._blocks and len(self._blocks[-1][0]) < _FRAGMENTS_PER_BLOCK:
            block = tuple(map(pa.concat_arrays, zip(self._blocks.pop(), block)))
        self._blocks.append(block)


class Tokenizer:
    """Encodes as the vocabulary's library does, without added special tokens, truncation or padding.

    The object holds the file's content, so only the caller's machine needs the file. Broadcast
    it, and each worker keeps its parsed vocabulary and its memo from task to task.
    """

    def __init__(self, path: str | None = None):
        """Load a `.json` or `.model` file; by default `DEFAULT_VOCABULARY` in the folder `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            file.suffix
        )
        if not self._library:
            raise ValueError(f"a vocabulary file ends in .json or .model: {file}")
        self._content = file.read_bytes()
        config = json.loads(self._content) if self._library == "tokenizers" else {}
        self._by_fragments = _supports_fragment_cache(config)
        self._memo = _FragmentCache()
        if self._by_fragments:
            self._token_bytes = _bytes_per_token(config)
            # A special token ends the text before it, and with it a run of spaces that must then stay whole.
            special_starts = bytes(
                token["content"].encode()[0] for token in config["added_tokens"]
            )
            self._word_starts = _NON_SPACE_BYTES.translate(None, special_starts)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_encoder"
        } | {"_memo": _FragmentCache()}

    @property
    def digest(self) -> str:
        """Identifies all that decides the ids: the vocabulary, the library and its version."""
        return hashlib.sha256(
            f"{self._library} {version(self._library)}\n".encode() + self._content
        ).hexdigest()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all `texts`, each followed by `end_id` if given, and each text's offset in them."""
        ids, offsets = (
            self._encode_by_fragments(texts)
            if self._by_fragments
            else self._encode_whole(texts)
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._library == "sentencepiece":
            return _unpack_token_ids(
                [
                    array("I", self._encoder.encode(text)).tobytes()
                    for text in texts.to_pylist()
                ]
            )
        return _unpack_token_ids(
            [self._library_ids(text).tobytes() for text in texts.to_pylist()]
        )

    def _encode_by_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cut where no token can span the cut, and give the library only the fragments it has not seen."""
        data, text_offsets = get_bytes_and_offsets(texts)
        if not len(data):
            return np.array([], np.uint32), text_offsets
        cuts = _fragment_offsets(data.tobytes(), text_offsets, self._word_starts)
        fragments = to_string_array(data, cuts).dictionary_encode()
        slots, lists = self._memo.find(fragments.dictionary)
        is_unseen = np.ones(len(fragments.dictionary), np.bool_)
        for known in slots:
            is_unseen[known] = False
        unseen = np.flatnonzero(is_unseen)
        for first in range(0, len(unseen), _FRAGMENTS_PER_CALL):
            slots.append(unseen[first : first + _FRAGMENTS_PER_CALL])
            lists.append(self._learn(fragments.dictionary.take(slots[-1])))

        in_order = (
            pa.concat_arrays(lists)
            .take(np.argsort(np.concatenate(slots)))
            .take(fragments.indices)
        )
        offsets = in_order.offsets.to_numpy()[np.searchsorted(cuts, text_offsets)]
        return in_order.values.to_numpy(), offsets.astype(np.int64)

    def _learn(self, fragments: pa.Array) -> pa.ListArray:
        """Encode `fragments` in one call, and tell their ids apart by the number of bytes that each stands for."""
        ids = np.frombuffer(self._library_ids(_to_str_list(fragments)), np.uint32)
        lists = to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes.take(ids)),
                get_bytes_and_offsets(fragments)[1],
            ),
        )
        self._memo.add(fragments, lists)
        return lists

    def _library_ids(self, text: str | list[str]) -> array:
        options = {
            "is_pretokenized": isinstance(text, list),
            "add_special_tokens": False,
        }
        return array("I", self._encoder.encode_batch_fast([text], **options)[0].ids)

    @cached_property
    def _encoder(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        if self._library == "sentencepiece":
            return sentencepiece.SentencePieceProcessor(model_proto=self._content)
        # A task owns one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = tokenizers.Tokenizer.from_buffer(self._content)
        encoder.no_truncation()
        encoder.no_padding()
        release_memory()
        return encoder


def _to_str_list(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _unpack_token_ids(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(packed), np.uint32)
    return ids, lengths_to_offsets(
        np.fromiter(map(len, packed), np.int64, len(packed)) // ids.itemsize
    )


def _bytes_per_token(config: dict) -> np.ndarray:
    """A byte-level vocabulary spells each byte as one character. Its added tokens are plain text."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _supports_fragment_cache(config: dict) -> bool:
    """Whether this is a plain byte-level BPE, whose split pattern ends a piece at each of our cuts."""
    splitter = config.get("pre_tokenizer") or {}
    cut_characters = set((_SPACES + _PUNCTUATION).decode())
    return (
        config.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and config["model"].get("type") == "BPE"
        and not any(
            map(
                config["model"].get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["model"]["vocab"].keys()
        >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or cut_characters & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def _fragment_offsets(
    data: bytes, text_offsets: np.ndarray, word_starts: bytes
) -> np.ndarray:
    """Cut between texts, before the last space ahead of a word, and between a letter and a stop."""
    cut = np.zeros(len(data) + 1, np.bool_)
    starts_later_word = np.append(byte_isin(data, word_starts), False)
    starts_later_word[text_offsets] = False
    cut[:-1] = byte_isin(data, _SPACES) & starts_later_word[1:]
    cut[1:-1] |= (
        byte_isin(data, string.ascii_letters.encode())[:-1]
        & byte_isin(data, _PUNCTUATION)[1:]
    )
    cut[text_offsets] = True
    return np.flatnonzero(cut)
