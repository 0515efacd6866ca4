"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sunledger.llm import arrays

BUFFER_BYTES = 6 * 2**20

_MAX_KNOWN_WORDS = 2_000_000
_WORDS_PER_CALL = 1024
# A plain word contains only letters that remain letters under every normalisation.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# ASCII punctuation, excluding characters used in contractions and special tokens.
_PUNCTUATION_MARKS = "".join(mark for mark in string.punctuation if mark not in "'<|>")


def resolve_tokenizer_path(
    name: str = "word_bpe_49k.json", folder: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def distribute_encoder(spark: SparkSession, path: str) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a function that gets the worker's cached encoder.

    Executors do not need access to the tokenizer file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Each task has one core, so disable the library's own threading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    A vocabulary with an end-of-word suffix encodes each word independently and drops whitespace.
    In that case, token ids are cached for a bounded number of words for the lifetime of the worker,
    and long texts are encoded in segments. Other vocabularies must encode each text in one piece.
    """

    def __init__(self, definition: str):
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = bool(suffix)
        self._by_part = self._ids_of(f"Éa, Aé{_PUNCTUATION_MARKS}") == self._ids_of(
            f"Éa , aé {_PUNCTUATION_MARKS}"
        )
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [i for token, i in vocabulary.items() if token.endswith(suffix)]
        )
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        if not self._by_word:
            ids = [np.array(self._ids_of(text), "<u4") for text in texts.to_pylist()]
            return np.concatenate(ids), arrays.lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )

        (data, offsets), ids, id_offsets = arrays.flatten_texts(texts), bytearray(), 0
        for start, stop in arrays.iter_segment_bounds(data, BUFFER_BYTES):
            segment_texts = arrays.to_binary_array(
                data, offsets.clip(start, stop)
            ).view(pa.string())
            segment_ids, segment_offsets = self._encode_words(segment_texts)
            ids += segment_ids.data
            id_offsets += segment_offsets
        return np.frombuffer(ids, "<u4"), id_offsets

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = self._two_parts(words.dictionary).dictionary_encode()
        n_cached = len(self._words)
        cache_indices = self._learn(parts.dictionary)[parts.indices.to_numpy()]
        ids, offsets = _gather_ids(self._ids, self._offsets, cache_indices)
        if len(self._words) > _MAX_KNOWN_WORDS:
            self._words, self._offsets = (
                self._words[:n_cached],
                self._offsets[: n_cached + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        ids, offsets = _gather_ids(ids, offsets[::2], words.indices.to_numpy())
        return ids, offsets[word_lists.offsets.to_numpy()]

    def _two_parts(self, words: pa.Array) -> pa.Array:
        """Split each plain word into a lowercase stem and its trailing punctuation.

        This lets "The", "the" and "the," share a cache entry, and only applies if the tokenizer
        normalises words the same way. Any other word is returned unchanged, with an empty second
        part.
        """
        stems = pc.ascii_rtrim(words, _PUNCTUATION_MARKS)
        is_plain = _is_plain_word(stems) & self._by_part
        data, offsets = arrays.flatten_texts(
            pc.if_else(is_plain, pc.ascii_lower(words), words)
        )
        part_offsets = offsets.repeat(2)[1:]
        part_offsets[1::2][is_plain] = (
            offsets[:-1] + pc.binary_length(stems).to_numpy()
        )[is_plain]
        return arrays.to_binary_array(data, part_offsets).view(pa.string())

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Cache any new ``words`` and return each word's cache index. Words must be distinct."""
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = _is_plain_word(words.take(misses))
        misses = np.concatenate((misses[is_plain], misses[~is_plain]))
        n_plain = is_plain.sum()
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        ids, ends = [self._ids], [self._offsets]
        for start in range(0, len(misses), _WORDS_PER_CALL):
            chunk = (
                words.take(misses[start : start + _WORDS_PER_CALL])
                .to_numpy(False)
                .tolist()
            )
            chunk_ids, chunk_ends = self._encode_each(
                chunk, all_plain=start + len(chunk) <= n_plain
            )
            ids.append(chunk_ids)
            ends.append(ends[-1][-1] + chunk_ends)
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(ends)
        return cache_indices

    def _encode_each(
        self, words: list[str], all_plain: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the words and each word's end offset.

        Mapping tokens back to words is slow, so it is skipped when all words are plain and each
        has exactly one end-of-word token.
        """
        if all_plain:
            ids = np.array(self._ids_of(" ".join(words)), "<u4")
            ends = np.flatnonzero(np.isin(ids, self._word_ends, kind="table")) + 1
            if len(ends) == len(words):
                return ids, ends
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return np.array(encoding.ids, "<u4"), np.cumsum(counts)


def _is_plain_word(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
        zero_copy_only=False
    )


def _gather_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the id lists at ``indices`` and return them with their new offsets."""
    starts = offsets[indices]
    counts = offsets[indices + 1] - starts
    return ids[arrays.concat_ranges(starts, counts)], arrays.lengths_to_offsets(counts)
