"""Turn texts into token ids with a `tokenizers` file, encoding each distinct word only once."""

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

from wattsleuth.llm.batches import (
    binary_from_offsets,
    chunks,
    flatten_bytes,
    lengths_to_offsets,
)
from wattsleuth.llm.words import sliding_byte_windows

ID_TYPE = np.dtype("<u4")
# Use larger chunks than elsewhere, because they benefit more from word deduplication.
ENCODING_CHUNK = {"max_bytes": 8 << 20, "max_rows": 16_384}
MEMORY_BYTES = 80 << 20
LONGEST_REMEMBERED = 32
NO_CUT, CUT_BEFORE, CUT_BETWEEN = range(3)
# The leading bytes of all UTF-8 whitespace characters.
SPACE_LEADS = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
PLAIN_WORD = r"^[ \n]\pL+$"
# How byte-level vocabularies represent a space and a line feed.
SPELLED_SPACES = ("Ġ", "Ċ")
PROBE = "It's one  of the\n\n 12 345 (Tests), in the café. \t End.\nOf it:\n\nx.com "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_encoder(
    spark: SparkSession, path: str
) -> Callable[..., tuple[np.ndarray, np.ndarray]]:
    """Return `Encoder.encode` for use on executors. Only the driver needs the tokenizer file."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def encode(
        texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"].encode(texts, end_id)

    return encode


class Encoder:
    """Caching encoder that matches the tokenizer's whole-text ids, with no special tokens added.

    Common tokenizers never merge across the boundary before a word's leading space, or between a
    letter and following punctuation. Texts are split there, and token ids are cached per word.
    Falls back to encoding whole texts if splitting changes the encoding of a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.record_batch([pa.array([], pa.binary())] * 2, ["word", "ids"])
        config = json.loads(definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._cut_rules = _cut_rules(added_tokens)
        self._suffix = config["model"].get("end_of_word_suffix")
        self._is_edge = _word_boundary_mask(
            self._tokenizer.get_vocab(), self._suffix, added_tokens
        )
        expected_ids = self._tokenizer.encode(PROBE, add_special_tokens=False).ids
        if self.encode(pa.array([PROBE]))[0].tolist() != expected_ids:
            self._cut_rules[:], self._is_edge[:], self._known = (
                NO_CUT,
                False,
                self._known[:0],
            )

    @property
    def remembered_words(self) -> int:
        return len(self._known)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = flatten_bytes(texts)
        rules = self._cut_rules[sliding_byte_windows(data, ">u2")]
        # Ignore byte pairs that span two texts.
        rules[text_offsets[text_offsets > 0] - 1] = NO_CUT
        is_split = np.append(rules == CUT_BEFORE, False) | np.append(
            False, rules == CUT_BETWEEN
        )
        is_split[text_offsets] = True
        word_offsets = np.flatnonzero(is_split)

        words = binary_from_offsets(data, word_offsets).dictionary_encode()
        encoded, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        ids = encoded.view(ID_TYPE)
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, encoding only the cache misses."""
        if self._known.nbytes > MEMORY_BYTES:
            # Frequent words tend to be cached first, so evict the newer half.
            self._known = self._known[: len(self._known) // 2]
        indices = pc.index_in(self._known["word"], unique_words)
        cached_ids = self._known["ids"].filter(indices.is_valid())
        hits = indices.drop_null()
        misses = np.delete(np.arange(len(unique_words)), hits.to_numpy())

        matches = pc.match_substring_regex(
            unique_words.take(misses).view(pa.string()), PLAIN_WORD
        )
        is_plain = matches.to_numpy(zero_copy_only=False) & self._is_edge.any()
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        new_words = unique_words.take(misses)
        plain_words = new_words[: is_plain.sum()]
        other_words = new_words[is_plain.sum() :]
        id_chunks = [
            self._encode_plain(plain_words[rows])
            for rows in chunks(plain_words, 1 << 12)
        ]
        id_chunks += [
            self._encode_words(other_words[rows])
            for rows in chunks(other_words, 1 << 12)
        ]
        ids = pa.concat_arrays([cached_ids, *id_chunks])
        new_entries = pa.record_batch(
            {"word": new_words, "ids": ids[len(cached_ids) :]}
        )
        is_cacheable = pc.less_equal(pc.binary_length(new_words), LONGEST_REMEMBERED)
        self._known = pa.concat_batches([self._known, new_entries.filter(is_cacheable)])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words as one concatenated text, a fast path for `_encode_words`.

        Each word has at least one boundary token. If each has exactly one, those delimit the ids;
        otherwise this falls back to `_encode_words`.
        """
        text = flatten_bytes(words)[0].tobytes().decode()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        boundaries = np.flatnonzero(self._is_edge[ids])
        if len(boundaries) != len(words):
            return self._encode_words(words)
        offsets = (
            np.append(0, boundaries + 1)
            if self._suffix
            else np.append(boundaries, len(ids))
        )
        return binary_from_offsets(ids, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return binary_from_offsets(
            np.array(encoding.ids, ID_TYPE), lengths_to_offsets(lengths)
        )


def _word_boundary_mask(
    vocab: dict[str, int], suffix: str | None, added_tokens: list[str]
) -> np.ndarray:
    """Return a mask of the ids that end a word if the model has a `suffix`, or else start one.

    The mask is all false if an added token could occur among plain words and hide a boundary.
    """
    is_boundary = np.zeros(max(vocab.values()) + 1, bool)
    if not any(
        all(c.isalpha() or c.isspace() for c in token) for token in added_tokens
    ):
        for token, token_id in vocab.items():
            is_boundary[token_id] = (
                token.endswith(suffix) if suffix else token.startswith(SPELLED_SPACES)
            )
    return is_boundary


def _cut_rules(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table with the split rule for every pair of adjacent bytes."""
    rules = np.full((256, 256), NO_CUT, np.uint8)
    rules[[*b" \n"]] = CUT_BEFORE
    rules[:, SPACE_LEADS] = NO_CUT
    rules[np.ix_([*string.ascii_letters.encode()], [*string.punctuation.encode()])] = (
        CUT_BETWEEN
    )
    for first, *rest in map(str.encode, added_tokens):
        rules[:, first] = rules[[first, *rest][:-1], rest] = NO_CUT
    return rules.ravel()
