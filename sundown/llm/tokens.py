"""Encode batches of texts with a ``tokenizers`` file, caching token ids to avoid re-tokenizing common words."""

import json
import os
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sundown.llm.batches import TokenizedTexts

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 170_000
WORDS_PER_CALL = 200

# A tokenizer with these steps lowercases its input and treats each run of letters as a word, regardless of context.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin-1 letters, which are stable across Unicode versions and normalization forms, and word-ending punctuation.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION_MARKS = '!"#$%&()*+,-./:;=?@'


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class TokenEncoder:
    """Encodes texts as little-endian 32-bit token ids, without truncation.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``. If the tokenizer encodes words independently,
    the first ``WORD_CACHE_SIZE`` distinct words are cached and only cache misses are tokenized. Any other tokenizer
    receives the texts unchanged.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = {"": b""}
        self._ends_word = _end_of_word_mask(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._ends_word is None:
            return self._encode_each(texts.to_pylist())
        words = TokenizedTexts.of(texts)
        # "Word," is looked up as "word" and ",".
        is_simple_word = pc.match_substring_regex(
            words.vocabulary, f"^[{LETTERS}]+[{PUNCTUATION_MARKS}]*$"
        )
        base_words = pc.if_else(
            is_simple_word,
            pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, PUNCTUATION_MARKS)),
            words.vocabulary,
        )
        punctuation = pc.if_else(
            is_simple_word, pc.utf8_ltrim(words.vocabulary, LETTERS), ""
        )
        ids = pc.binary_join_element_wise(
            self._look_up(base_words), self._look_up(punctuation), b""
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, ids.take(words.codes)), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._remembered.get, unique_words), object, len(unique_words)
        )
        cache_misses = np.flatnonzero(np.equal(ids, None))
        is_alpha = np.asarray(
            pc.match_substring_regex(
                dict_encoded.dictionary.take(cache_misses), f"^[{LETTERS}]+$"
            ),
            bool,
        )
        for indices, encode in (
            (cache_misses[is_alpha], self._encode_together),
            (cache_misses[~is_alpha], self._encode_each),
        ):
            ids[indices] = np.fromiter(
                encode(unique_words[indices].tolist()), object, len(indices)
            )
        self._remembered.update(
            islice(
                zip(unique_words[cache_misses], ids[cache_misses]),
                WORD_CACHE_SIZE - len(self._remembered),
            )
        )
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(
                encode([text], add_special_tokens=False)[0].ids, TOKEN_ID_DTYPE
            ).tobytes()
            for text in texts
        ]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Encode words in batches, since the overhead of a tokenizer call is as high as encoding one word.

        Each word has exactly one end-of-word token, its last, so the output is split after those tokens.
        """
        batches = [
            " ".join(words[start : start + WORDS_PER_CALL])
            for start in range(0, len(words), WORDS_PER_CALL)
        ]
        ids = b"".join(self._encode_each(batches))
        end_offsets = TOKEN_ID_DTYPE.itemsize * (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, TOKEN_ID_DTYPE)]) + 1
        )
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]


def _end_of_word_mask(config: dict) -> np.ndarray | None:
    """Return a mask of the token ids that end a word, or None if the tokenizer does not support per-word encoding."""
    model = config["model"]
    added_tokens = [token["content"] for token in config["added_tokens"]]
    encodes_per_word = (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )
    if not (encodes_per_word and model.get("end_of_word_suffix")):
        return None
    mask = np.zeros(max(model["vocab"].values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(model["end_of_word_suffix"])
        ]
    ] = True
    return mask
