"""Public tokenizers inside tasks, with the ids of repeated words kept.

Vocabulary files are read from a folder that every worker can open: the one
given, or the one that TOKENIZER_DIR names on the worker.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetpulse.llm.words import Words, numbered, spread

#: How byte-level BPE splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: A space that no visible character follows: a cut before it could change the ids.
LOOSE_SPACE = r" ([\s\pZ\x0b\x1c-\x1f\x{85}]|$)|\x00"
LONGEST_KEPT = 48


class WordCodes(dict):
    """Word -> its ids as 32-bit bytes; emptied when it is full."""

    def __init__(self, encode: Callable[[str], list[int]], limit: int = 400_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, word: str) -> bytes:
        codes = array("I", self.encode(word)).tobytes()
        if len(word) <= LONGEST_KEPT:
            if len(self) >= self.limit:
                self.clear()
            self[word] = codes
        return codes


def vocabulary_path(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def byte_bpe(folder: str | None):
    """The 50k byte-level BPE."""
    import tiktoken

    with open(vocabulary_path(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=2)
def _byte_bpe(folder: str | None) -> WordCodes:
    bpe = byte_bpe(folder)
    return WordCodes(lambda word: bpe.encode(word, allowed_special="all") if END_OF_TEXT in word
                     else bpe.encode_ordinary(word))


@lru_cache(maxsize=2)
def byte_bpe_sizes(folder: str | None) -> np.ndarray:
    """Bytes that each id stands for."""
    bpe = byte_bpe(folder)
    return np.array([len(bpe.decode_single_token_bytes(i)) for i in range(bpe.n_vocab)])


def learn(known: WordCodes, words: list[str], folder: str | None) -> None:
    """Adds the short words with a leading space that `known` lacks.

    They are encoded as one text, which costs less than a call for each, and cut where each word's bytes
    end. If that text could be split elsewhere than at its spaces, they are left to be encoded apart."""

    def new() -> list[str]:
        return [word for word in words if word[:1] == " " and len(word) <= LONGEST_KEPT and word not in known]

    added = new()
    if len(known) + len(added) > known.limit:
        known.clear()
        added = new()
    text = "".join(added)
    if not text or END_OF_TEXT in text or pc.match_substring_regex(pa.scalar(text), LOOSE_SPACE).as_py():
        return
    ids = byte_bpe(folder).encode_to_numpy(text, disallowed_special=()).astype("<u4")
    ends = np.cumsum([len(word.encode()) for word in added])
    cuts = 4 * (np.searchsorted(np.cumsum(byte_bpe_sizes(folder)[ids]), ends) + 1)
    codes = ids.tobytes()
    known.update(zip(added, [codes[start:end] for start, end in zip([0, *cuts.tolist()], cuts.tolist())]))


def parts_at_spaces(texts: pa.Array, loose: str) -> Words:
    """Texts cut before every space, as numbers; those that match `loose` stay whole."""
    whole = pc.match_substring_regex(texts, loose)
    marked = pc.if_else(whole, texts, pc.replace_substring(texts, " ", "\0 "))
    if pc.any(whole).as_py():
        return numbered(pa.array([[text] if alone else text.split("\0") for text, alone in
                                  zip(marked.to_pylist(), whole.to_pylist())], pa.large_list(pa.large_string())))
    return numbered(pc.split_pattern(marked, "\0"))


def byte_bpe_ids(texts: pa.Array, folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts in the 50k byte-level BPE, joined, and where each text's begin.

    The splitting pattern starts a new part at every space before a visible
    character, so words with their leading space are encoded apart and repeats
    are looked up. Texts with other spaces are encoded in one go.
    """
    words = parts_at_spaces(pc.fill_null(texts.cast(pa.large_string()), ""), LOOSE_SPACE)
    known = _byte_bpe(folder)
    learn(known, words.different, folder)
    return spread(list(map(known.__getitem__, words.different)), words)


@lru_cache(maxsize=2)
def piece_model(folder: str | None):
    """The SentencePiece model with byte fallback."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(folder, "piece_bpe_32k.model"))


@lru_cache(maxsize=2)
def piece_words(folder: str | None) -> WordCodes:
    return WordCodes(piece_model(folder).encode)
