"""Words of a batch of texts as numbers, so that per-word work is done once for
each different word of the batch."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts taken together: bounds the memory of a task.
ROWS, CHARS = 2_000, 3_000_000


class Words(NamedTuple):
    """`different[codes[starts[i]:starts[i + 1]]]` are the parts of text i."""

    different: list
    codes: np.ndarray
    starts: np.ndarray


def portions(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = CHARS) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of bounded rows and bytes of `text`; a longer one stays whole."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = min(start + ROWS, max(start + 1, int(np.searchsorted(sizes, before + most, "right"))))
            yield batch.slice(start, end - start)
            start = end


def numbered(parts: pa.ListArray) -> Words:
    starts = parts.offsets.to_numpy().astype(np.int64)
    found = parts.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
    return Words(found.dictionary.to_numpy(zero_copy_only=False).tolist(), found.indices.to_numpy(), starts - starts[0])


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of anything but ASCII white space; none for a null."""
    trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = numbered(pc.ascii_split_whitespace(trimmed))
    empty = np.flatnonzero(np.asarray(pc.equal(trimmed, "")))
    if not len(empty):
        return words
    # an empty text splits into one empty part
    sizes = np.diff(words.starts)
    keep = np.ones(len(words.codes), bool)
    keep[words.starts[empty]] = False
    sizes[empty] = 0
    return Words(words.different, words.codes[keep], np.concatenate(([0], np.cumsum(sizes))))


def spread(blobs: list[bytes], words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Joined 32-bit values of every text, and where each text's begin, from those of each different word."""
    values = np.frombuffer(b"".join(blobs), "<u4")
    sizes = np.fromiter(map(len, blobs), np.int64, len(blobs)) // 4
    firsts = np.cumsum(sizes) - sizes
    each = sizes[words.codes]
    ends = np.concatenate(([0], np.cumsum(each)))
    at = np.repeat(firsts[words.codes] - ends[:-1], each)
    at += np.arange(len(at))
    return values[at], ends[words.starts]
