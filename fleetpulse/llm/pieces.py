"""SentencePiece encoding and decoding with a vocabulary's own pieces.

An Aho-Corasick automaton over the pieces reads a word once. At each character its
output links name every piece that ends there, longest first, and each relaxes the
best score at that position; following the best pieces back gives the ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetpulse.llm.tokens import WordCodes, parts_at_spaces, piece_model
from fleetpulse.llm.words import portions, spread

SPACE = "▁"
#: Stands for a literal U+2581 while a word is read, as no piece may take it for a space.
LITERAL = "￿"
#: A word can't be cut off where spaces meet, as some pieces hold several.
SEVERAL_SPACES = r"  |\x00"
BYTE_SCORE = -50.0


class Pieces:
    """The automaton and the pieces of a model file."""

    def __init__(self, folder: str | None):
        import ahocorasick

        model = piece_model(folder)
        self.automaton = ahocorasick.Automaton()
        self.bytes_of, self.byte_ids = [], {}
        ranked = model.get_score(model.get_piece_size() - 1) < -100
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.bytes_of.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
                # merge ranks become the log probabilities of a Zipf distribution
                score = -math.log(2 - model.get_score(i)) - 3 if ranked else model.get_score(i)
                self.automaton.add_word(piece, (len(piece), i, score))
        self.automaton.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Ids of the best-scoring pieces; characters without a piece are spelled in bytes."""
        read = word.replace(SPACE, LITERAL).replace(" ", SPACE)
        best, back = [0.0] + [-math.inf] * len(word), [(0, 0)] * (len(word) + 1)
        done = 0
        for end, (length, piece, score) in self.automaton.iter(read):
            while done < end:
                done += 1
                if best[done] == -math.inf:
                    best[done], back[done] = best[done - 1] + BYTE_SCORE, (1, -1)
            total = best[end + 1 - length] + score
            if total > best[end + 1]:
                best[end + 1], back[end + 1] = total, (length, piece)
        for at in range(done + 1, len(word) + 1):
            if best[at] == -math.inf:
                best[at], back[at] = best[at - 1] + BYTE_SCORE, (1, -1)
        ids, at = [], len(word)
        while at:
            length, piece = back[at]
            at -= length
            if piece < 0:
                ids += [self.byte_ids[b] for b in reversed(word[at].encode())]
            else:
                ids.append(piece)
        return ids[::-1]

    def decode(self, ids: list[int]) -> str:
        """The text of ids that `encode_texts` gave: all bytes, less the space put before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=2)
def pieces(folder: str | None) -> Pieces:
    return Pieces(folder)


@lru_cache(maxsize=2)
def _encoded_words(folder: str | None) -> WordCodes:
    return WordCodes(pieces(folder).encode)


def encode_texts(texts: pa.Array, folder: str | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of whole texts, joined, and where each text's begin. A null text counts as empty.

    A space is put before each text, so that first words look like others. No
    piece has a space after another character, so words are encoded apart.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    empty = pa.scalar("", pa.large_string())
    words = parts_at_spaces(pc.binary_join_element_wise(empty, texts, pa.scalar(" ", pa.large_string())), SEVERAL_SPACES)
    return spread(list(map(_encoded_words(folder).__getitem__, words.different)), words)


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ids, n_ids, n_bytes (characters' bytes without a piece) and restored for every row.

    restored tells whether decoding the ids gives the text again. A null text
    counts as empty and gets the id of the leading space alone; other columns are
    ignored; repeated rows are encoded each time.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pieces(tokenizer_dir)
        single = np.zeros(len(known.bytes_of), bool)
        single[list(known.byte_ids.values())] = True
        for batch in portions(batches):
            ids, starts = encode_texts(batch["text"], tokenizer_dir)
            bounds = list(zip(starts.tolist(), starts[1:].tolist()))
            spelled = np.concatenate(([0], np.cumsum(single[ids])))
            restored = [known.decode(ids[a:b].tolist()) == (text or "")
                        for text, (a, b) in zip(batch["text"].to_pylist(), bounds)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32))),
                pa.array(np.diff(starts)), pa.array(np.diff(spelled[starts])), pa.array(restored)],
                ["doc_id", "ids", "n_ids", "n_bytes", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encoded, f"doc_id {kind}, ids array<int>, n_ids long, n_bytes long, restored boolean")
