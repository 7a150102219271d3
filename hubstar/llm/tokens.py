"""Exact tokenizing at the speed of a dictionary.

Byte-level tokenizers encode a text in one pass of compiled code. For word
tokenizers, which drop white space, a text is cut at white space, and each
piece is encoded once per Python worker and then looked up. The ids are those
that the tokenizers library gives for the whole text.

The tokenizer's definition (a few MB, independent of the data) is read by
Spark's driver and broadcast, so executors need no access to its file.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tiktoken._tiktoken import CoreBPE

#: White space as Unicode defines it, without the four separators U+001C to U+001F that Python adds.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A run of other characters with the one space before it, or white space up to that space.
PIECE = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")

#: Pieces that a worker remembers, in about 120 MB; it starts anew beyond that, so memory stays bounded.
REMEMBERED = 600_000

#: Latin letters, and the ASCII signs that part words; the apostrophe is not among them, as "'s" is a token of its own.
LETTERS, SIGNS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff", r"!-&(-/:-@\[-`{-~"

#: Pieces made of letters and signs, and the parts into which a word tokenizer splits them before it merges bytes.
MIXED = re.compile(f"[{LETTERS}{SIGNS}]+")
PART = re.compile(f"[{LETTERS}]+|[{SIGNS}]+")

#: The usual split of byte-level tokenizers, written so that it never steps back over a run.
SPLIT = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")

#: Separators that Python alone takes for white space, and runs of white space too long for ``SPLIT``.
SEPARATOR, LONG = re.compile(r"[\x1c-\x1f]"), re.compile(r"\s\s{999}")

#: How byte-level models spell bytes: printable ones of Latin-1 as they are, the others from U+0100 on.
SPELLED = {b: b for b in (*range(33, 127), *range(161, 173), *range(174, 256))}
SPELLED |= {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in SPELLED)}

_encoders: dict[int, PieceEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the definition of a tokenizer (.json of the tokenizers library)."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def merges(definition: str) -> tuple[CoreBPE, bytes]:
    """The byte merges of a tokenizer as a fast encoder, and the byte that closes a word, if any.

    Its vocabulary lists merged strings in the order of their merges. A mark at
    the end of words becomes the byte 0xFF, which UTF-8 text never holds.
    """
    model = json.loads(definition)["model"]
    mark = model["end_of_word_suffix"] or ""
    byte = {chr(c): b for b, c in SPELLED.items()}
    ranks = {}
    for token, rank in model["vocab"].items():
        closed = bool(mark) and token.endswith(mark)
        spelled = token.removesuffix(mark) if closed else token
        if all(c in byte for c in spelled) and not token.startswith("<|"):
            ranks[bytes(byte[c] for c in spelled) + b"\xff" * closed] = rank
    return CoreBPE(ranks, {}, SPLIT), b"\xff" if mark else b""


class PieceEncoder(dict):
    """Encodes texts with a byte-level BPE of the usual split, or a word BPE that drops white space and case.

    It is also a mapping from a piece (see ``PIECE``; words come without the
    space before them if the tokenizer drops it) to the bytes of its ids, an
    array of ``kind``. A piece is encoded when it is first asked for.
    Tokenizers of other kinds encode every text with the library.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.merges, self.end = merges(definition)
        self.fast = True
        samples = ["Word (word)... \u00c9t\u00e9\n\n na\u00efve  12 it's"]
        self.fast = self.encode(samples)[0].tobytes() == self._whole(samples[0])

    def _bytes(self, ids: list[int]) -> bytes:
        return array(self.kind.char, ids).tobytes()

    def _whole(self, text: str) -> bytes:
        return self._bytes(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids)

    def _text(self, text: str) -> bytes:
        if not self.fast or "<|" in text or (SEPARATOR if self.end else LONG).search(text):
            return self._whole(text)  # "<|" may begin an added token
        if self.end:
            return b"".join(map(self.__getitem__, text.split()))
        return self._bytes(self.merges.encode_ordinary(text))

    def __missing__(self, piece: str) -> bytes:
        if not self.end:
            ids = self._text(piece)
        elif piece.isascii() and piece.isalpha():
            ids = self._bytes(self.merges.encode_single_piece(piece.lower().encode() + self.end))
        elif MIXED.fullmatch(piece):
            parts = [p.encode() + self.end for p in PART.findall(piece.lower())]
            ids = self._bytes([i for p in parts for i in self.merges.encode_single_piece(p)])
        else:
            ids = self._whole(piece)
        self[piece] = ids
        return ids

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as arrays of ``kind``."""
        self.forget()
        return [np.frombuffer(self._text(t), self.kind) for t in texts]

    def forget(self) -> None:
        """Start anew if more pieces are remembered than ``REMEMBERED``."""
        if len(self) > REMEMBERED:
            self.clear()


def encoder(definition: Broadcast) -> PieceEncoder:
    """This worker's encoder; it outlives the task, and so do the pieces it remembers."""
    key = hash(definition.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition.value)
    return _encoders[key]
