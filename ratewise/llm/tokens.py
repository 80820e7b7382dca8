"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
import string
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.texts import with_text_columns

# Known pieces per Python worker: about 200 MB when full. Longer pieces are rare, and not kept.
REMEMBERED = 1_000_000
LONGEST = 64
# Texts are encoded together up to so many bytes: the more, the more pieces they share.
TOGETHER_BYTES = 8_000_000
# Letters that no normalisation combines with their neighbours.
_LETTERS = "".join(chr(c) for c in range(256) if chr(c).isalpha() and chr(c) not in "ªµº")
_WORD = re.compile(f"[{_LETTERS}]+")
_LATIN = frozenset(_LETTERS)
# ASCII marks without the apostrophe, which can belong to a word.
_MARKS = string.punctuation.replace("'", "")
_LINE_ENDS = _LATIN.union(_MARKS)


def _as_bytes(numbers: list[int]) -> bytes:
    ids = array("I", numbers)
    if sys.byteorder == "big":
        ids.byteswap()
    return ids.tobytes()


class _Pieces(dict):
    """Ids of pieces that follow a blank, or of those that ``start`` a text or line.

    Unknown ones are encoded when asked for. A word with marks behind it, or two
    words with a line's end between them, are not kept, but put together from their
    parts. This holds for Latin letters, which no normalisation turns into anything else. White space
    that follows a blank has no ids of its own: None.
    """

    def __init__(self, encoder: Encoder, start: bool):
        super().__init__()
        self.encoder = encoder
        self.before, self.blank = ("", "") if start else (" ", encoder.blank)
        self.most = REMEMBERED // 5 if start else REMEMBERED

    def __missing__(self, piece: str) -> bytes | None:
        if self.before and (not piece or piece[0].isspace()):
            return None
        encoder, word = self.encoder, piece.rstrip(_MARKS)
        if len(word) < len(piece) and word[-1:] in _LATIN:
            return self[word] + encoder.starts[piece[len(word):]]
        line, end, rest = piece.partition("\n")
        if (end and encoder.newline is not None and line[-1:] in _LINE_ENDS and rest[:1] in _LATIN
                and "\n" not in rest):
            return self[line] + encoder.newline + encoder.starts[rest]
        if _WORD.fullmatch(piece):
            # One part for the tokenizer's model, which is asked directly: that takes a third of the time.
            ids = _as_bytes([t.id for t in encoder.tokenize(self.blank + piece.translate(encoder.letters))])
        else:
            ids = encoder.encode_directly(self.before + piece)
        if len(piece) <= LONGEST and len(self) < self.most:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    For tokenizers that split at white space and between letters and marks, as
    both byte-level and word-level BPE do, no token crosses these boundaries.
    Pieces between blanks are therefore encoded once and remembered, up to a
    fixed number.
    Texts with other white space after a blank go to the tokenizer whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary_size = self.tokenizer.get_vocab_size()
        # What normalisation and splitting make of single letters, and of a blank before one.
        self.letters = {ord(letter): "".join(self._before_model(letter)) for letter in _LETTERS}
        self.blank = "".join(self._before_model(" a")).removesuffix(self.letters[ord("a")])
        self.tokenize = self.tokenizer.model.tokenize
        # Some tokenizers join a line's end to the marks before it. Then it has no ids of its own.
        apart = all(self._before_model(f"{end}\na") == [*self._before_model(end), *self._before_model("\n"), *self._before_model("a")]
                    for end in ("a", "a."))
        self.newline = self.encode_directly("\n") if apart else None
        self.starts, self.pieces = _Pieces(self, start=True), _Pieces(self, start=False)

    def _before_model(self, text: str) -> list[str]:
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [part for part, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def encode_directly(self, text: str) -> bytes:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return _as_bytes(found.ids)

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0]

    def encode_all(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty. A piece that the texts share is looked up once."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        parts, offsets = split.flatten(), split.offsets.to_numpy()
        follows = np.ones(len(parts), dtype=bool)
        follows[offsets[:-1]] = False
        pieces = parts.filter(pa.array(follows)).dictionary_encode()
        known = pa.array([self.pieces[piece] for piece in pieces.dictionary.to_pylist()], pa.large_binary())
        # Null if any of a text's pieces is.
        rests = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets - np.arange(len(offsets), dtype=np.int32)),
                                                        known.take(pieces.indices)), pa.scalar(b"", pa.large_binary()))
        return [self.encode_directly(texts[i].as_py()) if rest is None else self.starts[first] + rest
                for i, (first, rest) in enumerate(zip(parts.take(pa.array(offsets[:-1])).to_pylist(), rests.to_pylist()))]


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """The encoder of a tokenizer, kept between the tasks of a Python worker."""
    return Encoder(definition)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shared_definition(spark: SparkSession, path: str) -> Broadcast:
    """A tokenizer file (a few MB at most) for all executors, which need no copy of it."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def with_token_counts(docs: DataFrame, tokenizer: str, column: str, text: str = "text") -> DataFrame:
    """``docs`` plus, as ``column``, the ids of each text and one that ends it. Null and empty texts have only that."""
    definition = shared_definition(docs.sparkSession, tokenizer)

    def setup() -> Callable[[list], list]:
        encode = encoder(definition.value).encode_all
        return lambda texts: [[len(ids) // 4 + 1 for ids in encode(pa.array(texts, pa.string()))]]

    return with_text_columns(docs, text, f"`{column}` bigint", setup)
