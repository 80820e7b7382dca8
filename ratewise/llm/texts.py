"""Computing columns from whole texts in Arrow batches, and the word rules shared by the operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are handed to Python in slices of about this many bytes, so that memory
# follows the longest text and not the number of rows in an Arrow batch.
SLICE_BYTES = 4_000_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Lower-cases A-Z and blanks every ASCII byte that is neither a letter nor a digit.
_ALNUM = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in _LOWER)


def blank_separated_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(_LOWER).split()


def alphanumeric_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_ALNUM).split()


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch, each of one row or of at most ``size`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end


def with_text_columns(docs: DataFrame, text: str, columns: str,
                      setup: Callable[[], Callable[[list], list]], keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``columns`` (DDL) computed from the UTF-8 bytes of each text.

    ``setup`` runs once per task and returns the function that maps a list of
    texts (bytes, or None) to one list or array per new column. Columns of
    ``docs`` with the same names are replaced. Without ``keep_text``, the texts
    themselves are left behind in Python, which saves their way back.
    """
    added = T.StructType.fromDDL(columns)
    kept = docs.drop(*[f.name for f in added if f.name.lower() != text.lower()])
    returned = [f for f in kept.schema if keep_text or f.name.lower() != text.lower()]
    schema = T.StructType(returned + list(added))
    types = [to_arrow_type(f.dataType) for f in added]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = setup()
        for batch in batches:
            for part in slices(batch, text):
                new = values(part.column(text).cast(pa.binary()).to_pylist())
                arrays = [pa.array(v, type=t) for v, t in zip(new, types)]
                yield pa.RecordBatch.from_arrays([part.column(f.name) for f in returned] + arrays, names=schema.names)

    return kept.mapInArrow(compute, schema)
