"""Vectorised word and window hashing over UTF-8 bytes, shared by the corpus operators.

A word is a run of bytes that are not ASCII white space. Hashes are 64 bits
wide, do not depend on the process or machine, and are computed for a whole
text at once without a Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Gaps for comparisons that look past punctuation: all ASCII but letters and digits.
LETTER_GAPS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODE = np.random.default_rng(20240131).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x5851F42D4C957F2D
_SEGMENT = 1 << 20

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 1 << 16)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverse_powers")):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Words:
    """The words of one text: hashes with the byte offsets where each starts and ends."""

    __slots__ = ("hashes", "starts", "ends", "prefixes")

    def __init__(self, hashes, starts, ends, prefixes=()):
        self.hashes, self.starts, self.ends, self.prefixes = hashes, starts, ends, prefixes

    def __len__(self) -> int:
        return len(self.hashes)


def _segments(gap: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text at gaps, so that working memory does not grow with its length."""
    n, at = len(gap), 0
    while n - at > _SEGMENT:
        cut = np.flatnonzero(gap[at + _SEGMENT:])
        if not len(cut):
            break
        end = at + _SEGMENT + int(cut[0])
        yield at, end
        at = end
    yield at, n


def split_words(data: bytes, lower: bool = False, gaps: np.ndarray = SPACE,
                prefix_bytes: tuple[int, ...] = ()) -> Words:
    """Hash the words of a UTF-8 text.

    ``gaps`` says which byte values separate words. ``prefix_bytes`` asks for
    hashes of the first bytes of each word too (0 for words that are not longer).
    """
    raw = np.frombuffer(data, np.uint8)
    gap = gaps[raw]
    parts = []
    for a, z in _segments(gap):
        inside = np.empty(z - a + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(gap[a:z], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        power, inverse = _powers_up_to(z - a + 1)
        codes = _BYTE_CODE[_LOWER[raw[a:z]] if lower else raw[a:z]]
        sums = np.zeros(z - a + 1, np.uint64)
        np.cumsum(codes * power[:z - a], out=sums[1:])
        unshift = inverse[starts]
        hashes = mix((sums[ends] - sums[starts]) * unshift)
        prefixes = [np.where(ends - starts > k, mix((sums[np.minimum(starts + k, z - a)] - sums[starts])
                                                    * unshift + np.uint64(k)), np.uint64(0))
                    for k in prefix_bytes]
        parts.append((hashes, starts + a, ends + a, prefixes))
    if len(parts) == 1:
        return Words(*parts[0])
    return Words(*(np.concatenate([p[i] for p in parts]) for i in range(3)),
                 [np.concatenate([p[3][k] for p in parts]) for k in range(len(prefix_bytes))])


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` neighbouring words; empty if the text is shorter."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def utf8_values(column: pa.Array) -> list[bytes]:
    """Texts of an Arrow column as UTF-8 bytes; null counts as empty."""
    return [v or b"" for v in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that what a task builds from them stays small beside the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def release_memory() -> None:
    """Give unused memory back to the system when a task ends, as its Python process lives on for the next ones."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # there with the GNU C library only
    if trim:
        trim(0)


def annotate(docs: DataFrame, text: str, fields: str,
             fn: Callable[[list[bytes]], dict[str, list]]) -> DataFrame:
    """Columns ``row`` (the whole input row) and ``found`` (what ``fn`` gives for its text).

    Keeping the input row as one struct avoids a join back to the documents,
    and input columns may have any names.
    """
    found = T.StructType.fromDDL(fields)
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("found", found)])
    from pyspark.sql.pandas.types import to_arrow_type

    kinds = {f.name: to_arrow_type(f.dataType) for f in found.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            got = fn(utf8_values(batch.column(1)))
            columns = [pa.array(got[name], type=kind) for name, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.StructArray.from_arrays(columns, names=list(kinds))],
                names=["row", "found"])
        release_memory()

    packed = docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").cast("string").alias("text"))
    return packed.mapInArrow(run, schema)


def beside(annotated: DataFrame) -> DataFrame:
    """The input columns followed by the found ones; a found column replaces an input one of its name."""
    row = annotated.schema["row"].dataType.names
    found = annotated.schema["found"].dataType.names
    return annotated.select(*[F.col(f"row.`{c}`") for c in row if c not in found],
                            *[F.col(f"found.`{c}`") for c in found])


def table_partitions(docs: DataFrame) -> int:
    """Shuffle partitions of the session, for steps that deal rows out by an own key."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
