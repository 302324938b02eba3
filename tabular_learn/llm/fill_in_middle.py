"""Fill-in-the-middle training texts: a text cut in three, its parts reordered behind marks.

Marks are set into the text's own buffer where it is cut, and the parts change places by rotation:
two neighbouring blocks trade places when each of them, and then both together, are reversed. The
same three reversals undo it, so the text comes back byte for byte from the output and its form.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabular_learn.llm.storage import documents
from tabular_learn.llm.words import pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Of 100 texts, so many are cut; of 100 cut texts, so many begin with the suffix.
CUT_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
_STEP = 1 << 16


def _reverse(data: np.ndarray, low: int, high: int) -> None:
    """Reverse ``data[low:high]`` in place, exchanging at most ``_STEP`` bytes from both ends at once."""
    while high - low > 1:
        n = min(_STEP, (high - low) // 2)
        left = data[low : low + n][::-1].copy()
        data[low : low + n] = data[high - n : high][::-1]
        data[high - n : high] = left
        low, high = low + n, high - n


def rotate(buffer: bytearray, low: int, border: int, high: int) -> None:
    """Let the neighbouring blocks ``low:border`` and ``border:high`` trade places."""
    data = np.frombuffer(buffer, dtype=np.uint8)
    _reverse(data, low, border)
    _reverse(data, border, high)
    _reverse(data, low, high)


def _starts(text: bytes) -> np.ndarray:
    """The byte at which each code point begins, and the end of the text."""
    data = np.frombuffer(text, dtype=np.uint8)
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


def choices(key: str, seed: int) -> tuple[int, int, int, int]:
    """Four numbers that decide a text's two cuts, whether it is cut, and its form."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return tuple(int(digest[i : i + 8], 16) for i in range(0, 32, 8))


def rearranged(text: bytes, key: str, seed: int = 1) -> tuple[int, str, int | None, int | None, bytes]:
    """Code points of a text, its form, code points of prefix and middle, and the output."""
    starts = _starts(text)
    n = len(starts) - 1
    one, two, cut, order = choices(key, seed)
    if not text or cut % 100 >= CUT_PERCENT or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted((one % (n + 1), two % (n + 1)))
    buffer = bytearray(text)
    for at, mark in ((starts[second], SUFFIX), (starts[first], MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle = int(starts[first]) + len(PREFIX)
    suffix = int(starts[second]) + len(PREFIX) + len(MIDDLE)
    form = "spm" if order % 100 < SUFFIX_FIRST_PERCENT else "psm"
    rotate(buffer, 0 if form == "spm" else middle, suffix, len(buffer))
    return n, form, first, second - first, bytes(buffer)


def restored(output: bytes, form: str) -> bytes:
    """The text that was rearranged into ``output``."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    suffix, behind = output.index(SUFFIX), output.index(PREFIX if form == "spm" else MIDDLE)
    rotate(buffer, suffix, behind, len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.rindex(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _mapped(rows: DataFrame, column: str, result: str, work: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``rows`` without ``column``, with the columns of schema ``result`` that ``work`` makes of them."""
    kept = [f for f in rows.schema if f.name != column]
    schema = StructType(kept + StructType.fromDDL(result).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, column):
                same = [piece.column(piece.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays(same + work(piece), schema.names)

    return rows.mapInArrow(run, schema)


def _binary(piece: pa.RecordBatch, column: str) -> list[bytes]:
    values = piece.column(piece.schema.get_field_index(column)).cast(pa.binary()).to_pylist()
    return [v or b"" for v in values]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", seed: int = 1) -> DataFrame:
    """Rearrange texts for training a model to fill in their middle.

    Returns one row per input row: the id, ``n`` (code points), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. The form is ``psm`` (prefix, suffix, middle, each behind its
    mark), ``spm`` (suffix first) or ``plain`` (the text as it is, and no lengths). Plain are one text
    in ten, empty and null texts (the output is empty) and texts that hold a mark themselves. Cuts
    and form follow from the seed and the id alone: rows that repeat an id and text have equal
    outputs, and rows without an id are treated like the id ``null``. Other columns are ignored. An
    empty table gives an empty result.
    """
    key = F.coalesce(F.col(id_column).cast("string"), F.lit("null")).alias("key")
    rows = docs.select(F.col(id_column).alias("id"), key, F.col(text_column).alias("text"))

    def work(piece: pa.RecordBatch) -> list:
        made = [rearranged(text, key, seed) for key, text in zip(piece.column(1).to_pylist(), _binary(piece, "text"))]
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        arrays = [pa.array([row[k] for row in made], kind) for k, kind in enumerate(types)]
        return arrays[:4] + [arrays[4].cast(pa.string())]

    made = _mapped(rows, "text", "n bigint, form string, prefix_chars bigint, middle_chars bigint, output string", work)
    return made.drop("key").withColumnRenamed("id", id_column)


def with_restored(outputs: DataFrame) -> DataFrame:
    """Put ``restored``, the text before it was rearranged, in the place of ``output``, using ``form``."""

    def work(piece: pa.RecordBatch) -> list:
        forms = piece.column(piece.schema.get_field_index("form")).to_pylist()
        texts = [restored(output, form) for form, output in zip(forms, _binary(piece, "output"))]
        return [pa.array(texts, pa.binary()).cast(pa.string())]

    return _mapped(outputs, "output", "restored string", work)


def document_fill_in_middle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of all documents' outputs, and of the texts restored from them."""
    made = fill_in_middle(documents(spark, base_dir)).withColumn("output_sha256", F.sha2("output", 256))
    found = with_restored(made).withColumn("restored_sha256", F.sha2("restored", 256))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
