"""The language of a text: the one whose sample compresses it best.

Each language is a zstandard raw-content dictionary, a sample of text in that language. A text is
compressed with every dictionary; the smallest result wins, and a narrow win is marked as uncertain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.storage import documents
from tabular_learn.llm.words import pieces

#: Labelled documents sampled per language, and letters from the start of each that go into the dictionary.
SAMPLE_DOCS, SAMPLE_CHARS = 96, 1024
SLICE_BYTES = 4096
MIN_MARGIN = 0.02
#: A dictionary does not help to code the few letters of a text below this size. It is appended to
#: pieces of the sample instead, and what it adds to their compressed size counts.
SHORT_BYTES, LEADS, LEAD_BYTES = 256, 8, 2048
_OTHER = re.compile(r"[\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents that nothing learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def language_samples(labelled: DataFrame) -> dict[str, bytes]:
    """One dictionary per value of ``lang``, from columns ``id``, ``text`` and ``lang``.

    Takes the first document by hash in each of ``SAMPLE_DOCS`` bins, and of that its first
    ``SAMPLE_CHARS`` characters, so the driver gets a bounded sample of each language however many
    documents it has.
    """
    draw = F.xxhash64("id")
    rows = labelled.where("lang is not null and text is not null").select("lang", "text", draw.alias("draw"), F.pmod(draw, F.lit(SAMPLE_DOCS)).alias("bin"))
    chosen = rows.groupBy("lang", "bin").agg(F.min("draw").alias("draw"))
    taken = rows.join(F.broadcast(chosen), ["lang", "bin", "draw"]).select("lang", "draw", F.substring("text", 1, SAMPLE_CHARS).alias("part"))
    samples: dict[str, dict[int, str]] = {}
    for lang, number, part in taken.distinct().toLocalIterator():
        samples.setdefault(lang, {})[number] = part
    return {lang: letters(" ".join(parts[n] for n in sorted(parts))).encode() for lang, parts in sorted(samples.items())}


def letters(text: str | None) -> str:
    """Lower-case words with single spaces between them; empty if there is no letter."""
    found = _OTHER.sub(" ", (text or "").lower()).strip()
    return found if any(map(str.isalpha, found)) else ""  # what is left may be signs like ½


class Compressors:
    """Compressed size of a text with each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        import zstandard as z

        self.languages = list(samples)
        settings = z.ZstdCompressionParameters.from_level(3, min_match=4, write_content_size=False, write_dict_id=False)
        self.plain = z.ZstdCompressor(compression_params=settings)
        known = [z.ZstdCompressionDict(s, dict_type=z.DICT_TYPE_RAWCONTENT) for s in samples.values()]
        self.primed = [z.ZstdCompressor(dict_data=d, compression_params=settings) for d in known]
        self.leads = [[s[i * LEAD_BYTES : (i + 1) * LEAD_BYTES] for i in range(LEADS)] for s in samples.values()]
        self.alone = np.array([sum(len(self.plain.compress(lead)) for lead in own) for own in self.leads])

    def sizes(self, text: str) -> np.ndarray:
        """Longer texts are compressed slice by slice, so that the dictionary counts to the end."""
        raw = text.encode()
        if len(raw) < SHORT_BYTES:
            return np.array([sum(len(self.plain.compress(lead + b" " + raw)) for lead in own) for own in self.leads]) - self.alone
        slices = [raw[i : i + SLICE_BYTES] for i in range(0, len(raw), SLICE_BYTES)]
        return np.array([sum(len(c.compress(part)) for part in slices) for c in self.primed])


def languages(docs: DataFrame, samples: dict[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (0 to 1) and ``certain`` (false if
    the runner-up's result is less than 2% larger). Texts that are null or hold no letter get ``und``
    and score 0, as does everything if there are no samples. Between equally good languages the first
    by name wins; repeated rows are treated one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)  # a bounded sample per language
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(shared.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for text in map(letters, piece.column(1).to_pylist()):
                    if not text or not compressors.languages:
                        out.append(("und", 0.0, False))
                        continue
                    sizes = compressors.sizes(text)
                    best = int(sizes.argmin())
                    others = np.delete(sizes, best)
                    certain = not len(others) or others.min() - sizes[best] >= MIN_MARGIN * sizes[best]
                    out.append((compressors.languages[best], float(1 / np.exp(np.maximum(sizes[best] - sizes, -99) / 4).sum()), bool(certain)))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.string(), pa.float64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays([piece.column(0), *columns], ["id", "lang_pred", "score", "certain"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double, certain boolean").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a fixed fifth of them is not learnt from."""
    docs = documents(spark, base_dir)
    known = docs.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text", "lang")
    found = languages(docs, language_samples(known))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "certain")
