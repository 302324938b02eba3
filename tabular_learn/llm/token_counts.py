"""Tokens per document by a byte-pair vocabulary compiled to a finite-state transducer.

The pieces of a text are those of the greedy merges exactly if each two neighbours, merged on their
own, give the same two pieces. So the last piece of every prefix follows from the pieces before it,
and a state needs to remember only the unfinished pieces that are still possible. A transition's
output says by how much one more character changes the number of tokens.

No piece reaches over the start of a run of spaces, so every run begins in the start state again.
A chunk of text therefore maps any state to the same one beyond its first such place: it is
described by an open head, a count and an open tail, and these descriptions can be combined in any
grouping. Texts of any length are counted chunk by chunk.
"""

from __future__ import annotations

import gc
import os
import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.machines import Machine, Memo
from tabular_learn.llm.storage import documents
from tabular_learn.llm.words import pieces

SPACE = "▁"  # how the vocabulary writes a space
CHUNK_CHARS = 1 << 20
_NEVER = float("-inf")
_CUT = re.compile(f"[^ {SPACE}][ {SPACE}]")  # a run of spaces starts after its first character


def merged(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """The pieces after all merges by falling score, leftmost first among equals, and the last two merged."""
    parts, last = list(text), None
    while True:
        pairs = enumerate(map("".join, zip(parts, parts[1:])))
        options = [(scores[both], -i) for i, both in pairs if both in scores]
        if not options:
            return parts, last
        at = -max(options)[1]
        last = parts[at], parts[at + 1]
        parts[at : at + 2] = ["".join(last)]


class Tokenizer:
    """Counts the pieces of texts for a vocabulary of pieces and their scores."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.letters = {p for p in scores if len(p) == 1}
        self.begun = {p[:k] for p in scores for k in range(1, len(p))}
        found = {p: merged(p, scores) for p in scores}
        self.halves = {p: last for p, (parts, last) in found.items() if len(parts) == 1}  # null for letters
        late = [p for p, last in self.halves.items() if last and any(scores[p] >= scores[h] for h in last if len(h) > 1)]
        self.unordered = {*late, *"".join(late)}  # pieces no worse than their halves, and their letters
        self.apart = lru_cache(maxsize=1_000_000)(self._apart)
        self.machine = Machine((("", None, 0),), self._step)
        self.tokens = Memo(self._run)
        alone = "" if any("\n" in p for p in scores) else "\n"  # lines are cut too if no piece has line feeds
        self.stretches = re.compile(f"[ {SPACE}]+[^ {SPACE}{alone}]*|[^ {SPACE}{alone}]+" + (f"|{alone}+" if alone else ""))

    def _apart(self, left: str | None, right: str) -> bool:
        """Whether ``right`` is one piece and stays apart from the piece ``left``.

        Both pieces are taken apart again from the last merge back, as far as their ends at the
        border are concerned. They don't stay apart if two such ends would have been merged before
        one of them went into a larger piece.
        """
        if right not in self.halves:
            return False
        if left is not None and ({left, right} & self.unordered or {left[-1], right[0]} <= self.unordered):
            return merged(left + right, self.scores)[0] == [left, right]
        scores, left_end, right_end = self.scores, _NEVER, _NEVER  # the scores at which either end is used up
        while left is not None:
            both = scores.get(left + right)
            if both is not None and both > left_end and both >= right_end:
                return False
            a, b = self.halves[left], self.halves[right]
            if b and (not a or scores[right] <= scores[left]):
                right_end, right = scores[right], b[0]
            elif a:
                left_end, left = scores[left], a[1]
            else:
                break
        return True

    def _step(self, key: tuple, letter: str) -> tuple[tuple, int]:
        """``key`` holds (unfinished piece, piece before it, tokens up to there less tokens so far)."""
        if letter not in self.letters:  # unknown characters become one token per byte
            return self.machine.start.key, len(letter.encode())
        going, last, change = [], None, 0
        for begun, before, behind in key:
            text = begun + letter
            if text in self.scores and self.apart(before, text):
                last, change = text, behind + 1
            if text in self.begun:
                going.append((text, before, behind))
        if change:
            going = [(text, before, behind - change) for text, before, behind in going]
        going.append(("", last, 0))
        return tuple(going), change

    def _run(self, word: str) -> int:
        """Tokens of a stretch that starts and ends where no piece reaches over."""
        state, total = self.machine.start, 0
        for letter in word.replace(" ", SPACE):
            state, change = state[letter]
            total += change
        return total

    def _count(self, text: str) -> int:
        return sum(map(self.tokens.__getitem__, self.stretches.findall(text)))

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """A chunk as (open head, tokens between, open tail); the count is null if it has no certain cut."""
        cuts = [m.start() + 1 for m in _CUT.finditer(text)]
        if not cuts:
            return text, None, ""
        return text[: cuts[0]], self._count(text[cuts[0] : cuts[-1]]), text[cuts[-1] :]

    def joined(self, a: tuple, b: tuple) -> tuple:
        """The description of two neighbouring chunks together; the grouping of such steps is free."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self._count(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str | None, size: int = CHUNK_CHARS) -> int:
        """Number of tokens of a whole text; none for null and empty text."""
        if not text:
            return 0
        text = " " + text
        if len(text) <= size:
            return self._count(text)
        head, between, tail = reduce(self.joined, (self.chunk(text[i : i + size]) for i in range(0, len(text), size)))
        return self._count(head) + (between or 0) + self._count(tail)


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a byte-pair ``.model`` file with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = (model.is_control, model.is_byte, model.is_unknown, model.is_unused)
    return {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not any(f(i) for f in special)}


_tokenizers: dict[int, Tokenizer] = {}  # compiled machines outlive a task


def token_counts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text, without begin and end tokens.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``. Null and empty texts
    have none. The vocabulary is read where this is called and sent to the executors; its size does
    not depend on the data.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_path))
    name = hash((os.path.abspath(model_path), os.getpid()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(name) or _tokenizers.setdefault(name, Tokenizer(vocabulary.value))
        gc.disable()  # the compiled states are kept anyway, and searching them for garbage takes a sixth of the time
        try:
            for batch in batches:
                for piece in pieces(batch, "text"):
                    texts = piece.column(1)
                    n = pa.array([tokenizer.count(t) for t in texts.to_pylist()], pa.int64())
                    size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                    yield pa.RecordBatch.from_arrays([piece.column(0), size, n], ["id", "n_bytes", "n_tokens"])
        finally:
            gc.enable()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def document_token_counts(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document for the 32,000-piece vocabulary in ``$TOKENIZER_DIR``."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(documents(spark, base_dir), path).withColumn("over_limit", F.col("n_tokens") > 4096)
