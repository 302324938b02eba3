"""Abusive terms in context, misspelt ones included.

A lexicon of whole words and word beginnings is learnt from labelled documents and kept as a trie.
A Levenshtein automaton for each word of a text runs over the trie and finds the terms within a few
edits. Every find is judged by the words around it: terms between quotation marks, or near words that
report speech, count apart from the others. A logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_learn.llm.language import held_out
from tabular_learn.llm.machines import Machine, Memo
from tabular_learn.llm.storage import documents, stored
from tabular_learn.llm.words import pieces

#: Labelled documents that the lexicon and the model are learnt from, at most.
TRAINING_DOCS = 50_000
MIN_DOCS, MIN_EVIDENCE = 4, 12.0
#: Shortest and longest beginning that can stand for all words that continue it.
MIN_STEM, MAX_STEM = 3, 24
CONTEXT = 6
FEATURES = ["exact", "misspelt", "quoted", "density"]
_TOKEN = re.compile(r"[^\W_]+|[\"“”„«»]")
_MARKS = frozenset("\"“”„«»")
#: Words that report what someone else said.
_REPORTING = frozenset("said says wrote quote quoted called dit écrit sagte schrieb dijo escribió".split())


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Lexicon:
    """Whole words, matched within a few edits, and word beginnings, matched exactly.

    The automaton's state is the set of trie nodes that the letters so far may lead to, each with the
    fewest edits. It is made deterministic as words come up. A node is left once it has cost more
    edits than any term below it allows.
    """

    def __init__(self, words: list[str], stems: list[str]):
        self.stems, self.words = frozenset(stems), frozenset(words)
        self.below: dict[str, set[str]] = {}
        self.most: dict[str, int] = {}  # edits that the terms below a node allow
        for term in self.words | self.stems:
            edits = allowed_edits(term) if term in self.words else 0
            for k in range(len(term) + 1):
                self.most[term[:k]] = max(edits, self.most.get(term[:k], 0))
                if k < len(term):
                    self.below.setdefault(term[:k], set()).add(term[k])
        self.machine = Machine(self._closed({"": 0}), self._step)
        self.found = Memo(self._find)

    def _closed(self, nodes: dict[str, int]) -> tuple:
        """Add what leaving out letters of a term reaches."""
        todo = list(nodes.items())
        while todo:
            node, edits = todo.pop()
            if edits < self.most.get(node, 0):
                for letter in self.below.get(node, ()):
                    if edits < min(self.most[node + letter], nodes.get(node + letter, 3) - 1):
                        nodes[node + letter] = edits + 1
                        todo.append((node + letter, edits + 1))
        return tuple(sorted(nodes.items()))

    def _step(self, key: tuple, letter: str) -> tuple[tuple, int]:
        """Output 1 marks that an exact word beginning is complete."""
        nodes: dict[str, int] = {}

        def reach(node: str, edits: int) -> None:
            if edits <= self.most.get(node, 0) and edits < nodes.get(node, 3):
                nodes[node] = edits

        for node, edits in key:
            below = self.below.get(node, ())
            if letter in below:
                reach(node + letter, edits)
            if edits < self.most.get(node, 0):
                reach(node, edits + 1)
                for other in below:
                    reach(node + other, edits + 1)
        stem = any(edits == 0 and node in self.stems for node, edits in nodes.items())
        return self._closed(nodes), int(stem)

    def _find(self, word: str) -> int:
        """0: no term, 1: a term as it is written, 2: a misspelt term."""
        if word in self.words:
            return 1
        state = self.machine.start
        for letter in word:
            state, stem = state[letter]
            if stem:
                return 1
            if not state.key:
                return 0
        return 2 if any(node in self.words and edits <= allowed_edits(node) for node, edits in state.key) else 0

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Logarithmic counts of exact, misspelt and quoted terms, and the share of words that are terms."""
        tokens = _TOKEN.findall((text or "").lower())
        found = self.found
        hits = [(i, kind) for i, t in enumerate(tokens) if (kind := found[t])]
        counts = [0, 0, 0]
        for i, kind in hits:
            before, after = tokens[max(0, i - CONTEXT) : i], tokens[i + 1 : i + 1 + CONTEXT]
            quoted = _MARKS.intersection(before) and _MARKS.intersection(after) or _REPORTING.intersection(before)
            counts[2 if quoted else kind - 1] += 1
        return *(math.log1p(c) for c in counts), math.sqrt(counts[0] / len(tokens)) if hits else 0.0


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Terms that mark toxic documents, from columns ``text`` and ``toxic``.

    Counts documents per word and label, then per word beginning. A term qualifies if most of its
    documents are toxic and chance does not explain it (log-likelihood ratio). Of qualifying
    beginnings the shortest stands for all that continue it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                seen: Counter = Counter()
                for text, toxic in zip(*(c.to_pylist() for c in piece.columns)):
                    seen.update((w, toxic) for w in set(_TOKEN.findall((text or "").lower())))
                rows = [(w, n * t, n * (1 - t)) for (w, t), n in seen.items()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)] if rows else [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())], ["word", "bad", "good"])

    words = labelled.select("text", "toxic").mapInArrow(count, "word string, bad bigint, good bigint")
    words = stored(words.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")), "word-labels")
    share = labelled.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return Lexicon([], [])
    rate = F.col("bad") / (F.col("bad") + F.col("good"))
    safe = F.greatest(1 - rate, F.lit(1e-12))
    evidence = F.col("bad") * F.log(rate / share) + F.col("good") * F.log(safe / (1 - share))

    def qualifying(counts: DataFrame) -> list[str]:
        good = counts.where((F.col("bad") >= MIN_DOCS) & (rate > 0.8)).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
        return [r.word for r in good.select("word").collect()]  # at most every word of TRAINING_DOCS texts

    begun = F.explode(F.transform(F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM))), lambda k: F.substring("word", F.lit(1), k)))
    stems = words.where(F.length("word") >= MIN_STEM).select(begun.alias("word"), "bad", "good")
    stems = set(qualifying(stems.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))))
    shortest = [s for s in stems if not any(s[:k] in stems for k in range(MIN_STEM, len(s)))]
    return Lexicon(sorted(qualifying(words)), sorted(shortest))


def term_features(docs: DataFrame, lexicon: Lexicon, id_column: str, text_column: str) -> DataFrame:
    terms = docs.sparkSession.sparkContext.broadcast((sorted(lexicon.words), sorted(lexicon.stems)))
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*terms.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                columns = zip(*map(lexicon.features, piece.column(1).to_pylist()))
                yield pa.RecordBatch.from_arrays([piece.column(0), *(pa.array(c, pa.float64()) for c in columns)], ["id", *FEATURES])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every whole text; ``labels`` holds the id and ``toxic`` (0 or 1) of documents to learn from.

    Learns from at most ``TRAINING_DOCS`` labelled documents, chosen by a hash of their id. Returns one
    row per input row: the id, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and the counts behind
    it. Null and empty texts hold no terms and get the model's base score; without labels of both
    kinds every score is the share of toxic labels.
    """
    usable = labels.where(F.col(id_column).isNotNull() & F.col("toxic").isin(0, 1))
    sample = usable.select(F.col(id_column).alias("id"), F.col("toxic").cast("bigint").alias("toxic")).distinct()
    sample = stored(sample.orderBy(F.xxhash64("id"), "toxic").limit(TRAINING_DOCS), "toxic-labels")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = texts.join(F.broadcast(sample), "id")  # at most TRAINING_DOCS rows
    found = stored(term_features(docs, learn_lexicon(labelled), id_column, text_column), "term-counts")
    known = found.join(F.broadcast(sample), "id")
    kinds = known.agg(F.countDistinct("toxic"), F.avg("toxic")).first()
    if kinds[0] == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)
        model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(vectors)
        weights, base = model.coefficients, model.intercept
        logit = sum((F.col(f) * float(w) for f, w in zip(FEATURES, weights)), F.lit(float(base)))
        score = 1 / (1 + F.exp(-logit))
    else:
        score = F.lit(float(kinds[1] or 0.0))
    scored = found.select(F.col("id").alias(id_column), score.alias("score"), *FEATURES)
    return scored.select(id_column, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document; a fixed fifth of them is not learnt from."""
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id")))
    found = toxicity(documents(spark, base_dir), labels)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", *FEATURES)
