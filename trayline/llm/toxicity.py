"""Toxic passages and a toxicity score for whole documents.

A log-odds ratio with a Dirichlet prior says how much more often a word stands
in documents labelled toxic than in others.  Words that clearly do are the
model's terms.  Within a document a term adds its log-odds and every other word
costs a little; a linear-time scan finds all maximal-scoring segments, which are
the toxic passages.  How high segments score by chance follows an extreme-value
law of the document's length; what exceeds it makes up the score.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trayline.llm.texts import sampled, saved, text_bytes

# ASCII letters in lower case, everything else in ASCII but digits as a blank.
LETTERS = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))
# A document with at least this score is toxic.
TOXIC = 0.3
# Prior weight that even the rarest word has in either class.
LEAST_PRIOR = 0.5

SCORED = "score double, passages array<struct<first_word: int, last_word: int, score: double>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


@dataclass(frozen=True)
class ToxicityModel:
    """``terms``: log-odds by word; ``step``: what any other word costs; ``decay``:
    how fast chance scores thin out (the scale of the extreme-value law)."""

    terms: dict[bytes, float]
    step: float
    decay: float

    def passages(self, words: list[bytes]) -> list[tuple[int, int, float]]:
        """All maximal-scoring segments: first word, last word, score.

        Only terms can begin or end a segment, so the scan steps from term to
        term.  ``best`` holds the candidates with the running total before and
        after each (the linear-time algorithm of Ruzzo and Tompa).
        """
        terms, best, total, last = self.terms, [], 0.0, -1
        for i, word in enumerate(words):
            if word not in terms:
                continue
            total -= self.step * (i - last - 1)
            start, before, last = i, total, i
            total += terms[word]
            while True:
                at = len(best) - 1
                while at >= 0 and best[at][2] >= before:
                    at -= 1
                if at < 0 or best[at][3] >= total:
                    best.append((start, i, before, total))
                    break
                start, before = best[at][0], best[at][2]
                del best[at:]
        return [(start, end, after - before) for start, end, before, after in best]

    def score(self, words: list[bytes], passages: list[tuple[int, int, float]]) -> float:
        """Chance that a harmless text of this length scores lower, 0 without passages.

        Each passage counts by how far it exceeds the best score to expect by
        chance; if none does, the best passage alone counts."""
        if not passages:
            return 0.0
        expected = math.log(len(words))
        excess = [self.decay * score - expected for _, _, score in passages]
        surplus = sum(e for e in excess if e > 0) or max(excess)
        return math.exp(-math.exp(min(-surplus, 700.0)))


def _decay(rates: list[tuple[float, float]], step: float) -> float:
    """The positive root of ``E[exp(decay * score)] = 1`` over harmless words."""
    other = 1 - sum(rate for _, rate in rates)
    low, high = 0.0, 4.0
    for _ in range(60):
        middle = (low + high) / 2
        total = other * math.exp(-middle * step) + sum(rate * math.exp(middle * s) for s, rate in rates)
        low, high = (middle, high) if total < 1 else (low, middle)
    return max(low, 0.1)


def _log_odds(prior: float, toxic: float, harmless: float) -> tuple[Column, Column, Column]:
    """Log-odds ratio of counts ``a`` and ``b`` out of the two totals, its standard
    error and the harmless count with the prior."""
    p = F.lit(prior) * (F.col("a") + F.col("b")) / (toxic + harmless) + LEAST_PRIOR
    a, b = F.col("a") + p, F.col("b") + p
    odds = F.log(a / (toxic + prior - F.col("a"))) - F.log(b / (harmless + prior - F.col("b")))
    return odds, F.sqrt(1 / a + 1 / b), b


def fit(texts: DataFrame, prior: float = 200.0, least_z: float = 2.6, step: float = 0.05,
        sample_rows: int = 20_000) -> ToxicityModel:
    """Learn the terms from ``texts`` with columns ``text`` and ``toxic`` (0 or 1).

    About ``sample_rows`` rows are used, chosen by the hash of ``doc_id`` and text.  Words
    that stand in more toxic documents than their share are candidates.  They
    are then counted by their neighbours: a passage that is copied into many
    documents gives each of its words one context, so it makes none of them a
    term.  ``prior`` is the weight of the Dirichlet prior in words, ``least_z``
    the log-odds ratio that a term needs in standard errors.  Rows without a
    label are not used; without toxic rows the model has no terms.
    """
    labelled = sampled(texts.where("toxic is not null"), sample_rows).select(
        text_bytes("text").alias("text"), F.when(F.col("toxic") == 1, 1).otherwise(0).alias("toxic"))
    labelled = saved(labelled, "labelled-texts")

    @F.arrow_udf("array<binary>")
    def distinct_words(batch: pa.Array) -> pa.Array:
        return pa.array([list(set(words_of(t))) for t in batch.to_pylist()], pa.list_(pa.binary()))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy("word").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b"))

    documents = counted(labelled.select("toxic", F.explode(distinct_words("text")).alias("word")))
    documents = saved(documents, "word-documents")
    toxic, harmless = documents.agg(F.sum("a"), F.sum("b")).first()
    if not toxic or not harmless:
        return ToxicityModel({}, step, 1.0)
    odds, error, _ = _log_odds(prior, toxic, harmless)
    candidates = {bytes(r.word) for r in documents.where("a > 1").where((odds > 1) & (odds > least_z * error))
                  .select("word").collect()}

    @F.arrow_udf("array<struct<word: binary, context: long>>")
    def contexts(batch: pa.Array) -> pa.Array:
        found = []
        for text in batch.to_pylist():
            words = [b"", *words_of(text), b""]
            found.append([{"word": w, "context": xxhash.xxh64_intdigest(words[i] + b" " + words[i + 2]) >> 1}
                          for i, w in enumerate(words[1:-1]) if w in candidates])
        return pa.array(found, pa.list_(pa.struct([("word", pa.binary()), ("context", pa.int64())])))

    uses = labelled.select("toxic", F.explode(contexts("text")).alias("use")).select("toxic", "use.*").distinct()
    odds, error, b = _log_odds(prior, toxic, harmless)
    terms = (counted(uses).where((odds > 1) & (odds > least_z * error))
             .select("word", odds.alias("odds"), (b / harmless).alias("rate")).collect())
    rates = [(t.odds, t.rate) for t in terms]
    return ToxicityModel({bytes(t.word): t.odds for t in terms}, step, _decay(rates, step) if terms else 1.0)


def scored_column(text: str, model: ToxicityModel) -> Column:
    """Struct column with the ``score`` (0 to 1) and toxic ``passages`` of a text."""
    @F.arrow_udf(SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        results = []
        for text in texts.to_pylist():
            words = words_of(text)
            found = model.passages(words)
            results.append({"score": model.score(words, found), "passages": [
                {"first_word": a, "last_word": b, "score": s} for a, b, s in found]})
        passage = pa.struct([("first_word", pa.int32()), ("last_word", pa.int32()), ("score", pa.float64())])
        return pa.array(results, pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))]))

    return scored(text_bytes(text))


def training_rows(documents: DataFrame, labels: DataFrame, content: str = "text") -> DataFrame:
    """Labelled documents outside the held-out quarter, with their column ``content``; of
    repeated labels the largest counts."""
    label = (labels.where(~held_out("doc_id")).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), F.max("quality").alias("quality")))
    return documents.select("doc_id", content).join(label, "doc_id")


def held_out(id_column: str) -> Column:
    """True for the quarter of ids that models never learn from; null ids are not in it."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` and toxic ``passages``.

    Word numbers count from zero.  Null and empty texts score 0.  Repeated rows
    are kept, other columns are not read.
    """
    return documents.select(F.col(id_column), scored_column(text_column, model).alias("found")).select(
        id_column, "found.*")
