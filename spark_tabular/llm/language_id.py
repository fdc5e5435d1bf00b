"""Language identification with a sparse multinomial logistic model on character n-grams.

Texts become TF-IDF weights of hashed character n-grams (one to three letters, lower case). The
model is trained with follow-the-regularised-leader steps under an elastic-net penalty, which
leaves most weights at zero, and its probabilities are calibrated with one temperature.

Document frequencies count every labelled document; only the fit itself uses a bounded sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_tabular.llm.common import free_name, read_table

BUCKETS = 1 << 16
#: Characters hashed at once, so that a very long text needs little memory.
SLICE = 1 << 20
UNKNOWN = "und"


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of one to three characters, slice by slice."""
    text = text.lower()
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE + 2].encode("utf-32-le", "replace"), np.uint32)
        last = start + SLICE >= len(text)
        n = len(codes) if last else SLICE
        gram = codes
        for order in range(3):
            if order:
                gram = gram[:-1] * np.uint32(0x01000193) ^ codes[order:]
            yield (gram[:n] * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32)


@dataclass
class LanguageModel:
    """Calibrated weights: one row per n-gram bucket, one column per language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, grams = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            grams += len(buckets)
        logits = (total / grams + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def document_frequency(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each n-gram bucket occurs, over the only column of ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, docs = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch.iloc[:, 0]:
                seen = np.zeros(BUCKETS, bool)
                for buckets in gram_buckets(text):
                    seen[buckets] = True
                found += seen
                docs += 1
        filled = np.flatnonzero(found)
        yield pd.DataFrame({"bucket": np.append(filled, -1), "docs": np.append(found[filled], docs)})

    rows = texts.mapInPandas(count, "bucket long, docs long").groupBy("bucket").agg(F.sum("docs").alias("docs")).toPandas()
    frequency = np.zeros(BUCKETS)
    grams = rows[rows.bucket >= 0]
    frequency[grams.bucket.to_numpy()] = grams.docs.to_numpy()
    return frequency, int(rows.docs[rows.bucket < 0].sum())


def _sparse(text: str) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(BUCKETS, np.int64)
    for buckets in gram_buckets(text):
        counts += np.bincount(buckets, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used] / counts.sum()


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray, int]], idf: np.ndarray, classes: int, epochs: int = 4,
             alpha: float = 2.0, beta: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic weights by follow-the-regularised-leader steps with an elastic net.

    ``rows`` hold n-gram buckets, their frequencies in the text, and the class. Frequencies are
    scaled by ``idf`` and a constant that brings typical values near one.
    """
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def solve(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            used, share, label = rows[i]
            at, x = np.append(used, BUCKETS), np.append(share * idf[used] * SCALE, 1.0)
            w = solve(at)
            logits = x @ w
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = solve(np.arange(BUCKETS + 1))
    return w[:-1] * (idf * SCALE)[:, None], w[-1]


#: Brings TF-IDF values of common n-grams near one, where the steps converge fastest.
SCALE = 30.0


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature with the least log loss on rows that the fit didn't see."""
    def loss(t: float) -> float:
        s = logits / t
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), labels]).mean())
    return min(np.geomspace(0.2, 20, 60), key=loss) if len(labels) else 1.0


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       per_language: int = 1000) -> LanguageModel:
    """Fit on the rows of ``labelled`` that have a text and a language.

    Document frequencies cover all of them. The weights come from about ``per_language`` documents
    of each language (all, where there are fewer), chosen by a hash of ``key``; a fifth of those is
    kept for the temperature. No usable rows give a model that answers ``und``.
    """
    rows = labelled.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    sizes = {r.l: r["count"] for r in rows.groupBy("l").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros(0))
    frequency, docs = document_frequency(rows.select("t"))
    idf = np.log((1 + docs) / (1 + frequency)) + 1

    share = F.element_at(F.create_map(*[F.lit(x) for l in languages for x in (l, per_language / sizes[l])]), F.col("l"))
    draw = F.pmod(F.xxhash64(F.lit("language"), "k", "t"), F.lit(1 << 30)) / float(1 << 30)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [_sparse(t) for t in batch.t]
            yield pd.DataFrame({"k": batch.k.astype(str), "l": batch.l, "used": [u.astype(np.int32).tobytes() for u, _ in made],
                                "share": [s.astype(np.float32).tobytes() for _, s in made]})

    sample = rows.where(draw < share).mapInPandas(features, "k string, l string, used binary, share binary").toPandas()
    sample = sample.sort_values(["k", "used"], ignore_index=True)
    data = [(np.frombuffer(u, np.int32), np.frombuffer(s, np.float32), languages.index(l))
            for l, u, s in zip(sample.l, sample.used, sample.share) if len(u)]
    held = data[::5]
    weights, bias = fit_ftrl([r for i, r in enumerate(data) if i % 5], idf, len(languages))
    logits = np.array([s @ weights[u] + bias for u, s, _ in held]).reshape(-1, len(languages))
    return LanguageModel(languages, weights.astype(np.float32), bias, float(best_temperature(logits, np.array([l for *_, l in held], int))))


def identify_language(model: LanguageModel, text: Column) -> Column:
    """A struct (``lang``, ``score``) per text: the likeliest language and its probability."""
    parts = SparkSession.active().sparkContext.broadcast((model.languages, model.weights, model.bias, model.temperature))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        fitted = LanguageModel(*parts.value)
        return pd.DataFrame([fitted.predict(t) for t in texts], columns=["lang", "score"])
    return predict(text)


def _fold(key: str, parts: int) -> Column:
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts, F.lit(-1))


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its whole text.

    Learns from the documents outside the held-out quarter (CRC32 of the id modulo 4 is 2). One row
    per document: ``doc_id``, ``held_out``, ``lang_pred`` (``und`` without a text or letters) and
    ``score``, the calibrated probability. A null id counts as not held out; repeated rows repeat.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.where(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), identify_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    min_score: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages its labels name.

    Rows go if they have no text or no letters, or if no language reaches ``min_score``. Without any
    labelled row there is nothing to learn from, and rows with letters stay. All columns stay.
    """
    model = fit_language_model(docs, text, lang, key)
    if not model.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    name = free_name(docs, "found_language")
    found = docs.withColumn(name, identify_language(model, F.col(text)))
    return found.where((F.col(f"{name}.lang") != UNKNOWN) & (F.col(f"{name}.score") >= min_score)).drop(name)
