"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams per language over a sample of labelled texts.  The
log-probabilities, one row per hashed n-gram, are broadcast, and each task
scores whole texts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDERS = (2, 3, 4)
FEATURE_BITS = 16
UNKNOWN = "und"
#: ASCII letters in lower case, other ASCII characters as blanks, the rest as it is.
FOLD = np.array([c if c >= 128 or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256)], np.uint8)
#: Texts are taken in pieces of about so many bytes; longer texts are cut into several.
PIECE = 1 << 20
GAP = b" " * max(ORDERS)


def hashed_ngrams(data: bytes) -> Iterator[np.ndarray]:
    """For each order, the feature of the n-gram at every byte but the last few."""
    codes = FOLD[np.frombuffer(data, np.uint8)].astype(np.uint32)
    n = len(codes) - max(ORDERS) + 1
    gram = np.zeros(n, np.uint32)
    for k in range(max(ORDERS)):
        gram = (gram << np.uint32(8)) | codes[k : k + n]
        if k + 1 in ORDERS:
            salted = gram + np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)
            yield (salted * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)


def pieces(texts: Sequence[str]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray]]:
    """Texts joined with gaps: (bytes, start of each part, index of the text it belongs to)."""
    parts, starts, owners, size = [], [], [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass")
        for at in range(0, len(raw), PIECE):
            part = raw[at : at + PIECE + len(GAP) - 1] + GAP
            parts.append(part)
            starts.append(size)
            owners.append(i)
            size += len(part)
            if size >= PIECE:
                yield b"".join(parts), np.array(starts), np.array(owners)
                parts, starts, owners, size = [], [], [], 0
    if parts:
        yield b"".join(parts), np.array(starts), np.array(owners)


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Joint log-probability of each text and language."""
        total = np.tile(self.prior, (len(texts), 1))
        for data, starts, owners in pieces(texts):
            for features in hashed_ngrams(data):
                sums = np.add.reduceat(self.weights[features], starts, axis=0, dtype=np.float64)
                np.add.at(total, owners, sums)
        return total


def train_language_model(labelled: DataFrame, rows_per_language: int = 4000, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on columns text and lang; rows where either is null are left out.

    Of each language, a repeatable random sample of about ``rows_per_language``
    texts is counted, or all if there are fewer.  An empty table gives a model
    without languages.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    n_rows = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(n_rows)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((1 << FEATURE_BITS, 0), np.float32))
    rate = F.create_map(*[F.lit(x) for lang in languages for x in (lang, rows_per_language / n_rows[lang])])
    sample = rows.where(F.xxhash64("text").cast("double") / 2.0**64 + 0.5 < rate[F.col("lang")])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                have = counts.setdefault(lang, np.zeros(1 << FEATURE_BITS, np.int64))
                for data, _, _ in pieces(list(texts)):
                    for features in hashed_ngrams(data):
                        have += np.bincount(features, minlength=len(have))
        for lang, have in counts.items():
            seen = np.flatnonzero(have)
            yield pd.DataFrame({"lang": lang, "feature": seen, "n": have[seen]})

    counted = sample.mapInPandas(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    # At most 2 ** FEATURE_BITS rows for each language.
    table = counted.toPandas()
    matrix = np.full((1 << FEATURE_BITS, len(languages)), smoothing)
    matrix[table["feature"].to_numpy(int), [languages.index(x) for x in table["lang"]]] += table["n"].to_numpy(float)
    weights = np.log(matrix / matrix.sum(axis=0)).astype(np.float32)
    share = np.array([n_rows[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(share / share.sum()), weights)


def predict_language(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """Struct of lang_pred and score, the posterior probability, for a whole text.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text if the model knows no language.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
            given = np.flatnonzero(texts.notna())
            if len(given) and known.languages:
                log = known.score([texts.iloc[i] for i in given])
                best = log.argmax(axis=1)
                out.loc[given, "lang_pred"] = np.array(known.languages, object)[best]
                out.loc[given, "score"] = 1 / np.exp(log - log.max(axis=1, keepdims=True)).sum(axis=1)
            yield out

    return predict(F.when(text.rlike(r"\p{L}"), text))


def identify_languages(docs: DataFrame, rows_per_language: int = 4000) -> DataFrame:
    """Predict every document's language: doc_id, held_out, lang_pred, score.

    A fifth of the documents, by checksum of their id, is held out of training.
    Predictions use the text alone.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train_language_model(docs.where(~held_out), rows_per_language)
    return docs.select(
        "doc_id", held_out.alias("held_out"), predict_language(docs.sparkSession, model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents."""
    return identify_languages(spark.read.parquet(f"{data_dir}/documents.parquet"))
