"""Language identification by multinomial naive Bayes.

Features are hashed character n-grams of the lower-cased text. Training counts
them per language with Spark; the log-probabilities form one small matrix that
is broadcast and gathered in numpy for every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

ORDERS = (1, 2, 3)
HASH_BITS = 16
SMOOTHING = 0.5

#: At most this many labelled documents train the model.
TRAINING_ROWS = 20000

UNKNOWN = "und"
_PIECE = 1 << 20


def ngram_features(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text, in pieces of bounded size."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for at in range(0, len(codes), _PIECE):
        piece = codes[at : at + _PIECE + max(ORDERS) - 1]
        fresh = min(_PIECE, len(codes) - at)
        for n in ORDERS:
            count = min(fresh, len(piece) - n + 1)
            if count <= 0:
                continue
            gram = np.full(count, n, np.uint32)
            for k in range(n):
                gram = (gram ^ piece[k : k + count]) * np.uint32(0x9E3779B1)
                gram ^= gram >> np.uint32(15)
            yield gram >> np.uint32(32 - HASH_BITS)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def training_counts(labelled: DataFrame) -> DataFrame:
    """``lang``, ``feature`` and ``n``: how often each language's texts hold each feature."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = counts.setdefault(lang, np.zeros(1 << HASH_BITS, np.int64))
                for features in ngram_features(text):
                    total += np.bincount(features, minlength=1 << HASH_BITS)
        for lang, total in counts.items():
            found = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "feature": found, "n": total[found]})

    partial = labelled.select("lang", "text").mapInPandas(count, "lang string, feature int, n long")
    return partial.groupBy("lang", "feature").agg(F.sum("n").alias("n"))


def train_language_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Language codes and the matrix of log-probabilities (features by
    languages) from ``doc_id``, ``text`` and ``lang`` of at most ``max_rows``
    rows, chosen by a hash of their id."""
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).distinct()
    rows = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    counts = training_counts(rows).toPandas()
    langs = sorted(counts["lang"].unique())
    matrix = np.full((1 << HASH_BITS, len(langs)), SMOOTHING)
    matrix[counts["feature"], counts["lang"].map({x: k for k, x in enumerate(langs)})] += counts["n"]
    return langs, np.log(matrix / matrix.sum(0)).astype(np.float32)


def predict_language(docs: DataFrame, langs: list[str], log_probability: np.ndarray) -> Column:
    """Struct column of ``lang_pred`` and ``score``, the posterior probability
    of the predicted language, from the ``text`` column alone.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned.
    """
    model = docs.sparkSession.sparkContext.broadcast(log_probability)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        table, out = model.value, []
        for text in texts:
            if text is None or not langs or not has_letter(text):
                out.append((UNKNOWN, 0.0))
                continue
            total = np.zeros(len(langs))
            for features in ngram_features(text):
                total += table[features].sum(0, dtype=np.float64)
            best = int(total.argmax())
            out.append((langs[best], float(1 / np.exp(total - total[best]).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict("text")


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose language is never learned from."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    The model learns from the text and language of the documents that are not
    held out. Rows without an id are predicted but never learned from; rows
    stay one to one, repeated ones included. Extra columns are not read.
    """
    langs, matrix = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), predict_language(docs, langs, matrix).alias("found")
    ).select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(read_table(spark, source_dir, "documents"))
