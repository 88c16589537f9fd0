"""Ranked search: the best documents for each of many queries.

A query is scored term by term, and a term's impact on a document depends only
on the two of them. Each document folds its impacts into a sketch, one maximum
for every hash value of a term. Looking a query's terms up in the sketch gives
at least its score, so the documents are rescored exactly by falling bound, and
only until the bound drops below the tenth score found so far.

A search reads the texts once. It keeps, for every document, the number of its
terms and how often each query term occurs, and works with these afterwards.
"""

from __future__ import annotations

import math
import zlib
from bisect import insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .decontamination import words_of
from .tables import read_table, staged

TOP = 10

#: Hash values of a sketch.
SKETCH_WIDTH = 1024

#: Documents whose sketches a task holds at a time.
SKETCHED_DOCS = 2048

#: Queries searched together. A task holds their terms and one bound for each of
#: them and each sketched document; more queries take further passes.
PASS_QUERIES, PASS_BYTES = 4096, 4 << 20

_TERMS = "n_terms long, terms array<int>, counts array<int>"
_HITS = "item string, doc_id long, score long"


def _term_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_terms`` of the whole text, and the ``terms`` of the
    vocabulary that it holds with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf(_TERMS)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = {term: k for k, term in enumerate(shared.value)}
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                found = Counter(map(number.get, words))
                found.pop(None, None)
                rows.append((len(words), list(found), list(found.values())))
            yield pd.DataFrame(rows, columns=["n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), count("text").alias("t")).select("doc_id", "t.*")


class QueryBlock:
    """Queries as numbered terms, and the rescoring of documents by falling bound."""

    def __init__(self, queries: dict[str, Counter], vocabulary: list[bytes], weights: np.ndarray, width: int):
        self.names, self.weights, self.width = list(queries), weights, width
        number = {term: k for k, term in enumerate(vocabulary)}
        self.slots = np.array([zlib.crc32(term) % width for term in vocabulary], np.int64)
        self.terms = [np.array([number[t] for t in counts], np.int64) for counts in queries.values()]
        self.repeats = [np.array(list(counts.values()), np.int64) for counts in queries.values()]
        self.lookup = np.zeros((width, len(queries)))
        for q, (terms, repeats) in enumerate(zip(self.terms, self.repeats)):
            np.add.at(self.lookup[:, q], self.slots[terms], repeats)
        self.best: list[list[tuple]] = [[] for _ in queries]

    def rescore(self, ids: list, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, top: int) -> None:
        """Takes documents into the best of each query. ``sizes`` are their
        numbers of terms, which follow each other in ``terms`` and ``impacts``."""
        ends = np.cumsum(sizes)
        sketches = np.zeros(len(ids) * self.width)
        places = np.repeat(np.arange(len(ids)), sizes) * self.width + self.slots[terms]
        rising = np.argsort(impacts, kind="stable")
        sketches[places[rising]] = impacts[rising]  # of equal places the last, greatest value stays
        # A little more than the sum, in case it was rounded.
        bounds = sketches.reshape(len(ids), self.width) @ self.lookup * (1 + 1e-12)
        wanted = np.zeros(len(self.weights), np.int64)
        for q, best in enumerate(self.best):
            bound = bounds[:, q]
            least = -best[-1][0] if len(best) == top else 1
            docs = np.flatnonzero(bound >= least)
            if not len(docs):
                continue
            wanted[self.terms[q]] = self.repeats[q]
            for doc in docs[np.argsort(-bound[docs])].tolist():
                if bound[doc] < least:
                    break
                part = slice(ends[doc] - sizes[doc], ends[doc])
                score = int(wanted[terms[part]] @ impacts[part])
                if score >= least:
                    insort(best, (-score, -math.inf if ids[doc] is None else ids[doc]))
                    del best[top:]
                    least = -best[-1][0] if len(best) == top else 1
            wanted[self.terms[q]] = 0

    def hits(self) -> pa.RecordBatch:
        rows = [(name, None if doc == -math.inf else doc, -score) for name, best in zip(self.names, self.best) for score, doc in best]
        item, doc, score = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([pa.array(item, pa.string()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())], ["item", "doc_id", "score"])


def term_weights(n_docs: int, holding: np.ndarray) -> np.ndarray:
    """Weight of a term by the number of documents ``holding`` it."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)


def _search_pass(docs: DataFrame, queries: dict[str, Counter], top: int, width: int) -> DataFrame:
    """The ``top`` documents of every task for each query."""
    vocabulary = sorted(set().union(*queries.values()))
    counted = staged(_term_counts(docs, vocabulary), "query-terms")
    n_docs, total = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = term_weights(n_docs, holding)
    shared = docs.sparkSession.sparkContext.broadcast((queries, vocabulary, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = QueryBlock(*shared.value, width)
        for batch in batches:
            for at in range(0, batch.num_rows, SKETCHED_DOCS):
                part = batch.slice(at, SKETCHED_DOCS)
                ids, n_terms = part["doc_id"].to_pylist(), part["n_terms"].to_numpy()
                sizes = part["terms"].value_lengths().to_numpy()
                terms, counts = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 25 + 75 * n_terms * n_docs // max(1, total)
                frequency = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                block.rescore(ids, sizes, terms, block.weights[terms] * frequency, top)
        yield block.hits()

    return counted.mapInArrow(search, _HITS)


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP, width: int = SKETCH_WIDTH) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` documents
    for every query.

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z is
    lowered. Documents need a score above 0; of equal scores the smaller
    ``doc_id`` comes first, a null one before all. A repeated document counts
    each time. Null and term-free texts find nothing and are not found. Repeated
    queries count once, and different texts of one ``item_id`` are one query. Other
    columns are not read.
    """
    kind = queries.schema["item_id"].dataType
    texts = queries.where("text is not null").select(F.col("item_id").cast("string").alias("item"), "text").distinct()
    n, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-n // PASS_QUERIES), -(-size // PASS_BYTES))
    hits = docs.sparkSession.createDataFrame([], _HITS)
    for k in range(passes):
        block: dict[str, Counter] = {}
        for item, text in texts.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).collect():
            block.setdefault(item, Counter()).update(words_of(text))
        block = {item: terms for item, terms in block.items() if terms}
        if block:
            hits = hits.unionByName(_search_pass(docs, block, top, width))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    ranked = hits.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select(F.col("item").cast(kind).alias("item_id"), "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
