"""Finding benchmark passages in documents.

Every window of ten consecutive words of a benchmark text is a pattern; a
shorter text is one pattern as a whole. Documents are searched with the
Wu-Manber method over words: the last two words of the current position say how
far the search may jump, and only where no jump is possible are the patterns
that end in these two words compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, staged, unused_name

WINDOW_WORDS = 10
BLOCK_WORDS = 2

#: Benchmark text that is broadcast at once, in bytes. Its tables take about a
#: hundred times as much in every Python worker, so a larger benchmark is
#: searched in several passes.
PASS_BYTES = 4 << 20

#: Bytes of words (digits, a-z and everything beyond ASCII); A-Z is lowered, the rest is space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
_FOUND = "n_words long, starts array<int>, ends array<int>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class PatternSearch:
    """Wu-Manber tables of patterns that all have ``length`` words."""

    def __init__(self, length: int):
        self.length, self.block = length, min(BLOCK_WORDS, length)
        self.shift: dict[bytes, int] = {}
        self.ending: dict[bytes, dict[bytes, set[str]]] = {}

    def add(self, words: list[bytes], item: str) -> None:
        for end in range(self.block, self.length + 1):
            block, jump = b" ".join(words[end - self.block : end]), self.length - end
            self.shift[block] = min(jump, self.shift.get(block, jump))
        self.ending.setdefault(block, {}).setdefault(b" ".join(words), set()).add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start and items of every occurrence."""
        farthest, end = self.length - self.block + 1, self.length
        shift, block_words = self.shift, self.block
        while end <= len(words):
            block = words[end - 1] if block_words == 1 else words[end - 2] + b" " + words[end - 1]
            jump = shift.get(block, farthest)
            if jump:
                end += jump
                continue
            items = self.ending[block].get(b" ".join(words[end - self.length : end]))
            if items:
                yield end - self.length, items
            end += 1


def pattern_searches(items: list[tuple[str, str | None]], window: int) -> list[PatternSearch]:
    """One search for each pattern length of (item id, text) pairs."""
    searches: dict[int, PatternSearch] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            searches.setdefault(length, PatternSearch(length)).add(words[start : start + length], item)
    return list(searches.values())


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def _search(spark: SparkSession, items: list[tuple[str, str | None]], window: int) -> Callable[[str], Column]:
    """A function of a text column: the occurrences of ``items``."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf(_FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = pattern_searches(shared.value, window)
        for texts in batches:
            rows = []
            for text in texts:
                words, spans, ids = words_of(text), [], set()
                for one in searches:
                    for start, matched in one.find(words):
                        spans.append((start, start + one.length))
                        ids |= matched
                spans = _merged(spans)
                rows.append((len(words), [s for s, _ in spans], [e for _, e in spans], sorted(ids)))
            yield pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])

    return search


def _all_passes(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
    """What the passes have found in each text together."""
    rows = []
    for text, found in zip(texts, hits):
        found = [] if found is None else found
        spans = _merged([span for hit in found for span in zip(hit["starts"], hit["ends"])])
        items = sorted({item for hit in found for item in hit["items"]})
        rows.append((len(words_of(text)), [s for s, _ in spans], [e for _, e in spans], items))
    return pd.DataFrame(rows, columns=["n_words", "starts", "ends", "items"])


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, pass_bytes: int = PASS_BYTES, column: str = "found"
) -> DataFrame:
    """``docs`` with a struct ``column``: the number of words, starts and
    ends of the word spans that benchmark patterns cover, and the item ids.

    Null, empty and word-free texts hold nothing on either side. A null
    ``item_id`` is written as an empty string, and texts that share an id count
    as one item. Rows of ``docs`` stay one to one and keep their columns; one of
    that name is replaced.

    A benchmark of more than ``pass_bytes`` takes several passes over the texts.
    They store what they find, which is little, and never the texts.
    """
    items = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    total = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-total // pass_bytes))
    if passes == 1:
        return docs.withColumn(column, _search(docs.sparkSession, [tuple(r) for r in items.collect()], window)("text"))
    row = [F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit(""))]
    key, hits = unused_name(docs, "text_key"), unused_name(docs, "hits")
    docs = docs.drop(column).withColumn(key, F.md5(F.concat_ws(" ", *row)))
    parts = []
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        search = _search(docs.sparkSession, [tuple(r) for r in part], window)
        found = docs.select(key, search("text").alias("hit")).where(F.size("hit.items") > 0)
        parts.append(staged(found.distinct(), "benchmark-hits"))
    together = reduce(DataFrame.unionByName, parts).groupBy(key).agg(F.collect_list("hit").alias(hits))
    merge = F.pandas_udf(_all_passes, _FOUND)
    return docs.join(together, key, "left").withColumn(column, merge("text", hits)).drop(key, hits)


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark pattern, with their columns."""
    columns, found = docs.columns, unused_name(docs, "found")
    return find_benchmark_text(docs, benchmark, column=found).where(F.size(F.col(found)["items"]) == 0).select(*columns)


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the words and benchmark items that it shares with the benchmark."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, source_dir, "benchmark"))
    covered = F.aggregate(F.zip_with("found.ends", "found.starts", lambda e, s: e - s), F.lit(0), lambda a, x: a + x)
    report = found.select(
        "doc_id",
        "found.n_words",
        covered.cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
    )
    return report.withColumn("contaminated", F.col("n_hit") > 0)
