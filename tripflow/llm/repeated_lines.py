"""Deleting runs of lines that an earlier document, or the same one, already has.

Winnowing slides a window over the hashes of the lines and selects the smallest
hash of each window as a fingerprint. A window ends after three lines, or sooner
if it then has 50 words, so a long paragraph can repeat on its own. Fingerprints
are joined to the earliest place that holds the same whole window, the match is
extended line by line in both directions, and the later of the two runs is
deleted. Every repeated run that fills a window is thereby found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import run_hashes, window_minima, word_hashes
from .tables import read_table, staged

WINDOW_LINES = 3
WINDOW_WORDS = 50

#: Tasks that share the comparisons with one source, which many documents may repeat.
SOURCE_PARTS = 8


def fingerprints(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the lines that are not blank, without white space at their
    ends; and for each window a hash of its lines and the place of its minimum."""
    lines = [line.strip() for line in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]
    lines = [line for line in lines if line]
    hashes = word_hashes(lines)
    words = np.cumsum([0] + [len(line.split()) for line in lines])
    lengths = np.searchsorted(words, words[:-1] + WINDOW_WORDS) - np.arange(len(lines))
    lengths = np.minimum(lengths, WINDOW_LINES)
    windows = np.zeros(len(lines), np.uint64)
    places = np.full(len(lines), -1)
    for length in range(1, min(WINDOW_LINES, len(lines)) + 1):
        starts = np.flatnonzero(lengths[: len(lines) - length + 1] == length)
        windows[starts] = run_hashes(hashes, length)[starts]
        places[starts] = window_minima(hashes, length)[starts]
    whole = places >= 0
    return hashes, windows[whole], places[whole]


def _fingerprints(texts: pd.Series) -> pd.DataFrame:
    rows = [(lines.view(np.int64), windows.view(np.int64), places) for lines, windows, places in map(fingerprints, texts)]
    return pd.DataFrame(rows, columns=["lines", "windows", "places"])


def matching_runs(lines: np.ndarray, places: np.ndarray, earlier: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """First line and end of the longest matches through ``places`` with the
    lines that lie ``distance`` before them in ``earlier``."""
    start = max(0, distance)
    source = earlier[start - distance :]
    count = min(len(lines) - start, len(source))
    same = np.concatenate([[False], lines[start : start + count] == source[:count], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1]) + start
    through = np.unique(np.searchsorted(edges[::2], places, "right") - 1)
    return list(zip(edges[::2][through].tolist(), edges[1::2][through].tolist()))


def _repeated_runs(lines: pd.Series, places: pd.Series, earlier: pd.Series, distance: pd.Series) -> pd.Series:
    matches = map(matching_runs, lines, places, earlier, distance)
    return pd.Series([[{"first": first, "end": end} for first, end in runs] for runs in matches])


def _kept_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for texts, runs in batches:
        rows = []
        for text, removed in zip(texts, runs):
            drop = {k for r in (removed if removed is not None else ()) for k in range(r["first"], r["end"])}
            kept, k = [], 0
            for line in (text or "").split("\n"):
                if not line.encode("utf-8", "surrogatepass").strip():
                    kept.append(line)
                    continue
                if k not in drop:
                    kept.append(line)
                k += 1
            rows.append((k, len(drop), None if text is None else "\n".join(kept)))
        yield pd.DataFrame(rows, columns=["n_lines", "n_removed", "text"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_lines`` (not blank), ``n_removed`` and the remaining
    ``text`` of every document.

    A run is repeated if it has three lines, or fewer with 50 words. Documents
    are ordered by ``doc_id``, null first, then by a hash of their text; the
    earliest occurrence of a run stays. Rows equal in both keep their
    text. Null texts stay null. Other columns are not read.
    """
    found = F.pandas_udf(_fingerprints, "lines array<long>, windows array<long>, places array<int>")
    order = F.struct("doc_id", F.xxhash64("text").alias("text_key"))
    profiles = staged(docs.select(order.alias("doc"), found("text").alias("p")).select("doc", "p.*"), "lines")
    windows = profiles.select("doc", F.explode(F.arrays_zip("windows", "places")).alias("w")).select(
        "doc", F.col("w.windows").alias("window"), F.struct("doc", F.col("w.places").alias("place")).alias("at")
    )
    first = windows.groupBy("window").agg(F.min("at").alias("source"), F.max("at").alias("last")).where("source < last")
    # One comparison for each pair of documents and distance between the places.
    matches = windows.join(first.select("window", "source"), "window").where("at > source").groupBy(
        "doc", F.col("source.doc").alias("source_doc"), (F.col("at.place") - F.col("source.place")).alias("distance")
    ).agg(F.collect_set("at.place").alias("places")).withColumn("part", F.pmod(F.xxhash64("doc"), F.lit(SOURCE_PARTS)))
    lines = profiles.select("doc", "lines").dropDuplicates(["doc"])
    sources = lines.join(first.select(F.col("source.doc").alias("doc")).distinct(), "doc", "left_semi").select(
        F.col("doc").alias("source_doc"), F.col("lines").alias("earlier"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SOURCE_PARTS - 1).cast("long"))).alias("part"),
    )
    runs = F.pandas_udf(_repeated_runs, "array<struct<first: int, end: int>>")
    compared = (
        matches.join(sources, ["source_doc", "part"]).join(lines, "doc")
        .select("doc", F.explode(runs("lines", "places", "earlier", "distance")).alias("run"))
    )
    removed = compared.groupBy("doc").agg(F.collect_set("run").alias("runs"))
    kept = F.pandas_udf(_kept_text, "n_lines int, n_removed int, text string")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    same = texts["doc_id"].eqNullSafe(removed["doc.doc_id"]) & (texts["text_key"] == removed["doc.text_key"])
    return texts.join(removed, same, "left").select("doc_id", kept("text", "runs").alias("k")).select("doc_id", "k.*")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the runs of lines that come earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, source_dir, "documents"))
