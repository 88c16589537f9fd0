"""Quality rules: plain text statistics, fixed rules and an isolation forest.

A document fails outright when it is too short or mostly repeats itself. The
others are scored by an isolation forest over their statistics: the fewer
random splits it takes to isolate a document, the more unusual it is. Labelled
documents set the score beyond which a document is rejected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, unused_name

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: At most this many labelled documents fit the forest and its threshold.
LABELLED_ROWS = 6000
TREES = 128
TREE_ROWS = 256

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the forest looks at. Repetition is left to the fixed rule: good text
#: also repeats a line now and then, and the forest would isolate it.
SHARES = ["symbol_share", "mark_share", "capital_share", "echo_share", "other_share", "word_length"]

#: Bytes that are no digit, mark or symbol of ASCII: letters, white space and all beyond it.
_LETTER_BYTES = bytes(b for b in range(256) if b > 127 or chr(b).isalpha() or chr(b) in " \t\n\r\x0b\x0c")
_STATISTICS = ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside windows of consecutive words that the text holds twice or more."""
    starts = len(words) - window + 1
    if starts < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(starts, np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + starts]
        mixed ^= mixed >> np.uint64(29)
    _, which, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[which] > 1)
    change = np.bincount(repeated, minlength=len(words) + 1) - np.bincount(repeated + window, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def _rounded(part: int, whole: int) -> float:
    """A share in steps of a twentieth, so that one stray word isolates nothing."""
    return round(20 * part / max(whole, 1)) / 20


def statistics(text: str | None) -> tuple:
    """The counts and shares of one text, in the order of COUNTS and SHARES."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    word_chars = len(text) - sum(text.count(c) for c in " \t\n\r\x0b\x0c")
    n_symbols = sum(text.count(c) for c in SYMBOLS)
    seen, n_dup_lines = set(), 0
    for line in raw.split(b"\n"):
        if line.strip():
            n_dup_lines += line in seen
            seen.add(line)
    return (
        len(words), word_chars, n_symbols, n_dup_lines, repeated_words(words),
        _rounded(n_symbols, word_chars),
        _rounded(text.count("!") + text.count("?") + text.count("|"), len(words)),
        _rounded(sum(len(w) > 1 and w.isupper() for w in words), len(words)),
        _rounded(sum(map(bytes.__eq__, words, words[1:])), len(words)),
        _rounded(len(raw.translate(None, _LETTER_BYTES)), word_chars),
        float(round(word_chars / max(len(words), 1))),
    )


def text_statistics(text: str) -> Column:
    """Struct column of the statistics of a text column."""

    @F.pandas_udf(_STATISTICS)
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + SHARES)

    return of(text)


def _expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a binary tree of ``n`` rows."""
    return 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as heap-ordered arrays: node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    cut: np.ndarray
    path: np.ndarray
    depth: int
    normal: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 7) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(rows))
        depth = max(1, math.ceil(math.log2(max(tree_rows, 2))))
        nodes = 2 ** (depth + 1) - 1
        feature, cut = np.full((trees, nodes), -1), np.zeros((trees, nodes))
        path = np.zeros((trees, nodes))
        for t in range(trees):
            waiting = [(0, 0, rows[rng.choice(len(rows), tree_rows, replace=False)])]
            while waiting:
                node, level, part = waiting.pop()
                low, high = part.min(0), part.max(0)
                usable = np.flatnonzero(high > low)
                if level == depth or not len(usable):
                    path[t, node] = level + _expected_path(len(part))
                    continue
                f = rng.choice(usable)
                at = rng.uniform(low[f], high[f])
                left = part[:, f] <= at
                feature[t, node], cut[t, node] = f, at
                waiting += [(2 * node + 1, level + 1, part[left]), (2 * node + 2, level + 1, part[~left])]
        return cls(feature, cut, path, depth, max(_expected_path(tree_rows), 1.0))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row, from 0 (deep in every tree) to 1."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                child = 2 * node + 1 + (rows[every, f] > cut[node])
                node = np.where(f >= 0, child, node)
            total += path[node]
        return 2.0 ** (-total / len(self.path) / self.normal)


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The score above which rejecting separates bad labels from good ones
    best (largest difference between the shares rejected); with ties, the one
    that rejects least. Without both labels nothing is rejected."""
    if good.all() or not good.any():
        return math.inf
    values = np.unique(scores)
    bad_above = 1 - np.searchsorted(np.sort(scores[~good]), values, "right") / (~good).sum()
    good_above = 1 - np.searchsorted(np.sort(scores[good]), values, "right") / good.sum()
    gain = np.round(bad_above - good_above, 6)
    k = len(gain) - 1 - int(np.argmax(gain[::-1]))
    upper = values[k + 1] if k + 1 < len(values) else values[k]
    return float((values[k] + upper) / 2)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = LABELLED_ROWS
) -> tuple[IsolationForest, float] | None:
    """Forest and threshold from at most ``max_rows`` labelled documents that
    pass the fixed rules; None if there are none."""
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("s"))
        .select("doc_id", "quality", "s.*")
        .toPandas()
        .sort_values(["doc_id", "quality", *COUNTS], ignore_index=True)
    )
    # A Spark filter on the statistics would move below the join and compute them for every document.
    rows = rows[~base_failed(rows)]
    if rows.empty:
        return None
    shares = rows[SHARES].to_numpy(float)
    forest = IsolationForest.fit(shares)
    return forest, best_threshold(forest.score(shares), rows["quality"].to_numpy() == 1)


def base_failed(rows: pd.DataFrame) -> pd.Series:
    """Whether the fixed rules reject a row: too short, or mostly repeated."""
    return (rows["n_words"] < MIN_WORDS) | (100 * rows["n_repeat_words"] > MAX_REPEATED_PERCENT * rows["n_words"])


def judge_quality_of(docs: DataFrame, labels: DataFrame, column: str = "judged") -> DataFrame:
    """``docs`` with a struct ``column``: the statistics of each text,
    ``base_failed``, ``anomaly`` and ``kept``.

    A null or empty text has no words and fails. Repeated rows are judged
    alike, one result each. Without labelled documents only the fixed rules
    reject. An empty table stays empty. An earlier column of that name is replaced.
    """
    model = fit_quality_model(docs, labels)

    @F.pandas_udf(f"{_STATISTICS}, base_failed boolean, anomaly double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([statistics(t) for t in texts], columns=COUNTS + SHARES)
        out["base_failed"] = base_failed(out)
        out["anomaly"] = model[0].score(out[SHARES].to_numpy(float)) if model else 0.0
        out["kept"] = ~out["base_failed"] & (out["anomaly"] <= (model[1] if model else math.inf))
        return out

    return docs.withColumn(column, judge("text"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules and the forest keep, with their columns."""
    column = unused_name(docs, "judged")
    return judge_quality_of(docs, labels, column).where(F.col(column)["kept"]).select(*docs.columns)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs, labels = (read_table(spark, source_dir, t) for t in ("documents", "labels"))
    judged = judge_quality_of(docs.select("doc_id", "text"), labels).select("doc_id", "judged.*")
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
