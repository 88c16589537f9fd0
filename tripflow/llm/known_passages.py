"""Removing passages that an earlier document holds already.

The text of the earlier documents is held in suffix automata. Streaming another
text through one gives, at every word, the length of the longest run of words up
to it that the automaton's text holds too; runs of ``WINDOW_WORDS`` are removed.

An automaton of the whole corpus would fit nowhere, and streaming every text
through every part of it would take the square of its size. So hashes find out
first which documents may have passages in common. A window is led by the
smallest hash of its grams, and one whose lead stands in a single document is
unique. Of the other windows, equal ones are traced to the first document that
holds them. Only that document's automaton is sent to the texts in question, and
to several tasks if there are many of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shingles import run_hashes, window_minima, word_hashes
from .tables import read_table, staged

WINDOW_WORDS = 50
GRAM_WORDS = 20

#: Texts that are streamed through one copy of an automaton.
STREAMED_TEXTS = 1000


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


class SuffixAutomaton:
    """Accepts every run of words of the texts that were added."""

    def __init__(self) -> None:
        self.steps: list[dict[bytes | None, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, words: list[bytes]) -> None:
        for word in [*words, None]:  # None ends a text and equals no word
            self._extend(word)

    def _extend(self, word: bytes | None) -> None:
        steps, link, length = self.steps, self.link, self.length
        new, state = len(steps), self.last
        steps.append({})
        length.append(length[state] + 1)
        link.append(0)
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            after = steps[state][word]
            if length[after] > length[state] + 1:
                # The shorter runs that end here get a state of their own.
                short = len(steps)
                steps.append(steps[after].copy())
                length.append(length[state] + 1)
                link.append(link[after])
                link[after] = short
                while state >= 0 and steps[state].get(word) == after:
                    steps[state][word] = short
                    state = link[state]
                after = short
            link[new] = after
        self.last = new

    def common_spans(self, words: list[bytes], least: int) -> list[list[int]]:
        """Spans of ``words`` covered by runs of at least ``least`` words that
        the added texts hold."""
        steps, link, length = self.steps, self.link, self.length
        spans: list[list[int]] = []
        state = matched = 0
        for end, word in enumerate(words, 1):
            while word not in steps[state]:
                if not state:
                    matched = -1
                    break
                state = link[state]
                matched = length[state]
            else:
                state = steps[state][word]
            matched += 1
            if matched >= least:
                if spans and end - matched <= spans[-1][1]:
                    spans[-1][1] = end
                else:
                    spans.append([end - matched, end])
        return spans


def _leads(words: list[bytes]) -> np.ndarray:
    """The lead of every window."""
    if len(words) < WINDOW_WORDS:
        return np.zeros(0, np.int64)
    grams = run_hashes(word_hashes(words), GRAM_WORDS)
    return grams[window_minima(grams, WINDOW_WORDS - GRAM_WORDS + 1)].view(np.int64)


def _distinct_leads(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(_leads(_words(text))) for text in texts], dtype=object)


def _cut_candidates(texts: pd.Series, shared: pd.Series) -> pd.Series:
    """The runs of words whose windows have a shared lead."""
    out = []
    for text, leads in zip(texts, shared):
        words = _words(text)
        windows = np.flatnonzero(np.isin(_leads(words), leads))
        breaks = np.flatnonzero(np.diff(windows) >= WINDOW_WORDS)
        starts = windows[np.append(0, breaks + 1)].tolist()
        ends = (windows[np.append(breaks, len(windows) - 1)] + WINDOW_WORDS).tolist()
        out.append([{"start": s, "words": b" ".join(words[s:e])} for s, e in zip(starts, ends)])
    return pd.Series(out)


def _window_hashes(passages: pd.Series) -> pd.Series:
    return pd.Series([run_hashes(word_hashes(p.split()), WINDOW_WORDS).view(np.int64) for p in passages], dtype=object)


def _cut(passages: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.Series:
    return pd.Series([b" ".join(p.split()[a : b + WINDOW_WORDS]) for p, a, b in zip(passages, firsts, lasts)])


def _stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of the texts in a partition where each document's own passages come
    before the texts to be compared with them."""
    owner, automaton = None, None
    for batch in batches:
        found = []
        for row in batch.itertuples(index=False):
            if (row.owner, row.part) != owner:
                owner, automaton = (row.owner, row.part), SuffixAutomaton()
            if not row.later:
                automaton.add(row.words.split())
                continue
            for start, end in automaton.common_spans(row.words.split(), WINDOW_WORDS):
                found.append((row.doc, row.text_key, row.start + start, row.start + end))
        yield pd.DataFrame(found, columns=["doc", "text_key", "start", "end"])


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        words = _words(text)
        keep = np.ones(len(words), bool)
        for span in found if found is not None else ():
            keep[span["start"] : span["end"]] = False
        kept = b" ".join([words[k] for k in np.flatnonzero(keep)] if found is not None else words)
        rows.append((len(words), len(words) - np.count_nonzero(keep), hashlib.sha256(kept).hexdigest(), kept))
    return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "kept"])


def _candidates(texts: DataFrame) -> DataFrame:
    """``doc``, ``text_key``, ``start`` and ``words`` of the passages whose leads
    stand in several documents."""
    leads = F.pandas_udf(_distinct_leads, "array<long>")
    held = staged(texts.select("doc", "text_key", leads("text").alias("leads")).where(F.size("leads") > 0), "leads")
    held = held.select("doc", "text_key", F.explode("leads").alias("lead"))
    shared = held.groupBy("lead").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    marked = held.join(shared.select("lead"), "lead").groupBy("doc", "text_key").agg(F.collect_set("lead").alias("leads"))
    cut = F.pandas_udf(_cut_candidates, "array<struct<start: int, words: binary>>")
    found = texts.join(marked, ["doc", "text_key"]).select("doc", "text_key", F.explode(cut("text", "leads")).alias("p"))
    return found.select("doc", "text_key", "p.*", F.xxhash64("doc", "text_key", "p.start").alias("passage"))


def _with_parts(links: DataFrame, streamed_texts: int) -> DataFrame:
    """``owner`` and the number of ``parts`` that its later texts are dealt to."""
    parts = (1 + F.floor(F.count(F.lit(1)) / streamed_texts)).cast("int")
    return links.groupBy("owner").agg(parts.alias("parts"))


def remove_known_passages(docs: DataFrame, streamed_texts: int = STREAMED_TEXTS) -> DataFrame:
    """``doc_id``, the ``kept`` words of every text joined by spaces, their
    SHA-256, and the numbers of words and of removed words.

    Every word is removed that lies in a run of 50 words which also stands in a
    document of a smaller ``doc_id``; a null id is smaller than all others. A text that
    repeats itself, or one of the same id, keeps its words. Null texts are
    empty. Other columns are not read.
    """
    texts = docs.select(
        "doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.xxhash64("text").alias("text_key")
    )
    passages = staged(_candidates(texts), "candidate-passages")
    hashes = F.pandas_udf(_window_hashes, "array<long>")
    windows = passages.select("doc", "passage", F.posexplode(hashes("words")).alias("at", "window"))
    first = windows.groupBy("window").agg(F.min("doc").alias("owner"), F.max("doc").alias("last")).where("owner < last")
    links = windows.join(first.drop("last"), "window").where("owner < doc").groupBy("passage", "owner")
    links = staged(links.agg(F.min("at").alias("a"), F.max("at").alias("b")), "passage-links")
    parts = staged(_with_parts(links, streamed_texts), "passage-parts")

    def rows(later: bool, part: Column) -> list[Column]:
        return ["owner", part.cast("int").alias("part"), F.lit(later).alias("later"), "doc", "text_key", "start", "words"]

    cut = F.pandas_udf(_cut, "binary")
    own = passages.withColumn("owner", F.col("doc")).join(parts, "owner")
    own = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(*rows(False, F.col("part")))
    later = passages.join(links, "passage").where("owner < doc").join(parts, "owner").withColumns(
        {"words": cut("words", "a", "b"), "start": F.col("start") + F.col("a")}
    ).select(*rows(True, F.pmod("passage", "parts")))
    spans = (
        own.unionByName(later).repartition("owner", "part").sortWithinPartitions("owner", "part", "later")
        .mapInPandas(_stream, "doc long, text_key long, start int, end int")
        .groupBy("doc", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    remove = F.pandas_udf(_remove, "n_words long, n_removed long, kept_sha256 string, kept binary")
    return texts.join(spans, ["doc", "text_key"], "left").select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*")


def known_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing passages of earlier documents leaves of every document."""
    return remove_known_passages(read_table(spark, source_dir, "documents")).drop("kept")
