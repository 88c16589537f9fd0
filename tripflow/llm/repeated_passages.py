"""Removing byte strings that occur more than once in the corpus.

A string of 400 bytes is repeated if the suffix that starts with it has a
neighbour with the same start in a sorted suffix array. Sorting every suffix of
a large corpus moves many times its size, so most are ruled out first: each
400-byte window is led by the smallest hash among its 100-byte grams. Equal
windows have equal leads, hence a window whose lead stands alone in the corpus
occurs once. What is left is range-partitioned by lead with sampled splitters;
a range sorts the windows of each lead and compares neighbours. All windows of a
lead lie in one range, so none is split from its equals by a border. A passage
that very many documents quote gives its leads more text than one task should
hold; the windows of such leads are counted by their hash across all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table, staged

STRING_BYTES = 400
GRAM_BYTES = 100
_PIECE = 1 << 19

#: A lead with more bytes of distinct stretches is counted, not sorted in one
#: task. Sorting takes some 40 bytes of memory for each of them, counting moves
#: a row for each.
SORTED_BYTES = 1 << 21

_BYTE_VALUES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0xD1342543DE82EF95
_powers: list[np.ndarray] = []


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 12)
        _powers[:] = [
            np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, np.uint64(base), np.uint64)]))
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        ]
    return _powers[0][:n], _powers[1][:n]


def _prefix_hashes(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _base_powers(len(data))[0], out=sums[1:])
    return sums


def _span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    mixed = (sums[ends] - sums[starts]) * _base_powers(len(sums))[1][starts]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0x9E3779B97F4A7C15)


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every string of ``width`` bytes."""
    starts = np.arange(max(0, len(data) - width + 1))
    return _span_hashes(_prefix_hashes(data), starts, starts + width)


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def stretches(text: str | None) -> list[tuple[int, int, int, int, bool]]:
    """Maximal runs of windows with the same lead: lead, hash of the bytes they
    cover, first byte, end, and whether the lead occurs twice among them."""
    whole, out = np.frombuffer(_bytes(text), np.uint8), []
    for at in range(0, len(whole) - STRING_BYTES + 1, _PIECE):
        data = whole[at : at + _PIECE + STRING_BYTES - 1]
        grams = _rolling(data, GRAM_BYTES)
        least, length, width = grams, 1, STRING_BYTES - GRAM_BYTES + 1
        while 2 * length <= width:
            least, length = np.minimum(least[:-length], least[length:]), 2 * length
        least = np.minimum(least[: len(grams) - width + 1], least[width - length :])
        starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        ends = np.concatenate([starts[1:], [len(least)]]) + STRING_BYTES - 1
        covered = _span_hashes(_prefix_hashes(data), starts, ends) ^ (ends - starts).astype(np.uint64)
        for start, end, content in zip(starts.tolist(), ends.tolist(), covered.view(np.int64).tolist()):
            lead = least[start]
            twice = np.count_nonzero(grams[start : end - GRAM_BYTES + 1] == lead) > 1
            out.append((int(lead.view(np.int64)), content, at + start, at + end, twice))
    return out


def _find_stretches(texts: pd.Series) -> pd.Series:
    names = ("lead", "content", "start", "end", "twice")
    return pd.Series([[dict(zip(names, s)) for s in stretches(t)] for t in texts])


def _cut_out(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    return pd.Series([[raw[s:e] for s, e in zip(ss, es)] for raw, ss, es in zip(map(_bytes, texts), starts, ends)])


def _covered(starts: np.ndarray) -> list[int]:
    """Byte ranges, as start, end, start, ..., of the 400-byte strings at ``starts`` (ascending)."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > 1)
    firsts, lasts = starts[np.append(0, gaps + 1)], starts[np.append(gaps, len(starts) - 1)]
    return np.column_stack([firsts, lasts + STRING_BYTES]).ravel().tolist()


def repeated_ranges(pieces: list[bytes], copies: list[int]) -> list[list[int]]:
    """For each distinct piece the byte ranges, as start, end, start, ...,
    covered by 400-byte strings that start elsewhere in the pieces too."""
    hashes = [_rolling(np.frombuffer(p, np.uint8), STRING_BYTES) for p in pieces]
    joined = np.concatenate(hashes)
    order = np.argsort(joined, kind="stable")
    equal = joined[order][1:] == joined[order][:-1]
    repeated = np.zeros(len(joined), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    out, at = [], 0
    for n, (windows, count) in enumerate(zip(hashes, copies)):
        own = repeated[at : at + len(windows)] | (count > 1)
        at += len(windows)
        out.append(_covered(np.flatnonzero(own)))
    return out


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranges of every piece of a partition that is sorted by lead."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = rows[["lead", "content"]].copy()
        out["ranges"] = repeated_ranges(rows["piece"].tolist(), rows["copies"].tolist())
        return out

    waiting = None
    for batch in batches:
        if waiting is not None:
            batch = pd.concat([waiting, batch], ignore_index=True)
        last = batch["lead"] == batch["lead"].iloc[-1] if len(batch) else None
        if last is None:
            continue
        waiting = batch[last]
        done = [compare(rows) for _, rows in batch[~last].groupby("lead", sort=False)]
        if done:
            yield pd.concat(done)
    if waiting is not None:
        yield compare(waiting)


def _window_hashes(pieces: pd.Series) -> pd.Series:
    return pd.Series([_rolling(np.frombuffer(p, np.uint8), STRING_BYTES).view(np.int64) for p in pieces], dtype=object)


def _covered_by(starts: pd.Series) -> pd.Series:
    return pd.Series([_covered(np.sort(s)) for s in starts], dtype=object)


def _counted_ranges(pieces: DataFrame) -> DataFrame:
    """What ``_compare_sorted`` finds, for leads with any number of pieces: equal
    windows are added up before they are moved, and no task needs a whole lead."""
    hashes, covered = F.pandas_udf(_window_hashes, "array<long>"), F.pandas_udf(_covered_by, "array<int>")
    windows = pieces.select("lead", "content", "copies", F.posexplode(hashes("piece")).alias("at", "window"))
    counts = windows.groupBy("lead", "window").agg(F.sum("copies").alias("n"))
    # Staged, so that the join can split the rows of a window that most pieces hold.
    repeated = staged(counts.where("n > 1").select("lead", "window"), "windows")
    found = windows.join(repeated, ["lead", "window"]).groupBy("lead", "content").agg(F.collect_list("at").alias("at"))
    return found.select("lead", "content", covered("at").alias("ranges"))


def _remove(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        raw, kept, end, runs = _bytes(text), [], 0, 0
        for span in sorted((s["start"], s["end"]) for s in (found if found is not None else ())):
            if span[0] > end or runs == 0:
                kept.append(raw[end : span[0]])
                runs += 1
            end = max(end, span[1])
        kept = b"".join([*kept, raw[end:]])
        rows.append((len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``kept`` bytes of every text, their SHA-256, and the
    numbers of bytes, removed bytes and removed runs.

    Every byte is removed that lies in a string of 400 bytes which also starts
    elsewhere, in the same text or another. Null texts are empty; repeated rows
    count as different places. Other columns are not read.
    """
    text_key = F.xxhash64("text").alias("text_key")
    find = F.pandas_udf(
        _find_stretches, "array<struct<lead: long, content: long, start: int, end: int, twice: boolean>>"
    )
    found = staged(docs.select("doc_id", text_key, F.explode(find("text")).alias("s")).select("doc_id", "text_key", "s.*"), "stretches")
    leads = found.groupBy("lead").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") < F.max("content")).alias("differ"), F.max("twice").alias("twice")
    ).where("n > 1 or twice")
    shared = staged(found.drop("twice").join(leads.select("lead", (F.col("differ") | F.col("twice")).alias("compare")), "lead"), "shared")

    # One text stands for all that hold the same stretch.
    place = F.struct("text_key", "doc_id", "start", "end")
    distinct = shared.where("compare").groupBy("lead", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(place).alias("of"))
    wanted = distinct.groupBy("of.text_key", "of.doc_id").agg(
        F.collect_list(F.struct("lead", "content", "copies", F.col("of.start").alias("start"), F.col("of.end").alias("end"))).alias("s")
    )
    texts = docs.select("doc_id", "text", text_key)
    same = (texts["text_key"] == wanted["text_key"]) & texts["doc_id"].eqNullSafe(wanted["doc_id"])
    cut = F.pandas_udf(_cut_out, "array<binary>")
    pieces = (
        texts.join(wanted, same).select("s", cut("text", "s.start", "s.end").alias("piece"))
        .select(F.explode(F.arrays_zip("s", "piece")).alias("p")).select("p.s.lead", "p.s.content", "p.s.copies", "p.piece")
    )
    pieces = staged(pieces, "pieces")
    # At most one lead for every SORTED_BYTES of pieces, hence few enough to broadcast.
    crowded = F.broadcast(staged(
        pieces.groupBy("lead").agg(F.sum(F.length("piece")).alias("n")).where(F.col("n") > SORTED_BYTES).select("lead"), "crowded"
    ))
    pieces = pieces.dropDuplicates(["lead", "content"])
    ranges = (
        pieces.join(crowded, "lead", "left_anti").repartitionByRange("lead").sortWithinPartitions("lead")
        .mapInPandas(_compare_sorted, "lead long, content long, ranges array<int>")
    ).unionByName(_counted_ranges(pieces.join(crowded, "lead", "left_semi")))
    pairs = F.transform(
        F.sequence(F.lit(0), F.size("ranges") - 1, F.lit(2)),
        lambda k: F.struct((F.col("start") + F.get("ranges", k)).alias("start"), (F.col("start") + F.get("ranges", k + 1)).alias("end")),
    )
    compared = shared.where("compare").join(ranges.where(F.size("ranges") > 0), ["lead", "content"])
    spans = compared.select("doc_id", "text_key", F.explode(pairs).alias("span")).unionByName(
        shared.where("not compare").select("doc_id", "text_key", F.struct("start", "end").alias("span"))
    )
    spans = spans.groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))
    same = (texts["text_key"] == spans["text_key"]) & texts["doc_id"].eqNullSafe(spans["doc_id"])
    remove = F.pandas_udf(_remove, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return texts.join(spans, same, "left").select(texts["doc_id"], remove("text", "spans").alias("r")).select("doc_id", "r.*")


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    return remove_repeated_passages(read_table(spark, source_dir, "documents")).drop("kept")
