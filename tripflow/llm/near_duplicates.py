"""Exact Jaccard similarity join over word shingles.

Distances between documents obey the triangle inequality, and the join makes
use of it twice. Inside a region a document is compared only with those whose
distances to earlier pivots differ from its own by no more than the threshold.
A region with too many documents is first divided among pivots: a document goes
to its nearest pivot and, since partners may lie across a border, to every pivot
that is at most two thresholds farther away. Such regions are divided again
until they are small. A large group of copies cannot be divided that way, but its
members are linked through one pivot and need not be compared with each other.

Unrelated documents are all at distance 1, where no pivot can tell them apart.
The first regions therefore come from minhash keys: two documents at the
threshold share none of 54 keys with a chance below one in a billion.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .shingles import MULTIPLIER, run_hashes, word_hashes
from .tables import read_table, staged, unused_name

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80

KEYS = 54
KEY_VALUES = 5
PIVOTS = 8

#: Documents that are joined in one task; larger regions are divided. A document
#: counts once for every ``DOC_SHINGLES`` that it has or begins.
REGION_DOCS = 2000
DOC_SHINGLES = 500

#: Largest distance of linked documents, with room for rounding.
APART = 1 - SIMILAR_PERCENT / 100 + 1e-9

#: SQL for the largest distance from a pivot at which a document is in its cell.
CELL_REACH = f"array_min(away) + {2 * APART}D"

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(0, 1 << 63, KEYS * KEY_VALUES, np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_PIECE = 2048


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; a text with fewer words
    than a shingle is one shingle, one without words has none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(run_hashes(word_hashes(words), min(SHINGLE_WORDS, len(words))))


def minhash_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a non-empty set, each mixed from the minima of five hash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), _PIECE):
        least = np.minimum(least, (shingles[at : at + _PIECE] * _FACTORS).min(1))
    mixed = np.arange(KEYS, dtype=np.uint64)
    for part in least.reshape(KEY_VALUES, KEYS):
        mixed = (mixed ^ part) * MULTIPLIER
        mixed ^= mixed >> np.uint64(31)
    return mixed


def _set_id(shingles: np.ndarray) -> int:
    return int(run_hashes(word_hashes([shingles.tobytes()]), 1).view(np.int64)[0])


def _profile(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = shingle_set(text)
        found = len(shingles) > 0
        rows.append((len(shingles), _set_id(shingles) if found else None, minhash_keys(shingles).view(np.int64) if found else []))
    out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"])
    return out.astype({"set_id": "Int64"})


def _shingle_sets(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_set(t).view(np.int64) for t in texts])


def region_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join exactly the components of the sets at the threshold.

    Each set in turn is a pivot unless the triangle inequality or the sizes rule
    out every set that is not yet in its component.
    """
    sizes = np.array([len(s) for s in sets])
    tokens, which = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(which, kind="stable")
    holders, starts = owner[order], np.searchsorted(which[order], np.arange(len(tokens) + 1))
    ends = np.cumsum(sizes)
    component, links, seen = np.arange(len(sets)), [], []
    for x in range(len(sets)):
        rivals = component != component[x]
        rivals &= 100 * np.minimum(sizes, sizes[x]) >= SIMILAR_PERCENT * np.maximum(sizes, sizes[x])
        for distance in seen[-PIVOTS:]:
            rivals &= np.abs(distance - distance[x]) <= APART
        if not rivals.any():
            continue
        own = which[ends[x] - sizes[x] : ends[x]]
        common = np.bincount(np.concatenate([holders[starts[t] : starts[t + 1]] for t in own]), minlength=len(sets))
        union = sizes + sizes[x] - common
        seen.append(1 - common / union)
        for y in np.flatnonzero(rivals & (100 * common >= SIMILAR_PERCENT * union)):
            if component[y] != component[x]:
                links.append((x, int(y)))
                component[component == component[y]] = component[x]
    return links


def _join_regions(group: pd.DataFrame) -> pd.DataFrame:
    """The links within each region of a group of whole regions."""
    links = []
    for _, region in group.groupby("region", sort=False):
        region = region.drop_duplicates("set_id")
        ids = region["set_id"].to_numpy()
        links += [(ids[x], ids[y]) for x, y in region_links([s.view(np.uint64) for s in region["shingles"]])]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _distance(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 1 - common / (F.size(a) + F.size(b) - common)


def _weight(shingles: str = "shingles") -> Column:
    """What the rows count together."""
    return F.sum(F.ceil(F.size(shingles) / DOC_SHINGLES))


def _large_regions(rows: DataFrame, region_docs: int) -> DataFrame:
    """Size and randomly drawn pivots of the regions of more than ``region_docs``
    documents. Tasks combine their rows first, so that a large region is spread out."""
    draw = [F.min_by("set_id", F.xxhash64(F.lit(k), "region", "set_id")) for k in range(PIVOTS)]
    regions = rows.groupBy("region").agg(_weight().alias("n"), *[d.alias(f"pivot{k}") for k, d in enumerate(draw)])
    pivots = F.array_distinct(F.array(*[f"pivot{k}" for k in range(PIVOTS)]))
    return staged(regions.where(F.col("n") > region_docs).select("region", "n", pivots.alias("drawn")), "large")


def _measured(rows: DataFrame, large: DataFrame) -> DataFrame:
    """The rows of large regions with their distances to the region's pivots."""
    drawn = large.select("region", "n", F.explode("drawn").alias("set_id"))
    pivots = rows.join(drawn, ["region", "set_id"]).groupBy("region", "n").agg(F.collect_set(F.struct("set_id", "shingles")).alias("pivots"))
    away = F.transform("pivots", lambda p: _distance(F.col("shingles"), p["shingles"]))
    return staged(rows.join(pivots, "region").select("*", F.col("pivots.set_id").alias("pivot_ids"), away.alias("away")).drop("pivots"), "distances")


def _pivots_within(reach: str) -> Column:
    """One row for each pivot at a distance of ``reach`` (SQL) or less."""
    return F.explode(F.filter(F.sequence(F.lit(0), F.size("away") - 1), lambda k: F.get("away", k) <= F.expr(reach))).alias("pivot")


def _shapes(measured: DataFrame) -> DataFrame:
    """Of each region: the size of its largest cell (``widest``), the pivot that
    most documents are linked to (``centre``) and their number (``ball``)."""
    cells = measured.select("region", "shingles", _pivots_within(CELL_REACH)).groupBy("region", "pivot").agg(_weight().alias("count"))
    balls = measured.select("region", "shingles", _pivots_within(f"{APART}D")).groupBy("region", "pivot").agg(_weight().alias("count"))
    centres = balls.groupBy("region").agg(F.max_by("pivot", F.struct("count", "pivot")).alias("centre"), F.max("count").alias("ball"))
    return staged(cells.groupBy("region").agg(F.max("count").alias("widest")).join(centres, "region"), "shapes")


def _across(rows: DataFrame, region_docs: int) -> DataFrame:
    """Small regions in which every row ``inside`` meets every row that is not."""
    half, inner = max(1, region_docs // 2), F.coalesce("ball", F.col("n") / 2)
    inner_blocks, outer_blocks = F.ceil(inner / half), F.greatest(F.ceil((F.col("n") - inner) / half), F.lit(1))
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("inside"), inner_blocks).otherwise(outer_blocks))
    others = F.sequence(F.lit(0), F.when(F.col("inside"), outer_blocks).otherwise(inner_blocks) - 1)
    met = rows.select("*", own.alias("own"), F.explode(others).alias("other"))
    blocks = F.when(F.col("inside"), F.struct("own", "other")).otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))
    return met.select(F.xxhash64("region", blocks).alias("region"), "set_id", "shingles")


def divide_regions(rows: DataFrame, region_docs: int = REGION_DOCS) -> tuple[DataFrame, DataFrame]:
    """``rows`` (``region``, ``set_id``, ``shingles``) in regions of about
    ``region_docs`` rows at most, and the links (``a``, ``b``) found on the way.

    A large region is divided among pivots if that at least halves it. If it does
    not, many documents are alike. Those similar to one pivot are linked to it and
    so to each other; they only have to meet the documents around them, block by
    block, and the rest is divided again. A region without such a pivot is halved
    at random, and the halves meet block by block too.
    """
    done, links = [], [rows.select(F.col("set_id").alias("a"), F.col("set_id").alias("b")).limit(0)]
    while True:
        large = _large_regions(rows, region_docs)
        done.append(rows.join(large, "region", "left_anti"))
        if large.isEmpty():
            return reduce(DataFrame.unionByName, done), reduce(DataFrame.unionByName, links)
        measured = _measured(rows, large)
        measured = measured.join(_shapes(measured), "region")
        cells = measured.where("2 * widest <= n").select("region", "set_id", "shingles", _pivots_within(CELL_REACH))
        dense = measured.where("2 * widest > n").withColumns(
            {"ball": F.when(F.col("ball") * 10 >= F.col("n"), F.col("ball")), "gap": F.get("away", "centre")}
        )
        half = F.pmod(F.xxhash64("set_id", "region"), F.lit(2)) == 0
        dense = dense.withColumn("inside", F.when(F.col("ball").isNotNull(), F.col("gap") <= APART).otherwise(half))
        links.append(dense.where("ball is not null and inside").select(F.col("set_id").alias("a"), F.get("pivot_ids", "centre").alias("b")))
        done.append(_across(dense.where(F.col("ball").isNull() | (F.col("gap") <= 2 * APART)), region_docs))
        rest = dense.where("ball is null or not inside")
        rows = cells.select(F.xxhash64("region", "pivot").alias("region"), "set_id", "shingles").unionByName(
            rest.select(F.xxhash64("region", "inside").alias("region"), "set_id", "shingles")
        )


def _candidate_regions(profiles: DataFrame) -> DataFrame:
    """``set_id`` and ``region`` of the sets that share a key with another set."""
    keys = profiles.select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    # A set meets at most one first member for each of its keys. Joining these to
    # the smallest of them keeps the edges near the number of sets.
    met = keys.join(shared.select("key", "first"), "key").groupBy("set_id").agg(F.collect_set("first").alias("met"))
    edges = met.select(F.explode(F.array_append("met", F.col("set_id"))).alias("a"), F.array_min("met").alias("b")).distinct()
    return connected_components(edges).withColumnsRenamed({"node": "set_id", "component": "region"})


def near_duplicate_components(docs: DataFrame, region_docs: int = REGION_DOCS) -> DataFrame:
    """``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``group`` and
    ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links of at least 80 percent
    similarity lead to, and ``group`` a key that linked documents share. Null, empty and word-free texts have no shingles and are
    linked with nothing. Equal texts are linked, repeated rows included. Null ids
    are never the smallest. An empty table gives an empty result; other columns
    are not read.
    """
    profile = F.pandas_udf(_profile, "n_shingles long, set_id long, keys array<long>")
    profiles = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), profile("text").alias("p")).select("doc_id", "text_key", "p.*"),
        "profiles",
    )
    regions = _candidate_regions(profiles)
    # One document stands for all that have the same set.
    chosen = (
        profiles.join(regions, "set_id").groupBy("set_id", "region")
        .agg(F.min(F.struct("text_key", "doc_id")).alias("of")).select("set_id", "region", "of.*")
    )
    sets = F.pandas_udf(_shingle_sets, "array<long>")
    text = docs.select("text", "doc_id", F.xxhash64("text").alias("text_key"))
    members = text.join(chosen, (text["text_key"] == chosen["text_key"]) & text["doc_id"].eqNullSafe(chosen["doc_id"]))
    members = staged(members.select("region", "set_id", sets("text").alias("shingles")), "members")
    members, found = divide_regions(members, region_docs)
    groups = 1 + (members.agg(_weight()).first()[0] or 0) // REGION_DOCS
    bucket = F.pmod(F.xxhash64("region"), F.lit(groups))
    links = members.groupBy(bucket.alias("bucket")).applyInPandas(_join_regions, "a long, b long").unionByName(found)
    joined = connected_components(links).withColumnsRenamed({"node": "set_id"})
    labelled = profiles.drop("keys").join(joined, "set_id", "left").withColumn("label", F.coalesce("component", "set_id"))
    first = labelled.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(first, "label", "left").select(
        "doc_id", "text_key", "n_shingles", F.col("label").alias("group"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its columns: the one
    with the smallest ``doc_id``. Documents without shingles all stay."""
    found = near_duplicate_components(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("of")
    chosen = found.where("group is not null").groupBy("group").agg(first).select("of.doc_id", "of.text_key")
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = (keyed[key] == chosen["text_key"]) & keyed["doc_id"].eqNullSafe(chosen["doc_id"])
    kept = keyed.join(chosen, same, "left_semi").dropDuplicates([key, "doc_id"]).drop(key)
    return kept.unionByName(docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    found = near_duplicate_components(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")
