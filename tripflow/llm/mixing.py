"""Mixing documents so that every source gets its share of the words.

Documents are summed up by membership pattern, the set of sources they belong
to. A min-cost flow then routes words from the patterns to the sources' quotas.
A pattern's words cost nothing the first time and more with every repetition,
so nothing is repeated while fresh words are left. The flow works on one number
for each pattern; which documents a pattern gives is drawn from a seed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import read_table, staged, unused_name

WEIGHT_CYCLE = (5, 2, 1)
BUDGET = 1.5
MAX_COPIES = 2
SEED = 20
TOP_UPS = 2
LAST_DRAW = (1 << 63) - 1

Pattern = tuple[str | None, ...]


def source_targets(
    sizes: Mapping[str | None, int],
    weights: Sequence[float] = WEIGHT_CYCLE,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
) -> dict[str | None, float]:
    """Words wanted from each source. Sources in order of their names, null
    last, take the weights in turn and share ``budget`` times all words. None
    gets over ``max_copies`` times its size; what is cut off is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    left, sharing, targets = budget * sum(sizes.values()), list(names), {}
    while sharing:
        each = left / sum(weight[s] for s in sharing)
        over = [s for s in sharing if each * weight[s] > max_copies * sizes[s]]
        if not over:
            targets |= {s: each * weight[s] for s in sharing}
            break
        for s in over:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        sharing = [s for s in sharing if s not in targets]
    return targets


def route_words(
    patterns: Mapping[Pattern, int], quotas: Mapping[str | None, int], max_copies: int = MAX_COPIES
) -> dict[Pattern, int]:
    """Words that each pattern gives in a min-cost flow to the quotas.

    Copies are priced by number, so augmenting paths from first copies come
    before any path from second copies: the flow is completed for one copy of
    everything before the next copy is opened.
    """
    members = {s: [p for p in patterns if s in p] for s in quotas}
    flow = {p: dict.fromkeys(p, 0) for p in patterns}
    unmet, given = dict(quotas), dict.fromkeys(patterns, 0)
    for copies in range(1, max_copies + 1):
        for pattern, size in patterns.items():
            while given[pattern] < copies * size:
                # Breadth-first search: a full source passes on words of another pattern.
                # A source may be null, so () stands for none found.
                came: dict = {}
                queue, goal = deque([pattern]), ()
                reached = {pattern}
                while queue and goal == ():
                    p = queue.popleft()
                    for s in p:
                        if s not in came and s in unmet:
                            came[s] = p
                            if unmet[s] > 0:
                                goal = s
                                break
                            for other in members[s]:
                                if other not in reached and flow[other][s] > 0:
                                    reached.add(other)
                                    came[other, "by"] = s
                                    queue.append(other)
                if goal == ():
                    break
                steps, s = [], goal
                while True:
                    p = came[s]
                    before = came.get((p, "by")) if p != pattern else None
                    steps.append((p, s, before))
                    if p == pattern:
                        break
                    s = before
                amount = min(
                    [copies * size - given[pattern], unmet[goal]] + [flow[p][b] for p, _, b in steps if p != pattern]
                )
                for p, s, before in steps:
                    flow[p][s] += amount
                    if p != pattern:
                        flow[p][before] -= amount
                unmet[goal] -= amount
                given[pattern] += amount
    return given


def _measured(sources: Column, seed: int) -> Column:
    """What drawing needs to know of a row, as a struct."""
    members = F.array_sort(F.array_distinct(sources))
    return F.struct(
        members.alias("sources"),
        F.to_json(F.struct(members.alias("s")), {"ignoreNullFields": "false"}).alias("pattern"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )


def _of_pattern(values: Mapping[str, int], pattern: Column) -> Column:
    """The value of each row's pattern; null if it has none."""
    pairs = [F.lit(x) for pair in values.items() for x in pair]
    return F.create_map(*pairs)[pattern].cast("long") if pairs else F.lit(None).cast("long")


def _draw_limits(rows: DataFrame, wanted: Mapping[str, int]) -> dict[str, int]:
    """For each pattern the largest ``draw`` up to which its rows hold no more
    than the wanted words. Sums over 4,096 ranges of draws find the range in
    which the limit lies, and only the rows of that range are sorted."""
    pattern = F.col("pattern")
    rows = rows.withColumns({"part": F.shiftright("draw", 52), "wanted": _of_pattern(wanted, pattern)})
    rows = rows.where("wanted > 0")
    end = F.sum("n").over(Window.partitionBy("pattern").orderBy("part"))
    crossed = {
        r["pattern"]: r["at"]
        for r in rows.groupBy("pattern", "part", "wanted").agg(F.sum("size").alias("n"))
        .withColumn("end", end).where("end > wanted")
        .groupBy("pattern").agg(F.min(F.struct("part", (F.col("end") - F.col("n")).alias("start"))).alias("at"))
        .collect()
    }
    limits = {p: LAST_DRAW for p, n in wanted.items() if n > 0}
    limits |= {p: max(-LAST_DRAW, (at["part"] << 52) - 1) for p, at in crossed.items()}
    inside = rows.where(F.col("part") == _of_pattern({p: at["part"] for p, at in crossed.items()}, pattern))
    start = _of_pattern({p: at["start"] for p, at in crossed.items()}, pattern)
    total = start + F.sum("size").over(Window.partitionBy("pattern").orderBy("draw"))
    last = inside.withColumn("total", total).where("total <= wanted").groupBy("pattern").agg(F.max("draw").alias("draw"))
    return limits | {r["pattern"]: r["draw"] for r in last.collect()}


@dataclass(frozen=True)
class Mix:
    """Sizes and targets of the sources, and which documents the mix takes."""

    sizes: dict[str | None, int]
    targets: dict[str | None, float]
    full_copies: dict[str, int]
    #: Rules for one more copy: largest size and largest draw of each pattern.
    extra_copy: list[tuple[dict[str, int], dict[str, int]]]

    def takes_extra(self, row: str = "") -> Column:
        """Whether a row is taken once more than all of its pattern. ``row`` is
        the prefix of its ``pattern``, ``size`` and ``draw``."""
        pattern, extra = F.col(f"{row}pattern"), F.lit(False)
        for sizes, draws in self.extra_copy:
            small = F.col(f"{row}size") <= _of_pattern(sizes, pattern)
            extra = extra | F.coalesce(small & (F.col(f"{row}draw") <= _of_pattern(draws, pattern)), F.lit(False))
        return extra

    def copies(self, row: str = "") -> Column:
        full = F.coalesce(_of_pattern(self.full_copies, F.col(f"{row}pattern")), F.lit(0))
        return (full + self.takes_extra(row).cast("int")).cast("int")


def plan_mix(
    rows: DataFrame,
    weights: Sequence[float] = WEIGHT_CYCLE,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
) -> Mix:
    """The mix of ``rows``, which have ``sources``, ``pattern``, ``size`` and ``draw``.

    Part of a pattern's documents are taken in seeded order while they fit. The
    gap that the first long document leaves is topped up from documents of at
    most half of it. The driver holds one number for each pattern.
    """
    sums = {
        tuple(r["sources"] or ()): (r["pattern"], r["size"])
        for r in sorted(rows.groupBy("pattern", "sources").agg(F.sum("size").alias("size")).collect(), key=repr)
    }
    sizes: dict[str | None, int] = {}
    for members, (_, size) in sums.items():
        for source in members:
            sizes[source] = sizes.get(source, 0) + size
    targets = source_targets(sizes, weights, budget, max_copies)
    given = route_words({p: n for p, (_, n) in sums.items()}, {s: round(t) for s, t in targets.items()}, max_copies)
    full = {sums[p][0]: n // max(sums[p][1], 1) for p, n in given.items()}
    wanted = {sums[p][0]: n % max(sums[p][1], 1) for p, n in given.items()}
    mix, gaps = Mix(sizes, targets, full, []), wanted
    for turn in range(1 + TOP_UPS):
        largest = {p: gap if turn == 0 else gap // 2 for p, gap in gaps.items()}
        left = rows.where((F.col("size") <= _of_pattern(largest, F.col("pattern"))) & ~mix.takes_extra())
        mix.extra_copy.append((largest, _draw_limits(left, gaps)))
        taken = {
            r["pattern"]: r["n"]
            for r in rows.where(mix.takes_extra()).groupBy("pattern").agg(F.sum("size").alias("n")).collect()
        }
        gaps = {p: n - taken.get(p, 0) for p, n in wanted.items()}
    return mix


def mixed_documents(docs: DataFrame, sources: Column | None = None, seed: int = SEED) -> DataFrame:
    """The documents of a mix, each repeated as often as the mix takes it, with
    their columns.

    ``sources`` is an array of the sources of a row, by default its only
    ``source``; a null source is one of its own. Documents without words are
    left out unless their source is taken in full. An empty table stays empty.
    """
    columns = docs.columns
    measured, copy_name = unused_name(docs, "measured"), unused_name(docs, "copy")
    docs = docs.withColumn(measured, _measured(F.array("source") if sources is None else sources, seed))
    mix = plan_mix(staged(docs.select(f"{measured}.*"), "measured"))
    copy = F.explode(F.array_repeat(F.lit(0), mix.copies(f"{measured}."))).alias(copy_name)
    return docs.select(*columns, copy).select(*columns)


def _of_source(values: Mapping[str | None, float], kind: str) -> Column:
    """The value of a row's only source."""
    source, named = F.col("sources")[0], [x for s, v in values.items() if s is not None for x in (F.lit(s), F.lit(v))]
    by_name = F.create_map(*named)[source] if named else F.lit(None)
    return F.when(source.isNull(), F.lit(values.get(None))).otherwise(by_name).cast(kind)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    docs = read_table(spark, source_dir, "documents")
    rows = staged(docs.select("doc_id", _measured(F.array("source"), SEED).alias("mix")).select("doc_id", "mix.*"), "measured")
    mix = plan_mix(rows)
    return rows.select(
        "doc_id",
        "size",
        _of_source(mix.sizes, "long").alias("source_size"),
        _of_source(mix.targets, "double").alias("target"),
        (F.col("size") * mix.copies()).alias("taken"),
    )
