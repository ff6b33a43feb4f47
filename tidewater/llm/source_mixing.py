"""Interleave the documents of several sources so that every stretch follows their target weights.

Each source is cut into blocks of equal text size. As in Pfair scheduling, block k of a source with
weight w may start at k / w and is due by (k + 1) / w, counted in blocks of the whole stream; the
earliest due block goes next. At every point each source is then less than one block away from its
target. With weights as whole turns of a period, the schedule repeats from period to period, so only one
period is ever laid out; every document finds its slot from it by arithmetic.

Defined results: every document is kept; a null source is a source of its own; null and empty texts have
size 0 and share their neighbour's block; once a source has run out, its turns are skipped and the others
go on in proportion; an empty table gives an empty schedule. A source without a given weight, or with
weight 0, follows after all others. Only the named columns are read, so further columns never clash.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

#: Characters in a block.
BLOCK_CHARS = 100_000
#: Least number of turns in a period; weights are rounded to whole turns.
PERIOD = 1000
#: Default weights are the sources' sizes to this power, which lifts the small ones.
SMOOTHING = 0.7
#: Documents per source that are put in order together.
BUCKET_DOCUMENTS = 100_000


def whole_turns(weights: dict[str | None, float]) -> dict[str | None, int]:
    """Turns of each source in a period, at least one each, by largest remainder."""
    period = max(PERIOD, 10 * len(weights))
    total = sum(weights.values())
    exact = {source: w / total * (period - len(weights)) for source, w in weights.items()}
    turns = {source: 1 + int(x) for source, x in exact.items()}
    missing = period - sum(turns.values())
    by_rest = sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))
    return {source: n + (source in by_rest[:missing]) for source, n in turns.items()}


def period_slots(turns: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slots of each source's turns in one period, earliest deadline first among those released."""
    period = sum(turns.values())
    names = sorted(turns, key=str)
    slots: dict[str | None, list[int]] = {source: [] for source in names}
    waiting = [(0, i) for i in range(len(names))]  # release of each source's next turn
    ready: list[tuple[int, int]] = []  # deadline of each released turn
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i = heapq.heappop(waiting)
            done, n = len(slots[names[i]]), turns[names[i]]
            heapq.heappush(ready, (-(-(done + 1) * period // n), i))
        _, i = heapq.heappop(ready)
        mine, n = slots[names[i]], turns[names[i]]
        mine.append(slot)
        if len(mine) < n:
            heapq.heappush(waiting, (len(mine) * period // n, i))
    return slots


def schedule_sources(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """One row per document: its source, size, block, and the block's slot in the mixed stream.

    Ordered by slot, place and doc_id, the rows are the stream. `place` is the text of the same source
    that comes before the document. Documents of one source come in hash order. They are placed in
    buckets, whose sizes are then added up, so a source holding most rows is spread over many tasks.
    """
    spark = documents.sparkSession
    sized = stored(documents.select(
        "doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    ))
    totals = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("n_chars").alias("chars")).collect()
    if weights is None:
        weights = {r.source: max(r.chars, 1) ** SMOOTHING for r in totals}
    wanted = {s: w for s, w in weights.items() if w > 0 and any(r.source == s for r in totals)}
    turns = whole_turns(wanted) if wanted else {}
    plan = spark.createDataFrame(
        [(source, turns[source], slots) for source, slots in period_slots(turns).items()],
        "source string, turns long, slots array<long>",
    )

    buckets = max((r.n for r in totals), default=0) // BUCKET_DOCUMENTS + 1
    mixed = F.xxhash64("doc_id")
    before = (Window.unboundedPreceding, -1)
    placed = sized.withColumn("bucket", F.pmod(mixed, F.lit(buckets))).withColumn(
        "in_bucket",
        F.sum("n_chars").over(Window.partitionBy("source", "bucket").orderBy(mixed, "doc_id").rowsBetween(*before)),
    )
    starts = placed.groupBy("source", "bucket").agg(F.sum("n_chars").alias("chars")).select(
        "source", "bucket", F.sum("chars").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(*before)).alias("start"),
    )
    d, s, p = placed.alias("d"), starts.alias("s"), plan.alias("p")
    joined = d.join(
        s, F.col("d.source").eqNullSafe(F.col("s.source")) & (F.col("d.bucket") == F.col("s.bucket"))
    ).join(F.broadcast(p), F.col("d.source").eqNullSafe(F.col("p.source")), "left")
    zero = F.lit(0).cast("long")
    joined = joined.select(
        "d.doc_id", "d.source", "d.n_chars", "p.turns", "p.slots",
        (F.coalesce("start", zero) + F.coalesce("in_bucket", zero)).alias("place"),
    ).withColumn("block", F.floor(F.col("place") / BLOCK_CHARS))
    turn = F.get("slots", F.pmod("block", "turns").cast("int"))
    slot = F.floor(F.col("block") / F.col("turns")) * sum(turns.values()) + turn
    return joined.select("doc_id", "source", "n_chars", "block", slot.alias("slot"), "place")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The same documents in the order of the mixed stream, over files that follow one another."""
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    schedule = schedule_sources(documents, weights).dropDuplicates(["doc_id"])
    slots = schedule.select(F.col("doc_id").alias("id"), F.coalesce("slot", F.lit(2**62)).alias("slot"), "place")
    ordered = documents.select("doc_id", row).join(slots, F.col("doc_id").eqNullSafe(F.col("id")))
    order = ("slot", "place", "doc_id")
    return ordered.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
