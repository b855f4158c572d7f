"""Mixing sources to target weights by a low-discrepancy schedule.

1. Targets: every source has a weight, the weights share the whole corpus, and
   no source gives more than max_repeats times its size; what it can't give is
   shared again among the others by weight.
2. The documents of a source are put in a random but repeatable order and cut
   into blocks of equal numbers of words.
3. Slot i of the schedule is the point frac(i * golden ratio). Laid over the
   cumulative shares of the sources, these points give every stretch of the
   schedule nearly the right mix. The slots of a source are ranked, and its
   n-th slot takes its n-th block; after the last block it starts again.

Running sums and ranks are built from parts: within small parts by a window,
and over the parts by a second window. So a source with a third of all
documents is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuescope.llm.workspace import Workspace

GOLDEN = 0.6180339887498949
SLOTS_A_PART = 4096


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """sizes: (source, weight, source_size). Adds `target`: min(max_repeats *
    size, level * weight), with one level for which the targets add up to all
    sizes. Sources full at a low level come first, so the level follows from
    running sums. One row per source."""
    full_at = (F.col("source_size") * max_repeats / F.col("weight")).alias("full_at")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - max_repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.select("*", full_at).withColumn("_level", level)
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("full_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least(F.col("source_size") * float(max_repeats), F.coalesce("_level", F.lit(0.0)) * F.col("weight")))
        .drop("full_at", "_level")
    )


def _placed(docs: DataFrame, seed: int, parts: int) -> DataFrame:
    """docs with `start`: words of the same source before each document in the
    shuffled order."""
    docs = docs.withColumn("_order", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn("_part", F.pmod("_order", F.lit(parts)))
    within = Window.partitionBy("source", "_part").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    sums = docs.groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    inside = docs.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    return (
        inside.join(sums, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        .withColumn("start", F.col("start") + F.col("_before")).drop("_order", "_part", "_s", "_p", "_before")
    )


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """targets: (source, source_size, target). Returns (position, source, turn,
    block, words): which block of which source comes at each position. turn
    counts the earlier passes over the source, and words is block_words except
    for the last block of a source and its last slot."""
    spark = targets.sparkSession
    needs = targets.filter("target >= 0.5").withColumn("words", F.round("target").cast("long"))
    needs = needs.withColumn("blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        # whole passes have one shorter block each at their end
        "slots", F.floor(F.col("words") / F.col("source_size")) * F.col("blocks") + F.ceil(F.pmod("words", "source_size") / block_words)
    )
    upto = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    needs = needs.withColumn("_all", F.sum("slots").over(everything)).withColumn("_to", F.sum("slots").over(upto) / F.col("_all"))
    needs = needs.withColumn("_from", F.col("_to") - F.col("slots") / F.col("_all"))
    head = needs.agg(F.max("_all").alias("n"), F.count(F.lit(1)).alias("sources")).first()
    total, cells = head["n"] or 0, max(head["sources"], 1) * 4
    # equal cells of the unit interval: a point looks only at the sources of its cell
    ranges = needs.withColumn("_cell", F.explode(F.sequence(F.floor(F.col("_from") * cells), F.least(F.floor(F.col("_to") * cells), F.lit(cells - 1)))))
    points = spark.range(total).select(F.col("id").alias("position"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("_x"))
    points = points.withColumn("_cell", F.floor(F.col("_x") * cells))
    hits = points.join(ranges, "_cell").filter("_x >= _from and _x < _to").select("position", "source", F.floor(F.col("position") / SLOTS_A_PART).alias("_part"))
    parts = hits.groupBy("source", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_s"), F.col("_part").alias("_p"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ranked = (
        hits.withColumn("_rank", F.row_number().over(Window.partitionBy("source", "_part").orderBy("position")) - 1)
        .join(parts, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_part") == F.col("_p")))
        .select("source", "position", (F.col("_rank") + F.col("_before")).alias("rank"))
    )
    # the points may leave a source a few slots short; these follow at the end
    have = hits.groupBy(F.col("source").alias("_s")).agg(F.count(F.lit(1)).alias("_have"))
    short = needs.join(have, F.col("source").eqNullSafe(F.col("_s")), "left").withColumn("_have", F.coalesce("_have", F.lit(0))).filter("_have < slots")
    short = short.select("source", F.lit(total).alias("position"), F.explode(F.sequence(F.col("_have"), F.col("slots") - 1)).alias("rank"))
    about = needs.select(F.col("source").alias("_s"), "slots", "blocks", "words", "source_size")
    turn, block = F.floor(F.col("rank") / F.col("blocks")), F.pmod("rank", "blocks")
    left = F.col("words") - turn * F.col("source_size") - block * block_words
    return (
        ranked.unionByName(short).join(about, F.col("source").eqNullSafe(F.col("_s"))).filter("rank < slots")
        .select(
            "position", "source", turn.alias("turn"), block.alias("block"),
            F.least(left, F.col("source_size") - block * block_words, F.lit(block_words)).cast("long").alias("words"),
        )
    )


def mix_sources(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, block_words: int = 256, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """docs: (doc_id, source, size), size in words; weights: (source, weight).

    Returns (mixed, slices). mixed has every input row with source_size, target
    and taken, the words of the document that the mix takes, repeats counted.
    slices says which words: (doc_id, source, size, start, turn, position,
    first, words) is a stretch of a document from word `first` on, to be read
    at `position` of the schedule.

    Rows without a source form a source of their own. Documents without words
    take no part and get taken = 0. Repeated rows are documents of their own.
    The order depends on doc_id, size and seed only, so reruns agree.
    """
    ws = Workspace(docs.sparkSession, "mixing")
    docs = ws.table(docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size")), "sizes")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_s"), "weight")
    totals = totals.join(weights, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    targets = ws.table(source_targets(totals, max_repeats), "targets")
    parts = max(1, docs.count() // 2_000)
    placed = ws.table(_placed(docs, seed, parts), "placed")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))
    pieces = placed.filter("size > 0").withColumn("block", F.explode(blocks))
    slots = schedule(targets, block_words).withColumnRenamed("source", "_s").withColumnRenamed("block", "_b")
    first = F.greatest(F.col("block") * block_words, F.col("start"))
    end = F.least(F.col("block") * block_words + F.col("words"), F.col("start") + F.col("size"))
    slices = (
        pieces.join(slots, F.col("source").eqNullSafe(F.col("_s")) & (F.col("block") == F.col("_b"))).filter(end > first)
        .select("doc_id", "source", "size", "start", "turn", "position", (first - F.col("start")).alias("first"), (end - first).alias("words"))
    )
    slices = ws.table(slices, "slices")
    taken = slices.groupBy("source", "start").agg(F.sum("words").alias("taken")).select(F.col("source").alias("_s"), F.col("start").alias("_at"), "taken")
    mixed = placed.join(
        taken, F.col("source").eqNullSafe(F.col("_s")) & (F.col("start") == F.col("_at")) & (F.col("size") > 0), "left"
    ).select("doc_id", "source", "size", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    about = targets.select(F.col("source").alias("_s"), "source_size", "target")
    mixed = mixed.join(about, F.col("source").eqNullSafe(F.col("_s")), "left").select("doc_id", "source", "size", "source_size", "target", "taken")
    ws.drop("sizes")
    return mixed, slices


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """(source, weight): the given weights dealt in turn to the sources in code
    point order, a missing source last."""
    sources = docs.select("source").distinct()
    k = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    return sources.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), k + 1).alias("weight"))


def word_count(text: str = "text"):
    """Number of `[^\\x20\\x09-\\x0D]+` in a text column; 0 for null."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.size(words).cast("long")


def mixed_documents(docs: DataFrame, weights: DataFrame, max_repeats: int = 3) -> DataFrame:
    """docs: (doc_id, text, source, ...). Returns the mix itself: the input
    columns, turn and position, one row for each time that the mix takes a
    document (columns of these names are replaced). Sorted by position it is
    the schedule. Where a source's last block ends inside a document, the text
    is cut after the last word taken, with its words joined by blanks."""
    columns = [c for c in docs.columns if c not in ("turn", "position")]
    key = F.to_json(F.struct("doc_id", F.xxhash64("text").alias("text"), "source"))
    keyed = docs.select(*columns, key.alias("_doc"), word_count().alias("_size"))
    _, slices = mix_sources(keyed.select(F.col("_doc").alias("doc_id"), "source", F.col("_size").alias("size")), weights, max_repeats)
    taken = slices.groupBy(F.col("doc_id").alias("_doc"), "start", "turn").agg(F.min("position").alias("position"), F.sum("words").alias("_words"))
    # repeated rows are one text here and as many rows of `taken`; both steps deal
    # the texts out by the same key, so they are shuffled once
    texts = keyed.dropDuplicates(["_doc"])
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    text = F.when(F.col("_words") < F.col("_size"), F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), " ")).otherwise(F.col("text"))
    return texts.join(taken.hint("merge"), "_doc").select(*[text.alias("text") if c == "text" else c for c in columns], "turn", "position")
