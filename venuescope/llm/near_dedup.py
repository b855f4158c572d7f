"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

1. Each text becomes its set of distinct word shingles. The `sketch_size`
   smallest hashes of one hash function are its sketch. Texts with equal sets
   form one class, so exact copies are settled before any comparison.
2. Every two retained values that follow each other in a sketch have inverted
   lists, by size, of the classes that retain both. One value alone may be a
   common phrase, and its list mostly unrelated texts. A list is compared
   through one anchor, its most typical member, so a list of n members gives
   n - 1 pairs instead of n * n. Its members may be copies of each other without
   being close to the anchor. So they are listed anew by values that they retain
   and the anchor doesn't, and get further anchors among themselves, until no two
   are left in a list.
3. The bottom-k sketch of the union of two sets estimates their similarity.
   Pairs far below the threshold are dropped there.
4. The rest is compared on full sets, as differences from the anchor: the
   shingles that a text has beyond it and those that it lacks.
5. Members of a list may be similar to each other although one of them is not
   similar to the anchor. Both are then near it, since Jaccard distance is a
   metric, and their differences from it tell their own similarity. Each such
   text is first tried with the texts closest to the anchor that share a
   difference with it, which connects most. Only those that are still apart from
   their anchor's group are compared with all texts near the anchor.
6. Connected components over the links give each document its group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.llm import words as W
from venuescope.llm.prefilter import bitmap, may_match
from venuescope.llm.workspace import Workspace
from venuescope.operators.graph import connected_components

#: Share of the sketch from which two texts count as related to their anchor.
RELATED = 0.25
#: How far above the threshold an estimate must be for two texts to be surely linked.
MARGIN = 0.13
#: Longest list whose members are all compared with each other.
SHORT = 6
#: Pairs for each text from which the last lists are no longer few.
FEW = 0.1


def _set_keys(first: np.ndarray, keys: np.ndarray) -> pa.Array:
    """A 128-bit key of each set, null for an empty one."""
    sums = np.zeros((len(keys) + 1, 2), np.uint64)
    for salt in (0, 1):
        np.cumsum(W.mixed(keys.view(np.uint64) + np.uint64(salt + 1)), out=sums[1:, salt])
    sets = sums[first[1:]] - sums[first[:-1]]
    return pa.array([x.tobytes() if n else None for x, n in zip(sets, np.diff(first).tolist())], pa.binary())


def _sketches(width: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            first, keys = W.shingle_sets(W.Texts(batch.column("text")).words(), width)
            n = np.diff(first)
            row = np.repeat(np.arange(len(n)), n)
            kept = np.arange(len(keys)) - first[row] < size
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    _set_keys(first, keys),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.minimum(n, size))]), pa.int32()), pa.array(keys[kept])),
                ],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            first, keys = W.shingle_sets(W.Texts(batch.column("text")).words(), width)
            shingles = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(keys))
            yield pa.RecordBatch.from_arrays([_set_keys(first, keys), shingles], names=["set_key", "shingles"])

    return run


def _estimate(a: Column, b: Column, size: int) -> Column:
    """Similarity of two sets from the bottom-k sketch of their union."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    return F.size(F.array_intersect(union, F.array_intersect(a, b))) / F.size(union)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, sketch_size: int = 32) -> DataFrame:
    """docs: (doc_id, text). Returns one row per input row: doc_id, n_shingles,
    component_id (smallest doc_id of its group) and kept (doc_id = component_id).

    Two texts are linked if 100 * |intersection| >= percent * |union| over their
    distinct `width`-word shingles; words are lower-cased (A-Z) and split at
    white space. A text with fewer words is one shingle. Null, empty and blank
    texts have no shingles and stand alone. Rows that repeat a doc_id are
    judged each by its own text. Rows without a doc_id join the group of equal
    sets; if no row of that group has an id, component_id is null and they are
    kept. Other columns are ignored.

    Every link is confirmed on full sets. Candidates come from sketches, so a
    link can be missed where nearly all shingles are common to many texts.
    """
    ws = Workspace(docs.sparkSession, "near-dedup")
    rows, groups = _groups(ws, docs, width, percent, sketch_size)
    first = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    out = rows.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left").select(
        "doc_id", "n_shingles", first.alias("component_id")
    )
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, sketch_size: int = 32) -> DataFrame:
    """docs: (doc_id, text, ...). Returns the input columns with one row of each
    group of near_duplicates(): the one with the smallest doc_id. Of rows that
    repeat both doc_id and text one stays. Texts without words all stay."""
    ws = Workspace(docs.sparkSession, "near-dedup")
    rows, groups = _groups(ws, docs, width, percent, sketch_size)
    shared = rows.join(groups.filter("rows > 1").select("set_key"), "set_key").select(F.col("doc_id").alias("id"))
    bits = ws.table(bitmap(shared), "bits")  # documents outside all groups don't move
    alone, grouped = may_match(docs, bits, "doc_id", matching=False), may_match(docs, bits, "doc_id")
    keepers = groups.filter("keeper").select(F.col("set_key").alias("_key"), F.col("component_id").alias("_id"))
    tagged = W.add_column(grouped, "_set", T.BinaryType(), lambda: lambda column: _set_keys(*W.shingle_sets(W.Texts(column).words(), width)))
    # both keys: the copies of one text spread over all tasks
    kept = tagged.join(keepers, (F.col("_set") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))).dropDuplicates(["_set", "doc_id"])
    blank = tagged.filter("_set is null")
    return alone.unionByName(blank.select(*docs.columns)).unionByName(kept.select(*docs.columns))


def _groups(ws: Workspace, docs: DataFrame, width: int, percent: int, size: int) -> tuple[DataFrame, DataFrame]:
    """The sketch of each row, and (set_key, component_id, keeper, rows) of each
    distinct set: keeper marks the one set of a group that stands for it, and
    rows is the size of the group."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = docs.mapInArrow(_sketches(width, size), "doc_id long, n_shingles long, set_key binary, sketch array<long>")
    rows = ws.table(sketched, "rows")
    classes = rows.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")
    )
    classes = ws.table(classes, "classes")
    links = _links(ws, docs, classes, width, percent / 100, size)
    found = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id"))).distinct()
    linked = connected_components(found, links).select(F.col("id").alias("set_key"), "component")
    groups = classes.select("set_key", "first_id", "copies").join(linked, "set_key", "left").withColumn(
        "component", F.coalesce("component", "set_key")
    )
    top = F.min(F.struct(F.col("first_id").isNull().alias("missing"), "first_id", "set_key")).alias("top")
    groups = groups.join(groups.groupBy("component").agg(top, F.sum("copies").alias("rows")), "component").select(
        "set_key", F.col("top.first_id").alias("component_id"), (F.col("set_key") == F.col("top.set_key")).alias("keeper"), "rows"
    )
    groups = ws.table(groups, "groups")
    ws.drop("classes", "pairs", "needed", "sets", "compared", "first_links", "links")
    return rows, groups


def _links(ws: Workspace, docs: DataFrame, classes: DataFrame, width: int, least: float, size: int) -> DataFrame:
    """(src, dst) between set_keys: enough exact links to connect every group."""
    pairs = _anchored_pairs(ws, classes, least, size)
    needed = pairs.select("set_key").union(pairs.select(F.col("anchor").alias("set_key"))).distinct()
    texts = classes.select("set_key", F.col("first_id").alias("doc_id")).join(needed, "set_key")
    texts = ws.table(texts, "needed")
    found = may_match(docs, bitmap(texts.select("doc_id")), "doc_id")
    # ids may repeat or be missing, so a set goes by the key of its own text
    sets = found.select("text").mapInArrow(_full_sets(width), "set_key binary, shingles array<long>")
    sets = ws.table(sets.join(texts, "set_key", "left_semi").dropDuplicates(["set_key"]), "sets")
    own, other = F.col("shingles"), F.col("anchor_shingles")
    compared = (
        pairs.join(sets, "set_key")
        .join(sets.select(F.col("set_key").alias("anchor"), F.col("shingles").alias("anchor_shingles")), "anchor")
        .select(
            "set_key", "anchor", F.size(other).alias("c"),
            F.array_sort(F.array_except(own, other)).alias("added"), F.array_sort(F.array_except(other, own)).alias("lacking"),
        )
        .withColumn("e", F.size("added")).withColumn("a", F.size("lacking"))
        .select(
            "set_key", "anchor", "c", "a", "e", F.concat("added", "lacking").alias("differences"),
            (F.col("a") + least * F.col("e")).alias("w"),
            (F.col("c") - F.col("a") >= least * (F.col("c") + F.col("e")) - 1e-9).alias("linked"),
        )
    )
    compared = ws.table(compared, "compared")
    direct = compared.filter("linked").select(F.col("set_key").alias("src"), F.col("anchor").alias("dst"))
    # Jaccard distance is a metric: what is linked to a text that is linked to
    # the anchor has at least this similarity to the anchor
    is_near = F.col("c") - F.col("a") >= (2 * least - 1) * (F.col("c") + F.col("e")) - 1e-6
    near = compared.filter(is_near)
    # texts further away may share a passage with the anchor and the rest with each
    # other: the smallest hashes of what they have beyond the anchor are a sketch of it
    beyond = F.slice("differences", F.lit(1), F.least(F.col("e"), F.lit(size)))
    items = compared.withColumn("items", F.when(is_near, F.col("differences")).otherwise(beyond))
    first = ws.table(direct.union(_links_through_nearest(items, least)), "first_links")
    ends = first.select(F.col("src").alias("id")).union(first.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(ends, first)
    own, main = (groups.select(F.col("id").alias(of), F.col("component").alias(name)) for of, name in (("set_key", "group"), ("anchor", "main")))
    near = near.join(own, "set_key", "left").withColumn("group", F.coalesce("group", "set_key"))
    apart = near.filter("not linked").join(main, "anchor", "left").filter("main is null or group != main").select("anchor", "set_key")
    return ws.table(first.union(_links_beside_anchor(near, apart, least)), "links")


def _similar(a: str, b: str, least: float) -> Column:
    """Whether two texts of one anchor are linked, from their differences:
    |intersection| = c - a1 - a2 + common, |union| = c + e1 + e2 - common."""
    common = F.size(F.array_intersect(f"{a}.differences", f"{b}.differences"))
    inter = F.col(f"{a}.c") - F.col(f"{a}.a") - F.col(f"{b}.a") + common
    return inter >= least * (F.col(f"{a}.c") + F.col(f"{a}.e") + F.col(f"{b}.e") - common) - 1e-9


def _links_through_nearest(texts: DataFrame, least: float) -> DataFrame:
    """Links of texts that are not linked to their anchor with the text nearest
    to the anchor that shares a difference with them: one candidate for each
    difference in `items`, which connects most of them."""
    items = texts.select("anchor", "set_key", "linked", "w", F.explode("items").alias("item"))
    nearest = items.groupBy("anchor", "item").agg(F.min(F.struct("w", "set_key")).alias("top"))
    pairs = items.filter("not linked").join(nearest, ["anchor", "item"]).select("anchor", "set_key", F.col("top.set_key").alias("other"))
    pairs = pairs.filter("set_key != other").distinct()
    text = F.struct("c", "a", "e", "differences")
    one, two = texts.select("anchor", "set_key", text.alias("one")), texts.select("anchor", F.col("set_key").alias("other"), text.alias("two"))
    found = pairs.join(one, ["anchor", "set_key"]).join(two, ["anchor", "other"]).filter(_similar("one", "two", least))
    return found.select(F.col("set_key").alias("src"), F.col("other").alias("dst"))


def _anchored_pairs(ws: Workspace, classes: DataFrame, least: float, size: int) -> DataFrame:
    """(set_key, anchor): each class with the anchors of its lists, if the
    sketches say that they are related. Written as the table "pairs"."""
    # Linked sets differ in size by at most 1 / least. Lists by value and size
    # class keep short texts, which may consist of one common passage, apart
    # from long ones; each text is in two classes, so linked ones share one.
    step = F.floor(F.log("n") / math.log(1 / least) + 1e-9)
    # 64 bits of the set's key name it here; the sketches, joined by them, and the full sets settle the rest
    named = classes.withColumn("id", F.xxhash64("set_key"))
    following = F.transform("sketch", lambda value, i: F.struct(F.xxhash64(value, F.get("sketch", i + 1)).alias("value"), value.alias("last")))
    # the last value has none after it and counts only where it is the whole set
    following = F.slice(following, F.lit(1), F.greatest(F.size("sketch") - 1, F.lit(1)))
    values = named.select("id", F.explode(following).alias("of"), step.alias("step")).select(
        "id", F.explode(F.array(F.xxhash64("of.value", "step"), F.xxhash64("of.value", F.col("step") + 1))).alias("value"), "of.last"
    )
    sketches = named.select("id", "set_key", "sketch")
    anchor_sketches = sketches.select(F.col("id").alias("anchor_id"), F.col("set_key").alias("anchor"), F.col("sketch").alias("anchor_sketch"))
    # Each turn's lists share one more value, which that turn's anchors have too,
    # so there are at most as many turns as retained values. Short lists need no
    # anchor and no further turn, nor do the last lists, once all their pairs are
    # few beside the number of texts.
    few, turn, related = classes.count() * FEW, 0, []
    while True:
        shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
        lists = ws.table(values.join(shared, "value"), f"lists-{turn}")
        ws.drop(f"met-{turn - 1}")
        left = lists.agg(F.sum(F.col("members") - 1)).first()[0] or 0
        if turn and not left:
            break
        is_short = (F.col("members") <= SHORT) | F.lit(left / 2 <= few)
        long = lists.filter(~is_short)
        with_anchor = long.join(_anchors(long), "value").filter("id != anchor_id").groupBy("id", "anchor_id").agg(F.collect_set("last").alias("last"))
        together = lists.filter(is_short).groupBy("value").agg(F.collect_set("id").alias("ids"))
        in_short = together.select(F.explode("ids").alias("id"), "ids").select("id", F.explode(F.filter("ids", lambda x: x > F.col("id"))).alias("anchor_id"))
        met = (
            with_anchor.unionByName(in_short.distinct(), allowMissingColumns=True)
            .join(sketches, "id")
            .join(anchor_sketches, "anchor_id")
            .withColumn("alike", _estimate(F.col("sketch"), F.col("anchor_sketch"), size))
            .withColumn("own", F.array_except("sketch", "anchor_sketch"))
        )
        # of the values that the anchor lacks, the next one after each shared value
        after = F.transform("last", lambda x: F.coalesce(F.get(F.filter("own", lambda y: y > x), F.lit(0)), F.get("own", F.lit(0))))
        # what is linked to a text that is surely linked to the anchor is near the anchor
        again = F.when(F.col("alike") < least + MARGIN, F.array_compact(F.array_distinct(after)))
        met = ws.table(met.select("id", "anchor_id", "set_key", "anchor", "alike", again.alias("again")), f"met-{turn}")
        related.append(ws.table(met.filter(F.col("alike") >= RELATED).select("set_key", "anchor"), f"related-{turn}"))
        ws.drop(f"lists-{turn}")
        values = met.select("id", "anchor_id", F.explode("again").alias("last")).select("id", F.xxhash64("anchor_id", "last").alias("value"), "last")
        turn += 1
    pairs = ws.table(reduce(DataFrame.union, related).distinct(), "pairs")
    ws.drop(f"lists-{turn}", *(f"related-{k}" for k in range(turn)))
    return pairs


def _anchors(lists: DataFrame) -> DataFrame:
    """(value, anchor_id): the most typical member of each list."""
    # The original of many near copies retains the values that most of them
    # retain, so its lists are about equally long. An edit brings in shorter or,
    # with common words, longer ones.
    lengths = lists.groupBy("id").agg(F.array_sort(F.collect_list("members")).alias("lengths"))
    middle = F.element_at("lengths", (F.size("lengths") / 2 + 1).cast("int"))
    usual = lengths.withColumn("middle", middle).select(
        "id", F.size(F.filter("lengths", lambda n: n.between(F.col("middle") * 0.6, F.col("middle") * 1.6))).alias("usual"), "middle"
    )
    anchors = lists.join(usual, "id").groupBy("value").agg(F.max(F.struct("usual", "middle", "id")).alias("top"))
    return anchors.select("value", F.col("top.id").alias("anchor_id"))


def _links_beside_anchor(near: DataFrame, apart: DataFrame, least: float) -> DataFrame:
    """Links of the texts (anchor, set_key) of `apart` with texts of the same anchor,
    one between any two groups so far. The test is part of the join, which so gives
    links and no candidates."""
    text = F.struct("set_key", "group", "c", "a", "e", "w", "differences")
    one = near.join(apart, ["anchor", "set_key"]).select("anchor", text.alias("one"))
    two = near.join(apart.select("anchor").distinct(), "anchor", "left_semi").select(F.col("anchor").alias("_anchor"), text.alias("two"))
    # at most so many differences can be common; enough of them must be
    most = F.least("one.a", "two.a") + F.least("one.e", "two.e")
    enough = most * (1 + least) >= F.col("one.w") + F.col("two.w") - (1 - least) * F.col("one.c") - 1e-6
    links = one.join(two, (F.col("anchor") == F.col("_anchor")) & (F.col("one.group") != F.col("two.group")) & enough & _similar("one", "two", least))
    link = F.min(F.struct(F.col("one.set_key").alias("src"), F.col("two.set_key").alias("dst"))).alias("link")
    return links.groupBy("one.group", "two.group").agg(link).select("link.*")
