"""Benchmark items inside documents, with a few edits allowed.

An item of n characters may differ by error_rate * n edits. It is split into
one piece more than that. However the edits fall, one piece stays intact, so
exact hits of pieces (found in one pass by an Aho-Corasick automaton) show
every place where the item can stand. Myers' bit-parallel edit distance then
verifies each place. Short items, in which an edit changes too much, must stand
in a text as they are, as whole words. Documents are only scanned, never shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuescope.llm.words import add_column

LEAKS = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("distance", T.IntegerType())]))
#: Characters of benchmark items that one scan of the documents looks for.
BLOCK_CHARS = 4_000_000


def normalised(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """errors + 1 consecutive pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * k // (errors + 1) for k in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits between item and any substring of text (Myers 1999)."""
    where: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        where[c] |= 1 << k
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = where.get(c, 0)
        xv = equal | down
        xh = (((equal & up) + up) ^ up) | equal
        plus, minus = down | ~(xh | up) & full, up & xh
        if plus & last:
            distance += 1
        elif minus & last:
            distance -= 1
            best = min(best, distance)
        plus, minus = plus << 1 & full, minus << 1 & full
        up, down = minus | ~(xv | plus) & full, plus & xv
    return best


def _stands_alone(text: str, at: int, end: int) -> bool:
    """Whether text[at:end] neither begins nor ends inside a word."""
    return not (
        (at > 0 and text[at - 1].isalnum() and text[at].isalnum()) or (end < len(text) and text[end].isalnum() and text[end - 1].isalnum())
    )


class Matcher:
    def __init__(self, items: list[tuple[int, str]], error_rate: float, exact_below: int):
        import ahocorasick

        self.exact_below = exact_below
        self.items = [(i, t, int(len(t) * error_rate) if len(t) >= exact_below else 0) for i, t in items]
        found = defaultdict(list)
        for k, (_, text, errors) in enumerate(self.items):
            for offset, piece in pieces(text, errors):
                found[piece].append((k, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> list[tuple[int, int]]:
        """(item_id, edits) of the items that stand in the text."""
        if not text:
            return []
        text = normalised(text)
        best: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, places) in self.automaton.iter(text):
            for k, offset in places:
                item_id, item, errors = self.items[k]
                at = end + 1 - length - offset
                if best.get(item_id) == 0 or (k, at) in tried:
                    continue
                if len(item) < self.exact_below:
                    if _stands_alone(text, at, end + 1):
                        best[item_id] = 0
                    continue
                tried.add((k, at))
                if text.startswith(item, max(at, 0)):
                    best[item_id] = 0
                    continue
                distance = edit_distance_within(item, text[max(0, at - errors) : at + len(item) + errors])
                if distance <= errors:
                    best[item_id] = min(distance, best.get(item_id, distance))
        return sorted(best.items())


def _matcher(items: list[tuple[int, str]], error_rate: float, exact_below: int):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    def prepare():
        match = Matcher(items, error_rate, exact_below)
        return lambda column: pa.array([[{"item_id": i, "distance": d} for i, d in match(t.as_py())] for t in column], kind)

    return prepare


def find_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, exact_below: int = 40) -> DataFrame:
    """docs: (text, ...); benchmark: (item_id, text). Returns the input columns
    and leaks, an array of (item_id, distance) ordered by item_id, empty for a
    clean document (a column of that name is replaced).

    Texts are compared in lower case, with white space as single blanks. Items
    shorter than exact_below characters after that are found only without edits
    and as whole words; an item of one common word is thus found in every text
    with that word. Null and blank items are found nowhere. Benchmark items are
    read in blocks of bounded size; each block is one more scan over the documents.
    """
    out = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    block: list[tuple[int, str]] = []
    size = 0

    def scanned(df: DataFrame) -> DataFrame:
        found = add_column(df, "_found", LEAKS, _matcher(block, error_rate, exact_below))
        return found.withColumn("leaks", F.array_sort(F.concat("leaks", "_found"))).drop("_found")

    for row in benchmark.select("item_id", "text").filter("text is not null").toLocalIterator():
        item = normalised(row["text"])
        if not item:
            continue
        if size + len(item) > BLOCK_CHARS:
            out, block, size = scanned(out), [], 0
        block.append((row["item_id"], item))
        size += len(item)
    return scanned(out) if block else out
