"""Near-duplicates and boilerplate lines against plain versions on small rows."""

import random

from pyspark.sql import functions as F

from venuescope.llm.line_dedup import drop_boilerplate_lines
from venuescope.llm.near_dedup import drop_near_duplicates, near_duplicates

SCHEMA = "doc_id long, text string, sketch string"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*[words[k:] for k in range(width)]))


def groups(rows, width):
    """Smallest id of each row's group, by comparing all pairs."""
    sets = [shingles(t, width) for _, t, _ in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    return {r[0]: (len(s), min(q[0] for k, q in enumerate(rows) if find(k) == find(i))) for i, (r, s) in enumerate(zip(rows, sets))}


def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)] + ["the", "of", "and"] * 40
    texts = [None, "", " \n\t", "one", "ONE", "one two", "a b c d e", "a b c d", "a b c d e f"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.randint(3, 200))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 8)):
            copy = [rng.choice(vocabulary) if rng.random() < rng.choice([0, 0.02, 0.05, 0.1]) else w for w in base]
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else "  ".join(copy))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)))
    rng.shuffle(texts)
    return [(k, t, "extra") for k, t in enumerate(texts)]


def test_groups_equal_all_pairs(spark):
    rows = corpus()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 2)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_copies_are_found_among_texts_of_common_phrases(spark):
    """Word pairs occur in several unrelated texts, so none of them alone tells copies."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [rng.choices(vocabulary, k=90) for _ in range(300)]
    for base in texts[:40]:
        copy = list(base)
        for k in rng.sample(range(90), 4):
            copy[k] = rng.choice(vocabulary)
        texts.append(copy)
    rows = [(k, " ".join(t), None) for k, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 2)


def test_copies_are_found_among_texts_that_share_a_passage(spark):
    """Most of each text is one passage, so most of its word pairs tell nothing."""
    rng = random.Random(11)
    passage = [f"p{k}" for k in range(148)]
    texts = []
    for k in range(250):
        own = [f"t{k}x{j}" for j in range(52)]
        texts.append(passage + own)
        copy = list(own)
        for j in rng.sample(range(1, 51, 3), 9):
            copy[j] = f"e{k}x{j}"
        texts.append(passage + copy)
    rows = [(k, " ".join(t), None) for k, t in enumerate(texts)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(rows, 2)


def test_repeated_and_missing_ids(spark):
    rng = random.Random(8)
    first, second, third = (rng.sample(range(1000), 80) for _ in range(3))

    def text(words, change=0):
        return " ".join(f"w{w}" for w in [-change, *words][: len(words) + 1])

    rows = [(5, text(first), ""), (5, text(second), ""), (2, text(first, 1), ""), (7, text(second, 1), ""), (None, text(third), ""), (9, text(third, 1), "")]
    found = {(r.doc_id, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA), width=2).collect()}
    assert found == {(5, 2), (2, 2), (5, 5), (7, 5), (None, 9), (9, 9)}


def test_one_document_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(5, text, "x"), (5, text, "x"), (7, text, "y"), (None, text, "z"), (8, None, "n"), (9, "", "e"), (9, "", "e"), (3, "other words stand here alone", None)]
    left = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "sketch"]
    assert sorted(r.doc_id for r in left.collect()) == [3, 5, 8, 9, 9]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    assert drop_boilerplate_lines(empty, site="sketch").count() == 0


def test_boilerplate_lines_stay_on_their_first_page(spark):
    rows = [(k, f"Menu\nown text {k}\n\nsmall print", "a") for k in range(10)]
    rows += [(k, f"Menu\nother text {k}", "b") for k in range(10, 12)] + [(20, None, "a"), (21, "", None), (None, " Menu \nlast", "a")]
    found = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA).withColumn("n_lines", F.lit("clash")), site="sketch", max_share=0.5)
    texts = {r.doc_id: r.text for r in found.collect()}
    assert all((r.n_dropped == 0) == (r.doc_id in (0, 10, 20, 21)) for r in found.collect() if r.doc_id != 11)
    assert texts[0] == rows[0][1]
    assert all(texts[k] == f"own text {k}\n" for k in range(1, 10))
    assert texts[10] == rows[10][1] and texts[20] is None and texts[21] == "" and texts[None] == "last"


def test_long_passages_go_wherever_they_repeat(spark):
    passage, sentence = " ".join(f"w{k}" for k in range(60)), "one sentence of eight words on many pages"
    rows = []
    for k in range(400):
        text = f"own text {k}" + f"\n{passage}" * (k % 80 == 7) + f"\n{sentence}" * (k % 16 == 3) + "\nYes." * (k % 16 == 5)
        rows.append((k, text, f"site{k // 40}"))
    found = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA), site="sketch").collect()
    assert len(found) == 400
    left = [line for r in found for line in r.text.split("\n")]
    assert left.count(passage) == left.count(sentence) == 1
    assert left.count("Yes.") == 25
    assert next(r.text for r in found if r.doc_id == 7) == rows[7][1]
