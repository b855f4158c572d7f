"""Operators that scan texts: against plain versions and held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from venuescope.llm import decontaminate, licenses, quality, rules, toxicity
from venuescope.llm import words as W


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 80)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        assert decontaminate.edit_distance_within(item, text) == plain_distance(item, text)


def test_leaks_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards box quietly"
    edited = item.replace("quick", "quikc").upper()
    docs = [(1, f"Start.\n{item} End"), (2, f"x {edited} y"), (3, item[:40]), (4, None), (5, "")]
    docs = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, leaks string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: []}
    assert decontaminate.find_leaks(docs.limit(0), benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 5


def test_short_items_are_found_as_whole_words(spark):
    item = "What is the capital of Chad?"
    texts = [f"Quiz:\nwhat is  the capital of chad? N'Djamena", "What is the capital of Chile?", "so what is the capital of Chad", "somewhat is the capital of chad?", "x" * 90_000 + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, " "), (3, "hat is")], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.leaks] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {0: [(1, 0)], 1: [], 2: [], 3: [], 4: [(1, 0)]}


TEXTS = [
    None, "", " ", "a b", "Été à la mer | # $\nline\nline\n\nline ", "x y z a b c d e " * 3, "one\ntwo\r\none\r\n one",
    "Released under the MIT License.", "see the Apache License, Version 2.0 and CC BY-NC and cc by nc", " ".join(map(str, range(70_000))),
]


def test_counts_equal_plain_ones():
    def plain(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]

    assert np.stack(rules.text_counts(pa.array(TEXTS)), axis=1).tolist() == [plain(t) for t in TEXTS]


def test_outliers_of_their_own_kind(spark):
    rng = random.Random(5)
    usual = [" ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(60)) for _ in range(150)]
    rows = [(k, t, "en", "s") for k, t in enumerate(usual)] + [(900, usual[0].replace(" ", " *** "), "en", "s"), (901, None, None, None)]
    found = {r.doc_id: r for r in rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert not found[900].base_failed and not found[900].kept
    assert found[901].base_failed and not found[901].kept
    assert all(found[k].kept for k in range(150))


def test_rules_without_rows_to_compare(spark):
    docs = spark.createDataFrame([(1, None, None, None), (2, "", "en", "s")], "doc_id long, text string, lang string, source string")
    assert [r.kept for r in rules.quality_rules(docs).collect()] == [False, False]
    assert rules.quality_rules(docs.limit(0)).count() == 0


def test_verdicts_change_gently_as_a_source_grows(spark):
    rng = random.Random(6)
    words = lambda lengths: " ".join("".join(rng.choices("abcdefg", k=rng.choice(lengths))) for _ in range(60))
    usual = [(k, words((3, 4, 5, 6)), "en", "big") for k in range(400)]
    long_words = [(1000 + k, words((9, 10, 11)), "en", "small") for k in range(120)]
    distance = {}
    for n in (1, 99, 101):
        docs = spark.createDataFrame(usual + long_words[:n], "doc_id long, text string, lang string, source string")
        distance[n] = next(r.distance for r in rules.quality_rules(docs).collect() if r.doc_id == 1000)
    assert distance[1] > distance[99] > distance[101]
    assert abs(distance[101] - distance[99]) < 0.2 * distance[99]


def test_license_phrases_and_notices(spark):
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(TEXTS)], "doc_id long, text string, license int")
    found = {r.doc_id: r.license for r in licenses.scan_licenses(docs).collect()}
    assert (found[7].base_labels, found[7].labels, found[7].n_base, found[7].first_word) == ("mit", "mit", 1, 1)
    assert (found[8].base_labels, found[8].n_base, found[8].first_word, found[8].last_word) == ("apache-2,cc-by-nc", 3, 2, 12)
    assert (found[0].n_words, found[0].labels, found[0].first_word, found[0].score) == (0, "", None, 0.0)


def test_wrapped_license_notices(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    apart = mit.replace("obtaining a copy\n", "obtaining a copy\n" + "other words\n" * 20)
    texts = [mit, "def f():\n" + "\n".join(f"#  {line}" for line in bsd.split("\n")), apart, bsd.split("\n")[0], mit.replace("\n", "\r\n") + "\n\n" + bsd]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.license.labels for r in licenses.scan_licenses(docs).collect()}
    assert found == {0: "mit", 1: "bsd", 2: "", 3: "", 4: "bsd,mit"}


def test_toxicity_on_held_out_texts():
    # made-up insults and neutral words
    rng = random.Random(2)
    neutral, insults = [f"word{k}" for k in range(500)], ["fool", "dolt", "oaf", "twit", "nitwit"]

    def text(toxic):
        words = rng.choices(neutral, k=rng.randint(20, 300))
        return " ".join(words + rng.choices(insults, k=rng.randint(1, 4)) * toxic)

    labels = np.array([k % 4 == 0 for k in range(800)], int)
    column = pa.array([text(t) for t in labels.tolist()])
    row, key = toxicity.feature_keys(column[:500])
    model = toxicity.fit_ordinal(labels[:500], row, key)
    assert (np.diff(model.thresholds) > 0).all()
    severity = model.severity(column[500:])
    assert ((severity >= 0.5) == (labels[500:] == 1)).mean() > 0.97
    assert model.severity(pa.array([None, ""])).max() < 0.5
    empty = toxicity.fit_ordinal(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64))
    assert empty.severity(pa.array(["fool"]))[0] < 0.5


def test_quality_on_held_out_texts():
    # made-up text, half of it spoilt by symbols
    rng = random.Random(4)
    good = np.array([k % 2 for k in range(300)], np.float32)
    texts = [" ".join("".join(rng.choices("etaoinshr", k=5)) + ("" if g else "%%#") for _ in range(rng.randint(5, 200))) for g in good]
    model = quality.fit_network(texts[:200], good[:200], epochs=4)
    score = model.score(pa.array(texts[200:]))
    assert ((score > 0.5) == (good[200:] == 1)).mean() > 0.95
    odd = model.score(pa.array([None, "", "x" * 100_000]))
    assert ((odd >= 0) & (odd <= 1)).all()


def test_quality_reads_whole_texts(spark):
    # made-up texts that differ only after 60,000 characters
    rng = random.Random(8)
    letters = lambda n: "".join(rng.choices("etaoinshr ", k=n))
    rows = [(k, letters(60_000) + ("" if k % 2 else "%%# @@! " * 20) + letters(50)) for k in range(60)]
    docs = spark.createDataFrame([*rows, (60, None), (61, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)] + [(60, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    found = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(found) == 62 and min(found[k] for k in range(41, 60, 2)) > max(found[k] for k in range(40, 60, 2))
    assert found[60] == found[61]
    assert quality.score_quality(docs.limit(0), quality.fit_quality(docs.limit(0), labels)).count() == 0


def test_quality_score_does_not_depend_on_stretches_or_neighbours(monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abc %", k=n)) for n in (0, 1, 255, 256, 257, 5000, 300_000)]
    model = quality.fit_network(texts[1:6], np.array([0, 1, 0, 1, 1], np.float32), epochs=1)
    together = model.score(pa.array(texts))
    monkeypatch.setattr(quality, "STRETCH", 3)
    assert np.allclose(together, [model.score(pa.array([t]))[0] for t in texts])


@pytest.mark.parametrize("size", [1, 50, 1 << 20])
def test_slices_keep_all_rows(size):
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["text"])
    assert [t for b in W.slices([batch], size=size) for t in b.column("text").to_pylist()] == TEXTS
