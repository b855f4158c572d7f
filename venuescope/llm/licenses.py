"""Licence scans: exact phrases, and notices by set containment.

A notice is found in a block of text if the block holds enough of the notice's
distinct words. Blocks are the lines, and, since notices are often wrapped, all
stretches of words across line ends that are half as long again as the notice.
Only few blocks can hold one, and three filters find them:

* prefix: the notice's words are ordered from rare to frequent over the whole
  corpus. A block that misses all of the first |notice| - needed + 1 words
  can't hold `needed` of them, so only blocks with such a word are looked at;
* length: a block needs at least `needed` words;
* position: after the k-th word of the notice at most |notice| - k can follow,
  so a line whose first match comes too late is dropped uncounted.

The notices are a short fixed list that goes to every task. Documents are
scanned twice and never shuffled; the first scan counts the notices' words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuescope.llm import words as W

#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Usual one-line notices and the licence that each declares.
NOTICES = {
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is licensed under the GNU General Public License": "gpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
}


def _keys(text: str) -> np.ndarray:
    return W.Texts(pa.array([text])).words(W.ALPHANUMERIC).key


def _count_words(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in W.slices(batches):
            key = W.Texts(batch.column("text")).words(W.ALPHANUMERIC).key
            place = np.minimum(np.searchsorted(vocabulary, key), len(vocabulary) - 1)
            total += np.bincount(place[vocabulary[place] == key], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], names=["word", "n"])

    return run


class Scanner:
    def __init__(self, phrases: dict[str, str], notices: dict[str, str], vocabulary: np.ndarray, frequency: np.ndarray, containment: float):
        self.phrases = [(_keys(p), label) for p, label in phrases.items()]
        self.notices = []
        for notice, label in notices.items():
            keys = _keys(notice)
            words = np.unique(keys)
            words = words[np.argsort(frequency[np.searchsorted(vocabulary, words)], kind="stable")]
            self.notices.append((words, int(np.ceil(containment * len(words) - 1e-9)), len(keys) + (len(keys) + 1) // 2, label))

    def __call__(self, column: pa.Array) -> list[dict]:
        texts = W.Texts(column)
        words = texts.words(W.ALPHANUMERIC)
        key = words.key
        places, named = [], []  # of the phrases: first words and labels
        for phrase, label in self.phrases:
            at = np.flatnonzero(key[: len(key) - len(phrase) + 1] == phrase[0]) if len(key) >= len(phrase) else np.zeros(0, np.int64)
            for k in range(1, len(phrase)):
                at = at[key[at + k] == phrase[k]]
            at = at[words.row[at] == words.row[at + len(phrase) - 1]]
            places.append(at)
            named += [(r, label, 1.0, True) for r in np.unique(words.row[at]).tolist()]
        named += self._notices(texts, words)
        at = np.sort(np.concatenate(places)) if places else np.zeros(0, np.int64)
        row = words.row[at]
        found = np.searchsorted(row, np.arange(texts.n + 1))
        base, labels, score = {}, {}, {}
        for r, label, share, exact in named:
            labels.setdefault(r, set()).add(label)
            if exact:
                base.setdefault(r, set()).add(label)
            score[r] = max(share, score.get(r, 0.0))
        out = []
        for r, (n, a, b) in enumerate(zip(words.counts().tolist(), found[:-1].tolist(), found[1:].tolist())):
            start = int(words.first[r])
            out.append({
                "n_words": n, "n_base": b - a, "first_word": int(at[a]) - start if b > a else None, "last_word": int(at[b - 1]) - start if b > a else None,
                "base_labels": ",".join(sorted(base.get(r, ()))), "labels": ",".join(sorted(labels.get(r, ()))), "score": score.get(r, 0.0),
            })
        return out

    def _notices(self, texts: W.Texts, words: W.Words) -> list[tuple[int, str, float, bool]]:
        breaks = np.concatenate([texts.offsets[:-1], np.flatnonzero(texts.data == 0x0A)])
        breaks.sort()
        block = np.searchsorted(breaks, words.start, side="right")
        out = []
        for notice, needed, stretch, label in self.notices:
            prefix = notice[: len(notice) - needed + 1]
            at = np.flatnonzero(np.isin(words.key, prefix) if len(prefix) > 3 else np.logical_or.reduce([words.key == w for w in prefix]))
            out += self._wrapped(words, block, at, notice, needed, stretch, label)
            hits = np.unique(block[at])
            first, end = np.searchsorted(block, hits), np.searchsorted(block, hits, side="right")
            for a, b in zip(first.tolist(), end.tolist()):
                if b - a < needed:
                    continue
                has = np.isin(notice, words.key[a:b])
                if int(has.argmax()) <= len(notice) - needed and int(has.sum()) >= needed:
                    out.append((int(words.row[a]), label, float(has.mean()), False))
        return out

    def _wrapped(
        self, words: W.Words, block: np.ndarray, at: np.ndarray, notice: np.ndarray, needed: int, stretch: int, label: str
    ) -> list[tuple[int, str, float, bool]]:
        """The notice in stretches across line ends that hold one of the words `at`."""
        row = words.row[at]
        first, end = np.maximum(at - stretch + 1, words.first[row]), np.minimum(at + stretch, words.first[row + 1])
        long = (end - first >= needed) & (block[first] != block[end - 1])
        out = []
        for r, a, b in zip(row[long].tolist(), first[long].tolist(), end[long].tolist()):
            same = words.key[a:b, None] == notice
            if int(same.any(axis=0).sum()) < needed:
                continue
            seen = np.concatenate([np.zeros((1, len(notice)), np.int64), np.cumsum(same, axis=0)])
            width = min(stretch, b - a)
            most = int((seen[width:] > seen[:-width]).sum(axis=1).max())
            if most >= needed:
                out.append((r, label, most / len(notice), False))
        return out


RESULT = "struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,score:double>"


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, containment: float = 0.9) -> DataFrame:
    """docs: (text, ...). Returns the input columns and `license`, a struct:

    n_words; n_base, first_word and last_word: number, smallest and largest
    start of the phrases' places, in words from 0 (null without a place);
    base_labels: the phrases' licences; labels: these and the licences whose
    notices are contained; score: the largest contained share, 1 for a phrase.

    Words are runs of letters, digits and non-ASCII characters in lower case. A
    null text counts as empty and has no labels. A `license` column is replaced.
    """
    from pyspark.sql.types import _parse_datatype_string

    vocabulary = np.unique(np.concatenate([_keys(n) for n in notices])) if notices else np.zeros(1, np.uint64)
    counts = docs.select("text").mapInArrow(_count_words(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    frequency = np.zeros(len(vocabulary), np.int64)
    for row in counts:
        frequency[row["word"]] = row["n"]

    def prepare():
        scan = Scanner(phrases, notices, vocabulary, frequency, containment)
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return lambda column: pa.array(scan(column), pa.struct(list(zip(names, kinds))))

    return W.add_column(docs, "license", _parse_datatype_string(RESULT), prepare)
