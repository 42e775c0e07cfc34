"""Find license notices and fixed phrases in documents by an exact set-similarity join.

A *notice* is found wherever as many consecutive words as it has hold a given
share of its distinct words, in any order: reworded and reflowed notices count.
A *phrase* is found where its words stand consecutively.  Both go through one
join of word sets.  Words are ordered by the number of documents that hold
them, rarest first.  A block of text that misses no more words of a template
than allowed must hold one of its first words in that order (the prefix), so
only blocks around prefix words are looked at; a text or block with too few of
a template's words is passed over before its blocks are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.batches import plain_words, text_slices

#: Phrases whose words must stand consecutively, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wordings of license notices, with their labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is licensed under the GNU General Public License": "gpl",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}
#: Share of a notice's distinct words that a block must hold.
SHARE = 0.8
#: Templates go to every task; more than these are refused.
MOST_TEMPLATES = 10_000
PLACE = "struct<label: string, phrase: boolean, start: bigint, stop: bigint, share: double>"


@dataclass(frozen=True)
class Template:
    """One notice or phrase, with its distinct words in the order of the join."""

    label: str
    words: tuple[bytes, ...]
    phrase: bool
    ordered: tuple[bytes, ...]
    needed: int

    @property
    def prefix(self) -> tuple[bytes, ...]:
        """Words of which every matching block holds at least one."""
        return self.ordered[: len(self.ordered) - self.needed + 1]


def document_counts(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``words``."""
    known = sorted(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = frozenset(known), Counter()
        for part in text_slices(batches, "text"):
            for text in part.column(0):
                seen.update(wanted.intersection(plain_words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(seen), pa.binary()), "n": pa.array(list(seen.values()), pa.int64())})

    found = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word binary, n long")
    return {bytes(r.word): r.n for r in found.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def prepare(docs: DataFrame, notices: dict[str, str], phrases: dict[str, str], share: float) -> list[Template]:
    """Order every template's words by their document counts in ``docs``."""
    if len(notices) + len(phrases) > MOST_TEMPLATES:
        raise ValueError(f"more than {MOST_TEMPLATES} templates")
    texts = [(t, label, False) for t, label in notices.items()] + [(t, label, True) for t, label in phrases.items()]
    split = [(tuple(plain_words(t.encode())), label, phrase) for t, label, phrase in texts]
    counts = document_counts(docs, {w for words, _, _ in split for w in words})
    templates = []
    for words, label, phrase in split:
        if words:
            ordered = tuple(sorted(set(words), key=lambda w: (counts.get(w, 0), w)))
            needed = len(ordered) if phrase else max(1, math.ceil(share * len(ordered) - 1e-9))
            templates.append(Template(label, words, phrase, ordered, needed))
    return templates


def _blocks(words: list[bytes], template: Template, marks: list[int]) -> Iterator[tuple[int, int, int]]:
    """Blocks of ``words`` that match, as (start, stop, words in common); overlapping ones are joined.

    ``marks`` are the places of the template's prefix words, in order.
    """
    width, wanted = len(template.words), frozenset(template.ordered)
    i = 0
    while i < len(marks):
        first = max(marks[i] - width + 1, 0)
        last = marks[i]
        while i < len(marks) and marks[i] - width + 1 <= last + width:
            last = marks[i]
            i += 1
        stop = min(last + width, len(words))
        if len(wanted.intersection(words[first:stop])) < template.needed:
            continue
        held: Counter = Counter()
        run = None
        for at in range(first, stop):
            if words[at] in wanted:
                held[words[at]] += 1
            gone = at - width
            if gone >= first and words[gone] in wanted:
                held[words[gone]] -= 1
                if not held[words[gone]]:
                    del held[words[gone]]
            if len(held) < template.needed:
                continue
            start = max(at - width + 1, first)
            if run and start < run[1]:
                run = (run[0], at + 1, max(run[2], len(held)))
            else:
                if run:
                    yield run
                run = (start, at + 1, len(held))
        if run:
            yield run


def places(words: list[bytes], templates: list[Template], by_prefix: dict[bytes, list[int]]) -> list[dict]:
    """Every place where a template stands in ``words``."""
    if not by_prefix.keys() & set(words):
        return []
    marks: dict[int, list[int]] = {}
    for at, word in enumerate(words):
        for t in by_prefix.get(word, ()):
            marks.setdefault(t, []).append(at)
    found = []
    for t in sorted(marks):
        template = templates[t]
        for start, stop, common in _blocks(words, template, marks[t]):
            if not template.phrase:
                found.append({"label": template.label, "phrase": False, "start": start, "stop": stop, "share": common / len(template.ordered)})
                continue
            width = len(template.words)
            for at in range(start, stop - width + 1):
                if tuple(words[at : at + width]) == template.words:
                    found.append({"label": template.label, "phrase": True, "start": at, "stop": at + width, "share": 1.0})
    return found


def scan(docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES, share: float = SHARE) -> DataFrame:
    """``doc_id``, ``n_words`` and ``places`` of every row of ``docs``.

    A place names the template's ``label``, whether it is a ``phrase``, its
    words from ``start`` up to ``stop`` (counted from 0) and the share of the
    template's words found.  Null and empty texts have no words and no places;
    repeated rows are scanned each; other columns are dropped; an empty table
    gives an empty one.
    """
    templates = prepare(docs, notices, phrases, share)
    by_prefix: dict[bytes, list[int]] = {}
    for i, template in enumerate(templates):
        for word in template.prefix:
            by_prefix.setdefault(word, []).append(i)
    place = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("stop", pa.int64()), ("share", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            sizes, found = [], []
            for text in part.column(1):
                words = plain_words(text.as_py())
                sizes.append(len(words))
                found.append(places(words, templates, by_prefix))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))], ["doc_id", "n_words", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(find, f"doc_id {kind}, n_words long, places array<{PLACE}>")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases and license labels of every document of ``documents``.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are their smallest and largest start.  ``score`` is 1 where a phrase
    stands, else the largest share of a notice found, else 0.
    """
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    base = F.filter("places", lambda p: p["phrase"])
    starts = F.transform(base, lambda p: p["start"])
    names = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
