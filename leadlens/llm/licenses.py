"""License scans with a suffix automaton of license words.

All templates are put in one automaton, which then reads a file word by word and
knows at each word the longest stretch of any template that ends there. Long
stretches that follow each other in file and template are chained, and a template
that is covered well enough gives its label and span. Short phrases that name a
license are found by the same automaton as whole matches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.common import documents

# Phrases that name a license wherever their words stand together.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Opening or notice sentences of common licenses.
TEMPLATES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file "
                 "except in compliance with the License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License."),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3", "This program is free software: you can redistribute it and/or modify it under the "
              "terms of the GNU General Public License as published by the Free Software "
              "Foundation, either version 3 of the License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, "
              "v. 2.0."),
]
SHORTEST = 3
COVERAGE = 0.8
GAP = 8
SCAN = ("n_words long, place_labels array<string>, place_starts array<long>, "
        "span_labels array<string>, span_starts array<long>, span_ends array<long>, "
        "coverage double")

# Bytes of a word stay (A-Z lower-cased), all others become spaces. Characters
# beyond ASCII are made of bytes from 128.
_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_BYTES).split()


class SuffixAutomaton:
    """Every stretch of the texts added.

    ``ends`` has, for each state, the texts its stretches are in and where they
    end there; ``whole`` has the texts that its longest stretch ends with.
    """

    def __init__(self, texts: list[list[int]]):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [{}]
        for text_id, words in enumerate(texts):
            state = 0
            for i, word in enumerate(words):
                state = self._extend(state, word)
                self.ends[state].setdefault(text_id, i + 1)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for text_id, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(text_id, end)
        self.whole = [[] for _ in self.next]
        for text_id, words in enumerate(texts):
            state = 0
            for word in words:
                state = self.next[state][word]
            self.whole[state].append(text_id)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.whole[state] += self.whole[self.link[state]]

    def _state(self, length: int, link: int, follow: dict) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state that holds exactly the stretches of ``state`` followed by ``word``."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def read(self, words: list[int]):
        """(state, length) of the longest match that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenseScanner:
    def __init__(self, phrases=PHRASES, templates=TEMPLATES):
        texts = [split_words(text) for _, text in [*phrases, *templates]]
        self.ids = {w: i for i, w in enumerate(dict.fromkeys(w for t in texts for w in t))}
        self.labels = [label for label, _ in [*phrases, *templates]]
        self.sizes = [len(t) for t in texts]
        self.phrases = len(phrases)
        self.automaton = SuffixAutomaton([[self.ids[w] for w in t] for t in texts])
        self.shortest = min([SHORTEST, *self.sizes[:self.phrases]])

    def scan(self, text: str | None) -> tuple:
        """One row of ``SCAN`` for a whole text."""
        words = split_words(text)
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.r_[False, known >= 0, False]))
        places, pieces = [], {}
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a >= self.shortest:  # matches don't reach over unknown words
                self._read(known[a:b].tolist(), a, places, pieces)
        spans = [(self.labels[t], *span) for t, p in sorted(pieces.items())
                 for span in self._chain(p, self.sizes[t])]
        whole = [s for s in spans if s[3] >= COVERAGE]
        places.sort()
        return (len(words), [x for _, x in places], [i for i, _ in places],
                [s[0] for s in whole], [s[1] for s in whole], [s[2] for s in whole],
                1.0 if places else max((s[3] for s in spans), default=0.0))

    def _read(self, words: list[int], offset: int, places: list, pieces: dict) -> None:
        """Adds the phrases found, and the stretches of templates that can't be made longer."""
        matches = list(self.automaton.read(words))
        for i, (state, length) in enumerate(matches):
            if length < self.shortest:
                continue
            for t in self.automaton.whole[state]:
                if t < self.phrases and self.sizes[t] <= length:
                    places.append((offset + i + 1 - self.sizes[t], self.labels[t]))
            grows = i + 1 < len(matches) and matches[i + 1][1] == length + 1
            for t, end in self.automaton.ends[state].items():
                if t >= self.phrases and not grows and length >= SHORTEST:
                    pieces.setdefault(t, []).append((offset + i + 1 - length, end - length, length))

    @staticmethod
    def _chain(pieces: list[tuple[int, int, int]], size: int):
        """(first word, end, covered share) of the chains of one template's stretches."""
        start = end = at = covered = 0
        for word, place, length in pieces:
            if covered and place >= at and 0 <= word - end <= GAP:
                covered += length
            else:
                if covered:
                    yield start, end, min(1.0, covered / size)
                start, covered = word, length
            end, at = word + length, place + length
        if covered:
            yield start, end, min(1.0, covered / size)


def scan_licenses(text: Column, phrases=PHRASES, templates=TEMPLATES) -> Column:
    """Struct of ``SCAN`` for each whole text; a null text is an empty one.

    place_labels and place_starts are all places of phrases, by first word;
    span_labels, span_starts and span_ends are the templates covered by at least
    ``COVERAGE``; coverage is the best share of any template, 1 with a phrase.
    """
    scanner = LicenseScanner(phrases, templates)
    names = [field.split()[0] for field in SCAN.split(", ")]

    @F.pandas_udf(SCAN)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scanner.scan(t) for t in texts], columns=names)

    return scan(text)


def document_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """Per document: where licenses are named, and which ones it carries."""
    found = documents(spark, root).select("doc_id", scan_licenses(F.col("text")).alias("s"))
    names = F.array_join(F.sort_array(F.array_distinct("s.place_labels")), ",")
    both = F.array_union("s.place_labels", "s.span_labels")
    return found.select(
        "doc_id", "s.n_words", F.size("s.place_starts").cast("long").alias("n_base"),
        F.array_min("s.place_starts").alias("first_word"),
        F.array_max("s.place_starts").alias("last_word"), names.alias("base_labels"),
        F.array_join(F.sort_array(both), ",").alias("labels"), F.col("s.coverage").alias("score"))
