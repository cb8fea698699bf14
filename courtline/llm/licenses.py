"""Licence notices in texts, matched word by word against templates with free regions.

A template is the notice's wording with two kinds of markup: ``<<optional>> words <</optional>>``
may be missing, and ``<<any:8>>`` stands for up to eight words of any kind, such as a holder's
name.  It is compiled into an automaton over words that accepts a text only if all other words
follow each other exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.tables import read_table

#: Phrases that state a licence on their own, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices with their labels.
TEMPLATES = [
    ("mit", "<<optional>>this software is<</optional>> released under the <<optional>>terms of the<</optional>> mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "<<optional>>and associated documentation files the software<</optional>> to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 <<optional>>0<</optional>>"),
    ("gpl-3", "licensed under the <<optional>>terms of the<</optional>> gnu general public license "
              "<<optional>>as published by the free software foundation<</optional>> <<optional>>either<</optional>> version 3"),
    ("gpl-2", "licensed under the <<optional>>terms of the<</optional>> gnu general public license "
              "<<optional>>as published by the free software foundation<</optional>> <<optional>>either<</optional>> version 2"),
    ("cc-by-nc", "licensed under <<optional>>the<</optional>> <<optional>>creative commons<</optional>> cc by nc <<optional>>4 0<</optional>>"),
    ("cc-by-nc", "licensed under <<optional>>a<</optional>> <<optional>>the<</optional>> creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under <<optional>>the<</optional>> <<optional>>creative commons<</optional>> cc by sa <<optional>>4 0<</optional>>"),
    ("cc-by", "licensed under <<optional>>a<</optional>> <<optional>>the<</optional>> creative commons attribution 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("all-rights-reserved", "copyright <<optional>>c<</optional>> <<any:8>> all rights reserved"),
]

WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() and b < 128 else (b if b > 127 else 32) for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits, A-Z as a-z, and of all non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


@dataclass
class Automaton:
    """States are places in a template; ``jumps`` leave out optional regions, None accepts any word."""

    label: str
    words: list[bytes | None] = field(default_factory=list)
    jumps: dict[int, list[int]] = field(default_factory=dict)
    required: int = 0

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        out, opened, needed = cls(label), [], []
        for part in re.findall(r"<<[^>]*>>|[^<\s]+", template):
            here = len(out.words)
            if part == "<<optional>>":
                opened.append(here)
            elif part == "<</optional>>":
                out.jumps.setdefault(opened.pop(), []).append(here)
            elif part.startswith("<<any:"):
                for k in range(int(part[6:-2])):
                    out.jumps.setdefault(here + k, []).append(here + int(part[6:-2]))
                    out.words.append(None)
            else:
                out.words.append(part.encode())
                if not opened:
                    needed.append(part.encode())
        out.required = len(needed)
        #: Absent from a text, this word rules the template out.
        out.rare = max(needed, key=len)
        out.first = {out.words[s] for s in out.reach({0}) if s < len(out.words)}
        return out

    def reach(self, states: set[int]) -> set[int]:
        """The states and all that jumps lead to from them."""
        found, new = set(states), list(states)
        while new:
            for state in self.jumps.get(new.pop(), ()):
                if state not in found:
                    found.add(state)
                    new.append(state)
        return found

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the words from ``start`` on begin with the template's wording."""
        states = self.reach({0})
        for word in words[start:start + len(self.words)]:
            if len(self.words) in states:
                return True
            states = self.reach({s + 1 for s in states if self.words[s] is None or self.words[s] == word})
            if not states:
                return False
        return len(self.words) in states


def _phrase_places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Numbers of the words at which the phrase begins, in a text of single spaces before, between and after words."""
    at, counted, number = joined.find(phrase), 0, -1
    while at >= 0:
        number += joined.count(b" ", counted, at + 1)
        counted = at + 1
        yield number
        at = joined.find(phrase, at + 1)


def scan_licenses(
    documents: DataFrame, phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None
) -> DataFrame:
    """What each text says about its licence.

    Takes ``doc_id`` and ``text``; other columns are ignored, repeated rows are scanned each and null
    text counts as empty.  Returns ``doc_id, n_words``; ``places``, the numbers (from 0) of the words at
    which a phrase begins; ``phrase_labels`` and ``template_labels``, distinct and sorted; and ``score``,
    n / (n + 1) for the n mandatory words of the longest accepted notice or phrase, 0 without any.
    """
    sought = [(b" " + p.encode() + b" ", label, len(p.split())) for p, label in (PHRASES if phrases is None else phrases).items()]
    automata = [Automaton.compile(*t) for t in (TEMPLATES if templates is None else templates)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {"n_words": [], "places": [], "phrase_labels": [], "template_labels": [], "score": []}
            for text in batch["text"].to_pylist():
                words = words_of(text or b"")
                joined = b" " + b" ".join(words) + b" "
                places, stated, matched, longest = [], set(), set(), 0
                for phrase, label, size in sought:
                    found = list(_phrase_places(joined, phrase))
                    if found:
                        places += found
                        stated.add(label)
                        longest = max(longest, size)
                for automaton in automata:
                    if b" " + automaton.rare + b" " in joined and any(
                            automaton.accepts(words, i) for i, word in enumerate(words) if word in automaton.first):
                        matched.add(automaton.label)
                        longest = max(longest, automaton.required)
                for name, value in zip(out, (len(words), sorted(places), sorted(stated), sorted(matched), longest / (longest + 1))):
                    out[name].append(value)
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(v, kind) for v, kind in zip(out.values(), kinds))], ["doc_id", *out])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, places array<long>, phrase_labels array<string>, "
              "template_labels array<string>, score double")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state, by fixed phrases and by notices with free regions."""
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("phrase_labels", "template_labels")), ",").alias("labels"), "score")
