"""Licence notices in texts: matching statistics against a suffix automaton of templates.

All templates go into one generalised suffix automaton over words.  Streaming a text through
it gives, at each word, the longest template passage that ends there; long passages are
chained in template order into spans, and a template counts when enough of it is covered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skysift.llm.arrow import map_slices

# Phrases that name a licence, and its short label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Opening notices of common licences, as their publishers ask authors to state them.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                  "compliance with the License. You may obtain a copy of the License at",
    "apache-2.0-line": "Licensed under the Apache License, Version 2.0.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the Software), to deal in the Software without restriction",
    "mit-line": "Released under the MIT License.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
           "Public License as published by the Free Software Foundation",
    "gpl-3.0-line": "This work is licensed under the GNU General Public License, version 3.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
            "General Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
            "General Public License as published by the Free Software Foundation",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
               "was not distributed with this file, You can obtain one at",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "epl": "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
    "bsl-1.0": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
               "and accompanying documentation covered by this license (the Software) to use, reproduce, display, "
               "distribute, execute, and transmit the Software",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                 "publish, use, compile, sell, or distribute this software",
    "cc0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
               "this work",
}

# The GNU notices differ in the name of the licence only, so that name tells them apart.
GNU_NAMES = {"gpl": (b"gnu general",), "lgpl": (b"gnu lesser", b"gnu library"), "agpl": (b"gnu affero",)}

# Lower-cases A-Z and turns every other ASCII byte that is no digit or letter into a space.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class SuffixAutomaton:
    """Every passage of every template, in states linked by longest proper suffix."""

    def __init__(self, templates: dict[str, list[bytes]]):
        self.names = list(templates)
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> first end position of the state's passages
        for t, words in enumerate(templates.values()):
            last = 0
            for position, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(t, position + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            above = self.ends[self.link[state]]
            for t, end in self.ends[state].items():
                above[t] = min(end, above.get(t, end))

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, parent: int, word: bytes, child: int) -> int:
        """A state for the passages of ``child`` that are one word longer than ``parent``."""
        clone = self._state(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = clone
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            child = self.next[at][word]
            self.link[new] = child if self.length[child] == self.length[at] + 1 else self._split(at, word, child)
        return new

    def passages(self, words: list[bytes], least: int) -> list[tuple[int, int, int]]:
        """(first word, words, state) of each longest match of at least ``least`` words."""
        moves, link, lengths = self.next, self.link, self.length
        start = moves[0]
        state = size = 0
        found = []
        for i, word in enumerate(words):
            if not state and word not in start:
                continue
            step = moves[state].get(word)
            if step is None:
                if size >= least:
                    found.append((i - size, size, state))
                while state and step is None:
                    state = link[state]
                    size = lengths[state]
                    step = moves[state].get(word)
                if step is None:
                    state = size = 0
                    continue
            state = step
            size += 1
        if size >= least:
            found.append((len(words) - size, size, state))
        return found


@dataclass
class Chain:
    first: int
    last: int
    reached: int
    covered: int


def chain_spans(found, automaton: SuffixAutomaton, sizes: list[int], gap: int, share: float) -> list[dict]:
    """Join passages that follow each other in text and template; keep well covered templates."""
    open_chains: dict[int, Chain] = {}
    done = []

    def close(t: int, c: Chain) -> None:
        if c.covered >= share * sizes[t]:
            done.append({"template": automaton.names[t], "first_word": c.first, "last_word": c.last,
                         "coverage": min(1.0, c.covered / sizes[t])})

    for start, size, state in found:
        for t, end in automaton.ends[state].items():
            c = open_chains.get(t)
            if c and start - c.last <= gap and end > c.reached:
                fresh = min(size, end - c.reached)
                open_chains[t] = Chain(c.first, start + size - 1, end, c.covered + fresh)
            else:
                if c:
                    close(t, c)
                open_chains[t] = Chain(start, start + size - 1, end, size)
    for t, c in open_chains.items():
        close(t, c)
    return sorted(done, key=lambda d: (d["first_word"], d["template"]))


def name_gnu_notices(spans: list[dict], words: list[bytes]) -> list[dict]:
    """``spans`` without GNU notices that name another GNU licence; one that names none is the GPL's."""
    kept = []
    for span in spans:
        if span["template"] in GNU_NAMES:
            notice = b" ".join(words[span["first_word"]:span["last_word"] + 2])
            named = {label for label, names in GNU_NAMES.items() if any(name in notice for name in names)}
            if span["template"] not in (named or {"gpl"}):
                continue
        kept.append(span)
    return kept


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """(start, label) of every place where a phrase's words stand consecutively."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, seen, word = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", seen, at)
            places.append((word, label))
            seen, at = at, line.find(wanted, at + 1)
    return sorted(places)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, least_words: int = 4, gap: int = 25, share: float = 0.6) -> DataFrame:
    """One row per document: its word count, named licences and covered template spans.

    ``places`` holds (word, label) of each phrase, ``spans`` the templates of which at least
    ``share`` is covered, with first and last word and coverage.  Both are empty for NULL and
    empty texts.  Whole texts are streamed word by word; memory is one document.
    """
    words_of = {name: split_words(text) for name, text in templates.items()}
    automaton = SuffixAutomaton(words_of)
    sizes = [len(w) for w in words_of.values()]

    def scan(ids, texts):
        out = []
        for i, text in zip(ids, texts, strict=True):
            words = split_words(text)
            places = [{"word": w, "label": label} for w, label in phrase_places(words, phrases)]
            spans = chain_spans(automaton.passages(words, least_words), automaton, sizes, gap, share)
            out.append((i, len(words), places, name_gnu_notices(spans, words)))
        return out

    kind = docs.schema[id_col].dataType.simpleString()
    return map_slices(docs.select(id_col, text_col), scan,
                      f"`{id_col}` {kind}, n_words long, places array<struct<word:long,label:string>>, "
                      "spans array<struct<template:string,first_word:long,last_word:long,coverage:double>>")
