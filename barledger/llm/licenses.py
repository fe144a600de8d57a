"""Licence statements in documents, found by templates with optional and replaceable parts.

A template is the wording of a licence statement. ``[...]`` encloses words that
may be missing, ``(a|b)`` wordings of which one is needed, ``{n}`` stands for one
to n words of any kind, such as a name; all other words are mandatory. Each template becomes an automaton over words. It
is started wherever its first two mandatory words occur, and accepts only if all
mandatory wording follows exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barledger.llm.words import LETTERS, TextBlock, Words, blocks, window_hashes

#: Phrases whose every occurrence counts, with the label each gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_MIT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
the (software|“software”) to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to
do so subject to the following conditions
[1] the above copyright notice and this permission notice [including the next paragraph] shall be included in all copies or
substantial portions of the software
[2] the software is provided (as is|“as is”) without warranty of any kind express or implied including but not limited to the
warranties of merchantability fitness for a particular purpose and (noninfringement|non infringement) in no event shall {20} be
liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
connection with the software or the use or other dealings in the software
"""
_BSD = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions
are met
[1|a|i] redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
[2|b|ii] redistributions in binary form must reproduce the above copyright notice this list of conditions and the following
disclaimer in the documentation and or other materials provided with the distribution
[[3|c|iii] all advertising materials mentioning features or use of this software must display the following (acknowledgement|acknowledgment) {40}]
[[3|4|c|d|iii|iv] (neither the name of {20} nor the names of (its|their|any) contributors may|the (name|names) of {20} may not) be used
to endorse or promote products derived from this software without specific prior written permission]
this software is provided by {20} (as is|“as is”) and any express or implied warranties including but not limited to the implied
warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall {20} be liable for any direct
indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or
services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract
strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of
the possibility of such damage
"""
#: The notice that the GNU licences recommend for every file; the version follows or precedes the name.
_GPL = (
    "redistribute {4} and or modify {4} under the terms [and conditions] of (version %d of the gnu general public license"
    "|the gnu general public license [as published by the free software foundation [inc]] [either] version %d)"
)

#: Statements of common licences. Case and punctuation do not matter.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license [version] 2 0", "spdx license identifier apache 2 0"],
    "mit": [
        "released under the [terms of the] mit license",
        "licensed under the [terms of the] mit license",
        _MIT,
        "spdx license identifier mit",
    ],
    "bsd": [_BSD, "licensed under the [{2}] bsd license"],
    "gpl-3.0": ["licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 3", _GPL % (3, 3)],
    "gpl-2.0": ["licensed under the [terms of the] gnu general public license [as published by the free software foundation] [either] version 2", _GPL % (2, 2)],
    "cc-by-4.0": ["licensed under [a] [the] cc by 4 0", "licensed under a creative commons attribution 4 0 [international] license"],
    "cc-by-nc-4.0": ["licensed under [a] [the] cc by nc 4 0", "licensed under a creative commons attribution noncommercial 4 0 [international] license"],
    "cc-by-sa-4.0": ["licensed under [a] [the] cc by sa 4 0", "licensed under a creative commons attribution sharealike 4 0 [international] license"],
    "copyright": ["copyright [c] {8} all rights reserved"],
}


def _hashes(text: str) -> np.ndarray:
    return TextBlock(pa.array([text]), fold=True).words(LETTERS).hashes()


class TemplateAutomaton:
    """States are positions in the template; a step reads one word."""

    def __init__(self, template: str):
        self.words: list[int | None] = []  # None reads any word, -1 reads no word
        self.jumps: list[list[int]] = [[]]  # states reachable without reading
        opened: list[tuple[int, list[int]]] = []  # where a group starts, and where its wordings end
        for part in re.findall(r"\{\d+\}|[\[\]()|]|[^\s\[\](){}|]+", template):
            if part in "[(":
                opened.append((len(self.words), []))
            elif part == "|":
                first, ends = opened[-1]
                ends.append(len(self.words))
                self._add(-1)
                self.jumps[first].append(len(self.words))
            elif part in "])":
                first, ends = opened.pop()
                for state in [first, *ends] if part == "]" else ends:
                    self.jumps[state].append(len(self.words))
            elif part[0] == "{":
                first = len(self.words)
                for _ in range(int(part[1:-1])):
                    self._add(None)
                for state in range(first + 1, len(self.words)):
                    self.jumps[state].append(len(self.words))
            else:
                self._add(int(_hashes(part)[0]))

    def _add(self, word: int | None) -> None:
        self.words.append(word)
        self.jumps.append([])

    def _closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for state in self.jumps[todo.pop()]:
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def matched(self, words: list[int]) -> int:
        """How many of the words, from the first on, the shortest match takes (0: none)."""
        states = self._closed({0})
        for n, word in enumerate(words, 1):
            states = self._closed({s + 1 for s in states if s < len(self.words) and self.words[s] in (None, word)})
            if len(self.words) in states:
                return n
            if not states:
                break
        return 0


class LicenseScanner:
    """All templates and phrases, compiled."""

    def __init__(self, templates: dict[str, list[str]], phrases: dict[str, str]):
        self.phrases = [(_hashes(phrase), label) for phrase, label in phrases.items()]
        self.automata = [(label, TemplateAutomaton(t)) for label, texts in templates.items() for t in texts]

    def places(self, words: Words, hashes: np.ndarray) -> list[tuple[np.ndarray, str]]:
        """Where the words of each phrase stand one after another in one row."""
        rows, found = words.rows(), []
        for phrase, label in self.phrases:
            n = len(phrase)
            at = np.flatnonzero(hashes[: len(hashes) - n + 1] == phrase[0]) if len(hashes) >= n else np.zeros(0, np.int64)
            for k in range(1, n):
                at = at[hashes[at + k] == phrase[k]]
            found.append((at[rows[at] == rows[at + n - 1]], label))
        return found

    def statements(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
        """(row, label, first word, number of words) of every accepted statement."""
        pairs = window_hashes(hashes, 2)
        rows = words.rows()
        for label, automaton in self.automata:
            second = {w for s in automaton._closed({1}) if s < len(automaton.words) for w in [automaton.words[s]] if w != -1}
            if None in second:
                at = np.flatnonzero(hashes == np.uint64(automaton.words[0]))
            else:
                starts = np.array([[automaton.words[0], w] for w in second], np.uint64)
                at = np.flatnonzero(np.isin(pairs, np.concatenate([window_hashes(s, 2) for s in starts])))
            for i in at.tolist():
                end = min(i + len(automaton.words), int(words.first[rows[i] + 1]))
                if n := automaton.matched(hashes[i:end].tolist()):
                    yield int(rows[i]), label, i, n


def scan_licenses(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES
) -> DataFrame:
    """Count phrases and match licence templates in every text.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word
    (the smallest and largest of these places, null if none), base_labels and
    labels (comma-joined; labels also has those of templates), score (1 if a
    template is accepted, 0.5 for phrases alone, else 0) and statements (label,
    first word and length of each accepted statement). Null and empty texts have
    no words. Other columns are ignored; an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(templates, phrases)
        for batch in blocks(batches):
            words = TextBlock(batch.column("text"), fold=True).words(LETTERS)
            hashes, n = words.hashes(), batch.num_rows
            count, low, high = np.zeros(n, np.int64), np.full(n, len(words)), np.full(n, -1)
            base: list[set[str]] = [set() for _ in range(n)]
            more: list[list[dict]] = [[] for _ in range(n)]
            rows = words.rows()
            for at, label in scanner.places(words, hashes):
                row = rows[at]
                np.add.at(count, row, 1)
                np.minimum.at(low, row, at)
                np.maximum.at(high, row, at)
                for r in np.unique(row).tolist():
                    base[r].add(label)
            for row, label, at, size in scanner.statements(words, hashes):
                more[row].append({"label": label, "first": at - int(words.first[row]), "words": size})
            none = high < 0
            joined = lambda labels: ",".join(sorted(labels))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(np.diff(words.first)),
                    pa.array(count),
                    pa.array(low - words.first[:-1], mask=none),
                    pa.array(high - words.first[:-1], mask=none),
                    pa.array([joined(b) for b in base], pa.string()),
                    pa.array([joined(b | {s["label"] for s in m}) for b, m in zip(base, more)], pa.string()),
                    pa.array([1.0 if m else 0.5 if b else 0.0 for b, m in zip(base, more)], pa.float64()),
                    pa.array(more, pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64())]))),
                ],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "statements"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string,"
        " score double, statements array<struct<label:string,first:long,words:long>>",
    )
