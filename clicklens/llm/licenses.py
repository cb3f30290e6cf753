"""Find license statements by templates with optional and replaceable wording.

A template is a line of words with three kinds of markup: ``[ ... ]`` may be left
out, of ``( ... | ... )`` one side must stand there, and ``*3`` stands for up to three
words of any kind. All other wording is mandatory and must match word for word. The
templates are compiled into one automaton over words, which runs from every word that
can begin a template. Of the statements that begin at one word the longest counts, so
"CC BY-NC" is not taken for "CC BY".

Words are runs of digits, letters a-z and characters beyond ASCII, after lowering
A-Z. Null and empty texts have no words, no places and score 0. Repeated rows
each get their own result.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.common import read_table, slices, text_column

# Phrases that mark a license family by themselves.
BASE_PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# The terms of each Creative Commons licence, by name and in short.
NON_COMMERCIAL = "( noncommercial | non commercial )"
SHARE_ALIKE = "( sharealike | share alike )"
NO_DERIVATIVES = "( noderivatives | noderivs | no derivatives | no derivs | no derivative works )"
CC_TERMS = [
    ("cc-by", "", ""),
    ("cc-by-nc", NON_COMMERCIAL, "nc"),
    ("cc-by-sa", SHARE_ALIKE, "sa"),
    ("cc-by-nd", NO_DERIVATIVES, "nd"),
    ("cc-by-nc-sa", f"{NON_COMMERCIAL} {SHARE_ALIKE}", "nc sa"),
    ("cc-by-nc-nd", f"( {NON_COMMERCIAL} {NO_DERIVATIVES} | {NO_DERIVATIVES} {NON_COMMERCIAL} )", "( nc nd | nd nc )"),
]
CC_VERSION = "[ version ] ( 1 0 | 2 0 | 2 1 | 2 5 | 3 0 | 4 0 ) [ ( international | unported | generic ) ]"

AS_IS = "( as | “as | ‘as ) ( is | is” | is’ )"
SOFTWARE = "( software | “software” )"

MIT_TEXT = f"""
permission is hereby granted free of charge to any person obtaining a copy of this software
[ and associated documentation files ] [ the {SOFTWARE} ] to deal in the software without restriction
including without limitation the rights to use copy modify merge publish distribute sublicense and or sell
copies of the software and to permit persons to whom the software is furnished to do so subject to the
following conditions
*1 the above copyright notice and this permission notice [ including the next paragraph ] shall be included in
all copies or substantial portions of the software
the software is provided {AS_IS} without warranty of any kind express or implied including but not limited to
the warranties of merchantability fitness for a particular purpose and ( noninfringement | non infringement )
in no event shall *12 be liable for any claim damages or other liability whether in an action of contract tort
or otherwise arising from out of or in connection with the software or the use or other dealings in the software
"""

# With two, three or four clauses; *1 is a clause's number.
BSD_TEXT = f"""
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met
*1 redistributions of source code must retain the above copyright notice this list of conditions and the
following disclaimer
*1 redistributions in binary form must reproduce the above copyright notice this list of conditions and the
following disclaimer in the documentation and or other materials provided with the distribution
[ *1 all advertising materials mentioning features or use of this software must display the following
acknowledgement this product includes software developed by *20 ]
[ *1 ( neither the name of *12 nor the names of *4 contributors may | the name of *12 may not ) be used to endorse
or promote products derived from this software without specific prior written permission ]
this software is provided by *16 {AS_IS} and any express or implied warranties including but not limited to the
implied warranties of merchantability and fitness for a particular purpose are disclaimed
in no event shall *16 be liable for any direct indirect incidental special exemplary or consequential damages
including but not limited to procurement of substitute goods or services loss of use data or profits or business
interruption however caused and on any theory of liability whether in contract strict liability or tort including
negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of
such damage
"""

# Fuller statements: label and template.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license [ version ] 2 0"),
    ("apache-2.0", "apache license version 2 0 [ january 2004 ]"),
    ("bsd", BSD_TEXT),
    *((label, f"creative commons attribution {terms} ( [ international ] [ public ] license | {CC_VERSION} [ public ] [ license ] )")
      for label, terms, _ in CC_TERMS),
    *((label, f"cc by {short} [ {CC_VERSION} ]") for label, _, short in CC_TERMS),
    ("cc0", "cc0 [ 1 0 ] [ universal ]"),
    ("copyright", "copyright [ c ] *6 all rights reserved"),
    ("gpl-2.0", "general public license [ as published by the free software foundation ] [ either ] version 2"),
    ("gpl-3.0", "general public license [ as published by the free software foundation ] [ either ] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mit", "[ released ] [ licensed ] under the mit license"),
    ("mit", MIT_TEXT),
    ("mpl-2.0", "mozilla public license [ version ] [ v ] 2 0"),
]

ANY = None  # the edge that any word takes
_LETTERS = bytes(range(97, 123))
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b in _LETTERS or b >= 128 else 32 for b in range(256)
)


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


class TemplateAutomaton:
    """All templates as one non-deterministic automaton over words."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.edges: list[dict] = [{}]
        self.skips: list[set[int]] = [set()]
        self.accepts: dict[int, str] = {}
        for label, template in templates:
            state = self._state()
            self.skips[0].add(state)
            opened, choices = [], []
            for part in template.split():
                if part == "[":
                    opened.append(state)
                elif part == "]":
                    self.skips[opened.pop()].add(state)
                elif part == "(":
                    choices.append((state, []))
                elif part == "|":
                    choices[-1][1].append(state)
                    state = choices[-1][0]
                elif part == ")":
                    ends = [*choices.pop()[1], state]
                    state = self._state()
                    for end in ends:
                        self.skips[end].add(state)
                elif part.startswith("*"):
                    passed = [state]
                    for _ in range(int(part[1:])):
                        passed.append(self._step(passed[-1], ANY))
                    state = passed[-1]
                    for earlier in passed[:-1]:
                        self.skips[earlier].add(state)
                else:
                    state = self._step(state, part.encode())
            self.accepts[state] = label
        self.start = self._with_skips({0})
        self.first = frozenset(word for state in self.start for word in self.edges[state] if word is not ANY)

    def _state(self) -> int:
        self.edges.append({})
        self.skips.append(set())
        return len(self.edges) - 1

    def _step(self, state: int, word: bytes | None) -> int:
        # A fresh state on both sides keeps what can be skipped apart from what follows.
        before, after = self._state(), self._state()
        self.skips[state].add(before)
        self.edges[before][word] = after
        return after

    def _with_skips(self, states: set[int]) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for state in self.skips[open_.pop()] - found:
                found.add(state)
                open_.append(state)
        return frozenset(found)

    def matches(self, words: list[bytes], start: int) -> dict[str, int]:
        """Label to the end of its longest match that begins at ``start``."""
        found, states = {}, self.start
        for position in range(start, len(words)):
            edges = [self.edges[state] for state in states]
            step = {e[w] for e in edges for w in (words[position], ANY) if w in e}
            if not step:
                break
            states = self._with_skips(step)
            found.update((self.accepts[state], position + 1) for state in states if state in self.accepts)
        return found


@lru_cache(maxsize=4)
def automaton(templates: tuple[tuple[str, str], ...]) -> TemplateAutomaton:
    return TemplateAutomaton(list(templates))


PLACE = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])
PLACES = "n_words long, covered long, places array<struct<label: string, start: long, end: long, base: boolean>>"


def license_places(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                   base_phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """doc_id, n_words, covered (words inside any match) and all places found.

    A place has its label, its first word, the word after its last, and whether it
    is one of the base phrases.
    """
    base, full = tuple(base_phrases.items()), tuple(templates)

    def search(batches):
        kinds = [(automaton(base), True), (automaton(full), False)]
        first = automaton(base).first | automaton(full).first
        for batch in slices(batches):
            lengths, covers, places = [], [], []
            for text in text_column(batch):
                words, found, covered, reached = words_of(text), [], 0, 0
                for start in [i for i, word in enumerate(words) if word in first]:
                    here = []
                    for auto, is_base in kinds:
                        ends = auto.matches(words, start) if words[start] in auto.first else {}
                        longest = max(ends.values(), default=0)
                        here += [(label, end, is_base) for label, end in ends.items() if is_base or end == longest]
                    found += [{"label": label, "start": start, "end": end, "base": is_base} for label, end, is_base in here]
                    end = max((end for _, end, _ in here), default=0)
                    covered += max(0, end - max(start, reached))
                    reached = max(reached, end)
                lengths.append(len(words))
                covers.append(covered)
                places.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(covers, pa.int64()),
                 pa.array(places, pa.list_(PLACE))],
                ["doc_id", "n_words", "covered", "places"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind}, {PLACES}")


def license_summary(docs: DataFrame) -> DataFrame:
    """Per document: counts and positions of base phrases, all labels, and a score.

    The score is the share of the document's words that stand in license wording.
    """
    base = F.filter("places", lambda place: place["base"])
    starts = F.transform(base, lambda place: place["start"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return license_places(docs).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan every document for license statements."""
    return license_summary(read_table(spark, data_dir, "documents"))
