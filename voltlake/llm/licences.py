"""Licence notices in texts, by templates with optional and replaceable parts.

A template is a notice as words, with ``[...]`` around what may be left out and
``{n}`` where up to n words of any kind may stand. It becomes an automaton over
the words of a text, which accepts only if all other words are there, in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltlake.llm.storage import small_batches

#: Phrases whose places are counted, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
TEMPLATES = {
    "apache": "licensed under the apache license [version {2}]",
    "apache-header": "licensed under the apache license version {2} the license you may not use "
                     "this {1} except in compliance with the license",
    "mit": "[{3}] [released|licensed|distributed] under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of "
                "this software and associated documentation files",
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "cc-by-nc": "[licensed] under [a] cc by nc [sa|nd] [{2}]",
    "cc-by-sa": "[licensed] under [a] cc by sa [{2}]",
    "gpl": "under the [terms of the] gnu [affero|lesser] general public license [version {1}]",
    "reserved": "copyright [c] {8} all rights reserved",
}
_SA, _NC = "share|sharealike [alike]", "non|noncommercial [commercial]"
_ND = "no|noderivatives|noderivs [derivatives|derivative|derivs] [works]"
#: Creative Commons licences by their names, with version and country.
TERMS = {"cc-by": "", "cc-by-sa": _SA, "cc-by-nc": _NC, "cc-by-nd": _ND,
         "cc-by-nc-sa": f"{_NC} {_SA}", "cc-by-nc-nd": f"{_NC} {_ND}"}
NAMED = {label: f"licensed under a|the creative commons attribution {terms} [1|2|3|4 0|1|5 [{{2}}]] "
                "[international|unported|generic] license" for label, terms in TERMS.items()}
# Bytes below 0x80 that are no digit and no lower-case letter part words.
_PARTS = bytes(c if c >= 0x80 or chr(c).isdigit() or "a" <= chr(c) <= "z" else 0x20
               for c in range(256))


def compile_template(template: str) -> re.Pattern[bytes]:
    """The automaton of a template, for words that each have a space before
    them and a single space at the end of the text."""
    out = []
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[":
            out.append("(?:")
        elif token == "]":
            out.append(")?")
        elif token[0] == "{":
            out.append(rf"(?: [^ ]+){{1,{int(token[1:-1])}}}?")
        else:
            out.append("(?:" + "|".join(" " + re.escape(word) for word in token.split("|")) + ")")
    return re.compile("".join(out).encode() + b"(?= )")


def _mandatory(template: str) -> bytes:
    """The longest run of words that every text of the template has."""
    depth, runs = 0, [[]]
    for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        depth += (token == "[") - (token == "]")
        if depth or token[0] in "[]{" or "|" in token:
            runs.append([])
        else:
            runs[-1].append(token)
    return (" " + " ".join(max(runs, key=lambda run: len(" ".join(run)))) + " ").encode()


_AUTOMATA = [(label, _mandatory(t), compile_template(t))
             for label, t in [*TEMPLATES.items(), *NAMED.items()]]


def scan(text: str | None) -> tuple[int, list[tuple[int, str]], list[str]]:
    """Number of words, (first word, label) of every phrase, template labels."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(_PARTS).split(b" ")
    words = [word for word in words if word]
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, word, before = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", before, at)
            before = at
            places.append((word, label))
            at = line.find(wanted, at + 1)
    labels = [label for label, run, automaton in _AUTOMATA
              if run in line and automaton.search(line)]
    return len(words), sorted(places), labels


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text"):
            n, places, labels = scan(text.as_py())
            base = {label for _, label in places}
            rows.append((n, len(places), places[0][0] if places else None,
                         places[-1][0] if places else None, ",".join(sorted(base)),
                         ",".join(sorted(base | set(labels))),
                         1.0 if labels else 0.5 if places else 0.0))
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def find_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every row of ``docs`` (``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of
    places with a phrase and the smallest and largest of them; ``base_labels``;
    ``labels``, with those of the templates; ``score``, 1 for a whole notice,
    0.5 for a phrase alone, else 0. A null text counts as empty. An empty table
    gives an empty result; other columns are ignored.
    """
    small_batches(docs.sparkSession)
    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        _scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
               "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
