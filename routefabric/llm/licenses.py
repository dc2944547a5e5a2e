"""Licences in text, recognised by their sentences.

Every sentence is normalised and looked up among known licence sentences.  A licence
is found where the identifiers of neighbouring known sentences follow one of the
ordered rules below.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.llm.text_rows import rows_of_texts

# From the notice of a GNU licence: its name, with a version before or behind it.
_GNU_NOTICE = (r"under (the )?terms of .{{0,100}}?(version (?P<w>\d[\d.]*) of (the )?)?"
               r"gnu {}general public licen[sc]e"
               r"(((?!licen[sc]e).){{0,80}}?\bv(ersion |\. ?)?(?P<v>\d[\d.]*))?")
# Sentences of well-known licences and licence notices, normalised: lower case, without quote
# and comment marks.  Groups named v or w hold a version.
SENTENCES = {
    "gnu-gpl": _GNU_NOTICE.format(""),
    "gnu-lgpl": _GNU_NOTICE.format("(lesser |library )"),
    "gnu-agpl": _GNU_NOTICE.format("affero "),
    "gpl-1-scope": r"this license agreement applies to any program or other work which contains a notice",
    "gpl-2-scope": r"this license applies to any program or other work which contains a notice",
    "lgpl-2-scope": r"applies to any software library which contains a notice placed by the copyright holder",
    "lgpl-2.1-scope": r"applies to any software library or other program which contains a notice placed by",
    "gpl-text": r"this license refers to version (?P<v>\d[\d.]*) of the gnu general public license",
    "lgpl-text": r"this license refers to version (?P<v>\d[\d.]*) of the gnu lesser general public license",
    "agpl-text": r"this license refers to version (?P<v>\d[\d.]*) of the gnu affero general public license",
    "apache-text": r"license shall mean the terms and conditions for use, reproduction,? and distribution",
    "apache-1.1-names": r"names .{1,100}apache software foundation must not be used to endorse",
    "apache-1.0-names": r"names apache server and apache group must not be used to endorse",
    "mpl-text": r"contributor means each individual or legal entity that creates, contributes to the creation of, or owns covered software",
    "mpl-1-use": r"commercial use means distribution or otherwise making the covered code available",
    "mpl-1-contributor": r"contributor means each entity that creates or contributes to the creation of modifications",
    "under-mit": r"(released|licensed|distributed) under the mit licen[sc]e",
    "under-apache": r"licensed under the apache licen[sc]e,? version (?P<v>\d[\d.]*)",
    "under-gpl": r"licensed under the (gnu )?general public licen[sc]e,? version (?P<v>\d[\d.]*)",
    "under-lgpl": r"licensed under the (gnu )?lesser general public licen[sc]e,? version (?P<v>\d[\d.]*)",
    "under-agpl": r"licensed under the (gnu )?affero general public licen[sc]e,? version (?P<v>\d[\d.]*)",
    "under-mpl": r"subject to (the terms of )?the mozilla public licen[sc]e,? v(ersion|\.) ?(?P<v>\d[\d.]*)",
    "under-bsd": r"(released|licensed|distributed) under the (new |modified |simplified )?bsd licen[sc]e",
    "under-cc": r"licensed under (a )?(cc|creative commons) (?P<v>by(-nc)?(-sa|-nd)? \d[\d.]*)",
    "spdx": r"spdx-license-identifier: (?P<v>[a-z0-9.+-]+)",
    "mit-grant": r"permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies",
    "as-is": r"the software is provided as is, without warranty of any kind",
    "bsd-grant": r"redistribution and use in source and binary forms, with or without modification",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": r"neither the name of .{1,200} may be used to endorse or promote products",
    "bsd-as-is": r"this software is provided by the copyright holders and contributors as is",
    "isc-grant": r"permission to use, copy, modify, and( or)? distribute this software for any purpose",
    "isc-as-is": r"the software is provided as is and the author disclaims all warranties",
    "unlicense": r"this is free and unencumbered software released into the public domain",
}
# Licence and the sentences it takes, in order.  Of rules that begin at the same
# sentence the first that matches counts.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is")),
    ("Apache-1.1", ("bsd-grant", "bsd-source", "bsd-binary", "apache-1.1-names")),
    ("Apache-1.0", ("bsd-grant", "bsd-source", "bsd-binary", "apache-1.0-names")),
    ("ISC", ("isc-grant", "isc-as-is")),
    ("Unlicense", ("unlicense",)),
    ("GPL-1", ("gpl-1-scope",)),
    ("GPL-2", ("gpl-2-scope",)),
    ("LGPL-2", ("lgpl-2-scope",)),
    ("LGPL-2.1", ("lgpl-2.1-scope",)),
    ("GPL", ("gpl-text",)),
    ("LGPL", ("lgpl-text",)),
    ("AGPL", ("agpl-text",)),
    ("Apache-2.0", ("apache-text",)),
    ("MPL-2.0", ("mpl-text",)),
    ("MPL-1.1", ("mpl-1-use", "mpl-1-contributor")),
    ("MPL-1.0", ("mpl-1-contributor",)),
    ("GPL", ("gnu-gpl",)),
    ("LGPL", ("gnu-lgpl",)),
    ("AGPL", ("gnu-agpl",)),
    ("MIT", ("under-mit",)),
    ("Apache", ("under-apache",)),
    ("GPL", ("under-gpl",)),
    ("LGPL", ("under-lgpl",)),
    ("AGPL", ("under-agpl",)),
    ("MPL", ("under-mpl",)),
    ("BSD", ("under-bsd",)),
    ("CC", ("under-cc",)),
    ("", ("spdx",)),
)
_KNOWN = {name: re.compile(pattern) for name, pattern in SENTENCES.items()}
_HINT = re.compile(
    r"licen[sc]|permission|redistribut|as[\s#*/]+is|public[\s#*/]+domain|endorse|covered|contributor", re.I)
_SENTENCE = re.compile(r"(?:[^.;\n]|\.(?=\S)|;(?=[\s#*/]*either\s)|\n(?=[^\n]))+", re.I)
_MARKS = re.compile(r"[#*/\s]+")
_QUOTES = str.maketrans("", "", "\"'`´‘’‚‛“”„‟«»‹›")
_NEAR = 2000


def license_sentences(text: str) -> list[tuple[str, str, int, int]]:
    """Identifier, version, start and end of each known licence sentence, in order.

    Sentences end at a full stop before white space, at a semicolon or at an empty
    line; the semicolon before the "either version" of GNU notices ends none.  Line
    breaks and comment marks within them count as spaces, quote marks as nothing.
    """
    found = []
    if not _HINT.search(text):
        return found
    for m in _SENTENCE.finditer(text):
        if _HINT.search(m[0]):
            plain = _MARKS.sub(" ", m[0].translate(_QUOTES)).lower()
            for name, pattern in _KNOWN.items():
                if hit := pattern.search(plain):
                    version = next(filter(None, hit.groupdict().values()), "").rstrip(".")
                    found.append((name, version, *m.span()))
    return found


def recognise_licenses(text: str) -> list[tuple[str, int, int]]:
    """Licence, start and end, in code points, of each rule that a text's sentences follow."""
    sentences = license_sentences(text)
    found, at = [], 0
    while at < len(sentences):
        for licence, rule in RULES:
            places = _follow(sentences, at, rule)
            if places:
                version = sentences[at][1].upper().replace(" ", "-")
                name = "-".join(part for part in (licence, version) if part)
                found.append((name, sentences[at][2], sentences[places[-1]][3]))
                at = places[-1]
                break
        at += 1
    return found


def _follow(sentences: list[tuple[str, str, int, int]], at: int, rule: tuple[str, ...]) -> list[int]:
    """Places of the rule's sentences from ``at`` on, each near the one before; or none."""
    places: list[int] = []
    for i in range(at, len(sentences)):
        if places and sentences[i][2] - sentences[places[-1]][3] > _NEAR:
            break
        if sentences[i][0] == rule[len(places)]:
            places.append(i)
            if len(places) == len(rule):
                return places
        elif not places or sentences[i][0] == rule[0]:
            break
    return []


def _license_rows(text: bytes) -> tuple[np.ndarray, ...]:
    found = recognise_licenses(text.decode("utf-8", "replace"))
    names, starts, ends = zip(*found) if found else ((), (), ())
    return np.array(names, object), np.array(starts, np.int32), np.array(ends, np.int32)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, license, start, end`` for every licence in the whole of every text.

    Null and empty texts and rows with a null id have none; repeated rows repeat
    theirs.
    """
    found = rows_of_texts(
        docs, _license_rows, "license string, start int, end int", id_col, text_col)
    return found.select("doc_id", F.col("license"), "start", "end")
