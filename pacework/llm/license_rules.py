"""Recognise licences from the sentences of a text.

Known licence sentences have identifiers.  A text becomes the sequence of
identifiers of its sentences, and a licence is found where one of its ordered
rules occurs in that sequence.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.tables import utf8

def _gnu(name: str, short: str, version: str, later: bool) -> tuple[str, ...]:
    """Ways to name one version of a GNU licence."""
    numbers = {version, version.removesuffix(".0")}
    ends = ("+", " or later", ", or any later version", ", or (at your option) any later version") if later else ("", " only")
    return tuple(f"{title} {mark}{number}{end}" for title in (f"GNU {name}", name, f"GNU {short}", short, f"GNU {name} ({short})")
                 for mark in ("", "v", "version ") for number in numbers for end in ends)


_GNU = (("GPL", "General Public License", "2.0"), ("GPL", "General Public License", "3.0"), ("LGPL", "Library General Public License", "2.0"),
        ("LGPL", "Lesser General Public License", "2.1"), ("LGPL", "Lesser General Public License", "3.0"), ("AGPL", "Affero General Public License", "3.0"))
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Names that notices use for a licence, besides its identifier.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache Software License 2.0", "Apache 2 License"),
    "MIT": ("MIT License", "Expat License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"),
    "ISC": ("ISC License",),
    "0BSD": ("Zero-Clause BSD License", "BSD Zero Clause License"),
    "Zlib": ("zlib License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPLv2"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "Unlicense": ("The Unlicense", "Unlicense License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal Public Domain Dedication", "Creative Commons CC0 1.0 Universal License"),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost Software License"),
    "BUSL-1.1": ("Business Source License 1.1", "Business Source License, Version 1.1", "Business Source License v1.1", "BSL 1.1"),
} | {f"{short}-{version}-{'or-later' if later else 'only'}": _gnu(name, short, version, later) for short, name, version in _GNU for later in (False, True)} | {
    f"CC-{short}-{version}": (f"CC {short} {version} License", *(f"Creative Commons {name} {version}{end}" for end in ("", " License", " International", " International License", " Unported License")))
    for short, name in _CC.items() for version in ("3.0", "4.0")}


def _notices(licence: str) -> tuple[str, ...]:
    """Sentences that put a work under a licence by its name."""
    verbs = ("licensed", "released", "distributed", "published", "available", "made available", "provided")
    links = ("", "the ", "a ", "an ", "the terms of the ", "the terms and conditions of the ")
    return (f"SPDX-License-Identifier: {licence}", f"License: {licence}", *(f"License: {name}" for name in NAMES[licence]),
            *(f"{verb} under {link}{name}" for verb in verbs for link in links for name in (licence, *NAMES[licence])))


def _free_software(name: str, version: str, later: bool) -> tuple[str, ...]:
    """The first sentence of the notice that GNU licences ask for."""
    number = version.removesuffix(".0")
    terms = [f"as published by the Free Software Foundation, either version {n} of the License, or (at your option) any later version" for n in {number, version}] if later else [
        f"as published by the Free Software Foundation, version {number} of the License", f"as published by the Free Software Foundation, version {number}",
        f"version {number} as published by the Free Software Foundation", f"version {number} only, as published by the Free Software Foundation"]
    return tuple(f"{what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} {term}"
                 for what in ("This program", "This library", "This software", "This file", "It") for term in terms)


#: Identifiers of known licence sentences, each with its wording or wordings; ``<...>`` stands for any few words.
SENTENCES = {
    "reserved": ("All rights reserved", "Copyright <holder> all rights reserved"),
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-you": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
    "apache-copy": ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                    "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"),
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
                    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
                 "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
                 "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
                  "in the documentation and/or other materials provided with the distribution",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
                   "without specific prior written permission",
    "bsd-no-names": ("Neither the name <organisation> may be used to endorse or promote products derived from this software without specific prior written permission",
                     "The name <author> may not be used to endorse or promote products derived from this software without specific prior written permission"),
    "isc-grant": tuple(f"Permission to use, copy, modify, {both} distribute this software for any purpose with or without fee is hereby granted, provided that "
                       "the above copyright notice and this permission notice appear in all copies" for both in ("and", "and/or")),
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "unlicense-free": "This is free and unencumbered software released into the public domain",
    "cc0-waiver": "To the extent possible under law, <author> waived all copyright and related or neighboring rights to <work>",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by "
                   "this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the "
                   "Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "lgpl2-title": "GNU Library General Public License Version 2, June 1991",
    "lgpl21-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "agpl3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "cc0-title": "CC0 1.0 Universal",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "busl-title": "Business Source License 1.1",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0",
    "cc-by-notice": "Licensed under CC BY 4.0",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0",
} | {f"{short}-{version}-{'or-later' if later else 'only'}-free": _free_software(name, version, later) for short, name, version in _GNU for later in (False, True)} | {
    f"{licence}-named": _notices(licence) for licence in NAMES}

#: Ordered rules: the licence, and sentence identifiers that follow one another.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-notice-you", "apache-copy", "apache-as-is")),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-licensed",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("All-rights-reserved", ("reserved",)),
    # The copyright line above these conditions reserves what they then grant.
    ("BSD-2-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-no-names")),
    ("BSD-3-Clause", ("reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-no-names")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-1.1", ("mpl11-notice",)),
    ("Unlicense", ("unlicense-free",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.0-only", ("lgpl2-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("BSL-1.0", ("boost-title",)),
    ("BUSL-1.1", ("busl-title",)),
    *((name.removesuffix("-free"), (name,)) for name in SENTENCES if name.endswith(("-only-free", "-or-later-free"))),
    *((licence, (f"{licence}-named",)) for licence in NAMES),
)

#: Texts are cut at line ends and at marks before a blank; known sentences are put together from such pieces.
_END = re.compile(rb"(?<=[.!?:;])\s+|\n")
_DROP = re.compile(rb"[^a-z0-9+\x80-\xff]+")
_ITEM = re.compile(rb"^\s*(?:[-*+#/;%]+|\d+\.|\(?[a-z]\))\s")
#: What is put under a licence: up to six words.
_WORK = re.compile(rb"^(?:[^\s]+\s+){0,6}?(?:is|are)\s+(?=(?:licensed|released|distributed|published|provided|made|available)\b)")
#: Letters that ``<...>`` stands for at most.
FEW = 200
#: A choice between licences, as an expression of identifiers or in words, and a pointer to the licence file.
_EXPRESSION = re.compile(rb"(SPDX-License-Identifier:)([^\n]*\s(?:OR|AND|WITH)\s[^\n]*)", re.IGNORECASE)
_EITHER = re.compile(rb"licensed\s+under\s+either(?:\s+of)?\s+(?:the\s+)?([^;:]{3,90}?)\s+or\s+(?:the\s+)?([^;:]{3,90}?)(?=[\s,(]+at\s+your|[.;]\s|[.;]?\s*$)", re.IGNORECASE)
_SEE = re.compile(rb"(licen[cs]e|\d)(?:[\s,;:(\[-]|\xe2\x80[\x93\x94])+(?:please\s+)?see\s+(?:the\s+)?\S+(?:\s+file)?(?:\s+for\s+(?:more\s+|full\s+)?(?:details|information|terms))?[.)\]]*",
                  re.IGNORECASE)


def _identifiers(found: re.Match) -> bytes:
    """One line for every identifier of an expression, without exceptions."""
    names = re.split(rb"\s+(?:OR|AND)\s+", re.sub(rb"\s+WITH\s+[^\s()]+", b"", found[2], flags=re.IGNORECASE), flags=re.IGNORECASE)
    return b"\n".join(found[1] + b" " + name for name in names)


def one_licence_a_sentence(text: bytes) -> bytes:
    """``text`` with choices between licences spelled out, and without pointers to a licence file that follow a licence's name."""
    if b"icen" not in text and b"ICEN" not in text:
        return text
    text = _EITHER.sub(rb"Licensed under \1\nLicensed under \2\n", _EXPRESSION.sub(_identifiers, text))
    return _SEE.sub(rb"\1.\n", text)


def normalised(sentence: bytes, opens: bool = True) -> bytes:
    """Lower-case letters, digits and plus signs; list and comment marks, blanks and punctuation go.

    So does the work that a notice names, where the line ``opens`` a sentence.
    """
    line = _ITEM.sub(b"", sentence.lower()).lstrip()
    return _DROP.sub(b"", _WORK.sub(b"", line) if opens else line)


def license_scan(docs: DataFrame, sentences: dict[str, str | tuple[str, ...]] = SENTENCES, rules=RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each document names or contains.

    Returns ``id_col, n_sentences, sentence_ids`` (known sentences in order)
    and ``licenses``, sorted.  Sentences of a rule must follow one another
    among the known ones; where one rule continues another, the longer counts.
    A line counts as a sentence unless the lines around it complete a known one,
    so sentences are found in wrapped text and in comments too.

    Null and empty texts have no sentences.  Every row gets a row, and an
    empty table gives an empty result.
    """
    exact: dict[bytes, str] = {}
    open_ended: list[tuple[bytes, re.Pattern, str]] = []
    for name, wordings in sentences.items():
        for wording in (wordings,) if isinstance(wordings, str) else wordings:
            fixed = [normalised(part.encode()) for part in re.split("<[^>]*>", wording)]
            if len(fixed) == 1:
                exact.setdefault(fixed[0], name)
            else:
                open_ended.append((fixed[0], re.compile((b".{1,%d}?" % FEW).join(map(re.escape, fixed)), re.DOTALL), name))
    ordered = sorted(exact)
    heads = tuple(head for head, _, _ in open_ended)
    longest = max(map(len, ordered), default=0) + 2 * FEW

    def begins(line: bytes) -> bool:
        """Whether some known sentence starts with these letters."""
        at = bisect_left(ordered, line)
        return at < len(ordered) and ordered[at].startswith(line) or line.startswith(heads) or any(head.startswith(line) for head in heads)

    def sentence(pieces: list[tuple[bytes, bytes]], at: int) -> tuple[str | None, int]:
        """The longest known sentence that starts with a piece, and its number of pieces."""
        line, best = b"", (None, 1)
        for size in range(1, len(pieces) - at + 1):
            line += pieces[at + size - 1][size > 1]
            if not line or len(line) > longest or not begins(line):
                break
            name = exact.get(line) or next((name for head, form, name in open_ended if line.startswith(head) and form.fullmatch(line)), None)
            if name:
                best = name, size
                if line not in exact:  # what stands for any words would go on
                    break
        return best

    def known(text: bytes | None) -> tuple[int, list[str]]:
        lines = [p if len(p) < 2 * longest + 50 else b"" for p in _END.split(one_licence_a_sentence(text or b"")) if p.strip()]
        pieces = [(normalised(p), normalised(p, opens=False)) for p in lines]
        found, at, total = [], 0, 0
        while at < len(pieces):
            name, size = sentence(pieces, at)
            if name:
                found.append(name)
            at, total = at + size, total + 1
        return total, found

    def licenses(found: list[str]) -> list[str]:
        hits = [(i, i + len(rule), name) for name, rule in rules for i in range(len(found) - len(rule) + 1) if tuple(found[i : i + len(rule)]) == tuple(rule)]
        return sorted({name for a, b, name in hits if not any(c <= a and b <= d and d - c > b - a for c, d, _ in hits)})

    def scan(batches):
        for batch in batches:
            rows = [known(t) for t in utf8(batch.column(1))]
            names = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in rows], pa.int64()), pa.array([f for _, f in rows], names),
                                              pa.array([licenses(f) for _, f in rows], names)], [id_col, "n_sentences", "sentence_ids", "licenses"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(scan, f"`{id_col}` {kind}, n_sentences long, sentence_ids array<string>, licenses array<string>")
