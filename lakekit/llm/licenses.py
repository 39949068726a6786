"""Licence recognition by sentences.

Licence notices keep their sentences while names, years, comment marks and
line breaks around them change. Each sentence of a text is reduced to its
lower-case words and looked up among known licence sentences; the identifiers
found, in their order, are matched against rules, each the sequence of
sentences that makes up one notice.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.texts import map_texts

#: Sentences of common licence notices, as published.
SENTENCES = {
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
}
#: Notices as ordered sentences.
RULES = {
    "Apache-2.0": [["apache-grant", "apache-comply", "apache-copy", "apache-as-is", "apache-see"], ["apache-grant"]],
    "MIT": [["mit-grant", "mit-notice"], ["mit-grant"]],
    "BSD-4-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]],
    "BSD-3-Clause": [["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"], ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]],
    "BSD-2-Clause": [["bsd-grant", "bsd-source", "bsd-binary"]],
    "ISC": [["isc-grant"], ["isc-grant-and"]],
    "Zlib": [["zlib-grant"]],
    "BSL-1.0": [["boost-grant"]],
    "MPL-2.0": [["mpl-grant"]],
    "Unlicense": [["unlicense"]],
    "all-rights-reserved": [["reserved"]],
}
#: Licences whose notices differ only in their name and version.
GNU = [
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
]
for _id, _name, _version in GNU:
    for _what in ("program", "library", "file", "software"):
        _free = f"This {_what} is free software; you can redistribute it and/or modify it under the terms of the GNU {_name}"
        _published = "as published by the Free Software Foundation"
        _endings = {
            "or-later": [f" {_published}{joint} either version {_version} of the License, or (at your option) any later version" for joint in ",;"],
            "only": [f" version {_version} {_published}", *(f" {_published}{end}" for end in (f", version {_version}", f", version {_version} of the License", f"; version {_version} of the License"))],
        }
        for _kind, _texts in _endings.items():
            for _number, _text in enumerate(_texts):
                SENTENCES[f"{_id}-{_kind}-{_what}-{_number}"] = _free + _text
                RULES.setdefault(f"{_id}-{_kind}", []).append([f"{_id}-{_kind}-{_what}-{_number}"])
#: Names under which one sentence refers to a whole licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0 license"],
    "MIT": ["MIT License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GPLv2"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under"]
SUBJECTS = ["", "This work is", "This project is", "This software is", "This file is", "This document is"]

#: Every known sentence has one of these, whatever stands between its words, so texts without any hold no licence.
HINT = r"(?i)licen[cs]e|permi|redistribut|free software|public domain|rights reserved|under (the )?(gpl|cc)".replace(" ", "[^a-z0-9]+")
#: Sentences end before white space that no number follows but that of a point, after a point's number or letter in
#: brackets, or at a line that is empty but for comment marks.
SENTENCE = re.compile(r"(?<=[.:;!?])[\"')]*\s+(?=\D|\d{1,2}[.)]\s)|(?<=[\s(][a-z\d]\))\s+|\n[\s*#/;%-]*\n")
#: Where notices name the organisation that must not be used for advertising.
HOLDER = re.compile(r"(?i)(?<=\bname of)\b.{1,200}?\b(?=nor\W+(?:the\W+)?names?\W+of\b)", re.DOTALL)
LINE = re.compile(r"\n")
SPDX_ID = r"\(*[A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?\)*"
#: A declaration of one licence, or of several joined by operators, in SPDX identifiers.
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)", re.IGNORECASE)


def reduce_sentence(sentence: str) -> str:
    """The sentence's lower-case words and numbers, with single blanks."""
    return " ".join(re.findall(r"[a-z0-9]+", sentence.lower()))


def without_holders(text: str) -> str:
    """The text with blanks in place of organisations named in licence sentences, so that all its places stay."""
    return HOLDER.sub(lambda name: " " * len(name[0]), text)


def known_sentences(sentences: dict[str, str], notices: dict[str, list[list[str]]]) -> tuple[dict[str, str], dict[tuple[str, ...], str]]:
    """Identifier of each reduced sentence, and the licence of each identifier sequence."""
    ids, rules = {}, {}
    sentences = {name: without_holders(sentence) for name, sentence in sentences.items()}
    for name, sentence in sentences.items():
        parts = [reduce_sentence(part) for part in SENTENCE.split(sentence)]
        ids |= {part: f"{name}-{i}" for i, part in enumerate(parts)}
    for licence, sequences in notices.items():
        for notice in sequences:
            rules[tuple(ids[reduce_sentence(part)] for name in notice for part in SENTENCE.split(sentences[name]))] = licence
    for licence, names in NAMES.items():
        for name in names:
            for article in ("", "the "):
                for subject in SUBJECTS:
                    for opening in OPENINGS:
                        reduced = reduce_sentence(f"{subject} {opening} {article}{name}")
                        ids[reduced] = f"refers-{licence}"
        rules[(f"refers-{licence}",)] = licence
    return ids, rules


class LicenceRules:
    """The known sentences and rules, ready to match texts."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES):
        self.ids, self.rules = known_sentences(sentences, rules)
        self.longest = max(map(len, self.rules))
        # The longest word of a sentence that has no hint is one itself.
        others = {max(sentence.split(), key=len) for sentence in self.ids if sentence and not re.search(HINT, sentence)}
        self.hint = "|".join([HINT, *sorted(others)])

    def sentences(self, text: str) -> list[tuple[str, int, int]]:
        """Known sentences of the text in order, each with its span; a sentence may run over lines or fill one."""
        found, text = [], without_holders(text)
        for start, end in spans(SENTENCE, text, 0, len(text)):
            name = self.ids.get(reduce_sentence(text[start:end]))
            if name:
                found.append((name, start, end))
            else:
                lines = ((self.ids.get(reduce_sentence(text[a:b])), a, b) for a, b in spans(LINE, text, start, end))
                found += [line for line in lines if line[0]]
        return found

    def notices(self, text: str) -> list[dict]:
        """Licence notices in order; at each sentence the longest rule wins. An SPDX declaration is a notice of one sentence."""
        known, found, at = self.sentences(text), declared(text), 0
        while at < len(known):
            for length in range(min(self.longest, len(known) - at), 0, -1):
                licence = self.rules.get(tuple(name for name, _, _ in known[at : at + length]))
                if licence:
                    found.append({"license": licence, "start": known[at][1], "end": known[at + length - 1][2], "sentences": length})
                    break
            at += length
        return sorted(found, key=lambda notice: notice["start"])


def declared(text: str) -> list[dict]:
    """The text's SPDX declarations as notices, each with the licence expression as it stands there."""
    found = []
    for match in SPDX.finditer(text):
        licence = match[1]
        while licence.endswith(")") and licence.count(")") > licence.count("("):
            licence = licence[:-1]
        found.append({"license": licence, "start": match.start(), "end": match.start(1) + len(licence), "sentences": 1})
    return found


def spans(cut: re.Pattern, text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The stretches of ``text[start:end]`` between matches of ``cut``."""
    cuts = [m.span() for m in cut.finditer(text, start, end)]
    return list(zip([start, *(b for _, b in cuts)], [*(a for a, _ in cuts), end]))


def mark_licenses(
    docs: DataFrame, text: str = "text", keep_text: bool = True, sentences: dict[str, str] = SENTENCES, rules: dict[str, list[list[str]]] = RULES
) -> DataFrame:
    """``docs`` with the array ``licenses`` of notices in each whole text: licence, span in characters and number of sentences.

    Null and empty texts have none. ``sentences`` and ``rules`` take the place
    of SENTENCES and RULES and have their form.
    """
    kind = T.ArrayType(T.StructType([T.StructField("license", T.StringType()), *(T.StructField(c, T.IntegerType()) for c in ("start", "end", "sentences"))]))

    def compute() -> Callable[[pa.Array], list[pa.Array]]:
        known = LicenceRules(sentences, rules)
        arrow = pa.list_(pa.struct([("license", pa.string()), *((c, pa.int32()) for c in ("start", "end", "sentences"))]))

        def apply(texts: pa.Array) -> list[pa.Array]:
            hinted = pc.match_substring_regex(texts, known.hint).to_pylist()
            return [pa.array([known.notices(texts[i].as_py()) if hint else [] for i, hint in enumerate(hinted)], arrow)]

        return apply

    return map_texts(docs, text, [T.StructField("licenses", kind)], compute, keep_text)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document and licence notice in it."""
    return mark_licenses(docs.select("doc_id", "text"), keep_text=False).select("doc_id", F.inline("licenses"))
