"""Licence recognition from sentences.

Each normalised sentence of a text is looked up among the known licence
sentences, and the sequence of identifiers found in a document is matched against
ordered rules, one or more per licence. A sentence may be wrapped over several
lines, and a line may hold a whole sentence without a final point.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrearscope.llm.storage import documents

#: Licence, then the sentences that state it, in order. {v} stands for each version listed.
RULES: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = [
    ("MIT", (), ("Released under the MIT License",)),
    ("MIT", (), ("Licensed under the MIT License",)),
    ("MIT", (), ("This project is licensed under the MIT License",)),
    ("MIT", (), (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.")),
    ("Apache-{v}", ("2.0", "1.1", "1.0"), ("Licensed under the Apache License, Version {v}",)),
    ("Apache-{v}", ("2.0", "1.1", "1.0"), (
        "Licensed under the Apache License, Version {v} (the \"License\");",
        "you may not use this file except in compliance with the License.")),
    ("GPL-{v}", ("1", "2", "3", "1.0", "2.0", "3.0"), (
        "This work is licensed under the GNU General Public License, version {v}",)),
    ("GPL-{v}", ("1", "2", "3", "1.0", "2.0", "3.0"), (
        "Licensed under the GNU General Public License, version {v}",)),
    *[(f"{short}-{{v}}-or-later", versions, (
        f"This {thing} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} "
        f"as published by the Free Software Foundation{comma} either version {{v}} of the License, or (at your option) "
        "any later version.",))
      for short, versions, name in (("GPL", ("2", "3"), "General Public License"),
                                    ("LGPL", ("2.1", "3"), "Lesser General Public License"),
                                    ("AGPL", ("3",), "Affero General Public License"))
      for thing in ("program", "library") for mark, comma in ((":", ","), (";", ";"))],
    *[(f"CC-{kind}-{{v}}", ("1.0", "2.0", "2.5", "3.0", "4.0"), (sentence.replace("*", kind),))
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for sentence in ("Licensed under CC * {v}", "This work is licensed under CC * {v}")],
    ("CC0-1.0", (), ("Released under CC0 1.0",)),
    ("MPL-2.0", (), (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    *[(f"BSD-{clauses}-Clause", (), (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.")[:clauses + 1])
      for clauses in (2, 3)],
    ("ISC", (), (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",)),
    ("EPL-2.0", (), (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",)),
    ("EPL-1.0", (), (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",)),
    ("{v}", ("MIT", "ISC", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "EPL-2.0", "CC0-1.0", "Unlicense",
             "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1-or-later",
             "LGPL-3.0-or-later", "AGPL-3.0-only", "AGPL-3.0-or-later"), ("SPDX-License-Identifier: {v}",)),
    ("Unlicense", (), ("This is free and unencumbered software released into the public domain.",)),
]
#: Ends of sentences: a mark before white space, which a version number has not, or an empty line.
ENDS = re.compile(r"(?<=[.!?:;])\s+|\n[^\S\n]*\n\s*")
WORD = re.compile(r"[^\W_]+")


def _sentences(text: str) -> Iterator[list[list[str]]]:
    """Sentences of a text, each as the lower-case words of its lines."""
    for sentence in ENDS.split(text.replace("\r\n", "\n").replace("\r", "\n").lower()):
        if lines := [words for line in sentence.split("\n") if (words := WORD.findall(line))]:
            yield lines


class LicenceTable:
    """Ids of the known sentences, and the rules by their first sentence, those with most sentences first."""

    def __init__(self, rules: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = RULES):
        self.ids: dict[str, int] = {}
        self.rules: dict[int, list[tuple[str, list[int]]]] = {}
        for licence, versions, sentences in rules:
            for version in versions or ("",):
                text = "\n\n".join(sentences).replace("{v}", version)
                own = [self.ids.setdefault(" ".join(sum(lines, [])), len(self.ids) + 1) for lines in _sentences(text)]
                self.rules.setdefault(own[0], []).append((licence.replace("{v}", version), own))
        for known in self.rules.values():
            known.sort(key=lambda rule: -len(rule[1]))
        self.starts = {sentence.split(" ", 1)[0] for sentence in self.ids}
        self.longest = max(sentence.count(" ") + 1 for sentence in self.ids)

    def sentence_ids(self, text: str) -> list[int]:
        """Known sentences of a text in order; of those that start on one line, the longest."""
        found = []
        for lines in _sentences(text):
            at = 0
            while at < len(lines):
                words, number, end = [], None, at + 1
                if lines[at][0] in self.starts:
                    for stop in range(at, len(lines)):
                        if len(words) + len(lines[stop]) > self.longest:
                            break
                        words += lines[stop]
                        if known := self.ids.get(" ".join(words)):
                            number, end = known, stop + 1
                if number:
                    found.append(number)
                at = end
        return found

    def licences(self, ids: list[int]) -> list[str]:
        """Licences whose sentences follow each other in `ids`; each sentence counts for one rule only."""
        found, at = set(), 0
        while at < len(ids):
            rule = next((r for r in self.rules.get(ids[at], ()) if ids[at:at + len(r[1])] == r[1]), None)
            if rule:
                found.add(rule[0])
            at += len(rule[1]) if rule else 1
        return sorted(found)


def find_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of `docs` with a known licence sentence: the id, licences (sorted) and sentence_ids in text order.

    A rule matches where its sentences follow each other among the known
    sentences of a document; other text may stand between them. Null, empty and
    plain texts give no row. Each row is judged alone, whatever its id.
    """
    table = LicenceTable()

    @F.arrow_udf("struct<licences:array<string>,sentence_ids:array<int>>")
    def stated(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            ids = table.sentence_ids(value.as_py() or "")
            out.append({"licences": table.licences(ids), "sentence_ids": ids} if ids else None)
        return pa.array(out, pa.struct([("licences", pa.list_(pa.string())), ("sentence_ids", pa.list_(pa.int32()))]))

    return docs.select(doc_id, stated(text).alias("_found")).where("_found is not null").select(doc_id, "_found.*")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that documents of the corpus state, with the sentences found."""
    return find_licences(documents(spark, base_dir)).where(F.size("licences") > 0)
