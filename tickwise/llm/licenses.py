"""Recognising licence notices by their sentences.

The text is normalised (case, punctuation and spacing), and its sentences are mapped to the identifiers of known licence
sentences. One begins and ends where a line or a sentence does, and may be wrapped across lines. A licence is found where the identifiers of its rule follow each other in order, whatever stands
between them. The rules are a short fixed list, so the whole lookup is a constant in the expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences in notices, normalised.
NAMES = {
    "MIT": ("mit license", "mit licence", "expat license"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license"),
    "ISC": ("isc license",),
    "GPL-2.0": ("gnu general public license version 2", "gnu general public license v2 0", "gnu gpl v2", "gpl v2", "gplv2"),
    "GPL-3.0": ("gnu general public license version 3", "gnu general public license v3 0", "gnu gpl v3", "gpl v3", "gplv3"),
    "LGPL-2.1": ("gnu lesser general public license version 2 1", "gnu lgpl v2 1", "lgpl v2 1"),
    "LGPL-3.0": ("gnu lesser general public license version 3", "gnu lgpl v3", "lgpl v3"),
    "AGPL-3.0": ("gnu affero general public license version 3", "gnu agpl v3", "agpl v3"),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international license"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal license"),
}
#: How a notice leads to the name.
SUBJECTS = ("", "this work is ", "this file is ", "this software is ", "this project is ", "this program is ", "this code is ")
VERBS = ("licensed under ", "released under ", "distributed under ", "available under ")
ARTICLES = ("", "the ", "a ", "the terms of the ")

#: Sentences of the licences' own texts, normalised, by identifier.
TEXTS = {
    "apache-grant": "licensed under the apache license version 2 0 the license",
    "apache-terms": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gnu-warranty": "this program is distributed in the hope that it will be useful but without any warranty "
                    "without even the implied warranty of merchantability or fitness for a particular purpose",
    "lesser-warranty": "this library is distributed in the hope that it will be useful but without any warranty "
                       "without even the implied warranty of merchantability or fitness for a particular purpose",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction",
    "mit-full-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                      "associated documentation files the software to deal in the software without restriction including "
                      "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                      "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                      "the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "mpl-2.0-terms": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "reserved": "all rights reserved",
}
#: What the GNU licences' notices speak of, the licence's name in them, and its version.
GNU = {
    "GPL-2.0": ("program", "general", "2"), "GPL-3.0": ("program", "general", "3"), "AGPL-3.0": ("program", "affero general", "3"),
    "LGPL-2.1": ("library", "lesser general", "2 1"), "LGPL-3.0": ("library", "lesser general", "3"),
}


def _known_sentences() -> dict[str, str]:
    """The identifier of every known sentence: texts, grants of the GNU licences, notices by name and SPDX tags."""
    known = {words: name for name, words in TEXTS.items()}
    for name, (thing, kind, version) in GNU.items():
        known[f"this {thing} is free software you can redistribute it and or modify it under the terms of the gnu {kind} public "
              f"license as published by the free software foundation either version {version} of the license or at your option "
              "any later version"] = f"{name.lower()}-grant"
    for name, wordings in NAMES.items():
        tag = name.lower().replace("-", " ").replace(".", " ")
        for end in ("", " only", " or later") if name in GNU else ("",):
            known[f"spdx license identifier {tag}{end}"] = f"{name.lower()}-tag"
        for subject, verb, article, words in product(SUBJECTS, VERBS, ARTICLES, wordings):
            known[subject + verb + article + words] = f"{name.lower()}-name"
    return known


SENTENCES = _known_sentences()
#: Licence, and the sentences that must follow each other.
RULES = (
    *((name, (f"{name.lower()}-{kind}",)) for name in NAMES for kind in ("name", "tag")),
    *((name, (f"{name.lower()}-grant", f"{'lesser' if thing == 'library' else 'gnu'}-warranty")) for name, (thing, _, _) in GNU.items()),
    ("Apache-2.0", ("apache-grant", "apache-terms")),
    ("Apache-2.0", ("apache-terms", "apache-copy")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-full-grant", "mit-notice")),
    ("BSD", ("bsd-grant",)),
    ("MPL-2.0", ("mpl-2.0-terms",)),
    ("all-rights-reserved", ("reserved",)),
)
#: A text without any of these words holds no licence sentence.
TRIGGER = r"(?i)licen[sc]e|copyright|redistribut|warranty|reserved|permission"
#: No known sentence goes on across an end: a full stop or the like (but for "v. 2") before white space, or an empty line.
END, END_MARK = r"(?<=[.!?])(?<! v\.)\s+|\n\s*\n", "\x02"
#: One may begin or end at a break, or go on across it.
BREAK, BREAK_MARK = r"(?<=[:;])\s+|\n", "\x01"


def normalised(text: Column) -> Column:
    """Lower case, with ends and breaks as marks, and every run of other characters than letters and digits as one space."""
    marked = F.regexp_replace(F.regexp_replace(F.lower(text), END, END_MARK), BREAK, BREAK_MARK)
    words = F.regexp_replace(marked, rf"[^\p{{L}}\p{{N}}{BREAK_MARK}{END_MARK}]+", " ")
    return F.concat(F.lit(END_MARK), words, F.lit(END_MARK))


def _any_of(sentences: Iterable[str]) -> str:
    """A pattern for all sentences, between marks and with breaks allowed inside."""
    wordings = "|".join(s.replace(" ", f"[ {BREAK_MARK}]+") for s in sorted(sentences, key=len, reverse=True))
    return f"(?<=[{BREAK_MARK}{END_MARK}] ?)(?:{wordings})(?= ?[{BREAK_MARK}{END_MARK}])"


def find_licenses(docs: DataFrame, text: str = "text", rules=RULES, sentences: dict[str, str] | None = None) -> DataFrame:
    """Adds ``license_sentences`` (identifiers in text order) and ``licenses`` (sorted names) to every row.

    Both replace columns of the same name. NULL and empty texts, and texts without a licence, get empty
    arrays. A sentence that is repeated counts each time; a licence is listed once.
    """
    known = sentences or SENTENCES
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    none = F.array().cast("array<string>")
    body = F.col(text)
    wordings = F.regexp_extract_all(normalised(body), F.lit(_any_of(known)), F.lit(0))
    named = F.transform(wordings, lambda s: F.element_at(table, F.regexp_replace(s, f"[ {BREAK_MARK}]+", " ")))
    out = docs.withColumn("license_sentences", F.when(body.rlike(TRIGGER), named).otherwise(none))
    order = F.concat(F.lit(" "), F.array_join("license_sentences", " "), F.lit(" "))
    found = [F.when(order.rlike(" " + " (?:.* )?".join(map(re.escape, ids)) + " "), F.lit(name)) for name, ids in rules]
    names = F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))
    return out.withColumn("licenses", F.when(F.size("license_sentences") > 0, names).otherwise(none))
