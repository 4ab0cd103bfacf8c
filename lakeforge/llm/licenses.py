"""Licence detection by ordered signature rules with a keyword prefilter."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from lakeforge.llm.text import utf8

#: Phrases that are looked for word by word, and their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Families of licences: name in the label, pattern of its name in words, versions.
FAMILIES = [
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", "1 2 3"),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", "2 2.1 3"),
    ("agpl", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", "1 3"),
    ("fdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)", "1.1 1.2 1.3"),
    ("apache", r"apache(?: software)?(?: licen[sc]e)?", "1.0 1.1 2.0"),
    ("mpl", r"(?:mozilla public licen[sc]e|mpl)", "1.0 1.1 2.0"),
    ("epl", r"(?:eclipse public licen[sc]e|epl)", "1.0 2.0"),
    ("eupl", r"(?:european union public licen[sc]e|eupl)", "1.0 1.1 1.2"),
    ("cddl", r"(?:common development and distribution licen[sc]e|cddl)", "1.0 1.1"),
    ("artistic", r"artistic licen[sc]e", "1.0 2.0"),
    ("osl", r"open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0"),
    ("afl", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
    ("ofl", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
    ("lppl", r"(?:latex project public licen[sc]e|lppl)", "1.0 1.1 1.2 1.3"),
    ("zpl", r"zope public licen[sc]e", "1.1 2.0 2.1"),
    ("python", r"python(?: software foundation)? licen[sc]e", "2"),
    ("php", r"php licen[sc]e", "3.0 3.01"),
    ("cpl", r"common public licen[sc]e", "1.0"),
    ("odbl", r"open (?:data commons open )?database licen[sc]e", "1.0"),
    ("bsl", r"business source licen[sc]e", "1.0 1.1"),
    ("sspl", r"server side public licen[sc]e", "1"),
    ("cecill", r"cecill(?: free software)?(?: licen[sc]e)?", "1.0 1.1 2.0 2.1"),
    ("mulan", r"mulan (?:permissive software|public) licen[sc]e", "1 2"),
]
CC_PARTS = {"cc-by": "by|attribution", "cc-by-sa": "(?:by|attribution) (?:sa|sharealike|share alike)", "cc-by-nc": "(?:by|attribution) (?:nc|noncommercial|non commercial)",
            "cc-by-nd": "(?:by|attribution) (?:nd|noderivatives|noderivs|no derivatives)",
            "cc-by-nc-sa": "(?:by|attribution) (?:nc|noncommercial|non commercial) (?:sa|sharealike|share alike)",
            "cc-by-nc-nd": "(?:by|attribution) (?:nc|noncommercial|non commercial) (?:nd|noderivatives|noderivs|no derivatives)"}
#: Whole sentences and names that stand for one licence.
SINGLE = [
    ("mit", r"mit licen[sc]e|licen[sc]ed under(?: the)? mit|permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    ("bsd", r"bsd(?: style)? licen[sc]e|redistribution and use in source and binary forms with or without modification"),
    ("isc", r"isc licen[sc]e|permission to use copy modify and or distribute this software for any purpose"),
    ("zlib", r"zlib(?: libpng)? licen[sc]e"), ("boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("unlicense", r"unlicense|this is free and unencumbered software released into the public domain"),
    ("wtfpl", r"wtfpl|do what the fuck you want to public licen[sc]e"), ("cc0", r"cc0(?: 1 0)?|cc zero|creative commons zero"),
    ("public-domain", r"(?:released|dedicated|placed) (?:in|into|to) the public domain"),
    ("proprietary", r"proprietary and confidential|unauthorized copying of this file"),
    ("copyright", r"copyright (?:c )?(?:19|20)\d\d"), ("no-redistribution", r"(?:may|must) not be (?:copied|reproduced|redistributed)"),
]
KEYWORDS = re.compile(rb"licen[sc]e|copyright|reserved|redistribut|reproduced|not be copied|unlicense|confidential|unencumbered|public domain|permission|creative commons"
                      rb"| (?:cc|cc0|gpl|lgpl|agpl|gfdl|mpl|epl|eupl|cddl|lppl|wtfpl|cecill|apache|bsd|freebsd|unauthorized) ")


def build_rules() -> list[tuple[str, float, re.Pattern]]:
    """Label, certainty and pattern of every rule, the most specific first."""
    exact, families = [], []
    for name, pattern, versions in FAMILIES:
        for version in sorted(versions.split(), key=len, reverse=True):
            digits = version.replace(".0", "(?: 0)?").replace(".", " ")
            number = rf"{pattern}(?: as published by the free software foundation)?(?: either)?(?: version| v)? v?{digits}"
            exact += [(f"{name}-{version}-or-later", 1.0, rf"{number} or (?:at your option )?(?:any )?later"), (f"{name}-{version}-only", 1.0, rf"{number} only"), (f"{name}-{version}", 0.95, number)]
        families.append((name, 0.8, pattern if "licen[sc]e)?" not in pattern[-14:] else rf"{pattern[:-1]}"))
    for name, parts in sorted(CC_PARTS.items(), key=lambda x: -len(x[0])):
        start = rf"(?:creative commons|cc) (?:{parts})"
        exact += [(f"{name}-{v}", 0.95, rf"{start}(?: licen[sc]e)?(?: \w+)?(?: version)? {v.replace('.', ' ')}") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
        families.append((name, 0.8, start))
    rules = [*exact, *((n, 0.9, p) for n, p in SINGLE), *families]
    return [(name, sure, re.compile(rf"(?<= )(?:{p})(?= )".encode())) for name, sure, p in rules]


RULES = build_rules()
#: All bytes that part words become a space; A-Z become lower case.
WORDS = bytes((c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32) for c in range(256))


def detect(text: str | None) -> tuple:
    """Counts, places and labels for one whole text; see ``scan_licenses``."""
    words = utf8(text).translate(WORDS).split()
    joined = b" " + b" ".join(words) + b" "
    found, base = [], set()
    for phrase, label in PHRASES.items():
        at = joined.find(b" " + phrase + b" ")
        while at >= 0:
            found.append(at)
            base.add(label)
            at = joined.find(b" " + phrase + b" ", at + 1)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32) if found else []
    starts = np.searchsorted(spaces, found).tolist()
    labels, score = set(base), 0.5 * bool(base)
    if starts or KEYWORDS.search(joined):
        begins, reach = np.empty(0, np.int64), np.empty(0, np.int64)  # matches kept so far in order, and the furthest end up to each
        for name, sure, pattern in RULES:
            spans = np.array([m.span() for m in pattern.finditer(joined)], np.int64).reshape(-1, 2)
            if len(spans) and len(begins):
                before = np.searchsorted(begins, spans[:, 0], side="right") - 1
                spans = spans[(before < 0) | (reach[before] < spans[:, 1])]
            if len(spans):
                labels.add(name)
                score = max(score, sure)
                begins, ends = np.concatenate([begins, spans[:, 0]]), np.concatenate([reach, spans[:, 1]])
                order = np.argsort(begins, kind="stable")
                begins, reach = begins[order], np.maximum.accumulate(ends[order])
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score)


def _scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in batches:
        found = pd.DataFrame([detect(x) for x in batch["text"]], columns=names, index=batch.index)
        yield pd.concat([batch[["doc_id"]], found.astype({"first_word": "Int64", "last_word": "Int64"})], axis=1)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each document names, in one pass without a shuffle.

    Rules run in order of priority, and a match that lies inside an earlier one is dropped. Texts
    without any keyword skip the rules. ``n_base`` counts the places of the base phrases, between
    ``first_word`` and ``last_word``; ``score`` is the certainty of the surest rule. Null and empty
    texts have no words and no labels (empty strings). Other columns are left out.
    """
    return docs.select("doc_id", "text").mapInPandas(_scanned, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
