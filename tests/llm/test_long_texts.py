"""Very long texts take time in proportion to their length. The texts are made up."""

import random
import re
from time import process_time

import numpy as np

from lakeforge.llm.language import ngrams
from lakeforge.llm.licenses import KEYWORDS, PHRASES, RULES, detect


def plain_scan(text):
    """All matches one by one, each compared with all that were kept."""
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    joined, kept = b" " + b" ".join(words) + b" ", []
    if places or KEYWORDS.search(joined):
        for name, sure, pattern in RULES:
            kept += [(*m.span(), name, sure) for m in pattern.finditer(joined) if not any(a <= m.start() and m.end() <= b for a, b, *_ in kept)]
    base, at = {x for _, x in places}, [i for i, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(base)), ",".join(sorted(base | {k[2] for k in kept})),
            max([k[3] for k in kept] + [0.5] * bool(base), default=0.0))


def test_licenses_equal_plain_scan():
    rng = random.Random(3)
    parts = ["CC BY", "cc-by-sa 4.0", "GNU General Public License", "version 2", "or later", "all rights reserved", "All Rights", "MIT License", "apache license 2.0", "é", "word",
             "may not be copied", "creative commons", "nc", "3.0"]
    for _ in range(400):
        text = " ".join(rng.choice(parts) for _ in range(rng.randrange(0, 25)))
        assert detect(text) == plain_scan(text), text


def test_many_matches_take_linear_time():
    began = process_time()
    assert detect("cc by " * 200_000)[1:4] == (200_000, 0, 399_998)
    assert process_time() - began < 20


def test_character_runs_do_not_depend_on_slices():
    text = "Añ bcdÉ漢 x" * 9
    whole = np.sort(np.concatenate(list(ngrams(text))))
    for size in (1, 2, 7, len(text)):
        assert (np.sort(np.concatenate(list(ngrams(text, size)))) == whole).all()
