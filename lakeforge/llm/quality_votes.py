"""Document quality from many weak rules whose accuracies are learned without labels."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.storage import written
from lakeforge.llm.text import utf8, windows

SPACES, SYMBOLS = [9, 10, 11, 12, 13, 32], list(b"#*$%&|<>")
UPPER, LOWER, DIGITS = slice(65, 91), slice(97, 123), slice(48, 58)
LINE_END = re.compile(rb"[.!?:;\"')][ \t\r]*$")
MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, " \
           "upper double, digits double, closed_lines double, distinct_words double, shouts double, letters double, glued double"

#: Each rule: a name, when it votes for good text, when it votes against; else it abstains.
RULES = [
    ("symbols", "n_symbols = 0", "n_symbols > 0.05 * n_words"),
    ("word_length", "word_chars between 3 * n_words and 9 * n_words", "word_chars not between 2 * n_words and 14 * n_words"),
    ("upper_case", "upper < 0.1", "upper > 0.25"),
    ("digits", "digits < 0.02", "digits > 0.1"),
    ("line_ends", "closed_lines > 0.7", "closed_lines < 0.3"),
    ("repeated_lines", "n_dup_lines = 0", "n_dup_lines > 2"),
    ("repeated_runs", "n_repeat_words = 0", "10 * n_repeat_words > n_words"),
    ("word_variety", "distinct_words > 0.35", "distinct_words < 0.2"),
    ("letters", "letters > 0.9", "letters < 0.8"),
    ("glued_symbols", "glued < 0.01", "glued > 0.1"),
    ("exclamations", "shouts < 0.02", "shouts > 0.1"),
    ("length", "n_words >= 50", "n_words < 25"),
]


def measure(text: str | None) -> tuple:
    """The counts of ``MEASURES`` for one whole text."""
    data = utf8(text)
    words = data.split()
    n = len(words)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = 0
    codes = windows(np.fromiter(map(hash, words), np.int64, n).view(np.uint64), 8)
    order = np.argsort(codes)
    same = codes[order[1:]] == codes[order[:-1]]
    if same.any():
        change = np.zeros(n + 1, np.int64)
        starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
        change[starts] += 1
        change[starts + 8] -= 1
        repeated = int((np.cumsum(change) > 0).sum())
    chars = len(data) - int(counts[128:192].sum()) - int(counts[SPACES].sum())
    letters = max(1, int(counts[UPPER].sum() + counts[LOWER].sum()))
    return (n, chars, int(counts[SYMBOLS].sum()), len(lines) - len(set(lines)), repeated,
            counts[UPPER].sum() / letters, counts[DIGITS].sum() / max(1, chars),
            sum(1 for x in lines if LINE_END.search(x[-8:])) / max(1, len(lines)), len(set(words)) / max(1, n), counts[33] / max(1, n),
            (letters + int(counts[192:].sum())) / max(1, chars), sum(1 for w in words if w[-1] in SYMBOLS) / max(1, n))


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [x.split()[0] for x in MEASURES.split(", ")]
    for batch in batches:
        yield pd.concat([batch[["doc_id"]], pd.DataFrame([measure(x) for x in batch["text"]], columns=names, index=batch.index)], axis=1)


def learn_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Expectation-maximisation over vote patterns (-1, 0, 1), seen ``counts`` times each.

    Returns the prior log-odds of good text and, for each rule and vote, the log-odds that it
    adds. Starts from taking texts with two or more votes against them as bad. Rules are taken as independent given the quality.
    """
    good = 1 / (1 + np.exp(2.0 * (patterns < 0).sum(axis=1) - 3.0))
    votes = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])
        share = (np.einsum("cp,prv->crv", weight, votes) + 1) / (weight.sum(axis=1)[:, None, None] + 3)
        gain = np.log(share[1] / share[0])
        prior = float(np.log((weight[1].sum() + 1) / (weight[0].sum() + 1)))
        good = 1 / (1 + np.exp(-np.clip(prior + np.einsum("prv,rv->p", votes, gain), -50, 50)))
    return prior, gain


def quality_by_votes(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Measures, votes and the posterior probability of good text, for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null text counts as
    empty. Repeated rows give repeated results; an empty table gives none. The driver receives
    counts of vote patterns, at most three to the number of rules. Accuracies are
    learned from the texts that pass the base limits. ``kept`` is false where these
    limits fail, else whether the posterior is ``least`` or more.
    """
    table = written(docs.select("doc_id", "text").mapInPandas(_measured, f"doc_id long, {MEASURES}"), "measures")
    votes = table.withColumns({f"vote_{n}": F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end") for n, good, bad in RULES})
    names = [f"vote_{n}" for n, _, _ in RULES]
    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    seen = votes.filter(~failed).groupBy(names).count().collect()
    prior, gain = learn_accuracies(np.array([r[:-1] for r in seen]).reshape(-1, len(names)), np.array([r[-1] for r in seen], float))
    odds = F.lit(prior)
    for name, (bad, none, good) in zip(names, gain.tolist()):
        odds = odds + F.when(F.col(name) < 0, bad).when(F.col(name) > 0, good).otherwise(none)
    return (votes.withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality", *names))
