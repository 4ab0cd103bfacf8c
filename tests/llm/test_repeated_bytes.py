"""Whole results of the removal of repeated bytes against brute force. The texts are made up."""

import hashlib
import random
from collections import Counter

import numpy as np

from lakeforge.llm.repeated_bytes import LENGTH, remove_repeated_bytes


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = True
        left = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest()))
    return out


def test_removal_equals_brute_force(spark):
    rng = random.Random(7)

    def some(n):
        return "".join(rng.choice("abcdé \n") for _ in range(n))

    shared, block, line = some(260), some(1500), some(199)
    copies = [block + some(50)] * 40
    near = [block[:k] + "X" + block[k + 1 :] for k in range(0, 1500, 60)]
    texts = [shared + some(300), some(10) + shared, line + "1" + line + "2", "=" * 900, "-" * 201, some(100) * 6, None, "", some(50), *copies, *near,
             *(some(rng.randrange(0, 300)) + shared[rng.randrange(0, 60) :] + some(200) for _ in range(20))]
    docs = spark.createDataFrame([(i if i % 9 else None, t, str(i), "k", "p") for i, t in enumerate(texts)], "doc_id LONG, text STRING, node STRING, key STRING, piece STRING")
    found = remove_repeated_bytes(docs.repartition(5)).collect()
    assert Counter((r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found) == Counter(expected(texts))
    by_id = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found if r.doc_id is not None}
    assert all(by_id[i] == x for i, x in enumerate(expected(texts)) if i % 9)
