import random

import numpy as np

from lakeforge.llm.repeated_bytes import repeated_starts, suffix_array


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choice(b"aab\xff\x00") for _ in range(rng.randrange(0, 60)))
        assert suffix_array(np.frombuffer(data, np.uint8), 100).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_repeated_starts_equal_brute_force():
    rng = random.Random(2)
    for _ in range(100):
        parts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(0, 30))) for _ in range(4)]
        every = [p[i : i + 5] for p in parts for i in range(len(p) - 4)]
        expected = [[i for i in range(len(p) - 4) if every.count(p[i : i + 5]) > 1] for p in parts]
        assert [x.tolist() for x in repeated_starts(parts, 5)] == expected
