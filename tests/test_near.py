"""Places that nearly equal a pattern, and windows read as numbers, against plain comparisons."""

import random
from seqtally.operators.numbers import longest_numbers
from tests.brute import revcomp


def test_longest_windows_are_formed_once_for_each_place(spark):
    texts = ["ACGTNNGA", "", "N", "TTTTTTTTT"]
    chunked = spark.createDataFrame([(t,) for t in texts], "seq string")
    digit = str.maketrans("ACGT", "0123")
    expected = []
    for t in texts:
        for i in range(min(len(t), 6)):
            w = t[i : i + 4].split("N")[0]
            if w:
                expected.append((len(w), int(w.translate(digit), 4), int(revcomp(w).translate(digit), 4)))
    assert sorted(tuple(r) for r in longest_numbers(chunked, 4, 6).collect()) == sorted(expected)
