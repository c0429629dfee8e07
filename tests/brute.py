"""Plain-Python statements of the counting rules, for comparison in tests."""

from collections import Counter

COMP = str.maketrans("ACGT", "TGCA")


def norm(s):
    return "".join(c.upper() if c in "ACGTacgt" else "N" for c in s)


def revcomp(s):
    return s.translate(COMP)[::-1]


def canon(s):
    return min(s, revcomp(s))


def windows(seq, k):
    return [seq[i:i + k] for i in range(len(seq) - k + 1) if "N" not in seq[i:i + k]]


def file_units(lines, scope, clean=False):
    """lines: list of (file_id, line_no, line) -> list of unit sequences."""
    import re

    by_file = {}
    for f, n, line in sorted(set(lines)):
        by_file.setdefault(f, []).append(line[:-1] if line.endswith("\r") else line)
    units = []
    for f, ls in by_file.items():
        recs = [[]]
        for line in ls:
            if line.startswith(">"):
                recs.append([])
            elif line.startswith(";") or line.strip() == "" and re.fullmatch(r"\s*", line):
                continue
            else:
                text = re.sub(r"[^A-Za-z0-9]", "", re.sub(r";.*", "", line, flags=re.S)) if clean else line
                recs[-1].append(norm(text))
        if scope == "continuous":
            units.append("".join("".join(r) for r in recs))
        else:
            units.extend("".join(r) for r in recs)
    return units


def count(units, k, counting_type):
    c = Counter()
    for u in units:
        for w in windows(u, k):
            c[canon(w) if counting_type == "canonical" else w] += 1
    return dict(c)
