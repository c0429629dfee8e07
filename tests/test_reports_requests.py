"""Report writing and reading, report checks and request validation."""

import datetime
import os
import re

import pandas as pd
import pytest


def _report_rows(d):
    df = pd.read_parquet(f"{d}/report_lines.parquet").drop_duplicates(subset=["report_path", "line_no"])
    out = {}
    for r in df.sort_values(["report_path", "line_no"]).itertuples():
        out.setdefault(r.report_path, []).append(r.line)
    return out


def test_command_line_options():
    from seqtally.cli import parse

    a = parse(["in.fna", "--output", "out", "--k", "3", "--counting-type", "both", "--scope", "record", "--clean"])
    assert (a.inputs, a.output, a.k, a.counting_type, a.scope, a.clean, a.table) == (
        ["in.fna"], "out", 3, "both", "record", True, False)
    with pytest.raises(SystemExit):
        parse(["in.fna", "--output", "o", "--k", "0"])
    with pytest.raises(SystemExit):
        parse(["in.fna", "--output", "o", "--counting-type", "sideways"])
