"""The command-line runner."""

import glob
import os

import pytest

from keytally.__main__ import main


def test_keyword_count_cli(spark, tmp_out):
    src = os.path.join(tmp_out, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.csv"), "w") as f:
        f.write("1,unboxing day\n2,Cycling\n")  # made-up export lines
    out = os.path.join(tmp_out, "out")
    assert main(["keyword-count", "--text-index", "1", src, out]) == 0
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert text == "boxing\t1\ncycling\t1\n"


def test_cli_requires_index():
    with pytest.raises(SystemExit):
        main(["keyword-count", "in", "out"])
