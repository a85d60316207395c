"""The library stands alone and keeps its work on the JVM."""

import pathlib
import re

import tickerforge

ROOT = pathlib.Path(tickerforge.__file__).parent


def sources():
    return [(p, p.read_text(encoding="utf-8")) for p in ROOT.rglob("*.py")]


def test_no_python_udfs_or_rdds():
    pattern = re.compile(r"\b(pandas_udf|F\.udf|\.rdd\b|mapPartitions|localCheckpoint|crossJoin)")
    for path, text in sources():
        assert not pattern.search(text), path
