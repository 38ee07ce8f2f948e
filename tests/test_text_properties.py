"""Text functions against plain-Python statements of their rules, on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bibliolake.functions import text as FT

# Characters that matter to the rules, plus ordinary and non-ASCII ones.
ALPHABET = st.sampled_from(list('#\\",\r\n\x85  \t\x0b\x0c []{}aZ0é刘😀–'))
STRINGS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)

SPAN = re.compile("#[^#\n\r\x85  ]*#")


def clean(s: str) -> str:
    return SPAN.sub("", s).replace("\\", "").replace('"', "?")


def mask(s: str) -> str:
    return "".join("?" if ord(ch) > 0x7F else ch for ch in s)


def drop_cr(s: str) -> str:
    return s[:-1] if s.endswith("\r") else s


def blank(s: str) -> bool:
    return all(ch in " \t\n\x0b\x0c\r" for ch in s)


CHECKS = [
    (FT.clean_author_text, clean),
    (FT.mask_non_ascii, mask),
    (FT.strip_leading_commas, lambda s: s.lstrip(",")),
    (FT.drop_trailing_cr, drop_cr),
    (FT.is_blank_line, blank),
    (FT.is_frame_line, lambda s: s in ("[", "]")),
]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=STRINGS)
def test_text_functions_follow_their_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    cols = [fn(F.col("v")).alias(f"c{i}") for i, (fn, _) in enumerate(CHECKS)]
    for value, row in zip(values, df.select("v", *cols).orderBy(F.monotonically_increasing_id()).collect()):
        assert row.v == value
        for i, (_, rule) in enumerate(CHECKS):
            assert row[f"c{i}"] == rule(value), (CHECKS[i][0].__name__, value)


LINE = st.text(st.sampled_from(list('ab,{}"é😀 \r')), max_size=80)
FILES = st.lists(st.lists(LINE, min_size=1, max_size=120), min_size=1, max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=FILES, split_bytes=st.sampled_from([64, 300, 1024, 1 << 20]))
def test_dump_line_numbers_follow_file_order(spark, tmp_path_factory, files, split_bytes):
    from bibliolake.sources.files import scan_dump_lines

    folder = tmp_path_factory.mktemp("dump")
    expected = {}
    for f, lines in enumerate(files):
        lines = [ln.replace("\r", "") + ("\r" if i % 3 == 0 else "") for i, ln in enumerate(lines)]
        (folder / f"d{f}.json").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
        for i, v in enumerate(lines):
            expected[(f"d{f}.json", i + 1)] = drop_cr(v)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = {(r.file_name, r.line_no): r.value for r in scan_dump_lines(spark, str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
