"""Record parsing against the plain-Python statement of the rules, on generated lines."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bibliolake.plans import ingest as IN
from bibliolake.schema import DUMP_LINE_SCHEMA
from tests import bruteforce as B
from tests.compare import normal

TEXT = st.text(st.sampled_from(list('ab #\\"é刘😀\n\t')), max_size=6)
INTS = st.one_of(st.integers(-5, 5), st.sampled_from([2**31 - 1, 2**31, -(2**63), 2**63]))
SCALARS = st.one_of(st.none(), INTS, st.floats(allow_nan=False, allow_infinity=False, width=32),
                    TEXT, st.booleans(), st.sampled_from(["7", "+3", " 4", "12.0", "1e2"]))
VALUES = st.one_of(SCALARS, st.lists(SCALARS, max_size=2), st.dictionaries(TEXT, SCALARS, max_size=2))
AUTHOR = st.one_of(st.none(), st.fixed_dictionaries(
    {}, optional={"id": st.one_of(INTS, VALUES), "org": st.one_of(TEXT, VALUES), "name": TEXT,
                  "extra": VALUES}))
RECORD = st.fixed_dictionaries({}, optional={
    "id": st.one_of(INTS, VALUES), "title": st.one_of(TEXT, VALUES), "year": st.one_of(INTS, VALUES),
    "n_citation": st.one_of(INTS, VALUES), "doi": st.one_of(TEXT, VALUES),
    "references": st.one_of(st.none(), st.lists(st.one_of(INTS, st.none()), max_size=3), VALUES),
    "authors": st.one_of(st.none(), st.lists(AUTHOR, max_size=3), VALUES),
    "venue": VALUES,
})
DAMAGE = st.sampled_from(["", ",", ",,", "tail x", "tail ,", "cut", "cr", "ws", "blank", "frame"])


def render(record, ascii_only, damage):
    text = json.dumps(record, ensure_ascii=ascii_only)
    if damage in (",", ",,"):
        return damage + text
    if damage == "tail x":
        return text + " x"
    if damage == "tail ,":
        return text + ","
    if damage == "cut":
        return text[: max(1, len(text) // 2)]
    if damage == "cr":
        return text + "\r"
    if damage == "ws":
        return text + "  "
    if damage == "blank":
        return " \t"
    if damage == "frame":
        return "]"
    return text


LINES = st.lists(st.tuples(RECORD, st.booleans(), DAMAGE), min_size=1, max_size=40)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture,
                                                                  HealthCheck.too_slow])
@given(lines=LINES, lenient=st.booleans())
def test_parsing_follows_the_rules(spark, lines, lenient):
    values = [render(*item) for item in lines]
    df = spark.createDataFrame(
        [(i, "f.json", i, v) for i, v in enumerate(values)], DUMP_LINE_SCHEMA
    )
    got = {r.line_id: r for r in IN.classify_lines(df, lenient=lenient).collect()}
    for i, value in enumerate(values):
        kind, rec = B.classify(value, lenient=lenient)
        row = got[i]
        assert row.kind == kind, (value, row.kind, kind)
        if kind == "accepted":
            assert normal(tuple(row[c] for c in B.COLUMNS)) == normal(rec), value


ARRAY_DAMAGE = st.sampled_from(["", "", "tail", "element", "cut"])


def _array_rule(text: str):
    """Rows of one array file by the rules: its records, or one all-null row."""
    try:
        items = json.loads(text, parse_constant=B._no_constants)
        if type(items) is not list or any(type(x) is not dict for x in items):
            raise B.Reject("not an array of objects")
        return [B.record(json.dumps(x)) for x in items]
    except (ValueError, B.Reject):
        return [(None,) * 13]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(files=st.lists(st.tuples(st.lists(RECORD, max_size=4), ARRAY_DAMAGE), min_size=1, max_size=4))
def test_json_array_files_follow_the_rules(spark, tmp_path_factory, files):
    from collections import Counter

    from bibliolake.sources.files import scan_json_array

    folder = tmp_path_factory.mktemp("arrays")
    want = Counter()
    for f, (records, damage) in enumerate(files):
        text = "[\n" + "\n,".join(json.dumps(r, ensure_ascii=False) for r in records) + "\n]\n"
        if damage == "tail":
            text += "x\n"
        elif damage == "element":
            text = text.replace("[\n", "[\n3,\n", 1) if records else "[3]"
        elif damage == "cut":
            text = text[: len(text) // 2]
        name = f"a{f}.json"
        (folder / name).write_text(text, encoding="utf-8")
        for rec in _array_rule(text):
            want[(name,) + normal(rec)] += 1
    got = Counter((r.file_name,) + normal(tuple(r[c] for c in B.COLUMNS))
                  for r in scan_json_array(spark, str(folder)).collect())
    assert got == want
