"""Hand-built inputs: ties, conflicting attributes, null authors, empty input, a small dump."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from bibliolake.functions import cards as FC
from bibliolake.functions import text as FT
from bibliolake.operators import articles as AR
from bibliolake.operators import authors as AU
from bibliolake.operators import counts as CO
from bibliolake.plans import ingest as IN
from bibliolake.plans import sql as SQ
from bibliolake.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA, DUMP_LINE_SCHEMA
from bibliolake.sources import files as FI
from bibliolake.sources.tables import read_articles


def articles(spark, rows):
    """Articles from ``(id, authors)`` pairs; authors are ``(id, org, name)`` tuples."""
    full = []
    for aid, authors in rows:
        values = dict.fromkeys(ARTICLE_COLUMNS)
        values["id"] = aid
        values["authors"] = authors
        full.append(tuple(values[c] for c in ARTICLE_COLUMNS))
    return spark.createDataFrame(full, ARTICLE_SCHEMA)


@pytest.fixture()
def ties(spark):
    return articles(spark, [
        (1, [(10, "Alpha", "Zed"), (20, None, "Bo")]),
        (2, [(10, "Omega", "Ann"), (20, None, "Bo")]),
        (3, [(30, "X", "Cy"), (30, "X", "Cy")]),
        (4, []),
        (5, None),
        (None, [(40, "Y", "Di")]),
    ])


@pytest.fixture()
def null_authors(spark):
    return articles(spark, [
        (1, [(10, "o", "n"), None, (None, "o", "x")]),
        (2, [(None, "p", "y"), (None, "q", "z")]),
    ])


def one(df):
    return tuple(df.first())


def test_counts_on_ties(ties):
    assert one(CO.count_articles(ties)) == (6,)
    assert one(CO.count_article_ids(ties)) == (5,)
    assert one(CO.count_distinct_authors(ties)) == (4,)


def test_ties_and_pair_choice(spark, ties):
    api = {tuple(r) for r in AU.top_authors(ties).collect()}
    assert api == {(10, "Ann", "Omega", 2), (20, "Bo", None, 2), (30, "Cy", "X", 2)}
    sql = {tuple(r) for r in SQ.top_authors_sql(spark, ties).collect()}
    assert sql == {(10, "Ann", "Alpha", 2), (20, "Bo", None, 2), (30, "Cy", "X", 2)}
    assert {tuple(r) for r in SQ.top_authors_sql(spark, ties).collect()} == sql
    assert {tuple(r) for r in SQ.tied_authors_sql(spark, ties).collect()} == {(10, 2), (20, 2), (30, 2)}


def test_distinct_articles_counts_each_article_once(ties):
    got = {tuple(r) for r in AU.top_authors_by_distinct_articles(ties).collect()}
    assert got == {(10, "Ann", "Omega", 2), (20, "Bo", None, 2)}


def test_null_entries_and_null_ids(null_authors):
    assert one(CO.count_distinct_author_entries(null_authors)) == (3,)
    assert one(CO.count_distinct_authors(null_authors)) == (1,)
    assert [tuple(r) for r in AU.top_authors(null_authors).collect()] == [(10, "n", "o", 1)]
    assert one(CO.count_author_mentions(null_authors)) == (5, 1, 0)


def test_null_name_sorts_first(spark):
    df = articles(spark, [(1, [(7, "b", None), (7, "a", "A"), (7, None, "A")])])
    assert one(AU.dedupe_authors(df)) == (7, None, "b")
    assert one(AU.author_min_attributes(df)) == (7, "A", "a")


def test_empty_input(spark):
    empty = articles(spark, [])
    assert AU.top_authors(empty).count() == 0
    assert one(AU.max_articles_per_author(empty)) == (None,)
    assert one(CO.count_articles(empty)) == (0,)
    assert one(CO.count_distinct_authors(empty)) == (0,)
    assert one(CO.approx_distinct_authors(empty)) == (0.0,)
    assert one(CO.count_author_mentions(empty)) == (0, 0, 0)
    assert AU.top_k_authors(empty, 3).count() == 0


def test_top_k_keeps_boundary_ties(spark):
    df = articles(spark, [
        (1, [(1, None, "a"), (2, None, "b"), (3, None, "c"), (4, None, "d")]),
        (2, [(1, None, "a"), (2, None, "b"), (3, None, "c")]),
        (3, [(1, None, "a")]),
    ])
    got = {(r.id, r.n_articles, r.rank) for r in AU.top_k_authors(df, 2).collect()}
    assert got == {(1, 3, 1), (2, 2, 2), (3, 2, 2)}


def test_duplicate_versions_compare_nested_values(spark):
    df = articles(spark, [
        (1, [(10, None, "a")]), (1, [(10, None, "a")]), (1, [(10, "x", "a")]),
        (2, None), (2, None), (3, None), (None, None), (None, None),
    ])
    got = {tuple(r) for r in AR.find_duplicate_article_ids(df).collect()}
    assert got == {(1, 3, 2), (2, 2, 1)}


# A small dump, one record per line, made up for the test.
DUMP = [
    "[",
    '{"id":1,"title":"a","year":2001,"authors":[{"id":10,"name":"Zed","org":"Alpha"},{"id":20,"name":"Bo"}]}',
    ',{"id":2,"title":"b","authors":[{"id":10,"name":"Ann","org":"Omega"},{"id":20,"name":"Bo"}]}',
    ',{"id":3,"title":"c","authors":[]}',
    ',{"id":4,"title":"d"}',
    "]",
]
BAD = ',{"id":9,"title":oops}'


def dump_lines(spark, lines, crlf=False):
    rows = [(i + 1, "dump-0.json", i + 1, v + ("\r" if crlf else "")) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, DUMP_LINE_SCHEMA)


@pytest.mark.parametrize("crlf", [False, True])
def test_line_repair(spark, crlf):
    good = IN.accepted_articles(dump_lines(spark, DUMP, crlf))
    assert sorted(r.id for r in good.collect()) == [1, 2, 3, 4]
    with_bad = dump_lines(spark, DUMP[:3] + [BAD] + DUMP[3:], crlf)
    assert sorted(r.id for r in IN.accepted_articles(with_bad).collect()) == [1, 2, 3, 4]
    assert [r.line_no for r in IN.rejected_lines(with_bad).collect()] == [4]


def test_fail_fast_stops_before_writing(spark, tmp_path):
    with_bad = dump_lines(spark, DUMP[:3] + [BAD] + DUMP[3:])
    with pytest.raises(IN.RejectedLinesError):
        IN.convert_dump_to_parquet(with_bad, str(tmp_path / "out"), fail_fast=True)
    assert not (tmp_path / "out").exists()


# Records made up for the test: each breaks one typing or framing rule.
SHAPES = [
    ('{"id":1,"title":"t"}', True),
    ('{"id":1,"title":"t"}  ', True),
    ('{"id":1,"title":12}', False),
    ('{"id":1,"doi":["x"]}', False),
    ('{"id":1,"authors":[{"id":2,"org":5}]}', False),
    ('{"id":1,"authors":[null,{"id":2,"org":null,"name":"n"}]}', True),
    ('{"id":1},', False),
    ('{"id":1} x', False),
    ('{"id":1} {"id":2}', False),
    ('{"id":1}}', False),
    ('{"id":1},{"id":2}', False),
    ('{"id":1,"title":"a]}"}', True),
    ('{"id":"1"}', False),
    ('{"id":1,"year":2001.0}', False),
    ('{"id":1,"year":99999999999}', False),
    ('[{"id":1}]', False),
    ('null', False),
    ('{"id":1,"extra":{"deep":[1,2,{"x":"y"}]}}', True),
]


@pytest.mark.parametrize("text,accepted", SHAPES)
def test_record_shapes(spark, text, accepted):
    kinds = [r.kind for r in IN.classify_lines(dump_lines(spark, [text])).collect()]
    assert kinds == ["accepted" if accepted else "rejected"]


def test_lenient_coercion(spark):
    lines = dump_lines(spark, ['{"id":"7","year":"+2004","n_citation":12.0,"authors":[{"id":"5"}]}',
                               '{"id":1,"year":"20.5"}', '{"id":1,"n_citation":1.5}',
                               '{"id":1,"title":3}', '{"id":"12\\n"}', '{"id":" 12"}'])
    rows = IN.parse_article_json(lines, lenient=True).orderBy("line_id").collect()
    assert [r.ok for r in rows] == [True, False, False, False, False, False]
    assert (rows[0].id, rows[0].year, rows[0].n_citation, rows[0].authors[0].id) == (7, 2004, 12, 5)


def test_blank_and_double_comma_lines(spark):
    lines = dump_lines(spark, ["[", "", "   ", ',,{"id":5}', "]"])
    kinds = [r.kind for r in IN.classify_lines(lines).orderBy("line_id").collect()]
    assert kinds == ["frame", "blank", "blank", "accepted", "frame"]


def test_file_scans_of_the_dump(spark, tmp_path):
    for name, lines in (("good.json", DUMP), ("bad.json", DUMP[:3] + [BAD] + DUMP[3:])):
        (tmp_path / "arrays").mkdir(exist_ok=True)
        (tmp_path / "arrays" / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    arrays = FI.scan_json_array(spark, str(tmp_path / "arrays")).collect()
    good = [r for r in arrays if r.file_name == "good.json"]
    bad = [r for r in arrays if r.file_name == "bad.json"]
    assert sorted(r.id for r in good) == [1, 2, 3, 4]
    assert len(bad) == 1 and all(bad[0][c] is None for c in ARTICLE_COLUMNS)
    (tmp_path / "jsonl").mkdir()
    (tmp_path / "jsonl" / "good.json").write_text("\n".join(DUMP) + "\n", encoding="utf-8")
    rows = FI.scan_json_projected(spark, str(tmp_path / "jsonl")).collect()
    assert len(rows) == 6 and [r.id for r in rows if r.id is not None] == [1]


# Array files made up for the test; only the first is a clean array of article objects.
ARRAY_FILES = {
    "clean.json": '[\n{"id":1}\n,{"id":2,"authors":[{"id":3,"name":"n"}]}\n]\n',
    "quoted_year.json": '[\n{"id":1,"year":"1966"}\n,{"id":2}\n]\n',
    "number_title.json": '[\n{"id":1,"title":5}\n]\n',
    "trailing.json": '[\n{"id":1}\n] x\n',
    "not_objects.json": '[1, 2]',
    "object.json": '{"id":1}',
}


def test_json_array_files_are_all_or_nothing(spark, tmp_path):
    for name, text in ARRAY_FILES.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = FI.scan_json_array(spark, str(tmp_path)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert sorted(r.id for r in by_file.pop("clean.json")) == [1, 2]
    for name, got in by_file.items():
        assert len(got) == 1 and all(got[0][c] is None for c in ARTICLE_COLUMNS), name
    assert set(by_file) == set(ARRAY_FILES) - {"clean.json"}
    with pytest.raises(FI.BadJsonFileError):
        FI.scan_json_array(spark, str(tmp_path), fail_fast=True)
    (tmp_path / "only").mkdir()
    (tmp_path / "only" / "clean.json").write_text(ARRAY_FILES["clean.json"], encoding="utf-8")
    assert FI.scan_json_array(spark, str(tmp_path / "only"), fail_fast=True).count() == 2


def test_json_lines_scan_is_strict(spark, tmp_path):
    text = '{"id":1}\r\n\n   \n{"id":2,"title":5}\n{"id":3} x\n{"id":4,"year":"7"}\n'
    (tmp_path / "lines.json").write_text(text, encoding="utf-8")
    rows = FI.scan_json_projected(spark, str(tmp_path)).collect()
    assert sorted((r.id is None, r.id) for r in rows) == [(False, 1), (True, None), (True, None), (True, None)]


def test_dump_line_numbers_across_many_splits(spark, tmp_path):
    folder = tmp_path / "dump"
    folder.mkdir()
    expected = {}
    for f in range(3):
        lines = [f"line {f}-{i} " + "x" * (i % 50) + ("\r" if i % 7 == 0 else "") for i in range(2000)]
        lines[5] = ""
        (folder / f"d{f}.json").write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
        for i, v in enumerate(lines):
            expected[(f"d{f}.json", i + 1)] = v[:-1] if v.endswith("\r") else v
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scanned = FI.scan_dump_lines(spark, str(folder))
        assert scanned.rdd.getNumPartitions() > 10
        got = {(r.file_name, r.line_no): r.value for r in scanned.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


STRING_CASES = [
    (FT.strip_leading_commas, ',,{"a":1},', '{"a":1},'),
    (FT.mask_non_ascii, "é😀–x", "???x"),
    (FT.clean_author_text, "A#TAB#B", "AB"),
    (FT.clean_author_text, "a#b#c#d", "ac#d"),
    (FT.clean_author_text, "C# and F# lab", "C lab"),
    (FT.clean_author_text, 'x\\"y"', "x?y?"),
    (FT.clean_author_text, "a#b\rc#d", "a#b\rc#d"),
    (FT.clean_author_text, "a#b c#d", "a#b c#d"),
    (FT.clean_author_text, None, None),
]


@pytest.mark.parametrize("fn,value,want", STRING_CASES)
def test_string_functions(spark, fn, value, want):
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(fn(F.col("v"))).first()[0] == want


def test_cards(spark):
    df = spark.createDataFrame([(20, "Bo", None, 2)], "id bigint, name string, org string, n bigint")
    row = df.select(
        FC.author_card(F.col("name"), F.col("org")).alias("c1"),
        FC.author_card_with_count(F.col("id"), F.col("name"), F.col("org"), F.col("n")).alias("c2"),
        FC.author_card_with_count(F.col("id"), F.col("name"), F.col("org"), F.lit(0)).alias("c3"),
    ).first()
    assert row.c1 == '{"name":"Bo","org":"null","numArticles":"1"}'
    assert row.c2 == '{"name":"Bo","org":"null","numArticles":"2","id":"20"}'
    assert row.c3 == '{"name":"Bo","org":"null","numArticles":"0","id":"20"}'
    ctrl = spark.createDataFrame([("a\nb\x01",)], "n string").select(
        FC.author_card(F.col("n"), F.lit(None)).alias("c")
    ).first().c
    assert "\n" not in ctrl and json.loads(ctrl)["name"] == "a\nb\x01"


# Made-up damaged records: text that closes its own wrapper, and JSON dialects.
NOT_ONE_OBJECT = [
    '{"id":2,"title":"x"}]}', '{"id":3,"title":"x"}]} trailing garbage', '{"id":5}],"b":[1',
    '{"id":7}],"a":[{"id":8}', "{'id':4,'title':'x'}", '{"id":6,"x":NaN}', '{"id":9}}', '{"id":9}},"b":{"c":1',
]


def test_only_one_whole_object_is_a_record(spark, tmp_path):
    lines = spark.createDataFrame(
        [(i, "f", i, t) for i, t in enumerate([*NOT_ONE_OBJECT, '{"id":1,"title":"kept"}'])],
        "line_id long, file_name string, line_no int, value string")
    for lenient in (False, True):
        assert [r.title for r in IN.accepted_articles(lines, lenient=lenient).collect()] == ["kept"]
    for i, text in enumerate(['[{"id":1}]} junk', "[{'id':2}]", '[{"id":3}]}, "b":[1', '[{"id":4}]']):
        (tmp_path / f"{i}.json").write_text(text)
    assert sorted((r.file_name, r.id) for r in FI.scan_json_array(spark, str(tmp_path)).collect()) == [
        ("0.json", None), ("1.json", None), ("2.json", None), ("3.json", 4)]


def test_merge_does_not_depend_on_the_order_of_rows(spark, odd_dir):
    store = read_articles(spark, odd_dir)
    updates = store.where("false").withColumn("line_id", F.lit(1))
    merged = [sorted(map(repr, AR.merge_by_id(s, updates, ["line_id"]).collect()))
              for s in (store.repartition(5), store.orderBy(F.desc("title")))]
    assert merged[0] == merged[1]
