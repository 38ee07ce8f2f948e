"""Cutting JSON arrays into records across many small splits, against reading each file whole."""

from __future__ import annotations

import json
import random
from collections import Counter

import pyarrow as pa
import pytest

from bibliolake.sources import json_arrays
from bibliolake.sources.files import scan_json_array

# Titles made up to hold what could be taken for structure.
TITLES = ["plain", "a ] } [ { , b", 'quoted \\"', 'say "hi", then', "back\\slash\\\\", "é 漢字", "", None, "tab\t and \n feed"]


def records(seed: int, n: int) -> list[dict]:
    pick = random.Random(seed)
    return [{"id": seed * 1000 + i, "title": pick.choice(TITLES), "fos": [{"name": "x,y", "w": [1, [2, 3]]}] * pick.randrange(3),
             "authors": [{"id": i, "name": pick.choice(TITLES)}] * pick.randrange(4)} for i in range(n)]


@pytest.fixture
def small_splits(spark):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    old = [spark.conf.get(n) for n in names]
    for n in names:
        spark.conf.set(n, "1500")
    yield
    for n, value in zip(names, old):
        spark.conf.set(n, value)


def test_every_layout_in_small_splits(spark, tmp_path, small_splits):
    wrap = random.Random(4)
    good = {
        "indented": json.dumps(records(1, 60), indent=2),
        "tight": json.dumps(records(2, 40), ensure_ascii=False),
        "crlf": json.dumps(records(3, 40), indent=1).replace("\n", "\r\n") + "\r\n",
        "broken-anywhere": "".join(c + "\n" * (wrap.random() < 0.3) if c == "," else c
                                   for c in json.dumps([{"id": i, "year": 2000} for i in range(4000, 4090)])),
        "empty": "\n [ \n ] \n",
        "one": '[{"id": 5000}]',
    }
    text = json.dumps(records(6, 30), indent=2)
    at = text.index('"id": 6020')
    bad = {
        "cut-off": text[:-40], "no-end": text[:-1], "two-arrays": text + text, "unquoted": text[:at] + "id" + text[at + 4:],
        "gap": text.replace("  },\n", "  },,\n", 1), "ends-in-a-comma": text[:-1].rstrip() + ",\n]", "object": '{"id": 1}',
        "wrong-type": text[:at] + '"id": "6020", "x": 1' + text[at + 10:], "null-element": text[:-1] + ",null]",
        "feed-in-a-string": '[{"id": 1, "title": "a\n"}, {"id": 2, "title": "b"}]', "early-end": "[" + text + "], 1",
        "blank": " \n\n", "wrong-bracket": '[{"id": 1, "references": [1}, {"id": 2]}]',
    }
    for name, content in {**good, **bad}.items():
        (tmp_path / f"{name}.json").write_bytes(content.encode())
    got: dict[str, list] = {}
    for r in scan_json_array(spark, str(tmp_path)).collect():
        got.setdefault(r.file_name.removesuffix(".json"), []).append((r.id, r.title, None if r.authors is None else len(r.authors)))
    for name, content in good.items():
        want = [(r["id"], r.get("title"), len(r["authors"]) if "authors" in r else None) for r in json.loads(content)]
        assert Counter(got.pop(name, [])) == Counter(want), name
    assert got == {name: [(None, None, None)] for name in bad}


def test_an_indented_array_is_cut_by_many_tasks(spark, tmp_path, small_splits):
    (tmp_path / "a.json").write_text(json.dumps([{"id": i} for i in range(500)], indent=2))
    pieces = json_arrays.array_pieces(spark, str(tmp_path))
    assert pieces.rdd.getNumPartitions() > 4
    assert pieces.select("block").distinct().count() > 4


def test_long_batches_are_cut_in_short_runs(monkeypatch):
    lines = ["[", *(json.dumps(r) + "," for r in records(7, 300)), '{"id": 1}]']
    n = len(lines)
    batch = pa.RecordBatch.from_pydict({"file_path": ["a"] * n, "file_name": ["a"] * n, "block": [0] * n, "depth": [0] * n,
                                        "value": lines})
    whole = [t for b in json_arrays._pieces(iter([batch])) for t in b["text"].to_pylist()]
    monkeypatch.setattr(json_arrays, "RUN_LENGTH", 1000)
    looked_at, structure = [], json_arrays.structure
    monkeypatch.setattr(json_arrays, "structure", lambda text: (looked_at.append(len(text)), structure(text))[1])
    assert [t for b in json_arrays._pieces(iter([batch])) for t in b["text"].to_pylist()] == whole and len(whole) == 301
    assert max(looked_at) <= 2000 < sum(looked_at)
