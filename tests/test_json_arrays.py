"""One large JSON array read by many tasks (invented contents)."""

from __future__ import annotations

import json
import os
import random
import tempfile

import pytest

from statlake.sources.json_arrays import read_json_elements

# Made-up records whose strings look like structure.
ODD = ['{"id_espn":1,"name":"A } ] , [ {"}', '{"a":"\\"}{\\\\"}', "{}", '{"b":[1,{"c":[]}],\n "d":NaN}', '"}, {"', "[[],[1]]", "17", "null",
       '{"é":"漢字 \\u007d"}', '{"id_espn":1,"name":"A } ] , [ {"}', '{"x":"' + "}\\\\" * 60 + '"}', '"' + "long " * 80 + '"']


@pytest.fixture(params=[40, 97, 100000])
def small_parts(spark, request):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {n: spark.conf.get(n) for n in names}
    spark.conf.set(names[0], request.param)
    spark.conf.set(names[1], 1)
    yield request.param
    for n, value in before.items():
        spark.conf.set(n, value)


def read(spark, **files):
    root = tempfile.mkdtemp(prefix="arrays-")
    for name, text in files.items():
        with open(os.path.join(root, f"{name}.json"), "w", newline="") as f:
            f.write(text)
    found = {name: [] for name in files}
    for r in read_json_elements(spark, f"{root}/*.json").orderBy("file_name", "position").collect():
        found[r["file_name"].removesuffix(".json")].append((r["position"], r["doc"]))
    return found


def test_elements_keep_text_and_order(spark, small_parts):
    rng = random.Random(small_parts)
    many = [rng.choice(ODD) for _ in range(60)]
    lines = [x.replace("\n", " ") for x in many]
    found = read(
        spark, array="[" + ",".join(many) + "]", spaced=" [\n" + " ,\r\n\t".join(many) + "\n]\n\n", one=f"[{ODD[0]}]",
        lines="\n".join(lines), more_lines="\n\n" + "\r\n\n".join(lines) + "\n", empty="[ ]", nothing="", blank=" \n",
        numbers="[1, 2,3]", number_lines="1\n2\n3\n")
    assert found["array"] == found["spaced"] == list(enumerate(many))
    assert found["lines"] == found["more_lines"] == list(enumerate(lines))
    assert found["one"] == [(0, ODD[0])] and found["empty"] == found["nothing"] == found["blank"] == []
    assert found["numbers"] == found["number_lines"] == [(0, "1"), (1, "2"), (2, "3")]


def test_one_file_is_shared_among_tasks(spark, small_parts):
    root = tempfile.mkdtemp(prefix="arrays-")
    with open(f"{root}/players.json", "w") as f:
        json.dump([{"id_espn": i} for i in range(500)], f)
    tasks = spark.read.option("lineSep", "}").text(f"{root}/players.json").rdd.getNumPartitions()
    assert (tasks > 10) == (small_parts < 1000)
    assert read_json_elements(spark, root).count() == 500


@pytest.mark.parametrize("text", ['[{"a":1},{"b":2}', '[{"a":1},{"b":', '[{"a":1},', "[", '["a', '{"a":1}\n{"b":2', '[1,2', '{"a":"x}'])
def test_a_file_that_ends_early_fails(spark, text):
    with pytest.raises(ValueError, match="ends before"):
        read(spark, good="[1]", bad=text)


@pytest.mark.parametrize("text", ["[1,,2]", "[1] 2"])
def test_misplaced_text_fails(spark, text):
    with pytest.raises(Exception, match="empty element|after its array"):
        read(spark, bad=text)
