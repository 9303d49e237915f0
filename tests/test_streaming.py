"""Streams over landed files agree with the batch jobs, across stops and restarts."""

import datetime as dt
import itertools
import json
import os
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from matchmood.plans.context import JobContext
from matchmood.sinks.folders import MatchFolders


def land(posts_file: str, folder: str, parts: int, upto: int | None = None) -> None:
    """Write the posts, in received_at order, as ``parts`` files (only the first ``upto``)."""
    table = pq.read_table(posts_file)
    table = table.take(pc.sort_indices(table, [("received_at", "ascending"), ("id", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts if upto is None else upto):
        pq.write_table(table.slice(i * size, size), f"{folder}/part-{i:03d}.parquet")


@pytest.fixture()
def tables(data_root):
    return f"{data_root}/sf0.001"


def raw_documents(index):
    """(match, TweetID) -> document of all files in the index folders, read without the library; each must be there once."""
    found = {}
    for match in os.listdir(index):
        if match[0] not in "_.":
            for hour in os.listdir(f"{index}/{match}"):
                for name in os.listdir(f"{index}/{match}/{hour}") if hour.startswith("hour=") else []:
                    if name.startswith("part-"):
                        for line in open(f"{index}/{match}/{hour}/{name}", encoding="utf-8", newline="\n"):
                            key = match, json.loads(line)["TweetID"]
                            assert key not in found
                            found[key] = line.rstrip("\n")
    return found


def test_folders_finish_what_a_stopped_run_had_staged(spark, scratch):
    folders = MatchFolders(spark, f"{scratch}/f")
    rows = lambda *values: spark.createDataFrame([("a/vs b+%", "h1", v) for v in values], "match string, hour string, value string")
    folders.replace(rows("1", "2").union(spark.createDataFrame([("c", "h2", "x")], rows("").schema)), {("a/vs b+%", "h1"), ("c", "h2")})
    finish, MatchFolders.finish = MatchFolders.finish, lambda self: None
    try:
        folders.replace(rows("3"), {("a/vs b+%", "h1"), ("c", "h2")})  # stops before the folders are replaced
    finally:
        MatchFolders.finish = finish
    assert [tuple(r) for r in MatchFolders(spark, f"{scratch}/f").read().collect()] == [("a/vs b+%", "h1", "3")]


def test_replaced_folders_are_written_once(spark, scratch):
    folders = MatchFolders(spark, f"{scratch}/f")
    rows = spark.createDataFrame([("a", "h1", "x"), ("b", "h2", "y")], "match string, hour string, value string")
    folders.replace(rows, {("a", "h1"), ("b", "h2")})
    names = [f"{folder}/{name}" for folder, _, found in os.walk(f"{scratch}/f") for name in found if name.startswith("part-")]
    assert sorted(open(name, encoding="utf-8").read() for name in names) == ["x\n", "y\n"]  # and no second copy beside them


@pytest.fixture()
def split_tables(tables, scratch):
    """The tables again, with posts as a folder of part files."""
    os.makedirs(f"{scratch}/split")
    for name in os.listdir(tables):
        if name != "posts.parquet":
            os.symlink(f"{tables}/{name}", f"{scratch}/split/{name}")
    land(f"{tables}/posts.parquet", f"{scratch}/split/posts.parquet", parts=3)
    return f"{scratch}/split"


def test_enrichment_shuffles_only_by_post_id_and_runs_no_python(spark, tables):
    spark.catalog.clearCache()
    plan = JobContext(spark, tables).records()._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    # one narrow shuffle finds each post's latest arrival, one carries matching deliveries
    assert exchanges and len(exchanges) <= 2 and set(exchanges) == {"id"}
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
