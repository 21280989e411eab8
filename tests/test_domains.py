"""The search through the domain hierarchy against a breadth-first one."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from coursesweep.plans import domains


def expected(tables: dict[str, list[dict]], role: str) -> set[tuple]:
    parents = {r["pk1"]: r["parent_pk1"] for r in tables["domain"]}
    names = {r["pk1"]: r["name"] for r in tables["domain"]}
    managing = {r["domain_pk1"] for r in tables["domain_admin"] if r["system_role"] == role} & set(parents)
    courses = {r["pk1"]: (r["course_id"], r["course_name"]) for r in tables["course_main"]}
    fewest = {}
    for r in tables["domain_course_coll"]:
        at, levels, seen = r["domain_pk1"], 0, set()
        while at in parents and at not in seen:
            seen.add(at)
            if at in managing and r["course_main_pk1"] in courses:
                key = r["course_main_pk1"], at
                fewest[key] = min(levels, fewest.get(key, levels))
            at, levels = parents[at], levels + 1
    return {(*courses[course], domain, names[domain], levels) for (course, domain), levels in fewest.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_given_hierarchy(spark, dataset):
    root = data_dir(dataset)
    names = ("domain", "domain_admin", "domain_course_coll", "course_main")
    want = expected({name: pq.read_table(f"{root}/{name}.parquet").to_pylist() for name in names}, "ENROLLMENT-MANAGER")
    got = [tuple(r) for r in domains.managed_hierarchy_courses(spark, root).collect()]
    assert len(got) == len(want) > 0
    assert set(got) == want


@pytest.mark.parametrize("seed", [1, 2])
def test_random_hierarchies_with_cycles(spark, seed):
    rng = random.Random(seed)
    parents = [(pk, rng.choice([None, 999, *range(40)]) if pk % 3 else rng.randrange(40), rng.choice([None, "A", "a "])) for pk in range(40)]
    tables = {
        "domain": (["pk1", "parent_pk1", "name"], "long, long, string", parents),
        "domain_admin": (["pk1", "domain_pk1", "users_pk1", "system_role"], "long, long, long, string",
                         [(k, rng.randrange(45), 1, rng.choice(["M", "m", "X"])) for k in range(25)]),
        "domain_course_coll": (["course_main_pk1", "domain_pk1"], "long, long", [(rng.randrange(22), rng.randrange(45)) for _ in range(60)]),
        "course_main": (["pk1", "course_id", "course_name"], "long, string, string", [(k, f"c{k}", "n") for k in range(20)]),
    }
    schema = lambda cols, kinds: ", ".join(f"{c} {k}" for c, k in zip(cols, kinds.split(", ")))
    frames = {name: spark.createDataFrame(data, schema(cols, kinds)) for name, (cols, kinds, data) in tables.items()}
    got = [tuple(r) for r in domains.managed_hierarchy_courses(spark, frames, "M").collect()]
    want = expected({name: [dict(zip(cols, row)) for row in data] for name, (cols, _, data) in tables.items()}, "M")
    assert len(got) == len(want)
    assert set(got) == want
