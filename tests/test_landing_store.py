"""Jobs that change a real object store, on small built landing zones.

Object keys and bodies are made up for the tests.
"""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators import landing as L

OBJ = "object_key string, body string, size long, last_modified timestamp"
MAN = "run_id string, run_at timestamp, line_number long, line string"


def pin(uid, title, index=1):
    return json.dumps({"category": "c", "index": index, "unique_id": uid, "title": title, "description": "d",
                       "follower_count": "1k", "tag_list": "t", "is_image_or_video": "image",
                       "image_src": "https://i/1.jpg", "downloaded": 1, "save_location": "/s"})


def present(root):
    found = set()
    for base, _, names in os.walk(root):
        for n in names:
            found.add(os.path.relpath(os.path.join(base, n), root))
    return found


def test_manifests_of_other_runs_are_kept(spark, sf001, scratch):
    from tessera.plans import landing_jobs

    root = os.path.join(scratch, "manifests")
    first = landing_jobs.write_manifest(spark, sf001, run_id="run-a", out_root=root).count()
    landing_jobs.write_manifest(spark, sf001, run_id="run-b", out_root=root).count()
    again = landing_jobs.write_manifest(spark, sf001, run_id="run-a", out_root=root).count()
    runs = {r["run_id"]: r["n"] for r in spark.read.parquet(root).groupBy("run_id").agg(F.count("*").alias("n")).collect()}
    assert first == again > 0 and runs == {"run-a": first, "run-b": first}


def test_load_writes_records_and_rejects_in_one_judged_write(spark, sf001, scratch):
    from tessera.plans import landing_jobs

    records = landing_jobs.load_json_objects(spark, sf001, out_root=scratch)
    lines = os.path.join(scratch, "lines")
    assert {"accepted=true", "accepted=false"} <= set(os.listdir(lines))
    rejects = spark.read.parquet(os.path.join(lines, "accepted=false"))
    assert rejects.count() > 0 and rejects.filter("reason IS NULL OR text IS NULL").count() == 0
    assert records.count() == spark.read.parquet(os.path.join(lines, "accepted=true")).count() > 0


CELLS = "row_key string, family string, qualifier string, version long, value string"


def stop(*_, **__):
    raise RuntimeError("stopped")


MUTATIONS = ("mutation_id long, issued_at timestamp, op string, row_key string, family string, qualifier string, "
             "value string, version long")


def stored(root):
    found = {}
    for k in present(root):
        with open(os.path.join(root, k), newline="") as source:
            found[k] = source.read()
    return found


def test_lines_are_cut_from_bodies_without_python(spark):
    # Made-up bodies: each line names a pin, and pins that begin with x are erased.
    bodies = ["a\nx\nb", "x\na", "a\nx", "a\nx\n", "x\nx\n\r\n", "\na\r\nx\nx\nb\n\n", "x", "a\nb"]

    def text(body):
        return "\n".join(json.dumps({"unique_id": n}) if n.strip() else n for n in body.split("\n"))

    def without(body):
        lines = body.split("\n")
        kept = [line + "\n" * (i < len(lines) - 1) for i, line in enumerate(lines) if '"x"' not in line]
        return "".join(kept) if any(line.strip("\r\n") for line in kept) else None

    at = dt.datetime(2026, 3, 2)
    listing = spark.createDataFrame([(str(i), text(b), 1, at) for i, b in enumerate(bodies)], OBJ)
    mutations = spark.createDataFrame([(1, at, "deleteall", "x", None, None, None, None)], MUTATIONS)
    changed = L.erase_lines(listing, mutations, "")
    assert {r.object_key: (r.removed, r.body) for r in changed.collect()} == {
        str(i): (text(b).count('"x"'), without(text(b))) for i, b in enumerate(bodies) if "x" in b}
    # Whole bodies in Python would take memory by the thousand.
    assert "Python" not in changed._jdf.queryExecution().toString()
