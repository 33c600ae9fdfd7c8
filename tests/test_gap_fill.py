"""Catalogue gaps filled from specimens, against plain Python over the same tables."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from mycoflow.functions.codes import DICTIONARIES
from mycoflow.operators.catalogue import fill_gaps
from mycoflow.plans.catalogue import catalogue_gap_fill


def _expected(mushrooms, identified, specimens):
    documents = {s["id"]: s["phenotype_data"] for s in specimens}
    seen = defaultdict(Counter)
    for row in identified:
        try:
            document = json.loads(documents.get(row["specimen_id"]) or "null")
        except ValueError:
            continue
        for trait in ("cap_shape", "cap_color"):
            word = document.get(trait) if isinstance(document, dict) else None
            if isinstance(word, str) and word.strip(" ").lower() in DICTIONARIES[trait].values():
                seen[row["mushroom_id"], trait][word.strip(" ").lower()] += 1
    rows = []
    for m in mushrooms:
        found = []
        for trait in ("cap_shape", "cap_color"):
            counts = seen[m["id"], trait]
            if m[trait] in DICTIONARIES[trait]:
                found.append((DICTIONARIES[trait][m[trait]], "catalogue"))
            elif counts:
                found.append((min(counts, key=lambda w: (-counts[w], w)), "specimens"))
            else:
                found.append(("unknown", "none"))
        rows.append((m["id"], *(value for value, _ in found), *(source for _, source in found)))
    return sorted(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gap_fill_of_the_catalogue(spark, data_root, folder):
    tables = [pq.read_table(data_root / folder / f"{t}.parquet").to_pylist() for t in ("mushroom", "specimen_identifications", "specimens")]
    found = sorted(tuple(r) for r in catalogue_gap_fill(spark, str(data_root / folder)).collect())
    assert found == _expected(*tables)
    assert {r[3] for r in found} >= {"catalogue", "specimens"}


def test_gap_fill_ties_and_broken_documents(spark):
    mushrooms = [{"id": "a", "cap_shape": None, "cap_color": "N"}, {"id": "b", "cap_shape": "x", "cap_color": ""}]
    documents = ['{"cap_shape": "flat", "cap_shape": " Bell "}', '{"cap_shape": "flat", "cap_color": ["red"]}', '{"cap_shape": "flat"',
                 '{"cap_color": "red"} {}', None, '[1]', '{"cap_shape": "flat", "cap_color": "mauve"}']
    specimens = [{"id": str(i), "phenotype_data": d} for i, d in enumerate(documents)]
    identified = [{"specimen_id": str(i), "mushroom_id": "b" if i == 6 else "a"} for i in range(8)]
    found = fill_gaps(spark.createDataFrame(mushrooms, "id string, cap_shape string, cap_color string"),
                      spark.createDataFrame(identified), spark.createDataFrame(specimens, "id string, phenotype_data string"))
    assert sorted(tuple(r) for r in found.collect()) == _expected(mushrooms, identified, specimens) == [
        ("a", "bell", "unknown", "specimens", "none"), ("b", "convex", "unknown", "catalogue", "none")]
