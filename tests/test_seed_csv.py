"""Headed CSV extracts in several files, matched by column name."""

from __future__ import annotations

import os

from adfunnel.session import run_dir
from adfunnel.sources.seed_csv import entity_values, load_entity_csvs

# Made-up rows: a comma, a quote, a line break, Unicode, an empty and a missing field, and an id that is none.
PARTS = ['name,id,description\r\n"a, ""b""\r\nc",1,\r\n', 'description,name,id\r\nHọ tên,"",2\r\n,x,no id\r\n', 'id,name,description\r\n']


def test_extracts_load_by_column_name(spark):
    # The parts have their columns in different orders, so each is loaded as an extract of its own.
    found = []
    for part in PARTS:
        path, target = run_dir(spark, "csv"), run_dir(spark, "tables")
        os.makedirs(path)
        with open(os.path.join(path, "part.csv"), "w", encoding="utf-8", newline="") as file:
            file.write(part)
        load_entity_csvs(spark, {"conversation": path}, target)
        found += [tuple(row) for row in entity_values(spark, target, ["conversation"]).where("value IS NOT NULL").collect()]
    assert found == [("conversation", 1, "name", 'a, "b"\nc'), ("conversation", 2, "description", "Họ tên"), ("conversation", None, "name", "x")]
