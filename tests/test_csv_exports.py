"""CSV exports with awkward values, cut into blocks of a few bytes. All rows are made up for the tests."""

from __future__ import annotations

import csv
import random

import pytest

from riverbank.plans.ingest import load_csv_exports
from riverbank.sources.csv_exports import NULL_TOKENS, read_csv_export
from riverbank.sources.tables import RAW_COLUMNS

PIECES = ['"', '""', "\n", "\r\n", "\r", ",", "\\", " ", "é", "漢", "text", "NA", "a\nb", '\n"\n']


def _write(path, header, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([header, *rows])


@pytest.mark.parametrize("block", [16, 100, 1 << 27])
def test_values_survive_wherever_files_are_cut(spark, tmp_path, block):
    rng = random.Random(block)
    value = lambda: "".join(rng.choices(PIECES, k=rng.choice([0, 1, 1, 2, 5, 40])))
    rows = [[str(i), value(), value()] for i in range(400)]
    _write(tmp_path / "a.csv", ["id", "one", "two"], rows[:150])
    _write(tmp_path / "b.csv", ["two", "extra", "id", "one"], [[c, "x", a, b] for a, b, c in rows[150:390]], "\r\n")
    _write(tmp_path / "c.csv", ["id", "one", "two"], rows[390:])
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = read_csv_export(spark, str(tmp_path), ["one", "two", "id"]).collect()
    finally:
        for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.execution.arrow.maxRecordsPerBatch"):
            spark.conf.unset(name)
    shown = lambda v: None if v == "" or v in NULL_TOKENS else v
    assert {r.id: (r.one, r.two) for r in found} == {a: (shown(b), shown(c)) for a, b, c in rows} and len(found) == len(rows)


def test_a_missing_column_is_an_error_and_an_empty_export_is_empty(spark, tmp_path):
    _write(tmp_path / "a.csv", ["id", "one"], [])
    assert read_csv_export(spark, str(tmp_path), ["one"]).count() == 0
    with pytest.raises(ValueError, match="two"):
        read_csv_export(spark, str(tmp_path), ["one", "two"])


def test_loading_reports_what_arrived(spark, tmp_path):
    for name, columns in RAW_COLUMNS.items():
        (tmp_path / f"{name}.csv").mkdir()
        _write(tmp_path / f"{name}.csv" / "part.csv", columns, [["3,5"] * len(columns), ["NA"] * len(columns), ["  "] * len(columns)])
    found = load_csv_exports(spark, str(tmp_path)).collect()
    assert {(r.table_name, r.column_name) for r in found} == {(t, c) for t, columns in RAW_COLUMNS.items() for c in columns}
    assert {tuple(r)[2:] for r in found} == {(3, 1, 5)}
