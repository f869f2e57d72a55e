"""Sourcing reports and similar names against reference SQL, and against plain
Python on rows made up here."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from table_rows import assert_same_rows, rows_of

from supplyscope.plans import linking, sourcing


@pytest.mark.parametrize("name", ["item_supplier_frontier", "avoidable_off_contract", "repeat_off_contract_buying", "similar_supplier_names"])
@pytest.mark.parametrize("tables", ["tiny_dir", "odd_dir"])
def test_sourcing_report_matches_reference(spark, request, name, tables):
    folder = request.getfixturevalue(tables)
    module = linking if name == "similar_supplier_names" else sourcing
    assert_same_rows(getattr(module, f"{name}_job")(spark, folder), getattr(module, f"{name.upper()}_SQL"), folder)


def test_unbeaten_rows_equal_all_comparisons():
    draw = random.Random(2)
    for _ in range(300):
        rows = [tuple(draw.randint(0, 5) for _ in range(3)) for _ in range(draw.randint(1, 25))]
        beats = lambda o, r: all(x <= y for x, y in zip(o, r)) and o != r
        expected = sorted(r for r in rows if not any(beats(o, r) for o in rows))
        found = sourcing.unbeaten(pd.DataFrame(rows, columns=sourcing.MEASURES))
        assert sorted(found.itertuples(index=False, name=None)) == expected


def test_contract_days_and_open_ends(spark):
    """Made-up lines on the first and last day of contracts, one day beyond, and under one without end."""
    day = lambda n: dt.date(2025, 3, n)
    contracts = [("C1", "S", "x", day(5), day(10)), ("C2", "S", "x", day(10), None), ("C3", "S", "x", day(20), day(1)), ("C4", None, "x", day(1), None), ("C5", "S", "y", day(1), None)]
    lines = [(f"L{n}", "S", "x", day(n), "b", 1, "no_contract") for n in (4, 5, 10, 11, 31)] + [("L0", "S", "x", day(5), "b", 1, "expired"), ("L9", "S", None, day(5), "b", 1, "no_contract")]
    found = sourcing.avoidable_off_contract(
        spark.createDataFrame(lines, "po_line_id string, supplier_id string, category string, po_date date, buyer string, amount int, contract_flag string"),
        spark.createDataFrame(contracts, "contract_id string, supplier_id string, category string, start_date date, end_date date"),
    )
    assert rows_of(found.select("po_line_id", "covering_contracts", "contract_id")) == [("L10", 2, "C2"), ("L11", 1, "C2"), ("L31", 1, "C2"), ("L5", 1, "C1")]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_every_pair_of_similar_names_is_found(spark):
    """Made-up names of few letters and all lengths, with planted misspellings."""
    draw = random.Random(8)
    names = {"".join(draw.choice("абв ") for _ in range(draw.randint(1, 14))).strip() for _ in range(150)}
    for name in list(names)[:80]:
        spoilt = list(name)
        for _ in range(draw.randint(1, 3)):
            spoilt[draw.randint(0, len(spoilt)) : draw.randint(0, len(spoilt) + 1)] = draw.choice(["", "г", "аа"])
        names.add("".join(spoilt))
    names = sorted({" ".join(n.split()) for n in names} - {""})
    found = linking.similar_supplier_names(spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "supplier_id string, supplier_name string"))
    expected = [(a, b, d) for i, a in enumerate(names) for b in names[i + 1 :] if 0 < (d := edits(a, b)) <= 2]
    assert rows_of(found.select("name_a", "name_b", "distance")) == sorted(expected)
