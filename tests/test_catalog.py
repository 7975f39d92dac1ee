"""Category name resolution (names made up for tests)."""

from ledgerlake.operators.catalog import match_import_names, resolve_category
from ledgerlake.sources.tables import CATEGORIES

CATS = [
    (2, "Groceries", False, "#E0894A", False, 1),
    (19, "groceries ", False, "#E0894A", True, 13),
    (27, "Épicerie", False, "#D1A054", False, 20),
    (30, "Café & Snacks", False, "#B5651D", False, 12),
]


def test_workbook_names_fold_case_and_outer_space(spark):
    cats = spark.createDataFrame(CATS, CATEGORIES)
    names = spark.createDataFrame(
        [("ÉPICERIE",), (" groceries\t",), ("café & snacks",), ("Cafe & Snacks",), ("Gro ceries",)],
        "category_name string")
    got = {r["category_name"]: r["category_id"] for r in match_import_names(names, cats).collect()}
    assert got == {"ÉPICERIE": 27, " groceries\t": 19, "café & snacks": 30,
                   "Cafe & Snacks": None, "Gro ceries": None}


def test_form_choices_match_active_names_exactly(spark):
    cats = spark.createDataFrame(CATS, CATEGORIES)
    names = spark.createDataFrame([("Groceries",), ("groceries ",), ("épicerie",)], "category_name string")
    got = {r["category_name"]: (r["category_id"], r["active"])
           for r in resolve_category(names, cats).collect()}
    assert got == {"Groceries": (2, True), "groceries ": (None, False), "épicerie": (None, False)}
