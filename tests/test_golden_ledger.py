"""Hand-derived answers on a small ledger: sign versus category flag,
refunds, ties, gap months, filter order, money text and owner scope."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import changes, imports, ledger, reports, statements
from ledgerlake.sources.tables import DELETE_KEYS, EDITS
from tests.golden import frames

D = Decimal


@pytest.fixture(scope="module")
def g(spark):
    return frames(spark)


def by(rows, key):
    return {r[key]: r for r in rows}


def test_running_balance_follows_date_then_id(g):
    rows = ledger.with_running_balance(g["entries"]).where(F.col("user_id") == "a").collect()
    got = {r["id"]: r["running_balance"] for r in rows}
    expected = {1: "1000", 2: "-200", 3: "925", 7: "874.50", 4: "574.50", 5: "274.50",
                6: "525", 8: "512.01"}
    assert got == {k: D(v) for k, v in expected.items()}


def test_current_balance_includes_empty_account(g):
    got = by(reports.current_balance(g["entries"], g["accounts"]).collect(), "user_id")
    assert got["a"]["balance"] == D("512.01")
    assert got["jpy"]["balance"] == D("198265.50")
    assert got["empty"]["balance"] == D("0")


def test_month_totals_classify_by_category_flag(g):
    rows = reports.account_month_totals(g["entries"], g["categories"]).where("user_id = 'a'").collect()
    got = {r["month"]: (r["income"], r["spent"], r["saved"]) for r in rows}
    assert got == {"2023-12": (D("1000"), D("1200"), D("-200")),
                   "2024-01": (D("1125"), D("400"), D("725")),
                   "2024-03": (D("0"), D("12.99"), D("-12.99"))}


def test_month_over_month_labels(g):
    totals = reports.account_month_totals(g["entries"], g["categories"])
    rows = by(reports.month_over_month(totals).where("user_id = 'a'").collect(), "month")
    jan = rows["2024-01"]
    assert (jan["income_label"], jan["spent_label"], jan["saved_label"]) == (
        "+12% vs last month", "-67% vs last month", "+462% vs last month")
    assert jan["income_change"] == pytest.approx(12.5)
    mar = rows["2024-03"]  # February has no entries: it counts as zero
    assert mar["income_change"] is None and mar["spent_label"] is None


def test_dashboard_gap_month_drops_to_minus_100(g):
    rows = by(reports.home_dashboard(g["entries"], g["categories"], g["accounts"],
                                     dt.date(2024, 2, 10)).collect(), "user_id")
    a = rows["a"]
    assert (a["income_label"], a["spent_label"], a["saved_label"]) == ("-100% vs last month",) * 3
    assert a["top_category"] is None and a["balance"] == D("512.01")
    assert rows["empty"]["income"] == D("0")


def test_category_spend_shares_and_top(g):
    spend = reports.category_spend(g["entries"], g["categories"]).where(
        "user_id = 'a' AND month = '2024-01'")
    shares = {r["category_name"]: (r["spend"], r["share"])
              for r in reports.with_share(spend).collect()}
    assert shares == {"Shopping": (D("200"), 25.0), "Food & Beverages": (D("300"), 37.5),
                      "Transport": (D("300"), 37.5)}
    top = reports.top_of(spend).collect()[0]
    assert (top["top_category"], top["top_spend"]) == ("Food & Beverages", D("300"))
    ranks = {r["category_name"]: r["rank"] for r in reports.with_rank(spend).collect()}
    assert ranks == {"Shopping": 1, "Food & Beverages": 2, "Transport": 3}


def test_share_rounds_half_to_even(spark):
    df = spark.createDataFrame([("u", "m", "x", D("12.25")), ("u", "m", "y", D("87.75"))],
                               "user_id string, month string, category_name string, spend decimal(22,2)")
    got = {r["category_name"]: r["share"] for r in reports.with_share(df).collect()}
    assert got == {"x": 12.2, "y": 87.8}


def test_date_range_restarts_balance_but_month_keeps_history(g):
    ranged = by(ledger.filter_date_range(g["entries"], dt.date(2024, 1, 1), None).collect(), "id")
    assert ranged[3]["running_balance"] == D("1125")
    month = by(ledger.month_balances(g["entries"], "2024-01").collect(), "id")
    assert month[3]["running_balance"] == D("925") and 2 not in month


def test_item_search_is_a_case_insensitive_regex(g):
    assert [r["id"] for r in ledger.filter_item_search(g["entries"], "CAFÉ").collect()] == [4]
    assert [r["id"] for r in ledger.filter_item_search(g["entries"], "^sh.es$").collect()] == [7]
    with pytest.raises(Exception):
        ledger.filter_item_search(g["entries"], "(")


def test_payment_filter_only_for_tracking_accounts(g):
    ids = {r["id"] for r in ledger.filter_payment_method(g["entries"], g["accounts"], "Cash").collect()}
    assert ids == {1, 2, 3, 4, 5, 6, 7, 8, 10}


def test_money_text_in_each_convention(g):
    got = by(statements.formatted_amounts(g["entries"], g["accounts"]).collect(), "id")
    assert got[2]["amount_text"] == "Rp -1.200,00"
    assert got[10]["amount_text"] == "¥ -1,234"
    assert got[11]["balance_text"] == "¥ 198,266"


def test_drafts_keep_cents_and_default_cash(g):
    rows = by(changes.drafts(g["entries"], g["categories"], g["accounts"]).collect(), "id")
    assert rows[8]["raw_amount"] == D("12.99") and rows[8]["category_name"] == "Old Hobby"
    assert rows[11]["payment_method"] == "Cash" and rows[1]["payment_method"] is None
    whole = by(changes.drafts(g["entries"], g["categories"], g["accounts"], True).collect(), "id")
    assert whole[8]["raw_amount"] == D("12")


def test_edits_are_scoped_to_the_owner(spark, g):
    when = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    edits = spark.createDataFrame([
        (10, "a", "Ramen", dt.date(2024, 1, 2), "Food & Beverages", "Expense", D("1234.50"), None, None, when),
        (10, "jpy", "Ramen", dt.date(2024, 1, 2), "Food & Beverages", "Expense", D("1234.50"), None, None, when),
    ], EDITS)
    reviewed = changes.review_edits(edits, g["entries"], g["categories"], g["accounts"])
    outcome = {r["user_id"]: (r["status"], r["reason"]) for r in reviewed.collect()}
    assert outcome == {"a": ("rejected", "duplicate"), "jpy": ("rejected", "duplicate")}
    single = edits.where("user_id = 'jpy'")
    reviewed = changes.review_edits(single, g["entries"], g["categories"], g["accounts"])
    after = by(changes.apply_edits(g["entries"], reviewed).collect(), "id")
    assert after[10]["payment_method"] == "Cash" and after[10]["note"] is None
    wrong_owner = changes.review_edits(edits.where("user_id = 'a'"), g["entries"], g["categories"],
                                       g["accounts"]).collect()[0]
    assert wrong_owner["reason"] == "no match"


def test_delete_only_own_entries(spark, g):
    keys = spark.createDataFrame([("a", 2), ("a", 9), ("a", 2)], DELETE_KEYS)
    left = {r["id"] for r in changes.delete_keys(g["entries"], keys).collect()}
    assert left == set(range(1, 12)) - {2}


def test_golden_workbook_import(g):
    rows = imports.classify(g["sheet_rows"], g["categories"]).collect()
    got = {(r["sheet_index"], r["row_no"]): r for r in rows}
    assert got[(0, 3)]["reason"] == "header" and got[(0, 6)]["reason"] == "blank"
    assert (got[(0, 4)]["entry_date"], got[(0, 4)]["category_id"], got[(0, 4)]["amount"]) == (
        dt.date(2024, 1, 1), 1, D("500"))
    assert (got[(0, 5)]["category_id"], got[(0, 5)]["amount"]) == (2, D("-20"))
    assert got[(0, 7)]["entry_date"] == dt.date(2024, 1, 1)
    assert got[(0, 8)]["reason"] == "category"
    assert (got[(0, 9)]["entry_date"], got[(0, 9)]["category_id"], got[(0, 9)]["amount"]) == (
        dt.date(2024, 1, 10), 8, D("6"))
    assert got[(1, 4)]["reason"] == "balance"
    assert got[(1, 5)]["entry_date"] == dt.date(2024, 2, 1)
    assert got[(2, 4)]["reason"] == "date"
    assert got[(0, 9)]["note"] == "migrated from Jan"
    summary = imports.summary(imports.classify(g["sheet_rows"], g["categories"])).collect()[0]
    assert (summary["accepted"], summary["rejected"], summary["dropped"]) == (5, 2, 3)


def test_seed_adds_only_missing_standard_categories(spark, g):
    from ledgerlake.operators.catalog import seed_categories
    partial = g["categories"].where("id IN (1, 3)")
    rows = seed_categories(partial).orderBy("id").collect()
    assert [r["name"] for r in rows] == ["Income", "Living Cost", "Food & Beverages", "Shopping",
                                         "Transport", "Life & Entertainment", "Date"]
    assert [r["id"] for r in rows] == [1, 3, 4, 5, 6, 7, 8]
    assert all(r["archived"] is False for r in rows)


def test_category_list_order_and_archived(spark, g):
    from ledgerlake.operators.catalog import list_categories
    shown = list_categories(g["categories"]).orderBy("position").collect()
    assert [r["id"] for r in shown] == [1, 2, 3, 4, 5, 6, 7]
    everything = list_categories(g["categories"], include_archived=True).collect()
    assert sorted(r["position"] for r in everything) == list(range(1, 9))
    assert {r["id"] for r in everything if r["archived"]} == {8}
