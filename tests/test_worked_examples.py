"""Worked examples: one small, hand-checked case per allocation, statement, rate and recon rule.

Lines are X and Y with shared rates 0.75 and 0.25 unless stated.  All rows
are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from ledgerline import config as C
from ledgerline.operators import eliminations as E
from ledgerline.operators import journals as J
from ledgerline.operators import ledgers as L
from ledgerline.operators import rates as R
from ledgerline.operators import recon as RC
from ledgerline.operators import statements as S

JAN = dt.date(2025, 1, 1)
RULE = "source_no string, class string, bus_line string, unique_lvl string, category string, rate decimal(13,10)"
ORG = "unique_lvl string, bus_line string, category string"
RATES = "bus_line string, date date, rate decimal(13,10)"


@pytest.fixture
def org(spark):
    return spark.createDataFrame([("u-x", "X", "前台"), ("u-y", "Y", "前台"), ("u-pool", C.POOL_LINE, "后台")], ORG)


@pytest.fixture
def rates(spark):
    return spark.createDataFrame([("X", JAN, D("0.75")), ("Y", JAN, D("0.25"))], RATES)


def revenue_row(spark, amount, cost, freight, unit="u-x"):
    return spark.createDataFrame(
        [("R1", "e", "f", unit, JAN, 2025, amount, cost, freight, None, None, None, None)],
        "source_no string, fin_con string, fin_ind string, unique_lvl string, acct_period date, year int, "
        "amt_tax_exc_loc decimal(24,6), cost_amt decimal(24,6), freight_cost decimal(24,6), "
        "soft_cost decimal(24,6), tariff_cost decimal(24,6), orig_curr_amt decimal(24,6), tax_amt decimal(24,6)")


def expense_row(spark, amount, unit, doc="E1", date=JAN):
    return spark.createDataFrame(
        [(doc, "e", "f", unit, "管理费用", "F0101", date, None, 2025, amount)],
        "source_no string, fin_con string, fin_ind string, unique_lvl string, prim_subj string, "
        "exp_item_code string, acct_period date, date date, year int, exp_amt decimal(24,6)")


def amounts(df, col):
    return sorted((r["bus_line"], r[col]) for r in df.collect())


def test_revenue_split_and_unpivot(spark, org, rates):
    rules = spark.createDataFrame([("R1", C.CLASS_REVENUE, "X", "u-x", C.CAT_DIRECT, D("0.6")),
                                   ("R1", C.CLASS_REVENUE, "Y", "u-y", C.CAT_DIRECT, D("0.4"))], RULE)
    out = L.allocate_revenue(revenue_row(spark, D(1000), D(400), D(0)), rules, org, rates)
    got = sorted((r.bus_line, r.prim_subj, r.mo_amt) for r in out.collect())
    assert got == sorted([("X", C.ACC_REVENUE, D("600")), ("X", C.ACC_COST, D("240")), ("X", C.ACC_COST, D("0")),
                          ("Y", C.ACC_REVENUE, D("400")), ("Y", C.ACC_COST, D("160")), ("Y", C.ACC_COST, D("0"))])


def test_unknown_unit_defaults_to_null_line(spark, org, rates):
    rules = spark.createDataFrame([], RULE)
    out = L.allocate_expense(expense_row(spark, D(50), "u-missing"), rules, org, rates).collect()
    assert [(r.bus_line, r.exp_amt, r.rate, r.category) for r in out] == [(None, D(50), D(1), C.CAT_DIRECT)]


def test_residual_goes_to_pool_then_spreads(spark, org, rates):
    rules = spark.createDataFrame([("E1", C.CLASS_EXPENSE, "X", "u-x", C.CAT_DIRECT, D("0.6"))], RULE)
    out = L.allocate_expense(expense_row(spark, D(200), "u-y"), rules, org, rates)
    got = sorted((r.bus_line, r.exp_amt, r.rate) for r in out.collect())
    assert got == [("X", D(60), D("0.75")), ("X", D(120), D("0.6")), ("Y", D(20), D("0.25"))]


def test_pool_without_rate_stays_in_pool(spark, org, rates):
    rules = spark.createDataFrame([], RULE)
    out = L.allocate_expense(expense_row(spark, D(80), "u-pool", date=dt.date(2025, 2, 1)), rules, org, rates)
    assert [(r.bus_line, r.exp_amt) for r in out.collect()] == [(C.POOL_LINE, D(80))]


def test_receivable_split_keeps_null_measures(spark, org):
    facts = spark.createDataFrame([("A1", "u-x", JAN, D(100), None)],
                                  "source_no string, unique_lvl string, acct_period date, ar_balance decimal(24,6), "
                                  "ovd_amt decimal(24,6)")
    rules = spark.createDataFrame([("A1", C.CLASS_RECEIVABLE, "X", "u-x", "前台", D("0.3")),
                                   ("A1", C.CLASS_RECEIVABLE, "Y", "u-y", "中台", D("0.7"))], RULE)
    out = L.allocate_receivables(facts, rules, org).collect()
    got = sorted((r.bus_line, r.ar_balance, r.ovd_amt, r.category) for r in out)
    assert got == [("X", D(30), None, C.CAT_DIRECT), ("Y", D(70), None, C.CAT_INDIRECT)]
    assert len(out[0].asDict()) == len(L.BALANCE_KEYS) + len(C.RECEIVABLE_MEASURES)


def pnl_row(spark, amount, unit, doc="P1"):
    return spark.createDataFrame([(doc, "e", "f", unit, "投资收益", JAN, 2025, amount)],
                                 "source_no string, fin_con string, fin_ind string, unique_lvl string, "
                                 "prim_subj string, date date, year int, mo_amt decimal(24,6)")


def test_shared_journal_nets_to_zero(spark, org, rates):
    rules = spark.createDataFrame([], RULE)
    ledger = L.other_pnl_ledger(pnl_row(spark, D(100), "u-pool"), rules, org, keep_flags=True)
    out = J.shared_pnl_journal(ledger, rates).collect()
    got = sorted((r.bus_line, r.mo_amt, r.fin_ind) for r in out)
    assert got == sorted([("X", D(75), C.SHARED_ALLOCATION), ("Y", D(25), C.SHARED_ALLOCATION),
                          (C.POOL_LINE, D(-75), C.SHARED_REVERSAL), (C.POOL_LINE, D(-25), C.SHARED_REVERSAL)])
    assert sum(r.mo_amt for r in out) == 0
    assert {r.rate for r in out} == {D("0.75"), D("0.25")}


def test_own_rate_accrual_journal(spark, org, rates):
    rules = spark.createDataFrame([("P1", C.CLASS_ACCRUAL_SPECIAL, "X", "u-x", C.CAT_ACCRUED, D("0.1")),
                                   ("P1", C.CLASS_ACCRUAL_SPECIAL, "Y", "u-y", C.CAT_ACCRUED, D("0.9"))], RULE)
    ledger = L.other_pnl_ledger(pnl_row(spark, D(100), "u-pool"), rules, org, keep_flags=True)
    assert J.shared_pnl_journal(ledger, rates).count() == 0
    out = J.accrual_special_journal(ledger, rules).collect()
    got = sorted((r.bus_line, r.mo_amt) for r in out)
    assert got == sorted([("X", D(10)), ("Y", D(90)), (C.POOL_LINE, D(-10)), (C.POOL_LINE, D(-90))])
    assert {r.category for r in out} == {C.CAT_ACCRUED}


def test_document_with_other_and_accrual_rules_takes_both_paths(spark, org):
    rules = spark.createDataFrame([("P1", C.CLASS_OTHER, "X", "u-x", C.CAT_DIRECT, D(1)),
                                   ("P1", C.CLASS_ACCRUAL_SHARED, C.POOL_LINE, C.DEFERRED_ITEMS_UNIT,
                                    C.CAT_ACCRUED, D(1))], RULE)
    out = L.other_pnl_ledger(pnl_row(spark, D(100), "u-pool"), rules, org).collect()
    assert sorted((r.bus_line, r.source_lvl) for r in out) == [("X", "u-x"), (C.POOL_LINE, "u-pool")]


def test_profit_indicators(spark):
    accounts = [("营业收入", 1000), ("营业成本", 400), ("税金及附加", 10), ("销售费用", 90), ("信用减值损失", -20),
                ("投资收益", 30), ("营业外收入", 5), ("营业外支出", 15), ("所得税费用", 100), ("政府补贴", 7)]
    ledger = spark.createDataFrame([("e", "f", "u", a, JAN, "x", D(v)) for a, v in accounts],
                                   "fin_con string, fin_ind string, unique_lvl string, prim_subj string, "
                                   "period date, class string, amt decimal(24,6)")
    out = {(r.prim_subj, r.kind): r.amt for r in S.company_profit(ledger).collect()}
    assert out[(C.IND_GROSS, "indicator")] == D(600)
    assert out[(C.IND_OPERATING, "indicator")] == D(510)
    assert out[(C.IND_NET, "indicator")] == D(400)
    assert out[("政府补贴", "detail")] == D(7)


def elim_frame(spark, rows):
    return spark.createDataFrame([("D1", "u", "营业收入", d, D(v) if v is not None else None) for d, v in rows],
                                 "source_no string, unique_lvl string, subj_name string, date date, "
                                 "offset_num decimal(24,6)")


def test_eliminations_monthly_amounts(spark):
    elim = elim_frame(spark, [(dt.date(2025, 1, 1), 100), (dt.date(2025, 2, 1), 250), (dt.date(2025, 3, 1), 250),
                              (dt.date(2025, 5, 1), 400)])
    in_year = {r.date.month: r.mo_amt for r in E.eliminations_in_year(elim).collect()}
    assert in_year == {1: D(100), 2: D(150), 5: D(150)}
    history = {r.date.month: r.offset_num for r in E.eliminations_history(elim).collect()}
    assert history == {1: D(100), 2: D(150), 3: D(0), 5: D(150)}


def test_eliminations_missing_january(spark):
    elim = elim_frame(spark, [(dt.date(2024, 12, 1), 900), (dt.date(2025, 2, 1), 50), (dt.date(2025, 2, 1), None),
                              (dt.date(2025, 3, 1), 80)])
    in_year = {r.date: r.mo_amt for r in E.eliminations_in_year(elim).collect()}
    history = {r.date: r.offset_num for r in E.eliminations_history(elim).collect()}
    assert in_year == {dt.date(2025, 3, 1): D(30)}
    assert history[dt.date(2025, 2, 1)] == D(-850)


def test_headcount_follows_labour_cost(spark, org):
    heads = spark.createDataFrame([(JAN, "u-x", D(10))], "date date, unique_lvl string, person_count decimal(24,6)")
    allocated = spark.createDataFrame([(JAN, "u-x", "X", "L1", D(300)), (JAN, "u-x", "Y", "L1", D(100))],
                                      "acct_period date, unique_lvl string, bus_line string, exp_item_code string, "
                                      "exp_amt decimal(24,6)")
    items = spark.createDataFrame([("L1", C.LABOUR_NATURE)], "encoding string, exp_nature string")
    shares = R.labour_cost_share(allocated, items, org)
    out = {r.bus_line: r.personnel_count for r in R.headcount_allocation(heads, shares).collect()}
    assert out == pytest.approx({"X": 7.5, "Y": 2.5})


def test_composite_rate_is_mean_of_shares(spark):
    fin = spark.createDataFrame([(JAN, "X", D(600), D(300), D(-50)), (JAN, "Y", D(400), D(100), D(150))],
                                "date date, bus_line string, revenue decimal(24,6), gross_profit decimal(24,6), "
                                "net_profit decimal(24,6)")
    heads = spark.createDataFrame([(JAN, "X", 7.5), (JAN, "Y", 2.5)], "date date, bus_line string, personnel_count double")
    out = {r.bus_line: r.rate for r in R.composite_rate(fin, heads).collect()}
    assert out == {"X": D("0.5875"), "Y": D("0.4125")}
    no_heads = {r.bus_line: r.rate for r in R.composite_rate(fin, heads.limit(0)).collect()}
    assert no_heads == {"X": D("0.4"), "Y": D("0.35")}


def test_budget_calendar_takes_latest_first_of_month(spark):
    budget = spark.createDataFrame(
        [(C.COMPOSITE_RATE_INDICATOR, "X", dt.date(2025, 1, 1), D("0.5")),
         (C.COMPOSITE_RATE_INDICATOR, "X", dt.date(2025, 7, 1), D("0.6")),
         (C.COMPOSITE_RATE_INDICATOR, "Y", dt.date(2025, 7, 1), None),
         (C.COMPOSITE_RATE_INDICATOR, "X", dt.date(2025, 7, 15), D("0.9"))],
        "indicator string, bus_line string, report_date date, amt decimal(13,10)")
    out = sorted((r.date, r.bus_line, r.rate) for r in R.budget_rate_calendar(budget, "2025-01", "2025-03").collect())
    assert out == [(dt.date(2025, m, 1), line, rate) for m in (1, 2, 3) for line, rate in (("X", D("0.6")), ("Y", D(0)))]
    assert R.budget_rate_calendar(budget, "2025-04", "2025-03").count() == 0


ENTRY = ("id bigint, co_abbr string, cp_abbr string, major_cat string, prim_subj string, class string, "
         "content string, remarks string, resp_person string, note_cat string, amt string, date string")


def entries(spark, rows):
    full = [(i, co, cp, cat, subj, "c", None, "nan", "p", "None", amt, date)
            for i, (co, cp, cat, subj, amt, date) in enumerate(rows)]
    return spark.createDataFrame(full, ENTRY)


def test_recon_cleansing(spark):
    # Made-up submissions with messy amounts, dates and placeholders.
    raw = entries(spark, [("A", "B", " 往来余额 ", "应收账款", "1,234.50", "2025/3/1"),
                          ("A", "B", "　", "应收账款", "1", "2025-03-01"),
                          ("A", "B", "往来余额", "应收账款", "junk", "2025-3-1 00:00:00"),
                          ("A", "B", "往来余额", "应收账款", "5", "not a date")])
    staged = RC.cleanse_entries(raw).collect()
    assert len(staged) == 3
    assert [r.amt for r in staged] == [D("1234.5"), D(0), D(5)]
    assert [r.date for r in staged] == [dt.date(2025, 3, 1), dt.date(2025, 3, 1), dt.date(1900, 1, 1)]
    assert staged[0].remarks == "" and staged[0].note_cat == "" and staged[0].content == ""
    assert RC.stage_entries(raw).count() == 2


def test_balances_one_cent(spark):
    aliases = spark.createDataFrame([("应收账款", "货款"), ("应付账款", "货款")], "account string, alias string")
    staged = RC.cleanse_entries(entries(spark, [("A", "B", "往来余额", "应收账款", "100.00", "2025-03-01"),
                                                ("B", "A", "往来余额", "应付账款", "99.99", "2025-03-01")]))
    out = RC.reconcile_balances(staged, aliases).collect()
    assert [(r.company, r.counterparty, r.difference) for r in out] == [("A", "B", D("0.01"))]


def test_trade_five_cents_and_one_sided(spark):
    staged = RC.cleanse_entries(entries(spark, [
        ("A", "B", "销售发生额", "收入", "100.00", "2025-03-01"), ("B", "A", "采购发生额", "采购", "99.96", "2025-03-01"),
        ("C", "D", "销售发生额", "收入", "100.00", "2025-03-01"), ("D", "C", "采购发生额", "采购", "99.95", "2025-03-01"),
        ("F", "E", "采购发生额", "采购", "30", "2025-03-01")]))
    out = sorted((r.company, r.counterparty, r.difference) for r in RC.reconcile_trade(staged).collect())
    assert out == [("C", "D", D("0.05")), ("E", "F", D("-30.00"))]


def test_cash_receipt_without_alias_is_dropped(spark):
    aliases = spark.createDataFrame([], "account string, alias string")
    staged = RC.cleanse_entries(entries(spark, [
        ("A", "B", "现金流量", "收到其他与经营活动有关的现金", "40", "2025-03-01"),
        ("B", "A", "现金流量", "支付其他与经营活动有关的现金", "40", "2025-03-01")]))
    out = [(r.company, r.alias, r.difference) for r in RC.reconcile_cashflow(staged, aliases).collect()]
    assert out == [("A", "", D("-40.00"))]


def test_changed_amount_loses_its_note(spark):
    results = spark.createDataFrame([("A", "B", D("12.00")), ("C", "D", D("5.00"))],
                                    "company string, counterparty string, difference decimal(24,2)")
    notes = spark.createDataFrame([(" A ", "B", D("10.00"), "timing"), ("C\t", "D", D("5.00"), "fx"),
                                   ("C", "D", D("5.00"), "fx again")],
                                  "company string, counterparty string, difference decimal(24,2), diff_reason string")
    out = {r.company: r.diff_reason for r in
           RC.attach_explanations(results, notes, ["company", "counterparty", "difference"]).collect()}
    assert out == {"A": None, "C": "fx"}


def test_ranked_differences_positions(spark):
    balances = spark.createDataFrame(
        [("A", "B", "", JAN, D("-5.00")), ("A", "C", "", JAN, D("7.00")), (" ", None, "", JAN, D("99.00")),
         ("B", "A", "", JAN, D("5.00"))],
        "company string, counterparty string, alias string, date date, difference decimal(24,2)")
    out = [(r.position, r.company, r.counterparty) for r in RC.ranked_differences(balances).orderBy("position").collect()]
    assert out == [(1, "A", "C"), (2, "A", "B"), (3, "B", "A")]


def test_unpivot_keeps_zero_and_drops_null(spark):
    from ledgerline.operators.allocation import unpivot_revenue
    rows = unpivot_revenue(revenue_row(spark, D(10), None, D(0))).collect()
    assert sorted((r.prim_subj, r.cost_kind, r.mo_amt) for r in rows) == [
        (C.ACC_COST, "freight_cost", D(0)), (C.ACC_REVENUE, None, D(10))]


def test_rate_rename_from_effective_date(spark):
    from ledgerline.operators.allocation import rename_lines
    df = spark.createDataFrame([("能源硬件", dt.date(2025, 7, 1)), ("能源硬件", dt.date(2025, 8, 1)), (None, JAN)],
                               "bus_line string, acct_period date")
    out = [r.bus_line for r in rename_lines(df, "acct_period").collect()]
    assert out == ["能源硬件", "能源运营", None]
