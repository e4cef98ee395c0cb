"""Finance vocabulary the jobs key on.

The source systems label ledgers, business lines, accounts and journal tags
with Chinese finance terms.  Every such literal lives here so that operator
code only refers to names, and a deployment with other labels changes one
module.
"""

from __future__ import annotations

from pyspark.sql.types import DecimalType

# Storage types: money and quantities, and allocation or shared-cost rates.
MONEY = DecimalType(24, 6)
RATIO = DecimalType(13, 10)
CENTS = DecimalType(24, 2)
WIDE_MONEY = DecimalType(38, 6)

# Business lines with a special meaning.
POOL_LINE = "无"  # unallocated shared pool
ELIMINATION_LINE = "抵销数"  # group eliminations

# An org unit whose path contains this text is not attributable.
UNATTRIBUTED_MARK = "无归属"

# The deferred-items unit and the head-office unit it is booked to.
DEFERRED_ITEMS_UNIT = "无归属-其他调整-待摊事项"
HEAD_OFFICE_UNIT = "总部-公共部门-公共部门"

# Split-rule classes.
CLASS_REVENUE = "收入"
CLASS_EXPENSE = "费用"
CLASS_OTHER = "其他"
CLASS_RECEIVABLE = "应收"
CLASS_INVENTORY = "存货"
CLASS_IN_TRANSIT = "在途存货"
CLASS_ACCRUAL_SHARED = "预提-综合比例"  # accrual spread at the shared rate
CLASS_ACCRUAL_SPECIAL = "预提-特殊比例"  # accrual spread at the document's own rates
ACCRUAL_CLASSES = (CLASS_ACCRUAL_SHARED, CLASS_ACCRUAL_SPECIAL)

# Attribution categories.
CAT_DIRECT = "直接归属"
CAT_INDIRECT = "间接归属"
CAT_SHARED = "公摊费用"
CAT_ACCRUED = "预提费用"

# Org office tiers and how they read as attribution categories.
OFFICE_FRONT = "前台"
OFFICE_MIDDLE = "中台"
OFFICE_BACK = "后台"
OFFICE_TO_CATEGORY = {OFFICE_FRONT: CAT_DIRECT, OFFICE_MIDDLE: CAT_INDIRECT, OFFICE_BACK: CAT_INDIRECT}
DRIVER_OFFICES = (OFFICE_FRONT, OFFICE_MIDDLE)

# Ledger class tags of the company ledger.
LEDGER_REVENUE = "收入"
LEDGER_EXPENSE = "费用"
LEDGER_OTHER = "其他"
LEDGER_ELIMINATION = "抵销数"

# Accounts.
ACC_REVENUE = "营业收入"
ACC_COST = "营业成本"
ACC_SURCHARGES = "税金及附加"
PERIOD_EXPENSE_ACCOUNTS = ("销售费用", "管理费用", "研发费用", "财务费用")
SUBTOTAL_ACCOUNTS = ("营业利润", "净利润", "利润总额")
MEMO_ACCOUNTS = ("政府补贴", "分摊税费", "分摊收益", "退税收入")

# Profit indicators and the sign of each account in them; other accounts count 0.
IND_GROSS = "毛利润"
IND_OPERATING = "营业利润"
IND_NET = "净利润"
INDICATORS = (IND_GROSS, IND_OPERATING, IND_NET)
# account: (gross, operating, net)
ACCOUNT_SIGNS = {
    "营业收入": (1, 1, 1),
    "营业成本": (-1, -1, -1),
    "税金及附加": (0, -1, -1),
    "销售费用": (0, -1, -1),
    "管理费用": (0, -1, -1),
    "研发费用": (0, -1, -1),
    "财务费用": (0, -1, -1),
    "信用减值损失": (0, 1, 1),
    "资产减值损失": (0, 1, 1),
    "资产处置收益": (0, 1, 1),
    "公允价值变动收益": (0, 1, 1),
    "其他收益": (0, 1, 1),
    "投资收益": (0, 1, 1),
    "营业外收入": (0, 0, 1),
    "营业外支出": (0, 0, -1),
    "所得税费用": (0, 0, -1),
}

# Accounts each reader of the other-P&L table leaves out.
ALLOCATION_EXCLUDED = SUBTOTAL_ACCOUNTS + (ACC_REVENUE, ACC_COST) + PERIOD_EXPENSE_ACCOUNTS
ACCOUNT_EXCLUSIONS = {
    "allocation": ALLOCATION_EXCLUDED,
    "company": ALLOCATION_EXCLUDED + MEMO_ACCOUNTS,
    "eliminations": SUBTOTAL_ACCOUNTS,
    "line_statement": SUBTOTAL_ACCOUNTS + MEMO_ACCOUNTS,
}

# Revenue cost columns, each unpivoted into a cost-of-sales row.
REVENUE_AMOUNT = "amt_tax_exc_loc"
REVENUE_COST_COLUMNS = ("cost_amt", "freight_cost", "soft_cost", "tariff_cost")

# Journal tags.
ADJUSTMENT_ENTITY = "业报调整"
SHARED_ALLOCATION = "公摊损益分摊"
SHARED_REVERSAL = "公摊损益冲销"
ACCRUAL_ALLOCATION = "预提损益分摊"
ACCRUAL_REVERSAL = "预提损益冲销"

# Dated business-line renames: (old line, new line, effective from).
LINE_RENAMES = (("能源硬件", "能源运营", "2025-08-01"),)

# Shared-rate inputs.
PAYROLL_CLASS = "发薪人数"  # headcount on payroll
LABOUR_NATURE = "人力费用"  # labour expense nature
COMPOSITE_RATE_INDICATOR = "综合比例"

# Measures of the balance ledgers.
RECEIVABLE_MEASURES = (
    "unaudited_sales_amt", "unaudited_prepay_amt", "unaudited_inst_amt", "ar_balance",
    "ovd_amt", "undue_amt", "ovd_30d_less_amt", "ovd_30_90d_amt", "ovd_90_180d_amt",
    "ovd_180_360d_amt", "ovd_360d_plus_amt", "acct_age_3m_less", "acct_age_3_6m",
    "acct_age_6_9m", "acct_age_9_12m", "acct_age_1_2y", "acct_age_2_3y", "acct_age_3y_plus",
    "yr_debit_occ", "yr_credit_occ", "last_mo_ovd_amt", "ovd_change", "yr_repay_amt",
)
INVENTORY_MEASURES = (
    "qty_inv", "ref_amt", "qty_6m_less", "amt_6m_less", "qty_6_9m", "amt_6_9m", "qty_9m_1y",
    "amt_9m_1y", "qty_1_2y", "amt_1_2y", "qty_2_3y", "amt_2_3y", "qty_3y_plus", "amt_3y_plus",
)
IN_TRANSIT_MEASURES = (
    "order_amount", "total_payment_amount", "order_count", "total_inventory_received",
    "unreceived_inventory",
)

# Intercompany reconciliation.
RECON_BALANCES = "往来余额"
RECON_SALES = "销售发生额"
RECON_PURCHASES = "采购发生额"
RECON_CASH = "现金流量"
RECEIVABLE_MARK = "收"
PAYABLE_MARK = "付"
BALANCE_THRESHOLD = "0.01"
TRADE_THRESHOLD = "0.05"
CASH_THRESHOLD = "0.01"
# Cash-flow accounts that record a receipt from the counterparty.
CASH_RECEIPT_ACCOUNTS = (
    "取得投资收益收到的现金",
    "吸收投资收到的现金",
    "处置固定资产、无形资产和其他长期资产收回的现金净额",
    "收到其他与筹资活动有关的现金",
    "收到其他与经营活动有关的现金",
    "收回投资收到的现金",
    "销售商品、提供劳务收到的现金",
    "处置子公司及其他营业单位收到的现金净额",
    "收到其他与投资活动有关的现金",
)
# Cash-flow accounts that record a payment to the counterparty.
CASH_PAYMENT_ACCOUNTS = (
    "分配股利、利润或偿付利息支付的现金",
    "投资支付的现金",
    "支付其他与投资活动有关的现金",
    "支付其他与筹资活动有关的现金",
    "支付其他与经营活动有关的现金",
    "支付的与投资有关的现金",
    "购买商品、接受劳务支付的现金",
    "购建固定资产、无形资产和其他长期资产支付的现金",
)
RECON_TEXT_COLUMNS = (
    "co_abbr", "cp_abbr", "major_cat", "prim_subj", "class", "content", "remarks",
    "resp_person", "note_cat",
)
# Raw text that stands for a missing value in submitted entries.
MISSING_TEXT = ("nan", "None")
UNPARSED_DATE = "1900-01-01"
