-- The business-line statement per month and line: account totals and the three profit indicators.
-- The journals move pool rows of the whole ledger to business lines.
WITH ledger AS (
    SELECT source_no, unique_lvl, source_lvl, bus_line, acct_period AS date, year, prim_subj, mo_amt FROM {revenue_lines} AS revenue
    UNION ALL SELECT source_no, unique_lvl, source_lvl, bus_line, acct_period, year, prim_subj, exp_amt FROM {expense_allocation} AS expense
    UNION ALL SELECT source_no, unique_lvl, source_lvl, bus_line, date, year, prim_subj, mo_amt FROM {other_pnl_allocation} AS other
    UNION ALL SELECT NULL, unique_lvl, unique_lvl, bus_line, date, year, prim_subj, mo_amt FROM {eliminations_in_year} AS eliminations
),
pool AS (
    SELECT date, year, source_no, CASE unique_lvl WHEN '无归属-其他调整-待摊事项' THEN '总部-公共部门-公共部门' ELSE unique_lvl END AS unit,
           source_lvl, prim_subj, sum(mo_amt) AS s
    FROM ledger
    WHERE bus_line = '无' AND date IS NOT NULL AND year IS NOT NULL AND source_no IS NOT NULL AND unique_lvl IS NOT NULL
      AND source_lvl IS NOT NULL AND prim_subj IS NOT NULL AND mo_amt IS NOT NULL
    GROUP BY ALL
),
accrued AS (
    SELECT source_no, bool_or(class = '预提-综合比例') AS shared, bool_or(class = '预提-特殊比例') AS special
    FROM alloc_rules WHERE class IN ('预提-综合比例', '预提-特殊比例') GROUP BY 1
),
moved AS (
    SELECT p.date, p.prim_subj, r.bus_line, CAST(p.s * r.rate AS DECIMAL(24,6)) AS amt
    FROM pool p LEFT JOIN accrued a USING (source_no) JOIN line_rates r ON r.date = p.date
    WHERE a.source_no IS NULL OR a.shared
    UNION ALL
    SELECT p.date, p.prim_subj, r.bus_line, CAST(p.s * r.rate AS DECIMAL(24,6))
    FROM pool p JOIN accrued a ON a.source_no = p.source_no AND a.special
    JOIN alloc_rules r ON r.source_no = p.source_no AND r.class = '预提-特殊比例'
),
posted AS (
    SELECT date, prim_subj, bus_line, mo_amt FROM ledger
    UNION ALL SELECT date, prim_subj, bus_line, amt FROM moved
    UNION ALL SELECT date, prim_subj, '无', -amt FROM moved
),
detail AS (
    SELECT date_trunc('month', date)::DATE AS month, bus_line, prim_subj AS item, sum(mo_amt) AS amt
    FROM posted
    WHERE mo_amt <> 0 AND prim_subj NOT IN ('营业利润', '净利润', '利润总额', '政府补贴', '分摊税费', '分摊收益', '退税收入')
    GROUP BY ALL
),
gross AS (
    SELECT month, bus_line,
           coalesce(sum(amt) FILTER (item = '营业收入'), 0) - coalesce(sum(amt) FILTER (item = '营业成本'), 0) AS gross,
           coalesce(sum(amt) FILTER (item IN ('税金及附加', '销售费用', '管理费用', '研发费用', '财务费用')), 0) AS spent,
           coalesce(sum(amt) FILTER (item IN ('信用减值损失', '资产减值损失', '资产处置收益', '公允价值变动收益', '其他收益', '投资收益')), 0)
               AS gained,
           coalesce(sum(amt) FILTER (item = '营业外收入'), 0)
               - coalesce(sum(amt) FILTER (item IN ('营业外支出', '所得税费用')), 0) AS outside
    FROM detail GROUP BY ALL
)
SELECT month, bus_line, 'detail' AS kind, item, amt FROM detail
UNION ALL SELECT month, bus_line, 'indicator', '毛利润', gross FROM gross
UNION ALL SELECT month, bus_line, 'indicator', '营业利润', gross - spent + gained FROM gross
UNION ALL SELECT month, bus_line, 'indicator', '净利润', gross - spent + gained + outside FROM gross
