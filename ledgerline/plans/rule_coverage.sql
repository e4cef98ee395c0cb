-- Documents, ruled documents and ruled documents whose rates miss 1, per ledger and month.
WITH docs AS (
    SELECT DISTINCT 'revenue' AS ledger, source_no, date_trunc('month', acct_period)::DATE AS month FROM revenue_docs
    UNION ALL
    SELECT DISTINCT 'expense', source_no, date_trunc('month', acct_period)::DATE FROM expense_docs
    UNION ALL
    SELECT DISTINCT 'other', source_no, date_trunc('month', date)::DATE FROM pnl_docs
),
totals AS (
    SELECT CASE WHEN class = '收入' THEN 'revenue' WHEN class = '费用' THEN 'expense' ELSE 'other' END AS ledger,
           source_no, class, coalesce(sum(rate), 0) AS t
    FROM alloc_rules WHERE class IN ('收入', '费用', '其他', '预提-综合比例', '预提-特殊比例')
    GROUP BY ALL
),
flags AS (SELECT ledger, source_no, bool_or(t <> 1) AS off FROM totals GROUP BY ledger, source_no)
SELECT d.ledger, d.month, count(*) AS n_docs, count(f.off) AS n_ruled, count(*) FILTER (WHERE f.off) AS n_off
FROM docs d LEFT JOIN flags f ON f.ledger = d.ledger AND f.source_no = d.source_no
GROUP BY d.ledger, d.month
