-- Revenue rows with their unit's line, renamed from the effective date on.
SELECT f.source_no, f.unique_lvl, f.acct_period,
       CASE WHEN o.bus_line = '能源硬件' AND f.acct_period >= DATE '2025-08-01' THEN '能源运营'
            ELSE o.bus_line END AS bus_line,
       f.amt_tax_exc_loc
FROM revenue_docs f LEFT JOIN org_units o ON o.unique_lvl = f.unique_lvl
