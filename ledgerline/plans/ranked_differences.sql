-- Balance differences ranked by absolute amount, nameless rows dropped.
WITH b AS (SELECT * FROM {recon_balances} AS balances),
named AS (
    SELECT * FROM b
    WHERE NOT (coalesce(regexp_replace(company, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g'), '') = ''
               AND coalesce(regexp_replace(counterparty, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g'), '') = '')
)
SELECT CAST(row_number() OVER (ORDER BY abs(difference) DESC, company ASC NULLS FIRST, counterparty ASC NULLS FIRST,
                                alias ASC NULLS FIRST, date ASC NULLS FIRST) AS INTEGER) AS position,
       company, counterparty, alias, date, difference
FROM named
