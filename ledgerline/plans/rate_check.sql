-- Rule sets per document and class whose rates do not total 1.
SELECT source_no, class, CAST(coalesce(sum(rate), 0) AS DECIMAL(23,10)) AS total_rate, count(*) AS n_rules
FROM alloc_rules GROUP BY source_no, class
HAVING coalesce(sum(rate), 0) <> 1
