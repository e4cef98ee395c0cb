-- Payroll headcount per month and front- or middle-office unit.
SELECT p.date, p.unique_lvl, CAST(sum(p.num_people) AS DECIMAL(24,6)) AS person_count
FROM payroll_counts p
WHERE p.class = '发薪人数'
  AND p.unique_lvl IN (SELECT unique_lvl FROM org_units WHERE category IN ('前台', '中台'))
GROUP BY p.date, p.unique_lvl
