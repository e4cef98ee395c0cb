-- Payroll headcount spread over lines by labour-cost shares, per month and line.
WITH h AS (SELECT * FROM {payroll_headcount} AS heads),
s AS (SELECT * FROM {labour_cost_share} AS shares),
p AS (
    SELECT h.date, s.bus_line, CAST(h.person_count AS DOUBLE) * s.expense_ratio AS people
    FROM h JOIN s ON s.date = h.date AND s.unique_lvl = h.unique_lvl
)
SELECT date, bus_line, sum(people) AS personnel_count
FROM p WHERE people IS NOT NULL AND people <> 0 AND bus_line IS NOT NULL
GROUP BY date, bus_line
