-- Planned yearly rates.
SELECT ind_code AS indicator, bus_line, amt, 'B2501' AS version FROM {budget_extract} AS p WHERE feed = 'rates'
