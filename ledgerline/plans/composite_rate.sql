-- Composite shared-cost rate per month and line.
SELECT date, bus_line, rate FROM {rate_breakdown} AS breakdown
