-- The org-unit batch as the whole table.
SELECT unique_lvl, bus_line, category FROM org_units
