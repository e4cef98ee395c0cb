-- Every cell of the finance workbooks under a mapped header, typed, with the month of its row.
WITH maps AS (
    SELECT regexp_replace(substr(dimension, 4), '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS sheet,
           regexp_replace(code, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS header, target, class_1, class_2,
           bool_or(class_2 = 'period') OVER (PARTITION BY class_1) AS dated
    FROM code_maps
    WHERE dimension LIKE '表头:%' AND target IS NOT NULL AND class_1 IS NOT NULL AND class_2 IS NOT NULL
),
cells AS (
    SELECT row_id, sheet, headers, unnest(cells) AS value, generate_subscripts(cells, 1) AS col_no FROM workbook_rows
),
placed AS (
    SELECT c.row_id, CAST(c.col_no AS INTEGER) AS col_no, m.*, c.value,
           regexp_replace(c.value, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g') AS trimmed
    FROM cells c JOIN maps m
      ON m.sheet = regexp_replace(c.sheet, '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')
     AND m.header = regexp_replace(c.headers[c.col_no], '^[\s\x{3000}]+|[\s\x{3000}]+$', '', 'g')
),
typed AS (
    SELECT *, CASE WHEN class_2 IN ('date', 'period') THEN
        CASE WHEN regexp_matches(trimmed, '^[0-9]{1,7}(\.[0-9]+)?$') THEN DATE '1899-12-30' + CAST(floor(CAST(trimmed AS DOUBLE)) AS INTEGER)
             ELSE try_cast(regexp_extract(trimmed, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T].*)?$', 1) || '-'
                  || regexp_extract(trimmed, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T].*)?$', 2) || '-'
                  || regexp_extract(trimmed, '^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})([ T].*)?$', 3) AS DATE) END END AS date_value
    FROM placed WHERE trimmed <> ''
),
periods AS (
    SELECT row_id, date_trunc('month', arg_min(date_value, col_no))::DATE AS month
    FROM typed WHERE class_2 = 'period' AND date_value IS NOT NULL GROUP BY row_id
)
SELECT t.class_1 AS table_name, CASE WHEN t.dated THEN p.month END AS month, t.row_id, t.col_no, t.target AS column_name,
       CASE WHEN t.class_2 = 'text' THEN t.value END AS text_value,
       CASE WHEN t.class_2 = 'number' THEN try_cast(replace(t.trimmed, ',', '') AS DECIMAL(24,6)) END AS num_value, t.date_value
FROM typed t LEFT JOIN periods p USING (row_id)
WHERE NOT t.dated OR p.month IS NOT NULL
