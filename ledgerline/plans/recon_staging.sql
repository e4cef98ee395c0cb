-- Cleansed intercompany entries dated on the 1st of a month (the unparsed-date sentinel excluded).
WITH parsed AS (
    SELECT *,
           regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$',
                          ['y', 'm', 'd']) AS p
    FROM ic_entries
),
clean AS (
    SELECT
        CASE WHEN co_abbr IS NULL OR co_abbr IN ('nan', 'None') THEN '' ELSE co_abbr END AS co_abbr,
        CASE WHEN cp_abbr IS NULL OR cp_abbr IN ('nan', 'None') THEN '' ELSE cp_abbr END AS cp_abbr,
        CASE WHEN major_cat IS NULL OR major_cat IN ('nan', 'None') THEN '' ELSE major_cat END AS major_cat,
        CASE WHEN prim_subj IS NULL OR prim_subj IN ('nan', 'None') THEN '' ELSE prim_subj END AS prim_subj,
        CASE WHEN class IS NULL OR class IN ('nan', 'None') THEN '' ELSE class END AS class,
        CASE WHEN content IS NULL OR content IN ('nan', 'None') THEN '' ELSE content END AS content,
        CASE WHEN remarks IS NULL OR remarks IN ('nan', 'None') THEN '' ELSE remarks END AS remarks,
        CASE WHEN resp_person IS NULL OR resp_person IN ('nan', 'None') THEN '' ELSE resp_person END AS resp_person,
        CASE WHEN note_cat IS NULL OR note_cat IN ('nan', 'None') THEN '' ELSE note_cat END AS note_cat,
        coalesce(TRY_CAST(replace(amt, ',', '') AS DECIMAL(24,6)), 0) AS amt,
        coalesce(TRY_CAST(p.y || '-' || lpad(p.m, 2, '0') || '-' || lpad(p.d, 2, '0') AS DATE), DATE '1900-01-01')
            AS date
    FROM parsed
    WHERE major_cat IS NOT NULL
      AND regexp_replace(major_cat, '^[\s\pZ\x{0085}]+|[\s\pZ\x{0085}]+$', '', 'g') <> ''
)
SELECT * FROM clean WHERE day(date) = 1 AND date <> DATE '1900-01-01'
