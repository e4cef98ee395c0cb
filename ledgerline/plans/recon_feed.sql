-- Feed rows whose date text parses to the 1st of a month, id dropped, note category cleared.
WITH parsed AS (
    SELECT *,
           TRY_CAST(
               regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$', 1)
               || '-' || lpad(regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$', 2), 2, '0')
               || '-' || lpad(regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?$', 3), 2, '0')
               AS DATE) AS parsed_date
    FROM ic_entries
)
SELECT co_abbr, cp_abbr, major_cat, prim_subj, class, content, remarks, resp_person,
       CAST(NULL AS VARCHAR) AS note_cat, amt, date
FROM parsed
WHERE parsed_date IS NOT NULL AND day(parsed_date) = 1 AND parsed_date <> DATE '1900-01-01'
