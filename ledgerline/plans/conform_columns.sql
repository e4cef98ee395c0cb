-- Intercompany entries in the result layout.
SELECT co_abbr AS company, cp_abbr AS counterparty, major_cat, prim_subj, amt AS amount_text, date,
       CAST(NULL AS VARCHAR) AS diff_reason, id, class, content, remarks, resp_person, note_cat
FROM ic_entries
