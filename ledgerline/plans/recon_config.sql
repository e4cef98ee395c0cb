-- The account alias lookup with a missing alias as empty text.
SELECT DISTINCT account, coalesce(alias, '') AS alias FROM account_aliases
