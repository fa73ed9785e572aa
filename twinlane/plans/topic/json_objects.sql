-- Adds doc to the caller's texts: the text if it is one strict JSON object. DuckDB alone is more lenient.
SELECT *, CASE
    WHEN json_valid(text)
        AND regexp_matches(text, '^\s*\{')
        AND NOT regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
    THEN text END AS doc
FROM texts
