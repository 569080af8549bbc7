-- Lines the three readers drop, with the reason, over the views artist_lines,
-- release_lines and track_lines.
WITH art AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM artist_lines
),
rel AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM release_lines
),
trk AS (
    SELECT line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM track_lines
)
SELECT 'artist_lines' AS file, line_no,
       CASE WHEN len(f) < 2 THEN 'fields' ELSE 'bad_id' END AS reason
FROM art
WHERE len(f) < 2 OR TRY_CAST(f[1] AS BIGINT) IS NULL OR NOT regexp_full_match(f[1], '[+-]?[0-9]+')
UNION ALL
SELECT 'release_lines', line_no,
       CASE WHEN len(f) <> 4 THEN 'fields' ELSE 'bad_id' END
FROM rel
WHERE len(f) <> 4
   OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
   OR (f[2] <> '' AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL))
   OR (regexp_replace(f[4], ',+$', '') <> '' AND NOT list_bool_and(list_transform(
           string_split(regexp_replace(f[4], ',+$', ''), ','),
           lambda p: regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL)))
UNION ALL
SELECT 'track_lines', line_no,
       CASE WHEN len(f) < 3 THEN 'fields' ELSE 'bad_id' END
FROM trk
WHERE len(f) < 3
   OR NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL
   OR regexp_replace(f[2], ',+$', '') = ''
   OR NOT list_bool_and(list_transform(
           string_split(regexp_replace(f[2], ',+$', ''), ','),
           lambda p: regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))
