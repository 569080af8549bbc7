-- Releases lines of exactly four fields with valid ids, over the view release_lines.
WITH split AS (
    SELECT line_no,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM release_lines
),
typed AS (
    SELECT line_no,
           len(f) AS nf,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS release_id,
           f[2] = '' AS no_master,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS master_id,
           f[3] AS title,
           CASE WHEN regexp_replace(f[4], ',+$', '') = '' THEN []::BIGINT[]
                ELSE list_transform(string_split(regexp_replace(f[4], ',+$', ''), ','),
                     lambda p: CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END)
           END AS artist_ids
    FROM split
)
SELECT release_id, master_id, title, artist_ids
FROM typed
WHERE nf = 4
  AND release_id IS NOT NULL
  AND (no_master OR master_id IS NOT NULL)
  AND list_bool_and(list_transform(artist_ids, lambda x: x IS NOT NULL)) IS NOT FALSE
