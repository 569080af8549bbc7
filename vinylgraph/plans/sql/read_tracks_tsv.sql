-- Numbered tracks of the tracks file, over the view track_lines.
WITH split AS (
    SELECT line_no,
           string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
    FROM track_lines
),
numbered AS (
    SELECT line_no, f, len(f) AS nf,
           row_number() OVER (ORDER BY line_no) - 1 AS track_id
    FROM split
    WHERE len(f) >= 3
),
typed AS (
    SELECT track_id, f, nf,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS release_id,
           CASE WHEN regexp_replace(f[2], ',+$', '') = '' THEN []::BIGINT[]
                ELSE list_transform(string_split(regexp_replace(f[2], ',+$', ''), ','),
                     lambda p: CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END)
           END AS artist_ids,
           CASE WHEN nf < 4 OR regexp_replace(f[4], ',+$', '') = '' THEN NULL
                ELSE list_transform(string_split(regexp_replace(f[4], ',+$', ''), ','),
                     lambda p: CASE WHEN regexp_full_match(p, '[+-]?[0-9]+') THEN TRY_CAST(p AS BIGINT) END)
           END AS remixer_pieces
    FROM numbered
),
checked AS (
    SELECT *,
           remixer_pieces IS NOT NULL
               AND list_bool_and(list_transform(remixer_pieces, lambda x: x IS NOT NULL)) AS has_remixers
    FROM typed
)
SELECT track_id,
       [release_id] AS release_ids,
       artist_ids,
       CASE WHEN has_remixers THEN f[3] ELSE array_to_string(f[3:], ' ') END AS title,
       CASE WHEN has_remixers THEN remixer_pieces ELSE []::BIGINT[] END AS remixer_ids
FROM checked
WHERE release_id IS NOT NULL
  AND len(artist_ids) > 0
  AND list_bool_and(list_transform(artist_ids, lambda x: x IS NOT NULL))
