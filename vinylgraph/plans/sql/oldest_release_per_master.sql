-- Lowest-id release of each master among the distinct rows of read_releases_tsv,
-- over the view read_releases_tsv (the query of read_releases_tsv.sql).
WITH distinct_rows AS (
    SELECT DISTINCT release_id, master_id, title, artist_ids
    FROM read_releases_tsv
    WHERE master_id IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY master_id ORDER BY release_id, title, artist_ids
    ) AS rn
    FROM distinct_rows
)
SELECT master_id, release_id, title, artist_ids FROM ranked WHERE rn = 1
