-- Gaps and overlaps, found by listing every covered offset.
-- uses: landed_lines
WITH covered AS (
    SELECT topic, partition_id, start_offset + line_no - 1 AS place, count(*) AS n_files
    FROM landed_lines GROUP BY ALL
), findings AS (
    SELECT topic, partition_id, place + 1 AS first_offset,
           lead(place) OVER (PARTITION BY topic, partition_id ORDER BY place) - 1 AS last_offset, 'gap' AS finding
    FROM covered QUALIFY last_offset >= first_offset
    UNION ALL
    SELECT topic, partition_id, min(place), max(place), 'overlap'
    FROM (SELECT *, place - row_number() OVER (PARTITION BY topic, partition_id ORDER BY place) AS run
          FROM covered WHERE n_files > 1)
    GROUP BY topic, partition_id, run
)
SELECT *, last_offset - first_offset + 1 AS n_offsets FROM findings
