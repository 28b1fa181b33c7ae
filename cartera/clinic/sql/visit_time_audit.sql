WITH timed AS (
    SELECT *,
           regexp_extract(visit_time, '^ *([0-9]{1,2}):([0-5][0-9]) *$', ['h', 'm']) AS parts,
           TRY_CAST(parts['h'] AS INTEGER) * 60 + TRY_CAST(parts['m'] AS INTEGER) AS minutes
    FROM voucher
)
SELECT year(issued_at) AS issue_year,
       CASE WHEN coalesce(trim(visit_time, ' '), '') = '' THEN 'missing'
            WHEN minutes IS NULL OR minutes >= 24 * 60 THEN 'invalid'
            WHEN minutes > 17 * 60 + 15 THEN 'late'
            ELSE 'regular' END AS clock_class,
       coalesce(visit_time > '17:15', false) AS passes_text,
       count(*) AS voucher_rows,
       coalesce(sum(cost), 0)::BIGINT AS total_cost
FROM timed
GROUP BY ALL
