-- Line edits per branch in consecutive intervals of a recent range of time.
WITH ranged AS (
    SELECT
        *,
        CAST(:now AS TIMESTAMP_NTZ) - INTERVAL 1 MINUTE * :minutes_start AS range_start,
        CAST(:now AS TIMESTAMP_NTZ) - INTERVAL 1 MINUTE * :minutes_end AS range_end,
        INTERVAL 1 MINUTE * :interval_minutes AS step
    FROM {line_changes}
),
per_line AS (
    SELECT
        range_start + step * ((changed_at - range_start) DIV step) AS interval_start,
        rtrim(company) AS company,
        rtrim(division) AS division,
        rtrim(branch) AS branch,
        rtrim(invoice) AS invoice,
        segment,
        rtrim(line_type) AS line_type,
        seq,
        count(DISTINCT change_id) AS changes
    FROM ranged
    WHERE changed_at >= range_start AND changed_at < range_end
    GROUP BY ALL
)
SELECT
    interval_start,
    branch,
    sum(changes) AS changes,
    count(*) AS lines,
    sum(if(line_type = 'T', changes, 0)) AS trade_changes
FROM per_line
GROUP BY interval_start, branch
