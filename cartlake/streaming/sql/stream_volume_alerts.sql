WITH counted AS (
    SELECT date_trunc('hour', sent_utc) AS window_start, count(*) AS messages FROM message_events GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 HOUR)) AS window_start
    FROM counted
), judged AS (
    SELECT window_start, coalesce(counted.messages, 0) AS messages,
        sum(coalesce(counted.messages, 0)) OVER week_before AS earlier
    FROM hours LEFT JOIN counted USING (window_start)
    WINDOW week_before AS (
        PARTITION BY hour(window_start) ORDER BY window_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER week_before = 7
)
SELECT window_start, messages, earlier / 7 AS baseline,
    CASE
        WHEN messages >= 20 AND 7 * messages > 3 * earlier THEN 'spike'
        WHEN baseline >= 20 AND 21 * messages < earlier THEN 'drop'
    END AS alert
FROM judged
WHERE alert IS NOT NULL
