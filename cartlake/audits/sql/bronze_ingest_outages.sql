WITH arrivals AS (
    SELECT min(ingestion_timestamp) AS arrived_at, floor(epoch(arrived_at) / 3600)::BIGINT AS hour
    FROM bronze_orders
    GROUP BY order_id
), profile AS (
    SELECT hour % 168 AS hour_of_week, count(*) AS orders FROM arrivals GROUP BY ALL
), typical AS (
    SELECT median(orders) / sum(orders) / 3600 AS scale
    FROM (SELECT count(*) AS orders FROM arrivals GROUP BY hour // 168)
), pauses AS (
    SELECT lag(resumed_at) OVER (ORDER BY resumed_at) AS silent_from, resumed_at, backlog_rows
    FROM (SELECT ingestion_timestamp AS resumed_at, count(*) AS backlog_rows FROM bronze_orders GROUP BY ALL)
    QUALIFY floor(epoch(resumed_at) / 300) > floor(epoch(silent_from) / 300) + 1
), silent_hours AS (
    SELECT *, unnest(range(since // 3600, until // 3600 + 1)) AS hour
    FROM (SELECT *, floor(epoch(silent_from))::BIGINT AS since, floor(epoch(resumed_at))::BIGINT AS until FROM pauses)
), measured AS (
    SELECT silent_from, resumed_at, backlog_rows,
        (SELECT count(*) FROM arrivals WHERE arrived_at = resumed_at) AS backlog_orders,
        sum(coalesce(orders, 0) * (least(until, hour * 3600 + 3600) - greatest(since, hour * 3600))) * scale
            AS expected_orders,
        (arg_max(coalesce(orders, 0), hour) + 1) * 10 * scale AS usual
    FROM typical, silent_hours LEFT JOIN profile ON hour_of_week = hour % 168
    GROUP BY silent_from, resumed_at, backlog_rows, scale
)
SELECT * EXCLUDE (usual, crowd),
    expected_orders + if(crowd > usual, crowd * ln(crowd / usual) - crowd + usual, 0) AS surprise,
    surprise > ln(count(*) OVER () / 0.01) AND crowd > 0 AS is_outage
FROM (SELECT *, backlog_orders - 1 AS crowd FROM measured)
