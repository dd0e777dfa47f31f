-- uses: accepted_commands
WITH events AS (
    SELECT lower(courier) AS wallet, seq, ts, if(action = 'pick_up', 1, -1) AS change
    FROM accepted_commands WHERE action <> 'pay'
    UNION ALL
    SELECT lower(courier_address), NULL, NULL, count(*) FROM escrows WHERE state = 'InDelivery' GROUP BY 1
), loads AS (
    SELECT *, sum(change) OVER (PARTITION BY wallet ORDER BY seq NULLS FIRST) AS carried FROM events
)
SELECT wallet AS courier_address,
       sum(if(seq IS NULL, change, 0))::BIGINT AS opening_load,
       max(carried)::BIGINT AS peak_load,
       first(ts ORDER BY carried DESC, seq NULLS FIRST) AS peak_at,
       sum(change)::BIGINT AS closing_load
FROM loads
GROUP BY wallet
