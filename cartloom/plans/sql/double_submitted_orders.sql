WITH linked AS (
    SELECT *, lag(seq) OVER alike AS previous_seq,
           coalesce(epoch_us(ts) - lag(epoch_us(ts)) OVER alike <= 60e6, false) AS is_repeat
    FROM (SELECT DISTINCT seq, ts, lower(email) AS email, body FROM order_requests WHERE body IS NOT NULL)
    WINDOW alike AS (PARTITION BY email, body ORDER BY ts, seq)
), chained AS (
    SELECT *, count(*) FILTER (NOT is_repeat) OVER (PARTITION BY email, body ORDER BY ts, seq) AS chain_no FROM linked
)
SELECT seq, previous_seq, first_value(seq) OVER one_chain AS original_seq, row_number() OVER one_chain - 1 AS repeat_no
FROM chained
WINDOW one_chain AS (PARTITION BY email, body, chain_no ORDER BY ts, seq)
QUALIFY is_repeat
