WITH polls AS (
    SELECT DISTINCT hostid, collection_timestamp AS time,
        try_cast([i.lastvalue FOR i IN host_items IF i.name = 'Input Total Energy'][-1] AS DOUBLE) AS meter,
        coalesce(
            [i.lastvalue FOR i IN host_items IF i.name ILIKE '%system name%' AND i.lastvalue <> ''][-1], host_name
        ) AS name
    FROM monitor_polls WHERE group_name = 'pdu'
),
intervals AS (
    SELECT hostid, lag(time) OVER strip AS start, time, meter - lag(meter) OVER strip AS growth
    FROM polls WHERE isfinite(meter)
    WINDOW strip AS (PARTITION BY hostid ORDER BY time)
    QUALIFY growth >= 0
),
shares AS (
    SELECT hostid, day::DATE AS usage_date,
        (epoch_us(least(time, day + INTERVAL 1 DAY)) - epoch_us(greatest(start, day))) / 1e6 AS seconds,
        growth * seconds * 1e6 / (epoch_us(time) - epoch_us(start)) AS wh
    FROM (SELECT *, unnest(range(date_trunc('day', start), time, INTERVAL 1 DAY)) AS day FROM intervals)
),
strips AS (
    SELECT hostid, arg_max(name, time) AS pdu_name, string_split(pdu_name, '-') AS pieces FROM polls GROUP BY hostid
)
SELECT hostid, usage_date, pdu_name, CASE WHEN len(pieces) > 2 THEN pieces[1] END AS location,
    CASE WHEN len(pieces) > 2 THEN pieces[2] END AS rack_id,
    if(len(pieces) > 2, array_to_string(pieces[3:], '-'), pdu_name) AS pdu_index, count(time) AS polls,
    coalesce(sum(seconds), 0) AS metered_seconds, sum(wh) / 1000 AS energy_kwh,
    3600 * sum(wh) / sum(seconds) AS avg_watts
FROM (SELECT hostid, time::DATE AS usage_date, time FROM polls UNION ALL BY NAME FROM shares) JOIN strips USING (hostid)
GROUP BY ALL
