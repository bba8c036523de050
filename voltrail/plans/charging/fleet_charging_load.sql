-- Hourly charging. The most sessions at once are always under way at an instant when one of them enters the hour.
WITH timed AS (
    SELECT epoch_us(start_time) AS starts, epoch_us(end_time) AS ends, greatest(kwh_added, 0) AS kwh,
           unnest(range(starts - starts % 3600000000, ends, 3600000000)) AS hour_begins
    FROM (${charging_sessions})
), shares AS MATERIALIZED (
    SELECT hour_begins, greatest(starts, hour_begins) AS enters, least(ends, hour_begins + 3600000000) AS leaves,
           kwh * (leaves - enters) / (ends - starts) AS kwh
    FROM timed
)
SELECT timezone('UTC', make_timestamp(hour_begins)) AS hour_start,
       count(*) AS session_count,
       max((
           SELECT count(*) FROM shares other
           WHERE other.hour_begins = one.hour_begins AND other.enters <= one.enters AND one.enters < other.leaves
       )) AS peak_concurrent,
       sum(kwh) AS kwh
FROM shares one
GROUP BY hour_begins
