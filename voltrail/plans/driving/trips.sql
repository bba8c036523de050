-- The trips, read off the lists of their drives and charges.
WITH listed AS (
    SELECT vehicle_id, trip_id, trip_km, trip_kwh, trip_soc_drop,
           min(start_time) AS departs, max(end_time) AS arrives,
           list(struct_pack(
               segment_id, start_time, end_time, duration_minutes, distance_km, start_soc, end_soc, kwh_consumed,
               start_latitude, start_longitude, start_city, start_country,
               end_latitude, end_longitude, end_city, end_country, avg_external_temp, start_altitude, end_altitude
           ) ORDER BY segment_id) AS segments
    FROM (${driving_segments})
    JOIN (${segment_endpoints}) USING (vehicle_id, segment_id)
    JOIN (${segment_energy}) USING (vehicle_id, segment_id, distance_km)
    GROUP BY ALL
), charges AS (${charging_sessions}),
with_charges AS (
    SELECT *, (
        SELECT list(struct_pack(
            session_id, start_time, end_time, duration_minutes, start_soc, end_soc, kwh_added,
            max_charging_power, charging_type, city, country
        ) ORDER BY session_id)
        FROM charges
        WHERE charges.vehicle_id = listed.vehicle_id AND start_time BETWEEN departs AND arrives
    ) AS charge_sessions
    FROM listed
)
SELECT vehicle_id, trip_id, departs AS start_time, arrives AS end_time,
       (epoch_us(arrives) - epoch_us(departs)) // 60000000 AS total_duration_minutes,
       list_sum([s.duration_minutes FOR s IN segments])::BIGINT AS driving_duration_minutes,
       trip_km AS distance_km,
       segments[1].start_soc AS start_soc, segments[-1].end_soc AS end_soc,
       trip_kwh AS kwh_consumed,
       trip_soc_drop < 4 AS is_consumption_estimated,
       list_avg([s.avg_external_temp FOR s IN segments]) AS avg_external_temp,
       segments[1].start_latitude AS start_latitude, segments[1].start_longitude AS start_longitude,
       segments[-1].end_latitude AS end_latitude, segments[-1].end_longitude AS end_longitude,
       segments[1].start_altitude AS start_altitude, segments[-1].end_altitude AS end_altitude,
       segments[1].start_city AS start_city, segments[1].start_country AS start_country,
       segments[-1].end_city AS end_city, segments[-1].end_country AS end_country,
       len(segments) AS segment_count,
       segments,
       coalesce(list_sum([c.duration_minutes FOR c IN charge_sessions]), 0)::BIGINT AS charging_duration_minutes,
       greatest(total_duration_minutes - driving_duration_minutes - charging_duration_minutes, 0) AS parked_duration_minutes,
       charge_sessions
FROM with_charges
