"""Shared SQL fragments for the reference SQL of the queries.

The reference SQL states independently, in DuckDB's dialect over the raw
tables registered under their own names, what a query returns.  Tests run it
and compare with the Spark result.  These fragments build the canonical trip
rows the same way the Spark readers do.
"""

from __future__ import annotations


def canonical_trips_sql(where: str = "TRUE", keep: tuple[str, ...] = (), repeats: bool = True) -> str:
    """Both fleets in canonical form; ``where`` filters the raw rows.

    Raw columns named in ``keep`` follow ``source_file``.  Without ``repeats``,
    raw rows that agree in every column count once.
    """
    extra = "".join(f", {c}" for c in keep)
    parts = []
    for fleet, p in (("yellow", "tpep"), ("green", "lpep")):
        parts.append(
            f"""SELECT CAST(split_part(source_file, '/', 1) AS INTEGER) AS source_year,
       '{fleet}' AS taxi_type,
       CAST(VendorID AS BIGINT) AS vendor_id,
       {p}_pickup_datetime AS pickup_time,
       {p}_dropoff_datetime AS dropoff_time,
       CAST(PULocationID AS BIGINT) AS pickup_loc,
       CAST(DOLocationID AS BIGINT) AS dropoff_loc,
       CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(fare_amount AS DOUBLE) AS fare,
       CAST(total_amount AS DOUBLE) AS total_amount,
       COALESCE(CAST(congestion_surcharge AS DOUBLE), 0.0) AS congestion_surcharge,
       source_file{extra}
FROM {f"{fleet}_trips" if repeats else f"(SELECT DISTINCT * FROM {fleet}_trips) d"} WHERE {where}"""
        )
    return "\nUNION ALL\n".join(parts)


# Zone ids of the tolled area.
TOLL_ZONE_SQL = "SELECT CAST(LocationID AS BIGINT) AS zone_id FROM taxi_zones WHERE in_toll_zone"

# Duration, speed and ghost label columns over a canonical relation.
METRICS_SQL = """date_diff('minute', pickup_time, dropoff_time) AS duration_min,
       CASE WHEN date_diff('minute', pickup_time, dropoff_time) IS NULL OR trip_distance IS NULL THEN NULL
            WHEN date_diff('minute', pickup_time, dropoff_time) > 0
            THEN trip_distance * 60 / date_diff('minute', pickup_time, dropoff_time)
            ELSE 0.0 END AS speed_mph"""

# The same for the ghost audit, where a trip of no whole minute has speed 0 whatever its distance.
AUDIT_METRICS_SQL = """date_diff('minute', pickup_time, dropoff_time) AS duration_min,
       CASE WHEN date_diff('minute', pickup_time, dropoff_time) <= 0 THEN 0.0
            ELSE trip_distance * 60 / date_diff('minute', pickup_time, dropoff_time) END AS speed_mph"""

FLAG_SQL = """CASE WHEN trip_distance * 60 / greatest(CAST(date_diff('minute', pickup_time, dropoff_time) AS DOUBLE), 0.1) > 65 THEN 'Impossible Physics'
            WHEN date_diff('minute', pickup_time, dropoff_time) < 1 AND fare > 20 THEN 'Teleporter'
            WHEN trip_distance = 0 AND fare > 0 THEN 'Stationary Ride'
            ELSE 'OK' END AS fraud_flag"""
