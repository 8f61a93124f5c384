"""Reference SQL of ``tapcube.plans.demand``, for checking it with DuckDB over the five raw inputs."""

from __future__ import annotations

from tapcube.plans.queries_sql import UNIFIED_COLUMNS, UNIFIED_TAPS_ALL_DAYS

_POSITION = (
    "status_var = 'S' AND p_latitude_flo BETWEEN -90 AND 90 AND p_longitude_flo BETWEEN -180 AND 180 "
    "AND NOT (p_latitude_flo = 0 AND p_longitude_flo = 0)"
)

# Every boarding beside every station; the nearest one is picked by rank.
LOCATED_BOARDINGS = f"""
WITH places AS (
  SELECT shelter_name_var, avg(p_latitude_flo) AS lat, avg(p_longitude_flo) AS lon FROM (
    SELECT DISTINCT shelter_name_var, p_latitude_flo, p_longitude_flo FROM station_taps
    WHERE {_POSITION} AND shelter_name_var IN (SELECT shelter_name_var FROM shelter_corridors))
  GROUP BY 1),
boardings AS (
  SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT * EXCLUDE (insert_on_dtm) FROM bus_taps WHERE {_POSITION} AND gate_in_boo AND waktu_transaksi IS NOT NULL)),
distances AS (
  SELECT b.n, b.waktu_transaksi, b.card_number_var, p.shelter_name_var, 2 * 6371000 * asin(sqrt(least(1.0,
    pow(sin(radians(p.lat - b.p_latitude_flo) / 2), 2)
    + cos(radians(b.p_latitude_flo)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - b.p_longitude_flo) / 2), 2)))) AS metres
  FROM boardings b CROSS JOIN places p)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY n ORDER BY metres, shelter_name_var) = 1
"""

BUS_BOARDINGS_BY_NEAREST_STATION = f"""
SELECT CAST(waktu_transaksi AS DATE), shelter_name_var, count(*), count(DISTINCT card_number_var), avg(metres)
FROM ({LOCATED_BOARDINGS}) GROUP BY 1, 2
"""

STATION_TRIPS_BY_DAY = """
WITH taps AS (
  SELECT DISTINCT waktu_transaksi AS t, card_number_var AS card, gate_in_boo AS entry, shelter_name_var AS station FROM station_taps
  WHERE status_var = 'S' AND waktu_transaksi IS NOT NULL AND card_number_var IS NOT NULL AND gate_in_boo IS NOT NULL),
pairs AS (
  SELECT *, lead(t) OVER w AS next_t, lead(entry) OVER w AS next_entry, lead(station) OVER w AS next_station FROM taps
  WINDOW w AS (PARTITION BY card, CAST(t AS DATE) ORDER BY t, entry, station NULLS FIRST))
SELECT CAST(t AS DATE), station, next_station, count(*), count(DISTINCT card), avg(epoch_us(next_t) - epoch_us(t)) / 6e7
FROM pairs WHERE entry AND NOT next_entry GROUP BY 1, 2, 3
"""

BUS_TRIPS_BY_DAY = f"""
WITH chain AS (
  SELECT DISTINCT 0 AS kind, waktu_transaksi AS t, card_number_var AS card, shelter_name_var AS station FROM ({LOCATED_BOARDINGS}) WHERE card_number_var IS NOT NULL
  UNION ALL
  SELECT DISTINCT 1, waktu_transaksi, card_number_var, shelter_name_var FROM station_taps
  WHERE status_var = 'S' AND gate_in_boo AND waktu_transaksi IS NOT NULL AND card_number_var IS NOT NULL AND shelter_name_var IS NOT NULL),
rides AS (
  SELECT *, count(*) OVER (PARTITION BY card, CAST(t AS DATE)) AS n,
    coalesce(lead(station) OVER w, first_value(station) OVER w) AS next_station FROM chain
  WINDOW w AS (PARTITION BY card, CAST(t AS DATE) ORDER BY t, kind, station))
SELECT CAST(t AS DATE), station, next_station, count(*), count(DISTINCT card) FROM rides WHERE kind = 0 AND n > 1 GROUP BY 1, 2, 3
"""

_ONE_ROUTE = ", ".join(c for c in UNIFIED_COLUMNS.split(", ") if c not in ("route_code", "route_name"))
_ONE_INGESTION = _ONE_ROUTE.replace("insert_on_dtm, ", "")

REVENUE_OVERCOUNT_BY_DAY = f"""
WITH u AS ({UNIFIED_TAPS_ALL_DAYS}),
amounts AS (
  SELECT waktu_transaksi, transaction_source, 1 AS level, fare_int FROM u
  UNION ALL SELECT waktu_transaksi, transaction_source, 2, fare_int FROM (SELECT DISTINCT {_ONE_ROUTE} FROM u)
  UNION ALL SELECT waktu_transaksi, transaction_source, 3, fare_int FROM (SELECT DISTINCT {_ONE_INGESTION} FROM u)),
totals AS (
  SELECT waktu_transaksi, transaction_source, CAST(coalesce(sum(fare_int) FILTER (level = 1), 0) AS BIGINT) AS reported,
    CAST(coalesce(sum(fare_int) FILTER (level = 2), 0) AS BIGINT) AS single, CAST(coalesce(sum(fare_int) FILTER (level = 3), 0) AS BIGINT) AS charged
  FROM amounts GROUP BY 1, 2)
SELECT waktu_transaksi, transaction_source, reported, reported - single, single - charged, charged FROM totals
"""

REPORT_COMPLETENESS_BY_RUN = f"""
WITH u AS ({UNIFIED_TAPS_ALL_DAYS}),
runs AS (SELECT DISTINCT waktu_transaksi, waktu_transaksi + CAST(i AS INTEGER) AS run_date FROM u, range(1, 8) AS r(i)),
seen AS (
  SELECT r.waktu_transaksi, r.run_date, count(DISTINCT card_number_var) AS riders, coalesce(sum(fare_int), 0) AS amount
  FROM runs r LEFT JOIN u ON u.waktu_transaksi = r.waktu_transaksi
    AND (insert_on_dtm IS NULL OR insert_on_dtm <= strftime(r.run_date, '%Y-%m-%d') || ' 07:00:00')
  GROUP BY 1, 2),
whole AS (SELECT waktu_transaksi, count(DISTINCT card_number_var) AS riders, coalesce(sum(fare_int), 0) AS amount FROM u GROUP BY 1)
SELECT s.waktu_transaksi, s.run_date, s.riders, CAST(s.amount AS BIGINT), w.riders - s.riders, CAST(w.amount - s.amount AS BIGINT)
FROM seen s JOIN whole w USING (waktu_transaksi)
"""

_SPLITS = {
    "total": (), "card_type": ("card_type_var",), "route": ("route_code", "route_name"), "fare": ("fare_int",),
}


def _split(name: str, own: tuple[str, ...], directed: bool) -> str:
    columns = ("card_type_var", "route_code", "route_name", "fare_int", "gate_in_boo")
    own = (*own, "gate_in_boo") if directed else own
    shown = ", ".join(c if c in own else f"NULL AS {c}" for c in columns)
    return (
        f"SELECT period, period_start, '{name}' AS split, {directed} AS by_direction, {shown}, count(DISTINCT card_number_var), CAST(sum(u.fare_int) AS BIGINT) "
        f"FROM periods u GROUP BY {', '.join(('period', 'period_start', *(f'u.{c}' for c in own)))}"
    )


FARE_CUBE_BY_PERIOD = (
    f"WITH u AS ({UNIFIED_TAPS_ALL_DAYS}), periods AS (SELECT 'day' AS period, waktu_transaksi AS period_start, * FROM u "
    "UNION ALL SELECT 'week', CAST(date_trunc('week', waktu_transaksi) AS DATE), * FROM u "
    "UNION ALL SELECT 'month', CAST(date_trunc('month', waktu_transaksi) AS DATE), * FROM u) "
    + " UNION ALL ".join(_split(name, own, directed) for name, own in _SPLITS.items() for directed in (False, True))
)
