"""Schemas and table names of the fare-card data model.

Column names are those of the source system (Indonesian): *waktu transaksi* is
the transaction time, *halte* a station, *realisasi* the route a bus actually
ran, *tarif* the fare, *jumlah pelanggan* the rider count and *jumlah amount*
the fare total.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw lookups as delivered.
ROUTE_LOOKUP = _struct(("route_code", StringType()), ("route_name", StringType()))
BUS_ASSIGNMENTS_RAW = _struct(
    ("tanggal_realisasi", StringType()),
    ("bus_body_no", StringType()),
    ("rute_realisasi", StringType()),
)
SHELTER_CORRIDORS_RAW = _struct(
    ("shelter_name_var", StringType()),
    ("corridor_code", LongType()),
    ("corridor_name", StringType()),
)

# Staged lookups: assignment day parsed, corridor code as text.
BUS_ASSIGNMENTS = _struct(
    ("tanggal_realisasi", DateType()),
    ("bus_body_no", StringType()),
    ("rute_realisasi", StringType()),
)
SHELTER_CORRIDORS = _struct(
    ("shelter_name_var", StringType()),
    ("corridor_code", StringType()),
    ("corridor_name", StringType()),
)

_TAP_MEASURES = (
    ("card_number_var", LongType()),
    ("card_type_var", StringType()),
    ("balance_before_int", LongType()),
    ("fare_int", LongType()),
    ("balance_after_int", LongType()),
    ("transcode_txt", StringType()),
    ("gate_in_boo", BooleanType()),
    ("p_latitude_flo", DoubleType()),
    ("p_longitude_flo", DoubleType()),
    ("status_var", StringType()),
    ("free_service_boo", BooleanType()),
    ("insert_on_dtm", StringType()),
)

# Staged taps: the two channels differ only in their two location columns.
BUS_TAPS = _struct(
    ("uuid", StringType()),
    ("waktu_transaksi", TimestampNTZType()),
    ("armada_id_var", StringType()),
    ("no_body_var", StringType()),
    *_TAP_MEASURES,
)
STATION_TAPS = _struct(
    ("uuid", StringType()),
    ("waktu_transaksi", TimestampNTZType()),
    ("shelter_name_var", StringType()),
    ("terminal_name_var", StringType()),
    *_TAP_MEASURES,
)

COORDINATE = DecimalType(18, 15)

# The unified fact table: one row per successful tap and matched route.
UNIFIED_TAPS = _struct(
    ("uuid", StringType()),
    ("waktu_transaksi", DateType()),
    ("armada_id_var", StringType()),
    ("no_body_var", StringType()),
    ("shelter_name_var", StringType()),
    ("terminal_name_var", StringType()),
    ("card_number_var", LongType()),
    ("card_type_var", StringType()),
    ("balance_before_int", LongType()),
    ("fare_int", LongType()),
    ("balance_after_int", LongType()),
    ("transcode_txt", StringType()),
    ("gate_in_boo", BooleanType()),
    ("p_latitude_flo", COORDINATE),
    ("p_longitude_flo", COORDINATE),
    ("status_var", StringType()),
    ("free_service_boo", BooleanType()),
    ("insert_on_dtm", StringType()),
    ("route_code", StringType()),
    ("route_name", StringType()),
    ("transaction_source", StringType()),
)

_MEASURES = (("jumlah_pelanggan", LongType()), ("jumlah_amount", LongType()))

CARD_TYPE_REPORT = _struct(
    ("waktu_transaksi", DateType()),
    ("card_type_var", StringType()),
    ("gate_in_boo", BooleanType()),
    *_MEASURES,
)
ROUTE_REPORT = _struct(
    ("waktu_transaksi", DateType()),
    ("route_code", StringType()),
    ("route_name", StringType()),
    ("gate_in_boo", BooleanType()),
    *_MEASURES,
)
FARE_REPORT = _struct(
    ("waktu_transaksi", DateType()),
    ("fare_int", LongType()),
    ("gate_in_boo", BooleanType()),
    *_MEASURES,
)

# Summary returned by the jobs that write tables.
TABLE_DAY_SUMMARY = _struct(
    ("table_name", StringType()),
    ("waktu_transaksi", DateType()),
    ("row_count", LongType()),
    ("jumlah_amount", LongType()),
)

DAY_COLUMN = "waktu_transaksi"
BUS_SOURCE = "BUS"
STATION_SOURCE = "HALTE"
SUCCESS_STATUS = "S"

# Logical table names: namespace, table.
STAGING = "staging"
CUBE = "cube"
ROUTES_TABLE = (STAGING, "dummy_routes")
ASSIGNMENTS_TABLE = (STAGING, "dummy_realisasi_bus")
SHELTERS_TABLE = (STAGING, "dummy_shelter_corridor")
BUS_TAPS_TABLE = (STAGING, "dummy_transaksi_bus")
STATION_TAPS_TABLE = (STAGING, "dummy_transaksi_halte")
QUARANTINE_TABLE = (STAGING, "tap_quarantine")
UNIFIED_TABLE = (STAGING, "dummy_union_transaksi")
CARD_TYPE_TABLE = (CUBE, "dummy_agg_by_card_type")
ROUTE_TABLE = (CUBE, "dummy_agg_by_route")
FARE_TABLE = (CUBE, "dummy_agg_by_tarif")

# The day-partitioned tables, with their schema and the column summed in job
# summaries.
DAY_TABLES = {
    UNIFIED_TABLE: (UNIFIED_TAPS, "fare_int"),
    CARD_TYPE_TABLE: (CARD_TYPE_REPORT, "jumlah_amount"),
    ROUTE_TABLE: (ROUTE_REPORT, "jumlah_amount"),
    FARE_TABLE: (FARE_REPORT, "jumlah_amount"),
}
REPORT_TABLES = (CARD_TYPE_TABLE, ROUTE_TABLE, FARE_TABLE)


def logical_name(table: tuple[str, str]) -> str:
    """``namespace.table`` as users and job summaries name it."""
    return f"{table[0]}.{table[1]}"
