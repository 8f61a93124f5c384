"""What the daily reports' revenue is made of, when it came in, and what it adds up to over longer periods."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcube import schemas
from tapcube.operators.taps import matched_taps
from tapcube.sources.inputs import TapInputs

DAY = schemas.DAY_COLUMN
_ROUTE = ("route_code", "route_name")


def revenue_overcount(inputs: TapInputs) -> DataFrame:
    """Per day and channel, the reported fares, and how much of them repeats a fare already counted.

    A fare repeats when its tap has several routes, or when it was ingested again
    with another ingestion time.  Both levels come from one chain of groupings:
    routes of a tap, then ingestions of a tap, then the day.
    """
    columns = [c for c in schemas.UNIFIED_TAPS.fieldNames() if c not in _ROUTE]
    routes = matched_taps(inputs).groupBy(*columns).agg(F.size(F.collect_set(F.struct(*_ROUTE))).alias("routes"))
    taps = routes.groupBy(*(c for c in columns if c != "insert_on_dtm")).agg(F.sum("routes").alias("routes"), F.count(F.lit(1)).alias("ingestions"))
    fare = F.coalesce("fare_int", F.lit(0))
    totals = taps.groupBy(DAY, "transaction_source").agg(
        F.sum(fare * F.col("routes")).alias("reported_amount"), F.sum(fare * F.col("ingestions")).alias("single"), F.sum(fare).alias("charged_amount")
    )
    return totals.select(
        DAY, "transaction_source", "reported_amount",
        (F.col("reported_amount") - F.col("single")).alias("several_routes_amount"),
        (F.col("single") - F.col("charged_amount")).alias("reingested_amount"),
        "charged_amount",
    )


def report_completeness(unified: DataFrame, runs: int = 7, run_time: str = "07:00:00") -> DataFrame:
    """Riders and fares of each day that were in at each of the ``runs`` mornings after it, and those still missing.

    A row is in once its ingestion time, compared as text, is reached; without
    one it always was.  A card counts from its first row on.
    """
    arrived = F.coalesce("insert_on_dtm", F.lit(""))
    first_run = F.lit(1) + sum(
        ((arrived > F.concat(F.date_add(DAY, i).cast("string"), F.lit(f" {run_time}"))).cast("int") for i in range(1, runs + 1)), F.lit(0)
    )
    numbers = range(1, runs + 1)
    fare = F.coalesce("fare_int", F.lit(0))
    cards = unified.select(DAY, "card_number_var", fare.alias("fare"), first_run.alias("run")).groupBy(DAY, "card_number_var").agg(
        F.min("run").alias("run"), F.sum("fare").alias("fare"), *(F.sum(F.when(F.col("run") <= i, F.col("fare")).otherwise(0)).alias(f"fare{i}") for i in numbers)
    )
    is_card = F.col("card_number_var").isNotNull()
    days = cards.groupBy(DAY).agg(
        F.count_if(is_card).alias("riders"), F.sum("fare").alias("fare"),
        F.array(*(
            F.struct(F.lit(i).alias("run"), F.count_if(is_card & (F.col("run") <= i)).alias("riders"), F.sum(f"fare{i}").alias("fare")) for i in numbers
        )).alias("runs"),
    )
    return days.select(DAY, "riders", "fare", F.explode("runs").alias("at")).select(
        DAY, F.date_add(DAY, F.col("at.run")).alias("run_date"),
        F.col("at.riders").alias("jumlah_pelanggan"), F.col("at.fare").alias("jumlah_amount"),
        (F.col("riders") - F.col("at.riders")).alias("missing_pelanggan"), (F.col("fare") - F.col("at.fare")).alias("missing_amount"),
    )


_SPLITS = {"total": (), "card_type": ("card_type_var",), "route": _ROUTE, "fare": ("fare_int",)}


def fare_cube_by_period(unified: DataFrame) -> DataFrame:
    """Exact riders and fares per day, week and month: in total, by card type, by route and by fare.

    Each split is given once over both directions and once for each of them.  Rows are merged
    per card and day, and then dealt to tasks by card.  A task so sees all days of its cards, and
    tells by itself how many riders it adds to each group; only these numbers are moved again.
    """
    keys, card, fare = ["card_type_var", *_ROUTE, "fare_int", "gate_in_boo"], F.col("card_number_var"), F.col("fare")
    # taps without a card are few rows once they are merged
    days = unified.select(DAY, *keys, card, F.col("fare_int").alias("fare")).groupBy(DAY, *keys, card).agg(F.sum("fare").alias("fare")).repartition(card)
    gate, kinds = F.col("gate_in_boo"), {f.name: f.dataType for f in schemas.UNIFIED_TAPS.fields}
    sides = {"both": F.lit(True), "entry": gate.eqNullSafe(True), "exit": gate.eqNullSafe(False), "unknown": gate.isNull()}
    directions = {"both": None, "entry": True, "exit": False, "unknown": None}
    parts = []
    for period, start in (("day", F.col(DAY)), ("week", F.trunc(DAY, "week")), ("month", F.trunc(DAY, "month"))):
        for split, own in _SPLITS.items():
            cards = days.groupBy(start.alias("period_start"), *own, card).agg(
                *(F.max(on).alias(f"on_{s}") for s, on in sides.items()), *(F.sum(F.when(on, fare)).alias(f"fare_{s}") for s, on in sides.items())
            )
            groups = cards.groupBy("period_start", *own).agg(F.array(*(
                F.struct(
                    F.lit(s != "both").alias("by_direction"), F.lit(directions[s]).cast("boolean").alias("gate_in_boo"), F.max(f"on_{s}").alias("present"),
                    F.count(F.when(F.col(f"on_{s}"), card)).alias("jumlah_pelanggan"), F.sum(f"fare_{s}").alias("jumlah_amount"),
                ) for s in sides
            )).alias("sides"))
            parts.append(groups.select("*", F.explode("sides").alias("side")).where("side.present").select(
                F.lit(period).alias("period"), "period_start", F.lit(split).alias("split"), "side.by_direction",
                *(F.col(k) if k in own else F.lit(None).cast(kinds[k]).alias(k) for k in keys[:-1]), "side.gate_in_boo", "side.jumlah_pelanggan", "side.jumlah_amount",
            ))
    return reduce(DataFrame.unionByName, parts)
