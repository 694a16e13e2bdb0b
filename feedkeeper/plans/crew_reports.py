"""Reports on crew members from the loaded roster: how their details changed, whether their legs join up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkeeper.functions import text as tx
from feedkeeper.operators.ordering import with_position
from feedkeeper.plans.load_jobs import crew_feed_batch_load, current_crew
from feedkeeper.sinks.store import written

#: The columns that describe the person rather than the duty.
PROFILE = ["org_code", "staff_code", "staff_name", "eng_surname", "eng_name", "license_no", "passport_code", "visa_code",
           "sex", "birthday", "nationality", "mobile_tel", "p_code"]


def profile_versions(roster: DataFrame) -> DataFrame:
    """Each member's successive profiles, with the message from which and until which each one held.

    Messages follow each other by number. If one number has several profiles
    for a member, the greatest counts. Rows without a member or an all-digit
    number are skipped. A profile that returns after another is a new version.
    """
    number = tx.digits_number(F.col("messagesequenceid"))
    profiles = roster.select("id_no", number.alias("number"), F.struct(*PROFILE).alias("profile")).where(
        "id_no IS NOT NULL AND number IS NOT NULL").groupBy("id_no", "number").agg(F.max("profile").alias("profile"))
    placed = written(with_position(profiles, ["id_no", "number"]), "profiles_in_order")
    before = placed.select((F.col("position") + 1).alias("position"), F.col("id_no").alias("_id"), F.col("profile").alias("_was"))
    first = placed.join(before, "position", "left").where("NOT (id_no <=> _id AND profile <=> _was)").select(
        "id_no", "number", "profile", F.col("position").alias("at"))
    # Every member's first message starts a version, so a version ends where the next one of the table starts.
    starts = written(with_position(first, ["at"]), "version_starts")
    following = starts.select((F.col("position") - 1).alias("position"), F.col("at").alias("_end"), F.col("id_no").alias("_id"),
                              F.col("number.value").alias("_number"))
    end = F.coalesce("_end", F.lit(placed.count() + 1))
    return starts.join(following, "position", "left").select(
        "id_no", F.col("number.value").alias("from_message"), F.when(F.col("_id") == F.col("id_no"), F.col("_number")).alias("until_message"),
        (end - F.col("at")).alias("messages"), "profile.*")


def crew_profile_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of each crew member's personal details in the loaded roster."""
    return profile_versions(crew_feed_batch_load(spark, tables_dir))


def transfers_needed(crew: DataFrame) -> DataFrame:
    """Members and dates whose legs can't be flown one after the other, in any order, without a transfer.

    Legs are arrows between airports, and a transfer joins two journeys. The
    fewest journeys that use every leg once follow from counting: each airport
    that is left more often than reached starts that many, and each group of
    connected airports where all are left as often as reached needs one.

    Rows without a date or an airport are skipped. What is collected is one
    member's distinct pairs of airports on one date.
    """
    day = ["id_no", "flight_date"]
    ends = ["departure_airport", "arrival_airport"]
    legs = crew.select(*day, "flight_id", "mm_leg_id", *ends).dropna(subset=[*day, *ends]).distinct()
    routes = written(legs.groupBy(*day, *ends).agg(F.count("*").alias("n")), "routes")
    airports = routes.select(*day, F.explode(F.expr(
        "array(struct(departure_airport AS airport, n AS more), struct(arrival_airport AS airport, -n AS more))"))).groupBy(
        *day, "col.airport").agg(F.sum("col.more").alias("more"))
    uneven = airports.groupBy(*day).agg(F.expr("sum(greatest(more, 0))").alias("starts"),
                                        F.expr("collect_list(if(more != 0, airport, NULL))").alias("uneven"))
    touching = "x -> arrays_overlap(x, route)"
    connected = (f"aggregate(routes, cast(array() AS array<array<string>>), (found, route) -> concat("
                 f"filter(found, x -> NOT arrays_overlap(x, route)), "
                 f"array(array_union(route, flatten(filter(found, {touching}))))))")
    days = routes.groupBy(*day).agg(F.sum("n").alias("legs"), F.expr(f"collect_list(array({', '.join(ends)}))").alias("routes"))
    rings = f"size(filter({connected}, x -> NOT arrays_overlap(x, uneven)))"
    return days.join(uneven, day).select(*day, "legs", F.expr(f"starts + {rings} - 1").alias("transfers")).where("transfers > 0")


def crew_transfers_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of the current crews whose legs of one date don't join up."""
    return transfers_needed(current_crew(crew_feed_batch_load(spark, tables_dir)))
