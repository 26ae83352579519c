"""What station records tell about presence: load, commuting, silent stations and shared audiences."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import seconds_of_day
from millrace.reports.mobility import MAX_GAP_SECONDS
from millrace.scratch import keep
from millrace.sources.lines import distinct_lines
from millrace.sources.stations import DEFAULT_BOUNDS, accepted_records

# Records are ordered within buckets of this length; see ``station_stays``.
BUCKET_SECONDS = 3600


def station_stays(records: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS,
                  max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """``(day, imsi, slot, station, arrived, left)``: every single stay that
    ``mobility.dwell_time`` adds up, in seconds of the day, the end excluded.

    A subscriber's records are ordered within one hour at a time.  The last
    record of an hour runs to the first one of the next hour with records, or
    to the end of the slot; these ends come from one row for each hour.
    """
    keys = ["day", "imsi", "slot"]
    rows = accepted_records(records, None, bounds).select(
        *keys, "slot_end", "source", "station", seconds_of_day("ts").alias("arrived")
    ).withColumn("bucket", F.floor(F.col("arrived") / BUCKET_SECONDS))
    inside = Window.partitionBy(*keys, "bucket").orderBy("arrived", "source", "station")
    rows = keep(rows.withColumn("left", F.lead("arrived").over(inside)), "positions")
    last = rows.where("left IS NULL").drop("left")
    first = rows.groupBy(*keys, "bucket").agg(F.min("arrived").alias("first"))
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("bucket"))
    first = first.select(*keys, "bucket", following.alias("left"))
    last = last.join(first, [*keys, "bucket"]).withColumn("left", F.coalesce("left", F.col("slot_end") * 3600))
    columns = [*keys, "station", "arrived", F.col("left").cast("bigint").alias("left")]
    stays = rows.where("left IS NOT NULL").select(*columns).union(last.select(*columns))
    return stays.where((F.col("left") - F.col("arrived")).between(1, max_gap_seconds))


def station_peak_load(stays: DataFrame) -> DataFrame:
    """``(day, station, peak_users, peak_at)``: the most subscribers present at one
    moment, and the first moment when so many were.

    Arrivals and departures are first summed up for each second, so a station's
    day has at most 86,400 changes to run through, whatever its traffic.
    """
    change = F.explode(F.array(
        F.struct(F.col("arrived").alias("second"), F.lit(1).alias("users")),
        F.struct(F.col("left").alias("second"), F.lit(-1).alias("users")),
    ))
    changes = stays.select("day", "station", change.alias("_c")).groupBy("day", "station", "_c.second").agg(
        F.sum("_c.users").alias("users")
    )
    present = F.sum("users").over(Window.partitionBy("day", "station").orderBy("second"))
    peak = changes.withColumn("users", present).groupBy("day", "station").agg(
        F.max(F.struct("users", (-F.col("second")).alias("before"))).alias("_peak")
    )
    moment = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("_peak.before"))
    return peak.select("day", "station", F.col("_peak.users").alias("peak_users"), moment.alias("peak_at"))


def home_work_flows(dwell: DataFrame, home_slot: str = "00-07", work_slot: str = "07-17") -> DataFrame:
    """``(home_station, work_station, subscribers)``: subscribers by the station
    where they spend most time at night and the one where they spend most in
    working hours, over all days; ties go to the smaller station.

    Those without dwell time in one of the slots are not counted.
    """
    sums = dwell.where(F.col("slot").isin(home_slot, work_slot)).groupBy("imsi", "slot", "station").agg(
        F.sum("seconds").alias("seconds")
    )
    longest = F.struct((-F.col("seconds")).alias("order"), "station")
    best = sums.groupBy("imsi").agg(*[
        F.min(F.when(F.col("slot") == slot, longest)).alias(name)
        for slot, name in ((home_slot, "home"), (work_slot, "work"))
    ]).where("home IS NOT NULL AND work IS NOT NULL")
    return best.groupBy(F.col("home.station").alias("home_station"), F.col("work.station").alias("work_station")).agg(
        F.count(F.lit(1)).alias("subscribers")
    )


def station_silences(records: DataFrame) -> DataFrame:
    """``(station, records, median_pause, longest_pause, silent_from, silent_until)``:
    the longest time each station recorded nothing beside its usual pause, in seconds.

    Every record begins a pause until the station's next one; the last pause
    ends with the latest record of all stations, so one that went silent for
    good shows up.  Of equally long pauses the earliest counts.

    Records of one second are counted together and ordered within one day at a
    time; a day's last pause runs to the first record of the station's next day.
    """
    rows = distinct_lines(
        records.where("n_fields >= 5 AND ts IS NOT NULL").select("file_name", "offset", "station", "ts")
    )
    day = F.unix_date(F.to_date("ts"))
    seconds = keep(
        rows.select("station", day.alias("day"), (day.cast("bigint") * 86400 + seconds_of_day("ts")).alias("begin"))
        .groupBy("station", "day", "begin").agg(F.count(F.lit(1)).alias("n")),
        "seconds",
    )
    first = seconds.groupBy("station", "day").agg(F.min("begin").alias("first"))
    following = F.lead("first").over(Window.partitionBy("station").orderBy("day"))
    first = first.select("station", "day", F.coalesce(following, seconds.select(F.max("begin")).scalar()).alias("next_day"))
    inside = F.lead("begin").over(Window.partitionBy("station", "day").orderBy("begin"))
    pauses = seconds.withColumn("end", inside).join(first, ["station", "day"]).select(
        "station", "n", "begin", (F.coalesce("end", "next_day") - F.col("begin")).alias("pause")
    )
    # All records of a second but one are followed by another at once.
    counted = F.explode(F.array(
        F.struct(F.col("pause"), F.lit(1).cast("bigint").alias("times")),
        F.struct(F.lit(0).cast("bigint").alias("pause"), (F.col("n") - 1).alias("times")),
    ))
    found = pauses.select("station", "begin", counted.alias("_p")).groupBy("station").agg(
        F.sum("_p.times").alias("records"),
        F.percentile("_p.pause", F.lit(0.5), F.col("_p.times")).alias("median_pause"),
        F.max(F.struct("_p.pause", (-F.col("begin")).alias("before"))).alias("_longest"),
    )

    def moment(seconds: Column) -> Column:
        return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)

    longest, begin = F.col("_longest.pause"), -F.col("_longest.before")
    return found.select(
        "station", "records", "median_pause", longest.alias("longest_pause"),
        moment(begin).alias("silent_from"), moment(begin + longest).alias("silent_until"),
    )


def site_audience_overlap(records: DataFrame) -> DataFrame:
    """``(site_a, site_b, common_users, users_a, users_b, similarity)``: pairs of web
    sites with subscribers in common, ``site_a`` first in code point order.

    A site is a URL up to its first slash, letters A-Z taken as a-z; how often a
    subscriber visits it does not matter.  ``similarity`` is the share of common
    users among those of either site.  Subscribers with the same sites are
    counted together, so their pairs are made once.
    """
    site = F.translate(F.substring_index("url", "/", 1), string.ascii_uppercase, string.ascii_lowercase)
    visits = records.where("source = 'NET' AND n_fields = 5").select("imsi", site.alias("site")).distinct()
    audiences = visits.groupBy("imsi").agg(F.array_sort(F.collect_list("site")).alias("sites"))
    audiences = keep(audiences.groupBy("sites").agg(F.count(F.lit(1)).alias("users")), "audiences")
    one = audiences.select("sites", "users", F.posexplode("sites").alias("at", "site_a"))
    users = keep(one.groupBy(F.col("site_a").alias("site")).agg(F.sum("users").alias("users")), "site-users")
    later = F.explode(F.slice("sites", F.col("at") + 2, F.size("sites")))
    common = one.select("site_a", later.alias("site_b"), "users").groupBy("site_a", "site_b").agg(
        F.sum("users").alias("common_users")
    )
    both = common.join(users.toDF("site_a", "users_a"), "site_a").join(users.toDF("site_b", "users_b"), "site_b")
    either = F.col("users_a") + F.col("users_b") - F.col("common_users")
    return both.select(
        "site_a", "site_b", "common_users", "users_a", "users_b", (F.col("common_users") / either).alias("similarity")
    )
