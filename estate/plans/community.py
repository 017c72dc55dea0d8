"""Residents, community events and guest visits.

Attendance rows are distinct (person, event) pairs; a person or a visit
repeated as exact copies counts once.  One large event or one busy host may
hold a large share of rows, so counts per event or per host are partial
aggregates, and event-level tables (one row per event) are joined to the
attendance rather than the other way round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate.functions.rules import month_start, seconds_of_day
from estate.operators.components import connected_components, star_edges
from estate.operators.ranking import rank_desc
from estate.plans.common import Tables, attendances, bounded_by, people, visits


def event_attendance(t: Tables) -> DataFrame:
    """Event attendance report: each attendance with attendee, apartment, event and organizer name."""
    persons = people(t, ["person_name", "apartment_no"])
    residents = persons.join(t["apartment"].select("apartment_no"), "apartment_no", "left_semi")
    organizers = persons.select(F.col("person_id").alias("organizer_id"), F.col("person_name").alias("organizer_name"))
    events = t["community_event"].select("event_id", "event_name", "event_date", "location", "organizer_id")
    # at most one row per event row: broadcast behind the event table's size check, so a
    # popular event never makes one task of the attendance shuffle
    events = bounded_by(events.join(organizers, "organizer_id"), t["community_event"])
    return (attendances(t).join(residents, "person_id").join(events, "event_id")
            .select("person_id", F.col("person_name").alias("attendee_name"), "apartment_no", "event_name",
                    "event_date", "location", "organizer_name"))


def counted_attendances(t: Tables) -> DataFrame:
    """Distinct (person, event) pairs whose person and event both exist."""
    a = attendances(t)
    a = a.join(t["community_event"].select("event_id"), "event_id", "left_semi")
    return a.join(t["person"].select("person_id").distinct(), "person_id", "left_semi")


def event_headcount(t: Tables) -> DataFrame:
    """Every event with its number of distinct known attendees, 0 if none."""
    per = counted_attendances(t).groupBy("event_id").agg(F.count(F.lit(1)).alias("attendees"))
    return (t["community_event"].select("event_id", "event_name", "event_date")
            .join(per, "event_id", "left")
            .select("event_id", "event_name", "event_date", F.coalesce("attendees", F.lit(0)).alias("attendees")))


def organizer_activity(t: Tables) -> DataFrame:
    """Per organizing resident: events organized, total attendance and distinct people reached."""
    ev = t["community_event"].select("event_id", "organizer_id")
    org = people(t, ["person_name"]).select(F.col("person_id").alias("organizer_id"),
                                            F.col("person_name").alias("organizer_name"))
    ev = ev.join(org, "organizer_id")
    organized = ev.groupBy("organizer_id", "organizer_name").agg(F.count(F.lit(1)).alias("events_organized"))
    reached = counted_attendances(t).join(ev, "event_id").groupBy("organizer_id").agg(
        F.count(F.lit(1)).alias("total_attendance"), F.count_distinct("person_id").alias("distinct_attendees"))
    return organized.join(reached, "organizer_id", "left").select(
        "organizer_id", "organizer_name", "events_organized",
        F.coalesce("total_attendance", F.lit(0)).alias("total_attendance"),
        F.coalesce("distinct_attendees", F.lit(0)).alias("distinct_attendees"))


def event_calendar(t: Tables) -> DataFrame:
    """Per calendar month of events: events held, attendances and distinct attendees."""
    ev = t["community_event"].select("event_id", month_start("event_date").alias("event_month"))
    held = ev.groupBy("event_month").agg(F.count(F.lit(1)).alias("events"))
    att = counted_attendances(t).join(ev, "event_id").groupBy("event_month").agg(
        F.count(F.lit(1)).alias("attendances"), F.count_distinct("person_id").alias("distinct_attendees"))
    return held.join(att, "event_month", "left").select(
        "event_month", "events", F.coalesce("attendances", F.lit(0)).alias("attendances"),
        F.coalesce("distinct_attendees", F.lit(0)).alias("distinct_attendees"))


def event_apartment_reach(t: Tables) -> DataFrame:
    """Per event: distinct apartments and buildings of its attendees."""
    res = people(t, ["apartment_no"]).join(t["apartment"].select("apartment_no", "building_id"), "apartment_no")
    a = attendances(t).join(t["community_event"].select("event_id"), "event_id", "left_semi")
    return a.join(res, "person_id").groupBy("event_id").agg(
        F.count_distinct("apartment_no").alias("apartments"), F.count_distinct("building_id").alias("buildings"))


def event_location_conflicts(t: Tables, gap_seconds: int = 7200) -> DataFrame:
    """Pairs of events at the same location and day starting less than `gap_seconds` apart.

    A band join: start times are bucketed into windows of `gap_seconds`; two
    events closer than the gap sit in the same or adjacent buckets, so each
    event meets only the events of its own and the two neighbouring buckets
    instead of every event of the same place and day.
    """
    ev = (t["community_event"].select("event_id", "location", "event_date", "event_time")
          .withColumn("_s", seconds_of_day("event_time")).filter(F.col("_s").isNotNull())
          .withColumn("_b", F.floor(F.col("_s") / gap_seconds)))
    a = ev.select(*[F.col(c).alias(f"a_{c}") for c in ev.columns])
    b = ev.select(*[F.col(c).alias(f"b_{c}") for c in ev.columns]).withColumn(
        "b_k", F.explode(F.array(F.col("b__b") - 1, F.col("b__b"), F.col("b__b") + 1)))
    pairs = a.join(b, (F.col("a_location") == F.col("b_location")) & (F.col("a_event_date") == F.col("b_event_date"))
                   & (F.col("a__b") == F.col("b_k")))
    pairs = pairs.filter((F.col("a_event_id") < F.col("b_event_id"))
                         & (F.abs(F.col("a__s") - F.col("b__s")) < gap_seconds))
    return pairs.select(F.col("a_event_id").alias("event_id_a"), F.col("b_event_id").alias("event_id_b"),
                        F.col("a_location").alias("location"), F.col("a_event_date").alias("event_date"),
                        F.col("a_event_time").alias("time_a"), F.col("b_event_time").alias("time_b")).distinct()


def resident_engagement(t: Tables) -> DataFrame:
    """Per resident: events attended, events organized and guests hosted (zeros where none)."""
    p = t["person"].select("person_id").distinct()
    att = (attendances(t).join(t["community_event"].select("event_id"), "event_id", "left_semi")
           .groupBy("person_id").agg(F.count(F.lit(1)).alias("events_attended")))
    org = (t["community_event"].groupBy(F.col("organizer_id").alias("person_id"))
           .agg(F.count(F.lit(1)).alias("events_organized")))
    hosted = visits(t, ["person_id"]).groupBy("person_id").agg(F.count(F.lit(1)).alias("guests_hosted"))
    out = p.join(att, "person_id", "left").join(org, "person_id", "left").join(hosted, "person_id", "left")
    return out.select("person_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                     for c in ["events_attended", "events_organized", "guests_hosted"]])


def guest_visits_per_resident(t: Tables) -> DataFrame:
    """Per resident: visits received with first and last visit time."""
    p = t["person"].select("person_id").distinct()
    v = visits(t, ["person_id", "visited_at"]).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("visits"), F.min("visited_at").alias("first_visit"),
        F.max("visited_at").alias("last_visit"))
    return p.join(v, "person_id", "left").select(
        "person_id", F.coalesce("visits", F.lit(0)).alias("visits"), "first_visit", "last_visit")


def host_buildings(t: Tables) -> DataFrame:
    """person_id -> building_id through the person's apartment (exact matches only)."""
    return people(t, ["apartment_no"]).join(t["apartment"].select("apartment_no", "building_id"),
                                            "apartment_no").select("person_id", "building_id")


def guest_visits_by_building_day(t: Tables) -> DataFrame:
    """Guest visits per building and calendar day, through each host's apartment."""
    v = visits(t, ["person_id", "visited_at"]).filter(F.col("visited_at").isNotNull())
    per = v.groupBy("person_id", F.to_date("visited_at").alias("visit_date")).agg(F.count(F.lit(1)).alias("n"))
    return per.join(host_buildings(t), "person_id").groupBy("building_id", "visit_date").agg(
        F.sum("n").alias("visits"))


def guest_peak_hours(t: Tables) -> DataFrame:
    """Guest visits by weekday (1 = Monday) and hour of day."""
    v = visits(t, ["visited_at"]).filter(F.col("visited_at").isNotNull())
    return v.groupBy((F.weekday("visited_at") + 1).alias("weekday"), F.hour("visited_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"))


def top_hosts(t: Tables, k: int = 10) -> DataFrame:
    """The residents receiving the most guest visits, ties at the cut kept."""
    v = visits(t, ["person_id"]).groupBy("person_id").agg(F.count(F.lit(1)).alias("visits"))
    v = v.join(people(t, ["person_name"]), "person_id")
    ranked = rank_desc(v, "visits", name="visit_rank")
    return ranked.filter(F.col("visit_rank") <= k).select("person_id", "person_name", "visits", "visit_rank")


def resident_identity_clusters(t: Tables) -> DataFrame:
    """Residents linked through an identical phone or SSN, directly or through others.

    Each shared phone or SSN links its holders to the smallest person holding it
    (a star, never all pairs); connected components then merge the stars.
    """
    p = people(t, ["phone", "ssn"])
    edges = star_edges(p, "person_id", "phone").unionByName(star_edges(p, "person_id", "ssn"))
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("cluster_id"), "cluster_size")


def attendance_communities(t: Tables, min_shared: int = 2) -> DataFrame:
    """Communities of residents who attended at least `min_shared` events together, linked transitively.

    Two people share at least two events exactly when some pair of events is
    attended by both.  Each person therefore emits the pairs of events they
    attended; everyone holding one event pair is linked to the smallest of them
    (a star), and connected components merge the stars.  The work grows with
    the number of events per person, never with the audience of one event.
    """
    if min_shared != 2:
        raise ValueError("only min_shared=2 is supported")
    a = counted_attendances(t)
    evs = a.groupBy("person_id").agg(F.sort_array(F.collect_set("event_id")).alias("evs"))
    evs = evs.filter(F.size("evs") >= 2)
    pairs = evs.select("person_id", F.posexplode("evs").alias("i", "e1"), "evs").select(
        "person_id", "e1", F.explode(F.slice("evs", F.col("i") + 2, F.lit(1 << 30))).alias("e2"))
    keyed = pairs.select("person_id", F.struct("e1", "e2").alias("pair"))
    comp = connected_components(star_edges(keyed, "person_id", "pair"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("community_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("person_id"), F.col("component").alias("community_id"), "community_size")
