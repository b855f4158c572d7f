"""Daily rebuild of every layer, in dependency order, resumable.

Each layer is written as a Parquet table under `<root>/<layer>` and marked
done with a `<root>/_done/<layer>` marker written after the table. Later
layers read the written tables, not the lazy plans, so each layer's lineage
starts at its inputs' files. A restart skips layers whose marker exists and
continues with the unfinished ones. Layers whose inputs are all written are
built concurrently (Spark runs jobs from several threads side by side), so
independent branches -- the staging tables, the two matchers and transit
access -- overlap instead of queueing.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuescope.operators.incremental import path_exists
from venuescope.plans import loads, marts, resolution, rollups, semantic, staging
from venuescope.plans.reviews import normalise_reviews
from venuescope.settings import DEFAULT_AS_OF
from venuescope.sources.tables import RawTables

LAYERS = [
    "stage_restaurants", "stage_health_inspections", "stage_sanitary_cases", "stage_transit_stops",
    "stage_transit_routes", "place_details_loaded", "reviews_normalised", "match_health_inspections",
    "match_sanitary_cases", "unify_inspections", "inspection_aggregates", "transit_access", "restaurant_scores",
    "restaurant_dimension", "recommendations_fact", "gold_master", "safety_dashboard", "search_ready_venues",
    "bronze_venues", "feature_store", "description_embeddings",
]


# upstream layers of each layer
DEPENDS_ON = {
    "match_health_inspections": ["stage_restaurants", "stage_health_inspections"],
    "match_sanitary_cases": ["stage_restaurants", "stage_sanitary_cases"],
    "unify_inspections": ["match_health_inspections", "match_sanitary_cases"],
    "inspection_aggregates": ["stage_restaurants", "unify_inspections"],
    "transit_access": ["stage_restaurants", "stage_transit_stops"],
    "restaurant_scores": ["stage_restaurants", "inspection_aggregates", "transit_access"],
    "restaurant_dimension": ["stage_restaurants", "restaurant_scores", "inspection_aggregates"],
    "recommendations_fact": ["restaurant_dimension"],
    "gold_master": ["stage_restaurants", "restaurant_scores", "inspection_aggregates", "transit_access"],
    "safety_dashboard": ["restaurant_dimension", "inspection_aggregates"],
    "search_ready_venues": ["gold_master", "place_details_loaded"],
    "feature_store": ["restaurant_dimension", "stage_restaurants", "recommendations_fact"],
    "description_embeddings": ["gold_master"],
}


def _builders(raw: RawTables, t, as_of: dt.date):
    def open_venues():
        return staging.open_restaurants(t("stage_restaurants"))

    def embeddings():
        counts = semantic.description_counts(t("gold_master"))
        return semantic.description_embeddings(t("gold_master"), semantic.venue_vectors(counts, semantic.description_idf(counts)))

    return {
        "stage_restaurants": lambda: staging.stage_restaurants(raw.restaurants),
        "stage_health_inspections": lambda: staging.stage_health_inspections(raw.health_inspections, as_of),
        "stage_sanitary_cases": lambda: staging.stage_sanitary_cases(raw.sanitary_cases, as_of),
        "stage_transit_stops": lambda: staging.stage_transit_stops(raw.transit_stops),
        "stage_transit_routes": lambda: staging.stage_transit_routes(raw.transit_routes),
        "place_details_loaded": lambda: marts.place_details_target(raw.place_details),
        "reviews_normalised": lambda: normalise_reviews(raw.reviews),
        "match_health_inspections": lambda: resolution.match_health_inspections(
            t("stage_restaurants"), t("stage_health_inspections"), as_of
        ),
        "match_sanitary_cases": lambda: resolution.match_sanitary_cases(t("stage_restaurants"), t("stage_sanitary_cases")),
        "unify_inspections": lambda: resolution.unify_inspections(t("match_health_inspections"), t("match_sanitary_cases")),
        "inspection_aggregates": lambda: rollups.inspection_aggregates(open_venues(), t("unify_inspections")),
        "transit_access": lambda: rollups.transit_access(open_venues(), t("stage_transit_stops")),
        "restaurant_scores": lambda: rollups.restaurant_scores(
            open_venues(), t("inspection_aggregates"), t("transit_access")
        ),
        "restaurant_dimension": lambda: marts.restaurant_dimension(
            t("stage_restaurants"), t("restaurant_scores"), t("inspection_aggregates")
        ),
        "recommendations_fact": lambda: marts.recommendations_fact(t("restaurant_dimension"), as_of).select(*marts.FACT_COLUMNS),
        "gold_master": lambda: marts.gold_master(
            open_venues(), t("restaurant_scores"), t("inspection_aggregates"), t("transit_access")
        ),
        "safety_dashboard": lambda: marts.safety_dashboard(t("restaurant_dimension"), t("inspection_aggregates")),
        "search_ready_venues": lambda: marts.search_ready_venues(t("gold_master"), t("place_details_loaded")),
        "bronze_venues": lambda: loads.first_sightings(raw.search_pages),
        "feature_store": lambda: marts.feature_store(t("restaurant_dimension"), t("stage_restaurants"), t("recommendations_fact"), as_of),
        "description_embeddings": embeddings,
    }


def daily_refresh(
    spark: SparkSession, base_dir: str, root: str, as_of: dt.date = DEFAULT_AS_OF, parallelism: int = 4
) -> DataFrame:
    """Build (or resume building) every layer under `root`; returns one row per
    layer: (layer, position, rows, resumed) where `position` is the layer's
    place in dependency order and `resumed` marks layers found complete from
    an earlier run."""
    raw = RawTables(spark, base_dir)

    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{root}/{name}")

    builders = _builders(raw, t, as_of)
    resumed = {name: path_exists(spark, f"{root}/_done/{name}") for name in LAYERS}
    done = {name for name, r in resumed.items() if r}

    def build(name: str) -> str:
        builders[name]().write.mode("overwrite").parquet(f"{root}/{name}")
        spark.createDataFrame([(name,)], "layer string").write.mode("overwrite").json(f"{root}/_done/{name}")
        return name

    pending = [n for n in LAYERS if n not in done]
    running: dict = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        while pending or running:
            ready = [n for n in pending if all(d in done for d in DEPENDS_ON.get(n, []))]
            for n in ready:
                pending.remove(n)
                running[pool.submit(build, n)] = n
            finished, _ = wait(list(running), return_when=FIRST_COMPLETED)
            for fut in finished:
                done.add(fut.result())
                del running[fut]
    report = [(name, pos, t(name).count(), resumed[name]) for pos, name in enumerate(LAYERS, start=1)]
    return spark.createDataFrame(report, "layer string, position int, rows long, resumed boolean")
