"""Memoised access to every pipeline layer over one folder of raw tables.

`Layers(spark, base_dir)` builds each layer's DataFrame on first access and
reuses the same object afterwards, so a job that needs, say, staged venues
in three places shares one sub-plan (and one exchange, via exchange reuse).

`Layers.shared(spark, base_dir)` returns one instance per (session, folder,
as-of date) whose intermediate layers are materialised when first computed:
written as Parquet under the shared checkpoint folder and read back, like
intermediate models materialised as tables. Every later job in the session
reads the staged, matched and scored layers from files -- with column
pruning, pushed filters and a short lineage -- instead of recomputing them,
and a lost executor costs only the files it was writing. When a raw file has
changed, the next call starts afresh and releases the layers of the old state;
results that were not read by then must be asked for again. `release()` forgets
the materialised layers and deletes the folders this instance wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from venuescope.plans import resolution, rollups, staging
from venuescope.settings import DEFAULT_AS_OF
from venuescope.sources.tables import RawTables


_SHARED: dict[tuple, "Layers"] = {}

# layers materialised by shared instances (each is read by several jobs)
MATERIALISED = {
    "venues", "inspections", "cases", "stops", "city2_matches", "rollup", "aggregates", "nearest_stops",
    "scores", "dimension", "fact", "gold", "places", "search_ready", "resolved_requests", "request_areas",
    "recommendations", "hybrid", "reviews", "zone_assignment", "user_stops", "description_idf", "venue_vectors",
}


def file_state(spark: SparkSession, folder: str) -> int:
    """A number that changes with the names, sizes and times of the files in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files, seen = path.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(path, True), set()
    while files.hasNext():
        file = files.next()
        seen.add((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hash(frozenset(seen))


class Layers:
    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, materialise: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.as_of = as_of
        self.materialise = materialise
        self.state: int | None = None
        self.raw = RawTables(spark, base_dir)
        self._written: set[str] = set()
        self._paths: list[str] = []

    @classmethod
    def shared(cls, spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> "Layers":
        key, state = (spark.sparkContext.applicationId, base_dir.rstrip("/"), as_of), file_state(spark, base_dir)
        if key in _SHARED and _SHARED[key].state != state:
            _SHARED[key].release()
        if key not in _SHARED:
            _SHARED[key] = cls(spark, base_dir, as_of, materialise=True)
            _SHARED[key].state = state
        return _SHARED[key]

    def release(self) -> None:
        for name in list(self._written):
            self.__dict__.pop(name, None)
        self._written.clear()
        jvm = self.spark._jvm
        for path in self._paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(p, True)
        self._paths.clear()
        for k in [k for k, v in _SHARED.items() if v is self]:
            del _SHARED[k]

    def __getattribute__(self, name: str):
        value = object.__getattribute__(self, name)
        if (
            name in MATERIALISED
            and object.__getattribute__(self, "materialise")
            and name not in object.__getattribute__(self, "_written")
            and isinstance(value, DataFrame)
        ):
            from venuescope.session import scratch_path

            spark = object.__getattribute__(self, "spark")
            path = scratch_path(spark, f"layer-{name}")
            value.write.mode("overwrite").parquet(path)
            object.__getattribute__(self, "_paths").append(path)
            value = spark.read.parquet(path)
            self.__dict__[name] = value
            object.__getattribute__(self, "_written").add(name)
        return value

    # staging
    @cached_property
    def venues(self) -> DataFrame:
        return staging.stage_restaurants(self.raw.restaurants)

    @cached_property
    def open_venues(self) -> DataFrame:
        return staging.open_restaurants(self.venues)

    @cached_property
    def inspections(self) -> DataFrame:
        return staging.stage_health_inspections(self.raw.health_inspections, self.as_of)

    @cached_property
    def cases(self) -> DataFrame:
        return staging.stage_sanitary_cases(self.raw.sanitary_cases, self.as_of)

    @cached_property
    def stops(self) -> DataFrame:
        return staging.stage_transit_stops(self.raw.transit_stops)

    @cached_property
    def routes(self) -> DataFrame:
        return staging.stage_transit_routes(self.raw.transit_routes)

    # resolution
    @cached_property
    def city1_matches(self) -> DataFrame:
        return resolution.match_health_inspections(self.venues, self.inspections, self.as_of)

    @cached_property
    def city2_matches(self) -> DataFrame:
        return resolution.match_sanitary_cases(self.venues, self.cases)

    @cached_property
    def unified(self) -> DataFrame:
        return resolution.unified_inspections(self.venues, self.inspections, self.city2_matches, self.as_of)

    # rollups
    @cached_property
    def rollup(self) -> DataFrame:
        from venuescope.plans.evidence import rollup_by_evidence

        return rollup_by_evidence(self.open_venues, self.inspections, self.city2_matches, self.as_of)

    @cached_property
    def aggregates(self) -> DataFrame:
        return rollups.with_categories(self.open_venues, self.rollup)

    @cached_property
    def transit(self) -> DataFrame:
        return rollups.transit_access(self.open_venues, self.stops)

    @cached_property
    def nearest_stops(self) -> DataFrame:
        return rollups.search_nearest_stops(self.open_venues, self.stops)

    @cached_property
    def scores(self) -> DataFrame:
        return rollups.restaurant_scores(self.open_venues, self.aggregates, self.nearest_stops)

    # marts
    @cached_property
    def dimension(self) -> DataFrame:
        from venuescope.plans import marts

        return marts.restaurant_dimension(self.venues, self.scores, self.aggregates)

    @cached_property
    def fact(self) -> DataFrame:
        from venuescope.plans import marts

        return marts.recommendations_fact(self.dimension, self.as_of)

    @cached_property
    def gold(self) -> DataFrame:
        from venuescope.plans import marts

        return marts.gold_master(self.open_venues, self.scores, self.aggregates, self.nearest_stops)

    @cached_property
    def places(self) -> DataFrame:
        from venuescope.plans import marts

        return marts.place_details_target(self.raw.place_details)

    @cached_property
    def search_ready(self) -> DataFrame:
        """Search-ready venues; carries private _lat/_lng/_rating columns."""
        from venuescope.plans import marts

        return marts.search_ready_venues(self.gold, self.places)

    # requests
    @cached_property
    def resolved_requests(self) -> DataFrame:
        from venuescope.plans import requests as rq

        req = self.raw.search_requests
        return rq.resolve_requests(req, rq.parse_request_json(req))

    @cached_property
    def request_areas(self) -> DataFrame:
        from venuescope.plans import requests as rq

        return rq.locate_request_area(self.resolved_requests, self.raw.search_areas)

    # reviews and zones
    @cached_property
    def reviews(self) -> DataFrame:
        from venuescope.plans import reviews as rv

        return rv.normalise_reviews(self.raw.reviews)

    @cached_property
    def zone_assignment(self) -> DataFrame:
        from venuescope.plans import reports

        return reports.assign_search_zone(self.venues, self.raw.search_areas)

    @cached_property
    def user_stops(self) -> DataFrame:
        from venuescope.plans import spatial_reports as sr

        return sr.nearest_stops_to_users(self.raw.search_requests, self.stops)

    # search
    @cached_property
    def recommendations(self) -> DataFrame:
        from venuescope.plans import search

        return search.attribute_recommend(self.resolved_requests, self.search_ready)

    @cached_property
    def description_idf(self) -> DataFrame:
        from venuescope.plans import semantic

        return semantic.description_idf(semantic.description_counts(self.gold))

    @cached_property
    def venue_vectors(self) -> DataFrame:
        from venuescope.plans import semantic

        return semantic.venue_vectors(semantic.description_counts(self.gold), self.description_idf)

    @cached_property
    def hybrid(self) -> DataFrame:
        from venuescope.plans import semantic

        return semantic.hybrid_semantic_search(
            self.raw.search_requests, self.resolved_requests, self.gold, self.venue_vectors, self.description_idf
        )
