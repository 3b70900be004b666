"""Resolve free-text locations to known places."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postsift.functions.text import extract_place_name, folded, normalize_answer
from postsift.operators.columns import with_column_once
from postsift.operators.graphs import aggregate_ancestors
from postsift.operators.lookup import LookupTable


def population_desc_order() -> list[Column]:
    """Return struct fields that sort places by population descending (nulls last), then by id."""
    population = F.col("population")
    return [
        population.isNull().alias("uncounted"),
        (-population).alias("smallness"),
        F.col("place_id"),
    ]


def with_lineage(places: DataFrame) -> DataFrame:
    """Add each place's ``country``, its ``lineage`` (the ids from the place itself up to the root) and the
    lowercase names of its ``ancestors``."""
    forest = places.withColumnRenamed("parent_id", "parent").withColumns(
        {
            "node": F.col("place_id"),
            "value": F.array(F.struct("place_id", "place_name")),
        }
    )
    names = F.col("value.place_name")
    lineage_cols = {
        "country": F.element_at(names, -1),
        "lineage": F.col("value.place_id"),
        "ancestors": F.transform(
            F.slice(names, 2, F.size(names)), lambda name: F.lower(name)
        ),
    }
    return (
        aggregate_ancestors(forest, F.concat)
        .withColumns(lineage_cols)
        .drop("node", "value")
    )


class Gazetteer:
    """A hierarchy of places linked by ``parent_id``, indexed once for resolving locations.

    The ``places`` attribute holds the output of ``with_lineage``. Recurring jobs can save it and pass
    it back in to skip the hierarchy traversal.
    """

    def __init__(self, places: DataFrame):
        self.places = places if "lineage" in places.columns else with_lineage(places)
        fields = [
            "place_name",
            "kind",
            "latitude",
            "longitude",
            "country",
            "lineage",
            "ancestors",
        ]
        place = F.struct(*population_desc_order(), *fields)
        # Each collected list holds the places that share a name, so its size is independent of report volume.
        by_name = self.places.groupBy(F.lower("place_name").alias("_name"))
        self._namesakes = LookupTable(
            by_name.agg(F.sort_array(F.collect_list(place)).alias("_namesakes")),
            "_name",
        )

    def resolve(self, reports: DataFrame) -> DataFrame:
        """Resolve each row's ``location``, adding a ``place`` struct and the number of ``candidates``.

        The name before the first comma is looked up case-insensitively. Ambiguous names resolve to the
        place with the most ancestors named after that comma, with ties going to the most populous.
        """
        location = F.col("location")
        candidates = F.col("_namesakes")
        parts = F.split(location, ",")
        regions = F.transform(F.slice(parts, 2, F.size(parts)), folded)

        def with_sort_key(place: Column) -> Column:
            return F.struct(
                -F.size(F.array_intersect("_regions", place.ancestors)),
                place.alias("place"),
            )

        needs_regions = (F.size(candidates) > 1) & location.contains(",")
        best = F.when(
            needs_regions, F.array_min(F.transform(candidates, with_sort_key)).place
        ).otherwise(candidates[0])
        joined = self._namesakes.attach(
            reports.withColumn("_name", normalize_answer(extract_place_name(location)))
        )
        joined = with_column_once(joined, "_regions", F.when(needs_regions, regions))
        count = F.zeroifnull(F.array_size(candidates)).cast("bigint")
        return with_column_once(joined, "place", best).select(
            *reports.columns, count.alias("candidates"), "place"
        )

    def located(self, reports: DataFrame) -> DataFrame:
        """Return the reports whose location resolves, with the ``place`` struct flattened into columns."""
        return (
            self.resolve(reports)
            .filter(F.col("place").isNotNull())
            .select(*reports.columns, "place.*")
        )

    def positioned(self, reports: DataFrame) -> DataFrame:
        """Return the reports whose resolved place has both a latitude and a longitude."""
        return self.located(reports).dropna(subset=["latitude", "longitude"])
