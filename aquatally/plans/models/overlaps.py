"""Connected components of the county-watershed overlap graph.

Within a component, the county total must equal the watershed total regardless of the allocation fractions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from aquatally.execution import materialize
from aquatally.operators.components import connected_components
from aquatally.plans.crosswalks import (
    WATERSHED_COUNTY_KEY,
    pad_irrigation_crosswalk_codes,
)
from aquatally.sources.tables import load_table


def group_by_overlap(huc_county: DataFrame) -> DataFrame:
    """Return (huc12, group_id, group_counties, group_watersheds); group_id is the group's smallest county ID.

    Each watershed is first contracted into the county with its smallest county ID, so connected components
    runs on the much smaller county graph. One group may cover most of the country, so watersheds are joined
    on county rather than group to avoid skew.
    """
    edges = (
        pad_irrigation_crosswalk_codes(huc_county)
        .select(*WATERSHED_COUNTY_KEY)
        .dropna()
        .distinct()
    )
    min_county_ids = edges.groupBy("huc12").agg(F.min("county_geoid").alias("home"))
    edges = materialize(edges.join(min_county_ids, "huc12"))
    components = connected_components(edges, "county_geoid", "home").withColumnRenamed(
        "node", "county_geoid"
    )
    counties = (
        edges.groupBy("county_geoid")
        .agg(expr("count_if(county_geoid = home) AS watersheds"))
        .join(components, "county_geoid", "left")
        .withColumn("group_id", coalesce("root", "county_geoid"))
    )
    group_sizes = counties.groupBy("group_id").agg(
        count("*").alias("group_counties"),
        F.sum("watersheds").alias("group_watersheds"),
    )
    return (
        edges.filter("county_geoid = home")
        .join(counties.join(group_sizes, "group_id"), "county_geoid")
        .select("huc12", "group_id", "group_counties", "group_watersheds")
    )


def watershed_county_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of counties and watersheds whose totals can be compared without apportioning."""
    return group_by_overlap(load_table(spark, data_dir, "huc_county"))
