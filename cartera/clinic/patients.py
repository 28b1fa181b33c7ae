"""Patient roster formatting and entity resolution for duplicate patient records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    to_date,
    trim,
    upper,
)

from cartera.functions.dates import age_years
from cartera.functions.formats import national_id, format_numeric_date
from cartera.functions.text import empty_to_null, full_name, title_case
from cartera.operators.graph import connected_components
from cartera.operators.skew import salted_join


def patient_roster(patients: DataFrame, *, as_of: datetime) -> DataFrame:
    """Return each patient's formatted national ID, name, birth date and age, sorted by ID."""
    return patients.orderBy("patient_id").select(
        "patient_id",
        national_id("patient_id").alias("national_id"),
        title_case(full_name()).alias("patient_name"),
        format_numeric_date("born_at").alias("birth_date"),
        age_years("born_at", as_of).alias("age"),
    )


def cluster_duplicate_patients(patients: DataFrame) -> DataFrame:
    """Return each patient with the ID (lowest patient ID) and size of its duplicate cluster.

    Two records match if they share a birth date, given name and at least one surname, ignoring
    case and leading or trailing spaces. Clusters are the connected components of these matches.

    To avoid pairwise comparisons, each record is linked only to the lowest ID for each of its
    match keys. This yields the same components with at most two edges per record.
    """
    match_key = ["born_on", "given_name", "surname"]
    surnames = array_distinct(
        array(_normalize_name("surname"), _normalize_name("second_surname"))
    )
    keyed = patients.select(
        "patient_id",
        to_date("born_at").alias("born_on"),
        _normalize_name("given_name").alias("given_name"),
        explode(surnames).alias("surname"),
    ).dropna()
    duplicate_keys = (
        keyed.groupBy(*match_key)
        .agg(F.min("patient_id").alias("least_id"), count("*").alias("records"))
        .filter("records > 1")
    )
    edges = salted_join(keyed, duplicate_keys, match_key).select(
        "patient_id", "least_id"
    )

    non_roots = connected_components(edges).toDF("patient_id", "cluster_id")
    cluster_sizes = non_roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    roots = cluster_sizes.withColumn("patient_id", col("cluster_id"))
    clustered = salted_join(non_roots, cluster_sizes, ["cluster_id"]).unionByName(roots)
    return patients.join(clustered, "patient_id", "left").select(
        "patient_id",
        coalesce("cluster_id", "patient_id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _normalize_name(column: str) -> Column:
    return upper(empty_to_null(trim(column)))
