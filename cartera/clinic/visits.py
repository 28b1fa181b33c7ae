"""Return visit and referral metrics derived from each patient's visit sequence."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    to_date,
    unix_date,
)

from cartera.operators.graph import page_rank
from cartera.operators.skew import HotKeys
from cartera.operators.timeline import with_previous


def patient_return_visits(vouchers: DataFrame, *, within_days: int = 30) -> DataFrame:
    """Count each doctor's visits that are followed by a return visit within ``within_days``.

    Returns to any doctor and to the same doctor are reported separately. A visit is a distinct
    combination of patient, doctor and day.
    """
    day = unix_date(to_date("issued_at")).alias("day")
    visits = _with_next_visit_day(
        vouchers.select("patient_id", "doctor_id", day).dropna()
    )
    patient_doctor_window = Window.partitionBy("patient_id", "doctor_id").orderBy("day")
    cutoff_day = col("day") + within_days
    return (
        visits.withColumn(
            "next_day_with_doctor", lead("day").over(patient_doctor_window)
        )
        .groupBy("doctor_id")
        .agg(
            count("*").alias("visit_count"),
            count_if(col("next_day") <= cutoff_day).alias("returned_count"),
            count_if(col("next_day_with_doctor") <= cutoff_day).alias(
                "same_doctor_count"
            ),
        )
    )


def rank_doctors_by_referrals(
    vouchers: DataFrame,
    *,
    max_gap: timedelta = timedelta(days=30),
    iterations: int = 10
) -> DataFrame:
    """Compute each doctor's PageRank over the referral graph.

    A referral is inferred from a patient's consecutive visits to two different doctors at most
    ``max_gap`` apart.
    """
    visits = vouchers.select("patient_id", "doctor_id", "issued_at").dropna()
    visit_pairs = with_previous(
        visits, ["patient_id"], ["issued_at", "doctor_id"], "before"
    )
    referrals = visit_pairs.filter(
        (col("doctor_id") != col("before.doctor_id"))
        & (col("issued_at") - col("before.issued_at") <= lit(max_gap))
    )
    edges = referrals.groupBy(
        col("before.doctor_id").alias("source"), col("doctor_id").alias("target")
    ).agg(count("*").alias("weight"))
    ranks = page_rank(edges, iterations=iterations)
    return ranks.toDF("doctor_id", "handovers_in", "handovers_out", "score")


def _with_next_visit_day(visits: DataFrame) -> DataFrame:
    """Deduplicate visits and add ``next_day``, the patient's next visit day with any doctor.

    To limit skew, hot patient keys are reduced to their distinct days before applying the window.
    """
    hot_keys = HotKeys.of(visits, ["patient_id"])
    regular_visits, hot_visits = hot_keys.split(visits)
    descending_window = Window.partitionBy("patient_id").orderBy(desc("day"))
    next_day = F.min("day").over(
        descending_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    regular_with_next_day = (
        regular_visits.repartition("patient_id")
        .distinct()
        .withColumn("next_day", next_day)
    )
    if not hot_keys:
        return regular_with_next_day
    hot_days = hot_visits.drop("doctor_id").distinct().withColumn("next_day", next_day)
    return regular_with_next_day.unionByName(
        hot_visits.distinct().join(hot_days, ["patient_id", "day"])
    )
