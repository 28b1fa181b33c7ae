"""Compare rents with market rates."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, ln, when

from cartera.functions.text import empty_to_null
from cartera.operators.regression import fit_regression
from cartera.operators.skew import salted_join

# Properties with the same values in these columns form a peer group.
_FEATURE_COLUMNS = ["district_id", "bedrooms", "type_code"]


def underpriced_properties(
    properties: DataFrame, *, threshold_ratio: Decimal = Decimal("0.8")
) -> DataFrame:
    """Return properties whose rent is below ``threshold_ratio`` times their peer group's median."""
    valid_properties = (
        properties.filter((col("rent") > 0) & (col("type_code") != ""))
        .select("property_id", "rent", *_FEATURE_COLUMNS)
        .dropna()
    )
    with_medians = salted_join(
        valid_properties, _median_rents(valid_properties), _FEATURE_COLUMNS
    )
    return with_medians.filter(
        col("rent") < col("peer_median") * lit(threshold_ratio)
    ).select("property_id", "rent", "peer_count", col("peer_median").cast("double"))


def rent_estimate(properties: DataFrame) -> DataFrame:
    """Estimate each property's market rent from its district, type and bedroom count.

    Fits a log-linear model on properties with a positive rent, so each feature acts as a
    multiplier. The log transform keeps estimates positive and limits the influence of outliers.
    """
    normalized = properties.withColumn("type_code", empty_to_null("type_code"))
    training_data = normalized.filter("rent > 0").withColumn("log_rent", ln("rent"))
    model = fit_regression(training_data, "log_rent", categories=_FEATURE_COLUMNS)
    return model.predict(normalized, "log_rent").select(
        "property_id", "rent", exp("log_rent").alias("estimated_rent")
    )


def _median_rents(properties: DataFrame) -> DataFrame:
    """Compute the exact median rent per peer group from a histogram.

    Spark's ``median`` holds a whole group in memory. Here each window partition has one row per
    distinct rent, so its size is bounded by the price range.
    """
    peer_window = Window.partitionBy(*_FEATURE_COLUMNS)
    histogram = properties.groupBy(*_FEATURE_COLUMNS, "rent").count()
    ranked = histogram.withColumns(
        {
            "rank": F.sum("count").over(peer_window.orderBy("rent")),
            "peer_count": F.sum("count").over(peer_window),
        }
    )
    lower_median = F.min(when(col("rank") * 2 >= col("peer_count"), col("rent")))
    upper_median = F.min(when(col("rank") * 2 > col("peer_count"), col("rent")))
    median = (lower_median.cast("decimal(20, 0)") + upper_median) / 2
    return ranked.groupBy(*_FEATURE_COLUMNS, "peer_count").agg(
        median.alias("peer_median")
    )
