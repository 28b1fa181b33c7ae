"""Segment debtors by purchase behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, ln, stddev_pop

from cartera.storage.scratch import stage

_FEATURE_COLUMNS = ("purchase_count", "mean_amount", "mean_installments")

# k-means converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def segment_debtors(
    cards: DataFrame, transactions: DataFrame, *, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Return the purchase features and assigned segment for each debtor with purchases.

    Segments come from k-means on three log-transformed, standardized features: purchase count,
    mean amount and mean installment count.
    """
    features_df = stage(compute_purchase_features(cards, transactions))
    log_cols = [ln(feature) for feature in _FEATURE_COLUMNS]
    stats = features_df.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return features_df.withColumn("segment", lit(0).cast("long"))

    training_df = features_df.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    model = KMeans(k=segments, seed=seed, tol=_TOLERANCE, maxIter=_MAX_ITERATIONS).fit(
        training_df
    )
    segment = F.col("prediction").cast("long").alias("segment")
    return model.transform(training_df).select(*features_df.columns, segment)


def compute_purchase_features(cards: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute the three features per debtor, pre-aggregating purchases by card before the join."""
    purchases = transactions.filter("amount > 0 AND installment_count > 0").distinct()
    per_card = purchases.groupBy("card_id").agg(
        count("*").alias("purchases"),
        F.sum("amount").alias("amount"),
        F.sum("installment_count").alias("installments"),
    )
    return (
        per_card.join(cards.dropna(subset="debtor_id"), "card_id")
        .groupBy("debtor_id")
        .agg(
            F.sum("purchases").alias("purchase_count"),
            (F.sum("amount") / F.sum("purchases")).alias("mean_amount"),
            (F.sum("installments") / F.sum("purchases")).alias("mean_installments"),
        )
    )
