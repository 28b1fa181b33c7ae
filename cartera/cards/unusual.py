"""Detect purchases that are anomalous relative to their card's history.

Amount, branch and hour are each scored by the drop in log-likelihood (natural log) given the
card's other purchases. Cards with few purchases are smoothed toward a global prior, so a first
purchase is not flagged merely for lack of history. Card statistics are additive, so leave-one-out
values are computed by subtraction and a card's full history is never collected in one place.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    desc,
    element_at,
    exp,
    get,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    rint,
    when,
)

from cartera.functions.amounts import total
from cartera.operators.ordering import number_rows
from cartera.operators.skew import HotKeys, salted_join
from cartera.storage.scratch import Scratch

# Number of purchases at which a card's own history has the same weight as the global prior.
_PRIOR_WEIGHT = 3

# Variance floor: amounts are assumed to vary by at least about 20%.
_MIN_LOG_VARIANCE = 0.04

_HOURS_PER_DAY_PART = 3
_DAY_PARTS = range(24 // _HOURS_PER_DAY_PART)


@dataclass(frozen=True)
class _GlobalStats:
    log_mean: float
    log_variance: float
    day_part_shares: list[float]


def detect_unusual_transactions(
    transactions: DataFrame, cards: DataFrame, *, min_score: float = 6.0
) -> DataFrame:
    """Return purchases with a total anomaly score of at least ``min_score``, highest first."""
    valid = transactions.filter("amount > 0").dropna(
        subset=["card_id", "transacted_at"]
    )
    with Scratch(transactions.sparkSession) as scratch:
        purchases = scratch.stage(valid.distinct()).withColumns(
            {
                "log_amount": ln("amount"),
                "day_part": (hour("transacted_at") / _HOURS_PER_DAY_PART).cast("int"),
            }
        )
        scored = _score_purchases(
            purchases, scratch.stage(_compute_card_stats(purchases))
        )
        anomalies = scratch.stage(scored.filter(col("score") >= min_score))
        with_debtor = salted_join(
            anomalies, cards.select("card_id", "debtor_id"), ["card_id"], "left"
        )
        sort_cols = [
            desc("score"),
            "card_id",
            "transacted_at",
            "transaction_id",
            "branch_id",
        ]
        return number_rows(with_debtor, sort_cols, "unusual_rank").orderBy(
            "unusual_rank"
        )


def _compute_card_stats(purchases: DataFrame) -> DataFrame:
    day_part_counts = array(*(count_if(col("day_part") == part) for part in _DAY_PARTS))
    return purchases.groupBy("card_id").agg(
        F.count("*").alias("uses"),
        F.sum("log_amount").alias("log_sum"),
        F.sum(col("log_amount") ** 2).alias("log_squares"),
        day_part_counts.alias("day_part_uses"),
    )


def _compute_global_stats(card_stats: DataFrame) -> _GlobalStats:
    purchase_count, log_sum, log_squares, *day_part_counts = card_stats.agg(
        greatest(total("uses"), lit(1)),
        total("log_sum"),
        total("log_squares"),
        *(total(col("day_part_uses")[part]) for part in _DAY_PARTS),
    ).first()
    mean = log_sum / purchase_count
    shares = [
        (count + 1) / (purchase_count + len(_DAY_PARTS)) for count in day_part_counts
    ]
    return _GlobalStats(mean, log_squares / purchase_count - mean**2, shares)


def _score_purchases(purchases: DataFrame, card_stats: DataFrame) -> DataFrame:
    card_branch_keys = ["card_id", "branch_id"]
    branch_counts = purchases.groupBy(*card_branch_keys).agg(
        F.count("*").alias("branch_uses")
    )
    with_branch_counts = salted_join(purchases, branch_counts, card_branch_keys, "left")
    enriched = HotKeys.of(purchases, ["card_id"]).join(with_branch_counts, card_stats)

    global_stats = _compute_global_stats(card_stats)
    log_baseline, amount_score = _amount_baseline_and_score(global_stats)
    scores = {
        "amount": amount_score,
        "branch": _branch_score(),
        "hour": _hour_score(global_stats),
    }
    scored = enriched.select(
        "transaction_id",
        *card_branch_keys,
        "transacted_at",
        "amount",
        rint(exp(log_baseline)).cast("long").alias("usual_amount"),
        *(
            _round_score(score).alias(f"{feature}_score")
            for feature, score in scores.items()
        ),
    )
    score_cols = [col(f"{feature}_score") for feature in scores]
    max_score_position = array_position(array(*score_cols), greatest(*score_cols)).cast(
        "int"
    )
    return scored.withColumns(
        {
            "score": _round_score(sum(score_cols)),
            "main_reason": element_at(lit(list(scores)), max_score_position),
        }
    )


def _smoothed_mean(leave_one_out_sum: Column, prior_mean: Column | float) -> Column:
    """Return the card's leave-one-out mean, smoothed toward the global prior."""
    return (leave_one_out_sum + prior_mean * _PRIOR_WEIGHT) / (
        col("uses") - 1 + _PRIOR_WEIGHT
    )


def _amount_baseline_and_score(global_stats: _GlobalStats) -> tuple[Column, Column]:
    """Return the card's expected log amount and half the purchase's squared z-score."""
    log_amount = col("log_amount")
    mean = _smoothed_mean(col("log_sum") - log_amount, global_stats.log_mean)
    mean_square = _smoothed_mean(
        col("log_squares") - log_amount**2,
        global_stats.log_variance + global_stats.log_mean**2,
    )
    variance = greatest(mean_square - mean**2, lit(_MIN_LOG_VARIANCE))
    return mean, (log_amount - mean) ** 2 / variance / 2


def _branch_score() -> Column:
    """Score branch novelty: zero if the card has other purchases there, else rising with usage."""
    novelty = log1p((col("uses") - 1) / _PRIOR_WEIGHT)
    return when(col("branch_uses") == 1, novelty).otherwise(0.0)


def _hour_score(global_stats: _GlobalStats) -> Column:
    """Score time-of-day rarity: zero if the day part's leave-one-out share is at least uniform."""
    day_part = col("day_part")
    share = _smoothed_mean(
        get("day_part_uses", day_part) - 1,
        get(lit(global_stats.day_part_shares), day_part),
    )
    return greatest(-ln(share * len(_DAY_PARTS)), lit(0.0))


def _round_score(score: Column) -> Column:
    """Round off floating-point noise from summation order to keep the ranking deterministic."""
    return rint(score * 10_000) / 10_000
