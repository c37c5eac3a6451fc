"""Score completed payments by how far they deviate from the customer's typical behaviour.

Each component is a surprisal, -ln p, where p is the probability of an equally or more unusual payment from
that customer. Surprisals are 0 for typical payments, additive, and comparable across payment volumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.extracts import get_latest_records
from tallyhouse.operators.skew import lookup_join
from tallyhouse.plans.facts import is_completed
from tallyhouse.sinks.scratch import Scratch

# Maps each behavioural feature to its source column.
BEHAVIOUR_COLUMNS = {
    "channel": "channel_id",
    "payee": "counterparty_account",
    "country": "country_id",
}

PEER_WEIGHT = 5
"""Weight of the peer group's (same customer type) prior on amounts, as a pseudo-count of payments."""

_MIN_VARIANCE = 0.01


def compute_anomaly_scores(
    payments: DataFrame, customers: DataFrame, banks: DataFrame
) -> DataFrame:
    """Return each completed payment's amount and behaviour surprisals, total score and top contributor.

    A new payee scores 0 for a customer who only pays new payees. Payments without a customer are
    scored on amount only.
    """
    scratch = Scratch(payments.sparkSession, "habits")
    observations = scratch.keep(_prepare_observations(payments, customers, banks))
    unpivoted = observations.select(
        "customer_id", F.posexplode(F.array(*BEHAVIOUR_COLUMNS)).alias("habit", "value")
    )
    # Tiers are log2 frequency buckets: 0 for a value the customer used once, plus one per doubling.
    value_counts = scratch.keep(
        unpivoted.groupBy(unpivoted.columns)
        .count()
        .withColumn("tier", F.floor(F.log2("count")))
    )

    log_amount = F.col("size")
    peer_stats = observations.groupBy("peer_group").agg(
        F.avg(log_amount).alias("peer_mean"),
        F.var_pop(log_amount).alias("peer_variance"),
    )
    repeat_payees = value_counts.filter(_is_behaviour("payee") & (F.col("tier") > 0))
    lookups = {
        ("peer_group",): scratch.keep(peer_stats),
        ("customer_id", "payee"): repeat_payees.selectExpr(
            "customer_id", "value AS payee", "tier AS payee_tier"
        ),
        ("customer_id",): _build_customer_profiles(observations, value_counts),
    }
    enriched = observations
    for join_keys, lookup in lookups.items():
        enriched = lookup_join(
            enriched, lookup, join_keys, row_id="payment_id", sample_from=observations
        )

    surprisals = {
        "amount": _amount_surprisal(),
        "channel": F.col("channel_by_tier")[F.col("channel_tiers")[F.col("channel")]],
        "payee": F.col("payee_by_tier")[F.zeroifnull("payee_tier")],
        "country": F.col("country_by_tier")[F.col("country_tiers")[F.col("country")]],
    }
    components = {
        f"{name}_surprise": F.zeroifnull(surprisal)
        for name, surprisal in surprisals.items()
    }
    score = sum(F.col(component) for component in components)
    top_component = F.greatest(
        *(
            F.struct(
                F.col(f"{name}_surprise").alias("size"),
                F.lit(name.upper()).alias("reason"),
            )
            for name in surprisals
        )
    )
    return enriched.withColumns(components).select(
        "payment_id",
        "customer_id",
        "amount",
        *components,
        score.alias("score"),
        F.when(score > 0, top_component["reason"]).alias("main_reason"),
    )


def _prepare_observations(
    payments: DataFrame, customers: DataFrame, banks: DataFrame
) -> DataFrame:
    """Deduplicate completed payments and select the scoring features. Hashing makes null its own category."""
    completed = payments.filter(is_completed()).dropDuplicates(["payment_id"])
    countries = get_latest_records(banks, "bank_id").selectExpr(
        "bank_id AS counterparty_bank_id", "country_id"
    )
    customer_types = get_latest_records(customers, "customer_id").select(
        "customer_id", "customer_type"
    )
    with_country = lookup_join(
        completed, countries, ["counterparty_bank_id"], row_id="payment_id"
    )
    return lookup_join(
        with_country,
        customer_types,
        ["customer_id"],
        row_id="payment_id",
        sample_from=completed,
    ).select(
        "payment_id",
        "customer_id",
        "amount",
        F.log1p(F.abs("amount")).alias("size"),
        F.xxhash64("customer_type").alias("peer_group"),
        *(
            F.xxhash64(column).alias(behaviour)
            for behaviour, column in BEHAVIOUR_COLUMNS.items()
        ),
    )


def _build_customer_profiles(
    observations: DataFrame, value_counts: DataFrame
) -> DataFrame:
    """Build one row per customer with log-amount moments and the surprisal per behaviour and tier.

    Channel and country have low cardinality, so their value-to-tier maps also fit in the row; payee does not.
    """

    def collect_map(behaviour: str, key: str, value: str) -> Column:
        return F.map_from_entries(
            F.collect_list(F.when(_is_behaviour(behaviour), F.struct(key, value)))
        )

    log_amount = F.col("size")
    moments = observations.groupBy("customer_id").agg(
        F.count(log_amount).alias("sizes"),
        F.sum(log_amount).alias("size_sum"),
        F.sum(log_amount * log_amount).alias("size_squares"),
    )
    tiers = (
        value_counts.filter(~_is_behaviour("payee"))
        .groupBy("customer_id")
        .agg(
            *(
                collect_map(name, "value", "tier").alias(f"{name}_tiers")
                for name in ("channel", "country")
            )
        )
    )
    behaviour_window = Window.partitionBy("customer_id", "habit")
    cumulative_payments = F.sum("payments").over(behaviour_window.orderBy("tier"))
    surprisals = (
        value_counts.groupBy("customer_id", "habit", "tier")
        .agg(F.sum("count").alias("payments"))
        .withColumn(
            "surprise",
            F.ln(F.sum("payments").over(behaviour_window) / cumulative_payments),
        )
        .groupBy("customer_id")
        .agg(
            *(
                collect_map(name, "tier", "surprise").alias(f"{name}_by_tier")
                for name in BEHAVIOUR_COLUMNS
            )
        )
    )
    return moments.join(tiers, "customer_id").join(surprisals, "customer_id")


def _is_behaviour(name: str) -> Column:
    return F.col("habit") == list(BEHAVIOUR_COLUMNS).index(name)


def _amount_surprisal() -> Column:
    """Compute log-normal amount surprisal, using leave-one-out statistics so an outlier can't skew its baseline."""
    log_amount = F.col("size")
    peer_mean = F.col("peer_mean")

    def smoothed_mean(customer_sum: Column, prior: Column) -> Column:
        return (F.zeroifnull(customer_sum) + PEER_WEIGHT * prior) / (
            F.zeroifnull(F.col("sizes") - 1) + PEER_WEIGHT
        )

    mean = smoothed_mean(F.col("size_sum") - log_amount, peer_mean)
    mean_square = smoothed_mean(
        F.col("size_squares") - log_amount**2, F.col("peer_variance") + peer_mean**2
    )
    abs_z_score = F.abs(log_amount - mean) / F.sqrt(
        F.greatest(mean_square - mean**2, F.lit(_MIN_VARIANCE))
    )
    # Approximate -ln of the two-tailed normal p-value, since Spark has no normal CDF.
    return abs_z_score**2 / 2 + F.log1p(abs_z_score)
