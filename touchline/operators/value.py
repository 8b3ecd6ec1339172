"""Expected revenue per user for the coming weeks, learnt from what similar users did before."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON_DAYS = 30
_FEATURES = ("quiet", "just_seen", "sessions", "purchases", "newness")


def _behaviour(sessions: DataFrame, as_of: Column) -> DataFrame:
    """What each user did in the 30 days up to ``as_of``, and the revenue of the 30 days after it.

    Only these days count, so that users of any date are described on the same scale.
    """
    days_ago = F.datediff(as_of, "session_date")
    past, recent = days_ago >= 0, days_ago.between(0, HORIZON_DAYS - 1)
    users = sessions.groupBy("user_pseudo_id").agg(
        F.min(F.when(past, days_ago)).alias("last"),
        F.max(F.when(past, days_ago)).alias("first"),
        F.count_if(recent).alias("sessions"),
        F.count_if(recent & F.col("has_purchase")).alias("purchases"),
        F.sum(F.when(days_ago.between(-HORIZON_DAYS, -1), F.col("purchase_revenue_usd")).otherwise(0.0)).alias("later"),
    )
    return users.where("last IS NOT NULL").select(
        "user_pseudo_id",
        (F.least("last", F.lit(HORIZON_DAYS)) / HORIZON_DAYS).alias("quiet"),
        F.exp(-F.col("last") / 5).alias("just_seen"),
        # Logarithms keep a kiosk with thousands of sessions from ruling the fit.
        F.log1p("sessions").alias("sessions"),
        F.log1p("purchases").alias("purchases"),
        F.exp(-F.col("first") / 5).alias("newness"),
        "later",
    )


def customer_value(sessions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Each user's expected and actual revenue in the 30 days after ``as_of``.

    ``as_of`` is a date, by default 30 days before the latest session. The expected revenue is
    a user's chance to buy times what a buyer brings on average. Both are learnt from the 30
    days up to ``as_of`` and what users had done before them; no later session enters them.
    The chance comes from a logistic regression, fitted from gradients that each partition
    sums up. If nobody or everybody bought in those days, all users get the average revenue.
    """
    last = sessions.agg(F.max("session_date")).scalar()
    as_of = F.date_sub(last, HORIZON_DAYS) if as_of is None else as_of
    known = sessions.where(F.col("session_date") <= as_of)
    lessons = _behaviour(known, F.date_sub(as_of, HORIZON_DAYS)).withColumn("buys", (F.col("later") > 0).cast("int"))
    users = _behaviour(sessions, as_of)
    seen, buyers, revenue = lessons.agg(
        F.count("*"), F.coalesce(F.sum("buys"), F.lit(0)), F.coalesce(F.sum("later"), F.lit(0.0))
    ).first()
    if 0 < buyers < seen:
        features = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        chance = LogisticRegression(labelCol="buys", probabilityCol="chance", regParam=0.001)
        users = Pipeline(stages=[features, chance]).fit(lessons).transform(users)
        expected = vector_to_array("chance")[1] * F.lit(max(revenue, 0.0) / buyers)
    else:
        expected = F.lit(max(revenue, 0.0) / max(seen, 1))
    return users.select(
        "user_pseudo_id", expected.alias("expected_revenue_usd"), F.col("later").alias("actual_revenue_usd")
    )
