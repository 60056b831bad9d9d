"""How likely each user is to cancel soon, learned from earlier cancellations.

The same question is asked at several earlier moments whose answer is known: who,
of the users active by then, cancelled within the horizon?  A logistic regression
learns from all of them, which also keeps its probabilities at the level of the
cancellations seen.  It is then asked about the present.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.config import scratch_path
from tunestar.operators.plays import PLAY_PAGE, dedupe_exact

CANCELLED_PAGE = "Cancellation Confirmation"
DAY_MS = 86_400_000

# Pages whose visits may tell of a coming cancellation.
TELLING_PAGES = ("Cancel", "Downgrade", "Submit Downgrade", "Thumbs Down", "Roll Advert", "Error", "Help")

EARLIER_MOMENTS = 6  # a week apart, the last one a horizon ago
REGULARIZATION = 0.01


def activity(events: DataFrame, cutoff_ms: int, moments: list[int]) -> DataFrame:
    """What was known of every user at ``moments``, given as days before the cutoff.

    Returns user_id, moment, the features and ``cancelled_after`` (days from the moment to
    the user's first cancellation, null without one).  Users who had cancelled by a
    moment have no row for it.
    """
    before = (F.floor((F.lit(cutoff_ms - 1) - F.col("ts")) / DAY_MS)).cast("int")
    visits = {f"page_{i}": F.count_if(F.col("page") == page) for i, page in enumerate(TELLING_PAGES)}
    daily = dedupe_exact(events.where(F.col("user_id").isNotNull() & (F.col("ts") < cutoff_ms))).groupBy(
        "user_id", before.alias("day")).agg(
            F.count("*").alias("events"), F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
            F.count_if(F.col("user_level") == "paid").alias("paid"), F.count_if(F.col("page") == CANCELLED_PAGE).alias("cancelled"),
            *[n.alias(name) for name, n in visits.items()])
    first = daily.where("cancelled > 0").groupBy("user_id").agg(F.max("day").alias("cancel_day"))
    seen = daily.withColumn("moment", F.explode(F.filter(F.array(*map(F.lit, moments)), lambda m: m <= F.col("day"))))
    counts = seen.groupBy("user_id", "moment").agg(
        F.count("*").alias("days"), (F.min("day") - F.col("moment")).alias("idle"), (F.max("day") - F.col("moment")).alias("known"),
        F.sum("events").alias("events"), F.sum("plays").alias("plays"), F.sum("paid").alias("paid"),
        *[F.sum(name).alias(name) for name in visits])
    amounts = ("days", "idle", "known", "events", "plays", *visits)
    return counts.join(first, "user_id", "left").where("cancel_day IS NULL OR cancel_day < moment").select(
        "user_id", "moment", *[F.log1p(c).alias(c) for c in amounts], (F.col("paid") / F.col("events")).alias("paid"),
        (F.col("moment") - F.col("cancel_day")).alias("cancelled_after"))


def cancellation_risk(events: DataFrame, cutoff_ms: int, horizon_days: int) -> DataFrame:
    """user_id and cancel_risk, the probability to cancel within ``horizon_days`` from the cutoff.

    One row for every user with an event before the cutoff and no cancellation by
    then.  Later events are not read.  Without earlier cancellations to
    learn from, everyone gets the same small risk.
    """
    spark = events.sparkSession
    earlier = [horizon_days + 7 * k for k in range(EARLIER_MOMENTS)]
    path = scratch_path(spark, "activity")
    activity(events, cutoff_ms, [0, *earlier]).write.parquet(path)
    rows = spark.read.parquet(path)
    names = [c for c in rows.columns if c not in ("user_id", "moment", "cancelled_after")]
    features = VectorAssembler(inputCols=names, outputCol="features")
    # Cancelled on a day of the horizon; the moment's own day number is the first after it.
    label = F.coalesce(F.col("cancelled_after") <= horizon_days, F.lit(False)).cast("double")
    known = features.transform(rows.where("moment > 0")).select("features", label.alias("label"))
    asked = rows.where("moment = 0")
    n, cancelled = known.agg(F.count("*"), F.sum("label")).first()
    if not cancelled or cancelled == n:
        risk = F.lit((cancelled or 0.0) / n if n else 0.5)
    else:
        model = LogisticRegression(regParam=REGULARIZATION).fit(known)
        # Stated in columns: the model's own function would take the session along to the tasks, which cannot receive it.
        margin = sum((F.col(c) * float(w) for c, w in zip(names, model.coefficients)), F.lit(float(model.intercept)))
        risk = 1 / (1 + F.exp(-margin))
    # As if one more user had been seen who half cancelled: never quite 0 or 1.
    return asked.select("user_id", ((risk * n + 0.5) / (n + 1)).alias("cancel_risk"))
