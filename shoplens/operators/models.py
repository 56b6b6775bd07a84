"""Models trained on click data with Spark ML.

Item recommendations factorise the visitor-by-item click matrix with
implicit-feedback ALS; purchase propensity is a logistic regression on a
visitor-day's browsing counts.  Both train and score distributed; string
ids are mapped to the dense integers ALS needs with a distributed index,
never through the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.indexing import dense_index
from shoplens.session import materialize


def als_recommendations(totals: DataFrame, n: int = 10, rank: int = 16, max_iter: int = 10,
                        reg: float = 0.05, alpha: float = 10.0, seed: int = 7) -> DataFrame:
    """Top ``n`` items per visitor from implicit-feedback ALS on click counts."""
    totals = materialize(totals)  # read by both indexes and the ratings
    visitors = dense_index(totals, "visitor_id", "u")
    items = dense_index(totals, "item_id", "i")
    ratings = (totals.join(visitors, "visitor_id").join(items, "item_id")
               .select("u", "i", F.col("click_count").cast("float").alias("r")))
    model = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
                userCol="u", itemCol="i", ratingCol="r", seed=seed,
                coldStartStrategy="drop", checkpointInterval=5).fit(ratings)
    recs = model.recommendForAllUsers(n)
    flat = recs.select("u", F.posexplode("recommendations").alias("pos", "rec"))
    return (flat.join(visitors, "u")
            .join(items, flat["rec.i"] == items["i"])
            .select("visitor_id", "item_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("rec.rating").cast("double").alias("score")))


FEATURES = ["clicks", "searches", "carts", "order_attempts", "other_pages", "distinct_items"]


def propensity_scores(examples: DataFrame, train_until, label_col: str = "label") -> DataFrame:
    """Fit on examples up to ``train_until`` (inclusive) and score the later ones.

    Counts enter as ``log1p`` so that a crawler's huge counts do not
    dominate the fit.
    """
    logged = examples.select("*", *[F.log1p(F.col(c)).alias(f"log_{c}") for c in FEATURES])
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURES], outputCol="features")
    data = assembler.transform(logged)
    train = data.where(F.col("day") <= F.lit(train_until))
    test = data.where(F.col("day") > F.lit(train_until))
    model = LogisticRegression(labelCol=label_col, featuresCol="features", maxIter=100,
                               regParam=0.01).fit(train)
    scored = model.transform(test)
    return scored.select("visitor_id", "day", F.col(label_col).cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))
