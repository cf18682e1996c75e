"""Return-risk model: the chance that a sales line is returned.

A logistic regression trained with Spark MLlib on every sales line that has
a receipt. Features: product and category (one-hot), store (one-hot),
customer loyalty tier (trimmed, lower-cased, one-hot), log unit price,
quantity, and the line price's ratio to the list price. The label is whether
any return names the line. Lines are split into training and held-out sets
by a hash of the item id, so the split is the same on every run and every
partitioning; all lines are scored.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import strip_edges

CATEGORICAL = ("product_id", "category_id", "store_id", "loyalty_tier")
NUMERIC = ("log_price", "quantity_f", "price_ratio")
HOLDOUT_BUCKETS = 5  # one bucket in five of the item-id hash is held out


def line_features(
    sales_items: DataFrame,
    sales_transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_returns: DataFrame,
) -> DataFrame:
    """One row per line with its features, its label and its held-out flag."""
    catalogue = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min("category_id").alias("category_id"), F.min("unit_price").alias("list_price"))
        .checkpoint()  # A stored table lets Spark divide the lines of a product that sells most.
    )
    tiers = (
        customers.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min(F.lower(strip_edges("loyalty_tier"))).alias("loyalty_tier"))
        .withColumnRenamed("customer_id", "_known")
    )
    # Receipts without a customer look for one by their own id, so they don't all meet in one task.
    headers = (
        sales_transactions.select("transaction_id", "store_id", "customer_id")
        .dropDuplicates(["transaction_id"])
        .withColumn("_cust", F.coalesce("customer_id", F.concat(F.lit("\u0000"), "transaction_id")))
        .join(tiers, F.col("_cust") == F.col("_known"), "left")
        .select("transaction_id", "store_id", "loyalty_tier")
    )
    returned = (
        sales_returns.where(F.col("item_id").isNotNull())
        .select("item_id")
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    lines = (
        sales_items.join(headers, "transaction_id", "left")
        .join(catalogue, "product_id", "left")
        .join(returned, "item_id", "left")
    )
    price = F.col("unit_price").cast("double")
    return lines.select(
        "item_id",
        "transaction_id",
        *[F.coalesce(F.nullif(F.col(c).cast("string"), F.lit("")), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.coalesce(price, F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)).alias("quantity_f"),
        F.coalesce(price / F.col("list_price").cast("double"), F.lit(1.0)).alias("price_ratio"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        (F.abs(F.xxhash64("item_id")) % HOLDOUT_BUCKETS == 0).alias("held_out"),
    )


def value_indexers(features: DataFrame) -> list[StringIndexerModel]:
    """Number the values of each categorical column.

    The numbers follow the alphabet, so the distinct values are enough. Counting
    values of all lines would bring every task's whole list to a single task.
    """
    return [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep", stringOrderType="alphabetAsc").fit(
            features.select(c).distinct()
        )
        for c in CATEGORICAL
    ]


def risk_pipeline(indexers: list[StringIndexerModel]) -> Pipeline:
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def fit_return_risk(features: DataFrame) -> PipelineModel:
    training = features.where(~F.col("held_out"))
    return risk_pipeline(value_indexers(training)).fit(training)


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "item_id",
        "transaction_id",
        "product_id",
        vector_to_array("probability")[1].alias("return_probability"),
        F.col("label").cast("boolean").alias("returned"),
        "held_out",
    )


def held_out_auc(scored: DataFrame) -> float:
    held = scored.where(F.col("held_out")).select(
        F.col("return_probability").alias("rawPrediction"), F.col("returned").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


def return_risk_model(
    sales_items: DataFrame,
    sales_transactions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    sales_returns: DataFrame,
) -> DataFrame:
    """Train on the training lines and score every line."""
    features = line_features(sales_items, sales_transactions, products, customers, sales_returns).checkpoint()
    model = fit_return_risk(features)
    return score_lines(model, features)
