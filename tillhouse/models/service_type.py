"""Classify a receipt's service type from register, time and basket features."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import is_non_empty
from tillhouse.scratch import materialize_with_metrics
from tillhouse.sources.feed_layouts import HEADERS, LINES, RECEIPT_KEY, SERVICE_TYPES
from tillhouse.sources.feeds import Feeds, open_feeds

# Number of product hash buckets, which bounds the feature count even for very large receipts.
PRODUCT_BUCKETS = 1024
NUM_FEATURES = 2**15


def service_type_classifier(
    spark: SparkSession, source: str, *, test_days: int = 14
) -> DataFrame:
    """Predict every receipt's service type, for imputing blank, missing and conflicting values.

    Labelled receipts from the last ``test_days`` days are held out for evaluation. Naive Bayes trains in a
    single pass and is count-based, so the model does not depend on partitioning.
    """
    receipts, metrics = materialize_with_metrics(
        _build_receipt_features(open_feeds(spark, source)),
        last_day=F.max("day"),
        first_labelled_day=F.min(
            F.when(F.col("known_dtype").isNotNull(), F.col("day"))
        ),
    )
    last_train_day = (metrics["last_day"] or 0) - test_days
    split = f"CASE WHEN known_dtype IS NULL THEN 'unlabelled' WHEN day > {last_train_day} THEN 'test' ELSE 'train' END"
    receipts = receipts.withColumn("split", F.expr(split))

    if (
        metrics["first_labelled_day"] is None
        or metrics["first_labelled_day"] > last_train_day
    ):
        predictions = receipts.withColumn("predicted_dtype", F.lit(None).cast("string"))
    else:
        predictions = _fit_predict(receipts, receipts.filter("split = 'train'"))
    return predictions.select(RECEIPT_KEY, "split", "known_dtype", "predicted_dtype")


def _fit_predict(receipts: DataFrame, train: DataFrame) -> DataFrame:
    label_indexer = StringIndexer(
        inputCol="known_dtype", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    model = NaiveBayes(smoothing=0.05).fit(
        hashing_tf.transform(label_indexer.transform(train))
    )
    decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_dtype",
        labels=label_indexer.labelsArray[0],
    )
    return decoder.transform(model.transform(hashing_tf.transform(receipts)))


def _build_receipt_features(feeds: Feeds) -> DataFrame:
    """Return each current header's epoch day, service type (null if missing or conflicting) and feature terms."""
    headers = feeds.current(
        HEADERS, RECEIPT_KEY, "sold_at", "st_cash_register_id", "st_store_type"
    )
    types = feeds.valid(SERVICE_TYPES).filter(is_non_empty("dtype"))
    labels = types.groupBy(RECEIPT_KEY).agg(
        F.expr("if(min(dtype) = max(dtype), min(dtype), NULL) AS known_dtype")
    )
    bucket = F.pmod(F.hash("plu"), F.lit(PRODUCT_BUCKETS))
    baskets = (
        feeds.valid(LINES, RECEIPT_KEY, "plu")
        .groupBy(RECEIPT_KEY)
        .agg(F.collect_set(bucket).alias("products"))
    )
    features_sql = """array(
        concat_ws(' ', 'till', st_store_type, st_cash_register_id),
        concat_ws(' ', 'hour', hour(sold_at), weekday(sold_at) >= 5),
        concat_ws(' ', 'size', least(size(products), 8))) || CAST(products AS array<string>)"""
    return (
        headers.join(labels, RECEIPT_KEY, "left")
        .join(baskets, RECEIPT_KEY, "left")
        .withColumn("products", F.coalesce("products", F.array()))
        .selectExpr(
            RECEIPT_KEY,
            "unix_date(CAST(sold_at AS date)) AS day",
            "known_dtype",
            f"{features_sql} AS traits",
        )
    )
