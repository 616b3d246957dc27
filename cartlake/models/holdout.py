"""Holdout split of each customer's orders into training history and a target order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.workspace import materialize

# Values of the `age` column. A model is trained on the order before its target. For evaluation the target
# is the last order, which is held out; for inference it is the next order, which has not been placed yet.
NEXT_ORDER = -1
LAST_ORDER = 0
SECOND_LAST_ORDER = 1
EARLIER_ORDERS = 2

ORDER_KEY = ["user_id", "order_id"]


def with_order_age(df: DataFrame) -> DataFrame:
    """Add `age`, the order's recency rank for its customer, by maximum order number and then order ID.

    `df` is read twice, so it should be materialized. Only the latest two orders are ranked, which lets
    each task drop a customer's other orders before the shuffle.
    """
    recency_window = Window.partitionBy("user_id").orderBy(
        F.desc("order_number"), F.desc("order_id")
    )
    latest_orders = (
        df.groupBy(ORDER_KEY)
        .agg(F.max("order_number").alias("order_number"))
        .withColumn("place", F.row_number().over(recency_window))
        .filter(F.col("place") <= EARLIER_ORDERS)
        .select(*ORDER_KEY, (F.col("place") - 1).alias("age"))
    )
    return df.join(materialize(latest_orders), ORDER_KEY, "left").fillna(
        {"age": EARLIER_ORDERS}
    )
