from pyspark.sql.functions import col

from tallyfold.functions.tiers import TierThresholds
from tests.builders import make_df


def test_thresholds_are_exclusive_and_order_independent(spark):
    tiers = TierThresholds({"average": 10, "star": 20, "good": 15}, default="bad")
    expected = {None: "bad", 10.0: "bad", 10.5: "average", 15.0: "average"}
    expected |= {20.0: "good", 21.0: "star"}
    df = make_df(spark, "pts DOUBLE", [(value,) for value in expected])
    assert dict(df.select("pts", tiers.label(col("pts"))).collect()) == expected
