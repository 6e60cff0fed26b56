"""Every group's estimated ticket count is within 3 % of the exact one."""

from pyspark.sql import functions as F

from cuadre.plans.pos import pos_lines
from cuadre.plans.pos_analytics import approx_daily_tickets


def test_every_group_is_close(spark, data_root):
    root = f"{data_root}/sf0.1"
    exact = (pos_lines(spark, root).groupBy("market", F.col("line_business_date").alias("business_date"))
             .agg(F.count_distinct("order_id").alias("exact")))
    both = approx_daily_tickets(spark, root).join(exact, ["market", "business_date"])
    assert both.count() > 3000
    assert both.where(F.abs(F.col("tickets") - F.col("exact")) > 0.03 * F.col("exact")).isEmpty()
