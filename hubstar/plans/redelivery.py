"""What the exporter must send again: expected lines of which no delivery brought a copy that can be landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hubstar.operators.partitioning import spread
from hubstar.plans.landing import classify


def redelivery_requests(raw: DataFrame, manifests: DataFrame) -> DataFrame:
    """(file_path, first_line, last_line, reason) of each longest run of lines to send again.

    A file should have as many lines as its largest manifest count or line
    number. A line that was received but never landed is 'rejected', one that
    was never received 'absent'. Absent lines are the gaps between received
    ones, so a manifest that claims a huge count costs no more than another.
    """
    lines = classify(spread(raw)).select("file_path", "line_no", F.col("reason").isNull().alias("safe")).where("line_no > 0")
    lines = lines.groupBy("file_path", "line_no").agg(F.max("safe").alias("safe"))
    ends = manifests.select("file_path", F.col("record_count").alias("line_no")).where("line_no > 0").union(
        lines.select("file_path", "line_no")).groupBy("file_path").agg((F.max("line_no") + 1).alias("line_no"))
    # A mark behind the last expected line closes the file's last gap.
    order = Window.partitionBy("file_path").orderBy("line_no")
    marked = lines.unionByName(ends.withColumn("safe", F.lit(True)))
    before = F.coalesce(F.lag("line_no").over(order), F.lit(0))
    absent = marked.withColumn("first_line", before + 1).where(F.col("first_line") < F.col("line_no")).select(
        "file_path", "first_line", (F.col("line_no") - 1).alias("last_line"), F.lit("absent").alias("reason"))
    # Within a run, line numbers and their ranks grow alike.
    rejected = lines.where("NOT safe").withColumn("run", F.col("line_no") - F.row_number().over(order))
    rejected = rejected.groupBy("file_path", "run").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    return absent.unionByName(rejected.drop("run").withColumn("reason", F.lit("rejected")))
