"""The per-user text report: heading, recommendation lines, error line and separator.

Layout of one block (lines joined by a newline)::

    Recommendations for User = <user>
    <item>\t<score>\t<name>        (one line per recommendation, in rank order)
    Mean Squared Error = <mse>
    -----###-----

Numbers are written in shortest round-trip decimal form with at least one digit after
the point; a null name or error is written ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.config import ship_package
from reviewlens.functions.text import decimal_text

HEADING = "Recommendations for User = "
ERROR_LINE = "Mean Squared Error = "
SEPARATOR = "-----###-----"


def format_report(recs: DataFrame) -> DataFrame:
    """(user, block) per user with recommendations; recs has user, rank, item, score, name, mse.

    A user's block gathers at most k short lines, so the per-user group stays small.
    """
    ship_package(recs.sparkSession)
    line = F.concat_ws(
        "\t",
        F.col("item").cast("string"),
        decimal_text(F.col("score")),
        F.coalesce(F.col("name"), F.lit("null")),
    )
    per_user = recs.select("user", "rank", line.alias("line"), "mse").groupBy("user").agg(
        F.sort_array(F.collect_list(F.struct("rank", "line"))).alias("lines"),
        F.first("mse").alias("mse"),
    )
    mse_text = F.coalesce(decimal_text(F.col("mse")), F.lit("null"))
    block = F.concat_ws(
        "\n",
        F.concat(F.lit(HEADING), F.col("user").cast("string")),
        F.array_join(F.transform(F.col("lines"), lambda e: e["line"]), "\n"),
        F.concat(F.lit(ERROR_LINE), mse_text),
        F.lit(SEPARATOR),
    )
    return per_user.select("user", block.alias("block"))


def write_report(blocks: DataFrame, path: str) -> None:
    """Write report text files holding the blocks in ascending user order (file-name order)."""
    blocks.orderBy("user").select("block").write.mode("overwrite").text(path)
