"""Finding the columns of section tables again after the registry renamed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caleta.session import materialize


def _values(sections: DataFrame, header: str) -> DataFrame:
    """Distinct non-empty cell texts under every header of a section, by page."""
    rows = sections.select("label", "url", "retrieved_at", F.explode("rows").alias("row"))
    return rows.select("label", "url", "retrieved_at", F.explode("row").alias(header, "value")) \
        .where("value != ''").distinct()


def match_headers(before: DataFrame, after: DataFrame) -> DataFrame:
    """For every header of ``before``, the header of ``after`` that holds most of its values.

    Both are section tables of the same pages. Names and positions play no part: headers of a section are alike by
    the values found under both, divided by those under either; a tie goes to the smallest name. Values are joined
    by page and text, so a frequent text meets only the columns of its own page. ``new_header`` is null, with a
    similarity of 0, if no header has any of the values. Empty cells and headers without values are left out.
    """
    old, new = materialize(_values(before, "header")), materialize(_values(after, "new_header"))
    sizes = old.groupBy("label", "header").agg(F.count(F.lit(1)).alias("n_values"))
    new_sizes = new.groupBy("label", "new_header").agg(F.count(F.lit(1)).alias("n_new"))
    shared = old.join(new, ["label", "url", "retrieved_at", "value"]).groupBy("label", "header", "new_header").agg(
        F.count(F.lit(1)).alias("n_shared"))
    similarity = F.col("n_shared") / (F.col("n_values") + F.col("n_new") - F.col("n_shared"))
    best = shared.join(sizes, ["label", "header"]).join(new_sizes, ["label", "new_header"]) \
        .groupBy("label", "header").agg(F.min(F.struct((-similarity).alias("unlike"), "new_header")).alias("best"))
    return sizes.join(best, ["label", "header"], "left").select(
        "label", "header", F.col("best.new_header").alias("new_header"),
        F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("similarity"), "n_values")
