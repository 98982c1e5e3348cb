"""Group colour and size variants, which are listed under different product IDs, into families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
)

from shelfline.functions.words import stem
from shelfline.operators.components import connected_components, relabel
from shelfline.operators.joins import join_null_safe
from shelfline.runtime.scratch import checkpoint


def _with_group_min(
    df: DataFrame, value_col: str, sharing: str, name: str
) -> DataFrame:
    """Add column `name` with the minimum `value_col` per `sharing` key. Rows with a null key keep their own value."""
    keyed_rows = df.filter(col(sharing).isNotNull())
    null_key_rows = df.filter(col(sharing).isNull())
    groups = keyed_rows.groupBy(sharing).agg(
        F.min(value_col).alias(name), count("*").alias("sharers")
    )
    joined = join_null_safe(
        keyed_rows, groups.filter("sharers > 1").drop("sharers"), [sharing], "left"
    )
    all_rows = joined.unionByName(null_key_rows, allowMissingColumns=True)
    return all_rows.withColumn(name, coalesce(name, value_col)).drop(sharing)


def group_product_variants(products: DataFrame) -> DataFrame:
    """Assign each product to a family: the connected component of products linked by equal name stems or images.

    Products with the same stem are first collapsed into one node. Edges then link each node only to the smallest
    node with the same image, so a frequent stem or image never causes a quadratic number of product pairs.
    """
    # Numeric IDs aggregate and join faster than strings. Checkpoint them so that a task retry cannot change them.
    match_keys = checkpoint(
        products.select(
            "product_id",
            monotonically_increasing_id().alias("number"),
            stem(col("product_name")).alias("stem"),
            nullif(col("img_link"), lit("")).alias("image"),
        )
    )
    nodes = checkpoint(
        _with_group_min(match_keys, "number", sharing="stem", name="node").drop(
            "number"
        )
    )
    edges = _with_group_min(
        nodes.drop("product_id"), "node", sharing="image", name="linked"
    )
    members = relabel(nodes.drop("image"), "node", connected_components(edges))
    families = members.groupBy("node").agg(
        F.min("product_id").alias("family_id"), count("*").alias("family_size")
    )
    return join_null_safe(members, families, ["node"]).drop("node")
