"""Product affinity: pairs of products bought by the same customer in different orders.

Self-joining raw sales on the customer would be quadratic in each customer's sales. Order ids are unique in the fact and each order holds one product,
so sales of two different products are always in different orders, and the pair count
is ``sum over customers of n(c, a) * n(c, b)`` where ``n(c, p)`` counts the customer's
sales of product ``p``. We therefore

1. aggregate sales to one row per (customer, product) first (partial aggregation, so a
   customer with a third of all sales costs one row per task and product);
2. join those rows on the customer and a pair of blocks. A product is in block
   ``hash(product) mod k(c)``, where ``k(c)`` grows with the customer's distinct products,
   and each pair of blocks is a join key of its own. No key holds more than two blocks,
   however heavy the customer, while light customers (``k = 1``) are not copied at all;
   nothing is capped or sampled;
3. sum the products of counts per pair (again partially before the shuffle) and keep
   the top ``n`` with a top-k sort.

All pairs of a large assortment are too many to build, and nearly all are rare. By the inequality of
Cauchy and Schwarz a pair's frequency is at most ``weight(a) * weight(b)``, where ``weight(p)`` is the
root of ``sum over customers of n(c, p)^2``. The pairs of the heaviest products are counted first. The
``n``-th best of them is a floor: a product that cannot reach it even with the heaviest one is in no top
pair, and its sales are left out before pairs are built. The result stays exact for any sales; where all
products sell alike, few can be left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct products per join block of one customer; a customer with more products is
# split into ceil(products / block) blocks.
PRODUCTS_PER_BLOCK = 512
# Products whose pairs set the floor.
HEAVIEST = 50
# Product ids that are few enough to be sent to every task.
FEW_PRODUCTS = 100_000


def customer_product_counts(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per (customer, kept product) among fact rows with a known customer."""
    kept = products.select("product_id").distinct()
    return (
        sales.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .join(kept, "product_id", "left_semi")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pair_frequencies(counts: DataFrame, products_per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """``frequency`` of every pair (product_a < product_b) over all customers."""
    products = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))
    sized = counts.withColumn("k", F.ceil(products / F.lit(products_per_block)).cast("int"))
    own = sized.withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("k")).cast("int"))
    # Two blocks meet once, the lower one on the left.
    left = own.select("customer_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("k") - 1)).alias("high"), F.col("product_id").alias("left_id"), F.col("n").alias("n_a"))
    right = own.select("customer_id", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"), F.col("product_id").alias("right_id"), F.col("n").alias("n_b"))
    pairs = (
        left.join(right, ["customer_id", "low", "high"])
        .where((F.col("low") < F.col("high")) | (F.col("left_id") < F.col("right_id")))
        .withColumns({"product_a": F.least("left_id", "right_id"), "product_b": F.greatest("left_id", "right_id")})
    )
    return pairs.groupBy("product_a", "product_b").agg(
        F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("frequency")
    )


def product_weights(sales: DataFrame, products: DataFrame) -> DataFrame:
    """``squares``, the sum of squared sales per customer, of every kept product with sales."""
    counts = customer_product_counts(sales, products)
    return counts.groupBy("product_id").agg(F.sum(F.col("n") * F.col("n")).alias("squares")).checkpoint()


def _most_frequent(frequencies: DataFrame, n: int) -> DataFrame:
    return frequencies.orderBy(F.desc("frequency"), "product_a", "product_b").limit(n)


def products_of_top_pairs(sales: DataFrame, weights: DataFrame, n: int, heaviest: int = HEAVIEST) -> DataFrame:
    """The products that can be in one of the ``n`` most frequent pairs."""
    first = weights.orderBy(F.desc("squares"), "product_id").limit(heaviest)
    best = _most_frequent(pair_frequencies(customer_product_counts(sales, F.broadcast(first))), n).collect()
    if len(best) < n or n < 1:
        return weights
    largest = first.agg(F.max("squares")).first()[0]
    # The margin covers the rounding of the roots.
    reach = F.sqrt("squares") * F.sqrt(F.lit(largest)) * F.lit(1 + 1e-9)
    hopeful = weights.where(reach >= F.lit(best[-1]["frequency"]))
    return F.broadcast(hopeful) if hopeful.count() <= FEW_PRODUCTS else hopeful


def _top_pairs(sales: DataFrame, weights: DataFrame, n: int) -> DataFrame:
    return _most_frequent(pair_frequencies(customer_product_counts(sales, products_of_top_pairs(sales, weights, n))), n)


def product_affinity(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` product pairs by frequency; ties go to the lower product_a, then product_b."""
    return _top_pairs(sales, product_weights(sales, products), n)


def product_affinity_with_total(sales: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """``product_affinity`` with ``all_pairs``, the frequencies of all pairs added up.

    For each customer the total is half of the squared number of sales less the squares of each product's,
    so it needs no pairs.
    """
    weights = product_weights(sales, products)
    squares = F.col("n") * F.col("n")
    buyers = customer_product_counts(sales, products).groupBy("customer_id").agg(F.sum("n").alias("n")).agg(F.sum(squares)).first()[0]
    total = ((buyers or 0) - (weights.agg(F.sum("squares")).first()[0] or 0)) // 2
    top = _top_pairs(sales, weights, n).withColumn("all_pairs", F.lit(total).cast("bigint"))
    return top.orderBy(F.desc("frequency"), "product_a", "product_b")
