"""Learned suggestions and forecasts, trained and applied as Spark jobs.

Category suggestion scores a category for a product name by blending the
category's popularity with per-token evidence ``P(category | token)``
(add-alpha smoothed towards popularity).  A common word meets most categories, so
a product is not scored against every category that its tokens meet.  A category
less popular than the third most popular one can only pass it if one of the tokens
favours it by enough to make up for that.  Few categories can have so much of a token's
evidence, however many there are, and the exact top three are among these and the
three most popular ones.  The blend weight is chosen on a validation slice of the
training products; weight 0 is pure popularity, so validation never prefers a model
worse than that baseline.

The demand forecast compares a few simple forecasters (recent mean, recent
median, long-run mean and blends) on a backtest over the weeks before the
cutoff and applies the one with the lowest mean absolute error.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlane.functions.lineage import cut
from marketlane.functions.topk import top_k_per_group

ALPHA = 2.0
WEIGHTS = (0.0, 0.25, 0.5, 0.75, 0.9)


def name_tokens(col):
    return F.array_distinct(F.filter(F.split(F.lower(col), r"[^\p{L}\p{N}]+"), lambda t: F.length(t) > 1))


def _train_stats(train: DataFrame, targets: DataFrame, links: DataFrame, n_train: int):
    """Popularity of each category; counts and evidence of the tokens that ``targets`` have."""
    train_links = links.join(train.select("product_id"), "product_id", "left_semi")
    prior = train_links.groupBy("category_id").agg(F.countDistinct("product_id").alias("n_c")) \
        .withColumn("p_c", F.col("n_c") / F.lit(float(n_train)))
    wanted = targets.select(F.explode("tokens").alias("token")).distinct()
    tokens = train.select("product_id", F.explode("tokens").alias("token")).join(wanted, "token", "left_semi")
    df = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("n_t"))
    tc = tokens.join(train_links, "product_id").groupBy("token", "category_id").agg(F.count(F.lit(1)).alias("n_tc")) \
        .join(df, "token").select("token", "category_id", (F.col("n_tc") / (F.col("n_t") + F.lit(ALPHA))).alias("e"))
    return cut(prior), cut(df), cut(tc)


def _candidates(targets: DataFrame, prior: DataFrame, df: DataFrame, tc: DataFrame, weights) -> DataFrame:
    """(product_id, category_id, p_c, e, k, smooth): every category that can reach a top three."""
    top = prior.orderBy(F.col("p_c").desc(), F.col("category_id")).limit(3).collect()
    third = top[2].p_c if len(top) == 3 else 0.0
    w = max(weights)
    # To pass, a category's mean evidence has to make up for its lower popularity, so that of one token must.
    lead = (F.lit(third) - F.col("p_c")) * F.lit((1 - w) / w if w else math.inf)
    strong = tc.join(prior, "category_id").where((F.lit(w) > 0) & (F.col("e") >= lead - F.lit(1e-9))).select("token", "category_id")
    toks = targets.select("product_id", F.explode("tokens").alias("token")).join(df, "token")
    fallback = targets.select("product_id", F.explode(F.array(*[F.lit(r.category_id) for r in top])).alias("category_id"))
    cands = toks.join(strong, "token").select("product_id", "category_id").unionByName(fallback).distinct()
    return cands.join(toks, "product_id", "left").join(tc, ["token", "category_id"], "left") \
        .groupBy("product_id", "category_id").agg(
            F.count("token").alias("k"), F.coalesce(F.sum("e"), F.lit(0.0)).alias("e"),
            F.coalesce(F.sum(F.lit(ALPHA) / (F.col("n_t") + F.lit(ALPHA))), F.lit(0.0)).alias("smooth")) \
        .join(prior.select("category_id", "p_c"), "category_id")


def _top3(cands: DataFrame, weights) -> DataFrame:
    """Top three per (product_id, weight) with blended scores."""
    k = F.coalesce(F.col("k"), F.lit(0))
    token_part = (F.coalesce(F.col("e"), F.lit(0.0)) + F.col("p_c") * F.col("smooth")) / k
    w = F.col("weight")
    score = F.when(k > 0, (F.lit(1.0) - w) * F.col("p_c") + w * token_part).otherwise(F.col("p_c"))
    scored = cands.withColumn("weight", F.explode(F.array(*[F.lit(float(x)) for x in weights]))) \
        .withColumn("score", score)
    top = top_k_per_group(scored, ["product_id", "weight"], [F.col("score").desc(), F.col("category_id")], 3,
                          salt_on="category_id")
    return top.select("product_id", "weight", F.col("rank").cast("int").alias("rank"), "category_id",
                      F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)).alias("score"))


def category_suggestion(products: DataFrame, product_categories: DataFrame) -> DataFrame:
    links = product_categories.select("product_id", "category_id").distinct() \
        .join(products.select("product_id"), "product_id", "left_semi")
    linked = links.select("product_id").distinct()
    items = products.select("product_id", name_tokens(F.col("name")).alias("tokens"))
    is_holdout = F.col("product_id") % 10 == 0
    train = items.where(~is_holdout).join(linked, "product_id", "left_semi")
    targets = items.where(is_holdout).unionByName(items.join(linked, "product_id", "left_anti")).distinct()

    # Choose the blend weight on a validation slice of the training products.
    is_val = F.col("product_id") % 10 == 1
    fit, val = train.where(~is_val), train.where(is_val)
    n_fit = fit.count()
    best_w = 0.0
    if n_fit:
        top = _top3(_candidates(val, *_train_stats(fit, val, links, n_fit), WEIGHTS), WEIGHTS)
        hits = top.join(links, ["product_id", "category_id"], "left_semi").select("product_id", "weight").distinct() \
            .groupBy("weight").agg(F.count(F.lit(1)).alias("hits")).collect()
        rates = {r.weight: r.hits for r in hits}
        best_w = max(WEIGHTS, key=lambda x: (rates.get(float(x), 0), -x))
    n_train = max(train.count(), 1)
    return _top3(_candidates(targets, *_train_stats(train, targets, links, n_train), [best_w]), [best_w]).drop("weight")


def _weekly_units(order_lines: DataFrame, shop_orders: DataFrame) -> DataFrame:
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        shop_orders.select("order_id", F.date_trunc("week", F.col("created_at")).cast("date").alias("week")), "order_id")
    return lines.groupBy("product_id", "week").agg(F.sum("quantity").cast("double").alias("units"))


def _features(weekly: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per product with units before ``cutoff``: recent-window stats and long-run mean."""
    hist = weekly.where(F.col("week") < F.lit(cutoff))
    start = cutoff - dt.timedelta(weeks=8)
    first = hist.groupBy("product_id").agg(F.min("week").alias("first_week"), F.sum("units").alias("total"))
    weeks8 = F.sequence(F.lit(start), F.lit(cutoff - dt.timedelta(weeks=1)), F.expr("INTERVAL 7 DAYS"))
    grid = first.select("product_id", F.explode(weeks8).alias("week"))
    recent = grid.join(hist, ["product_id", "week"], "left").fillna(0.0, ["units"]) \
        .groupBy("product_id").agg(F.avg("units").alias("mean8"),
                                   F.array_sort(F.collect_list("units")).alias("sorted8"))
    n_weeks = F.greatest(F.floor(F.datediff(F.lit(cutoff), F.col("first_week")) / 7), F.lit(1))
    return first.join(recent, "product_id").select(
        "product_id", "mean8", ((F.col("sorted8")[3] + F.col("sorted8")[4]) / 2).alias("median8"),
        (F.col("total") / n_weeks).alias("mean_all"))


def forecasters() -> dict:
    """Candidate forecasts over the recent-window features."""
    return {
        "mean8": F.col("mean8"),
        "median8": F.col("median8"),
        "mean_all": F.col("mean_all"),
        "blend": (F.col("median8") + F.col("mean8")) / 2,
        "shrunk": 0.75 * F.col("mean8"),
        "median_long": (F.col("median8") + F.col("mean_all")) / 2,
    }


def _actuals(weekly: DataFrame, feats: DataFrame, cutoff: dt.date) -> DataFrame:
    weeks = F.array(*[F.lit(cutoff + dt.timedelta(weeks=i)) for i in range(4)])
    grid = feats.select("product_id", F.explode(weeks).alias("week_start"))
    return grid.join(weekly.withColumnRenamed("week", "week_start"), ["product_id", "week_start"], "left") \
        .fillna(0.0, ["units"])


def weekly_demand_forecast(order_lines: DataFrame, shop_orders: DataFrame,
                           cutoff: dt.date = dt.date(2025, 12, 1)) -> DataFrame:
    weekly = _weekly_units(order_lines, shop_orders)
    back = cutoff - dt.timedelta(weeks=4)
    bfeat = _features(weekly, back)
    scored = _actuals(weekly, bfeat, back).join(bfeat, "product_id")
    candidates = forecasters()
    errs = scored.agg(*[F.avg(F.abs(expr - F.col("units"))).alias(name) for name, expr in candidates.items()]).first()
    best = min(candidates, key=lambda n: (errs[n] if errs[n] is not None else float("inf")))
    feats = _features(weekly, cutoff)
    weeks = F.array(*[F.lit(cutoff + dt.timedelta(weeks=i)) for i in range(4)])
    return feats.select("product_id", F.explode(weeks).alias("week_start"),
                        F.greatest(candidates[best], F.lit(0.0)).alias("forecast"))
