"""Catalog ingestion: parse, validate, judge and import uploads.

Uploads are judged one by one in (received_at, upload_id) order, all or
nothing, and only accepted uploads grow the catalog.  Serial judging is
reproduced without a serial loop over uploads:

* A line's rules 1-3 depend on the line alone; rule 4 (name exists) depends on
  the stored products, earlier lines of the same upload and names added by
  earlier accepted uploads.
* An upload that fails on its own ("unclean") is rejected whatever happened
  before it.  A clean upload is rejected exactly when an earlier accepted
  upload added one of its names.  Which clean uploads are accepted is a greedy
  choice in order over the uploads that share names, solved in a few rounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlane.functions.csvrecord import join_fields, split_fields
from marketlane.functions.ids import dense_index
from marketlane.functions.lineage import cut
from marketlane.functions.rules import first_failure, numbered

# Price text: optional sign, digits with an optional point, optional exponent.
PRICE_NUMERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_catalog_lines(catalog_lines: DataFrame) -> DataFrame:
    """One row per distinct (upload_id, line_no) with fields split out."""
    lines = catalog_lines.dropDuplicates(["upload_id", "line_no"])
    fields = split_fields(F.col("raw"))
    return lines.withColumn("fields", fields).select(
        "upload_id", "line_no", "raw", "received_at",
        F.size("fields").cast("int").alias("field_count"),
        F.when(F.size("fields") > 0, F.split(F.col("fields")[0], r"\|", -1)).alias("categories"),
        F.get(F.col("fields"), 1).alias("name"),
        F.get(F.col("fields"), 2).alias("price"),
    )


def price_value(price: Column) -> Column:
    """Price rounded half up to cents as decimal(18,2); null when invalid."""
    text = F.trim(price)
    exact = F.when(text.rlike(PRICE_NUMERAL), text.try_cast("decimal(38,20)"))
    cents = F.round(exact, 2)
    value = F.when(F.abs(exact) < F.lit(10 ** 16), cents.try_cast("decimal(18,2)"))
    return F.when(value > 0, value)


def _line_rules(parsed: DataFrame, name_exists: Column):
    i = F.col("line_no")
    bad_shape = (F.col("field_count") != 3) | F.exists("categories", lambda t: t == "") | (F.col("name") == "")
    return first_failure([
        (bad_shape, "R1", numbered("Incorrect number of values on line {i}.", i)),
        (F.col("price") == "", "R2", numbered("Incorrect quantity on line {i}.", i)),
        (price_value(F.col("price")).isNull(), "R3", numbered("Incorrect price on line {i}.", i)),
        (name_exists, "R4", F.concat(F.lit("Product "), F.col("name"), F.lit(" already exists."))),
    ])


def _with_name_checks(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Flags: name in stored products; name on an earlier line of the upload."""
    stored = products.select(F.lower(F.col("name")).alias("name_key")).distinct().withColumn("in_catalog", F.lit(True))
    keyed = parsed.withColumn("name_key", F.lower(F.col("name")))
    first_line = keyed.where(F.col("name").isNotNull()).groupBy("upload_id", "name_key") \
        .agg(F.min("line_no").alias("first_line_no"))
    out = keyed.join(stored, "name_key", "left").join(first_line, ["upload_id", "name_key"], "left")
    return out.withColumn("in_catalog", F.coalesce("in_catalog", F.lit(False))) \
        .withColumn("repeat_in_upload", F.coalesce(F.col("first_line_no") < F.col("line_no"), F.lit(False)))


def catalog_line_check(catalog_lines: DataFrame, products: DataFrame) -> DataFrame:
    """First failing rule per line against the given catalog and earlier lines."""
    checked = _with_name_checks(parse_catalog_lines(catalog_lines), products)
    rule, message = _line_rules(checked, F.col("in_catalog") | F.col("repeat_in_upload"))
    return checked.select("upload_id", "line_no", rule.alias("rule"), message.alias("message"))


@dataclass
class CatalogImport:
    """Results of judging a batch of uploads against the catalog."""

    uploads: DataFrame        # one verdict row per upload
    new_products: DataFrame   # upload_id, line_no, product_id, name, price
    new_categories: DataFrame  # name, category_id, first_upload_id, first_line_no
    new_links: DataFrame      # upload_id, line_no, category_name
    link_rows: DataFrame      # product_id, category_id of the new products
    products: DataFrame
    categories: DataFrame
    product_categories: DataFrame


def _upload_order() -> Column:
    """Judging order of uploads: received_at, then upload_id."""
    return F.struct(F.col("up_received_at"), F.col("upload_id"))


def _accepted_clean(claims: DataFrame) -> DataFrame:
    """Greedy in-order choice among clean uploads sharing names.

    ``claims``: (upload_id, ord, name_key) for names shared by 2+ clean
    uploads.  Returns (upload_id, accepted) for every upload in ``claims``.

    Each round accepts the uploads that are first in line for all their names and
    rejects the others in those lines.  An upload with one undecided rival before
    it has the opposite fate of that rival, and follows whatever the rival follows,
    so the distance it looks ahead doubles each round: a chain of n uploads, each
    sharing a name with the next, takes about log2(n) rounds.
    """
    c = F.col
    status = cut(claims.select("upload_id", "ord").distinct().select(
        "upload_id", "ord", F.lit(None).cast("boolean").alias("accepted"),
        F.lit(None).cast("string").alias("follows"), F.lit(False).alias("opposite")))
    while not status.where("accepted is null").isEmpty():
        live = cut(claims.join(status.where("accepted is null").select("upload_id"), "upload_id", "left_semi"))
        first = live.groupBy("name_key").agg(F.min("ord").alias("first"))
        lines = live.join(first, "name_key")
        second = lines.where(c("ord") > c("first")).groupBy("name_key").agg(F.min("ord").alias("second"))
        rivals = lines.join(second, "name_key", "left").withColumn(
            "rival", F.when(c("ord") > c("first"), c("first.upload_id"))).groupBy("upload_id").agg(
                F.min("rival").alias("rival"), F.max("rival").alias("other"),
                F.bool_or(F.coalesce(c("ord") > c("second"), F.lit(False))).alias("many"))
        target = status.select(c("upload_id").alias("follows"), c("accepted").alias("t_accepted"),
                               c("follows").alias("t_follows"), c("opposite").alias("t_opposite"))
        known = status.join(rivals, "upload_id", "left").join(target, "follows", "left").select(
            "upload_id", "ord",
            F.coalesce(c("accepted"), c("t_accepted") != c("opposite"),
                       F.when(c("many") == F.lit(False), F.when(c("rival").isNull(), True))).alias("accepted"),
            F.coalesce("t_follows", "follows", F.when(~c("many") & (c("rival") == c("other")), c("rival"))).alias("follows"),
            F.when(c("t_follows").isNotNull(), c("opposite") != c("t_opposite"))
            .when(c("follows").isNotNull(), c("opposite")).otherwise(c("rival").isNotNull()).alias("opposite"))
        known = cut(known)
        held = live.join(known.where("accepted").select("upload_id"), "upload_id", "left_semi") \
            .select("name_key", c("upload_id").alias("holder"))
        lost = live.join(held, "name_key").where(c("upload_id") != c("holder")).select("upload_id").distinct() \
            .withColumn("lost", F.lit(True))
        status = cut(known.join(lost, "upload_id", "left").select(
            "upload_id", "ord", F.coalesce("accepted", ~c("lost")).alias("accepted"), "follows", "opposite"))
    return status.select("upload_id", "accepted")


def next_id(name: str, *tables: DataFrame) -> Column:
    """A number above every ``name`` in the tables."""
    highest = [t.agg(F.coalesce(F.max(name), F.lit(-1))).scalar() for t in tables]
    return F.greatest(*highest) + 1


def judge_uploads(catalog_lines: DataFrame, products: DataFrame, categories: DataFrame,
                  product_categories: DataFrame) -> CatalogImport:
    parsed = parse_catalog_lines(catalog_lines)
    up_time = parsed.groupBy("upload_id").agg(F.min("received_at").alias("up_received_at"))
    lines = _with_name_checks(parsed, products).join(up_time, "upload_id") \
        .withColumn("ord", _upload_order())
    _, own_message = _line_rules(lines, F.col("in_catalog") | F.col("repeat_in_upload"))
    lines = cut(lines.withColumn("own_failure", own_message.isNotNull()))

    per_upload = lines.groupBy("upload_id").agg(
        F.first("ord").alias("ord"), F.count(F.lit(1)).alias("line_count"),
        F.bool_or("own_failure").alias("unclean"),
    )
    clean_names = lines.join(per_upload.where(~F.col("unclean")).select("upload_id"), "upload_id", "left_semi") \
        .select("upload_id", "ord", "name_key")
    shared = clean_names.groupBy("name_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    claims = clean_names.join(shared.select("name_key"), "name_key", "left_semi")
    contested = _accepted_clean(claims)
    accepted = per_upload.where(~F.col("unclean")).join(contested, "upload_id", "left") \
        .where(F.coalesce(F.col("accepted"), F.lit(True))).select("upload_id", F.lit(True).alias("accepted"))

    # Names added by accepted uploads; each such name is added exactly once.
    added = lines.join(accepted, "upload_id", "left_semi").select("name_key", F.col("ord").alias("added_ord"))
    judged = lines.join(added, "name_key", "left").withColumn(
        "added_before", F.coalesce(F.col("added_ord") < F.col("ord"), F.lit(False)))
    _, message = _line_rules(judged, F.col("in_catalog") | F.col("repeat_in_upload") | F.col("added_before"))
    judged = judged.withColumn("message", message)
    failed = judged.where(F.col("message").isNotNull()).groupBy("upload_id").agg(
        F.min_by(F.struct("line_no", "message"), "line_no").alias("f"))
    uploads = per_upload.join(accepted, "upload_id", "left").join(failed, "upload_id", "left").select(
        "upload_id", F.col("ord.up_received_at").alias("received_at"), "line_count",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        F.col("f.line_no").alias("failed_line"), F.col("f.message").alias("message"),
        F.when(F.col("accepted"), F.col("line_count")).otherwise(F.lit(0)).cast("long").alias("products_added"),
    )

    acc_lines = lines.join(accepted, "upload_id", "left_semi")
    new_products = dense_index(
        acc_lines, ["up_received_at", "upload_id", "line_no"], "product_id",
        start=next_id("product_id", products, product_categories),
    ).select("upload_id", "line_no", "product_id", "name", price_value(F.col("price")).alias("price"))

    tokens = acc_lines.select("upload_id", "line_no", "up_received_at",
                              F.posexplode("categories").alias("pos", "token")) \
        .withColumn("token_key", F.lower(F.col("token")))
    existing = categories.groupBy(F.lower(F.col("name")).alias("token_key")).agg(
        F.min_by("name", "category_id").alias("existing_name"))
    fresh = tokens.join(existing, "token_key", "left_anti").groupBy("token_key").agg(
        F.min(F.struct("up_received_at", "upload_id", "line_no", "pos", "token")).alias("first"))
    new_categories = dense_index(
        fresh, [F.col("first")], "category_id",
        start=next_id("category_id", categories, product_categories),
    ).select(F.col("first.token").alias("name"), "category_id",
             F.col("first.upload_id").alias("first_upload_id"), F.col("first.line_no").alias("first_line_no"),
             "token_key")

    line_tokens = tokens.select("upload_id", "line_no", "token_key").distinct()
    named = line_tokens.join(existing, "token_key", "left") \
        .join(new_categories.select("token_key", F.col("name").alias("new_name"), "category_id"), "token_key", "left")
    new_links = named.select("upload_id", "line_no",
                             F.coalesce("existing_name", "new_name").alias("category_name"))

    # Tables after the import.
    existing_ids = categories.groupBy(F.lower(F.col("name")).alias("token_key")).agg(
        F.min("category_id").alias("existing_id"))
    link_ids = line_tokens.join(existing_ids, "token_key", "left") \
        .join(new_categories.select("token_key", "category_id"), "token_key", "left") \
        .select("upload_id", "line_no", F.coalesce("existing_id", "category_id").alias("category_id"))
    link_rows = link_ids.join(new_products.select("upload_id", "line_no", "product_id"), ["upload_id", "line_no"]) \
        .select("product_id", "category_id")
    return CatalogImport(
        uploads=uploads,
        new_products=new_products,
        new_categories=new_categories.drop("token_key"),
        new_links=new_links,
        link_rows=link_rows,
        products=products.unionByName(new_products.select("product_id", "name", "price")),
        categories=categories.unionByName(new_categories.select("category_id", "name")),
        product_categories=product_categories.unionByName(link_rows),
    )


def catalog_rows(products: DataFrame, categories: DataFrame, product_categories: DataFrame) -> DataFrame:
    """Every row of the three catalog tables in one, with the names that its ids stand for."""
    p = products.select("product_id", F.col("name").alias("product_name"))
    c = categories.select("category_id", F.col("name").alias("category_name"))
    none = F.lit(None)
    columns = ["table", "product_id", "category_id", "product_name", "category_name", "price"]
    return products.select(
        F.lit("products").alias("table"), "product_id", none.cast("long").alias("category_id"),
        F.col("name").alias("product_name"), none.cast("string").alias("category_name"), "price",
    ).unionByName(categories.select(
        F.lit("categories").alias("table"), none.cast("long").alias("product_id"), "category_id",
        none.cast("string").alias("product_name"), F.col("name").alias("category_name"),
        none.cast("decimal(18,2)").alias("price"),
    )).unionByName(product_categories.join(p, "product_id", "left").join(c, "category_id", "left").select(
        F.lit("product_categories").alias("table"), *columns[1:5], none.cast("decimal(18,2)").alias("price")))


def catalog_export(catalog: DataFrame) -> DataFrame:
    """Each product as an upload line, or the problem an import would have with it.

    ``catalog`` is :func:`marketlane.operators.search.product_catalog`'s output.
    """
    names = F.col("categories")
    rows = catalog.withColumn("own", F.when(
        (F.size(names) == 0) | F.exists(names, lambda c: (c == "") | c.contains("|")), "category")
        .when(F.col("name") == "", "name")
        .when(F.array_join(F.array_append(names, F.col("name")), "").rlike("[\\r\\n]"), "line break")
        .when(F.col("price") <= 0, "price")).withColumn("name_key", F.lower("name"))
    first = rows.where("own is null").groupBy("name_key").agg(F.min("product_id").alias("first"))
    problem = F.coalesce("own", F.when(F.col("first") < F.col("product_id"), "repeated name"))
    return rows.join(first, "name_key", "left").withColumn("problem", problem).select(
        "product_id", F.when(F.col("problem").isNull(), join_fields(
            F.array_join("categories", "|"), F.col("name"), F.col("price").cast("string"))).alias("record"), "problem")


def resent_uploads(catalog_lines: DataFrame) -> DataFrame:
    """Uploads whose distinct (line_no, raw) content equals an earlier upload's."""
    lines = catalog_lines.select("upload_id", "line_no", "raw", "received_at").dropDuplicates(["upload_id", "line_no", "raw"])
    # Content fingerprint: order-independent sums of two independent 64-bit hashes.
    h1 = F.xxhash64("line_no", "raw")
    h2 = F.hash("raw", "line_no").cast("long") * F.lit(2654435761) + F.length("raw")
    prints = lines.groupBy("upload_id").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("h1"), F.sum(h2.cast("decimal(38,0)")).alias("h2"),
    )
    first = prints.groupBy("h1", "h2", "lines").agg(
        F.min(F.struct("received_at", "upload_id")).alias("first"))
    cand = prints.join(first, ["h1", "h2", "lines"]).where(F.col("first.upload_id") != F.col("upload_id")) \
        .select("upload_id", F.col("first.upload_id").alias("first_upload_id"), "lines")
    # Confirm candidates line by line: every line of one must exist in the other.
    a = lines.select("upload_id", "line_no", "raw")
    b = lines.select(F.col("upload_id").alias("first_upload_id"), "line_no", "raw")
    matched = cand.join(a, "upload_id").join(b, ["first_upload_id", "line_no", "raw"]) \
        .groupBy("upload_id", "first_upload_id", "lines").agg(F.count(F.lit(1)).alias("matched"))
    return matched.where(F.col("matched") == F.col("lines")).select("upload_id", "first_upload_id", "lines")
