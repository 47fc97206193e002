"""The film-rental database: normalised tables, the star built from them and
the reports and views over both.

Inputs: ``film``, ``actor_credit``, ``inventory``, ``store_staff`` (one row
per staff member, with their store), ``renter`` (customers with addresses),
``rental`` and ``payment``. Payments and rentals grow with the business; the
others are reference data. Aggregations run before joins wherever the result
allows it, so the wide joins see one row per key instead of one per payment.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.functions.scalars import array_to_text, change_case, date_key, \
    letter_digit_tokens, month_bounds, overdue_days
from sparkwright.operators import quality
from sparkwright.operators.scans import dense_ids

MONEY = T.DecimalType(18, 2)


def _money(c: Column) -> Column:
    return c.cast(MONEY)


# Paths through the normalised tables ----------------------------------------

def payment_items(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payments with the rented copy's film and store; payments whose rental
    or copy is missing are left out."""
    return (payment.join(rental.select("rental_id", "inventory_id"), "rental_id")
            .join(inventory.select("inventory_id", "film_id", "store_id"), "inventory_id"))


def store_managers(store_staff: DataFrame) -> DataFrame:
    """One row per store: its address and its manager's name (null when the
    manager has no staff row)."""
    store = F.min_by(F.struct("store_address", "store_district", "store_city",
                              "store_country", "store_manager_staff_id"), F.col("staff_id"))
    stores = store_staff.groupBy("store_id").agg(store.alias("_s")).select("store_id", "_s.*")
    managers = store_staff.select(F.col("staff_id").alias("store_manager_staff_id"),
                                  F.col("first_name").alias("manager_first_name"),
                                  F.col("last_name").alias("manager_last_name"))
    return stores.join(managers, "store_manager_staff_id", "left")


# Dimensions and fact ----------------------------------------------------------

def date_dimension(payment: DataFrame) -> DataFrame:
    d = payment.select(F.to_date("payment_date").alias("date")).distinct()
    c = F.col("date")
    return d.select(date_key(c).alias("date_key"), "date", F.year(c).alias("year"),
                    F.quarter(c).alias("quarter"), F.month(c).alias("month"),
                    F.dayofmonth(c).alias("day"), F.weekofyear(c).alias("week"),
                    F.dayofweek(c).isin(1, 7).alias("is_weekend"))


def customer_dimension(renter: DataFrame, load_date: dt.date) -> DataFrame:
    d = F.lit(load_date).cast("date")
    return renter.select(F.col("customer_id").alias("customer_key"), "customer_id", "first_name",
                         "last_name", "email", "address", "address2", "district", "city",
                         "country", "postal_code", "phone", "active", "create_date",
                         d.alias("start_date"), d.alias("end_date"))


def movie_dimension(film: DataFrame) -> DataFrame:
    return film.select(F.col("film_id").alias("movie_key"), "film_id", "title", "description",
                       "release_year", "language", "original_language", "rental_duration",
                       "length", "rating",
                       array_to_text("special_features").alias("special_features"))


def store_dimension(store_staff: DataFrame, load_date: dt.date) -> DataFrame:
    d = F.lit(load_date).cast("date")
    s = store_managers(store_staff)
    return s.select(F.col("store_id").alias("store_key"), "store_id",
                    F.col("store_address").alias("address"),
                    F.col("store_district").alias("district"),
                    F.col("store_city").alias("city"), F.col("store_country").alias("country"),
                    "manager_first_name", "manager_last_name",
                    d.alias("start_date"), d.alias("end_date"))


def sales_fact(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
               with_key: bool = True) -> DataFrame:
    """One row per payment whose rental and copy exist, with four dimension keys."""
    rows = payment_items(payment, rental, inventory).select(
        "payment_id", date_key("payment_date").alias("date_key"),
        F.col("customer_id").alias("customer_key"), F.col("film_id").alias("movie_key"),
        F.col("store_id").alias("store_key"), F.col("amount").alias("sales_amount"))
    cols = ["date_key", "customer_key", "movie_key", "store_key", "sales_amount"]
    if not with_key:
        return rows.select(*cols)
    return dense_ids(rows, ["payment_id"], "sales_key").select("sales_key", *cols)


STAR_SCHEMAS = {
    "dim_date": T.StructType([
        T.StructField("date_key", T.IntegerType(), False), T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()), T.StructField("quarter", T.IntegerType()),
        T.StructField("month", T.IntegerType()), T.StructField("day", T.IntegerType()),
        T.StructField("week", T.IntegerType()), T.StructField("is_weekend", T.BooleanType())]),
    "dim_customer": T.StructType([
        T.StructField("customer_key", T.LongType(), False), T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()), T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("address", T.StringType()),
        T.StructField("address2", T.StringType()), T.StructField("district", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()), T.StructField("phone", T.StringType()),
        T.StructField("active", T.IntegerType()), T.StructField("create_date", T.DateType()),
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())]),
    "dim_movie": T.StructType([
        T.StructField("movie_key", T.LongType(), False), T.StructField("film_id", T.LongType()),
        T.StructField("title", T.StringType()), T.StructField("description", T.StringType()),
        T.StructField("release_year", T.IntegerType()), T.StructField("language", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("rental_duration", T.ShortType()), T.StructField("length", T.ShortType()),
        T.StructField("rating", T.StringType()), T.StructField("special_features", T.StringType())]),
    "dim_store": T.StructType([
        T.StructField("store_key", T.LongType(), False), T.StructField("store_id", T.LongType()),
        T.StructField("address", T.StringType()), T.StructField("district", T.StringType()),
        T.StructField("city", T.StringType()), T.StructField("country", T.StringType()),
        T.StructField("manager_first_name", T.StringType()),
        T.StructField("manager_last_name", T.StringType()),
        T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType())]),
    "fact_sales": T.StructType([
        T.StructField("sales_key", T.LongType(), False),
        T.StructField("date_key", T.IntegerType()), T.StructField("customer_key", T.LongType()),
        T.StructField("movie_key", T.LongType()), T.StructField("store_key", T.LongType()),
        T.StructField("sales_amount", T.DecimalType(5, 2))]),
}


def build_rental_star(payment: DataFrame, rental: DataFrame, inventory: DataFrame,
                      film: DataFrame, renter: DataFrame, store_staff: DataFrame,
                      output: str, load_date: dt.date) -> tuple[dict[str, str], DataFrame]:
    """Write the four dimensions, then the fact, each replacing its previous
    version, and beside them ``missing_keys``, a report of fact keys that are
    missing from their dimension. Returns the table locations and the report."""
    from sparkwright.operators.loads import align_to
    base = output.rstrip("/")
    dims = {
        "dim_date": date_dimension(payment),
        "dim_customer": customer_dimension(renter, load_date),
        "dim_movie": movie_dimension(film),
        "dim_store": store_dimension(store_staff, load_date),
    }
    locs = {}
    for name, df in dims.items():
        locs[name] = f"{base}/{name}"
        align_to(df, STAR_SCHEMAS[name]).write.mode("overwrite").parquet(locs[name])
    locs["fact_sales"] = f"{base}/fact_sales"
    align_to(sales_fact(payment, rental, inventory), STAR_SCHEMAS["fact_sales"]) \
        .write.mode("overwrite").parquet(locs["fact_sales"])
    spark = payment.sparkSession
    fact = spark.read.parquet(locs["fact_sales"])
    written = {n: spark.read.parquet(p) for n, p in locs.items()}
    report = reduce(DataFrame.unionByName, [
        quality.check_references(fact, "fact_sales", "date_key", written["dim_date"], "date_key"),
        quality.check_references(fact, "fact_sales", "customer_key", written["dim_customer"],
                                 "customer_key"),
        quality.check_references(fact, "fact_sales", "movie_key", written["dim_movie"],
                                 "movie_key"),
        quality.check_references(fact, "fact_sales", "store_key", written["dim_store"],
                                 "store_key"),
    ])
    locs["missing_keys"] = f"{base}/missing_keys"
    report.coalesce(1).write.mode("overwrite").parquet(locs["missing_keys"])
    return locs, spark.read.parquet(locs["missing_keys"])


def _day_and_month(fact: DataFrame) -> DataFrame:
    """The fact with the day and month that its ``date_key`` (yyyyMMdd) spells,
    so that reports need no join to the few dates."""
    return fact.where("date_key is not null").withColumns({
        "day": F.col("date_key") % 100, "month": F.floor(F.col("date_key") / 100 % 100).cast("int")})


def revenue_star(fact: DataFrame, dim_movie: DataFrame, dim_customer: DataFrame,
                 dim_store: DataFrame) -> DataFrame:
    """Sales summed over the cube's attributes: day, month, rating, the
    customer's city, district and country, and the store's country.

    Sales are summed per store before stores are joined: there are few of
    them, and a join on their key would send the whole fact to a few tasks.
    """
    attributes = ["day", "month", "rating", "city", "district", "country"]
    per_store = (_day_and_month(fact)
                 .select("day", "month", "movie_key", "customer_key", "store_key", "sales_amount")
                 .join(dim_movie.select("movie_key", "rating"), "movie_key")
                 .join(dim_customer.select("customer_key", "city", "district", "country"),
                       "customer_key")
                 .groupBy(*attributes, "store_key")
                 .agg(F.sum("sales_amount").alias("sales_amount")))
    return per_store.join(dim_store.select("store_key", F.col("country").alias("store_country")),
                          "store_key")


def star_frames(payment, rental, inventory, film, renter, store_staff,
                load_date: dt.date) -> dict[str, DataFrame]:
    """The star as unwritten DataFrames (the fact without its surrogate key)."""
    return {
        "fact": sales_fact(payment, rental, inventory, with_key=False),
        "dim_date": date_dimension(payment),
        "dim_movie": movie_dimension(film),
        "dim_customer": customer_dimension(renter, load_date),
        "dim_store": store_dimension(store_staff, load_date),
    }


# OLAP over the star ------------------------------------------------------------

def cuboid(star: DataFrame, dims: Sequence[str]) -> DataFrame:
    return star.groupBy(*dims).agg(_money(F.sum("sales_amount")).alias("revenue"))


def top_cells(star: DataFrame, dims: Sequence[str], order: Sequence[Column], k: int = 20,
              where: Column | None = None) -> DataFrame:
    """The ``k`` cells of a cuboid with most revenue, in ``order``."""
    s = star if where is None else star.filter(where)
    return cuboid(s, dims).orderBy(*order).limit(k)


def revenue_cuboid_top(star: DataFrame, k: int = 20) -> DataFrame:
    return top_cells(star, ["day", "rating", "city"],
                     [F.desc("revenue"), F.desc("city"), F.asc("day"), F.asc_nulls_last("rating")], k)


def revenue_slice(star: DataFrame, rating: str = "PG-13", k: int = 20) -> DataFrame:
    return top_cells(star, ["day", "rating", "city"],
                     [F.desc("revenue"), F.desc("city"), F.asc("day")], k,
                     where=F.col("rating") == rating)


def revenue_dice(star: DataFrame, ratings: Sequence[str], days: Sequence[int],
                 cities: DataFrame | Sequence[str]) -> DataFrame:
    """Cells for rating, day and city value lists; ``cities`` is a list or a
    one-column DataFrame of names (applied as a semi-join)."""
    s = star.filter(F.col("rating").isin(*ratings) & F.col("day").isin(*days))
    if isinstance(cities, DataFrame):
        s = s.join(cities.select(F.col(cities.columns[0]).alias("city")), "city", "left_semi")
    else:
        s = s.filter(F.col("city").isin(*cities))
    return cuboid(s, ["day", "rating", "city"]).orderBy(
        F.desc("revenue"), F.desc("city"), F.asc("day"), F.asc("rating"))


def revenue_roll_up(star: DataFrame, k: int = 20) -> DataFrame:
    return top_cells(star, ["day", "rating", "country"],
                     [F.desc("revenue"), F.asc("country"), F.asc("day"), F.asc_nulls_last("rating")], k)


def revenue_drill_down(star: DataFrame, k: int = 20) -> DataFrame:
    return top_cells(star, ["day", "rating", "district"],
                     [F.desc("revenue"), F.asc("district"), F.asc("day"), F.asc_nulls_last("rating")], k)


def revenue_grouping_sets(star: DataFrame, country: str = "country") -> DataFrame:
    """Total, by month, by country and by both in one pass (an Expand and
    one aggregate). ``gid`` tells a rolled-up column from a real null."""
    s = star.withColumn("_country", F.col(country))
    g = s.groupingSets([[], ["month"], ["_country"], ["month", "_country"]], "month", "_country")
    return g.agg(F.grouping_id().cast("int").alias("gid"),
                 _money(F.sum("sales_amount")).alias("revenue")) \
        .select("month", F.col("_country").alias("country"), "gid", "revenue")


def revenue_cube(star: DataFrame) -> DataFrame:
    """Every subtotal of revenue over payment month and store country."""
    s = star.withColumn("country", F.col("store_country"))
    return (s.cube("month", "country")
            .agg(F.grouping_id().cast("int").alias("gid"),
                 _money(F.sum("sales_amount")).alias("revenue"))
            .select("month", "country", "gid", "revenue"))


def revenue_union_of_groupings(star: DataFrame) -> DataFrame:
    """The cube written as four separate groupings padded with nulls."""
    s = star.withColumn("country", F.col("store_country"))
    total = F.sum("sales_amount")
    parts = [
        s.groupBy("month", "country").agg(F.lit(0).alias("gid"), _money(total).alias("revenue")),
        s.groupBy("month").agg(F.lit(1).alias("gid"), _money(total).alias("revenue")),
        s.groupBy("country").agg(F.lit(2).alias("gid"), _money(total).alias("revenue")),
        s.agg(F.lit(3).alias("gid"), _money(total).alias("revenue")),
    ]
    out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return out.select("month", "country", F.col("gid").cast("int"), "revenue")


# Reports over the normalised tables --------------------------------------------

def top_films(payment, rental, inventory, film, k: int = 10) -> DataFrame:
    per_film = (payment_items(payment, rental, inventory).groupBy("film_id")
                .agg(_money(F.sum("amount")).alias("revenue")))
    return (per_film.join(film.select("film_id", "title"), "film_id")
            .orderBy(F.desc("revenue"), F.asc("film_id")).limit(k)
            .select("film_id", "title", "revenue"))


def top_customer_cities(payment, renter, k: int = 10) -> DataFrame:
    per_customer = payment.groupBy("customer_id").agg(F.sum("amount").alias("_a"))
    per_city = (per_customer.join(renter.select("customer_id", "city"), "customer_id")
                .groupBy("city").agg(_money(F.sum("_a")).alias("revenue")))
    return per_city.orderBy(F.desc("revenue"), F.asc("city")).limit(k)


def monthly_revenue(payment) -> DataFrame:
    return (payment.groupBy(F.month("payment_date").alias("month"))
            .agg(_money(F.sum("amount")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("month")))


def film_city_month_revenue(payment, rental, inventory, film, renter) -> DataFrame:
    """Revenue by film title, customer city and payment month through the
    normalised tables."""
    rows = (payment_items(payment, rental, inventory)
            .join(film.select("film_id", "title"), "film_id")
            .join(renter.select("customer_id", "city"), "customer_id"))
    return (rows.groupBy("title", "city", F.month("payment_date").alias("month"))
            .agg(_money(F.sum("amount")).alias("revenue")))


def film_city_month_revenue_star(fact, dim_movie, dim_customer) -> DataFrame:
    """The same revenue through the star: two joins instead of five."""
    rows = (_day_and_month(fact)
            .join(dim_movie.select("movie_key", "title"), "movie_key")
            .join(dim_customer.select("customer_key", "city"), "customer_key"))
    return rows.groupBy("title", "city", "month").agg(_money(F.sum("sales_amount")).alias("revenue"))


def big_spenders(payment, renter, rental, inventory, film, threshold: float = 30.00) -> DataFrame:
    """Payments above ``threshold`` with the payer's name, the film rented and
    the payer's rewards flag."""
    items = (rental.select("rental_id", "inventory_id")
             .join(inventory.select("inventory_id", "film_id"), "inventory_id")
             .join(film.select("film_id", "title"), "film_id")
             .select("rental_id", F.col("title").alias("item")))
    big = payment.filter(F.col("amount") > F.lit(threshold).cast("decimal(10,2)"))
    return (big.join(renter.select("customer_id", "first_name", "last_name", "activebool"),
                     "customer_id")
            .join(items, "rental_id", "left")
            .select("payment_id", "customer_id",
                    F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
                    "item",
                    F.col("activebool").alias("rewards"), "amount"))


def customer_list(renter) -> DataFrame:
    return renter.select(
        F.col("customer_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address", F.col("postal_code").alias("zip_code"), "phone", "city", "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"))


def staff_list(store_staff) -> DataFrame:
    return store_staff.select(
        F.col("staff_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        F.col("store_address").alias("address"), F.col("store_city").alias("city"),
        F.col("store_country").alias("country"), F.col("store_id").alias("sid"))


def _joined_names(names: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_list(names)), ", ")


def film_list(film, actor_credit, cased: bool = False) -> DataFrame:
    """Each film and category with its actors' names in one text; films
    without credited actors are absent."""
    if cased:
        name = F.concat(change_case("first_name", "capitalize"),
                        change_case("last_name", "capitalize"))
    else:
        name = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    actors = (actor_credit.filter(F.col("film_id").isNotNull()).groupBy("film_id")
              .agg(_joined_names(name).alias("actors")))
    return (film.join(actors, "film_id")
            .select(F.col("film_id").alias("fid"), "title", "description",
                    F.explode(F.array_distinct("categories")).alias("category"),
                    F.col("rental_rate").alias("price"), "length", "rating", "actors"))


def actor_info(actor_credit, film) -> DataFrame:
    """Per actor, ``category: title, title`` entries for each category of
    their films, joined by ', ' in category order; null without films."""
    actors = (actor_credit.groupBy("actor_id")
              .agg(F.min(F.struct("first_name", "last_name")).alias("_n"))
              .select("actor_id", "_n.first_name", "_n.last_name"))
    credited = (actor_credit.filter(F.col("film_id").isNotNull())
                .select("actor_id", "film_id").distinct()
                .join(film.select("film_id", "title", "categories"), "film_id")
                .select("actor_id", "title",
                        F.explode(F.array_distinct("categories")).alias("category")))
    per_category = (credited.groupBy("actor_id", "category")
                    .agg(_joined_names(F.col("title")).alias("_titles"))
                    .select("actor_id", F.struct("category", "_titles").alias("_e")))
    per_actor = per_category.groupBy("actor_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("_e")),
                                 lambda e: F.concat(e["category"], F.lit(": "), e["_titles"])),
                     ", ").alias("film_info"))
    return actors.join(per_actor, "actor_id", "left") \
        .select("actor_id", "first_name", "last_name", "film_info")


def sales_by_category(payment, rental, inventory, film) -> DataFrame:
    per_film = (payment_items(payment, rental, inventory).groupBy("film_id")
                .agg(F.sum("amount").alias("_a")))
    rows = per_film.join(film.select("film_id", "categories"), "film_id") \
        .select("_a", F.explode(F.array_distinct("categories")).alias("category"))
    return (rows.groupBy("category").agg(_money(F.sum("_a")).alias("total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("category")))


def sales_by_store(payment, rental, inventory, store_staff) -> DataFrame:
    per_store = (payment_items(payment, rental, inventory).groupBy("store_id")
                 .agg(_money(F.sum("amount")).alias("total_sales")))
    stores = store_managers(store_staff).filter(F.col("manager_first_name").isNotNull()
                                                | F.col("manager_last_name").isNotNull())
    return (per_store.join(stores, "store_id")
            .orderBy("store_country", "store_city", "store_id")
            .select("store_id",
                    F.concat(F.col("store_city"), F.lit(","), F.col("store_country")).alias("store"),
                    F.concat(F.col("manager_first_name"), F.lit(" "),
                             F.col("manager_last_name")).alias("manager"),
                    "total_sales"))


def _open_rentals(rental) -> DataFrame:
    return rental.filter(F.col("return_date").isNull())


def inventory_in_stock(inventory, rental) -> DataFrame:
    """A copy is in stock unless some rental of it has no return date."""
    out_ids = _open_rentals(rental).select("inventory_id").distinct() \
        .withColumn("_out", F.lit(True))
    return (inventory.join(out_ids, "inventory_id", "left")
            .select("inventory_id", "film_id", "store_id",
                    F.col("_out").isNull().alias("in_stock")))


def film_stock(inventory, rental) -> DataFrame:
    s = inventory_in_stock(inventory, rental)
    return s.groupBy("film_id", "store_id").agg(
        F.count_if(F.col("in_stock")).alias("in_stock_copies"),
        F.count_if(~F.col("in_stock")).alias("out_copies"))


def inventory_holder(inventory, rental) -> DataFrame:
    """The customer of each copy's latest open rental, otherwise null."""
    holder = (_open_rentals(rental).groupBy("inventory_id")
              .agg(F.max_by("customer_id", F.struct("rental_date", "rental_id"))
                   .alias("customer_id")))
    return inventory.select("inventory_id").join(holder, "inventory_id", "left")


def customer_balance(renter, rental, inventory, film, payment, as_of: dt.datetime) -> DataFrame:
    """Rental fees plus one unit per whole overdue day, minus payments, up to
    ``as_of``. Each side is aggregated per customer before the joins."""
    cutoff = F.lit(as_of).cast("timestamp")
    rented = (rental.filter(F.col("rental_date") <= cutoff)
              .join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    late = F.when(F.col("return_date").isNotNull(),
                  overdue_days("rental_date", "return_date", "rental_duration")).otherwise(0)
    fees = rented.groupBy("customer_id").agg(
        _money(F.sum("rental_rate")).alias("rental_fees"),
        _money(F.sum(late) * F.lit(1.00).cast("decimal(3,2)")).alias("overdue_fees"))
    paid = (payment.filter(F.col("payment_date") <= cutoff).groupBy("customer_id")
            .agg(_money(F.sum("amount")).alias("payments")))
    zero = F.lit(0).cast(MONEY)
    out = (renter.select("customer_id").join(fees, "customer_id", "left")
           .join(paid, "customer_id", "left")
           .select("customer_id",
                   F.coalesce("rental_fees", zero).alias("rental_fees"),
                   F.coalesce("overdue_fees", zero).alias("overdue_fees"),
                   F.coalesce("payments", zero).alias("payments")))
    return out.withColumn("balance", _money(F.col("rental_fees") + F.col("overdue_fees")
                                            - F.col("payments")))


def rewards_report(payment, renter, min_purchases: int, min_amount: float,
                   as_of: dt.date) -> DataFrame:
    """Customers strictly above both thresholds in the calendar month three
    months before ``as_of``. Zero thresholds are rejected."""
    if min_purchases == 0:
        raise ValueError("min_purchases must not be 0")
    if min_amount == 0:
        raise ValueError("min_amount must not be 0")
    first, last = month_bounds(F.lit(as_of).cast("date"), 3)
    day = F.to_date("payment_date")
    window = payment.filter((day >= first) & (day <= last))
    per = (window.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("purchases"), _money(F.sum("amount")).alias("amount"))
           .filter((F.col("purchases") > min_purchases)
                   & (F.col("amount") > F.lit(min_amount).cast(MONEY))))
    return (per.join(renter.select("customer_id", "store_id", "first_name", "last_name", "email"),
                     "customer_id")
            .select("customer_id", "store_id", "first_name", "last_name", "email", "purchases",
                    "amount"))


def film_fulltext_search(film, terms: Sequence[str]) -> DataFrame:
    """Films whose title and description together contain every term as a
    whole token, case ignored, no stemming."""
    tokens = letter_digit_tokens(F.concat_ws(" ", "title", "description"))
    wanted = F.array(*[F.lower(F.lit(t)) for t in terms])
    return film.filter(F.size(F.array_except(wanted, tokens)) == 0).select("film_id", "title")


def payment_month_partitions(payment, lo: dt.date, hi: dt.date) -> DataFrame:
    """Each payment with the month partition it belongs to in ``[lo, hi)``,
    null for the rejects."""
    lo_ts, hi_ts = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    inside = (F.col("payment_date") >= lo_ts) & (F.col("payment_date") < hi_ts)
    return payment.withColumn("partition_month",
                              F.when(inside, F.trunc(F.to_date("payment_date"), "MM")))


def write_month_partitions(routed: DataFrame, accepted: str, rejected: str) -> None:
    """Accepted rows to a table partitioned by month, rejects to their own output."""
    from sparkwright.operators.loads import write_partitioned
    write_partitioned(routed.filter(F.col("partition_month").isNotNull()), accepted,
                      ["partition_month"])
    routed.filter(F.col("partition_month").isNull()).drop("partition_month") \
        .write.mode("overwrite").parquet(rejected)


def rental_key_checks(rental, payment, renter, inventory, film, store_staff) -> DataFrame:
    parts = [
        quality.check_unique(rental, "rental", ["rental_id"]),
        quality.check_unique(payment, "payment", ["payment_id"]),
        quality.check_unique(renter, "renter", ["customer_id"]),
        quality.check_unique(inventory, "inventory", ["inventory_id"]),
        quality.check_unique(film, "film", ["film_id"]),
        quality.check_unique(store_staff, "store_staff", ["staff_id"]),
        quality.check_references(payment, "payment", "rental_id", rental, "rental_id"),
        quality.check_references(payment, "payment", "customer_id", renter, "customer_id"),
        quality.check_references(rental, "rental", "customer_id", renter, "customer_id"),
        quality.check_references(rental, "rental", "inventory_id", inventory, "inventory_id"),
        quality.check_references(inventory, "inventory", "film_id", film, "film_id"),
        quality.check_references(rental, "rental", "staff_id", store_staff, "staff_id"),
        quality.check_references(payment, "payment", "staff_id", store_staff, "staff_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


# Allowed film ratings.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")


def film_domain_checks(film) -> DataFrame:
    return quality.check_domain(film, "film", [
        ("rating_allowed", "rating", ~F.col("rating").isin(*RATINGS)),
        ("year_range", "release_year", ~F.col("release_year").between(1901, 2155)),
        ("positive", "rental_duration", F.col("rental_duration") <= 0),
        ("positive", "length", F.col("length") <= 0),
        ("non_negative", "rental_rate", F.col("rental_rate") < 0),
        ("non_negative", "replacement_cost", F.col("replacement_cost") < 0),
        ("max_length", "title", F.length("title") > 255),
    ])


def overdue_rentals(rental, inventory, film) -> DataFrame:
    """Returned rentals kept longer than the film allows, with the whole days
    over the allowance."""
    rows = (rental.filter(F.col("return_date").isNotNull())
            .join(inventory.select("inventory_id", "film_id"), "inventory_id")
            .join(film.select("film_id", "rental_duration"), "film_id"))
    late = overdue_days("rental_date", "return_date", "rental_duration")
    return (rows.withColumn("overdue_days", late.cast("bigint"))
            .filter(F.col("overdue_days") > 0)
            .select("rental_id", "customer_id", "film_id", "rental_date", "return_date",
                    "rental_duration", "overdue_days"))


def store_monthly_revenue(payment, rental, inventory) -> DataFrame:
    """Payment revenue per store of the rented copy and calendar month."""
    items = payment_items(payment, rental, inventory)
    return (items.groupBy("store_id", F.trunc(F.to_date("payment_date"), "MM").alias("month"))
            .agg(_money(F.sum("amount")).alias("revenue"),
                 F.count(F.lit(1)).alias("payments")))


# Accounts --------------------------------------------------------------------

def merge_customers(renter, rental, payment, merges, deletes, location: str) -> DataFrame:
    """Merge and delete customer accounts: rentals and payments pass to the
    account that survives, and one that still has any isn't deleted. Writes the
    three changed tables and returns the verdict on each customer."""
    from sparkwright.operators.key_changes import change_keys
    children = {"rentals": (rental, "customer_id"), "payments": (payment, "customer_id")}
    verdicts, changed = change_keys(renter, "customer_id", children, merges, deletes)
    out = location.rstrip("/")
    verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    verdicts = renter.sparkSession.read.parquet(f"{out}/verdicts")
    gone = verdicts.where("outcome in ('merged', 'deleted')")
    renter.join(gone, "customer_id", "left_anti").write.mode("overwrite").parquet(f"{out}/renter")
    changed["rentals"].select(*rental.columns).write.mode("overwrite").parquet(f"{out}/rental")
    changed["payments"].select(*payment.columns).write.mode("overwrite").parquet(f"{out}/payment")
    return verdicts.withColumnRenamed("survivor", "survivor_id")


def account_entries(rental, payment, inventory, film) -> DataFrame:
    """What each customer was charged and paid: ``customer_id, entry_time, entry,
    source_id, amount``. A rental returned late is charged twice, the second
    time by its whole days over."""
    rented = (rental.join(inventory.select("inventory_id", "film_id"), "inventory_id")
              .join(film.select("film_id", "rental_rate", "rental_duration"), "film_id"))
    over = F.when(F.col("return_date").isNotNull(),
                  overdue_days("rental_date", "return_date", "rental_duration"))
    charges = F.array(
        F.struct(F.col("rental_date").alias("entry_time"), F.lit("rental").alias("entry"),
                 _money(F.col("rental_rate")).alias("amount")),
        F.struct(F.col("return_date").alias("entry_time"), F.lit("overdue").alias("entry"),
                 _money(over).alias("amount")))
    charged = (rented.select("customer_id", F.col("rental_id").alias("source_id"),
                             F.explode(charges).alias("charge"))
               .where("charge.entry = 'rental' or charge.amount > 0")
               .select("customer_id", "charge.entry_time", "charge.entry", "source_id", "charge.amount"))
    paid = payment.select("customer_id", F.col("payment_date").alias("entry_time"),
                          F.lit("payment").alias("entry"), F.col("payment_id").alias("source_id"),
                          _money(-F.col("amount")).alias("amount"))
    return charged.unionByName(paid)


def customer_statements(entries: DataFrame) -> DataFrame:
    """Number each customer's entries in time order and add the balance. An
    account is summed up day by day, so none has to fit a task."""
    from sparkwright.operators.scans import number_rows, running_total
    order, day = ["entry_time", "entry", "source_id"], F.to_date("entry_time")
    numbered = number_rows(entries, order, day, "entry_no", ["customer_id"], null_safe=False)
    summed = running_total(numbered, ["customer_id"], order, F.col("amount"), day, "balance",
                           null_safe=False)
    return summed.select("customer_id", F.col("entry_no").cast("long"), "entry_time", "entry",
                         "source_id", "amount", _money(F.col("balance")).alias("balance"))


def register_account_functions(entries: DataFrame, payment: DataFrame, renter: DataFrame) -> None:
    """Make two reports callable from SQL, with their parameters as arguments:

    ``customer_statement(customer, until)`` is one customer's statement up to a
    time, and only that customer's entries are read. ``rewarded_customers(
    min_purchases, min_amount, as_of)`` is ``rewards_report``.
    """
    from sparkwright.functions.udfs import register_table_function
    spark = entries.sparkSession
    entries.createOrReplaceTempView("account_entries")
    payment.createOrReplaceTempView("account_payments")
    renter.createOrReplaceTempView("account_holders")
    register_table_function(
        spark, "customer_statement", "customer BIGINT, until TIMESTAMP",
        "customer_id BIGINT, entry_no BIGINT, entry_time TIMESTAMP, entry STRING, source_id BIGINT, "
        "amount DECIMAL(18,2), balance DECIMAL(18,2)", """
        SELECT customer_id, CAST(ROW_NUMBER() OVER w AS BIGINT), entry_time, entry, source_id, amount,
          CAST(SUM(amount) OVER w AS DECIMAL(18,2))
        FROM account_entries
        WHERE customer_id = customer_statement.customer AND entry_time <= customer_statement.until
        WINDOW w AS (PARTITION BY customer_id ORDER BY entry_time, entry, source_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")
    register_table_function(
        spark, "rewarded_customers", "min_purchases BIGINT, min_amount DECIMAL(18,2), as_of DATE",
        "customer_id BIGINT, store_id BIGINT, first_name STRING, last_name STRING, email STRING, "
        "purchases BIGINT, amount DECIMAL(18,2)", """
        SELECT customer_id, store_id, first_name, last_name, email, purchases, amount
        FROM (SELECT customer_id, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
              FROM account_payments
              WHERE TRUNC(payment_date, 'MM') = TRUNC(ADD_MONTHS(rewarded_customers.as_of, -3), 'MM')
              GROUP BY customer_id)
        JOIN account_holders USING (customer_id)
        WHERE purchases > IF(rewarded_customers.min_purchases = 0,
                             raise_error('min_purchases must not be 0'), rewarded_customers.min_purchases)
          AND amount > IF(rewarded_customers.min_amount = 0,
                          raise_error('min_amount must not be 0'), rewarded_customers.min_amount)""")


# Film deliveries --------------------------------------------------------------

FILM_DEFAULTS = {"rental_duration": "3", "rental_rate": "4.99", "replacement_cost": "19.99",
                 "rating": "'G'"}
FILM_REQUIRED = ["title", "language", "rental_duration", "rental_rate", "replacement_cost",
                 "last_update"]


def create_film_table(films: DataFrame, table: str, location: str) -> None:
    """Store films in a catalogue table that knows the defaults of its columns."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}"
                        + (f" DEFAULT {FILM_DEFAULTS[f.name]}" if f.name in FILM_DEFAULTS else "")
                        for f in films.schema)
    films.sparkSession.sql(f"CREATE TABLE {table} ({columns}) USING parquet LOCATION '{location}'")
    films.write.insertInto(table)


def deliver_films(delivery: DataFrame, table: str, load_time: dt.datetime, rejects: str) -> None:
    """Add a delivery's films to the table, which fills the columns that the
    delivery lacks with their defaults, ``last_update`` with ``load_time``.

    Films that the table has already, or that state a null where one isn't
    allowed, are written to ``rejects`` with the reason. Of films with the same
    id in one delivery, one is added.
    """
    spark, columns = delivery.sparkSession, delivery.columns
    spark.sql(f"ALTER TABLE {table} ALTER COLUMN last_update SET DEFAULT TIMESTAMP '{load_time}'")
    stored = spark.table(table).select("film_id", F.lit(True).alias("_stored"))
    empty = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in FILM_REQUIRED if c in columns]
    judged = (delivery.dropDuplicates(["film_id"]).join(stored, "film_id", "left")
              .withColumn("reason", F.coalesce(F.when(F.col("_stored"), "known film"), *empty))
              .drop("_stored"))
    judged.where("reason is not null").write.mode("append").parquet(rejects)
    names = ", ".join(columns)
    spark.sql(f"INSERT INTO {table} ({names}) SELECT {names} FROM {{new}} WHERE reason IS NULL",
              new=judged)
