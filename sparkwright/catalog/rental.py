"""Film-rental jobs over a folder of tables, each taking ``(spark, root)``.

Dates used by the reports are parameters of the library functions; these
entries pass the reporting date 1 July 2026 (the load date, the balance and
rewards cut-off), the first half of 2026 as the partition range and the
search terms 'thoughtful' and 'saga'. The ``*_SQL`` constants state the same
results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparkwright.plans import rental as R
from sparkwright.session import fresh_location
from sparkwright.sources.tables import read_table

REPORT_DATE = dt.date(2026, 7, 1)
REPORT_TIME = dt.datetime(2026, 7, 1, 0, 0, 0)
PARTITION_RANGE = (dt.date(2026, 1, 1), dt.date(2026, 7, 1))
SEARCH_TERMS = ["thoughtful", "saga"]
REWARDS_THRESHOLDS = (3, 10.00)
BIG_SPEND = 30.00

_TABLES = ["payment", "rental", "inventory", "film", "renter", "store_staff", "actor_credit"]


def _t(spark, root, name):
    return read_table(spark, root, name)


def _all(spark, root):
    return {n: _t(spark, root, n) for n in _TABLES}


def _star(spark, root):
    t = _all(spark, root)
    s = R.star_frames(t["payment"], t["rental"], t["inventory"], t["film"], t["renter"],
                      t["store_staff"], REPORT_DATE)
    return R.revenue_star(s["fact"], s["dim_movie"], s["dim_customer"], s["dim_store"])


# Star build and dimensions ---------------------------------------------------

def rental_star_build(spark, root):
    """Write the rental star, with a report of fact keys that are missing from
    their dimension beside it, and return its fact as written."""
    t = _all(spark, root)
    locs, _ = R.build_rental_star(t["payment"], t["rental"], t["inventory"], t["film"],
                                       t["renter"], t["store_staff"],
                                       fresh_location(spark, "rental_star_build"), REPORT_DATE)
    return spark.read.parquet(locs["fact_sales"])


def date_dimension(spark, root):
    return R.date_dimension(_t(spark, root, "payment"))


DATE_DIMENSION_SQL = """
WITH d AS (SELECT DISTINCT CAST(payment_date AS DATE) AS date FROM payment)
SELECT CAST(strftime(date, '%Y%m%d') AS INTEGER) AS date_key, date,
  CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
  CAST(weekofyear(date) AS INTEGER) AS week, dayofweek(date) IN (0, 6) AS is_weekend
FROM d
"""


def customer_dimension(spark, root):
    return R.customer_dimension(_t(spark, root, "renter"), REPORT_DATE)


CUSTOMER_DIMENSION_SQL = """
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address,
  address2, district, city, country, postal_code, phone, active, create_date,
  DATE '2026-07-01' AS start_date, DATE '2026-07-01' AS end_date
FROM renter
"""


def movie_dimension(spark, root):
    return R.movie_dimension(_t(spark, root, "film"))


MOVIE_DIMENSION_SQL = """
SELECT film_id AS movie_key, film_id, title, description, release_year, language,
  original_language, rental_duration, length, rating,
  CASE WHEN special_features IS NULL THEN NULL
       ELSE '{' || array_to_string(list_transform(special_features,
              lambda x: CASE WHEN contains(x, ' ') THEN '"' || x || '"' ELSE x END), ',') || '}'
  END AS special_features
FROM film
"""


def store_dimension(spark, root):
    return R.store_dimension(_t(spark, root, "store_staff"), REPORT_DATE)


_STORES_CTE = """
stores AS (
  SELECT store_id, arg_min(store_address, staff_id) AS store_address,
    arg_min(store_district, staff_id) AS store_district,
    arg_min(store_city, staff_id) AS store_city,
    arg_min(store_country, staff_id) AS store_country,
    arg_min(store_manager_staff_id, staff_id) AS store_manager_staff_id
  FROM store_staff GROUP BY store_id),
managed AS (
  SELECT s.*, m.first_name AS manager_first_name, m.last_name AS manager_last_name
  FROM stores s LEFT JOIN store_staff m ON m.staff_id = s.store_manager_staff_id)
"""

STORE_DIMENSION_SQL = "WITH " + _STORES_CTE + """
SELECT store_id AS store_key, store_id, store_address AS address, store_district AS district,
  store_city AS city, store_country AS country, manager_first_name, manager_last_name,
  DATE '2026-07-01' AS start_date, DATE '2026-07-01' AS end_date
FROM managed
"""

# The star joined for the cube queries.
_STAR_CTE = """
star AS (
  SELECT p.amount AS sales_amount, CAST(day(p.payment_date) AS INTEGER) AS day,
    CAST(month(p.payment_date) AS INTEGER) AS month, f.rating, c.city, c.district, c.country,
    st.store_country
  FROM payment p
  JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  JOIN renter c ON c.customer_id = p.customer_id
  JOIN (SELECT DISTINCT store_id, arg_min(store_country, staff_id) OVER (PARTITION BY store_id)
          AS store_country FROM store_staff) st ON st.store_id = i.store_id)
"""


def revenue_cuboid_top(spark, root):
    return R.revenue_cuboid_top(_star(spark, root))


REVENUE_CUBOID_TOP_SQL = "WITH " + _STAR_CTE + """
SELECT day, rating, city, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue FROM star
GROUP BY 1, 2, 3 ORDER BY revenue DESC, city DESC, day ASC, rating ASC NULLS LAST LIMIT 20
"""


def revenue_slice(spark, root):
    return R.revenue_slice(_star(spark, root))


REVENUE_SLICE_SQL = "WITH " + _STAR_CTE + """
SELECT day, rating, city, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue FROM star
WHERE rating = 'PG-13'
GROUP BY 1, 2, 3 ORDER BY revenue DESC, city DESC, day ASC LIMIT 20
"""


def revenue_dice(spark, root):
    renter = _t(spark, root, "renter")
    cities = renter.select("city").distinct().orderBy("city").limit(3)
    return R.revenue_dice(_star(spark, root), ["PG", "PG-13"], [1, 15, 30], cities)


REVENUE_DICE_SQL = "WITH " + _STAR_CTE + """,
cities AS (SELECT DISTINCT city FROM renter ORDER BY city LIMIT 3)
SELECT day, rating, city, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue FROM star
WHERE rating IN ('PG', 'PG-13') AND day IN (1, 15, 30) AND city IN (SELECT city FROM cities)
GROUP BY 1, 2, 3 ORDER BY revenue DESC, city DESC, day ASC, rating ASC
"""


def revenue_roll_up(spark, root):
    return R.revenue_roll_up(_star(spark, root))


REVENUE_ROLL_UP_SQL = "WITH " + _STAR_CTE + """
SELECT day, rating, country, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue FROM star
GROUP BY 1, 2, 3 ORDER BY revenue DESC, country ASC, day ASC, rating ASC NULLS LAST LIMIT 20
"""


def revenue_drill_down(spark, root):
    return R.revenue_drill_down(_star(spark, root))


REVENUE_DRILL_DOWN_SQL = "WITH " + _STAR_CTE + """
SELECT day, rating, district, CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue FROM star
GROUP BY 1, 2, 3 ORDER BY revenue DESC, district ASC, day ASC, rating ASC NULLS LAST LIMIT 20
"""


def revenue_grouping_sets(spark, root):
    return R.revenue_grouping_sets(_star(spark, root))


REVENUE_GROUPING_SETS_SQL = "WITH " + _STAR_CTE + """
SELECT month, country, CAST(GROUPING(month, country) AS INTEGER) AS gid,
  CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM star GROUP BY GROUPING SETS ((), (month), (country), (month, country))
"""


def revenue_cube(spark, root):
    return R.revenue_cube(_star(spark, root))


REVENUE_CUBE_SQL = "WITH " + _STAR_CTE + """
SELECT month, store_country AS country, CAST(GROUPING(month, store_country) AS INTEGER) AS gid,
  CAST(SUM(sales_amount) AS DECIMAL(18,2)) AS revenue
FROM star GROUP BY CUBE (month, store_country)
"""

# Reports over the normalised tables ------------------------------------------

_ITEMS_CTE = """
items AS (
  SELECT p.*, i.film_id, i.store_id FROM payment p
  JOIN rental r ON r.rental_id = p.rental_id
  JOIN inventory i ON i.inventory_id = r.inventory_id)
"""


def top_films(spark, root):
    t = _all(spark, root)
    return R.top_films(t["payment"], t["rental"], t["inventory"], t["film"])


TOP_FILMS_SQL = "WITH " + _ITEMS_CTE + """
SELECT f.film_id, f.title, CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM items JOIN film f ON f.film_id = items.film_id
GROUP BY f.film_id, f.title ORDER BY revenue DESC, f.film_id LIMIT 10
"""


def top_customer_cities(spark, root):
    return R.top_customer_cities(_t(spark, root, "payment"), _t(spark, root, "renter"))


TOP_CUSTOMER_CITIES_SQL = """
SELECT c.city, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS revenue
FROM payment p JOIN renter c ON c.customer_id = p.customer_id
GROUP BY c.city ORDER BY revenue DESC, c.city LIMIT 10
"""


def monthly_revenue(spark, root):
    return R.monthly_revenue(_t(spark, root, "payment"))


MONTHLY_REVENUE_SQL = """
SELECT CAST(month(payment_date) AS INTEGER) AS month,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue
FROM payment GROUP BY 1 ORDER BY revenue DESC, month
"""


def film_city_month_revenue(spark, root):
    t = _all(spark, root)
    return R.film_city_month_revenue(t["payment"], t["rental"], t["inventory"], t["film"],
                                     t["renter"])


FILM_CITY_MONTH_REVENUE_SQL = "WITH " + _ITEMS_CTE + """
SELECT f.title, c.city, CAST(month(items.payment_date) AS INTEGER) AS month,
  CAST(SUM(items.amount) AS DECIMAL(18,2)) AS revenue
FROM items JOIN film f ON f.film_id = items.film_id
JOIN renter c ON c.customer_id = items.customer_id
GROUP BY 1, 2, 3
"""


def big_spenders(spark, root):
    t = _all(spark, root)
    return R.big_spenders(t["payment"], t["renter"], t["rental"], t["inventory"], t["film"],
                          BIG_SPEND)


BIG_SPENDERS_SQL = """
SELECT p.payment_id, p.customer_id, c.first_name || ' ' || c.last_name AS name,
  it.title AS item, c.activebool AS rewards, p.amount
FROM payment p JOIN renter c ON c.customer_id = p.customer_id
LEFT JOIN (SELECT r.rental_id, f.title FROM rental r
           JOIN inventory i ON i.inventory_id = r.inventory_id
           JOIN film f ON f.film_id = i.film_id) it ON it.rental_id = p.rental_id
WHERE p.amount > 30.00
"""


def customer_list(spark, root):
    return R.customer_list(_t(spark, root, "renter"))


CUSTOMER_LIST_SQL = """
SELECT customer_id AS id, first_name || ' ' || last_name AS name, address,
  postal_code AS zip_code, phone, city, country,
  CASE WHEN activebool THEN 'active' ELSE '' END AS notes, store_id AS sid
FROM renter
"""


def staff_list(spark, root):
    return R.staff_list(_t(spark, root, "store_staff"))


STAFF_LIST_SQL = """
SELECT staff_id AS id, first_name || ' ' || last_name AS name, store_address AS address,
  store_city AS city, store_country AS country, store_id AS sid
FROM store_staff
"""


def film_list(spark, root):
    return R.film_list(_t(spark, root, "film"), _t(spark, root, "actor_credit"))


_FILM_LIST_TEMPLATE = """
WITH a AS (
  SELECT film_id, array_to_string(list_sort(list(NAME_EXPR)), ', ') AS actors
  FROM actor_credit WHERE film_id IS NOT NULL GROUP BY film_id),
fc AS (SELECT DISTINCT film_id, unnest(categories) AS category FROM film)
SELECT f.film_id AS fid, f.title, f.description, fc.category, f.rental_rate AS price,
  f.length, f.rating, a.actors
FROM film f JOIN a ON a.film_id = f.film_id JOIN fc ON fc.film_id = f.film_id
"""

FILM_LIST_SQL = _FILM_LIST_TEMPLATE.replace("NAME_EXPR", "first_name || ' ' || last_name")


def film_list_cased(spark, root):
    return R.film_list(_t(spark, root, "film"), _t(spark, root, "actor_credit"), cased=True)


FILM_LIST_CASED_SQL = _FILM_LIST_TEMPLATE.replace(
    "NAME_EXPR",
    "upper(left(first_name, 1)) || lower(substr(first_name, 2)) || "
    "upper(left(last_name, 1)) || lower(substr(last_name, 2))")


def actor_info(spark, root):
    return R.actor_info(_t(spark, root, "actor_credit"), _t(spark, root, "film"))


ACTOR_INFO_SQL = """
WITH actors AS (
  SELECT actor_id, min({'f': first_name, 'l': last_name}) AS n FROM actor_credit
  GROUP BY actor_id),
cf AS (
  SELECT DISTINCT ac.actor_id, f.film_id, f.title, f.categories FROM actor_credit ac
  JOIN film f ON f.film_id = ac.film_id),
cat AS (SELECT actor_id, title, unnest(list_distinct(categories)) AS category FROM cf),
per_cat AS (
  SELECT actor_id, category, array_to_string(list_sort(list(title)), ', ') AS titles
  FROM cat GROUP BY actor_id, category),
per_actor AS (
  SELECT actor_id, string_agg(category || ': ' || titles, ', ' ORDER BY category) AS film_info
  FROM per_cat GROUP BY actor_id)
SELECT a.actor_id, a.n.f AS first_name, a.n.l AS last_name, p.film_info
FROM actors a LEFT JOIN per_actor p ON p.actor_id = a.actor_id
"""


def sales_by_category(spark, root):
    t = _all(spark, root)
    return R.sales_by_category(t["payment"], t["rental"], t["inventory"], t["film"])


SALES_BY_CATEGORY_SQL = "WITH " + _ITEMS_CTE + """,
fc AS (SELECT DISTINCT film_id, unnest(categories) AS category FROM film)
SELECT fc.category, CAST(SUM(items.amount) AS DECIMAL(18,2)) AS total_sales
FROM items JOIN fc ON fc.film_id = items.film_id
GROUP BY fc.category ORDER BY total_sales DESC, fc.category
"""


def sales_by_store(spark, root):
    t = _all(spark, root)
    return R.sales_by_store(t["payment"], t["rental"], t["inventory"], t["store_staff"])


SALES_BY_STORE_SQL = "WITH " + _ITEMS_CTE + ", " + _STORES_CTE + """
SELECT m.store_id, m.store_city || ',' || m.store_country AS store,
  m.manager_first_name || ' ' || m.manager_last_name AS manager,
  CAST(SUM(items.amount) AS DECIMAL(18,2)) AS total_sales
FROM items JOIN managed m ON m.store_id = items.store_id
WHERE m.manager_first_name IS NOT NULL
GROUP BY m.store_id, m.store_city, m.store_country, m.manager_first_name, m.manager_last_name
ORDER BY m.store_country, m.store_city, m.store_id
"""


def inventory_in_stock(spark, root):
    return R.inventory_in_stock(_t(spark, root, "inventory"), _t(spark, root, "rental"))


INVENTORY_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id,
  inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock
FROM inventory
"""


def film_stock(spark, root):
    return R.film_stock(_t(spark, root, "inventory"), _t(spark, root, "rental"))


FILM_STOCK_SQL = """
WITH s AS (
  SELECT film_id, store_id,
    inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock
  FROM inventory)
SELECT film_id, store_id, COUNT(*) FILTER (WHERE in_stock) AS in_stock_copies,
  COUNT(*) FILTER (WHERE NOT in_stock) AS out_copies
FROM s GROUP BY film_id, store_id
"""


def inventory_holder(spark, root):
    return R.inventory_holder(_t(spark, root, "inventory"), _t(spark, root, "rental"))


INVENTORY_HOLDER_SQL = """
WITH o AS (
  SELECT inventory_id, customer_id,
    ROW_NUMBER() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) AS rn
  FROM rental WHERE return_date IS NULL)
SELECT i.inventory_id, o.customer_id FROM inventory i
LEFT JOIN o ON o.inventory_id = i.inventory_id AND o.rn = 1
"""


def customer_balance(spark, root):
    t = _all(spark, root)
    return R.customer_balance(t["renter"], t["rental"], t["inventory"], t["film"], t["payment"],
                              REPORT_TIME)


CUSTOMER_BALANCE_SQL = """
WITH rf AS (
  SELECT r.customer_id, SUM(f.rental_rate) AS rental_fees,
    SUM(CASE WHEN r.return_date IS NULL THEN 0
             ELSE greatest(date_sub('day', r.rental_date, r.return_date) - f.rental_duration, 0)
        END) * 1.00 AS overdue_fees
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  WHERE r.rental_date <= TIMESTAMP '2026-07-01 00:00:00'
  GROUP BY r.customer_id),
pf AS (
  SELECT customer_id, SUM(amount) AS payments FROM payment
  WHERE payment_date <= TIMESTAMP '2026-07-01 00:00:00' GROUP BY customer_id)
SELECT c.customer_id,
  CAST(coalesce(rf.rental_fees, 0) AS DECIMAL(18,2)) AS rental_fees,
  CAST(coalesce(rf.overdue_fees, 0) AS DECIMAL(18,2)) AS overdue_fees,
  CAST(coalesce(pf.payments, 0) AS DECIMAL(18,2)) AS payments,
  CAST(coalesce(rf.rental_fees, 0) + coalesce(rf.overdue_fees, 0) - coalesce(pf.payments, 0)
       AS DECIMAL(18,2)) AS balance
FROM renter c LEFT JOIN rf ON rf.customer_id = c.customer_id
LEFT JOIN pf ON pf.customer_id = c.customer_id
"""


def rewards_report(spark, root):
    n, amount = REWARDS_THRESHOLDS
    return R.rewards_report(_t(spark, root, "payment"), _t(spark, root, "renter"), n, amount,
                            REPORT_DATE)


REWARDS_REPORT_SQL = """
WITH m AS (
  SELECT customer_id, COUNT(*) AS purchases, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
  FROM payment
  WHERE CAST(payment_date AS DATE) BETWEEN DATE '2026-04-01' AND DATE '2026-04-30'
  GROUP BY customer_id HAVING COUNT(*) > 3 AND SUM(amount) > 10.00)
SELECT m.customer_id, c.store_id, c.first_name, c.last_name, c.email, m.purchases, m.amount
FROM m JOIN renter c ON c.customer_id = m.customer_id
"""


def film_fulltext_search(spark, root):
    return R.film_fulltext_search(_t(spark, root, "film"), SEARCH_TERMS)


FILM_FULLTEXT_SEARCH_SQL = """
WITH t AS (
  SELECT film_id, title,
    list_transform(regexp_extract_all(concat_ws(' ', title, description), '[\\p{L}\\p{N}]+'),
                   lambda x: lower(x)) AS tokens
  FROM film)
SELECT film_id, title FROM t WHERE list_has_all(tokens, ['thoughtful', 'saga'])
"""


def payment_month_partitions(spark, root):
    """Route payments to monthly partitions and rejects; return both outputs
    read back, rejects with a null partition."""
    lo, hi = PARTITION_RANGE
    routed = R.payment_month_partitions(_t(spark, root, "payment"), lo, hi)
    out = fresh_location(spark, "payment_month_partitions")
    R.write_month_partitions(routed, f"{out}/accepted", f"{out}/rejected")
    accepted = spark.read.schema(routed.schema).parquet(f"{out}/accepted")
    rejected = spark.read.parquet(f"{out}/rejected") \
        .withColumn("partition_month", F.lit(None).cast("date"))
    return accepted.unionByName(rejected)


PAYMENT_MONTH_PARTITIONS_SQL = """
SELECT *, CASE WHEN payment_date >= TIMESTAMP '2026-01-01' AND payment_date < TIMESTAMP '2026-07-01'
               THEN CAST(date_trunc('month', payment_date) AS DATE) END AS partition_month
FROM payment
"""


def rental_key_checks(spark, root):
    t = _all(spark, root)
    return R.rental_key_checks(t["rental"], t["payment"], t["renter"], t["inventory"], t["film"],
                               t["store_staff"])


def _unique_sql(table, col):
    return (f"SELECT 'unique' AS \"check\", '{table}' AS \"table\", '{col}' AS \"column\", "
            f"(SELECT COUNT(*) FROM (SELECT {col} FROM {table} WHERE {col} IS NOT NULL "
            f"GROUP BY {col} HAVING COUNT(*) > 1)) + "
            f"(SELECT COUNT(*) FROM {table} WHERE {col} IS NULL) AS observed")


def _ref_sql(table, col, parent, pcol):
    return (f"SELECT 'references', '{table}', '{col}', "
            f"(SELECT COUNT(*) FROM {table} WHERE {col} IS NOT NULL AND {col} NOT IN "
            f"(SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL))")


RENTAL_KEY_CHECKS_SQL = "WITH r AS (" + " UNION ALL ".join([
    _unique_sql("rental", "rental_id"), _unique_sql("payment", "payment_id"),
    _unique_sql("renter", "customer_id"), _unique_sql("inventory", "inventory_id"),
    _unique_sql("film", "film_id"), _unique_sql("store_staff", "staff_id"),
    _ref_sql("payment", "rental_id", "rental", "rental_id"),
    _ref_sql("payment", "customer_id", "renter", "customer_id"),
    _ref_sql("rental", "customer_id", "renter", "customer_id"),
    _ref_sql("rental", "inventory_id", "inventory", "inventory_id"),
    _ref_sql("inventory", "film_id", "film", "film_id"),
    _ref_sql("rental", "staff_id", "store_staff", "staff_id"),
    _ref_sql("payment", "staff_id", "store_staff", "staff_id"),
]) + """)
SELECT "check", "table", "column", CAST(observed AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM r
"""


def film_domain_checks(spark, root):
    return R.film_domain_checks(_t(spark, root, "film"))


FILM_DOMAIN_CHECKS_SQL = """
WITH r AS (
  SELECT 'rating_allowed' AS "check", 'rating' AS "column",
    COUNT(*) FILTER (WHERE rating NOT IN ('G', 'PG', 'PG-13', 'R', 'NC-17')) AS observed
  FROM film
  UNION ALL SELECT 'year_range', 'release_year',
    COUNT(*) FILTER (WHERE release_year NOT BETWEEN 1901 AND 2155) FROM film
  UNION ALL SELECT 'positive', 'rental_duration',
    COUNT(*) FILTER (WHERE rental_duration <= 0) FROM film
  UNION ALL SELECT 'positive', 'length', COUNT(*) FILTER (WHERE length <= 0) FROM film
  UNION ALL SELECT 'non_negative', 'rental_rate', COUNT(*) FILTER (WHERE rental_rate < 0) FROM film
  UNION ALL SELECT 'non_negative', 'replacement_cost',
    COUNT(*) FILTER (WHERE replacement_cost < 0) FROM film
  UNION ALL SELECT 'max_length', 'title', COUNT(*) FILTER (WHERE length(title) > 255) FROM film)
SELECT "check", 'film' AS "table", "column", CAST(observed AS BIGINT) AS observed,
  CAST(0 AS BIGINT) AS expected, observed = 0 AS passed FROM r
"""


def overdue_rentals(spark, root):
    t = _all(spark, root)
    return R.overdue_rentals(t["rental"], t["inventory"], t["film"])


OVERDUE_RENTALS_SQL = """
WITH r AS (
  SELECT r.rental_id, r.customer_id, f.film_id, r.rental_date, r.return_date, f.rental_duration,
    CAST(date_sub('day', r.rental_date, r.return_date) - f.rental_duration AS BIGINT) AS overdue_days
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
  JOIN film f ON f.film_id = i.film_id
  WHERE r.return_date IS NOT NULL)
SELECT * FROM r WHERE overdue_days > 0
"""


def store_monthly_revenue(spark, root):
    t = _all(spark, root)
    return R.store_monthly_revenue(t["payment"], t["rental"], t["inventory"])


STORE_MONTHLY_REVENUE_SQL = "WITH " + _ITEMS_CTE + """
SELECT store_id, CAST(date_trunc('month', payment_date) AS DATE) AS month,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS revenue, COUNT(*) AS payments
FROM items GROUP BY 1, 2
"""


def customer_statements(spark, root):
    """Every customer's statement; ``customer_statement`` in SQL gives one."""
    t = _all(spark, root)
    entries = R.account_entries(t["rental"], t["payment"], t["inventory"], t["film"])
    R.register_account_functions(entries, t["payment"], t["renter"])
    return R.customer_statements(entries)


CUSTOMER_STATEMENTS_SQL = """
WITH r AS (
  SELECT r.*, f.rental_rate,
    date_sub('day', r.rental_date, r.return_date) - f.rental_duration AS days_over
  FROM rental r JOIN inventory i USING (inventory_id) JOIN film f USING (film_id)),
e AS (
  SELECT customer_id, rental_date AS entry_time, 'rental' AS entry, rental_id AS source_id,
    CAST(rental_rate AS DECIMAL(18,2)) AS amount FROM r
  UNION ALL
  SELECT customer_id, return_date, 'overdue', rental_id, days_over FROM r WHERE days_over > 0
  UNION ALL
  SELECT customer_id, payment_date, 'payment', payment_id, -amount FROM payment)
SELECT customer_id, row_number() OVER w AS entry_no, entry_time, entry, source_id, amount,
  CAST(SUM(amount) OVER w AS DECIMAL(18,2)) AS balance
FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY entry_time, entry, source_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
