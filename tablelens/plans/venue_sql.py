"""Reference SQL (DuckDB dialect) stating what each venue query returns.

Tables are registered under their own names (``rest_info``, ``rest_price``).
Rounding with halves to even is ``round_even(x * 100, 0) / 100`` on doubles,
mirroring ``rint`` on the Spark side.
"""

# The combined venue table: outer join on id, known price levels only, all-day flag.
VENUES_CTE = """
WITH venues AS (
  SELECT coalesce(i.id, p.id) AS id, i.name, i.address, i.district, i.category, i.hours, i.rating,
         i.chain, i.seats,
         CASE WHEN p.price IN ('низкие', 'средние', 'выше среднего', 'высокие') THEN p.price END AS price,
         p.avg_bill, p.middle_avg_bill, p.middle_coffee_cup,
         coalesce(contains(i.hours, 'ежедневно, круглосуточно'), false) AS is_24h
  FROM rest_info i FULL OUTER JOIN rest_price p ON i.id = p.id)
"""

_INFO_TYPES = (
    ("id", "string"), ("name", "string"), ("address", "string"), ("district", "string"),
    ("category", "string"), ("hours", "string"), ("rating", "double"), ("chain", "tinyint"),
    ("seats", "double"),
)

VENUE_SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"CAST(count({c}) AS BIGINT) AS non_null, CAST(count(*) AS BIGINT) AS rows FROM rest_info"
    for i, (c, t) in enumerate(_INFO_TYPES)
)

VENUE_PREVIEW_SQL = "SELECT * FROM rest_info ORDER BY id LIMIT 5"

_VENUE_COLUMNS = (
    "id", "name", "address", "district", "category", "hours", "rating", "chain", "seats",
    "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup", "is_24h",
)

VENUE_NULL_PROFILE_SQL = VENUES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing, "
    f"round_even(CAST(100 AS DOUBLE) * count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100, 0) / 100 "
    f"AS missing_pct FROM venues"
    for c in _VENUE_COLUMNS
)


def _dup_sql(table: str, columns: tuple[str, ...]) -> str:
    others = ", ".join(c for c in columns if c != "id")
    return (
        f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS repeated_rows, "
        f"CAST(count(*) - count(DISTINCT id) AS BIGINT) AS repeated_ids, "
        f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {others} FROM {table})) AS BIGINT) "
        f"AS repeated_without_id FROM {table}"
    )


VENUE_DUPLICATE_CHECK_SQL = VENUES_CTE + "\nUNION ALL\n".join([
    _dup_sql("rest_info", tuple(c for c, _ in _INFO_TYPES)),
    _dup_sql("rest_price", ("id", "price", "avg_bill", "middle_avg_bill", "middle_coffee_cup")),
    _dup_sql("venues", _VENUE_COLUMNS),
])

VENUE_MISSING_CAUSE_SQL = """
SELECT 'middle_avg_bill' AS derived, split_part(avg_bill, ':', 1) AS prefix, CAST(count(*) AS BIGINT) AS rows
FROM rest_price WHERE middle_avg_bill IS NULL GROUP BY 2
UNION ALL
SELECT 'middle_coffee_cup', split_part(avg_bill, ':', 1), CAST(count(*) AS BIGINT)
FROM rest_price WHERE middle_coffee_cup IS NULL GROUP BY 2
"""

VENUE_DISTINCT_VALUES_SQL = VENUES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM venues GROUP BY 2"
    for c in ("district", "category", "chain", "price")
)

VENUE_DOWNCAST_PLAN_SQL = """
SELECT 'chain' AS column_name, CAST(min(chain) AS DOUBLE) AS min, CAST(max(chain) AS DOUBLE) AS max,
       CASE WHEN min(chain) IS NULL OR (min(chain) >= -128 AND max(chain) <= 127) THEN 'tinyint'
            WHEN min(chain) >= -32768 AND max(chain) <= 32767 THEN 'smallint'
            WHEN min(chain) >= -2147483648 AND max(chain) <= 2147483647 THEN 'int'
            ELSE 'bigint' END AS target_type FROM rest_info
UNION ALL SELECT 'rating', min(rating), max(rating), 'float' FROM rest_info
UNION ALL SELECT 'seats', min(seats), max(seats), 'float' FROM rest_info
UNION ALL SELECT 'middle_avg_bill', min(middle_avg_bill), max(middle_avg_bill), 'float' FROM rest_price
UNION ALL SELECT 'middle_coffee_cup', min(middle_coffee_cup), max(middle_coffee_cup), 'float' FROM rest_price
"""

VENUE_CATEGORY_SHARE_SQL = """
SELECT category, round_even(CAST(100 AS DOUBLE) * count(*)
       / (SELECT count(*) FROM rest_info WHERE category IS NOT NULL) * 100, 0) / 100 AS share
FROM rest_info WHERE category IS NOT NULL GROUP BY category
"""

VENUE_DISTRICT_SHARE_SQL = """
SELECT district, CAST(1 AS DOUBLE) * count(*) / (SELECT count(*) FROM rest_info WHERE district IS NOT NULL) AS share
FROM rest_info WHERE district IS NOT NULL GROUP BY district
"""

VENUE_DISTRICT_MIX_SQL = """
WITH d AS (SELECT * FROM rest_info WHERE district = 'Центральный округ')
SELECT category, round_even(CAST(100 AS DOUBLE) * count(*)
       / (SELECT count(*) FROM d WHERE category IS NOT NULL) * 100, 0) / 100 AS share
FROM d WHERE category IS NOT NULL GROUP BY category
"""

VENUE_CHAIN_SHARE_SQL = """
SELECT chain, CAST(1 AS DOUBLE) * count(*) / (SELECT count(*) FROM rest_info WHERE chain IS NOT NULL) AS share
FROM rest_info WHERE chain IS NOT NULL GROUP BY chain
"""

VENUE_CHAIN_SHARE_BY_CATEGORY_SQL = """
WITH g AS (SELECT category, round_even(CAST(100 AS DOUBLE) * sum(coalesce(chain, 0)) / count(*) * 100, 0) / 100 AS p
           FROM rest_info WHERE category IS NOT NULL GROUP BY category)
SELECT category, p AS is_chain, 100 - p AS not_chain FROM g
"""

VENUE_CHAIN_MIX_BY_CATEGORY_SQL = """
SELECT category,
       coalesce(CAST(count(*) FILTER (WHERE chain = 0) AS DOUBLE) / NULLIF(count(chain), 0), 0) AS independent,
       coalesce(CAST(count(*) FILTER (WHERE chain = 1) AS DOUBLE) / NULLIF(count(chain), 0), 0) AS chain_share
FROM rest_info WHERE category IS NOT NULL GROUP BY category
"""

VENUE_PRICE_LEVEL_SHARE_SQL = VENUES_CTE + """
SELECT price,
       CAST(list_position(['низкие', 'средние', 'выше среднего', 'высокие'], price) AS INTEGER) AS level_order,
       round_even(CAST(100 AS DOUBLE) * count(*) / (SELECT count(*) FROM venues WHERE price IS NOT NULL) * 100, 0)
         / 100 AS share
FROM venues WHERE price IS NOT NULL GROUP BY price
"""

VENUE_MEDIAN_SEATS_SQL = """
SELECT category, quantile_cont(seats, 0.5) AS median_seats
FROM rest_info WHERE category IS NOT NULL GROUP BY category
"""

VENUE_MEAN_RATING_SQL = """
SELECT category, round_even(avg(rating) * 100, 0) / 100 AS mean_rating
FROM rest_info WHERE category IS NOT NULL GROUP BY category
"""

VENUE_ALWAYS_OPEN_COUNT_SQL = """
SELECT CAST(count(*) FILTER (WHERE contains(hours, 'ежедневно, круглосуточно')) AS BIGINT) AS always_open_venues
FROM rest_info
"""

VENUE_NAME_CHECK_SQL = """
SELECT 'Кафе' AS name, CAST(count(*) AS BIGINT) AS venues, CAST(coalesce(sum(chain), 0) AS BIGINT) AS chain_venues
FROM rest_info WHERE name = 'Кафе'
"""

_TOP_CHAINS = """
top AS (SELECT name, category, count(rating) AS outlets, avg(rating) AS mean_rating
        FROM rest_info WHERE (name IS NULL OR name <> 'Кафе') AND name IS NOT NULL AND category IS NOT NULL
        GROUP BY name, category HAVING count(rating) > 0
        ORDER BY outlets DESC, name, category LIMIT 15)
"""

VENUE_TOP_CHAINS_SQL = "WITH " + _TOP_CHAINS + """
SELECT CAST(row_number() OVER (ORDER BY outlets DESC, name, category) AS INTEGER) AS rank,
       name, category, CAST(outlets AS BIGINT) AS outlets, mean_rating FROM top
"""

VENUE_TOP_CHAIN_CATEGORIES_SQL = "WITH " + _TOP_CHAINS + """
SELECT category, CAST(count(*) AS BIGINT) AS chains FROM top GROUP BY category
"""

VENUE_BILL_BY_DISTRICT_SQL = """
SELECT district, min(middle_avg_bill) AS min_bill, avg(middle_avg_bill) AS mean_bill, max(middle_avg_bill) AS max_bill
FROM rest_info JOIN rest_price USING (id)
WHERE middle_avg_bill > 0 AND district IS NOT NULL GROUP BY district
"""

VENUE_CUP_PRICE_BY_DISTRICT_SQL = """
SELECT district, count(*) AS venues, min(middle_coffee_cup) AS min_cup, avg(middle_coffee_cup) AS mean_cup,
       max(middle_coffee_cup) AS max_cup
FROM rest_info JOIN rest_price USING (id)
WHERE middle_coffee_cup > 0 GROUP BY district
"""

VENUE_BILL_BY_DISTRICT_ALL_SQL = """
SELECT district, min(middle_avg_bill) AS min_bill, avg(middle_avg_bill) AS mean_bill, max(middle_avg_bill) AS max_bill
FROM rest_info JOIN rest_price USING (id)
WHERE middle_avg_bill IS NOT NULL AND district IS NOT NULL GROUP BY district
"""


def _describe_sql(values: str) -> str:
    return f"""
WITH v AS ({values})
SELECT CAST(count(x) AS BIGINT) AS count, avg(x) AS mean,
       CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM v
"""


def _histogram_sql(values: str, bins: int = 25) -> str:
    last = bins - 1
    return f"""
WITH v AS ({values}),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / {bins}.0 wd FROM e),
g AS (SELECT least(greatest(floor((x - lo) / wd), 0), {last}) j0, x, lo, wd FROM v, w),
b AS (SELECT CAST(least(greatest(CASE WHEN x < lo + j0 * wd THEN j0 - 1
                                      WHEN j0 < {last} AND x >= lo + (j0 + 1) * wd THEN j0 + 1
                                      ELSE j0 END, 0), {last}) + 1 AS INTEGER) bin FROM g),
c AS (SELECT bin, count(*) cnt FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) bin, lo + (i - 1) * wd lower, CASE WHEN i = {bins} THEN hi ELSE lo + i * wd END upper,
       CAST(coalesce(cnt, 0) AS BIGINT) count
FROM w, range(1, {bins + 1}) t(i) LEFT JOIN c ON c.bin = t.i
"""


def _box_sql(values: str) -> str:
    return f"""
WITH v AS ({values}),
k AS (SELECT quantile_cont(x, 0.25) q1, quantile_cont(x, 0.5) med, quantile_cont(x, 0.75) q3 FROM v)
SELECT q1, med AS median, q3,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) upper_whisker,
       CAST((SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1)) AS BIGINT) outliers_low,
       CAST((SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1)) AS BIGINT) outliers_high
FROM k
"""


_SEATS = "SELECT seats x FROM rest_info WHERE seats >= 0"
_RATING = "SELECT rating x FROM rest_info WHERE rating IS NOT NULL"

VENUE_SEATS_DESCRIBE_SQL = _describe_sql(_SEATS)
VENUE_RATING_DESCRIBE_SQL = _describe_sql(_RATING)
VENUE_SEATS_HISTOGRAM_SQL = _histogram_sql(_SEATS)
VENUE_RATING_HISTOGRAM_SQL = _histogram_sql(_RATING)
VENUE_SEATS_BOX_STATS_SQL = _box_sql(_SEATS)
VENUE_RATING_BOX_STATS_SQL = _box_sql(_RATING)

# Ratings of venues with a known price level, and the automatic bin edges over all of them.
_RATED_LEVELS = """
WITH v AS (SELECT p.price, i.rating x FROM rest_info i JOIN rest_price p USING (id)
           WHERE p.price IN ('низкие', 'средние', 'выше среднего', 'высокие') AND i.rating IS NOT NULL),
s AS (SELECT count(x) n, min(x) mn, max(x) mx, quantile_cont(x, 0.25) q1, quantile_cont(x, 0.75) q3 FROM v
      HAVING count(x) > 0),
w0 AS (SELECT *, mx - mn rng,
              CASE WHEN q3 - q1 > 0
                   THEN least(2.0 * (q3 - q1) * pow(CAST(n AS DOUBLE), -1.0 / 3.0), (mx - mn) / (log2(n) + 1.0))
                   ELSE (mx - mn) / (log2(n) + 1.0) END wd0 FROM s),
w AS (SELECT CASE WHEN rng = 0 THEN mn - 0.5 ELSE mn END lo,
             CASE WHEN rng = 0 THEN 1.0 ELSE wd0 END wd,
             CAST(CASE WHEN rng = 0 THEN 1 ELSE greatest(ceil(rng / wd0), 1) END AS BIGINT) nb,
             CASE WHEN rng = 0 THEN mx + 0.5 ELSE mx END hi, mn, mx, n FROM w0)
"""

VENUE_RATING_HISTOGRAM_BY_PRICE_SQL = _RATED_LEVELS + """
, g AS (SELECT price, x, least(greatest(floor((x - lo) / wd), 0), nb - 1) j0, lo, wd, nb FROM v, w),
b AS (SELECT price, CAST(least(greatest(CASE WHEN x < lo + j0 * wd THEN j0 - 1
                                             WHEN j0 < nb - 1 AND x >= lo + (j0 + 1) * wd THEN j0 + 1
                                             ELSE j0 END, 0), nb - 1) + 1 AS BIGINT) bin FROM g),
c AS (SELECT price, bin, count(*) cnt FROM b GROUP BY price, bin),
grid AS (SELECT DISTINCT v.price, t.i FROM v, w, range(1, (SELECT nb FROM w) + 1) t(i))
SELECT grid.price, CAST(i AS INTEGER) bin, lo + (i - 1) * wd lower,
       CASE WHEN i = nb THEN hi ELSE lo + i * wd END upper, CAST(coalesce(cnt, 0) AS BIGINT) count
FROM grid CROSS JOIN w LEFT JOIN c ON c.price = grid.price AND c.bin = grid.i
"""

VENUE_RATING_DENSITY_BY_PRICE_SQL = _RATED_LEVELS + """
, lv AS (SELECT price, count(*) ng, stddev_samp(x) sg FROM v GROUP BY price HAVING count(*) >= 2 AND stddev_samp(x) > 0),
pts AS (SELECT t.j, mn + t.j * (mx - mn) / 199.0 xj FROM w, range(0, 200) t(j)),
k AS (SELECT lv.price, pts.j, pts.xj, lv.ng, sg * pow(CAST(ng AS DOUBLE), -0.2) h,
             sum(exp(-0.5 * ((pts.xj - v.x) / (sg * pow(CAST(ng AS DOUBLE), -0.2))) ^ 2)) s
      FROM lv JOIN v USING (price) CROSS JOIN pts GROUP BY lv.price, pts.j, pts.xj, lv.ng, lv.sg)
SELECT price, CAST(j AS INTEGER) point, xj AS x, s / (ng * h * sqrt(2 * pi())) AS density,
       s / (ng * h * sqrt(2 * pi())) * ng * (SELECT wd FROM w) AS scaled
FROM k
"""

_DRIVERS = ("category", "district", "chain", "seats", "price", "is_24h", "rating")
_BINNED = ("chain", "seats", "rating")


def _level_expr(c: str) -> str:
    if c not in _BINNED:
        return f"CAST({c} AS VARCHAR) AS {c}"
    mn = f"(SELECT min(CAST({c} AS DOUBLE)) FROM venues)"
    mx = f"(SELECT max(CAST({c} AS DOUBLE)) FROM venues)"
    wd = f"(({mx} - {mn}) / 10.0)"
    x = f"CAST({c} AS DOUBLE)"
    j0 = f"least(greatest(floor(({x} - {mn}) / {wd}), 0), 9)"
    j = (f"CASE WHEN {x} < {mn} + {j0} * {wd} THEN {j0} - 1 "
         f"WHEN {j0} < 9 AND {x} >= {mn} + ({j0} + 1) * {wd} THEN {j0} + 1 ELSE {j0} END")
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN {mx} = {mn} THEN '1' "
            f"ELSE CAST(CAST(least(greatest({j}, 0), 9) + 1 AS INTEGER) AS VARCHAR) END AS {c}")


_PAIRS = [(a, b) for i, a in enumerate(_DRIVERS) for b in _DRIVERS[i + 1:]]

VENUE_PAIRWISE_CHI2_SQL = VENUES_CTE + ", lv AS (SELECT " + ", ".join(_level_expr(c) for c in _DRIVERS) + \
    " FROM venues),\ncells AS (" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS var_a, '{b}' AS var_b, {a} AS la, {b} AS lb, count(*) AS o FROM lv "
        f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
        for a, b in _PAIRS
    ) + """),
rt AS (SELECT var_a, var_b, la, sum(o) r_tot FROM cells GROUP BY ALL),
ct AS (SELECT var_a, var_b, lb, sum(o) c_tot FROM cells GROUP BY ALL),
pp AS (SELECT var_a, var_b, sum(o) n, count(DISTINCT la) r, count(DISTINCT lb) k,
              sum(CAST(o AS DOUBLE) * o / (r_tot * c_tot)) s
       FROM cells JOIN rt USING (var_a, var_b, la) JOIN ct USING (var_a, var_b, lb) GROUP BY var_a, var_b),
pairs AS (""" + "\nUNION ALL\n".join(f"SELECT '{a}' AS var_a, '{b}' AS var_b" for a, b in _PAIRS) + """)
SELECT var_a, var_b, CAST(coalesce(n, 0) AS BIGINT) n, CAST(coalesce(r, 0) AS INTEGER) r,
       CAST(coalesce(k, 0) AS INTEGER) k, CASE WHEN n > 0 THEN n * (s - 1) END chi2
FROM pairs LEFT JOIN pp USING (var_a, var_b)
"""

VENUE_TABLE_SQL = VENUES_CTE + "SELECT * FROM venues"

VENUE_NAME_VARIANTS_SQL = """
WITH per_name AS (SELECT name, count(*) venues, sum(coalesce(CAST(chain AS BIGINT), 0)) chain_venues
                  FROM rest_info WHERE name IS NOT NULL GROUP BY name)
SELECT replace(lower(trim(name)), 'ё', 'е') name_key, CAST(count(*) AS BIGINT) spellings,
       CAST(sum(venues) AS BIGINT) venues, CAST(sum(chain_venues) AS BIGINT) chain_venues,
       list_sort(list(name)) names
FROM per_name GROUP BY 1 HAVING count(*) > 1
"""

VENUE_PRICE_LEVEL_BY_DISTRICT_SQL = """
WITH lv AS (SELECT * FROM (VALUES ('низкие', 1), ('средние', 2), ('выше среднего', 3), ('высокие', 4))
            AS t(price, level_order)),
v AS (SELECT i.district, p.price FROM rest_info i JOIN rest_price p ON p.id = i.id
      WHERE i.district IS NOT NULL AND p.price IN (SELECT price FROM lv)),
d AS (SELECT district, count(*) n FROM v GROUP BY district),
c AS (SELECT district, price, count(*) k FROM v GROUP BY district, price)
SELECT d.district, lv.price, CAST(lv.level_order AS INTEGER) level_order,
       CAST(coalesce(c.k, 0) AS BIGINT) venues,
       round_even(CAST(100 AS DOUBLE) * coalesce(c.k, 0) / d.n * 100, 0) / 100 AS share
FROM d CROSS JOIN lv LEFT JOIN c ON c.district = d.district AND c.price = lv.price
"""

VENUE_TOP_CHAINS_BY_NAME_KEY_SQL = """
WITH k AS (SELECT replace(lower(trim(name)), 'ё', 'е') name_key, name, category, rating FROM rest_info
           WHERE name IS NOT NULL AND category IS NOT NULL),
g AS (SELECT name_key, category, count(rating) outlets, avg(rating) mean_rating, count(DISTINCT name) spellings
      FROM k WHERE name_key <> replace(lower(trim('Кафе')), 'ё', 'е')
      GROUP BY name_key, category HAVING count(rating) > 0)
SELECT CAST(row_number() OVER (ORDER BY outlets DESC, name_key, category) AS INTEGER) AS rank,
       name_key, category, CAST(outlets AS BIGINT) outlets, mean_rating, CAST(spellings AS BIGINT) spellings
FROM g ORDER BY outlets DESC, name_key, category LIMIT 15
"""

VENUE_CATEGORY_BY_DISTRICT_SQL = """
WITH c AS (SELECT district, category, count(*) venues FROM rest_info
           WHERE district IS NOT NULL AND category IS NOT NULL GROUP BY district, category)
SELECT district, category, CAST(venues AS BIGINT) venues,
       round_even(CAST(100 AS DOUBLE) * venues / sum(venues) OVER (PARTITION BY district) * 100, 0) / 100 AS share
FROM c
"""

VENUE_OPENING_GAPS_SQL = """
WITH pairs AS (SELECT * FROM (SELECT DISTINCT district FROM rest_info) CROSS JOIN (SELECT DISTINCT category FROM rest_info)),
figures AS (SELECT district, category, count(*) AS venues, median(seats) AS median_seats, avg(rating) AS mean_rating,
                   avg(middle_avg_bill) FILTER (middle_avg_bill > 0) AS mean_bill
            FROM rest_info LEFT JOIN rest_price USING (id) GROUP BY ALL),
expected AS (SELECT *, (SELECT count(*) FROM rest_info i WHERE i.district = p.district)
                     * (SELECT count(*) FROM rest_info i WHERE i.category = p.category) / (SELECT count(*) FROM rest_info) AS expected
             FROM pairs p)
SELECT district, category, coalesce(venues, 0) AS venues, expected, coalesce(venues, 0) / expected AS presence,
       median_seats, mean_rating, mean_bill
FROM expected LEFT JOIN figures USING (district, category)
"""

VENUE_COMPACT_TABLE_SQL = """
SELECT id, name, address, district, coalesce(category, 'нет данных') AS category, hours, CAST(rating AS FLOAT) AS rating,
       CAST(chain AS TINYINT) AS chain, CAST(seats AS FLOAT) AS seats,
       CASE WHEN price IN ('низкие', 'средние', 'выше среднего', 'высокие') THEN price END AS price,
       avg_bill, CAST(middle_avg_bill AS FLOAT) AS middle_avg_bill, CAST(middle_coffee_cup AS FLOAT) AS middle_coffee_cup,
       coalesce(contains(hours, 'ежедневно, круглосуточно'), false) AS is_24h
FROM rest_info FULL JOIN rest_price USING (id)
"""

VENUE_STREET_MARKET_SQL = r"""
WITH placed AS (SELECT *, lower(trim(regexp_replace(split_part(address, ',', 2), '\s+', ' ', 'g'))) AS street
                FROM rest_info LEFT JOIN rest_price USING (id) WHERE len(string_split(address, ',')) >= 3),
kinds AS (SELECT street, category, count(*) AS n FROM placed GROUP BY street, category
          QUALIFY row_number() OVER (PARTITION BY street ORDER BY count(*) DESC, category) = 1)
SELECT street, count(*) AS venues, 100.0 * count(*) FILTER (chain = 1) / count(*) AS chain_share,
       any_value(kinds.category) AS main_category, 100.0 * any_value(kinds.n) / count(*) AS main_category_share,
       avg(rating) AS mean_rating, median(middle_avg_bill) FILTER (middle_avg_bill > 0) AS median_bill
FROM placed JOIN kinds USING (street) WHERE street <> '' GROUP BY street
"""

VENUE_REPEATED_ENTRIES_SQL = r"""
WITH v AS (SELECT id, category, trim(regexp_replace(replace(lower(name), 'ё', 'е'), '\s+', ' ', 'g')) AS name,
                  trim(regexp_replace(replace(lower(address), 'ё', 'е'), '\s+', ' ', 'g')) AS address FROM rest_info)
SELECT a.id, b.id AS repeat_id, CAST(levenshtein(a.name, b.name) AS INTEGER) AS name_distance, a.category = b.category AS same_category
FROM v a JOIN v b ON a.address = b.address AND a.id < b.id
WHERE levenshtein(a.name, b.name) <= greatest(length(a.name), length(b.name)) // 5
"""
