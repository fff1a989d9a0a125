"""Reference SQL (DuckDB dialect) stating what each listing query returns.

Each constant is a complete query over tables registered under their own
names (``advertisement``, ``flats``, ``city``, ``settlement_type``). The
tests run them in DuckDB and compare with the Spark jobs. Percentile ranks
are spelled out with ``row_number`` and exact decimal ``ceil``, and rounding
half away from zero goes through ``DECIMAL(38,9)``, mirroring the Spark side.
"""

# Shared building blocks: de-duplicated publications, percentile limits,
# trimmed flats, listings, trimmed listings and town localities.
LISTING_CTES = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement),
ta AS (SELECT total_area v, row_number() OVER (ORDER BY total_area) rn, count(*) OVER () n
       FROM flats WHERE total_area IS NOT NULL),
ro AS (SELECT rooms v, row_number() OVER (ORDER BY rooms) rn, count(*) OVER () n
       FROM flats WHERE rooms IS NOT NULL),
ba AS (SELECT balcony v, row_number() OVER (ORDER BY balcony) rn, count(*) OVER () n
       FROM flats WHERE balcony IS NOT NULL),
ch AS (SELECT ceiling_height v, row_number() OVER (ORDER BY ceiling_height) rn, count(*) OVER () n
       FROM flats WHERE ceiling_height IS NOT NULL),
lim AS (SELECT
    (SELECT v FROM ta WHERE rn = greatest(1, CAST(ceil(n * 0.99) AS BIGINT))) AS total_area_p99,
    (SELECT v FROM ro WHERE rn = greatest(1, CAST(ceil(n * 0.99) AS BIGINT))) AS rooms_p99,
    (SELECT v FROM ba WHERE rn = greatest(1, CAST(ceil(n * 0.99) AS BIGINT))) AS balcony_p99,
    (SELECT v FROM ch WHERE rn = greatest(1, CAST(ceil(n * 0.99) AS BIGINT))) AS ceiling_height_p99,
    (SELECT v FROM ch WHERE rn = greatest(1, CAST(ceil(n * 0.01) AS BIGINT))) AS ceiling_height_p1),
tflats AS (SELECT f.* FROM flats f, lim
    WHERE f.total_area < lim.total_area_p99
      AND (f.rooms IS NULL OR f.rooms < lim.rooms_p99)
      AND (f.balcony IS NULL OR f.balcony < lim.balcony_p99)
      AND (f.ceiling_height IS NULL OR (f.ceiling_height > lim.ceiling_height_p1
                                        AND f.ceiling_height < lim.ceiling_height_p99))),
lst AS (SELECT * FROM pubs JOIN flats USING (id)),
tlst AS (SELECT * FROM pubs JOIN tflats USING (id)),
towns AS (SELECT DISTINCT city_id FROM flats WHERE type_id = 'G7QK' AND city_id IS NOT NULL)
"""

OUTLIER_LIMITS_SQL = LISTING_CTES + """
SELECT CAST(total_area_p99 AS DOUBLE) total_area_p99, CAST(rooms_p99 AS INTEGER) rooms_p99,
       CAST(balcony_p99 AS DOUBLE) balcony_p99, CAST(ceiling_height_p99 AS DOUBLE) ceiling_height_p99,
       CAST(ceiling_height_p1 AS DOUBLE) ceiling_height_p1
FROM lim
"""

LISTING_OUTLIER_TRIM_SQL = LISTING_CTES + "SELECT id FROM tflats"

TOWN_RANKING_SQL = LISTING_CTES + """
, base AS (SELECT l.*, c.city FROM tlst l JOIN city c USING (city_id)
           WHERE l.city_id <> 'R4WN' AND l.city_id IN (SELECT city_id FROM towns)
             AND EXISTS (SELECT 1 FROM settlement_type WHERE type_id = 'G7QK')),
g AS (SELECT city, count(*) advs_count,
             count(*) FILTER (WHERE days_exposition IS NOT NULL) sold,
             avg(days_exposition) FILTER (WHERE days_exposition IS NOT NULL) d,
             avg(last_price / NULLIF(total_area, 0)) FILTER (WHERE days_exposition IS NOT NULL) ppm,
             avg(total_area) FILTER (WHERE days_exposition IS NOT NULL) area
      FROM base GROUP BY city)
SELECT city, CAST(advs_count AS BIGINT) advs_count,
       CAST(round(CAST(100.0 * sold / advs_count AS DECIMAL(38,9)), 2) AS DOUBLE) sales_share,
       CAST(round(CAST(d AS DECIMAL(38,9)), 2) AS DOUBLE) days_exposition,
       CAST(round(CAST(ppm AS DECIMAL(38,9)), 0) AS DOUBLE) price_per_meter,
       CAST(round(CAST(area AS DECIMAL(38,9)), 2) AS DOUBLE) total_area
FROM g WHERE advs_count > 100 AND sold > 0
"""

SALE_SPEED_TILES_SQL = LISTING_CTES + """
SELECT id, days_exposition,
       CAST(ntile(3) OVER (ORDER BY days_exposition, id) AS INTEGER) tile
FROM tlst WHERE days_exposition IS NOT NULL
"""

SALE_SPEED_SEGMENTS_SQL = LISTING_CTES + """
, tiles AS (SELECT *, ntile(3) OVER (ORDER BY days_exposition, id) tile
            FROM tlst WHERE days_exposition IS NOT NULL)
SELECT CASE WHEN city_id = 'R4WN' THEN 'main city' ELSE 'other towns' END region,
       CAST(tile AS INTEGER) tile,
       CASE tile WHEN 1 THEN 'fast' WHEN 2 THEN 'medium' ELSE 'slow' END speed,
       CAST(round(CAST(avg(last_price / NULLIF(total_area, 0)) AS DECIMAL(38,9)), 2) AS DOUBLE) price_per_meter,
       CAST(round(CAST(avg(total_area) AS DECIMAL(38,9)), 2) AS DOUBLE) total_area,
       CAST(round(CAST(avg(rooms) AS DECIMAL(38,9)), 2) AS DOUBLE) rooms,
       CAST(round(CAST(avg(balcony) AS DECIMAL(38,9)), 2) AS DOUBLE) balcony
FROM tiles WHERE city_id IN (SELECT city_id FROM towns)
GROUP BY 1, 2, 3
"""

MONTHLY_SEASONALITY_SQL = LISTING_CTES + """
, base AS (SELECT * FROM tlst
           WHERE first_day_exposition >= DATE '2015-01-01' AND first_day_exposition < DATE '2019-01-01'
             AND city_id IN (SELECT city_id FROM towns)),
pub AS (SELECT month(first_day_exposition) m, count(*) published FROM base
        WHERE type_id = 'G7QK' GROUP BY 1),
sold AS (SELECT month(first_day_exposition + CAST(round_even(days_exposition, 0) AS INTEGER)) m,
                count(*) sold, avg(total_area) area, avg(last_price / NULLIF(total_area, 0)) ppm
         FROM base WHERE days_exposition IS NOT NULL GROUP BY 1)
SELECT CAST(m AS INTEGER) AS "month", CAST(published AS BIGINT) published, CAST(sold AS BIGINT) sold,
       CAST(round(CAST(area AS DECIMAL(38,9)), 2) AS DOUBLE) total_area,
       CAST(round(CAST(ppm AS DECIMAL(38,9)), 2) AS DOUBLE) price_per_meter
FROM pub JOIN sold USING (m)
"""

LOCALITY_LISTING_SUMMARY_SQL = LISTING_CTES + """
, g AS (SELECT city_id, count(*) listings, count(*) FILTER (WHERE days_exposition IS NOT NULL) sold,
               avg(last_price / NULLIF(total_area, 0)) ppm
        FROM lst WHERE city_id IS NOT NULL GROUP BY city_id)
SELECT g.city_id, c.city, CAST(listings AS BIGINT) listings, CAST(sold AS BIGINT) sold,
       100.0 * sold / listings sold_share,
       CAST(round(CAST(ppm AS DECIMAL(38,9)), 2) AS DOUBLE) price_per_meter
FROM g LEFT JOIN city c USING (city_id)
"""

LISTING_DATE_RANGE_SQL = """
SELECT min(first_day_exposition) first_day, max(first_day_exposition) last_day FROM advertisement
"""

LISTINGS_BY_TYPE_SQL = """
SELECT s.type, CAST(count(DISTINCT f.id) AS BIGINT) count_adv
FROM flats f LEFT JOIN settlement_type s USING (type_id)
GROUP BY s.type
"""

LISTING_DURATION_STATS_SQL = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement),
d AS (SELECT days_exposition v, row_number() OVER (ORDER BY days_exposition) rn, count(*) OVER () n
      FROM pubs WHERE days_exposition IS NOT NULL)
SELECT min(v) min_de, max(v) max_de,
       CAST(round(CAST(avg(v) AS DECIMAL(38,9)), 2) AS DOUBLE) avg_de,
       max(CASE WHEN rn = greatest(1, CAST(ceil(n * 0.5) AS BIGINT)) THEN v END) med_de
FROM d
"""

LISTING_SOLD_SHARE_SQL = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement)
SELECT 100.0 * count(*) FILTER (WHERE days_exposition IS NOT NULL) / NULLIF(count(*), 0) sold_share FROM pubs
"""

LISTING_METRO_SHARE_SQL = """
SELECT 100.0 * count(*) FILTER (WHERE city_id = 'R4WN') / NULLIF(count(*), 0) metro_share FROM flats
"""

LISTING_UNIT_PRICE_STATS_SQL = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement),
p AS (SELECT last_price / NULLIF(total_area, 0) v FROM pubs JOIN flats USING (id)
      WHERE total_area IS NOT NULL AND total_area <> 0),
r AS (SELECT v, row_number() OVER (ORDER BY v) - 1 pos, count(*) OVER () n FROM p),
m AS (SELECT max(CASE WHEN pos = floor(0.5 * (n - 1)) THEN v END) lo,
             max(CASE WHEN pos = ceil(0.5 * (n - 1)) THEN v END) hi,
             max(0.5 * (n - 1) - floor(0.5 * (n - 1))) frac FROM r)
SELECT min(v) min_ppm, max(v) max_ppm,
       CAST(round(CAST(avg(v) AS DECIMAL(38,9)), 2) AS DOUBLE) avg_ppm,
       (SELECT CASE WHEN hi = lo THEN lo ELSE lo + (hi - lo) * frac END FROM m) med_ppm
FROM p
"""

LISTING_FEATURE_PROFILE_SQL = """
WITH long AS (
  SELECT 'total_area' parameter, CAST(total_area AS DOUBLE) v FROM flats UNION ALL
  SELECT 'rooms', CAST(rooms AS DOUBLE) FROM flats UNION ALL
  SELECT 'balcony', CAST(balcony AS DOUBLE) FROM flats UNION ALL
  SELECT 'ceiling_height', CAST(ceiling_height AS DOUBLE) FROM flats UNION ALL
  SELECT 'floor', CAST(floor AS DOUBLE) FROM flats),
r AS (SELECT parameter, v, row_number() OVER (PARTITION BY parameter ORDER BY v) - 1 pos,
             count(*) OVER (PARTITION BY parameter) n FROM long WHERE v IS NOT NULL),
q AS (SELECT parameter,
             max(CASE WHEN pos = floor(0.5 * (n - 1)) THEN v END) m_lo,
             max(CASE WHEN pos = ceil(0.5 * (n - 1)) THEN v END) m_hi,
             max(0.5 * (n - 1) - floor(0.5 * (n - 1))) m_f,
             max(CASE WHEN pos = floor(0.99 * (n - 1)) THEN v END) p_lo,
             max(CASE WHEN pos = ceil(0.99 * (n - 1)) THEN v END) p_hi,
             max(0.99 * (n - 1) - floor(0.99 * (n - 1))) p_f
      FROM r GROUP BY parameter),
s AS (SELECT parameter, min(v) mn, max(v) mx, avg(v) av FROM long GROUP BY parameter)
SELECT s.parameter, mn AS min, mx AS max, CAST(round(CAST(av AS DECIMAL(38,9)), 2) AS DOUBLE) avg,
       CASE WHEN m_hi = m_lo THEN m_lo ELSE m_lo + (m_hi - m_lo) * m_f END med,
       CASE WHEN p_hi = p_lo THEN p_lo ELSE p_lo + (p_hi - p_lo) * p_f END p99
FROM s LEFT JOIN q USING (parameter)
"""

ADVERTISEMENT_DUPLICATES_SQL = """
SELECT CAST(count(*) AS BIGINT) rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM advertisement)) AS BIGINT) repeated_rows,
       CAST(count(*) - count(DISTINCT id) AS BIGINT) repeated_ids,
       CAST((SELECT count(*) FROM (SELECT id FROM advertisement GROUP BY id HAVING count(*) > 1)) AS BIGINT)
         ids_with_repeats
FROM advertisement
"""

LOCALITY_TYPE_CONFLICTS_SQL = """
SELECT city_id, CAST(count(DISTINCT type_id) AS BIGINT) type_count, bool_or(type_id = 'G7QK') has_town
FROM flats WHERE city_id IS NOT NULL AND type_id IS NOT NULL
GROUP BY city_id HAVING count(DISTINCT type_id) > 1
"""

LOCALITY_TYPE_RESOLUTION_SQL = """
SELECT id, city_id, type_id,
       CASE WHEN city_id IN (SELECT city_id FROM flats WHERE type_id = 'G7QK' AND city_id IS NOT NULL)
            THEN 'G7QK' ELSE type_id END resolved_type_id
FROM flats
"""

LISTING_AREA_BOX_STATS_SQL = """
WITH v AS (SELECT total_area x FROM flats WHERE total_area IS NOT NULL),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 pos, count(*) OVER () n FROM v),
q AS (SELECT
  max(CASE WHEN pos = floor(0.25 * (n - 1)) THEN x END) a_lo, max(CASE WHEN pos = ceil(0.25 * (n - 1)) THEN x END) a_hi,
  max(0.25 * (n - 1) - floor(0.25 * (n - 1))) a_f,
  max(CASE WHEN pos = floor(0.5 * (n - 1)) THEN x END) b_lo, max(CASE WHEN pos = ceil(0.5 * (n - 1)) THEN x END) b_hi,
  max(0.5 * (n - 1) - floor(0.5 * (n - 1))) b_f,
  max(CASE WHEN pos = floor(0.75 * (n - 1)) THEN x END) c_lo, max(CASE WHEN pos = ceil(0.75 * (n - 1)) THEN x END) c_hi,
  max(0.75 * (n - 1) - floor(0.75 * (n - 1))) c_f FROM r),
k AS (SELECT CASE WHEN a_hi = a_lo THEN a_lo ELSE a_lo + (a_hi - a_lo) * a_f END q1,
             CASE WHEN b_hi = b_lo THEN b_lo ELSE b_lo + (b_hi - b_lo) * b_f END med,
             CASE WHEN c_hi = c_lo THEN c_lo ELSE c_lo + (c_hi - c_lo) * c_f END q3 FROM q)
SELECT q1, med AS median, q3,
       (SELECT min(x) FROM v WHERE x >= q1 - 1.5 * (q3 - q1)) lower_whisker,
       (SELECT max(x) FROM v WHERE x <= q3 + 1.5 * (q3 - q1)) upper_whisker,
       CAST((SELECT count(*) FROM v WHERE x < q1 - 1.5 * (q3 - q1)) AS BIGINT) outliers_low,
       CAST((SELECT count(*) FROM v WHERE x > q3 + 1.5 * (q3 - q1)) AS BIGINT) outliers_high
FROM k
"""

UNIT_PRICE_HISTOGRAM_SQL = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement),
v AS (SELECT last_price / total_area x FROM pubs JOIN flats USING (id)
      WHERE total_area IS NOT NULL AND total_area <> 0),
e AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, hi, (hi - lo) / 25.0 wd FROM e),
g AS (SELECT least(greatest(floor((x - lo) / wd), 0), 24) j0, x, lo, wd FROM v, w),
b AS (SELECT CAST(least(greatest(CASE WHEN x < lo + j0 * wd THEN j0 - 1
                                      WHEN j0 < 24 AND x >= lo + (j0 + 1) * wd THEN j0 + 1
                                      ELSE j0 END, 0), 24) + 1 AS INTEGER) bin FROM g),
c AS (SELECT bin, count(*) cnt FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) bin, lo + (i - 1) * wd lower, CASE WHEN i = 25 THEN hi ELSE lo + i * wd END upper,
       CAST(coalesce(cnt, 0) AS BIGINT) count
FROM w, range(1, 26) t(i) LEFT JOIN c ON c.bin = t.i
"""

LISTING_JOINED_TABLE_SQL = """
WITH pubs AS (SELECT DISTINCT * FROM advertisement)
SELECT id, first_day_exposition, days_exposition, last_price, city_id, c.city, type_id, s.type,
       total_area, rooms, balcony, ceiling_height, floor,
       last_price / NULLIF(total_area, 0) AS price_per_meter,
       days_exposition IS NOT NULL AS is_sold,
       CASE WHEN days_exposition IS NOT NULL
            THEN first_day_exposition + CAST(round_even(days_exposition, 0) AS INTEGER) END AS closing_date
FROM pubs JOIN flats USING (id) LEFT JOIN city c USING (city_id) LEFT JOIN settlement_type s USING (type_id)
"""

TOWN_RANKING_BY_LOCALITY_SQL = LISTING_CTES + """
, base AS (SELECT l.* FROM tlst l
           WHERE l.city_id <> 'R4WN' AND l.city_id IN (SELECT city_id FROM towns)
             AND EXISTS (SELECT 1 FROM settlement_type WHERE type_id = 'G7QK')),
g AS (SELECT city_id, count(*) advs_count,
             count(*) FILTER (WHERE days_exposition IS NOT NULL) sold,
             avg(days_exposition) FILTER (WHERE days_exposition IS NOT NULL) d,
             avg(last_price / NULLIF(total_area, 0)) FILTER (WHERE days_exposition IS NOT NULL) ppm,
             avg(total_area) FILTER (WHERE days_exposition IS NOT NULL) area
      FROM base GROUP BY city_id)
SELECT g.city_id, c.city, CAST(advs_count AS BIGINT) advs_count,
       CAST(round(CAST(100.0 * sold / advs_count AS DECIMAL(38,9)), 2) AS DOUBLE) sales_share,
       CAST(round(CAST(d AS DECIMAL(38,9)), 2) AS DOUBLE) days_exposition,
       CAST(round(CAST(ppm AS DECIMAL(38,9)), 0) AS DOUBLE) price_per_meter,
       CAST(round(CAST(area AS DECIMAL(38,9)), 2) AS DOUBLE) total_area
FROM g JOIN city c ON c.city_id = g.city_id
WHERE advs_count > 100 AND sold > 0
"""

LOCALITY_NAME_VARIANTS_SQL = """
WITH per_code AS (SELECT city_id, count(*) listings FROM flats WHERE city_id IS NOT NULL GROUP BY city_id),
named AS (SELECT c.city_id, c.city, replace(lower(trim(c.city)), 'ё', 'е') name_key, p.listings
          FROM city c LEFT JOIN per_code p ON p.city_id = c.city_id
          WHERE c.city IS NOT NULL)
SELECT name_key, CAST(count(*) AS BIGINT) localities, CAST(count(DISTINCT city) AS BIGINT) spellings,
       CAST(coalesce(sum(listings), 0) AS BIGINT) listings,
       list_sort(list(DISTINCT city)) names, list_sort(list(city_id)) city_ids
FROM named GROUP BY name_key HAVING count(*) > 1
"""

LISTING_PRICE_TREND_SQL = LISTING_CTES + """
, v AS (SELECT CAST(date_trunc('month', first_day_exposition) AS DATE) AS "month",
               CASE WHEN city_id = 'R4WN' THEN 'main city' ELSE 'other localities' END region,
               last_price / NULLIF(total_area, 0) ppm
        FROM tlst)
SELECT "month", region, CAST(count(ppm) AS BIGINT) listings,
       quantile_cont(ppm, 0.5) median_price_per_meter,
       CAST(round(CAST(avg(ppm) AS DECIMAL(38,9)), 2) AS DOUBLE) mean_price_per_meter
FROM v WHERE ppm IS NOT NULL GROUP BY "month", region
"""

TOWN_SALE_SPEED_SQL = LISTING_CTES + """
, g AS (SELECT city_id, count(*) n,
               quantile_cont(days_exposition, 0.25) q1, quantile_cont(days_exposition, 0.5) med,
               quantile_cont(days_exposition, 0.75) q3, avg(days_exposition) m
        FROM tlst WHERE days_exposition IS NOT NULL AND city_id IN (SELECT city_id FROM towns)
        GROUP BY city_id HAVING count(*) > 100)
SELECT g.city_id, c.city, CAST(n AS BIGINT) sold, q1 q1_days, med median_days, q3 q3_days,
       CAST(round(CAST(m AS DECIMAL(38,9)), 2) AS DOUBLE) mean_days
FROM g LEFT JOIN city c ON c.city_id = g.city_id
"""

# Listings with whole days listed, closing date and region, without trimming.
_PLAIN_CTES = """
WITH lst AS (
    SELECT *, CAST(round_even(days_exposition, 0) AS INTEGER) AS t,
           first_day_exposition + CAST(round_even(days_exposition, 0) AS INTEGER) AS closed_on,
           CASE WHEN city_id = 'R4WN' THEN 'main city' ELSE 'other localities' END AS region
    FROM (SELECT DISTINCT * FROM advertisement) JOIN flats USING (id))
"""

LISTING_TIME_TO_SELL_SQL = _PLAIN_CTES + """
, kept AS (SELECT *, max(greatest(first_day_exposition, closed_on)) OVER () AS last_date FROM lst
           WHERE city_id IS NOT NULL AND rooms IS NOT NULL AND coalesce(days_exposition, 0) >= 0)
, seen AS (SELECT region, rooms, t IS NOT NULL AS is_sold, coalesce(t, last_date - first_day_exposition) AS d FROM kept)
, days AS (SELECT region, rooms, d, count(*) AS n, count(*) FILTER (is_sold) AS s FROM seen GROUP BY ALL)
, risk AS (SELECT *, sum(n) OVER (PARTITION BY region, rooms ORDER BY d DESC) AS at_risk FROM days)
, curve AS (SELECT *, product(1 - s / at_risk) OVER (PARTITION BY region, rooms ORDER BY d) AS remaining FROM risk)
SELECT region, rooms, CAST(sum(n) AS BIGINT) AS listings, CAST(sum(s) AS BIGINT) AS sold,
       CAST(min(d) FILTER (remaining <= 0.5 + 1e-9) AS INTEGER) AS median_days,
       coalesce(min(remaining) FILTER (d <= 30), 1) AS unsold_30,
       coalesce(min(remaining) FILTER (d <= 90), 1) AS unsold_90,
       coalesce(min(remaining) FILTER (d <= 180), 1) AS unsold_180
FROM curve GROUP BY region, rooms
"""

LISTING_STOCK_BY_MONTH_SQL = _PLAIN_CTES + """
, kept AS (SELECT * FROM lst WHERE city_id IS NOT NULL AND coalesce(days_exposition, 0) >= 0)
, months AS (SELECT DISTINCT region, CAST(unnest(generate_series(
        (SELECT date_trunc('month', min(first_day_exposition)) FROM kept),
        (SELECT max(greatest(first_day_exposition, closed_on)) FROM kept), INTERVAL 1 MONTH)) AS DATE) AS month FROM kept)
, figures AS (SELECT region, month,
        (SELECT count(*) FROM kept k WHERE k.region = m.region AND date_trunc('month', first_day_exposition) = month) AS published,
        (SELECT count(*) FROM kept k WHERE k.region = m.region AND date_trunc('month', closed_on) = month) AS sold,
        (SELECT count(*) FROM kept k WHERE k.region = m.region AND first_day_exposition < month + INTERVAL 1 MONTH
            AND coalesce(closed_on >= month + INTERVAL 1 MONTH, true)) AS open_at_end
    FROM months m)
SELECT *, CASE WHEN sold > 0 THEN open_at_end / sold END AS months_of_supply FROM figures
"""

LISTING_RELISTINGS_SQL = _PLAIN_CTES + """
SELECT b.id, a.id AS previous_id, CAST(b.first_day_exposition - a.closed_on AS INTEGER) AS gap_days,
       CASE WHEN a.last_price <> 0 THEN 100 * (b.last_price - a.last_price) / a.last_price END AS price_change_pct
FROM lst a JOIN lst b USING (city_id, total_area, rooms, floor)
WHERE a.first_day_exposition < b.first_day_exposition AND b.first_day_exposition - a.closed_on BETWEEN 0 AND 30
QUALIFY row_number() OVER (PARTITION BY b.id ORDER BY a.closed_on DESC, a.id) = 1
"""

LISTING_COMPARABLES_SQL = _PLAIN_CTES + """
, kept AS (SELECT * FROM lst WHERE city_id IS NOT NULL AND rooms IS NOT NULL AND total_area > 0)
SELECT o.id, CAST(row_number() OVER (PARTITION BY o.id ORDER BY round(abs(o.total_area - s.total_area), 2), s.closed_on DESC, s.id) AS INTEGER) AS rank,
       s.id AS comparable_id, round(abs(o.total_area - s.total_area), 2) AS area_gap, s.last_price, s.closed_on AS closing_date
FROM kept o JOIN kept s USING (city_id, rooms)
WHERE o.days_exposition IS NULL AND s.days_exposition >= 0
QUALIFY rank <= 5
"""

LISTING_DASHBOARD_EXTRACT_SQL = _PLAIN_CTES + """
, cells AS (SELECT *, CAST(year(first_day_exposition) AS INTEGER) AS year FROM lst)
SELECT city_id, rooms, year, grouping(city_id) = 1 AS all_localities, grouping(rooms) = 1 AS all_rooms, grouping(year) = 1 AS all_years,
       count(*) AS listings, count(days_exposition) AS sold, quantile_disc(days_exposition, 0.5) AS median_days,
       quantile_cont(last_price / total_area, 0.5) FILTER (total_area > 0) AS median_unit_price
FROM cells GROUP BY CUBE (city_id, rooms, year) HAVING count(*) > 0
"""

LISTING_FEED_INTAKE_SQL = """
SELECT DISTINCT a.*, CASE WHEN f.id IS NULL THEN 'no flat' WHEN days_exposition < 0 THEN 'bad duration'
                          WHEN last_price > 0 AND NOT isnan(last_price) THEN NULL ELSE 'bad price' END AS problem
FROM advertisement a LEFT JOIN flats f USING (id)
"""
