"""Reference SQL for the jobs, written independently of the Spark code.

Each constant is a complete DuckDB query over views named after the landed tables
(``sale_records``, ``return_records``, ``stock_snapshots``, ``stores``) and returns
what the job of the same name returns. Tests run both and compare. The SQL favours
plain formulations (row-numbered picks, ASOF joins, recursive CTEs) over the
partition-friendly forms the Spark jobs use.
"""

import re

# Cleaned sale lines, valid returns, refunds with their source, capped returns and
# cleaned stock, as common table expressions.
_CTE = """
WITH clean AS (
    SELECT * REPLACE (CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END AS discount),
           quantity * unit_price
             * (1 - CASE WHEN discount IS NULL OR isnan(discount) THEN 0.0 ELSE discount END) AS net_sales
    FROM sale_records
    WHERE quantity > 0 AND NOT isnan(quantity) AND unit_price > 0 AND NOT isnan(unit_price)
),
ret AS (
    SELECT * FROM return_records WHERE return_quantity > 0 AND NOT isnan(return_quantity)
),
p_sale AS (
    SELECT sale_id, unit_price FROM (
        SELECT sale_id, unit_price,
               row_number() OVER (PARTITION BY sale_id ORDER BY sale_date, unit_price) AS rn
        FROM clean) WHERE rn = 1
),
p_day AS (
    SELECT sale_date, product_id, avg(unit_price) AS price
    FROM clean WHERE product_id IS NOT NULL GROUP BY sale_date, product_id
),
p_all AS (SELECT coalesce(avg(unit_price), 0.0) AS price FROM clean),
sourced AS (
    SELECT r.*,
           CASE WHEN isnan(r.refund_amount) THEN NULL ELSE r.refund_amount END AS given,
           ps.unit_price AS t1, pd.price AS t2, pa.price AS t3
    FROM ret r
    LEFT JOIN p_sale ps ON r.sale_id IS NOT DISTINCT FROM ps.sale_id
    LEFT JOIN p_day pd ON r.return_date = pd.sale_date AND r.product_id = pd.product_id
    CROSS JOIN p_all pa
),
imputed AS (
    SELECT return_id, sale_id, product_id, return_date, return_quantity,
           coalesce(given, return_quantity * coalesce(t1, t2, t3)) AS refund_amount,
           reason, batch_date,
           coalesce(given, return_quantity * coalesce(t1, t2, t3)) AS return_value
    FROM sourced
),
capped AS (
    SELECT i.return_id, i.sale_id, i.product_id, i.return_date,
           CASE WHEN i.return_quantity > s.quantity THEN s.quantity ELSE i.return_quantity END AS return_quantity,
           CASE WHEN i.return_quantity > s.quantity THEN s.quantity * s.unit_price ELSE i.refund_amount END AS refund_amount,
           i.reason, i.batch_date,
           CASE WHEN i.return_quantity > s.quantity THEN s.quantity * s.unit_price ELSE i.return_value END AS return_value
    FROM imputed i LEFT JOIN clean s ON i.sale_id IS NOT DISTINCT FROM s.sale_id
),
stock AS (
    SELECT * FROM stock_snapshots WHERE stock_on_hand >= 0 AND NOT isnan(stock_on_hand)
),
month_end AS (
    SELECT store_id, product_id, month, date AS last_count_date, stock_on_hand FROM (
        SELECT *, date_trunc('month', date)::DATE AS month,
               row_number() OVER (PARTITION BY store_id, product_id, date_trunc('month', date)
                                  ORDER BY date DESC, batch_date DESC, stock_on_hand DESC) AS rn
        FROM stock) WHERE rn = 1
),
series AS (
    SELECT m.store_id, m.product_id, g.month::DATE AS month,
           (SELECT e.stock_on_hand FROM month_end e
             WHERE e.store_id = m.store_id AND e.product_id = m.product_id AND e.month <= g.month
             ORDER BY e.month DESC LIMIT 1) AS stock_on_hand,
           NOT EXISTS (SELECT 1 FROM month_end e WHERE e.store_id = m.store_id
                       AND e.product_id = m.product_id AND e.month = g.month) AS carried
    FROM (SELECT store_id, product_id, min(month) AS lo, max(month) AS hi
          FROM month_end GROUP BY store_id, product_id) m,
         LATERAL generate_series(m.lo, m.hi, INTERVAL 1 MONTH) AS g(month)
),
avg_inv AS (
    SELECT store_id, product_id, avg(stock_on_hand) AS avg_inventory, count(*)::INT AS months
    FROM series GROUP BY store_id, product_id
),
units AS (
    SELECT store_id, product_id, sum(quantity) AS units, sum(net_sales) AS revenue, count(*) AS lines
    FROM clean WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id
),
turnover AS (
    SELECT a.store_id, a.product_id, a.avg_inventory, u.units AS annual_sales_qty,
           CASE WHEN a.avg_inventory = 0 THEN 'Infinity'::DOUBLE ELSE u.units / a.avg_inventory END AS turnover_ratio,
           CASE WHEN a.avg_inventory = 0 THEN 0.0 ELSE 365 / (u.units / a.avg_inventory) END AS turnover_days
    FROM avg_inv a JOIN units u USING (store_id, product_id)
),
obs AS (
    SELECT store_id, product_id, date, stock_on_hand AS v FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY batch_date DESC) AS rn
        FROM stock WHERE date BETWEEN DATE '2022-01-01' AND DATE '2022-12-31') WHERE rn = 1
),
grid AS (
    SELECT p.store_id, p.product_id, d.day::DATE AS date
    FROM (SELECT DISTINCT store_id, product_id FROM stock) p,
         generate_series(DATE '2022-01-01', DATE '2022-12-31', INTERVAL 1 DAY) AS d(day)
),
interpolated AS (
    SELECT g.store_id, g.product_id, g.date,
           CASE WHEN a.date IS NULL THEN NULL
                WHEN b.date IS NULL OR a.date = g.date THEN a.v
                ELSE a.v + (b.v - a.v) * (g.date - a.date) / (b.date - a.date) END AS stock_on_hand
    FROM grid g
    ASOF LEFT JOIN obs a ON g.store_id = a.store_id AND g.product_id = a.product_id AND g.date >= a.date
    ASOF LEFT JOIN obs b ON g.store_id = b.store_id AND g.product_id = b.product_id AND g.date < b.date
)
"""

CLEAN_SALE_RECORDS = _CTE + "SELECT * FROM clean"
IMPUTED_REFUNDS = _CTE + "SELECT * FROM imputed"
CAPPED_RETURNS = _CTE + "SELECT * FROM capped"
CLEAN_STOCK_SNAPSHOTS = _CTE + "SELECT * FROM stock"

REFUND_IMPUTATION_TIERS = _CTE + """
SELECT CASE WHEN given IS NOT NULL THEN 'supplied' WHEN t1 IS NOT NULL THEN 'sale_price'
            WHEN t2 IS NOT NULL THEN 'day_mean' ELSE 'overall_mean' END AS source,
       count(*) AS returns,
       sum(coalesce(given, return_quantity * coalesce(t1, t2, t3))) AS refund_total
FROM sourced GROUP BY 1
"""

FIRST_PRICE_PER_SALE = _CTE + "SELECT * FROM p_sale"

DAILY_AVG_PRICE = _CTE + """
SELECT sale_date, product_id, avg(unit_price) AS avg_unit_price, count(*) AS lines
FROM clean WHERE product_id IS NOT NULL GROUP BY sale_date, product_id
"""

GLOBAL_AVG_PRICE = _CTE + "SELECT coalesce(avg(unit_price), 0.0) AS avg_unit_price, count(*) AS lines FROM clean"

EXCESS_RETURN_LINES = _CTE + """
SELECT i.return_id, i.sale_id, i.return_quantity AS requested_quantity, s.quantity AS sold_quantity,
       s.quantity * s.unit_price AS capped_refund
FROM imputed i JOIN clean s ON i.sale_id IS NOT DISTINCT FROM s.sale_id
WHERE i.return_quantity > s.quantity
"""

DAILY_NET_SALES = _CTE + """
SELECT store_id, sale_date, sum(net_sales) AS daily_net_sales
FROM clean WHERE store_id IS NOT NULL GROUP BY store_id, sale_date
"""

STORE_PRODUCT_UNITS = _CTE + "SELECT * FROM units"

REVENUE_BY_PRODUCT = _CTE + """
SELECT product_id, revenue, units,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS share
FROM (SELECT product_id, sum(net_sales) AS revenue, sum(quantity) AS units
      FROM clean WHERE product_id IS NOT NULL GROUP BY product_id)
"""


def _promotion(key: str) -> str:
    return _CTE + f"""
, promo AS (
    SELECT {key}, avg(s) AS a FROM (
        SELECT {key}, sale_date, sum(net_sales) AS s FROM clean
        WHERE discount > 0 AND {key} IS NOT NULL GROUP BY {key}, sale_date) GROUP BY {key}
), plain AS (
    SELECT {key}, avg(s) AS a FROM (
        SELECT {key}, sale_date, sum(net_sales) AS s FROM clean
        WHERE discount = 0 AND {key} IS NOT NULL GROUP BY {key}, sale_date) GROUP BY {key}
)
SELECT {key}, coalesce(p.a, 0.0) AS promo_avg_daily_sales, coalesce(n.a, 0.0) AS non_promo_avg_daily_sales,
       CASE WHEN coalesce(p.a, 0.0) > coalesce(n.a, 0.0) THEN 'effective' ELSE 'ineffective' END AS verdict
FROM promo p FULL JOIN plain n USING ({key})
"""


PROMOTION_EFFECT = _promotion("store_id")
PROMOTION_EFFECT_BY_PRODUCT = _promotion("product_id")

CUMULATIVE_REVENUE_SHARE = _CTE + """
SELECT product_id, revenue, rank, cumulative_revenue,
       CASE WHEN total = 0 THEN NULL ELSE cumulative_revenue / total END AS cumulative_share
FROM (
    SELECT product_id, revenue,
           row_number() OVER w AS rank,
           sum(revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue,
           sum(revenue) OVER () AS total
    FROM (SELECT product_id, sum(net_sales) AS revenue FROM clean
          WHERE product_id IS NOT NULL GROUP BY product_id)
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
"""

ABC_CLASSIFICATION = f"""
SELECT product_id, revenue,
       CASE WHEN cumulative_share IS NULL THEN 'B' WHEN cumulative_share <= 0.7 THEN 'A'
            WHEN cumulative_share > 0.9 THEN 'C' ELSE 'B' END AS abc_class
FROM ({CUMULATIVE_REVENUE_SHARE})
"""

ABC_BY_STORE = _CTE + """
SELECT store_id, product_id, revenue,
       CASE WHEN total = 0 THEN 'B' WHEN run / total <= 0.7 THEN 'A' WHEN run / total > 0.9 THEN 'C' ELSE 'B' END
         AS abc_class
FROM (
    SELECT store_id, product_id, revenue,
           sum(revenue) OVER (PARTITION BY store_id ORDER BY revenue DESC, product_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
           sum(revenue) OVER (PARTITION BY store_id) AS total
    FROM (SELECT store_id, product_id, sum(net_sales) AS revenue FROM clean
          WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY store_id, product_id)
)
"""

STORE_DAILY_KPIS = _CTE + """
SELECT store_id, sale_date, count(*) AS lines, sum(quantity) AS units, sum(net_sales) AS net_sales,
       count(*) FILTER (WHERE discount > 0) AS promo_lines, count(DISTINCT product_id) AS products
FROM clean WHERE store_id IS NOT NULL GROUP BY store_id, sale_date
"""

PRODUCT_MONTHLY_SALES = _CTE + """
SELECT product_id, date_trunc('month', sale_date)::DATE AS month, sum(quantity) AS units,
       sum(net_sales) AS net_sales, count(*) AS lines
FROM clean WHERE product_id IS NOT NULL GROUP BY ALL
"""

SMOOTHED_DAILY_SALES = DAILY_NET_SALES.replace(_CTE, _CTE.replace("WITH clean", "WITH RECURSIVE clean", 1) + ", daily AS (", 1) + """
), filled AS (
    SELECT s.store_id, d.day::DATE AS sale_date, coalesce(x.daily_net_sales, 0.0) AS daily_net_sales,
           row_number() OVER (PARTITION BY s.store_id ORDER BY d.day) AS i
    FROM (SELECT store_id, min(sale_date) AS lo, max(sale_date) AS hi FROM daily GROUP BY store_id) s,
         LATERAL generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS d(day)
    LEFT JOIN daily x ON x.store_id = s.store_id AND x.sale_date = d.day::DATE
), smooth AS (
    SELECT store_id, sale_date, daily_net_sales, i, daily_net_sales AS smoothed FROM filled WHERE i = 1
    UNION ALL
    SELECT f.store_id, f.sale_date, f.daily_net_sales, f.i, 0.3 * f.daily_net_sales + 0.7 * s.smoothed
    FROM smooth s JOIN filled f ON f.store_id = s.store_id AND f.i = s.i + 1
)
SELECT store_id, sale_date, daily_net_sales, smoothed FROM smooth
"""

PRODUCT_RETURN_RATES = _CTE + """
SELECT product_id, s.q AS total_sales_qty, r.q AS total_return_qty, r.q / s.q * 100 AS return_rate_pct
FROM (SELECT product_id, sum(quantity) AS q FROM clean WHERE product_id IS NOT NULL GROUP BY 1) s
JOIN (SELECT product_id, sum(return_quantity) AS q FROM capped WHERE product_id IS NOT NULL GROUP BY 1) r
USING (product_id)
"""

PRODUCT_RETURN_RATE_TOP = f"""
SELECT product_id, total_sales_qty, total_return_qty, CAST(r AS VARCHAR) || '%' AS return_rate
FROM (SELECT *, round_even(total_return_qty / total_sales_qty * 100 * 100, 0) / 100 AS r
      FROM ({PRODUCT_RETURN_RATES}))
ORDER BY r DESC, product_id LIMIT 5
"""

RETURN_DATE_ANOMALY_PAIRS = _CTE + """
SELECT s.sale_id, c.return_id, s.sale_date, c.return_date, (s.sale_date - c.return_date)::INT AS days_early
FROM clean s JOIN capped c ON s.sale_id IS NOT DISTINCT FROM c.sale_id
WHERE c.return_date < s.sale_date
"""

RETURN_DATE_ANOMALY_COUNT = f"SELECT count(*) AS anomaly_count FROM ({RETURN_DATE_ANOMALY_PAIRS})"

RETURN_RATE_BY_STORE = _CTE + """
, link AS (
    SELECT sale_id, store_id, quantity FROM (
        SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY sale_date, unit_price, store_id NULLS FIRST) AS rn
        FROM clean WHERE sale_id IS NOT NULL) WHERE rn = 1
), back AS (
    SELECT l.store_id, sum(least(i.return_quantity, l.quantity)) AS units_returned
    FROM imputed i JOIN link l ON i.sale_id = l.sale_id GROUP BY l.store_id
)
SELECT s.store_id, s.units_sold, coalesce(b.units_returned, 0.0) AS units_returned,
       coalesce(b.units_returned, 0.0) / s.units_sold * 100 AS return_rate_pct
FROM (SELECT store_id, sum(quantity) AS units_sold FROM clean WHERE store_id IS NOT NULL GROUP BY 1) s
LEFT JOIN back b ON s.store_id = b.store_id
"""

NET_REVENUE_AFTER_REFUNDS = _CTE + """
SELECT product_id, month, coalesce(n, 0.0) AS net_sales, coalesce(r, 0.0) AS refunds,
       coalesce(n, 0.0) - coalesce(r, 0.0) AS net_after_refunds
FROM (SELECT product_id, date_trunc('month', sale_date)::DATE AS month, sum(net_sales) AS n
      FROM clean WHERE product_id IS NOT NULL GROUP BY ALL)
FULL JOIN (SELECT product_id, date_trunc('month', return_date)::DATE AS month, sum(refund_amount) AS r
           FROM capped WHERE product_id IS NOT NULL GROUP BY ALL)
USING (product_id, month)
"""

MONTH_END_STOCK = _CTE + "SELECT * FROM month_end"
MONTHLY_STOCK_SERIES = _CTE + "SELECT * FROM series"
AVERAGE_INVENTORY = _CTE + "SELECT * FROM avg_inv"
INVENTORY_TURNOVER_ALL = _CTE + "SELECT * FROM turnover"
SLOWEST_TURNOVER_TOP = _CTE + "SELECT * FROM turnover ORDER BY turnover_days DESC, store_id, product_id LIMIT 10"
SLOWEST_TURNOVER_BY_STORE = _CTE + """
SELECT store_id, product_id, rank::INT AS rank, avg_inventory, annual_sales_qty, turnover_days FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY turnover_days DESC, product_id) AS rank
    FROM turnover) WHERE rank <= 10
"""

LATEST_STOCK_PER_PAIR = _CTE + """
SELECT store_id, product_id, date AS count_date, stock_on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY date DESC, batch_date DESC) AS rn
    FROM stock) WHERE rn = 1
"""

UNSOLD_STOCKED_PAIRS = _CTE + """
SELECT a.store_id, a.product_id, a.avg_inventory, l.last_count_date
FROM avg_inv a
JOIN (SELECT store_id, product_id, max(date) AS last_count_date FROM stock GROUP BY ALL) l USING (store_id, product_id)
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.store_id = a.store_id AND u.product_id = a.product_id)
"""

INTERPOLATE_DAILY_STOCK = _CTE + "SELECT * FROM interpolated"

DAILY_STOCK_GRID = _CTE + """
SELECT g.store_id, g.product_id, g.date, o.v AS stock_on_hand
FROM grid g LEFT JOIN obs o USING (store_id, product_id, date)
"""

STOCKOUT_DAYS = _CTE + """
SELECT store_id, product_id, count(*)::INT AS zero_days, min(date) AS first_zero_date
FROM interpolated WHERE stock_on_hand = 0 GROUP BY store_id, product_id
"""

PREVIEW_ROWS = _CTE + "SELECT * FROM interpolated ORDER BY store_id, product_id, date LIMIT 10"

ORPHAN_RETURNS = """
SELECT return_id, sale_id, product_id, return_date, first_batch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY batch_date DESC) AS rn,
           min(batch_date) OVER (PARTITION BY return_id) AS first_batch_date
    FROM return_records) r
WHERE rn = 1 AND (sale_id IS NULL OR sale_id NOT IN (SELECT sale_id FROM sale_records WHERE sale_id IS NOT NULL))
"""

REUSED_SALE_IDS = """
SELECT sale_id, count(*) AS variants, sum(n) AS rows FROM (
    SELECT sale_id, store_id, product_id, sale_date, quantity, unit_price, discount, promo_code, cashier_note,
           count(*) AS n
    FROM sale_records WHERE sale_id IS NOT NULL GROUP BY ALL)
GROUP BY sale_id HAVING count(*) >= 2
"""

UNKNOWN_STORE_ROWS = """
SELECT s.store_id, s.rows, k.store_id AS normalized_match
FROM (SELECT store_id, count(*) AS rows FROM sale_records GROUP BY store_id) s
LEFT JOIN stores k ON upper(regexp_replace(s.store_id, '^\\s+|\\s+$', '', 'g')) = k.store_id
WHERE s.store_id IS NULL OR s.store_id NOT IN (SELECT store_id FROM stores)
"""

PRODUCT_MISMATCH_RETURNS = """
WITH latest AS (
    SELECT return_id, sale_id, product_id FROM (
        SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY batch_date DESC) AS rn FROM return_records)
    WHERE rn = 1 AND sale_id IS NOT NULL
)
SELECT l.return_id, l.sale_id, l.product_id, count(DISTINCT s.product_id) AS sale_products
FROM latest l JOIN sale_records s ON s.sale_id = l.sale_id
GROUP BY l.return_id, l.sale_id, l.product_id
HAVING count(*) FILTER (WHERE s.product_id = l.product_id) = 0
"""

SALES_AFTER_CLOSURE = """
SELECT k.store_id, k.closed_on, count(*) AS lines, max(s.sale_date) AS last_sale_date
FROM sale_records s JOIN stores k ON s.store_id = k.store_id
WHERE k.closed_on IS NOT NULL AND s.sale_date > k.closed_on
GROUP BY k.store_id, k.closed_on
"""


def _quality(table: str, invalid: str, missing_key: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, batch_date, sum(n) AS rows,
           sum(CASE WHEN {invalid} THEN n ELSE 0 END) AS invalid_rows,
           sum(CASE WHEN {missing_key} THEN n ELSE 0 END) AS missing_key_rows,
           sum(n - 1) AS repeat_rows
    FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY batch_date
    """


DATA_QUALITY_SUMMARY = " UNION ALL ".join([
    _quality(
        "sale_records",
        "quantity IS NULL OR isnan(quantity) OR quantity <= 0 OR unit_price IS NULL OR isnan(unit_price)"
        " OR unit_price <= 0",
        "store_id IS NULL OR product_id IS NULL",
    ),
    _quality(
        "return_records",
        "return_quantity IS NULL OR isnan(return_quantity) OR return_quantity <= 0",
        "sale_id IS NULL",
    ),
    _quality("stock_snapshots", "stock_on_hand IS NULL OR isnan(stock_on_hand) OR stock_on_hand < 0", "false"),
])

LATE_ARRIVAL_PROFILE = """
SELECT table_name, lag_days, count(*) AS rows FROM (
    SELECT 'sale_records' AS table_name, (batch_date - sale_date)::INT AS lag_days FROM sale_records
    UNION ALL SELECT 'return_records', (batch_date - return_date)::INT FROM return_records
    UNION ALL SELECT 'stock_snapshots', (batch_date - date)::INT FROM stock_snapshots)
GROUP BY ALL
"""

MERGE_SALE_BATCHES = """
SELECT sale_id, store_id, product_id, sale_date, quantity, unit_price, discount, promo_code, cashier_note,
       min(batch_date) AS batch_date, count(*) AS copies
FROM sale_records GROUP BY ALL
"""

MERGE_RETURN_BATCHES = """
SELECT return_id, sale_id, product_id, return_date, return_quantity, refund_amount, reason, batch_date,
       first_batch_date FROM (
    SELECT *, row_number() OVER (PARTITION BY return_id ORDER BY batch_date DESC) AS rn,
           min(batch_date) OVER (PARTITION BY return_id) AS first_batch_date
    FROM return_records) WHERE rn = 1
"""

MERGE_STOCK_CORRECTIONS = """
SELECT store_id, product_id, date, stock_on_hand, batch_date, versions, corrected FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, date ORDER BY batch_date DESC) AS rn,
           count(DISTINCT batch_date) OVER (PARTITION BY store_id, product_id, date) AS versions,
           (count(DISTINCT stock_on_hand) OVER (PARTITION BY store_id, product_id, date)
            + max(CASE WHEN stock_on_hand IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY store_id, product_id, date)) > 1
             AS corrected
    FROM stock_snapshots) WHERE rn = 1
"""

INCREMENTAL_DAILY_NET_SALES = DAILY_NET_SALES

PREPROCESS_ALL = _CTE + """
SELECT 'sales' AS table_name, count(*) AS rows, sum(quantity) AS quantity_sum FROM clean
UNION ALL SELECT 'returns', count(*), sum(return_quantity) FROM capped
UNION ALL SELECT 'inventory', count(*), sum(stock_on_hand) FROM stock
"""

BATCH_FILE_MANIFEST = """
WITH files AS (
    SELECT file_name,
           regexp_extract(file_name, '(\\d{8})(sales|returns|inventory)\\.csv$', 2) AS kind,
           strptime(regexp_extract(file_name, '(\\d{8})(sales|returns|inventory)\\.csv$', 1), '%Y%m%d')::DATE
             AS batch_date,
           regexp_replace(line, '^﻿', '') AS header,
           starts_with(line, '﻿') AS has_bom
    FROM batch_files WHERE line_no = 1
)
SELECT f.file_name, f.kind, f.batch_date, f.header, f.has_bom,
       len(list_filter(string_split(f.header, ','), lambda x: NOT list_contains(
           CASE f.kind WHEN 'sales' THEN ['sale_id', 'store_id', 'product_id', 'sale_date', 'quantity', 'unit_price',
                                          'discount']
                       WHEN 'returns' THEN ['sale_id', 'product_id', 'return_date', 'return_quantity', 'refund_amount']
                       ELSE ['store_id', 'product_id', 'date', 'stock_on_hand'] END, trim(x)))) > 0 AS has_extra_column,
       (SELECT count(*) FROM batch_files b WHERE b.file_name = f.file_name AND b.line_no > 1 AND b.line <> '')
         AS data_lines
FROM files f
"""

PRICE_ELASTICITY_BY_PRODUCT = _CTE + """
SELECT product_id, regr_slope(ln(u), ln(p)) AS elasticity, regr_intercept(ln(u), ln(p)) AS intercept,
       count(*)::INT AS days
FROM (SELECT product_id, sale_date, sum(quantity) AS u, sum(net_sales) / sum(quantity) AS p
      FROM clean WHERE product_id IS NOT NULL GROUP BY ALL)
WHERE p > 0
GROUP BY product_id
HAVING count(*) >= 10 AND var_pop(ln(p)) > 0
"""

STORE_WEEK_OVER_WEEK_SALES = _CTE + """
, weekly AS (
    SELECT store_id, date_trunc('week', sale_date)::DATE AS week_start, sum(net_sales) AS net_sales
    FROM clean WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT w.store_id, w.week_start, w.net_sales, p.net_sales AS previous_week_net_sales,
       CASE WHEN p.net_sales IS NULL OR p.net_sales = 0 THEN NULL
            ELSE (w.net_sales - p.net_sales) / p.net_sales * 100 END AS change_pct
FROM weekly w LEFT JOIN weekly p ON p.store_id = w.store_id AND p.week_start = w.week_start - INTERVAL 7 DAY
"""


def _over_merged(sql: str) -> str:
    """A query over the current tables in place of the landed ones."""
    merged = {"sale_records": MERGE_SALE_BATCHES, "return_records": MERGE_RETURN_BATCHES, "stock_snapshots": MERGE_STOCK_CORRECTIONS}
    return re.sub(r"FROM (sale_records|return_records|stock_snapshots)\b", lambda m: f"FROM ({merged[m[1]]})", sql)


REFRESH_CURRENT_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum({total}), 0)::DOUBLE AS total FROM ({_over_merged(sql)})"
    for name, total, sql in (
        ("daily_net_sales", "daily_net_sales", DAILY_NET_SALES),
        ("product_return_rate_top", "total_return_qty", PRODUCT_RETURN_RATE_TOP),
        ("slowest_turnover_top", "avg_inventory", SLOWEST_TURNOVER_TOP),
        ("promotion_effect", "promo_avg_daily_sales", PROMOTION_EFFECT),
        ("abc_classification", "revenue", ABC_CLASSIFICATION),
    )
)

MONTH_END_STOCK_VALUE = _CTE + """
, months AS (
    SELECT unnest(generate_series(min(date_trunc('month', date)), max(date_trunc('month', date)), INTERVAL 1 MONTH))::DATE AS month FROM stock
),
price AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS month, avg(unit_price) AS price
    FROM clean WHERE product_id IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT p.store_id, p.product_id, m.month, e.stock_on_hand
    FROM (SELECT DISTINCT store_id, product_id FROM month_end) p CROSS JOIN months m
    ASOF JOIN month_end e ON e.store_id = p.store_id AND e.product_id = p.product_id AND m.month >= e.month
)
SELECT h.store_id, h.month, coalesce(sum(h.stock_on_hand * p.price), 0) AS stock_value,
       count(p.price) AS priced_pairs, count(*) - count(p.price) AS unpriced_pairs
FROM held h ASOF LEFT JOIN price p ON h.product_id = p.product_id AND h.month >= p.month
GROUP BY h.store_id, h.month
"""

MONTH_CLOSE_RESTATEMENT = _over_merged(_CTE) + """
, sums AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month,
           coalesce(sum(net_sales) FILTER (batch_date <= last_day(sale_date)), 0) AS closed_net_sales,
           coalesce(sum(net_sales) FILTER (batch_date > last_day(sale_date)), 0) AS late_net_sales,
           count(*) FILTER (batch_date > last_day(sale_date)) AS late_lines
    FROM clean WHERE store_id IS NOT NULL GROUP BY ALL
)
SELECT *, late_net_sales / nullif(closed_net_sales, 0) * 100 AS restated_pct FROM sums
"""

BACKTEST_DEMAND_FORECAST = _over_merged(_CTE) + """
, pairs AS (
    SELECT store_id, product_id,
           count(*) FILTER (batch_date <= DATE '2022-11-30' AND sale_date BETWEEN DATE '2022-01-27' AND DATE '2022-11-30') AS lines,
           sum(least(quantity, 50)) FILTER (batch_date <= DATE '2022-11-30' AND sale_date BETWEEN DATE '2022-01-27' AND DATE '2022-11-30') AS units,
           coalesce(sum(quantity) FILTER (sale_date BETWEEN DATE '2022-12-01' AND DATE '2022-12-28'), 0) AS actual_units,
           coalesce(sum(quantity) FILTER (batch_date <= DATE '2022-11-30' AND sale_date BETWEEN DATE '2022-11-03' AND DATE '2022-11-30'), 0) AS last_units
    FROM clean WHERE store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
    HAVING count(*) FILTER (batch_date <= DATE '2022-11-30' AND sale_date <= DATE '2022-11-30') > 0
)
SELECT store_id, product_id,
       greatest(0, lines / 11 - 1.0 / 3) * coalesce(sum(units) OVER p / nullif(sum(lines) OVER p, 0), 0) AS forecast_units, actual_units, last_units
FROM pairs WINDOW p AS (PARTITION BY product_id)
"""

STOCK_ROLL_FORWARD = _CTE.replace("FROM sale_records", f"FROM ({MERGE_SALE_BATCHES})") + """
, counts AS (
    SELECT store_id, product_id, date, max_by(stock_on_hand, batch_date) AS stock FROM stock GROUP BY ALL
),
steps AS (
    SELECT store_id, product_id, lag(date) OVER w AS from_date, date AS to_date, lag(stock) OVER w AS opening_stock, stock AS closing_stock
    FROM counts WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)
),
sold AS (
    SELECT s.store_id, s.product_id, s.from_date, s.to_date, s.opening_stock, coalesce(sum(c.quantity), 0) AS units_sold, s.closing_stock
    FROM steps s LEFT JOIN clean c ON c.store_id = s.store_id AND c.product_id = s.product_id AND c.sale_date > s.from_date AND c.sale_date <= s.to_date
    WHERE s.from_date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN abs(closing_stock + units_sold - opening_stock) < 0.000001 THEN 0
               ELSE closing_stock + units_sold - opening_stock END AS unexplained_units FROM sold
"""

PROMOTION_LIFT_BY_CODE = _CTE + """
, usual AS (
    SELECT product_id, avg(r) AS usual FROM (
        SELECT product_id, sale_date, sum(net_sales) AS r FROM clean WHERE discount = 0 GROUP BY ALL) GROUP BY product_id
),
promo AS (SELECT * FROM clean WHERE discount > 0 AND promo_code IS NOT NULL AND product_id IS NOT NULL),
plain AS (
    SELECT promo_code, sale_date, sum(coalesce(usual, 0)) AS plain
    FROM (SELECT DISTINCT promo_code, sale_date, product_id FROM promo) LEFT JOIN usual USING (product_id) GROUP BY ALL
),
days AS (SELECT promo_code, sale_date, sum(net_sales) AS promoted FROM promo GROUP BY ALL)
SELECT promo_code, count(*) AS days, avg(promoted) AS promo_avg_daily_sales, avg(plain) AS plain_avg_daily_sales,
       avg(promoted) / nullif(avg(plain), 0) AS lift
FROM days JOIN plain USING (promo_code, sale_date) GROUP BY promo_code
"""

REFUND_LEAKAGE = _CTE + """
, pairs AS (
    SELECT s.store_id, date_trunc('month', i.return_date)::DATE AS month,
           CASE WHEN i.return_quantity > s.quantity THEN s.quantity * s.unit_price ELSE i.refund_amount END AS refund,
           least(i.return_quantity, s.quantity) * s.unit_price * (1 - s.discount) AS paid
    FROM imputed i JOIN clean s ON i.sale_id = s.sale_id WHERE s.store_id IS NOT NULL
)
SELECT store_id, month, count(*) AS returns, sum(refund) AS refunds, sum(paid) AS paid_value,
       sum(CASE WHEN refund - paid > 0.000001 THEN refund - paid ELSE 0 END) AS leakage
FROM pairs GROUP BY ALL
"""

OVER_RETURNED_SALES = _over_merged(_CTE) + """
, sold AS (SELECT sale_id, sum(quantity) AS sold_quantity FROM clean WHERE sale_id IS NOT NULL GROUP BY sale_id),
back AS (SELECT sale_id, sum(return_quantity) AS returned_quantity, count(*) AS return_lines FROM ret WHERE sale_id IS NOT NULL GROUP BY sale_id)
SELECT sale_id, sold_quantity, returned_quantity, returned_quantity - sold_quantity AS excess_quantity, return_lines
FROM sold JOIN back USING (sale_id) WHERE returned_quantity - sold_quantity > 0.0005
"""

RELOCATE_UNSOLD_STOCK = f"""
WITH latest AS ({LATEST_STOCK_PER_PAIR}), units AS ({STORE_PRODUCT_UNITS}),
best AS (
    SELECT product_id, store_id AS to_store_id, units AS to_store_units FROM units JOIN stores USING (store_id)
    WHERE closed_on IS NULL QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY units DESC, store_id) = 1
)
SELECT l.store_id, l.product_id, l.stock_on_hand, to_store_id, to_store_units, 365 * l.stock_on_hand / to_store_units AS days_to_sell
FROM latest l LEFT JOIN best USING (product_id)
WHERE l.stock_on_hand > 0 AND NOT EXISTS (SELECT 1 FROM units u WHERE u.store_id = l.store_id AND u.product_id = l.product_id)
"""

LOST_SALES_OUT_OF_STOCK = _CTE.replace("FROM sale_records", f"FROM ({MERGE_SALE_BATCHES})") + """
, sold AS (SELECT store_id, product_id, sale_date, sum(net_sales) AS r FROM clean WHERE year(sale_date) = 2022 GROUP BY ALL),
out AS (
    SELECT i.store_id, i.product_id, count(*) AS out_days FROM interpolated i
    WHERE i.stock_on_hand = 0 AND NOT EXISTS (
        SELECT 1 FROM sold s WHERE s.store_id = i.store_id AND s.product_id = i.product_id AND s.sale_date = i.date)
    GROUP BY ALL
),
total AS (SELECT store_id, product_id, sum(r) AS r FROM sold GROUP BY ALL)
SELECT o.store_id, o.product_id, out_days, coalesce(t.r / (365 - out_days), 0) AS usual_daily_sales,
       out_days * coalesce(t.r / (365 - out_days), 0) AS lost_sales
FROM out o LEFT JOIN total t USING (store_id, product_id)
"""

PLAN_REPLENISHMENT = _CTE.replace("FROM sale_records", f"FROM ({MERGE_SALE_BATCHES})") + f"""
, latest AS ({LATEST_STOCK_PER_PAIR}),
sold AS (
    SELECT c.store_id, c.product_id, l.count_date, l.stock_on_hand, sum(c.quantity) AS units_sold,
           coalesce(sum(c.quantity) FILTER (c.sale_date > l.count_date), 0) AS since
    FROM clean c JOIN stores s ON s.store_id = c.store_id AND s.closed_on IS NULL
    LEFT JOIN latest l ON l.store_id = c.store_id AND l.product_id = c.product_id
    WHERE c.product_id IS NOT NULL GROUP BY ALL
),
expected AS (SELECT *, CASE WHEN stock_on_hand - since < 0.000001 THEN 0 ELSE stock_on_hand - since END AS expected_stock FROM sold)
SELECT store_id, product_id, units_sold, count_date, expected_stock, 365 * expected_stock / units_sold AS days_of_stock,
       CASE WHEN 28 * units_sold / 365 - expected_stock < 0.000001 THEN 0 ELSE 28 * units_sold / 365 - expected_stock END AS order_units
FROM expected
"""

LINK_ORPHAN_RETURNS = _CTE + f"""
, merged AS ({MERGE_RETURN_BATCHES}),
asked AS (
    SELECT m.* FROM merged m JOIN ({ORPHAN_RETURNS}) o USING (return_id) WHERE m.return_quantity > 0 AND NOT isnan(m.return_quantity)
),
ranked AS (
    SELECT a.return_id, a.product_id, a.return_date, c.sale_id AS likely_sale_id, c.sale_date,
           coalesce(abs(a.refund_amount - a.return_quantity * c.unit_price * (1 - c.discount)) <= 0.00500001, FALSE) AND NOT isnan(a.refund_amount) AS fits
    FROM asked a LEFT JOIN clean c
      ON c.product_id = a.product_id AND c.sale_id IS NOT NULL AND c.sale_date <= a.return_date AND c.quantity >= a.return_quantity
)
SELECT return_id, product_id, return_date, likely_sale_id, sale_date,
       CASE WHEN likely_sale_id IS NULL THEN NULL WHEN fits THEN 'refund' ELSE 'date' END AS basis
FROM ranked QUALIFY row_number() OVER (PARTITION BY return_id ORDER BY fits DESC, sale_date DESC, likely_sale_id) = 1
"""

REFUND_PROVISION = _CTE.replace("FROM sale_records", "FROM (SELECT * FROM sale_records WHERE batch_date <= DATE '2022-12-31')") + f"""
, merged AS ({MERGE_RETURN_BATCHES.replace("FROM return_records", "FROM return_records WHERE batch_date <= DATE '2022-12-31'")}),
first_sale AS (
    SELECT sale_id, sale_date, unit_price FROM clean WHERE sale_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY sale_date, unit_price) = 1
),
refunds AS (
    SELECT month(f.sale_date) AS m,
           greatest(0, datediff('month', f.sale_date, r.first_batch_date)) AS age,
           CASE WHEN r.refund_amount IS NULL OR isnan(r.refund_amount) THEN r.return_quantity * f.unit_price ELSE r.refund_amount END AS refund
    FROM merged r JOIN first_sale f USING (sale_id)
    WHERE r.return_quantity > 0 AND NOT isnan(r.return_quantity) AND year(f.sale_date) = 2022
),
k AS (
    SELECT m, a, coalesce((SELECT sum(refund) FROM refunds r WHERE r.m = months.m AND r.age <= ages.a), 0) AS k
    FROM range(1, 13) months(m), range(0, 12) ages(a)
),
g AS (
    SELECT x.a, CASE WHEN sum(x.k) = 0 THEN 1 ELSE sum(y.k) / sum(x.k) END AS g
    FROM k x JOIN k y ON y.m = x.m AND y.a = x.a + 1 WHERE x.m <= 11 - x.a GROUP BY x.a
),
e AS (
    SELECT m, k AS known, k * coalesce((SELECT product(g) FROM g WHERE g.a BETWEEN 12 - k.m AND 10), 1) AS expected FROM k WHERE a = 12 - m
)
SELECT make_date(2022, m::INT, 1) AS month, known AS known_refunds, expected AS expected_refunds,
       CASE WHEN abs(expected - known) < 0.000001 THEN 0 ELSE expected - known END AS provision FROM e
"""


def _as_of(sql: str, day: str) -> str:
    """A query over the current tables as they stood on a day."""
    return re.sub(r"FROM (sale_records|return_records|stock_snapshots)\b", rf"FROM (SELECT * FROM \1 WHERE batch_date <= DATE '{day}')", _over_merged(sql))


def compare_reports_sql(earlier: str = "2022-11-30", later: str = "2022-12-31") -> str:
    """Rows of the report tables that differ between two days: table, keys, main measure, other columns."""
    tables = (
        ("daily_net_sales", DAILY_NET_SALES, ("store_id", "sale_date"), "daily_net_sales", ()),
        ("product_return_rate_top", PRODUCT_RETURN_RATE_TOP, ("product_id",), "total_return_qty", ("total_sales_qty",)),
        ("slowest_turnover_top", SLOWEST_TURNOVER_TOP, ("store_id", "product_id"), "avg_inventory", ("annual_sales_qty",)),
        ("promotion_effect", PROMOTION_EFFECT, ("store_id",), "promo_avg_daily_sales", ("non_promo_avg_daily_sales",)),
        ("abc_classification", ABC_CLASSIFICATION, ("product_id",), "revenue", ("ascii(abc_class)",)),
    )
    parts = []
    for name, sql, keys, value, others in tables:
        picked = ", ".join(f"coalesce(n.{k}, o.{k}) AS {k}" if k in keys else f"NULL::{t} AS {k}" for k, t in (("store_id", "VARCHAR"), ("product_id", "VARCHAR"), ("sale_date", "DATE")))
        sides = [f"(SELECT *, TRUE AS here, {value} AS v, [{', '.join(f'coalesce({c}, -1)::DOUBLE' for c in (value, *others))}] AS all_v FROM ({_as_of(sql, day)}))" for day in (earlier, later)]
        on = " AND ".join(f"o.{k} IS NOT DISTINCT FROM n.{k}" for k in keys)
        parts.append(f"""
SELECT '{name}' AS table_name, {picked},
       CASE WHEN o.here IS NULL THEN 'added' WHEN n.here IS NULL THEN 'removed' ELSE 'changed' END AS change, o.v AS old_value, n.v AS new_value
FROM {sides[0]} o FULL JOIN {sides[1]} n ON {on}
WHERE o.here IS NULL OR n.here IS NULL
   OR len(list_filter(list_zip(o.all_v, n.all_v), lambda p: abs(p[1] - p[2]) > 0.000000001 * greatest(abs(p[1]), abs(p[2])))) > 0""")
    return " UNION ALL ".join(parts)


COMPARE_REPORTS = compare_reports_sql()
