"""Reference SQL (DuckDB dialect) for the basket-side queries, used as independent tests.

Each constant is a complete query over the raw tables registered as views
under their own names (ledger_rows, session_rows, plan_rows,
context_requests). Shared steps are composed as common table expressions.
"""

from __future__ import annotations

from marquee.settings import BASKET_CLASSES, MONTH_ABBREVIATIONS, SLOT_STARTS, SLOTS_END_MINUTE


def strip(e: str) -> str:
    return f"regexp_replace({e}, '^\\s+|\\s+$', '', 'g')"


def num(e: str) -> str:
    """Finite number from text, else NULL."""
    return f"(CASE WHEN TRY_CAST({e} AS DOUBLE) * 0 = 0 THEN TRY_CAST({e} AS DOUBLE) END)"


def day_first(e: str) -> str:
    return f"CAST(try_strptime({strip(e)}, '%d.%m.%Y') AS DATE)"


def quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_M = "|".join(MONTH_ABBREVIATIONS)
_V = r"(?:\s+v\d+(?:\.\d+)?)?"
_SALES = rf"Inventory Transaction Data (?:(?:{_M})\s+\d{{4}}|\d{{4}}){_V}\.xlsx"
_SESSIONS = rf"Movie_sessions(?:_(?:{_M})\s?\d{{4}})?{_V}\.xlsx"

WORKBOOKS_CTE = f"""
files AS (
  SELECT source_file FROM ledger_rows UNION SELECT source_file FROM session_rows
  UNION SELECT source_file FROM plan_rows),
workbooks AS (
  SELECT source_file, kind, split_part(source_file, '/', 1) AS folder, split_part(source_file, '/', 2) AS site
  FROM (SELECT source_file,
               CASE WHEN regexp_full_match(regexp_extract(source_file, '[^/]*$'), '{_SALES}', 'i') THEN 'sales'
                    WHEN regexp_full_match(regexp_extract(source_file, '[^/]*$'), '{_SESSIONS}', 'i') THEN 'sessions'
               END AS kind
        FROM files)
  WHERE kind IS NOT NULL)"""

DISCOVER_WORKBOOKS_SQL = f"WITH {WORKBOOKS_CTE} SELECT source_file, kind, folder, site FROM workbooks"


def _header_name(c: str) -> str:
    k = f"lower({strip(c)})"
    return (f"CASE WHEN {c} IS NULL THEN NULL "
            f"WHEN contains({k}, 'no of items') OR {k} = 'ea' THEN 'quantity_text' "
            f"WHEN contains({k}, 'sell price') OR {k} = 'aud' THEN 'price_text' "
            f"ELSE regexp_replace({k}, '[^a-z0-9]+', '_', 'g') END")


def _named(name: str, rows: str, marker: str, columns: list[str]) -> str:
    cells = ",\n    ".join(
        f"cells[coalesce(list_position(header_names, '{c}'), 0)] AS {c}" for c in columns)
    has_marker = f"len(list_filter(cells, lambda c: starts_with(lower({strip('c')}), '{marker}'))) > 0"
    return f"""
{name}_headers AS (
  SELECT source_file, min(row_no) AS header_row,
         list_transform(arg_min(cells, row_no), lambda c: {_header_name('c')}) AS header_names
  FROM {rows} WHERE {has_marker} GROUP BY source_file),
{name} AS (
  SELECT r.source_file, r.row_no,
    {cells}
  FROM {rows} r JOIN {name}_headers h USING (source_file) WHERE r.row_no > h.header_row)"""


LEDGER_COLUMNS = ["transaction_date", "transaction_hour", "combo_indicator", "combo_item", "item_class",
                  "vista_item", "quantity_text", "price_text"]
SCHEDULE_COLUMNS = ["session_date", "session_hour", "film", "session_audio_language", "genre", "censor_rating",
                    "duration", "total_admits"]

SALES_LEDGER_CTE = WORKBOOKS_CTE + """,
sales_rows AS (
  SELECT r.* FROM ledger_rows r JOIN workbooks w USING (source_file)
  WHERE w.kind = 'sales' AND w.folder IN ('train', 'holdout') AND r.sheet = 'Inventory Trans'),""" + _named(
    "sales_ledger", "sales_rows", "transaction date", LEDGER_COLUMNS)

READ_SALES_LEDGER_SQL = f"WITH {SALES_LEDGER_CTE} SELECT * FROM sales_ledger"

_NO_FLAG = r"\bNO\s+(ICE|SUGAR)\b"

CLEAN_SALES_CTE = SALES_LEDGER_CTE + f""",
parsed AS (
  SELECT source_file, row_no,
    CAST({day_first('transaction_date')} AS TIMESTAMP) + to_hours(CAST(floor({num('transaction_hour')}) AS INTEGER))
      AS timestamp,
    upper(regexp_replace({strip('item_class')}, '\\s+', ' ', 'g')) AS item_class,
    {strip('vista_item')} AS product_name,
    CAST(floor(greatest(coalesce({num('quantity_text')}, 1), 1)) AS BIGINT) AS quantity,
    {num('price_text')} AS line_price
  FROM sales_ledger
  WHERE NOT coalesce(contains(lower(transaction_date), 'result'), false)),
lines AS (
  SELECT *, CASE WHEN line_price / quantity > 0 THEN line_price / quantity END AS given,
    {strip(f"replace(regexp_replace(product_name, '{_NO_FLAG}', '', 'gi'), '  ', ' ')")} AS base
  FROM parsed WHERE timestamp IS NOT NULL AND item_class IN ({quoted(BASKET_CLASSES)})),
first_price AS (
  SELECT source_file, product_name, arg_min(given, row_no) AS p FROM lines WHERE given IS NOT NULL
  GROUP BY source_file, product_name),
s2 AS (
  SELECT l.*, fp.p AS by_product, fb.p AS by_base, coalesce(l.given, fp.p, fb.p) AS u2
  FROM lines l
  LEFT JOIN first_price fp ON fp.source_file = l.source_file AND fp.product_name = l.product_name
  LEFT JOIN first_price fb ON fb.source_file = l.source_file AND fb.product_name = l.base),
chips AS (
  SELECT source_file, median(u2) AS m FROM s2 WHERE item_class = 'SNACK - CHIPS' AND u2 IS NOT NULL
  GROUP BY source_file),
s3 AS (
  SELECT s2.*, coalesce(u2, CASE WHEN item_class = 'SNACK - CHIPS' THEN chips.m END) AS u3
  FROM s2 LEFT JOIN chips USING (source_file)),
class_med AS (
  SELECT source_file, item_class, median(u3) AS m FROM s3 WHERE u3 > 0 GROUP BY source_file, item_class),
s4 AS (
  SELECT s3.*, class_med.m AS class_median, coalesce(u3, class_med.m) AS u4
  FROM s3 LEFT JOIN class_med USING (source_file, item_class)),
global_med AS (SELECT source_file, median(u4) AS m FROM s4 GROUP BY source_file),
priced AS (
  SELECT s4.*, global_med.m AS global_median, coalesce(u4, global_med.m) AS unit_price,
    round_even(coalesce(u4, global_med.m) * quantity * 100, 0) / 100 AS price_aud,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN by_product IS NOT NULL THEN 'product'
         WHEN by_base IS NOT NULL THEN 'base_name' WHEN u3 IS NOT NULL THEN 'chips_median'
         WHEN class_median IS NOT NULL THEN 'class_median' WHEN global_med.m IS NOT NULL THEN 'global_median'
         ELSE 'none' END AS price_source
  FROM s4 LEFT JOIN global_med USING (source_file)),
clean_sales AS (
  SELECT source_file, row_no, split_part(source_file, '/', 2) AS site, timestamp, item_class, product_name,
         quantity, price_aud, split_part(source_file, '/', 1) AS folder
  FROM priced)"""

IMPUTE_PRICES_SQL = f"WITH {CLEAN_SALES_CTE} SELECT source_file, row_no, unit_price, price_aud, price_source FROM priced"

CLEAN_SALES_LINES_SQL = (f"WITH {CLEAN_SALES_CTE} SELECT source_file, row_no, site, timestamp, item_class, "
                         "product_name, quantity, price_aud FROM clean_sales")

BASKET_ITEMS_CTE = CLEAN_SALES_CTE + """,
basket_items AS (
  SELECT folder, site, timestamp, 'class' AS level, item_class AS item, sum(quantity)::BIGINT AS qty
  FROM clean_sales GROUP BY folder, site, timestamp, item_class
  UNION ALL
  SELECT folder, site, timestamp, 'product', upper(product_name), sum(quantity)::BIGINT
  FROM clean_sales GROUP BY folder, site, timestamp, upper(product_name)),
hourly_sales AS (
  SELECT folder, site, timestamp,
    coalesce(sum(CAST(round_even(price_aud * 100, 0) AS BIGINT)), 0)::BIGINT / 100.0 AS total_price_aud,
    sum(quantity)::BIGINT AS units, count(*)::BIGINT AS lines, count(DISTINCT item_class)::BIGINT AS n_classes
  FROM clean_sales GROUP BY folder, site, timestamp)"""

BASKET_ITEMS_SQL = f"WITH {BASKET_ITEMS_CTE} SELECT * FROM basket_items"
HOURLY_REVENUE_SQL = (f"WITH {BASKET_ITEMS_CTE} SELECT folder, site, timestamp, total_price_aud, units, lines "
                      "FROM hourly_sales")


def _slot_case(minute: str) -> str:
    bounds = list(SLOT_STARTS) + [(None, SLOTS_END_MINUTE)]
    parts = [f"WHEN {minute} >= {s} AND {minute} < {e} THEN '{n}'"
             for (n, s), (_, e) in zip(bounds[:-1], bounds[1:])]
    return "CASE " + " ".join(parts) + " END"


SCREENINGS_CTE = WORKBOOKS_CTE + """,
session_sheet AS (
  SELECT r.* FROM session_rows r JOIN workbooks w USING (source_file)
  WHERE w.kind = 'sessions' AND w.folder IN ('train', 'holdout') AND r.sheet = 'Sheet1'),""" + _named(
    "named_sessions", "session_sheet", "session date", SCHEDULE_COLUMNS) + f""",
sessions_parsed AS (
  SELECT source_file, row_no,
    CAST({day_first('session_date')} AS TIMESTAMP) + to_hours(CAST(floor({num('session_hour')}) AS INTEGER))
      AS timestamp,
    {strip('session_audio_language')} AS language, {strip('genre')} AS genre, {strip('censor_rating')} AS rating,
    coalesce(CASE WHEN regexp_full_match(total_admits, '\\s*[+-]?\\d+\\s*') THEN TRY_CAST(total_admits AS BIGINT) END,
             0) AS admits,
    coalesce(TRY_CAST(regexp_extract(duration, '(\\d+)', 1) AS INTEGER), 0) AS duration_min
  FROM named_sessions
  WHERE session_date IS NOT NULL AND session_hour IS NOT NULL AND genre IS NOT NULL
    AND total_admits IS NOT NULL AND duration IS NOT NULL),
screenings AS (
  SELECT source_file, row_no, split_part(source_file, '/', 2) AS site, timestamp, language, genre, rating, admits,
    duration_min,
    CASE WHEN duration_min <= 120 THEN 'short' WHEN duration_min <= 160 THEN 'medium' ELSE 'long' END
      AS duration_category,
    {_slot_case('(hour(timestamp) * 60 + minute(timestamp))')} AS slot,
    split_part(source_file, '/', 1) AS folder
  FROM sessions_parsed
  WHERE timestamp IS NOT NULL AND upper(genre) NOT IN ('GAMING', 'TO BE ADVISED') AND duration_min <> 960
    AND {_slot_case('(hour(timestamp) * 60 + minute(timestamp))')} IS NOT NULL),
expanded AS (
  SELECT s.*, s.timestamp - INTERVAL 1 HOUR + to_hours(o.k) AS hour,
    (s.timestamp - INTERVAL 1 HOUR + to_hours(o.k)) >= s.timestamp
      AND (s.timestamp - INTERVAL 1 HOUR + to_hours(o.k)) < s.timestamp + to_minutes(s.duration_min) AS in_show
  FROM screenings s,
       LATERAL (SELECT unnest(range(0, CAST(ceil((60 + s.duration_min) / 60.0) AS BIGINT))) AS k) o),
occupancy AS (
  SELECT folder, site, hour AS timestamp, sum(admits)::BIGINT AS total_admits,
    count(*) FILTER (WHERE in_show)::BIGINT AS screenings_in_show,
    coalesce(round_even(sum(CASE WHEN in_show THEN admits * duration_min ELSE 0 END)
             / nullif(sum(CASE WHEN in_show THEN admits ELSE 0 END), 0) * 10, 0) / 10, 0.0) AS avg_duration_min
  FROM expanded GROUP BY folder, site, hour),
segments AS (
  SELECT folder, site, hour AS timestamp, dimension, value, count(*)::BIGINT AS n
  FROM (SELECT folder, site, hour, 'Genre' AS dimension, upper({strip('genre')}) AS value FROM expanded WHERE in_show
        UNION ALL SELECT folder, site, hour, 'Slot', upper({strip('slot')}) FROM expanded WHERE in_show
        UNION ALL SELECT folder, site, hour, 'Language', upper({strip('language')}) FROM expanded WHERE in_show
        UNION ALL SELECT folder, site, hour, 'Rating', upper({strip('rating')}) FROM expanded WHERE in_show
        UNION ALL SELECT folder, site, hour, 'Duration', upper({strip('duration_category')}) FROM expanded
                  WHERE in_show)
  WHERE value IS NOT NULL GROUP BY folder, site, hour, dimension, value)"""

CLEAN_SCREENINGS_SQL = (f"WITH {SCREENINGS_CTE} SELECT source_file, row_no, site, timestamp, language, genre, "
                        "rating, admits, duration_min, duration_category, slot FROM screenings")
EXPAND_OCCUPANCY_SQL = (f"WITH {SCREENINGS_CTE} SELECT source_file, row_no, site, hour, in_show, admits, "
                        "duration_min FROM expanded")
HOURLY_OCCUPANCY_SQL = f"WITH {SCREENINGS_CTE} SELECT * FROM occupancy"
BASKET_SEGMENTS_SQL = f"WITH {SCREENINGS_CTE} SELECT * FROM segments"

_SCREENING_STEPS = SCREENINGS_CTE[len(WORKBOOKS_CTE):]
BASKET_DATASET_CTE = BASKET_ITEMS_CTE + _SCREENING_STEPS + """,
baskets AS (
  SELECT s.folder, s.site, s.timestamp, o.total_admits, s.total_price_aud, o.avg_duration_min, s.n_classes
  FROM hourly_sales s LEFT JOIN occupancy o USING (folder, site, timestamp))"""

BASKET_DATASET_SQL = f"WITH {BASKET_DATASET_CTE} SELECT * FROM baskets"

SEGMENT_CATALOG_SQL = f"""WITH {BASKET_DATASET_CTE}
SELECT dimension, value, count(*)::BIGINT AS baskets, dimension || ' · ' || value AS label
FROM segments g JOIN baskets b USING (folder, site, timestamp)
WHERE g.folder = 'train' AND g.n > 0
GROUP BY dimension, value HAVING count(*) >= 10"""

PRODUCT_CLASSES_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT upper(product_name) AS product, arg_min(item_class, (timestamp, source_file, row_no)) AS item_class,
       count(DISTINCT item_class)::BIGINT AS n_classes
FROM clean_sales WHERE folder = 'train' GROUP BY upper(product_name)"""

RECENCY_WEIGHTS_SQL = f"""WITH {BASKET_DATASET_CTE},
train AS (SELECT site, timestamp FROM baskets WHERE folder = 'train'),
aged AS (
  SELECT site, timestamp,
    CAST(floor(date_diff('hour', timestamp, (SELECT max(timestamp) FROM train)) / 24) AS BIGINT) AS age_days
  FROM train)
SELECT site, timestamp, age_days,
  CAST(CASE WHEN floor(age_days / 30.4375) < 3 THEN 1.0 WHEN floor(age_days / 30.4375) < 6 THEN 0.8
       WHEN floor(age_days / 30.4375) < 12 THEN 0.6 WHEN floor(age_days / 30.4375) < 24 THEN 0.4
       ELSE 0.2 END AS DOUBLE) AS recency
FROM aged"""
