"""Reference SQL (DuckDB dialect) for the forecast-side queries."""

from __future__ import annotations

from marquee.plans.baskets_sql import SCHEDULE_COLUMNS, WORKBOOKS_CTE, day_first, num, quoted, strip
from marquee.settings import BASKET_CLASSES, NON_FOOD_CLASSES

_POSITIONAL = """
pos_files AS (SELECT source_file, folder FROM workbooks WHERE kind = 'sales' AND folder IN ({folders})),
pos_rows AS (
  SELECT r.* FROM ledger_rows r JOIN pos_files USING (source_file)
  WHERE r.sheet = 'Inventory Trans' AND r.row_no >= 2),
layout AS (
  SELECT source_file, list_sort(list(DISTINCT p)) AS positions
  FROM (SELECT source_file, cells, unnest(range(1, len(cells) + 1)) AS p FROM pos_rows)
  WHERE cells[p] IS NOT NULL GROUP BY source_file HAVING len(list(DISTINCT p)) = 8),
positional_rows AS (
  SELECT r.source_file, r.row_no,
    r.cells[l.positions[1]] AS transaction_date, r.cells[l.positions[2]] AS transaction_hour,
    r.cells[l.positions[3]] AS combo_indicator, r.cells[l.positions[4]] AS combo_item,
    r.cells[l.positions[5]] AS item_class, r.cells[l.positions[6]] AS vista_item,
    r.cells[l.positions[7]] AS quantity_text, r.cells[l.positions[8]] AS price_text
  FROM pos_rows r JOIN layout l USING (source_file) WHERE r.row_no >= 3)"""


def positional_cte(folders=("train",)) -> str:
    return WORKBOOKS_CTE + "," + _POSITIONAL.format(folders=quoted(folders))


READ_LEDGER_POSITIONAL_SQL = f"WITH {positional_cte()} SELECT * FROM positional_rows"

LEDGER_CTE = positional_cte() + f""",
forecast_ledger AS (
  SELECT source_file, row_no, split_part(source_file, '/', 2) AS site,
    {day_first('transaction_date')} AS sale_date,
    CAST(floor({num('transaction_hour')}) AS INTEGER) AS hour,
    upper(regexp_replace({strip('item_class')}, '\\s+', ' ', 'g')) AS item_class,
    coalesce(upper(regexp_replace({strip('item_class')}, '\\s+', ' ', 'g')) NOT IN ({quoted(NON_FOOD_CLASSES)}), true)
      AS food_class,
    {strip('vista_item')} AS product_name, {num('quantity_text')} AS units, {num('price_text')} AS line_total
  FROM positional_rows
  WHERE transaction_date IS NOT NULL AND transaction_date <> 'Overall Result'
    AND NOT coalesce(contains(lower(transaction_hour), 'result'), false)
    AND NOT coalesce(combo_indicator = 'Y', false)),
hour_revenue AS (
  SELECT site, sale_date, hour, coalesce(sum(CAST(round_even(line_total * 100, 0) AS BIGINT)), 0) / 100.0 AS revenue
  FROM forecast_ledger WHERE sale_date IS NOT NULL AND hour IS NOT NULL GROUP BY site, sale_date, hour),
class_demand AS (
  SELECT site, sale_date, hour, item_class, coalesce(sum(units), 0.0) AS units
  FROM forecast_ledger
  WHERE food_class AND item_class IS NOT NULL AND sale_date IS NOT NULL AND hour IS NOT NULL
  GROUP BY site, sale_date, hour, item_class),
demand_summary AS (
  SELECT site, sale_date, hour,
    coalesce(sum(CAST(round_even(line_total * 100, 0) AS BIGINT)), 0) / 100.0 AS total_session_revenue,
    coalesce(sum(units) FILTER (WHERE item_class IS NOT NULL), 0.0) AS total_units
  FROM forecast_ledger WHERE food_class AND sale_date IS NOT NULL AND hour IS NOT NULL
  GROUP BY site, sale_date, hour)"""

CLEAN_FORECAST_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM forecast_ledger"
LEDGER_HOUR_REVENUE_SQL = f"WITH {LEDGER_CTE} SELECT * FROM hour_revenue"
CLASS_DEMAND_SQL = f"WITH {LEDGER_CTE} SELECT * FROM class_demand"
DEMAND_SUMMARY_SQL = f"WITH {LEDGER_CTE} SELECT * FROM demand_summary"

DAILY_REPORTED_REVENUE_SQL = f"""WITH {positional_cte()}
SELECT source_file, row_no, split_part(source_file, '/', 2) AS site, {day_first('transaction_date')} AS report_date,
  {num('price_text')} AS reported_revenue, {num('quantity_text')} AS reported_units
FROM positional_rows
WHERE transaction_date IS NOT NULL AND transaction_date <> 'Overall Result'
  AND coalesce(contains(lower(transaction_hour), 'result'), false)"""

PRODUCT_SHARE_SQL = f"""WITH {LEDGER_CTE},
per AS (
  SELECT item_class, product_name, coalesce(sum(units), 0.0) AS units FROM forecast_ledger
  WHERE item_class IN ({quoted(BASKET_CLASSES)}) GROUP BY item_class, product_name)
SELECT item_class, product_name, units,
  CASE WHEN sum(units) OVER (PARTITION BY item_class) <> 0
       THEN 100.0 * units / sum(units) OVER (PARTITION BY item_class) END AS percentage
FROM per"""


def _schedule(name: str, source: str) -> str:
    cells = ",\n    ".join(
        f"cells[coalesce(list_position(header_names, '{c}'), 0)] AS {c}" for c in SCHEDULE_COLUMNS)
    header = (f"list_transform(cells, lambda c: CASE WHEN c IS NULL THEN NULL ELSE "
              f"regexp_replace(lower({strip('c')}), '[^a-z0-9]+', '_', 'g') END)")
    hour_ok = "regexp_full_match(session_hour, '\\s*[+-]?\\d+\\s*')"
    dur_ok = "regexp_full_match(duration, '\\d+ MIN')"
    admits_ok = "(total_admits IS NULL OR regexp_full_match(total_admits, '\\s*[+-]?\\d+\\s*'))"
    status = (f"CASE WHEN {day_first('session_date')} IS NULL THEN 'bad_date' "
              f"WHEN NOT coalesce({hour_ok}, false) THEN 'bad_hour' "
              f"WHEN NOT coalesce({dur_ok}, false) THEN 'bad_duration' "
              f"WHEN NOT {admits_ok} THEN 'bad_admits' ELSE 'ok' END")
    return f"""
{name}_sheet AS (SELECT * FROM {source} WHERE sheet = 'Sheet1'),
{name}_headers AS (SELECT source_file, {header} AS header_names FROM {name}_sheet WHERE row_no = 0),
{name}_named AS (
  SELECT r.source_file, r.row_no,
    {cells}
  FROM {name}_sheet r JOIN {name}_headers h USING (source_file) WHERE r.row_no > 0),
{name}_status AS (
  SELECT *, {status} AS status FROM {name}_named
  WHERE NOT coalesce(session_audio_language = 'Overall Result', false) AND NOT coalesce(duration = '960 MIN', false)),
{name} AS (
  SELECT source_file, row_no, split_part(source_file, '/', 2) AS site,
    CASE WHEN status = 'ok' THEN {day_first('session_date')} END AS session_date,
    CASE WHEN status = 'ok' THEN TRY_CAST(session_hour AS INTEGER) END AS session_hour,
    CASE WHEN status = 'ok' THEN session_audio_language END AS language,
    CASE WHEN status = 'ok' THEN genre END AS genre,
    CASE WHEN status = 'ok' THEN censor_rating END AS rating,
    CASE WHEN status = 'ok' THEN TRY_CAST(regexp_extract(duration, '^(\\d+)', 1) AS INTEGER) END AS duration_min,
    CASE WHEN status = 'ok' THEN
      CASE WHEN TRY_CAST(regexp_extract(duration, '^(\\d+)', 1) AS INTEGER) < 90 THEN 'Short'
           WHEN TRY_CAST(regexp_extract(duration, '^(\\d+)', 1) AS INTEGER) < 120 THEN 'Medium' ELSE 'Long' END
    END AS duration_category,
    CASE WHEN status = 'ok' THEN coalesce(TRY_CAST(total_admits AS BIGINT), 0) END AS admits,
    status
  FROM {name}_status),
{name}_runs AS (
  SELECT source_file, row_no, site, session_date, session_hour + position AS hour, position,
    CASE WHEN position = 0 THEN admits ELSE 0 END AS admits,
    CASE WHEN position = 0 THEN language END AS language, CASE WHEN position = 0 THEN genre END AS genre,
    CASE WHEN position = 0 THEN rating END AS rating,
    CASE WHEN position = 0 THEN duration_category END AS duration_category
  FROM (SELECT *, unnest(range(0, CAST(floor(duration_min / 60) AS BIGINT) + 1)) AS position
        FROM {name} WHERE status = 'ok')),
{name}_features AS (
  SELECT site, session_date, hour, isodow(session_date) - 1 AS weekday, month(session_date) AS month, feature,
         value
  FROM (SELECT site, session_date, hour, 'Total Admits' AS feature, sum(admits)::BIGINT AS value
        FROM {name}_runs GROUP BY site, session_date, hour
        UNION ALL
        SELECT site, session_date, hour, feature, count(*)::BIGINT
        FROM (SELECT site, session_date, hour, 'Lang_' || language AS feature FROM {name}_runs
              WHERE position = 0 AND language IS NOT NULL
              UNION ALL SELECT site, session_date, hour, 'Genre_' || genre FROM {name}_runs
              WHERE position = 0 AND genre IS NOT NULL
              UNION ALL SELECT site, session_date, hour, 'Rating_' || rating FROM {name}_runs
              WHERE position = 0 AND rating IS NOT NULL
              UNION ALL SELECT site, session_date, hour, 'Duration_' || duration_category FROM {name}_runs
              WHERE position = 0 AND duration_category IS NOT NULL)
        GROUP BY site, session_date, hour, feature))"""


SCHEDULE_CTE = (_schedule("train_schedule",
                          "(SELECT * FROM session_rows WHERE split_part(source_file, '/', 1) = 'train')")
                + "," + _schedule("plan_schedule", "plan_rows"))

CLEAN_FORECAST_SCHEDULE_SQL = (f"WITH {SCHEDULE_CTE} SELECT * FROM train_schedule "
                               "UNION ALL SELECT * FROM plan_schedule")
EXPAND_RUN_HOURS_SQL = (f"WITH {SCHEDULE_CTE} SELECT * FROM train_schedule_runs "
                        "UNION ALL SELECT * FROM plan_schedule_runs")
SCHEDULE_FEATURES_SQL = (f"WITH {SCHEDULE_CTE} SELECT 'train' AS folder, * FROM train_schedule_features "
                         "UNION ALL SELECT 'plan', * FROM plan_schedule_features")

FRAMES_CTE = LEDGER_CTE + "," + SCHEDULE_CTE + """,
revenue_frame AS (
  SELECT f.site, f.session_date, f.hour, f.weekday, f.month, f.value AS total_admits,
    coalesce(r.revenue, 0.0) AS revenue
  FROM train_schedule_features f
  LEFT JOIN hour_revenue r ON r.site = f.site AND r.sale_date = f.session_date AND r.hour = f.hour
  WHERE f.feature = 'Total Admits'),
demand_frame AS (
  SELECT r.*, d.total_session_revenue, d.total_units FROM revenue_frame r
  JOIN demand_summary d ON d.site = r.site AND d.sale_date = r.session_date AND d.hour = r.hour),
plan_hours AS (
  SELECT site, session_date, hour, weekday FROM plan_schedule_features WHERE feature = 'Total Admits'),
rev_means AS (
  SELECT site, weekday, hour, avg(revenue) AS m FROM revenue_frame WHERE session_date <= DATE '2024-09-30'
  GROUP BY site, weekday, hour),
dem_train AS (SELECT * FROM demand_frame WHERE session_date <= DATE '2024-09-30'),
dem_n AS (SELECT site, weekday, hour, count(*) AS n FROM dem_train GROUP BY site, weekday, hour),
dem_s AS (
  SELECT t.site, t.weekday, t.hour, c.item_class, sum(c.units) AS s FROM class_demand c
  JOIN dem_train t ON t.site = c.site AND t.session_date = c.sale_date AND t.hour = c.hour
  GROUP BY t.site, t.weekday, t.hour, c.item_class),
classes AS (SELECT DISTINCT item_class FROM class_demand),
frames AS (
  SELECT 'history' AS frame, site, session_date, hour, weekday FROM revenue_frame
  UNION ALL SELECT 'plan', site, session_date, hour, weekday FROM plan_hours),
targets AS (
  SELECT frames.*, 'revenue' AS target FROM frames
  UNION ALL SELECT frames.*, classes.item_class FROM frames, classes),
preds AS (
  SELECT t.frame, t.site, t.session_date, t.hour, t.target,
    CASE WHEN t.target = 'revenue' THEN rm.m
         ELSE CASE WHEN dn.n IS NOT NULL THEN coalesce(ds.s, 0.0) / dn.n END END AS pred
  FROM targets t
  LEFT JOIN rev_means rm ON rm.site = t.site AND rm.weekday = t.weekday AND rm.hour = t.hour
  LEFT JOIN dem_n dn ON dn.site = t.site AND dn.weekday = t.weekday AND dn.hour = t.hour
  LEFT JOIN dem_s ds ON ds.site = t.site AND ds.weekday = t.weekday AND ds.hour = t.hour
   AND ds.item_class = t.target),
standin AS (SELECT *, CAST(round_even(pred, 0) AS BIGINT) AS pred_rounded FROM preds),
residuals AS (
  SELECT r.site, r.session_date, r.hour, 'revenue' AS target, r.revenue AS actual, p.pred AS predicted
  FROM revenue_frame r JOIN standin p ON p.frame = 'history' AND p.target = 'revenue' AND p.site = r.site
   AND p.session_date = r.session_date AND p.hour = r.hour
  WHERE r.session_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' AND p.pred IS NOT NULL
  UNION ALL
  SELECT d.site, d.session_date, d.hour, p.target, coalesce(c.units, 0.0), CAST(p.pred_rounded AS DOUBLE)
  FROM demand_frame d JOIN standin p ON p.frame = 'history' AND p.target <> 'revenue' AND p.site = d.site
   AND p.session_date = d.session_date AND p.hour = d.hour
  LEFT JOIN class_demand c ON c.site = d.site AND c.sale_date = d.session_date AND c.hour = d.hour
   AND c.item_class = p.target
  WHERE d.session_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31' AND p.pred IS NOT NULL)"""

REVENUE_FRAME_SQL = f"WITH {FRAMES_CTE} SELECT * FROM revenue_frame"
DEMAND_FRAME_SQL = f"WITH {FRAMES_CTE} SELECT * FROM demand_frame"
STANDIN_PREDICTIONS_SQL = f"WITH {FRAMES_CTE} SELECT * FROM standin"
RESIDUALS_SQL = f"WITH {FRAMES_CTE} SELECT *, actual - predicted AS residual FROM residuals"


def _metrics(where: str, group: str) -> str:
    sel = f"{group} AS item_class, " if group else ""
    grp = f"GROUP BY {group}" if group else ""
    return f"""SELECT {sel}count(*)::BIGINT AS rows, avg(abs(actual - predicted)) AS mae,
  sqrt(avg((actual - predicted) * (actual - predicted))) AS rmse,
  CASE WHEN var_pop(actual) * count(*) = 0
       THEN CASE WHEN sum((actual - predicted) * (actual - predicted)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum((actual - predicted) * (actual - predicted)) / (var_pop(actual) * count(*)) END AS r2
FROM residuals WHERE {where} {grp}"""


REVENUE_METRICS_SQL = f"WITH {FRAMES_CTE} " + _metrics("target = 'revenue'", "")
CLASS_METRICS_SQL = f"""WITH {FRAMES_CTE}, per AS ({_metrics("target <> 'revenue'", "target")})
SELECT * FROM per UNION ALL
SELECT 'MEAN', sum(rows)::BIGINT, avg(mae), avg(rmse), avg(r2) FROM per HAVING count(*) > 0"""
ACCURACY_BAND_SQL = f"""WITH {FRAMES_CTE}
SELECT target, count(*)::BIGINT AS rows,
  avg(CASE WHEN abs(predicted - actual) <= 0.1 * abs(actual) THEN 1.0 ELSE 0.0 END) AS within_10pct
FROM residuals GROUP BY target"""
