"""Reference SQL (DuckDB dialect) for context resolution and weighted rule mining."""

from __future__ import annotations

from marquee.plans.baskets_sql import BASKET_DATASET_CTE, quoted, strip
from marquee.settings import BASKET_CLASSES

_RECENCY = """
train_baskets AS (SELECT site, timestamp FROM baskets WHERE folder = 'train'),
recency AS (
  SELECT site, timestamp,
    CAST(CASE WHEN m < 3 THEN 1.0 WHEN m < 6 THEN 0.8 WHEN m < 12 THEN 0.6 WHEN m < 24 THEN 0.4 ELSE 0.2 END
         AS DOUBLE) AS recency
  FROM (SELECT site, timestamp,
          floor(floor(date_diff('hour', timestamp, (SELECT max(timestamp) FROM train_baskets)) / 24) / 30.4375) AS m
        FROM train_baskets))"""

CONTEXT_CTE = BASKET_DATASET_CTE + f""",
req AS (
  SELECT context_id, label, upper({strip('target_class')}) AS target,
    CASE WHEN {strip('dimension')} IS NOT NULL
         THEN upper(substr(lower({strip('dimension')}), 1, 1)) || substr(lower({strip('dimension')}), 2) END
      AS dimension,
    upper({strip('value')}) AS criterion
  FROM context_requests),
ctx AS (
  SELECT context_id, first(label) AS label, first(target) AS target, count(DISTINCT dimension) AS n_dims
  FROM req GROUP BY context_id),
crit AS (
  SELECT DISTINCT r.context_id, r.dimension, r.criterion, f.folder
  FROM req r, (VALUES ('train'), ('holdout')) f(folder) WHERE r.dimension IS NOT NULL),
segvals AS (SELECT DISTINCT folder, dimension, value FROM segments),
cand AS (
  SELECT c.context_id, c.folder, c.dimension, c.criterion, v.value,
    coalesce(v.value = c.criterion, false) AS ex, coalesce(contains(v.value, c.criterion), false) AS sub
  FROM crit c LEFT JOIN segvals v ON v.folder = c.folder AND v.dimension = c.dimension),
resolved AS (
  SELECT context_id, folder, dimension, criterion, value
  FROM (SELECT *, max(ex) OVER (PARTITION BY context_id, folder, dimension, criterion) AS any_ex FROM cand)
  WHERE ex OR (NOT any_ex AND sub)),
unmatched AS (
  SELECT DISTINCT c.context_id, c.folder FROM crit c
  LEFT JOIN resolved r ON r.context_id = c.context_id AND r.folder = c.folder AND r.dimension = c.dimension
   AND r.criterion = c.criterion
  WHERE r.context_id IS NULL),
matched AS (
  SELECT r.context_id, g.folder, g.site, g.timestamp
  FROM segments g
  JOIN (SELECT DISTINCT context_id, folder, dimension, value FROM resolved) r
    ON g.folder = r.folder AND g.dimension = r.dimension AND g.value = r.value
  JOIN ctx ON ctx.context_id = r.context_id
  LEFT JOIN unmatched u ON u.context_id = r.context_id AND u.folder = r.folder
  WHERE g.n > 0 AND u.context_id IS NULL
  GROUP BY r.context_id, g.folder, g.site, g.timestamp, ctx.n_dims
  HAVING count(DISTINCT g.dimension) = ctx.n_dims),
selection AS (
  SELECT m.context_id, m.folder, m.site, m.timestamp FROM matched m
  JOIN baskets b USING (folder, site, timestamp)
  UNION ALL
  SELECT ctx.context_id, b.folder, b.site, b.timestamp FROM ctx, baskets b WHERE ctx.n_dims = 0),""" + _RECENCY + """,
contents AS (
  SELECT site, timestamp, sum(qty) AS units, list_sort(list(item)) AS items
  FROM basket_items WHERE folder = 'train' AND level = 'class' AND qty > 0 GROUP BY site, timestamp),
weighted AS (
  SELECT s.context_id, s.site, s.timestamp, c.items,
    CAST(least(greatest(round_even(c.units * coalesce(r.recency, 1.0), 0), 0), 8) AS INTEGER) AS weight
  FROM selection s JOIN contents c USING (site, timestamp) LEFT JOIN recency r USING (site, timestamp)
  WHERE s.folder = 'train'),
collapsed AS (SELECT context_id, items, sum(weight) AS w FROM weighted WHERE weight > 0 GROUP BY context_id, items),
totals AS (SELECT context_id, sum(w) AS total FROM collapsed GROUP BY context_id),
subsets AS (
  SELECT context_id, w, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset
  FROM (SELECT context_id, w, items, unnest(range(1, (1 << len(items)))) AS m FROM collapsed)),
itemsets AS (
  SELECT s.context_id, s.itemset, len(s.itemset) AS length, sum(s.w) / max(t.total) AS support
  FROM subsets s JOIN totals t USING (context_id)
  GROUP BY s.context_id, s.itemset HAVING sum(s.w) / max(t.total) >= 0.01),
splits AS (
  SELECT context_id, itemset, support,
    list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS a,
    list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS c
  FROM (SELECT *, unnest(range(1, (1 << length) - 1)) AS m FROM itemsets WHERE length >= 2)),
rules AS (
  SELECT s.context_id, s.a AS antecedents, s.c AS consequents, ia.support AS antecedent_support,
    ic.support AS consequent_support, s.support, s.support / ia.support AS confidence,
    s.support / ia.support / ic.support AS lift, s.support - ia.support * ic.support AS leverage,
    CASE WHEN s.support / ia.support < 1 THEN (1 - ic.support) / (1 - s.support / ia.support) END AS conviction
  FROM splits s
  JOIN itemsets ia ON ia.context_id = s.context_id AND ia.itemset = s.a
  JOIN itemsets ic ON ic.context_id = s.context_id AND ic.itemset = s.c
  WHERE s.support / ia.support / ic.support >= 1.2 AND s.support / ia.support >= 0.05)"""

FILTER_CONTEXT_SQL = f"WITH {CONTEXT_CTE} SELECT context_id, folder, site, timestamp FROM selection"

CONTEXT_SUMMARY_SQL = f"""WITH {CONTEXT_CTE},
tq AS (
  SELECT s.context_id, s.timestamp, coalesce(i.qty, 0) AS target_qty
  FROM selection s JOIN ctx USING (context_id)
  LEFT JOIN basket_items i ON i.folder = s.folder AND i.site = s.site AND i.timestamp = s.timestamp
   AND i.level = 'class' AND i.item = ctx.target
  WHERE s.folder = 'train')
SELECT ctx.context_id, coalesce(count(tq.context_id), 0)::BIGINT AS baskets,
  count(*) FILTER (WHERE tq.target_qty > 0) / nullif(count(tq.context_id), 0) AS target_share,
  coalesce(sum(tq.target_qty), 0)::BIGINT AS target_units,
  CAST(min(tq.timestamp) AS DATE) AS first_date, CAST(max(tq.timestamp) AS DATE) AS last_date
FROM ctx LEFT JOIN tq USING (context_id) GROUP BY ctx.context_id"""

BASKET_WEIGHTS_SQL = (f"WITH {CONTEXT_CTE} SELECT context_id, site, timestamp, items, weight FROM weighted "
                      "WHERE weight > 0")
FREQUENT_ITEMSETS_SQL = f"WITH {CONTEXT_CTE} SELECT context_id, itemset, length, support FROM itemsets"
ASSOCIATION_RULES_SQL = f"WITH {CONTEXT_CTE} SELECT * FROM rules"

TOP_COMBOS_SQL = f"""WITH {CONTEXT_CTE},
shaped AS (
  SELECT *, CASE WHEN len(antecedents) = 2 AND len(consequents) = 1 THEN '2->1'
                 WHEN len(antecedents) = 1 AND len(consequents) = 2 THEN '1->2'
                 WHEN len(antecedents) = 1 AND len(consequents) = 1 THEN '1->1' END AS shape,
    array_to_string(antecedents, ', ') AS combo_base_items, array_to_string(consequents, ', ') AS combo_add_on_items
  FROM rules)
SELECT context_id, shape, rank, combo_base_items, combo_add_on_items, lift, confidence, support
FROM (SELECT *, row_number() OVER (PARTITION BY context_id, shape ORDER BY lift DESC, confidence DESC,
                                   combo_base_items, combo_add_on_items) AS rank
      FROM shaped WHERE shape IS NOT NULL)
WHERE rank <= 10"""

COPURCHASED_CLASSES_SQL = f"""WITH {CONTEXT_CTE},
with_target AS (
  SELECT s.context_id, s.site, s.timestamp, ctx.target FROM selection s JOIN ctx USING (context_id)
  JOIN basket_items i ON i.folder = s.folder AND i.site = s.site AND i.timestamp = s.timestamp
   AND i.level = 'class' AND i.item = ctx.target AND i.qty > 0
  WHERE s.folder = 'train'),
counts AS (
  SELECT w.context_id, i.item AS item_class, count(*) AS baskets FROM with_target w
  JOIN basket_items i ON i.folder = 'train' AND i.site = w.site AND i.timestamp = w.timestamp
   AND i.level = 'class' AND i.qty > 0 AND i.item <> w.target
  GROUP BY w.context_id, i.item),
grid AS (
  SELECT ctx.context_id, c.item_class FROM ctx, (SELECT unnest([{quoted(BASKET_CLASSES)}]) AS item_class) c
  WHERE c.item_class <> ctx.target)
SELECT g.context_id, g.item_class, coalesce(c.baskets, 0)::BIGINT AS baskets,
  CAST(row_number() OVER (PARTITION BY g.context_id ORDER BY coalesce(c.baskets, 0) DESC, g.item_class) AS INTEGER)
    AS rank
FROM grid g LEFT JOIN counts c USING (context_id, item_class)"""


def _slot_flags() -> str:
    from marquee.settings import SLOT_NAMES
    cols = ", ".join(f"max(CASE WHEN value = '{s.upper()}' THEN 1 ELSE 0 END) AS s{i}"
                     for i, s in enumerate(SLOT_NAMES))
    return cols, len(SLOT_NAMES)


def _dot(a: str, b: str) -> str:
    """Left-to-right dot product, the same summation order as the Spark expression."""
    return (f"coalesce(list_reduce(list_transform(list_zip({a}, {b}), lambda p: p[1] * p[2]), "
            f"lambda acc, x: acc + x), 0.0)")


def _cosine(a: str, b: str) -> str:
    den = f"(sqrt({_dot(a, a)}) * sqrt({_dot(b, b)}))"
    return f"coalesce(CASE WHEN {den} > 0 THEN {_dot(a, b)} / {den} END, 0.0)"


_FLAGS, _N_SLOTS = _slot_flags()
_VECTOR = "[" + ", ".join(f"CAST(sum(coalesce(f.s{i}, 0)) AS DOUBLE)" for i in range(_N_SLOTS)) + "]"

RECOMMEND_CTE = CONTEXT_CTE + f""",
pclasses AS (
  SELECT upper(product_name) AS product, arg_min(item_class, (timestamp, source_file, row_no)) AS item_class
  FROM clean_sales WHERE folder = 'train' GROUP BY upper(product_name)),
slot_flags AS (
  SELECT site, timestamp, {_FLAGS} FROM segments
  WHERE folder = 'train' AND dimension = 'Slot' AND n > 0 GROUP BY site, timestamp),
kept_items AS (
  SELECT site, timestamp, level, item FROM basket_items
  WHERE folder = 'train' AND qty > 0 AND (level = 'class' OR item IN (SELECT product FROM pclasses))),
vectors AS (
  SELECT s.context_id, k.level, k.item, {_VECTOR} AS vector
  FROM selection s JOIN kept_items k USING (site, timestamp) LEFT JOIN slot_flags f USING (site, timestamp)
  WHERE s.folder = 'train' GROUP BY s.context_id, k.level, k.item),
rule_cand AS (
  SELECT r.*, ctx.target AS target_class FROM rules r JOIN ctx USING (context_id)
  WHERE list_contains(r.antecedents, ctx.target) OR list_contains(r.consequents, ctx.target)),
cand_partners AS (
  SELECT *, len(antecedents) + len(consequents) AS n_items, list_contains(antecedents, target_class) AS target_first,
    array_to_string(antecedents, ', ') || ' -> ' || array_to_string(consequents, ', ') AS rule_text
  FROM (SELECT rule_cand.*, unnest(list_filter(list_concat(antecedents, consequents), lambda x: x <> target_class))
          AS partner_class FROM rule_cand)),
best_rule AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY context_id, partner_class
                   ORDER BY lift DESC, n_items, target_first DESC, confidence DESC, rule_text) AS rn
                 FROM cand_partners) WHERE rn = 1),
scored_partners AS (
  SELECT b.context_id, b.target_class, b.partner_class, b.support, b.confidence, b.lift,
    {_cosine('tv.vector', 'pv.vector')} AS class_cosine
  FROM best_rule b
  LEFT JOIN vectors tv ON tv.context_id = b.context_id AND tv.level = 'class' AND tv.item = b.target_class
  LEFT JOIN vectors pv ON pv.context_id = b.context_id AND pv.level = 'class' AND pv.item = b.partner_class),
partners AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY context_id
                   ORDER BY class_cosine DESC, lift DESC, partner_class) AS INTEGER) AS class_rank
                 FROM scored_partners) WHERE class_rank <= 5),
target_products AS (
  SELECT v.context_id, v.vector FROM vectors v JOIN pclasses p ON p.product = v.item
  JOIN ctx ON ctx.context_id = v.context_id AND ctx.target = p.item_class WHERE v.level = 'product'),
profiles AS (
  SELECT context_id, list(m ORDER BY pos) AS profile
  FROM (SELECT context_id, pos, avg(x) AS m
        FROM (SELECT context_id, unnest(vector) AS x, unnest(range(len(vector))) AS pos FROM target_products)
        GROUP BY context_id, pos)
  GROUP BY context_id),
product_cos AS (
  SELECT pa.context_id, pa.partner_class, v.item AS product, {_cosine('pr.profile', 'v.vector')} AS sku_cosine
  FROM partners pa JOIN pclasses p ON p.item_class = pa.partner_class
  JOIN vectors v ON v.context_id = pa.context_id AND v.level = 'product' AND v.item = p.product
  JOIN profiles pr ON pr.context_id = pa.context_id),
products AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY context_id, partner_class
                   ORDER BY sku_cosine DESC, product) AS INTEGER) AS sku_rank FROM product_cos)
  WHERE sku_rank <= 3),
firsts AS (
  SELECT pr.context_id, pr.product, min((pa.class_rank, pr.sku_rank)) AS f
  FROM products pr JOIN partners pa USING (context_id, partner_class) GROUP BY pr.context_id, pr.product),
ranked AS (
  SELECT context_id,
    CAST(row_number() OVER (PARTITION BY context_id ORDER BY f[1], f[2], product) AS INTEGER) AS position,
    product, f[1] AS class_rank, f[2] AS sku_rank,
    CAST(count(*) OVER (PARTITION BY context_id) AS INTEGER) AS list_length,
    CAST(least(10, count(*) OVER (PARTITION BY context_id)) AS INTEGER) AS effective_k
  FROM firsts)"""

STANDIN_ITEM_VECTORS_SQL = f"WITH {RECOMMEND_CTE} SELECT context_id, level, item, vector FROM vectors"
ITEM_COSINE_SQL = f"""WITH {RECOMMEND_CTE}
SELECT a.context_id, a.level, a.item AS item_a, b.item AS item_b, {_cosine('a.vector', 'b.vector')} AS cosine
FROM vectors a JOIN vectors b ON a.context_id = b.context_id AND a.level = b.level AND a.item <> b.item"""
PARTNER_CLASSES_SQL = (f"WITH {RECOMMEND_CTE} SELECT context_id, target_class, partner_class, class_rank, support, "
                       "confidence, lift, class_cosine FROM partners")
PARTNER_PRODUCTS_SQL = (f"WITH {RECOMMEND_CTE} SELECT context_id, partner_class, product, sku_rank, sku_cosine "
                        "FROM products")
RANKED_LIST_SQL = f"WITH {RECOMMEND_CTE} SELECT * FROM ranked"

HOLDOUT_METRICS_SQL = f"""WITH {RECOMMEND_CTE},
h_target AS (
  SELECT s.context_id, s.site, s.timestamp FROM selection s JOIN ctx USING (context_id)
  JOIN basket_items i ON i.folder = 'holdout' AND i.site = s.site AND i.timestamp = s.timestamp
   AND i.level = 'class' AND i.item = ctx.target AND i.qty > 0
  WHERE s.folder = 'holdout'),
h_bought AS (
  SELECT t.context_id, t.site, t.timestamp, i.item AS product FROM h_target t
  JOIN basket_items i ON i.folder = 'holdout' AND i.site = t.site AND i.timestamp = t.timestamp
   AND i.level = 'product' AND i.qty > 0),
meta AS (SELECT context_id, max(list_length) AS list_length, max(effective_k) AS effective_k FROM ranked
         GROUP BY context_id),
per_basket AS (
  SELECT b.context_id, b.site, b.timestamp, count(*) AS n_bought,
    max(CASE WHEN r.position IS NOT NULL THEN 1 ELSE 0 END) AS hit,
    count(*) FILTER (WHERE r.position <= 10) AS hits,
    coalesce(sum(CASE WHEN r.position <= 10 THEN 1.0 / log2(r.position + 1) END), 0.0) AS dcg
  FROM h_bought b LEFT JOIN ranked r ON r.context_id = b.context_id AND r.product = b.product
  GROUP BY b.context_id, b.site, b.timestamp),
scored AS (
  SELECT p.*, m.effective_k, p.hits / m.effective_k AS prec, p.hits / p.n_bought AS rec,
    p.dcg / (SELECT sum(1.0 / log2(q + 1)) FROM range(1, least(m.effective_k, p.n_bought) + 1) t(q)) AS ndcg
  FROM per_basket p JOIN meta m USING (context_id)),
per_ctx AS (
  SELECT context_id, count(*) AS evaluated, avg(hit) AS hit_rate,
    avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit_rate_at_k,
    avg(prec) AS precision_at_k, avg(rec) AS recall_at_k, avg(ndcg) AS ndcg_at_k
  FROM scored GROUP BY context_id),
h_unmatched AS (SELECT context_id FROM unmatched WHERE folder = 'holdout'),
candidates AS (SELECT context_id, count(DISTINCT (site, timestamp)) AS c FROM h_bought GROUP BY context_id),
states AS (
  SELECT ctx.context_id,
    CASE WHEN ctx.context_id IN (SELECT context_id FROM h_unmatched) THEN 'unmatched'
         WHEN coalesce(meta.list_length, 0) = 0 THEN 'empty_list'
         WHEN coalesce(candidates.c, 0) = 0 THEN 'no_target_baskets' ELSE 'ok' END AS status,
    coalesce(meta.effective_k, 0) AS k_value
  FROM ctx LEFT JOIN meta USING (context_id) LEFT JOIN candidates USING (context_id))
SELECT s.context_id, CAST(CASE WHEN s.status = 'ok' THEN p.evaluated ELSE 0 END AS BIGINT) AS evaluated_baskets,
  CAST(s.k_value AS INTEGER) AS k_value,
  CASE WHEN s.status = 'ok' THEN p.hit_rate END AS hit_rate,
  CASE WHEN s.status = 'ok' THEN p.hit_rate_at_k END AS hit_rate_at_k,
  CASE WHEN s.status = 'ok' THEN p.precision_at_k END AS precision_at_k,
  CASE WHEN s.status = 'ok' THEN p.recall_at_k END AS recall_at_k,
  CASE WHEN s.status = 'ok' THEN p.ndcg_at_k END AS ndcg_at_k, s.status
FROM states s LEFT JOIN per_ctx p USING (context_id)"""

STRONGEST_PAIRING_SQL = f"""WITH {CONTEXT_CTE},
all_weighted AS (
  SELECT c.items, CAST(least(greatest(round_even(c.units * 1.0, 0), 0), 8) AS INTEGER) AS weight
  FROM baskets b JOIN contents c USING (site, timestamp) WHERE b.folder = 'train'),
g_collapsed AS (SELECT items, sum(weight) AS w FROM all_weighted WHERE weight > 0 GROUP BY items),
g_total AS (SELECT sum(w) AS total FROM g_collapsed),
g_subsets AS (
  SELECT w, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset
  FROM (SELECT w, items, unnest(range(1, (1 << len(items)))) AS m FROM g_collapsed)),
g_sets AS (
  SELECT itemset, len(itemset) AS length, sum(w) / max(total) AS support FROM g_subsets, g_total
  GROUP BY itemset HAVING sum(w) / max(total) >= 0.01),
g_splits AS (
  SELECT itemset, support, list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS a,
    list_filter(itemset, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS c
  FROM (SELECT *, unnest(range(1, (1 << length) - 1)) AS m FROM g_sets WHERE length >= 2)),
g_rules AS (
  SELECT s.a AS antecedents, s.c AS consequents, s.support / ia.support AS confidence,
    s.support / ia.support / ic.support AS lift
  FROM g_splits s JOIN g_sets ia ON ia.itemset = s.a JOIN g_sets ic ON ic.itemset = s.c
  WHERE s.support / ia.support / ic.support >= 0.1 AND s.support / ia.support >= 0.05),
targets AS (SELECT DISTINCT target AS target_class FROM ctx),
involved AS (
  SELECT t.target_class, r.lift, r.confidence,
    list_sort(list_filter(list_concat(r.antecedents, r.consequents), lambda x: x <> t.target_class)) AS others
  FROM targets t JOIN g_rules r ON list_contains(r.antecedents, t.target_class)
    OR list_contains(r.consequents, t.target_class)),
best AS (
  SELECT * FROM (SELECT *, array_to_string(others, ', ') AS partners,
                   row_number() OVER (PARTITION BY target_class ORDER BY lift DESC, confidence DESC, len(others),
                                      array_to_string(others, ', ')) AS rn FROM involved) WHERE rn = 1)
SELECT t.target_class, coalesce(b.partners, 'N/A') AS partners, coalesce(b.lift, 0.0) AS lift,
  coalesce(b.confidence, 0.0) AS confidence
FROM targets t LEFT JOIN best b USING (target_class)"""

SEGMENT_RULES_SQL = f"""WITH {CONTEXT_CTE},
catalog AS (
  SELECT g.dimension, g.value FROM segments g JOIN baskets b USING (folder, site, timestamp)
  WHERE g.folder = 'train' AND g.n > 0 GROUP BY g.dimension, g.value HAVING count(*) >= 10),
in_seg AS (
  SELECT w.context_id, g.dimension, g.value, w.items, w.weight FROM weighted w
  JOIN segments g ON g.folder = 'train' AND g.site = w.site AND g.timestamp = w.timestamp AND g.n > 0
  JOIN catalog c ON c.dimension = g.dimension AND c.value = g.value),
big AS (
  SELECT context_id, dimension, value FROM in_seg GROUP BY context_id, dimension, value
  HAVING count(*) >= 10 AND sum(weight) >= 10),
s_collapsed AS (
  SELECT i.context_id, i.dimension, i.value, i.items, sum(i.weight) AS w
  FROM in_seg i JOIN big USING (context_id, dimension, value) WHERE i.weight > 0
  GROUP BY i.context_id, i.dimension, i.value, i.items),
s_total AS (SELECT context_id, dimension, value, sum(w) AS total FROM s_collapsed
            GROUP BY context_id, dimension, value),
s_sub AS (
  SELECT context_id, dimension, value, w, list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset
  FROM (SELECT *, unnest(list_filter(range(1, 1 << len(items)), lambda m: bit_count(m) <= 2)) AS m
        FROM s_collapsed)),
s_sets AS (
  SELECT s.context_id, s.dimension, s.value, s.itemset, sum(s.w) / max(t.total) AS support
  FROM s_sub s JOIN s_total t USING (context_id, dimension, value)
  GROUP BY s.context_id, s.dimension, s.value, s.itemset HAVING sum(s.w) / max(t.total) >= 0.01),
s_pairs AS (
  SELECT context_id, dimension, value, itemset[1] AS a, itemset[2] AS c, support FROM s_sets WHERE len(itemset) = 2
  UNION ALL
  SELECT context_id, dimension, value, itemset[2], itemset[1], support FROM s_sets WHERE len(itemset) = 2)
SELECT p.context_id, p.dimension, p.value, p.a AS antecedent, p.c AS consequent, p.support,
  p.support / sa.support AS confidence, p.support / sa.support / sc.support AS lift,
  p.support - sa.support * sc.support AS leverage,
  CASE WHEN p.support / sa.support < 1 THEN (1 - sc.support) / (1 - p.support / sa.support) END AS conviction
FROM s_pairs p
JOIN s_sets sa ON sa.context_id = p.context_id AND sa.dimension = p.dimension AND sa.value = p.value
 AND sa.itemset = [p.a]
JOIN s_sets sc ON sc.context_id = p.context_id AND sc.dimension = p.dimension AND sc.value = p.value
 AND sc.itemset = [p.c]
WHERE p.support / sa.support / sc.support >= 1.2 AND p.support / sa.support >= 0.05"""

MONTHLY_TREND_SQL = f"""WITH {CONTEXT_CTE}
SELECT s.context_id, strftime(s.timestamp, '%Y-%m') AS month, count(*)::BIGINT AS baskets
FROM selection s JOIN ctx USING (context_id)
JOIN basket_items i ON i.folder = s.folder AND i.site = s.site AND i.timestamp = s.timestamp
 AND i.level = 'class' AND i.item = ctx.target AND i.qty > 0
WHERE s.folder = 'train' GROUP BY s.context_id, strftime(s.timestamp, '%Y-%m')"""

_PRODUCT_COUNTS = f"""{CONTEXT_CTE},
pclasses_all AS (
  SELECT upper(product_name) AS product, arg_min(item_class, (timestamp, source_file, row_no)) AS item_class
  FROM clean_sales WHERE folder = 'train' GROUP BY upper(product_name)),
p_counts AS (
  SELECT s.context_id, i.item AS product, count(*) AS baskets FROM selection s
  JOIN basket_items i ON i.folder = s.folder AND i.site = s.site AND i.timestamp = s.timestamp
   AND i.level = 'product' AND i.qty > 0
  WHERE s.folder = 'train' GROUP BY s.context_id, i.item),
p_grid AS (
  SELECT ctx.context_id, p.item_class, p.product, coalesce(c.baskets, 0)::BIGINT AS baskets
  FROM ctx, pclasses_all p LEFT JOIN p_counts c ON c.context_id = ctx.context_id AND c.product = p.product)"""

TOP_PRODUCTS_IN_CLASS_SQL = f"""WITH {_PRODUCT_COUNTS}
SELECT * FROM (SELECT context_id, item_class, product, baskets,
                 CAST(row_number() OVER (PARTITION BY context_id, item_class ORDER BY baskets DESC, product)
                      AS INTEGER) AS rank FROM p_grid)
WHERE rank <= 10"""

NORMALIZED_FREQUENCY_SQL = f"""WITH {_PRODUCT_COUNTS}
SELECT context_id, item_class, product, baskets,
  CASE WHEN max(baskets) OVER (PARTITION BY context_id, item_class) > 0
       THEN baskets / max(baskets) OVER (PARTITION BY context_id, item_class) ELSE 0.0 END AS score
FROM p_grid"""

SEGMENT_COMPOSITION_SQL = f"""WITH {CONTEXT_CTE},
usable AS (
  SELECT DISTINCT r.context_id, r.dimension, r.value FROM resolved r
  LEFT JOIN unmatched u ON u.context_id = r.context_id AND u.folder = r.folder
  WHERE r.folder = 'train' AND u.context_id IS NULL),
shown AS (
  SELECT s.context_id, g.dimension, g.value, count(*) AS baskets FROM selection s
  JOIN segments g ON g.folder = s.folder AND g.site = s.site AND g.timestamp = s.timestamp AND g.n > 0
  WHERE s.folder = 'train' GROUP BY s.context_id, g.dimension, g.value)
SELECT u.context_id, u.dimension, u.value, coalesce(sh.baskets, 0)::BIGINT AS baskets
FROM usable u LEFT JOIN shown sh USING (context_id, dimension, value)"""

INTERACTIONS_SQL = f"""WITH {RECOMMEND_CTE}
SELECT s.context_id, i.level, s.site, s.timestamp, i.item, i.qty * coalesce(r.recency, 1.0) AS rating
FROM selection s
JOIN basket_items i ON i.folder = 'train' AND i.site = s.site AND i.timestamp = s.timestamp AND i.qty > 0
 AND (i.level = 'class' OR i.item IN (SELECT product FROM pclasses))
LEFT JOIN recency r ON r.site = s.site AND r.timestamp = s.timestamp
WHERE s.folder = 'train'"""
