"""The queries stated in SQL (DuckDB dialect) over the delivered tables.

Each statement computes the same result as the Spark job of the same name,
from views named after the delivered tables (``panel_scores``,
``indicator_facts``, ...). They are independent statements of the
semantics, written with plain windows and joins, and the tests compare the
Spark plans with them. Queries whose keys need Unicode decomposition have
no statement here; their tests check them against Python instead.
"""

from __future__ import annotations

# White space as Python's str.isspace() sees it, as an RE2 class.
WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

SCORES = ["score_education", "score_finance", "score_environment", "score_health", "score_safety", "score_socioeconomic", "score_final"]
DIMENSIONS = ["education", "finance", "environment", "health", "safety", "socioeconomic"]


def ws_trim(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def has_text(x: str) -> str:
    return f"coalesce({ws_trim(x)}, '') <> ''"


def clean(x: str) -> str:
    return f"CASE WHEN isnan({x}) OR isinf({x}) THEN NULL ELSE {x} END"


def region_code(x: str) -> str:
    t = ws_trim(x)
    return (
        f"CASE WHEN {x} IS NULL THEN '' "
        f"WHEN regexp_matches({t}, '(?i)RF\\s*\\d+') THEN upper(regexp_replace(regexp_extract({t}, '(?i)(RF\\s*\\d+)', 1), '\\s', '', 'g')) "
        f"ELSE {ws_trim(f'split_part(split_part({t}, chr(8212), 1), chr(45), 1)')} END"
    )


def natural_key(x: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({x}, '(\\d+)', 1), '') AS BIGINT), 999)"


def class_status(x: str) -> str:
    f = f"lower({ws_trim(f'strip_accents({x})')})"
    return (
        f"CASE WHEN coalesce({f}, '') = '' THEN 'missing' WHEN contains({f}, 'acima') THEN 'above' "
        f"WHEN contains({f}, 'baixo') THEN 'low' "
        f"WHEN contains({f}, 'intervalo') OR contains({f}, 'dentro') OR contains({f}, 'esperado') THEN 'range' ELSE 'neutral' END"
    )


def rank_band(r: str, t: str) -> str:
    p = f"(CAST({r} AS DOUBLE) / CAST({t} AS DOUBLE))"
    return (
        f"CASE WHEN {r} IS NULL OR {t} IS NULL OR {t} < 1 THEN 'neutral' WHEN {t} = 1 THEN 'top' "
        f"WHEN {p} <= 0.25 THEN 'top' WHEN {p} <= 0.5 THEN 'good' WHEN {p} <= 0.75 THEN 'mid' ELSE 'low' END"
    )


def class_label(x: str) -> str:
    t = ws_trim(x)
    return f"CASE WHEN coalesce({t}, '') = '' THEN '-' WHEN lower({ws_trim(f'strip_accents({x})')}) = 'baixo' THEN 'Abaixo' ELSE {t} END"


PANEL_COLS = ["entity_id", "entity", "period", "region", "subregion", *SCORES, "rank_region", "loaded_at", "row_no"]
_panel_select = ", ".join(clean(c) + f" AS {c}" if c in SCORES else c for c in PANEL_COLS)
FACT_DOUBLES = ["score_indicator", "rank_indicator", "score_dimension", "rank_dimension", "raw_value", "scored_value"]
FACT_COLS = [
    "entity_id", "entity", "period", "region", "subregion", "dimension", "dimension_label", "indicator", "score_indicator",
    "rank_indicator", "score_dimension", "rank_dimension", "raw_value", "scored_value", "imputed", "loaded_at", "row_no",
]
_fact_select = ", ".join(clean(c) + f" AS {c}" if c in FACT_DOUBLES else c for c in FACT_COLS)
_fact_typed = ", ".join(f"CAST({c} AS BIGINT) AS {c}" if c in ("rank_indicator", "rank_dimension") else c for c in FACT_COLS)
_fractional = "((rank_indicator IS NOT NULL AND rank_indicator <> floor(rank_indicator)) OR (rank_dimension IS NOT NULL AND rank_dimension <> floor(rank_dimension)))"

# Current panel, current facts, group sizes, calendar: the shared building blocks.
BASE_CTES = f"""
current_panel AS (
  SELECT {', '.join(PANEL_COLS)} FROM (
    SELECT {_panel_select}, row_number() OVER (PARTITION BY entity_id, period ORDER BY loaded_at DESC, row_no DESC) AS rn__
    FROM panel_scores) WHERE rn__ = 1),
chosen_facts AS (
  SELECT {', '.join(FACT_COLS)} FROM (
    SELECT {_fact_select}, row_number() OVER (PARTITION BY entity_id, period, indicator ORDER BY loaded_at DESC, row_no DESC) AS rn__
    FROM indicator_facts) WHERE rn__ = 1),
current_facts AS (SELECT {_fact_typed} FROM chosen_facts WHERE NOT {_fractional}),
quarantine AS (SELECT * FROM chosen_facts WHERE {_fractional}),
sizes AS (SELECT period, region, count(DISTINCT entity) AS group_size FROM current_panel GROUP BY period, region),
cal AS (SELECT period, lag(period) OVER (ORDER BY period) AS prev_period FROM (SELECT DISTINCT period FROM current_panel WHERE period IS NOT NULL)),
lookup AS (
  SELECT entity_id, period, region, size_class FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, period, region ORDER BY row_no) AS rn__
    FROM score_predictions WHERE size_class IS NOT NULL) WHERE rn__ = 1),
enriched AS (
  SELECT p.*, l.size_class FROM current_panel p LEFT JOIN lookup l
  ON p.entity_id = l.entity_id AND p.period = l.period AND p.region IS NOT DISTINCT FROM l.region),
blocks AS (
  SELECT entity_id, period, region, dimension, entity, subregion, score_dimension, rank_dimension FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, period, region, dimension ORDER BY row_no, indicator NULLS FIRST) AS rn__
    FROM current_facts) WHERE rn__ = 1),
history AS (
  SELECT b.entity_id, b.entity, b.period, b.region, b.subregion, b.dimension, b.score_dimension, b.rank_dimension, s.group_size
  FROM blocks b LEFT JOIN sizes s ON b.period = s.period AND b.region IS NOT DISTINCT FROM s.region),
prev_obs AS (
  SELECT entity_id, period, region, dimension, rank_dimension,
    lag(period) OVER (PARTITION BY entity_id, region, dimension ORDER BY period) AS prev_period,
    lag(rank_dimension) OVER (PARTITION BY entity_id, region, dimension ORDER BY period) AS prev_rank
  FROM blocks),
names AS (
  SELECT indicator, indicator_name FROM (
    SELECT {ws_trim('indicator')} AS indicator, coalesce({ws_trim('indicator_name')}, '') AS indicator_name,
      row_number() OVER (PARTITION BY {ws_trim('indicator')} ORDER BY row_no, coalesce({ws_trim('indicator_name')}, '')) AS rn__
    FROM indicator_catalog WHERE coalesce({ws_trim('indicator')}, '') <> '') WHERE rn__ = 1),
detail AS (
  SELECT f.entity_id, f.entity, f.period, f.region, f.subregion, f.dimension, f.indicator, coalesce(n.indicator_name, '') AS indicator_name,
    f.score_indicator, f.rank_indicator,
    row_number() OVER (PARTITION BY f.period, f.region, f.dimension, f.indicator
      ORDER BY f.rank_indicator ASC NULLS LAST, f.rank_dimension ASC NULLS LAST, f.entity ASC NULLS LAST, f.entity_id ASC NULLS LAST) AS rank_tiebroken,
    f.score_dimension, f.rank_dimension, f.raw_value, f.scored_value, f.imputed,
    avg(f.score_indicator) OVER (PARTITION BY f.period, f.region, f.dimension, f.indicator) AS peer_mean_score,
    avg(f.raw_value) OVER (PARTITION BY f.period, f.region, f.dimension, f.indicator) AS peer_mean_raw,
    s.group_size
  FROM current_facts f LEFT JOIN names n ON f.indicator = n.indicator
  LEFT JOIN sizes s ON f.period = s.period AND f.region IS NOT DISTINCT FROM s.region),
step1 AS (
  SELECT period, region, dimension, indicator, entity_id, entity, avg(score_indicator) AS s, avg(raw_value) AS r
  FROM detail WHERE score_indicator IS NOT NULL OR raw_value IS NOT NULL
  GROUP BY period, region, dimension, indicator, entity_id, entity),
medians AS (
  SELECT period, region, dimension, indicator,
    CASE WHEN count(s) >= 2 THEN median(s) END AS median_score,
    CASE WHEN count(r) >= 2 THEN median(r) END AS median_raw,
    count(*) AS entity_count
  FROM step1 GROUP BY period, region, dimension, indicator HAVING count(*) > 1),
movement AS (
  SELECT e.entity_id, e.entity, e.period, e.region, e.subregion, {region_code('e.region')} AS region_code, c.prev_period,
    e.rank_region, q.rank_region AS prev_rank, q.rank_region - e.rank_region AS rank_delta, s.group_size, e.size_class,
    {class_status('e.size_class')} AS class_status, e.score_final, q.score_final AS prev_score_final,
    e.score_final - q.score_final AS score_delta, {', '.join('e.' + c for c in SCORES[:6])}
  FROM enriched e LEFT JOIN cal c ON e.period = c.period
  LEFT JOIN current_panel q ON q.period = c.prev_period AND q.entity IS NOT DISTINCT FROM e.entity AND q.region IS NOT DISTINCT FROM e.region
  LEFT JOIN sizes s ON e.period = s.period AND e.region IS NOT DISTINCT FROM s.region),
cuts AS (
  SELECT *, 'region' AS cut_level, region AS cut_value FROM current_panel
  UNION ALL
  SELECT *, 'subregion' AS cut_level, subregion AS cut_value FROM current_panel WHERE {has_text('subregion')}),
group_history AS (
  SELECT period, region, {region_code('region')} AS region_code, cut_level, cut_value, count(DISTINCT entity) AS entity_count,
    {', '.join(f'avg({c}) AS mean_{c}' for c in SCORES)}
  FROM cuts GROUP BY period, region, cut_level, cut_value),
summary AS (
  SELECT period, region, {region_code('region')} AS region_code, count(DISTINCT entity) AS entity_count,
    CAST(count(DISTINCT CASE WHEN {has_text('subregion')} THEN {ws_trim('subregion')} END) AS BIGINT) AS subregion_count,
    coalesce(array_to_string(list_sort(list(DISTINCT CASE WHEN {has_text('subregion')} THEN {ws_trim('subregion')} END)), ', '), '') AS subregions,
    {', '.join(f'avg({c}) AS mean_{c}' for c in SCORES)}
  FROM current_panel GROUP BY period, region),
wide_ranks AS (
  SELECT entity_id, period, region,
    {', '.join(f"max(CASE WHEN dimension = '{d}' THEN rank_dimension END) AS rank_{d}, max(CASE WHEN dimension = '{d}' THEN prev_rank END) AS prev_rank_{d}, max(CASE WHEN dimension = '{d}' THEN prev_period END) AS prev_period_{d}" for d in DIMENSIONS)}
  FROM prev_obs GROUP BY entity_id, period, region),
entity_summary AS (
  SELECT e.entity_id, e.entity, e.period, e.region, e.subregion, {', '.join('e.' + c for c in SCORES)}, e.rank_region, s.group_size, e.size_class,
    {', '.join(f'w.rank_{d}, w.prev_rank_{d}, w.prev_period_{d}' for d in DIMENSIONS)}
  FROM enriched e LEFT JOIN sizes s ON e.period = s.period AND e.region IS NOT DISTINCT FROM s.region
  LEFT JOIN wide_ranks w ON e.entity_id = w.entity_id AND e.period = w.period AND e.region IS NOT DISTINCT FROM w.region)
"""


def with_base(body: str) -> str:
    """Prefix the shared CTEs; a body starting with ``, name AS (...)`` adds CTEs of its own."""
    return f"WITH {BASE_CTES.strip()}\n{body.strip()}"


PANEL_INGEST_SQL = with_base("SELECT * FROM current_panel")
FACTS_INGEST_SQL = with_base("SELECT * FROM current_facts")
PANEL_AS_OF_LOAD_SQL = f"""
SELECT {', '.join(PANEL_COLS)} FROM (
  SELECT {_panel_select}, row_number() OVER (PARTITION BY entity_id, period ORDER BY loaded_at DESC, row_no DESC) AS rn__
  FROM panel_scores WHERE loaded_at <= TIMESTAMPTZ '2020-12-31 23:59:59.999999+00') WHERE rn__ = 1
"""
NAME_CATALOG_LOAD_SQL = with_base("SELECT * FROM names")
SIZE_CLASS_ENRICHMENT_SQL = with_base("SELECT * FROM enriched")
RANKING_MOVEMENT_SQL = with_base("SELECT * FROM movement")
DIMENSION_HISTORY_SQL = with_base("SELECT * FROM history")
DIMENSION_MOVEMENT_SQL = with_base("""
, steps AS (
  SELECT *, lag(period) OVER w AS prev_period, lag(rank_dimension) OVER w AS prev_rank, lag(score_dimension) OVER w AS prev_score
  FROM history WINDOW w AS (PARTITION BY entity_id, region, dimension ORDER BY period))
SELECT entity_id, entity, period, region, dimension, prev_period, rank_dimension, prev_rank, prev_rank - rank_dimension AS rank_delta,
  CASE sign(prev_rank - rank_dimension) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'unchanged' ELSE 'no_history' END AS movement,
  abs(prev_rank - rank_dimension) AS magnitude, score_dimension, prev_score, score_dimension - prev_score AS score_delta
FROM steps
""").replace("\n, steps", ",\nsteps", 1)
PREVIOUS_OBSERVATION_RANKS_SQL = with_base("SELECT entity_id, period, region, dimension, rank_dimension, prev_period, prev_rank FROM prev_obs")
INDICATOR_DETAIL_SQL = with_base("SELECT * FROM detail")
INDICATOR_PEER_MEDIANS_SQL = with_base("SELECT period, region, dimension, indicator, median_score, median_raw, entity_count FROM medians")
REGION_SUMMARY_SQL = with_base("SELECT * FROM summary")
PEER_GROUP_HISTORY_SQL = with_base("SELECT * FROM group_history")
ENTITY_SUMMARY_SQL = with_base("SELECT * FROM entity_summary")

_metric_union = "\nUNION ALL\n".join(
    f"SELECT entity_id, entity, period, region, subregion, cut_level, cut_value, {i + 1} AS metric_order, '{c}' AS metric, '{label}' AS metric_label, {c} AS score FROM cuts"
    for i, (c, label) in enumerate(
        zip(SCORES, ["Educação", "Finanças", "Meio ambiente", "Saúde", "Segurança", "Socioeconômico", "Ranking geral"])
    )
)
MULTI_CUT_METRIC_RANKING_SQL = with_base(f"""
, metric_rows AS ({_metric_union}),
ranked AS (
  SELECT m.*,
    CASE WHEN score IS NOT NULL THEN rank() OVER (PARTITION BY period, region, cut_level, cut_value, metric ORDER BY score DESC NULLS LAST) END AS cut_rank,
    avg(score) OVER (PARTITION BY period, region, cut_level, cut_value, metric) AS cut_mean
  FROM metric_rows m),
cut_sizes AS (SELECT period, region, cut_level, cut_value, count(DISTINCT entity) AS cut_size FROM cuts GROUP BY ALL)
SELECT r.entity_id, r.entity, r.period, r.region, r.subregion, c.prev_period, r.metric_order, r.metric, r.metric_label, r.cut_level, r.cut_value,
  r.score, p.score AS prev_score, r.score - p.score AS score_delta, r.cut_rank, p.cut_rank AS prev_rank, p.cut_rank - r.cut_rank AS rank_delta,
  r.cut_mean, z.cut_size
FROM ranked r LEFT JOIN cal c ON r.period = c.period
LEFT JOIN ranked p ON p.period = c.prev_period AND p.entity IS NOT DISTINCT FROM r.entity AND p.region IS NOT DISTINCT FROM r.region
  AND p.cut_level = r.cut_level AND p.cut_value IS NOT DISTINCT FROM r.cut_value AND p.metric = r.metric
LEFT JOIN cut_sizes z ON z.period = r.period AND z.region IS NOT DISTINCT FROM r.region AND z.cut_level = r.cut_level AND z.cut_value IS NOT DISTINCT FROM r.cut_value
""").replace("\n, metric_rows", ",\nmetric_rows", 1)

NAME_IDENTITY_AUDIT_SQL = with_base("""
SELECT 'shared_name' AS kind, period, region, entity, CAST(NULL AS BIGINT) AS entity_id, count(DISTINCT entity_id) AS count
FROM current_panel WHERE entity IS NOT NULL GROUP BY period, region, entity HAVING count(DISTINCT entity_id) >= 2
UNION ALL
SELECT 'renamed', CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), entity_id, count(DISTINCT entity)
FROM current_panel WHERE entity IS NOT NULL GROUP BY entity_id HAVING count(DISTINCT entity) >= 2
""")

IMPUTATION_PROFILE_SQL = with_base(f"""
SELECT period, dimension, indicator, count(*) AS rows,
  count(*) FILTER (WHERE raw_value IS NULL) AS raw_missing,
  count(*) FILTER (WHERE score_indicator IS NULL) AS score_missing,
  count(*) FILTER (WHERE starts_with(lower({ws_trim('imputed')}), 'yes')) AS flag_yes,
  count(*) FILTER (WHERE imputed IS NULL OR starts_with(lower({ws_trim('imputed')}), 'yes') <> (raw_value IS NULL)) AS flag_mismatch
FROM current_facts GROUP BY period, dimension, indicator
""")

_panel_long = "\nUNION ALL\n".join(f"SELECT entity_id, period, region, '{d}' AS dimension, score_{d} AS panel_score FROM current_panel" for d in DIMENSIONS)
DIMENSION_SCORE_RECONCILIATION_SQL = with_base(f"""
, panel_long AS ({_panel_long})
SELECT l.entity_id, l.period, l.dimension, l.panel_score, h.score_dimension AS facts_score
FROM panel_long l LEFT JOIN history h ON l.entity_id = h.entity_id AND l.period = h.period AND l.region IS NOT DISTINCT FROM h.region AND l.dimension = h.dimension
WHERE (l.panel_score IS NULL) <> (h.score_dimension IS NULL) OR abs(l.panel_score - h.score_dimension) > 1e-9
""").replace("\n, panel_long", ",\npanel_long", 1)

PREDICTION_CONSISTENCY_CHECK_SQL = with_base("""
, keys AS (SELECT entity_id, period FROM current_panel UNION SELECT entity_id, period FROM score_predictions)
SELECT k.entity_id, k.period, p.entity_id IS NOT NULL AS in_panel,
  (SELECT count(*) FROM score_predictions s WHERE s.entity_id = k.entity_id AND s.period = k.period) AS prediction_rows,
  (SELECT count(DISTINCT size_class) FROM score_predictions s WHERE s.entity_id = k.entity_id AND s.period = k.period) AS labels,
  coalesce(p.entity_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM score_predictions s WHERE s.entity_id = k.entity_id AND s.period = k.period
    AND ((s.score_official IS NULL) <> (p.score_final IS NULL) OR abs(s.score_official - p.score_final) > 1e-9)), false) AS score_mismatch
FROM keys k LEFT JOIN current_panel p ON p.entity_id = k.entity_id AND p.period = k.period
""").replace("\n, keys", ",\nkeys", 1)

OFFICIAL_RANK_AUDIT_SQL = with_base("""
, ranked AS (
  SELECT *, CASE WHEN score_final IS NOT NULL THEN rank() OVER (PARTITION BY period, region ORDER BY score_final DESC NULLS LAST) END AS computed_rank
  FROM current_panel)
SELECT entity_id, entity, period, region, score_final, rank_region, computed_rank FROM ranked
WHERE rank_region IS DISTINCT FROM computed_rank
""").replace("\n, ranked", ",\nranked", 1)

CLASS_STATUS_COUNTS_SQL = with_base("""
SELECT period, region, class_status, count(DISTINCT entity_id) AS entities FROM movement GROUP BY period, region, class_status
""")

WEIGHT_CATALOG_CHECK_SQL = """
WITH pairs AS (SELECT dimension, indicator, count(*) AS n FROM dimension_weights GROUP BY ALL),
known AS (SELECT DISTINCT dimension, indicator FROM indicator_facts WHERE indicator IS NOT NULL)
SELECT w.dimension, count(*) AS rows, count(DISTINCT w.indicator) AS indicators, coalesce(sum(w.weight), 0.0) AS weight_sum,
  count(*) FILTER (WHERE w.weight IS NULL) AS null_weights,
  (SELECT count(*) FROM pairs p WHERE p.dimension = w.dimension AND p.n > 1) AS repeated_pairs,
  (SELECT count(*) FROM pairs p WHERE p.dimension = w.dimension
     AND NOT EXISTS (SELECT 1 FROM known k WHERE k.dimension = p.dimension AND k.indicator = p.indicator)) AS unknown_indicators
FROM dimension_weights w GROUP BY w.dimension
"""


def _quality(table: str, key: str, score: str) -> str:
    cols = PANEL_COLS if table == "panel_scores" else FACT_COLS
    doubles = SCORES if table == "panel_scores" else FACT_DOUBLES
    nan = " + ".join(f"CAST(coalesce(isnan({c}), false) AS BIGINT)" for c in doubles)
    return f"""
SELECT '{table}' AS table_name, period, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE d.period IS NOT DISTINCT FROM t.period) AS BIGINT) AS repeated_rows,
  CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {key} HAVING count(*) >= 2) r WHERE r.period IS NOT DISTINCT FROM t.period) AS BIGINT) AS revised_keys,
  CAST(count(*) FILTER (WHERE year(loaded_at AT TIME ZONE 'UTC') >= period + 2) AS BIGINT) AS late_rows,
  CAST(sum({nan}) AS BIGINT) AS nan_cells,
  CAST(count(*) FILTER (WHERE {score} IS NULL OR isnan({score})) AS BIGINT) AS null_scores
FROM {table} t GROUP BY period"""


DELIVERY_QUALITY_REPORT_SQL = (
    _quality("panel_scores", "entity_id, period", "score_final") + "\nUNION ALL\n" + _quality("indicator_facts", "entity_id, period, indicator", "score_indicator")
)

RANK_BAND_SQL = with_base(f"""
SELECT entity_id, period, region, dimension, rank_dimension, group_size, {rank_band('rank_dimension', 'group_size')} AS band FROM history
""")

CLASS_LABEL_SQL = f"SELECT DISTINCT size_class, {class_label('size_class')} AS label FROM score_predictions"

PEER_GROUP_TREND_SQL = with_base("""
SELECT h.period, h.region, h.cut_level, h.cut_value, c.prev_period, h.mean_score_final, p.mean_score_final AS prev_mean_score_final,
  h.mean_score_final - p.mean_score_final AS delta_mean, h.entity_count, p.entity_count AS prev_entity_count,
  h.entity_count - p.entity_count AS delta_entities
FROM group_history h LEFT JOIN cal c ON h.period = c.period
LEFT JOIN group_history p ON p.period = c.prev_period AND p.region IS NOT DISTINCT FROM h.region AND p.cut_level = h.cut_level
  AND p.cut_value IS NOT DISTINCT FROM h.cut_value
""")

PLAIN_PEER_MEDIAN_SQL = with_base("""
SELECT 'dimension' AS level, period, region, dimension, CAST(NULL AS VARCHAR) AS indicator, median(score_dimension) AS median_score,
  CAST(NULL AS DOUBLE) AS median_raw
FROM blocks GROUP BY period, region, dimension
UNION ALL
SELECT 'indicator', period, region, dimension, indicator, median(score_indicator), median(raw_value)
FROM current_facts GROUP BY period, region, dimension, indicator
""")

INDICATOR_COVERAGE_SQL = with_base("""
, counts AS (
  SELECT period, region, dimension, indicator, count(DISTINCT entity_id) AS fact_entities,
    count(DISTINCT CASE WHEN score_indicator IS NOT NULL THEN entity_id END) AS scored_entities,
    count(DISTINCT CASE WHEN raw_value IS NOT NULL THEN entity_id END) AS raw_entities
  FROM current_facts GROUP BY ALL)
SELECT c.period, c.region, c.dimension, c.indicator, s.group_size, c.fact_entities, c.scored_entities, c.raw_entities,
  CASE WHEN s.group_size > 0 THEN c.scored_entities / s.group_size END AS score_coverage, c.scored_entities >= 2 AS has_stored_median
FROM counts c LEFT JOIN sizes s ON c.period = s.period AND c.region IS NOT DISTINCT FROM s.region
""").replace("\n, counts", ",\ncounts", 1)

DIMENSION_POSITIONS_SQL = with_base("""
, best AS (SELECT period, region, dimension, entity, min(rank_dimension) AS rank FROM current_facts GROUP BY ALL),
first_rank AS (
  SELECT period, region, dimension, entity, rank_dimension AS h FROM (
    SELECT *, row_number() OVER (PARTITION BY period, region, dimension, entity ORDER BY entity_id) AS rn__ FROM history) WHERE rn__ = 1)
SELECT b.period, b.region, b.dimension, b.entity, coalesce(f.h, b.rank) AS rank,
  CASE WHEN f.h IS NOT NULL THEN 'history' WHEN b.rank IS NOT NULL THEN 'facts' END AS source
FROM best b LEFT JOIN first_rank f ON f.period = b.period AND f.region IS NOT DISTINCT FROM b.region
  AND f.dimension IS NOT DISTINCT FROM b.dimension AND f.entity IS NOT DISTINCT FROM b.entity
""").replace("\n, best", ",\nbest", 1)

BEST_DIMENSION_RANK_SQL = with_base("SELECT period, region, dimension, entity, min(rank_dimension) AS rank FROM current_facts GROUP BY ALL")

LARGEST_PEER_GROUP_SQL = with_base("""
, largest AS (SELECT region, max(group_size) AS m FROM sizes GROUP BY region)
SELECT DISTINCT p.entity_id, p.region, 'overall' AS scope, l.m AS max_group_size
FROM current_panel p LEFT JOIN largest l ON p.region IS NOT DISTINCT FROM l.region
UNION ALL
SELECT f.entity_id, f.region, f.dimension, max(s.group_size)
FROM (SELECT DISTINCT entity_id, region, dimension, period FROM current_facts) f
LEFT JOIN sizes s ON f.period = s.period AND f.region IS NOT DISTINCT FROM s.region
GROUP BY f.entity_id, f.region, f.dimension
""").replace("\n, largest", ",\nlargest", 1)

OVERVIEW_TOTALS_SQL = with_base(f"""
SELECT s.period, count(s.region) AS regions, CAST(sum(s.group_size) AS BIGINT) AS entities,
  (SELECT count(DISTINCT CASE WHEN {has_text('subregion')} THEN {ws_trim('subregion')} END) FROM current_panel p WHERE p.period = s.period) AS subregions
FROM sizes s GROUP BY s.period
""")

REGION_OVERVIEW_SQL = with_base(f"""
SELECT period, region, region_code, entity_count, subregion_count, subregions, mean_score_final,
  CASE WHEN region IS NOT NULL THEN row_number() OVER (PARTITION BY period, region IS NULL ORDER BY {natural_key('region')}, region) END AS ordinal
FROM summary
""")

REGION_LEADERBOARD_SQL = with_base(f"""
SELECT entity_id, entity, period, region, subregion,
  row_number() OVER (PARTITION BY period, region ORDER BY rank_region ASC NULLS LAST, entity ASC NULLS LAST, entity_id ASC NULLS LAST) AS ordinal,
  rank_region, {class_label('size_class')} AS class_label,
  {', '.join(f"{rank_band(f'rank_{d}', 'group_size')} AS band_{d}" for d in DIMENSIONS)}
FROM entity_summary
""")

_cards = "\nUNION ALL\n".join(
    ["SELECT entity_id, entity, period, region, 'overall' AS card, 1 AS card_order, rank_region AS rank FROM entity_summary"]
    + [f"SELECT entity_id, entity, period, region, '{d}', {i + 2}, rank_{d} FROM entity_summary" for i, d in enumerate(DIMENSIONS)]
)
ENTITY_SCORECARD_SQL = with_base(f"""
, cards AS ({_cards}),
prev_cards AS (
  SELECT entity, region, period, card, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, region, period, card ORDER BY entity_id) AS rn__ FROM cards) WHERE rn__ = 1)
SELECT c.entity_id, c.period, c.region, c.card, c.card_order, c.rank, k.prev_period, p.rank AS prev_rank,
  CASE WHEN c.rank IS NULL OR p.rank IS NULL THEN 'no_history' WHEN p.rank - c.rank > 0 THEN 'up' WHEN p.rank - c.rank < 0 THEN 'down' ELSE 'unchanged' END AS movement,
  CASE WHEN c.rank IS NULL OR p.rank IS NULL THEN NULL ELSE abs(p.rank - c.rank) END AS magnitude
FROM cards c LEFT JOIN cal k ON c.period = k.period
LEFT JOIN prev_cards p ON p.period = k.prev_period AND p.entity IS NOT DISTINCT FROM c.entity AND p.region IS NOT DISTINCT FROM c.region AND p.card = c.card
""").replace("\n, cards", ",\ncards", 1)

OVERALL_RANK_HISTORY_SQL = with_base("""
SELECT p.entity_id, p.period, p.region, p.rank_region, p.score_final, s.group_size,
  (SELECT max(group_size) FROM sizes z WHERE z.region IS NOT DISTINCT FROM p.region) AS max_group_size
FROM current_panel p LEFT JOIN sizes s ON p.period = s.period AND p.region IS NOT DISTINCT FROM s.region
""")

_dims_long = "\nUNION ALL\n".join(f"SELECT entity_id, period, region, '{d}' AS dimension, score_{d} AS s FROM current_panel" for d in DIMENSIONS)
DIMENSION_PROFILE_SQL = with_base(f"""
, long AS ({_dims_long})
SELECT entity_id, period, region, dimension, coalesce(s, 0.0) AS score,
  coalesce(median(s) OVER (PARTITION BY period, region, dimension), 0.0) AS peer_median
FROM long
""").replace("\n, long", ",\nlong", 1)

DIMENSION_TREND_SQL = with_base("""
SELECT entity_id, region, dimension, period, rank_dimension, score_dimension, group_size,
  max(group_size) OVER (PARTITION BY entity_id, region, dimension) AS max_group_size
FROM history
""")

INDICATOR_RANK_TREND_SQL = with_base("""
SELECT entity_id, region, dimension, indicator, period, score_indicator, raw_value, rank_indicator, rank_tiebroken,
  coalesce(rank_tiebroken, rank_indicator) AS rank_shown,
  max(group_size) OVER (PARTITION BY entity_id, region, dimension, indicator) AS max_group_size
FROM detail
""")

INDICATOR_PROFILE_SQL = with_base("""
, plain AS (SELECT period, region, dimension, indicator, median(score_indicator) AS m FROM current_facts GROUP BY ALL)
SELECT f.entity_id, f.period, f.region, f.dimension, f.indicator, coalesce(f.score_indicator, 0.0) AS score,
  coalesce(d.median_score, p.m, 0.0) AS benchmark,
  CASE WHEN d.median_score IS NOT NULL THEN 'stored' WHEN p.m IS NOT NULL THEN 'plain' ELSE 'none' END AS source
FROM current_facts f
LEFT JOIN medians d ON d.period = f.period AND d.region IS NOT DISTINCT FROM f.region AND d.dimension IS NOT DISTINCT FROM f.dimension AND d.indicator IS NOT DISTINCT FROM f.indicator
LEFT JOIN plain p ON p.period = f.period AND p.region IS NOT DISTINCT FROM f.region AND p.dimension IS NOT DISTINCT FROM f.dimension AND p.indicator IS NOT DISTINCT FROM f.indicator
""").replace("\n, plain", ",\nplain", 1)

TOP_MOVERS_SQL = with_base("""
, moved AS (
  SELECT *, CASE WHEN rank_delta > 0 THEN 'up' ELSE 'down' END AS direction FROM movement WHERE rank_delta IS NOT NULL AND rank_delta <> 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY period, region, direction
    ORDER BY CASE WHEN direction = 'up' THEN rank_delta ELSE -rank_delta END DESC, abs(score_delta) DESC NULLS LAST, entity_id) AS position
  FROM moved)
SELECT period, region, direction, position, entity_id, entity, rank_region, prev_rank, rank_delta, score_delta FROM numbered WHERE position <= 3
""").replace("\n, moved", ",\nmoved", 1)

RANKING_SCAN_SQL = with_base("""
SELECT entity_id, entity, period, region, subregion, score_education, score_finance, score_environment, score_health, score_safety,
  score_socioeconomic, score_final, rank_region,
  row_number() OVER (ORDER BY period DESC NULLS LAST, region ASC NULLS LAST, rank_region ASC NULLS LAST, entity ASC NULLS LAST, entity_id ASC NULLS LAST) AS ordinal
FROM current_panel WHERE entity IS NOT NULL
""")

BLANK_SUBREGION_FILTER_SQL = with_base(f"SELECT * FROM current_panel WHERE {has_text('subregion')}")

SERVING_TEXT_DEFAULTS_SQL = with_base("""
SELECT entity_id, coalesce(entity, '') AS entity, period, coalesce(region, '') AS region, coalesce(subregion, '') AS subregion,
  score_education, score_finance, score_environment, score_health, score_safety, score_socioeconomic, score_final, rank_region
FROM current_panel
""")

COVERAGE_SUMMARY_SQL = with_base(f"""
, latest AS (SELECT max(period) AS p FROM current_panel)
SELECT (SELECT p FROM latest) AS latest_period,
  (SELECT count(DISTINCT entity) FROM current_panel WHERE period = (SELECT p FROM latest)) AS entities,
  (SELECT count(DISTINCT region) FROM current_panel WHERE period = (SELECT p FROM latest)) AS regions,
  (SELECT count(DISTINCT CASE WHEN {has_text('subregion')} THEN {ws_trim('subregion')} END) FROM current_panel WHERE period = (SELECT p FROM latest)) AS subregions,
  (SELECT min(period) FROM current_panel) AS first_period, (SELECT max(period) FROM current_panel) AS last_period,
  (SELECT count(DISTINCT period) FROM current_panel) AS period_count
""").replace("\n, latest", ",\nlatest", 1)

FILTER_DOMAINS_SQL = with_base(f"""
SELECT 'period' AS domain, period, CAST(NULL AS VARCHAR) AS region, CAST(period AS VARCHAR) AS value,
  row_number() OVER (ORDER BY period DESC) AS ordinal
FROM (SELECT DISTINCT period FROM current_panel WHERE period IS NOT NULL)
UNION ALL
SELECT 'region', period, CAST(NULL AS VARCHAR), region, row_number() OVER (PARTITION BY period ORDER BY {natural_key('region')}, region)
FROM (SELECT DISTINCT period, region FROM current_panel WHERE region IS NOT NULL)
UNION ALL
SELECT 'subregion', period, region, subregion, row_number() OVER (PARTITION BY period, region ORDER BY subregion)
FROM (SELECT DISTINCT period, region, subregion FROM current_panel WHERE subregion IS NOT NULL AND subregion <> '')
UNION ALL
SELECT 'entity', period, region, entity, row_number() OVER (PARTITION BY period, region ORDER BY entity)
FROM (SELECT DISTINCT period, region, entity FROM current_panel WHERE entity IS NOT NULL)
""")

LATEST_FIVE_PERIODS_SQL = with_base("""
SELECT entity_id, period, recency FROM (
  SELECT entity_id, period, row_number() OVER (PARTITION BY entity_id ORDER BY period DESC) AS recency
  FROM (SELECT DISTINCT entity_id, period FROM current_panel)) WHERE recency <= 5
""")

OPTIONAL_SLICE_SQL = with_base("""
SELECT r.request_id, count(p.entity_id) AS rows, count(DISTINCT p.entity_id) AS entities, avg(p.score_final) AS mean_score_final
FROM filter_requests r LEFT JOIN current_panel p
  ON (r.period IS NULL OR p.period = r.period)
  AND (r.region IS NULL OR r.region = '' OR p.region = r.region)
  AND (r.subregion IS NULL OR r.subregion = '' OR p.subregion = r.subregion)
  AND (r.entity IS NULL OR r.entity = '' OR p.entity = r.entity)
GROUP BY r.request_id
""")

PERIOD_PREDECESSOR_SQL = with_base("""
SELECT r.request_id, r.period, (SELECT max(c.period) FROM cal c WHERE c.period < r.period) AS prev_period
FROM filter_requests r WHERE r.period IS NOT NULL
""")

ENTITY_RESOLUTION_SQL = with_base("""
, cands AS (
  SELECT r.request_id, p.entity_id, p.region, p.subregion,
    row_number() OVER (PARTITION BY r.request_id ORDER BY p.region ASC NULLS LAST, p.rank_region ASC NULLS LAST, p.entity_id) AS rn__
  FROM filter_requests r JOIN current_panel p ON p.period = r.period AND p.entity = r.entity
    AND (r.region IS NULL OR r.region = '' OR p.region = r.region)
  WHERE r.period IS NOT NULL AND r.entity IS NOT NULL AND r.entity <> '')
SELECT r.request_id, c.entity_id IS NOT NULL AS matched, c.entity_id, c.region, c.subregion
FROM filter_requests r LEFT JOIN cands c ON c.request_id = r.request_id AND c.rn__ = 1
WHERE r.period IS NOT NULL AND r.entity IS NOT NULL AND r.entity <> ''
""").replace("\n, cands", ",\ncands", 1)

REQUEST_ANSWERS_SQL = ENTITY_RESOLUTION_SQL.replace("SELECT r.request_id, c.entity_id IS NOT NULL", f"""SELECT a.request_id, a.matched, a.entity_id, a.region, e.score_final, e.rank_region, e.group_size,
  CASE a.dimension {' '.join(f"WHEN '{d}' THEN e.rank_{d}" for d in DIMENSIONS)} END AS dimension_rank,
  d.score_indicator, d.rank_tiebroken, d.raw_value, m.median_score, m.median_raw
FROM (SELECT r.request_id, r.period, r.dimension, r.indicator, c.entity_id IS NOT NULL""", 1) + """) a
LEFT JOIN entity_summary e ON e.entity_id = a.entity_id AND e.period = a.period
LEFT JOIN detail d ON d.entity_id = a.entity_id AND d.period = a.period AND d.indicator = a.indicator AND a.indicator <> ''
  AND (coalesce(a.dimension, '') = '' OR d.dimension = a.dimension)
LEFT JOIN medians m ON m.period = d.period AND m.region IS NOT DISTINCT FROM d.region AND m.dimension IS NOT DISTINCT FROM d.dimension AND m.indicator = d.indicator
"""

ENTITY_SUMMARY_SLICE_SQL = with_base("""
, rows__ AS (
  SELECT * REPLACE (coalesce(entity, '') AS entity, coalesce(region, '') AS region, coalesce(subregion, '') AS subregion, coalesce(size_class, '') AS size_class)
  FROM entity_summary WHERE period = 2024)
SELECT *, row_number() OVER (ORDER BY period DESC, region, rank_region ASC NULLS LAST, entity, entity_id) AS ordinal FROM rows__
""").replace("\n, rows__", ",\nrows__", 1)

REGIONAL_MEDIAN_SLICE_SQL = with_base("""
SELECT period, coalesce(region, '') AS region, dimension, coalesce(indicator, '') AS indicator, median_score, median_raw, entity_count,
  row_number() OVER (ORDER BY period, region NULLS FIRST, dimension, indicator NULLS FIRST) AS ordinal
FROM medians WHERE dimension = 'health'
""")

SELECTION_VALIDATION_SQL = with_base("""
, kept_region AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM current_panel p WHERE p.period = r.period AND p.region = r.region) THEN r.region END AS k_region
  FROM (SELECT * REPLACE (nullif(region, '') AS region, nullif(subregion, '') AS subregion, nullif(entity, '') AS entity) FROM filter_requests) r),
kept_sub AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM current_panel p WHERE p.period = r.period AND p.subregion = r.subregion AND p.subregion <> ''
    AND (r.k_region IS NULL OR p.region = r.k_region)) THEN r.subregion END AS k_sub
  FROM kept_region r),
kept AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM current_panel p WHERE p.period = r.period AND p.entity = r.entity
    AND (r.k_region IS NULL OR p.region = r.k_region) AND (r.k_sub IS NULL OR p.subregion = r.k_sub)) THEN r.entity END AS k_entity
  FROM kept_sub r)
SELECT request_id, k_region AS region, k_sub AS subregion, k_entity AS entity,
  (region IS NULL OR k_region IS NOT NULL) AND (subregion IS NULL OR k_sub IS NOT NULL) AND (entity IS NULL OR k_entity IS NOT NULL) AS valid
FROM kept
""").replace("\n, kept_region", ",\nkept_region", 1)


QUERY_SQL: dict[str, str] = {
    "panel_ingest": PANEL_INGEST_SQL,
    "facts_ingest": FACTS_INGEST_SQL,
    "panel_as_of_load": PANEL_AS_OF_LOAD_SQL,
    "name_catalog_load": NAME_CATALOG_LOAD_SQL,
    "size_class_enrichment": SIZE_CLASS_ENRICHMENT_SQL,
    "ranking_movement": RANKING_MOVEMENT_SQL,
    "entity_summary": ENTITY_SUMMARY_SQL,
    "dimension_history": DIMENSION_HISTORY_SQL,
    "previous_observation_ranks": PREVIOUS_OBSERVATION_RANKS_SQL,
    "indicator_detail": INDICATOR_DETAIL_SQL,
    "indicator_peer_medians": INDICATOR_PEER_MEDIANS_SQL,
    "region_summary": REGION_SUMMARY_SQL,
    "peer_group_history": PEER_GROUP_HISTORY_SQL,
    "multi_cut_metric_ranking": MULTI_CUT_METRIC_RANKING_SQL,
    "name_identity_audit": NAME_IDENTITY_AUDIT_SQL,
    "imputation_profile": IMPUTATION_PROFILE_SQL,
    "dimension_score_reconciliation": DIMENSION_SCORE_RECONCILIATION_SQL,
    "prediction_consistency_check": PREDICTION_CONSISTENCY_CHECK_SQL,
    "official_rank_audit": OFFICIAL_RANK_AUDIT_SQL,
    "class_status_counts": CLASS_STATUS_COUNTS_SQL,
    "weight_catalog_check": WEIGHT_CATALOG_CHECK_SQL,
    "delivery_quality_report": DELIVERY_QUALITY_REPORT_SQL,
    "rank_band": RANK_BAND_SQL,
    "class_label": CLASS_LABEL_SQL,
    "peer_group_trend": PEER_GROUP_TREND_SQL,
    "plain_peer_median": PLAIN_PEER_MEDIAN_SQL,
    "best_dimension_rank": BEST_DIMENSION_RANK_SQL,
    "indicator_coverage": INDICATOR_COVERAGE_SQL,
    "dimension_positions": DIMENSION_POSITIONS_SQL,
    "largest_peer_group": LARGEST_PEER_GROUP_SQL,
    "overview_totals": OVERVIEW_TOTALS_SQL,
    "region_overview": REGION_OVERVIEW_SQL,
    "region_leaderboard": REGION_LEADERBOARD_SQL,
    "entity_scorecard": ENTITY_SCORECARD_SQL,
    "overall_rank_history": OVERALL_RANK_HISTORY_SQL,
    "dimension_profile": DIMENSION_PROFILE_SQL,
    "dimension_trend": DIMENSION_TREND_SQL,
    "indicator_rank_trend": INDICATOR_RANK_TREND_SQL,
    "indicator_profile": INDICATOR_PROFILE_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "ranking_scan": RANKING_SCAN_SQL,
    "blank_subregion_filter": BLANK_SUBREGION_FILTER_SQL,
    "serving_text_defaults": SERVING_TEXT_DEFAULTS_SQL,
    "coverage_summary": COVERAGE_SUMMARY_SQL,
    "filter_domains": FILTER_DOMAINS_SQL,
    "latest_five_periods": LATEST_FIVE_PERIODS_SQL,
    "optional_slice": OPTIONAL_SLICE_SQL,
    "period_predecessor": PERIOD_PREDECESSOR_SQL,
    "entity_resolution": ENTITY_RESOLUTION_SQL,
    "selection_validation": SELECTION_VALIDATION_SQL,
    "dimension_movement": DIMENSION_MOVEMENT_SQL,
    "request_answers": REQUEST_ANSWERS_SQL,
    "entity_summary_slice": ENTITY_SUMMARY_SLICE_SQL,
    "regional_median_slice": REGIONAL_MEDIAN_SLICE_SQL,
    "stream_panel_deliveries": PANEL_INGEST_SQL,
    "stream_fact_deliveries": FACTS_INGEST_SQL,
    "stream_region_summary": REGION_SUMMARY_SQL,
}
