"""Reference SQL (DuckDB dialect) stating what the literacy jobs return.

Each constant is a standalone query over views named after the raw
tables (``state_codes``, ``literacy_indicator``, ``stream_records``, ...).
The tests run them in DuckDB and compare with the Spark jobs. They are
written for clarity (windows, plain joins), not for scale.
"""

from __future__ import annotations

from panelforge.functions.parse import NUMBER_PATTERN
from panelforge.schema import LEVEL_COLS, SILVER_COLS, TARGET_YEARS, VALID_STATES
from panelforge.sources.bronze import NA_TOKENS


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _pad(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN length({t}) < 7 THEN lpad({t}, 7, '0') ELSE {t} END)"


def _code(x: str) -> str:
    return f"upper({_trim(x)})"


def _num(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _whole(x: str) -> str:
    n = _num(x)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 2147483648 THEN CAST({n} AS INTEGER) END)"


def _targets(level: str) -> str:
    cols = [f"{_num('taxa_alfabetizacao')} AS {level}_target_base_rate",
            f"{_num('percentual_participacao')} AS {level}_target_participation_rate"]
    if level == "municipality":
        cols.append("nivel_alfabetizacao AS municipality_target_literacy_level")
    cols += [f"{_num(f'meta_alfabetizacao_{y}')} AS {level}_target_literacy_{y}" for y in TARGET_YEARS]
    return ", ".join(cols)


def _first(table_sql: str, keys: str) -> str:
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY line_no) "
            f"AS _rn FROM ({table_sql})) WHERE _rn = 1")


_LEVEL_SRC = ", ".join(f"{_num(f'proporcao_aluno_nivel_{i}')} AS {LEVEL_COLS[i]}" for i in range(9))
_NULL_LEVELS = ", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in LEVEL_COLS)

STATES_CTE = _first(
    f"SELECT line_no, {_code('sigla')} AS state_code, nome AS state_name, regiao AS region FROM state_codes",
    "state_code")
MUNICIPALITIES_CTE = _first(
    f"SELECT line_no, {_pad('id_municipio')} AS municipality_id, nome AS municipality_name, "
    f"{_code('sigla_uf')} AS state_code, nome_uf AS state_name, nome_regiao AS region "
    "FROM municipality_directory", "municipality_id")
MUNICIPALITY_TARGETS_CTE = _first(
    f"SELECT line_no, {_pad('id_municipio')} AS municipality_id, {_whole('ano')} AS year, "
    f"{_targets('municipality')} FROM municipality_targets", "municipality_id, year")
STATE_TARGETS_CTE = _first(
    f"SELECT line_no, {_code('sigla_uf')} AS state_code, {_whole('ano')} AS year, {_targets('state')} "
    "FROM state_targets", "state_code, year")
NATIONAL_TARGETS_CTE = _first(
    f"SELECT line_no, {_whole('ano')} AS year, {_targets('national')} FROM national_targets", "year")
STATE_INDICATOR_CTE = _first(
    f"SELECT line_no, {_code('sigla_uf')} AS state_code, {_whole('ano')} AS year, "
    f"{_num('taxa_alfabetizacao')} AS state_indicator_literacy_rate FROM state_literacy_indicator "
    f"WHERE {_trim('rede')} = '3'", "state_code, year")
INDICATOR_CTE = (
    f"SELECT line_no, {_pad('id_municipio')} AS municipality_id, {_whole('ano')} AS year, "
    f"{_num('taxa_alfabetizacao')} AS literacy_rate, {_num('media_portugues')} AS avg_portuguese_score, "
    f"'batch' AS source, {_LEVEL_SRC} FROM literacy_indicator WHERE {_trim('rede')} = '3'")

_DECODED = (
    "SELECT sequence_number, shard_id, arrival_ts, j FROM ("
    "SELECT *, CASE WHEN length(data) % 4 = 0 AND regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') "
    "THEN TRY(decode(from_base64(data))) END AS t FROM stream_records) s, "
    "LATERAL (SELECT CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j) "
    "WHERE j IS NOT NULL")
STREAM_DECODE = (
    "SELECT sequence_number, shard_id, arrival_ts, "
    "json_extract_string(j, '$.event_id') AS event_id, "
    "json_extract_string(j, '$.municipality_id') AS municipality_id, "
    "json_extract_string(j, '$.state_code') AS state_code, "
    + _whole("json_extract_string(j, '$.year')") + " AS year, "
    + _num("json_extract_string(j, '$.literacy_percentage')") + " AS literacy_percentage, "
    "json_extract_string(j, '$.source') AS source, "
    "json_extract_string(j, '$.event_timestamp') AS event_timestamp "
    f"FROM ({_DECODED})")
EVENTS_CTE = (
    f"SELECT event_id, CASE WHEN municipality_id IS NULL THEN NULL ELSE {_pad('municipality_id')} END "
    "AS municipality_id, year, literacy_percentage AS literacy_rate, CAST(NULL AS DOUBLE) AS avg_portuguese_score, "
    f"source, TRY_CAST({_trim('event_timestamp')} AS TIMESTAMPTZ) AS event_ts, {_NULL_LEVELS} "
    f"FROM ({STREAM_DECODE})")

_PAYLOAD = "literacy_rate, avg_portuguese_score, source, " + ", ".join(LEVEL_COLS)
MERGED_CTE = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY municipality_id, year "
    "ORDER BY priority, line_no, event_ts DESC NULLS LAST, event_id ASC NULLS LAST) AS _rn FROM ("
    f"SELECT municipality_id, year, {_PAYLOAD}, 0 AS priority, line_no, CAST(NULL AS TIMESTAMPTZ) AS event_ts, "
    "CAST(NULL AS VARCHAR) AS event_id FROM ind "
    f"UNION ALL SELECT municipality_id, year, {_PAYLOAD}, 1, CAST(NULL AS BIGINT), event_ts, event_id FROM ev"
    ")) WHERE _rn = 1")

_SILVER_SELECT = ", ".join(SILVER_COLS)
INTEGRATED_CTE = (
    f"SELECT m.municipality_id, m.year, {', '.join('m.' + c for c in _PAYLOAD.split(', '))}, "
    "d.municipality_name, d.state_code, d.state_name, d.region, "
    + ", ".join(f"mt.{c}" for c in SILVER_COLS if c.startswith("municipality_target"))
    + ", " + ", ".join(f"st.{c}" for c in SILVER_COLS if c.startswith("state_target"))
    + ", " + ", ".join(f"nt.{c}" for c in SILVER_COLS if c.startswith("national_target"))
    + ", si.state_indicator_literacy_rate FROM merged m "
    "LEFT JOIN mun d ON m.municipality_id = d.municipality_id "
    "LEFT JOIN mtg mt ON m.municipality_id = mt.municipality_id AND m.year = mt.year "
    "LEFT JOIN stg st ON d.state_code = st.state_code AND m.year = st.year "
    "LEFT JOIN ntg nt ON m.year = nt.year "
    "LEFT JOIN sind si ON d.state_code = si.state_code AND m.year = si.year")

REASON_EXPR = (
    "CASE WHEN municipality_name IS NULL THEN 'missing_municipality' "
    "WHEN year IS NULL THEN 'null_year' WHEN literacy_rate IS NULL THEN 'null_rate' "
    "WHEN literacy_rate < 0 OR literacy_rate > 100 THEN 'rate_out_of_range' "
    "WHEN state_code IS NULL OR state_code NOT IN (SELECT state_code FROM sts) THEN 'invalid_state' END")

WITH_SILVER = (
    f"WITH sts AS ({STATES_CTE}), mun AS ({MUNICIPALITIES_CTE}), mtg AS ({MUNICIPALITY_TARGETS_CTE}), "
    f"stg AS ({STATE_TARGETS_CTE}), ntg AS ({NATIONAL_TARGETS_CTE}), sind AS ({STATE_INDICATOR_CTE}), "
    f"ind AS ({INDICATOR_CTE}), ev AS ({EVENTS_CTE}), merged AS ({MERGED_CTE}), "
    f"integrated AS ({INTEGRATED_CTE}), tagged AS (SELECT *, {REASON_EXPR} AS reason FROM integrated), "
    f"silver AS (SELECT {_SILVER_SELECT} FROM tagged WHERE reason IS NULL) ")

# --- per-job reference queries ----------------------------------------------

CLEAN_STATES = f"SELECT state_code, state_name, region FROM ({STATES_CTE})"
CLEAN_MUNICIPALITIES = (f"SELECT municipality_id, municipality_name, state_code, state_name, region "
                        f"FROM ({MUNICIPALITIES_CTE})")
CLEAN_MUNICIPALITY_TARGETS = (
    f"SELECT * EXCLUDE (line_no), (SELECT count(*) FROM municipality_targets) - "
    f"(SELECT count(*) FROM ({MUNICIPALITY_TARGETS_CTE})) AS removed_duplicates FROM ({MUNICIPALITY_TARGETS_CTE})")
CLEAN_STATE_TARGETS = f"SELECT * EXCLUDE (line_no) FROM ({STATE_TARGETS_CTE})"
CLEAN_NATIONAL_TARGETS = f"SELECT * EXCLUDE (line_no) FROM ({NATIONAL_TARGETS_CTE})"
CLEAN_STATE_INDICATOR = f"SELECT * EXCLUDE (line_no) FROM ({STATE_INDICATOR_CTE})"
CLEAN_INDICATOR = INDICATOR_CTE
CLEAN_EVENTS = f"SELECT * FROM ({EVENTS_CTE})"
PRIORITY_MERGE = (
    WITH_SILVER + "SELECT municipality_id, year, literacy_rate, avg_portuguese_score, source, "
    "CAST(priority AS INTEGER) AS winner_priority, line_no, event_id FROM merged")
INTEGRATE_PANEL = WITH_SILVER + "SELECT * FROM integrated"
SILVER_BUILD = WITH_SILVER + "SELECT * FROM silver"
QUALITY_FILTER_FUNNEL = (
    WITH_SILVER + "SELECT r.reason, r.step, coalesce(c.n, 0) AS rows FROM (VALUES "
    "('missing_municipality', 1), ('null_year', 2), ('null_rate', 3), ('rate_out_of_range', 4), "
    "('invalid_state', 5), ('kept', 6)) r(reason, step) LEFT JOIN (SELECT coalesce(reason, 'kept') AS reason, "
    "count(*) AS n FROM tagged GROUP BY 1) c USING (reason)")
REJECTED_ROWS = (WITH_SILVER + "SELECT municipality_id, year, literacy_rate, state_code, source, reason "
                 "FROM tagged WHERE reason IS NOT NULL")

_TARGET_CASE = {lv: "CASE year " + " ".join(f"WHEN {y} THEN {lv}_target_literacy_{y}" for y in TARGET_YEARS)
                + " END" for lv in ("municipality", "state", "national")}
TARGET_FOR_YEAR = (
    WITH_SILVER + "SELECT municipality_id, year, "
    + ", ".join(f"{_TARGET_CASE[lv]} AS target_{lv}" for lv in ("municipality", "state", "national"))
    + " FROM silver")

_VALID = ", ".join(f"'{s}'" for s in VALID_STATES)
CHECK_NOT_NULL = (
    WITH_SILVER + "SELECT c.column_name, c.null_rows, t.failed_rows, t.failed_rows = 0 AS passed FROM ("
    "SELECT 'municipality_id' AS column_name, count(*) FILTER (WHERE municipality_id IS NULL) AS null_rows "
    "FROM integrated UNION ALL SELECT 'year', count(*) FILTER (WHERE year IS NULL) FROM integrated "
    "UNION ALL SELECT 'literacy_rate', count(*) FILTER (WHERE literacy_rate IS NULL) FROM integrated) c, "
    "(SELECT count(*) FILTER (WHERE municipality_id IS NULL OR year IS NULL OR literacy_rate IS NULL) "
    "AS failed_rows FROM integrated) t")
CHECK_UNIQUE_KEY = (
    WITH_SILVER + "SELECT coalesce(sum(n), 0) AS total_rows, count(*) FILTER (WHERE n > 1) AS duplicate_groups, "
    "coalesce(sum(n) FILTER (WHERE n > 1), 0) AS failed_rows, coalesce(sum(n - 1) FILTER (WHERE n > 1), 0) "
    "AS surplus_rows, coalesce(sum(n) FILTER (WHERE n > 1), 0) = 0 AS passed FROM (SELECT municipality_id, year, "
    "count(*) AS n FROM (SELECT municipality_id, year FROM ind UNION ALL SELECT municipality_id, year FROM ev) "
    "GROUP BY ALL)")
CHECK_VALUE_RANGE = (
    WITH_SILVER + "SELECT count(*) AS total_rows, count(*) FILTER (WHERE literacy_rate < 0 OR literacy_rate > 100) "
    "AS failed_rows, min(literacy_rate) AS min_value, max(literacy_rate) AS max_value, "
    "count(*) FILTER (WHERE literacy_rate < 0 OR literacy_rate > 100) = 0 AS passed FROM integrated")
CHECK_CATEGORIES = (
    WITH_SILVER + "SELECT count(*) AS total_rows, count(*) FILTER (WHERE state_code IS NULL OR state_code NOT IN "
    f"({_VALID})) AS failed_rows, coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT state_code AS v "
    f"FROM integrated WHERE state_code IS NOT NULL AND state_code NOT IN ({_VALID}) ORDER BY v LIMIT 10)), "
    "[]) AS bad_values, count(*) FILTER (WHERE state_code IS NULL OR state_code NOT IN "
    f"({_VALID})) = 0 AS passed FROM integrated")
CHECK_FOREIGN_KEY = (
    WITH_SILVER + "SELECT count(*) AS total_rows, (SELECT count(DISTINCT municipality_id) FROM mun) AS parent_keys, "
    "count(*) FILTER (WHERE municipality_id IS NULL OR municipality_id NOT IN (SELECT municipality_id FROM mun "
    "WHERE municipality_id IS NOT NULL)) AS failed_rows, count(*) FILTER (WHERE municipality_id IS NULL OR "
    "municipality_id NOT IN (SELECT municipality_id FROM mun WHERE municipality_id IS NOT NULL)) = 0 AS passed, "
    "(SELECT count(DISTINCT municipality_id) FROM mun) = 0 AS skipped FROM integrated")

# --- Gold marts -------------------------------------------------------------------

_MI_COLS = ("state_name, region, municipality_id, municipality_name, literacy_rate, avg_portuguese_score, "
            "source, " + ", ".join(LEVEL_COLS) + ", year, state_code")
MUNICIPALITY_INDICATOR = WITH_SILVER + f"SELECT {_MI_COLS} FROM silver"

_TVR_CTE = (
    ", tvr0 AS (SELECT *, "
    + ", ".join(f"{_TARGET_CASE[lv]} AS target_{lv}" for lv in ("municipality", "state", "national"))
    + " FROM silver), tvr AS (SELECT state_name, region, municipality_id, municipality_name, literacy_rate, "
    "target_municipality, literacy_rate - target_municipality AS gap_municipality, target_state, "
    "literacy_rate - target_state AS gap_state, target_national, literacy_rate - target_national AS gap_national, "
    "literacy_rate - target_municipality >= 0 AS reached_target_municipality, year, state_code FROM tvr0) ")
TARGET_VS_RESULT = WITH_SILVER + _TVR_CTE + "SELECT * FROM tvr"

def _half_even(num: str, den: str) -> str:
    """num / den (integers, den > 0) rounded to an integer, halves to even, exactly."""
    q, r = f"(abs({num}) // {den})", f"(abs({num}) % {den})"
    return (f"(sign({num}) * ({q} + CASE WHEN 2 * {r} > {den} OR (2 * {r} = {den} AND {q} % 2 = 1) "
            "THEN 1 ELSE 0 END))")


def _cents(x: str) -> str:
    return f"CAST(CAST({x} AS DECIMAL(38,10)) * 10000000000 AS HUGEINT)"


# Exact mean and gap in hundredths: sums of decimals, integer rounding.
_S = "CAST(sum(CAST(literacy_rate AS DECIMAL(38,10))) * 10000000000 AS HUGEINT)"
_D = "(CAST(count(literacy_rate) AS HUGEINT) * 100000000)"


def _mean2() -> str:
    return f"CAST({_half_even(_S, _D)} AS DOUBLE) / 100"


def _gap2(t: str) -> str:
    num = f"({_S} - CAST(count(literacy_rate) AS HUGEINT) * {_cents(t)})"
    return f"CAST({_half_even(num, _D)} AS DOUBLE) / 100"


_T_NAT = "first(t_nat) FILTER (WHERE t_nat IS NOT NULL)"
_T_ST = "first(t_st) FILTER (WHERE t_st IS NOT NULL)"
_TE_CTE = (
    ", te0 AS (SELECT *, " + _TARGET_CASE["national"] + " AS t_nat, " + _TARGET_CASE["state"]
    + " AS t_st FROM silver), te AS ("
    "SELECT 'national' AS aggregation_level, year, CAST(NULL AS VARCHAR) AS state_code, "
    "CAST(NULL AS VARCHAR) AS state_name, CAST(NULL AS VARCHAR) AS region, "
    f"count(DISTINCT municipality_id) AS municipalities_assessed, {_mean2()} AS avg_literacy_rate, "
    f"{_T_NAT} AS literacy_target, CAST(NULL AS DOUBLE) AS official_state_indicator_rate, "
    f"{_gap2(_T_NAT)} AS gap FROM te0 GROUP BY year UNION ALL "
    f"SELECT 'state', year, state_code, state_name, region, count(DISTINCT municipality_id), {_mean2()}, "
    f"{_T_ST}, first(state_indicator_literacy_rate) FILTER (WHERE state_indicator_literacy_rate IS NOT NULL), "
    f"{_gap2(_T_ST)} FROM te0 GROUP BY year, state_code, state_name, region) ")
TIME_EVOLUTION = WITH_SILVER + _TE_CTE + "SELECT * FROM te"

LEVEL_SERIES = (
    WITH_SILVER + _TE_CTE + "SELECT aggregation_level AS series, CAST(row_number() OVER (PARTITION BY "
    "aggregation_level ORDER BY CASE WHEN aggregation_level = 'state' THEN state_code END NULLS FIRST, "
    "year NULLS FIRST, state_name NULLS FIRST, region NULLS FIRST) AS INTEGER) AS position, year, state_code, "
    "avg_literacy_rate, literacy_target, gap FROM te")

STATE_GAP = (
    WITH_SILVER + _TVR_CTE + ", y AS (SELECT coalesce(max(year) FILTER (WHERE target_state IS NOT NULL), "
    "max(year)) AS y FROM tvr), g AS (SELECT state_code, state_name, avg(literacy_rate) AS result, "
    "avg(target_state) AS target, avg(gap_state) AS gap FROM tvr WHERE year = (SELECT y FROM y) "
    "GROUP BY state_code, state_name HAVING avg(target_state) IS NOT NULL) "
    "SELECT (SELECT y FROM y) AS year, state_code, state_name, result, target, gap, gap >= 0 AS reached, "
    "CAST(row_number() OVER (ORDER BY gap, state_code NULLS FIRST, state_name NULLS FIRST) AS INTEGER) AS rank "
    "FROM g")

TOP_BOTTOM_ENTITIES = (
    WITH_SILVER + ", y AS (SELECT max(year) AS y FROM silver), r AS (SELECT municipality_id, "
    "municipality_name, state_code, literacy_rate, year FROM silver WHERE year = (SELECT y FROM y) AND "
    "literacy_rate IS NOT NULL) SELECT * FROM (SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY "
    "literacy_rate DESC, municipality_id) AS INTEGER) AS rank, * FROM r) WHERE rank <= 15 UNION ALL "
    "SELECT * FROM (SELECT 'bottom' AS side, CAST(row_number() OVER (ORDER BY literacy_rate, municipality_id) AS INTEGER) AS rank, "
    "* FROM r) WHERE rank <= 15")

STATE_RANKING = (
    WITH_SILVER + ", y AS (SELECT max(year) AS y FROM silver), g AS (SELECT state_code, state_name, region, "
    "avg(literacy_rate) AS literacy_rate FROM silver WHERE year = (SELECT y FROM y) AND state_code IS NOT NULL "
    "AND state_name IS NOT NULL AND region IS NOT NULL GROUP BY ALL) SELECT (SELECT y FROM y) AS year, *, "
    "CAST(row_number() OVER (ORDER BY literacy_rate DESC, state_code, state_name, region) AS INTEGER) AS rank "
    "FROM g")

SQL_STATE_AVERAGE = (WITH_SILVER + "SELECT state_code, avg(literacy_rate) AS avg_rate, count(*) AS municipalities "
                     "FROM silver WHERE year = 2024 GROUP BY state_code")
TYPED_TABLE_LOAD = TARGET_VS_RESULT

ATTAINMENT_BY_REGION = (
    WITH_SILVER + _TVR_CTE + "SELECT year, region, count(*) AS municipalities, "
    "count(*) FILTER (WHERE reached_target_municipality) AS reached, "
    "count(*) FILTER (WHERE reached_target_municipality) / count(*) AS reached_share, "
    "avg(gap_municipality) AS mean_gap FROM tvr WHERE target_municipality IS NOT NULL AND region IS NOT NULL "
    "GROUP BY year, region")

SUPPORT_QUEUE = WITH_SILVER + (
    "SELECT row_number() OVER (ORDER BY gap, municipality_id) AS position, "
    "row_number() OVER (PARTITION BY state_code ORDER BY gap, municipality_id) AS state_position, * FROM ("
    "SELECT municipality_id, municipality_name, state_code, region, literacy_rate, municipality_target_literacy_2024 AS target, "
    "round(literacy_rate - municipality_target_literacy_2024, 6) AS gap FROM silver "
    "WHERE year = 2023 AND municipality_target_literacy_2024 IS NOT NULL)")

TARGET_PROJECTION = WITH_SILVER + (
    ", yearly AS (SELECT 'state' AS level, state_code, year, avg(literacy_rate) AS rate FROM silver GROUP BY ALL "
    "UNION ALL SELECT 'national', NULL, year, avg(literacy_rate) FROM silver GROUP BY year), "
    "grown AS (SELECT *, (rate - lag(rate) OVER w) / (year - lag(year) OVER w) AS growth, row_number() OVER (PARTITION BY level, state_code "
    "ORDER BY year DESC) AS place FROM yearly WINDOW w AS (PARTITION BY level, state_code ORDER BY year)), "
    f"aims AS (SELECT 'state' AS level, state_code, arg_max(state_target_literacy_2030, year) AS aim FROM ({STATE_TARGETS_CTE}) "
    "WHERE state_target_literacy_2030 IS NOT NULL GROUP BY state_code UNION ALL "
    f"SELECT 'national', NULL, arg_max(national_target_literacy_2030, year) FROM ({NATIONAL_TARGETS_CTE}) WHERE national_target_literacy_2030 IS NOT NULL), "
    "lines AS (SELECT g.*, aim FROM grown g LEFT JOIN aims a ON g.level = a.level AND g.state_code IS NOT DISTINCT FROM a.state_code WHERE place = 1) "
    "SELECT level, state_code, year AS latest_year, rate AS latest_rate, growth AS yearly_growth, aim AS target_2030, "
    "rate + growth * (2030 - year) AS projected_2030, rate + growth * (2030 - year) >= aim AS on_track, "
    "(SELECT min(y) FROM range(l.year, l.year + 100000) r(y) WHERE l.rate + l.growth * (y - l.year) >= l.aim) AS reach_year FROM lines l")

_MEASURE_COLUMNS = {
    "national_targets": ["ano", "taxa_alfabetizacao", "percentual_participacao", *[f"meta_alfabetizacao_{y}" for y in TARGET_YEARS]],
    "state_literacy_indicator": ["ano", "taxa_alfabetizacao", "media_portugues"],
    "literacy_indicator": ["ano", "taxa_alfabetizacao", "media_portugues", *[f"proporcao_aluno_nivel_{i}" for i in range(9)]],
}
_MEASURE_COLUMNS |= dict.fromkeys(["state_targets", "municipality_targets"], _MEASURE_COLUMNS["national_targets"])
_MISSING = ", ".join(f"'{t}'" for t in NA_TOKENS)
COERCION_LOSSES = (
    "WITH cells AS (" + " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS cell FROM {t}" for t, columns in _MEASURE_COLUMNS.items() for c in columns)
    + f"), kinds AS (SELECT *, CASE WHEN cell IS NULL OR cell IN ({_MISSING}) THEN 'missing' WHEN {_num('cell')} IS NOT NULL AND "
    f"(column_name <> 'ano' OR {_num('cell')} = floor({_num('cell')})) THEN 'converted' ELSE 'lost' END AS kind FROM cells), "
    "texts AS (SELECT table_name, column_name, cell, row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, cell) AS place "
    "FROM kinds WHERE kind = 'lost' GROUP BY table_name, column_name, cell) "
    "SELECT k.table_name, k.column_name, count(*) FILTER (WHERE kind = 'missing') AS missing, count(*) FILTER (WHERE kind = 'converted') AS converted, "
    "count(*) FILTER (WHERE kind = 'lost') AS lost, any_value(t.cell) AS commonest_lost FROM kinds k LEFT JOIN texts t "
    "ON t.table_name = k.table_name AND t.column_name = k.column_name AND place = 1 GROUP BY 1, 2")

SOURCE_RECONCILIATION = (
    f"WITH b AS (SELECT municipality_id, year, arg_min(coalesce(literacy_rate, -1e9), line_no) AS rate FROM ({INDICATOR_CTE}) "
    "WHERE municipality_id IS NOT NULL AND year IS NOT NULL GROUP BY 1, 2), "
    "s AS (SELECT municipality_id, year, coalesce(literacy_rate, -1e9) AS rate FROM (SELECT *, row_number() OVER (PARTITION BY municipality_id, year "
    f"ORDER BY event_ts DESC NULLS LAST, event_id NULLS LAST, literacy_rate NULLS LAST) AS place FROM ({EVENTS_CTE})) "
    "WHERE place = 1 AND municipality_id IS NOT NULL AND year IS NOT NULL), "
    "k AS (SELECT year, b.rate AS b, s.rate AS s, CASE WHEN b.rate BETWEEN 0 AND 100 AND s.rate BETWEEN 0 AND 100 THEN s.rate - b.rate END AS d "
    "FROM b FULL JOIN s USING (municipality_id, year)) "
    "SELECT year, count(*) FILTER (WHERE s IS NULL) AS batch_only, count(*) FILTER (WHERE b IS NULL) AS stream_only, "
    "count(*) FILTER (WHERE b IS NOT NULL AND s IS NOT NULL) AS both, count(d) AS compared, avg(d) AS mean_difference, "
    "avg(abs(d)) AS mean_abs_difference, max(abs(d)) AS max_abs_difference FROM k GROUP BY year")

_FOLD = "trim(regexp_replace(lower(strip_accents({})), '[^\\p{{L}}\\p{{Nd}}]+', ' ', 'g'))"
REGION_NAME_VARIANTS = WITH_SILVER + (
    ", named AS (SELECT 'region' AS attribute, region AS value, literacy_rate FROM silver UNION ALL SELECT 'state_name', state_name, literacy_rate FROM silver), "
    "written AS (SELECT 'region' AS attribute, nome_regiao AS value, 1 AS d, 0 AS s FROM municipality_directory UNION ALL "
    "SELECT 'state_name', nome_uf, 1, 0 FROM municipality_directory UNION ALL SELECT 'region', regiao, 0, 1 FROM state_codes UNION ALL "
    "SELECT 'state_name', nome, 0, 1 FROM state_codes), "
    f"spelled AS (SELECT attribute, value, {_FOLD.format('value')} AS folded, CAST(sum(d) AS BIGINT) AS directory_rows, CAST(sum(s) AS BIGINT) AS state_list_rows "
    "FROM written WHERE value IS NOT NULL GROUP BY ALL) "
    "SELECT *, (SELECT count(*) FROM named n WHERE n.attribute = w.attribute AND n.value = w.value) AS rows, "
    "(SELECT avg(literacy_rate) FROM named n WHERE n.attribute = w.attribute AND n.value = w.value) AS mean_rate, "
    f"(SELECT count(*) FROM named n WHERE n.attribute = w.attribute AND {_FOLD.format('n.value')} = w.folded) AS folded_rows, "
    f"(SELECT avg(literacy_rate) FROM named n WHERE n.attribute = w.attribute AND {_FOLD.format('n.value')} = w.folded) AS folded_mean_rate FROM spelled w")

MISSING_RESULTS = WITH_SILVER + (
    f", others AS (SELECT DISTINCT {_pad('id_municipio')} AS municipality_id, {_whole('ano')} AS year FROM literacy_indicator "
    f"WHERE rede IS NULL OR {_trim('rede')} <> '3') "
    "SELECT m.municipality_id, y.year, m.municipality_name, m.state_code, m.region, "
    "CASE WHEN t.reason IS NOT NULL THEN t.reason WHEN o.year IS NOT NULL THEN 'other_network' ELSE 'not_measured' END AS reason "
    "FROM mun m CROSS JOIN (SELECT DISTINCT year FROM silver) y "
    "LEFT JOIN tagged t ON t.municipality_id = m.municipality_id AND t.year = y.year "
    "LEFT JOIN others o ON o.municipality_id = m.municipality_id AND o.year = y.year "
    "WHERE m.municipality_id IS NOT NULL AND (t.municipality_id IS NULL OR t.reason IS NOT NULL)")

REGIONAL_INEQUALITY = WITH_SILVER + (
    ", r AS (SELECT s.year, s.state_code, t.region, literacy_rate AS rate FROM silver s JOIN sts t ON s.state_code = t.state_code), "
    "m AS (SELECT *, avg(rate) OVER (PARTITION BY year) AS a, avg(rate) OVER (PARTITION BY year, region) AS b, avg(rate) OVER (PARTITION BY year, state_code) AS c FROM r) "
    "SELECT year, count(*) AS municipalities, round(avg(rate), 6) AS mean_rate, round(avg((rate - a) ** 2), 6) AS total_variance, "
    "round(avg((b - a) ** 2), 6) AS between_regions, round(avg((c - b) ** 2), 6) AS between_states, round(avg((rate - c) ** 2), 6) AS within_states, "
    "round(avg(rate) FILTER (WHERE region IN ('Sul', 'Sudeste')) - avg(rate) FILTER (WHERE region IN ('Norte', 'Nordeste')), 6) AS south_north_gap FROM m GROUP BY year")

WORSENING_GAPS = WITH_SILVER + _TVR_CTE + (
    ", g AS (SELECT municipality_id, municipality_name, state_code, region, year, round(gap_municipality, 6) AS gap FROM tvr WHERE gap_municipality IS NOT NULL), "
    "l AS (SELECT *, lag(gap) OVER (PARTITION BY municipality_id ORDER BY year) AS before FROM g) "
    "SELECT municipality_id, any_value(municipality_name) AS municipality_name, any_value(state_code) AS state_code, any_value(region) AS region, count(*) AS years, "
    "min(year) AS first_year, max(year) AS last_year, arg_min(gap, year) AS first_gap, arg_max(gap, year) AS last_gap, "
    "(arg_max(gap, year) - arg_min(gap, year)) / (max(year) - min(year)) AS yearly_change FROM l GROUP BY municipality_id "
    "HAVING count(*) > 1 AND max(gap) < 0 AND count(*) FILTER (WHERE gap >= before) = 0")

STREAM_TARGET_ALERTS = (
    "SELECT DISTINCT event_id, e.municipality_id, municipality_name, m.state_code, e.year, literacy_rate, target, literacy_rate - target AS gap "
    f"FROM ({EVENTS_CTE}) e JOIN (SELECT municipality_id, year, {_TARGET_CASE['municipality']} AS target FROM ({MUNICIPALITY_TARGETS_CTE})) t "
    f"ON e.municipality_id = t.municipality_id AND e.year = t.year LEFT JOIN ({MUNICIPALITIES_CTE}) m ON e.municipality_id = m.municipality_id "
    "WHERE literacy_rate BETWEEN 0 AND 100 AND literacy_rate < target")
