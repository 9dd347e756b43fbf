"""The same results stated as DuckDB SQL over the raw tables.

Each statement is an independent, row-at-a-time formulation of a job in
:mod:`wattlake.plans.jobs` (ordered de-duplication with ``QUALIFY``, the
two-key acceptance as a sequential recursive walk, intervals by window
functions).  Tests run both over the same Parquet files and compare the
results.  Statements read views named after the raw tables.
"""

from __future__ import annotations

MONTH_RE = "'[0-9]{4}-(0[1-9]|1[0-2])'"


def _month(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {MONTH_RE}) THEN CAST({col} || '-01' AS DATE) END"


def _bad(col: str, dtype: str) -> str:
    return f"({col} IS NOT NULL AND TRY_CAST({col} AS {dtype}) IS NULL)"


# Shared building blocks ------------------------------------------------------
USABLE_PAGES_CTE = """
usable_pages AS (
    SELECT response_id, feed, fetched_at FROM responses
    WHERE http_status = 200 AND error IS NULL AND body IS NULL
      AND regexp_full_match(total, '[+-]?[0-9]+') AND TRY_CAST(total AS BIGINT) > 0
)"""

GEN_ROWS_CTE = f"""
gen_rows AS (
    SELECT response_id, pos, plant_id, {_month('period')} AS period, stateid AS state, plant_name, county,
           generatorid AS generator_id, sector, TRY_CAST(trim(entityid) AS BIGINT) AS entity_id,
           entity_name, technology, balancing_authority_code AS ba_code, energy_source_code AS fuel,
           TRY_CAST(nameplate_capacity_mw AS DECIMAL(6,2)) AS nameplate_mw,
           TRY_CAST(net_summer_capacity_mw AS DECIMAL(6,2)) AS summer_mw,
           TRY_CAST(net_winter_capacity_mw AS DECIMAL(6,2)) AS winter_mw,
           {_month('operating_year_month')} AS first_operating_month, status,
           {_bad('nameplate_capacity_mw', 'DECIMAL(6,2)')} OR {_bad('net_summer_capacity_mw', 'DECIMAL(6,2)')}
             OR {_bad('net_winter_capacity_mw', 'DECIMAL(6,2)')} AS bad_capacity,
           nameplate_capacity_mw AS nameplate_text, entityid AS entity_text
    FROM gen_reports
    WHERE response_id IN (SELECT response_id FROM usable_pages WHERE feed = 'generator')
),
valid_gen AS (SELECT * FROM gen_rows WHERE period IS NOT NULL)"""

LOOKUPS_CTE = """
lookup_entries AS (
    SELECT CASE facet WHEN 'energy_source_code' THEN 'fuel' WHEN 'fuel2002' THEN 'fuel'
                      WHEN 'balancing_authority_code' THEN 'balancing_authority' ELSE facet END AS dimension,
           id AS code, CASE WHEN facet = 'technology' THEN id ELSE name END AS name,
           CASE WHEN facet = 'fuel2002' THEN 1 ELSE 0 END AS list_rank, entry_id
    FROM facets
    WHERE facet IN ('state', 'technology', 'sector', 'status', 'energy_source_code', 'fuel2002',
                    'balancing_authority_code')
      AND id IS NOT NULL AND (name IS NOT NULL OR facet = 'technology')
),
plain_lookups AS (
    SELECT * FROM lookup_entries WHERE dimension <> 'state'
    QUALIFY row_number() OVER (PARTITION BY dimension, code ORDER BY list_rank, entry_id) = 1
),
state_cand AS (
    SELECT *, row_number() OVER (ORDER BY entry_id) AS rn FROM lookup_entries WHERE dimension = 'state'
),
state_walk(rn, codes, names, ok) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]), false
    UNION ALL
    SELECT c.rn,
           CASE WHEN list_contains(w.codes, c.code) OR list_contains(w.names, c.name) THEN w.codes
                ELSE list_append(w.codes, c.code) END,
           CASE WHEN list_contains(w.codes, c.code) OR list_contains(w.names, c.name) THEN w.names
                ELSE list_append(w.names, c.name) END,
           NOT (list_contains(w.codes, c.code) OR list_contains(w.names, c.name))
    FROM state_walk w JOIN state_cand c ON c.rn = w.rn + 1
),
lookups AS (
    SELECT dimension, code, name,
           CAST(row_number() OVER (PARTITION BY dimension ORDER BY list_rank, entry_id) AS BIGINT) AS id
    FROM (SELECT dimension, code, name, list_rank, entry_id FROM plain_lookups
          UNION ALL
          SELECT 'state', c.code, c.name, c.list_rank, c.entry_id
          FROM state_cand c JOIN state_walk w ON w.rn = c.rn WHERE w.ok)
),
fuel_codes AS (SELECT code FROM lookups WHERE dimension = 'fuel')"""

LABELS_CTE = """
tax AS (SELECT * FROM fuel_taxonomy WHERE symbol IN (SELECT code FROM fuel_codes)),
last_sub AS (
    SELECT symbol AS fuel, subcategory FROM tax
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY row_num DESC) = 1
),
sub_cat AS (
    SELECT subcategory, category FROM fuel_taxonomy WHERE subcategory IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subcategory ORDER BY row_num) = 1
),
labels AS (
    SELECT f.code AS fuel, l.subcategory, s.category
    FROM fuel_codes f LEFT JOIN last_sub l ON l.fuel = f.code LEFT JOIN sub_cat s ON s.subcategory = l.subcategory
)"""

PROD_CTE = f"""
prod_rows AS (
    SELECT response_id, pos, plant_id, {_month('period')} AS month, state, fuel2002 AS fuel,
           TRY_CAST(generation AS DECIMAL(14,2)) AS net_generation,
           TRY_CAST(gross_generation AS DECIMAL(14,2)) AS gross_generation,
           generation_units AS net_units, gross_generation_units AS gross_units,
           {_bad('generation', 'DECIMAL(14,2)')} OR {_bad('gross_generation', 'DECIMAL(14,2)')} AS bad_measure
    FROM prod_reports
    WHERE response_id IN (SELECT response_id FROM usable_pages WHERE feed = 'production')
),
judged AS (
    SELECT *, CASE WHEN month IS NULL THEN 'bad_month'
                   WHEN fuel IS NULL OR fuel NOT IN (SELECT code FROM fuel_codes) THEN 'unknown_fuel'
                   WHEN bad_measure THEN 'bad_measure' END AS reason
    FROM prod_rows WHERE fuel IS DISTINCT FROM 'ALL'
),
accepted AS (SELECT * FROM judged WHERE reason IS NULL),
facts AS (
    SELECT month, plant_id, fuel, net_generation, gross_generation, net_units, gross_units FROM accepted
    QUALIFY row_number() OVER (PARTITION BY month, plant_id, fuel ORDER BY response_id, pos) = 1
)"""

PLANTS_CTE = """
plant_first AS (
    SELECT plant_id, plant_name AS name, state, county, period, response_id, pos FROM valid_gen
    QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY period, response_id, pos) = 1
),
plant_names AS (
    SELECT TRY_CAST(trim(id) AS BIGINT) AS plant_id, name FROM plant_facets
    WHERE facet = 'plantCode' AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(id) AS BIGINT) ORDER BY entry_id) = 1
),
prod_only AS (
    SELECT p.plant_id, n.name, p.state, 'NA' AS county, p.month AS period, p.response_id, p.pos
    FROM prod_rows p LEFT JOIN plant_names n ON n.plant_id = p.plant_id
    WHERE p.fuel IS DISTINCT FROM 'ALL' AND p.month IS NOT NULL AND p.fuel IN (SELECT code FROM fuel_codes)
      AND p.plant_id NOT IN (SELECT plant_id FROM valid_gen)
    QUALIFY row_number() OVER (PARTITION BY p.plant_id ORDER BY p.month, p.response_id, p.pos) = 1
),
county_rows AS (
    SELECT plant_id, name, state, coalesce(county, 'NA') AS county, period, response_id, pos FROM plant_first
    UNION ALL
    SELECT plant_id, name, state, county, period, response_id, pos FROM prod_only
),
county_dim AS (
    SELECT state, county, strip_accents(lower(county)) AS ckey,
           CAST(row_number() OVER (ORDER BY state NULLS FIRST, period, response_id, pos, county) AS BIGINT) AS id
    FROM (SELECT * FROM county_rows
          QUALIFY row_number() OVER (PARTITION BY state, strip_accents(lower(county))
                                     ORDER BY period, response_id, pos) = 1)
),
plants AS (
    SELECT r.plant_id, r.name, r.state, d.county
    FROM county_rows r JOIN county_dim d
      ON d.state IS NOT DISTINCT FROM r.state AND d.ckey = strip_accents(lower(r.county))
)"""

GENERATORS_CTE = """
gen_first AS (
    SELECT * FROM valid_gen
    QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY period, response_id, pos) = 1
),
owner_cand AS (
    SELECT plant_id, generator_id, entity_id, entity_name, sector,
           strip_accents(lower(entity_name)) AS nkey,
           row_number() OVER (ORDER BY period, response_id, pos) AS rn
    FROM gen_first WHERE entity_id IS NOT NULL
),
owner_walk(rn, ids, names, ok) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[]), CAST([] AS VARCHAR[]), false
    UNION ALL
    SELECT c.rn,
           CASE WHEN list_contains(w.ids, c.entity_id) OR coalesce(list_contains(w.names, c.nkey), false)
                THEN w.ids ELSE list_append(w.ids, c.entity_id) END,
           CASE WHEN list_contains(w.ids, c.entity_id) OR coalesce(list_contains(w.names, c.nkey), false)
                     OR c.nkey IS NULL
                THEN w.names ELSE list_append(w.names, c.nkey) END,
           NOT (list_contains(w.ids, c.entity_id) OR coalesce(list_contains(w.names, c.nkey), false))
    FROM owner_walk w JOIN owner_cand c ON c.rn = w.rn + 1
),
entities AS (
    SELECT c.entity_id, c.entity_name,
           CASE WHEN c.sector IN (SELECT code FROM lookups WHERE dimension = 'sector') THEN c.sector END AS sector_code
    FROM owner_cand c JOIN owner_walk w ON w.rn = c.rn WHERE w.ok
),
gen_judged AS (
    SELECT f.*,
           CASE WHEN f.technology IS NULL OR f.technology NOT IN (SELECT code FROM lookups WHERE dimension = 'technology')
                  THEN 'unknown_technology'
                WHEN f.fuel IS NULL OR f.fuel NOT IN (SELECT code FROM fuel_codes) THEN 'unknown_fuel'
                WHEN f.sector IS NULL OR f.sector NOT IN (SELECT code FROM lookups WHERE dimension = 'sector')
                  THEN 'unknown_sector'
                WHEN f.bad_capacity THEN 'bad_capacity'
                WHEN f.entity_id IS NULL OR f.entity_id NOT IN (SELECT entity_id FROM entities) THEN 'owner_refused'
           END AS reason,
           CASE WHEN f.ba_code IN (SELECT code FROM lookups WHERE dimension = 'balancing_authority') THEN 'given'
                WHEN f.state = 'HI' THEN 'hawaii' ELSE 'none' END AS resolution
    FROM gen_first f
),
inventory AS (
    SELECT plant_id, generator_id, entity_id, fuel, technology,
           CASE resolution WHEN 'given' THEN ba_code WHEN 'hawaii' THEN 'HECO' END AS ba_code,
           nameplate_mw, summer_mw, winter_mw, first_operating_month
    FROM gen_judged WHERE reason IS NULL
),
gen_month AS (
    SELECT plant_id, generator_id, period AS month, status FROM valid_gen
    QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY response_id, pos) = 1
),
gen_flag AS (
    SELECT *, CASE WHEN lag(month) OVER w IS NULL OR status IS DISTINCT FROM lag(status) OVER w
                   THEN 1 ELSE 0 END AS brk
    FROM gen_month WINDOW w AS (PARTITION BY plant_id, generator_id ORDER BY month)
),
gen_run AS (
    SELECT *, sum(brk) OVER (PARTITION BY plant_id, generator_id ORDER BY month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM gen_flag
),
runs AS (
    SELECT plant_id, generator_id, max(status) AS status, min(month) AS start_month, max(month) AS end_month
    FROM gen_run GROUP BY plant_id, generator_id, run
),
intervals AS (
    SELECT r.* FROM runs r
    WHERE r.status IN (SELECT code FROM lookups WHERE dimension = 'status')
      AND EXISTS (SELECT 1 FROM inventory i WHERE i.plant_id = r.plant_id
                  AND i.generator_id IS NOT DISTINCT FROM r.generator_id)
)"""


def _active(as_of: str = "2021-12-01", statuses: tuple[str, ...] = ("OP", "SB")) -> str:
    st = ", ".join(f"'{s}'" for s in statuses)
    return f"""
active AS (
    SELECT i.plant_id, i.generator_id, i.status, v.nameplate_mw
    FROM intervals i JOIN inventory v
      ON v.plant_id = i.plant_id AND v.generator_id IS NOT DISTINCT FROM i.generator_id
    WHERE i.start_month <= DATE_TRUNC('month', DATE '{as_of}')
      AND i.end_month >= DATE_TRUNC('month', DATE '{as_of}') AND i.status IN ({st})
)"""


ATLAS_ROWS_CTE = """
atlas AS (
    SELECT row_num AS seq, TRY_CAST(trim(plant_code) AS BIGINT) AS plant_code,
           CASE WHEN trim(county) IN ('', 'NA') THEN NULL ELSE trim(county) END AS county,
           CASE WHEN trim(state) IN ('', 'NA') THEN NULL ELSE trim(state) END AS state_name,
           TRY_CAST(latitude AS DECIMAL(9,6)) AS latitude, TRY_CAST(longitude AS DECIMAL(9,6)) AS longitude
    FROM plant_atlas
)"""

ATLAS_CTE = ATLAS_ROWS_CTE + """,
coords AS (
    SELECT p.plant_id, a.latitude, a.longitude
    FROM plants p LEFT JOIN (SELECT * FROM atlas WHERE plant_code IS NOT NULL
                             QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY seq DESC) = 1) a
      ON a.plant_code = p.plant_id
)"""


def _with(*blocks: str) -> str:
    return "WITH RECURSIVE " + ",".join(blocks)


BASE = (USABLE_PAGES_CTE, GEN_ROWS_CTE, LOOKUPS_CTE)
WAREHOUSE = (*BASE, LABELS_CTE, PROD_CTE, PLANTS_CTE)
FULL = (*WAREHOUSE, GENERATORS_CTE)

# Readers ------------------------------------------------------------------------
CLASSIFY_RESPONSES_SQL = """
WITH saved AS (
    SELECT response_id, 'generator' AS feed, count(*) AS n FROM gen_reports GROUP BY response_id
    UNION ALL
    SELECT response_id, 'production', count(*) FROM prod_reports GROUP BY response_id
),
pages AS (
    SELECT r.*, coalesce(s.n, 0) AS saved_rows,
           CASE WHEN regexp_full_match(r.total, '[+-]?[0-9]+') THEN TRY_CAST(r.total AS BIGINT) END AS t
    FROM responses r LEFT JOIN saved s ON s.response_id = r.response_id AND s.feed = r.feed
),
req AS (SELECT request_id, feed, sum(saved_rows) AS req_rows FROM pages GROUP BY request_id, feed)
SELECT p.response_id, p.feed, p.plant_id,
       CASE WHEN p.http_status <> 200 OR p.error IS NOT NULL THEN 'error'
            WHEN p.body IS NOT NULL OR p.t IS NULL THEN 'malformed'
            WHEN p.t = 0 THEN 'empty'
            WHEN p.t > q.req_rows THEN 'truncated' ELSE 'ok' END AS status,
       CAST(p.saved_rows AS BIGINT) AS saved_rows
FROM pages p JOIN req q ON q.request_id = p.request_id AND q.feed = p.feed
"""

REQUEST_TRUNCATION_AUDIT_SQL = """
WITH saved AS (
    SELECT response_id, 'generator' AS feed, count(*) AS n FROM gen_reports GROUP BY response_id
    UNION ALL
    SELECT response_id, 'production', count(*) FROM prod_reports GROUP BY response_id
),
pages AS (
    SELECT r.*, coalesce(s.n, 0) AS saved_rows,
           CASE WHEN regexp_full_match(r.total, '[+-]?[0-9]+') THEN TRY_CAST(r.total AS BIGINT) END AS t
    FROM responses r LEFT JOIN saved s ON s.response_id = r.response_id AND s.feed = r.feed
),
req AS (
    SELECT request_id, feed, min(plant_id) AS plant_id,
           bool_and(http_status = 200 AND error IS NULL AND body IS NULL AND t IS NOT NULL) AS all_ok,
           max(t) AS announced, CAST(sum(saved_rows) AS BIGINT) AS saved
    FROM pages GROUP BY request_id, feed
)
SELECT request_id, feed, plant_id, announced, saved, announced - saved AS missing
FROM req WHERE all_ok AND announced > saved
"""

READ_LOOKUP_FACETS_SQL = """
SELECT facet, entry_id AS seq, id, name FROM facets
WHERE id IS NOT NULL AND (name IS NOT NULL OR facet = 'technology')
UNION ALL
SELECT facet, entry_id, id, name FROM plant_facets
"""

READ_PLANT_ATLAS_SQL = _with(ATLAS_ROWS_CTE) + """
SELECT seq, plant_code, county, state_name, latitude, longitude FROM atlas
"""

READ_FUEL_TAXONOMY_SQL = """
SELECT row_num AS seq, TRY_CAST(trim(id) AS BIGINT) AS fuel_id, symbol, category, subcategory FROM fuel_taxonomy
"""

READ_GENERATOR_FEED_SQL = _with(USABLE_PAGES_CTE, GEN_ROWS_CTE) + """
SELECT response_id, pos, plant_id, period, state, plant_name, county, generator_id, sector, entity_id,
       entity_name, technology, ba_code, fuel, nameplate_mw, summer_mw, winter_mw, first_operating_month, status
FROM gen_rows
"""

READ_PRODUCTION_FEED_SQL = _with(USABLE_PAGES_CTE, PROD_CTE.split(",\njudged AS")[0], """
plant_names AS (
    SELECT TRY_CAST(trim(id) AS BIGINT) AS plant_id, name FROM plant_facets
    WHERE facet = 'plantCode' AND TRY_CAST(trim(id) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(id) AS BIGINT) ORDER BY entry_id) = 1
)""") + """
SELECT p.response_id, p.pos, p.plant_id, n.name AS plant_name, p.month, p.state, p.fuel,
       p.net_generation, p.gross_generation, p.net_units, p.gross_units
FROM prod_rows p LEFT JOIN plant_names n ON n.plant_id = p.plant_id
"""

# Loads --------------------------------------------------------------------------
LOAD_LOOKUP_LISTS_SQL = _with(*BASE) + "\nSELECT dimension, code, name, id FROM lookups\n"

CATEGORIZE_FUEL_TAXONOMY_SQL = _with(*BASE, LABELS_CTE) + "\nSELECT fuel, subcategory, category FROM labels\n"

LOAD_MONTHLY_PRODUCTION_SQL = _with(*BASE, PROD_CTE) + "\nSELECT * FROM facts\n"

PRODUCTION_LOAD_REJECTS_SQL = _with(*BASE, PROD_CTE) + \
    "\nSELECT response_id, pos, reason FROM judged WHERE reason IS NOT NULL\n"

PRODUCTION_ONLY_PLANTS_SQL = _with(*WAREHOUSE) + "\nSELECT plant_id, name, state, county FROM prod_only\n"

COUNTY_DIMENSION_SQL = _with(*WAREHOUSE) + "\nSELECT state, county, id FROM county_dim\n"

PLANT_DIMENSION_SQL = _with(*WAREHOUSE) + "\nSELECT plant_id, name, state, county FROM plants\n"

PLANTS_MISSING_COUNTY_SQL = _with(*WAREHOUSE) + "\nSELECT plant_id, state FROM plants WHERE county = 'NA'\n"

OWNER_ENTITIES_SQL = _with(*FULL) + "\nSELECT entity_id, entity_name, sector_code FROM entities\n"

LOAD_GENERATOR_INVENTORY_SQL = _with(*FULL) + "\nSELECT * FROM inventory\n"

GENERATOR_LOAD_REJECTS_SQL = _with(*FULL) + \
    "\nSELECT plant_id, generator_id, reason FROM gen_judged WHERE reason IS NOT NULL\n"

BALANCING_AUTHORITY_FALLBACKS_SQL = _with(*FULL) + """
SELECT plant_id, generator_id, resolution,
       CASE resolution WHEN 'given' THEN ba_code WHEN 'hawaii' THEN 'HECO' END AS ba_code
FROM gen_judged WHERE reason IS NULL
"""

GENERATOR_STATUS_INTERVALS_SQL = _with(*FULL) + "\nSELECT * FROM intervals\n"

ACTIVE_GENERATORS_SQL = _with(*FULL, _active()) + "\nSELECT * FROM active\n"

# Repairs -------------------------------------------------------------------------
SATURATED_PLANTS_SQL = _with(*BASE, PROD_CTE) + """
SELECT plant_id, count(*) AS facts FROM facts WHERE gross_generation = 999999.99 GROUP BY plant_id
"""

REPAIR_SATURATED_GROSS_SQL = _with(*BASE, PROD_CTE) + """,
sat AS (SELECT DISTINCT plant_id FROM facts WHERE gross_generation = 999999.99),
latest AS (
    SELECT month, plant_id, fuel, gross_generation FROM accepted
    QUALIFY row_number() OVER (PARTITION BY month, plant_id, fuel ORDER BY response_id DESC, pos DESC) = 1
)
SELECT f.month, f.plant_id, f.fuel,
       CASE WHEN s.plant_id IS NOT NULL AND l.plant_id IS NOT NULL THEN l.gross_generation
            ELSE f.gross_generation END AS gross_generation
FROM facts f LEFT JOIN sat s ON s.plant_id = f.plant_id
LEFT JOIN latest l ON l.month = f.month AND l.plant_id = f.plant_id AND l.fuel = f.fuel
"""

ATTACH_PLANT_COORDINATES_SQL = _with(*WAREHOUSE, ATLAS_CTE) + "\nSELECT plant_id, latitude, longitude FROM coords\n"

_ATLAS_DECISIONS = """,
firsts AS (
    SELECT plant_code, county, state_name FROM atlas WHERE plant_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_code ORDER BY seq) = 1
),
incomplete AS (
    SELECT plant_code, bool_or(county IS NULL OR state_name IS NULL) AS bad
    FROM atlas WHERE plant_code IS NOT NULL GROUP BY plant_code
),
state_names AS (
    SELECT lower(name) AS lname, code FROM lookups WHERE dimension = 'state'
    QUALIFY row_number() OVER (PARTITION BY lower(name) ORDER BY id) = 1
),
decided AS (
    SELECT p.plant_id, p.state, f.county AS new_county, s.code AS new_state,
           CASE WHEN i.plant_code IS NULL THEN 'not_in_atlas' WHEN i.bad THEN 'incomplete'
                WHEN s.code IS NULL THEN 'unknown_state' END AS reason
    FROM plants p LEFT JOIN incomplete i ON i.plant_code = p.plant_id
    LEFT JOIN firsts f ON f.plant_code = p.plant_id
    LEFT JOIN state_names s ON s.lname = lower(f.state_name)
    WHERE p.county = 'NA'
)"""

COUNTY_BACKFILL_MISSES_SQL = _with(*WAREHOUSE, ATLAS_CTE) + _ATLAS_DECISIONS + """
SELECT r.reason, CAST(count(d.plant_id) AS BIGINT) AS plants
FROM (VALUES ('not_in_atlas'), ('incomplete'), ('unknown_state')) r(reason)
LEFT JOIN decided d ON d.reason = r.reason GROUP BY r.reason
"""

BACKFILL_COUNTIES_FROM_ATLAS_SQL = _with(*WAREHOUSE, ATLAS_CTE) + _ATLAS_DECISIONS + """,
named AS (
    SELECT d.plant_id, d.new_state AS state, trim(d.new_county) AS new_county,
           strip_accents(lower(trim(d.new_county))) AS k
    FROM decided d WHERE d.reason IS NULL
),
first_spelling AS (
    SELECT state, k, new_county AS spelling FROM named
    QUALIFY row_number() OVER (PARTITION BY state, k ORDER BY plant_id) = 1
),
fixed AS (
    SELECT n.plant_id, n.state, coalesce(c.county, s.spelling) AS county
    FROM named n LEFT JOIN county_dim c ON c.state = n.state AND c.ckey = n.k
    JOIN first_spelling s ON s.state = n.state AND s.k = n.k
)
SELECT p.plant_id, coalesce(f.state, p.state) AS state,
       CASE WHEN f.plant_id IS NOT NULL THEN f.county ELSE p.county END AS county
FROM plants p LEFT JOIN fixed f ON f.plant_id = p.plant_id
"""

BACKFILL_COUNTIES_FROM_FEED_SQL = _with(*WAREHOUSE) + """,
latest AS (
    SELECT v.plant_id, p.state, trim(v.county) AS new_county, strip_accents(lower(trim(v.county))) AS k
    FROM valid_gen v JOIN plants p ON p.plant_id = v.plant_id AND p.county = 'NA'
    WHERE v.county IS NOT NULL AND trim(v.county) <> ''
    QUALIFY row_number() OVER (PARTITION BY v.plant_id ORDER BY v.period DESC, v.response_id DESC, v.pos DESC) = 1
),
first_spelling AS (
    SELECT state, k, new_county AS spelling FROM latest
    QUALIFY row_number() OVER (PARTITION BY state, k ORDER BY plant_id) = 1
)
SELECT p.plant_id, p.state,
       CASE WHEN l.plant_id IS NULL THEN p.county ELSE coalesce(c.county, s.spelling) END AS county
FROM plants p
LEFT JOIN latest l ON l.plant_id = p.plant_id
LEFT JOIN first_spelling s ON s.state IS NOT DISTINCT FROM l.state AND s.k = l.k
LEFT JOIN county_dim c ON c.state IS NOT DISTINCT FROM p.state AND c.ckey = l.k
"""

# Reports -------------------------------------------------------------------------
UNIT_AUDIT_SQL = _with(*BASE, PROD_CTE) + """
SELECT CAST(count(*) AS BIGINT) AS mismatches FROM facts
WHERE (net_units IS NOT NULL AND net_units <> 'megawatthours')
   OR (gross_units IS NOT NULL AND gross_units <> 'megawatthours')
"""

STATE_GENERATION_SQL = _with(*WAREHOUSE) + """
SELECT p.state, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
FROM facts f JOIN plants p USING (plant_id)
WHERE f.month >= DATE '2021-01-01' AND f.month < DATE '2022-01-01'
GROUP BY p.state
"""

STATE_PRIMARY_FUEL_SQL = _with(*WAREHOUSE) + """,
per_fuel AS (
    SELECT p.state, f.fuel, l.subcategory, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS fuel_net
    FROM facts f JOIN plants p USING (plant_id) JOIN labels l ON l.fuel = f.fuel
    WHERE l.subcategory IS NOT NULL AND f.month >= DATE '2021-01-01' AND f.month < DATE '2022-01-01'
    GROUP BY p.state, f.fuel, l.subcategory
),
ranked AS (
    SELECT *, CAST(sum(fuel_net) OVER (PARTITION BY state) AS DECIMAL(24,2)) AS state_total,
           max(fuel_net) OVER (PARTITION BY state) AS top
    FROM per_fuel
)
SELECT state, fuel, subcategory, fuel_net,
       CASE WHEN state_total <> 0 THEN CAST(round(CAST(fuel_net * 100 AS DECIMAL(38,8)) / state_total, 1) AS DOUBLE) END AS pct,
       state_total
FROM ranked WHERE fuel_net = top
"""

PLANTS_USING_FUEL_SQL = _with(*WAREHOUSE) + """
SELECT p.plant_id, p.name, p.county, p.state, f.month FROM facts f JOIN plants p USING (plant_id)
WHERE f.fuel = 'OOG'
"""

MONTHLY_PLANT_PRODUCTION_SQL = _with(*WAREHOUSE, ATLAS_CTE) + """
SELECT f.month, p.state, p.county, f.plant_id, f.fuel, p.name AS plant_name, c.longitude, c.latitude,
       l.subcategory, f.net_generation AS net
FROM facts f JOIN plants p USING (plant_id) JOIN labels l ON l.fuel = f.fuel
LEFT JOIN coords c ON c.plant_id = f.plant_id
WHERE l.subcategory IS NOT NULL AND l.subcategory <> 'Storage'
"""

STATE_SUBCATEGORY_GENERATION_SQL = _with(*WAREHOUSE) + """
SELECT p.state, l.subcategory, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
FROM facts f JOIN plants p USING (plant_id) JOIN labels l ON l.fuel = f.fuel
WHERE l.subcategory IS NOT NULL AND l.subcategory <> 'Storage'
GROUP BY p.state, l.subcategory
"""

COUNTY_GENERATION_SQL = _with(*WAREHOUSE) + """
SELECT p.state, p.county, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net, 2021 AS year
FROM facts f JOIN plants p USING (plant_id)
WHERE f.month >= DATE '2021-01-01' AND f.month < DATE '2022-01-01'
GROUP BY p.state, p.county
"""

MONTHLY_SUBCATEGORY_GENERATION_SQL = _with(*BASE, LABELS_CTE, PROD_CTE) + """
SELECT f.month, l.subcategory, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
FROM facts f JOIN labels l ON l.fuel = f.fuel
WHERE l.subcategory IS NOT NULL AND l.subcategory <> 'Storage'
GROUP BY f.month, l.subcategory
"""

YEARLY_SUBCATEGORY_GENERATION_SQL = _with(*BASE, LABELS_CTE, PROD_CTE) + """
SELECT CAST(year(f.month) AS INTEGER) AS year, l.subcategory, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
FROM facts f JOIN labels l ON l.fuel = f.fuel
WHERE l.subcategory IS NOT NULL AND l.subcategory <> 'Storage'
GROUP BY year(f.month), l.subcategory
"""

GENERATORS_STARTED_PER_YEAR_SQL = _with(*FULL) + """
SELECT CAST(year(first_operating_month) AS INTEGER) AS year, count(*) AS generators
FROM inventory GROUP BY year(first_operating_month)
"""

ENTITY_CAPACITY_SQL = _with(*FULL, _active()) + """
SELECT e.entity_id, e.entity_name, CAST(sum(a.nameplate_mw) AS DECIMAL(16,2)) AS capacity, e.sector_code,
       s.name AS sector_name
FROM active a JOIN inventory v ON v.plant_id = a.plant_id AND v.generator_id IS NOT DISTINCT FROM a.generator_id
JOIN entities e ON e.entity_id = v.entity_id
LEFT JOIN (SELECT code, name FROM lookups WHERE dimension = 'sector') s ON s.code = e.sector_code
GROUP BY e.entity_id, e.entity_name, e.sector_code, s.name
"""

TOP_PLANTS_BY_CAPACITY_SQL = _with(*FULL, _active()) + """,
per AS (
    SELECT a.plant_id, l.subcategory, CAST(sum(a.nameplate_mw) AS DECIMAL(16,2)) AS capacity,
           min(e.entity_name) AS entity_name
    FROM active a JOIN inventory v ON v.plant_id = a.plant_id AND v.generator_id IS NOT DISTINCT FROM a.generator_id
    JOIN labels l ON l.fuel = v.fuel LEFT JOIN entities e ON e.entity_id = v.entity_id
    WHERE l.subcategory IS NOT NULL
    GROUP BY a.plant_id, l.subcategory
)
SELECT per.plant_id, p.name, per.subcategory, per.entity_name, p.state, p.county, per.capacity,
       CAST(sum(per.capacity) OVER (PARTITION BY per.plant_id) AS DECIMAL(26,2)) AS plant_total
FROM per LEFT JOIN plants p ON p.plant_id = per.plant_id
ORDER BY plant_total DESC NULLS LAST, per.plant_id, per.subcategory
LIMIT 10
"""

CAPACITY_BY_SUBCATEGORY_SQL = _with(*FULL, _active(statuses=("OP",))) + """
SELECT 2021 AS year, s.subcategory,
       CAST(coalesce(sum(coalesce(a.nameplate_mw, 0)), 0) AS DECIMAL(16,2)) AS capacity
FROM (SELECT DISTINCT subcategory FROM labels WHERE subcategory IS NOT NULL) s
LEFT JOIN (SELECT a.nameplate_mw, l.subcategory FROM active a
           JOIN inventory v ON v.plant_id = a.plant_id AND v.generator_id IS NOT DISTINCT FROM a.generator_id
           JOIN labels l ON l.fuel = v.fuel) a ON a.subcategory = s.subcategory
GROUP BY s.subcategory
"""

BALANCING_AUTHORITY_CAPACITY_SQL = _with(*FULL, _active()) + """
SELECT v.ba_code, b.name AS ba_name, count(*) AS generators, CAST(sum(a.nameplate_mw) AS DECIMAL(16,2)) AS capacity
FROM active a JOIN inventory v ON v.plant_id = a.plant_id AND v.generator_id IS NOT DISTINCT FROM a.generator_id
LEFT JOIN (SELECT code, name FROM lookups WHERE dimension = 'balancing_authority') b ON b.code = v.ba_code
GROUP BY v.ba_code, b.name
"""

STATE_CAPACITY_BY_SUBCATEGORY_SQL = _with(*FULL, _active()) + """
SELECT p.state, l.subcategory, count(*) AS generators, CAST(sum(a.nameplate_mw) AS DECIMAL(16,2)) AS capacity
FROM active a JOIN inventory v ON v.plant_id = a.plant_id AND v.generator_id IS NOT DISTINCT FROM a.generator_id
JOIN labels l ON l.fuel = v.fuel JOIN plants p ON p.plant_id = a.plant_id
WHERE l.subcategory IS NOT NULL
GROUP BY p.state, l.subcategory
"""

# Audits and further analytics ----------------------------------------------------
REFETCH_CONFLICTS_SQL = _with(*BASE, PROD_CTE) + """
SELECT month, plant_id, fuel, count(*) AS copies,
       list(net_generation ORDER BY response_id, pos)[1] AS first_net,
       list(net_generation ORDER BY response_id DESC, pos DESC)[1] AS last_net,
       list(gross_generation ORDER BY response_id, pos)[1] AS first_gross,
       list(gross_generation ORDER BY response_id DESC, pos DESC)[1] AS last_gross
FROM accepted GROUP BY month, plant_id, fuel
HAVING count(*) > 1
   AND count(DISTINCT (coalesce(CAST(net_generation AS VARCHAR), '~'),
                       coalesce(CAST(gross_generation AS VARCHAR), '~'))) > 1
"""

ALL_ROWS_RECONCILIATION_SQL = _with(*BASE, PROD_CTE) + """,
totals AS (
    SELECT month, plant_id, net_generation AS all_net FROM prod_rows
    WHERE fuel = 'ALL' AND month IS NOT NULL AND net_generation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, plant_id ORDER BY response_id, pos) = 1
),
fuels AS (
    SELECT month, plant_id, CAST(sum(net_generation) AS DECIMAL(24,2)) AS fuels_net FROM facts
    GROUP BY month, plant_id
)
SELECT t.month, t.plant_id, t.all_net, f.fuels_net, CAST(t.all_net - f.fuels_net AS DECIMAL(25,2)) AS difference
FROM totals t LEFT JOIN fuels f ON f.month = t.month AND f.plant_id = t.plant_id
"""

PRODUCTION_MONTH_GAPS_SQL = _with(*BASE, PROD_CTE) + """,
nxt AS (
    SELECT plant_id, fuel, month, lead(month) OVER (PARTITION BY plant_id, fuel ORDER BY month) AS next_month
    FROM facts
)
SELECT plant_id, fuel, CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS months
FROM nxt WHERE date_diff('month', month, next_month) > 1
"""

GENERATOR_HISTORY_GAPS_SQL = _with(*BASE) + """,
m AS (SELECT DISTINCT plant_id, generator_id, period AS month FROM valid_gen),
nxt AS (
    SELECT *, lead(month) OVER (PARTITION BY plant_id, generator_id ORDER BY month) AS next_month FROM m
)
SELECT plant_id, generator_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(next_month - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(date_diff('month', month, next_month) - 1 AS INTEGER) AS months
FROM nxt WHERE date_diff('month', month, next_month) > 1
"""

PLANT_PRIMARY_FUEL_CHANGES_SQL = _with(*BASE, PROD_CTE) + """,
sums AS (
    SELECT plant_id, year(month) AS year, fuel, sum(net_generation) AS net FROM facts
    GROUP BY plant_id, year(month), fuel HAVING sum(net_generation) IS NOT NULL
),
prim AS (
    SELECT plant_id, year, fuel FROM sums
    QUALIFY row_number() OVER (PARTITION BY plant_id, year ORDER BY net DESC, fuel) = 1
)
SELECT a.plant_id, CAST(a.year AS INTEGER) AS year, b.fuel AS from_fuel, a.fuel AS to_fuel
FROM prim a JOIN prim b ON b.plant_id = a.plant_id AND b.year = a.year - 1
WHERE a.fuel <> b.fuel
"""

STORAGE_NET_BY_STATE_YEAR_SQL = _with(*WAREHOUSE) + """
SELECT p.state, CAST(year(f.month) AS INTEGER) AS year, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net,
       count(DISTINCT f.plant_id) AS plants
FROM facts f JOIN plants p USING (plant_id) JOIN labels l ON l.fuel = f.fuel
WHERE l.subcategory = 'Storage'
GROUP BY p.state, year(f.month)
"""

STATE_GENERATION_YOY_SQL = _with(*WAREHOUSE) + """,
y AS (
    SELECT p.state, CAST(year(f.month) AS INTEGER) AS year, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
    FROM facts f JOIN plants p USING (plant_id) GROUP BY p.state, year(f.month)
)
SELECT a.state, a.year, a.net, b.net AS prev_net, CAST(a.net - b.net AS DECIMAL(25,2)) AS change,
       CASE WHEN b.net <> 0 THEN CAST(a.net - b.net AS DOUBLE) * 100 / CAST(b.net AS DOUBLE) END AS pct_change
FROM y a LEFT JOIN y b ON b.state IS NOT DISTINCT FROM a.state AND b.year = a.year - 1
"""

STATE_GENERATION_ROLLUP_SQL = _with(*WAREHOUSE) + """
SELECT CASE WHEN grouping(p.state) = 1 THEN 'total' WHEN grouping(l.subcategory) = 1 THEN 'state'
            ELSE 'detail' END AS level,
       p.state, l.subcategory, CAST(sum(f.net_generation) AS DECIMAL(24,2)) AS net
FROM facts f JOIN plants p USING (plant_id) JOIN labels l ON l.fuel = f.fuel
WHERE l.subcategory IS NOT NULL AND f.month >= DATE '2021-01-01' AND f.month < DATE '2022-01-01'
GROUP BY ROLLUP (p.state, l.subcategory)
"""

TOP_PLANTS_PER_STATE_SQL = _with(*WAREHOUSE) + """,
per AS (
    SELECT plant_id, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net FROM facts
    WHERE month >= DATE '2021-01-01' AND month < DATE '2022-01-01'
    GROUP BY plant_id HAVING sum(net_generation) IS NOT NULL
)
SELECT state, CAST(rank AS INTEGER) AS rank, plant_id, net FROM (
    SELECT p.state, per.plant_id, per.net,
           row_number() OVER (PARTITION BY p.state ORDER BY per.net DESC, per.plant_id) AS rank
    FROM per JOIN plants p USING (plant_id)) WHERE rank <= 5
"""

STATUS_TRANSITION_COUNTS_SQL = _with(*FULL) + """,
moves AS (
    SELECT plant_id, generator_id,
           lag(status) OVER (PARTITION BY plant_id, generator_id ORDER BY start_month) AS from_status,
           lag(start_month) OVER (PARTITION BY plant_id, generator_id ORDER BY start_month) AS prev_start,
           status AS to_status
    FROM intervals
)
SELECT from_status, to_status, count(*) AS transitions,
       count(DISTINCT (plant_id, coalesce(generator_id, '~'))) AS generators
FROM moves WHERE prev_start IS NOT NULL GROUP BY from_status, to_status
"""

GENERATOR_STATUS_MONTHS_SQL = _with(*FULL) + """
SELECT plant_id, generator_id, status,
       CAST(sum(date_diff('month', start_month, end_month) + 1) AS BIGINT) AS span_months,
       count(*) AS intervals
FROM intervals GROUP BY plant_id, generator_id, status
"""

RETIRED_GENERATORS_SQL = _with(*FULL) + """,
last AS (
    SELECT plant_id, generator_id, end_month, status FROM intervals
    QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY end_month DESC) = 1
)
SELECT l.plant_id, l.generator_id, l.end_month AS last_month, l.status AS last_status, v.nameplate_mw
FROM last l LEFT JOIN inventory v ON v.plant_id = l.plant_id AND v.generator_id IS NOT DISTINCT FROM l.generator_id
WHERE l.end_month < (SELECT max(end_month) FROM intervals)
"""

NEW_CAPACITY_BY_STATE_YEAR_SQL = _with(*FULL) + """
SELECT p.state, CAST(year(v.first_operating_month) AS INTEGER) AS year, count(*) AS generators,
       CAST(sum(v.nameplate_mw) AS DECIMAL(16,2)) AS capacity
FROM inventory v JOIN plants p USING (plant_id)
WHERE v.first_operating_month IS NOT NULL
GROUP BY p.state, year(v.first_operating_month)
"""

MONTHLY_ACTIVE_CAPACITY_SQL = _with(*FULL) + """,
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2001-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))
SELECT m.month, p.state, count(*) AS generators,
       CAST(sum(coalesce(v.nameplate_mw, 0)) AS DECIMAL(16,2)) AS capacity
FROM months m JOIN intervals i ON i.start_month <= m.month AND m.month <= i.end_month
JOIN inventory v ON v.plant_id = i.plant_id AND v.generator_id IS NOT DISTINCT FROM i.generator_id
JOIN plants p ON p.plant_id = i.plant_id
WHERE i.status IN ('OP', 'SB')
GROUP BY m.month, p.state
"""

PLANT_CAPACITY_FACTOR_SQL = _with(*FULL, _active("2021-12-01")) + """,
net AS (
    SELECT plant_id, CAST(sum(net_generation) AS DECIMAL(24,2)) AS net FROM facts
    WHERE month >= DATE '2021-01-01' AND month < DATE '2022-01-01'
    GROUP BY plant_id HAVING sum(net_generation) IS NOT NULL
),
cap AS (SELECT plant_id, CAST(sum(nameplate_mw) AS DECIMAL(16,2)) AS capacity FROM active GROUP BY plant_id)
SELECT n.plant_id, n.net, c.capacity, CAST(n.net AS DOUBLE) / (CAST(c.capacity AS DOUBLE) * 8760) AS capacity_factor
FROM net n JOIN cap c USING (plant_id) WHERE c.capacity > 0
"""

COUNTY_NAME_VARIANTS_SQL = _with(*BASE) + """,
sp AS (
    SELECT state, county, strip_accents(lower(county)) AS k, count(*) AS rows,
           min((period, response_id, pos)) AS first_order
    FROM valid_gen WHERE county IS NOT NULL GROUP BY state, county
),
grp AS (
    SELECT state, k, count(*) AS spellings, arg_min(county, first_order) AS kept FROM sp GROUP BY state, k
)
SELECT sp.state, sp.county AS spelling, grp.kept, sp.rows
FROM sp JOIN grp ON grp.state IS NOT DISTINCT FROM sp.state AND grp.k = sp.k
WHERE grp.spellings > 1
"""

ENTITY_NAME_CONFLICTS_SQL = _with(*BASE) + """,
pairs AS (
    SELECT entity_id, entity_name, count(*) AS rows FROM valid_gen
    WHERE entity_id IS NOT NULL AND entity_name IS NOT NULL GROUP BY entity_id, entity_name
)
SELECT 'id_many_names' AS kind, entity_id, entity_name, rows FROM pairs
WHERE entity_id IN (SELECT entity_id FROM pairs GROUP BY entity_id HAVING count(*) > 1)
UNION ALL
SELECT 'name_many_ids', entity_id, entity_name, rows FROM pairs
WHERE strip_accents(lower(entity_name)) IN (
    SELECT strip_accents(lower(entity_name)) FROM pairs GROUP BY 1 HAVING count(DISTINCT entity_id) > 1)
"""

FROZEN_ATTRIBUTE_DRIFT_SQL = _with(*BASE) + """,
long_rows AS (
    SELECT plant_id, generator_id, period, response_id, pos, 'nameplate' AS attribute, trim(nameplate_text) AS value
    FROM valid_gen
    UNION ALL SELECT plant_id, generator_id, period, response_id, pos, 'fuel', trim(fuel) FROM valid_gen
    UNION ALL SELECT plant_id, generator_id, period, response_id, pos, 'entity', trim(entity_text) FROM valid_gen
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, generator_id, attribute
                                 ORDER BY period, response_id, pos) AS rn,
           first_value(value) OVER (PARTITION BY plant_id, generator_id, attribute
                                    ORDER BY period, response_id, pos) AS first_v,
           last_value(value) OVER (PARTITION BY plant_id, generator_id, attribute
                                   ORDER BY period, response_id, pos
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS last_v
    FROM long_rows
)
SELECT plant_id, generator_id, attribute, any_value(first_v) AS first_value, any_value(last_v) AS last_value,
       count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM first_v) AS changed_rows
FROM ranked GROUP BY plant_id, generator_id, attribute
HAVING count(*) FILTER (WHERE rn > 1 AND value IS DISTINCT FROM first_v) > 0
"""

ATLAS_COORDINATE_CONFLICTS_SQL = """
WITH a AS (
    SELECT TRY_CAST(trim(plant_code) AS BIGINT) AS plant_code,
           coalesce(CAST(TRY_CAST(latitude AS DECIMAL(9,6)) AS VARCHAR), '~') || '|' ||
           coalesce(CAST(TRY_CAST(longitude AS DECIMAL(9,6)) AS VARCHAR), '~') AS xy,
           lower(CASE WHEN trim(county) IN ('', 'NA') THEN NULL ELSE trim(county) END) AS c,
           lower(CASE WHEN trim(state) IN ('', 'NA') THEN NULL ELSE trim(state) END) AS s
    FROM plant_atlas
)
SELECT plant_code, count(*) AS rows, count(DISTINCT xy) > 1 AS coords_differ,
       count(DISTINCT coalesce(c, '~null~')) > 1 AS county_differs,
       count(DISTINCT coalesce(s, '~null~')) > 1 AS state_differs
FROM a WHERE plant_code IS NOT NULL GROUP BY plant_code HAVING count(*) > 1
"""

GENERATOR_MONTH_STATUS_SQL = _with(*FULL) + """
SELECT i.plant_id, i.generator_id, CAST(m.month AS DATE) AS month, i.status,
       EXISTS (SELECT 1 FROM gen_month g WHERE g.plant_id = i.plant_id AND g.generator_id IS NOT DISTINCT FROM i.generator_id
               AND g.month = CAST(m.month AS DATE)) AS reported
FROM intervals i, LATERAL (SELECT unnest(generate_series(i.start_month, i.end_month, INTERVAL 1 MONTH)) AS month) m
"""

TECHNOLOGY_TRENDS_SQL = _with(*FULL) + """,
fleet AS (
    SELECT y.year, g.technology, coalesce(g.nameplate_mw, 0) AS mw, date_diff('month', g.first_operating_month, make_date(y.year, 12, 1)) AS age
    FROM (SELECT unnest(range(1990, 2040)) AS year) y
    JOIN intervals i ON make_date(y.year, 12, 1) BETWEEN i.start_month AND i.end_month AND i.status IN ('OP', 'SB')
    JOIN inventory g ON g.plant_id = i.plant_id AND g.generator_id IS NOT DISTINCT FROM i.generator_id
),
per AS (
    SELECT year, technology, count(*) AS generators, CAST(sum(mw) AS DECIMAL(16,2)) AS capacity, avg(age) / 12 AS mean_age
    FROM fleet GROUP BY year, technology
)
SELECT CAST(year AS INTEGER) AS year, technology, generators, capacity,
       CAST(capacity AS DOUBLE) * 100 / nullif(CAST(sum(capacity) OVER (PARTITION BY year) AS DOUBLE), 0) AS share_pct, mean_age
FROM per
"""

OWNER_CONCENTRATION_SQL = _with(*FULL, _active()) + """,
owned AS (
    SELECT p.state, g.entity_id, sum(a.nameplate_mw) AS mw
    FROM active a JOIN inventory g ON g.plant_id = a.plant_id AND g.generator_id IS NOT DISTINCT FROM a.generator_id
    JOIN plants p ON p.plant_id = a.plant_id
    WHERE a.nameplate_mw > 0 GROUP BY p.state, g.entity_id
),
shares AS (SELECT *, CAST(mw AS DOUBLE) * 100 / CAST(sum(mw) OVER (PARTITION BY state) AS DOUBLE) AS pct FROM owned)
SELECT state, count(*) AS owners, CAST(sum(mw) AS DECIMAL(16,2)) AS capacity, first(entity_id ORDER BY mw DESC, entity_id) AS top_entity_id,
       max(pct) AS top_share_pct, sum(pct * pct) AS hhi
FROM shares GROUP BY state
"""

BACKFILL_BALANCING_AUTHORITIES_SQL = _with(*FULL) + """,
known AS (
    SELECT plant_id, generator_id, ba_code, period, response_id, pos FROM valid_gen
    WHERE ba_code IN (SELECT code FROM lookups WHERE dimension = 'balancing_authority')
),
own AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY period DESC, response_id DESC, pos DESC) = 1),
near AS (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY period DESC, response_id DESC, pos DESC) = 1)
SELECT i.plant_id, i.generator_id, coalesce(i.ba_code, own.ba_code, near.ba_code) AS ba_code,
       CASE WHEN i.ba_code IS NOT NULL THEN 'loaded' WHEN own.ba_code IS NOT NULL THEN 'generator'
            WHEN near.ba_code IS NOT NULL THEN 'plant' ELSE 'none' END AS source
FROM inventory i LEFT JOIN own ON own.plant_id = i.plant_id AND own.generator_id IS NOT DISTINCT FROM i.generator_id
LEFT JOIN near ON near.plant_id = i.plant_id
"""


def _megawatthours(value: str, unit: str) -> str:
    text = f"coalesce(lower(trim({unit})), 'megawatthours')"
    return (f"CAST(CASE {text} WHEN 'megawatthours' THEN {value} WHEN 'kilowatthours' THEN round(CAST({value} AS DECIMAL(20,5)) / 1000, 2) END"
            " AS DECIMAL(14,2))")


NORMALIZE_GENERATION_UNITS_SQL = _with(*BASE, PROD_CTE) + f"""
SELECT month, plant_id, fuel, {_megawatthours('net_generation', 'net_units')} AS net_mwh,
       {_megawatthours('gross_generation', 'gross_units')} AS gross_mwh
FROM facts
"""

GENERATOR_VERSIONS_SQL = _with(*FULL) + """,
kept AS (
    SELECT * FROM valid_gen QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id, period ORDER BY response_id, pos) = 1
),
known AS (
    SELECT plant_id, generator_id, period AS month, """ + ", ".join(
    f"coalesce(last_value({c} IGNORE NULLS) OVER sofar, first_value({c} IGNORE NULLS) OVER onward) AS {c}"
    for c in ("entity_id", "fuel", "technology", "ba_code", "nameplate_mw")) + """
    FROM kept WINDOW sofar AS (PARTITION BY plant_id, generator_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     onward AS (PARTITION BY plant_id, generator_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
marked AS (
    SELECT *, (lag(month) OVER w IS NULL OR entity_id IS DISTINCT FROM lag(entity_id) OVER w OR fuel IS DISTINCT FROM lag(fuel) OVER w
               OR technology IS DISTINCT FROM lag(technology) OVER w OR ba_code IS DISTINCT FROM lag(ba_code) OVER w
               OR nameplate_mw IS DISTINCT FROM lag(nameplate_mw) OVER w)::INT AS new
    FROM known WINDOW w AS (PARTITION BY plant_id, generator_id ORDER BY month)
),
numbered AS (SELECT *, CAST(sum(new) OVER (PARTITION BY plant_id, generator_id ORDER BY month) AS INTEGER) AS version FROM marked)
SELECT plant_id, generator_id, version, min(month) AS from_month, max(month) AS to_month, any_value(entity_id) AS entity_id, any_value(fuel) AS fuel,
       any_value(technology) AS technology, any_value(ba_code) AS ba_code, any_value(nameplate_mw) AS nameplate_mw
FROM numbered GROUP BY plant_id, generator_id, version
"""

RECOVER_REFUSED_GENERATORS_SQL = _with(*FULL) + """,
refused AS (SELECT plant_id, generator_id, reason FROM gen_judged WHERE reason IS NOT NULL),
owned AS (
    SELECT v.* EXCLUDE (entity_id), CASE WHEN i.entity_id IS NOT NULL THEN i.entity_id ELSE n.entity_id END AS owner
    FROM valid_gen v LEFT JOIN entities i ON i.entity_id = v.entity_id
    LEFT JOIN entities n ON strip_accents(lower(n.entity_name)) = strip_accents(lower(v.entity_name))
),
sound AS (
    SELECT * FROM owned
    WHERE owner IS NOT NULL AND NOT bad_capacity AND fuel IN (SELECT code FROM fuel_codes)
      AND technology IN (SELECT code FROM lookups WHERE dimension = 'technology') AND sector IN (SELECT code FROM lookups WHERE dimension = 'sector')
    QUALIFY row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY period, response_id, pos) = 1
)
SELECT r.plant_id, r.generator_id, r.reason, s.period AS from_month, s.owner AS entity_id, s.fuel, s.technology,
       CASE WHEN s.ba_code IN (SELECT code FROM lookups WHERE dimension = 'balancing_authority') THEN s.ba_code WHEN s.state = 'HI' THEN 'HECO' END AS ba_code,
       s.nameplate_mw, s.first_operating_month
FROM refused r LEFT JOIN sound s ON s.plant_id = r.plant_id AND s.generator_id IS NOT DISTINCT FROM r.generator_id
"""

RECONCILE_PLANT_ATLAS_SQL = _with(*FULL, _active()) + r""",
listed AS (
    SELECT TRY_CAST(trim(plant_code) AS BIGINT) AS plant_id, nullif(nullif(strip_accents(lower(trim(plant_name))), ''), 'na') AS name,
           nullif(nullif(strip_accents(lower(trim(state))), ''), 'na') AS state, county, TRY_CAST(total_mw AS DECIMAL(16,2)) AS atlas_mw
    FROM plant_atlas WHERE TRY_CAST(trim(plant_code) AS BIGINT) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY TRY_CAST(trim(plant_code) AS BIGINT) ORDER BY row_num) = 1
),
capacity AS (SELECT plant_id, CAST(sum(nameplate_mw) AS DECIMAL(16,2)) AS loaded_mw FROM active GROUP BY plant_id),
loaded AS (
    SELECT p.plant_id, strip_accents(lower(trim(p.name))) AS name, strip_accents(lower(trim(s.name))) AS state, p.county, c.loaded_mw
    FROM plants p LEFT JOIN lookups s ON s.dimension = 'state' AND s.code = p.state LEFT JOIN capacity c ON c.plant_id = p.plant_id
)
SELECT coalesce(l.plant_id, a.plant_id) AS plant_id, CASE WHEN a.plant_id IS NULL THEN 'loaded' WHEN l.plant_id IS NULL THEN 'atlas' ELSE 'both' END AS presence,
       l.name <> a.name AS name_differs, l.state <> a.state AS state_differs,
       CASE WHEN trim(l.county) NOT IN ('', 'NA') AND trim(a.county) NOT IN ('', 'NA')
            THEN regexp_replace(strip_accents(lower(trim(l.county))), '\s+county$', '') <> regexp_replace(strip_accents(lower(trim(a.county))), '\s+county$', '')
       END AS county_differs, a.atlas_mw, l.loaded_mw
FROM loaded l FULL JOIN listed a ON a.plant_id = l.plant_id
"""

CORRECT_COUNTY_NAMES_SQL = _with(*WAREHOUSE, ATLAS_ROWS_CTE) + r""",
listed AS (
    SELECT s.code AS state, regexp_replace(strip_accents(lower(a.county)), '\s+county$', '') AS k, first(a.county ORDER BY a.seq) AS county
    FROM atlas a JOIN lookups s ON s.dimension = 'state' AND lower(s.name) = lower(a.state_name)
    WHERE a.county IS NOT NULL GROUP BY ALL
),
named AS (SELECT plant_id, state, county AS stored_county, regexp_replace(strip_accents(lower(trim(county))), '\s+county$', '') AS k FROM plants),
near AS (
    SELECT n.state, n.k, l.county, levenshtein(n.k, l.k) AS edits FROM (SELECT DISTINCT state, k FROM named) n JOIN listed l ON l.state = n.state
    WHERE levenshtein(n.k, l.k) <= 2
    QUALIFY rank() OVER (PARTITION BY n.state, n.k ORDER BY levenshtein(n.k, l.k)) = 1
),
best AS (SELECT state, k, any_value(county) AS county, min(edits) AS edits FROM near GROUP BY state, k HAVING count(*) = 1)
SELECT n.plant_id, n.state, n.stored_county, CASE WHEN n.stored_county = 'NA' THEN 'NA' ELSE coalesce(b.county, n.stored_county) END AS county,
       CASE WHEN n.stored_county = 'NA' THEN 'missing' WHEN b.edits = 0 THEN 'listed' WHEN b.edits > 0 THEN 'typo' ELSE 'unknown' END AS outcome
FROM named n LEFT JOIN best b ON b.state = n.state AND b.k = n.k
"""

STATEMENTS: dict[str, str] = {
    "classify_responses": CLASSIFY_RESPONSES_SQL,
    "request_truncation_audit": REQUEST_TRUNCATION_AUDIT_SQL,
    "read_lookup_facets": READ_LOOKUP_FACETS_SQL,
    "read_plant_atlas": READ_PLANT_ATLAS_SQL,
    "read_fuel_taxonomy": READ_FUEL_TAXONOMY_SQL,
    "read_generator_feed": READ_GENERATOR_FEED_SQL,
    "read_production_feed": READ_PRODUCTION_FEED_SQL,
    "load_lookup_lists": LOAD_LOOKUP_LISTS_SQL,
    "categorize_fuel_taxonomy": CATEGORIZE_FUEL_TAXONOMY_SQL,
    "load_monthly_production": LOAD_MONTHLY_PRODUCTION_SQL,
    "production_load_rejects": PRODUCTION_LOAD_REJECTS_SQL,
    "production_only_plants": PRODUCTION_ONLY_PLANTS_SQL,
    "county_dimension": COUNTY_DIMENSION_SQL,
    "plant_dimension": PLANT_DIMENSION_SQL,
    "plants_missing_county": PLANTS_MISSING_COUNTY_SQL,
    "owner_entities": OWNER_ENTITIES_SQL,
    "load_generator_inventory": LOAD_GENERATOR_INVENTORY_SQL,
    "generator_load_rejects": GENERATOR_LOAD_REJECTS_SQL,
    "balancing_authority_fallbacks": BALANCING_AUTHORITY_FALLBACKS_SQL,
    "generator_status_intervals": GENERATOR_STATUS_INTERVALS_SQL,
    "active_generators": ACTIVE_GENERATORS_SQL,
    "saturated_plants": SATURATED_PLANTS_SQL,
    "repair_saturated_gross": REPAIR_SATURATED_GROSS_SQL,
    "attach_plant_coordinates": ATTACH_PLANT_COORDINATES_SQL,
    "county_backfill_misses": COUNTY_BACKFILL_MISSES_SQL,
    "backfill_counties_from_atlas": BACKFILL_COUNTIES_FROM_ATLAS_SQL,
    "backfill_counties_from_feed": BACKFILL_COUNTIES_FROM_FEED_SQL,
    "unit_audit": UNIT_AUDIT_SQL,
    "state_generation": STATE_GENERATION_SQL,
    "state_primary_fuel": STATE_PRIMARY_FUEL_SQL,
    "plants_using_fuel": PLANTS_USING_FUEL_SQL,
    "monthly_plant_production": MONTHLY_PLANT_PRODUCTION_SQL,
    "state_subcategory_generation": STATE_SUBCATEGORY_GENERATION_SQL,
    "county_generation": COUNTY_GENERATION_SQL,
    "monthly_subcategory_generation": MONTHLY_SUBCATEGORY_GENERATION_SQL,
    "yearly_subcategory_generation": YEARLY_SUBCATEGORY_GENERATION_SQL,
    "generators_started_per_year": GENERATORS_STARTED_PER_YEAR_SQL,
    "entity_capacity": ENTITY_CAPACITY_SQL,
    "top_plants_by_capacity": TOP_PLANTS_BY_CAPACITY_SQL,
    "capacity_by_subcategory": CAPACITY_BY_SUBCATEGORY_SQL,
    "balancing_authority_capacity": BALANCING_AUTHORITY_CAPACITY_SQL,
    "state_capacity_by_subcategory": STATE_CAPACITY_BY_SUBCATEGORY_SQL,
    "refetch_conflicts": REFETCH_CONFLICTS_SQL,
    "all_rows_reconciliation": ALL_ROWS_RECONCILIATION_SQL,
    "production_month_gaps": PRODUCTION_MONTH_GAPS_SQL,
    "generator_history_gaps": GENERATOR_HISTORY_GAPS_SQL,
    "plant_primary_fuel_changes": PLANT_PRIMARY_FUEL_CHANGES_SQL,
    "storage_net_by_state_year": STORAGE_NET_BY_STATE_YEAR_SQL,
    "state_generation_yoy": STATE_GENERATION_YOY_SQL,
    "state_generation_rollup": STATE_GENERATION_ROLLUP_SQL,
    "top_plants_per_state": TOP_PLANTS_PER_STATE_SQL,
    "status_transition_counts": STATUS_TRANSITION_COUNTS_SQL,
    "generator_status_months": GENERATOR_STATUS_MONTHS_SQL,
    "retired_generators": RETIRED_GENERATORS_SQL,
    "new_capacity_by_state_year": NEW_CAPACITY_BY_STATE_YEAR_SQL,
    "monthly_active_capacity": MONTHLY_ACTIVE_CAPACITY_SQL,
    "plant_capacity_factor": PLANT_CAPACITY_FACTOR_SQL,
    "county_name_variants": COUNTY_NAME_VARIANTS_SQL,
    "entity_name_conflicts": ENTITY_NAME_CONFLICTS_SQL,
    "frozen_attribute_drift": FROZEN_ATTRIBUTE_DRIFT_SQL,
    "atlas_coordinate_conflicts": ATLAS_COORDINATE_CONFLICTS_SQL,
    "generator_month_status": GENERATOR_MONTH_STATUS_SQL,
    "technology_trends": TECHNOLOGY_TRENDS_SQL,
    "owner_concentration": OWNER_CONCENTRATION_SQL,
    "backfill_balancing_authorities": BACKFILL_BALANCING_AUTHORITIES_SQL,
    "normalize_generation_units": NORMALIZE_GENERATION_UNITS_SQL,
    "correct_county_names": CORRECT_COUNTY_NAMES_SQL,
    "generator_versions": GENERATOR_VERSIONS_SQL,
    "recover_refused_generators": RECOVER_REFUSED_GENERATORS_SQL,
    "reconcile_plant_atlas": RECONCILE_PLANT_ATLAS_SQL,
}
