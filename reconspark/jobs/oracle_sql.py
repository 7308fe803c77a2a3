"""DuckDB fragments for the reference SQL that tests compare the jobs with.

Each job module states its reference query as a top-level constant built from
these fragments; tables are registered as DuckDB views under their own names.
The SQL deliberately uses other formulations than the Spark plans (full outer
joins instead of tagged unions, calendar spines instead of ``lead``).
"""

# Portal record fields and their JSON extraction type.
RECORD_JSON = (
    '[{"cutoff_date":"VARCHAR","entity_kind":"VARCHAR","entity_code":"VARCHAR",'
    '"entity_name":"VARCHAR","business_kind":"VARCHAR","business_subkind":"VARCHAR",'
    '"business_code":"VARCHAR","participation_kind":"VARCHAR"}]'
)


def whole(expr: str, upper: int, cast: str = "BIGINT") -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[0-9]+(\\.0+)?$') "
        f"AND try_cast(regexp_extract({expr}, '^([0-9]+)', 1) AS HUGEINT) BETWEEN 0 AND {upper} "
        f"THEN CAST(try_cast(regexp_extract({expr}, '^([0-9]+)', 1) AS HUGEINT) AS {cast}) END)"
    )


def in_range(expr: str, upper: int, cast: str = "INTEGER") -> str:
    return f"(CASE WHEN {expr} BETWEEN 0 AND {upper} THEN CAST({expr} AS {cast}) END)"


def lead_day(expr: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime(substr({expr}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


# One successful response per page, then one row per record with its position.
PAGES_CTE = """
pages AS (
    SELECT resource_id, period_start, period_end, page_offset,
           arg_min(body, fetched_at) FILTER (WHERE body IS NOT NULL) AS body
    FROM portal_pages WHERE http_status = 200
    GROUP BY resource_id, period_start, period_end, page_offset
),
page_arrays AS (
    SELECT resource_id, period_start, period_end, page_offset,
           CASE WHEN ltrim(body) LIKE '[%' THEN from_json(body, '""" + RECORD_JSON + """') END AS recs
    FROM pages
),
records AS (
    SELECT resource_id, period_start, period_end, page_offset,
           CAST(generate_subscripts(recs, 1) - 1 AS INTEGER) AS position,
           unnest(recs) AS r
    FROM page_arrays
),
rec AS (
    SELECT resource_id, period_start, period_end, page_offset, position,
           r.cutoff_date AS cutoff_date, r.entity_kind AS entity_kind, r.entity_code AS entity_code,
           r.entity_name AS entity_name, r.business_kind AS business_kind,
           r.business_subkind AS business_subkind, r.business_code AS business_code,
           r.participation_kind AS participation_kind
    FROM records
)"""

PUBLISHED_CTE = PAGES_CTE + """,
pub AS (
    SELECT resource_id,
           """ + lead_day("cutoff_date") + """ AS cut_date,
           """ + whole("entity_kind", 65535, "INTEGER") + """ AS entity_type,
           """ + whole("entity_code", 65535, "INTEGER") + """ AS entity_code,
           """ + whole("business_kind", 65535, "INTEGER") + """ AS business_type,
           """ + whole("business_subkind", 65535, "INTEGER") + """ AS business_subtype,
           """ + whole("business_code", 4294967295, "BIGINT") + """ AS business_id,
           """ + whole("participation_kind", 65535, "INTEGER") + """ AS participation_type
    FROM rec
),
pub_kept AS (SELECT * FROM pub WHERE cut_date IS NOT NULL AND business_id IS NOT NULL)"""

SOURCE_CTE = """
src AS (
    SELECT CAST(cut_date AS DATE) AS cut_date,
           """ + in_range("entity_type", 65535) + """ AS entity_type,
           """ + in_range("entity_code", 65535) + """ AS entity_code,
           """ + in_range("business_type", 65535) + """ AS business_type,
           business_type_name,
           """ + in_range("business_subtype", 65535) + """ AS business_subtype,
           """ + in_range("state", 65535) + """ AS state,
           """ + in_range("closed", 65535) + """ AS closed,
           valid_until,
           """ + in_range("business_id", 4294967295, "BIGINT") + """ AS business_id,
           """ + in_range("participation_type", 65535) + """ AS participation_type,
           loaded_at
    FROM trust_reports
),
src_kept AS (SELECT * FROM src WHERE cut_date IS NOT NULL AND business_id IS NOT NULL)"""

BOTH_CTE = "WITH " + SOURCE_CTE + "," + PUBLISHED_CTE

# Full outer join of the two sides' counts, with the four statuses.
RECON_CTE = BOTH_CTE + """,
sc AS (SELECT cut_date, business_id, count(*) AS n FROM src_kept GROUP BY ALL),
pc AS (SELECT cut_date, business_id, count(*) AS n FROM pub_kept GROUP BY ALL),
recon AS (
    SELECT coalesce(sc.cut_date, pc.cut_date) AS cut_date,
           coalesce(sc.business_id, pc.business_id) AS business_id,
           CAST(coalesce(sc.n, 0) AS BIGINT) AS n_source,
           CAST(coalesce(pc.n, 0) AS BIGINT) AS n_published,
           CAST(coalesce(sc.n, 0) - coalesce(pc.n, 0) AS BIGINT) AS difference,
           CASE WHEN coalesce(pc.n, 0) = 0 THEN 'missing_in_published'
                WHEN coalesce(sc.n, 0) = 0 THEN 'missing_in_source'
                WHEN sc.n = pc.n THEN 'match' ELSE 'count_mismatch' END AS status
    FROM sc FULL OUTER JOIN pc ON sc.cut_date = pc.cut_date AND sc.business_id = pc.business_id
)"""

SOURCE_DETAIL_COLUMNS = (
    "s.cut_date, s.entity_type, s.entity_code, s.business_type, s.business_type_name, "
    "s.business_subtype, s.state, s.closed, s.valid_until, s.business_id, s.participation_type, "
    "CAST(s.cut_date - DATE '1899-12-30' AS INTEGER) AS date_serial"
)
PUBLISHED_DETAIL_COLUMNS = (
    "p.cut_date, p.entity_type, p.entity_code, p.business_type, p.business_subtype, "
    "p.business_id, p.participation_type, CAST(p.cut_date - DATE '1899-12-30' AS INTEGER) AS date_serial"
)
