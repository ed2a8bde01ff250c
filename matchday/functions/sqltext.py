"""Shared fragments of the DuckDB reference SQL that states what several queries return.

The reference SQL is written independently of the Spark operators, in plain relational form,
so that tests can compare the two. These helpers only assemble text.
"""

from __future__ import annotations


def pct_sql(n: str, d: str, scale: int) -> str:
    """``100 * n / d`` rounded half-up to ``scale`` decimals in integers; NULL when ``d`` is 0."""
    f = 2 * 100 * 10**scale
    return f"(((CAST({n} AS BIGINT) * {f} + CAST({d} AS BIGINT)) // (2 * NULLIF(CAST({d} AS BIGINT), 0)))::DOUBLE / {10**scale})"


#: RE2 grammar of a valid datetime text (year 0000 is excluded separately).
DATETIME_RE2 = (
    r"\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?"
)


def scrub_sql(raw: str) -> str:
    """The scrubbed text of ``raw``: U+00A0 to space, outer spaces trimmed, blanks and zero-dates NULL."""
    d = f"trim(replace({raw}, chr(160), ' '), ' ')"
    return f"(CASE WHEN {raw} IS NULL OR starts_with({raw}, '0000-00-00') OR {d} = '' THEN NULL ELSE {d} END)"


def clean_cte_sql(source: str, raw: str, prefix: str = "c") -> str:
    """CTEs ending in ``{prefix}_best(_rid, ts, b)``: the clean time and branch (1-5) per source row.

    ``source`` must be a CTE with a unique ``_rid`` column. Each branch's text is a candidate
    row; the valid candidate with the smallest branch number wins.
    """
    d = f"{prefix}_s.d"
    return f"""
{prefix}_s AS (SELECT _rid, {scrub_sql(raw)} AS d FROM {source}),
{prefix}_c AS (
  SELECT _rid, 1 AS b, CASE WHEN regexp_matches({d}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} ') THEN {d} END AS t FROM {prefix}_s
  UNION ALL SELECT _rid, 2, CASE WHEN contains({d}, 'T') AND ends_with({d}, 'Z') THEN replace(replace({d}, 'T', ' '), 'Z', '') END FROM {prefix}_s
  UNION ALL SELECT _rid, 3, CASE WHEN regexp_matches({d}, 'T.*\\+') THEN replace(split_part({d}, '+', 1), 'T', ' ') END FROM {prefix}_s
  UNION ALL SELECT _rid, 4, CASE WHEN regexp_matches({d}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}')
      THEN substr({d}, 7, 4) || '-' || substr({d}, 4, 2) || '-' || substr({d}, 1, 2) || ' ' || substr({d}, 12) END FROM {prefix}_s
  UNION ALL SELECT _rid, 5, CASE WHEN length({d}) = 16 THEN {d} || ':00' END FROM {prefix}_s
),
{prefix}_v AS (
  SELECT _rid, b, t FROM (
    SELECT _rid, b, regexp_replace(rtrim(t, ' '), ' +(Z|[+-]\\d{{2}}:\\d{{2}})$', '\\1') AS t FROM {prefix}_c
  ) WHERE t IS NOT NULL AND regexp_full_match(t, '{DATETIME_RE2}') AND substr(t, 1, 4) <> '0000'
),
{prefix}_p AS (
  SELECT _rid, b,
    CAST(make_date(CAST(substr(t, 1, 4) AS INT), CAST(substr(t, 6, 2) AS INT), 1) + (CAST(substr(t, 9, 2) AS INT) - 1) AS TIMESTAMP)
    + to_hours(CAST(COALESCE(NULLIF(regexp_extract(t, '^.{{10}}[ T](\\d{{2}}):(\\d{{2}})', 1), ''), '0') AS INT))
    + to_minutes(CAST(COALESCE(NULLIF(regexp_extract(t, '^.{{10}}[ T](\\d{{2}}):(\\d{{2}})', 2), ''), '0') AS INT))
    + to_seconds(CAST(COALESCE(NULLIF(regexp_extract(t, '^.{{10}}[ T]\\d{{2}}:\\d{{2}}:(\\d{{2}})', 1), ''), '0') AS INT))
    - CASE regexp_extract(t, '([+-])(\\d{{2}}):(\\d{{2}})$', 1)
        WHEN '+' THEN to_minutes(CAST(regexp_extract(t, '([+-])(\\d{{2}}):(\\d{{2}})$', 2) AS INT) * 60
                                 + CAST(regexp_extract(t, '([+-])(\\d{{2}}):(\\d{{2}})$', 3) AS INT))
        WHEN '-' THEN -to_minutes(CAST(regexp_extract(t, '([+-])(\\d{{2}}):(\\d{{2}})$', 2) AS INT) * 60
                                  + CAST(regexp_extract(t, '([+-])(\\d{{2}}):(\\d{{2}})$', 3) AS INT))
        ELSE to_minutes(0) END AS ts
  FROM {prefix}_v
),
{prefix}_best AS (SELECT _rid, arg_min(ts, b) AS ts, min(b) AS b FROM {prefix}_p GROUP BY _rid)"""


def label_key_sql(label: str) -> str:
    """Outer U+0020 spaces removed and ASCII a-z upper-cased; every other character kept."""
    return f"translate(trim({label}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def category_sql(label: str) -> str:
    """The category of a raw label by the synonym keys; Unmapped otherwise."""
    k = label_key_sql(label)
    return (
        f"(CASE WHEN {k} IN ('ADULT', 'VOLWASSENE', 'ADULTE') THEN 'Adult' "
        f"WHEN {k} IN ('YOUTH', 'JEUGD', 'JEUNE') THEN 'Youth' "
        f"WHEN {k} IN ('SENIOR', 'SENIOREN') THEN 'Senior' "
        f"WHEN {k} IN ('INVITATION', 'UITNODIGING') THEN 'Invitation' ELSE 'Unmapped' END)"
    )


def status_label_sql(status: str) -> str:
    return f"(CASE WHEN {status} IS NULL THEN 'unclassified' WHEN {status} = 1 THEN 'live' WHEN {status} = 2 THEN 'cancelled' ELSE 'other' END)"


def hash_sql(expr: str) -> str:
    """First 8 hex digits of md5(expr) as an integer."""
    return f"CAST(('0x' || substr(md5({expr}), 1, 8)) AS BIGINT)"
