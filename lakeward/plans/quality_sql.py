"""Reference SQL (DuckDB dialect) for the bronze quality jobs in :mod:`lakeward.plans.quality`.

The statements state each job's result directly over the ``bronze_cases``
table, with an exact per-column profile instead of sketches, and serve as
the tests' second opinion.
"""

from __future__ import annotations

# Text columns of the bronze table, sorted by name, and its integer ingest-date columns.
BRONZE_TEXT = ["active", "area_code", "area_name", "confirmed", "country", "deaths", "fatality_ratio",
               "incidence_rate", "lat", "lon", "note", "parent_area", "recovered", "report_date",
               "tests_done", "updated_at"]
BRONZE_INTS = ["year", "month", "day"]
INTEGRAL_RE = "[+-]?[0-9]+"
FRACTIONAL_RE = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _long(source: str, extra: str = "") -> str:
    parts = [f"SELECT '{c}' AS \"column\", CAST(\"{c}\" AS VARCHAR) AS v, {str(c in BRONZE_TEXT).upper()} AS is_text"
             f"{extra} FROM {source}" for c in BRONZE_TEXT + BRONZE_INTS]
    return "\n  UNION ALL ".join(parts)


_CLASS = (f"CASE WHEN v IS NULL THEN 'null' WHEN regexp_full_match(v, '{INTEGRAL_RE}') THEN 'integral' "
          f"WHEN regexp_full_match(v, '{FRACTIONAL_RE}') THEN 'fractional' "
          "WHEN v IN ('true', 'false') THEN 'boolean' ELSE 'string' END")
_READING = ("CASE WHEN NOT is_text THEN CAST(v AS DOUBLE) "
            "WHEN k IN ('integral', 'fractional') THEN TRY_CAST(v AS DOUBLE) END")
_FLOOR2 = "CAST(floor(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)) * 100) / 100 AS DOUBLE)"
_BOUND = _FLOOR2.format(x="greatest(0.0, {p} - 1.96 * sqrt({p} * (1 - {p}) / {n}))")


def profile_cte(source: str, group: str = "") -> str:
    """CTEs l (long values), c (classes), d (profile with detected type), h (histogram), hs, dh."""
    g = f"{group}, " if group else ""
    extra = f", {group}" if group else ""
    return f"""
l AS ({_long(source, extra)}),
c AS (SELECT *, {_CLASS} AS k, {_READING} AS r FROM l),
p AS (SELECT {g}"column", bool_and(is_text) AS is_text, count(*) AS n, count(v) AS nn,
             count(*) FILTER (WHERE k = 'integral') AS ni, count(*) FILTER (WHERE k = 'fractional') AS nf,
             count(*) FILTER (WHERE k = 'boolean') AS nb, count(*) FILTER (WHERE k = 'string') AS ns,
             count(r) AS rc, min(r) AS rmin, max(r) AS rmax, avg(r) AS ravg, sum(r) AS rsum,
             stddev_pop(r) AS rsd, count(*) FILTER (WHERE r >= 0) AS rnn
      FROM c GROUP BY ALL),
d AS (SELECT *, nn / n AS completeness,
             CASE WHEN NOT is_text THEN 'Integral' WHEN nn = 0 THEN 'Unknown' WHEN ns > 0 THEN 'String'
                  WHEN nb > 0 AND ni + nf > 0 THEN 'String' WHEN nb > 0 THEN 'Boolean'
                  WHEN nf > 0 THEN 'Fractional' ELSE 'Integral' END AS detected
      FROM p),
h AS (SELECT {g}"column", v, count(*) AS cnt FROM l GROUP BY ALL),
hs AS (SELECT {g}"column", count(v) AS distinct_values,
              count(*) FILTER (WHERE v IS NOT NULL AND cnt = 1) AS singletons,
              coalesce(sum(cnt) FILTER (WHERE v IS NULL), 0) AS null_rows
       FROM h GROUP BY ALL),
dh AS (SELECT * FROM d JOIN hs USING ({g}"column"))"""


def suggestions_cte(source: str, group: str = "") -> str:
    """profile_cte plus s: one row per fired rule with rule, bound, data_type, vals, metric."""
    g = f"{group}, " if group else ""
    gj = f"{group}, " if group else ""
    bound_p = _BOUND.format(p="completeness", n="n")
    return profile_cte(source, group) + f""",
cat AS (SELECT * FROM dh WHERE detected = 'String' AND distinct_values <= 120 AND distinct_values > 0),
ranked AS (
  SELECT h.*, cat.nn, sum(cnt) OVER (PARTITION BY {gj.replace(', ', ', h.') if group else ''}h."column"
                                     ORDER BY cnt DESC, v ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - cnt
         AS before
  FROM h JOIN cat USING ({g}"column") WHERE h.v IS NOT NULL AND cat.singletons * 5 <= cat.distinct_values * 2),
tops AS (SELECT {g}"column", list_sort(list(v) FILTER (WHERE before * 10 < nn * 9)) AS top,
                count(*) FILTER (WHERE before * 10 < nn * 9) AS top_n,
                coalesce(sum(cnt) FILTER (WHERE before * 10 < nn * 9), 0) AS top_rows, count(*) AS all_n
         FROM ranked GROUP BY ALL),
frac AS (SELECT dh.*, tops.top, (dh.null_rows + tops.top_rows) / dh.n AS fp
         FROM dh JOIN tops USING ({g}"column") WHERE tops.top_n < tops.all_n),
vals AS (SELECT {g}"column", list_sort(list(v)) AS vals FROM h WHERE v IS NOT NULL GROUP BY ALL),
s AS (
  SELECT {g}"column", 'complete' AS rule, 0 AS rule_order, NULL::DOUBLE AS bound, NULL::VARCHAR AS data_type,
         NULL::VARCHAR[] AS vals, completeness AS metric FROM d WHERE n > 0 AND nn = n
  UNION ALL
  SELECT {g}"column", 'retain_completeness', 1, {bound_p}, NULL, NULL, completeness
  FROM d WHERE n > 0 AND completeness > 0.2 AND completeness < 1
  UNION ALL
  SELECT {g}"column", 'retain_type', 2, NULL, detected, NULL, 1.0
  FROM d WHERE is_text AND detected IN ('Integral', 'Fractional', 'Boolean')
  UNION ALL
  SELECT {g}"column", 'categorical_range', 3, NULL, NULL, vals.vals, 1.0
  FROM cat JOIN vals USING ({g}"column") WHERE cat.singletons * 10 <= cat.distinct_values
  UNION ALL
  SELECT {g}"column", 'fractional_categorical_range', 4, {_BOUND.format(p='fp', n='n')}, NULL, top, fp FROM frac
  UNION ALL
  SELECT {g}"column", 'non_negative', 5, NULL, NULL, NULL, 1.0
  FROM d WHERE (NOT is_text OR detected IN ('Integral', 'Fractional')) AND rc > 0 AND rmin >= 0
)"""


COLUMN_COMPLETENESS_SQL = "WITH " + profile_cte("bronze_cases") + """
SELECT "column", nn AS non_null, completeness FROM d"""

DATA_TYPE_DISTRIBUTION_SQL = "WITH " + profile_cte("bronze_cases") + """
SELECT "column", n - nn AS n_null, ni AS n_integral, nf AS n_fractional, nb AS n_boolean, ns AS n_string,
       detected AS detected_type
FROM d WHERE is_text"""

NUMERIC_SUMMARY_SQL = "WITH " + profile_cte("bronze_cases") + """
SELECT "column", rc AS count, rmin AS min, rmax AS max, ravg AS mean, rsum AS sum, rsd AS stddev FROM d
WHERE "column" IN ('confirmed', 'deaths', 'recovered', 'active', 'tests_done', 'incidence_rate',
                   'fatality_ratio', 'lat', 'lon', 'year', 'month', 'day')"""

VALUE_HISTOGRAMS_SQL = "WITH " + profile_cte("bronze_cases") + """
SELECT h."column", h.v AS value, h.cnt AS count, h.cnt / dh.n AS ratio
FROM h JOIN dh USING ("column") WHERE dh.distinct_values <= 120"""

_DISTINCT_PARTS = "\nUNION ALL ".join(
    f"SELECT '{c}' AS columns, count(\"{c}\") AS \"rows\", count(DISTINCT \"{c}\") AS \"distinct\" FROM bronze_cases"
    for c in BRONZE_TEXT)
COLUMN_DISTINCTNESS_SQL = f"""
WITH parts AS (
{_DISTINCT_PARTS}
UNION ALL
SELECT 'area_code,report_date', (SELECT count(*) FROM bronze_cases WHERE area_code IS NOT NULL OR report_date IS NOT NULL),
       (SELECT count(*) FROM (SELECT DISTINCT area_code, report_date FROM bronze_cases
                              WHERE area_code IS NOT NULL OR report_date IS NOT NULL)))
SELECT columns, "rows", "distinct", CASE WHEN "rows" = 0 THEN NULL ELSE "distinct" / "rows" END AS distinctness
FROM parts"""

_NUM = "CASE WHEN regexp_full_match({c}, '" + FRACTIONAL_RE + "') THEN TRY_CAST({c} AS DOUBLE) END"
PREDICATE_COMPLIANCE_SQL = f"""
WITH b AS (SELECT *, {_NUM.format(c='confirmed')} AS cn, {_NUM.format(c='deaths')} AS dn FROM bronze_cases),
a AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE confirmed IS NULL OR cn >= 0) AS p1,
             count(*) FILTER (WHERE country IS NULL OR country IN ('Arvenia', 'Bostrel', 'Calimar', 'Dunesk',
                                                                     'Estoria', 'Fenwald')) AS p2,
             count(*) FILTER (WHERE dn <= cn) AS p3
      FROM b)
SELECT 'confirmed_non_negative' AS name, p1 AS complying, p1 / n AS compliance FROM a
UNION ALL SELECT 'country_known', p2, p2 / n FROM a
UNION ALL SELECT 'deaths_within_confirmed', p3, p3 / n FROM a"""

SUGGEST_CONSTRAINTS_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column", rule, bound, data_type, vals AS "values" FROM s"""

SUGGEST_COMPLETE_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column" FROM s WHERE rule = 'complete'"""

SUGGEST_RETAIN_COMPLETENESS_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column", metric AS completeness, bound FROM s WHERE rule = 'retain_completeness'"""

SUGGEST_RETAIN_TYPE_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column", data_type FROM s WHERE rule = 'retain_type'"""

SUGGEST_CATEGORICAL_RANGE_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column", vals AS allowed_values FROM s WHERE rule = 'categorical_range'"""

SUGGEST_FRACTIONAL_CATEGORICAL_RANGE_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column", vals AS top_values, metric AS compliance, bound FROM s WHERE rule = 'fractional_categorical_range'"""

SUGGEST_NON_NEGATIVE_SQL = "WITH " + suggestions_cte("bronze_cases") + """
SELECT "column" FROM s WHERE rule = 'non_negative'"""


def _metric_sql(group_select: str = "", group_by: str = "") -> str:
    return f"""
m AS (
  SELECT {group_select}s."column", s.rule, s.bound,
    CASE
      WHEN s.rule IN ('complete', 'retain_completeness') THEN count(f.v) / count(*)
      WHEN s.rule = 'retain_type' THEN
        CASE WHEN count(f.v) = 0 THEN NULL ELSE count(*) FILTER (WHERE f.v IS NOT NULL AND (
          (s.data_type = 'Integral' AND f.k = 'integral') OR
          (s.data_type = 'Fractional' AND f.k IN ('integral', 'fractional')) OR
          (s.data_type = 'Boolean' AND f.k = 'boolean'))) / count(f.v) END
      WHEN s.rule IN ('categorical_range', 'fractional_categorical_range') THEN
        count(*) FILTER (WHERE f.v IS NULL OR list_contains(s.vals, f.v)) / count(*)
      ELSE count(*) FILTER (WHERE f.v IS NULL OR f.r >= 0) / count(*)
    END AS metric
  FROM s JOIN full_c f ON f."column" = s."column"
  GROUP BY {group_by}s."column", s.rule, s.bound),
st AS (SELECT *, CASE WHEN metric IS NOT NULL AND (
                   (rule IN ('retain_completeness', 'fractional_categorical_range') AND metric >= bound)
                   OR (rule NOT IN ('retain_completeness', 'fractional_categorical_range') AND metric = 1))
                 THEN 'Success' ELSE 'Failure' END AS constraint_status FROM m)"""


_FULL_C = f"""full_l AS ({_long('bronze_cases', ', year AS y, month AS mo, day AS dd')}),
full_c AS (SELECT *, {_CLASS} AS k, {_READING} AS r FROM full_l)"""

VERIFY_CONSTRAINTS_SQL = "WITH " + suggestions_cte("(SELECT * FROM bronze_cases WHERE month <= 6)") + ",\n" \
    + _FULL_C + "," + _metric_sql() + """
SELECT "column", rule, metric, constraint_status,
       CASE WHEN bool_or(constraint_status = 'Failure') OVER () THEN 'Error' ELSE 'Success' END AS check_status
FROM st"""

VERIFY_NEW_PARTITIONS_SQL = "WITH " + suggestions_cte("(SELECT * FROM bronze_cases WHERE month <= 6)") + ",\n" \
    + _FULL_C.replace("FROM full_l)", "FROM full_l WHERE mo >= 7)") + "," \
    + _metric_sql("f.y AS year, f.mo AS month, f.dd AS day, ", "f.y, f.mo, f.dd, ") + """
SELECT year, month, day, "column", rule, metric, constraint_status FROM st"""

ANALYZE_METRICS_SQL = "WITH " + suggestions_cte("bronze_cases") + ",\n" + _FULL_C + "," + _metric_sql() + """
SELECT DISTINCT 'Column' AS entity,
       CASE rule WHEN 'categorical_range' THEN "column" || ' contained in'
                 WHEN 'fractional_categorical_range' THEN "column" || ' contained in top values'
                 WHEN 'non_negative' THEN "column" || ' is non-negative' ELSE "column" END AS instance,
       CASE WHEN rule IN ('complete', 'retain_completeness') THEN 'Completeness'
            WHEN rule = 'retain_type' THEN 'DataType' ELSE 'Compliance' END AS name,
       metric AS value
FROM st WHERE metric IS NOT NULL
UNION ALL
SELECT 'Dataset', '*', 'Size', count(*) FROM bronze_cases"""


# Stored enabled constraints of the newest epi/surveillance/dailycases suggestion run, verified on bronze_cases.
_STR = '"((?:[^"\\\\]|\\\\.)*)"'
QUALITY_RUN_WITH_STORED_CHECKS_SQL = f"""
WITH runs AS (
  SELECT *, CAST(year AS BIGINT) * 100000000 + CAST(month AS BIGINT) * 1000000 + CAST(day AS BIGINT) * 10000
            + CAST(hour AS BIGINT) * 100 + CAST("min" AS BIGINT) AS run_no
  FROM suggestion_history WHERE team = 'epi' AND dataset = 'surveillance' AND "table" = 'dailycases'),
stored AS (
  SELECT DISTINCT suggestion_hash_key, constraint_code FROM runs
  WHERE run_no = (SELECT max(run_no) FROM runs) AND enable = 'Y'),
parsed AS (
  SELECT *,
    regexp_replace(regexp_extract(constraint_code, '^\\.\\w+\\({_STR}', 1), '\\\\(.)', '\\1', 'g') AS col,
    CASE WHEN constraint_code LIKE '.isComplete(%' THEN 'complete'
         WHEN constraint_code LIKE '.hasCompleteness(%' THEN 'retain_completeness'
         WHEN constraint_code LIKE '.hasDataType(%' THEN 'retain_type'
         WHEN constraint_code LIKE '.isNonNegative(%' THEN 'non_negative'
         WHEN constraint_code LIKE '.isContainedIn(%' THEN 'range' END AS rule,
    TRY_CAST(NULLIF(regexp_extract(constraint_code, '_ >= ([0-9.eE+-]+)', 1), '') AS DOUBLE) AS bound,
    regexp_extract(constraint_code, 'ConstrainableDataTypes\\.(\\w+)', 1) AS dtype,
    list_transform(list_slice(regexp_extract_all(regexp_replace(constraint_code, '_ >= .*$', ''), '{_STR}', 1), 2, NULL),
                   lambda x: regexp_replace(x, '\\\\(.)', '\\1', 'g')) AS vals
  FROM stored),
{_FULL_C},
m AS (
  SELECT p.suggestion_hash_key, p.constraint_code, p.col, p.rule, p.bound,
    CASE
      WHEN p.rule IN ('complete', 'retain_completeness') THEN count(f.v) / count(*)
      WHEN p.rule = 'retain_type' THEN CASE WHEN count(f.v) = 0 THEN NULL ELSE count(*) FILTER (WHERE f.v IS NOT NULL AND (
          (p.dtype = 'Integral' AND f.k = 'integral') OR (p.dtype = 'Fractional' AND f.k IN ('integral', 'fractional'))
          OR (p.dtype = 'Boolean' AND f.k = 'boolean'))) / count(f.v) END
      WHEN p.rule = 'range' THEN count(*) FILTER (WHERE f.v IS NULL OR list_contains(p.vals, f.v)) / count(*)
      ELSE count(*) FILTER (WHERE f.v IS NULL OR f.r >= 0) / count(*)
    END AS metric
  FROM parsed p JOIN full_c f ON f."column" = p.col
  GROUP BY p.suggestion_hash_key, p.constraint_code, p.col, p.rule, p.bound)
SELECT p.suggestion_hash_key, p.constraint_code, p.col AS "column", m.metric,
  CASE WHEN m.metric IS NOT NULL AND (
         (p.rule IN ('retain_completeness') OR (p.rule = 'range' AND p.bound IS NOT NULL)) AND m.metric >= p.bound
         OR NOT (p.rule IN ('retain_completeness') OR (p.rule = 'range' AND p.bound IS NOT NULL)) AND m.metric = 1)
       THEN 'Success' ELSE 'Failure' END AS constraint_status
FROM parsed p LEFT JOIN m USING (suggestion_hash_key, constraint_code)
"""

_SCALA = "'\"' || replace(replace({x}, '\\', '\\\\'), '\"', '\\\"') || '\"'"
_HINT = "', _ >= ' || printf('%.2f', bound) || ', Some(\"It should be above ' || printf('%.2f', bound) || '!\"))'"
_ARRAY = "'Array(' || array_to_string(list_transform(vals, lambda v: " + _SCALA.format(x="v") + "), ', ') || ')'"
_LISTED = "array_to_string(list_transform(vals, lambda v: '''' || v || ''''), ', ')"

# The numbered catalog of the bronze table's suggestions under identity epi/surveillance/dailycases.
SUGGESTION_CATALOG_SQL = "WITH " + suggestions_cte("bronze_cases") + f""",
t AS (SELECT *, {_SCALA.format(x='"column"')} AS c, '''' || "column" || '''' AS cq,
             row_number() OVER (ORDER BY "column" COLLATE "binary", rule_order) AS num FROM s)
SELECT "column",
  CASE rule
    WHEN 'complete' THEN cq || ' is not null'
    WHEN 'retain_completeness' THEN cq || ' has less than ' || CAST(CAST(round((1 - bound) * 100) AS INTEGER) AS VARCHAR)
                                     || '% missing values'
    WHEN 'retain_type' THEN cq || ' has type ' || data_type
    WHEN 'categorical_range' THEN cq || ' has value range ' || {_LISTED}
    WHEN 'fractional_categorical_range' THEN cq || ' has value range ' || {_LISTED} || ' for at least '
                                              || printf('%.1f', bound * 100) || '% of values'
    ELSE cq || ' has no negative values' END AS "constraint",
  CASE rule
    WHEN 'complete' THEN '.isComplete(' || c || ')'
    WHEN 'retain_completeness' THEN '.hasCompleteness(' || c || {_HINT}
    WHEN 'retain_type' THEN '.hasDataType(' || c || ', ConstrainableDataTypes.' || data_type || ')'
    WHEN 'categorical_range' THEN '.isContainedIn(' || c || ', ' || {_ARRAY} || ')'
    WHEN 'fractional_categorical_range' THEN '.isContainedIn(' || c || ', ' || {_ARRAY} || {_HINT}
    ELSE '.isNonNegative(' || c || ')' END AS constraint_code,
  '##epi##surveillance##dailycases##' || "column" || '##' || CAST(num AS VARCHAR) AS suggestion_hash_key,
  'Y' AS enable, 'epi-surveillance-dailycases' AS table_hash_key
FROM t"""


PROFILE_DRIFT_SQL = "WITH " + profile_cte("bronze_cases", "year, month") + """
SELECT year, month, "column", n AS "rows", nn AS non_null, completeness, detected,
       lag(completeness) OVER w AS previous_completeness, completeness - lag(completeness) OVER w AS completeness_change,
       lag(detected) OVER w AS previous_detected_type,
       CASE WHEN lag(detected) OVER w IS NULL THEN NULL ELSE detected <> lag(detected) OVER w END AS type_changed
FROM d WINDOW w AS (PARTITION BY "column" ORDER BY year, month)"""
