"""DuckDB equivalents of the deterministic heart exam queries that can be expressed in SQL."""

from collections.abc import Sequence

from tablewright.plans.heart.exams import (
    DOMAINS,
    FLAG_COLUMNS,
    MEASURE_COLUMNS,
    MODEL_FEATURES,
)
from tablewright.plans.sql_parts import (
    SUMMARY_STATS,
    QUARTILES,
    box_plots,
    cells,
    round_half_even_sql,
    histograms,
    numbers,
)

_SPARSE_COLUMNS = ("restwm", "exerwm", "restef", "exeref")
_CAPPED_FLAGS = ("fbs", "prop", "nitr", "pro", "diuretic")

ALL_EXAMS = f"SELECT * REPLACE ({numbers('trestbps', 'thaldur', 'thalach', 'oldpeak')}) FROM heart_exams"
_WITHOUT_TRAILERS = f"{ALL_EXAMS} QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY row_id DESC) > 2"


def impute_mode_sql(
    columns: Sequence[str], valid_predicate: str = "IS NOT NULL"
) -> str:
    """Build a select list over ``exams`` that replaces values failing ``valid_predicate`` with the mode of the rest."""
    mode_template = f"SELECT {{0}} FROM exams WHERE {{0}} {valid_predicate} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return ", ".join(
        f"if({name} {valid_predicate}, {name}, ({mode_template.format(name)})) AS {name}"
        for name in columns
    )


def impute_domain_sql(columns: Sequence[str]) -> str:
    return ", ".join(impute_mode_sql([name], f"IN {DOMAINS[name]}") for name in columns)


def impute_mean_sql(
    columns: Sequence[str],
    valid_predicate: str = "IS NOT NULL",
    mean_predicate: str = "IS NOT NULL",
) -> str:
    mean_queries = {
        name: f"SELECT avg({name}) FROM exams WHERE {name} {mean_predicate}"
        for name in columns
    }
    return ", ".join(
        f"if({name} {valid_predicate}, {name}, ({query})) AS {name}"
        for name, query in mean_queries.items()
    )


def _case_by_age(lower_bounds: Sequence[int], values: Sequence) -> str:
    """Build a CASE expression that maps ``age`` to its bin's value, given ascending inclusive lower bounds."""
    return f"CASE {' '.join(f'WHEN age >= {age} THEN {value!r}' for age, value in [*zip(lower_bounds, values)][::-1])} END"


_ADULT_AGES = (18, 25, 45, 65)
_RATE_BY_AGE = _case_by_age(
    (15, 18, 25, 45, 55, 65, 75), (0.016, 0.073, 0.109, 0.138, 0.149, 0.087, 0.029)
)
_RATE_BY_SEX_AGE = f"""CASE sex WHEN 0 THEN {_case_by_age(_ADULT_AGES, (0.053, 0.126, 0.149, 0.083))}
                                WHEN 1 THEN {_case_by_age(_ADULT_AGES, (0.069, 0.163, 0.193, 0.108))} END"""

_FINDINGS_CTE = f"""
exam_cells AS ({cells("heart_exams", [*DOMAINS, *MEASURE_COLUMNS, *_SPARSE_COLUMNS], ["row_id"])}),
boxes AS (SELECT column_name, {QUARTILES} FROM exam_cells WHERE column_name IN {MEASURE_COLUMNS} GROUP BY 1),
domains(column_name, codes) AS (VALUES {", ".join(f"('{name}', {list(codes)})" for name, codes in DOMAINS.items())}),
checked AS (
  SELECT *, CASE WHEN codes IS NULL AND column_name NOT IN {MEASURE_COLUMNS} THEN NULL
                 WHEN v IS NULL THEN 'missing'
                 WHEN NOT list_contains(codes, v) THEN 'invalid'
                 WHEN greatest(q1 - v, v - q3) - 1.5 * (q3 - q1) > 1e-9 THEN 'outlier' END AS reason
  FROM exam_cells LEFT JOIN boxes USING (column_name) LEFT JOIN domains USING (column_name)),
fills AS (
  SELECT column_name, if(column_name IN {MEASURE_COLUMNS}, avg(v), first(v ORDER BY n DESC, v)) AS fill
  FROM (SELECT *, count(*) OVER (PARTITION BY column_name, v) AS n FROM checked WHERE reason IS NULL) GROUP BY 1),
findings AS (SELECT row_id, column_name, reason, v, fill FROM checked LEFT JOIN fills USING (column_name))
"""

HEART_CLEAN_AND_PROFILE = f"""
WITH {_FINDINGS_CTE}
SELECT column_name, {SUMMARY_STATS}
FROM (SELECT column_name, v AS raw, if(reason IS NULL, v, fill) AS v FROM findings)
GROUP BY 1 HAVING 20 * count(raw) >= count(*)
"""

HEART_REPAIRED_CELLS = f"""
WITH {_FINDINGS_CTE}
SELECT row_id, column_name, reason, v AS old_value, fill AS new_value FROM findings WHERE reason IS NOT NULL
"""

IMPUTED_MEASURES = f"""
WITH {_FINDINGS_CTE} SELECT column_name, if(reason IS NULL, v, fill) AS v FROM findings WHERE column_name IN {MEASURE_COLUMNS}
"""

HEART_MEASURE_HISTOGRAMS = histograms(IMPUTED_MEASURES, ["column_name"], bins=10)

HEART_MEASURE_BOX_STATS = box_plots(IMPUTED_MEASURES, ["column_name"])

HEART_MISSING_AUDIT = f"""
SELECT column_name, count(*) AS n_rows, count(*) OVER ()::INTEGER AS n_columns, count(v) AS present,
       n_rows - present AS missing, missing / n_rows AS missing_share, missing > 0 AS any_missing,
       20 * present < n_rows AS too_sparse
FROM ({cells("heart_exams", ["row_id", "file_id", *DOMAINS, *MEASURE_COLUMNS, *_SPARSE_COLUMNS])}) GROUP BY 1
"""

HEART_FIRST_ROWS = """
SELECT row_id, row_number() OVER (ORDER BY row_id) AS row_no, file_id, age, sex, cp, target
FROM heart_exams QUALIFY row_no <= 899
"""

HEART_MODEL_INPUT = f"""
WITH exams AS (SELECT row_id, {", ".join(MODEL_FEATURES)}, target FROM ({_WITHOUT_TRAILERS}))
SELECT * REPLACE ({impute_domain_sql(["painloc", "painexer", *_CAPPED_FLAGS, "exang", "cp", "slope"])},
                  {impute_mean_sql(["trestbps", "thaldur", "thalach"])}, {impute_mean_sql(["oldpeak"], "BETWEEN 0 AND 4")})
FROM exams
"""

HEART_INLIER_CLEANING = f"""
WITH exams AS ({ALL_EXAMS})
SELECT row_id, {impute_mode_sql(["painloc", "painexer", "exang", "slope"])}, {impute_mode_sql(_CAPPED_FLAGS, "<= 1")},
       {impute_mean_sql(["trestbps"], ">= 100", "> 100")}, {impute_mean_sql(["oldpeak"], "BETWEEN 0 AND 4", "BETWEEN 0 AND 4")},
       {impute_mean_sql(["thaldur", "thalach"])}
FROM exams
"""

_MEAN_IMPUTED_COLUMNS = ", ".join(
    f"coalesce({name}, (SELECT {round_half_even_sql(f'avg({name})', 1)} FROM exams)) AS {name}"
    for name in ("thaldur", "thalach")
)
_SKEW_IMPUTED_COLUMNS = ", ".join(
    f"""coalesce({name}, (SELECT if(abs(skewness({name})) < 0.5, {round_half_even_sql(f"avg({name})", 1)}, median({name}))
                          FROM exams)) AS {name}"""
    for name in ("trestbps", "oldpeak")
)
HEART_PREPARE_WITH_RATES = f"""
WITH exams AS (
  SELECT * REPLACE (if(trestbps < 100, 100, trestbps) AS trestbps,
                    CASE WHEN oldpeak < 0 THEN 0 WHEN oldpeak > 4 THEN 4 ELSE oldpeak END AS oldpeak)
  FROM (SELECT row_id, {", ".join(MODEL_FEATURES)}, target FROM ({_WITHOUT_TRAILERS})))
SELECT * EXCLUDE (smoke), if(smoke IN (0, 1), smoke, {_RATE_BY_AGE})::DOUBLE AS smoke_src1,
       if(smoke IN (0, 1), smoke, {_RATE_BY_SEX_AGE})::DOUBLE AS smoke_src2,
       age ^ 2 AS age_squared, sqrt(trestbps) AS trestbps_sqrt
FROM (SELECT * REPLACE ({impute_mode_sql(["painloc", "painexer", "slope"])}, {impute_mode_sql([*_CAPPED_FLAGS, "exang"], "<= 1")},
                        {_MEAN_IMPUTED_COLUMNS}, {_SKEW_IMPUTED_COLUMNS})
      FROM exams)
"""

HEART_BAND_LOOKUP = """
SELECT row_id, arg_min(rate, band_id) FILTER (survey = 'by_age') AS age_rate,
       arg_min(rate, band_id) FILTER (survey = 'by_sex_age' AND bands.sex = exams.sex) AS sex_age_rate,
       if(smoke IN (0, 1), smoke, age_rate) AS smoke_by_age,
       if(smoke IN (0, 1), smoke, sex_age_rate) AS smoke_by_sex_age
FROM heart_exams exams LEFT JOIN smoking_bands bands ON age BETWEEN lo AND coalesce(hi, age)
GROUP BY row_id, smoke
"""

_FINE_BIN = _case_by_age((0, 17, 24, 34, 44, 54, 64, 74), range(8))
HEART_AGE_BINS = f"""
SELECT row_id, age, CASE WHEN age < 120 THEN {_FINE_BIN} END AS fine_bin,
       if(age < 0, 0, {_FINE_BIN}) AS fine_bin_nearest, {_case_by_age((18, 24, 44, 64), range(4))} AS coarse_bin
FROM heart_exams
"""

HEART_USER_FUNCTION = f"""
SELECT row_id, {_case_by_age(_ADULT_AGES, ("18-24", "25-44", "45-64", "65+"))} AS age_group,
       ({_RATE_BY_SEX_AGE})::DOUBLE AS smoking_rate
FROM heart_exams
"""

_OUTCOMES_CTE = """
outcomes AS (SELECT target, exang FROM heart_exams WHERE target IS NOT NULL AND exang IS NOT NULL),
classes(class) AS (SELECT target FROM outcomes UNION SELECT exang FROM outcomes)
"""

HEART_CONFUSION_MATRIX = f"""
WITH {_OUTCOMES_CTE}
SELECT actual, predicted, (SELECT count(*) FROM outcomes WHERE target = actual AND exang = predicted) AS n
FROM (SELECT class AS actual, unnest((SELECT list(class) FROM classes)) AS predicted FROM classes)
"""

HEART_CLASSIFICATION_REPORT = f"""
WITH {_OUTCOMES_CTE},
scores AS (
  SELECT class::TEXT AS label, if(calls = 0, 0, hits / calls) AS p, if(support = 0, 0, hits / support) AS r,
         if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, support
  FROM (SELECT class, (SELECT count(*) FROM outcomes WHERE target = class) AS support,
               (SELECT count(*) FROM outcomes WHERE exang = class) AS calls,
               (SELECT count(*) FROM outcomes WHERE exang = class AND target = class) AS hits
        FROM classes))
SELECT label, p AS precision_score, r AS recall_score, f AS f1_score, support FROM scores
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'weighted avg', wavg(p, support), wavg(r, support), wavg(f, support), sum(support)::BIGINT FROM scores
UNION ALL SELECT 'accuracy', avg((target = exang)::INTEGER) AS share, share, share, count(*) FROM outcomes
"""

HEART_ROC_AUC = f"""
WITH ranked AS (
  SELECT *, rank() OVER (PARTITION BY column_name ORDER BY v NULLS LAST)
            + (count(*) OVER (PARTITION BY column_name, v) - 1) / 2 AS midrank
  FROM ({cells("heart_exams", MEASURE_COLUMNS, ["target"])}) WHERE target IN (0, 1))
SELECT column_name AS score_column, count(v) FILTER (target = 1) AS positives,
       count(v) FILTER (target = 0) AS negatives,
       (sum(midrank) FILTER (target = 1 AND v IS NOT NULL) - positives * (positives + 1) / 2)
         / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY 1
"""

HEART_BEST_PREDICTOR = f"""
SELECT *, correct / n AS accuracy, row_number() OVER (ORDER BY correct DESC, candidate) = 1 AS best
FROM (SELECT column_name AS candidate, count(*) AS n, count(*) FILTER (v = target) AS correct
      FROM ({cells("heart_exams", FLAG_COLUMNS, ["target"])}) WHERE target IN (0, 1) AND column_name <> 'target' GROUP BY 1)
"""

HEART_PROMOTE_CHALLENGER = """
SELECT file_id, n, champion / n AS champion_accuracy, if(exertion > relief, 'painexer', 'relrest') AS challenger,
       greatest(exertion, relief) / n AS challenger_accuracy,
       if(100 * (champion - greatest(exertion, relief)) > n, 'exang', challenger) AS winner
FROM (SELECT file_id, count(*) AS n, count(*) FILTER (exang = target) AS champion,
             count(*) FILTER (painexer = target) AS exertion, count(*) FILTER (relrest = target) AS relief
      FROM heart_exams WHERE target IN (0, 1) AND exang IN (0, 1) AND painexer IN (0, 1) AND relrest IN (0, 1)
      GROUP BY 1)
"""
