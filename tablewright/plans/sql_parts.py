"""DuckDB SQL fragments shared by the ``sql`` modules."""

from collections.abc import Sequence

QUARTILES = "quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3"
SUMMARY_STATS = f"count(v) AS n, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS min_value, {QUARTILES}, max(v) AS max_value"


def number(expression: str) -> str:
    """Build SQL that casts ``expression`` to DOUBLE and converts NaN to null."""
    return f"nullif(CAST({expression} AS DOUBLE), 'NaN'::DOUBLE)"


def numbers(*columns: str) -> str:
    """Build a select list that applies :func:`number` to each column, preserving its name."""
    return ", ".join(f"{number(name)} AS {name}" for name in columns)


def cells(table: str, columns: Sequence[str], id_cols: Sequence[str] = ()) -> str:
    """Build a query that unpivots ``columns`` into ``column_name`` and numeric value ``v``, keeping ``id_cols``."""
    values = ", ".join(map(number, columns))
    select_list = ", ".join(
        [
            *id_cols,
            f"unnest({list(columns)}) AS column_name",
            f"unnest([{values}]) AS v",
        ]
    )
    return f"SELECT {select_list} FROM {table}"


def round_half_even_sql(expression: str, digits: int) -> str:
    return f"round_even(({expression}) * {10**digits}, 0) / {10**digits}"


def bin_index_sql(
    value: str, lo: str, hi: str, bins: int = 25, slack: float = 0
) -> str:
    bin_index = (
        f"least({bins - 1}, floor({bins} * ({value} - {lo}) / ({hi} - {lo}) + {slack}))"
    )
    return f"CAST(CASE WHEN {value} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0 ELSE {bin_index} END AS INTEGER)"


def grid_cells_sql(points_query: str, partition_by: str, slack: float = 0) -> str:
    """Build a query that bins non-null (``x``, ``y``) points on a per-group grid, adding bin indexes and midpoints."""
    bounds = {axis: (f"min({axis}) OVER w", f"max({axis}) OVER w") for axis in "xy"}
    bins = [
        f"{bin_index_sql(axis, lo, hi, slack=slack)} AS {axis}_bin"
        for axis, (lo, hi) in bounds.items()
    ]
    midpoints = [
        f"{lo} + ({axis}_bin + 0.5) * ({hi} - {lo}) / 25 AS {axis}_mid"
        for axis, (lo, hi) in bounds.items()
    ]
    non_null_points = f"({points_query}) WHERE x IS NOT NULL AND y IS NOT NULL"
    return f"SELECT *, {', '.join(bins + midpoints)} FROM {non_null_points} WINDOW w AS (PARTITION BY {partition_by})"


def count_by_value_sql(expression: str, values: range) -> str:
    """Build an aggregate expression that returns a list of row counts, one for each of ``values``."""
    return f"[{', '.join(f'count(*) FILTER ({expression} = {value})' for value in values)}]"


def histograms(cell_query: str, group_cols: Sequence[str], bins: int) -> str:
    group_by = ", ".join(group_cols)
    return f"""
    WITH spans AS (
      SELECT *, min(v) OVER w AS least_v, max(v) OVER w AS most_v FROM ({cell_query})
      WHERE v IS NOT NULL WINDOW w AS (PARTITION BY {group_by})),
    tallies AS (
      SELECT {group_by}, least_v, most_v, {count_by_value_sql("b", range(bins))} AS counts
      FROM (SELECT *, {bin_index_sql("v", "least_v", "most_v", bins)} AS b FROM spans) GROUP BY ALL)
    SELECT {group_by}, bin::INTEGER AS bin, least_v + bin * (most_v - least_v) / {bins} AS lo,
           least_v + (bin + 1) * (most_v - least_v) / {bins} AS hi, counts[bin + 1] AS n
    FROM (SELECT *, unnest(range(if(most_v > least_v, {bins}, 1))) AS bin FROM tallies)
    """


def box_plots(cell_query: str, group_cols: Sequence[str], having: str = "true") -> str:
    group_by = ", ".join(group_cols)
    return f"""
    WITH present AS (SELECT * FROM ({cell_query}) WHERE v IS NOT NULL),
    plots AS (SELECT {group_by}, count(*) AS n, {QUARTILES} FROM present GROUP BY {group_by} HAVING {having})
    SELECT {group_by}, n, q1, median, q3, min(v) FILTER (NOT outlying) AS whisker_lo,
           max(v) FILTER (NOT outlying) AS whisker_hi, count(*) FILTER (outlying) AS outliers
    FROM (SELECT *, greatest(q1 - v, v - q3) - 1.5 * (q3 - q1) > 1e-9 AS outlying
          FROM present JOIN plots USING ({group_by}))
    GROUP BY ALL
    """
