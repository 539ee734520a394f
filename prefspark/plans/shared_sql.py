"""DuckDB SQL fragments shared by several queries."""

from __future__ import annotations

from pyspark.sql.types import StringType

from prefspark.schema import FEATURES, GENRES
from prefspark.sources.delimited import FORMATS, MISSING_MARKERS


def render_per_genre(template: str, separator: str = ", ") -> str:
    """Render ``template`` for each genre, replacing ``{g}`` with the genre name, and join the results."""
    return separator.join(template.format(g=genre) for genre in GENRES)


def union_per_feature(template: str) -> str:
    """Build a UNION ALL of ``template`` per feature, with ``{f}`` as its name and ``{p}`` its 1-based position."""
    return " UNION ALL ".join(
        template.format(f=name, p=position) for position, name in enumerate(FEATURES, 1)
    )


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return a division expression that evaluates to 0 when the denominator is zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def floor_divide_sql(value: str, divisor: int) -> str:
    """Return an integer floor division expression."""
    return f"({value} // {divisor} - ({value} % {divisor} < 0)::INT)"


def profile_aggregates_sql(subject: str) -> str:
    """Return the rating mean, standard deviation and count aggregates for a 'user' or 'movie' profile."""
    return (
        f"avg(rating) AS {subject}_avg_rating, coalesce(stddev_samp(rating), 0) AS {subject}_rating_std, "
        f"count(rating) AS {subject}_num_ratings"
    )


def parsed_lines_sql(lines_table: str, table: str) -> str:
    """Return a subquery that parses each non-empty line into ``line_no``, typed fields and ``rejected_line``."""
    file_format = FORMATS[table]
    separator = f"\\x{ord(file_format.separator):02x}"
    field_pattern = f'("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|){separator}'
    terminated_line = f"line || chr({ord(file_format.separator)})"
    null_markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    typed_columns, checks = [], []
    for index, column in enumerate(file_format.schema, 1):
        value = f"fields[{index}]"
        if not isinstance(column.dataType, StringType):
            cast_expr = f"TRY_CAST(trim({value}) AS {column.dataType.simpleString()})"
            is_integer = f"regexp_full_match({value}, ' *[+-]?[0-9]+ *')"
            checks.append(
                f"({value} IS NULL OR {is_integer} AND {cast_expr} IS NOT NULL)"
            )
            value = cast_expr
        typed_columns.append(f"CASE WHEN fits THEN {value} END AS {column.name}")
    return f"""(
        WITH decoded AS (
            SELECT line_no, regexp_replace(array_to_string(
                [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '\\r$', '') AS line
            FROM {lines_table}),
        unquoted AS (
            SELECT *, [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                       FOR cell IN regexp_extract_all({terminated_line}, '{field_pattern}', 1)] AS cells
            FROM decoded WHERE line <> ''),
        cut AS (SELECT *, [CASE WHEN cell NOT IN ({null_markers}) THEN cell END FOR cell IN cells] AS fields FROM unquoted),
        checked AS (
            SELECT *, regexp_full_match({terminated_line}, '(?:{field_pattern})*') AND len(fields) <= {len(typed_columns)}
                      AND {" AND ".join(checks)} AS fits
            FROM cut)
        SELECT line_no, {", ".join(typed_columns)}, CASE WHEN NOT fits THEN line END AS rejected_line FROM checked)"""


LIKED = "coalesce(rating >= 4, false)::INT"

KNOWN_RATINGS = "ratings JOIN movies USING (item_id) JOIN users USING (user_id)"

MOVIE_GENRES = f"""({render_per_genre("SELECT item_id, '{g}' AS genre FROM movies WHERE is_{g} = 1", " UNION ALL ")})"""

DEDUPLICATED_EVENTS = "(SELECT DISTINCT * FROM rating_feed)"

RATINGS_WITH_SPLITS = """(
    SELECT *, row_number() OVER (ORDER BY line_no) AS row_position,
           (1 + (row_position - 1) * 5 // count(*) OVER ())::INT AS fold,
           CASE WHEN row_position <= (count(*) OVER () + 4) // 5 THEN 'test' ELSE 'train' END AS side,
           row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_position
    FROM ratings)"""

OUTCOME_COUNTS = """
    count(*) FILTER (liked = 1 AND prediction = 1) AS tp, count(*) FILTER (liked = 0 AND prediction = 1) AS fp,
    count(*) FILTER (liked = 1 AND prediction = 0) AS fn, count(*) FILTER (liked = 0 AND prediction = 0) AS tn"""

CLASSIFICATION_METRICS = f"""{OUTCOME_COUNTS},
    {safe_divide_sql("tp + tn", "tp + fp + fn + tn")} AS accuracy, {safe_divide_sql("tp", "tp + fp")} AS precision_score,
    {safe_divide_sql("tp", "tp + fn")} AS recall_score, {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1"""

MOVIE_MEANS = (
    "(SELECT item_id, avg(rating) AS movie_mean FROM ratings GROUP BY item_id)"
)
