"""SQL fragments shared by the reference queries.

The ``*_sql`` modules define each query's expected result as directly as possible, in DuckDB's dialect. The
tests compare the Spark jobs against them; the library itself never runs them.
"""

DECIMAL_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"
COMMA_FIELDS = "[trim(field, ' ' || chr(9)) FOR field IN string_split(line_text, ',')]"
WHITESPACE_FIELDS = r"regexp_extract_all(line_text, '[^ \t]+')"


def repeat_template(template: str, size: int = 6, separator: str = ", ") -> str:
    """Repeat ``template`` with ``#`` replaced by each index from 1 to ``size``, joined by ``separator``."""
    return separator.join(template.replace("#", str(i)) for i in range(1, size + 1))


def is_finite_vector(array_expr: str, size: int) -> str:
    return f"coalesce(len({array_expr}) = {size} AND len([x FOR x IN {array_expr} IF isfinite(x)]) = {size}, false)"


def parsed_lines(table: str, fields_expr: str = COMMA_FIELDS) -> str:
    """Build a subquery that returns each line's ``is_blank`` flag and ``v``, its fields as doubles (null if invalid)."""
    return f"""(
        SELECT file_id, line_no, {IS_BLANK} AS is_blank,
               [CASE WHEN regexp_full_match(f, '{DECIMAL_NUMBER}') AND isfinite(try_cast(f AS DOUBLE))
                     THEN try_cast(f AS DOUBLE) END FOR f IN {fields_expr}] AS v
        FROM {table})"""
