"""Column expressions that parse landed text into numbers.

Every expression here is a built-in Spark expression, so parsing runs inside
the JVM next to the scan.  A line is a comma separated list of decimal
numbers; whatever fails that shape is classified with a reason instead of
raising, so bad deliveries can be quarantined rather than stopping a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters counted as white space around lines and fields.
WHITE_SPACE = " \t\r\n"

# An ASCII decimal number: optional sign, digits with an optional point,
# optional exponent.  nan/inf spellings, hex floats and non-ASCII digits fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole trimmed line of such numbers separated by commas, with white space
# allowed around each field.
WS_CLASS = "[ \\t\\r\\n]"
_NUM = NUMBER_PATTERN[1:-1]
LINE_PATTERN = f"^{_NUM}({WS_CLASS}*,{WS_CLASS}*{_NUM})*$"

# Lines of nothing but digits, points, signs, exponents and commas.  Where such a line's
# fields all convert to doubles, they are numbers of the form above.
USUAL_PATTERN = "^[0-9eE+.,-]++[ \\t\\r\\n]*+$"

# Bad-line reasons, in the order they are checked.
REASONS = ("empty", "width", "not_number", "not_finite")

INF = float("inf")


def strip_ws(c: Column) -> Column:
    """Remove white space (space, tab, CR, LF) from both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def is_blank(line: Column) -> Column:
    return line.isNull() | (strip_ws(line) == F.lit(""))


def line_values(line: Column) -> Column:
    """The fields of a line as doubles, or null where one isn't a number."""
    return F.split(F.regexp_replace(line, WS_CLASS, ""), ",").try_cast("array<double>")


def parse_vector(line: Column, dim: Column, values: Column | None = None) -> Column:
    """struct(reason, features) for one line; also usable inside array lambdas.

    Checks, in order: empty line, field count against ``dim``, number form of
    every field, finiteness of every value.  Only built-in, code-generated
    expressions are used: the values come from an array cast, unless ``values``
    already holds :func:`line_values`.  Few lines need the slow checks, one of which
    is an anchored regular expression for the number form of the whole line.
    """
    t = strip_ws(line)
    values = line_values(line) if values is None else values
    overflow = F.array_contains(values, F.lit(INF)) | F.array_contains(values, F.lit(-INF))
    # overflow is null if a field isn't a number, and then the line isn't plain
    plain = (F.size(values) == dim) & ~overflow & line.rlike(USUAL_PATTERN)
    why = (F.when(plain, F.lit(None))
           .when(line.isNull() | (t == F.lit("")), F.lit("empty"))
           .when(F.size(F.split(t, ",")) != dim, F.lit("width"))
           .when(~t.rlike(LINE_PATTERN), F.lit("not_number"))
           .when(values.isNull() | overflow, F.lit("not_finite")))
    return F.struct(why.alias("reason"), F.when(why.isNull(), values).alias("features"))


def with_parsed_vector(df, line: str, dim: Column, reason: str = "reason",
                       features: str = "features"):
    """Add ``reason`` (null when valid) and ``features`` (null when bad).

    The values and the result come out of generators: Spark would copy an expression
    into every filter and column that uses it and parse each line several times.
    """
    df = df.withColumn("_values", F.explode(F.array(line_values(F.col(line)))))
    df = df.withColumn("_parsed", F.explode(F.array(parse_vector(F.col(line), dim, F.col("_values"))))).drop("_values")
    return df.withColumn(reason, F.col("_parsed")["reason"]).withColumn(
        features, F.col("_parsed")["features"]).drop("_parsed")


def parse_label(text: Column, k: Column) -> Column:
    """A label as an int: an integral number in 0..k-1, else null."""
    t = strip_ws(text)
    value = t.try_cast("double")
    ok = (t.rlike(NUMBER_PATTERN) & value.isNotNull() & (F.abs(value) != F.lit(INF))
          & (value == F.floor(value)) & (value >= 0) & (value < k))
    return F.when(ok, value.cast("int"))


def batch_number(file_path: Column) -> Column:
    """The integer after ``_features_`` in a feature file path (numeric order)."""
    return F.regexp_extract(file_path, r"_features_([0-9]+)", 1).try_cast("int")


def center_role(file_path: Column) -> Column:
    """'seed' for an initial-centers file, 'truth' for a true-centers file."""
    return (F.when(file_path.endswith("_initCenters.csv"), F.lit("seed"))
            .when(file_path.endswith("_centers.csv"), F.lit("truth")))


def normalize_strategy(strategy: Column) -> Column:
    """A run's update strategy, trimmed and lower-cased."""
    return F.lower(strip_ws(strategy))
