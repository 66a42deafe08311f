"""Column expressions used across the registry jobs.

Every function returns a native Spark ``Column`` so that the whole computation stays inside the JVM
and whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Text cells that document exports use for "no value": the empty string and the literal word null.
NULL_TEXTS = ("", "null")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- missing values -------------------------------------------------------------------------------


def null_text(c: ColumnOrName) -> Column:
    """Text with empty cells and the literal ``'null'`` (case-sensitive) turned into NULL."""
    c = _col(c)
    return F.when(c.isin(*NULL_TEXTS), F.lit(None).cast("string")).otherwise(c)


def normalize_text_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Apply :func:`null_text` to the string columns of ``df`` (all of them, or the named ones)."""
    wanted = set(columns) if columns is not None else None
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType) and (wanted is None or field.name in wanted):
            out.append(null_text(F.col(f"`{field.name}`")).alias(field.name))
        else:
            out.append(F.col(f"`{field.name}`"))
    return df.select(*out)


def is_null_text(c: ColumnOrName) -> Column:
    """True when the cell is NULL, empty or the literal ``'null'``."""
    c = _col(c)
    return c.isNull() | c.isin(*NULL_TEXTS)


def fill_defaults(c: ColumnOrName, *fallbacks: ColumnOrName | str) -> Column:
    """First non-NULL of the column and its fallbacks; plain strings are literals. Blanks stay."""
    parts = [_col(c)] + [F.lit(f) if isinstance(f, str) else f for f in fallbacks]
    return F.coalesce(*parts)


def merge_drifted_columns(spellings: Sequence[ColumnOrName]) -> Column:
    """First non-NULL of several spellings of one field, newest spelling first."""
    return F.coalesce(*[_col(s) for s in spellings])


# --- time -----------------------------------------------------------------------------------------


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds (UTC) to a timestamp, keeping milliseconds and negative values."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_date(c: ColumnOrName) -> Column:
    """The UTC calendar day of an epoch-millisecond value, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).cast("int"))


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar day of a timestamp, independent of the session time zone."""
    return epoch_ms_to_date(F.unix_millis(_col(ts)))


def utc_month(ts: ColumnOrName) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


# --- arrays and JSON ------------------------------------------------------------------------------


def slot_columns(columns: Iterable[str], prefix: str) -> list[str]:
    """Flattened array slots ``prefix_0 … prefix_n`` present in ``columns``, in numeric order."""
    pattern = re.compile(re.escape(prefix) + r"_(\d+)$")
    found = [(int(m.group(1)), name) for name in columns if (m := pattern.match(name))]
    return [name for _, name in sorted(found)]


def pack_array(slots: Sequence[ColumnOrName]) -> Column:
    """Slots to one array: NULLs dropped, order and duplicates kept; all NULL gives ``[]``."""
    if not slots:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[_col(s) for s in slots]))


def array_nonempty(arr: ColumnOrName) -> Column:
    """True for an array with at least one element; empty or NULL gives false."""
    return F.coalesce(F.size(_col(arr)) > 0, F.lit(False))


def any_slot_set(slots: Sequence[ColumnOrName]) -> Column:
    """True when at least one slot holds a value."""
    if not slots:
        return F.lit(False)
    return F.coalesce(*[F.when(_col(s).isNotNull(), F.lit(True)) for s in slots], F.lit(False))


def pack_json_array(slots: Sequence[ColumnOrName]) -> Column:
    """Slots to compact JSON array text: slots holding the text ``'null'`` are removed, NULL slots
    stay JSON ``null``."""
    arr = F.array(*[_col(s) for s in slots])
    return F.to_json(F.filter(arr, lambda x: ~x.eqNullSafe(F.lit("null"))))


# --- numbers --------------------------------------------------------------------------------------


def to_measure(c: ColumnOrName, precision: int = 9, scale: int = 3) -> Column:
    """A measurement as a bounded decimal; values beyond the bound become NULL rather than failing."""
    return _col(c).try_cast(T.DecimalType(precision, scale))


def bmi(weight_kg: ColumnOrName, height_cm: ColumnOrName) -> Column:
    """kg / (cm / 100)^2 on decimals, rounded half-up to 2 places; NULL when an input is NULL or the
    height is 0. No plausibility check is made."""
    w = _col(weight_kg).cast(T.DecimalType(9, 3))
    h = _col(height_cm).cast(T.DecimalType(9, 3))
    ratio = F.try_divide(w * F.lit(10000), h * h)
    return F.round(ratio, 2).cast(T.DecimalType(18, 2))


def code_to_flag(c: ColumnOrName) -> Column:
    """A coded answer as a flag: true when the code is above 0; 0, negatives and NULL give false."""
    return F.coalesce(_col(c) > 0, F.lit(False))


def negate_flag(c: ColumnOrName) -> Column:
    """Logical NOT that keeps NULL as NULL."""
    return ~_col(c)


def membership_flag(c: ColumnOrName, values: Iterable) -> Column:
    """True when the value is in ``values``; NULL gives false."""
    return F.coalesce(_col(c).isin(*list(values)), F.lit(False))


def active_flag(status: ColumnOrName) -> Column:
    """Active unless the status is exactly 0, so a NULL status is active."""
    return ~_col(status).eqNullSafe(F.lit(0))


def present_flag(c: ColumnOrName) -> Column:
    """True when a value is present."""
    return _col(c).isNotNull()


def numeric_text_pattern() -> str:
    """Optional sign, digits and an optional '.' fraction, the whole trimmed text."""
    return r"^[+-]?[0-9]+(\.[0-9]+)?$"


def is_blank(c: ColumnOrName) -> Column:
    """NULL, empty or spaces only."""
    c = _col(c)
    return c.isNull() | (F.length(F.trim(c)) == 0)


def blank_safe_number(c: ColumnOrName, default: float | None = None) -> tuple[Column, Column]:
    """Free text to a double: blanks give ``default``; well-formed numbers parse; anything else is
    NULL and flagged. Returns ``(value, malformed)``."""
    c = _col(c)
    trimmed = F.trim(c)
    blank = is_blank(c)
    wellformed = trimmed.rlike(numeric_text_pattern())
    value = (
        F.when(blank, F.lit(default).cast("double"))
        .when(wellformed, trimmed.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )
    malformed = ~blank & ~F.coalesce(wellformed, F.lit(False))
    return value, malformed


def blank_safe_cast(c: ColumnOrName, data_type: str, default=None) -> Column:
    """Cast text to ``data_type`` with blanks becoming ``default``; malformed text still fails the
    query (under ANSI mode), as a strict load should."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(default).cast(data_type)).otherwise(F.trim(c).cast(data_type))


# --- text -----------------------------------------------------------------------------------------


def clean_identifier(c: ColumnOrName) -> Column:
    """Identity numbers for matching: NULL or blank gives NULL, otherwise upper-case with every
    character outside A-Z and 0-9 removed (so ``'---'`` gives ``''``)."""
    c = _col(c)
    # Drop everything but ASCII letters and digits before upper-casing, so that no non-ASCII letter
    # can turn into ASCII ones (the German sharp s upper-cases to "SS").
    return F.when(F.length(F.trim(c)) > 0, F.upper(F.regexp_replace(c, "[^A-Za-z0-9]", "")))


def cast_to_text(c: ColumnOrName) -> Column:
    return _col(c).cast("string")


def prefix_label(prefix: str, c: ColumnOrName) -> Column:
    """``prefix`` followed by the value; a NULL value gives NULL."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


# Shape of a well-formed e-mail address, tested against the whole stored value (\z: no trailing
# line break either).
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"


def email_is_valid(c: ColumnOrName) -> Column:
    return _col(c).rlike(EMAIL_PATTERN)


def classify_by_pattern(text: ColumnOrName, rules: Sequence[tuple[Sequence[str], Sequence[str], object]], default) -> Column:
    """First matching rule wins. Each rule is ``(like_patterns, not_like_patterns, value)`` tested on
    the lower-cased text; NULL text matches nothing and gets ``default``."""
    t = F.lower(_col(text))
    expr = None
    for likes, not_likes, value in rules:
        cond = F.lit(True)
        for p in likes:
            cond = cond & t.like(p)
        for p in not_likes:
            cond = cond & ~t.like(p)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# --- keys -----------------------------------------------------------------------------------------


def _key_part(c: Column) -> Column:
    s = c.cast("string")
    return F.when(s.isNull(), F.lit("~")).otherwise(F.concat(F.lit("#"), F.length(s).cast("string"), F.lit(":"), s))


def surrogate_key(entity: str, *parts: ColumnOrName) -> Column:
    """A UUID-shaped key (8-4-4-4-12 hex) determined by an entity name and its natural key.

    Each part is length-prefixed and NULL is marked, so distinct keys never concatenate to the same
    text; the same natural key always gives the same id, on any run and any cluster.
    """
    text = F.concat(F.lit(entity), *[_key_part(_col(p)) for p in parts])
    h = F.md5(text)
    return F.concat_ws(
        "-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)
    )


def typed_null(data_type: str) -> Column:
    """A NULL of a given type, for columns a target schema has but the source lacks."""
    return F.lit(None).cast(data_type)


# --- table shape ----------------------------------------------------------------------------------


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by an explicit map in one projection; unmapped columns keep their names."""
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def pad_to_schema(df: DataFrame, schema: T.StructType, constants: dict | None = None) -> DataFrame:
    """``df`` with exactly the fields of ``schema``, in order: present columns are cast, constants
    fill the named missing fields and every other missing field is a NULL of its type."""
    constants = constants or {}
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f"`{f.name}`").cast(f.dataType).alias(f.name))
        elif f.name in constants:
            out.append(F.lit(constants[f.name]).cast(f.dataType).alias(f.name))
        else:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*out)
