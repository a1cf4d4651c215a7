"""Row-level recodes and derived values as native Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def body_mass_index(kg, cm, variant: str = "classic") -> Column:
    """kg/m², or the revised index 1.3·kg/m^2.5; null unless both are positive."""
    kg, cm = _c(kg), _c(cm)
    m = cm / 100.0
    ok = (kg > 0) & (cm > 0)
    if variant == "classic":
        value = kg / (m * m)
    elif variant == "revised":
        value = F.lit(1.3) * kg / F.pow(m, 2.5)
    else:
        raise ValueError(f"unknown variant {variant!r}")
    return F.when(ok, value)


def fahrenheit_to_celsius(c) -> Column:
    return (_c(c) - 32.0) * 5.0 / 9.0


def inches_to_mm(c) -> Column:
    return _c(c) * 25.4


def miles_to_m(c) -> Column:
    return _c(c) * 1609.34


def mph_to_ms(c) -> Column:
    return _c(c) * 0.44704


def cut(c, edges: Sequence[float], labels: Sequence, closed: str = "right") -> Column:
    """Label bins between consecutive edges; the outer bins are open-ended.

    ``edges`` are the inner cut points, so ``len(labels) == len(edges) + 1``.
    ``closed='right'`` puts a value equal to an edge in the lower bin,
    ``closed='left'`` in the upper one. Null stays null.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than inner edges")
    x = _c(c)
    expr = None
    for edge, label in zip(edges, labels[:-1]):
        cond = x <= edge if closed == "right" else x < edge
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return F.when(x.isNotNull(), expr)


def interval_band(c, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Left-closed bands [edges[i], edges[i+1]); values outside every band give null."""
    x = _c(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= lo) & (x < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def recode(c, mapping: Mapping, unmatched: str = "keep") -> Column:
    """Map codes to labels; unmatched codes pass through (``keep``) or become null (``null``)."""
    x = _c(c)
    m = F.create_map(*[F.lit(v) for kv in mapping.items() for v in kv])
    looked = F.try_element_at(m, x)
    if unmatched == "keep":
        if all(isinstance(v, str) for v in mapping.values()):
            x = x.cast("string")
        return F.coalesce(looked, x)
    return looked


def sentinel_to_null(c, sentinels: Sequence) -> Column:
    """Null out sentinel codes (refused, don't know) and keep every other value."""
    x = _c(c)
    return F.when(~x.isin(*sentinels), x)


def annualise(code, amount, factors: Mapping[float, float], unmatched: str = "null") -> Column:
    """amount × the yearly factor of ``code``.

    Unknown codes give null (``unmatched='null'``, so the row can be dropped)
    or contribute 0 (``unmatched='zero'``).
    """
    m = F.create_map(*[F.lit(float(v)) for kv in factors.items() for v in kv])
    factor = F.try_element_at(m, _c(code).cast("double"))
    if unmatched == "zero":
        factor = F.coalesce(factor, F.lit(0.0))
    return _c(amount) * factor


def any_flag(cols: Sequence, value=1) -> Column:
    """1 if any column equals ``value``; missing counts as no."""
    expr = F.lit(False)
    for c in cols:
        expr = expr | F.coalesce(_c(c) == value, F.lit(False))
    return expr.cast("int")


def clamp_round(c, floor: float | None = None, digits: int | None = None) -> Column:
    """Optional lower bound (null stays null) and half-even rounding."""
    x = _c(c)
    if floor is not None:
        x = F.when(x.isNotNull(), F.greatest(x, F.lit(floor)))
    if digits is not None:
        x = F.bround(x, digits)
    return x


def shift_timestamp(c, hours: int) -> Column:
    """Move a timestamp by whole hours (negative moves it back), e.g. to undo a clock offset."""
    return _c(c) + F.make_dt_interval(F.lit(0), F.lit(hours))


def month_label(c) -> Column:
    """'YYYY-MM' label of a date or timestamp."""
    return F.date_format(_c(c), "yyyy-MM")


def split_to_columns(c, sep: str, names: Sequence[str], cast: str = "double") -> list[Column]:
    """Split a delimited string and cast each part; unparsable parts become null."""
    parts = F.split(_c(c), sep)
    return [F.trim(F.get(parts, i)).try_cast(cast).alias(n) for i, n in enumerate(names)]


def hash_id(c, prefix: str = "") -> Column:
    """Lower-case hex SHA-256 of ``prefix`` followed by the key's text; stable across runs."""
    return F.sha2(F.concat(F.lit(prefix), _c(c).cast("string")), 256)


def seeded_uniform(key, seed="42") -> Column:
    """A uniform draw in [0, 1) from the key alone: md5('<seed>:<key>'), first 13 hex digits over 2^52.

    The draw depends only on the key, never on partitioning, so samples and
    splits are reproducible on any cluster and in SQL.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(float(2 ** 52))


def seeded_uniform_col(key, seed: Column) -> Column:
    """As :func:`seeded_uniform`, with the seed taken from a column (one draw per seed and key)."""
    digest = F.md5(F.concat(seed.cast("string"), F.lit(":"), _c(key).cast("string")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint") / F.lit(float(2 ** 52))


def pick_option(category, key, options: Mapping[str, Sequence[str]], fallback: str, seed: str = "42") -> Column:
    """Give each row one option from its category's list, chosen by a seeded key hash."""
    m = F.create_map(*[x for k, v in options.items() for x in (F.lit(k), F.array(*[F.lit(o) for o in v]))])
    arr = F.try_element_at(m, _c(category))
    n = F.size(arr)
    idx = (F.floor(seeded_uniform(key, seed) * n) + 1).cast("int")
    return F.when(arr.isNotNull() & (n > 0), F.element_at(arr, idx)).otherwise(F.lit(fallback))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one timestamp without time zone to another, to the microsecond and whatever the session's time zone."""
    gap = end - start
    part = lambda unit: F.date_part(F.lit(unit), gap).cast("double")
    return part("DAY") * 24 + part("HOUR") + part("MINUTE") / 60 + part("SECOND") / 3600
