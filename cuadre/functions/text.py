"""Store name forms and report number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of Unicode letters and runs of anything else.
_TOKENS = r"(\p{L}+|\P{L}+)"
_NUMBER = r"^\s*[-+]?(\d+(\.\d*)?|\.\d+)\s*$"


def _cap(token: Column) -> Column:
    head = F.upper(F.substring(token, 1, 1))
    tail = F.lower(F.substring(token, 2, 1 << 30))
    return F.when(token.rlike(r"^\p{L}"), F.concat(head, tail)).otherwise(token)


def title_case(c: Column) -> Column:
    """Trim, then upper-case the first letter of each run of letters and
    lower-case the rest; other characters are unchanged (Unicode-aware).

    ``'pLAZA vel-quito ñandar 2'`` becomes ``'Plaza Vel-Quito Ñandar 2'``.
    """
    tokens = F.regexp_extract_all(F.trim(c), F.lit(_TOKENS), 1)
    return F.when(c.isNotNull(), F.array_join(F.transform(tokens, _cap), ""))


def us_amount(c: Column, scale: int) -> Column:
    """Amount grouped by thousands with ',' and '.' before ``scale`` decimals."""
    return F.format_number(F.round(c, scale), scale)


def latin_amount(c: Column, scale: int) -> Column:
    """As :func:`us_amount` with ',' and '.' swapped."""
    return F.translate(us_amount(c, scale), ",.", ".,")


def percent_text(c: Column) -> Column:
    """Growth as text with two decimals and '%'; NULL shows as 0."""
    value = F.coalesce(c.cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    return F.concat(value.cast("string"), F.lit("%"))


def parse_amount(text: Column, style: str) -> Column:
    """Number denoted by a US (``1,234.50``) or Latin (``1.234,50``) text.

    NULL, empty or non-numeric text gives 0.
    """
    if style == "us":
        plain = F.regexp_replace(text, ",", "")
    elif style == "latin":
        plain = F.regexp_replace(F.regexp_replace(text, r"\.", ""), ",", ".")
    else:
        raise ValueError(f"unknown number style {style!r}")
    number = F.when(plain.rlike(_NUMBER), F.trim(plain).try_cast("decimal(18,2)"))
    return F.coalesce(number, F.lit(0).cast("decimal(18,2)"))


MONTHS = "ENERO FEBRERO MARZO ABRIL MAYO JUNIO JULIO AGOSTO SEPTIEMBRE OCTUBRE NOVIEMBRE DICIEMBRE".split()


def spanish_day(day: Column) -> Column:
    """A date as day and month in upper-case Spanish: ``5 DE JUNIO``."""
    month = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(day))
    return F.concat(F.dayofmonth(day).cast("string"), F.lit(" DE "), month)


def section_title(section: Column, period: Column, run_date: Column) -> Column:
    """Title of a report section (``stores``, ``channel`` or ``all``) for the day before the
    run date, or for the month up to that day."""
    name = F.when(section == "stores", F.lit("INFORME")).when(section == "channel", F.lit("CANAL MODERNO")).otherwise(F.lit("TOTAL"))
    span = F.when(period == "day", F.lit("FECHA A FECHA")).when(section == "stores", F.lit("ACUMULADO DEL 1 AL")).otherwise(F.lit("ACUMULADO"))
    return F.concat_ws(" ", name, span, spanish_day(F.date_sub(run_date, 1)))
