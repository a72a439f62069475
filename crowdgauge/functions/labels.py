"""Display labels for calendar keys. Operators work on the keys; labels are added last."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names as they appear in the collector logs, Monday=0.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKDAY_NAMES = dict(enumerate(WEEKDAYS))

# Spanish chart labels, in calendar order.
SPANISH_WEEKDAYS = (
    "Lunes",
    "Martes",
    "Miércoles",
    "Jueves",
    "Viernes",
    "Sábado",
    "Domingo",
)
SPANISH_MONTHS = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)
SPANISH: Mapping[str, Mapping] = {
    "dow": dict(enumerate(SPANISH_WEEKDAYS)),
    "month": dict(enumerate(SPANISH_MONTHS, start=1)),
    "period": {"morning": "Mañana", "afternoon": "Tarde"},
    "season": {
        "spring": "Primavera",
        "summer": "Verano",
        "autumn": "Otoño",
        "winter": "Invierno",
    },
}


def map_calendar_labels(key: Column, labels: Mapping, reverse: bool = False) -> Column:
    """Map a key to its label, or a label to its key if `reverse`. Unmapped values become null."""
    pairs = [
        (label, code) if reverse else (code, label) for code, label in labels.items()
    ]
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in pairs for item in pair]), key
    )


def zero_pad(number: Column) -> Column:
    """Zero-pad a number below 100 to two digits."""
    return F.lpad(number.cast("string"), 2, "0")


def time_label(slot: Column) -> Column:
    """Format a minute of day as `HH:mm`."""
    return F.concat(zero_pad(F.floor(slot / 60)), F.lit(":"), zero_pad(slot % 60))


def range_label(start_date: Column, end_date: Column) -> Column:
    """Format a date range as `dd/MM/yyyy - dd/MM/yyyy`."""
    return F.concat_ws(
        " - ", *[F.date_format(day, "dd/MM/yyyy") for day in (start_date, end_date)]
    )
