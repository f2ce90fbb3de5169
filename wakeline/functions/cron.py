"""Column functions for parsing six-field cron expressions: ``second minute hour day month weekday``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.functions.text import to_column, is_true, matches

# Inclusive (min, max) range of each field. Weekdays 0 and 7 are both Sunday.
FIELD_RANGES = {
    "seconds": (0, 59),
    "minutes": (0, 59),
    "hours": (0, 23),
    "days": (1, 31),
    "months": (1, 12),
    "weekdays": (0, 7),
}

_ENTRY_PATTERN = r"(?:(?:\*|[0-9]++-[0-9]++)(?:/[0-9]++)?|[0-9]++)"
_FIELD_PATTERN = rf"{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+"
_CRON_PATTERN = rf"{_FIELD_PATTERN}(?: ++{_FIELD_PATTERN}){{5}}"


def _expand_entry(entry: Column, min_value: Column, max_value: Column) -> Column:
    """Expand a well-formed cron list entry into an array of values, or null if its numbers are out of range."""
    range_part = F.substring_index(entry, "/", 1)
    # Cast to double because a well-formed number can have arbitrarily many digits.
    start = F.when(range_part == "*", min_value).otherwise(
        F.substring_index(range_part, "-", 1).try_cast("double")
    )
    end = F.when(range_part == "*", max_value).otherwise(
        F.substring_index(range_part, "-", -1).try_cast("double")
    )
    step = F.when(
        entry.contains("/"), F.substring_index(entry, "/", -1).try_cast("double")
    ).otherwise(1)
    in_range = (min_value <= start) & (start <= end) & (end <= max_value) & (step >= 1)
    return F.when(
        in_range,
        F.sequence(
            start.cast("int"), end.cast("int"), F.least(step, max_value + 1).cast("int")
        ),
    )


def field_values(cron: Column | str) -> Column:
    """Parse a cron expression into six ascending arrays of allowed values, in ``FIELD_RANGES`` order.

    Returns null for a malformed expression. Each out-of-range field produces a null element.
    """
    min_values, max_values = (
        F.lit(list(bounds)) for bounds in zip(*FIELD_RANGES.values())
    )

    def expand_field(field: Column, index: Column) -> Column:
        entries = F.transform(
            F.split(field, ","),
            lambda entry: _expand_entry(entry, min_values[index], max_values[index]),
        )
        return F.sort_array(F.array_distinct(F.flatten(entries)))

    return F.transform(
        F.when(matches(cron, _CRON_PATTERN), F.split(to_column(cron), " +")),
        expand_field,
    )


def is_valid(cron: Column | str) -> Column:
    """Return whether the cron expression is well-formed with all fields in range. The result is never null."""
    return is_true(F.forall(field_values(cron), lambda values: values.isNotNull()))
