"""Column expressions for validating heights and weights and normalizing malformed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeflume.functions.parsing import matches, to_number

# Inclusive bounds in centimetres and kilograms.
PLAUSIBLE_RANGES = {"height": (100, 250), "weight": (25, 250)}
UNITS = {"height": "cm", "weight": "kg"}
HEIGHT_RANGE_METRES = (1, 2.5)

_NUMERAL = r"\d++(?:\.\d++)?"
_RANGE = rf"({_NUMERAL})(?:-|, )({_NUMERAL})"


def is_plausible(measure: str) -> Column:
    """Check that the numeric ``height`` or ``weight`` column is within its plausible range."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def measure_status(measure: str) -> Column:
    """Classify a string column as ``missing``, ``ok`` (any number) or ``not_numeric``."""
    text = F.col(measure)
    return (
        F.when(text.isNull() | (F.trim(text) == ""), "missing")
        .when(to_number(text).isNotNull(), "ok")
        .otherwise("not_numeric")
    )


def strip_unit(text: Column, measure: str) -> Column:
    """Remove the measure's unit suffix from normalized text, if present."""
    unit = UNITS[measure]
    stripped = F.rtrim(F.left(text, F.length(text) - len(unit)))
    return F.when(text.endswith(unit), stripped).otherwise(text)


def parse_lenient_number(text: Column) -> Column:
    """Parse a number, a decimal comma (``70,5``) or a range's midpoint (``70-75``, ``68, 72``)."""
    low, high = (
        F.regexp_extract(text, _RANGE, group).try_cast("double") for group in (1, 2)
    )
    return F.coalesce(
        to_number(text),
        F.when(
            matches(text, r"\d++,\d++"), F.translate(text, ",", ".").try_cast("double")
        ),
        F.when(matches(text, _RANGE), (low + high) / 2),
    )


def normalize_height_to_cm(height: Column) -> Column:
    """Convert heights that appear to be in metres to centimetres, leaving others unchanged."""
    return F.when(height.between(*HEIGHT_RANGE_METRES), height * 100).otherwise(height)


def body_mass_index(height_cm: Column, weight_kg: Column) -> Column:
    """Compute BMI in kilograms per square metre."""
    return (10000 * weight_kg) / (height_cm * height_cm)
