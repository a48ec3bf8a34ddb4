"""Field checks of delivered raw records and numeric coercion.

Each failed check adds its name to a ``reasons`` array, so one bad field
rejects only its own row (with every reason) and the load goes on. Numbers are
recognised by pattern before casting, so junk never raises and NaN, commas as
decimal marks and words such as 'N/A' become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Ranges of the stored integer types.
SMALLINT = (-32768, 32767)
INT = (-2147483648, 2147483647)

# Longest stored texts.
MAX_LOCALITY = 1024
MAX_SPECIES = 200

# Check names in the order they are reported.
CHECKS = ["lat", "lon", "altitude", "uncertainty", "record_id", "locality", "species"]


def _trimmed(c: str) -> Column:
    return F.trim(F.coalesce(F.col(c), F.lit("")))


def _empty_number(c: str) -> Column:
    t = _trimmed(c)
    return (t == "") | (t == "NaN")


def to_double(c: str) -> Column:
    """The field as a double; empty, 'NaN' and non-numeric text give NULL."""
    t = _trimmed(c)
    return F.when(t.rlike(NUMBER), t.try_cast("double"))


def to_whole(c: str, bounds: tuple[int, int], type_name: str) -> Column:
    """The field as a whole number within ``bounds``, else NULL ('12.0' is
    12; '12.5' and out-of-range values are NULL)."""
    t = _trimmed(c)
    d = F.when(t.rlike(NUMBER), t.try_cast("decimal(38,10)"))
    whole = d.isNotNull() & (d == F.floor(d)) & d.between(bounds[0], bounds[1])
    return F.when(whole, d.cast(type_name))


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Replace lat, lon, altitude and uncertainty text by typed numbers."""
    return raw.withColumns(
        {
            "lat": to_double("lat"),
            "lon": to_double("lon"),
            "altitude": to_whole("altitude", SMALLINT, "smallint"),
            "uncertainty": to_whole("uncertainty", INT, "int"),
        }
    )


def failed_checks(raw: DataFrame) -> Column:
    """Array of the names of failed checks, in ``CHECKS`` order."""
    tests = {
        "lat": ~_empty_number("lat") & to_double("lat").isNull(),
        "lon": ~_empty_number("lon") & to_double("lon").isNull(),
        "altitude": (_trimmed("altitude") != "") & to_whole("altitude", SMALLINT, "smallint").isNull(),
        "uncertainty": (_trimmed("uncertainty") != "") & to_whole("uncertainty", INT, "int").isNull(),
        "record_id": _trimmed("record_id") == "",
        "locality": F.coalesce(F.length("locality"), F.lit(0)) > MAX_LOCALITY,
        "species": F.coalesce(F.length("species"), F.lit(0)) > MAX_SPECIES,
    }
    flagged = F.array(*[F.when(tests[name], F.lit(name)) for name in CHECKS])
    return F.array_compact(flagged)
