"""Signal names, cleaning and range clamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine panel signals of a trip log, in their canonical order.
PANEL_SIGNALS = ["rpm", "speed_kmh", "coolant_c", "tps_pct", "fuel_pct",
                 "fuel_rate", "engine_load", "iat_c", "baro_kpa"]

# The six signals of the rolling detector, in feature order.
ROLLING_SIGNALS = ["rpm", "speed_kmh", "coolant_c", "tps_pct", "fuel_rate", "baro_kpa"]

# The eight raw signals of the pointwise detector (no fuel level).
POINTWISE_SIGNALS = ["rpm", "speed_kmh", "coolant_c", "tps_pct", "fuel_rate",
                     "engine_load", "iat_c", "baro_kpa"]

# Signals of the serial and CAN capture devices, in wire order.
CORE_SIGNALS = ["rpm", "speed", "coolant_temp", "tps", "maf", "map"]

# Range profiles: signal -> (lo, hi); a signal missing from a profile is not clamped.
RANGE_PROFILES: dict[str, dict[str, tuple[float, float]]] = {
    "ingest": {"rpm": (0, 8000), "speed_kmh": (0, 300), "coolant_c": (-40, 140),
               "tps_pct": (0, 100), "fuel_pct": (0, 100), "fuel_rate": (0, 200),
               "engine_load": (0, 100), "iat_c": (-40, 120), "baro_kpa": (0, 200)},
    "train": {"rpm": (0, 8000), "speed_kmh": (0, 250), "coolant_c": (-40, 150),
              "tps_pct": (0, 100), "fuel_rate": (0, 300),
              "engine_load": (0, 100), "iat_c": (-40, 150), "baro_kpa": (50, 200)},
    "serve": {"rpm": (0, 8000), "speed_kmh": (0, 250), "coolant_c": (-40, 150),
              "tps_pct": (0, 100), "fuel_pct": (0, 100), "fuel_rate": (0, 300),
              "engine_load": (0, 100), "iat_c": (-40, 150), "baro_kpa": (50, 200)},
    "serve_legacy": {"rpm": (0, 8000), "speed_kmh": (0, 250), "coolant_c": (-40, 130),
                     "tps_pct": (0, 100), "fuel_pct": (0, 100)},
    "live": {"rpm": (0, 8000), "speed_kmh": (0, 250), "coolant_c": (0, 130),
             "tps_pct": (0, 100), "fuel_pct": (0, 100), "fuel_rate": (0, 300),
             "engine_load": (0, 100), "iat_c": (-40, 150), "baro_kpa": (50, 200)},
}
PROFILE_NAMES = ["ingest", "train", "serve", "serve_legacy", "live"]


def clean_signal(c: Column | str) -> Column:
    """NaN becomes null; every other value, out of range or not, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """lo below the range, hi above it, null stays null.

    ``least(greatest(...))`` would turn a null into ``lo``, so use ``when``.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.when(c < F.lit(float(lo)), F.lit(float(lo)))
            .when(c > F.lit(float(hi)), F.lit(float(hi)))
            .otherwise(c))


def clamp_profile(name: str, signal: str, c: Column | None = None) -> Column:
    """Clamp ``signal`` by the range of ``name``; unchanged when unbounded."""
    c = F.col(signal) if c is None else c
    rng = RANGE_PROFILES[name].get(signal)
    return c if rng is None else clamp(c, *rng)


def clean_label(c: Column | str) -> Column:
    """Outer spaces, tabs, CR and LF removed, lower-cased; empty becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nullif(F.lower(F.trim(c, F.lit(" \t\r\n"))), F.lit(""))
