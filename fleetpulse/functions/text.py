"""Text and byte decoding expressions for captured device records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A serial field: optional sign, digits, optional fraction, optional exponent.
SERIAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A number inside adapter reply text: optional sign, digits, optional fraction.
REPLY_NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"

# Unit strings deleted from adapter replies, case-sensitively, in this order.
REPLY_UNITS = ["rpm", "RPM", "km/h", "KM/H", "kph", "KPH", "°C", " C", "%", "kPa", "bar",
               "psi", "V", "L/h", "l/h", "L", "l"]

# Adapter commands and the panel signal each one reads.
ADAPTER_COMMANDS = {
    "AT+RDS093": "rpm", "AT+RDS125": "coolant_c", "AT+RDS154": "speed_kmh",
    "AT+RDS170": "fuel_rate", "AT+RDS173": "tps_pct", "AT+RDS174": "engine_load",
    "AT+RDS175": "iat_c", "AT+RDS178": "fuel_pct", "AT+RDS187": "baro_kpa",
}


def trim_ws(c: Column) -> Column:
    return F.trim(c, F.lit(" \t\r\n"))


def serial_number(field: Column) -> Column:
    """A field as a double when it is a well-formed number, else null."""
    t = F.trim(field)
    return F.when(t.rlike(SERIAL_NUMBER), t.try_cast("double"))


def reply_first_number(reply: Column) -> Column:
    """The first number anywhere in the reply."""
    m = F.regexp_extract(reply, REPLY_NUMBER, 0)
    return F.nullif(m, F.lit("")).try_cast("double")


def reply_last_number(reply: Column, units: list[str] = REPLY_UNITS) -> Column:
    """The last number after the first colon, units deleted, decimal comma read."""
    text = F.when(F.instr(reply, ":") > 0,
                  F.substring(reply, F.instr(reply, ":") + 1, F.length(reply))).otherwise(reply)
    for u in units:
        text = F.replace(text, F.lit(u), F.lit(""))
    text = F.replace(text, F.lit(","), F.lit("."))
    nums = F.regexp_extract_all(text, F.lit(REPLY_NUMBER), 0)
    return F.try_element_at(nums, F.lit(-1)).try_cast("double")


def command_signal(command: Column, commands: dict[str, str] = ADAPTER_COMMANDS) -> Column:
    """Signal name of a (trimmed) adapter command, null when unmapped."""
    t = F.trim(command)
    out = F.lit(None).cast("string")
    for cmd, sig in commands.items():
        out = F.when(t == F.lit(cmd), F.lit(sig)).otherwise(out)
    return out


def payload_byte(payload: Column, i: int) -> Column:
    """Byte ``i`` (from 0) of a binary payload as an int, null when absent."""
    hx = F.hex(payload)
    return F.when(F.octet_length(payload) > i,
                  F.conv(F.substring(hx, 2 * i + 1, 2), 16, 10).cast("int"))
